"""Compare the parsing expressions with Python's parsers on generated and deliberately malformed text."""

import json
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnull, lit

from switchboard.errors import ParameterError
from switchboard.functions.json_values import cast_integer, with_parsed_document
from switchboard.functions.templates import render, render_column, render_per_row
from switchboard.functions.text import apply_rules, trim
from switchboard.functions.times import (
    parse_date_parameter,
    format_time,
    parse_date,
    parse_time,
)
from tests import odd_landing
from tests.brute_force import basics, exports, transcripts

JSON_FRAGMENTS = [
    "{}",
    "[]",
    '{"a":',
    "[",
    "]",
    "}",
    ",",
    " ",
    "\n",
    "1",
    "0",
    "-",
    ".5",
    "e3",
    "true",
    '"',
    '"}{"',
    "\\",
    "x",
]
# Each example is a batch of texts that runs one Spark job. Shrinking is disabled as it would run hundreds of jobs.
batch_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def text_batches(fragments, max_fragments):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=max_fragments).map("".join),
        min_size=200,
        max_size=200,
        unique=True,
    )


def files(spark, texts):
    keys = [f"{index:05}.csv" for index in range(len(texts))]
    return spark.createDataFrame(
        pa.table({"file_key": keys, "body": pa.array(texts, pa.string())})
    )


def values(df, column):
    return (
        df.select("file_key", column.alias("value"))
        .toArrow()
        .sort_by("file_key")["value"]
        .to_pylist()
    )


@batch_settings
@given(text_batches(JSON_FRAGMENTS, 5))
def test_body_must_contain_exactly_one_json_value(spark, texts):
    readable = values(
        with_parsed_document(files(spark, texts), "variant"), isnull("fault")
    )
    assert readable == [
        basics.parse_json(text) is not basics.UNREADABLE for text in texts
    ]


def test_trim_matches_python_strip(spark):
    texts = [f"{char}a{char}😀{char}" for char in map(chr, range(0x3100))] + [
        "\ufeff",
        " " * 10**6,
        "a" + " " * 10**6 + "b ",
    ]
    for body in ("body", col("body")):
        assert values(files(spark, texts), trim(body)) == [
            text.strip() for text in texts
        ]


def test_text_rules_handle_unicode(spark):
    texts = [
        None,
        "",
        " José　",
        "José",
        "straße",
        "\x1fﬁn",
        "a\xa0b",
        "ø ł ª Ｋ",
        "한글",
        "का",
        "¨",
        "🙂",
        "ŉ",
    ]
    cleaned = values(
        files(spark, texts),
        apply_rules(col("body"), ["trim", "uppercase", "remove_accents"]),
    )
    assert cleaned == [
        text and transcripts.unaccented(text.strip().upper()) for text in texts
    ]


def test_accent_removal_matches_reference_for_printable_characters(spark):
    text = "".join(
        chr(codepoint)
        for codepoint in range(0x30000)
        if not 0xD800 <= codepoint < 0xE000 and chr(codepoint).isprintable()
    )
    assert values(
        files(spark, [text]), apply_rules(col("body"), ["remove_accents"])
    ) == [transcripts.unaccented(text)]


def test_timestamp_and_date_parsing_is_strict(spark):
    texts = [
        text
        for text in odd_landing.TIMES + odd_landing.BAD_TIMES + odd_landing.DATES
        if isinstance(text, str)
    ]
    texts += [
        "2026",
        "0000-01-01",
        "2026-03-02T24:00:00",
        "2026-03-02T23:59:60",
        "2026-03-02t10:00:00z",
        "1500-01-01T00:00:00",
    ]
    df = files(spark, texts)
    assert values(df, parse_date(col("body"))) == list(map(basics.as_date, texts))
    assert values(df, format_time(parse_time(col("body")))) == [
        transcripts.as_text(basics.as_time(text)) for text in texts
    ]


def test_cast_integer_truncates_toward_zero_and_rejects_invalid_values(spark):
    numbers = [
        *odd_landing.TURNS,
        *odd_landing.BAD_TURNS,
        1e3,
        -0.5,
        str(2**63),
        "0" * 30 + "1",
    ]
    actual = values(
        with_parsed_document(files(spark, list(map(json.dumps, numbers))), "variant"),
        cast_integer(col("document")),
    )
    assert actual == list(map(transcripts.as_integer, numbers))


def test_templates_are_never_partially_rendered(spark):
    templates = ["{a}/{a}", "{a}/{b}", "plain", ""]
    expected = ["{b}$1/{b}$1", "{a}/{b}", "plain", ""]
    assert [render(template, a="{b}$1") for template in templates] == expected
    assert (
        values(files(spark, templates), render_column(col("body"), "a", lit("{b}$1")))
        == expected
    )
    assert values(
        files(spark, ["{b}"]),
        render_per_row("{a}/{b}", {"a": col("body"), "b": lit("2")}),
    ) == ["{b}/2"]
    assert render_per_row("{a}/{b}", {"a": col("body")}) is None


@pytest.mark.parametrize(
    "text", [None, "", "2026-02-30", "02/03/2026", "2026-03-02 00:00:00"]
)
def test_invalid_date_parameters_are_rejected(text):
    assert parse_date_parameter("2026-3-2") == date(2026, 3, 2)
    with pytest.raises(ParameterError):
        parse_date_parameter(text)
