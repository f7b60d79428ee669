"""Text transformations: trimming, uppercasing, accent removal and hashing."""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    regexp_extract,
    sha2,
    substr,
    upper,
    when,
)
from pyspark.sql.types import StringType

BYTE_ORDER_MARK = "\ufeff"

# Regex character class ranges for Unicode whitespace and the information separators U+001C to U+001F.
WHITE_SPACE = r"\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Unicode assigns non-zero combining classes only in its first two planes.
_COMBINING_CODE_POINT_LIMIT = 0x20000


def null_string() -> Column:
    return lit(None).cast(StringType())


def strip_bom(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def trim(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace. Spark's built-in ``trim`` only strips spaces."""
    stripped = regexp_extract(text, f"(?s)[^{WHITE_SPACE}](?:.*[^{WHITE_SPACE}])?", 0)
    if isinstance(text, Column):
        return stripped
    # Fast path: a stored column is cheap to re-read, and nearly all values start and end with visible ASCII.
    is_trimmed = expr(
        f"ascii(`{text}`) between 33 and 126 and ascii(substr(`{text}`, -1)) between 33 and 126"
    )
    return when(is_trimmed, col(text)).otherwise(stripped)


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


@functools.lru_cache(maxsize=1)
def _get_remove_accents_udf(_context: SparkContext) -> Callable[[Column], Column]:
    """Return the accent removal UDF, cached per SparkContext because a UDF binds to the first context that uses it."""
    combining_marks = "".join(
        filter(unicodedata.combining, map(chr, range(_COMBINING_CODE_POINT_LIMIT)))
    )

    def strip_accents(texts: pa.Array) -> pa.Array:
        if pc.all(pc.string_is_ascii(texts), min_count=0).as_py():
            return texts
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFKD"), f"[{combining_marks}]+", ""
        )

    return arrow_udf(strip_accents, StringType())


def remove_accents(text: Column) -> Column:
    """Normalize to NFKD and drop combining marks. Uses Arrow because Spark has no Unicode normalization."""
    return _get_remove_accents_udf(SparkContext.getOrCreate())(text)


# Transformations available to data contracts.
TEXT_RULES = {"trim": trim, "uppercase": upper, "remove_accents": remove_accents}


def apply_rules(text: Column, rules: Iterable[str]) -> Column:
    for rule in rules:
        text = TEXT_RULES[rule](text)
    return text


def concat_sha256(*parts: Column | str, delimiter: str = "#") -> Column:
    """Return the hex SHA-256 of the parts joined by ``delimiter``. Nulls are treated as empty strings, not skipped."""
    empty = lit("")
    return sha2(concat_ws(delimiter, *(coalesce(part, empty) for part in parts)), 256)
