"""Detect licenses in documents by matching templates on the Dice coefficient of their word bigrams."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    arrays_overlap,
    ceil,
    col,
    concat,
    element_at,
    exists,
    expr,
    flatten,
    get,
    greatest,
    instr,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from switchboard.errors import ParameterError
from switchboard.functions.json_values import with_columns_evaluated_once
from switchboard.functions.literals import literal
from switchboard.llm.license_texts import LEAD_INS, TEMPLATES
from switchboard.llm.records import unwrap_columns, wrap_columns
from switchboard.llm.words import let, sanitize_text, window_hashes
from switchboard.operators.frames import constant_frame

# Placeholder for the "v" in "v2" or "GPLv3", later expanded to the word "version".
_VERSION_MARKER = "\N{VERSICLE}"
# (pattern, replacement) pairs that unify equivalent spellings in lowercase text. Each must preserve length.
_NORMALIZATION_RULES = (
    (r"licenc", "licens"),
    (r"https:", "http: "),
    (r"v(?<=\bv|gplv)(?=\.? ?\d)", _VERSION_MARKER),
    (rf"\.(?<!{_VERSION_MARKER}\.)0\b", "  "),
)
_WORD = rf"(?:[\p{{L}}\p{{N}}]+|{_VERSION_MARKER})"
_WORD_SEPARATOR = rf"[^\p{{L}}\p{{N}}{_VERSION_MARKER}]*"
# Paragraph, line and sentence boundaries.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"(?<=[.!?])\s")
_TEMPLATE_TYPE = "array<struct<license:string, bigrams:array<bigint>, naming:array<bigint>, width:int, least:int, most:int>>"
_MATCHES_TYPE = (
    "array<struct<dice:double, size:int, license:string, is_whole:boolean, tightness:int, passage:string,"
    " shared:array<bigint>, start:int>>"
)
_FLOAT_TOLERANCE = 1e-9


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and normalize its spelling, preserving character offsets."""
    # The dotted capital I is the only letter that gets longer when lowercased.
    text = lower(replace(text, lit("İ"), lit("I")))
    for pattern, replacement in _NORMALIZATION_RULES:
        text = regexp_replace(text, pattern, replacement)
    return text


def _hash_bigrams(text: Column) -> Column:
    """Hash the text's word bigrams, ignoring case, punctuation, comment markers and line breaks."""
    expanded = replace(_normalize_text(text), lit(_VERSION_MARKER), lit(" version "))
    return window_hashes(regexp_extract_all(expanded, lit(r"[\p{L}\p{N}]+"), 0), 2)


def _compile_templates(
    spark: SparkSession, templates: Iterable[tuple[str, str]], threshold: float
) -> list[dict]:
    """Compute each template's bigrams and the size bounds a passage must meet to reach the Dice threshold.

    ``least`` and ``most`` bound the passage's distinct bigram count; ``least`` is also the minimum overlap with the
    template. ``width`` is the bigram count including duplicates, and ``naming`` excludes generic lead-in bigrams.
    """
    entries = [*sorted(set(templates)), *((None, text) for text in LEAD_INS)]
    texts_df = constant_frame(
        spark,
        ({"name": name, "text": text} for name, text in entries),
        "name string, text string",
    )
    hashed_rows = texts_df.select("name", _hash_bigrams(col("text"))).collect()
    lead_in_bigrams = {
        bigram for name, bigrams in hashed_rows if name is None for bigram in bigrams
    }
    ratio = threshold / (2 - threshold)
    return [
        {
            "license": name,
            "bigrams": sorted(bigram_set),
            "naming": sorted(bigram_set - lead_in_bigrams or bigram_set),
            "width": len(bigrams),
            "least": math.ceil(len(bigram_set) * ratio - _FLOAT_TOLERANCE),
            "most": math.floor(len(bigram_set) / ratio + _FLOAT_TOLERANCE),
        }
        for name, bigrams in hashed_rows
        if name is not None and (bigram_set := set(bigrams))
    ]


def _extract_passages(text: Column, known_bigrams: Column) -> Column:
    """Return the distinct passages: the full text, paragraphs, lines, sentences and runs of license-like lines."""

    def is_license_like(line: Column) -> Column:
        bigrams = array_distinct(_hash_bigrams(line))
        return let(
            bigrams, lambda x: 2 * size(array_intersect(known_bigrams, x)) >= size(x)
        )

    masked_lines = transform(
        split(text, "\n"),
        lambda line: when(is_license_like(line), line).otherwise("\0"),
    )
    runs = split(array_join(masked_lines, "\n"), "\0")
    return array_distinct(
        concat(
            array(text),
            *(split(text, pattern) for pattern in _PASSAGE_DELIMITERS),
            runs,
        )
    )


def _dice_coefficient(bigram_set: Column, template: Column) -> Column:
    intersection = array_intersect(bigram_set, template["bigrams"])
    return 2 * size(intersection) / (size(bigram_set) + size(template["bigrams"]))


def _build_match(
    passage: Column, bigram_set: Column, template: Column, is_whole: bool
) -> Column:
    """Build a match struct that sorts by Dice, then template size. Within a license, whole passages win ties."""
    return struct(
        _dice_coefficient(bigram_set, template).alias("dice"),
        size(template["bigrams"]).alias("size"),
        template["license"].alias("license"),
        lit(is_whole).alias("is_whole"),
        (-F.length(passage)).alias("tightness"),
        passage.alias("passage"),
        array_intersect(bigram_set, template["bigrams"]).alias("shared"),
    )


def _best_match(passage: Column, candidates: Column) -> Column:
    """Return the best match among the templates whose size bounds the passage satisfies."""

    def select_best(bigrams: Column) -> Column:
        eligible = F.filter(
            candidates,
            lambda template: size(bigrams).between(template["least"], template["most"]),
        )
        return array_max(
            transform(
                eligible,
                lambda template: _build_match(
                    passage, bigrams, template, is_whole=True
                ),
            )
        )

    return let(array_distinct(_hash_bigrams(passage)), select_best)


def _passage_matches(
    text: Column, known_bigrams: Column, candidates: Column, threshold: float
) -> Column:
    scored = transform(
        _extract_passages(text, known_bigrams),
        lambda passage: _best_match(passage, candidates),
    )
    matches = F.filter(scored, lambda match: match["dice"] >= threshold)
    return transform(
        matches,
        lambda match: match.withField("start", instr(text, match["passage"]) - 1),
    )


def _overlap_span_length(bigrams: Column, template: Column) -> Column:
    """Return the prefix length covering each distinct bigram shared with the template, to the end of that run."""

    def extend_to_run_end(position: Column) -> Column:
        remaining = F.slice(bigrams, position + 1, template["width"])
        is_shared = transform(
            remaining, lambda bigram: array_contains(template["bigrams"], bigram)
        )
        return (
            position
            + array_position(array_append(is_shared, False), False).cast("int")
            - 1
        )

    last_shared_bigram = element_at(array_intersect(bigrams, template["bigrams"]), -1)
    return let(
        array_position(bigrams, last_shared_bigram).cast("int"), extend_to_run_end
    )


def _window_matches(
    text: Column,
    bigrams: Column,
    positions: Column,
    candidates: Column,
    threshold: float,
) -> Column:
    """Find matches in the template-sized sliding windows of ``bigrams`` that start at ``positions``.

    Positions are 1-based, and the bigrams must be padded so that every window is full. Each window's passage is
    trimmed to the span that overlaps the template. Duplicate passages are dropped, keeping the first occurrence.
    """

    def match_template(template: Column, tokens: Column) -> Column:
        def get_window(pos: Column) -> Column:
            return F.slice(bigrams, pos, template["width"])

        def is_similar(pos: Column) -> Column:
            names_license = (
                size(array_intersect(get_window(pos), template["naming"])) > 0
            )
            return names_license & (
                let(
                    array_distinct(get_window(pos)),
                    lambda x: _dice_coefficient(x, template),
                )
                >= threshold
            )

        def trim_window(pos: Column) -> Column:
            def build_span(length: Column) -> Column:
                low = (
                    pos
                    + length
                    - _overlap_span_length(
                        reverse(F.slice(bigrams, pos, length)), template
                    )
                )
                return struct(
                    pos.alias("first"),
                    low.alias("low"),
                    (pos + length - 1).alias("high"),
                )

            return let(_overlap_span_length(get_window(pos), template), build_span)

        def text_before_last_word(span: Column) -> Column:
            return array_join(
                F.slice(tokens, span["low"], span["high"] - span["low"] + 1), ""
            )

        def hash_span(span: Column) -> Column:
            bigram_set = array_distinct(get_window(span["first"]))
            return xxhash64(
                text_before_last_word(span),
                get(bigrams, span["high"] - 1),
                size(bigram_set),
            )

        def span_to_match(span: Column) -> Column:
            start = F.length(text) - F.length(
                array_join(F.slice(tokens, span["low"], size(tokens)), "")
            )
            length = F.length(text_before_last_word(span)) + F.length(
                regexp_extract(get(tokens, span["high"]), _WORD, 0)
            )
            bigram_set = array_distinct(get_window(span["first"]))

            def build_match_at(offset: Column) -> Column:
                return _build_match(
                    text.substr(offset + 1, length),
                    bigram_set,
                    template,
                    is_whole=False,
                ).withField("start", offset)

            return let(start, build_match_at)

        def deduplicate(spans: Column) -> Column:
            def keep_first(hashes: Column) -> Column:
                first_positions = transform(
                    array_distinct(hashes), lambda x: array_position(hashes, x)
                )
                return transform(
                    first_positions, lambda pos: get(spans, pos.cast("int") - 1)
                )

            return let(transform(spans, hash_span), keep_first)

        return transform(
            let(transform(F.filter(positions, is_similar), trim_window), deduplicate),
            span_to_match,
        )

    words_with_separators = regexp_extract_all(
        _normalize_text(text), lit(_WORD + _WORD_SEPARATOR), 0
    )
    return let(
        words_with_separators,
        lambda tokens: flatten(
            transform(candidates, lambda x: match_template(x, tokens))
        ),
    )


def _best_per_license(matches: Column) -> Column:
    def select_best(license_id: Column) -> Column:
        return array_max(
            F.filter(matches, lambda match: match["license"] == license_id)
        )

    return sort_array(
        transform(array_distinct(matches["license"]), select_best), asc=False
    )


def _resolve_overlapping_matches(text: Column, matches: Column) -> Column:
    """Drop matches that overlap a higher-ranked match, then return the best finding for each license."""

    def overlaps(better: Column, match: Column) -> Column:
        """Check for shared bigrams and an occurrence of the better passage overlapping by 25% of the shorter one."""
        better_passage = better["passage"]
        passage = match["passage"]
        margin = F.length(better_passage) - ceil(
            least(F.length(better_passage), F.length(passage)) / 4
        ).cast("int")
        start = greatest(match["start"] - margin, lit(0))
        context = text.substr(
            start + 1, match["start"] + F.length(passage) + margin - start
        )
        return arrays_overlap(better["shared"], match["shared"]) & (
            better_passage.contains(passage) | context.contains(better_passage)
        )

    def append_if_no_overlap(acc: Column, match: Column) -> Column:
        has_overlap = exists(acc, lambda better: overlaps(better, match))
        return when(has_overlap, acc).otherwise(concat(acc, array(match)))

    def to_finding(match: Column) -> Column:
        fields = (match[name].alias(name) for name in ("license", "dice", "start"))
        return struct(*fields, F.length(match["passage"]).alias("length"))

    empty_matches = array().cast(_MATCHES_TYPE)
    best_matches = aggregate(
        sort_array(matches, asc=False),
        empty_matches,
        append_if_no_overlap,
        _best_per_license,
    )
    return transform(best_matches, to_finding)


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add each document's best-matching ``license``, its ``dice`` score, and all ``findings`` sorted best first.

    ``templates`` are (identifier, text) pairs. A finding is the passage most similar to a license, provided their
    word bigram sets have a Dice coefficient of at least ``threshold``. Its fields are license, dice, start (0-based)
    and length, the last two in code points. Ties go to the longer template, then to the greater identifier.

    Candidate passages are the full text, its paragraphs, lines, sentences and runs of lines, plus template-sized
    windows starting at every bigram that occurs in any template. A window must match more than a notice's lead-in,
    since "This work is licensed under the" does not identify a license.

    Size bounds prune in two stages without losing matches: a document is split into passages only if it shares
    enough bigrams with some template, and a passage is compared only with templates of similar size. All work is
    row-local, so there is no shuffle.

    Texts with no license, including null and empty ones, get a null license, a null dice and empty findings. Each row
    is scanned in full and independently. Input columns are preserved unless they share a name with an output column.
    """
    if not 0 < threshold <= 1:
        raise ParameterError("threshold must be above 0 and at most 1")
    compiled = _compile_templates(docs.sparkSession, templates, threshold)
    if not compiled:
        raise ParameterError("there is no template of two words or more")
    template_bigrams_sql = ", ".join(
        sorted(
            {f"{bigram}L" for template in compiled for bigram in template["bigrams"]}
        )
    )
    text = col("text")
    known_bigrams = col("known")
    candidates = col("candidates")

    def has_min_overlap(template: Column) -> Column:
        min_overlap = template["least"]
        return (size(known_bigrams) >= min_overlap) & (
            size(array_intersect(known_bigrams, template["bigrams"])) >= min_overlap
        )

    def match_windows(bigrams: Column) -> Column:
        starts = expr(
            f"array_remove(transform(bigrams, (each, n) -> if(each in ({template_bigrams_sql}), n + 1, 0)), 0)"
        )
        return let(
            starts,
            lambda positions: _window_matches(
                text, bigrams, positions, candidates, threshold
            ),
        )

    # Pad so that window positions past the end of the text count as non-matching bigrams.
    padding = sequence(
        lit(1).cast("bigint"), lit(max(template["width"] for template in compiled))
    )
    window_matches = let(concat("bigrams", padding), match_windows)
    matches = concat(
        _passage_matches(text, known_bigrams, candidates, threshold), window_matches
    )
    findings = when(
        size(candidates) > 0, _resolve_overlapping_matches(text, matches)
    ).otherwise(array())

    df = wrap_columns(docs, text=sanitize_text()).withColumn(
        "bigrams", _hash_bigrams(text)
    )
    df = with_columns_evaluated_once(
        df,
        known=expr(
            f"array_distinct(filter(bigrams, each -> each in ({template_bigrams_sql})))"
        ),
    )
    df = with_columns_evaluated_once(
        df, candidates=F.filter(literal(compiled, _TEMPLATE_TYPE), has_min_overlap)
    )
    df = with_columns_evaluated_once(df, findings=findings)
    best = get("findings", 0)
    return unwrap_columns(
        df.withColumns({"license": best["license"], "dice": best["dice"]}),
        "license",
        "dice",
        "findings",
    )
