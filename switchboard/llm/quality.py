"""Document-level quality rules, and host-level filtering based on each host's failure rate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    count_if,
    expr,
    get,
    least,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
)

from switchboard.functions.json_values import with_columns_evaluated_once
from switchboard.llm.records import fingerprint, unwrap_columns, wrap_columns
from switchboard.llm.words import (
    WORD_PATTERN,
    let,
    sanitize_text,
    window_hashes,
    window_texts,
    extract_words,
)
from switchboard.operators.joins import LookupTable
from switchboard.session import stage, stage_with_metrics

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = ("base_failed", "kept", "rule_failed", "host_failure_rate")
_SYMBOL = "[#*$%&|<>]"
_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document outright; all rules count toward its host's failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    mean_word_length: tuple[int, int] = (3, 10)
    max_host_failure_rate: float = 0.5
    prior_documents: tuple[float, float] = (2.0, 100.0)
    """Lower and upper bounds on the prior's weight, as a pseudo-count of documents."""


PRODUCTION_RULES = QualityRules()


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Only texts with a duplicate n-gram hash need sorting."""

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return entry["window"].eqNullSafe(prev_ngram) | entry["window"].eqNullSafe(
                next_ngram
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, index: least(
                get(starts, index + 1) - start, lit(_REPEAT_WINDOW)
            ),
        )
        return aggregate(lengths, lit(0), lambda total, length: total + length)

    ngrams = window_texts(words, _REPEAT_WINDOW)
    hashes = window_hashes(words, _REPEAT_WINDOW)
    all_distinct = let(
        hashes, lambda values: size(array_distinct(values)) == size(values)
    )
    indexed_ngrams = transform(
        ngrams, lambda ngram, start: struct(ngram.alias("window"), start.alias("start"))
    )
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(indexed_ngrams), find_repeat_starts), count_covered_words)
    )


def _compute_quality_metrics(
    docs: DataFrame, host: Column, rules: QualityRules, *passthrough_columns: Column
) -> DataFrame:
    """Compute row-level metrics and rule failure flags for each document, retaining ``passthrough_columns``."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    split_docs = with_columns_evaluated_once(
        docs.select(
            *passthrough_columns, host.alias("host"), sanitize_text().alias("text")
        ),
        words=extract_words(text),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    counts = {
        "n_words": size(words),
        "word_chars": F.length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    doc_metrics = with_columns_evaluated_once(
        split_docs, **{name: count.cast("bigint") for name, count in counts.items()}
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    rule_failed = (
        base_failed
        | (100 * col("n_symbols") > rules.max_symbols_per_100_words * n_words)
        | (100 * col("n_dup_lines") > rules.max_dup_line_percent * col("n_lines"))
        | ~col("word_chars").between(
            *(bound * n_words for bound in rules.mean_word_length)
        )
    )
    return doc_metrics.withColumns(
        {"base_failed": base_failed, "rule_failed": rule_failed}
    ).drop("text", "words", "lines")


def estimate_prior_weight(
    mean: float, variance: float, mean_inverse_size: float, bounds: tuple[float, float]
) -> float:
    """Estimate the weight (alpha + beta) of a beta prior from the mean and variance of the host failure rates.

    Uses the method of moments, after subtracting the variance due to binomial sampling noise.
    """
    min_weight, max_weight = bounds
    between_host_variance = variance - mean * (1 - mean) * mean_inverse_size
    if between_host_variance <= 0 or mean_inverse_size >= 1:
        return max_weight
    return min(
        max(
            mean * (1 - mean) * (1 - mean_inverse_size) / between_host_variance - 1,
            min_weight,
        ),
        max_weight,
    )


def _compute_host_failure_rates(
    doc_metrics: DataFrame, rules: QualityRules
) -> DataFrame:
    grouped_by_host = doc_metrics.where("host is not null").groupBy("host")
    host_counts, mean, variance, mean_inverse_size = stage_with_metrics(
        grouped_by_host.agg(
            F.count("*").alias("documents"), count_if("rule_failed").alias("failures")
        ),
        expr("coalesce(avg(failures / documents), 0)"),
        expr("coalesce(var_pop(failures / documents), 0)"),
        expr("coalesce(avg(1 / documents), 1)"),
    )
    prior_weight = estimate_prior_weight(
        mean, variance, mean_inverse_size, rules.prior_documents
    )
    return host_counts.withColumn(
        "host_failure_rate",
        (col("failures") + mean * prior_weight) / (col("documents") + prior_weight),
    )


def _with_verdicts(doc_metrics: DataFrame, rules: QualityRules) -> DataFrame:
    doc_metrics = stage(doc_metrics)
    host_rates = LookupTable.of(
        _compute_host_failure_rates(doc_metrics, rules).select(
            "host", "host_failure_rate"
        )
    )
    host_failed = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    return host_rates.join_to(doc_metrics, ["host"], "left").withColumn(
        "kept", ~col("base_failed") & ~host_failed
    )


def host_report(
    docs: DataFrame, host: Column, rules: QualityRules = PRODUCTION_RULES
) -> DataFrame:
    """Return each ``host`` with its ``documents`` and ``failures`` counts and its smoothed ``host_failure_rate``."""
    return _compute_host_failure_rates(
        _compute_quality_metrics(docs, host, rules), rules
    )


def quality_report(
    docs: DataFrame, host: Column, rules: QualityRules = PRODUCTION_RULES
) -> DataFrame:
    """Return doc_id, ``METRIC_COLUMNS`` (computed on the full text) and ``VERDICT_COLUMNS`` for each input row.

    The share of a host's documents that fail any rule is shrunk toward a beta prior fitted to all hosts, so a few bad
    pages do not reject a host. A document is ``kept`` unless it fails a base rule or that rate exceeds the limit.

    A null text is treated as empty and is too short. Documents with a null host are evaluated individually and have no
    host rate. Duplicate rows each count, doc_id may be null or duplicated, and other columns are ignored.
    """
    return _with_verdicts(
        _compute_quality_metrics(docs, host, rules, col("doc_id")), rules
    ).select("doc_id", *METRIC_COLUMNS, *VERDICT_COLUMNS)


def filter_quality_documents(
    docs: DataFrame, host: Column, rules: QualityRules = PRODUCTION_RULES
) -> DataFrame:
    """Return the rows that ``quality_report`` marks as kept, with all columns unchanged."""
    content_hash = fingerprint(host, col("text"))
    verdicts = _with_verdicts(
        _compute_quality_metrics(docs, host, rules, content_hash.alias("content")),
        rules,
    )
    rejected = LookupTable.of(verdicts.where("not kept").select("content").distinct())
    return unwrap_columns(
        rejected.join_to(
            wrap_columns(docs, content=content_hash), ["content"], "left_anti"
        )
    )
