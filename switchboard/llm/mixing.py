"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, SIGCOMM 1989)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from switchboard.errors import ParameterError
from switchboard.functions.literals import literal, lookup
from switchboard.llm.records import KeyedRecords, assign_record_keys, unwrap_columns
from switchboard.llm.words import sanitize_text, extract_words
from switchboard.operators.joins import LookupTable
from switchboard.operators.ranking import add_running_totals
from switchboard.session import stage_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. Planning shuffles only keys and sizes; text is shuffled when ``documents`` runs."""

    _records: KeyedRecords
    _sources: LookupTable
    _schedule: DataFrame

    def documents(self, numbered: bool = False) -> DataFrame:
        """Return the documents in mix order, one row per use. ``numbered`` adds 0-based ``position`` and ``epoch``."""
        mixed_df = self._records.rows.join(
            self._schedule.hint("shuffle_hash"), "record"
        ).orderBy("position")
        return (
            unwrap_columns(mixed_df, "position", "epoch")
            if numbered
            else unwrap_columns(mixed_df)
        )

    def usage(self) -> DataFrame:
        """Return each input row's doc_id, size, source_size, source target, total size ``taken`` and source."""
        counts_df = self._schedule.groupBy("record").count()
        usage_df = self._sources.join_to(self._records.ledger, ["queue"]).join(
            counts_df, "record", "left"
        )
        return usage_df.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(count, 0) as taken",
            "queue.source",
        )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_by_source = {
            source: weight for source, weight in weights.items() if source is not None
        }
        source_weight = coalesce(
            lookup(weights_by_source, col("queue.source"), "double"), lit(0.0)
        )
        return sources.withColumn(
            "weight",
            when(col("queue.unnamed"), weights.get(None, 0)).otherwise(source_weight),
        )
    round_robin_weight = literal(list(weights), "array<double>")[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
    return (
        add_running_totals(sources, [], ["queue"], place=lit(1))
        .withColumn("weight", round_robin_weight)
        .drop("place")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing anything beyond a source's capacity (water-filling).

    Sources are exhausted in order of capacity per unit of weight. If all sources before a given one are exhausted,
    the rest get (budget - exhausted capacity) / (remaining weight) per unit of weight. The actual fill level is the
    maximum of these values.
    """
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    weighted_df, total_capacity = stage_with_metrics(
        sources, F.sum(when(weight > 0, capacity))
    )
    active_df = weighted_df.where(weight > 0).withColumn(
        "shortness", -capacity / weight
    )
    totals_df = add_running_totals(
        active_df, [], ["shortness", "queue"], open_supply=capacity, open_weight=weight
    )
    fill_level = totals_df.agg(
        F.max(
            (budget - (total_capacity or 0) + col("open_supply")) / col("open_weight")
        )
    ).first()[0]
    return weighted_df.select(
        "queue",
        "source_size",
        least(capacity, weight * (fill_level or 0.0)).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a stream of whole documents that keeps each ``source`` at its target proportion throughout.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a list assigned
    round-robin to the sources in code point order, null last. The total budget is ``budget_share`` times the corpus
    size, measured in words unless ``size`` is given. Each target is capped at ``max_epochs`` times its source's size.

    Each source is a queue of its documents, reshuffled every epoch and consumed until it reaches its target. A
    document's virtual finish time is its queue's cumulative size divided by the target. The stream is sorted by that
    time and truncated at the budget, so each source ends within one document of its target. Both running totals are
    range-partitioned, so even a very large source is summed across many tasks.

    A null source is treated as its own source. Documents of size 0, such as null and empty texts, are never selected.
    Duplicate rows are separate documents, doc_id may be null or non-unique, and ties go to the first source. Other
    columns are preserved. The result does not depend on input partitioning.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not values
        or not all(0 <= value < math.inf for value in [*values, budget_share])
        or max_epochs < 1
    ):
        raise ParameterError(
            "weights and budget_share must be finite and not negative, and max_epochs positive"
        )
    size = (
        F.size(extract_words(sanitize_text()))
        if size is None
        else greatest(size, lit(0))
    )
    queue_key = struct(
        col("source").isNull().alias("unnamed"), col("source").alias("source")
    )
    records = assign_record_keys(docs, size, doc_id=col("doc_id"), queue=queue_key)
    budget = budget_share * records.size
    source_sizes_df = records.ledger.groupBy("queue").agg(
        F.sum("size").alias("source_size")
    )
    sources = LookupTable.of(
        _with_targets(_with_weights(source_sizes_df, weights), budget, max_epochs)
    )

    candidates_df = (
        sources.join_to(records.ledger, ["queue"])
        .where("size > 0 and target > 0")
        .selectExpr(
            "record",
            "queue",
            "size",
            "target",
            f"explode(sequence(0, {max_epochs - 1})) as epoch",
        )
        .withColumn("draw", xxhash64(lit(seed), "epoch", "record"))
    )
    queued_df = add_running_totals(
        candidates_df, ["queue"], ["epoch", "draw", "record"], served=col("size")
    )
    finish_times_df = (
        queued_df.where("served - size < target")
        .selectExpr("*", "served / target as finish")
        .drop("target", "draw")
    )
    merged_df = add_running_totals(
        finish_times_df,
        [],
        ["finish", "queue", "served"],
        spent=col("size"),
        place=lit(1),
    )
    schedule_df = merged_df.where(col("spent") <= budget).selectExpr(
        "record", "epoch", "place - 1 as position"
    )
    return MixPlan(records, sources, schedule_df)
