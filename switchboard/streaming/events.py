"""Streaming jobs for the real-time feed. Results are independent of arrival order, batching and restarts.

Each job processes the available data and returns its table, or keeps running if ``every`` sets a trigger interval.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from switchboard.functions.keys import event_file_key
from switchboard.operators.frames import split_ids_and_errors, union_all
from switchboard.sinks.merge_table import MergeTable
from switchboard.sources.event_batches import known_pairs
from switchboard.sources.events import PAIR, organization_events, parse_events
from switchboard.sources.landing import EVENT_BATCHES, EVENT_FILES
from switchboard.sources.run_events import (
    RUN_EVENT_SCHEMA,
    RUN_EVENTS,
    parse_runs,
    requested_events,
)
from switchboard.streaming.runner import (
    append_stream,
    deduplicate_within_partitions,
    quarantine,
    run_stream,
)
from switchboard.workspace import Workspace

LATENESS_THRESHOLD = "interval 60 minutes"

_PAIR_SCHEMA = "organization_id string, conversation_id string, communication_id string"
_EVENT_KEY_COLUMNS = ["organization_id", "event_id"]
_NOTIFICATION_COLUMNS = ["landed_at", "conversation_id", "communication_id"]
_COUNT_COLUMNS = ("events", "without_pair", "late_events")


def stream_event_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each ID pair to ``event_pairs`` once per organization, when its first notification lands.

    Notifications without a pair are written to the table's ``outcome=quarantined`` partition, with the reason.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    notifications_df = organization_events(
        workspace.landing.file_stream(EVENT_FILES)
    ).selectExpr(
        *PAIR, "if(problem is null, null, file_key) as file_key", "problem as reason"
    )
    deduped_df = (
        deduplicate_within_partitions(notifications_df)
        .dropDuplicates()
        .selectExpr("*", "if(reason is null, 'paired', 'quarantined') as outcome")
    )
    return (
        append_stream(workspace, "event_pairs", deduped_df, ["outcome"], every)
        .where("outcome = 'paired'")
        .select(*PAIR)
    )


def _merge_deliveries(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR).agg(
        F.sum("deliveries").alias("deliveries"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def stream_batch_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the distinct ID pairs from event batches, with their delivery counts and first and last landing times."""
    workspace = Workspace(spark, data_dir, output_dir)
    schema = f"{_PAIR_SCHEMA}, deliveries bigint, first_landed_at timestamp, last_landed_at timestamp"
    table = MergeTable(
        spark, workspace.path("batch_pairs"), schema, PAIR, _merge_deliveries
    )
    quarantine_table = quarantine(workspace, "batch_pairs")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        pairs_df, errors_df = split_ids_and_errors(
            batch_df,
            ["file_key", "landed_at", "organization_id", "first_id", "second_id"],
        )
        deliveries_df = pairs_df.selectExpr(
            "organization_id",
            "first_id as conversation_id",
            "second_id as communication_id",
            "1L as deliveries",
            "landed_at as first_landed_at",
            "landed_at as last_landed_at",
        )
        workspace.write(
            partial(table.upsert, deliveries_df, batch_id),
            partial(quarantine_table.upsert, errors_df, batch_id),
        )

    stream_df = known_pairs(workspace.landing.file_stream(EVENT_BATCHES), workspace.api)
    run_stream(
        workspace,
        "batch_pairs",
        stream_df.writeStream.foreachBatch(upsert_batch),
        every,
    )
    return table.read()


def _merge_requests(rows: DataFrame) -> DataFrame:
    """Merge each event's earliest request with the notification from its single file, if that file has landed."""
    return rows.groupBy(*_EVENT_KEY_COLUMNS).agg(
        *(F.min(name).alias(name) for name in ("requested_at", *_NOTIFICATION_COLUMNS))
    )


def stream_event_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join requested event IDs to their files as they land. Either side may arrive first, with unbounded delay.

    Each event enters the join state once, no matter how many runs request it. Request timestamps are upserted
    directly into ``requested_events``, where rows without a pair are still waiting for their files.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    runs_df = parse_runs(
        workspace.landing.table_stream(RUN_EVENTS, RUN_EVENT_SCHEMA), workspace.api
    )
    requests_df = (
        requested_events(runs_df, workspace.api)
        .where("first_id is not null")
        .selectExpr(
            "organization_id", "first_id as event_id", "received_at as requested_at"
        )
    )
    file_key = event_file_key(col("organization_id"), col("event_id"))
    keys_df = (
        deduplicate_within_partitions(requests_df.select(*_EVENT_KEY_COLUMNS))
        .dropDuplicates()
        .withColumn("file_key", file_key)
    )
    notifications_df = parse_events(workspace.landing.file_stream(EVENT_FILES)).where(
        "problem is null"
    )
    matched_df = keys_df.join(
        notifications_df.select("file_key", *_NOTIFICATION_COLUMNS), "file_key"
    ).drop("file_key")
    updates_df = union_all([requests_df, matched_df])
    table = MergeTable(
        spark,
        workspace.path("requested_events"),
        updates_df.schema,
        _EVENT_KEY_COLUMNS,
        _merge_requests,
    )
    run_stream(
        workspace,
        "requested_events",
        updates_df.writeStream.foreachBatch(table.upsert),
        every,
    )
    return (
        table.read()
        .where("landed_at is not null")
        .selectExpr(
            "organization_id",
            "event_id",
            "conversation_id",
            "communication_id",
            "requested_at",
            "greatest(requested_at, landed_at) as ready_at",
            "landed_at > requested_at as waited",
        )
    )


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("organization_id", "hour_start").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def stream_event_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts of total, invalid and late notifications by event-time hour, however late they arrive.

    Each micro-batch adds its counts to the table exactly once, so the query itself is stateless.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    counts_df = (
        organization_events(workspace.landing.file_stream(EVENT_FILES))
        .selectExpr(
            "*", "coalesce(timestamp_millis(event_time_ms), landed_at) as happened_at"
        )
        .selectExpr(
            "organization_id",
            "date_trunc('hour', happened_at) as hour_start",
            "1L as events",
            "if(problem is null, 0L, 1L) as without_pair",
            f"if(landed_at > happened_at + {LATENESS_THRESHOLD}, 1L, 0L) as late_events",
        )
    )
    table = MergeTable(
        spark,
        workspace.path("hourly_event_counts"),
        counts_df.schema,
        ["hour_start"],
        _sum_hourly_counts,
    )
    run_stream(
        workspace,
        "hourly_event_counts",
        counts_df.writeStream.foreachBatch(table.upsert),
        every,
    )
    return table.read()
