"""Jobs for the real-time feed, whose events arrive both as individual files and in batch files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from switchboard.functions.json_values import as_string
from switchboard.functions.keys import run_date_of_file
from switchboard.operators.frames import split_ids_and_errors
from switchboard.operators.payloads import with_flow_tags
from switchboard.operators.ranking import add_row_numbers
from switchboard.session import stage
from switchboard.sinks.payloads import DeliveryMode, publish_payloads
from switchboard.sources.event_batches import delivered_pairs, known_pairs, with_records
from switchboard.sources.events import look_up_events, organization_events
from switchboard.sources.landing import EVENT_BATCHES, EVENT_FILES
from switchboard.sources.run_events import EVENT_KIND, read_runs, requested_events
from switchboard.workspace import Workspace

EVENT_FLOW = "transcript_events"
# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _look_up_events(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Return each inline run's distinct event ids with their id pair or error, and the runs with an invalid id list."""
    items_df = requested_events(
        read_runs(workspace.landing, workspace.api), workspace.api
    )
    requests_df, rejected_df = split_ids_and_errors(
        items_df,
        ["run_id", "run_date", "tags", "organization_id", "first_id"],
        "run_id",
    )
    return (
        look_up_events(
            requests_df.withColumnRenamed("first_id", "event_id"),
            workspace.landing.files(EVENT_FILES),
        ),
        rejected_df,
    )


def _filter_unresolved_events(events_df: DataFrame) -> DataFrame:
    return events_df.where("problem is not null").selectExpr(
        "run_id", "organization_id", "event_id", "file_key", "problem as reason"
    )


def event_lookup_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each run's event ids to (conversation, communication) id pairs and publish transcript payloads.

    Pairs are not deduplicated: two events with the same pair produce two requests.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    workspace.api.select(EVENT_FLOW, EVENT_KIND)
    events_df, rejected_df = _look_up_events(workspace)
    events_df = stage(events_df)
    resolved_df = events_df.where("problem is null")
    ids_df = resolved_df.selectExpr(
        "*",
        "run_id as run_key",
        f"'{EVENT_KIND}' as id_kind",
        "conversation_id as first_id",
        "communication_id as second_id",
    )
    publish_payloads(
        workspace,
        ids_df,
        DeliveryMode.TABLE,
        skipped_events=_filter_unresolved_events(events_df),
        rejected_runs=rejected_df,
    )
    is_served = workspace.api.is_served().alias("served")
    return resolved_df.select(
        "run_id",
        "organization_id",
        "event_id",
        "conversation_id",
        "communication_id",
        is_served,
    )


def skipped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested event ids that produce no transcript request, with the reason."""
    events_df, _ = _look_up_events(Workspace(spark, data_dir))
    return _filter_unresolved_events(events_df)


def event_lookup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requested events, resolved events, missing event files and distinct id pairs per run and organization."""
    events_df, _ = _look_up_events(Workspace(spark, data_dir))
    return events_df.groupBy("run_id", "organization_id").agg(
        count("*").alias("requested"),
        F.expr("count_if(problem is null) as resolved"),
        F.expr("count_if(problem = 'no_file') as without_file"),
        count_distinct("conversation_id", "communication_id").alias("pairs"),
    )


def event_batch_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish transcript payloads for the id pairs in each batch file, grouped by local organization id."""
    workspace = Workspace(spark, data_dir, output_dir)
    flows = workspace.api.select(EVENT_FLOW, EVENT_KIND)
    delivered_df = known_pairs(workspace.landing.files(EVENT_BATCHES), workspace.api)
    pairs_df, errors_df = split_ids_and_errors(
        delivered_df,
        ["file_key", "landed_at", "organization_id", "first_id", "second_id"],
    )
    run_columns = {
        "run_key": col("file_key"),
        "run_date": run_date_of_file(),
        "id_kind": lit(EVENT_KIND),
        "second_first": lit(True),
    }
    publish_payloads(
        workspace,
        with_flow_tags(pairs_df.withColumns(run_columns), flows),
        DeliveryMode.TABLE,
        delivery_problems=errors_df,
    )
    numbered_df = add_row_numbers(
        pairs_df, ["file_key", "organization_id"], ["second_id", "first_id"]
    )
    return numbered_df.withColumn("served", workspace.api.is_served()).selectExpr(
        "file_key",
        "organization_id",
        "first_id as conversation_id",
        "second_id as communication_id",
        "position",
        "served",
    )


def event_batch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode batch files into records and count each record's organization and id entries."""
    files_df = with_records(Workspace(spark, data_dir).landing.files(EVENT_BATCHES))
    records_df = files_df.selectExpr(
        "file_key", "posexplode(records) as (index, record)"
    )
    return records_df.withColumn("tag", as_string(col("record.tag"))).selectExpr(
        "file_key",
        "index + 1L as record_no",
        "record is not null as is_object",
        "tag",
        "coalesce(array_size(record.organizations), 0L) as organization_entries",
        "coalesce(array_size(flatten(array_compact(record.organizations.ids))), 0L) as id_entries",
    )


def event_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch file's status, its record, pair and organization counts, and its unknown organizations."""
    workspace = Workspace(spark, data_dir)
    delivered_df = delivered_pairs(
        workspace.landing.files(EVENT_BATCHES), workspace.api
    )
    has_required_ids = isnotnull("organization_id") & isnotnull("first_id")
    # The collected sets are bounded: each group comes from one file, which already fit in a single row.
    files_df = delivered_df.groupBy("file_key", "problem", "record_count").agg(
        collect_set(
            when(has_required_ids, struct("organization_id", "first_id", "second_id"))
        ).alias("pairs"),
        collect_set("unknown_organization").alias("unknown"),
    )
    summary_exprs = {
        "records": "record_count",
        "pairs": "cast(size(pairs) as bigint)",
        "organizations": "cast(size(array_distinct(pairs.organization_id)) as bigint)",
        "unknown_organizations": "sort_array(unknown)",
    }
    return files_df.selectExpr(
        "file_key",
        "coalesce(problem, 'ok') as status",
        *(
            f"if(problem is null, {expr}, null) as {name}"
            for name, expr in summary_exprs.items()
        ),
    )


def unknown_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the platform organization ids that have no alias, and count the requests dropped as a result."""
    workspace = Workspace(spark, data_dir)
    delivered_df = delivered_pairs(
        workspace.landing.files(EVENT_BATCHES), workspace.api
    )
    unmapped_df = delivered_df.where("unknown_organization is not null")
    return unmapped_df.groupBy(
        col("unknown_organization").alias("source_organization_id")
    ).agg(
        count_if("opens_entry").alias("entries"),
        count_distinct("file_key").alias("files"),
        count_distinct("first_id", "second_id").alias("lost_pairs"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def event_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of event ingestion delay, per organization and overall ('all')."""
    events_df = organization_events(
        Workspace(spark, data_dir).landing.files(EVENT_FILES)
    )
    delays_df = events_df.selectExpr(
        "organization_id", "unix_millis(landed_at) - event_time_ms as delay"
    )
    summary_df = delays_df.rollup("organization_id").agg(
        count("delay").alias("events"),
        F.max("delay").alias("max_delay_ms"),
        percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return summary_df.where("events > 0").selectExpr(
        "coalesce(organization_id, 'all') as organization_id",
        "events",
        "max_delay_ms",
        "quantiles[0] as p50_ms",
        "quantiles[1] as p95_ms",
        "quantiles[2] as p99_ms",
    )
