"""Jobs that route run events and build payloads for runs with explicit id lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from switchboard.config.api import ApiConfig
from switchboard.functions.times import parse_time_parameter
from switchboard.operators.frames import split_ids_and_errors, union_all
from switchboard.operators.joins import LookupTable, salted_join
from switchboard.operators.payloads import Payloads
from switchboard.session import stage
from switchboard.sinks.payload_store import PayloadStore
from switchboard.sinks.payloads import DeliveryMode, publish_payloads
from switchboard.sources.id_lists import ITEM, id_list_items, listed_items
from switchboard.sources.landing import REQUEST_FILES
from switchboard.sources.run_events import (
    accepted,
    file_failures,
    inline_runs,
    read_runs,
    rejections,
    select_readers,
    with_direct_tags,
)
from switchboard.workspace import Workspace

_RUN_COLUMNS = ["run_id", "run_date", "tags"]


def run_event_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each run event and resolve its flows, id source and date. Rejected runs are stored with the reason."""
    workspace = Workspace(spark, data_dir, output_dir)
    routing_exprs = {
        "tags": "array_join(tags, ',')",
        "source": "source",
        "run_date": "run_date",
    }
    routes_df = stage(
        read_runs(workspace.landing, workspace.api).selectExpr(
            "run_id",
            "status",
            *(
                f"if(status = 'accepted', {expr}, null) as {name}"
                for name, expr in routing_exprs.items()
            ),
        )
    )
    workspace.report("rejected_runs", rejections(routes_df))
    return routes_df


def run_source_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a reader for each run and id kind. A run is rejected if any of its id kinds has no reader."""
    workspace = Workspace(spark, data_dir)
    readers_df = select_readers(
        read_runs(workspace.landing, workspace.api), workspace.api
    )
    is_rejected = F.max(col("reader") == "rejected").over(Window.partitionBy("run_id"))
    return readers_df.select(
        "run_id", "id_kind", "reader", is_rejected.alias("run_rejected")
    )


def _to_requested_ids(items_df: DataFrame) -> DataFrame:
    """Convert listed items to requested ids for every flow of their run, regardless of the flow's id kind."""
    return items_df.selectExpr(
        "*", "run_id as run_key", "'listed' as id_kind", "true as second_first"
    )


def _extract_inline_ids(
    runs_df: DataFrame, api: ApiConfig
) -> tuple[DataFrame, DataFrame]:
    id_lists_df = with_direct_tags(runs_df, api).select(*_RUN_COLUMNS, "organizations")
    items_df, invalid_df = split_ids_and_errors(
        listed_items(id_lists_df), [*_RUN_COLUMNS, *ITEM], "run_id"
    )
    return _to_requested_ids(items_df), invalid_df


def inline_ids_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build payloads for runs whose ids are listed inline in the run event."""
    workspace = Workspace(spark, data_dir, output_dir)
    runs_df = stage(read_runs(workspace.landing, workspace.api))
    ids_df, invalid_df = _extract_inline_ids(inline_runs(runs_df), workspace.api)
    publish_payloads(
        workspace,
        ids_df,
        DeliveryMode.TABLE,
        rejected_runs=rejections(runs_df).unionByName(invalid_df),
    )
    items_df = ids_df.select(
        *_RUN_COLUMNS, "organization_id", "first_id", "second_id"
    ).distinct()
    return items_df.withColumn("served", workspace.api.is_served()).selectExpr(
        "run_id",
        "explode(tags) as tag",
        "organization_id",
        "first_id",
        "second_id",
        "run_date",
        "served",
    )


def id_list_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build payloads for runs that reference an id list file. Each file is parsed once for all of its runs."""
    workspace = Workspace(spark, data_dir, output_dir)
    runs_df = stage(read_runs(workspace.landing, workspace.api).drop("organizations"))
    file_runs_df = with_direct_tags(accepted(runs_df, "file"), workspace.api).select(
        *_RUN_COLUMNS, "file_key"
    )
    files_df = workspace.landing.named_files(
        REQUEST_FILES, LookupTable.of(file_runs_df.select("file_key"))
    )
    items_df, invalid_df = split_ids_and_errors(
        id_list_items(files_df), ["file_key", *ITEM]
    )
    rejected_df = union_all(
        [
            rejections(runs_df),
            file_failures(file_runs_df, files_df, invalid_df).select(
                "run_id", "reason"
            ),
        ]
    )
    publish_payloads(
        workspace,
        _to_requested_ids(stage(salted_join(file_runs_df, items_df, ["file_key"]))),
        DeliveryMode.TABLE,
        rejected_runs=rejected_df,
    )
    id_counts_df = items_df.groupBy("file_key", "organization_id").agg(
        count("*").alias("id_count")
    )
    runs_with_counts_df = salted_join(file_runs_df, id_counts_df, ["file_key"])
    return runs_with_counts_df.withColumn(
        "served", workspace.api.is_served()
    ).selectExpr(
        "run_id",
        "explode(tags) as tag",
        "organization_id",
        "file_key",
        "id_count",
        "served",
    )


def payload_store_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Upsert inline runs (received before ``until``, if given) into the payload store and return its contents.

    The upsert is idempotent: each location keeps its latest run, regardless of how runs are batched or replayed.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    store = PayloadStore(workspace)
    runs_df = inline_runs(read_runs(workspace.landing, workspace.api))
    if until is not None:
        runs_df = runs_df.where(col("received_at") < parse_time_parameter(until))
    runs_df = store.unapplied(
        stage(
            runs_df.selectExpr(
                *_RUN_COLUMNS,
                "organizations",
                "run_id as run_key",
                "received_at as run_time",
            )
        )
    )
    ids_df, invalid_df = _extract_inline_ids(runs_df, workspace.api)
    workspace.write(
        lambda: store.apply(Payloads.of(ids_df, workspace.api), runs_df),
        rejected_runs=invalid_df,
    )
    return store.payloads().selectExpr(
        "tag",
        "organization_id",
        "payload_location",
        "run_id",
        "run_time as received_at",
        "id_count",
        "writes",
    )
