"""Jobs for manually created CSV exports of conversation ids. Each export is processed as one run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, min_by, when

from switchboard.config.api import Flow
from switchboard.functions.keys import run_date_of_file
from switchboard.operators.joins import LookupTable, salted_join
from switchboard.operators.payloads import with_flow_tags, id_lists, payload_location
from switchboard.operators.queues import first_queues
from switchboard.operators.ranking import add_row_numbers
from switchboard.operators.use_cases import (
    DESTINATION,
    destination_conflicts,
    place_ids,
    settled_ids,
    use_case_folder,
    use_case_name,
)
from switchboard.session import stage
from switchboard.sinks.payloads import DeliveryMode, publish_payloads
from switchboard.sources.csv_exports import export_ids, export_rows
from switchboard.sources.landing import CALL_SEGMENTS, CSV_EXPORTS, QUEUE_CATALOG
from switchboard.workspace import Workspace

TRANSCRIPT_EXPORTS = "exports/transcripts/"
RECORDING_EXPORTS = "exports/recordings/"

_CONVERSATION_KEY_COLUMNS = ["run_key", "organization_id", "first_id"]


def _read_id_rows(
    workspace: Workspace, is_paired: Column, prefix: str = ""
) -> DataFrame:
    files_df = workspace.landing.files(CSV_EXPORTS).where(
        col("file_key").startswith(prefix)
    )
    runs_df = files_df.withColumns(
        {"run_key": col("file_key"), "run_date": run_date_of_file()}
    )
    return export_ids(export_rows(runs_df), is_paired)


def _read_use_case_rows(workspace: Workspace) -> DataFrame:
    return _read_id_rows(workspace, lit(False)).where("caso_uso_nombre is not null")


def _count_rows_per_id(df: DataFrame) -> DataFrame:
    """Return each export's distinct ids with their ``row_count``. Skipped rows are counted under the null id."""
    return df.groupBy(
        *_CONVERSATION_KEY_COLUMNS, "second_id", "run_date", "problem"
    ).agg(count("row_no").alias("row_count"))


def _summarize_exports(id_counts_df: DataFrame, **extra_count_exprs: str) -> DataFrame:
    count_exprs = {
        "skipped_rows": "sum(if(first_id is null, row_count, 0))",
        "ids": "count(first_id)",
        "organizations": "count(distinct organization_id)",
        **extra_count_exprs,
    }
    totals_df = id_counts_df.groupBy("run_key").agg(
        F.expr(
            "if(sum(row_count) = 0, 'empty', coalesce(max(problem), 'ok')) as status"
        ),
        F.sum("row_count").alias("total_rows"),
        *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
    )
    return totals_df.selectExpr(
        "run_key as file_key",
        "status",
        "total_rows",
        *(f"if(status = 'ok', {name}, null) as {name}" for name in count_exprs),
    )


def _get_requested_ids(id_counts_df: DataFrame, flow: Flow) -> DataFrame:
    ids_df = id_counts_df.where("first_id is not null").withColumns(
        {"id_kind": lit(flow.id_kind), "second_first": lit(True)}
    )
    return with_flow_tags(ids_df, [flow])


def csv_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exports of any layout and quoting into one table of string values, preserving each file's row order."""
    rows_df = export_rows(Workspace(spark, data_dir).landing.files(CSV_EXPORTS))
    return rows_df.where("row_no is not null").drop("landed_at")


def csv_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's header, and count its rows, skipped rows, ids and organizations."""
    return _summarize_exports(
        _count_rows_per_id(
            _read_id_rows(
                Workspace(spark, data_dir),
                col("file_key").startswith(TRANSCRIPT_EXPORTS),
            )
        )
    )


def csv_transcripts_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish payloads for the id pairs in each transcripts export, and return the pairs with their payload position."""
    workspace = Workspace(spark, data_dir, output_dir)
    (flow,) = workspace.api.select("transcripts", "transcript_session")
    id_counts_df = stage(
        _count_rows_per_id(_read_id_rows(workspace, lit(True), TRANSCRIPT_EXPORTS))
    )
    ids_df = _get_requested_ids(id_counts_df, flow)
    publish_payloads(
        workspace,
        ids_df,
        DeliveryMode.TABLE,
        export_summary=_summarize_exports(id_counts_df),
    )
    numbered_df = add_row_numbers(
        ids_df, ["run_key", "organization_id"], ["second_id", "first_id"]
    )
    return numbered_df.withColumn("served", workspace.api.is_served()).selectExpr(
        "run_key as file_key",
        "organization_id",
        "first_id as conversation_id",
        "second_id as communication_id",
        "position",
        "served",
    )


def csv_recordings_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish recording payloads for each export without use cases, and return each organization's id list."""
    workspace = Workspace(spark, data_dir, output_dir)
    (flow,) = workspace.api.select("recordings", "recording")
    id_counts_df = stage(
        _count_rows_per_id(
            _read_id_rows(workspace, lit(False), RECORDING_EXPORTS).where(
                "caso_uso_nombre is null"
            )
        )
    )
    ids_df = _get_requested_ids(id_counts_df, flow)
    publish_payloads(
        workspace,
        ids_df,
        DeliveryMode.TABLE,
        export_summary=_summarize_exports(id_counts_df),
    )
    return id_lists(ids_df, workspace.api).withColumnRenamed("run_key", "file_key")


def csv_use_case_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one recording payload per organization and use case for each export with use cases.

    A conversation is assigned to the use case of its first row. If a use case has conflicting
    destinations, the entire export is rejected and reported.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    (flow,) = workspace.api.select("recordings", "recording")
    assignments_df = stage(
        place_ids(_read_use_case_rows(workspace), "row_no", "run_date", "problem")
    )
    conflicts = LookupTable.of(destination_conflicts(assignments_df))
    ids_df = _get_requested_ids(
        settled_ids(assignments_df, conflicts), flow
    ).withColumn("folder", use_case_folder("caso_uso_nombre"))
    summary_df = _summarize_exports(
        assignments_df,
        ids="count_if(kept and first_id is not null)",
        dropped_rows="sum(if(kept or first_id is null, 0, row_count))",
    )
    publish_payloads(
        workspace,
        ids_df,
        DeliveryMode.TABLE,
        use_case_export_summary=summary_df,
        export_conflicts=conflicts.rows,
    )
    location = when(
        workspace.api.is_served(),
        payload_location(lit(flow.tag), "organization_id", "folder"),
    )
    return ids_df.withColumn("payload_location", location).selectExpr(
        "run_key as file_key",
        "organization_id",
        "first_id as conversation_id",
        "caso_uso_nombre",
        *DESTINATION,
        "payload_location",
    )


def use_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the conflicting destinations per export and use case. Any conflict fails that export's run."""
    conflicts_df = destination_conflicts(
        place_ids(_read_use_case_rows(Workspace(spark, data_dir)), "row_no")
    )
    return conflicts_df.withColumnsRenamed(
        {"run_key": "file_key", "first_seen": "first_row_no"}
    )


def _get_first_use_cases(df: DataFrame) -> DataFrame:
    return df.groupBy(*_CONVERSATION_KEY_COLUMNS).agg(
        min_by("caso_uso_nombre", "row_no").alias("kept_use_case"),
        F.min("row_no").alias("kept_row_no"),
    )


def use_case_displaced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export rows that are dropped because their conversation already has another use case."""
    valid_df = _read_use_case_rows(Workspace(spark, data_dir)).where(
        "first_id is not null"
    )
    rows_df = stage(
        valid_df.select(*_CONVERSATION_KEY_COLUMNS, "row_no", "caso_uso_nombre")
    )
    joined_df = salted_join(
        rows_df, _get_first_use_cases(rows_df), _CONVERSATION_KEY_COLUMNS
    )
    return joined_df.where("caso_uso_nombre != kept_use_case").selectExpr(
        "run_key as file_key",
        "row_no",
        "organization_id",
        "first_id as conversation_id",
        "caso_uso_nombre as dropped_use_case",
        "kept_use_case",
        "kept_row_no",
    )


def export_use_case_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each exported conversation's use case with that of its first recording queue."""
    workspace = Workspace(spark, data_dir)
    first_use_cases_df = _get_first_use_cases(
        _read_use_case_rows(workspace).where("first_id is not null")
    )
    exported_df = stage(first_use_cases_df).withColumn(
        "conversacion_id", lower("first_id")
    )
    queues_df = first_queues(
        workspace.landing.table(CALL_SEGMENTS),
        workspace.landing.table(QUEUE_CATALOG),
        wanted=exported_df,
    )
    catalog_use_cases_df = queues_df.select(
        "conversacion_id", use_case_name("caso_uso_nombre").alias("catalog_use_case")
    )
    return salted_join(
        exported_df, catalog_use_cases_df, ["conversacion_id"], "left"
    ).selectExpr(
        "run_key as file_key",
        "organization_id",
        "first_id as conversation_id",
        "kept_use_case as export_use_case",
        "catalog_use_case",
        """case when catalog_use_case is null then 'no_queue'
                when catalog_use_case = kept_use_case then 'same'
                else 'different' end as verdict""",
    )
