"""Completeness and validity reports for the daily downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from switchboard.functions.keys import has_suffix
from switchboard.operators.frames import union_all
from switchboard.session import stage
from switchboard.sources.downloads import CONVERSATIONS, UNITS, Download, with_entries
from switchboard.workspace import Workspace

# Parsing any single field is enough to distinguish JSON objects from other entries.
_MINIMAL_ENTRY_FIELDS = ["id:boolean"]


def _build_daily_summary(workspace: Workspace, download: Download) -> DataFrame:
    parsed_ids = download.ids(download.day_files(workspace.landing), download.kinds)
    # Count files in the same aggregation that deduplicates ids, so that each file is parsed only once.
    distinct_ids = parsed_ids.groupBy(
        "file_date", "organization_id", "id_kind", "first_id", "second_id"
    ).agg(
        expr("count_if(opens_file and problem is null) as files_read"),
        expr("count_if(opens_file and problem is not null) as files_skipped"),
    )
    return distinct_ids.groupBy(
        col("file_date").alias("run_date"), "organization_id"
    ).agg(
        F.sum("files_read").alias("files_read"),
        F.sum("files_skipped").alias("files_skipped"),
        *(
            expr(f"count_if(id_kind = '{kind}' and first_id is not null) as {kind}s")
            for kind in download.kinds
        ),
    )


def download_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversation files read and skipped, and distinct ids of each kind, per day and organization."""
    return _build_daily_summary(Workspace(spark, data_dir), CONVERSATIONS)


def unit_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count management unit files read and skipped, and distinct ids of each kind, per day and organization."""
    return _build_daily_summary(Workspace(spark, data_dir), UNITS)


def _read_all_downloads(workspace: Workspace) -> DataFrame:
    return union_all(
        download.locate(workspace.landing.files(download.source)).withColumn(
            "source", lit(download.name)
        )
        for download in (CONVERSATIONS, UNITS)
    )


def landing_file_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every downloaded file in the landing zone by path and content, so that none is silently skipped.

    For directory-based sources, files that Spark would ignore because of their names are marked 'hidden'.
    """
    workspace = Workspace(spark, data_dir)
    unlisted_files = (
        download.locate(workspace.landing.unlisted_files(download.source)).withColumn(
            "source", lit(download.name)
        )
        for download in (CONVERSATIONS, UNITS)
    )
    files = union_all([_read_all_downloads(workspace), *unlisted_files])
    files = files.withColumn("body", expr("if(file_date is null, null, body)"))
    status = (
        when(~has_suffix(col("file_key"), ".json"), "not_json")
        .when(isnull("file_date"), "outside_layout")
        .when(~col("is_empty"), "hidden")
        .otherwise(coalesce("problem", lit("usable")))
    )
    return (
        with_entries(files, _MINIMAL_ENTRY_FIELDS)
        .withColumn("status", status)
        .selectExpr(
            "source",
            "file_key",
            "status",
            "organization_id",
            "file_date",
            "cast(array_size(entries) as bigint) as elements",
            "cast(array_size(array_compact(entries)) as bigint) as objects",
        )
    )


def landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each download is complete, partial, unusable or missing, per organization and day.

    A missing partition produces neither a payload nor an error, so only this report detects it.
    """
    files = _read_all_downloads(Workspace(spark, data_dir)).where(
        "file_date is not null"
    )
    partition_columns = ["source", "organization_id", "file_date"]
    partition_stats = (
        with_entries(files, _MINIMAL_ENTRY_FIELDS)
        .groupBy(*partition_columns)
        .agg(
            count_if(isnull("problem")).alias("usable_files"),
            count("problem").alias("skipped_files"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    partition_stats = stage(partition_stats)
    # Small enough to broadcast: one row per source, with at most one array element per day.
    source_dates = broadcast(
        partition_stats.groupBy("source").agg(collect_set("file_date").alias("days"))
    )
    organizations = partition_stats.select("source", "organization_id").distinct()
    expected = (
        organizations.join(source_dates, "source")
        .withColumn("file_date", explode("days"))
        .drop("days")
    )
    status = expr("""case when usable_files + skipped_files = 0 then 'missing'
                when usable_files = 0 then 'unusable'
                when skipped_files > 0 then 'partial'
                else 'complete' end""")
    date_window = Window.partitionBy("source", "organization_id").orderBy("file_date")
    usable_date = expr("if(usable_files > 0, file_date, null)")
    previous_usable_date = F.max(usable_date).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage = expected.join(partition_stats, partition_columns, "left").fillna(
        0, ["usable_files", "skipped_files"]
    )
    return coverage.withColumns(
        {"status": status, "previous_usable_date": previous_usable_date}
    )
