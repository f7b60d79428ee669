"""Jobs that report organizations with ids but no server entry, and retry them once a server is configured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from switchboard.config.api import ALL_TAGS, ApiConfig
from switchboard.errors import ParameterError
from switchboard.functions.json_values import with_parsed_document
from switchboard.operators.frames import union_all
from switchboard.operators.joins import LookupTable
from switchboard.operators.payloads import Payloads, with_flow_tags, unserved_error
from switchboard.plans.download_payloads import read_daily_ids
from switchboard.session import stage, stage_with_metrics
from switchboard.sinks.payloads import (
    PAYLOADS_FOLDER,
    DeliveryMode,
    write_payloads,
    publish_payloads,
)
from switchboard.sources.downloads import CONVERSATIONS
from switchboard.sources.id_lists import listed_items
from switchboard.sources.landing import FileSource, LandingZone
from switchboard.storage import escape_glob
from switchboard.workspace import Workspace

_DAILY_KEY_COLUMNS = ["run_date", "organization_id"]
_PAYLOAD_SCHEMA = """struct<date:date, organization_id:string, caso_uso_nombre:string, failed_id_kinds:array<string>,
    failed_organizations:variant>"""


def failed_organizations_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Write and return a report of the ids that a daily run of all flows could not serve, so that none are lost."""
    workspace = Workspace(spark, data_dir, output_dir)
    ids, _ = read_daily_ids(
        workspace, CONVERSATIONS, ALL_TAGS, day, only=~workspace.api.is_served()
    )
    id_counts = LookupTable.of(
        ids.groupBy(*_DAILY_KEY_COLUMNS).agg(count("*").alias("id_count"))
    )
    failed_ids = id_counts.join_to(ids, _DAILY_KEY_COLUMNS).withColumn(
        "error", unserved_error()
    )
    return workspace.report(
        "failed_ids",
        failed_ids.selectExpr(
            *_DAILY_KEY_COLUMNS,
            "id_kind",
            "first_id as item_id",
            "second_id as communication_id",
            "error",
            "id_count",
        ),
    )


def _read_stored_payloads(workspace: Workspace, folder: str) -> DataFrame:
    source = FileSource("payload_files", (f"{PAYLOADS_FOLDER}/{folder}",))
    files = with_parsed_document(
        LandingZone(workspace.spark, workspace.output_dir).files(source),
        _PAYLOAD_SCHEMA,
    )
    validation_sql = """min(file_key || case when fault is not null then ' is ' || fault
        when failed_id_kinds is not null then ' is from a run with several kinds of id'
        when caso_uso_nombre is not null then ' lists failed ids without their use cases' end)"""
    documents, validation_error = stage_with_metrics(
        files.select("file_key", "landed_at", "fault", "document.*"),
        expr(validation_sql),
    )
    if validation_error:
        raise ParameterError(f"{validation_error}; run its day again instead")
    return documents


def _extract_failed_ids(documents: DataFrame, delivery_mode: DeliveryMode) -> DataFrame:
    """Return the distinct failed ids per day.

    In ``FIXED`` mode, only the latest payload that belongs to or lists an organization is used for that organization.
    """
    version_sql = "struct(landed_at, date, file_key) as written"
    items = listed_items(
        documents.selectExpr(
            version_sql, "date as run_date", "failed_organizations as organizations"
        )
    )
    if delivery_mode is DeliveryMode.FIXED:
        versions = items.select("organization_id", "written").union(
            documents.selectExpr("organization_id", version_sql)
        )
        latest_versions = LookupTable.of(
            versions.groupBy("organization_id").agg(F.max("written").alias("written"))
        )
        items = latest_versions.join_to(items, ["organization_id", "written"])
    return items.where("first_id is not null").drop("problem", "written").distinct()


def _retry_failed_ids(
    workspace: Workspace, tag: str, api: ApiConfig, delivery_mode: DeliveryMode
) -> DataFrame:
    (flow,) = api.select(tag)
    folder = (
        escape_glob(tag)
        if delivery_mode is DeliveryMode.FIXED
        else f"????-??-??/{escape_glob(tag)}"
    )
    ids = stage(
        _extract_failed_ids(_read_stored_payloads(workspace, folder), delivery_mode)
    ).withColumns(
        {"run_key": expr("concat('rerun/', run_date)"), "id_kind": lit(flow.id_kind)}
    )
    return write_payloads(
        workspace,
        Payloads.of(with_flow_tags(ids, [flow]), api),
        delivery_mode,
        f"rerun_{delivery_mode.name.lower()}",
    )


def serve_failed_organizations(
    spark: SparkSession, data_dir: str, output_dir: str, tag: str = "conversations"
) -> DataFrame:
    """Retry the organizations that the payloads in ``output_dir`` list as failed and that now have a server.

    Ids are read only from those payload files (daily or at fixed locations), which must come from runs with a single
    id kind. Returns the manifest of the new payloads. The job is idempotent and leaves other files unchanged.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    return union_all(
        _retry_failed_ids(workspace, tag, workspace.api, mode)
        for mode in (DeliveryMode.BY_DAY, DeliveryMode.FIXED)
    )


def failed_organizations_rerun(
    spark: SparkSession,
    data_dir: str,
    server_key: str,
    region_id: str,
    relative_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily conversations flow, add a server entry, and retry its organization from the stored payloads.

    The ``outcome`` per day and organization is 'first_pass', 'second_pass', 'waiting' if the organization
    still has no server, or 'lost' if that day had no payload in which to record its failed ids.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    ids, skipped_files = read_daily_ids(workspace, CONVERSATIONS, "conversations")
    initial_manifest = publish_payloads(
        workspace, ids, DeliveryMode.BY_DAY, skipped_files=skipped_files
    )
    updated_api = workspace.api.with_servers(
        {server_key: {"region_id": region_id, "relative_path": relative_path}}
    )
    retry_manifest = _retry_failed_ids(
        workspace, "conversations", updated_api, DeliveryMode.BY_DAY
    )
    written_counts = union_all(
        manifest.selectExpr(
            *_DAILY_KEY_COLUMNS,
            "id_count as written_ids",
            f"'{pass_name}' as written_in",
        )
        for pass_name, manifest in (
            ("first_pass", initial_manifest),
            ("second_pass", retry_manifest),
        )
    )
    return (
        ids.groupBy(*_DAILY_KEY_COLUMNS)
        .count()
        .join(written_counts, _DAILY_KEY_COLUMNS, "left")
        .join(
            initial_manifest.selectExpr("run_date", "true as listed").distinct(),
            "run_date",
            "left",
        )
        .selectExpr(
            *_DAILY_KEY_COLUMNS,
            "coalesce(written_ids, count) as id_count",
            "coalesce(written_in, if(listed, 'waiting', 'lost')) as outcome",
        )
    )
