"""Jobs that build request payloads from the daily conversation and management unit downloads.

The daily jobs run their flows once for every downloaded day, or only for ``day``. An organization without
a server entry keeps its rows, with ``served`` set to false, and is listed in the other organizations' payloads.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from switchboard.config.api import ALL_TAGS, ApiConfig, Flow
from switchboard.functions.keys import server_key
from switchboard.functions.literals import lookup
from switchboard.functions.templates import render, render_per_row
from switchboard.functions.times import parse_date_parameter
from switchboard.operators import payloads
from switchboard.operators.frames import split_ids_and_errors
from switchboard.operators.ranking import add_row_numbers
from switchboard.session import stage
from switchboard.sinks.payloads import DeliveryMode, publish_payloads, write_parts
from switchboard.sources.downloads import (
    BUSINESS_UNIT_FIELD,
    CONVERSATIONS,
    UNITS,
    Download,
    business_unit_of,
    with_unit_file_metadata,
    with_entries,
)
from switchboard.sources.landing import UNIT_FILES
from switchboard.workspace import Workspace

CONVERSATION_FLOWS = ("conversations", "surveys", "transcripts", "recordings")
BUSINESS_UNIT_FLOWS = ("forecasts", "planning_groups")
# URL placeholders for each id kind, bound in order to first_id and second_id.
PLACEHOLDERS = {
    "conversation": ("conversationId",),
    "recording": ("conversationId",),
    "survey": ("surveyId",),
    "transcript_session": ("conversationId", "communicationId"),
}


def read_daily_ids(
    workspace: Workspace,
    download: Download,
    tags: str | Sequence[str],
    day: date | str | None = None,
    only: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the ids to request in each daily run, and the skipped files. ``only`` filters files before parsing."""
    flows = workspace.api.select(tags)
    files = download.day_files(
        workspace.landing, None if day is None else [parse_date_parameter(day)]
    )
    if only is not None:
        files = files.where(only)
    parsed_ids = download.ids(
        files, (flow.id_kind for flow in flows)
    ).withColumnRenamed("file_date", "run_date")
    ids, skipped = split_ids_and_errors(
        parsed_ids, ["run_date", "organization_id", "id_kind", "first_id", "second_id"]
    )
    return (
        payloads.with_flow_tags(
            ids.selectExpr("*", "cast(run_date as string) as run_key"), flows
        ),
        skipped,
    )


def _publish_daily_payloads(
    workspace: Workspace, download: Download, tags: str | Sequence[str], day: str | None
) -> DataFrame:
    ids, skipped = read_daily_ids(workspace, download, tags, day)
    publish_payloads(workspace, ids, DeliveryMode.BY_DAY, skipped_files=skipped)
    return ids.withColumn("served", workspace.api.is_served())


def _with_payload_position(ids: DataFrame, *id_columns: str) -> DataFrame:
    """Add each id's ``position`` within its payload and rename the generic id columns to ``id_columns``."""
    numbered = add_row_numbers(
        ids, ["run_date", "organization_id"], ["first_id", "second_id"]
    )
    renamed = numbered.withColumnsRenamed(
        dict(zip(("first_id", "second_id"), id_columns, strict=False))
    )
    return renamed.select(
        "run_date", "organization_id", *id_columns, "position", "served"
    )


def surveys_daily_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Publish request payloads for each day's finished surveys."""
    ids = _publish_daily_payloads(
        Workspace(spark, data_dir, output_dir), CONVERSATIONS, "surveys", day
    )
    return _with_payload_position(ids, "survey_id")


def transcripts_daily_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Publish transcript request payloads for each day's recorded voice sessions."""
    ids = _publish_daily_payloads(
        Workspace(spark, data_dir, output_dir), CONVERSATIONS, "transcripts", day
    )
    return _with_payload_position(ids, "conversation_id", "communication_id")


def recordings_daily_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Publish recording request payloads for each day's conversations with a recorded session of any media type."""
    ids = _publish_daily_payloads(
        Workspace(spark, data_dir, output_dir), CONVERSATIONS, "recordings", day
    )
    return ids.selectExpr(
        "run_date", "organization_id", "first_id as conversation_id", "served"
    )


def adherence_daily_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Publish daily payloads that request one adherence job per management unit."""
    ids = _publish_daily_payloads(
        Workspace(spark, data_dir, output_dir), UNITS, "adherence", day
    )
    return _with_payload_position(ids, "management_unit_id")


def schedules_daily_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Publish schedule request payloads for each day's (management unit, business unit) pairs."""
    ids = _publish_daily_payloads(
        Workspace(spark, data_dir, output_dir), UNITS, "schedules", day
    )
    return _with_payload_position(ids, "management_unit_id", "business_unit_id")


def business_units_daily_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Publish daily forecast and planning group payloads, and return the business units with each flow's output path."""
    workspace = Workspace(spark, data_dir, output_dir)
    ids = _publish_daily_payloads(
        workspace, UNITS, BUSINESS_UNIT_FLOWS, day
    ).withColumn("tag", explode("tags"))
    base_path = lookup(
        {tag: flow.base_path for tag, flow in workspace.api.flows.items()}, col("tag")
    )
    return ids.withColumn("base_path", base_path).selectExpr(
        "run_date",
        "tag",
        "organization_id",
        "first_id as business_unit_id",
        "base_path",
        "served",
    )


def all_flows_daily_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Run every enabled conversation flow in a single pass over the downloads, and return the manifest."""
    workspace = Workspace(spark, data_dir, output_dir)
    ids, skipped = read_daily_ids(workspace, CONVERSATIONS, ALL_TAGS, day)
    manifest = publish_payloads(
        workspace, ids, DeliveryMode.BY_DAY, skipped_files=skipped
    )
    return manifest.select(
        "run_date",
        "tag",
        "organization_id",
        "payload_location",
        "stages",
        "id_count",
        "failed_organizations",
        "failed_id_count",
    )


def conversations_one_day_payloads(
    spark: SparkSession, data_dir: str, day: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one day's conversation payloads to the flow's fixed locations, and return each organization's id list."""
    workspace = Workspace(spark, data_dir, output_dir)
    ids, skipped = read_daily_ids(
        workspace, CONVERSATIONS, "conversations", parse_date_parameter(day)
    )
    publish_payloads(workspace, ids, DeliveryMode.FIXED, skipped_files=skipped)
    return payloads.id_lists(ids, workspace.api).drop("run_key")


def payload_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Write each day's schedule payloads, and return the JSON documents as workers will read them."""
    workspace = Workspace(spark, data_dir, output_dir)
    ids, skipped = read_daily_ids(workspace, UNITS, "schedules", day)
    payload_plan = payloads.Payloads.of(ids, workspace.api)
    parts = stage(payload_plan.parts())
    workspace.write(
        lambda: write_parts(workspace, parts, DeliveryMode.BY_DAY),
        skipped_files=skipped,
    )
    workspace.report("manifest", payload_plan.manifest.rows)
    documents = payloads.assemble_documents(parts).join(
        payload_plan.manifest.side, ["run_date", "payload_location"]
    )
    return documents.select(
        "run_date", "organization_id", "payload_location", "id_count", "document"
    )


def build_unit_file_runs(files: DataFrame, api: ApiConfig) -> DataFrame:
    """Return one run per management unit file, with its ``status`` and sorted ``business_unit_ids``."""
    business_unit_ids = array_sort(
        array_distinct(array_compact(transform("entries", business_unit_of)))
    )
    status = (
        when(isnull("organization_id"), "no_organization")
        .when(isnotnull("problem"), "unusable")
        .when(size("business_unit_ids") == 0, "no_ids")
        .when(api.is_served(), "written")
        .otherwise("unserved")
    )
    return (
        with_entries(with_unit_file_metadata(files), [BUSINESS_UNIT_FIELD])
        .withColumn(
            "business_unit_ids", when(isnotnull("organization_id"), business_unit_ids)
        )
        .withColumn("status", status)
        .selectExpr(
            "file_key",
            "landed_at",
            "organization_id",
            "file_date as run_date",
            "status",
            "business_unit_ids",
        )
    )


def build_unit_file_requests(runs: DataFrame, flows: Sequence[Flow]) -> DataFrame:
    """Return the business unit ids to request, with their flow tags, for runs whose status is 'written'."""
    ids = runs.where("status = 'written'").selectExpr(
        "file_key as run_key",
        "run_date",
        "organization_id",
        "'business_unit' as id_kind",
        "explode(business_unit_ids) as first_id",
    )
    return payloads.with_flow_tags(ids, flows)


def unit_file_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the business unit flows once per management unit file, and return the status of each run."""
    workspace = Workspace(spark, data_dir, output_dir)
    flows = workspace.api.select(BUSINESS_UNIT_FLOWS, "business_unit")
    runs = stage(
        build_unit_file_runs(workspace.landing.files(UNIT_FILES), workspace.api)
    )
    rejected = runs.where("status != 'written'").selectExpr(
        "file_key", "status as reason"
    )
    publish_payloads(
        workspace,
        build_unit_file_requests(runs, flows),
        DeliveryMode.TABLE,
        rejected_files=rejected,
    )
    return runs.drop("landed_at")


def _build_api_call(flow: Flow, stage_name: str) -> Column:
    endpoint = flow.stages[stage_name]
    template = endpoint.get("url") or ""
    url = render_per_row(
        template,
        dict(
            zip(
                PLACEHOLDERS[flow.id_kind],
                map(col, ("first_id", "second_id")),
                strict=False,
            )
        ),
    )
    api_call = struct(
        lit(flow.tag).alias("tag"),
        lit(stage_name).alias("stage"),
        lit(endpoint.get("method")).cast("string").alias("method"),
        (lit(template) if url is None else url).alias("url"),
        lit(url is not None).alias("ready"),
    )
    return when(col("id_kind") == flow.id_kind, api_call)


def request_url_rendering(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = CONVERSATION_FLOWS
) -> DataFrame:
    """Render one API call per downloaded id and stage. A call is ``ready`` if all its URL placeholders are resolved."""
    workspace = Workspace(spark, data_dir)
    api = workspace.api
    flows = api.select(tags)
    files = CONVERSATIONS.day_files(workspace.landing).where(api.is_served())
    parsed_ids = CONVERSATIONS.ids(files, (flow.id_kind for flow in flows)).where(
        "first_id is not null"
    )
    ids = parsed_ids.select(
        "organization_id", "id_kind", "first_id", "second_id"
    ).distinct()
    base_urls = {
        key: render(api.connection[0], region_id=server["region_id"])
        for key, server in api.servers.items()
    }
    api_calls = array_compact(
        array(*(_build_api_call(flow, name) for flow in flows for name in flow.stages))
    )
    return ids.select(
        "*",
        lookup(base_urls, server_key("organization_id")).alias("base_url"),
        inline(api_calls),
    ).selectExpr(
        "tag",
        "organization_id",
        "first_id as item_id",
        "second_id as communication_id",
        "stage",
        "method",
        "concat(base_url, url) as request_url",
        "ready",
    )
