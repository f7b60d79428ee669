"""Jobs for request files, which select specific conversations from a daily download."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, struct

from switchboard.functions.keys import run_date_of_file
from switchboard.operators.joins import salted_join
from switchboard.operators.payloads import with_flow_tags
from switchboard.plans.download_payloads import CONVERSATION_FLOWS
from switchboard.session import stage
from switchboard.sinks.payloads import DeliveryMode, publish_payloads
from switchboard.sources.downloads import CONVERSATIONS
from switchboard.sources.landing import REQUEST_FILES
from switchboard.sources.requests import (
    PLACE,
    REQUESTS_PREFIX,
    look_up_conversations,
    read_requests,
)
from switchboard.workspace import Workspace

_CONVERSATION_KEY_COLUMNS = ["organization_id", "conversation_id"]
# Fallback lookups for a missing conversation and their join keys, in priority order.
_FALLBACK_JOIN_KEYS = {
    "other_day": _CONVERSATION_KEY_COLUMNS,
    "other_organization": ["conversation_id"],
    "other_case": ["lower_id"],
}


def _load_requests(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    return read_requests(
        workspace.landing.files(REQUEST_FILES).where(
            col("file_key").startswith(REQUESTS_PREFIX)
        )
    )


def requested_conversations_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tags: Sequence[str] = CONVERSATION_FLOWS,
) -> DataFrame:
    """Run the flows once per request file, restricted to the conversations it lists."""
    workspace = Workspace(spark, data_dir, output_dir)
    flows = workspace.api.select(tags)
    requests_df, rejected_df = _load_requests(workspace)
    matched_df, skipped_df = look_up_conversations(
        workspace.landing, requests_df, (flow.id_kind for flow in flows)
    )
    run_columns = {
        "run_key": col("file_key"),
        "run_date": run_date_of_file(),
        "second_first": lit(True),
    }
    ids_df = with_flow_tags(stage(matched_df).withColumns(run_columns), flows)
    publish_payloads(
        workspace,
        ids_df,
        DeliveryMode.TABLE,
        rejected_files=rejected_df,
        skipped_files=skipped_df,
    )
    return ids_df.withColumn("served", workspace.api.is_served()).selectExpr(
        "file_key",
        "explode(tags) as tag",
        "organization_id",
        "first_id as item_id",
        "second_id as communication_id",
        "served",
    )


def _locate_missing_conversations(
    missing_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Return the first fallback match for each organization's missing conversation in the ``found`` column.

    Candidates are aggregated to the earliest location per join key to avoid join fan-out.
    """
    lower_id = lower("conversation_id")
    missing_keys_df = missing_df.select(
        *_CONVERSATION_KEY_COLUMNS, lower_id.alias("lower_id")
    ).distinct()
    candidates_df = stage(
        locations_df.withColumn("lower_id", lower_id).join(
            missing_keys_df, "lower_id", "left_semi"
        )
    )
    for reason, join_keys in _FALLBACK_JOIN_KEYS.items():
        earliest_match = F.min(
            struct("file_date", "organization_id", lit(reason).alias("reason"))
        )
        missing_keys_df = missing_keys_df.join(
            candidates_df.groupBy(*join_keys).agg(earliest_match.alias(reason)),
            join_keys,
            "left",
        )
    return missing_keys_df.select(
        *_CONVERSATION_KEY_COLUMNS, coalesce(*_FALLBACK_JOIN_KEYS).alias("found")
    )


def requested_conversations_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the conversations missing from the requested day's download, and where they were found instead."""
    workspace = Workspace(spark, data_dir)
    requests_df, _ = _load_requests(workspace)
    downloaded_df = CONVERSATIONS.ids(
        CONVERSATIONS.day_files(workspace.landing), ["conversation"]
    ).where("first_id is not null")
    locations_df = stage(
        downloaded_df.withColumnRenamed("first_id", "conversation_id")
        .select(*PLACE)
        .distinct()
    )
    missing_df = stage(requests_df.join(locations_df, PLACE, "left_anti"))
    return salted_join(
        missing_df,
        _locate_missing_conversations(missing_df, locations_df),
        _CONVERSATION_KEY_COLUMNS,
        "left",
    ).selectExpr(
        "file_key",
        "organization_id",
        "file_date as request_date",
        "conversation_id",
        "coalesce(found.reason, 'absent') as reason",
        "found.file_date as found_date",
        "found.organization_id as found_organization_id",
    )
