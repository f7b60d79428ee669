"""History tables that track sessions, surveys and management units across daily downloads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    expr,
    flatten,
    lag,
    lead,
    lit,
    max_by,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from switchboard.functions.json_values import as_id, as_string, is_true
from switchboard.functions.times import parse_date_parameter, parse_time
from switchboard.operators.frames import (
    collect_distinct_days,
    rebalance_for_write,
    split_ids_and_errors,
    union_all,
)
from switchboard.operators.joins import apply_bloom_filter
from switchboard.session import stage
from switchboard.sinks.merge_table import MergeTable
from switchboard.sinks.tables import append_rows, read_table, stage_by_day, write_table
from switchboard.sources.downloads import (
    BUSINESS_UNIT_FIELD,
    CONVERSATION_ID_FIELD,
    CONVERSATIONS,
    SURVEYS_FIELD,
    UNIT_ID_FIELD,
    UNITS,
    business_unit_of,
    entries,
    is_finished,
)
from switchboard.workspace import Workspace

_SESSION_DETAILS_FIELD = """participants:array<struct<purpose:variant, sessions:array<struct<
    sessionId:variant, mediaType:variant, recording:variant,
    segments:array<struct<segmentStart:string, segmentEnd:string>>>>>>"""
_SURVEY_KEY_COLUMNS = ["organization_id", "survey_id"]
_LIST_SCHEMA = "organization_id string, survey_id string, sent_date date"
_LEDGER_SCHEMA = f"{_LIST_SCHEMA}, first_seen_date date, finished_days array<date>"


def _build_session_details() -> Column:
    session = col("session")
    return struct(
        col("file_date").alias("download_date"),
        "purpose",
        as_string(session["mediaType"]).alias("media_type"),
        is_true(session["recording"]).alias("recorded"),
        "conversation_start",
        expr("coalesce(array_size(array_compact(session.segments)), 0) as segments"),
        array_min(transform("session.segments.segmentStart", parse_time)).alias(
            "session_start"
        ),
        array_max(transform("session.segments.segmentEnd", parse_time)).alias(
            "session_end"
        ),
    )


def _parse_session_versions(files: DataFrame) -> DataFrame:
    """Return one row per downloaded session version, with its ``details`` and ``recency`` sort key.

    Each unusable file is kept as an error row to avoid a second parse. Fields are extracted at each
    nesting level before exploding the next, so that parent arrays are not copied into every row.
    """
    conversation_columns = {
        "conversation_id": as_id(col("entry.conversationId")),
        "conversation_start": parse_time(col("entry.conversationStart")),
    }
    return (
        entries(
            files,
            [CONVERSATION_ID_FIELD, "conversationStart:string", _SESSION_DETAILS_FIELD],
        )
        .withColumns(conversation_columns)
        .selectExpr(
            "*", "posexplode_outer(entry.participants) as (participant_no, participant)"
        )
        .withColumn("purpose", as_string(col("participant.purpose")))
        .selectExpr(
            "*", "posexplode_outer(participant.sessions) as (session_no, session)"
        )
        .select(
            "organization_id",
            "conversation_id",
            as_id(col("session.sessionId")).alias("session_id"),
            expr(
                "if(problem is null, null, struct(file_key, problem as reason)) as skipped"
            ),
            struct(
                "file_date",
                "landed_at",
                "file_key",
                "entry_no",
                "participant_no",
                "session_no",
            ).alias("recency"),
            _build_session_details().alias("details"),
        )
    )


def download_sessions_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each session to a flat table partitioned by organization and download date."""
    workspace = Workspace(spark, data_dir, output_dir)
    versions = _parse_session_versions(CONVERSATIONS.day_files(workspace.landing))
    dedup_keys = ["organization_id", "conversation_id", "session_id"]
    latest = stage(
        versions.groupBy(*dedup_keys, "skipped").agg(
            max_by("details", "recency").alias("details")
        )
    )
    partition_columns = ["organization_id", "download_date"]
    sessions = rebalance_for_write(
        latest.dropna(subset=dedup_keys).select(*dedup_keys, "details.*"),
        partition_columns,
    )
    written_sessions, _ = workspace.write(
        lambda: write_table(
            sessions, workspace.own_path("download_sessions"), partition_columns
        ),
        skipped_files=latest.where("skipped is not null").select("skipped.*"),
    )
    return written_sessions


def _parse_survey_observations(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the daily survey observations as ledger rows, along with the skipped files."""
    survey = col("survey")
    surveys = (
        entries(files, [SURVEYS_FIELD])
        .withColumn("survey", explode_outer("entry.surveys"))
        .withColumns(
            {"first_id": as_id(survey["surveyId"]), "finished": is_finished(survey)}
        )
    )
    distinct_surveys, skipped = split_ids_and_errors(
        surveys, ["organization_id", "first_id", "file_date", "finished"]
    )
    observations = distinct_surveys.selectExpr(
        "organization_id",
        "first_id as survey_id",
        "file_date as first_seen_date",
        "if(finished, array(file_date), array()) as finished_days",
    )
    return observations, skipped


def _merge_survey_observations(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_SURVEY_KEY_COLUMNS).agg(
        F.min("sent_date").alias("sent_date"),
        F.min("first_seen_date").alias("first_seen_date"),
        array_distinct(flatten(collect_set("finished_days"))).alias("finished_days"),
    )


def new_survey_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Publish each survey once, on the first day it appears as finished, and return the published ledger rows.

    Surveys are appended to daily partitions of ``new_surveys``. The job incrementally reads unprocessed files up to
    ``last_day`` and commits one day at a time. Late-arriving data never changes a published survey's ``sent_date``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    output_path = workspace.path("new_surveys")
    ledger = MergeTable(
        spark,
        workspace.path("state", "survey_ledger"),
        _LEDGER_SCHEMA,
        _SURVEY_KEY_COLUMNS,
        _merge_survey_observations,
    )
    files = CONVERSATIONS.day_files(workspace.landing)
    if last_day is not None:
        files = files.where(col("file_date") <= parse_date_parameter(last_day))
    pending_files = stage(
        ledger.unseen(files.select("file_key", "file_date"), "file_key")
    )
    # Bloom filter false positives are harmless: reprocessing a file leaves the ledger unchanged.
    observations, skipped = _parse_survey_observations(
        apply_bloom_filter(files, pending_files.select("file_key"))
    )
    usable_files, observations, _ = workspace.write(
        partial(
            stage_by_day,
            pending_files.join(skipped, "file_key", "left_anti"),
            "file_date",
        ),
        partial(stage_by_day, observations, "first_seen_date"),
        skipped_files=skipped,
    )
    # Each partition is written before its ledger commit, so a crash in between leaves the output ahead of the ledger.
    published = read_table(spark, output_path, StructType.fromDDL(_LIST_SCHEMA))
    for day in (
        lit(str(file_date)).cast("date")
        for file_date in collect_distinct_days(usable_files, "file_date")
    ):
        day_observations = observations.where(col("first_seen_date") == day)
        ledger_rows = ledger.read(
            among=day_observations.select(*_SURVEY_KEY_COLUMNS)
        ).select(published.columns)
        merged = _merge_survey_observations(
            union_all(
                [
                    day_observations,
                    ledger_rows,
                    published.where(col("sent_date") >= day),
                ]
            )
        )
        batch = stage(merged.where("first_seen_date is not null"))
        is_new = expr("sent_date is null and size(finished_days) > 0")
        new_surveys = batch.where(is_new).select(
            *_SURVEY_KEY_COLUMNS, day.alias("sent_date")
        )
        ledger.upsert(
            batch.withColumn(
                "sent_date", when(is_new, day).otherwise(col("sent_date"))
            ),
            receipts=usable_files.where(col("file_date") == day).select("file_key"),
            alongside=[partial(append_rows, new_surveys, output_path, ["sent_date"])],
        )
    return (
        ledger.read()
        .where("sent_date is not null")
        .selectExpr(
            *_SURVEY_KEY_COLUMNS,
            "sent_date",
            "first_seen_date",
            "cast(size(filter(finished_days, day -> day > sent_date)) as bigint) as repeats_avoided",
        )
    )


def unit_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each management unit's business unit from the daily snapshots."""
    workspace = Workspace(spark, data_dir)
    unit_keys = ["organization_id", "management_unit_id"]
    observations = (
        entries(
            UNITS.day_files(workspace.landing), [UNIT_ID_FIELD, BUSINESS_UNIT_FIELD]
        )
        .withColumns(
            {
                "management_unit_id": as_id(col("entry.id")),
                "member_of": business_unit_of(col("entry")),
            }
        )
        .where("management_unit_id is not null")
        .groupBy(*unit_keys, "file_date")
        .agg(
            max_by("member_of", struct("landed_at", "file_key", "entry_no")).alias(
                "business_unit_id"
            )
        )
    )
    # Each unit has at most one row per day, so window partition size is bounded by the number of days.
    date_window = Window.partitionBy(*unit_keys).orderBy("file_date")
    has_changed = ~col("business_unit_id").eqNullSafe(
        lag("business_unit_id").over(date_window)
    )
    periods = (
        observations.withColumn("moved", has_changed)
        .withColumn("period", count_if("moved").over(date_window))
        .groupBy(*unit_keys, "period", "business_unit_id")
        .agg(
            F.min("file_date").alias("valid_from"),
            F.max("file_date").alias("last_seen"),
            count("*").alias("days_seen"),
        )
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy(*unit_keys).orderBy("valid_from")
    )
    return periods.select(
        *unit_keys,
        "valid_from",
        "business_unit_id",
        "last_seen",
        valid_to.alias("valid_to"),
        "days_seen",
    )
