"""Reconciliation jobs for channels that should contain the same conversations.

Inputs are either unioned or aggregated before joining, so duplicate keys never cause join fan-out
and skewed keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lower

from switchboard.functions.json_values import as_id, as_string
from switchboard.functions.text import trim
from switchboard.operators.frames import union_all
from switchboard.sources.downloads import (
    CONVERSATION_ID_FIELD,
    CONVERSATIONS,
    SESSIONS_FIELD,
    entries,
    has_transcript,
    extract_sessions,
)
from switchboard.sources.event_batches import known_pairs
from switchboard.sources.events import PAIR, organization_events
from switchboard.sources.landing import CALL_SESSIONS, EVENT_BATCHES, EVENT_FILES
from switchboard.sources.transcripts import read_interactions
from switchboard.workspace import Workspace


def realtime_download_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile real-time events with the download's transcript-eligible sessions, matching ids case-insensitively."""
    landing = Workspace(spark, data_dir).landing
    events_df = organization_events(landing.files(EVENT_FILES)).selectExpr(
        *PAIR, "true as is_event"
    )
    sessions_df = (
        entries(
            CONVERSATIONS.day_files(landing), [CONVERSATION_ID_FIELD, SESSIONS_FIELD]
        )
        .withColumn("conversation_id", as_id(col("entry.conversationId")))
        .withColumn("session", explode(extract_sessions(col("entry"))))
        .withColumns(
            {
                "communication_id": as_id(col("session.sessionId")),
                "eligible": has_transcript(col("session")),
            }
        )
        .select(*PAIR, "eligible", "file_date")
    )
    pairs_df = (
        union_all([events_df, sessions_df])
        .dropna(subset=PAIR)
        .withColumns(
            {name: lower(name) for name in ("conversation_id", "communication_id")}
        )
        .groupBy(*PAIR)
        .agg(
            count("is_event").alias("events"),
            F.max("eligible").alias("eligible"),
            F.min("file_date").alias("first_download_date"),
        )
    )
    return pairs_df.where("events > 0 or eligible").selectExpr(
        *PAIR,
        """case when events = 0 then 'download_only'
                when eligible then 'both'
                when not eligible then 'event_not_eligible'
                else 'event_only' end as status""",
        "events",
        "first_download_date",
    )


def event_channel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per organization whether event files and batches contain the same id pairs, and which arrive first."""
    workspace = Workspace(spark, data_dir)
    file_pairs_df = organization_events(
        workspace.landing.files(EVENT_FILES)
    ).selectExpr(*PAIR, "landed_at as by_file")
    batch_pairs_df = known_pairs(
        workspace.landing.files(EVENT_BATCHES), workspace.api
    ).selectExpr(
        "organization_id",
        "first_id as conversation_id",
        "second_id as communication_id",
        "landed_at as by_batch",
    )
    arrivals_df = (
        union_all([file_pairs_df, batch_pairs_df])
        .dropna(subset=PAIR)
        .groupBy(*PAIR)
        .agg(F.min("by_file").alias("by_file"), F.min("by_batch").alias("by_batch"))
    )
    counts_df = arrivals_df.groupBy("organization_id").agg(
        expr("count(by_file, by_batch) as in_both"),
        expr("count_if(by_batch is null) as files_only"),
        expr("count_if(by_file is null) as batches_only"),
        expr("count_if(by_batch < by_file) as batch_first"),
    )
    return counts_df.selectExpr(
        "*", "try_divide(in_both, in_both + files_only) as batch_coverage"
    )


def transcript_session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each transcribed conversation exists in the curated sessions table and was recorded."""
    landing = Workspace(spark, data_dir).landing
    transcripts_df = (
        read_interactions(landing, "cloud_id:variant")
        .groupBy(lower(trim(as_string(col("cloud_id")))).alias("conversation_id"))
        .agg(
            count("*").alias("transcript_files"),
            F.min("landed_at").alias("first_landed_at"),
        )
        .where("conversation_id != ''")
    )
    sessions_df = (
        landing.table(CALL_SESSIONS)
        .groupBy(lower(trim("conversacion_id")).alias("conversation_id"))
        .agg(
            count("*").alias("session_rows"),
            F.max("interaccion_grabada").alias("recorded"),
            F.min("conversacion_fecha_inicio").alias("conversation_start"),
        )
    )
    return transcripts_df.join(sessions_df, "conversation_id", "left").selectExpr(
        "conversation_id",
        "transcript_files",
        "first_landed_at",
        "coalesce(session_rows, 0) as session_rows",
        "case when recorded then 'recorded' when session_rows > 0 then 'not_recorded' else 'unknown' end as status",
        "conversation_start",
    )
