"""Maintenance jobs for the curated sessions table: deduplication, audit columns, load latency and volumes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    monotonically_increasing_id,
    to_date,
    xxhash64,
)

from switchboard.functions.text import concat_sha256
from switchboard.operators.audit import resolve_run_metadata
from switchboard.operators.queues import get_recorded_sessions
from switchboard.operators.ranking import get_top_row_per_key
from switchboard.sinks.tables import write_table
from switchboard.sources.landing import CALL_SESSIONS
from switchboard.workspace import Workspace

# Sort order for deduplicating reloaded session rows, as (column, descending) pairs.
BEST_ROW_ORDER = (
    ("cargue_fecha", True),
    ("interaccion_grabada", True),
    ("conversacion_fecha_inicio", False),
    ("operacion_prefijo", False),
)
# 2^14 registers: about 8 kB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def sessions_best_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sessions by conversation and client using the data contracts' ordering, and count rows per key."""
    sessions = Workspace(spark, data_dir).landing.table(CALL_SESSIONS)
    key_columns = ["conversacion_id", "cliente_prefijo"]
    candidates = sessions.select(
        *key_columns,
        "interaccion_grabada",
        "conversacion_fecha_inicio",
        "operacion_prefijo",
        "cargue_fecha",
    )
    return get_top_row_per_key(
        candidates, key_columns, BEST_ROW_ORDER, count("*").alias("row_count")
    )


def _build_stable_row_id(df: DataFrame) -> Column:
    """Build a row id that distinguishes duplicate rows and is stable across task retries.

    Only Parquet exposes ``_metadata.row_index``; other sources fall back to ``monotonically_increasing_id``.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return monotonically_increasing_id().cast("string")
    return concat_ws("#", "_metadata.file_path", "_metadata.row_index")


def session_audit_columns(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    run_time: str | None = None,
) -> DataFrame:
    """Build audit columns for each session: run metadata, a surrogate key, a fallback group and chained hashes.

    The surrogate key is derived from the row's position, so it is unique across duplicate rows and needs no shuffle.
    """
    run_id, started_at = resolve_run_metadata(run_id, run_time)
    sessions = Workspace(spark, data_dir).landing.table(CALL_SESSIONS)
    audit_df = sessions.select(
        "conversacion_id",
        lit(run_id).alias("ejecucion_id"),
        lit(started_at.date().isoformat()).alias("cargue_fecha_id"),
        concat_sha256("cliente_prefijo", "operacion_prefijo").alias("base_id"),
        concat_sha256("conversacion_id", "cliente_prefijo", "operacion_prefijo").alias(
            "contenido_hash"
        ),
        coalesce("operacion_prefijo", "cliente_prefijo").alias("base_grupo"),
        concat_sha256(
            lit(run_id), lit(started_at.isoformat()), _build_stable_row_id(sessions)
        ).alias("registro_id"),
    )
    return audit_df.withColumn(
        "cargue_id", concat_sha256("base_id", "cargue_fecha_id")
    ).select(
        "conversacion_id",
        "ejecucion_id",
        "cargue_fecha_id",
        "base_id",
        "cargue_id",
        "contenido_hash",
        "base_grupo",
        "registro_id",
        concat_sha256("cargue_id", "registro_id").alias("registro_hash"),
    )


def late_session_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load lag of recorded conversations in days, to show when a day's run is complete."""
    load_counts = (
        get_recorded_sessions(Workspace(spark, data_dir).landing.table(CALL_SESSIONS))
        .where("conversacion_fecha_inicio is not null and cargue_fecha is not null")
        .groupBy("conversacion_id", "conversation_date")
        .agg(to_date(F.min("cargue_fecha")).alias("load_date"))
        .groupBy("conversation_date", "load_date")
        .agg(
            datediff("load_date", "conversation_date").alias("lag_days"),
            count("*").alias("conversations"),
        )
    )
    day_window = Window.partitionBy("conversation_date")
    loaded_count = F.sum("conversations")
    return load_counts.withColumn(
        "cumulative_share",
        loaded_count.over(day_window.orderBy("load_date"))
        / loaded_count.over(day_window),
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Merge stored daily sketches into distinct count estimates per client for each day, each month and 'all'."""
    periods = expr(
        "explode(array(cast(conversation_date as string), date_format(conversation_date, 'yyyy-MM'), 'all'))"
    )
    return (
        sketches.withColumn("period", periods)
        .groupBy("cliente_prefijo", "period")
        .agg(
            F.sum("session_rows").alias("session_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("conversations"),
        )
    )


def approx_distinct_conversations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch of recorded conversations per client and day, and return distinct count estimates."""
    workspace = Workspace(spark, data_dir, output_dir)
    sketches = (
        get_recorded_sessions(workspace.landing.table(CALL_SESSIONS))
        .where("conversacion_fecha_inicio is not null and cliente_prefijo is not null")
        .groupBy("cliente_prefijo", "conversation_date")
        .agg(
            count("*").alias("session_rows"),
            # Hash the id first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("conversacion_id"), SKETCH_PRECISION).alias(
                "sketch"
            ),
        )
    )
    return estimate_distinct_by_period(
        write_table(sketches, workspace.own_path("conversation_sketches"))
    )
