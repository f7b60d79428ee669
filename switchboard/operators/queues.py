"""Select recorded conversations from the curated tables and find the queue that sets each recording's destination."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    to_date,
)

from switchboard.errors import ParameterError
from switchboard.functions.keys import catalog_organization
from switchboard.functions.text import trim
from switchboard.operators.joins import LookupTable, apply_bloom_filter
from switchboard.operators.ranking import get_top_row_per_key
from switchboard.operators.use_cases import DESTINATION, place_ids, use_case_name

SEGMENT_START = "conversaciones_fecha_inicio"
# Queue attributes from the catalog, in tie-breaking order for simultaneous segments.
QUEUE_COLUMNS = (
    "caso_uso_nombre",
    "cola_nombre",
    "bucket_nombre",
    "prefix_nombre",
    "organizacion_id",
)
# The regex that each optional filter value must match.
FILTER_PATTERNS = {
    "cliente_prefijo": "[A-Za-z0-9_-]+",
    "operacion_prefijo": "[A-Za-z0-9_-]+",
    "organization_id": "org-[0-9]+",
}


def validate_filters(**filters: str | None) -> None:
    for name, value in filters.items():
        if value is not None and not (
            isinstance(value, str) and re.fullmatch(FILTER_PATTERNS[name], value)
        ):
            raise ParameterError(
                f"{name} must look like {FILTER_PATTERNS[name]}, got {value!r}"
            )


def is_recording_enabled() -> Column:
    return col("grabacion_estado") == "1"


def get_recorded_sessions(sessions_df: DataFrame) -> DataFrame:
    """Return recorded sessions with a lowercase conversation id and the UTC start date as ``conversation_date``."""
    return sessions_df.where(
        "interaccion_grabada and conversacion_id is not null"
    ).withColumns(
        {
            "conversacion_id": lower("conversacion_id"),
            "conversation_date": to_date("conversacion_fecha_inicio"),
        }
    )


def _build_queue_lookup(catalog_df: DataFrame) -> LookupTable:
    """Build a lookup of recording-enabled queues, with a ``rank`` that follows the ``QUEUE_COLUMNS`` sort order."""
    queues_df = catalog_df.where(is_recording_enabled()).select(
        lower("cola_id").alias("queue"), *QUEUE_COLUMNS
    )
    sorted_df = queues_df.orderBy(*map(asc_nulls_last, QUEUE_COLUMNS))
    return LookupTable.of(sorted_df.withColumn("rank", monotonically_increasing_id()))


def first_queues(
    segments_df: DataFrame,
    catalog_df: DataFrame,
    order_column: str = SEGMENT_START,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return each conversation's first recording-enabled queue, with the local ``organization_id``.

    Uses an aggregation rather than a window, so a conversation with many segments shuffles only one row
    per task. That row carries the queue's rank instead of its five string columns.

    ``wanted`` is an optional staged DataFrame of the ``conversacion_id`` values of interest. If given, a Bloom
    filter drops nearly all other conversations' segments before the shuffle.
    """
    if (
        not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", order_column)
        or order_column not in segments_df.columns
    ):
        raise ParameterError(f"{order_column!r} is no plain column of the segments")
    queue_segments_df = segments_df.where("conversacion_id is not null").select(
        lower("conversacion_id").alias("conversacion_id"),
        lower("cola_atencion_id").alias("queue"),
        col(order_column).alias("segment_start"),
    )
    if wanted is not None:
        queue_segments_df = apply_bloom_filter(
            queue_segments_df, wanted.select("conversacion_id")
        )
    queue_lookup = _build_queue_lookup(catalog_df)
    matched_df = queue_lookup.join_to(queue_segments_df, ["queue"]).select(
        "conversacion_id", "segment_start", "rank"
    )
    return (
        queue_lookup.join_to(
            get_top_row_per_key(
                matched_df,
                ["conversacion_id"],
                [("segment_start", False), ("rank", False)],
            ),
            ["rank"],
        )
        .withColumn("organization_id", catalog_organization(col("organizacion_id")))
        .drop("organizacion_id", "queue", "rank")
    )


def with_first_id(conversations_df: DataFrame) -> DataFrame:
    """Add ``first_id`` if missing. Use case assignment needs no shuffle if rows are already partitioned by it."""
    return (
        conversations_df
        if "first_id" in conversations_df.columns
        else conversations_df.withColumn("first_id", trim("conversacion_id"))
    )


def assign_use_cases(conversations_df: DataFrame) -> DataFrame:
    """Assign each run's conversations, already joined to their first queues, to use cases in the same way as export rows.

    If several ids are equal after trimming, the use case that sorts first is chosen.
    """
    ids_df = with_first_id(conversations_df).select(
        "run_key",
        "run_date",
        trim("organization_id").alias("organization_id"),
        "first_id",
        expr("cast(null as string) as second_id"),
        use_case_name("caso_uso_nombre").alias("caso_uso_nombre"),
        *(coalesce(trim(name), lit("")).alias(name) for name in DESTINATION),
    )
    return place_ids(
        ids_df.where("organization_id != '' and first_id != ''"),
        "caso_uso_nombre",
        "run_date",
    )
