"""Streaming ingestion of transcript files according to their data contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchboard.operators.audit import LINEAGE_COLUMNS
from switchboard.operators.records import parse_business_records, get_field_values
from switchboard.sources.transcripts import read_source_files
from switchboard.streaming.runner import append_stream
from switchboard.workspace import Workspace


def stream_transcripts_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each source file once to ``ingested_transcripts``, partitioned by status, client, operation and landing date.

    The ``status=unreadable`` and ``status=unsound`` partitions hold quarantined files and their ``problems``.
    All statuses share one table, so a file's row is committed to one partition or not at all. The
    checkpoint tracks processed files, so source files do not need to be deleted.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    contracts = workspace.contracts().not_empty()
    files_df = read_source_files(workspace.landing, contracts, as_stream=True)
    records_df = parse_business_records(files_df, contracts).selectExpr(
        *LINEAGE_COLUMNS,
        "if(status = 'sound', 'loaded', status) as status",
        "to_date(landed_at) as landing_date",
        "problems",
        "if(status = 'sound', record, null) as record",
    )
    partition_cols = ["status", "cliente_prefijo", "operacion_prefijo", "landing_date"]
    flattened_df = records_df.select(
        *records_df.columns[:-1], *get_field_values(contracts, *contracts.column_names)
    )
    ingested_df = append_stream(
        workspace, "ingested_transcripts", flattened_df, partition_cols, every
    )
    return ingested_df.select(
        *LINEAGE_COLUMNS,
        "status",
        "landing_date",
        "interaccion_id",
        "conversacion_id",
        "consumidor_nombre",
        "interaccion_fecha_fin",
        "interaccion_turnos",
    )
