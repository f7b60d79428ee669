"""Helpers for running streaming queries with an available-now or processing-time trigger."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from switchboard.sinks.merge_table import MergeTable
from switchboard.sinks.tables import read_table
from switchboard.workspace import Workspace

# Late events are never dropped, so state grows without bound and is stored on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies the session config at startup."""
    unset_keys = [name for name in STATE_SETTINGS if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def run_stream(
    workspace: Workspace, name: str, writer: DataStreamWriter, every: str | None = None
) -> None:
    """Process all new data and return, or keep running at the trigger interval ``every`` (e.g. '1 minute').

    Progress is checkpointed under ``checkpoints/<name>`` in the output folder, so the next execution can resume.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_defaults(workspace.spark):
        query = triggered_writer.option(
            "checkpointLocation", workspace.path("checkpoints", name)
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    workspace: Workspace,
    name: str,
    df: DataFrame,
    partition_by: Sequence[str],
    every: str | None = None,
) -> DataFrame:
    """Append a stream's rows exactly once to the Parquet table ``name``, and return that table."""
    path = workspace.path(name)
    run_stream(
        workspace,
        name,
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        every,
    )
    return read_table(workspace.spark, path, df.schema)


def quarantine(workspace: Workspace, name: str) -> MergeTable:
    """Return the quarantine table for stream ``name``, which lists each rejected file once with its reason."""
    path = workspace.path("quarantine", name)
    return MergeTable(
        workspace.spark, path, "file_key string, reason string", ["file_key"]
    )


def deduplicate_within_partitions(
    df: DataFrame, min_col: str | None = None
) -> DataFrame:
    """Deduplicate each partition's Arrow batches on all columns except ``min_col``, keeping its minimum.

    Streaming joins and ``dropDuplicates`` shuffle every input row, so this prevents a hot key
    from overloading the task that holds its state.
    """
    columns = df.columns
    key_cols = [name for name in columns if name != min_col]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deduped = (
                pa.table(batch)
                .group_by(key_cols, use_threads=False)
                .aggregate([(min_col, "min")] if min_col else [])
            )
            reordered = deduped.select(
                [f"{name}_min" if name == min_col else name for name in columns]
            )
            yield from reordered.rename_columns(columns).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())
