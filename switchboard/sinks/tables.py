"""Append-only Parquet table helpers. Existing files are never overwritten or deleted."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from switchboard.operators.frames import empty_frame, quoted, rebalance_for_write
from switchboard.operators.joins import LookupTable
from switchboard.session import get_shared_folder
from switchboard.storage import Location, escape_glob, join_path

# A payload document can be several megabytes, and by default Parquet buffers 100 rows before checking the page size.
_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "2",
    "parquet.page.size.row.check.max": "100",
}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if it does not exist.

    The explicit schema prevents partition type inference, so ``month=03`` stays a string.
    """
    if not Location(spark, path).exists():
        return empty_frame(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(escape_glob(path))
        .selectExpr(*map(quoted, schema.names))
    )


def read_folders(
    spark: SparkSession,
    parent_path: str,
    folder_names: Collection[str],
    schema: StructType | str,
) -> DataFrame:
    """Read the given subfolders of ``parent_path`` without listing the others."""
    if not folder_names:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(
        *(join_path(escape_glob(parent_path), name) for name in folder_names)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append ``rows``, then read back and return the full table."""
    append_rows(rows, path, partition_by)
    return read_table(rows.sparkSession, path, rows.schema)


def stage_by_day(rows: DataFrame, day: str) -> DataFrame:
    """Materialize ``rows`` in shared storage, partitioned by ``day``, so day-by-day processing reads each row once."""
    path = join_path(get_shared_folder(rows.sparkSession), f"days-{uuid.uuid4().hex}")
    return write_table(rebalance_for_write(rows, [day]), path, [day])


def append_rows(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``rows`` to the table at ``path``.

    Each task writes a file to every partition it has rows for, so call ``rebalance_for_write`` first
    to avoid small files.
    """
    rows.write.options(**_WRITE_OPTIONS).parquet(
        path, mode="append", partitionBy=list(partition_by) or None
    )


def append_missing(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    key_columns: Sequence[str],
    target_filter: Column,
) -> None:
    """Append only rows whose key is not already in the table, so retrying an interrupted append is idempotent.

    ``target_filter`` limits the key lookup to stored rows that an earlier attempt could have written.
    """
    if Location(rows.sparkSession, path).exists():
        existing_keys = LookupTable.of(
            read_table(rows.sparkSession, path, rows.schema)
            .where(target_filter)
            .select(*key_columns)
        )
        if not existing_keys.is_empty:
            rows = rebalance_for_write(
                rows.join(existing_keys.side, list(key_columns), "left_anti"),
                partition_by,
            )
    append_rows(rows, path, partition_by)
