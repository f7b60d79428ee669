"""Two-pass external shuffle that uniformly permutes a table of any size and splits it into shards."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    shuffle,
    struct,
    when,
    xxhash64,
)

from switchboard.errors import ParameterError
from switchboard.llm.records import assign_record_keys, unwrap_columns
from switchboard.operators.joins import LookupTable
from switchboard.sinks.tables import read_table

BUCKET_BYTES = 32 << 20
_MIN_BUCKETS = 8
_BYTES_PER_BUFFERED_ROW = 128


def _compare_record_keys(one: Column, other: Column) -> Column:
    return (
        when(one["record"] < other["record"], -1)
        .when(one["record"] > other["record"], 1)
        .otherwise(0)
    )


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Randomly permute the rows, adding ``shard`` and ``slot`` (a contiguous, zero-based index within the shard).

    The first pass uses a seeded hash to partition rows into buckets of about ``bucket_bytes``; a task needs
    several times that much memory. The second applies a Fisher-Yates shuffle to each bucket. The concatenated
    buckets form a uniform permutation, which is split into contiguous shards whose row counts differ by at most one.

    The order depends only on the rows, ``seed`` and ``bucket_bytes``, so it is stable across reruns and task retries.
    Every row is emitted exactly once, regardless of null or empty values. Duplicate rows are placed independently,
    and an oversized row only enlarges its bucket. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ParameterError("shards and bucket_bytes must be positive")
    records = assign_record_keys(
        df, octet_length(struct("*").cast("string")) + _BYTES_PER_BUFFERED_ROW
    )
    num_buckets = max(_MIN_BUCKETS, math.ceil(records.size / bucket_bytes))
    bucket = (
        pmod(xxhash64(lit(seed), "record"), lit(num_buckets))
        .cast("int")
        .alias("bucket")
    )

    bucket_counts = records.ledger.groupBy(bucket).count()
    start_offset = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    bucket_offsets = LookupTable.of(
        bucket_counts.select("bucket", start_offset.alias("start"))
    )

    # Spark's shuffle() is Fisher-Yates, seeded with the seed plus the partition index, which here is the bucket id.
    shuffled_df = (
        records.rows.select(bucket, struct("*").alias("held"))
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(collect_list("held").alias("held"))
        .select(
            "bucket",
            shuffle(array_sort("held", _compare_record_keys), seed).alias("held"),
        )
        .select("bucket", posexplode("held").alias("place", "row"))
        .select("bucket", "place", "row.*")
    )
    total_rows = max(records.count, 1)
    sharded_df = (
        shuffled_df.join(bucket_offsets.side, "bucket", "left")
        .withColumn(
            "shard", expr(f"cast((start + place) * {shards} div {total_rows} as int)")
        )
        .withColumn(
            "slot",
            expr(
                f"start + place - (shard * {total_rows}L + {shards - 1}) div {shards}"
            ),
        )
    )
    return unwrap_columns(sharded_df, "shard", "slot")


def write_shards(
    df: DataFrame,
    path: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the shuffled rows as Parquet to ``<path>/shard=N`` and return the written table.

    ``path`` must not exist. Each bucket is written by the task that shuffled it. Reading a shard's files in
    filename order yields its rows in slot order.
    """
    sharded_df = shuffle_into_shards(df, shards, seed, bucket_bytes)
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return read_table(df.sparkSession, path, sharded_df.schema)
