"""General-purpose DataFrame helpers."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, to_date, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from switchboard.session import stage

TASK_BYTES_SETTING = "spark.switchboard.taskBytes"
TASK_BYTES = 128 << 20
# To avoid idle cores, tasks may shrink to this fraction of the target size.
_MIN_TASK_FRACTION = 1 / 16
_BYTES_PER_FIELD = 12


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it as a single identifier."""
    return f"`{name.replace('`', '``')}`"


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(struct).alias("row"))
        .select("row.*")
        .limit(0)
    )


def constant_frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a local relation from small, config-sized ``rows``, which Spark can read without a Python worker."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_string_fallback(dfs: Sequence[DataFrame]) -> DataFrame:
    type_counts = Counter(
        name
        for name, _ in {
            (name.lower(), dtype) for df in dfs for name, dtype in df.dtypes
        }
    )
    return union_all(
        df.withColumns(
            {
                name: col(name).cast("string")
                for name in df.columns
                if type_counts[name.lower()] > 1
            }
        )
        for df in dfs
    )


def rebalance_for_write(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Colocate rows by output partition and split skewed partitions, so the file count scales with data size."""
    return df.hint("rebalance", *partition_columns)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's partition count, for compute-heavy stages that Spark must not coalesce."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_row_bytes(*columns: str) -> Column:
    """Estimate the in-memory size of the given columns, in bytes per row."""
    return octet_length(F.struct(*map(quoted, columns)).cast("string")).cast(
        "long"
    ) + _BYTES_PER_FIELD * len(columns)


def estimate_num_partitions(df: DataFrame, total_bytes: int) -> int:
    """Estimate the partition count for a DataFrame that will expand to ``total_bytes`` after the shuffle.

    Adaptive query execution uses compressed shuffle sizes and cannot account for rows being exploded afterwards.
    """
    spark = df.sparkSession
    partitions_by_size = total_bytes / int(
        spark.conf.get(TASK_BYTES_SETTING, str(TASK_BYTES))
    )
    return math.ceil(
        max(
            1,
            partitions_by_size,
            min(
                spark.sparkContext.defaultParallelism,
                partitions_by_size / _MIN_TASK_FRACTION,
            ),
        )
    )


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Return a column's distinct UTC dates, sorted. Dates have low cardinality, so they are safe to collect."""
    days = df.select(to_date(column)).dropna().distinct()
    return sorted(day for (day,) in days.collect())


def split_ids_and_errors(
    df: DataFrame, columns: Sequence[str], source_column: str = "file_key"
) -> tuple[DataFrame, DataFrame]:
    """Split a reader's output into distinct ids and rejected inputs, parsing the source only once.

    ``df`` has ``problem`` set for invalid inputs and ``first_id`` set for rows with an id. The first result
    contains ``columns``; the second contains ``source_column`` and ``reason``.
    """
    problem = col("problem")
    rejection = when(
        problem.isNotNull(), F.struct(source_column, problem.alias("reason"))
    )
    filtered_df = df.where("problem is not null or first_id is not null")
    staged_df = stage(
        filtered_df.select(rejection.alias("rejection"), *columns).distinct()
    )
    return (
        staged_df.where("rejection is null").drop("rejection"),
        staged_df.where("rejection is not null").select("rejection.*"),
    )
