"""Skew-tolerant ranking and row numbering within groups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    translate,
    unix_date,
    unix_micros,
)

from switchboard.operators.joins import broadcast_if_small
from switchboard.session import stage, stage_with_metrics

# Maximum group size to sort in a single task.
MAX_GROUP_ROWS = 20_000


def _invert_sort_order(value: Column, data_type: str) -> Column:
    """Return an expression that sorts in the reverse order of ``value``."""
    if data_type == "string":
        # Complement the bytes. The trailing 'G' makes a prefix sort after longer strings that start with it.
        return concat(
            translate(F.hex(value), "0123456789ABCDEF", "FEDCBA9876543210"), lit("G")
        )
    if data_type == "boolean":
        return ~value
    to_number = {"timestamp": unix_micros, "date": unix_date}.get(data_type)
    return bitwise_not(to_number(value) if to_number else value)


def build_sort_key(order_by: Iterable[tuple[Column, str, bool]]) -> Column:
    """Build one ascending sort key from (value, data type, descending) tuples, treating null as the largest value.

    The first row can then be selected as a minimum, which allows partial aggregation before the shuffle.
    """
    fields = []
    for value, data_type, descending in order_by:
        fields += (
            [value.isNotNull(), _invert_sort_order(value, data_type)]
            if descending
            else [value.isNull(), value]
        )
    return struct(*fields)


def get_top_row_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[tuple[str, bool]],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row per key, ordered by (column, descending) pairs, with ``aggregates`` over all the key's rows.

    Null keys are grouped together, and null sorts as the largest value.
    """
    column_types = dict(df.dtypes)
    sort_key = build_sort_key(
        (col(name), column_types[name], descending) for name, descending in order_by
    )
    value_struct = struct(*(name for name in column_types if name not in key_columns))
    top_rows_df = df.groupBy(*key_columns).agg(
        min_by(value_struct, sort_key).alias("_best"), *aggregates
    )
    return top_rows_df.select(
        *key_columns, "_best.*", *top_rows_df.columns[len(key_columns) + 1 :]
    )


def _get_max_group_size(df: DataFrame, group_columns: Sequence[str]) -> int:
    return max(
        (
            row["count"]
            for row in df.groupBy(*group_columns).count().orderBy(desc("count")).take(1)
        ),
        default=0,
    )


def _add_row_numbers_by_range(
    df: DataFrame, group_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number rows within each range partition, then offset them by the group's row count in preceding partitions."""
    partitioned_df = stage(
        df.repartitionByRange(*group_columns, *order_by)
        .sortWithinPartitions(*group_columns, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    ).withColumn("_group", struct(*group_columns))
    group_window = Window.partitionBy("_group")
    preceding_row_count = F.sum("_rows").over(group_window.orderBy("_slice")) - col(
        "_rows"
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_start"))
        .select(
            "_group",
            "_slice",
            (preceding_row_count - col("_start") + 1).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    position = (col("_serial") + col("_shift")).alias("position")
    joined_df = partitioned_df.join(
        broadcast_if_small(stage(offsets_df)), ["_group", "_slice"]
    )
    return joined_df.select(*df.columns, position, "group_rows")


def add_row_numbers(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group. ``df`` should be staged, as group sizes are computed first.

    A window sorts an entire group in one task, so it is used only if every group is small.
    """
    if _get_max_group_size(df, group_columns) > max_group_rows:
        return _add_row_numbers_by_range(df, group_columns, order_by).drop("group_rows")
    position = row_number().over(Window.partitionBy(*group_columns).orderBy(*order_by))
    return df.withColumn("position", position.cast("bigint"))


def assign_chunks(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[str],
    chunk_size: int,
    max_group_size: int | None = None,
) -> DataFrame:
    """Split each group of the staged ``df`` into chunks of ``chunk_size`` rows, adding ``chunk`` (1-based) and ``is_last``.

    ``max_group_size`` is computed if not provided. Sorting is skipped if the largest group fits in one chunk.
    """
    if (
        _get_max_group_size(df, group_columns)
        if max_group_size is None
        else max_group_size
    ) <= chunk_size:
        return df.selectExpr("*", "1 as chunk", "true as is_last")
    chunked_df = _add_row_numbers_by_range(df, group_columns, order_by).withColumn(
        "chunk", expr(f"int((position - 1) div {chunk_size}) + 1")
    )
    return chunked_df.selectExpr(
        "*", f"chunk * {chunk_size}L >= group_rows as is_last"
    ).drop("position", "group_rows")


def add_running_totals(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[str],
    **amounts: Column,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each of ``amounts``, named after its keyword.

    Rows are range-partitioned and the partitions are summed in parallel. Only a partition's first group can
    start in an earlier partition, so the broadcast offsets have at most one row per partition.
    """
    partitioned_df = df.repartitionByRange(*group_columns, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    staged_df, max_partition_id = stage_with_metrics(partitioned_df, F.max("_slice"))
    staged_df = staged_df.withColumn("_group", struct(lit(0), *group_columns))
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        staged_df.groupBy("_group", "_slice")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "_group",
            "_slice",
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in amounts)
            ).alias("_carried"),
            count("*").over(preceding_window).alias("_earlier"),
        )
        .where("_earlier > 0")
    )
    cumulative_window = (
        Window.partitionBy("_slice", *group_columns)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (
            F.sum(amount).over(cumulative_window)
            + coalesce(col("_carried")[name], lit(0))
        ).alias(name)
        for name, amount in amounts.items()
    )
    repartitioned_df = staged_df.repartitionById((max_partition_id or 0) + 1, "_slice")
    return repartitioned_df.join(
        broadcast(offsets_df), ["_group", "_slice"], "left"
    ).select(*df.columns, *running_totals)
