"""Helpers for passing input rows through an operator, regardless of their schema or duplicates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, to_json, xxhash64
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from switchboard.operators.frames import quoted, get_shuffle_partitions
from switchboard.operators.joins import LookupTable
from switchboard.operators.ranking import add_running_totals
from switchboard.session import stage_with_metrics

_INPUT_COLUMN_PREFIX = "own_"
_COPIES_PER_BLOCK = 1000
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def own(name: str) -> str:
    """Return the internal alias that ``wrap_columns`` gives an input column."""
    return _INPUT_COLUMN_PREFIX + name.encode().hex()


def wrap_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Alias the input columns to internal names to avoid name collisions, and add ``working_columns``."""
    input_columns = (col(quoted(name)).alias(own(name)) for name in rows.columns)
    return rows.select(
        *input_columns,
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unwrap_columns(wrapped: DataFrame, *result_names: str) -> DataFrame:
    """Restore the input columns and add the results, replacing input columns of the same name (case-insensitive)."""
    input_names = (
        bytes.fromhex(alias.removeprefix(_INPUT_COLUMN_PREFIX)).decode()
        for alias in wrapped.columns
        if alias.startswith(_INPUT_COLUMN_PREFIX)
    )
    pending_results = {name.lower(): col(name) for name in result_names}
    columns = [
        pending_results.pop(name.lower(), col(own(name)).alias(name))
        for name in input_names
    ]
    return wrapped.select(*columns, *pending_results.values())


def fingerprint(*values: Column) -> Column:
    """Return a 128-bit hash of the values, wide enough to use as a key at any practical row count."""
    parts = [part for value in values for part in (value.isNull(), value)]
    return struct(
        xxhash64(lit(1), *parts).alias("high"), xxhash64(lit(2), *parts).alias("low")
    )


@dataclass(frozen=True)
class KeyedRecords:
    """A table whose rows each have a unique ``record`` key that is independent of partitioning."""

    rows: DataFrame
    """The wrapped input columns plus ``record``."""
    ledger: DataFrame
    """``record``, ``size`` and the metadata columns, staged so that planning never rescans the texts."""
    count: int
    size: int


def _content_hash(rows: DataFrame) -> Column:
    def to_hashable(name: str, data_type: object) -> Column:
        column = col(quoted(name))
        is_nested = isinstance(
            data_type, ArrayType | MapType | StructType | VariantType
        )
        return to_json(column, _LOSSLESS_TIMESTAMP_OPTIONS) if is_nested else column

    return fingerprint(
        *(to_hashable(field.name, field.dataType) for field in rows.schema)
    )


def _expand_and_key_copies(
    single_rows: DataFrame, duplicate_rows: DataFrame | None
) -> DataFrame:
    """Assign record keys to ``single_rows`` and to ``duplicate_rows``, each exploded in blocks into ``copies`` rows."""
    rows = single_rows.withColumn("copy", lit(0).cast("bigint"))
    if duplicate_rows is not None:
        blocks = duplicate_rows.selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_BLOCK}L)) as block"
        )
        copy_index = expr(
            f"explode(sequence(block, least(block + {_COPIES_PER_BLOCK}, copies) - 1))"
        )
        repartitioned = blocks.repartition(
            get_shuffle_partitions(blocks), "content", "block"
        )
        rows = rows.unionByName(
            repartitioned.withColumn("copy", copy_index).select(*rows.columns)
        )
    return rows.withColumn("record", struct("content", "copy")).drop(
        "content", "copy", "copies"
    )


def assign_record_keys(
    rows: DataFrame, size: Column, may_share_key: int = 1, **metadata_columns: Column
) -> KeyedRecords:
    """Key the rows by content hash. Duplicates are counted before the shuffle and distinguished by ``record.copy``.

    Numbering duplicates requires shuffling them. Rows with at most ``may_share_key`` copies skip this and share a key.
    """
    metadata = wrap_columns(
        rows, content=_content_hash(rows), size=size.cast("bigint"), **metadata_columns
    ).select("content", "size", *metadata_columns)
    copy_counts, max_copies, row_count, total_size = stage_with_metrics(
        metadata.groupBy(*metadata.columns).agg(F.count("*").alias("copies")),
        *(
            expr(f"coalesce({agg_expr}, 0)")
            for agg_expr in ("max(copies)", "sum(copies)", "sum(copies * size)")
        ),
    )
    keyed_metadata = _expand_and_key_copies(
        copy_counts.where("copies = 1"),
        copy_counts.where("copies > 1") if max_copies > 1 else None,
    )
    single_rows = wrap_columns(rows, content=_content_hash(rows))
    duplicate_rows = None
    if max_copies > may_share_key:
        duplicate_counts = LookupTable.of(
            copy_counts.where(col("copies") > may_share_key).select("content", "copies")
        )
        rows_with_counts = duplicate_counts.join_to(single_rows, ["content"], "left")
        single_rows = rows_with_counts.where("copies is null")
        duplicate_rows = rows_with_counts.where("copies > 0").dropDuplicates(
            ["content"]
        )
    return KeyedRecords(
        _expand_and_key_copies(single_rows, duplicate_rows),
        keyed_metadata,
        row_count,
        total_size,
    )


def sample_per_class(
    rows: DataFrame, label_col: str, value_col: str, max_per_class: int, seed: int
) -> DataFrame:
    """Sample up to ``max_per_class`` distinct values per label, taking the first in seeded hash order.

    Only the hashes are ranked; the sampled rows are then selected from the input with a semi join.
    """
    hashed_rows = (
        rows.select(label_col, value_col)
        .dropna()
        .withColumn("draw", xxhash64(lit(seed), label_col, value_col))
    )
    ranked = add_running_totals(
        hashed_rows.select(label_col, "draw").distinct(),
        [label_col],
        ["draw"],
        place=lit(1),
    )
    sampled_hashes = LookupTable.of(
        ranked.where(col("place") <= max_per_class).select("draw")
    )
    return sampled_hashes.join_to(hashed_rows, ["draw"], "left_semi").distinct()
