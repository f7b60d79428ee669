"""Join strategies selected from measured sizes: broadcast small tables and salt skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from switchboard.session import stage_with_metrics

BROADCAST_SETTING = "spark.switchboard.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 << 20
# Keys with more rows than this are split into salt buckets of roughly this size.
ROWS_PER_SALT = 5_000
_HASH_ROW_OVERHEAD_BYTES = 48
# A Bloom filter has at most 2**21 64-bit words, and each key sets four bits in a single word.
_BLOOM_INDEX_BITS = 21
_BLOOM_BITS_PER_KEY = 4


def _estimate_hash_table_bytes() -> Column:
    return coalesce(
        F.sum(octet_length(struct("*").cast("string")) + _HASH_ROW_OVERHEAD_BYTES),
        lit(0),
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_SETTING, str(MAX_BROADCAST_BYTES)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the threshold. Sizing runs an action, so ``df`` should be cheap to compute."""
    return (
        broadcast(df)
        if df.agg(_estimate_hash_table_bytes()).first()[0]
        <= _get_broadcast_threshold(df)
        else df
    )


@dataclass(frozen=True)
class LookupTable:
    """A staged lookup table with a few rows per join key, whose size is measured during staging."""

    rows: DataFrame
    is_empty: bool
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        return cls.measuring(df)[0]

    @classmethod
    def measuring(cls, df: DataFrame, *aggregates: Column) -> tuple:
        """Stage ``df`` and return its lookup table, followed by the values of any additional ``aggregates``."""
        staged_df, size_bytes, *metrics = stage_with_metrics(
            df, _estimate_hash_table_bytes(), *aggregates
        )
        return (
            cls(staged_df, size_bytes == 0, size_bytes <= _get_broadcast_threshold(df)),
            *metrics,
        )

    def where(self, condition: Column | str) -> LookupTable:
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: Column | str) -> LookupTable:
        """Select ``columns``, which must not grow the table beyond its measured size."""
        return replace(self, rows=self.rows.select(*columns))

    def named(self, *columns: str) -> LookupTable:
        return replace(self, rows=self.rows.toDF(*columns))

    @property
    def side(self) -> DataFrame:
        """The DataFrame to use in joins without key skew, with a broadcast hint if it is small enough."""
        return broadcast(self.rows) if self.is_small else self.rows

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` on all of this table's columns without shuffling it. Large tables may yield false positives."""
        if self.is_small:
            return df.join(self.side, self.rows.columns, "left_semi")
        return apply_bloom_filter(df, self.rows)

    def join_to(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        rows_per_salt: int = ROWS_PER_SALT,
    ) -> DataFrame:
        """Join ``df`` to this table, using a broadcast join if the table is small and a salted shuffle join otherwise."""
        if self.is_small:
            return df.join(self.side, list(join_keys), how)
        if how in ("inner", "left_semi"):
            df = apply_bloom_filter(df, self.rows.select(*join_keys))
        return salted_join(df, self.rows, join_keys, how, rows_per_salt)


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` map-side to the rows that match ``keys_df`` on its columns, plus a few false positives.

    Only the Bloom filter's non-zero words are broadcast, so its size scales with the number of keys
    up to a fixed limit. The false positive rate is 5% at 20 million keys.
    """
    hash_expr = f"xxhash64({', '.join(f'cast(`{name}` as {data_type})' for name, data_type in keys_df.dtypes)})"
    word_index = expr(f"shiftrightunsigned({hash_expr}, {64 - _BLOOM_INDEX_BITS})")
    bit_positions = (
        f"cast(shiftright({hash_expr}, {6 * n}) & 63 as int)"
        for n in range(_BLOOM_BITS_PER_KEY)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def parse_matching_files(
    files_df: DataFrame, keys: LookupTable, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse the files that match the distinct ``keys``. ``parse`` must preserve the key columns.

    Raw files are never shuffled. Keys too large to broadcast are applied as a Bloom filter, then joined to the
    parsed rows. This uses an inner join because Catalyst would push a semi join down to the raw files.
    """
    parsed_df = parse(keys.prefilter(files_df))
    return parsed_df if keys.is_small else parsed_df.join(keys.rows, keys.rows.columns)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has a few rows per key, salting any skewed keys.

    Supports inner, left, semi and anti joins. The join keys of ``df`` are scanned twice.

    Adaptive query execution cannot split a skewed key when the other side is aggregated by that key. Instead,
    rows with skewed keys are counted and distributed across salts, and ``lookup_df`` is replicated per salt.
    """
    join_keys = list(join_keys)
    skewed_keys = LookupTable.of(
        df.groupBy(*join_keys)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .where("_salts > 1")
    )
    if skewed_keys.is_empty:
        return df.join(lookup_df, join_keys, how)
    num_salts = expr("coalesce(_salts, 1)")
    hashable_columns = [
        name
        for name, data_type in df.dtypes
        if "map<" not in data_type and "variant" not in data_type
    ]
    # Include the partition id so that identical rows are also distributed across salts.
    row_hash = xxhash64(spark_partition_id(), *hashable_columns)
    salted_df = (
        df.withColumn("_salt", row_hash)
        .join(skewed_keys.side, join_keys, "left")
        .withColumn("_salt", pmod("_salt", num_salts))
    )
    replicated_df = lookup_df.join(skewed_keys.side, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
