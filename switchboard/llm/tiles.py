"""Tiled pairwise comparison within groups, with bounded task size and without materialising a row per pair."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from switchboard.operators.frames import get_shuffle_partitions
from switchboard.operators.joins import LookupTable

_TILE_KEY_COLUMNS = ("group", "low_block", "high_block")


def assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign the staged ``members`` (group, node, weight, passive, ...) to tiles of at most two blocks each.

    Each pair in a group is compared in exactly one tile, unless both members are ``passive``. A small group forms
    a single tile; a larger one is hash-partitioned into blocks of about ``block_weight``. Passive blocks are never
    paired with each other, so their cost is only the number of passive members times the number of active blocks.
    """
    group_weights = members.groupBy("group").agg(
        expr("sum(if(passive, 0, weight)) as active_weight"),
        expr("sum(if(passive, weight, 0)) as passive_weight"),
    )
    large_groups = group_weights.where(
        f"active_weight + passive_weight > {block_weight}"
    ).selectExpr(
        "group",
        f"ceil(active_weight / {block_weight}) as active_blocks",
        f"ceil(passive_weight / {block_weight}) as passive_blocks",
    )
    block_expr = "if(passive, active_blocks + pmod(xxhash64(node), passive_blocks), pmod(xxhash64(node), active_blocks))"
    tile_count_expr = "coalesce(active_blocks + if(passive, 0, passive_blocks), 1)"
    return (
        LookupTable.of(large_groups)
        .join_to(members, ["group"], "left")
        .where(f"{tile_count_expr} > 0")
        .selectExpr(
            "*",
            f"coalesce({block_expr}, 0) as block",
            f"explode(sequence(0L, {tile_count_expr} - 1)) as partner",
        )
        .selectExpr(
            *members.columns,
            "block",
            "least(block, partner) as low_block",
            "greatest(block, partner) as high_block",
        )
    )


def per_tile(
    tiles: DataFrame, work: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    partitioned_df = tiles.repartition(
        get_shuffle_partitions(tiles), *_TILE_KEY_COLUMNS
    )
    return partitioned_df.groupBy(*_TILE_KEY_COLUMNS).applyInArrow(
        lambda tile: work(tile.combine_chunks()), schema
    )


def get_tile_comparisons(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left row indices (active only), right row indices and a boolean mask of pairs to compare."""
    block, node, passive = (
        tile[name].to_numpy() for name in ("block", "node", "passive")
    )
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    left = np.flatnonzero((block == low) & ~passive)
    right = np.flatnonzero(block == high)
    return (
        left,
        right,
        (low != high) | passive[right] | (node[left, None] < node[right]),
    )
