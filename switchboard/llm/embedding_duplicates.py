"""Find near-duplicate embeddings: probe inverted lists, filter by quantised distance, and rerank by exact cosine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from switchboard.errors import ParameterError
from switchboard.llm.batches import sizes_to_offsets, concat_ranges, segment_sums
from switchboard.llm.quantization import SUBSPACE_DIMENSIONS, IvfPqIndex
from switchboard.llm.records import fingerprint
from switchboard.llm.tiles import get_tile_comparisons, per_tile, assign_tiles
from switchboard.operators.components import connected_components
from switchboard.operators.joins import LookupTable
from switchboard.session import stage, stage_with_metrics

SAMPLE_SIZE = 16_384
BLOCK_ROWS = 1024
_VECTORS_PER_LIST = 256
_SAMPLES_PER_LIST = 4
_IS_FINITE_NONZERO = (
    "forall(vector, x -> abs(x) < double('inf')) and exists(vector, x -> x != 0)"
)


def _normalize_vectors(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """L2-normalise vectors, then truncate or zero-pad to ``dimensions``. Resizing never increases pairwise distances."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = sizes_to_offsets(sizes)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), sizes)
    values /= np.repeat(np.sqrt(segment_sums(np.square(values), offsets)), sizes)
    normalized = np.zeros((len(sizes), dimensions))
    clipped_sizes = np.minimum(sizes, dimensions)
    normalized[np.arange(dimensions) < clipped_sizes[:, None]] = values[
        concat_ranges(offsets[:-1], clipped_sizes)
    ]
    return normalized


def _normalize_for_index(vectors: pa.ListArray, index: IvfPqIndex) -> np.ndarray:
    return _normalize_vectors(vectors, index.centroids.shape[1]).astype(np.float32)


def _fit_index(
    points: DataFrame, num_points: int, sample_size: int, lists: int | None
) -> IvfPqIndex:
    """Fit an index sized for the ``space`` with the most vectors. Keys are hashes, so the lowest form a random sample."""
    space_counts = points.groupBy("space").count()
    max_count, dimensions = space_counts.agg(
        F.max(struct("count", "space.dimensions"))
    ).first()[0]
    candidates = points.where(
        col("key.high") / 2.0**64 + 0.5 <= 2 * sample_size / num_points
    )
    sample = (
        candidates.orderBy("key")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    normalized = _normalize_vectors(
        sample, math.ceil(dimensions / SUBSPACE_DIMENSIONS) * SUBSPACE_DIMENSIONS
    )
    lists = lists or math.ceil(
        min(max_count / _VECTORS_PER_LIST, len(normalized) / _SAMPLES_PER_LIST)
    )
    return IvfPqIndex.fit(normalized.astype(np.float32), lists)


def _encode_vectors(
    points: DataFrame, broadcast_index: Broadcast, radius: float
) -> DataFrame:
    @arrow_udf("home bigint, probes array<bigint>, code binary, error float")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = IvfPqIndex(*broadcast_index.value)
        for vectors in batches:
            normalized = _normalize_for_index(vectors, index)
            list_ids, probes = index.probes(normalized, radius)
            codes, errors = index.encode(normalized, list_ids)
            columns = {
                "home": list_ids,
                "probes": probes,
                "code": [code.tobytes() for code in codes],
                "error": errors,
            }
            yield pa.record_batch(columns).to_struct_array()

    return points.withColumn("coded", encode("vector")).select(
        "node", "space", "copies", "vector", "coded.*"
    )


def _is_compared_in_other_list(
    members: pa.Table, queries: pa.Table, list_id: int
) -> np.ndarray:
    """Flag pairs handled elsewhere: vectors that probe each other's lists are compared only in the lower-numbered one."""
    query_list_ids, inverse = np.unique(queries["home"].to_numpy(), return_inverse=True)
    probed_ids = pc.list_flatten(members["probes"]).to_numpy()
    member_rows = pc.list_parent_indices(members["probes"]).to_numpy()
    is_relevant = (probed_ids < list_id) & np.isin(probed_ids, query_list_ids)
    probe_mask = np.zeros((len(members), len(query_list_ids)), bool)
    probe_mask[
        member_rows[is_relevant],
        np.searchsorted(query_list_ids, probed_ids[is_relevant]),
    ] = True
    return probe_mask[:, inverse]


def _find_similar_pairs(
    tile: pa.Table, index: IvfPqIndex, radius: float, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    left_rows, right_rows, should_compare = get_tile_comparisons(tile)
    if not should_compare.any():
        return left_rows[:0], right_rows[:0]
    members = tile.take(left_rows)
    queries = tile.take(right_rows)
    list_id = members["home"][0].as_py()
    codes = np.frombuffer(b"".join(members["code"].to_numpy()), np.uint8).reshape(
        len(left_rows), -1
    )
    vectors = tile["vector"].chunk(0)
    query_vectors = _normalize_for_index(vectors.take(right_rows), index)
    is_candidate = should_compare & index.may_be_within(
        radius, list_id, codes, members["error"].to_numpy(), query_vectors
    )
    is_candidate &= ~_is_compared_in_other_list(members, queries, list_id)

    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left_rows = left_rows[row_mask]
    right_rows = right_rows[col_mask]
    normalized = _normalize_vectors(vectors, len(vectors[0]))
    i, j = np.nonzero(
        is_candidate[row_mask][:, col_mask]
        & (normalized[left_rows] @ normalized[right_rows].T >= threshold)
    )
    return left_rows[i], right_rows[j]


def _find_component_roots(
    num_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum row index in each row's connected component, using union-find with path compression."""
    roots = np.arange(num_rows)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _summarize_edges(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce a tile's edges to one row per linked node, with its neighbour count (including copies) and component root."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    summary = pa.table(
        {
            "node": nodes,
            "links": degrees.astype(np.int64),
            "root": nodes[_find_component_roots(len(nodes), left, right)],
        }
    )
    return summary.filter(degrees > 0)


def _find_duplicate_groups(
    points: DataFrame,
    index: IvfPqIndex,
    threshold: float,
    probe_radius_ratio: float,
    block_rows: int,
) -> DataFrame:
    """Return key, n_links and component_id for each distinct vector that has an exact or near duplicate."""
    radius = math.sqrt(2 - 2 * threshold)
    broadcast_index = points.sparkSession.sparkContext.broadcast(tuple(index))
    probes = stage(
        _encode_vectors(points, broadcast_index, probe_radius_ratio * radius)
    ).withColumn("list", explode("probes"))
    members = probes.selectExpr(
        "*", "struct(space, list) as group", "1 as weight", "list != home as passive"
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _summarize_edges(
            tile,
            *_find_similar_pairs(
                tile, IvfPqIndex(*broadcast_index.value), radius, threshold
            ),
        )

    tiles = assign_tiles(members.drop("space", "list"), block_rows)
    edge_summaries = stage(
        per_tile(tiles, search_tile, "node bigint, links bigint, root bigint")
    )
    components = connected_components(
        edge_summaries.selectExpr("node as left", "root as right")
    )
    link_counts = LookupTable.of(
        edge_summaries.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components.side, "node")
    )
    duplicates = (
        points.select("node", "key", "copies", "least")
        .join(link_counts.side, "node", "left")
        .selectExpr(
            "key",
            "least",
            "coalesce(links, 0) + copies - 1 as n_links",
            "coalesce(component, node) as group",
        )
        .where("n_links > 0")
    )
    component_ids = LookupTable.of(
        duplicates.groupBy("group").agg(F.min("least").alias("component_id"))
    )
    return component_ids.join_to(duplicates, ["group"]).select(
        "key", "n_links", "component_id"
    )


def group_embeddings(
    embeddings: DataFrame,
    threshold: float,
    sample_size: int = SAMPLE_SIZE,
    lists: int | None = None,
    probe_radius_ratio: float = 1.0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link ``embedding`` vectors with the same ``label`` and a float64 cosine similarity of at least ``threshold``.

    Returns one row per input row: vec_id, n_links, component_id (the connected component's minimum vec_id) and kept.

    The index is fitted on at most ``sample_size`` vectors, and every vector is encoded and searched. Probing and
    table-lookup distances prune only by safe bounds, so the sample and the number of ``lists`` affect speed, not
    results. The default is one list per 256 vectors, capped by the sample size; increase that as the table grows.
    A ``probe_radius_ratio`` below 1 probes only that fraction of the radius needed for full recall, trading a
    little recall for a much smaller shuffle.

    Identical vectors are searched once. Large lists are split into tiles of ``block_rows``, which return counts and
    spanning edges. Exact counts for n distinct near duplicates still require n² dot products.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite component, or has a null
    label. Vectors of different lengths are never linked to each other. Rows count separately even if they are
    identical or share a vec_id. A null vec_id is used as component_id only if the group has no non-null vec_id.
    Other columns are ignored.
    """
    if (
        not 0 < threshold < 1
        or not 0 <= probe_radius_ratio <= 1
        or sample_size < 16
        or min(block_rows, lists or 1) < 1
    ):
        raise ParameterError(
            "need a threshold and a reach between 0 and 1, a sample of 16 or more, and positive sizes"
        )
    vectors = embeddings.selectExpr(
        "vec_id", "label", "embedding as vector"
    ).withColumn(
        "key",
        when(
            expr(f"label is not null and {_IS_FINITE_NONZERO}"),
            fingerprint(col("label"), col("vector")),
        ),
    )
    points, num_points = stage_with_metrics(
        vectors.where("key is not null")
        .groupBy(
            "key", struct("label", size("vector").alias("dimensions")).alias("space")
        )
        .agg(
            first("vector").alias("vector"),
            F.min("vec_id").alias("least"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id()),
        count("*"),
    )
    if num_points:
        groups = _find_duplicate_groups(
            points,
            _fit_index(points, num_points, sample_size, lists),
            threshold,
            probe_radius_ratio,
            block_rows,
        )
    else:
        groups = points.selectExpr("key", "copies as n_links", "least as component_id")
    return (
        LookupTable.of(groups)
        .join_to(vectors.select("vec_id", "key"), ["key"], "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) as n_links",
            "coalesce(component_id, vec_id) as component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
