"""Near-duplicate detection using banded MinHash LSH, sequential Bayesian pruning and exact verification.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). Identical texts are first collapsed into one node.
Nodes that share a band form a bucket. Buckets are processed in two passes, so that the cost of a group of
near-duplicates is linear in its size:

1. Compare each node with the pivots of its buckets. This connects almost every group.
2. In buckets that still span several groups, compare all cross-group pairs to recover edges the pivots missed.
   Large sets of texts that only share a template skip this where their full shingle sets rule out any match.

Pairs are only materialised inside tasks. They are pruned by signature first, and texts are fetched only for the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from switchboard.llm.batches import (
    sizes_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    segment_sums,
)
from switchboard.llm.minhash import (
    NUM_HASHES,
    SIGNATURE_DTYPE,
    SimilarityConfig,
    permutation_multipliers,
    shingle_sets,
    signature,
    prune_candidate_pairs,
)
from switchboard.llm.records import fingerprint, assign_record_keys, own, unwrap_columns
from switchboard.llm.tiles import get_tile_comparisons, per_tile, assign_tiles
from switchboard.llm.words import sanitize_text
from switchboard.operators.components import connected_components
from switchboard.operators.joins import LookupTable, apply_bloom_filter, salted_join
from switchboard.session import stage

PRODUCTION_SIMILARITY = SimilarityConfig()
# A node's weight is its text size in bytes plus a fixed overhead, so a block holds about 128 nodes, or fewer long ones.
BLOCK_WEIGHT = 4 << 20
_NODE_WEIGHT = 32 << 10
# If a node would be compared with more blocks than this, it is cheaper to count its shared shingles first.
_LARGE_GROUP_BLOCKS = 64


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    multipliers = permutation_multipliers(similarity.seed)

    @arrow_udf("n_shingles bigint, signature binary")
    def compute_minhash(batch: pa.Array) -> pa.Array:
        sizes, signatures = [], []
        for chunk in iter_chunk_slices(batch):
            for shingles in shingle_sets(batch[chunk], similarity.shingle_words):
                sizes.append(len(shingles))
                signatures.append(signature(shingles, multipliers))
        columns = [pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "signature"])

    weight = (octet_length("text").cast("bigint") + _NODE_WEIGHT).alias("weight")
    return texts.withColumn("signed", compute_minhash("text")).select(
        "member", "text_key", weight, "signed.*"
    )


def _bucket_members(nodes: DataFrame, band_rows: int) -> DataFrame:
    """Return the non-pivot members of each LSH bucket. The ``pivot`` is the bucket's lowest node id."""
    band_bytes = band_rows * SIGNATURE_DTYPE.itemsize
    bucket_exprs = (
        f"xxhash64({n}, substring(signature, {n * band_bytes + 1}, {band_bytes}))"
        for n in range(NUM_HASHES // band_rows)
    )
    banded = nodes.selectExpr(
        "node",
        "weight",
        f"posexplode(array({', '.join(bucket_exprs)})) as (band, bucket)",
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("nodes")
    )
    shared_buckets = LookupTable.of(buckets.where("nodes > 1").drop("nodes"))
    return shared_buckets.join_to(banded, ["bucket"]).where("node != pivot")


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Build one comparison group per pivot, with the pivot as its only active node."""
    stack_expr = f"stack(2, node, weight, true, pivot, {_NODE_WEIGHT}L, false) as (node, weight, passive)"
    return (
        members.selectExpr("pivot as group", stack_expr)
        .distinct()
        .selectExpr("*", "node as component", "0 as band")
    )


def _find_unresolved_groups(members: DataFrame, subgroup: Column) -> LookupTable:
    """Return the members of groups that span several subgroups, marking the subgroup with the most weight as passive.

    Nodes in the same subgroup do not need to be compared.
    """
    members = members.withColumn("kin", subgroup)
    subgroup_weights = members.groupBy("group", "kin").agg(
        F.sum("weight").alias("weight")
    )
    group_weights = subgroup_weights.groupBy("group").agg(
        F.max(struct("weight", "kin")).alias("most"), F.sum("weight").alias("total")
    )
    unresolved = LookupTable.of(group_weights.where("total > most.weight")).join_to(
        members, ["group"]
    )
    comparison_exprs = (
        "kin = most.kin as passive",
        "total - if(kin = most.kin, most.weight, 0) as to_meet",
    )
    return LookupTable.of(
        unresolved.selectExpr(
            "group", "node", "weight", "component", "band", *comparison_exprs
        )
    )


def _find_mutually_dissimilar_nodes(
    candidates: LookupTable,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return candidate nodes that cannot match each other unless they are already in the same component.

    Two sets reach Jaccard similarity t only if the smaller shares at least 2t / (1 + t) of its shingles with the other.
    Each returned node shares less than that with the candidates of all other components combined.
    """

    @arrow_udf("array<bigint>")
    def extract_shingles(batch: pa.Array) -> pa.Array:
        sets = (
            shingles
            for chunk in iter_chunk_slices(batch)
            for shingles in shingle_sets(batch[chunk], similarity.shingle_words)
        )
        return pa.array(
            [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
        )

    candidate_nodes = candidates.join_to(
        nodes.select("node", "text_key", "n_shingles"), ["node"]
    )
    node_shingles = stage(
        _with_texts(candidate_nodes, texts).select(
            "node", "component", extract_shingles("text").alias("shingles")
        )
    )
    occurrences = node_shingles.select(
        "node", "component", explode("shingles").alias("shingle")
    )
    shingle_flags = occurrences.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_common")
    )
    common_shingles = LookupTable.of(shingle_flags.where("is_common").select("shingle"))
    shared_counts = candidate_nodes.join(
        common_shingles.join_to(occurrences, ["shingle"], "left_semi")
        .groupBy("node")
        .count(),
        "node",
        "left",
    )
    is_dissimilar = f"coalesce(count, 0) * {100 + similarity.percent} < n_shingles * {2 * similarity.percent}"
    return shared_counts.where(is_dissimilar).selectExpr("node", "true as is_loner")


def _with_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each row to its ``text``. A Bloom filter drops almost all other texts at the scan."""
    filtered_texts = apply_bloom_filter(
        texts.drop("member"), rows.select("text_key")
    ).dropDuplicates(["text_key"])
    return salted_join(rows, filtered_texts, ["text_key"])


def _find_candidate_pairs(
    tile: pa.Table, least_matches: list[int], band_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's candidate pairs. A pair is only emitted for the first band it shares."""
    left_rows, right_rows, should_compare = get_tile_comparisons(tile)
    component_ids = tile["component"].to_numpy()
    left, right = np.nonzero(
        should_compare & (component_ids[left_rows, None] != component_ids[right_rows])
    )
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_numpy()), SIGNATURE_DTYPE
    ).reshape(-1, NUM_HASHES)
    left, right = prune_candidate_pairs(
        signatures, left_rows[left], right_rows[right], least_matches
    )
    for start in range(0, tile["band"][0].as_py() * band_rows, band_rows):
        if not len(left):
            break
        band = signatures[:, start : start + band_rows]
        band_differs = (band[left] != band[right]).any(axis=1)
        left = left[band_differs]
        right = right[band_differs]
    return left, right


def _verify_pairs(
    tile: pa.Table,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[tuple]:
    """Yield node pairs whose exact Jaccard similarity meets the threshold, skipping pairs already connected."""
    sets = shingle_sets(tile["text"].chunk(0), similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = sizes_to_offsets(sizes)
    unique_shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    node_ids = tile["node"].to_numpy()
    component_ids = tile["component"].to_numpy().copy()
    unique_left_rows, pair_offsets = np.unique(left_rows, return_index=True)
    for left, candidates in zip(
        unique_left_rows, np.split(right_rows, pair_offsets)[1:], strict=True
    ):
        candidates = candidates[component_ids[candidates] != component_ids[left]]
        in_left = np.zeros(len(unique_shingles), bool)
        in_left[shingle_ids[offsets[left] : offsets[left + 1]]] = True
        overlap = segment_sums(
            in_left[shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]],
            sizes_to_offsets(sizes[candidates]),
        )
        for right in candidates[
            100 * overlap
            >= similarity.percent * (sizes[left] + sizes[candidates] - overlap)
        ]:
            if component_ids[right] != component_ids[left]:
                component_ids[component_ids == component_ids[right]] = component_ids[
                    left
                ]
                yield node_ids[left], node_ids[right]


def _find_similarity_edges(
    members: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return verified edges (left, right) that connect all similar members of each group."""
    find_candidates = partial(
        _find_candidate_pairs,
        least_matches=similarity.least_matches(),
        band_rows=similarity.band_rows(),
    )

    def prune_tile(tile: pa.Table) -> pa.Table:
        return tile.take(np.union1d(*find_candidates(tile)))

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = np.array(
            list(_verify_pairs(tile, *find_candidates(tile), similarity)), np.int64
        ).reshape(-1, 2)
        return pa.table({"left": edges[:, 0], "right": edges[:, 1]})

    signatures = LookupTable.of(
        apply_bloom_filter(nodes, members.select("node")).select(
            "node", "text_key", "signature"
        )
    )
    tiles = signatures.join_to(assign_tiles(members, block_weight), ["node"])
    pruned_tiles = stage(per_tile(tiles, prune_tile, tiles.schema))
    return per_tile(
        _with_texts(pruned_tiles, texts), verify_tile, "left bigint, right bigint"
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> LookupTable:
    find_edges = partial(
        _find_similarity_edges,
        nodes=nodes,
        texts=texts,
        similarity=similarity,
        block_weight=block_weight,
    )
    members = stage(_bucket_members(nodes, similarity.band_rows()))
    components = connected_components(find_edges(stage(_group_by_pivot(members))))

    member_components = components.join_to(members, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )
    unresolved = _find_unresolved_groups(
        member_components.withColumnRenamed("bucket", "group"), col("component")
    )
    if unresolved.is_empty:
        return components
    comparison_costs = unresolved.rows.groupBy("node", "component").agg(
        F.sum("to_meet").alias("to_meet")
    )
    expensive_nodes = LookupTable.of(
        comparison_costs.where(
            col("to_meet") > _LARGE_GROUP_BLOCKS * block_weight
        ).drop("to_meet")
    )
    if not expensive_nodes.is_empty:
        flagged_members = LookupTable.of(
            _find_mutually_dissimilar_nodes(expensive_nodes, nodes, texts, similarity)
        ).join_to(unresolved.rows, ["node"], "left")
        unresolved = _find_unresolved_groups(
            flagged_members, expr("if(is_loner, -1, component)")
        )
    extra_edges = LookupTable.of(find_edges(unresolved.rows))
    return (
        components
        if extra_edges.is_empty
        else connected_components(extra_edges.rows.union(components.rows))
    )


def _assign_group_representatives(
    member: Column,
    text: Column,
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return each row's ``member`` and ``n_shingles``, with the minimum member of its group as ``leader``."""
    texts = docs.select(member.alias("member"), text.alias("text")).withColumn(
        "text_key", fingerprint(col("text"))
    )
    signatures = stage(_compute_signatures(texts, similarity))
    nodes = stage(
        signatures.where("n_shingles > 0")
        .groupBy("text_key", "weight", "n_shingles")
        .agg(
            first("signature").alias("signature"),
            F.min("member").alias("least"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    duplicate_nodes = (
        _find_components(nodes, texts, similarity, block_weight)
        .join_to(nodes.drop("signature"), ["node"], "left")
        .where("copies > 1 or component is not null")
        .withColumn("component", coalesce("component", "node"))
    )
    representatives = LookupTable.of(
        duplicate_nodes.groupBy("component").agg(F.min("least").alias("leader"))
    )
    representative_by_text = LookupTable.of(
        representatives.join_to(duplicate_nodes, ["component"]).select(
            "text_key", "leader"
        )
    )
    assignments = representative_by_text.join_to(
        signatures.drop("signature"), ["text_key"], "left"
    )
    return assignments.selectExpr(
        "member", "n_shingles", "coalesce(leader, member) as leader"
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = PRODUCTION_SIMILARITY,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the lowest doc_id in the connected component) and kept for each row.

    Words are split on ASCII whitespace, and A-Z is lowercased. Every match is verified on the full shingle sets of
    untruncated texts, and the threshold is inclusive. Null texts and texts without words have no shingles or matches.
    Rows are separate documents even if they share a doc_id, so duplicates of a kept row are all marked kept. A null
    doc_id becomes the component_id only if the group has no other doc_id. Other columns are ignored.
    """
    member = struct(isnull("doc_id").alias("unnamed"), "doc_id")
    return _assign_group_representatives(
        member, sanitize_text(), docs, similarity, block_weight
    ).selectExpr(
        "member.doc_id",
        "n_shingles",
        "leader.doc_id as component_id",
        "member = leader as kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = PRODUCTION_SIMILARITY,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return the row with the lowest doc_id in each group, unchanged. Ties are broken deterministically."""
    records = assign_record_keys(docs, lit(0))
    member = struct(isnull(own("doc_id")).alias("unnamed"), own("doc_id"), "record")
    assignments = _assign_group_representatives(
        member, sanitize_text(own("text")), records.rows, similarity, block_weight
    )
    duplicates = LookupTable.of(
        assignments.where("member != leader").select("member.record")
    )
    return unwrap_columns(records.rows.join(duplicates.side, "record", "left_anti"))
