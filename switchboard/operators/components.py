"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, xxhash64

from switchboard.operators.joins import LookupTable
from switchboard.session import stage, stage_with_metrics


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, ordered by seeded hash (by node id for seed 0)."""

    def build_sort_key(node_column: str) -> Column:
        priority = xxhash64(lit(seed), node_column) if seed else lit(0)
        return struct(priority.alias("draw"), col(node_column).alias("node"))

    neighbours = edges.selectExpr(
        "stack(2, left, right, right, left) as (node, neighbour)"
    )
    min_neighbours = neighbours.groupBy("node").agg(
        F.min(build_sort_key("neighbour")).alias("least")
    )
    return min_neighbours.select(
        "node", least("least", build_sort_key("node"))["node"].alias("component")
    )


def _contract_edges(edges: DataFrame, representatives: LookupTable) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    left_mapped = representatives.named("left", "one").join_to(edges, ["left"])
    contracted = (
        representatives.named("right", "other")
        .join_to(left_mapped, ["right"])
        .where("one != other")
    )
    return contracted.selectExpr(
        "least(one, other) as left", "greatest(one, other) as right"
    ).distinct()


def connected_components(edges: DataFrame) -> LookupTable:
    """Label each ``node`` in the edge list (``left``, ``right``) with a representative node of its ``component``.

    Each iteration contracts nodes into their representatives and drops self-loops, until no edges remain.
    Each random ordering shrinks the graph by a constant fraction, so even long chains take O(log n) iterations.
    An ordering is used for two iterations, which collapses a hub of any degree using only a partial min aggregation.
    """
    contractions = []
    edges, remaining = stage(edges.distinct()), True
    while remaining:
        contractions.append(
            LookupTable.of(_select_representatives(edges, len(contractions) // 2))
        )
        edges, remaining = stage_with_metrics(
            _contract_edges(edges, contractions[-1]), count("*")
        )
    labels = contractions.pop()
    for contraction in reversed(contractions):
        joined_df = labels.named("component", "label").join_to(
            contraction.rows, ["component"], "left"
        )
        labels = LookupTable.of(
            joined_df.selectExpr("node", "coalesce(label, component) as component")
        )
    return labels
