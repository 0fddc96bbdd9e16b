"""Connected components for graphs with long chains or high-degree nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when, xxhash64

from tillhouse.operators.lookups import lookup
from tillhouse.session import materialize_and_observe


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` connected to another by the integer edge columns ``one`` and ``other``.

    Uses randomized contraction: each iteration draws new priorities and merges every node into whichever of itself
    and its neighbours sorts first. This roughly halves a component of any shape, so the graph keeps shrinking and
    the iteration count is logarithmic in the largest component's size. A component's id is an arbitrary member node.
    """
    merge_maps: list[DataFrame] = []
    while True:
        edges, max_node = materialize_and_observe(
            _symmetrize_edges(edges), F.max("one")
        )
        merge_maps.append(_select_merge_targets(edges, seed=len(merge_maps)))
        if max_node is None:
            return _compose_merges(merge_maps)
        edges = _merged(
            _merged(edges.filter("one < other"), "one", merge_maps[-1]),
            "other",
            merge_maps[-1],
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = (
        "inline(array(struct(one, other), struct(other AS one, one AS other)))"
    )
    return edges.filter("one != other").selectExpr(both_directions).distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_neighbours = edges.groupBy("one").agg(
        min_by("other", hash_node("other")).alias("other")
    )
    target = when(hash_node("other") < hash_node("one"), col("other")).otherwise(
        col("one")
    )
    return min_neighbours.select(col("one").alias("node"), target.alias("component"))


def _merged(edges: DataFrame, node_col: str, merge_map: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their merge targets."""
    return (
        lookup(edges, merge_map, {node_col: "node"}, "inner")
        .drop(node_col)
        .withColumnRenamed("component", node_col)
    )


def _compose_merges(merge_maps: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration mappings into each node's final component, joining the small, later ones first.

    A fully contracted component is absent from later mappings and keeps its id.
    """
    components = merge_maps[-1]
    for merge_map in reversed(merge_maps[:-1]):
        later_map = components.selectExpr("node", "component AS _later")
        components = lookup(merge_map, later_map, {"component": "node"}).selectExpr(
            "node", "nvl(_later, component) AS component"
        )
    return components
