"""Operators for parent-child hierarchies, which may contain dangling references or cycles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators.lookups import lookup
from tillhouse.session import materialize_and_observe


def flatten_hierarchy(
    df: DataFrame, node_col: str, tree: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Add one column per level with the name of the node in ``node_col``, its parent, and so on; null above the root.

    ``tree`` has the columns ``node``, ``name`` and ``parent``.
    """
    df = df.withColumn("_next", col(node_col))
    for level in levels:
        level_lookup = tree.select(
            "node", col("name").alias(level), col("parent").alias("_parent")
        )
        df = (
            lookup(df, level_lookup, {"_next": "node"})
            .drop("_next")
            .withColumnRenamed("_parent", "_next")
        )
    return df.drop("_next")


def build_closure_table(tree: DataFrame) -> DataFrame:
    """Return one row per ``node`` and known ``ancestor``, including itself, with their shortest distance in ``steps``.

    ``tree`` has the columns ``node`` and ``parent``. Each iteration doubles the depth covered.
    """
    nodes = tree.select("node")
    valid_edges = lookup(tree, nodes, {"parent": "node"}, "left_semi")
    closure = nodes.selectExpr("node", "node AS ancestor", "0 AS steps").unionByName(
        valid_edges.selectExpr("node", "parent AS ancestor", "1 AS steps")
    )
    depth = max_steps = 1
    while max_steps == depth:
        frontier = closure.filter(col("steps") == depth).selectExpr(
            "node AS start", "ancestor AS node"
        )
        extended_paths = frontier.join(closure, "node").selectExpr(
            "start AS node", "ancestor", f"steps + {depth} AS steps"
        )
        shortest_paths = (
            closure.unionByName(extended_paths)
            .groupBy("node", "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        closure, max_steps = materialize_and_observe(shortest_paths, F.max("steps"))
        depth *= 2
    return closure
