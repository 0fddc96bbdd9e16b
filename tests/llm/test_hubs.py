"""Salting the edges of a hub (a high-degree node) must reduce skew without changing results."""

from __future__ import annotations

from tests.compare import assert_same_rows, collect_as_dict
from tillhouse.llm import groups
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.url_filter import propagate_trust
from tillhouse.operators.grids import literal_table


def test_salted_join_matches_each_edge_once_and_bounds_bucket_size(spark, monkeypatch):
    monkeypatch.setattr(groups, "PART_EDGES", 100)
    edges_df = spark.range(3000).selectExpr(
        "IF(id < 1000, 0, id) AS node", "id", "IF(id < 1000, 1000, 1) AS degree"
    )
    nodes_df = (
        edges_df.select("node", "degree")
        .distinct()
        .select("node", groups.explode_salts("degree"))
    )
    joined_df = edges_df.select("node", groups.edge_salt("id", "degree")).join(
        nodes_df, ["node", "_part"]
    )
    bucket_sizes = collect_as_dict(
        joined_df.groupBy("node", "_part").count(), "node _part", "count"
    ).values()
    assert sum(bucket_sizes) == 3000 and max(bucket_sizes) < 150
    assert nodes_df.count() == 2000 + 10


def test_salting_preserves_trust_and_distrust_scores(spark, monkeypatch):
    monkeypatch.setattr(groups, "PART_EDGES", 4)
    edges_expr = "stack(2, 'portal', 'listed' || id, 'feeder' || id, 'casino') AS (source, target)"
    seeds_df = literal_table(
        spark, [("portal", True), ("casino", False)], "host string, trusted boolean"
    )
    scores_df = propagate_trust(
        spark.range(20).selectExpr(edges_expr, "1D AS weight"), seeds_df, damping=0.5
    )
    neighbour_scores = [
        row
        for i in range(20)
        for row in ((f"listed{i}", 0.025, 0.0), (f"feeder{i}", 0.0, 0.025))
    ]
    assert_same_rows(
        scores_df, [("portal", 1.0, 0.0), ("casino", 0.0, 1.0), *neighbour_scores]
    )


def test_salting_preserves_shard_assignments(spark, monkeypatch):
    documents = spark.range(90).selectExpr(
        "id AS doc_id", "lpad(string(least(id, 60)), 9, '0') AS text"
    )
    unsalted = assign_shards(documents, shards=2, max_iterations=1).collect()
    assert len({row.shard for row in unsalted if row.doc_id >= 60}) == 1
    monkeypatch.setattr(groups, "PART_EDGES", 4)
    assert_same_rows(assign_shards(documents, shards=2, max_iterations=1), unsalted)
