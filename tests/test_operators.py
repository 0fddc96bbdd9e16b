"""Test the generic operators against brute-force results, using the query plans chosen for large tables."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.compare import assert_same_rows, collect_as_dict
from tests.shop import parse_timestamp
from tillhouse.operators.components import connected_components
from tillhouse.operators.constraints import (
    ConstraintError,
    TableSpec,
    enforce_constraints,
    find_violations,
)
from tillhouse.operators.counting import (
    filter_in_bitmap,
    count_distinct_ids,
    find_missing_ids,
    filter_not_in_bitmap,
    count_occurrences,
    build_id_bitmap,
)
from tillhouse.operators.differences import table_diff
from tillhouse.operators.grids import fill_gaps, literal_table
from tillhouse.operators.hierarchy import build_closure_table
from tillhouse.operators.lookups import lookup
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.ranking import ROWS_PER_TASK, with_rank
from tillhouse.operators.timelines import filter_outside_intervals
from tillhouse.operators.totals import cube, cube_per_member, with_totals

EDGE_CASE_IDS = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**40, 2**63 - 1]


def test_row_numbers_are_consecutive_across_partitions_with_skewed_sort_key(at_scale):
    rows = [
        (0 if row_id % 3 else Random(row_id).randrange(50), row_id)
        for row_id in range(3000)
    ]
    df = literal_table(at_scale, rows, "moment int, id int").repartition(7)
    numbered_df = number_rows(df, ["moment", "id"], "number", start=10)
    assert collect_as_dict(numbered_df, "number", "moment id") == dict(
        enumerate(sorted(rows), start=10)
    )


@pytest.mark.parametrize("largest_group", [ROWS_PER_TASK, ROWS_PER_TASK + 1])
def test_ties_share_rank_and_leave_gaps_for_any_group_size(at_scale, largest_group):
    rng = Random(3)
    values = [
        0,
        1,
        -1,
        7,
        10**17,
        10**17 + 1,
        *(rng.randrange(-(10**6), 10**6) for _ in range(150)),
    ]
    rows = [
        (rng.choice("ab"), row_id, rng.choice([7, *rng.sample(values, 2)]))
        for row_id in range(600)
    ]
    df = literal_table(at_scale, rows, "team string, id int, value bigint")
    expected = {
        row_id: 1
        + sum(
            team == other_team and other_value > value
            for other_team, _, other_value in rows
        )
        for team, row_id, value in rows
    }
    assert (
        collect_as_dict(
            with_rank(df, ["team"], "value", "rank", largest_group=largest_group),
            "id",
            "rank",
        )
        == expected
    )


def test_bitmap_distinct_counts_are_exact(spark):
    df = literal_table(
        spark,
        [("a", value) for value in EDGE_CASE_IDS * 3] + [("b", -1)],
        "team string, id bigint",
    )
    counts_df = count_distinct_ids(
        df, "id", ["team"], ids=lit(True), positive=col("id") > 0
    )
    assert collect_as_dict(counts_df, "team", "ids positive") == {
        "a": (11, 6),
        "b": (1, 0),
    }


def test_filter_not_in_bitmap_returns_missing_ids(at_scale):
    bitmap_df = build_id_bitmap(
        literal_table(at_scale, [[value] for value in EDGE_CASE_IDS[::2]], "id bigint"),
        "id",
    )
    ids_df = literal_table(
        at_scale, [[value] for value in [*EDGE_CASE_IDS, None]], "id bigint"
    )
    assert_same_rows(
        filter_not_in_bitmap(ids_df, "id", bitmap_df),
        [[value] for value in EDGE_CASE_IDS[1::2]],
    )


def test_missing_ids_are_detected_per_group(at_scale):
    schema = "team string, id bigint"
    child_df = literal_table(
        at_scale,
        [(team, value) for team in "ab" for value in [*EDGE_CASE_IDS, None]],
        schema,
    )
    parent_df = literal_table(
        at_scale, [("a", 5), *(("a", value) for value in EDGE_CASE_IDS[1:])], schema
    )
    orphans_df = filter_in_bitmap(
        child_df, "id", find_missing_ids(child_df, parent_df, "id", ["team"]), ["team"]
    )
    assert_same_rows(
        orphans_df,
        [("a", EDGE_CASE_IDS[0]), *(("b", value) for value in EDGE_CASE_IDS)],
    )


def test_occurrence_counts_are_exact_for_adjacent_null_and_skewed_ids(spark):
    ids = [*EDGE_CASE_IDS, *range(-20, 20), None, None, *[15] * 70_000]
    counts_df = count_occurrences(
        literal_table(spark, [[value] for value in ids], "id bigint"), "id", []
    )
    assert collect_as_dict(counts_df, "id", "occurrences") == Counter(ids)


def test_salted_null_join_key_never_matches(at_scale):
    df = literal_table(at_scale, [(1, None), (2, 5), (3, 6)], "id bigint, key bigint")
    lookup_df = df.selectExpr("IF(id = 2, key, xxhash64(id)) AS key", "'known' AS name")
    joined_df = lookup(df, lookup_df, "key", found="found", spread_nulls_by="id")
    assert collect_as_dict(joined_df, "id", "name found") == {
        1: (None, False),
        2: ("known", True),
        3: (None, False),
    }


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, spoke) for spoke in range(1001, 1200)),
        (-1, -2),
        (-2, -1),
        (9999, 9999),
    ]
    components = collect_as_dict(
        connected_components(literal_table(spark, edges, "one long, other long")),
        "node",
        "component",
    )
    assert sorted(Counter(components.values()).values()) == [2, 200, 300]
    assert all(components[src] == components[dst] for src, dst in edges if src != dst)


def test_closure_table_stops_at_roots_missing_parents_and_cycles(spark):
    parents = {
        1: None,
        **{node: node - 1 for node in range(2, 11)},
        20: 99,
        30: 31,
        31: 32,
        32: 30,
        33: 32,
        40: 40,
    }

    def get_ancestor_path(node):
        path = []
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        return path

    expected = {
        (node, ancestor): depth
        for node in parents
        for depth, ancestor in enumerate(get_ancestor_path(node))
    }
    hierarchy_df = literal_table(spark, parents.items(), "node bigint, parent bigint")
    assert (
        collect_as_dict(build_closure_table(hierarchy_df), "node ancestor", "steps")
        == expected
    )


def test_filter_outside_intervals_matches_brute_force(at_scale):
    rng = Random(8)

    def random_timestamp():
        return parse_timestamp("2024-03-05") + timedelta(hours=rng.randrange(240))

    points = [
        (row_id, rng.choice([None, 1, 1, 2, 3, 4]), random_timestamp())
        for row_id in range(500)
    ]
    starts = [(rng.choice([None, 1, 2, 3]), random_timestamp()) for _ in range(40)]
    intervals = [
        (key, start, start + timedelta(hours=rng.choice([-30, -1, 0, 2, 40])))
        for key, start in starts
    ]
    intervals.append((2, parse_timestamp("2024-03-12"), None))

    def is_in_interval(key, ts):
        return key is not None and any(
            key == other_key and start <= ts <= (end or ts)
            for other_key, start, end in intervals
        )

    points_df = literal_table(at_scale, points, "id int, key int, time timestamp_ntz")
    intervals_df = literal_table(
        at_scale, intervals, "key int, start timestamp_ntz, stop timestamp_ntz"
    )
    outside_df = filter_outside_intervals(
        points_df, intervals_df, "key", "time", "start", "stop"
    )
    assert_same_rows(
        outside_df, [point for point in points if not is_in_interval(*point[1:])]
    )


def test_null_dimension_value_is_not_treated_as_total(spark):
    df = literal_table(spark, [("a", 1), (None, 2)], "name string, amount int")
    totals_df = with_totals(df, cube("name"), "All", F.sum("amount").alias("amount"))
    assert collect_as_dict(totals_df, "name", "amount") == {"a": 1, None: 2, "All": 3}


def test_dimension_value_matching_total_label_raises(spark):
    with pytest.raises(SparkRuntimeException, match="label of totals"):
        with_totals(
            literal_table(spark, [["All"]], "name string"),
            cube("name"),
            "All",
            count("*"),
        ).collect()


def test_cube_per_member_matches_grouping_sets(at_scale):
    columns = "nullif(id % 7, 0) AS item", "string(id % 3) AS a", "string(id % 5) AS b"
    df = at_scale.range(200).selectExpr("id", *columns)
    expected_df = with_totals(
        df, cube("a", "b", within=["item"]), "All", F.sum("id").alias("total")
    )
    actual_df = cube_per_member(
        df, ["item"], ["a", "b"], "All", F.sum("id").alias("total")
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_fill_gaps_forward_fills_levels_and_zero_fills_flows(spark):
    df = literal_table(
        spark,
        [("a", 1, 10, 1), ("a", 3, 30, 3)],
        "team string, step int, level int, flow int",
    )
    filled_df = fill_gaps(df, ["team"], "step", lit(4), zero=["flow"])
    assert collect_as_dict(filled_df, "step", "level flow") == {
        1: (10, 1),
        2: (10, 0),
        3: (30, 3),
        4: (30, 0),
    }


def test_table_diff_ignores_duplicates_and_is_null_safe(spark):
    old_df = literal_table(
        spark, [(1, None), (2, "b"), (2, "b"), (3, "c")], "id int, name string"
    )
    new_df = literal_table(
        spark, [(1, None), (2, "b"), (3, "C")], "id int, name string"
    )
    assert_same_rows(table_diff(old_df, new_df), [("old", 3, "c"), ("new", 3, "C")])


def test_constraint_error_lists_every_violated_constraint(spark):
    columns = {"id": "bigint", "owner": "int", "size": "int", "seen": "timestamp_ntz"}
    spec = TableSpec(
        name="box", columns=columns, optional=("owner",), out_of_range={"size": "<= 0"}
    )
    schema = "id bigint, owner int, size int, seen timestamp_ntz"
    now = parse_timestamp("2024-01-01")
    parents = {"owner": literal_table(spark, [[-1], [7]], "owner int")}
    valid_rows = [(1, 7, 1, now), (2, None, 1, now), (3, -1, 1, now)]
    enforce_constraints(
        [find_violations(spec, literal_table(spark, valid_rows, schema), parents)]
    )

    with pytest.raises(ConstraintError) as exc_info:
        enforce_constraints(
            [
                find_violations(
                    spec,
                    literal_table(
                        spark, [*valid_rows, (1, 8, 0, None), (4, 7, None, now)], schema
                    ),
                    parents,
                )
            ]
        )
    violations = [
        "foreign key owner",
        "primary key id",
        "range of size",
        "required seen",
        "required size",
    ]
    assert str(exc_info.value) == "; ".join(
        f"box: {constraint} broken 1 times" for constraint in violations
    )
