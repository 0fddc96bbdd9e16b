"""Subtotal and cube aggregations that mark total rows with a label instead of null."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, raise_error, when

from tillhouse.operators.grids import explode_combinations


def cube(*columns: str, within: Sequence[str] = ()) -> list[tuple[str, ...]]:
    """Return a grouping set for every subset of ``columns``, each prefixed with ``within``, finest grain first."""
    return [
        (*within, *subset)
        for size in range(len(columns), -1, -1)
        for subset in combinations(columns, size)
    ]


def get_grouping_columns(grouping_sets: Sequence[Sequence[str]]) -> list[str]:
    """Return the distinct columns used by the grouping sets, in order of first appearance."""
    return list(dict.fromkeys(name for grouping in grouping_sets for name in grouping))


def with_totals(
    df: DataFrame,
    grouping_sets: Sequence[Sequence[str]],
    total_label: str,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by each grouping set, filling rolled-up columns with ``total_label``.

    Spark replicates each row per grouping set, so pre-aggregate the input to the finest grain. Empty input
    produces empty output. A dimension member equal to ``total_label`` fails the job.
    """
    group_cols = get_grouping_columns(grouping_sets)
    rollup_cols = [
        name
        for name in group_cols
        if any(name not in grouping for grouping in grouping_sets)
    ]
    validated_df = df.withColumns(
        {name: validated_member_column(name, total_label) for name in rollup_cols}
    )
    flag_cols = {name: f"_{name}_is_total" for name in rollup_cols}
    aggregated_df = validated_df.groupingSets(
        [list(grouping) for grouping in grouping_sets], *group_cols
    ).agg(
        *aggregates, *(F.grouping(name).alias(flag) for name, flag in flag_cols.items())
    )
    labels = {
        name: when(col(flag) == 1, total_label).otherwise(col(name))
        for name, flag in flag_cols.items()
    }
    return aggregated_df.withColumns(labels).drop(*flag_cols.values())


def cube_per_member(
    df: DataFrame,
    key_cols: Sequence[str],
    cube_cols: Sequence[str],
    total_label: str,
    *aggregates: Column,
) -> DataFrame:
    """Like :func:`with_totals`, but compute the full cube of ``cube_cols`` per high-cardinality key, such as product.

    Rows are repartitioned by ``key_cols`` before the explode, so the exploded rows aggregate without a shuffle.
    Pre-aggregate the input by key and finest grain so that the number of cube cells bounds the rows per key.
    """
    arrays = {
        name: array(validated_member_column(name, total_label), lit(total_label))
        for name in cube_cols
    }
    return (
        explode_combinations(df.repartition(*key_cols), arrays)
        .groupBy(*cube_cols, *key_cols)
        .agg(*aggregates)
    )


def validated_member_column(col_name: str, total_label: str) -> Column:
    """Return column ``col_name`` with a check that fails the job if a value collides with ``total_label``."""
    collision_error = raise_error(lit(_label_collision_message(col_name, total_label)))
    return when(col(col_name) == total_label, collision_error).otherwise(col(col_name))


def validate_member_names(
    members_df: DataFrame, col_name: str, total_label: str
) -> None:
    """Eagerly check ``col_name`` and raise ``ValueError`` if a value collides with ``total_label``."""
    if not members_df.filter(col(col_name) == total_label).isEmpty():
        raise ValueError(_label_collision_message(col_name, total_label))


def _label_collision_message(col_name: str, total_label: str) -> str:
    return f"A {col_name} is named '{total_label}', which is the label of totals"
