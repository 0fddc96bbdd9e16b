"""Skew-resistant group operations that use salting and bucketing to spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

NUM_SALTS = 1024
MIN_BUCKETS = 256
BUCKET_ROWS = 100_000
PART_EDGES = 100_000


def summarize_groups(
    rows: DataFrame, key: str, salt_by: str, *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per ``key`` for :func:`join_groups`, with partial aggregation before the shuffle.

    ``salt_by`` is a column that varies within a group. It is hashed into at most ``NUM_SALTS`` salts per group.
    """
    return rows.groupBy(key).agg(
        collect_set(_salt(salt_by)).alias("_salts"), *aggregates
    )


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Add each group's columns to its rows with a salted inner join. Rows without a matching group are dropped."""
    salted_groups = groups.withColumn("_salt", explode("_salts")).drop("_salts")
    return (
        rows.withColumn("_salt", _salt(salt_by))
        .join(salted_groups, [key, "_salt"])
        .drop("_salt")
    )


def _salt(salt_by: str) -> Column:
    return pmod(xxhash64(salt_by), lit(NUM_SALTS)).cast("short")


def edge_salt(neighbor: str, degree: str) -> Column:
    """Return an edge's salt, ``_part``, splitting a node's ``degree`` edges into groups of up to about ``PART_EDGES``.

    Joining on node and salt spreads a hub's edges across many tasks. Other nodes have a single salt, so unlike
    :func:`join_groups` this replicates very few rows, which suits joins in iterative algorithms.
    """
    return pmod(xxhash64(neighbor), _parts(degree)).alias("_part")


def explode_salts(degree: str) -> Column:
    """Replicate a node once per possible :func:`edge_salt` value. A null ``degree`` yields a single salt."""
    return explode(sequence(lit(0).cast("long"), _parts(degree) - 1)).alias("_part")


def is_hub(degree: str) -> Column:
    """Return whether a node has enough edges to need multiple salts."""
    return col(degree) > PART_EDGES


def _parts(degree: str) -> Column:
    return greatest(ceil(col(degree) / PART_EDGES), lit(1))


def with_preceding_weight(
    rows: DataFrame,
    weight: Column,
    row_count: int,
    within: Sequence[str] = (),
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the exclusive running total of ``weight`` in each group defined by ``within``.

    Rows are sorted ascending by ``first_by``, which must have low cardinality, then by row hash. ``row_count``, the
    total number of rows, is used to size buckets of up to about ``BUCKET_ROWS`` rows. Each window covers one bucket
    or one group's bucket totals, never all the rows of a group.
    """
    row_hash = xxhash64(*rows.columns)
    bucketed = rows.withColumn(
        "_bucket", pmod(row_hash, lit(max(MIN_BUCKETS, row_count // BUCKET_ROWS)))
    )
    keys = [*within, *first_by, "_bucket"]
    frame = (Window.unboundedPreceding, Window.currentRow)
    group_window = (
        Window.partitionBy(*within).orderBy(*first_by, "_bucket").rowsBetween(*frame)
    )
    bucket_window = (
        Window.partitionBy(*keys).orderBy(row_hash, *rows.columns).rowsBetween(*frame)
    )

    totals = bucketed.groupBy(*keys).agg(F.sum(weight).alias("_total"))
    offsets = totals.select(
        *keys, (F.sum("_total").over(group_window) - col("_total")).alias("_start")
    )
    preceding_weight = col("_start") + F.sum(weight).over(bucket_window) - weight
    return bucketed.join(offsets, keys).select(
        *rows.columns, preceding_weight.alias("before")
    )
