"""Rank rows within groups that may be too large for one task, such as all products in a month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, log2, rank, signum

from tillhouse.functions.measures import zero_if_null
from tillhouse.operators.lookups import lookup
from tillhouse.session import materialize

# Maximum group size to sort in a single task.
ROWS_PER_TASK = 1_000_000
BUCKETS_PER_DOUBLING = 1024


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    largest_group: int,
) -> DataFrame:
    """Rank rows by descending ``value_col`` within their group. Ties share a rank and leave gaps: 1, 1, 3.

    ``largest_group`` is an upper bound on the rows per group. Small groups use a single window; large ones are
    distributed across many tasks. Neither ``by`` nor ``value_col`` may contain nulls.
    """
    if largest_group <= ROWS_PER_TASK:
        return df.withColumn(
            output_col,
            rank()
            .over(Window.partitionBy(*by).orderBy(desc(value_col)))
            .cast("bigint"),
        )
    df = materialize(df)
    ranks = _rank_distinct_values(df, by, value_col).withColumnRenamed(
        "_rank", output_col
    )
    return lookup(df, ranks, {column: column for column in (*by, value_col)})


def _rank_distinct_values(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Rank each distinct value as 1 + the rows in higher buckets + the rows with a higher value in its own bucket.

    Ties are aggregated before any sort, so a frequent value doesn't cause skew.
    """
    value_counts = (
        df.groupBy(*by, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", _value_bucket(value_col))
    )
    bucket_counts = value_counts.groupBy(*by, "_band").agg(
        F.sum("_rows").alias("_rows")
    )
    bucket_offsets = bucket_counts.select(
        *by, "_band", _preceding_row_count(by, "_band").alias("_higher")
    )
    value_offsets = value_counts.withColumn(
        "_within", _preceding_row_count([*by, "_band"], value_col)
    )
    return value_offsets.join(bucket_offsets, [*by, "_band"]).selectExpr(
        *by, value_col, "_higher + _within + 1 AS _rank"
    )


def _value_bucket(value_col: str) -> Column:
    """Return a non-decreasing, log-scale bucket index, so even a wide range of values needs few buckets."""
    return floor(
        signum(value_col)
        * log2(F.abs(col(value_col).cast("double")) + 1)
        * BUCKETS_PER_DOUBLING
    )


def _preceding_row_count(by: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(desc(order_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zero_if_null(F.sum("_rows").over(window))
