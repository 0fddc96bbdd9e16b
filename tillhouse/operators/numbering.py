"""Assign consecutive row numbers in a given order without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
)

from tillhouse.operators.grids import literal_table
from tillhouse.session import materialize_and_observe

# Number of low bits in which monotonically_increasing_id stores a row's index within its partition.
ROW_INDEX_BITS = 33


def number_rows(
    rows: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by ``order_by``, which must uniquely identify each row.

    A distributed sort range-partitions the rows, and a row's number is its index in its partition plus the sizes
    of all preceding partitions. The sorted rows are materialized first, as Spark resamples range bounds on every run.
    """
    sorted_df = rows.orderBy(*map(asc_nulls_last, order_by))
    indexed_df, max_id = materialize_and_observe(
        sorted_df.withColumn("_place", monotonically_increasing_id()), F.max("_place")
    )
    row_number = col("_place").bitwiseAND((1 << ROW_INDEX_BITS) - 1) + start
    if (max_id or 0) >> ROW_INDEX_BITS:
        indexed_df = indexed_df.withColumn(
            "_range", shiftright("_place", ROW_INDEX_BITS)
        )
        indexed_df = indexed_df.join(
            broadcast(_compute_partition_offsets(indexed_df)), "_range"
        )
        row_number = row_number + col("_before")
    return indexed_df.select(*rows.columns, row_number.alias(name))


def number_few_rows(
    rows: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Like :func:`number_rows`, but sort in one partition without materializing. For small tables, such as provinces."""
    sorted_df = rows.repartition(1).sortWithinPartitions(*map(asc_nulls_last, order_by))
    return sorted_df.withColumn(name, monotonically_increasing_id() + start)


def _compute_partition_offsets(indexed_df: DataFrame) -> DataFrame:
    """Count the rows preceding each partition. The result has at most one row per shuffle partition."""
    partition_ids, sizes = zip(*sorted(indexed_df.groupBy("_range").count().collect()))
    offsets = accumulate(sizes, initial=0)
    return literal_table(
        indexed_df.sparkSession,
        zip(partition_ids, offsets),
        "_range bigint, _before bigint",
    )
