"""As-of and interval joins that avoid pairing each row with its key's entire history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lit

from tillhouse.functions.dates import day_of, to_timestamp_ntz
from tillhouse.operators.grids import union_all
from tillhouse.operators.lookups import lookup
from tillhouse.session import materialize


def running_max_as_of(
    probe_df: DataFrame, events: DataFrame, by: Sequence[str], time_col: str
) -> DataFrame:
    """For each distinct ``by`` and ``time_col`` in ``probe_df``, return the running max of the other ``events`` columns.

    Events at the same time step are included. Rows are aggregated to one per step before sorting, so a window
    partition is bounded by its number of steps, such as days, regardless of row count. With a struct whose first
    field is a time, this acts as an as-of join.
    """
    value_cols = [name for name in events.columns if name not in (*by, time_col)]
    timeline = union_all(
        [events, probe_df.select(*by, time_col, lit(True).alias("_asked"))]
    )
    max_per_step = timeline.groupBy(*by, time_col).agg(
        *(F.max(name).alias(name) for name in (*value_cols, "_asked"))
    )
    window = (
        Window.partitionBy(*by)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        max_per_step.withColumns(
            {name: F.max(name).over(window) for name in value_cols}
        )
        .filter("_asked")
        .drop("_asked")
    )


def filter_outside_intervals(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Return the rows whose ``time_col`` is outside all ``intervals`` for their ``key``. Rows with a null key are kept.

    Intervals include both bounds and are open-ended if ``end_col`` is null. Most rows are covered by an interval
    that starts on the same day, so each key and day is checked separately first. Only the remaining rows are
    checked against intervals that cross midnight.
    """
    intervals = intervals.filter(col(key).isNotNull()).select(
        key,
        day_of(start_col).alias("_day"),
        col(start_col).alias(time_col),
        coalesce(end_col, to_timestamp_ntz(datetime.max)).alias("_reach"),
    )
    keyed_df = df.filter(col(key).isNotNull())
    same_day = running_max_as_of(
        keyed_df.withColumn("_day", day_of(time_col)),
        intervals,
        [key, "_day"],
        time_col,
    )
    candidates = materialize(_filter_uncovered(same_day, time_col))

    overnight = intervals.filter(day_of("_reach") > col("_day")).select(
        key, date_add("_day", 1).alias("_day"), "_reach"
    )
    joined = lookup(
        candidates,
        running_max_as_of(candidates, overnight, [key], "_day"),
        {key: key, "_day": "_day"},
    )
    uncovered = _filter_uncovered(joined, time_col).select(key, time_col)
    return lookup(
        keyed_df, uncovered, {key: key, time_col: time_col}, "left_semi"
    ).unionByName(df.filter(col(key).isNull()))


def _filter_uncovered(df: DataFrame, time_col: str) -> DataFrame:
    return df.filter(col("_reach").isNull() | (col("_reach") < col(time_col))).drop(
        "_reach"
    )
