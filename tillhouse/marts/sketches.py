"""Approximate active user counts for any period and source, using daily HyperLogLog sketches instead of raw sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tillhouse.functions.dates import month_of
from tillhouse.functions.measures import zero_if_null, sums
from tillhouse.marts.users import SESSION_COUNTS, aggregate_partial_sessions
from tillhouse.operators.grids import union_all
from tillhouse.operators.totals import cube, with_totals
from tillhouse.star.views import Star

# A HyperLogLog sketch of 2^14 buckets takes 16 kB at most and has a standard error of 0.8%.
SKETCH_BITS = 14


def user_summaries(star: Star) -> DataFrame:
    """Return exact session counts and a sketch of logged-in customers per day and traffic source.

    Each anonymous session counts as a distinct user and falls in one summary row, so only customers need estimating.
    """
    keys = ("date", "traffic_source")
    sketches = star.summarize(
        star.logins(), keys, hll_sketch_agg("login_id", SKETCH_BITS).alias("customers")
    )
    grouped = union_all([aggregate_partial_sessions(star, *keys), sketches]).groupBy(
        "date", col(keys[1]).alias("source")
    )
    return grouped.agg(
        *sums(*SESSION_COUNTS), hll_union_agg("customers", True).alias("customers")
    )


def estimate_active_users(summaries: DataFrame, total_label: str) -> DataFrame:
    """Return sessions and estimated users per month, per quarter and overall, by source and in total."""
    quarter = expr("concat(year(date), '-Q', quarter(date))")
    aggregates = [
        *sums(*SESSION_COUNTS),
        hll_union_agg("customers", True).alias("customers"),
    ]
    monthly = summaries.groupBy(
        month_of("date").alias("month"), quarter.alias("quarter"), "source"
    ).agg(*aggregates)
    periods = monthly.withColumn(
        "period", explode(array("month", "quarter", lit(total_label)))
    )
    cells = with_totals(
        periods, cube("source", within=["period"]), total_label, *aggregates
    )
    approx_users = col("anonymous_sessions") + zero_if_null(
        hll_sketch_estimate("customers")
    )
    return cells.select(
        "period", "source", "sessions", approx_users.alias("approx_users")
    )
