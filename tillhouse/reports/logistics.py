"""Delivery time and shipment backlog reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from tillhouse.functions.dates import day_of, seconds_between
from tillhouse.functions.measures import SECONDS_PER_DAY, rounded_ratio, sums
from tillhouse.marts.sales import validate_province_names
from tillhouse.operators.grids import fill_gaps
from tillhouse.operators.totals import cube, with_totals
from tillhouse.sources.extracts import Extracts
from tillhouse.star.facts import get_valid_orders, screen_shipments
from tillhouse.star.views import Star

PERCENTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def aggregate_transit_times(star: Star, *attributes: str) -> DataFrame:
    """Aggregate delivered shipment counts and transit times by ``attributes``.

    ``shipments`` counts all deliveries, ``timed`` counts those with both timestamps, and ``seconds`` is their total
    transit time. Integer seconds sum exactly, whereas a floating-point mean of days would depend on row order.
    """
    seconds = seconds_between("shipped_at", "delivered_at")
    measures = (
        count("*").alias("shipments"),
        count(seconds).alias("timed"),
        F.sum(seconds).alias("seconds"),
    )
    partial_aggregates = star.summarize(star.deliveries(), attributes, *measures)
    return partial_aggregates.groupBy(*attributes).agg(
        *sums("shipments", "timed", "seconds")
    )


def delivery_time_by_province(star: Star) -> DataFrame:
    """Return mean days from dispatch to delivery per destination province, rounded to one decimal."""
    avg_days = rounded_ratio("seconds", col("timed") * SECONDS_PER_DAY, 1)
    return aggregate_transit_times(star, "province").select(
        "province", avg_days.alias("avg_days"), "shipments"
    )


def delivery_percentiles(star: Star) -> DataFrame:
    """Return approximate p50, p90 and p99 delivery times by order month and province, with totals.

    Each task keeps a small quantile sketch per group, which avoids collecting or sorting a group's deliveries.
    """
    validate_province_names(star)
    deliveries = star.describe(
        star.deliveries().filter("delivery_days IS NOT NULL"), "month", "province"
    )
    percentiles = percentile_approx(
        "delivery_days", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    ).alias("days")
    grouping_sets = cube("month", "province")
    aggregated = with_totals(
        deliveries,
        grouping_sets,
        star.settings.total_label,
        count("*").alias("shipments"),
        percentiles,
    )
    return aggregated.withColumns(
        {name: col("days")[index] for index, name in enumerate(PERCENTILES)}
    ).drop("days")


def daily_backlog(extracts: Extracts) -> DataFrame:
    """Return the end-of-day backlog (awaiting dispatch and in transit) and delivery count per day and province.

    Each shipment emits +1 on the day it enters a stage and -1 on the day it exits, so the cost is independent of
    the time spent in a stage. Reads the extracts because payment timestamps outside the calendar range still count.
    """
    settings = extracts.settings
    orders = get_valid_orders(extracts).select("order_id", "province", "paid_at")
    shipments = (
        screen_shipments(extracts, orders).admitted().filter("status != 'CANCELLED'")
    )
    paid_date, shipped_date, delivered_date = (
        day_of(name) for name in ("paid_at", "shipped_at", "delivered_at")
    )
    deltas = [
        *_stage_deltas(
            "awaiting_dispatch", paid_date, least(shipped_date, delivered_date)
        ),
        *_stage_deltas("in_transit", shipped_date, delivered_date),
        _delta_struct("delivered", delivered_date, 1),
        _delta_struct("delivered", lit(settings.first_day), 0),
    ]
    events = shipments.select("province", inline(array(*deltas))).filter(
        col("date") <= settings.last_day
    )
    stages = ("awaiting_dispatch", "in_transit")
    daily_deltas = events.groupBy(
        greatest("date", lit(settings.first_day)).alias("date"), "province"
    ).agg(
        *(
            expr(f"sum(IF(measure = '{name}', step, 0)) AS {name}")
            for name in (*stages, "delivered")
        )
    )
    running_window = Window.partitionBy("province").orderBy("date")
    backlog = daily_deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in stages}
    )
    return fill_gaps(
        backlog, ["province"], "date", lit(settings.last_day), zero=["delivered"]
    )


def _stage_deltas(measure: str, entry_date: Column, exit_date: Column) -> list[Column]:
    in_backlog = entry_date.isNotNull() & (
        exit_date.isNull() | (entry_date < exit_date)
    )
    return [
        _delta_struct(measure, when(in_backlog, entry_date), 1),
        _delta_struct(measure, when(in_backlog, exit_date), -1),
    ]


def _delta_struct(measure: str, date: Column, delta: int) -> Column:
    return struct(
        lit(measure).alias("measure"), date.alias("date"), lit(delta).alias("step")
    )
