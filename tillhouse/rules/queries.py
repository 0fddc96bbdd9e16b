"""Entry points that apply the business rules to a folder of extracts."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.rules import calendar, lifecycle, pricing, shipping
from tillhouse.sources.extracts import open_extracts
from tillhouse.star.views import open_live_star


def retail_calendar_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales with campaign, newsletter, gift season and transit delay attributes."""
    return calendar.calendar_with_sales(open_live_star(spark, folder))


def calendar_demand_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compare planned daily web, store and traffic demand with actual orders and sessions."""
    return calendar.demand_vs_plan(open_extracts(spark, folder))


def dispatch_deadlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shipment's dispatch deadline and dispatch delay in business days."""
    return shipping.dispatch_deadlines(open_extracts(spark, folder))


def delivery_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dispatched shipment's promised delivery window and whether it was met."""
    return shipping.delivery_windows(open_extracts(spark, folder))


def reprice_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Reprice each order and report the difference from the amount charged."""
    return pricing.reprice_orders(open_extracts(spark, folder))


def order_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return order, payment and shipment statuses as of one second before the period's last quarter."""
    extracts = open_extracts(spark, folder)
    cutoff = datetime.combine(
        extracts.settings.last_quarter_start, time.min
    ) - timedelta(seconds=1)
    return lifecycle.state_as_of(extracts, cutoff)


def survey_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scheduled satisfaction survey time for each completed order."""
    return lifecycle.survey_schedule(open_extracts(spark, folder))
