"""Shipping SLAs: dispatch deadlines, delivery windows and whether they were met."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, hour, lit, when

from tillhouse.codes import CHANNELS, OFFLINE
from tillhouse.functions.business_days import (
    add_business_days,
    business_days_after,
    business_days_between,
    is_business_day,
)
from tillhouse.functions.dates import day_of
from tillhouse.operators.lookups import lookup
from tillhouse.rules.calendar import extra_transit
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.relations import (
    get_first_per_order,
    store_locations,
    with_destination,
)

# Minimum and maximum transit time in business days, by shipping zone.
TRANSIT_DAYS = {
    "store_province": (1, 2),
    "from_store": (2, 4),
    "depot_hub": (1, 2),
    "depot_province": (2, 3),
    "other_hub": (2, 4),
    "remote": (3, 5),
}


def dispatch_deadlines(extracts: Extracts) -> DataFrame:
    """Compute each paid, uncancelled shipment's ``due_date`` and dispatch delay in business days.

    Orders paid before the cutoff hour on a business day are due that day; all others are due the next business day.
    """
    settings = extracts.settings
    paid_date = day_of("paid_at")
    payments = (
        get_first_per_order(extracts, "payment")
        .select("order_id", "paid_at")
        .filter("paid_at IS NOT NULL")
    )
    shipments = extracts.unique("shipment", where="status != 'CANCELLED'")
    is_due_same_day = is_business_day(paid_date, settings) & (
        hour("paid_at") < settings.dispatch_cutoff_hour
    )
    deadlines = lookup(shipments, payments, "order_id", "inner").select(
        "shipment_id",
        "order_id",
        "paid_at",
        when(is_due_same_day, paid_date)
        .otherwise(add_business_days(paid_date, 1, settings))
        .alias("due_date"),
        day_of("shipped_at").alias("shipped_date"),
    )
    days_late = business_days_between(col("due_date"), col("shipped_date"), settings)
    return deadlines.withColumn("business_days_late", days_late)


def delivery_windows(extracts: Extracts) -> DataFrame:
    """Compute each dispatched shipment's delivery window and ``verdict``: early, on time, late or null if undelivered."""
    shipments = extracts.unique("shipment", where="shipped_at IS NOT NULL").withColumn(
        "date", day_of("shipped_at")
    )
    with_transit = lookup(
        shipments, _compute_order_transit_bounds(extracts), "order_id", "inner"
    )
    windows = lookup(
        with_transit, _build_dispatch_calendar(extracts), "date", "inner"
    ).withColumns(
        {
            "earliest_date": expr("following[transit[0] + extra_min - 1]"),
            "latest_date": expr("following[transit[1] + extra_max - 1]"),
        }
    )
    delivered_date = day_of("delivered_at")
    sla_status = (
        when(delivered_date < col("earliest_date"), "early")
        .when(delivered_date > col("latest_date"), "late")
        .when(delivered_date.isNotNull(), "on_time")
    )
    return windows.select(
        "shipment_id", "earliest_date", "latest_date", sla_status.alias("verdict")
    )


def _compute_order_transit_bounds(extracts: Extracts) -> DataFrame:
    """Return the minimum and maximum ``transit`` days for each order with a valid channel and a known destination."""
    orders = with_destination(
        extracts.unique("sales_order", where=col("channel").isin(*CHANNELS)), extracts
    )
    stores = store_locations(extracts).selectExpr(
        "store_id", "province_id AS store_province_id"
    )
    enriched_orders = lookup(orders.filter("province IS NOT NULL"), stores, "store_id")
    to_hub = expr("array_contains(split(hub_cities, ';'), city)")
    from_store = col("channel") == OFFLINE
    transit_bounds = (
        when(
            from_store & expr("store_province_id = province_id"),
            _zone_transit_bounds("store_province"),
        )
        .when(from_store, _zone_transit_bounds("from_store"))
        .when(col("has_depot") & to_hub, _zone_transit_bounds("depot_hub"))
        .when(col("has_depot"), _zone_transit_bounds("depot_province"))
        .when(to_hub, _zone_transit_bounds("other_hub"))
        .otherwise(_zone_transit_bounds("remote"))
    )
    return enriched_orders.select("order_id", transit_bounds.alias("transit"))


def _zone_transit_bounds(zone: str) -> Column:
    return lit(list(TRANSIT_DAYS[zone]))


def _build_dispatch_calendar(extracts: Extracts) -> DataFrame:
    """Build a lookup table of each dispatch ``date`` with its transit delays and ``following`` business days.

    This evaluates the calendar rules once per date instead of once per shipment.
    """
    events = extracts.settings.events
    max_transit_days = max(max_days for _, max_days in TRANSIT_DAYS.values())
    max_transit_days += max(
        (event.extra_transit[1] for event in events if event.extra_transit), default=0
    )
    day = col("date")
    dispatch_dates = (
        extracts["shipment"].select(day_of("shipped_at").alias("date")).distinct()
    )
    next_business_days = business_days_after(day, max_transit_days, extracts.settings)
    return dispatch_dates.withColumns(
        {**extra_transit(day, events), "following": next_business_days}
    )
