"""Retail calendar rules: campaigns, gift seasons, carrier delays and planned daily demand."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    datediff,
    dayofmonth,
    lit,
    make_date,
    pmod,
    when,
    year,
)

from tillhouse.codes import OFFLINE, ONLINE
from tillhouse.events import TAGS, Event
from tillhouse.functions.dates import day_of, in_period, month_day, stores_open
from tillhouse.functions.measures import to_money_total, zero_if_null, ratio
from tillhouse.marts.sales import aggregate_sales
from tillhouse.operators.counting import count_distinct_ids
from tillhouse.session import materialize
from tillhouse.settings import Settings
from tillhouse.sources.extracts import Extracts
from tillhouse.star.dimensions import calendar_days
from tillhouse.star.views import Star

DEMAND_STREAMS = ("web", "store", "traffic")


def is_event_day(day: Column, event: Event) -> Column:
    """Return whether a date matches the event's schedule."""
    match event.days:
        case "once", start, end:
            return day.between(date.fromisoformat(start), date.fromisoformat(end))
        case "yearly", start, end:
            return month_day(day).between(
                start[0] * 100 + start[1], end[0] * 100 + end[1]
            )
        case "monthly", weekday, *occurrences:
            return (F.weekday(day) == weekday) & ceil(dayofmonth(day) / 7).isin(
                *occurrences
            )
        case "run_up", days_before, occurrence, weekday, month:
            start = make_date(year(day), lit(month), lit(1))
            event_date = start + (
                pmod(weekday - F.weekday(start), lit(7)) + 7 * (occurrence - 1)
            )
            return datediff(event_date, day).between(0, days_before)
    raise ValueError(
        f"The days of the event {event.name} follow no known rule: {event.days}"
    )


def promotion_columns(day: Column, events: Sequence[Event]) -> dict[str, Column]:
    """Return the online ``discount_pct`` and ``free_shipping`` columns for a date."""
    return {
        "discount_pct": _last_matching_event_value(
            day, [(event, event.discount_pct) for event in events if event.discount_pct]
        ),
        "free_shipping": _is_any_event_day(
            day, (event for event in events if event.free_shipping)
        ),
    }


def extra_transit(day: Column, events: Sequence[Event]) -> dict[str, Column]:
    """Return ``extra_min`` and ``extra_max``, the transit delay bounds in business days for a dispatch date."""
    delay_events = [event for event in events if event.extra_transit]
    return {
        name: _last_matching_event_value(
            day, [(event, event.extra_transit[bound_index]) for event in delay_events]
        )
        for bound_index, name in enumerate(("extra_min", "extra_max"))
    }


def day_tags(day: Column, settings: Settings) -> dict[str, Column]:
    """Return all retail calendar attribute columns for a date."""
    events = settings.events
    campaign, newsletter, gift_season = (
        _is_any_event_day(day, (e for e in events if e.tag == tag)) for tag in TAGS
    )
    return {
        "campaign": campaign,
        **promotion_columns(day, events),
        "newsletter": newsletter,
        "stores_open": stores_open(day, settings),
        "gift_season": gift_season,
        **extra_transit(day, events),
    }


def demand_indices(day: Column, settings: Settings) -> dict[str, Column]:
    """Compute each stream's planned demand index as the product of seasonal, weekday, trend and event factors."""
    elapsed_fraction = datediff(day, lit(settings.first_day)) / max(
        (settings.last_day - settings.first_day).days, 1
    )
    seasonal_factor = lit(list(settings.season))[F.month(day) - 1]
    indices = {}
    for position, (stream, weekday_factors, growth) in enumerate(
        zip(DEMAND_STREAMS, settings.weekday_demand, settings.demand_growth)
    ):
        index = (
            seasonal_factor
            * lit(list(weekday_factors))[F.weekday(day)]
            * (1 + growth * elapsed_fraction)
        )
        for event in settings.events:
            if event.demand[position] != 1:
                index *= when(
                    is_event_day(day, event), event.demand[position]
                ).otherwise(1)
        indices[f"{stream}_index"] = index
    return indices | {
        "store_index": when(
            stores_open(day, settings), indices["store_index"]
        ).otherwise(0)
    }


def calendar_with_sales(star: Star) -> DataFrame:
    """Return every date in the period with its calendar attributes and sales, filling missing sales with 0."""
    days = calendar_days(star.spark, star.settings).withColumns(
        day_tags(col("date"), star.settings)
    )
    daily_sales = days.join(aggregate_sales(star, "date"), "date", "left")
    return daily_sales.select(
        *days.columns,
        zero_if_null("orders").alias("orders"),
        to_money_total(zero_if_null("revenue")).alias("revenue"),
    )


def demand_vs_plan(extracts: Extracts) -> DataFrame:
    """Return each day's events and demand indices with its actual orders (any status) and sessions.

    The ``expected_`` columns allocate the period's actual totals in proportion to the indices, as a daily baseline.
    """
    settings, day = extracts.settings, col("date")

    def count_by_day(
        table: str, id_col: str, timestamp_col: str, **conditions: Column
    ) -> DataFrame:
        df = (
            extracts[table]
            .filter(in_period(timestamp_col, settings))
            .withColumn("date", day_of(timestamp_col))
        )
        return count_distinct_ids(df, id_col, ["date"], **conditions)

    is_online = col("channel") == ONLINE
    is_in_store = col("channel") == OFFLINE
    orders = count_by_day(
        "sales_order",
        "order_id",
        "order_date",
        web_orders=is_online,
        store_orders=is_in_store,
    )
    sessions = count_by_day(
        "web_session", "session_id", "started_at", sessions=lit(True)
    )
    event_names = concat_ws(
        ", ", *(when(is_event_day(day, event), event.name) for event in settings.events)
    )
    indices = demand_indices(day, settings)
    plan = calendar_days(extracts.spark, settings).withColumns(
        {"events": event_names, **indices}
    )
    daily_demand = materialize(
        plan.join(orders, "date", "left").join(sessions, "date", "left").fillna(0)
    )

    def compute_expected(actual_col: str, index_col: str) -> Column:
        return zero_if_null(
            col(index_col)
            * daily_demand.agg(ratio(F.sum(actual_col), F.sum(index_col))).scalar()
        )

    index_by_metric = {
        "web_orders": "web_index",
        "store_orders": "store_index",
        "sessions": "traffic_index",
    }
    return daily_demand.withColumns(
        {
            f"expected_{metric}": compute_expected(metric, index_col)
            for metric, index_col in index_by_metric.items()
        }
    )


def _is_any_event_day(day: Column, events: Iterable[Event]) -> Column:
    return reduce(
        operator.or_, (is_event_day(day, event) for event in events), lit(False)
    )


def _last_matching_event_value(
    day: Column, event_values: Sequence[tuple[Event, int]]
) -> Column:
    return coalesce(
        *(
            when(is_event_day(day, event), value)
            for event, value in reversed(event_values)
        ),
        lit(0),
    )
