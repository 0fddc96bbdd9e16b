"""Forecast daily orders per channel and province for the month ahead."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, sequence, when

from tillhouse.codes import CHANNELS, OFFLINE
from tillhouse.functions.measures import zero_if_null
from tillhouse.marts.sales import aggregate_sales
from tillhouse.models.regression import fit
from tillhouse.operators.grids import explode_combinations, union_all
from tillhouse.rules.calendar import day_tags
from tillhouse.session import map_concurrently, materialize
from tillhouse.settings import Settings
from tillhouse.star.dimensions import calendar_days
from tillhouse.star.views import Star

log = logging.getLogger(__name__)

SERIES_KEY = ["channel", "province"]
DAYS_PER_YEAR = 365


@dataclass(frozen=True)
class Forecast:
    """Forecast results: one row per series and day, plus the sum of squared errors of the forecast and the baseline."""

    days: DataFrame
    forecast_error: float
    baseline_error: float


def forecast_orders(star: Star, start: date) -> Forecast:
    """Train on sales before ``start``, then forecast and evaluate each day from ``start`` to the end of the period.

    A Poisson regression per channel models weekday, month, trend and calendar effects. Totals are allocated to
    provinces by historical share, which is far more stable than their own sparse series. The seasonal naive
    baseline repeats the last week.
    """
    daily_sales = aggregate_sales(
        star, "date", "channel_code", "province"
    ).withColumnRenamed("channel_code", "channel")
    sales = materialize(daily_sales.select("date", *SERIES_KEY, "orders"))
    history = sales.filter(col("date") < start)
    totals = union_all(
        map_concurrently(
            star.spark,
            lambda channel: _forecast_channel(star, history, channel, start),
            CHANNELS,
        )
    )
    series = history.groupBy(*SERIES_KEY).agg(F.sum("orders").alias("past_orders"))
    shares = series.withColumn(
        "share",
        col("past_orders") / F.sum("past_orders").over(Window.partitionBy("channel")),
    )

    horizon = sequence(lit(start), lit(star.settings.last_day))
    date_spine = explode_combinations(shares, {"date": horizon}).withColumn(
        "weekday", F.weekday("date")
    )
    last_week = history.filter(col("date") >= start - timedelta(days=7))
    baseline = last_week.select(
        *SERIES_KEY,
        F.weekday("date").alias("weekday"),
        col("orders").alias("baseline_orders"),
    )
    joined = date_spine.join(totals, ["channel", "date"]).join(
        baseline, [*SERIES_KEY, "weekday"], "left"
    )
    result = materialize(
        joined.join(sales, [*SERIES_KEY, "date"], "left").select(
            *SERIES_KEY,
            "date",
            zero_if_null("orders").alias("actual_orders"),
            zero_if_null("baseline_orders").alias("baseline_orders"),
            expr("share * expected").alias("forecast_orders"),
        )
    )
    errors = result.agg(
        _sum_squared_error("forecast_orders"), _sum_squared_error("baseline_orders")
    ).first()
    log.info("Summed squared error: forecast %.1f, baseline %.1f", *errors)
    return Forecast(result, *errors)


def _forecast_channel(
    star: Star, history: DataFrame, channel: str, start: date
) -> DataFrame:
    """Predict a channel's ``expected`` orders for each day from ``start``. Stores get 0 on days they are closed."""
    features = _day_features(star.settings, start)
    days = calendar_days(star.spark, star.settings).withColumns(features)
    is_open = (
        day_tags(col("date"), star.settings)["stores_open"]
        if channel == OFFLINE
        else lit(True)
    )
    daily_orders = (
        history.filter(col("channel") == channel)
        .groupBy("date")
        .agg(F.sum("orders").alias("orders"))
    )
    train_df = (
        days.filter(is_open & (col("date") < start))
        .join(daily_orders, "date", "left")
        .fillna(0, "orders")
    )
    expected = when(
        is_open, fit(materialize(train_df), list(features), "orders", "poisson")
    ).otherwise(0.0)
    forecast_days = days.filter(col("date") >= start)
    return forecast_days.select(
        lit(channel).alias("channel"), "date", expected.alias("expected")
    )


def _day_features(settings: Settings, start: date) -> dict[str, Column]:
    day = col("date")
    tags = day_tags(day, settings)
    flags = {
        **{f"weekday_{weekday}": F.weekday(day) == weekday for weekday in range(1, 7)},
        **{f"month_{month}": F.month(day) == month for month in range(1, 13)},
        **{
            name: tags[name]
            for name in ("campaign", "free_shipping", "newsletter", "gift_season")
        },
        "parcel_peak": (tags["extra_min"] == 1) & ~tags["campaign"],
    }
    years_from_start = datediff(day, lit(start)) / DAYS_PER_YEAR
    return {
        "trend": years_from_start,
        **{name: flag.cast("double") for name, flag in flags.items()},
    }


def _sum_squared_error(prediction_col: str) -> Column:
    return expr(f"nvl(sum(pow({prediction_col} - actual_orders, 2)), 0)")
