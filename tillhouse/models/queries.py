"""Entry points that run each model on a folder of extracts and log its holdout metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.detractors import score_responses
from tillhouse.models.forecast import forecast_orders
from tillhouse.models.repeat_purchase import score_buyers
from tillhouse.sources.extracts import open_extracts
from tillhouse.star.views import open_live_star


def daily_orders_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast, actual and baseline orders per day, channel and province for the period's last month."""
    star = open_live_star(spark, folder)
    return forecast_orders(star, star.settings.last_day.replace(day=1)).days


def repeat_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's purchase probability for the period's last quarter, with the actual outcome."""
    star = open_live_star(spark, folder)
    return score_buyers(star, star.settings.last_quarter_start)[0]


def detractor_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the detractor probability of each response in the period's last year, with the actual outcome."""
    extracts = open_extracts(spark, folder)
    return score_responses(
        extracts, extracts.settings.last_day.replace(month=1, day=1)
    )[0]
