"""Dashboard filter options: every dimension member, with or without sales, plus the total label."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.grids import literal_table
from tillhouse.operators.totals import validate_member_names
from tillhouse.star.model import CHANNEL, DATE, PROVINCE
from tillhouse.star.views import Star


def filter_months(star: Star) -> DataFrame:
    """Return an option for every month in the date dimension."""
    return _build_filter_options(
        star, star.dimension(DATE).select("year_month").distinct(), "month"
    )


def filter_channels(star: Star) -> DataFrame:
    """Return an option for every channel, keeping duplicate names. Raise if a name collides with the total label."""
    validate_member_names(
        star.dimension(CHANNEL).selectExpr("name AS channel"),
        "channel",
        star.settings.total_label,
    )
    return _build_filter_options(
        star, star.dimension(CHANNEL).select("name"), "channel"
    )


def filter_provinces(star: Star) -> DataFrame:
    """Return an option for every province, keeping duplicate names."""
    return _build_filter_options(
        star, star.dimension(PROVINCE).select("name"), "province"
    )


def _build_filter_options(star: Star, members: DataFrame, column: str) -> DataFrame:
    return literal_table(
        star.spark, [[star.settings.total_label]], f"{column} string"
    ).union(members)
