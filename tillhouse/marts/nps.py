"""Net promoter score (NPS) marts. Each row's NPS is computed from its own counts, never by averaging other scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.measures import (
    NPS_COUNT_COLUMNS,
    nps_count_conditions,
    net_promoter_score,
    sums,
)
from tillhouse.operators.totals import cube, with_totals
from tillhouse.star.model import NPS_RESPONSES
from tillhouse.star.views import Star


def aggregate_partial_responses(star: Star, *attributes: str) -> DataFrame:
    """Return partial counts of responses, promoters, passives and detractors, a few rows per ``attributes`` group."""
    return star.tally(NPS_RESPONSES, attributes, **nps_count_conditions())


def aggregate_responses(star: Star, *attributes: str) -> DataFrame:
    """Return the NPS counts for each combination of ``attributes`` with at least one response."""
    return (
        aggregate_partial_responses(star, *attributes)
        .groupBy(*attributes)
        .agg(*sums(*NPS_COUNT_COLUMNS))
    )


def daily_answers(star: Star) -> DataFrame:
    """Build the daily response summary that all NPS marts are derived from."""
    return aggregate_partial_responses(star, "date", "month", "channel")


def nps_with_totals(star: Star, grouping_sets: Sequence[Sequence[str]]) -> DataFrame:
    """Return the response counts and unrounded ``nps`` for each grouping set."""
    totals = with_totals(
        star.summary(daily_answers),
        grouping_sets,
        star.settings.total_label,
        *sums(*NPS_COUNT_COLUMNS),
    )
    return totals.withColumn("nps", net_promoter_score())


def _aggregate_nps_by_period(star: Star, grain: str) -> DataFrame:
    scores = nps_with_totals(star, cube("channel", within=[grain]))
    return scores.withColumn(grain, col(grain).cast("string")).withColumnRenamed(
        grain, "period"
    )


def nps_daily(star: Star) -> DataFrame:
    """Return daily response counts and NPS, by channel and in total."""
    return _aggregate_nps_by_period(star, "date")


def nps_monthly(star: Star) -> DataFrame:
    """Return monthly response counts and NPS, by channel and in total."""
    return _aggregate_nps_by_period(star, "month")


def nps_cube(star: Star) -> DataFrame:
    """Return response counts and NPS for every combination of month and channel, including totals."""
    return nps_with_totals(star, cube("month", "channel"))
