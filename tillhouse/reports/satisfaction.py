"""Customer satisfaction reports: net promoter score (NPS) and its relationship to delivery time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.measures import (
    SECONDS_PER_DAY,
    net_promoter_score,
    zero_if_null,
    ratio,
)
from tillhouse.marts.nps import aggregate_responses
from tillhouse.reports.logistics import aggregate_transit_times
from tillhouse.star.views import Star


def aggregate_nps(star: Star, attribute: str) -> DataFrame:
    """Return the response count and NPS, rounded to one decimal, by ``attribute`` (month or channel)."""
    return aggregate_responses(star, attribute).select(
        attribute, "responses", net_promoter_score(1).alias("nps")
    )


def delivery_vs_nps(star: Star) -> DataFrame:
    """Compare the mean delivery time of orders with the NPS of responses, per month and channel.

    Responses aren't linked to orders, so this shows correlation, not causation.
    """
    join_keys = ["month", "channel"]
    joined = (
        aggregate_transit_times(star, *join_keys)
        .filter("timed > 0")
        .join(aggregate_responses(star, *join_keys), join_keys, "full")
    )
    return joined.select(
        *join_keys,
        zero_if_null("timed").alias("deliveries"),
        ratio("seconds", col("timed") * SECONDS_PER_DAY).alias("avg_delivery_days"),
        zero_if_null("responses").alias("responses"),
        net_promoter_score().alias("nps"),
    )
