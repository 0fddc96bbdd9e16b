"""Predict which survey respondents will be NPS detractors from their recent order history."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, struct, when

from tillhouse.codes import OFFLINE, ONLINE
from tillhouse.functions.dates import day_of, seconds_between, to_timestamp_ntz
from tillhouse.functions.measures import SECONDS_PER_DAY, nps_count_conditions
from tillhouse.models.regression import ClassifierMetrics, evaluate_classifier, fit
from tillhouse.operators.grids import union_all
from tillhouse.operators.lookups import lookup
from tillhouse.operators.timelines import running_max_as_of
from tillhouse.session import materialize
from tillhouse.sources.extracts import Extracts
from tillhouse.star.facts import screen_answers

log = logging.getLogger(__name__)

BUYER_KEY = ("customer_id", "channel")

# Responses have no order id, so features use the purchase whose survey was most recently due, and the latest refund.
FEATURES = {
    "online": f"channel = '{ONLINE}'",
    "no_purchase": "purchase IS NULL",
    "shipped": "purchase.wait IS NOT NULL",
    "weeks_waited": "least(greatest(purchase.wait, 0), 21) / 7",
    "over_a_week": "purchase.wait > 7",
    "refunded": "refund.order_id = purchase.order_id",
    "recent_refund": "datediff(day, refund.day) <= 14",
}


def score_responses(
    extracts: Extracts, holdout_start: date
) -> tuple[DataFrame, ClassifierMetrics]:
    """Train on known customers' responses before ``holdout_start``, then score and evaluate the later ones.

    Features use only the response's channel and timestamp, and the customer's order events that preceded it.
    """
    examples = materialize(_build_examples(extracts))
    is_holdout = col("responded_at") >= to_timestamp_ntz(holdout_start)
    probability = fit(
        examples.filter(~is_holdout), list(FEATURES), "is_detractor", "binomial"
    )
    predictions = examples.filter(is_holdout).select(
        "nps_id", "is_detractor", probability.alias("probability")
    )
    metrics = evaluate_classifier(predictions, "is_detractor")
    log.info("Detractor model on the held-out answers: %s", metrics)
    return predictions, metrics


def _build_examples(extracts: Extracts) -> DataFrame:
    identified = screen_answers(extracts).admitted().filter("customer_id IS NOT NULL")
    responses = identified.withColumns(
        {
            "day": day_of("responded_at"),
            "is_detractor": nps_count_conditions()["detractors"],
        }
    )
    history = running_max_as_of(
        responses, _build_customer_events(extracts), BUYER_KEY, "day"
    )
    enriched = lookup(responses, history, {name: name for name in (*BUYER_KEY, "day")})
    feature_exprs = (
        f"nvl(float({expr}), 0F) AS {name}" for name, expr in FEATURES.items()
    )
    return enriched.selectExpr("nps_id", "responded_at", "is_detractor", *feature_exprs)


def _build_customer_events(extracts: Extracts) -> DataFrame:
    """Return store purchases and deliveries dated on their survey's due ``day``, and refunds dated one day later.

    A refund's extra day is counted from its reversal. To avoid leakage, each event depends only on its own
    timestamp, never on the order's status or later events.
    """
    settings = extracts.settings
    orders = extracts.unique("sales_order", where="customer_id IS NOT NULL").select(
        "order_id", *BUYER_KEY, "order_date"
    )
    deliveries = (
        extracts["shipment"]
        .select("order_id", "delivered_at")
        .filter("delivered_at IS NOT NULL")
    )
    refunds = (
        extracts["payment"]
        .filter("paid_at <= reversed_at")
        .select("order_id", "reversed_at")
    )
    post_order_events = lookup(
        union_all([deliveries, refunds]), orders, "order_id", "inner"
    )
    events = union_all([orders.filter(col("channel") == OFFLINE), post_order_events])

    is_refund = col("reversed_at").isNotNull()
    due_date = coalesce(
        day_of("reversed_at") + 1,
        day_of("delivered_at") + settings.survey_days_after_delivery,
    )
    effective_date = greatest(
        due_date, day_of("order_date") + settings.survey_days_after_carry_out
    ).alias("day")
    wait_days = (seconds_between("order_date", "delivered_at") / SECONDS_PER_DAY).alias(
        "wait"
    )
    return events.select(
        *BUYER_KEY,
        effective_date,
        when(~is_refund, struct(effective_date, "order_id", wait_days)).alias(
            "purchase"
        ),
        when(is_refund, struct(effective_date, "order_id")).alias("refund"),
    )
