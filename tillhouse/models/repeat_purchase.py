"""Predict each buyer's probability of a repeat purchase in the next quarter."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from tillhouse.models.regression import ClassifierMetrics, evaluate_classifier, fit
from tillhouse.operators.grids import explode_combinations
from tillhouse.session import materialize
from tillhouse.star.model import CUSTOMER
from tillhouse.star.views import Star

log = logging.getLogger(__name__)

# Features of a customer's history before a cutoff. Ages are in days; login_weeks is a bitmask of weeks with a login.
FEATURES = {
    "frequency": "ln(prior_orders)",
    "single_purchase": "int(prior_orders = 1)",
    "recency": "ln(last_age)",
    "recency_years": "last_age / 365",
    "tenure": "ln(first_age)",
    "recent_orders": "ln(1 + orders_in_90_days)",
    "earlier_orders": "ln(1 + orders_in_180_days)",
    "recent_logins": "ln(1 + bit_count(nvl(login_weeks, 0) & 15))",
    "quarter_logins": "ln(1 + bit_count(nvl(login_weeks, 0) & 8191))",
    "year_logins": "ln(1 + bit_count(nvl(login_weeks, 0)))",
    "login_recency": "ln(least(last_login_age, last_age))",
}
LOGIN_WEEKS = 52


def score_buyers(star: Star, cutoff: date) -> tuple[DataFrame, ClassifierMetrics]:
    """Score every known customer with a sale before ``cutoff`` and evaluate the scores against the ``bought`` label.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by the cutoff, so no data
    on or after the cutoff leaks into the predictions. The horizon runs to the end of the period.
    """
    horizon_days = (star.settings.last_day - cutoff).days + 1
    train_cutoff = cutoff - timedelta(days=horizon_days)
    examples = materialize(
        _build_customer_features(star, [train_cutoff, cutoff], horizon_days)
    )
    probability = fit(
        examples.filter(col("cutoff") == train_cutoff),
        list(FEATURES),
        "bought",
        "binomial",
    )
    holdout_df = examples.filter(col("cutoff") == cutoff)
    predictions = holdout_df.select(
        "customer_id", "prior_orders", "bought", probability.alias("probability")
    )
    metrics = evaluate_classifier(predictions, "bought")
    log.info("Repeat purchase model on the held-out quarter: %s", metrics)
    return predictions, metrics


def _build_customer_features(
    star: Star, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Return one row of features and label per cutoff and customer with a purchase before that cutoff."""
    (key,) = star.link(CUSTOMER)

    def with_age_at_cutoff(df: DataFrame) -> DataFrame:
        per_cutoff = explode_combinations(
            star.describe(df, "date"), {"cutoff": cutoffs}
        )
        return per_cutoff.withColumn("age", datediff("cutoff", "date"))

    sales = (
        with_age_at_cutoff(star.sales())
        .groupBy(key, "cutoff")
        .agg(
            F.expr("count_if(age > 0) AS prior_orders"),
            F.expr("count_if(age BETWEEN 1 AND 90) AS orders_in_90_days"),
            F.expr("count_if(age BETWEEN 1 AND 180) AS orders_in_180_days"),
            F.expr("min(IF(age > 0, age, NULL)) AS last_age"),
            F.expr("max(age) AS first_age"),
            F.expr(f"any(age BETWEEN {1 - horizon_days} AND 0) AS bought"),
        )
    )
    logins = (
        with_age_at_cutoff(star.logins())
        .filter(col("age").between(1, 7 * LOGIN_WEEKS))
        .groupBy(key, "cutoff")
        .agg(
            F.expr("bit_or(shiftleft(1L, int((age - 1) div 7))) AS login_weeks"),
            F.expr("min(age) AS last_login_age"),
        )
    )
    buyers = sales.filter("prior_orders > 0").join(logins, [key, "cutoff"], "left")
    known_buyers = star.describe(buyers, "known_customer_id").filter(
        "known_customer_id IS NOT NULL"
    )
    feature_exprs = (f"float({expr}) AS {name}" for name, expr in FEATURES.items())
    return known_buyers.selectExpr(
        "known_customer_id AS customer_id",
        "cutoff",
        "prior_orders",
        "bought",
        *feature_exprs,
    )
