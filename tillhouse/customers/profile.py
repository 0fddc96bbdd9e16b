"""Customer profiles: one row per customer, aggregated from the order, line item, session and NPS facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tillhouse.codes import ONLINE
from tillhouse.functions.measures import to_money_total, zero_if_null
from tillhouse.star.model import NPS_RESPONSES, CUSTOMER
from tillhouse.star.views import Star


def customer_profile(star: Star) -> DataFrame:
    """Return each account's sales, top product by spend, sessions and latest NPS score. Counts default to 0.

    Each fact is pre-aggregated to one row per customer, so a high-volume shared account can't skew the joins.
    """
    (join_key,) = star.link(CUSTOMER)
    sales = (
        star.describe(star.sales(), "channel_code")
        .groupBy(join_key)
        .agg(
            count("*").alias("orders"),
            count_if(col("channel_code") == ONLINE).alias("online_orders"),
            F.sum("total_amount").alias("revenue"),
            F.min("order_timestamp").alias("first_sale_at"),
            F.max("order_timestamp").alias("last_sale_at"),
        )
    )
    product_spend = star.summarize(
        star.sold_items(), [join_key, "product_id"], F.sum("line_total").alias("spent")
    )
    top_products = product_spend.groupBy(join_key).agg(
        expr("min(struct(-spent, product_id)).product_id AS top_product_id")
    )
    sessions = (
        star.logins(copies_allowed=False)
        .groupBy(join_key)
        .agg(count("*").alias("sessions"), F.max("started_at").alias("last_session_at"))
    )
    latest_scores = (
        star.fact(NPS_RESPONSES, copies_allowed=True)
        .groupBy(join_key)
        .agg(expr("max(struct(responded_at, nps_id, score)).score AS latest_score"))
    )

    profile = star.dimension(CUSTOMER).filter("customer_id IS NOT NULL")
    for metrics in (sales, top_products, sessions, latest_scores):
        profile = profile.join(metrics, join_key, "left")
    return profile.select(
        "customer_id",
        zero_if_null("orders").alias("orders"),
        zero_if_null("online_orders").alias("online_orders"),
        to_money_total(zero_if_null("revenue")).alias("revenue"),
        "first_sale_at",
        "last_sale_at",
        "top_product_id",
        zero_if_null("sessions").alias("sessions"),
        "last_session_at",
        "latest_score",
    )
