"""Monthly KPIs computed directly from the extracts, as control totals independent of the warehouse's load rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tillhouse.codes import SALE_STATUSES
from tillhouse.functions.dates import month_of, month_start
from tillhouse.functions.measures import (
    nps_count_conditions,
    net_promoter_score,
    zero_if_null,
    ratio,
)
from tillhouse.operators.counting import count_distinct_ids
from tillhouse.operators.grids import union_all
from tillhouse.operators.lookups import lookup
from tillhouse.sources.extracts import Extracts


def monthly_scorecard(extracts: Extracts) -> DataFrame:
    """Return one row of KPIs per month with at least one sale or NPS response.

    Rows are not filtered by date, channel, quantity or score. Missing metrics default to 0, and a missing top
    product defaults to '-'.
    """
    paid_orders = extracts.unique(
        "sales_order", where=col("status").isin(*SALE_STATUSES)
    )
    sales = paid_orders.withColumn("month", month_start("order_date"))
    sessions = extracts["web_session"].withColumn("month", month_start("started_at"))
    responses = extracts["nps_response"].withColumn(
        "month", month_start("responded_at")
    )
    metrics = union_all(
        [
            sales.groupBy("month").agg(
                count("*").alias("orders"), F.sum("total_amount").alias("revenue")
            ),
            count_distinct_ids(
                sessions.filter("customer_id IS NOT NULL"),
                "customer_id",
                ["month"],
                customers=lit(True),
            ),
            count_distinct_ids(
                sessions.filter("customer_id IS NULL"),
                "session_id",
                ["month"],
                anonymous_sessions=lit(True),
            ),
            count_distinct_ids(
                responses, "nps_id", ["month"], **nps_count_conditions()
            ),
            _top_products(sales, extracts),
        ]
    )
    monthly_metrics = metrics.groupBy("month").agg(
        *(F.max(name).alias(name) for name in metrics.columns[1:])
    )
    return monthly_metrics.filter("orders > 0 OR responses > 0").select(
        month_of("month").alias("month"),
        zero_if_null("orders").alias("orders"),
        zero_if_null("revenue").cast("double").alias("revenue"),
        zero_if_null(ratio("revenue", "orders")).alias("avg_ticket"),
        zero_if_null("customers").alias("customers"),
        zero_if_null("anonymous_sessions").alias("anonymous_sessions"),
        zero_if_null(net_promoter_score()).alias("nps"),
        coalesce("top_product", lit("-")).alias("top_product"),
    )


def _top_products(sales: DataFrame, extracts: Extracts) -> DataFrame:
    """Return the product name with the highest item revenue in each month, breaking ties by ascending name."""
    items = lookup(
        extracts.unique("sales_order_item"),
        sales.select("order_id", "month"),
        "order_id",
        "inner",
    )
    items_with_names = lookup(
        items, extracts["product"].select("product_id", "name"), "product_id", "inner"
    )
    product_revenue = items_with_names.groupBy("month", "name").agg(
        F.sum("line_total").alias("revenue")
    )
    return product_revenue.groupBy("month").agg(
        expr("min(struct(-revenue, name)).name AS top_product")
    )
