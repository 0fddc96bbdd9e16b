"""Incrementally update the daily sales mart as order files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import double_casts, to_money_total
from tillhouse.marts.sales import exact_sales_daily
from tillhouse.session import materialize_and_observe, run_concurrently
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.views import LiveStar
from tillhouse.streaming.arrivals import Inbox, ProcessedIdTracker, merge_aggregates

JOB = "sales_daily"
RESULT_TABLE = f"stream/{JOB}"
KEYS = ("date", "channel", "province")


def start_sales_stream(inbox: Inbox, root: str, lookups: Extracts) -> StreamingQuery:
    """Start a stream that adds new sales to the mart, applying the order fact's load rules.

    ``lookups`` must already contain the orders' payments, addresses and provinces, as each order is evaluated only once.
    """

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        tracker = ProcessedIdTracker(warehouse, JOB, "sales_order", batch)
        run_concurrently(
            warehouse.spark,
            tracker.record,
            lambda: merge_sales(tracker.unseen, warehouse),
        )

    def merge_sales(orders: DataFrame, warehouse: Warehouse) -> None:
        sales_df = exact_sales_daily(LiveStar(around_orders(orders, lookups)))
        aggregates = [
            F.sum("orders").alias("orders"),
            to_money_total(F.sum("revenue")).alias("revenue"),
        ]
        merge_aggregates(
            warehouse, RESULT_TABLE, sales_df.drop("month"), KEYS, aggregates
        )

    return inbox.follow(inbox.stream("sales_order"), root, JOB, process_batch)


def around_orders(orders: DataFrame, lookups: Extracts) -> Extracts:
    """Limit the extracts to ``orders`` and their payments and addresses. The ID range filter enables file skipping."""
    orders, (min_id, max_id) = materialize_and_observe(
        orders, struct(F.min("order_id"), F.max("order_id"))
    )
    pruned_extracts = lookups.filtered(
        "payment", col("order_id").between(min_id, max_id)
    )
    matched_extracts = pruned_extracts.referenced(
        "payment", orders.select("order_id"), by="order_id"
    )
    return matched_extracts.referenced(
        "address", orders.select("shipping_address_id")
    ).replacing({"sales_order": orders})


def current_sales(warehouse: Warehouse) -> DataFrame:
    """Return order counts and revenue per date, channel and province.

    Revenue is stored as a decimal to keep incremental sums exact, and cast to double on read.
    """
    return warehouse.read(RESULT_TABLE).withColumns(double_casts("revenue"))
