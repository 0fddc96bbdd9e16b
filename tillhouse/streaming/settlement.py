"""Track each order's settlement state by reconciling the order and payment streams, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import seconds_between
from tillhouse.functions.measures import to_money_total, zero_if_null
from tillhouse.operators.grids import union_all
from tillhouse.session import run_concurrently
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.arrivals import Inbox, ProcessedIdTracker

JOB = "settlement"
STATE_TABLE = f"state/{JOB}_orders"


def follow_settlements(
    inbox: Inbox, root: str, settings: Settings = DEFAULT_SETTINGS
) -> StreamingQuery:
    """Start a stream that upserts the state of every order that appears in the order or payment input.

    The state consists of sums, minimums and maximums, which can be merged in any order. Each batch therefore only
    appends one row per affected order, and rows are merged on read and during compaction. Reprocessing an order
    is idempotent, so only payment IDs need to be tracked.
    """
    orders_df = inbox.stream("sales_order").select(
        "order_id", "order_date", "total_amount"
    )
    payments_df = inbox.stream("payment").select(
        "payment_id", "order_id", "amount", "paid_at"
    )

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        tracker = ProcessedIdTracker(
            warehouse, JOB, "payment", batch.filter("payment_id IS NOT NULL")
        )
        updates_df = union_all(
            [batch.filter("payment_id IS NULL"), tracker.new_rows()]
        ).selectExpr(
            "order_id",
            "order_date",
            "total_amount",
            "int(payment_id IS NOT NULL) AS payments",
            "IF(paid_at IS NULL, NULL, amount) AS paid_amount",
            "paid_at AS first_paid_at",
        )

        def update_state() -> None:
            warehouse.append(STATE_TABLE, _merged(updates_df))
            warehouse.compact(STATE_TABLE, _merged)

        warehouse.settings = settings
        run_concurrently(warehouse.spark, tracker.record, update_state)

    return inbox.follow(union_all([orders_df, payments_df]), root, JOB, process_batch)


def current_settlements(warehouse: Warehouse) -> DataFrame:
    """Return each order's payment count, paid amount, first payment time and settlement ``outcome``."""
    states = _with_outcome(_merged(warehouse.read(STATE_TABLE)), warehouse.settings)
    return states.select(
        "order_id", "payments", "paid_amount", "first_paid_at", "outcome"
    )


def _merged(states: DataFrame) -> DataFrame:
    return states.groupBy("order_id").agg(
        F.max("order_date").alias("order_date"),
        F.max("total_amount").alias("total_amount"),
        F.sum("payments").alias("payments"),
        to_money_total(zero_if_null(F.sum("paid_amount"))).alias("paid_amount"),
        F.min("first_paid_at").alias("first_paid_at"),
    )


def _with_outcome(states: DataFrame, settings: Settings) -> DataFrame:
    is_on_time = seconds_between("order_date", "first_paid_at").between(
        0, settings.settlement_hours * 3600
    )
    outcome = (
        when(col("order_date").isNull(), "no_order")
        .when(col("payments") == 0, "no_payment")
        .when(col("payments") > 1, "several_payments")
        .when(col("first_paid_at").isNull(), "unpaid")
        .when(col("paid_amount") != col("total_amount"), "amount_differs")
        .when(~is_on_time, "out_of_time")
        .otherwise("settled")
    )
    return states.withColumn("outcome", outcome)
