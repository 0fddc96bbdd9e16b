"""Order lifecycle rules based on timestamps. Each order uses its payment and shipment with the lowest id."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillhouse.functions.dates import day_of, seconds_between, to_timestamp_ntz
from tillhouse.settings import Settings
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.relations import with_first_per_order


def state_as_of(extracts: Extracts, cutoff: datetime) -> DataFrame:
    """Reconstruct the order, payment and shipment status as of ``cutoff`` for each order with a payment.

    Later orders are excluded, and later timestamps and tracking numbers are null. Unpaid orders have no shipment.
    """

    def occurred_by_cutoff(timestamp_col: str) -> Column:
        return col(timestamp_col).isNotNull() & (
            col(timestamp_col) <= to_timestamp_ntz(cutoff)
        )

    orders = _with_payment_and_shipment(
        extracts.unique("sales_order", where=occurred_by_cutoff("order_date")), extracts
    )
    is_paid = occurred_by_cutoff("paid_at")
    is_reversed = occurred_by_cutoff("reversed_at")
    has_shipment = col("shipment_id").isNotNull()
    state = (
        when(
            is_reversed & col("paid_at").isNull(), _status_struct("CANCELLED", "FAILED")
        )
        .when(~is_paid, _status_struct("CREATED", "PENDING"))
        .when(
            is_reversed & (col("shipment_status") == "CANCELLED"),
            _status_struct("CANCELLED", "REFUNDED"),
        )
        .when(is_reversed, _status_struct("REFUNDED", "REFUNDED"))
        .when(
            ~has_shipment | occurred_by_cutoff("delivered_at"),
            _status_struct("FULFILLED", "PAID"),
        )
        .otherwise(_status_struct("PAID", "PAID"))
    )
    has_paid_shipment = has_shipment & is_paid
    shipment_status = (
        when(col("state.order") == "CANCELLED", "CANCELLED")
        .when(occurred_by_cutoff("delivered_at"), "DELIVERED")
        .when(occurred_by_cutoff("shipped_at"), "SHIPPED")
        .otherwise("READY")
    )
    return orders.withColumn("state", state).select(
        "order_id",
        col("state.order").alias("order_status"),
        col("state.payment").alias("payment_status"),
        when(has_paid_shipment, shipment_status).alias("shipment_status"),
        when(is_paid, col("paid_at")).alias("paid_at"),
        when(
            has_paid_shipment & occurred_by_cutoff("shipped_at"), col("shipped_at")
        ).alias("shipped_at"),
        when(
            has_paid_shipment & occurred_by_cutoff("delivered_at"), col("delivered_at")
        ).alias("delivered_at"),
        when(
            has_paid_shipment & occurred_by_cutoff("shipped_at"), col("tracking_number")
        ).alias("tracking_number"),
    )


def survey_schedule(extracts: Extracts) -> DataFrame:
    """Schedule a survey for each paid, uncancelled order that was delivered or carried out, and flag late deliveries.

    Lateness is measured from order placement rather than dispatch, to reflect the customer's wait.
    """
    settings = extracts.settings
    orders = _with_payment_and_shipment(
        extracts.unique("sales_order", where="NOT status <=> 'CANCELLED'"), extracts
    )
    completed_orders = orders.filter(
        "paid_at IS NOT NULL AND (shipment_id IS NULL OR delivered_at IS NOT NULL)"
    )
    survey_at = survey_due_date(settings).cast("timestamp_ntz") + lit(
        timedelta(hours=settings.survey_hour)
    )
    is_late = (
        seconds_between("order_date", "delivered_at")
        > settings.late_delivery_hours * 3600
    )
    return completed_orders.select(
        "order_id",
        "customer_id",
        survey_at.alias("survey_at"),
        coalesce(is_late, lit(False)).alias("is_late"),
    )


def survey_due_date(settings: Settings) -> Column:
    """Return the survey due date for an order joined to its first shipment, or null if delivery is pending."""
    carry_out_survey_date = day_of("order_date") + settings.survey_days_after_carry_out
    delivery_survey_date = day_of("delivered_at") + settings.survey_days_after_delivery
    return when(col("shipment_id").isNull(), carry_out_survey_date).otherwise(
        delivery_survey_date
    )


def _with_payment_and_shipment(orders: DataFrame, extracts: Extracts) -> DataFrame:
    return with_first_per_order(
        with_first_per_order(orders, extracts, "payment", "inner"), extracts, "shipment"
    )


def _status_struct(order_status: str, payment_status: str) -> Column:
    return struct(
        lit(order_status).alias("order"), lit(payment_status).alias("payment")
    )
