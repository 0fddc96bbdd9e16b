"""Order status, payment method and payment reconciliation reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from tillhouse.functions.dates import month_of, month_start
from tillhouse.functions.measures import (
    to_money_total,
    zero_if_null,
    rounded_percent,
    sums,
)
from tillhouse.marts.sales import aggregate_sales
from tillhouse.operators.grids import explode_combinations
from tillhouse.operators.totals import with_totals
from tillhouse.sources.extracts import Extracts
from tillhouse.star.facts import get_valid_orders
from tillhouse.star.views import Star


def orders_by_status(star: Star) -> DataFrame:
    """Return the count and amount of loaded orders per status, and whether that status counts as a sale."""
    measures = count("*").alias("orders"), F.sum("total_amount").alias("amount")
    status_totals = star.summarize(star.orders(), ["status", "is_sale"], *measures)
    return status_totals.select("status", "is_sale", "orders", "amount")


def sales_by_payment_method(star: Star) -> DataFrame:
    """Return the sales count and revenue per payment method name."""
    return aggregate_sales(star, "method_name").select(
        "method_name", "orders", "revenue"
    )


def order_loss_rates(extracts: Extracts) -> DataFrame:
    """Return cancellation, refund and failed payment rates by channel and method, by channel and overall.

    Rates are percentages of loaded orders. Reads the extracts because the payment fact excludes payments with a
    timestamp outside the calendar range.
    """
    loss_conditions = {
        "cancelled": col("status") == "CANCELLED",
        "refunded": col("status") == "REFUNDED",
        "failed": col("payment_status") == "FAILED",
    }
    counts = (
        get_valid_orders(extracts)
        .groupBy("channel", "method")
        .agg(
            count("*").alias("orders"),
            *(
                count_if(condition).alias(name)
                for name, condition in loss_conditions.items()
            ),
        )
    )
    grouping_sets = [("channel", "method"), ("channel",), ()]
    return with_totals(
        counts,
        grouping_sets,
        extracts.settings.total_label,
        *sums("orders", *loss_conditions),
    ).select(
        "channel",
        "method",
        "orders",
        rounded_percent("cancelled", "orders", 1).alias("cancelled_pct"),
        rounded_percent("refunded", "orders", 1).alias("refunded_pct"),
        col("failed").alias("failed_payments"),
        rounded_percent("failed", "orders", 1).alias("failed_pct"),
    )


def sales_vs_collections(extracts: Extracts) -> DataFrame:
    """Reconcile sales against collections and refunds per month and payment method.

    Each amount is assigned to the month of its own event, so ``gap`` mostly reflects timing differences and
    ``running_gap`` is the unreconciled balance. Reads the extracts because the payment fact has no reversal timestamp.
    """
    event_months = {
        "sold": when(col("is_sale"), month_start("order_date")),
        "collected": month_start("paid_at"),
        "paid_back": when(col("paid_at").isNotNull(), month_start("reversed_at")),
    }
    grouped = (
        get_valid_orders(extracts)
        .withColumns(event_months)
        .groupBy("method", *event_months)
    )
    month_grid = explode_combinations(
        grouped.agg(*sums("total_amount", "amount")),
        {"month": extracts.settings.months},
    )

    def sum_for_month(event_col: str, amount_col: str) -> Column:
        return to_money_total(
            zero_if_null(
                F.sum(when(month_of(event_col) == col("month"), col(amount_col)))
            )
        ).alias(event_col)

    totals = month_grid.groupBy("month", "method").agg(
        sum_for_month("sold", "total_amount"),
        sum_for_month("collected", "amount"),
        sum_for_month("paid_back", "amount"),
    )
    gaps = totals.withColumn(
        "gap", to_money_total(expr("sold - collected + paid_back"))
    )
    return gaps.withColumn(
        "running_gap",
        to_money_total(
            F.sum("gap").over(Window.partitionBy("method").orderBy("month"))
        ),
    )
