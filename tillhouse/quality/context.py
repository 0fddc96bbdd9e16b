"""Enrichment joins that add the columns a rule needs from related tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookups import lookup
from tillhouse.rules.lifecycle import survey_due_date
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.relations import (
    get_first_per_order,
    with_carry_out,
    with_destination,
    with_first_per_order,
    with_last_order,
)

ContextJoin = Callable[[DataFrame, Extracts], DataFrame]


def lines(orders: DataFrame, extracts: Extracts) -> DataFrame:
    """Add ``lines_total``, the sum of the order's line totals, or null if it has no line items."""
    totals = (
        extracts.unique("sales_order_item")
        .groupBy("order_id")
        .agg(F.sum("line_total").alias("lines_total"))
    )
    return orders.join(totals, "order_id", "left")


def payment(orders: DataFrame, extracts: Extracts) -> DataFrame:
    """Join each order's first payment and flag orders with multiple payments."""
    return with_first_per_order(orders, extracts, "payment")


def shipment(orders: DataFrame, extracts: Extracts) -> DataFrame:
    """Join each order's first shipment."""
    return with_first_per_order(orders, extracts, "shipment")


def last_order(customers: DataFrame, extracts: Extracts) -> DataFrame:
    """Add ``last_order_at``, the time of the customer's latest order."""
    return with_last_order(customers, extracts)


def stores(orders: DataFrame, extracts: Extracts) -> DataFrame:
    """Flag orders whose shipping address is their own store (``carried_out``) or any store (``to_a_store``)."""
    store_addresses = extracts["store"].select("address_id").distinct()
    enriched_orders = with_carry_out(orders, extracts)
    return lookup(
        enriched_orders,
        store_addresses,
        {"shipping_address_id": "address_id"},
        found="to_a_store",
    )


def destination(orders: DataFrame, extracts: Extracts) -> DataFrame:
    """Add the shipping address's ``address_created_at`` and its province's ``shipping_tariff``."""
    return with_destination(orders, extracts)


def billing_address(orders: DataFrame, extracts: Extracts) -> DataFrame:
    """Add ``billing_created_at``, the creation time of the billing address."""
    addresses = extracts.unique("address").selectExpr(
        "address_id", "created_at AS billing_created_at"
    )
    return lookup(
        orders,
        addresses,
        {"billing_address_id": "address_id"},
        spread_nulls_by="order_id",
    )


def customer(rows: DataFrame, extracts: Extracts) -> DataFrame:
    """Add ``signed_up_at``, the creation time of the customer's account."""
    accounts = extracts.unique("customer_account").selectExpr(
        "customer_id", "created_at AS signed_up_at"
    )
    return lookup(rows, accounts, "customer_id")


def product(items: DataFrame, extracts: Extracts) -> DataFrame:
    """Add the product's ``list_price`` to each line item."""
    return lookup(
        items, extracts["product"].select("product_id", "list_price"), "product_id"
    )


def order(payments: DataFrame, extracts: Extracts) -> DataFrame:
    """Add the order's ``channel``, ``order_date`` and ``total_amount`` to each payment."""
    orders = extracts.unique("sales_order").select(
        "order_id", "channel", "order_date", "total_amount"
    )
    return lookup(payments, orders, "order_id")


def settlement(shipments: DataFrame, extracts: Extracts) -> DataFrame:
    """Add ``paid_at`` from the order's first payment to each shipment."""
    return lookup(
        shipments,
        get_first_per_order(extracts, "payment").select("order_id", "paid_at"),
        "order_id",
    )


def first_survey(answers: DataFrame, extracts: Extracts) -> DataFrame:
    """Add ``first_due``, the earliest survey due date among the customer's completed orders in the same channel."""
    completed = extracts.unique(
        "sales_order",
        where="status IN ('FULFILLED', 'REFUNDED') AND customer_id IS NOT NULL",
    )
    orders = shipment(completed, extracts)
    channel = "channel_id" if extracts.normalized else "channel"
    due_dates = orders.groupBy("customer_id", channel).agg(
        F.min(survey_due_date(extracts.settings)).alias("first_due")
    )
    return lookup(answers, due_dates, {"customer_id": "customer_id", channel: channel})


# These join on the input table's primary key, so they run first to reuse the deduplication shuffle.
PRIMARY_KEY_JOINS: tuple[ContextJoin, ...] = (lines, payment, shipment, last_order)
