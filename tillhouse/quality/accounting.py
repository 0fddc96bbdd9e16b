"""Rules for prices, totals, fees and payments. Arithmetic is exact, so a difference equal to the tolerance passes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, when

from tillhouse.codes import OFFLINE, ONLINE
from tillhouse.functions.dates import seconds_between
from tillhouse.functions.measures import (
    exceeds_tolerance,
    zero_if_null,
    expected_order_total,
    calculate_tax,
)
from tillhouse.functions.text import has_text
from tillhouse.quality import context
from tillhouse.quality.checks import RowRule, Rule, RuleSet
from tillhouse.settings import Settings
from tillhouse.sources.schemas import ID

# Accepted payment methods by channel.
ACCEPTED_METHODS = {ONLINE: ("CARD", "GATEWAY"), OFFLINE: ("CASH", "CARD", "TRANSFER")}


def _amount_rules(settings: Settings) -> list[Rule]:
    def is_mismatch(amount_col: str, expected: Column) -> Column:
        return exceeds_tolerance(amount_col, expected, settings.money_tolerance)

    expected_line_total = expr("quantity * unit_price - discount_amount")
    return [
        RowRule(
            "line_total",
            "sales_order_item",
            is_mismatch("line_total", expected_line_total),
        ),
        RowRule(
            "list_price",
            "sales_order_item",
            "unit_price != list_price",
            [context.product],
        ),
        RowRule(
            "order_has_items", "sales_order", "lines_total IS NULL", [context.lines]
        ),
        RowRule(
            "subtotal",
            "sales_order",
            is_mismatch("subtotal", zero_if_null("lines_total")),
            [context.lines],
        ),
        RowRule(
            "tax",
            "sales_order",
            is_mismatch("tax_amount", calculate_tax("subtotal", settings.tax_rate)),
        ),
        RowRule(
            "order_total",
            "sales_order",
            is_mismatch("total_amount", expected_order_total()),
        ),
    ]


def _shipping_rules(settings: Settings) -> list[Rule]:
    """Build the store and shipping rules.

    A zero fee always passes, since campaigns waive fees. A fee charged for a province with no tariff always fails.
    """
    is_online = col("channel") == ONLINE
    has_fee = expr("NOT carried_out AND shipping_fee != 0 AND province IS NOT NULL")
    invalid_fee = expr("NOT shipping_fee <=> shipping_tariff") | (
        col("subtotal") >= settings.free_shipping_from
    )
    carry_out_has_shipping = (
        "carried_out AND (shipping_fee != 0 OR shipment_id IS NOT NULL)"
    )
    return [
        RowRule(
            "store_matches_channel",
            "sales_order",
            is_online == col("store_id").isNotNull(),
        ),
        RowRule(
            "carry_out",
            "sales_order",
            carry_out_has_shipping,
            [context.shipment, context.stores],
        ),
        RowRule(
            "online_not_to_store",
            "sales_order",
            is_online & col("to_a_store"),
            [context.stores],
        ),
        RowRule(
            "shipping_fee",
            "sales_order",
            has_fee & invalid_fee,
            [context.stores, context.destination],
        ),
    ]


def _payment_rules(settings: Settings) -> list[Rule]:
    """Build the payment rules. Payments are checked individually; rules that need the order skip orphan payments."""
    is_paid = col("paid_at").isNotNull()
    has_reference = has_text("transaction_ref")
    invalid_fields = (
        (is_paid != col("status").isin("PAID", "REFUNDED"))
        | (has_reference & ~is_paid)
        | (is_paid & ~has_reference & (col("method") != "CASH"))
    )
    invalid_method = coalesce(
        *(
            when(col("channel") == name, ~col("method").isin(*valid))
            for name, valid in ACCEPTED_METHODS.items()
        )
    )
    late = (col("channel") == OFFLINE) & (
        seconds_between("order_date", "paid_at") > settings.store_payment_seconds
    )
    return [
        RowRule(
            "one_payment",
            "sales_order",
            "payment_id IS NULL OR several_payments",
            [context.payment],
        ),
        RowRule("payment_fields", "payment", invalid_fields),
        RowRule("payment_amount", "payment", "amount != total_amount", [context.order]),
        RowRule("method_for_channel", "payment", invalid_method, [context.order]),
        RowRule("paid_after_order", "payment", "paid_at < order_date", [context.order]),
        RowRule("store_payment_delay", "payment", late, [context.order]),
    ]


AMOUNT_RULES = RuleSet({"offender": ID}, _amount_rules)
STORE_AND_SHIPPING_RULES = RuleSet({"offender": ID}, _shipping_rules)
PAYMENT_RULES = RuleSet({"offender": ID}, _payment_rules)
