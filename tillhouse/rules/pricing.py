"""Recalculate order totals from the pricing rules and reconcile them with the amounts charged."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillhouse.codes import ONLINE
from tillhouse.functions.dates import day_of
from tillhouse.functions.measures import (
    round_to_cents,
    to_money_total,
    zero_if_null,
    calculate_tax,
)
from tillhouse.operators.lookups import lookup
from tillhouse.rules.calendar import promotion_columns
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.relations import with_carry_out, with_destination


def reprice_orders(extracts: Extracts) -> DataFrame:
    """Reprice every order with a known destination using list prices, campaigns, tax and shipping tariffs.

    For online orders, a campaign discount overrides the recorded ones. ``gap`` is the charged minus the repriced total.
    """
    settings = extracts.settings
    is_online = col("channel") == ONLINE
    discount_rates = sorted(
        {event.discount_pct for event in settings.events if event.discount_pct}
    )
    orders = extracts.unique("sales_order").join(
        _compute_subtotals(extracts, discount_rates), "order_id", "left"
    )
    enriched_orders = with_carry_out(
        with_destination(orders, extracts).filter("province IS NOT NULL"), extracts
    )

    promotion = promotion_columns(day_of("order_date"), settings.events)
    campaign_subtotals = (
        when(is_online & (promotion["discount_pct"] == rate), col(f"less_{rate}"))
        for rate in discount_rates
    )
    with_subtotal = enriched_orders.withColumn(
        "subtotal",
        to_money_total(zero_if_null(coalesce(*campaign_subtotals, "less_recorded"))),
    )
    has_free_shipping = (
        col("carried_out")
        | (col("subtotal") >= settings.free_shipping_from)
        | (is_online & promotion["free_shipping"])
    )
    with_charges = with_subtotal.withColumns(
        {
            "tax": to_money_total(calculate_tax("subtotal", settings.tax_rate)),
            "shipping": to_money_total(
                when(has_free_shipping, 0).otherwise(col("shipping_tariff"))
            ),
        }
    )
    totals = with_charges.withColumn(
        "total", to_money_total(expr("subtotal + tax + shipping"))
    )
    price_difference = to_money_total(col("total_amount") - col("total"))
    return totals.select(
        "order_id",
        "subtotal",
        "tax",
        "shipping",
        "total",
        price_difference.alias("gap"),
    )


def _compute_subtotals(extracts: Extracts, discount_rates: Sequence[int]) -> DataFrame:
    """Compute order subtotals: one net of recorded discounts and one per campaign rate, rounded per line item.

    There are few rates, so computing all of them allows line items to be aggregated before the join to orders.
    """
    prices = extracts["product"].select("product_id", "list_price")
    line_items = lookup(
        extracts.unique("sales_order_item", where="quantity > 0"),
        prices,
        "product_id",
        "inner",
    )
    gross = expr("quantity * list_price")
    discounts = {
        rate: round_to_cents(gross * lit(Decimal(rate) / 100))
        for rate in discount_rates
    }
    discounts["recorded"] = col("discount_amount")
    return line_items.groupBy("order_id").agg(
        *(
            F.sum(gross - discount).alias(f"less_{name}")
            for name, discount in discounts.items()
        )
    )
