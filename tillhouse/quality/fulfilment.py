"""Consistency rules for orders, payments and shipments. An order's first payment or shipment has the lowest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tillhouse.codes import ONLINE
from tillhouse.functions.text import has_text
from tillhouse.quality import context
from tillhouse.quality.checks import RowRule, Rule, RuleSet, TableRule
from tillhouse.settings import Settings
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.relations import get_first_per_order
from tillhouse.sources.schemas import ID, TEXT

# Allowed shipment statuses for each valid (order status, payment status) pair. None means no shipment.
VALID_STATES = {
    ("CREATED", "PENDING"): [None],
    ("CANCELLED", "FAILED"): [None],
    ("CANCELLED", "REFUNDED"): ["CANCELLED"],
    ("PAID", "PAID"): ["READY", "SHIPPED"],
    ("FULFILLED", "PAID"): ["DELIVERED", None],
    ("REFUNDED", "REFUNDED"): ["DELIVERED", None],
}


def _state_rules(settings: Settings) -> list[Rule]:
    """Build the status combination rule. It skips orders without a payment, which ``one_payment`` reports."""
    is_valid = lit(False)
    for (order_status, payment_status), shipment_statuses in VALID_STATES.items():
        pair_matches = col("status").eqNullSafe(order_status) & col(
            "payment_status"
        ).eqNullSafe(payment_status)
        for shipment_status in shipment_statuses:
            is_valid |= pair_matches & col("shipment_status").eqNullSafe(
                shipment_status
            )
    invalid_state = col("payment_id").isNotNull() & ~is_valid
    joins = [context.payment, context.shipment]
    return [
        RowRule(
            "state_combination",
            "sales_order",
            invalid_state,
            joins,
            {"order_status": "status"},
        )
    ]


def _shipment_rules(settings: Settings) -> list[Rule]:
    paid_online = (col("channel") == ONLINE) & col("status").isin(
        "PAID", "FULFILLED", "REFUNDED"
    )
    shipped = col("shipped_at").isNotNull()
    delivered = col("delivered_at").isNotNull()
    status = col("status")
    timestamps_match_status = (
        when(status.isin("READY", "CANCELLED"), ~shipped & ~delivered)
        .when(status == "SHIPPED", shipped & ~delivered)
        .when(status == "DELIVERED", shipped & delivered)
    )
    out_of_order = expr("shipped_at < paid_at OR delivered_at <= shipped_at")
    invalid_fields = (
        ~timestamps_match_status
        | (has_text("tracking_number") != shipped)
        | out_of_order
    )
    return [
        TableRule("max_one_shipment", _find_duplicate_shipments),
        RowRule(
            "paid_online_ships",
            "sales_order",
            paid_online & col("shipment_id").isNull(),
            [context.shipment],
        ),
        RowRule("shipment_fields", "shipment", invalid_fields, [context.settlement]),
    ]


def _find_duplicate_shipments(extracts: Extracts) -> DataFrame:
    return (
        get_first_per_order(extracts, "shipment")
        .filter("several_shipments")
        .selectExpr("order_id AS offender")
    )


STATUS_COMBINATION_RULES = RuleSet(
    {
        "offender": ID,
        "order_status": TEXT,
        "payment_status": TEXT,
        "shipment_status": TEXT,
    },
    _state_rules,
)
SHIPMENT_RULES = RuleSet({"offender": ID}, _shipment_rules)
