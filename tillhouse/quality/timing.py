"""Timestamp checks for events after the snapshot, outside opening hours or out of sequence."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.codes import OFFLINE, ONLINE
from tillhouse.functions.dates import day_of, in_period, stores_open, to_timestamp_ntz
from tillhouse.operators.timelines import filter_outside_intervals
from tillhouse.quality import context
from tillhouse.quality.checks import RowRule, Rule, RuleSet, TableRule
from tillhouse.settings import Settings
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.schemas import ID, TEXT, TIME

# Timestamps of past events, which must not be later than the snapshot.
PAST_TIMESTAMP_FIELDS = (
    "customer_account.created_at",
    "address.created_at",
    "sales_order.order_date",
    "payment.paid_at",
    "shipment.shipped_at",
    "shipment.delivered_at",
    "web_session.started_at",
    "web_session.ended_at",
    "nps_response.responded_at",
)


def _time_bound_rules(settings: Settings) -> list[Rule]:
    snapshot = to_timestamp_ntz(settings.snapshot)
    hour = F.hour("order_date")
    in_opening_hours = (hour >= settings.store_opening_hour) & (
        hour < settings.store_closing_hour
    )
    outside_store_hours = (col("channel") == OFFLINE) & ~(
        stores_open(day_of("order_date"), settings) & in_opening_hours
    )
    return [
        *(
            _build_field_rule(
                "not_after_snapshot", field, col(field.split(".")[1]) > snapshot
            )
            for field in PAST_TIMESTAMP_FIELDS
        ),
        _build_field_rule(
            "order_in_period",
            "sales_order.order_date",
            ~in_period("order_date", settings),
        ),
        _build_field_rule("store_hours", "sales_order.order_date", outside_store_hours),
        _build_field_rule(
            "session_order", "web_session.ended_at", expr("ended_at < started_at")
        ),
    ]


def _build_field_rule(name: str, field: str, is_violation: Column) -> RowRule:
    table, column = field.split(".")
    return RowRule(
        name, table, is_violation, shows={"field": f"'{field}'", "value": column}
    )


def _timeline_rules(settings: Settings) -> list[Rule]:
    """Build the customer timeline rules.

    Null or unmatched customers and addresses are skipped, and equal timestamps pass.
    """
    inactivity_cutoff = to_timestamp_ntz(
        settings.snapshot - timedelta(days=settings.deregistered_quiet_days)
    )
    inactive_with_recent_order = (col("status") == "I") & (
        col("last_order_at") > inactivity_cutoff
    )

    def build_rule(
        role: str,
        name: str,
        table: str,
        is_violation: Column | str,
        join: context.ContextJoin,
    ) -> RowRule:
        return RowRule(name, table, is_violation, [join], {"role": f"'{role}'"})

    return [
        build_rule(
            "customer",
            "order_after_signup",
            "sales_order",
            "order_date < signed_up_at",
            context.customer,
        ),
        build_rule(
            "customer",
            "session_after_signup",
            "web_session",
            "started_at < signed_up_at",
            context.customer,
        ),
        build_rule(
            "customer",
            "inactive_no_orders",
            "customer_account",
            inactive_with_recent_order,
            context.last_order,
        ),
        build_rule(
            "billing",
            "address_before_order",
            "sales_order",
            "order_date < billing_created_at",
            context.billing_address,
        ),
        build_rule(
            "shipping",
            "address_before_order",
            "sales_order",
            "order_date < address_created_at",
            context.destination,
        ),
    ]


def _find_orders_outside_sessions(extracts: Extracts) -> DataFrame:
    """Find online orders placed while the customer had no open session. A null ``ended_at`` is open-ended."""
    online_orders = extracts["sales_order"].filter(col("channel") == ONLINE)
    orders = online_orders.selectExpr(
        "order_id AS offender", "customer_id", "order_date"
    )
    sessions = extracts["web_session"]
    return filter_outside_intervals(
        orders, sessions, "customer_id", "order_date", "started_at", "ended_at"
    ).distinct()


def _survey_rules(settings: Settings) -> list[Rule]:
    """Build the survey timing rule.

    Only dates are compared, so a response on the due date passes. Anonymous responses can't be validated and are
    skipped.
    """
    too_early = "customer_id IS NOT NULL AND (first_due IS NULL OR first_due > date(responded_at))"
    return [RowRule("survey_timing", "nps_response", too_early, [context.first_survey])]


TIME_BOUND_RULES = RuleSet(
    {"field": TEXT, "offender": ID, "value": TIME}, _time_bound_rules
)
CUSTOMER_TIMELINE_RULES = RuleSet({"offender": ID, "role": TEXT}, _timeline_rules)
ORDER_SESSION_RULES = RuleSet(
    {"offender": ID, "customer_id": ID, "order_date": TIME},
    lambda settings: [TableRule("order_within_session", _find_orders_outside_sessions)],
)
SURVEY_TIMING_RULES = RuleSet(
    {"offender": ID, "customer_id": ID, "responded_at": TIME, "first_due": "date"},
    _survey_rules,
)
