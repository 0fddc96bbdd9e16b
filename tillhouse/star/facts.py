"""Validation rules, rejection reasons and derived measures for each fact table."""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, expr, lit, when

from tillhouse import codes
from tillhouse.functions.dates import date_key, in_period, seconds_between
from tillhouse.functions.measures import SECONDS_PER_DAY, nps_category
from tillhouse.operators.lookups import lookup
from tillhouse.settings import Settings
from tillhouse.sources.extracts import Extracts, deduplicate
from tillhouse.sources.relations import with_destination, with_first_per_order
from tillhouse.star.dimensions import normalize_traffic_value

# Rejection reasons that indicate a fact constraint violation. All other reasons are failed lookups.
CONSTRAINT_REASONS = (
    "several_payments",
    "outside_calendar",
    "bad_quantity",
    "bad_score",
)


@dataclass(frozen=True)
class Check:
    """A rule that rejects a row with ``reason`` unless ``passes`` is true. ``joined`` checks need other tables."""

    reason: str
    passes: Column
    joined: bool = False


@dataclass(frozen=True)
class FactValidation:
    """A fact's raw source ``rows``, its ``checks`` in order of precedence, and its enrichment step.

    ``enrich`` joins the tables the checks need and adds the fact's derived columns. ``code_lists`` maps string
    columns to the values that the checks allow.
    """

    rows: DataFrame
    checks: Sequence[Check]
    enrich: Callable[[DataFrame], DataFrame]
    code_lists: Mapping[str, Collection[str]] = field(default_factory=dict)

    def admitted(self, *, keep_copies: bool = False) -> DataFrame:
        """Return the valid rows. Checks that need no join run first so they are pushed down to the file scan."""
        rows = self.rows.filter(
            _all_pass(check for check in self.checks if not check.joined)
        )
        rows = self.enrich(rows if keep_copies else deduplicate(rows, self.code_lists))
        return rows.filter(_all_pass(check for check in self.checks if check.joined))

    def judged(self) -> DataFrame:
        """Return all rows, including duplicates, with the ``reason`` of the first failed check, or null if valid."""
        reasons = (
            when(check.passes, None).otherwise(check.reason) for check in self.checks
        )
        return self.enrich(self.rows).withColumn("reason", coalesce(*reasons))


def _all_pass(checks: Iterable[Check]) -> Column:
    return reduce(operator.and_, (check.passes for check in checks), lit(True))


def _calendar_check(
    settings: Settings, required: Sequence[str] = (), optional: Sequence[str] = ()
) -> Check:
    conditions = [in_period(name, settings) for name in required]
    conditions += [col(name).isNull() | in_period(name, settings) for name in optional]
    return Check("outside_calendar", reduce(operator.and_, conditions))


def _channel_check(extracts: Extracts) -> Check:
    is_known = (
        col("channel_name").isNotNull()
        if extracts.normalized
        else col("channel").isin(*codes.CHANNELS)
    )
    return Check("bad_channel", is_known)


def _channel_codes(extracts: Extracts) -> dict[str, Collection[str]]:
    return {} if extracts.normalized else {"channel": codes.CHANNELS}


def _channel_columns(extracts: Extracts) -> dict[str, Column]:
    """Return the expressions needed to populate ``channel_id``, ``channel_code`` and ``channel`` (display name)."""
    if extracts.normalized:
        return {"channel_code": col("channel"), "channel": col("channel_name")}
    code = col("channel")
    return {
        "channel_code": code,
        "channel_id": array_position(lit(list(codes.CHANNELS)), code),
    }


def _order_exists_check() -> Check:
    return Check("no_order", col("has_order"), joined=True)


def screen_orders(extracts: Extracts) -> FactValidation:
    """Build the order validation. Orders need exactly one payment (for its method) and a known shipping province."""

    def enrich(orders: DataFrame) -> DataFrame:
        return with_destination(
            with_first_per_order(orders, extracts, "payment"), extracts
        ).withColumns(
            {
                "date_key": date_key("order_date"),
                "order_timestamp": col("order_date"),
                "is_sale": col("status").isin(*codes.SALE_STATUSES),
                **_channel_columns(extracts),
            }
        )

    checks = [
        Check("no_payment", col("payment_id").isNotNull(), joined=True),
        Check("no_province", col("province").isNotNull(), joined=True),
        _channel_check(extracts),
        Check("bad_status", col("status").isin(*codes.ORDER_STATUSES)),
        Check("several_payments", ~col("several_payments"), joined=True),
        _calendar_check(extracts.settings, required=["order_date"]),
    ]
    code_lists = {**_channel_codes(extracts), "status": codes.ORDER_STATUSES}
    return FactValidation(extracts["sales_order"], checks, enrich, code_lists)


def build_item_validation(
    extracts: Extracts, orders: DataFrame, products: DataFrame
) -> FactValidation:
    """Build the line item validation, which joins each item to the loaded ``orders`` and to ``products``."""

    def enrich(items: DataFrame) -> DataFrame:
        with_order = lookup(items, orders, "order_id", found="has_order")
        return lookup(with_order, products, "product_id", found="has_product")

    checks = [
        _order_exists_check(),
        Check("no_product", col("has_product"), joined=True),
        Check("bad_quantity", col("quantity") > 0),
    ]
    return FactValidation(extracts["sales_order_item"], checks, enrich)


def screen_payments(extracts: Extracts, orders: DataFrame) -> FactValidation:
    """Build the payment validation. Date keys come from the loaded ``orders`` and the settlement time."""

    def enrich(payments: DataFrame) -> DataFrame:
        with_order = lookup(payments, orders, "order_id", found="has_order")
        return with_order.withColumn("paid_date_key", date_key("paid_at"))

    checks = [
        _order_exists_check(),
        _calendar_check(extracts.settings, optional=["paid_at"]),
    ]
    return FactValidation(extracts["payment"], checks, enrich)


def screen_shipments(extracts: Extracts, orders: DataFrame) -> FactValidation:
    """Build the shipment validation. Date keys come from the loaded ``orders`` and the ship and delivery times."""

    def enrich(shipments: DataFrame) -> DataFrame:
        return lookup(shipments, orders, "order_id", found="has_order").withColumns(
            {
                "shipped_date_key": date_key("shipped_at"),
                "delivered_date_key": date_key("delivered_at"),
                "delivery_days": seconds_between("shipped_at", "delivered_at")
                / SECONDS_PER_DAY,
            }
        )

    checks = [
        _order_exists_check(),
        _calendar_check(extracts.settings, optional=["shipped_at", "delivered_at"]),
    ]
    return FactValidation(extracts["shipment"], checks, enrich)


def screen_sessions(extracts: Extracts) -> FactValidation:
    """Build the session validation. Active users are keyed by customer ID, known or not, or session ID if anonymous."""

    def enrich(sessions: DataFrame) -> DataFrame:
        return sessions.withColumns(
            {
                "date_key": date_key("started_at"),
                "traffic_source": normalize_traffic_value("source"),
                "traffic_device": normalize_traffic_value("device"),
                "active_user_key": expr(
                    "coalesce('C' || customer_id, 'S' || session_id)"
                ),
                "is_logged_in": col("customer_id").isNotNull(),
                "duration_seconds": seconds_between("started_at", "ended_at"),
            }
        )

    return FactValidation(
        extracts["web_session"],
        [_calendar_check(extracts.settings, required=["started_at"])],
        enrich,
    )


def screen_answers(extracts: Extracts) -> FactValidation:
    """Build the NPS response validation. The date key comes from the response time; anonymous responses are valid."""

    def enrich(responses: DataFrame) -> DataFrame:
        derived_columns = {
            "date_key": date_key("responded_at"),
            "nps_category": nps_category(),
        }
        return responses.withColumns(derived_columns | _channel_columns(extracts))

    checks = [
        _channel_check(extracts),
        Check("bad_score", col("score").between(*codes.SCORE_RANGE)),
        _calendar_check(extracts.settings, required=["responded_at"]),
    ]
    return FactValidation(
        extracts["nps_response"], checks, enrich, _channel_codes(extracts)
    )


def get_valid_orders(extracts: Extracts, *, sales_only: bool = False) -> DataFrame:
    """Return the orders that pass fact validation, with all their payment and destination columns."""
    if sales_only:
        extracts = extracts.filtered(
            "sales_order", col("status").isin(*codes.SALE_STATUSES)
        )
    return screen_orders(extracts).admitted()
