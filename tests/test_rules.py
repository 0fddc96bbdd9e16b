"""Boundary tests for the business rules."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import collect_as_dict
from tests.shop import NORTH, SOUTH, parse_timestamp
from tillhouse.rules import calendar, lifecycle, pricing, shipping
from tillhouse.settings import DEFAULT_SETTINGS


def test_dispatch_is_due_next_business_day_when_paid_at_or_after_cutoff(spark, shop):
    for order_id, paid_at in enumerate(
        ["2024-04-30 12:59:59", "2024-04-30 13:00:00", "2024-05-04 09:00:00"]
    ):
        sale = shop.web_sale(order_id=order_id)
        sale.payment["paid_at"], sale.shipment["shipped_at"] = (
            paid_at,
            "2024-05-06 08:00:00",
        )
    deadlines = collect_as_dict(
        shipping.dispatch_deadlines(shop.extracts(spark)),
        "order_id",
        "due_date business_days_late",
    )
    assert deadlines == {
        0: (date(2024, 4, 30), 3),
        1: (date(2024, 5, 2), 2),
        2: (date(2024, 5, 6), 0),
    }


def test_delivery_windows_depend_on_zone_and_season(spark, shop):
    expected = {
        shop.web_sale(to=(NORTH, "Port")).id: (
            date(2024, 3, 5),
            date(2024, 3, 6),
            "on_time",
        ),
        shop.web_sale(to=(NORTH, "PORT")).id: (
            date(2024, 3, 6),
            date(2024, 3, 7),
            "on_time",
        ),
        shop.web_sale(to=(SOUTH, "Cape")).id: (
            date(2024, 3, 6),
            date(2024, 3, 8),
            "on_time",
        ),
        shop.web_sale(to=(SOUTH, "Port")).id: (
            date(2024, 3, 7),
            date(2024, 3, 11),
            "early",
        ),
        shop.web_sale("2024-12-24 09:00:00").id: (
            date(2024, 12, 27),
            date(2024, 12, 31),
            "early",
        ),
    }
    windows_df = shipping.delivery_windows(shop.extracts(spark))
    assert (
        collect_as_dict(windows_df, "shipment_id", "earliest_date latest_date verdict")
        == expected
    )


def test_repricing_applies_thresholds_and_campaigns(spark, shop):
    below_threshold, at_threshold, low_priced = (
        shop.product("Kit", list_price=price) for price in ("44999.99", 45000, "0.10")
    )
    expected = {
        shop.web_sale(product=below_threshold).id: (Decimal("44999.99"), 1200, 0),
        shop.web_sale(product=at_threshold).id: (45000, 0, 0),
        shop.web_sale("2024-05-13 00:00:00").id: (80, 0, Decimal("1224.20")),
        shop.web_sale("2024-12-01 23:59:59", product=low_priced).id: (
            Decimal("0.08"),
            1200,
            Decimal("0.02"),
        ),
        shop.store_sale("2024-05-13 12:00:00").id: (100, 0, 0),
    }
    assert (
        collect_as_dict(
            pricing.reprice_orders(shop.extracts(spark)),
            "order_id",
            "subtotal shipping gap",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("cutoff", "state"),
    [
        ("2024-03-04 12:00:00", ("CREATED", "PENDING", None, None)),
        ("2024-03-04 12:01:00", ("PAID", "PAID", "READY", None)),
        ("2024-03-05 00:00:00", ("PAID", "PAID", "SHIPPED", "TEST-TRACK")),
        ("2024-03-06 15:00:00", ("FULFILLED", "PAID", "DELIVERED", "TEST-TRACK")),
        ("2024-04-01 00:00:00", ("REFUNDED", "REFUNDED", "DELIVERED", "TEST-TRACK")),
    ],
)
def test_state_as_of_returns_order_state_at_cutoff(spark, shop, cutoff, state):
    shop.web_sale(status="REFUNDED").payment.update(
        status="REFUNDED", reversed_at="2024-04-01"
    )
    shop.web_sale("2024-04-01 00:00:01")
    states_df = lifecycle.state_as_of(shop.extracts(spark), parse_timestamp(cutoff))
    assert collect_as_dict(
        states_df,
        "order_id",
        "order_status payment_status shipment_status tracking_number",
    ) == {1: state}


def test_surveys_are_scheduled_after_delivery_or_store_purchase(spark, shop):
    on_time = shop.web_sale()
    late = shop.web_sale()
    in_transit = shop.web_sale()
    in_store = shop.store_sale()
    on_time.shipment["delivered_at"] = "2024-03-11 12:00:00"
    late.shipment["delivered_at"] = "2024-03-11 12:00:01"
    in_transit.shipment["delivered_at"] = None
    assert collect_as_dict(
        lifecycle.survey_schedule(shop.extracts(spark)), "order_id", "survey_at is_late"
    ) == {
        on_time.id: (parse_timestamp("2024-03-18 10:00:00"), False),
        late.id: (parse_timestamp("2024-03-18 10:00:00"), True),
        in_store.id: (parse_timestamp("2024-03-05 10:00:00"), False),
    }


def test_demand_plan_multiplies_factors_and_allocates_actuals(spark, shop):
    shop.copy(
        "sales_order", shop.web_sale("2024-05-14 12:00:00", status="CANCELLED").order
    )
    shop.web_sale("2031-01-01 12:00:00")
    demand_by_date = {
        row.date: row for row in calendar.demand_vs_plan(shop.extracts(spark)).collect()
    }

    sale_day = demand_by_date[date(2024, 5, 14)]
    assert (sale_day.events, sale_day.web_orders, sale_day.sessions) == (
        "May sale, Newsletter",
        1,
        1,
    )
    assert sale_day.web_index == pytest.approx(
        0.95 * 1.05 * (1 + 0.45 * 134 / 638) * 3.2 * 1.25
    )
    assert (
        demand_by_date[date(2024, 5, 1)].store_index
        == demand_by_date[date(2024, 5, 5)].store_index
        == 0
    )
    assert len(demand_by_date) == 639
    assert sum(
        day.expected_web_orders for day in demand_by_date.values()
    ) == pytest.approx(1)


def test_extract_settings_override_campaigns_and_demand_weights(spark, shop):
    campaign = {
        "name": "Summer",
        "days": ["once", "2026-01-05", "2026-01-06"],
        "demand": [2, 1, 1],
        "discount_pct": 30,
    }
    overrides = {
        "first_day": "2026-01-01",
        "last_day": "2026-01-31",
        "season": [3] * 12,
        "demand_growth": [0, 0, 0],
    }
    settings = DEFAULT_SETTINGS.overridden(overrides | {"events": [campaign]})
    assert DEFAULT_SETTINGS.overridden(settings.as_json()) == settings

    discounted = shop.web_sale("2026-01-05 12:00:00")
    full_price = shop.web_sale("2024-05-13 12:00:00")
    extracts = shop.extracts(spark, settings)
    assert collect_as_dict(
        pricing.reprice_orders(extracts), "order_id", "subtotal"
    ) == {discounted.id: 70, full_price.id: 100}
    indices = collect_as_dict(calendar.demand_vs_plan(extracts), "date", "web_index")
    assert indices[date(2026, 1, 5)] == pytest.approx(3 * 1.10 * 2)
