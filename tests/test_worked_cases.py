"""Report tests on a small dataset, with all expected values calculated by hand.

=========  =========================================================================================================
January    Saturday: a store sale of a Flask, 121. Monday: a web sale of a Mug to the South, 1,921, delivered in
           1.25 days. 32 sessions: one from the buyer, two from unknown customers and 29 anonymous.
February   Monday: a store sale of two Mugs, charged 243 instead of 242. No sessions. Two NPS responses: 9 and 0.
March      One anonymous session and no sales, but 14 store orders, one of them cancelled after its payment failed.
=========  =========================================================================================================
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, collect_as_dict
from tests.shop import CUSTOMER, SOUTH, Shop, parse_timestamp
from tillhouse.customers.profile import customer_profile
from tillhouse.marts.dashboard import Dashboard
from tillhouse.marts.reconcile import CUBES
from tillhouse.marts.store import FILTER_MARTS, store_marts
from tillhouse.plans.kpi_jobs import KPI_JOBS
from tillhouse.reports import (
    logistics,
    payments,
    products,
    revenue,
    satisfaction,
    traffic,
)
from tillhouse.sources.warehouse import scratch_warehouse
from tillhouse.star.load import load_star
from tillhouse.star.reconcile import integrity_counts


@pytest.fixture(scope="module")
def extracts(spark):
    shop = Shop.opened()
    mug = shop.product("Mug")
    shop.customer(customer_id=2)
    shop.copy("sales_order", shop.store_sale("2024-01-06 12:00:00").order)
    shipment = shop.web_sale(
        "2024-01-08 12:00:00", product=mug, to=(SOUTH, "Bay")
    ).shipment
    shipment.update(
        shipped_at="2024-01-09 00:00:00", delivered_at="2024-01-10 06:00:00"
    )
    for customer_id in (77, 78, *[None] * 29):
        shop.add("web_session", customer_id=customer_id, started_at="2024-01-15")

    overcharged = shop.store_sale(
        "2024-02-05 12:00:00", product=mug, quantity=2, total_amount=243
    )
    shop.again("shipment", shipment, order_id=overcharged.id, delivered_at=None)
    for score in (9, 0):
        shop.add(
            "nps_response", customer_id=CUSTOMER, score=score, responded_at="2024-02-10"
        )

    shop.add("web_session", source=None, started_at="2024-03-15")
    shop.store_sale(status="CANCELLED", subtotal="100.01").payment["status"] = "FAILED"
    for _ in range(13):
        shop.store_sale(status="CREATED")
    return shop.extracts(spark)


@pytest.fixture(scope="module")
def star(spark, extracts):
    return load_star(extracts, scratch_warehouse(spark))


@pytest.fixture(scope="module")
def dashboard(star):
    store_marts(star, star.warehouse, (*CUBES, *FILTER_MARTS))
    return Dashboard(star.warehouse)


def test_sales_totals_and_average_ticket(star):
    assert_same_rows(revenue.sales_total(star), [(3, 2285, 2285 / 3)])
    assert_same_rows(
        revenue.ticket_by_channel(star),
        [("ONLINE", 1, 1921.0, 100.0), ("OFFLINE", 2, 182.0, 150.0)],
    )
    monthly = collect_as_dict(
        revenue.sales_by_month_channel(star), "month channel", "revenue"
    )
    assert monthly == {
        ("2024-01", "ONLINE"): 1921,
        ("2024-01", "OFFLINE"): 121,
        ("2024-02", "OFFLINE"): 243,
    }


def test_tax_breakdown_reports_overcharge_as_residual(star):
    breakdown = collect_as_dict(
        revenue.tax_breakdown(star),
        "member",
        "orders net_revenue tax shipping revenue residual tax_pct",
    )
    assert breakdown.keys() == {"All", "ONLINE", "OFFLINE", "2024-01", "2024-02"}
    assert breakdown["All"] == (3, 400, 84, 1800, 2285, -1, pytest.approx(8400 / 2285))
    assert breakdown["2024-01"] == (
        2,
        200,
        42,
        1800,
        2042,
        0,
        pytest.approx(4200 / 2042),
    )


def test_revenue_shares_and_ranks(star):
    amounts = {
        "ONLINE": (1921, 1),
        "OFFLINE": (364, 2),
        "South": (1921, 1),
        "North": (364, 2),
    }
    amounts |= {"weekday": (2164, 1), "weekend": (121, 2)}
    expected = {
        member: (pytest.approx(amount / 22.85), rank)
        for member, (amount, rank) in amounts.items()
    }
    assert (
        collect_as_dict(revenue.revenue_share(star), "member", "share_pct rank")
        == expected
    )


def test_peak_month_baseline_excludes_months_without_data(star):
    expected = [
        ("revenue", "2024-01", 2042.0, 1142.5, 2042 / 1142.5),
        ("active_users", "2024-01", 32.0, 16.5, 32 / 16.5),
    ]
    assert_same_rows(revenue.peak_months(star), expected)


def test_order_loss_rates_round_half_up(extracts):
    rates = collect_as_dict(
        payments.order_loss_rates(extracts),
        "channel method",
        "orders cancelled_pct refunded_pct failed_pct",
    )
    assert rates["OFFLINE", "CASH"] == rates["OFFLINE", "All"] == (16, 6.3, 0, 6.3)
    assert rates["All", "All"] == (17, 5.9, 0, 5.9) and len(rates) == 5


def test_conversion_requires_sessions_and_sales_and_rounds_half_up(star):
    assert_same_rows(traffic.web_conversion_by_month(star), [("2024-01", 32, 1, 3.13)])


def test_traffic_mix_reports_conversion_only_for_grand_total(star):
    mix = collect_as_dict(
        traffic.traffic_mix(star),
        "source device",
        "sessions share_pct anonymous_pct conversion_pct",
    )
    assert mix["All", "All"] == pytest.approx((33, 100, 3000 / 33, 100 / 33))
    assert mix["unknown", "mobile"] == (1, pytest.approx(100 / 33), 100, None)


def test_unknown_customers_count_as_distinct_users_but_one_customer(star):
    assert_same_rows(
        traffic.logged_in_users_by_month(star),
        [("2024-01", 32, 2, 32), ("2024-03", 1, 0, 1)],
    )


def test_delivery_days_round_half_up_and_are_null_for_missing_timestamps(star):
    assert_same_rows(
        logistics.delivery_time_by_province(star),
        [("South", 1.3, 1), ("North", None, 1)],
    )


def test_delivery_vs_nps_keeps_months_with_only_deliveries_or_responses(star):
    expected = [
        ("2024-01", "ONLINE", 1, 1.25, 0, None),
        ("2024-02", "ONLINE", 0, None, 2, 0.0),
    ]
    assert_same_rows(satisfaction.delivery_vs_nps(star), expected)


def test_customer_profile_includes_customers_with_and_without_activity(star):
    sales = (
        3,
        1,
        2285,
        parse_timestamp("2024-01-06 12:00"),
        parse_timestamp("2024-02-05 12:00"),
    )
    no_activity_row = (2, 0, 0, 0, None, None, None, 0, None, None)
    assert_same_rows(
        customer_profile(star),
        [(1, *sales, 2, 1, parse_timestamp("2024-01-08 11:50"), 0), no_activity_row],
    )


def test_integrity_checks_tolerate_one_cent_difference(star):
    assert collect_as_dict(integrity_counts(star), "check_name", "row_count") == {
        "subtotal_mismatch": 0,
        "total_mismatch": 1,
        "orders_without_store": 1,
        "sessions_without_customer": 32,
        "answers_without_customer": 0,
    }


def test_tied_products_share_top_monthly_rank(star):
    assert_same_rows(
        products.product_months_at_top(star),
        [("Flask", 1, 1, 1, 1, 100), ("Mug", 2, 2, 1, 3, 300)],
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("nps", [(0.0, 2)]),
        ("active_users", [(16.5,)]),
        ("sales_by_province", [("South", 1921), ("North", 364)]),
        (
            "product_ranking",
            [
                ("2024-02", "Mug", 200, 1),
                ("2024-01", "Flask", 100, 1),
                ("2024-01", "Mug", 100, 1),
            ],
        ),
    ],
)
def test_kpi_headlines(star, name, expected):
    job = KPI_JOBS[name]
    assert job.headline(job.marts[-1](star), "All").collect() == expected


def test_kpi_cards_are_null_without_data_and_ignore_inapplicable_filters(dashboard):
    cards = collect_as_dict(
        dashboard.kpi_cards(), "month channel province", "revenue active_users nps"
    )
    assert len(cards) == 22 * 3 * 3
    assert cards["2024-01", "OFFLINE", "South"] == (None, 32, None)
    assert cards["2024-02", "All", "North"] == (243, None, 0)


def test_breakdowns_without_data_are_zero(dashboard):
    values = collect_as_dict(
        dashboard.breakdowns(), "breakdown month other_filter member", "value"
    )
    assert len(values) == 22 * (3 * 2 + 3 * 2 + 2)
    assert (
        values["channel", "All", "North", "OFFLINE"],
        values["province", "All", "OFFLINE", "South"],
    ) == (364, 0)
    assert (
        values["source", "2024-03", "All", "unknown"],
        values["source", "2024-01", "All", "unknown"],
    ) == (1, 0)


def test_product_trends_are_null_for_months_without_sales(dashboard):
    points = collect_as_dict(
        dashboard.product_trends(), "product channel month", "item_revenue rank"
    )
    assert len(points) == 2 * 63
    assert (points["Mug", "All", "2024-02"], points["Flask", "All", "2024-02"]) == (
        (200, 1),
        (None, None),
    )
