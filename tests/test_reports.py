"""Test reports and customer analyses against hand-calculated results."""

from __future__ import annotations

from datetime import date

from tests.compare import collect_as_dict, run_duckdb_query
from tillhouse.customers.linking import linked_accounts
from tillhouse.customers.loyalty import cohort_retention, dormant_customers
from tillhouse.definitions import with_shared_ctes
from tillhouse.reports import logistics, payments, revenue, satisfaction, traffic
from tillhouse.reports.queries import approx_delivery_percentiles


def test_nps_rounds_half_away_from_zero(spark, shop):
    for score in [0] + [7] * 15:
        shop.add("nps_response", score=score)
    assert collect_as_dict(
        satisfaction.aggregate_nps(shop.star(spark), "month"), "month", "nps"
    ) == {"2024-04": -6.3}


def test_growth_pct_is_null_without_prior_period_revenue(spark, shop):
    for day, amount in (
        ("2024-03-04", 100),
        ("2024-11-04", 999),
        ("2025-02-03", 50),
        ("2025-03-03", 150),
    ):
        shop.store_sale(f"{day} 12:00:00", total_amount=amount)
    overall_df = revenue.revenue_growth(shop.star(spark)).filter("channel = 'All'")
    growth = collect_as_dict(
        overall_df, "period", "revenue prior_year_revenue yoy_pct mom_pct"
    )
    assert growth["2024-03"] == (100, None, None, None)
    assert growth["2025-02"] == (50, 0, None, None)
    assert growth["2025-03"] == (150, 100, 50, 200)
    assert growth["YTD"] == (200, 100, 100, None)


def test_user_is_active_while_latest_session_is_in_rolling_window(spark, shop):
    for customer_id, day in (
        (1, "2024-03-01"),
        (1, "2024-03-04"),
        (None, "2024-03-01"),
    ):
        shop.add("web_session", customer_id=customer_id, started_at=day)
    users_by_date = collect_as_dict(
        traffic.rolling_active_users(shop.star(spark)),
        "date",
        "users_1d users_7d users_28d",
    )
    march_users = {
        day: users_by_date[date(2024, 3, day)] for day in (1, 4, 7, 8, 11, 29)
    }
    assert march_users == {
        1: (2, 2, 2),
        4: (1, 2, 2),
        7: (0, 2, 2),
        8: (0, 1, 2),
        11: (0, 0, 2),
        29: (0, 0, 1),
    }


def test_undelivered_shipment_stays_in_backlog(spark, shop):
    shop.web_sale()
    shop.web_sale().shipment.update(
        status="SHIPPED", shipped_at="2024-03-05 09:00:00", delivered_at=None
    )
    backlog = collect_as_dict(
        logistics.daily_backlog(shop.extracts(spark)),
        "date",
        "awaiting_dispatch in_transit delivered",
    )
    assert [backlog[date(2024, 3, day)] for day in (3, 4, 5, 6)] == [
        (0, 0, 0),
        (1, 1, 0),
        (0, 2, 0),
        (0, 1, 1),
    ]
    assert backlog[date(2025, 9, 30)] == (0, 1, 0)


def test_refund_closes_gap_between_sales_and_collections(spark, shop):
    shop.store_sale(status="REFUNDED").payment.update(
        status="REFUNDED", reversed_at="2024-05-02"
    )
    gaps = collect_as_dict(
        payments.sales_vs_collections(shop.extracts(spark)), "month", "gap running_gap"
    )
    assert [gaps[month] for month in ("2024-03", "2024-04", "2024-05")] == [
        (-121, -121),
        (0, -121),
        (121, 0),
    ]


def test_approx_percentile_rank_error_is_within_one_percent(spark, samples, unruly):
    transit_times_sql = """
        SELECT ifnull(month, 'All'), ifnull(province, 'All'), list(transit_seconds / 86400)
        FROM loaded_shipments WHERE status = 'DELIVERED' AND transit_seconds IS NOT NULL
        GROUP BY CUBE (month, province)
    """
    for extracts_dir in (str(samples / "sf0.1"), unruly):
        percentiles_df = approx_delivery_percentiles(spark, extracts_dir)
        cells = collect_as_dict(
            percentiles_df, "month province", "shipments p50_days p90_days p99_days"
        )
        _, exact_rows = run_duckdb_query(
            with_shared_ctes(transit_times_sql), extracts_dir
        )
        assert len(cells) == len(exact_rows)
        for month, province, transit_times in exact_rows:
            count, *estimates = cells[month, province]
            assert count == len(transit_times) and estimates == sorted(estimates)
            for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
                assert (
                    sum(time < estimate for time in transit_times)
                    <= (quantile + 0.01) * count
                )
                assert (
                    sum(time <= estimate for time in transit_times)
                    >= (quantile - 0.01) * count
                )


def test_cohort_retention_includes_months_without_sales(spark, shop):
    other_id = shop.customer()
    for customer_id, day in (
        (1, "2025-06-02"),
        (other_id, "2025-06-30"),
        (1, "2025-08-01"),
        (777, "2025-06-02"),
    ):
        shop.store_sale(f"{day} 12:00:00", customer_id=customer_id)
    retention = collect_as_dict(
        cohort_retention(shop.star(spark)), "months_since", "cohort_size retention_pct"
    )
    assert retention == {0: (2, 100), 1: (2, 0), 2: (2, 50), 3: (2, 0)}


def test_customer_is_dormant_one_second_past_threshold(spark, shop):
    lapsed_id = shop.customer()
    active_id = shop.customer()
    shop.store_sale("2025-06-02 23:59:58", customer_id=lapsed_id)
    shop.store_sale("2025-06-02 23:59:59", customer_id=active_id, status="CANCELLED")
    shop.customer(created_at="2025-04-03 23:59:59")
    reasons = collect_as_dict(
        dormant_customers(shop.extracts(spark)), "customer_id", "reason"
    )
    assert reasons == {1: "never_ordered", lapsed_id: "lapsed"}


def test_account_linking_matches_normalized_contacts_and_ignores_blanks(spark, shop):
    # Synthetic contact details.
    contacts = {
        2: ("ana@example.com", None),
        3: (" ANA@example.com ", "555-0100"),
        4: ("other@example.com", "(555) 0100"),
        5: ("aná@example.com", "none"),
        6: (" ", "n/a"),
        7: ("", None),
    }
    for customer_id, (email, phone) in contacts.items():
        shop.customer(customer_id=customer_id, email=email, phone=phone)
    groups = collect_as_dict(
        linked_accounts(shop.extracts(spark)), "customer_id", "group_id group_size"
    )
    assert groups == {
        1: (1, 1),
        2: (2, 3),
        3: (2, 3),
        4: (2, 3),
        5: (5, 1),
        6: (6, 1),
        7: (7, 1),
    }
