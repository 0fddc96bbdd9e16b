"""Test KPI definitions against hand-calculated results."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import collect_as_dict, run_duckdb_query
from tests.shop import SOUTH
from tillhouse.definitions import with_shared_ctes
from tillhouse.marts import nps, products, sales, users
from tillhouse.marts.dashboard import Dashboard
from tillhouse.marts.filters import filter_provinces
from tillhouse.marts.queries import approx_active_users_cube
from tillhouse.marts.store import store_marts


def test_overall_avg_ticket_is_order_weighted_and_excludes_refunds(spark, shop):
    shop.web_sale(total_amount=100)
    for status in ("PAID", "PAID", "FULFILLED", "REFUNDED", "CREATED"):
        shop.store_sale(total_amount=20, status=status)
    cube_df = sales.sales_cube(shop.star(spark)).filter(
        "month = 'All' AND province = 'All'"
    )
    assert collect_as_dict(cube_df, "channel", "orders avg_ticket") == {
        "ONLINE": (1, 100),
        "OFFLINE": (3, 20),
        "All": (4, 40),
    }


def test_distinct_users_are_recomputed_for_each_total(spark, shop):
    for customer_id, source in (
        (None, "ads"),
        (None, "ads"),
        (1, "ads"),
        (1, "direct"),
    ):
        shop.copy(
            "web_session",
            shop.add("web_session", customer_id=customer_id, source=source),
        )
    counts = collect_as_dict(
        users.active_users_monthly(shop.star(spark)), "source", "active_users sessions"
    )
    assert counts == {
        "Social ads": (3, 3),
        "Direct / newsletter": (1, 1),
        "All": (3, 4),
    }


def test_overall_nps_is_computed_from_total_response_counts(spark, shop):
    for score, channel in (
        (6, "OFFLINE"),
        (7, "ONLINE"),
        (8, "ONLINE"),
        (9, "ONLINE"),
        (10, "ONLINE"),
    ):
        shop.add("nps_response", score=score, channel=channel)
    assert collect_as_dict(nps.nps_daily(shop.star(spark)), "channel", "nps") == {
        "OFFLINE": -100,
        "ONLINE": 50,
        "All": 20,
    }


def test_products_are_ranked_per_month_in_mart_and_per_cell_in_cube(spark, shop):
    for name, online_quantity, store_quantity in (
        ("A", 10, 1),
        ("B", 2, 5),
        ("C", 9, 2),
    ):
        product = shop.product(name)
        shop.web_sale(product=product, quantity=online_quantity)
        shop.store_sale(product=product, quantity=store_quantity)
    star = shop.star(spark)
    in_store = "channel = 'OFFLINE' AND month = '2024-03' AND province = 'North'"
    assert collect_as_dict(
        products.product_ranking(star).filter(in_store), "product", "month_rank"
    ) == {"A": 1, "C": 1, "B": 3}
    assert collect_as_dict(
        products.product_rank_cube(star).filter(in_store), "product", "rank"
    ) == {"B": 1, "C": 2, "A": 3}


def test_province_or_source_matching_total_label_raises(spark, shop):
    shop.add("province", name="All")
    shop.add("web_session", source="All")
    with pytest.raises(ValueError, match="province is named 'All'"):
        sales.sales_cube(shop.star(spark))
    with pytest.raises(SparkRuntimeException, match="named 'All'"):
        users.active_users_cube(shop.star(spark)).collect()


def test_dashboard_handles_filters_with_and_without_sales(spark, shop, warehouse):
    shop.web_sale(to=(SOUTH, "Bay"), total_amount=70)
    shop.store_sale("2024-04-01 12:00:00", total_amount=30)
    store_marts(shop.star(spark), warehouse, [sales.sales_cube, filter_provinces])
    dashboard = Dashboard(warehouse)

    assert dashboard.cell(sales.sales_cube).first().revenue == 100
    assert dashboard.cell(sales.sales_cube, province="South").first().revenue == 70
    pivot = collect_as_dict(
        dashboard.channel_pivot(), "month province", "online_revenue offline_revenue"
    )
    assert (len(pivot), pivot["2024-03", "All"], pivot["2024-03", "North"]) == (
        21 * 3,
        (70, 0),
        (0, 0),
    )
    tax_df = dashboard.tax_table().filter("month = 'All' AND channel = 'All'")
    assert collect_as_dict(tax_df, "position", "province revenue") == {
        1: ("North", 30),
        2: ("South", 70),
        3: ("Total", 100),
    }


def test_approx_user_counts_are_within_tolerance_in_every_cell(spark, samples, unruly):
    exact_users_sql = """
        SELECT period, ifnull(source, 'All'), count(*), count(DISTINCT active_user_key)
        FROM (SELECT *, unnest([month, year(date) || '-Q' || quarter(date), 'All']) AS period FROM loaded_sessions)
        GROUP BY period, ROLLUP (source)
    """
    for extracts_dir in (str(samples / "sf0.1"), unruly):
        estimates = collect_as_dict(
            approx_active_users_cube(spark, extracts_dir),
            "period source",
            "sessions approx_users",
        )
        _, exact_rows = run_duckdb_query(
            with_shared_ctes(exact_users_sql), extracts_dir
        )
        assert len(estimates) == len(exact_rows)
        for period, source, sessions, distinct_users in exact_rows:
            assert estimates[period, source] == (
                sessions,
                pytest.approx(distinct_users, rel=0.05, abs=2),
            )
