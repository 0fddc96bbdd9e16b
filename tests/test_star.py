"""Star schema load tests using a small delivery with hand-calculated expected results."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, collect_as_dict
from tests.shop import Shop, parse_timestamp
from tillhouse.operators.constraints import ConstraintError
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse
from tillhouse.star import model
from tillhouse.star.load import load_rejects, load_star
from tillhouse.star.reconcile import (
    ReconciliationError,
    compute_control_totals,
    require_reconciled,
    compare_source_to_star,
)


@pytest.fixture(scope="module")
def extracts(spark):
    shop = Shop.opened()
    shop.copy(
        "customer_account",
        shop.add("customer_account", customer_id=90, status="X", first_name=" Jo"),
    )
    shop.customer(customer_id=40, status="I")
    shop.product("Tent", category_id=1)
    shop.product("Stray", category_id=77)
    shop.add("store", store_id=9, name="Pop-up")

    valid_sale = shop.web_sale(order_id=1, customer_id=90)
    valid_sale.shipment["delivered_at"] = "2024-03-06 03:00:00"
    shop.copy("sales_order", valid_sale.order)
    shop.copy("payment", valid_sale.payment)
    shop.again("sales_order_item", valid_sale.line, quantity=0)
    shop.again("sales_order_item", valid_sale.line, quantity=0, product_id=77)
    shop.store_sale(order_id=2, customer_id=12345).payment["paid_at"] = (
        "2025-10-01 00:00:00"
    )
    paid_twice = shop.store_sale("2019-01-01", order_id=3)
    shop.again("payment", paid_twice.payment)
    shop.tables["payment"].remove(shop.store_sale(order_id=4, channel="FAX").payment)

    shop.add("web_session", session_id=40, source=None)
    shop.add(
        "web_session",
        session_id=41,
        source="unknown",
        customer_id=12345,
        ended_at="2024-03-04 11:59:00",
    )
    for score in (6, 7, 8, 9, 11):
        shop.add("nps_response", nps_id=score, score=score)
    return shop.extracts(spark)


@pytest.fixture(scope="module")
def star(spark, extracts):
    return load_star(extracts, scratch_warehouse(spark))


def test_customer_surrogate_keys_follow_id_order_after_unknown_member(star):
    assert collect_as_dict(
        star.dimension(model.CUSTOMER),
        "customer_key",
        "customer_id full_name status_name",
    ) == {
        -1: (None, "Unknown", "Unknown / anonymous"),
        1: (1, "Sam Sample", "Active"),
        2: (40, "Sam Sample", "Deregistered"),
        3: (90, " Jo Sample", "Unknown"),
    }


def test_product_dimension_includes_category_and_parent_category(star):
    expected = {
        "Flask": ("Drinkware", "Outdoor"),
        "Tent": ("Outdoor", None),
        "Stray": (None, None),
    }
    assert (
        collect_as_dict(star.dimension(model.PRODUCT), "name", "category family")
        == expected
    )


def test_store_without_address_is_retained(star):
    expected = {-1: (None, None), 1: (1, "North"), 2: (9, None)}
    assert (
        collect_as_dict(
            star.dimension(model.STORE), "store_key", "store_id province_name"
        )
        == expected
    )


def test_date_dimension_uses_iso_weeks(star):
    days = collect_as_dict(
        star.dimension(model.DATE),
        "date_key",
        "year week_of_year day_of_week day_name is_weekend",
    )
    assert len(days) == 639
    assert days[20241229] == (2024, 52, 7, "Sunday", True)
    assert days[20241230] == (2024, 1, 1, "Monday", False)


def test_null_and_unmatched_foreign_keys_map_to_unknown_member(star):
    assert collect_as_dict(star.orders(), "order_id", "customer_key store_key") == {
        1: (3, -1),
        2: (-1, 1),
    }
    assert collect_as_dict(
        star.fact(model.ITEMS), "order_id", "customer_key store_key"
    ) == {1: (3, -1), 2: (-1, 1)}


def test_shipment_has_three_date_keys_and_delivery_days(star):
    columns = "date_key shipped_date_key delivered_date_key delivery_days"
    assert collect_as_dict(star.fact(model.SHIPMENTS), "order_id", columns) == {
        1: (20240304, 20240304, 20240306, 1.5)
    }


def test_session_with_unknown_customer_counts_as_logged_in(star):
    columns = "customer_key active_user_key is_logged_in traffic_key duration_seconds"
    assert collect_as_dict(star.fact(model.SESSIONS), "session_id", columns) == {
        1: (3, "C90", True, 1, 1200),
        40: (-1, "S40", False, 2, None),
        41: (-1, "C12345", True, 2, -60),
    }


def test_nps_responses_are_categorized_by_score(star):
    expected = {6: "DETRACTOR", 7: "PASSIVE", 8: "PASSIVE", 9: "PROMOTER"}
    assert (
        collect_as_dict(star.fact(model.NPS_RESPONSES), "score", "nps_category")
        == expected
    )


def test_rejection_reason_is_first_failed_check(star):
    assert collect_as_dict(
        load_rejects(star), "source_table row_id", "reason breaks_constraint"
    ) == {
        ("sales_order", 3): ("several_payments", True),
        ("sales_order", 4): ("no_payment", False),
        ("sales_order_item", 2): ("bad_quantity", True),
        ("sales_order_item", 3): ("no_product", False),
        ("sales_order_item", 5): ("no_order", False),
        ("sales_order_item", 6): ("no_order", False),
        ("payment", 2): ("outside_calendar", True),
        ("payment", 3): ("no_order", False),
        ("payment", 4): ("no_order", False),
        ("nps_response", 11): ("bad_score", True),
    }


@pytest.mark.parametrize("fact", model.FACTS, ids=lambda fact: fact.name)
def test_quarantine_preserves_full_source_rows(extracts, star, fact):
    rejected_df = extracts.unique(fact.source).join(
        star.fact(fact), fact.key, "left_anti"
    )
    assert_same_rows(star.quarantine(fact).drop("reason"), rejected_df)


def test_reconciliation_reports_row_count_and_amount_differences(extracts, star):
    report = collect_as_dict(
        compare_source_to_star(extracts, star),
        "source_table",
        "source_rows distinct_rows fact_rows amount_gap",
    )
    assert report["sales_order"] == (5, 4, 2, 1321 + 121 + 121)
    assert report["payment"] == (5, 4, 1, None)


def test_reconciliation_fails_on_one_cent_difference(extracts, star):
    items_df = extracts["sales_order_item"]
    modified_df = items_df.withColumn(
        "line_total", (items_df.line_total + 0.01).cast("decimal(12,2)")
    )
    with pytest.raises(ReconciliationError, match="sales_order_item"):
        require_reconciled(
            compute_control_totals(
                extracts.replacing({"sales_order_item": modified_df}), star
            )
        )


def test_strict_mode_fails_on_constraint_violations_but_not_on_failed_lookups(
    spark, shop, warehouse
):
    shop.add("nps_response", channel="FAX")
    load_star(shop.extracts(spark), warehouse, [model.NPS_RESPONSES], [], strict=True)
    shop.add("nps_response", score=11)
    with pytest.raises(ConstraintError, match="fact_nps: 1 rows bad_score"):
        load_star(
            shop.extracts(spark), warehouse, [model.NPS_RESPONSES], [], strict=True
        )


def test_null_in_required_dimension_column_aborts_load(spark, shop, warehouse, root):
    shop.customer(last_name=None)
    with pytest.raises(ConstraintError, match="dim_customer: required full_name"):
        load_star(shop.extracts(spark), warehouse, [], [model.CUSTOMER])
    assert list(Warehouse(spark, root)) == []


def test_fact_can_be_partitioned_by_month(spark, shop, warehouse):
    for timestamp in (
        "2024-01-31 23:59:59",
        "2024-02-01 00:00:00",
        "2030-01-01 00:00:00",
    ):
        shop.add("nps_response", responded_at=parse_timestamp(timestamp))
    load_star(
        shop.extracts(spark),
        warehouse,
        [model.NPS_RESPONSES],
        [model.DATE],
        by_month=True,
    )
    assert sorted(warehouse.folders("star/fact_nps")) == ["2024-01", "2024-02"]
