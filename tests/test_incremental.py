from __future__ import annotations

from datetime import date

import pytest

from tests.compare import assert_same_rows, collect_as_dict
from tests.shop import Shop
from tillhouse.incremental.dimensions import upsert_dimension
from tillhouse.incremental.facts import merge_orders, merge_report
from tillhouse.incremental.marts import MART_TABLE, refresh_sales_daily
from tillhouse.incremental.update import apply_delivery
from tillhouse.marts.sales import sales_daily
from tillhouse.marts.store import store_marts
from tillhouse.settings import Settings
from tillhouse.sources.schemas import EXTRACT_COLUMNS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.load import load_star
from tillhouse.star.model import CUSTOMER, ORDERS
from tillhouse.star.views import open_star

FACT_TABLE = f"star/{ORDERS.name}"


def stop(*arguments, **notes):
    raise InterruptedError


def load_orders(spark, shop, warehouse, **load_options):
    star = load_star(
        shop.extracts(spark),
        warehouse,
        [ORDERS],
        set(ORDERS.parents.values()),
        **load_options,
    )
    warehouse.publish()
    return star


def test_upsert_preserves_existing_surrogate_keys(spark, root):
    def upsert_customers(load_number, *customer_ids):
        shop = Shop()
        for customer_id in customer_ids:
            shop.add("customer_account", customer_id=customer_id)
        dimension_df = upsert_dimension(
            CUSTOMER, shop.extracts(spark), Warehouse(spark, root), load_number
        )
        return collect_as_dict(dimension_df, "customer_key", "customer_id load_number")

    assert upsert_customers(1, 50, 20, 50) == {-1: (None, 1), 1: (20, 1), 2: (50, 1)}
    after_second_load = upsert_customers(2, 60, 50, 10)
    assert after_second_load == {
        -1: (None, 1),
        1: (20, 1),
        2: (50, 1),
        3: (10, 2),
        4: (60, 2),
    }
    assert upsert_customers(3, 60, 50, 10) == after_second_load


def test_merge_is_atomic_and_rewrites_only_affected_partitions(
    spark, shop, warehouse, root, monkeypatch
):
    unchanged, refunded, redated = (
        shop.store_sale(f"2024-0{month}-06 12:00:00") for month in (2, 3, 4)
    )
    original_rows = (
        load_orders(spark, shop, warehouse, by_month=True).orders().collect()
    )
    refunded.order["status"], redated.order["order_date"] = (
        "REFUNDED",
        "2024-05-06 12:00:00",
    )
    inserted = shop.store_sale("2024-05-07 12:00:00")
    delivery = shop.extracts(spark)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "publish", stop)
        merge_orders(delivery, open_star(spark, root))
    star = open_star(spark, root)
    assert_same_rows(star.orders(), original_rows)

    report_df = merge_report(merge_orders(delivery, star), star)
    assert collect_as_dict(
        report_df, "order_id", "date_key status previous_status change"
    ) == {
        unchanged.id: (20240206, "FULFILLED", "FULFILLED", "unchanged"),
        refunded.id: (20240306, "REFUNDED", "FULFILLED", "updated"),
        redated.id: (20240506, "FULFILLED", "FULFILLED", "updated"),
        inserted.id: (20240507, "FULFILLED", None, "inserted"),
    }
    partitions = Warehouse(spark, root).folders(FACT_TABLE)
    assert sorted(partitions) == ["2024-02", "2024-03", "2024-05"]
    assert partitions["2024-02"] == warehouse.folders(FACT_TABLE)["2024-02"]
    assert merge_orders(delivery, open_star(spark, root)).months == []


def test_merge_quarantines_newly_invalid_orders(spark, shop, warehouse):
    double_paid_sale = shop.store_sale()
    valid_sale = shop.store_sale()
    star = load_orders(spark, shop, warehouse)
    shop.again("payment", double_paid_sale.payment)
    bad_status_sale = shop.store_sale(status="LOST")

    report_df = merge_report(merge_orders(shop.extracts(spark), star), star)
    assert collect_as_dict(report_df, "order_id", "change") == {
        double_paid_sale.id: "removed",
        valid_sale.id: "unchanged",
    }
    reasons = collect_as_dict(star.quarantine(ORDERS), "order_id", "reason")
    assert reasons == {
        double_paid_sale.id: "several_payments",
        bad_status_sale.id: "bad_status",
    }


def test_mart_refresh_reports_changes_and_skips_unchanged_partitions(
    spark, shop, warehouse, root
):
    _, refunded, _ = (
        shop.store_sale(f"2024-0{month}-06 12:00:00") for month in (2, 3, 4)
    )
    refresh_sales_daily(shop.star(spark), warehouse)
    february_partition = warehouse.folders(MART_TABLE)["2024-02"]
    refunded.order["status"] = "REFUNDED"
    shop.store_sale("2024-04-06 13:00:00")

    changes = collect_as_dict(
        refresh_sales_daily(shop.star(spark), warehouse), "side month", "orders"
    )
    assert changes == {
        ("old", "2024-03"): 1,
        ("old", "2024-04"): 1,
        ("new", "2024-04"): 2,
    }
    published = Warehouse(spark, root)
    assert collect_as_dict(published.read(MART_TABLE), "month", "orders") == {
        "2024-02": 1,
        "2024-04": 2,
    }
    assert published.folders(MART_TABLE)["2024-02"] == february_partition
    assert refresh_sales_daily(shop.star(spark), published).isEmpty()


def test_update_loads_new_dates_customers_and_payment_methods(
    spark, shop, warehouse, root, tmp_path, monkeypatch
):
    shop.store_sale()
    store_marts(load_orders(spark, shop, warehouse), warehouse, [sales_daily])
    warehouse.publish(extracts=shop.write(tmp_path / "extracts"))
    new_batch = Shop.opened()
    extended_settings = Settings(last_day=date(2025, 10, 31))
    new_batch.web_sale(
        "2025-10-06 12:00:00", order_id=2, customer_id=new_batch.customer(customer_id=0)
    ).payment["payment_id"] = 2

    delivery = {table: new_batch.extracts(spark)[table] for table in EXTRACT_COLUMNS}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("tillhouse.incremental.update.update_marts", stop)
        apply_delivery(spark, root, delivery, extended_settings)
    assert open_star(spark, root).orders().count() == 1

    apply_delivery(spark, root, delivery, extended_settings)
    star = open_star(spark, root)
    assert star.settings == extended_settings
    assert collect_as_dict(
        star.orders(), "order_id", "customer_key payment_method_key"
    ) == {1: (1, 1), 2: (2, 2)}
    assert collect_as_dict(star.warehouse.read(MART_TABLE), "month", "revenue") == {
        "2024-03": 121,
        "2025-10": 1321,
    }
