"""Compare an incremental update covering every change type with a full refresh from the changed extracts."""

from __future__ import annotations

from copy import deepcopy
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, collect_as_dict
from tests.shop import SOUTH, Shop
from tillhouse.cli import main
from tillhouse.incremental.deliveries import (
    CHANGE_FEED_NAME,
    feed_columns,
    read_delivery,
)
from tillhouse.incremental.facts import classify_merged_rows
from tillhouse.incremental.update import UpdateResult, apply_delivery
from tillhouse.marts.store import MARTS
from tillhouse.plans.catalog import run_sql
from tillhouse.plans.refresh import full_refresh
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.settings import Settings
from tillhouse.sources.schemas import EXTRACT_COLUMNS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import model
from tillhouse.star.views import StoredStar, open_star

EXTENDED_SETTINGS = Settings(last_day=date(2025, 10, 14))
UNCHANGED_MONTH = "2024-01"


@dataclass
class Scenario:
    root: str
    feed: str
    stopped: Warehouse
    update: UpdateResult
    rebuilt: StoredStar
    read_for: dict[str, list[str]]


def build_initial_shop() -> Shop:
    shop = Shop.opened()
    shop.web_sale(f"{UNCHANGED_MONTH}-08 12:00:00", order_id=1)
    shop.add("nps_response", responded_at=f"{UNCHANGED_MONTH}-20")
    for order_id in range(2, 8):
        shop.web_sale(f"2024-0{order_id}-06 12:00:00", order_id=order_id)
    shop.store_sale(
        "2024-08-06 12:00:00", order_id=8, customer_id=0, product=shop.product("Tent")
    )
    shop.store_sale("2024-09-06 12:00:00", order_id=9).line["product_id"] = 0
    shop.store_sale("2024-10-07 12:00:00", order_id=10, shipping_address_id=99)
    shop.store_sale("2024-11-06 12:00:00", order_id=11, product=2)
    shop.web_sale("2025-10-06 12:00:00", order_id=12)
    shop.add("web_session", customer_id=0)
    shop.add("nps_response", score=11)
    return shop


def changed(shop: Shop) -> Shop:
    shop = deepcopy(shop)
    orders, payments = (
        {row["order_id"]: row for row in shop.tables[table]}
        for table in ("sales_order", "payment")
    )
    orders[2]["status"], orders[3]["status"] = "REFUNDED", "LOST"
    orders[4]["order_date"] = "2024-03-31 12:00:00"
    shop.again("payment", payments[5])
    payments[6]["order_id"] = 404
    addresses = {row["address_id"]: row for row in shop.tables["address"]}
    addresses[orders[7]["shipping_address_id"]]["province_id"] = SOUTH
    shop.tables["address"][0]["city"] = "New Port"
    shop.tables["customer_account"][0]["status"] = "I"
    shop.tables["product"][1]["name"] = "Big tent"
    shop.tables["nps_response"][1]["score"] = 3
    shop.customer(customer_id=0)
    shop.product("Stove", product_id=0)
    shop.add("address", address_id=99)
    new_sale = shop.web_sale("2025-10-07 12:00:00", order_id=13)
    new_sale.payment["method"], new_sale.session["source"] = "BARTER", "billboard"
    return shop


def write_change_feed(feed_dir, before: Shop, after: Shop) -> str:
    """Write the changed rows in reverse order, along with a stale version, a duplicate and rows to be skipped."""
    changes = [
        (table, row)
        for table, rows in after.tables.items()
        for row in rows
        if row not in before.tables[table]
    ]
    order = after.tables["sales_order"][1]
    changes = [
        ("sales_order", order | {"status": "CREATED"}),
        *changes,
        ("sales_order", order | {"subtotal": None}),
    ]
    changes.append(("store", after.tables["store"][0] | {"name": "Not in the feed"}))
    rows = [
        after.arrow(table, [row])
        .append_column("change_id", [[change_id]])
        .append_column("table_name", [[table]])
        for change_id, (table, row) in enumerate(changes)
    ]
    feed = pa.concat_tables([*reversed(rows), rows[1]], promote_options="default")
    pq.write_table(
        feed.select(list(feed_columns(EXTRACT_COLUMNS))),
        feed_dir / f"{CHANGE_FEED_NAME}.parquet",
    )
    return str(feed_dir)


@pytest.fixture(scope="module")
def scenario(spark, tmp_path_factory) -> Scenario:
    base_dir = tmp_path_factory.mktemp("update")
    initial_shop = build_initial_shop()
    root = str(base_dir / "warehouse")
    rebuilt_root = str(base_dir / "rebuilt")
    updated_shop = changed(initial_shop)
    run_concurrently(
        spark,
        lambda: full_refresh(spark, initial_shop.write(base_dir / "earlier"), root),
        lambda: full_refresh(
            spark,
            updated_shop.write(base_dir / "later"),
            rebuilt_root,
            EXTENDED_SETTINGS,
        ),
    )
    feed_dir = write_change_feed(base_dir, initial_shop, updated_shop)
    original_write = Warehouse.write
    original_publish = Warehouse.publish
    input_files_by_table, snapshots = {}, []

    def spy_write(warehouse, table, df):
        input_files_by_table[table] = df.inputFiles()
        return original_write(warehouse, table, df)

    def snapshot_then_publish(warehouse, **metadata):
        snapshots.append(Warehouse(spark, root))
        original_publish(warehouse, **metadata)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "write", spy_write)
        patch.setattr(Warehouse, "publish", snapshot_then_publish)
        update = apply_delivery(
            spark, root, read_delivery(spark, feed_dir), EXTENDED_SETTINGS
        )
    (pre_publish_snapshot,) = snapshots
    return Scenario(
        root,
        feed_dir,
        pre_publish_snapshot,
        update,
        open_star(spark, rebuilt_root),
        input_files_by_table,
    )


def fact_with_natural_keys(star: StoredStar, fact: model.Fact):
    fact_df = star.fact(fact)
    for dimension in (
        model.CUSTOMER,
        model.PRODUCT,
        model.PAYMENT_METHOD,
        model.TRAFFIC,
    ):
        if dimension.key in fact.columns:
            dim_df = star.dimension(dimension).select(
                dimension.key, *dimension.natural_key.values()
            )
            fact_df = fact_df.join(dim_df, dimension.key, "left").drop(dimension.key)
    return fact_df


@pytest.mark.parametrize("fact", model.FACTS, ids=lambda fact: fact.name)
def test_facts_and_quarantine_match_full_refresh(spark, scenario, fact):
    updated = open_star(spark, scenario.root)
    assert_same_rows(
        fact_with_natural_keys(updated, fact),
        fact_with_natural_keys(scenario.rebuilt, fact),
    )
    assert_same_rows(updated.quarantine(fact), scenario.rebuilt.quarantine(fact))


def test_marts_match_full_refresh_and_exports_match_tables(spark, scenario):
    updated = Warehouse(spark, scenario.root)

    def assert_table_matches(name: str) -> None:
        rows = updated.read(name).collect()
        assert_same_rows(updated.read(f"export/{name.partition('/')[2]}"), rows)
        if name.startswith("mart/"):
            assert_same_rows(rows, scenario.rebuilt.warehouse.read(name))

    assert len(updated.tables("mart")) == len(MARTS)
    map_concurrently(
        spark,
        assert_table_matches,
        [name for name in updated if name.startswith(("star/", "mart/"))],
    )


def test_dimension_upsert_preserves_surrogate_keys_and_updates_attributes(scenario):
    star = scenario.update.star
    customers = collect_as_dict(
        star.dimension(model.CUSTOMER), "customer_key", "customer_id status"
    )
    assert customers == {-1: (None, "N/A"), 1: (1, "I"), 2: (0, "A")}
    assert collect_as_dict(star.dimension(model.PRODUCT), "product_key", "name") == {
        1: "Flask",
        2: "Big tent",
        3: "Stove",
    }
    assert collect_as_dict(star.dimension(model.STORE), "store_key", "city") == {
        -1: None,
        1: "New Port",
    }


def test_unchanged_partition_is_not_rewritten_or_reaggregated(scenario):
    before = scenario.update.before
    after = scenario.update.star.warehouse
    for name in (
        f"{layer}/{fact.name}" for layer in ("star", "export") for fact in model.FACTS
    ):
        assert (
            after.folders(name)[UNCHANGED_MONTH]
            == before.folders(name)[UNCHANGED_MONTH]
        )
    input_files = [
        file
        for name, files in scenario.read_for.items()
        if name.startswith(("summary/", "mart/"))
        for file in files
    ]
    assert any("part=2024-02" in file for file in input_files) and not any(
        f"part={UNCHANGED_MONTH}" in file for file in input_files
    )


def test_summary_counts_added_and_removed_rows(scenario):
    summary = collect_as_dict(
        scenario.update.summary(),
        "table_name",
        "row_count rejected_rows rows_added rows_removed",
    )
    assert len(summary) == 30
    assert summary["fact_sales_order"] == (10, 3, 7, 7)
    assert summary["dim_date"] == (653, 0, 14, 0)
    assert summary["dim_customer"] == (3, 0, 2, 1)
    assert summary["filter_provinces"] == (3, 0, 0, 0)


def test_summary_counts_changes_without_rescanning_facts(scenario):
    before = scenario.update.before
    after = scenario.update.star.warehouse
    summary = scenario.update.summary()
    assert [file for file in summary.inputFiles() if "/star/fact_" in file] == []
    change_counts = collect_as_dict(summary, "table_name", "rows_added rows_removed")
    for fact in model.FACTS:
        old_rows, new_rows = (
            set(snapshot.read(f"star/{fact.name}").collect())
            for snapshot in (before, after)
        )
        assert change_counts[fact.name] == (
            len(new_rows - old_rows),
            len(old_rows - new_rows),
        )


def test_order_changes_propagate_to_line_items(scenario):
    items_df = classify_merged_rows(
        scenario.update.merges[model.ITEMS], scenario.update.star
    )
    changes = {
        "unchanged": [1, 11],
        "updated": [2, 4, 7, 8],
        "removed": [3, 5, 6],
        "inserted": [9, 10, 12, 13],
    }
    expected = {
        key: (change, None if change == "inserted" else 3)
        for change, keys in changes.items()
        for key in keys
    }
    assert (
        collect_as_dict(items_df, "order_id", "change previous_status_key") == expected
    )


def test_readers_see_previous_snapshot_until_update_is_published(scenario):
    before = scenario.update.before
    assert list(map(scenario.stopped.folders, scenario.stopped)) == list(
        map(before.folders, before)
    )


def test_reapplying_delivery_is_idempotent(spark, scenario):
    assert main(["update", scenario.feed, scenario.root]) == 0
    assert (
        Warehouse(spark, scenario.root).release
        == scenario.update.star.warehouse.release
    )


def test_sql_reads_updated_extracts(spark, scenario):
    assert_same_rows(
        run_sql(
            spark, scenario.root, "SELECT status FROM sales_order WHERE order_id = 3"
        ),
        [("LOST",)],
    )
