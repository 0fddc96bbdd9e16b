"""Compare an incremental update with a full refresh for a warehouse loaded from the thirteen normalized tables."""

from __future__ import annotations

from copy import deepcopy
from dataclasses import dataclass

import pytest

from tests.compare import assert_same_rows, collect_as_dict
from tests.shop import CUSTOMER, Shop, write_rows
from tillhouse.cli import main
from tillhouse.incremental.deliveries import (
    feed_columns,
    get_latest_changes,
    read_delivery,
)
from tillhouse.incremental.update import UpdateResult, apply_delivery
from tillhouse.operators.grids import literal_table
from tillhouse.plans.catalog import run_sql
from tillhouse.plans.refresh import full_refresh
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.normalized import NORMALIZED_COLUMNS
from tillhouse.sources.schemas import EXTRACT_COLUMNS, ExtractError, to_ddl
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import model
from tillhouse.star.views import StoredStar, open_star

INITIAL_CHANNELS = [(3, "ONLINE", "Web"), (7, "OFFLINE", "Stores")]
UPDATED_CHANNELS = [
    (3, "ONLINE", "Web shop"),
    (7, "OFFLINE", "Stores"),
    (1, "PHONE", "Phone"),
]
UNCHANGED_MONTH = "2024-01"


@dataclass
class Scenario:
    root: str
    delivery: str
    update: UpdateResult
    rebuilt: StoredStar


@pytest.fixture(scope="module")
def scenario(spark, tmp_path_factory) -> Scenario:
    """Rename a channel, add a late-arriving one, change an order's channel and deactivate a customer."""
    initial_shop = Shop.opened()
    initial_shop.store_sale(f"{UNCHANGED_MONTH}-08 12:00:00", order_id=1)
    initial_shop.web_sale("2024-02-06 12:00:00", order_id=2)
    initial_shop.web_sale("2024-03-06 12:00:00", order_id=3).order["status"] = "LOST"
    initial_shop.store_sale("2024-04-08 12:00:00", order_id=4, channel=1)
    initial_shop.store_sale("2024-05-06 12:00:00", order_id=5)
    for channel in (1, 3):
        initial_shop.add("nps_response", channel=channel, customer_id=CUSTOMER)
    updated_shop = deepcopy(initial_shop)
    updated_shop.tables["sales_order"][4]["channel"] = 99
    updated_shop.tables["customer_account"][0]["status"] = "I"
    updated_shop.store_sale("2024-06-06 12:00:00", order_id=6, channel=1)

    folder = tmp_path_factory.mktemp("channel-update")
    root = str(folder / "warehouse")
    rebuilt_root = str(folder / "rebuilt")
    initial_delivery = initial_shop.write_normalized(
        folder / "earlier", INITIAL_CHANNELS
    )
    delivery = updated_shop.write_normalized(folder / "later", UPDATED_CHANNELS)
    run_concurrently(
        spark,
        lambda: full_refresh(spark, initial_delivery, root, keep_extracts=True),
        lambda: full_refresh(spark, delivery, rebuilt_root),
    )
    update = apply_delivery(
        spark, root, read_delivery(spark, delivery, NORMALIZED_COLUMNS)
    )
    return Scenario(root, delivery, update, open_star(spark, rebuilt_root))


def fact_with_channel_id(star: StoredStar, fact: model.Fact):
    if "channel_key" not in fact.columns:
        return star.fact(fact)
    channels_df = star.dimension(model.CHANNEL).select("channel_key", "channel_id")
    return star.fact(fact).join(channels_df, "channel_key", "left").drop("channel_key")


@pytest.mark.parametrize("fact", model.FACTS, ids=lambda fact: fact.name)
def test_facts_and_quarantine_match_full_refresh(spark, scenario, fact):
    updated = open_star(spark, scenario.root)
    assert_same_rows(
        fact_with_channel_id(updated, fact),
        fact_with_channel_id(scenario.rebuilt, fact),
    )
    assert_same_rows(updated.quarantine(fact), scenario.rebuilt.quarantine(fact))


def test_marts_and_exports_match_full_refresh(spark, scenario):
    updated = Warehouse(spark, scenario.root)

    def assert_mart_matches(mart: str) -> None:
        expected = scenario.rebuilt.warehouse.read(f"mart/{mart}").collect()
        for layer in ("mart", "export"):
            assert_same_rows(updated.read(f"{layer}/{mart}"), expected)

    map_concurrently(
        spark, assert_mart_matches, scenario.rebuilt.warehouse.tables("mart")
    )


def test_channel_update_preserves_surrogate_keys_and_reprocesses_quarantined_rows(
    scenario,
):
    star = scenario.update.star
    assert collect_as_dict(star.dimension(model.CHANNEL), "channel_key", "name") == {
        1: "Web shop",
        2: "Stores",
        3: "Phone",
    }
    assert collect_as_dict(star.fact(model.ORDERS), "order_id", "channel_key") == {
        1: 2,
        2: 1,
        4: 3,
        6: 3,
    }
    assert collect_as_dict(star.quarantine(model.ORDERS), "order_id", "reason") == {
        3: "bad_status",
        5: "bad_channel",
    }
    assert collect_as_dict(
        star.dimension(model.CUSTOMER), "customer_key", "status"
    ) == {-1: "N/A", 1: "I"}


def test_channel_rename_does_not_rewrite_fact_partitions(scenario):
    assert scenario.update.merges[model.ORDERS].months == [
        "2024-04",
        "2024-05",
        "2024-06",
    ]


def test_reapplying_delivery_is_idempotent(spark, scenario):
    assert main(["update", scenario.delivery, scenario.root]) == 0
    assert (
        Warehouse(spark, scenario.root).release
        == scenario.update.star.warehouse.release
    )


def test_sql_reads_updated_tables(spark, scenario):
    assert_same_rows(
        run_sql(spark, scenario.root, "SELECT * FROM channel"), UPDATED_CHANNELS
    )
    assert_same_rows(
        run_sql(spark, scenario.root, "SELECT status FROM customer"), [("I",)]
    )


@pytest.mark.parametrize(
    "table, fault",
    [("sales_order", "missing column channel_id"), ("customer_account", "no such")],
)
def test_schema_mismatch_raises_error_naming_the_table(
    spark, shop, scenario, table, fault
):
    with pytest.raises(ExtractError, match=f"{table}: .*{fault}"):
        apply_delivery(spark, scenario.root, {table: shop.extracts(spark)[table]})


def test_normalized_delivery_rejects_customer_account_table_name(spark, tmp_path):
    write_rows(
        tmp_path / "channel.csv", NORMALIZED_COLUMNS["channel"], UPDATED_CHANNELS
    )
    write_rows(
        tmp_path / "customer_account.csv", EXTRACT_COLUMNS["customer_account"], []
    )
    with pytest.raises(
        ExtractError, match="customer_account: .* calls this table customer"
    ):
        read_delivery(spark, str(tmp_path), NORMALIZED_COLUMNS)


def test_change_feed_supports_channel_table(spark):
    columns = feed_columns(NORMALIZED_COLUMNS)
    changes = [
        {
            "change_id": change_id,
            "table_name": "channel",
            "channel_id": 3,
            "code": "ONLINE",
            "name": name,
        }
        for change_id, name in [(2, "Web shop"), (1, "Web"), (3, None)]
    ]
    feed_df = literal_table(
        spark,
        ([change.get(name) for name in columns] for change in changes),
        to_ddl(columns),
    )
    tables = get_latest_changes(feed_df, NORMALIZED_COLUMNS)
    assert_same_rows(tables["channel"], [(3, "ONLINE", "Web shop")])
    assert "channel_id" in tables["sales_order"].columns and "customer" in tables
