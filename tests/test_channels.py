"""Tests for the normalized thirteen-table schema, which has a lookup table of channel ids and names."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, collect_as_dict
from tests.shop import CUSTOMER, NORTH, SOUTH, TARIFFS, Shop
from tillhouse.marts.dashboard import Dashboard
from tillhouse.marts.filters import filter_channels
from tillhouse.plans.channels import channel_audit
from tillhouse.plans.refresh import full_refresh
from tillhouse.plans.validation import validate_extracts
from tillhouse.reports.traffic import web_conversion_by_month
from tillhouse.star import model
from tillhouse.star.views import open_live_star, open_star

CHANNELS = [
    (7, "OFFLINE", "Stores"),
    (3, "ONLINE", 'Web, "main"'),
    (5, "ONLINE", "App"),
    (8, "PHONE", "Stores"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    shop = Shop.opened()
    shop.copy("sales_order", shop.web_sale().order)
    shop.web_sale(channel=5, to=(SOUTH, "Bay"), status="PAID")
    for channel in ("OFFLINE", "PHONE", 99):
        shop.store_sale(channel=channel)
    shop.add("nps_response", channel=3, customer_id=CUSTOMER)
    shop.add("nps_response", channel=5, customer_id=CUSTOMER, score=2)
    return shop.write_normalized(
        tmp_path_factory.mktemp("normalized"), [*CHANNELS, CHANNELS[0]]
    )


@pytest.fixture(scope="module")
def star(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    full_refresh(spark, folder, root, keep_extracts=True)
    return open_star(spark, root)


def test_loads_known_channels_and_aggregates_by_name(star):
    audit = collect_as_dict(
        channel_audit(star),
        "table_name channel_id",
        "row_count channel_key loaded_rows mart_value",
    )
    assert len({table for table, _ in audit}) == 13
    assert {key: audit["sales_order", key] for key in (3, 5, 7, 8, 99)} == {
        3: (2, 1, 1, 1321),
        5: (1, 2, 1, 1921),
        7: (1, 3, 1, 242),
        8: (1, 4, 1, 242),
        99: (1, None, 0, None),
    }
    assert audit["nps_response", 5] == (1, 2, 1, -100)
    assert audit["channel", 7] == (2, 3, None, None)
    assert audit["customer", None] == (1, None, None, None)
    assert collect_as_dict(star.quarantine(model.ORDERS), "channel_id", "reason") == {
        99: "bad_channel"
    }


def test_dashboard_uses_channel_names_and_reports_use_codes(star):
    assert_same_rows(
        star.warehouse.read("mart/filter_channels"),
        [["All"], *([name] for *_, name in CHANNELS)],
    )
    cards_df = (
        Dashboard(star.warehouse)
        .kpi_cards()
        .filter("month = 'All' AND province = 'All'")
    )
    assert collect_as_dict(cards_df, "channel", "orders") == {
        "All": 4,
        "Stores": 2,
        "App": 1,
        'Web, "main"': 1,
    }
    assert collect_as_dict(web_conversion_by_month(star), "month", "online_orders") == {
        "2024-03": 2
    }


def test_rejects_reserved_channel_name(spark, shop, tmp_path):
    with pytest.raises(ValueError, match="A channel is named 'All'"):
        filter_channels(
            open_live_star(
                spark, shop.write_normalized(tmp_path, [(1, "UNUSED", "All")])
            )
        )


def test_validation_checks_channel_keys_and_flags_fees_with_missing_tariff(
    spark, folder
):
    report = collect_as_dict(
        validate_extracts(spark, folder, tariffs={NORTH: TARIFFS[NORTH]}).report,
        "rule",
        "samples",
    )
    assert len(report) == 76 and "domain:sales_order.channel" not in report
    expected = {
        "pk:channel": ["7"],
        "unique:channel.code": ["ONLINE"],
        "fk:sales_order.channel_id": ["99"],
        "fk:nps_response.channel_id": [],
        "survey_timing": ["2"],
        "shipping_fee": ["2"],
    }
    assert {rule: report[rule] for rule in expected} == expected
