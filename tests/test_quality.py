"""Test that valid extracts pass every data quality rule and that each rule detects its injected violation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pytest

from tests.compare import collect_as_dict, run_duckdb_query
from tests.shop import SOUTH, STORE, STORE_ADDRESS, Shop
from tillhouse.definitions import get_sql_definition
from tillhouse.quality.checks import RowRule, split_independent_rules, run_rules
from tillhouse.quality.integrity import REFERENCES
from tillhouse.quality.report import all_rules, validation_report
from tillhouse.queries import QUERIES
from tillhouse.session import map_concurrently
from tillhouse.settings import DEFAULT_SETTINGS
from tillhouse.sources.schemas import EXTRACT_COLUMNS, get_primary_key

RULE_COUNT = 74
MISSING_ID = 9999


def build_valid_shop() -> Shop:
    """Build a shop with boundary values that still pass every rule."""
    shop = Shop.opened()
    shop.web_sale("2024-01-01 00:00:00", to=(SOUTH, "Bay"))
    shop.web_sale(quantity=450)
    shop.web_sale("2024-06-03 12:00:00").session["ended_at"] = "2024-06-03 12:00:00"
    shop.store_sale("2024-03-09 20:59:59", total_amount="121.01")
    shop.store_sale("2024-03-04 10:00:00").payment["paid_at"] = "2024-03-04 10:05:00"
    shop.add(
        "nps_response",
        customer_id=1,
        channel="OFFLINE",
        score=0,
        responded_at="2024-03-05 00:00:00",
    )
    shop.add("nps_response", score=10, responded_at="2025-09-30 23:59:59")
    inactive_customer_id = shop.customer(status="I")
    shop.web_sale(
        "2025-07-02 23:59:59", customer_id=inactive_customer_id
    ).session.update(started_at="2024-07-01", ended_at=None)
    return shop


def inject_violations(shop: Shop) -> Iterator[tuple[str, object]]:
    """Add invalid rows to the shop and yield each rule name with the offender it should report."""

    def corrupt_row(row: dict, **changes: object) -> int:
        row.update(changes)
        return next(iter(row.values()))

    def inject_value(field: str, value: object) -> object:
        table, column = field.split(".")
        return shop.again(table, shop.tables[table][0], **{column: value})[column]

    web, store = shop.web_sale, shop.store_sale
    for table in EXTRACT_COLUMNS:
        row = shop.again(table, shop.tables[table][0])
        shop.copy(table, row)
        yield f"pk:{table}", row[get_primary_key(table)]
    for field in ("customer_account.email", "product.sku", "province.code"):
        inject_value(field, "twice")
        yield f"unique:{field}", inject_value(field, "twice")
    for fields in REFERENCES.values():
        yield from (
            (f"fk:{field}", inject_value(field, MISSING_ID)) for field in fields
        )
    for rule in all_rules(DEFAULT_SETTINGS):
        if rule.name.startswith("domain:"):
            yield rule.name, inject_value(rule.name.removeprefix("domain:"), "odd")
    yield "score_range", corrupt_row(shop.add("nps_response"), score=11)
    yield "positive_quantity", corrupt_row(store().line, quantity=0)
    yield "ascii_email", inject_value("customer_account.email", "ñu@example.com")
    yield "one_line_per_product", f"{shop.again('sales_order_item', store().line)['order_id']}:1"

    yield "line_total", corrupt_row(store().line, line_total="100.02")
    yield "list_price", corrupt_row(store().line, unit_price="100.01")
    shop.tables["sales_order_item"].remove((sale_without_items := store()).line)
    yield "order_has_items", sale_without_items.id
    yield "subtotal", store(subtotal="100.02").id
    yield "tax", store(tax_amount="21.02").id
    yield "order_total", store(total_amount="121.02").id
    yield "store_matches_channel", web(store_id=STORE).id
    yield "carry_out", store(shipping_fee=1).id
    yield "online_not_to_store", web(shipping_address_id=STORE_ADDRESS).id
    yield "shipping_fee", web(quantity=450, shipping_fee=1200).id

    yield "one_payment", shop.again("payment", store().payment)["order_id"]
    yield "payment_fields", corrupt_row(web().payment, transaction_ref="")
    yield "payment_amount", corrupt_row(store().payment, amount="121.01")
    yield "method_for_channel", corrupt_row(web().payment, method="TRANSFER")
    yield "paid_after_order", corrupt_row(
        store().payment, paid_at="2024-03-04 11:59:59"
    )
    yield "store_payment_delay", corrupt_row(
        store().payment, paid_at="2024-03-04 12:05:01"
    )
    yield "state_combination", store(status="PAID").id
    yield "max_one_shipment", shop.again("shipment", web().shipment)["order_id"]
    shop.tables["shipment"].remove((unshipped_sale := web()).shipment)
    yield "paid_online_ships", unshipped_sale.id
    yield "shipment_fields", corrupt_row(
        web().shipment, delivered_at="2024-03-04 15:00:00"
    )

    yield "not_after_snapshot", corrupt_row(
        web().session, ended_at="2025-10-01 00:00:00"
    )
    yield "order_in_period", web("2023-12-31 23:59:59").id
    yield "store_hours", store("2024-03-04 21:00:00").id
    yield "session_order", corrupt_row(
        shop.add("web_session"), ended_at="2024-03-04 11:59:59"
    )
    pre_signup_sale = web(customer_id=shop.customer(created_at="2024-03-04 12:00:01"))
    yield "order_after_signup", pre_signup_sale.id
    yield "session_after_signup", pre_signup_sale.session["session_id"]
    yield "inactive_no_orders", web(
        "2025-07-03 00:00:00", customer_id=shop.customer(status="I")
    ).order["customer_id"]
    yield "address_before_order", web(
        billing_address_id=corrupt_row(shop.add("address"), created_at="2025-01-01")
    ).id
    yield "address_single_owner", web(
        billing_address_id=pre_signup_sale.order["billing_address_id"]
    ).order["billing_address_id"]
    corrupt_row(
        (out_of_session_sale := web(customer_id=shop.customer())).session,
        ended_at="2024-03-04 11:59:59",
    )
    yield "order_within_session", out_of_session_sale.id
    response = shop.add(
        "nps_response", customer_id=out_of_session_sale.order["customer_id"]
    )
    yield "survey_timing", corrupt_row(response, responded_at="2024-03-12 23:59:59")


def test_valid_extracts_pass_all_rules(spark):
    report = collect_as_dict(
        validation_report(build_valid_shop().extracts(spark)),
        "rule",
        "violations passed samples",
    )
    assert len(report) == RULE_COUNT
    assert {
        rule: result for rule, result in report.items() if result != (0, True, [])
    } == {}


def test_each_rule_detects_injected_violation(spark):
    shop = build_valid_shop()
    expected_violations = {
        (rule, str(offender)) for rule, offender in inject_violations(shop)
    }
    extracts = shop.extracts(spark)
    rule_groups = split_independent_rules(all_rules(DEFAULT_SETTINGS))
    violations_by_group = map_concurrently(
        spark,
        lambda rules: run_rules(extracts, rules, {"offender": "string"}).collect(),
        rule_groups,
    )
    assert len(dict(expected_violations)) == RULE_COUNT
    assert (
        expected_violations
        - {tuple(row) for rows in violations_by_group for row in rows}
        == set()
    )


def test_report_aggregates_violations_by_rule(spark, unruly):
    offenders_by_rule = defaultdict(list)
    for name, query in QUERIES.items():
        if name.startswith("dq_"):
            for rule, offender in run_duckdb_query(
                f"SELECT rule, offender::TEXT FROM ({get_sql_definition(query)})",
                unruly,
            )[1]:
                offenders_by_rule[rule].append(offender)
    report = collect_as_dict(
        QUERIES["source_validation_report"](spark, unruly),
        "rule",
        "violations passed samples",
    )
    assert len(report) == RULE_COUNT and report.keys() >= offenders_by_rule.keys()
    for rule, result in report.items():
        offenders = offenders_by_rule[rule]
        assert result == (
            len(offenders),
            not offenders,
            sorted(set(offenders) - {None})[:5],
        ), rule


@pytest.mark.parametrize("copies", [0, 3])
def test_report_supports_custom_rules(spark, shop, copies):
    shop.store_sale()
    shop.copy("sales_order", shop.store_sale(quantity=900).order, copies)
    report = validation_report(
        shop.extracts(spark),
        [RowRule("large_order", "sales_order", "subtotal > 50000")],
    )
    assert collect_as_dict(report, "rule", "violations samples") == {
        "large_order": (1, ["2"])
    }
