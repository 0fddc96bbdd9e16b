"""Streaming tests covering restarts, late-arriving data and duplicates."""

from __future__ import annotations

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import collect_as_dict
from tillhouse.plans.catalog import run_sql
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import nps, sales, settlement, users
from tillhouse.streaming.arrivals import Inbox

MONDAY = date(2024, 3, 4)


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def arrive(shop, tmp_path):
    file_counter = count()

    def write_batch(table: str, *rows: dict) -> None:
        table_dir = tmp_path / "inbox" / table
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            shop.arrow(table, list(rows)), table_dir / f"{next(file_counter)}.parquet"
        )

    return write_batch


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_sales_are_counted_exactly_once_after_batch_failure(
    spark, shop, inbox, arrive, root, monkeypatch, published
):
    first = shop.store_sale()
    second = shop.store_sale(order_id=2**40)
    lookups = shop.extracts(spark)
    original_publish = Warehouse.publish

    def failing_publish(warehouse, **metadata):
        if published:
            original_publish(warehouse, **metadata)
        raise InterruptedError

    arrive("sales_order", first.order, first.order)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "publish", failing_publish)
        sales.start_sales_stream(inbox, root, lookups).awaitTermination()

    arrive("sales_order", second.order, first.order)
    sales.start_sales_stream(inbox, root, lookups).awaitTermination()
    assert collect_as_dict(
        sales.current_sales(Warehouse(spark, root)), "date", "orders revenue"
    ) == {MONDAY: (2, 242)}


def test_active_users_are_deduplicated_across_batches(spark, shop, inbox, arrive, root):
    def run_and_collect():
        users.follow_sessions(inbox, root).awaitTermination()
        return collect_as_dict(
            users.current_users(Warehouse(spark, root)),
            "date",
            "active_users sessions anonymous_sessions",
        )

    first, second, anonymous = (
        shop.add("web_session", customer_id=customer_id) for customer_id in (1, 1, None)
    )
    later, out_of_range = (
        shop.add("web_session", started_at=day) for day in ("2025-01-01", "1999-01-01")
    )
    arrive("web_session", first, later)
    assert run_and_collect() == {MONDAY: (1, 1, 0), date(2025, 1, 1): (1, 1, 1)}

    arrive("web_session", out_of_range, first)
    arrive("web_session", second, anonymous, anonymous, out_of_range)
    assert run_and_collect() == {MONDAY: (2, 3, 1), date(2025, 1, 1): (1, 1, 1)}
    warehouse = Warehouse(spark, root)
    assert sorted(
        collect_as_dict(warehouse.read(users.SESSIONS_TABLE), "session_id", "source")
    ) == [1, 2, 3, 4]
    assert collect_as_dict(
        warehouse.read(users.QUARANTINE_TABLE), "session_id", "reason"
    ) == {5: "outside_calendar"}


def test_settlement_handles_order_or_payment_arriving_first(
    spark, shop, inbox, arrive, root
):
    def run_and_collect():
        settlement.follow_settlements(inbox, root).awaitTermination()
        return collect_as_dict(
            settlement.current_settlements(Warehouse(spark, root)),
            "order_id",
            "outcome",
        )

    paid_first, paid_late, paid_twice = (
        shop.web_sale(order_id=order_id) for order_id in (1, 2, 2**40)
    )
    paid_late.payment["paid_at"] = "2024-03-07 12:00:01"
    arrive("sales_order", paid_late.order, paid_twice.order)
    arrive("payment", paid_first.payment, paid_twice.payment)
    assert run_and_collect() == {1: "no_order", 2: "no_payment", 2**40: "settled"}

    arrive("sales_order", paid_first.order, paid_late.order)
    arrive(
        "payment",
        paid_first.payment,
        paid_late.payment,
        shop.again("payment", paid_twice.payment),
    )
    assert run_and_collect() == {
        1: "settled",
        2: "out_of_time",
        2**40: "several_payments",
    }


def test_late_nps_response_triggers_alerts_retroactively(
    spark, shop, inbox, arrive, root
):
    def run_and_collect_alert_dates():
        nps.follow_answers(inbox, root).awaitTermination()
        return sorted(
            row.date
            for row in nps.current_alerts(Warehouse(spark, root))
            .filter("alert")
            .collect()
        )

    responses = [
        shop.add("nps_response", score=3, responded_at="2024-03-28") for _ in range(29)
    ]
    arrive("nps_response", *responses, responses[0])
    assert run_and_collect_alert_dates() == []

    arrive(
        "nps_response",
        responses[1],
        shop.add("nps_response", score=10, responded_at="2024-03-02"),
    )
    assert run_and_collect_alert_dates() == [date(2024, 3, 28), date(2024, 3, 29)]


def test_redelivered_order_does_not_widen_payment_scan(
    spark, shop, inbox, arrive, root, monkeypatch
):
    orders = [shop.store_sale().order for _ in range(6)]
    original_around_orders = sales.around_orders
    scanned_ids = []

    def spy_around_orders(*args):
        extracts = original_around_orders(*args)
        scanned_ids.append(
            sorted(row.order_id for row in extracts["payment"].collect())
        )
        return extracts

    monkeypatch.setattr(sales, "around_orders", spy_around_orders)
    for batch in ([orders[0], orders[2]], [orders[0], orders[5]], [orders[0]]):
        arrive("sales_order", *batch)
        sales.start_sales_stream(inbox, root, shop.extracts(spark)).awaitTermination()
    assert scanned_ids == [[1, 3], [6], []]


def test_late_payment_appends_one_row_without_rewriting_others(
    spark, shop, inbox, arrive, root
):
    late, *others = (shop.web_sale() for _ in range(5))
    arrive("sales_order", late.order, *(sale.order for sale in others))
    arrive("payment", *(sale.payment for sale in others))
    settlement.follow_settlements(inbox, root).awaitTermination()
    before = Warehouse(spark, root)

    arrive("payment", late.payment)
    settlement.follow_settlements(inbox, root).awaitTermination()
    after = Warehouse(spark, root)
    assert (
        after.read(
            settlement.STATE_TABLE,
            after.parts_changed_since(before, settlement.STATE_TABLE),
        ).count()
        == 1
    )
    assert (
        collect_as_dict(
            run_sql(spark, root, "SELECT * FROM stream_settlement"),
            "order_id",
            "outcome",
        )[late.id]
        == "settled"
    )


def test_sessions_and_visits_are_appended_and_compacted(
    spark, shop, inbox, arrive, root, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.warehouse.COMPACT_AT", 2)
    for day in (4, 5, 4):
        arrive(
            "web_session",
            shop.add("web_session", customer_id=1, started_at=f"2024-03-0{day}"),
        )
        users.follow_sessions(inbox, root).awaitTermination()
    warehouse = Warehouse(spark, root)
    assert collect_as_dict(
        users.current_users(warehouse), "date", "active_users sessions"
    )[MONDAY] == (1, 2)
    for table in (users.SESSIONS_TABLE, users.VISITS_TABLE):
        assert [
            warehouse.read(table, [partition]).count()
            for partition in warehouse.folders(table)
        ] == [2, 1]
