"""Check every query that has a SQL definition against DuckDB, on both sample and corrupted data."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.shop import Shop
from tillhouse.definitions import get_sql_definition
from tillhouse.queries import QUERIES

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]
# One representative query for each way of generating rows, aggregating or iterating on empty input.
EMPTY_INPUT_QUERIES = [
    "warehouse_full_refresh",
    "sales_total",
    "revenue_growth",
    "traffic_mix",
    "rolling_active_users",
    "dashboard_kpi_cards",
    "category_tree_sales",
    "linked_customer_accounts",
    "star_integrity_counts",
]
CASES = [
    (name, delivery) for name in QUERIES_WITH_SQL for delivery in ("sample", "unruly")
]
CASES += [(name, "empty") for name in EMPTY_INPUT_QUERIES]
MAX_CONCURRENCY = 6


@pytest.fixture(scope="module")
def comparisons(
    request, spark, samples, unruly, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since one small query leaves most cores idle."""
    empty_delivery = Shop().write(tmp_path_factory.mktemp("empty"))
    folders = {
        "sample": str(samples / "sf0.01"),
        "unruly": unruly,
        "empty": empty_delivery,
    }

    def assert_query_matches(name: str, delivery: str) -> None:
        query, folder = QUERIES[name], folders[delivery]
        assert_matches_sql(
            query(spark.newSession(), folder), get_sql_definition(query), folder
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENCY) as pool:
        yield {
            (case["name"], case["delivery"]): pool.submit(assert_query_matches, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "delivery"), CASES)
def test_query_matches_sql_definition(comparisons, name, delivery):
    comparisons[name, delivery].result()
