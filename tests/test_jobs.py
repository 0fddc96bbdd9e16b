"""End-to-end tests for the scheduled jobs, run through the CLI on corrupted extracts."""

from __future__ import annotations

import csv
import re
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, run_duckdb_query
from tests.shop import Shop
from tillhouse.cli import main
from tillhouse.customers import loyalty, profile
from tillhouse.definitions import get_sql_definition
from tillhouse.marts.products import product_ranking
from tillhouse.marts.reconcile import compute_mart_totals, assert_totals_match
from tillhouse.marts.store import MARTS
from tillhouse.plans.catalog import run_sql
from tillhouse.plans.exports import export_marts
from tillhouse.plans.kpi_jobs import run_kpi_job
from tillhouse.queries import QUERIES
from tillhouse.reports import (
    logistics,
    payments,
    products,
    revenue,
    satisfaction,
    traffic,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.schemas import EXTRACT_COLUMNS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import DIMENSIONS, FACTS
from tillhouse.star.reconcile import ReconciliationError, integrity_counts

# Reports whose standalone query reads the extracts. They must return the same results from a persisted star schema.
STAR_REPORTS = {
    "customer_profile": profile.customer_profile,
    "cohort_retention": loyalty.cohort_retention,
    "repeat_purchase_frequency": loyalty.purchase_frequency,
    "delivery_time_by_province": logistics.delivery_time_by_province,
    "delivery_vs_nps": satisfaction.delivery_vs_nps,
    "orders_by_status": payments.orders_by_status,
    "sales_by_payment_method": payments.sales_by_payment_method,
    "product_months_at_top": products.product_months_at_top,
    "revenue_share": revenue.revenue_share,
    "logged_in_users_by_month": traffic.logged_in_users_by_month,
    "rolling_active_users": traffic.rolling_active_users,
    "traffic_mix": traffic.traffic_mix,
    "web_conversion_by_month": traffic.web_conversion_by_month,
    "star_integrity_counts": integrity_counts,
}


@pytest.fixture(scope="module")
def refreshed(spark, unruly, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("refreshed"))
    assert main(["refresh", unruly, root, "--by-month"]) == 0
    return root


def read_csv(directory: str | Path) -> list[dict]:
    return [
        row
        for file in Path(directory).glob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_exports_match_source_tables(spark, refreshed):
    warehouse = Warehouse(spark, refreshed)
    tables = [name for name in warehouse if name.startswith(("star/", "mart/"))]

    def assert_export_matches(name: str) -> None:
        assert_same_rows(
            warehouse.read(f"export/{name.split('/')[1]}"), warehouse.read(name)
        )

    assert len(tables) == 30
    map_concurrently(spark, assert_export_matches, tables)


def test_only_largest_exports_are_gzipped(refreshed):
    gzipped = {
        path.name
        for path in Path(refreshed, "export").iterdir()
        if any(path.rglob("*.csv.gz"))
    }
    assert gzipped == {"product_rank_cube", *(fact.name for fact in FACTS)}


def test_failed_refresh_preserves_previous_release(
    spark, shop, refreshed, tmp_path, capsys
):
    before = Warehouse(spark, refreshed)
    shop.add("nps_response", score=11)
    assert main(["refresh", shop.write(tmp_path), refreshed, "--strict"]) == 1
    assert "bad_score" in capsys.readouterr().err
    after = Warehouse(spark, refreshed)
    assert after.release == before.release
    assert (
        after.read("star/dim_customer").count()
        > len(shop.tables["customer_account"]) + 1
    )


def test_mismatched_marts_fail_reconciliation(spark, refreshed):
    unpublished = Warehouse(spark, refreshed)
    unpublished.write(
        "mart/ticket_monthly",
        unpublished.read("mart/ticket_monthly").filter("month != '2024-05'"),
    )
    with pytest.raises(ReconciliationError, match="unmatched_rows"):
        assert_totals_match(compute_mart_totals(unpublished))


def test_kpi_rerun_overwrites_previous_output(spark, unruly, refreshed):
    assert main(["kpi", refreshed, "sales_daily"]) == 0
    ((orders, total_revenue, avg_ticket),) = run_duckdb_query(
        get_sql_definition(QUERIES["sales_total"]), unruly
    )[1]
    assert_same_rows(
        run_kpi_job(spark, refreshed, "sales_daily").headline, [(total_revenue, orders)]
    )
    assert_same_rows(
        run_kpi_job(spark, refreshed, "ticket_monthly").headline, [(avg_ticket,)]
    )


def test_kpi_job_requires_prior_refresh(spark, root, capsys):
    assert main(["kpi", root, "nps"]) == 1
    assert "has no fact_sales_order; run the refresh first" in capsys.readouterr().err


def test_sql_resolves_extract_star_and_quarantine_tables_by_name(
    spark, refreshed, tmp_path
):
    statement = """
        SELECT (SELECT count(DISTINCT order_id) FROM sales_order) - (SELECT count(*) FROM fact_sales_order)
               - (SELECT count(*) FROM rejected_sales_order) AS lost, (SELECT count(*) FROM filter_months) AS months
    """
    assert main(["sql", refreshed, statement, "--out", str(tmp_path / "answer")]) == 0
    assert read_csv(tmp_path / "answer") == [{"lost": "0", "months": "22"}]


def test_adhoc_sql_exposes_all_tables_and_columns(spark, unruly):
    session = spark.newSession()
    assert QUERIES["adhoc_warehouse_sql"](
        session, unruly, "SELECT customer_key FROM fact_sales_order"
    ).take(1)
    expected_schemas = EXTRACT_COLUMNS | {
        table.name: table.columns for table in (*DIMENSIONS, *FACTS)
    }
    assert {
        name: dict(session.table(name).dtypes) for name in expected_schemas
    } == expected_schemas
    assert all(
        map_concurrently(
            session, lambda mart: session.table(mart.__name__).take(1), MARTS
        )
    )


@pytest.mark.parametrize(
    "name", ["sales_cube", "nps_cube", "active_users_cube", "product_rank_cube"]
)
def test_standalone_cube_query_reads_only_persisted_star_tables(
    spark, unruly, name, monkeypatch
):
    original_write, input_files = Warehouse.write, {}

    def write_spy(warehouse, table, df):
        input_files[table] = df.inputFiles()
        return original_write(warehouse, table, df)

    monkeypatch.setattr(Warehouse, "write", write_spy)
    QUERIES[name](spark, unruly)
    assert input_files[f"mart/{name}"] and all(
        "/star/" in file for file in input_files[f"mart/{name}"]
    )


def test_exports_are_sorted_across_part_files(at_scale, refreshed):
    warehouse = Warehouse(at_scale, refreshed)
    export_dir, row_count = export_marts(warehouse, [product_ranking])[
        "product_ranking"
    ]
    files = sorted(Path(export_dir).glob("*.csv"))
    records = [row for file in files for row in csv.DictReader(file.open(newline=""))]
    keys = [
        (
            row["month"],
            int(row["month_rank"]),
            row["channel"],
            row["province"],
            row["product"],
        )
        for row in records
    ]
    assert len(files) > 1 and len(keys) == row_count and keys == sorted(keys)


def test_all_time_ranking_is_exported_in_full(spark, shop, tmp_path, caplog):
    for n in range(1, 14):
        shop.store_sale(product=shop.product(f"Item {n}", list_price=100 - n))
    with caplog.at_level("INFO", "tillhouse"):
        QUERIES["reconcile_marts"](spark, shop.write(tmp_path))
    export_dir = re.search(
        r"Exported 13 rows of all_time_ranking to (.*)", caplog.text
    )[1]
    assert {row["product"]: row["rank"] for row in read_csv(export_dir)} == {
        f"Item {n}": str(n) for n in range(1, 14)
    }


def test_sql_on_persisted_tables_does_not_require_extracts(
    spark, warehouse, root, tmp_path
):
    warehouse.write("stream/sales_daily", spark.range(3))
    warehouse.publish(extracts=str(tmp_path / "archived"))
    assert run_sql(spark, root, "SELECT * FROM stream_sales_daily").count() == 3


def test_all_queries_are_documented():
    markdown = Path(__file__).parents[1].joinpath("QUERIES.md").read_text()
    assert re.findall(r"^\| `(\w+)`", markdown, re.MULTILINE) == list(QUERIES)


def test_tables_command_lists_current_export_paths(spark, refreshed, capsys):
    assert main(["tables", refreshed]) == 0
    table_paths = dict(
        line.partition("\t")[::2] for line in capsys.readouterr().out.splitlines()
    )
    assert {
        row["channel"] for row in read_csv(table_paths["export/filter_channels"])
    } == {"All", "ONLINE", "OFFLINE"}


def test_failed_validation_writes_tables_and_exits_nonzero(spark, shop, tmp_path, root):
    shop.store_sale()
    shop.add("nps_response", score=11)
    assert (
        main(["validate", shop.write_csv(tmp_path / "extracts"), "--warehouse", root])
        == 1
    )
    warehouse = Warehouse(spark, root)
    assert_same_rows(
        warehouse.read("validation/report").filter("NOT passed"),
        [("score_range", 1, False, '["1"]')],
    )
    scorecard_df = warehouse.read("validation/monthly_scorecard").select(
        "month", "orders", "nps", "top_product"
    )
    assert_same_rows(
        scorecard_df, [("2024-03", 1, 0.0, "Flask"), ("2024-04", 0, 100.0, "-")]
    )


def test_query_uses_date_range_from_extract_settings(spark, tmp_path):
    shop = Shop.opened()
    shop.store_sale("2024-03-04 12:00:00")
    shop.store_sale("2027-03-04 12:00:00")
    extracts_dir = shop.write(tmp_path / "extracts")
    Path(extracts_dir, "settings.json").write_text(
        '{"first_day": "2027-01-01", "last_day": "2027-06-30"}'
    )
    assert (
        main(
            [
                "query",
                extracts_dir,
                "sales_by_month_channel",
                "--out",
                str(tmp_path / "answer"),
            ]
        )
        == 0
    )
    assert [row["month"] for row in read_csv(tmp_path / "answer")] == ["2027-03"]
