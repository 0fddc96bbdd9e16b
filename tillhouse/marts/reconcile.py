"""Reconcile the stored detail marts against the grand totals shown on the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.measures import (
    exact_sum,
    net_promoter_score,
    rounded_ratio,
    sums,
)
from tillhouse.marts import nps, products, sales, users
from tillhouse.marts.dashboard import Dashboard
from tillhouse.marts.store import read_mart
from tillhouse.operators.differences import table_diff
from tillhouse.operators.grids import union_all
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.reconcile import ReconciliationError

CUBES = (
    products.product_rank_cube,
    users.active_users_cube,
    sales.sales_cube,
    nps.nps_cube,
)
COMPARED_MARTS = (
    *CUBES,
    products.product_ranking,
    users.active_users_monthly,
    sales.ticket_monthly,
    nps.nps_monthly,
)
COUNT_MEASURES = (
    "orders",
    "responses",
    "promoters",
    "detractors",
    "sessions",
    "active_users",
    "units",
)
AMOUNT_MEASURES = (*sales.AMOUNTS, "item_revenue")
# Active users are not additive across months, and only the cube has the revenue components.
CUBE_ONLY_MEASURES = ("net_revenue", "tax", "shipping", "active_users")


def compute_mart_totals(warehouse: Warehouse) -> DataFrame:
    """Return the ``cube_value`` of each ``measure`` and the ``detail_value`` aggregated from its detail mart.

    ``unmatched_rows`` counts the finest-grain sales rows on each side that are missing from the other.
    """
    total_label = warehouse.settings.total_label
    dashboard = Dashboard(warehouse)
    detail_marts = [
        read_mart(warehouse, sales.ticket_monthly),
        read_mart(warehouse, nps.nps_monthly).filter(col("channel") != total_label),
        read_mart(warehouse, users.active_users_monthly)
        .filter(col("source") != total_label)
        .drop("active_users"),
        read_mart(warehouse, products.product_ranking),
    ]
    combined = union_all(
        [
            union_all(map(dashboard.cell, CUBES)).withColumn("side", lit("cube")),
            union_all(detail_marts).withColumn("side", lit("detail")),
            _count_unmatched_rows(warehouse, total_label),
            warehouse.spark.sql(
                "SELECT explode(array('cube', 'detail')) AS side, 0L AS unmatched_rows"
            ),
        ]
    )
    totals = combined.groupBy("side").agg(
        *sums(*COUNT_MEASURES, "unmatched_rows"),
        *(exact_sum(name).alias(name) for name in AMOUNT_MEASURES),
    )
    measures = totals.select(
        "side",
        *(
            value.cast("double").alias(name)
            for name, value in _measure_columns().items()
        ),
    )
    unpivoted = measures.unpivot("side", None, "measure", "value")
    comparison = (
        unpivoted.groupBy("measure")
        .pivot("side", ["cube", "detail"])
        .agg(F.max("value"))
    )
    return comparison.toDF("measure", "cube_value", "detail_value")


def _measure_columns() -> dict[str, Column]:
    base_measures = (
        "orders",
        "responses",
        "sessions",
        "active_users",
        "units",
        *AMOUNT_MEASURES,
        "unmatched_rows",
    )
    ratios = {
        "avg_ticket": rounded_ratio("revenue", "orders", 2),
        "nps": net_promoter_score(1),
    }
    return {name: col(name) for name in base_measures} | ratios


def _count_unmatched_rows(warehouse: Warehouse, total_label: str) -> DataFrame:
    columns = (*sales.FILTER_COLUMNS, "orders", "revenue")
    leaf_cells = read_mart(warehouse, sales.sales_cube).filter(
        ~lit(total_label).isin(*map(col, sales.FILTER_COLUMNS))
    )
    unmatched = table_diff(
        leaf_cells.select(*columns),
        read_mart(warehouse, sales.ticket_monthly).select(*columns),
    )
    return unmatched.selectExpr(
        "IF(side = 'old', 'cube', 'detail') AS side", "1L AS unmatched_rows"
    )


def assert_totals_match(totals: DataFrame) -> None:
    """Raise if :func:`compute_mart_totals` reports mismatched totals or unmatched rows."""
    comparable = totals.filter(~col("measure").isin(*CUBE_ONLY_MEASURES))
    mismatch_condition = "NOT cube_value <=> detail_value OR (measure = 'unmatched_rows' AND cube_value > 0)"
    if mismatches := comparable.filter(mismatch_condition).collect():
        raise ReconciliationError(f"Cubes and detail marts disagree: {mismatches}")


def all_time_ranking(warehouse: Warehouse) -> DataFrame:
    """Return every product with its rank across all months, channels and provinces."""
    return Dashboard(warehouse).cell(products.product_rank_cube)
