"""Entry points for cubes and dashboard panels. Each reads a folder of extracts and writes to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import nps, products, reconcile, sales, sketches, store, users
from tillhouse.marts.dashboard import Dashboard
from tillhouse.marts.filters import filter_provinces
from tillhouse.marts.store import (
    FILTER_MARTS,
    SUMMARIES,
    Mart,
    Subject,
    read_mart,
    store_marts,
)
from tillhouse.plans.exports import export_marts
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse
from tillhouse.star.load import load_scratch_star
from tillhouse.star.views import open_live_star


def _publish_marts(
    spark: SparkSession, folder: str, *marts: Mart, export: bool = False
) -> Warehouse:
    warehouse = scratch_warehouse(spark)
    store_marts(open_live_star(spark, folder), warehouse, marts, export=export)
    warehouse.publish()
    return warehouse


def _build_cube(spark: SparkSession, folder: str, subject: Subject) -> DataFrame:
    """Load and validate only the star schema tables a cube needs, then write and export the cube from them."""
    star = load_scratch_star(spark, folder, [subject.fact], subject.dimensions)
    store_marts(star, star.warehouse, [subject.cube], export=True)
    star.warehouse.publish()
    return read_mart(star.warehouse, subject.cube)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cube of revenue, orders, tax, shipping and average ticket by month, channel and province."""
    return _build_cube(spark, folder, store.SALES)


def nps_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cube of response counts and net promoter score by month and channel."""
    return _build_cube(spark, folder, store.NPS)


def active_users_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cube of exact user and session counts by month and traffic source."""
    return _build_cube(spark, folder, store.USERS)


def product_rank_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cube of products ranked by item revenue within each month, channel and province combination."""
    return _build_cube(spark, folder, store.PRODUCTS)


def approx_active_users_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate active users per month, quarter and source from stored daily summaries."""
    warehouse = _publish_marts(spark, folder, sketches.user_summaries)
    return sketches.estimate_active_users(
        read_mart(warehouse, sketches.user_summaries), warehouse.settings.total_label
    )


def dashboard_filter_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month, channel and province filter options."""
    return Dashboard(
        _publish_marts(spark, folder, *FILTER_MARTS, export=True)
    ).filter_values()


def _build_kpi_dashboard(spark: SparkSession, folder: str) -> Dashboard:
    cubes = sales.sales_cube, users.active_users_cube, nps.nps_cube
    return Dashboard(_publish_marts(spark, folder, *cubes, filter_provinces))


def dashboard_kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPI cards for every filter combination."""
    return _build_kpi_dashboard(spark, folder).kpi_cards()


def dashboard_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue, average ticket, active users and NPS for every channel and province filter value."""
    return _build_kpi_dashboard(spark, folder).monthly_trends()


def dashboard_product_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's monthly revenue and rank for every channel filter value."""
    return Dashboard(
        _publish_marts(spark, folder, products.product_rank_cube)
    ).product_trends()


def dashboard_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue for every filter combination."""
    return Dashboard(
        _publish_marts(spark, folder, products.product_rank_cube)
    ).top_products()


def dashboard_channel_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue pivoted by channel for every province filter value."""
    return Dashboard(
        _publish_marts(spark, folder, sales.sales_cube, filter_provinces)
    ).channel_pivot()


def dashboard_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the channel, province and traffic source breakdowns for every filter combination."""
    marts = sales.sales_cube, users.active_users_cube, filter_provinces
    return Dashboard(_publish_marts(spark, folder, *marts)).breakdowns()


def dashboard_tax_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net revenue, tax and shipping table for every month and channel filter value."""
    return Dashboard(_publish_marts(spark, folder, sales.sales_cube)).tax_table()


def reconcile_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the grand totals of the cubes and detail marts. Also export the full all-time product ranking."""
    warehouse = scratch_warehouse(spark)
    store_marts(
        open_live_star(spark, folder).keeping(*SUMMARIES),
        warehouse,
        reconcile.COMPARED_MARTS,
    )
    export_marts(warehouse, marts=[])
    return reconcile.compute_mart_totals(warehouse)
