"""Convenience wrappers for the scheduled jobs. Each takes a folder of extracts and uses a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.marts.store import MARTS, SUBJECTS, SUMMARIES, store_marts
from tillhouse.operators.grids import union_all
from tillhouse.plans.catalog import run_sql
from tillhouse.plans.exports import export_marts, read_exported_records
from tillhouse.plans.kpi_jobs import KPI_JOBS, run_kpi_job
from tillhouse.plans.refresh import full_refresh
from tillhouse.plans.validation import validate_extracts
from tillhouse.session import create_scratch_folder
from tillhouse.star.load import load_scratch_star
from tillhouse.star.views import open_live_star

# Example ad hoc query spanning all three layers: the funnel from received orders to revenue for each channel.
CHANNEL_FUNNEL_SQL = """
    WITH received AS (SELECT channel, count(DISTINCT order_id) AS received_orders FROM sales_order GROUP BY channel),
         loaded AS (
             SELECT name AS channel, count(*) AS loaded_orders
             FROM fact_sales_order JOIN dim_channel USING (channel_key) GROUP BY name
         ),
         sold AS (SELECT channel, orders AS sales, revenue FROM sales_cube WHERE month = 'All' AND province = 'All')
    SELECT channel, received_orders, coalesce(loaded_orders, 0) AS loaded_orders, coalesce(sales, 0) AS sales,
           coalesce(revenue, 0) AS revenue
    FROM received LEFT JOIN loaded USING (channel) LEFT JOIN sold USING (channel)
"""


def source_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the extracts and return each check's pass/fail status, violation count and sample violations."""
    return validate_extracts(spark, folder).report


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build, validate, export and publish the whole warehouse, and return a summary of its thirty tables."""
    return full_refresh(spark, folder, create_scratch_folder(spark, "warehouse"))


def adhoc_warehouse_sql(
    spark: SparkSession, folder: str, statement: str = CHANNEL_FUNNEL_SQL
) -> DataFrame:
    """Refresh a warehouse and run SQL that references its extracts, dimensions, facts and marts by table name."""
    root = create_scratch_folder(spark, "warehouse")
    full_refresh(spark, folder, root)
    return run_sql(spark, root, statement)


def export_sorted_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Export the fifteen marts and the all-time product ranking in sorted order, and read back all records."""
    dimensions = {dimension for subject in SUBJECTS for dimension in subject.dimensions}
    star = load_scratch_star(
        spark, folder, [subject.fact for subject in SUBJECTS], dimensions
    )
    store_marts(star.keeping(*SUMMARIES), star.warehouse, MARTS)
    return read_exported_records(star.warehouse, export_marts(star.warehouse))


def _export_kpi_tables(spark: SparkSession, folder: str, name: str) -> list[DataFrame]:
    job = KPI_JOBS[name]
    star = load_scratch_star(spark, folder, [job.subject.fact], job.subject.dimensions)
    return list(run_kpi_job(spark, str(star.warehouse.root), name).tables.values())


def _union_by_grain(tables: list[DataFrame]) -> DataFrame:
    return union_all(
        table.select(lit(grain).alias("grain"), "*")
        for grain, table in zip(("day", "month"), tables)
    )


def kpi_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return orders and revenue by day, channel and province."""
    return _export_kpi_tables(spark, folder, "sales_daily")[0]


def kpi_ticket_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the average ticket (revenue per sale) by month, channel and province."""
    return _export_kpi_tables(spark, folder, "ticket_monthly")[0]


def kpi_sales_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return orders and revenue by month, channel and province, including the province's map code."""
    return _export_kpi_tables(spark, folder, "sales_by_province")[0]


def kpi_product_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return units and revenue by month, channel, province and product, with the product's monthly rank."""
    return _export_kpi_tables(spark, folder, "product_ranking")[0]


def kpi_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return exact daily and monthly user and session counts, by traffic source and in total."""
    return _union_by_grain(_export_kpi_tables(spark, folder, "active_users"))


def kpi_nps(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return daily and monthly response counts and NPS, by channel and in total."""
    return _union_by_grain(_export_kpi_tables(spark, folder, "nps"))


def _compute_kpi_headline(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Compute a KPI job's headline metrics without exporting its tables."""
    job = KPI_JOBS[name]
    star = open_live_star(spark, folder)
    return job.headline(job.marts[-1](star), star.settings.total_label)


def nps_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unrounded overall NPS and the response count."""
    return _compute_kpi_headline(spark, folder, "nps")


def mean_monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean monthly active users, based on exact distinct counts."""
    return _compute_kpi_headline(spark, folder, "active_users")


def province_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by province, rounded to whole units, in descending order."""
    return _compute_kpi_headline(spark, folder, "sales_by_province")


def latest_product_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six top-ranked products, latest month first, with revenue rounded to whole units."""
    return _compute_kpi_headline(spark, folder, "product_ranking")
