"""The six KPI jobs. Each runs alone on a stored star, exports its tables as CSV and reports a headline figure."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from tillhouse.functions.measures import (
    NPS_COUNT_COLUMNS,
    exact_sum,
    net_promoter_score,
    zero_if_null,
    sums,
    round_to_units,
)
from tillhouse.marts import nps, products, sales, users
from tillhouse.marts.store import PRODUCTS, SALES, NPS, USERS, Mart, Subject
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.star.views import StoredStar, open_star

log = logging.getLogger(__name__)

LATEST_RANKS_LIMIT = 6


@dataclass(frozen=True)
class KpiJob:
    """The ``marts`` that a job exports and the ``subject`` that they belong to.

    ``headline`` sums the last of them up in a few rows, given that mart as read back and the label of its totals.
    """

    marts: Sequence[Mart]
    headline: Callable[[DataFrame, str], DataFrame]
    subject: Subject


@dataclass(frozen=True)
class KpiResult:
    """The exported tables as read back from their files, with their sizes, and the headline."""

    tables: dict[str, DataFrame]
    row_counts: dict[str, int]
    headline: list[Row]


def total_sales(mart: DataFrame, total_label: str) -> DataFrame:
    """All revenue and orders."""
    return mart.agg(
        zero_if_null(exact_sum("revenue")).alias("revenue"),
        zero_if_null(F.sum("orders")).alias("orders"),
    )


def overall_ticket(mart: DataFrame, total_label: str) -> DataFrame:
    """All revenue over all orders."""
    return total_sales(mart, total_label).select(sales.average_ticket())


def mean_monthly_users(mart: DataFrame, total_label: str) -> DataFrame:
    """The mean of the months' distinct users."""
    return mart.filter(col("source") == total_label).agg(
        avg("active_users").alias("mean_monthly_users")
    )


def overall_nps(mart: DataFrame, total_label: str) -> DataFrame:
    """The score of all answers, and their number."""
    counts = mart.filter(col("channel") == total_label).agg(*sums(*NPS_COUNT_COLUMNS))
    return counts.select(
        net_promoter_score().alias("nps"), zero_if_null("responses").alias("responses")
    )


def province_leaderboard(mart: DataFrame, total_label: str) -> DataFrame:
    """Revenue per province name in whole units, largest first."""
    provinces = mart.groupBy("province").agg(
        round_to_units(exact_sum("revenue")).alias("revenue")
    )
    return provinces.orderBy(desc("revenue"), "province")


def latest_product_ranks(mart: DataFrame, total_label: str) -> DataFrame:
    """The first products of the newest month, with their revenue in whole units."""
    months = mart.groupBy("month", "product").agg(
        round_to_units(exact_sum("item_revenue")).alias("item_revenue"),
        F.min("month_rank").alias("month_rank"),
    )
    return months.orderBy(desc("month"), "month_rank", "product").limit(
        LATEST_RANKS_LIMIT
    )


KPI_JOBS = {
    "sales_daily": KpiJob([sales.sales_daily], total_sales, SALES),
    "ticket_monthly": KpiJob([sales.ticket_monthly], overall_ticket, SALES),
    "sales_by_province": KpiJob([sales.sales_by_province], province_leaderboard, SALES),
    "product_ranking": KpiJob(
        [products.product_ranking], latest_product_ranks, PRODUCTS
    ),
    "active_users": KpiJob(
        [users.active_users_daily, users.active_users_monthly],
        mean_monthly_users,
        USERS,
    ),
    "nps": KpiJob([nps.nps_daily, nps.nps_monthly], overall_nps, NPS),
}


def run_kpi_job(spark: SparkSession, root: str, name: str) -> KpiResult:
    """Run one of :data:`KPI_JOBS` on the warehouse at ``root``, which must have been refreshed."""
    return export_kpi(
        KPI_JOBS[name], open_star(spark, root, KPI_JOBS[name].subject.fact)
    )


def export_kpi(job: KpiJob, star: StoredStar) -> KpiResult:
    """Replace the job's files in the warehouse's ``kpi`` layer. All figures come from the written files."""

    def export(mart: Mart) -> DataFrame:
        return star.warehouse.export(f"kpi/{mart.__name__}", mart(star))

    names = [mart.__name__ for mart in job.marts]
    tables = map_concurrently(star.spark, export, job.marts)
    headline = job.headline(tables[-1], star.settings.total_label)
    figures, *sizes = run_concurrently(
        star.spark, headline.collect, *(table.count for table in tables)
    )
    star.warehouse.publish()

    result = KpiResult(dict(zip(names, tables)), dict(zip(names, sizes)), figures)
    log.info(
        "Exported rows: %s. Headline: %s",
        result.row_counts,
        [row.asDict() for row in figures],
    )
    return result
