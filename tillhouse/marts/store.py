"""Store marts in their own layer of a warehouse. A mart is a function of the star and is stored under its name."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from tillhouse.marts import filters, nps, products, sales, users
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import model
from tillhouse.star.model import Dimension, Fact
from tillhouse.star.views import Star, StoredStar, Summary

Mart = Callable[[Star], DataFrame]


@dataclass(frozen=True)
class Subject:
    """The marts of one ``fact``, the ``dimensions`` that they show and the ``summary`` that they share.

    A row of the ``monthly`` marts rests on one month of the fact. The ``cube`` also has totals over all months.
    """

    fact: Fact
    dimensions: tuple[Dimension, ...]
    summary: Summary
    cube: Mart
    monthly: tuple[Mart, ...]

    @property
    def marts(self) -> tuple[Mart, ...]:
        return self.cube, *self.monthly

    @property
    def summary_table(self) -> str:
        return f"summary/{self.summary.__name__}"


SALES = Subject(
    model.ORDERS,
    (model.DATE, model.CHANNEL, model.PROVINCE),
    sales.daily_sales_parts,
    sales.sales_cube,
    (sales.sales_daily, sales.ticket_monthly, sales.sales_by_province),
)
PRODUCTS = Subject(
    model.ITEMS,
    (*SALES.dimensions, model.PRODUCT),
    products.monthly_items,
    products.product_rank_cube,
    (products.product_ranking,),
)
USERS = Subject(
    model.SESSIONS,
    (model.DATE, model.TRAFFIC),
    users.monthly_visits,
    users.active_users_cube,
    (users.active_users_daily, users.active_users_monthly),
)
NPS = Subject(
    model.NPS_RESPONSES,
    (model.DATE, model.CHANNEL),
    nps.daily_answers,
    nps.nps_cube,
    (nps.nps_daily, nps.nps_monthly),
)
SUBJECTS = (PRODUCTS, USERS, SALES, NPS)
SUMMARIES = tuple(subject.summary for subject in SUBJECTS)

FILTER_DIMENSIONS = {
    filters.filter_months: model.DATE,
    filters.filter_channels: model.CHANNEL,
    filters.filter_provinces: model.PROVINCE,
}
FILTER_MARTS = tuple(FILTER_DIMENSIONS)
MARTS: tuple[Mart, ...] = (
    *(mart for subject in SUBJECTS for mart in subject.marts),
    *FILTER_MARTS,
)

# This cube has up to eight rows per sold line, so a refresh or an update exports it gzipped, like the facts.
GZIPPED_MARTS = (PRODUCTS.cube,)
# An export ascends by those of these columns that it has.
EXPORT_SORT_COLUMNS = "date period month month_rank channel province source rank province_code product category".split()


def store_marts(
    star: Star,
    warehouse: Warehouse,
    marts: Iterable[Mart],
    *,
    export: bool = False,
    gzipped: Collection[Mart] = (),
) -> None:
    """Compute and write ``marts`` side by side, with ``export`` also as CSV. The caller publishes."""

    def store(mart: Mart) -> None:
        stored = warehouse.write(f"mart/{mart.__name__}", mart(star))
        if export:
            export_sorted(warehouse, mart.__name__, stored, gzip=mart in gzipped)

    warehouse.settings = star.settings
    map_concurrently(star.spark, store, marts)


def write_subjects(
    star: StoredStar, subjects: Iterable[Subject], *, export: bool = False
) -> None:
    """Write each subject's summary, which later updates build on too, and then its marts. The caller publishes."""

    def store(subject: Subject) -> None:
        summary = star.warehouse.write(subject.summary_table, subject.summary(star))
        summed = star.using({subject.summary: summary})
        store_marts(
            summed, star.warehouse, subject.marts, export=export, gzipped=GZIPPED_MARTS
        )

    map_concurrently(star.spark, store, subjects)


def write_all_marts(star: StoredStar) -> None:
    """Write and export all fifteen marts. The caller publishes."""
    run_concurrently(
        star.spark,
        lambda: write_subjects(star, SUBJECTS, export=True),
        lambda: store_marts(star, star.warehouse, FILTER_MARTS, export=True),
    )


def export_sorted(
    warehouse: Warehouse, name: str, rows: DataFrame, *, gzip: bool = False
) -> DataFrame:
    """Export rows by a distributed sort, so that they ascend through the files in name order, and read them back."""
    order = (
        asc_nulls_last(column)
        for column in EXPORT_SORT_COLUMNS
        if column in rows.columns
    )
    return warehouse.export(
        f"export/{name}", rows.orderBy(*order), "gzip" if gzip else None
    )


def has_mart(warehouse: Warehouse, mart: Mart) -> bool:
    return f"mart/{mart.__name__}" in warehouse


def read_mart(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """A mart as stored."""
    return warehouse.read(f"mart/{mart.__name__}")
