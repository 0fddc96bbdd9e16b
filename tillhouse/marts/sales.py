"""Sales marts: revenue, orders and average ticket. Revenue is the amount charged, including tax and shipping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.functions.measures import double_casts, to_money_total, ratio
from tillhouse.operators.totals import cube, validate_member_names, with_totals
from tillhouse.star.model import PROVINCE
from tillhouse.star.views import Star

# Maps each reported amount to the order column it sums.
AMOUNTS = {
    "revenue": "total_amount",
    "net_revenue": "subtotal",
    "tax": "tax_amount",
    "shipping": "shipping_fee",
}
FILTER_COLUMNS = ("month", "channel", "province")


def aggregate_partial_sales(star: Star, *attributes: str) -> DataFrame:
    """Return partial aggregates of order counts and exact sales amounts, a few rows per ``attributes`` group."""
    amounts = (F.sum(column).alias(name) for name, column in AMOUNTS.items())
    return star.summarize(
        star.sales(), attributes, count("*").alias("orders"), *amounts
    )


def sales_total_aggregates() -> list[Column]:
    """Return the aggregate expressions that sum the output of :func:`aggregate_partial_sales`."""
    return [
        F.sum("orders").alias("orders"),
        *(to_money_total(F.sum(name)).alias(name) for name in AMOUNTS),
    ]


def aggregate_sales(star: Star, *attributes: str) -> DataFrame:
    """Return order counts and exact amounts per ``attributes`` group with sales, merging members with the same name."""
    return (
        aggregate_partial_sales(star, *attributes)
        .groupBy(*attributes)
        .agg(*sales_total_aggregates())
    )


def daily_sales_parts(star: Star) -> DataFrame:
    """Build the daily summary that all sales marts are derived from."""
    return aggregate_partial_sales(star, "date", *FILTER_COLUMNS, "province_code")


def _roll_up_sales(star: Star, *keys: str) -> DataFrame:
    return (
        star.summary(daily_sales_parts)
        .groupBy(*keys)
        .agg(*sales_total_aggregates())
        .select(*keys, "orders", "revenue")
    )


def average_ticket() -> Column:
    """Compute revenue per order from each row's own totals, never as an average of averages."""
    return ratio("revenue", "orders").alias("avg_ticket")


def validate_province_names(star: Star) -> None:
    """Raise if a province name collides with the total label, even with no fact rows, as it is still a filter option."""
    validate_member_names(
        star.dimension(PROVINCE).selectExpr("name AS province"),
        "province",
        star.settings.total_label,
    )


def exact_sales_daily(star: Star) -> DataFrame:
    """Return :func:`sales_daily` with revenue as a decimal, so incremental updates lose no precision."""
    return _roll_up_sales(star, "date", *FILTER_COLUMNS)


def sales_daily(star: Star) -> DataFrame:
    """Return orders and revenue per day, channel and province."""
    return exact_sales_daily(star).withColumns(double_casts("revenue"))


def ticket_monthly(star: Star) -> DataFrame:
    """Return orders, revenue and average ticket per month, channel and province."""
    return (
        _roll_up_sales(star, *FILTER_COLUMNS)
        .select("*", average_ticket())
        .withColumns(double_casts("revenue"))
    )


def sales_by_province(star: Star) -> DataFrame:
    """Return orders and revenue per month, channel and province, with the province code for map charts."""
    return _roll_up_sales(star, *FILTER_COLUMNS, "province_code").withColumns(
        double_casts("revenue")
    )


def sales_cube(star: Star) -> DataFrame:
    """Return all sales measures for every combination of month, channel and province, including totals."""
    validate_province_names(star)
    cells = with_totals(
        star.summary(daily_sales_parts),
        cube(*FILTER_COLUMNS),
        star.settings.total_label,
        *sales_total_aggregates(),
    )
    return cells.select("*", average_ticket()).withColumns(double_casts(*AMOUNTS))
