"""Revenue totals, breakdowns and growth reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    rank,
    when,
)

from tillhouse.functions.measures import (
    to_money_total,
    zero_if_null,
    percent,
    ratio,
    sums,
)
from tillhouse.marts.sales import (
    AMOUNTS,
    average_ticket,
    aggregate_sales,
    aggregate_partial_sales,
    sales_total_aggregates,
)
from tillhouse.marts.users import users_with_totals, aggregate_partial_visits
from tillhouse.operators.grids import explode_combinations, union_all
from tillhouse.operators.totals import cube, with_totals
from tillhouse.star.model import CHANNEL
from tillhouse.star.views import Star

YEAR_TO_DATE = "YTD"


def sales_total(star: Star) -> DataFrame:
    """Return orders, revenue and average ticket for the whole period as one row, even if there are no sales."""
    total = aggregate_partial_sales(star).select(
        zero_if_null("orders").alias("orders"),
        to_money_total(zero_if_null("revenue")).alias("revenue"),
    )
    return total.select("*", average_ticket())


def sales_by_month_channel(star: Star) -> DataFrame:
    """Return orders and revenue per month and channel."""
    return aggregate_sales(star, "month", "channel").select(
        "month", "channel", "orders", "revenue"
    )


def ticket_by_channel(star: Star) -> DataFrame:
    """Return the average ticket per channel, with and without tax and shipping."""
    return aggregate_sales(star, "channel").select(
        "channel", "orders", average_ticket(), _net_ticket()
    )


def province_sales_ranking(star: Star) -> DataFrame:
    """Return orders, revenue and average ticket per shipping province, ordered by descending revenue."""
    province_sales = aggregate_sales(star, "province").select(
        "province", "orders", "revenue", average_ticket()
    )
    return province_sales.orderBy(desc("revenue"), "province")


def tax_breakdown(star: Star) -> DataFrame:
    """Break revenue down into net, tax and shipping: in total, by channel and by month.

    ``residual`` is the sum of the three components minus revenue. It is nonzero only if order amounts are inconsistent.
    """
    partial_sales = aggregate_partial_sales(star, "channel", "month").withColumn(
        "total", lit(star.settings.total_label)
    )
    return _aggregate_by_each_attribute(
        partial_sales, ["total", "channel", "month"], "level"
    ).select(
        "level",
        "member",
        "orders",
        "net_revenue",
        "tax",
        "shipping",
        "revenue",
        to_money_total(expr("net_revenue + tax + shipping - revenue")).alias(
            "residual"
        ),
        average_ticket(),
        _net_ticket(),
        percent("net_revenue", "revenue").alias("net_pct"),
        percent("tax", "revenue").alias("tax_pct"),
        percent("shipping", "revenue").alias("shipping_pct"),
    )


def revenue_share(star: Star) -> DataFrame:
    """Return the revenue share and rank of each channel, province and day type within its dimension."""
    partial_sales = aggregate_partial_sales(star, "channel", "province", "is_weekend")
    partial_sales = partial_sales.withColumn(
        "day_type", expr("IF(is_weekend, 'weekend', 'weekday')")
    )
    dimension_window = Window.partitionBy("dimension")
    return _aggregate_by_each_attribute(
        partial_sales, ["channel", "province", "day_type"], "dimension"
    ).select(
        "dimension",
        "member",
        "orders",
        "revenue",
        percent("revenue", F.sum("revenue").over(dimension_window)).alias("share_pct"),
        rank()
        .over(dimension_window.orderBy(desc("revenue")))
        .cast("bigint")
        .alias("rank"),
    )


def revenue_growth(star: Star) -> DataFrame:
    """Return monthly revenue with year-over-year and month-over-month growth, per channel and overall.

    The 'YTD' period covers the latest year's months and is compared with the same months of the prior year.
    """
    settings = star.settings
    zero_revenue_grid = explode_combinations(
        star.dimension(CHANNEL).selectExpr("name AS channel", "0 AS revenue"),
        {"month": settings.months},
    )
    partial_sales = union_all(
        [aggregate_partial_sales(star, "month", "channel"), zero_revenue_grid]
    )
    monthly_revenue = with_totals(
        partial_sales,
        cube("channel", within=["month"]),
        settings.total_label,
        *sums("revenue"),
    )

    channel_window = Window.partitionBy("channel").orderBy("month")
    with_lags = monthly_revenue.withColumns(
        {
            "year_ago": lag("revenue", 12).over(channel_window),
            "month_ago": lag("revenue").over(channel_window),
        }
    )
    ytd_label = when(col("month").startswith(str(settings.last_day.year)), YEAR_TO_DATE)
    with_periods = with_lags.withColumn(
        "period", explode(array_compact(array("month", ytd_label)))
    )
    totals = with_periods.groupBy("channel", "period").agg(
        to_money_total(F.sum("revenue")).alias("revenue"),
        to_money_total(when(count("year_ago") == count("*"), F.sum("year_ago"))).alias(
            "prior_year_revenue"
        ),
        to_money_total(
            F.max(when(col("period") != YEAR_TO_DATE, col("month_ago")))
        ).alias("month_ago"),
    )
    growth_rates = {
        "yoy_pct": _revenue_change_pct("prior_year_revenue"),
        "mom_pct": _revenue_change_pct("month_ago"),
    }
    return totals.withColumns(growth_rates).drop("month_ago")


def peak_months(star: Star) -> DataFrame:
    """Compare the peak month for revenue and for active users with the monthly mean. Ties go to the earliest month."""
    users = users_with_totals(
        aggregate_partial_visits(star, "month"),
        [],
        star.settings.total_label,
        within=["month"],
    )
    measure_dfs = {"revenue": aggregate_sales(star, "month"), "active_users": users}
    monthly_values = union_all(
        df.select(
            lit(name).alias("measure"), "month", to_money_total(name).alias("value")
        )
        for name, df in measure_dfs.items()
    )
    peaks = monthly_values.groupBy("measure").agg(
        expr("min(struct(-value, month)).month AS peak_month"),
        F.max("value").cast("double").alias("peak_value"),
        ratio(F.sum("value"), count("*")).alias("monthly_mean"),
    )
    return peaks.withColumn("peak_ratio", ratio("peak_value", "monthly_mean"))


def _aggregate_by_each_attribute(
    partial_sales: DataFrame, attributes: list[str], attribute_col: str
) -> DataFrame:
    """Aggregate sales by each attribute separately, with its name in ``attribute_col`` and its value in ``member``."""
    return (
        partial_sales.unpivot(["orders", *AMOUNTS], attributes, attribute_col, "member")
        .groupBy(attribute_col, "member")
        .agg(*sales_total_aggregates())
    )


def _net_ticket() -> Column:
    return ratio("net_revenue", "orders").alias("net_ticket")


def _revenue_change_pct(baseline_col: str) -> Column:
    return percent(col("revenue") - col(baseline_col), baseline_col)
