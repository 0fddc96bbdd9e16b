"""Repeat purchase and retention metrics. Sales with a null or unknown customer can't be attributed and are excluded."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, months_between, when

from tillhouse.functions.dates import month_of, to_timestamp_ntz
from tillhouse.functions.measures import to_money_total, percent
from tillhouse.operators.grids import fill_gaps
from tillhouse.session import materialize
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.relations import with_last_order
from tillhouse.star.views import Star


def purchase_frequency(star: Star) -> DataFrame:
    """Return the distribution of buyers by purchase count, with the overall repeat purchase rate."""
    per_buyer = _filter_known_customers(
        star.summarize(
            star.sales(), ["known_customer_id"], count("*").alias("purchases")
        )
    )
    counts = materialize(per_buyer.groupBy("purchases").agg(count("*").alias("buyers")))
    total_buyers = counts.agg(F.sum("buyers")).scalar()
    repeat_buyers = counts.agg(expr("sum(IF(purchases > 1, buyers, 0))")).scalar()
    return counts.withColumns(
        {
            "share_pct": percent("buyers", total_buyers),
            "repeat_rate_pct": percent(repeat_buyers, total_buyers),
        }
    )


def cohort_retention(star: Star) -> DataFrame:
    """Return monthly active buyers, revenue and retention for each cohort, defined by month of first purchase."""
    revenue = F.sum("total_amount").alias("revenue")
    monthly_sales = _filter_known_customers(
        star.summarize(star.sales(), ["known_customer_id", "month"], revenue)
    )
    with_month_date = monthly_sales.withColumn("month", col("month").cast("date"))
    with_cohort = with_month_date.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("known_customer_id"))
    )
    cohort_activity = with_cohort.groupBy(
        "cohort", _months_since_cohort(col("month")).alias("months_since")
    ).agg(count("*").alias("buyers"), to_money_total(F.sum("revenue")).alias("revenue"))
    with_cohort_size = cohort_activity.withColumn(
        "cohort_size", F.max("buyers").over(Window.partitionBy("cohort"))
    )
    max_month_offset = _months_since_cohort(lit(star.settings.last_day.replace(day=1)))
    return fill_gaps(
        with_cohort_size,
        ["cohort"],
        "months_since",
        max_month_offset,
        zero=["buyers", "revenue"],
    ).select(
        month_of("cohort").alias("cohort"),
        "months_since",
        "cohort_size",
        "buyers",
        "revenue",
        percent("buyers", "cohort_size").alias("retention_pct"),
    )


def dormant_customers(extracts: Extracts) -> DataFrame:
    """Return accounts past the 'lapsed' or 'never_ordered' inactivity threshold. Any order counts as activity."""
    settings = extracts.settings

    def is_older_than(time_col: str, days: int) -> Column:
        return col(time_col) < to_timestamp_ntz(
            settings.snapshot - timedelta(days=days)
        )

    never_ordered = col("last_order_at").isNull() & is_older_than(
        "created_at", settings.never_ordered_after_days
    )
    lapsed = is_older_than("last_order_at", settings.lapsed_after_days)
    reason = when(lapsed, "lapsed").when(never_ordered, "never_ordered")
    accounts = with_last_order(extracts.unique("customer_account"), extracts)
    return accounts.select(
        "customer_id", "status", "last_order_at", reason.alias("reason")
    ).filter("reason IS NOT NULL")


def _filter_known_customers(df: DataFrame) -> DataFrame:
    return df.filter("known_customer_id IS NOT NULL")


def _months_since_cohort(month: Column) -> Column:
    return months_between(month, "cohort").cast("int")
