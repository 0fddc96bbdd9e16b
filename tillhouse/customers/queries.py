"""Entry points for running customer queries on a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.customers import linking, loyalty, profile
from tillhouse.sources.extracts import open_extracts
from tillhouse.star.views import open_live_star


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer with their sales, sessions and latest NPS score."""
    required_cols = (
        "order_id",
        "customer_id",
        "channel_code",
        "total_amount",
        "order_timestamp",
    )
    return profile.customer_profile(
        open_live_star(spark, folder).keeping_sales(*required_cols)
    )


def repeat_purchase_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the purchase frequency distribution and the repeat purchase rate."""
    return loyalty.purchase_frequency(open_live_star(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention for each first-purchase cohort."""
    return loyalty.cohort_retention(open_live_star(spark, folder))


def dormant_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers who have lapsed or never ordered."""
    return loyalty.dormant_customers(open_extracts(spark, folder))


def linked_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of accounts linked by shared emails or phone numbers."""
    return linking.linked_accounts(open_extracts(spark, folder))
