"""Entry points for reports on a folder of extracts. They apply the star schema's load rules without persisting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import (
    logistics,
    payments,
    products,
    revenue,
    satisfaction,
    traffic,
)
from tillhouse.sources.extracts import open_extracts
from tillhouse.star.views import open_live_star


def sales_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, revenue and average ticket for the whole period."""
    return revenue.sales_total(open_live_star(spark, folder))


def sales_by_month_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders and revenue per month and channel."""
    return revenue.sales_by_month_channel(open_live_star(spark, folder))


def ticket_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gross and net average ticket per channel."""
    return revenue.ticket_by_channel(open_live_star(spark, folder))


def province_sales_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank provinces by revenue, with orders and average ticket."""
    return revenue.province_sales_ranking(open_live_star(spark, folder))


def tax_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break revenue down into net, tax and shipping: in total, by channel and by month."""
    return revenue.tax_breakdown(open_live_star(spark, folder))


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return year-over-year and month-over-month revenue growth, per channel and overall."""
    return revenue.revenue_growth(open_live_star(spark, folder))


def revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of revenue by channel, by province and by day type."""
    return revenue.revenue_share(open_live_star(spark, folder))


def peak_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak month for revenue and for active users."""
    return revenue.peak_months(open_live_star(spark, folder))


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and amount of loaded orders per status."""
    return payments.orders_by_status(open_live_star(spark, folder))


def sales_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales count and revenue per payment method."""
    return payments.sales_by_payment_method(open_live_star(spark, folder))


def order_loss_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return cancellation, refund and failed payment rates by channel and method."""
    return payments.order_loss_rates(open_extracts(spark, folder))


def sales_vs_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile sales against collections and refunds per month and payment method."""
    return payments.sales_vs_collections(open_extracts(spark, folder))


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return all products with their category, family and list price."""
    return products.product_catalog(open_live_star(spark, folder))


def product_rank_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by item revenue in each month."""
    return products.product_rank_by_month(open_live_star(spark, folder))


def product_months_at_top(spark: SparkSession, folder: str) -> DataFrame:
    """Count the months in which each product ranked first."""
    return products.product_months_at_top(open_live_star(spark, folder))


def category_tree_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up item sales through the full category hierarchy."""
    return products.category_tree_sales(open_live_star(spark, folder))


def logged_in_users_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly active users, logged-in customers and sessions."""
    return traffic.logged_in_users_by_month(open_live_star(spark, folder))


def web_conversion_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly conversion rate, as online sales per hundred sessions."""
    return traffic.web_conversion_by_month(open_live_star(spark, folder))


def traffic_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of sessions by source and device."""
    return traffic.traffic_mix(open_live_star(spark, folder))


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact daily, 7-day and 28-day active user counts."""
    return traffic.rolling_active_users(open_live_star(spark, folder))


def nps_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response count and net promoter score per month."""
    return satisfaction.aggregate_nps(open_live_star(spark, folder), "month")


def nps_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response count and net promoter score per channel."""
    return satisfaction.aggregate_nps(open_live_star(spark, folder), "channel")


def delivery_vs_nps(spark: SparkSession, folder: str) -> DataFrame:
    """Compare delivery time with net promoter score per month and channel."""
    return satisfaction.delivery_vs_nps(open_live_star(spark, folder))


def delivery_time_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean days from dispatch to delivery per province."""
    return logistics.delivery_time_by_province(open_live_star(spark, folder))


def approx_delivery_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate p50, p90 and p99 delivery times per month and province."""
    return logistics.delivery_percentiles(open_live_star(spark, folder))


def daily_fulfilment_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count shipments awaiting dispatch and in transit at the end of each day, per province."""
    return logistics.daily_backlog(open_extracts(spark, folder))
