"""Entry points for data quality checks on a folder of extracts. Each returns violations, or no rows for valid data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import accounting, fulfilment, integrity, timing
from tillhouse.quality.scorecard import monthly_scorecard
from tillhouse.sources.extracts import open_extracts


def dq_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate primary keys, emails, SKUs and province codes, and duplicate products within an order."""
    return integrity.DUPLICATE_KEY_RULES.findings(open_extracts(spark, folder))


def dq_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows whose foreign keys have no matching parent row."""
    return integrity.FOREIGN_KEY_RULES.findings(open_extracts(spark, folder))


def dq_value_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid codes, out-of-range scores and quantities, and non-ASCII emails."""
    return integrity.VALUE_DOMAIN_RULES.findings(open_extracts(spark, folder))


def dq_shared_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer addresses that appear on orders of more than one customer."""
    return integrity.SHARED_ADDRESS_RULES.findings(open_extracts(spark, folder))


def dq_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find line items and orders whose prices, subtotal, tax or total don't reconcile."""
    return accounting.AMOUNT_RULES.findings(open_extracts(spark, folder))


def dq_store_and_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose store, address or shipping fee is inconsistent with their channel and the shipping rates."""
    return accounting.STORE_AND_SHIPPING_RULES.findings(open_extracts(spark, folder))


def dq_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders without exactly one payment, and payments with an invalid amount, method, timestamp or reference."""
    return accounting.PAYMENT_RULES.findings(open_extracts(spark, folder))


def dq_status_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with an invalid combination of order, payment and shipment statuses."""
    return fulfilment.STATUS_COMBINATION_RULES.findings(open_extracts(spark, folder))


def dq_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing and duplicate shipments, and those whose timestamps or tracking contradict their status."""
    return fulfilment.SHIPMENT_RULES.findings(open_extracts(spark, folder))


def dq_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Find post-snapshot timestamps, orders outside the period or store hours, and sessions with negative duration."""
    return timing.TIME_BOUND_RULES.findings(open_extracts(spark, folder))


def dq_customer_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Find activity that predates its customer or address, and deregistered customers with recent orders."""
    return timing.CUSTOMER_TIMELINE_RULES.findings(open_extracts(spark, folder))


def dq_orders_outside_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Find online orders placed outside all of their customer's web sessions."""
    return timing.ORDER_SESSION_RULES.findings(open_extracts(spark, folder))


def dq_survey_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Find NPS responses submitted before a survey was due for any of the customer's orders."""
    return timing.SURVEY_TIMING_RULES.findings(open_extracts(spark, folder))


def source_monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly orders, revenue, average ticket, users, NPS and top product directly from the extracts."""
    return monthly_scorecard(open_extracts(spark, folder))
