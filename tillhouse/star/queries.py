"""Entry points for loading and auditing the star schema from a folder of extracts, using scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.grids import union_all
from tillhouse.operators.numbering import number_rows
from tillhouse.sources.extracts import open_extracts
from tillhouse.star import model, reconcile
from tillhouse.star.load import load_rejects, load_scratch_star
from tillhouse.star.model import Dimension, Fact

# The other dimensions never cause rejections, so audits of rejected rows don't need to load them.
VALIDATION_DIMENSIONS = (model.DATE, model.PRODUCT)
FIRST_CHRONOLOGICAL_ID = 11_000_000_000


def _load_dimension(
    spark: SparkSession, folder: str, dimension: Dimension
) -> DataFrame:
    return load_scratch_star(spark, folder, [], [dimension]).dimension(dimension)


def _load_fact(spark: SparkSession, folder: str, fact: Fact) -> DataFrame:
    return load_scratch_star(spark, folder, [fact], set(fact.parents.values())).fact(
        fact
    )


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer dimension, with consecutive surrogate keys and an unknown member."""
    return _load_dimension(spark, folder, model.CUSTOMER)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product dimension, with the category hierarchy flattened into category and family."""
    return _load_dimension(spark, folder, model.PRODUCT)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Load the date dimension and add the source order count for each day."""
    return reconcile.calendar_coverage(
        open_extracts(spark, folder), _load_dimension(spark, folder, model.DATE)
    )


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the store dimension, with an unknown member for orders that have no store."""
    return _load_dimension(spark, folder, model.STORE)


def dim_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Load the traffic dimension, with one row per distinct source and device pair in the sessions."""
    return _load_dimension(spark, folder, model.TRAFFIC)


def code_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Load and union the channel, province, payment method and order status dimensions."""
    projections = {
        model.PROVINCE: ["province_id", "code", "name"],
        model.CHANNEL: ["code", "name"],
        model.PAYMENT_METHOD: ["method AS code", "method_name AS name"],
        model.ORDER_STATUS: ["status AS code", "description AS name", "is_sale"],
    }
    star = load_scratch_star(spark, folder, [], projections)
    return union_all(
        star.dimension(table).selectExpr(
            f"'{table.name}' AS dimension", f"{table.key} AS member_key", *columns
        )
        for table, columns in projections.items()
    )


def chronological_session_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive session IDs ordered by start time. Source IDs are in arrival order."""
    sessions = (
        open_extracts(spark, folder)
        .unique("web_session")
        .select("session_id", "started_at")
    )
    return number_rows(
        sessions,
        ["started_at", "session_id"],
        "chronological_id",
        FIRST_CHRONOLOGICAL_ID,
    )


def fact_sales_order(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order fact, with its dimension keys, sale flag and amounts."""
    return _load_fact(spark, folder, model.ORDERS)


def fact_sales_item(spark: SparkSession, folder: str) -> DataFrame:
    """Load the line item fact, which inherits all dimension keys except the product key from the order fact."""
    return _load_fact(spark, folder, model.ITEMS)


def fact_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Load the payment fact, with order and settlement date keys."""
    return _load_fact(spark, folder, model.PAYMENTS)


def fact_shipment(spark: SparkSession, folder: str) -> DataFrame:
    """Load the shipment fact, with order, ship and delivery date keys and the days in transit."""
    return _load_fact(spark, folder, model.SHIPMENTS)


def fact_web_session(spark: SparkSession, folder: str) -> DataFrame:
    """Load the web session fact, with customer, traffic and active user keys."""
    return _load_fact(spark, folder, model.SESSIONS)


def fact_nps(spark: SparkSession, folder: str) -> DataFrame:
    """Load the NPS fact, with each response classified as promoter, passive or detractor."""
    return _load_fact(spark, folder, model.NPS_RESPONSES)


def star_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return every source row quarantined by the load, with its rejection reason."""
    return load_rejects(
        load_scratch_star(spark, folder, model.FACTS, VALIDATION_DIMENSIONS)
    )


def reconcile_source_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Compare row counts and amounts between each stored fact and its source."""
    star = load_scratch_star(spark, folder, model.FACTS, VALIDATION_DIMENSIONS)
    return reconcile.compare_source_to_star(open_extracts(spark, folder), star)


def star_integrity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count loaded orders with mismatched amounts and fact rows that reference an unknown member."""
    facts = model.ITEMS, model.SESSIONS, model.NPS_RESPONSES
    dimensions = *VALIDATION_DIMENSIONS, model.CUSTOMER, model.STORE
    return reconcile.integrity_counts(
        load_scratch_star(spark, folder, facts, dimensions)
    )
