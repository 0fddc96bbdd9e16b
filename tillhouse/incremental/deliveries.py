"""Read an incremental delivery: the source rows that are new or changed since the warehouse was built."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from tillhouse.sources.extracts import has_table, read_table
from tillhouse.sources.normalized import EXTRACT_NAMES, STORED_NAMES
from tillhouse.sources.schemas import EXTRACT_COLUMNS, ID, TEXT, ExtractError

Layout = Mapping[str, Mapping[str, str]]

CHANGE_FEED_NAME = "later_delivery"
# Tables included in the change feed, across both source layouts, mapped to their nullable columns.
OPTIONAL_COLUMNS = {
    "product": ("category_id", "status"),
    "channel": (),
    "customer": ("email", "phone"),
    "customer_account": ("email", "phone"),
    "address": ("line2", "province_id", "postal_code", "country_code"),
    "sales_order": (
        "customer_id",
        "store_id",
        "billing_address_id",
        "shipping_address_id",
        "status",
        "currency_code",
    ),
    "sales_order_item": (),
    "payment": ("paid_at", "transaction_ref", "reversed_at"),
    "shipment": ("carrier", "tracking_number", "shipped_at", "delivered_at"),
    "web_session": ("customer_id", "ended_at", "source", "device"),
    "nps_response": ("customer_id", "comment"),
}


def feed_columns(layout: Layout) -> dict[str, str]:
    """Return the change feed schema: two metadata columns plus the union of its tables' columns."""
    schemas = (layout[table] for table in OPTIONAL_COLUMNS if table in layout)
    return {"change_id": ID, "table_name": TEXT} | {
        name: dtype for schema in schemas for name, dtype in schema.items()
    }


def read_delivery(
    spark: SparkSession, folder: str, layout: Layout = EXTRACT_COLUMNS
) -> dict[str, DataFrame]:
    """Read one row per key for each delivered table, from the change feed if present, else from per-table extracts."""
    if has_table(spark, folder, CHANGE_FEED_NAME):
        return get_latest_changes(
            read_table(
                spark,
                folder,
                CHANGE_FEED_NAME,
                feed_columns(layout),
                verify=True,
                parse_once=True,
            ),
            layout,
        )
    delivered = {
        table: read_table(
            spark, folder, table, columns, verify=True, parse_once=True
        ).distinct()
        for table, columns in layout.items()
        if has_table(spark, folder, table)
    }
    for table, alternate_name in (STORED_NAMES | EXTRACT_NAMES).items():
        if (
            table in layout
            and table not in delivered
            and has_table(spark, folder, alternate_name)
        ):
            raise ExtractError(
                f"{alternate_name}: the warehouse's layout calls this table {table}"
            )
    if not delivered:
        raise ExtractError(
            f"{CHANGE_FEED_NAME}: {folder} holds neither the change feed nor any extract"
        )
    return delivered


def get_latest_changes(
    feed: DataFrame, layout: Layout = EXTRACT_COLUMNS
) -> dict[str, DataFrame]:
    """Return the latest row per key by ``change_id``, skipping unknown tables and rows with a null required column."""

    def get_latest_rows(table: str) -> DataFrame:
        columns = list(layout[table])
        required = [name for name in columns if name not in OPTIONAL_COLUMNS[table]]
        versions = (
            feed.filter(col("table_name") == table)
            .dropna(subset=required)
            .groupBy(columns[0])
        )
        return versions.agg(max_by(struct(*columns), "change_id").alias("row")).select(
            "row.*"
        )

    return {
        table: get_latest_rows(table) for table in OPTIONAL_COLUMNS if table in layout
    }
