"""Joins between extracts: an order's payment, shipment and destination, and a store's location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.lookups import lookup
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.schemas import EXTRACT_COLUMNS, get_primary_key


def get_first_per_order(extracts: Extracts, table: str) -> DataFrame:
    """Return the 'payment' or 'shipment' row with the lowest ID for each ``order_id``.

    ``status`` is renamed to ``payment_status`` or ``shipment_status``, and ``several_payments`` or
    ``several_shipments`` flags orders with more than one. Duplicates don't affect the result, so no deduplication
    is needed.
    """
    if f"first_{table}" in extracts.kept:
        return extracts.kept[f"first_{table}"]
    key = get_primary_key(table)
    value_columns = (
        name for name in EXTRACT_COLUMNS[table] if name not in (key, "order_id")
    )
    first_df = (
        extracts[table]
        .groupBy("order_id")
        .agg(
            expr(f"min({key}) AS {key}"),
            expr(f"min({key}) < max({key}) AS several_{table}s"),
            *(expr(f"min_by({name}, {key}) AS {name}") for name in value_columns),
        )
    )
    return first_df.withColumnRenamed("status", f"{table}_status")


def with_first_per_order(
    orders: DataFrame, extracts: Extracts, table: str, how: str = "left"
) -> DataFrame:
    """Join :func:`get_first_per_order` to deduplicated orders. Both sides are already grouped by the join key."""
    return orders.join(get_first_per_order(extracts, table), "order_id", how)


def with_last_order(customers: DataFrame, extracts: Extracts) -> DataFrame:
    """Add ``last_order_at`` to deduplicated accounts: the timestamp of their latest order of any kind, or null."""
    last_orders = (
        extracts["sales_order"]
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_at"))
    )
    return customers.join(last_orders, "customer_id", "left")


def with_destination(orders: DataFrame, extracts: Extracts) -> DataFrame:
    """Add the ``city`` and ``address_created_at`` of each order's shipping address, and its province's columns.

    The province's name and code are renamed to ``province`` and ``province_code``. ``province`` is null if and only
    if the address or its province is null or unknown.
    """
    addresses = extracts.unique("address").selectExpr(
        "address_id", "city", "province_id", "created_at AS address_created_at"
    )
    provinces = extracts["province"].withColumnsRenamed(
        {"name": "province", "code": "province_code"}
    )
    return lookup(
        lookup(orders, addresses, {"shipping_address_id": "address_id"}),
        provinces,
        "province_id",
    )


def with_carry_out(orders: DataFrame, extracts: Extracts) -> DataFrame:
    """Add a ``carried_out`` flag, true when an order's shipping address is the address of its store."""
    stores = extracts["store"].selectExpr("store_id", "address_id AS _store_address_id")
    carried_out = expr("coalesce(shipping_address_id = _store_address_id, false)")
    return (
        lookup(orders, stores, "store_id")
        .withColumn("carried_out", carried_out)
        .drop("_store_address_id")
    )


def store_locations(extracts: Extracts) -> DataFrame:
    """Return every store with its ``city`` and, where known, its ``province_id`` and ``province`` name."""
    stores = extracts["store"].withColumnRenamed("address_id", "shipping_address_id")
    store_addresses = lookup(
        extracts["address"],
        extracts["store"].select("address_id"),
        "address_id",
        "left_semi",
    )
    stores_with_location = with_destination(
        stores, extracts.replacing({"address": store_addresses})
    )
    return stores_with_location.selectExpr(
        "store_id",
        "name",
        "city",
        "province",
        "IF(province IS NULL, NULL, province_id) AS province_id",
    )
