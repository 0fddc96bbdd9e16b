"""Schemas for the twelve extracts. Each table's first column is its primary key."""

from __future__ import annotations

from collections.abc import Mapping

ID = "bigint"
TEXT = "string"
MONEY = "decimal(12,2)"
TIME = "timestamp_ntz"

EXTRACT_COLUMNS: dict[str, dict[str, str]] = {
    "province": {
        "province_id": ID,
        "name": TEXT,
        "code": TEXT,
        "shipping_tariff": MONEY,
        "has_depot": "boolean",
        "hub_cities": TEXT,
    },
    "product_category": {"category_id": ID, "name": TEXT, "parent_id": ID},
    "store": {"store_id": ID, "name": TEXT, "address_id": ID},
    "product": {
        "product_id": ID,
        "sku": TEXT,
        "name": TEXT,
        "category_id": ID,
        "list_price": MONEY,
        "status": TEXT,
        "created_at": TIME,
    },
    "customer_account": {
        "customer_id": ID,
        "email": TEXT,
        "first_name": TEXT,
        "last_name": TEXT,
        "phone": TEXT,
        "status": TEXT,
        "created_at": TIME,
    },
    "address": {
        "address_id": ID,
        "line1": TEXT,
        "line2": TEXT,
        "city": TEXT,
        "province_id": ID,
        "postal_code": TEXT,
        "country_code": TEXT,
        "created_at": TIME,
    },
    "sales_order": {
        "order_id": ID,
        "customer_id": ID,
        "channel": TEXT,
        "store_id": ID,
        "order_date": TIME,
        "billing_address_id": ID,
        "shipping_address_id": ID,
        "status": TEXT,
        "currency_code": TEXT,
        "subtotal": MONEY,
        "tax_amount": MONEY,
        "shipping_fee": MONEY,
        "total_amount": MONEY,
    },
    "sales_order_item": {
        "order_item_id": ID,
        "order_id": ID,
        "product_id": ID,
        "quantity": "int",
        "unit_price": MONEY,
        "discount_amount": MONEY,
        "line_total": MONEY,
    },
    "payment": {
        "payment_id": ID,
        "order_id": ID,
        "method": TEXT,
        "status": TEXT,
        "amount": MONEY,
        "paid_at": TIME,
        "transaction_ref": TEXT,
        "reversed_at": TIME,
    },
    "shipment": {
        "shipment_id": ID,
        "order_id": ID,
        "carrier": TEXT,
        "tracking_number": TEXT,
        "status": TEXT,
        "shipped_at": TIME,
        "delivered_at": TIME,
    },
    "web_session": {
        "session_id": ID,
        "customer_id": ID,
        "started_at": TIME,
        "ended_at": TIME,
        "source": TEXT,
        "device": TEXT,
    },
    "nps_response": {
        "nps_id": ID,
        "customer_id": ID,
        "channel": TEXT,
        "score": "smallint",
        "comment": TEXT,
        "responded_at": TIME,
    },
}

# Optional thirteenth table, present only in some deliveries.
CHANNEL_TABLE = "channel"
CHANNEL_COLUMNS = {"channel_id": ID, "code": TEXT, "name": TEXT}


class ExtractError(ValueError):
    """Raised when an extract is missing or doesn't match its schema. The message names the table."""


def get_primary_key(table: str) -> str:
    """Return the name of an extract's primary key column."""
    return next(
        iter(CHANNEL_COLUMNS if table == CHANNEL_TABLE else EXTRACT_COLUMNS[table])
    )


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
