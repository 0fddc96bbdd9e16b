"""Dimension and fact table definitions for the star schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from tillhouse.codes import SCORE_RANGE
from tillhouse.operators.constraints import TableSpec
from tillhouse.sources.schemas import ID, MONEY, TEXT, TIME

UNKNOWN_KEY = -1


@dataclass(frozen=True, kw_only=True, eq=False)
class Dimension(TableSpec):
    """A dimension table definition. ``natural_key`` maps source join columns to dimension columns.

    If ``unknown_member`` is set, unmatched rows get its key instead of being rejected. A ``fixed_size``
    dimension doesn't grow with data volume.
    """

    natural_key: Mapping[str, str]
    unknown_member: Mapping[str, str] | None = None
    fixed_size: bool = False


@dataclass(frozen=True, kw_only=True, eq=False)
class Fact(TableSpec):
    """A fact table definition, with one row per valid row of the ``source`` extract."""

    source: str

    @property
    def parents(self) -> dict[str, Dimension]:
        """Map each foreign key to its dimension, including role-playing date keys such as ``paid_date_key``."""
        return {
            name: table
            for name in self.columns
            for table in DIMENSIONS
            if name.endswith(table.key)
        }

    @property
    def belongs_to_order(self) -> bool:
        """Whether rows require a loaded parent order and inherit their keys from it."""
        return "order_id" in self.columns and self.key != "order_id"

    def keyed_to(self, dimensions: Collection[Dimension]) -> Fact:
        """Return a copy of this fact with foreign keys to the given ``dimensions`` only."""
        dropped_keys = {
            key for key, parent in self.parents.items() if parent not in dimensions
        }
        return replace(
            self,
            columns={
                name: dtype
                for name, dtype in self.columns.items()
                if name not in dropped_keys
            },
        )


DATE = Dimension(
    name="dim_date",
    columns={
        "date_key": "int",
        "full_date": "date",
        "year": "smallint",
        "quarter": "smallint",
        "month": "smallint",
        "month_name": TEXT,
        "year_month": TEXT,
        "week_of_year": "smallint",
        "day": "smallint",
        "day_of_week": "smallint",
        "day_name": TEXT,
        "is_weekend": "boolean",
    },
    natural_key={"date_key": "date_key"},
)
CUSTOMER = Dimension(
    name="dim_customer",
    columns={
        "customer_key": "bigint",
        "customer_id": ID,
        "email": TEXT,
        "first_name": TEXT,
        "last_name": TEXT,
        "full_name": TEXT,
        "phone": TEXT,
        "status": TEXT,
        "status_name": TEXT,
        "created_at": TIME,
    },
    optional=("customer_id", "email", "first_name", "last_name", "phone", "created_at"),
    natural_key={"customer_id": "customer_id"},
    unknown_member={
        "full_name": "Unknown",
        "status": "N/A",
        "status_name": "Unknown / anonymous",
    },
)
PRODUCT = Dimension(
    name="dim_product",
    columns={
        "product_key": "bigint",
        "product_id": ID,
        "sku": TEXT,
        "name": TEXT,
        "category": TEXT,
        "family": TEXT,
        "list_price": MONEY,
    },
    optional=("category", "family"),
    natural_key={"product_id": "product_id"},
)
STORE = Dimension(
    name="dim_store",
    columns={
        "store_key": "int",
        "store_id": ID,
        "name": TEXT,
        "city": TEXT,
        "province_name": TEXT,
    },
    optional=("store_id", "city", "province_name"),
    natural_key={"store_id": "store_id"},
    unknown_member={"name": "Online (no store)"},
    fixed_size=True,
)
TRAFFIC = Dimension(
    name="dim_traffic",
    columns={"traffic_key": "int", "source": TEXT, "source_name": TEXT, "device": TEXT},
    natural_key={"traffic_source": "source", "traffic_device": "device"},
)
CHANNEL = Dimension(
    name="dim_channel",
    columns={"channel_key": "int", "channel_id": ID, "code": TEXT, "name": TEXT},
    natural_key={"channel_id": "channel_id"},
    fixed_size=True,
)
PROVINCE = Dimension(
    name="dim_province",
    columns={"province_key": "int", "province_id": ID, "name": TEXT, "code": TEXT},
    optional=("code",),
    natural_key={"province_id": "province_id"},
    fixed_size=True,
)
PAYMENT_METHOD = Dimension(
    name="dim_payment_method",
    columns={"payment_method_key": "int", "method": TEXT, "method_name": TEXT},
    natural_key={"method": "method"},
)
ORDER_STATUS = Dimension(
    name="dim_order_status",
    columns={
        "status_key": "int",
        "status": TEXT,
        "description": TEXT,
        "is_sale": "boolean",
    },
    natural_key={"status": "status"},
)
DIMENSIONS = (
    DATE,
    CUSTOMER,
    PRODUCT,
    STORE,
    TRAFFIC,
    CHANNEL,
    PROVINCE,
    PAYMENT_METHOD,
    ORDER_STATUS,
)

ORDERS = Fact(
    name="fact_sales_order",
    source="sales_order",
    columns={
        "order_id": ID,
        "date_key": "int",
        "customer_key": "bigint",
        "channel_key": "int",
        "store_key": "int",
        "province_key": "int",
        "payment_method_key": "int",
        "status_key": "int",
        "order_timestamp": TIME,
        "is_sale": "boolean",
        "subtotal": MONEY,
        "tax_amount": MONEY,
        "shipping_fee": MONEY,
        "total_amount": MONEY,
    },
)
ITEMS = Fact(
    name="fact_sales_item",
    source="sales_order_item",
    columns={
        "order_item_id": ID,
        "order_id": ID,
        "date_key": "int",
        "customer_key": "bigint",
        "channel_key": "int",
        "store_key": "int",
        "province_key": "int",
        "product_key": "bigint",
        "status_key": "int",
        "is_sale": "boolean",
        "quantity": "int",
        "unit_price": MONEY,
        "discount_amount": MONEY,
        "line_total": MONEY,
    },
    out_of_range={"quantity": "<= 0"},
)
PAYMENTS = Fact(
    name="fact_payment",
    source="payment",
    columns={
        "payment_id": ID,
        "order_id": ID,
        "date_key": "int",
        "paid_date_key": "int",
        "channel_key": "int",
        "payment_method_key": "int",
        "status": TEXT,
        "amount": MONEY,
        "paid_at": TIME,
        "transaction_ref": TEXT,
    },
    optional=("paid_date_key", "paid_at", "transaction_ref"),
)
SHIPMENTS = Fact(
    name="fact_shipment",
    source="shipment",
    columns={
        "shipment_id": ID,
        "order_id": ID,
        "date_key": "int",
        "shipped_date_key": "int",
        "delivered_date_key": "int",
        "channel_key": "int",
        "store_key": "int",
        "province_key": "int",
        "carrier": TEXT,
        "tracking_number": TEXT,
        "status": TEXT,
        "shipped_at": TIME,
        "delivered_at": TIME,
        "delivery_days": "double",
    },
    optional=(
        "shipped_date_key",
        "delivered_date_key",
        "carrier",
        "tracking_number",
        "shipped_at",
        "delivered_at",
        "delivery_days",
    ),
)
SESSIONS = Fact(
    name="fact_web_session",
    source="web_session",
    columns={
        "session_id": ID,
        "date_key": "int",
        "customer_key": "bigint",
        "traffic_key": "int",
        "active_user_key": TEXT,
        "is_logged_in": "boolean",
        "started_at": TIME,
        "ended_at": TIME,
        "duration_seconds": "bigint",
    },
    optional=("ended_at", "duration_seconds"),
)
NPS_RESPONSES = Fact(
    name="fact_nps",
    source="nps_response",
    columns={
        "nps_id": ID,
        "date_key": "int",
        "customer_key": "bigint",
        "channel_key": "int",
        "score": "smallint",
        "nps_category": TEXT,
        "comment": TEXT,
        "responded_at": TIME,
    },
    optional=("comment",),
    out_of_range={"score": "NOT BETWEEN {} AND {}".format(*SCORE_RANGE)},
)
FACTS = (ORDERS, ITEMS, PAYMENTS, SHIPMENTS, SESSIONS, NPS_RESPONSES)
