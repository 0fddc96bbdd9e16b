"""Row-by-row test data builder for a small retailer's extracts. All names, emails and references are synthetic."""

from __future__ import annotations

import csv
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.normalized import NORMALIZED_COLUMNS, STORED_NAMES
from tillhouse.sources.schemas import (
    EXTRACT_COLUMNS,
    ID,
    MONEY,
    TEXT,
    TIME,
    to_ddl,
    get_primary_key,
)
from tillhouse.star.views import LiveStar

ARROW_TYPES = {
    ID: pa.int64(),
    TEXT: pa.string(),
    MONEY: pa.decimal128(12, 2),
    TIME: pa.timestamp("us"),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
}
LONG_AGO = "2023-01-01"
MONDAY_NOON = "2024-03-04 12:00:00"

NORTH, SOUTH = 1, 2
STORE = STORE_ADDRESS = CUSTOMER = PRODUCT = 1
TARIFFS = {NORTH: 1200, SOUTH: 1800}

DEFAULTS = {
    "province": {"shipping_tariff": 1000, "has_depot": False},
    "product": {
        "name": "Flask",
        "category_id": 2,
        "list_price": 100,
        "status": "A",
        "created_at": LONG_AGO,
    },
    "customer_account": {
        "first_name": "Sam",
        "last_name": "Sample",
        "status": "A",
        "created_at": LONG_AGO,
    },
    "address": {
        "line1": "1 Quay",
        "city": "Port",
        "province_id": NORTH,
        "country_code": "AR",
        "created_at": LONG_AGO,
    },
    "web_session": {"started_at": MONDAY_NOON, "source": "direct", "device": "mobile"},
    "nps_response": {
        "channel": "ONLINE",
        "score": 9,
        "responded_at": "2024-04-01 09:00:00",
    },
}


def parse_timestamp(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def to_money(amount: object) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)


@dataclass
class Purchase:
    """The rows for one order. Tests mutate them in place to create invalid data."""

    order: dict
    line: dict
    payment: dict
    shipment: dict | None = None
    session: dict | None = None

    @property
    def id(self) -> int:
        return self.order["order_id"]


class Shop:
    """The twelve source tables as lists of rows. Accepts ISO strings for timestamps and any number for money."""

    def __init__(self) -> None:
        self.tables: dict[str, list[dict]] = {table: [] for table in EXTRACT_COLUMNS}

    @classmethod
    def opened(cls) -> Shop:
        """Seed a shop with two provinces, a store, a product and a customer, so added orders pass validation."""
        shop = cls()
        shop.add(
            "province",
            name="North",
            code="N",
            shipping_tariff=TARIFFS[NORTH],
            has_depot=True,
            hub_cities="Port",
        )
        shop.add(
            "province",
            name="South",
            code="S",
            shipping_tariff=TARIFFS[SOUTH],
            hub_cities="Bay;Cape",
        )
        shop.add(
            "store", name="Harbour store", address_id=shop.add("address")["address_id"]
        )
        shop.add("product_category", name="Outdoor")
        shop.add("product_category", name="Drinkware", parent_id=1)
        shop.product("Flask")
        shop.customer()
        return shop

    def add(self, table: str, **values: object) -> dict:
        """Insert a row, auto-incrementing the primary key unless ``values`` provides one."""
        rows = self.tables[table]
        key = get_primary_key(table)
        next_id = max((row[key] for row in rows), default=0) + 1
        rows.append(
            dict.fromkeys(EXTRACT_COLUMNS[table])
            | DEFAULTS.get(table, {})
            | {key: next_id}
            | values
        )
        return rows[-1]

    def again(self, table: str, row: dict, **overrides: object) -> dict:
        """Insert a copy of a row with a new primary key."""
        return self.add(
            table,
            **{
                name: value
                for name, value in row.items()
                if name != get_primary_key(table)
            }
            | overrides,
        )

    def copy(self, table: str, row: dict, num_copies: int = 1) -> None:
        """Append exact duplicates of a row to simulate overlapping pages in a paginated extract."""
        self.tables[table] += [row] * num_copies

    def product(self, name: str, **values: object) -> int:
        sku = f"SKU-{len(self.tables['product'])}"
        return self.add("product", **{"name": name, "sku": sku} | values)["product_id"]

    def customer(self, **values: object) -> int:
        email = f"buyer{len(self.tables['customer_account'])}@example.com"
        return self.add("customer_account", **{"email": email} | values)["customer_id"]

    def store_sale(
        self,
        timestamp: str = MONDAY_NOON,
        *,
        product: int = PRODUCT,
        quantity: int = 1,
        **overrides,
    ) -> Purchase:
        """Add an in-store purchase, paid in cash and with no shipment."""
        order_fields = {
            "channel": "OFFLINE",
            "store_id": STORE,
            "shipping_address_id": STORE_ADDRESS,
        }
        return self._purchase(
            parse_timestamp(timestamp),
            product,
            quantity,
            0,
            order_fields | overrides,
            {"method": "CASH"},
        )

    def web_sale(
        self,
        timestamp: str = MONDAY_NOON,
        *,
        product: int = PRODUCT,
        quantity: int = 1,
        to=(NORTH, "Port"),
        **overrides,
    ) -> Purchase:
        """Add an online purchase with a web session, a card payment and a two-day shipment ``to`` a (province, city)."""
        ordered_at, (province, city) = parse_timestamp(timestamp), to
        address_id = self.add("address", province_id=province, city=city)["address_id"]
        order_fields = {
            "channel": "ONLINE",
            "billing_address_id": address_id,
            "shipping_address_id": address_id,
        }
        payment_fields = {"method": "CARD", "transaction_ref": "TEST-REF"}
        sale = self._purchase(
            ordered_at,
            product,
            quantity,
            TARIFFS.get(province, 0),
            order_fields | overrides,
            payment_fields,
        )
        sale.shipment = self.add(
            "shipment",
            order_id=sale.id,
            carrier="Test carrier",
            tracking_number="TEST-TRACK",
            status="DELIVERED",
            shipped_at=ordered_at + timedelta(hours=3),
            delivered_at=ordered_at + timedelta(days=2, hours=3),
        )
        session_times = {
            "started_at": ordered_at - timedelta(minutes=10),
            "ended_at": ordered_at + timedelta(minutes=10),
        }
        sale.session = self.add(
            "web_session", customer_id=sale.order["customer_id"], **session_times
        )
        return sale

    def _purchase(
        self,
        ordered_at: datetime,
        product: int,
        quantity: int,
        shipping_fee: int,
        order_fields: dict,
        payment_fields: dict,
    ) -> Purchase:
        price = next(
            to_money(row["list_price"])
            for row in self.tables["product"]
            if row["product_id"] == product
        )
        subtotal = price * quantity
        amounts = {
            "subtotal": subtotal,
            "tax_amount": to_money(subtotal * DEFAULT_SETTINGS.tax_rate),
            "shipping_fee": (
                0 if subtotal >= DEFAULT_SETTINGS.free_shipping_from else shipping_fee
            ),
        }
        defaults = {
            "customer_id": CUSTOMER,
            "order_date": ordered_at,
            "status": "FULFILLED",
            "currency_code": "ARS",
        }
        row = self.add(
            "sales_order",
            **defaults
            | amounts
            | {"total_amount": sum(amounts.values())}
            | order_fields,
        )
        line_fields = {
            "quantity": quantity,
            "unit_price": price,
            "discount_amount": 0,
            "line_total": subtotal,
        }
        settlement_fields = {
            "status": "PAID",
            "amount": row["total_amount"],
            "paid_at": ordered_at + timedelta(minutes=1),
        }
        return Purchase(
            row,
            self.add(
                "sales_order_item",
                order_id=row["order_id"],
                product_id=product,
                **line_fields,
            ),
            self.add(
                "payment",
                order_id=row["order_id"],
                **settlement_fields,
                **payment_fields,
            ),
        )

    def arrow(self, table: str, rows: list[dict] | None = None) -> pa.Table:
        """Convert a table, or the given rows of it, to an Arrow table with the declared schema."""
        rows = self.tables[table] if rows is None else rows
        return pa.table(
            {
                name: pa.array(
                    [_coerce_value(row[name], data_type) for row in rows],
                    ARROW_TYPES[data_type],
                )
                for name, data_type in EXTRACT_COLUMNS[table].items()
            }
        )

    def extracts(
        self, spark: SparkSession, settings: Settings = DEFAULT_SETTINGS
    ) -> Extracts:
        """Return an in-memory snapshot of the current tables."""
        tables = {table: self.arrow(table) for table in EXTRACT_COLUMNS}
        return Extracts(
            spark,
            lambda name: spark.createDataFrame(
                tables[name], to_ddl(EXTRACT_COLUMNS[name])
            ),
            settings,
        )

    def star(self, spark: SparkSession) -> LiveStar:
        return LiveStar(self.extracts(spark))

    def write(self, folder: Path) -> str:
        """Write each table to a Parquet file."""
        folder.mkdir(parents=True, exist_ok=True)
        for table in EXTRACT_COLUMNS:
            pq.write_table(self.arrow(table), folder / f"{table}.parquet")
        return str(folder)

    def write_csv(self, folder: Path, line_terminator: str = "\n") -> str:
        """Write each table to a CSV file."""
        folder.mkdir(parents=True, exist_ok=True)
        for table, columns in EXTRACT_COLUMNS.items():
            write_rows(
                folder / f"{table}.csv",
                columns,
                map(dict.values, self.arrow(table).to_pylist()),
                line_terminator,
            )
        return str(folder)

    def write_normalized(
        self, folder: Path, channels: list[tuple[int, str, str]]
    ) -> str:
        """Write the thirteen normalized tables to CSV files.

        A row's channel is either an id or a code, which resolves to the first channel id with that code.
        """
        folder.mkdir(parents=True, exist_ok=True)
        write_rows(folder / "channel.csv", NORMALIZED_COLUMNS["channel"], channels)
        id_by_code = {code: channel_id for channel_id, code, _ in reversed(channels)}
        for table, rows in self.tables.items():
            name = STORED_NAMES.get(table, table)
            columns = NORMALIZED_COLUMNS[name]
            rows = (
                row
                | {"channel_id": id_by_code.get(row.get("channel"), row.get("channel"))}
                for row in rows
            )
            values = (
                [
                    _coerce_value(row[column], data_type)
                    for column, data_type in columns.items()
                ]
                for row in rows
            )
            write_rows(folder / f"{name}.csv", columns, values)
        return str(folder)


def write_rows(
    path: Path,
    header: Iterable[str],
    rows: Iterable[Iterable],
    line_terminator: str = "\n",
) -> None:
    with path.open("w", newline="", encoding="utf-8") as stream:
        csv.writer(stream, lineterminator=line_terminator).writerows([header, *rows])


def _coerce_value(value: object, data_type: str) -> object:
    if data_type == TIME and isinstance(value, str):
        return parse_timestamp(value)
    return to_money(value) if data_type == MONEY and value is not None else value
