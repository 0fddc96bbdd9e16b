"""Generate worst-case test extracts by deliberately corrupting synthetic rows."""

from __future__ import annotations

from datetime import timedelta
from random import Random

from tests.shop import Purchase, Shop, parse_timestamp
from tillhouse.codes import (
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    SHIPMENT_STATUSES,
    TRAFFIC_SOURCES,
)
from tillhouse.sources.extracts import DUPLICATE_FREE_TABLES

# Timestamps around period boundaries, cutoffs, opening hours and DST transitions, plus some years out of range.
EDGE_TIMES = [
    "1969-12-31 23:59:59",
    "2019-05-01 12:00:00",
    "2023-12-31 23:59:59",
    "2024-01-01 00:00:00",
    "2024-02-29 20:59:59",
    "2024-03-10 02:30:00",
    "2024-04-30 13:00:00",
    "2024-05-13 00:00:00",
    "2024-11-03 01:30:00",
    "2024-11-06 21:00:00",
    "2024-12-01 23:59:59",
    "2024-12-24 12:59:59",
    "2024-12-31 09:59:59",
    "2025-06-30 23:59:59",
    "2025-07-01 00:00:00",
    "2025-09-01 00:00:00",
    "2025-09-30 23:59:59",
    "2025-10-01 00:00:00",
    "2031-12-25 10:00:00",
]
TIMES = [None, *EDGE_TIMES]
AMOUNTS = [0, "0.01", "-50.05", "100.01", "44999.99", 45000, "9999999999.99"]
IDS = [None, None, 1, 2, 3, 0, -1, -70, 2**40]
TEXTS = [
    None,
    "",
    " ",
    'a "quoted", back\\slashed\r\nline\n',
    "ñandú 🙂",
    "\uffee",
    "007",
]
CHANNELS = ["ONLINE", "OFFLINE", "online", "PHONE"]

# Candidate replacements for valid values, by table and column.
DIRTY_VALUES = {
    "product": {"sku": ["SKU-1", ""], "category_id": IDS, "status": [None, "I", "a"]},
    "customer_account": {
        "email": [*TEXTS, "buyer1@example.com", " BUYER2@example.com "],
        "phone": ["555-0100", "(555) 0100", "555-0101", "none"],
        "status": ["I", "I", "X"],
        "created_at": EDGE_TIMES,
    },
    "address": {
        "line2": TEXTS,
        "city": ["PORT", "Bay ", ""],
        "province_id": IDS,
        "postal_code": ["0446", "1900"],
        "country_code": [None, "UY"],
        "created_at": EDGE_TIMES,
    },
    "sales_order": {
        **dict.fromkeys(
            ["customer_id", "store_id", "billing_address_id", "shipping_address_id"],
            IDS,
        ),
        **dict.fromkeys(
            ["subtotal", "tax_amount", "shipping_fee", "total_amount"], AMOUNTS
        ),
        "channel": CHANNELS,
        "order_date": EDGE_TIMES,
        "status": [None, "paid", *ORDER_STATUSES],
        "currency_code": [None, "USD"],
    },
    "sales_order_item": {
        **dict.fromkeys(["order_id", "product_id"], IDS[2:]),
        **dict.fromkeys(["unit_price", "discount_amount", "line_total"], AMOUNTS),
        "quantity": [0, -2, 1_000_000],
    },
    "payment": {
        "order_id": IDS[2:],
        "method": ["Card", "card", "", *PAYMENT_METHODS],
        "status": ["LOST", *PAYMENT_STATUSES],
        "amount": AMOUNTS,
        "paid_at": TIMES,
        "transaction_ref": TEXTS,
        "reversed_at": TIMES,
    },
    "shipment": {
        "order_id": IDS[2:],
        "tracking_number": TEXTS,
        "status": ["LOST", *SHIPMENT_STATUSES],
        "shipped_at": TIMES,
        "delivered_at": TIMES,
    },
    "web_session": {
        "customer_id": IDS,
        "started_at": EDGE_TIMES,
        "ended_at": [None] * 10 + TIMES,
        "source": [*TEXTS, "unknown", "Social ads", "ADS"],
        "device": [*TEXTS, "unknown", "tablet"],
    },
    "nps_response": {
        "customer_id": IDS,
        "channel": CHANNELS,
        "score": [-1, 11],
        "comment": TEXTS,
        "responded_at": EDGE_TIMES,
    },
}
CORRUPTION_RATE = 0.07


def build_dirty_shop(seed: int = 1, num_orders: int = 500) -> Shop:
    """Build a shop with nulls, orphaned keys, cycles, ties, boundary timestamps, customer skew and duplicates.

    In each table that allows duplicates, copies of a single row make up about a third of the rows.
    """
    rng, shop = Random(seed), Shop.opened()
    _add_master_data(shop, rng)
    for _ in range(num_orders):
        _add_activity(shop, rng)
    for table, rows in shop.tables.items():
        for row in rows:
            for column, values in DIRTY_VALUES.get(table, {}).items():
                if rng.random() < CORRUPTION_RATE:
                    row[column] = rng.choice(values)
        if table not in DUPLICATE_FREE_TABLES:
            rows += rng.sample(rows, len(rows) // 20) + [rng.choice(rows)] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
    return shop


def _add_master_data(shop: Shop, rng: Random) -> None:
    shop.add("province", name="North")
    shop.add("province", name="Nowhere", code="")
    for address_id in (
        None,
        99999,
        shop.add("address", province_id=2)["address_id"],
        1,
    ):
        shop.add("store", name="Branch", address_id=address_id)
    for parent_id in (2, 3, 4, 7, 8, 6, 8, 10, 99):
        shop.add(
            "product_category",
            name=rng.choice(["Drinkware", "Bags"]),
            parent_id=parent_id,
        )
    for i in range(30):
        attributes = {
            "category_id": rng.randint(1, 12),
            "list_price": rng.choice([100, 100, "33.35", 22500]),
        }
        shop.product(f"Item {i % 22}", **attributes)
    for _ in range(120):
        shop.customer()
    shop.customer(customer_id=-70)


def _add_activity(shop: Shop, rng: Random) -> None:
    def random_timestamp() -> str:
        in_period_ts = parse_timestamp("2024-01-01") + timedelta(
            seconds=rng.randrange(639 * 86400)
        )
        return rng.choice(EDGE_TIMES) if rng.random() < 0.15 else str(in_period_ts)

    def random_customer_id() -> int:
        return rng.choice([1, rng.randint(2, 100), rng.randint(2, 100)])

    sale_kwargs = {
        "product": rng.randint(1, 31),
        "quantity": rng.randint(1, 3),
        "customer_id": random_customer_id(),
    }
    if rng.random() < 0.3:
        sale = shop.store_sale(random_timestamp(), **sale_kwargs)
    else:
        sale = shop.web_sale(
            random_timestamp(),
            to=(rng.randint(1, 3), rng.choice(["Port", "Cape", "Hill"])),
            **sale_kwargs,
        )
        sale.shipment["delivered_at"] += timedelta(
            seconds=rng.randrange(-86400, 9 * 86400)
        )
    _assign_order_outcome(shop, sale, rng)
    shop.add(
        "nps_response",
        customer_id=random_customer_id(),
        score=rng.randint(0, 10),
        responded_at=random_timestamp(),
    )
    for customer_id in (None, random_customer_id()):
        start = parse_timestamp(random_timestamp())
        timestamps = {
            "started_at": start,
            "ended_at": start + timedelta(hours=rng.choice([0, 1, 30])),
        }
        shop.add(
            "web_session",
            customer_id=customer_id,
            source=rng.choice(list(TRAFFIC_SOURCES)),
            **timestamps,
        )


def _assign_order_outcome(shop: Shop, sale: Purchase, rng: Random) -> None:
    """Randomly apply a refund, cancellation, late payment or other edge case. Most orders stay fulfilled."""
    later_ts = sale.payment["paid_at"] + timedelta(days=rng.randint(0, 70))
    match rng.randrange(20):
        case 0 | 1:
            sale.order["status"] = "REFUNDED"
            sale.payment.update(status="REFUNDED", reversed_at=later_ts)
        case 2:
            sale.order["status"] = "CANCELLED"
            sale.payment.update(
                status="FAILED",
                paid_at=None,
                transaction_ref=None,
                reversed_at=later_ts,
            )
        case 3:
            sale.payment["paid_at"] = later_ts
        case 4:
            shop.again("payment", sale.payment, paid_at=None)
        case 5 | 6:
            shop.again(
                "sales_order_item",
                sale.line,
                product_id=rng.choice([sale.line["product_id"], 2]),
            )
        case 7 if sale.shipment:
            shop.again("shipment", sale.shipment, delivered_at=later_ts)
        case 8 if sale.shipment:
            sale.order["status"] = "PAID"
            sale.shipment.update(status="SHIPPED", delivered_at=None)
        case 9 if sale.shipment:
            sale.order.update(channel="OFFLINE", store_id=rng.randint(1, 5))
