"""Uniqueness, referential integrity and value domain checks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, expr, lit

from tillhouse import codes
from tillhouse.operators.counting import (
    filter_in_bitmap,
    find_missing_ids,
    count_occurrences,
)
from tillhouse.operators.grids import union_all
from tillhouse.operators.lookups import lookup
from tillhouse.quality.checks import RowRule, Rule, RuleSet, TableRule
from tillhouse.session import materialize
from tillhouse.settings import Settings
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.schemas import (
    CHANNEL_TABLE,
    EXTRACT_COLUMNS,
    ID,
    TEXT,
    get_primary_key,
)

BUSINESS_KEYS = {"customer_account": "email", "product": "sku", "province": "code"}
TABLES_WITH_CHANNEL = ("sales_order", "nps_response")

# Maps each parent table to the foreign key columns that reference it.
REFERENCES = {
    "province": ["address.province_id"],
    "address": [
        "store.address_id",
        "sales_order.billing_address_id",
        "sales_order.shipping_address_id",
    ],
    "product_category": ["product.category_id", "product_category.parent_id"],
    "customer_account": [
        "sales_order.customer_id",
        "web_session.customer_id",
        "nps_response.customer_id",
    ],
    "store": ["sales_order.store_id"],
    "sales_order": [
        "sales_order_item.order_id",
        "payment.order_id",
        "shipment.order_id",
    ],
    "product": ["sales_order_item.product_id"],
}


def _key_rules(settings: Settings) -> list[Rule]:
    """Build the uniqueness rules.

    Only the primary key rules count exact duplicate rows, since those rules detect overlapping extract pages.
    """
    return [
        *(
            TableRule(f"pk:{table}", _find_duplicate_primary_keys)
            for table in EXTRACT_COLUMNS
        ),
        *(
            TableRule(
                f"unique:{table}.{column}",
                partial(_find_duplicate_values, table, column),
            )
            for table, column in BUSINESS_KEYS.items()
        ),
        TableRule("one_line_per_product", _find_duplicate_order_products),
    ]


def _find_duplicate_primary_keys(extracts: Extracts) -> DataFrame:
    key_counts = count_occurrences(
        _union_primary_keys(extracts, EXTRACT_COLUMNS), "offender", ["owner"]
    )
    rule_name = lit([f"pk:{table}" for table in EXTRACT_COLUMNS])[col("owner")]
    return key_counts.filter("occurrences > 1 OR offender IS NULL").withColumn(
        "rule", rule_name
    )


def _union_primary_keys(extracts: Extracts, tables: Iterable[str]) -> DataFrame:
    """Union the primary keys of ``tables`` as ``offender``, with each table's index as ``owner``."""
    return union_all(
        extracts[table].selectExpr(
            f"{table_index} AS owner", f"{get_primary_key(table)} AS offender"
        )
        for table_index, table in enumerate(tables)
    )


def _find_duplicate_values(table: str, column: str, extracts: Extracts) -> DataFrame:
    """Find values shared by multiple primary keys. Nulls and empty strings are checked as a single value."""
    grouped = extracts[table].groupBy(expr(f"nullif({column}, '') AS offender"))
    return grouped.agg(
        count_distinct(get_primary_key(table)).alias("occurrences")
    ).filter("occurrences > 1")


def _find_duplicate_order_products(extracts: Extracts) -> DataFrame:
    grouped = extracts["sales_order_item"].groupBy("order_id", "product_id")
    duplicates = grouped.agg(
        count_distinct("order_item_id").alias("occurrences")
    ).filter("occurrences > 1")
    return duplicates.withColumn("offender", concat_ws(":", "order_id", "product_id"))


def _foreign_key_rules(settings: Settings) -> list[Rule]:
    return [
        TableRule(f"fk:{field}", _find_orphan_rows)
        for fields in REFERENCES.values()
        for field in fields
    ]


def _find_orphan_rows(extracts: Extracts) -> DataFrame:
    """Find the missing parent ids, then return the rows that reference them.

    Materializing the missing ids gives Spark their size. When the set is small, Spark broadcasts it and avoids
    shuffling valid rows.
    """
    fk_structs_by_table = defaultdict(list)
    for parent_index, fields in enumerate(REFERENCES.values()):
        for field in fields:
            table, column = field.split(".")
            fk_structs_by_table[table].append(
                f"struct('fk:{field}' AS rule, {parent_index} AS owner, {column} AS offender)"
            )
    references = union_all(
        extracts[table].selectExpr(
            f"{get_primary_key(table)} AS row_id",
            f"inline(array({', '.join(fk_structs)}))",
        )
        for table, fk_structs in fk_structs_by_table.items()
    )
    missing_ids = materialize(
        find_missing_ids(
            references, _union_primary_keys(extracts, REFERENCES), "offender", ["owner"]
        )
    )
    return filter_in_bitmap(references, "offender", missing_ids, ["owner"]).distinct()


def _domain_rules(settings: Settings) -> list[Rule]:
    """Build the value domain rules. Codes must be non-null and match exactly, including case and whitespace."""
    domains = {
        ("customer_account", "status"): codes.CUSTOMER_STATUSES,
        ("product", "status"): codes.PRODUCT_STATUSES,
        ("sales_order", "status"): codes.ORDER_STATUSES,
        ("sales_order", "channel"): codes.CHANNELS,
        ("sales_order", "currency_code"): [settings.currency],
        ("address", "country_code"): [settings.country],
        ("payment", "method"): codes.PAYMENT_METHODS,
        ("payment", "status"): codes.PAYMENT_STATUSES,
        ("shipment", "status"): codes.SHIPMENT_STATUSES,
        ("nps_response", "channel"): codes.CHANNELS,
    }
    return [
        *(
            _build_domain_rule(table, column, list(allowed))
            for (table, column), allowed in domains.items()
        ),
        RowRule(
            "score_range", "nps_response", ~col("score").between(*codes.SCORE_RANGE)
        ),
        RowRule("positive_quantity", "sales_order_item", "quantity <= 0"),
        RowRule(
            "ascii_email",
            "customer_account",
            "octet_length(email) > length(email)",
            shows={"offender": "email"},
        ),
    ]


def _build_domain_rule(table: str, column: str, allowed: list[str]) -> RowRule:
    is_violation = col(column).isNull() | ~col(column).isin(allowed)
    return RowRule(
        f"domain:{table}.{column}", table, is_violation, shows={"offender": column}
    )


def channel_table_rules() -> list[Rule]:
    """Build the rules that replace the channel domain rules when the extracts include a channel table."""

    def find_duplicate_ids(extracts: Extracts) -> DataFrame:
        return (
            extracts[CHANNEL_TABLE]
            .groupBy(col("channel_id").alias("offender"))
            .count()
            .filter("count > 1")
        )

    return [
        TableRule("pk:channel", find_duplicate_ids),
        TableRule(
            "unique:channel.code",
            partial(_find_duplicate_values, CHANNEL_TABLE, "code"),
        ),
        *(
            RowRule(
                f"fk:{table}.channel_id",
                table,
                "channel_name IS NULL",
                shows={"offender": "channel_id"},
            )
            for table in TABLES_WITH_CHANNEL
        ),
    ]


def _find_shared_addresses(extracts: Extracts) -> DataFrame:
    """Find non-store addresses used on orders of multiple customers. Null customer ids count as one customer."""
    address_expr = "explode(array(nullif(billing_address_id, shipping_address_id), shipping_address_id)) AS offender"
    order_addresses = (
        extracts["sales_order"]
        .selectExpr("order_id", "customer_id", address_expr)
        .filter("offender IS NOT NULL")
    )
    non_store_addresses = lookup(
        order_addresses,
        extracts["store"].select("address_id"),
        {"offender": "address_id"},
        "left_anti",
    )
    order_counts = non_store_addresses.groupBy("offender", "customer_id").agg(
        count_distinct("order_id").alias("orders")
    )
    address_usage = order_counts.groupBy("offender").agg(
        count("*").alias("customers"), F.sum("orders").alias("orders")
    )
    return address_usage.filter("customers > 1")


DUPLICATE_KEY_RULES = RuleSet({"offender": TEXT, "occurrences": "bigint"}, _key_rules)
FOREIGN_KEY_RULES = RuleSet({"row_id": ID, "offender": ID}, _foreign_key_rules)
VALUE_DOMAIN_RULES = RuleSet({"row_id": ID, "offender": TEXT}, _domain_rules)
SHARED_ADDRESS_RULES = RuleSet(
    {"offender": ID, "customers": "bigint", "orders": "bigint"},
    lambda settings: [TableRule("address_single_owner", _find_shared_addresses)],
)
