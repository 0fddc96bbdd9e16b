"""Source-to-target reconciliation and integrity checks for the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from tillhouse.functions.dates import day_of
from tillhouse.functions.measures import (
    exceeds_tolerance,
    to_money_total,
    zero_if_null,
    expected_order_total,
    sums,
)
from tillhouse.operators.counting import (
    COUNTERS_PER_ROW,
    count_distinct_ids,
    bitmap_bit_mask,
    bitmap_word_index,
)
from tillhouse.operators.grids import union_all
from tillhouse.sources.extracts import Extracts
from tillhouse.star.model import NPS_RESPONSES, FACTS, ITEMS, ORDERS, SESSIONS, Fact
from tillhouse.star.views import Star, StoredStar

CONTROL_AMOUNTS = {ORDERS: "total_amount", ITEMS: "line_total"}
CONTROL_TOTAL_COLUMNS = (
    "source_rows",
    "distinct_rows",
    "fact_rows",
    "rejected_rows",
    "source_amount",
    "distinct_amount",
    "fact_amount",
    "rejected_amount",
)


class ReconciliationError(ValueError):
    """Raised when a warehouse layer's totals don't match those of its upstream layer."""


def compute_control_totals(
    extracts: Extracts,
    star: StoredStar,
    facts: Sequence[Fact] = FACTS,
    *,
    delivered_only: bool = False,
) -> DataFrame:
    """Compute the raw, deduplicated, loaded and rejected row counts and control amounts per ``source_table``.

    Set ``delivered_only`` when the extracts are a subset of the stored data, to ignore stored rows outside it.
    """

    def target_totals(fact: Fact, rows: DataFrame, prefix: str) -> DataFrame:
        return _stored_totals(
            fact,
            (
                rows.join(extracts[fact.source], fact.key, "left_semi")
                if delivered_only
                else rows
            ),
            prefix,
        )

    partial_totals = union_all(
        totals.withColumn("source_table", lit(fact.source))
        for fact in facts
        for totals in (
            _source_totals(fact, extracts[fact.source]),
            target_totals(fact, star.fact(fact), "fact"),
            target_totals(fact, star.quarantine(fact), "rejected"),
        )
    )
    source_tables = star.spark.tvf.explode(lit([fact.source for fact in facts])).toDF(
        "source_table"
    )
    return (
        union_all([partial_totals, source_tables])
        .groupBy("source_table")
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in CONTROL_TOTAL_COLUMNS))
    )


def _source_totals(fact: Fact, source: DataFrame) -> DataFrame:
    """Compute partial counts and sums for a source, with and without duplicates."""
    row_count = count("*").alias("source_rows")
    if amount := CONTROL_AMOUNTS.get(fact):
        # Pack adjacent IDs into one row for the shuffle, with a slot for each ID's amount.
        slot = f"int(nvl({fact.key} & {COUNTERS_PER_ROW - 1}, 0))"
        distinct_sum = " + ".join(
            f"nvl(min(IF({slot} = {i}, {amount}, NULL)), 0)"
            for i in range(COUNTERS_PER_ROW)
        )
        return source.groupBy(expr(f"{fact.key} - {slot} AS _ids")).agg(
            row_count,
            expr(f"bit_count(bit_or(shiftleft(1, {slot}))) AS distinct_rows"),
            F.sum(amount).alias("source_amount"),
            expr(f"{distinct_sum} AS distinct_amount"),
        )
    distinct_count = bit_count(bit_or(bitmap_bit_mask(fact.key))).alias("distinct_rows")
    return source.groupBy(bitmap_word_index(fact.key).alias("_ids")).agg(
        row_count, distinct_count
    )


def _stored_totals(fact: Fact, rows: DataFrame, prefix: str) -> DataFrame:
    return rows.selectExpr(
        f"1 AS {prefix}_rows", f"{CONTROL_AMOUNTS.get(fact, 'NULL')} AS {prefix}_amount"
    )


def require_reconciled(control_totals: DataFrame) -> None:
    """Raise unless the deduplicated source counts and amounts exactly equal the loaded plus quarantined totals."""
    is_balanced = "distinct_rows = fact_rows + rejected_rows AND distinct_amount = fact_amount + rejected_amount"
    if mismatches := control_totals.filter(f"NOT ({is_balanced})").collect():
        raise ReconciliationError(
            f"Facts and quarantine don't add up to their sources: {mismatches}"
        )


def compare_source_to_star(extracts: Extracts, star: StoredStar) -> DataFrame:
    """Return the source and fact row counts for each table, and the difference between their control amounts."""
    has_amount = col("source_table").isin([fact.source for fact in CONTROL_AMOUNTS])
    amount_gap = when(
        has_amount, to_money_total(col("source_amount") - col("fact_amount"))
    )
    return compute_control_totals(extracts, star).select(
        "source_table",
        "source_rows",
        "distinct_rows",
        "fact_rows",
        amount_gap.alias("amount_gap"),
    )


def calendar_coverage(extracts: Extracts, calendar: DataFrame) -> DataFrame:
    """Add a daily ``source_orders`` count to the date dimension to reveal days missing from the extract."""
    orders = extracts["sales_order"].select(
        "order_id", day_of("order_date").alias("full_date")
    )
    counts = count_distinct_ids(
        orders, "order_id", ["full_date"], source_orders=lit(True)
    )
    joined = calendar.join(counts, "full_date", "left")
    return joined.select(
        *calendar.columns, zero_if_null("source_orders").alias("source_orders")
    )


def integrity_counts(star: Star) -> DataFrame:
    """Count loaded orders with mismatched amounts and fact rows that reference an unknown member."""
    tolerance = star.settings.money_tolerance
    line_totals = star.fact(ITEMS).groupBy("order_id").agg(*sums("line_total"))
    conditions: dict[str, Column] = {
        "subtotal_mismatch": exceeds_tolerance("subtotal", "line_total", tolerance),
        "total_mismatch": exceeds_tolerance(
            "total_amount", expected_order_total(), tolerance
        ),
        "orders_without_store": col("known_store_id").isNull(),
    }
    orders = star.describe(
        star.orders().join(line_totals, "order_id", "left"), "known_store_id"
    )
    order_counts = orders.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return union_all(
        [
            order_counts.unpivot([], list(conditions), "check_name", "row_count"),
            _count_unknown_customer_rows(star, SESSIONS, "sessions_without_customer"),
            _count_unknown_customer_rows(
                star, NPS_RESPONSES, "answers_without_customer"
            ),
        ]
    )


def _count_unknown_customer_rows(star: Star, fact: Fact, check_name: str) -> DataFrame:
    unknown = star.tally(fact, ["known_customer_id"], row_count=lit(True)).filter(
        "known_customer_id IS NULL"
    )
    return unknown.agg(
        lit(check_name).alias("check_name"),
        zero_if_null(F.sum("row_count")).alias("row_count"),
    )
