"""Refresh stored marts, reading only those months of a fact in which something changed."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from tillhouse.marts.sales import sales_daily
from tillhouse.marts.store import (
    GZIPPED_MARTS,
    PRODUCTS,
    SALES,
    NPS,
    USERS,
    Mart,
    Subject,
    export_sorted,
    has_mart,
)
from tillhouse.operators.differences import table_diff
from tillhouse.session import map_concurrently, materialize_and_observe
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.reconcile import ReconciliationError
from tillhouse.star.views import Star, StoredStar

MART_TABLE = f"mart/{sales_daily.__name__}"
# What each subject's summary must add up to: one of its columns, and the same figure as SQL over the fact.
CONTROL_TOTALS = {
    SALES: ("revenue", "IF(is_sale, total_amount, 0)"),
    PRODUCTS: ("item_revenue", "IF(is_sale, line_total, 0)"),
    USERS: ("sessions", "1"),
    NPS: ("responses", "1"),
}


def update_marts(subject: Subject, star: StoredStar, months: Sequence[str]) -> None:
    """Compute these months of a subject's stored marts anew, and their exports. The caller publishes.

    The cube's totals over all months follow from the stored summary, so no other month of the fact is read.
    """
    warehouse = star.warehouse
    name = subject.summary_table
    marts = [mart for mart in subject.marts if has_mart(warehouse, mart)]
    if not marts:
        return
    if name in warehouse:
        others = warehouse.read(name).filter(~col("month").isin(*months))
        summary = warehouse.write(
            name, others.unionByName(subject.summary(star.in_months(months)))
        )
    else:
        summary = warehouse.write(name, subject.summary(star))
    star = star.using({subject.summary: summary})

    def update(mart: Mart) -> None:
        stored = warehouse.read(f"mart/{mart.__name__}")
        month = (
            col("month")
            if "month" in stored.columns
            else F.left("period", lit(len("yyyy-MM")))
        )
        outdated = month.isin(*months, star.settings.total_label)
        current = (
            mart(star).filter(outdated)
            if mart is subject.cube
            else mart(star.in_months(months))
        )
        written = warehouse.write(
            f"mart/{mart.__name__}", stored.filter(~outdated).unionByName(current)
        )
        if f"export/{mart.__name__}" in warehouse:
            export_sorted(warehouse, mart.__name__, written, gzip=mart in GZIPPED_MARTS)

    map_concurrently(star.spark, update, marts)
    _check_control_totals(subject, star.in_months(months))


def _check_control_totals(subject: Subject, star: StoredStar) -> None:
    summed, counted = CONTROL_TOTALS[subject]
    in_summary = star.summary(subject.summary).selectExpr(f"{summed} AS gap")
    sides = in_summary.union(star.fact(subject.fact).selectExpr(f"-{counted}"))
    if gap := sides.agg(F.sum("gap")).first()[0]:
        raise ReconciliationError(
            f"The marts' {summed} differs from {subject.fact.name} by {gap}"
        )


def refresh_sales_daily(
    star: Star, warehouse: Warehouse, months: Collection[str] | None = None
) -> DataFrame:
    """Bring the mart in line with ``star``, publish it and return the rows that left or entered it, by ``side``.

    Pass the ``months`` that a merge touched to read no others. A repeated refresh finds nothing to change.
    """
    if MART_TABLE not in warehouse:
        first = warehouse.replace_parts(MART_TABLE, sales_daily(star), col("month"), [])
        warehouse.publish()
        return first.select(lit("new").alias("side"), "*")

    stored, current = warehouse.read(MART_TABLE), sales_daily(star)
    if months is not None:
        current = (
            sales_daily(star.in_months(months))
            if isinstance(star, StoredStar)
            else current
        )
        stored, current = (
            rows.filter(col("month").isin(*months)) for rows in (stored, current)
        )
    changes, changed_months = materialize_and_observe(
        table_diff(stored, current), collect_set("month")
    )
    if changed_months:
        # A part that isn't a month is the whole mart as a full refresh wrote it.
        parts = [
            *changed_months,
            *(set(warehouse.folders(MART_TABLE)) - set(star.settings.months)),
        ]
        left, entered = (
            changes.filter(col("side") == side).drop("side") for side in ("old", "new")
        )
        kept = warehouse.read(MART_TABLE, parts).join(
            left, ["date", "channel", "province"], "left_anti"
        )
        warehouse.replace_parts(
            MART_TABLE, kept.select(*stored.columns).union(entered), col("month"), parts
        )
        warehouse.publish()
    return changes
