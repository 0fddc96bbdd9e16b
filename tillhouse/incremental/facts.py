"""Merge source rows into a fact table and its quarantine, reading and rewriting only the affected month partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from tillhouse.functions.dates import key_month
from tillhouse.operators.constraints import enforce_constraints
from tillhouse.operators.counting import (
    filter_in_bitmap,
    filter_not_in_bitmap,
    materialize_id_bitmap,
)
from tillhouse.operators.differences import table_diff
from tillhouse.operators.lookups import lookup
from tillhouse.session import map_concurrently, materialize, materialize_and_observe
from tillhouse.sources.extracts import Extracts
from tillhouse.star.load import find_fact_violations, validate_fact_rows
from tillhouse.star.model import ORDER_STATUS, ORDERS, Fact
from tillhouse.star.views import UNPARTITIONED, StoredStar


@dataclass(frozen=True)
class MergeResult:
    """The ``months`` a merge rewrote and the fact rows it removed (``side`` = 'old') or added (``side`` = 'new')."""

    fact: Fact
    months: list[str]
    changes: DataFrame


def merge_fact(fact: Fact, extracts: Extracts, star: StoredStar) -> MergeResult:
    """Revalidate source rows as a full load would, merge them and enforce constraints. The caller must publish.

    A row may be inserted, updated, moved to another month, or moved between the fact and its quarantine. Rows
    absent from the source are left unchanged. The dimensions must already be up to date.
    """
    if fact is ORDERS:
        orders = extracts[fact.source]
        extracts = extracts.referenced("address", orders.select("shipping_address_id"))
        extracts = extracts.referenced(
            "payment", orders.select("order_id"), by="order_id"
        )
    filtered_star = (
        star.of_orders(extracts[fact.source].select("order_id"))
        if fact.belongs_to_order
        else star
    )
    # Materialize so Spark knows the size. For small batches it broadcasts the ids and avoids shuffling other rows.
    validated = materialize(validate_fact_rows(fact, extracts, filtered_star))
    result, _ = map_concurrently(
        star.spark,
        lambda step: step(fact, validated, star),
        [_merge_loaded, _merge_rejected],
    )
    return result


def get_distinct_months(rows: DataFrame) -> list[str]:
    """Return the sorted distinct months of the given fact rows."""
    return sorted(
        month for (month,) in rows.select(key_month("date_key")).distinct().collect()
    )


def _merge_loaded(fact: Fact, judged: DataFrame, star: StoredStar) -> MergeResult:
    name = f"star/{fact.name}"
    id_bitmap = materialize_id_bitmap(judged, fact.key)
    stored_fact = star.as_stored(fact)
    # Scan only the id and date columns to find the months that hold the existing rows.
    existing = star.in_months(
        get_distinct_months(filter_in_bitmap(star.fact(fact), fact.key, id_bitmap))
    ).fact(fact)
    diff = table_diff(
        filter_in_bitmap(existing, fact.key, id_bitmap),
        stored_fact.conform(judged.filter("reason IS NULL")),
    )
    changes, months = materialize_and_observe(diff, collect_set(key_month("date_key")))
    if months:
        # A fact that was loaded unpartitioned is partitioned by month on its first merge.
        partitions = [*months, UNPARTITIONED]
        unchanged = filter_not_in_bitmap(
            star.warehouse.read(name, partitions),
            fact.key,
            materialize_id_bitmap(changes, fact.key),
        )
        upserts = stored_fact.conform(changes.filter("side = 'new'")).hint(
            "rebalance", "date_key"
        )
        # Rows already partitioned by month are copied file to file without a shuffle.
        needs_shuffle = UNPARTITIONED in star.warehouse.folders(name)
        star.warehouse.replace_parts(
            name,
            unchanged.unionByName(upserts),
            key_month("date_key"),
            partitions,
            gather=needs_shuffle,
        )
        enforce_constraints(
            [find_fact_violations(stored_fact, star.in_months(months).fact(fact), star)]
        )
    return MergeResult(fact, sorted(months), changes)


def _merge_rejected(fact: Fact, judged: DataFrame, star: StoredStar) -> None:
    quarantined = star.quarantine(fact)
    ids = judged.select(fact.key)
    rejected = judged.filter("reason IS NOT NULL").select(*quarantined.columns)
    if not table_diff(quarantined.join(ids, fact.key, "left_semi"), rejected).isEmpty():
        star.warehouse.write(
            f"quarantine/{fact.source}",
            quarantined.join(ids, fact.key, "left_anti").unionByName(rejected),
        )


def merge_orders(delivery: Extracts, star: StoredStar) -> MergeResult:
    """Merge orders into the order fact only, then publish. ``delivery`` must include their payments and addresses."""
    result = merge_fact(ORDERS, delivery, star)
    star.warehouse.publish()
    return result


def classify_merged_rows(result: MergeResult, star: StoredStar) -> DataFrame:
    """Every order or line before or after a merge, with its ``previous_status_key`` and its ``change``.

    That is 'inserted', 'updated', 'unchanged' or 'removed'. A removed row shows its former values.
    """
    key = result.fact.key
    current = star.fact(result.fact)
    old, new = (
        result.changes.filter(col("side") == side).drop("side")
        for side in ("old", "new")
    )
    unchanged = current.join(new, key, "left_anti").selectExpr(
        "*", "status_key", "'unchanged'"
    )
    removed = old.join(new, key, "left_anti").selectExpr("*", "status_key", "'removed'")
    upserts = new.join(
        old.selectExpr(key, "status_key AS previous_status_key"), key, "left"
    )
    upserts = upserts.withColumn(
        "change", expr("IF(previous_status_key IS NULL, 'inserted', 'updated')")
    )
    return upserts.union(unchanged).union(removed)


def merge_report(result: MergeResult, star: StoredStar) -> DataFrame:
    """Return :func:`classify_merged_rows` for orders, with status keys resolved to names."""
    statuses = star.dimension(ORDER_STATUS).selectExpr(
        "status_key", "status AS previous_status"
    )
    orders = star.describe(classify_merged_rows(result, star), "status")
    enriched = lookup(orders, statuses, {"previous_status_key": "status_key"})
    return enriched.select(
        "order_id",
        "date_key",
        "status",
        "is_sale",
        "total_amount",
        "previous_status",
        "change",
    )
