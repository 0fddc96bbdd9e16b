"""Incremental load job: apply a delivery so the warehouse matches a full rebuild, except for surrogate keys."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import key_month
from tillhouse.functions.measures import zero_if_null
from tillhouse.incremental.dimensions import MemberChanges, merge_dimension
from tillhouse.incremental.facts import MergeResult, merge_fact, get_distinct_months
from tillhouse.incremental.marts import update_marts
from tillhouse.marts.reconcile import (
    COMPARED_MARTS,
    compute_mart_totals,
    assert_totals_match,
)
from tillhouse.marts.store import (
    FILTER_DIMENSIONS,
    SUBJECTS,
    Subject,
    has_mart,
    store_marts,
)
from tillhouse.operators.counting import (
    filter_in_bitmap,
    materialize_id_bitmap,
    with_membership,
)
from tillhouse.operators.differences import table_diff
from tillhouse.operators.grids import union_all
from tillhouse.plans.refresh import table_sizes
from tillhouse.session import (
    map_concurrently,
    materialize,
    materialize_and_observe,
    run_concurrently,
)
from tillhouse.settings import Settings
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.ingest import AMENDED, warehouse_extracts
from tillhouse.sources.normalized import EXTRACT_NAMES
from tillhouse.sources.schemas import CHANNEL_TABLE, ExtractError
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import model
from tillhouse.star.model import FACTS, Dimension, Fact
from tillhouse.star.reconcile import compute_control_totals, require_reconciled
from tillhouse.star.views import StoredStar, open_star

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpdateResult:
    """The warehouse snapshot ``before`` an update, the updated ``star``, and the merge result for each fact."""

    before: Warehouse
    star: StoredStar
    merges: Mapping[Fact, MergeResult]

    def summary(self) -> DataFrame:
        """Return row and reject counts per table, with ``rows_added`` and ``rows_removed``. Updates count in both."""
        after = self.star.warehouse
        fact_changes = {
            f"star/{fact.name}": result.changes for fact, result in self.merges.items()
        }

        def diff_partitions(name: str) -> DataFrame:
            partitions = after.parts_changed_since(self.before, name)
            return table_diff(
                self.before.read(name, partitions), after.read(name, partitions)
            )

        def get_changes(name: str) -> DataFrame:
            diff = fact_changes[name] if name in fact_changes else diff_partitions(name)
            return diff.select(lit(name.partition("/")[2]).alias("table_name"), "side")

        changes = union_all(
            get_changes(name) for name in after if name.startswith(("star/", "mart/"))
        )
        counts = changes.groupBy("table_name").pivot("side", ["new", "old"]).count()
        sizes = table_sizes(after)
        return sizes.join(counts, "table_name", "left").select(
            *sizes.columns,
            zero_if_null("new").alias("rows_added"),
            zero_if_null("old").alias("rows_removed"),
        )


def apply_delivery(
    spark: SparkSession,
    root: str,
    delivery: Mapping[str, DataFrame],
    settings: Settings | None = None,
) -> UpdateResult:
    """Update every table of the warehouse at ``root`` from ``delivery``, which maps tables to new or changed rows.

    The delivery must use the source layout (twelve or thirteen tables) the warehouse was built from. ``settings``
    may extend the date range. Delivered rows and their dependents are revalidated, so rejected rows may now load and
    loaded rows may be removed. Only the changed months of facts, marts and exports are recomputed. Results are
    validated and then published atomically. Applying a delivery is idempotent.
    """
    before = Warehouse(spark, root)
    star = open_star(spark, root)
    warehouse = star.warehouse
    previous_extracts = warehouse_extracts(before)
    warehouse.settings = star.settings = settings = settings or before.settings
    _validate_layout(delivery, previous_extracts)
    if not settings.extends(before.settings):
        raise ExtractError(
            "settings: a shorter period or another total label needs a refresh"
        )

    # Order validation depends on payments, so keep them even if the warehouse has no payment fact.
    unused = {fact.source for fact in FACTS if fact not in star.facts} - {"payment"}
    amendments = _record_amendments(
        warehouse,
        previous_extracts,
        {table: rows for table, rows in delivery.items() if table not in unused},
    )
    run = _UpdateRun(
        star, previous_extracts, warehouse_extracts(warehouse), amendments, {}
    )
    run.members.update(
        zip(
            star.dimensions,
            map_concurrently(spark, run.merge_dimension, star.dimensions),
        )
    )

    merges, affected = {}, {}

    def merge_with_dependents(fact: Fact) -> None:
        affected[fact.source] = materialize(run.affected_rows(fact, merges))
        merges[fact] = merge_fact(
            fact, run.current.replacing({fact.source: affected[fact.source]}), star
        )
        child_facts = [
            other
            for other in star.facts
            if other.belongs_to_order and fact is model.ORDERS
        ]
        subjects = [subject for subject in SUBJECTS if subject.fact is fact]
        run_concurrently(
            spark,
            *(partial(merge_with_dependents, child) for child in child_facts),
            *(partial(run.update_marts, subject, merges[fact]) for subject in subjects),
        )

    map_concurrently(
        spark,
        merge_with_dependents,
        [fact for fact in star.facts if not fact.belongs_to_order],
    )
    filter_marts = [mart for mart in FILTER_DIMENSIONS if has_mart(warehouse, mart)]
    stale_filter_marts = [
        mart for mart in filter_marts if run.members.get(FILTER_DIMENSIONS[mart])
    ]
    run_concurrently(
        spark,
        partial(store_marts, star, warehouse, stale_filter_marts, export=True),
        partial(_reconcile, star, run.current.replacing(affected)),
        *(
            partial(_update_export, before, warehouse, name)
            for name in warehouse.tables("star")
        ),
    )
    if amendments or settings != before.settings:
        warehouse.publish()
        log.info("Published release %d of %s", warehouse.release, root)
    return UpdateResult(before, star, merges)


def _validate_layout(
    delivery: Mapping[str, DataFrame], previous_extracts: Extracts
) -> None:
    for table, rows in delivery.items():
        if table not in previous_extracts.layout:
            raise ExtractError(f"{table}: the warehouse was built from no such table")
        if missing := [
            name for name in previous_extracts.layout[table] if name not in rows.columns
        ]:
            raise ExtractError(f"{table}: missing column {', '.join(missing)}")


def _record_amendments(
    warehouse: Warehouse, previous_extracts: Extracts, delivery: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Upsert new or changed delivered rows into the amendment tables and return them keyed by extract name."""

    def upsert_amendments(table: str) -> DataFrame | None:
        key = next(iter(previous_extracts.layout[table]))
        name = f"{AMENDED}/{table}"
        existing = filter_in_bitmap(
            previous_extracts.delivered(table),
            key,
            materialize_id_bitmap(delivery[table], key),
        )
        changes, max_key = materialize_and_observe(
            delivery[table].select(*existing.columns).subtract(existing), F.max(key)
        )
        if max_key is None:
            return None
        prior_amendments = (
            [warehouse.read(name).join(changes, key, "left_anti")]
            if name in warehouse
            else []
        )
        warehouse.write(name, union_all([*prior_amendments, changes]))
        return changes

    amendments = zip(
        delivery, map_concurrently(warehouse.spark, upsert_amendments, delivery)
    )
    return {
        EXTRACT_NAMES.get(table, table): changes
        for table, changes in amendments
        if changes is not None
    }


@dataclass(frozen=True)
class _UpdateRun:
    star: StoredStar
    former: Extracts
    current: Extracts
    news: Mapping[str, DataFrame]
    members: dict[Dimension, MemberChanges]

    def merge_dimension(self, dimension: Dimension) -> MemberChanges:
        """Merge one dimension. For large extracts, read only the changed rows, as no others can affect it."""
        source = {
            model.CUSTOMER: "customer_account",
            model.PRODUCT: None if "product_category" in self.news else "product",
            model.TRAFFIC: "web_session",
            model.PAYMENT_METHOD: "payment",
        }.get(dimension)
        if source is None:
            return merge_dimension(dimension, self.current, self.star.warehouse)
        if source not in self.news:
            return MemberChanges()
        return merge_dimension(
            dimension,
            self.current.replacing({source: self.news[source]}),
            self.star.warehouse,
        )

    def affected_rows(
        self, fact: Fact, merges: Mapping[Fact, MergeResult]
    ) -> DataFrame:
        """Return the source rows whose validation result or fact row may have changed, using a single scan."""
        retry_reasons = ["outside_calendar"] * (
            self.current.settings != self.former.settings
        )
        retry_reasons += ["no_province"] * ("province" in self.news)
        affected_keys = [
            self.star.quarantine(fact)
            .filter(col("reason").isin(retry_reasons))
            .select(fact.key)
        ]
        if fact.source in self.news:
            affected_keys.append(self.news[fact.source].select(fact.key))
        if fact in (model.ORDERS, model.NPS_RESPONSES) and CHANNEL_TABLE in self.news:
            # Loaded rows store only the channel key. Rejects store its code and name, or reference a missing channel.
            channel_rejects = self.star.quarantine(fact).join(
                self.news[CHANNEL_TABLE], "channel_id", "left_semi"
            )
            affected_keys.append(channel_rejects.select(fact.key))
        if fact.belongs_to_order:
            affected_keys.append(merges[model.ORDERS].changes.select("order_id"))
        if fact is model.ORDERS and "payment" in self.news:
            old_payments = self.former.referenced(
                "payment", self.news["payment"].select("payment_id")
            )["payment"]
            affected_keys += [
                old_payments.select("order_id"),
                self.news["payment"].select("order_id"),
            ]
        if fact is model.ORDERS and "address" in self.news:
            affected_keys.append(
                self.news["address"].selectExpr("address_id AS shipping_address_id")
            )
        for dimension in (model.CUSTOMER, model.STORE, model.PRODUCT):
            if (
                added := self.members.get(dimension, MemberChanges()).added
            ) is not None:
                affected_keys.append(added.select(*dimension.natural_key))

        rows = source = self.current[fact.source]
        for column in source.columns:
            if column_keys := [
                keys for keys in affected_keys if keys.columns == [column]
            ]:
                id_bitmap = materialize_id_bitmap(union_all(column_keys), column)
                rows = with_membership(
                    rows, column, id_bitmap, f"_by_{column}", spread_nulls_by=fact.key
                )
        return rows.filter(" OR ".join(rows.columns[len(source.columns) :])).select(
            *source.columns
        )

    def update_marts(self, subject: Subject, result: MergeResult) -> None:
        """Refresh the merged months and, since marts denormalize names, every month that uses an updated member."""
        months = set(result.months)
        for dimension in subject.dimensions:
            if (
                changed := self.members.get(dimension, MemberChanges()).changed
            ) is not None:
                months.update(
                    get_distinct_months(
                        self.star.fact(subject.fact).join(
                            changed, dimension.key, "left_semi"
                        )
                    )
                )
        if months:
            update_marts(subject, self.star, sorted(months))


def _reconcile(star: StoredStar, affected: Extracts) -> None:
    require_reconciled(
        compute_control_totals(affected, star, star.facts, delivered_only=True)
    )
    if all(has_mart(star.warehouse, mart) for mart in COMPARED_MARTS):
        assert_totals_match(compute_mart_totals(star.warehouse))


def _update_export(before: Warehouse, warehouse: Warehouse, table: str) -> None:
    name, export = f"star/{table}", f"export/{table}"
    if export in warehouse and (
        partitions := warehouse.parts_changed_since(before, name)
    ):
        if table in (fact.name for fact in FACTS):
            warehouse.export_parts(
                export,
                warehouse.read(name, partitions),
                key_month("date_key"),
                partitions,
            )
        else:
            warehouse.export(export, warehouse.read(name))
