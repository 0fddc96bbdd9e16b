"""Load the star schema into a warehouse: dimensions, then facts, validating each table after it is written."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.dates import key_month
from tillhouse.operators.constraints import (
    ConstraintError,
    enforce_constraints,
    find_violations,
)
from tillhouse.operators.grids import union_all
from tillhouse.operators.lookups import lookup
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import Extracts, open_extracts
from tillhouse.sources.schemas import TEXT, to_ddl
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse
from tillhouse.star.dimensions import build_dimension
from tillhouse.star.facts import CONSTRAINT_REASONS
from tillhouse.star.model import (
    NPS_RESPONSES,
    CUSTOMER,
    DATE,
    DIMENSIONS,
    FACTS,
    ORDERS,
    SESSIONS,
    UNKNOWN_KEY,
    Dimension,
    Fact,
)
from tillhouse.star.views import UNPARTITIONED, StoredStar, build_fact_validation

REJECTED = "rejected"
# Source rows per task: enough to justify the task overhead, but few enough to deduplicate and sort in memory.
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 250_000
# The source event time column for each fact that is unrelated to orders.
EVENT_TIME_COLUMNS = {SESSIONS: "started_at", NPS_RESPONSES: "responded_at"}


def load_star(
    extracts: Extracts,
    warehouse: Warehouse,
    facts: Collection[Fact] = FACTS,
    dimensions: Collection[Dimension] = DIMENSIONS,
    *,
    strict: bool = False,
    by_month: bool = True,
) -> StoredStar:
    """Write all or part of the star schema, stopping at the first failed check. The caller must publish it.

    Facts get foreign keys only to the given ``dimensions``, and loading an order detail fact also loads the order
    fact. Rejected source rows are quarantined. In ``strict`` mode, a row that would violate a constraint fails the
    load instead. ``by_month`` partitions facts by month, which lets date filters skip files and merges rewrite
    only the affected partitions. It requires the date dimension.
    """
    order_details = [fact for fact in facts if fact.belongs_to_order]
    standalone = [fact for fact in facts if not fact.belongs_to_order]
    if order_details and ORDERS not in standalone:
        standalone.append(ORDERS)

    warehouse.settings = extracts.settings
    loader = _StarLoader(
        extracts,
        StoredStar(warehouse),
        dimensions,
        strict,
        by_month and DATE in dimensions,
    )
    written: Collection[Dimension | Fact] = ()
    for group in (dimensions, standalone, order_details, ()):
        # Validate each group while writing the next. This is safe because nothing is published until the end.
        run_concurrently(
            extracts.spark,
            *(partial(loader.write, table) for table in group),
            partial(loader.check, written),
        )
        written = group
    return loader.star


def load_scratch_star(
    spark: SparkSession,
    folder: str,
    facts: Collection[Fact],
    dimensions: Collection[Dimension],
) -> StoredStar:
    """Load, validate and publish the given tables in a new scratch warehouse, intended for a single full scan."""
    star = load_star(
        open_extracts(spark, folder),
        scratch_warehouse(spark),
        facts,
        dimensions,
        by_month=False,
    )
    star.warehouse.publish()
    return star


@dataclass(frozen=True)
class _StarLoader:
    extracts: Extracts
    star: StoredStar
    dimensions: Collection[Dimension]
    strict: bool
    by_month: bool

    def write(self, table: Dimension | Fact) -> None:
        if isinstance(table, Dimension):
            self.star.warehouse.write(
                f"star/{table.name}", build_dimension(table, self.extracts)
            )
        else:
            self._write_fact(table)

    def check(self, tables: Collection[Dimension | Fact]) -> None:
        enforce_constraints(
            (
                find_violations(table, self.star.dimension(table))
                if isinstance(table, Dimension)
                else find_fact_violations(
                    table.keyed_to(self.dimensions), self.star.fact(table), self.star
                )
            )
            for table in tables
        )

    def _write_fact(self, fact: Fact) -> None:
        """Write a fact and its quarantined rows as partitions in a single job, so the upstream joins run once."""
        warehouse = self.star.warehouse
        target = fact.keyed_to(self.dimensions)
        source_schema = self.extracts.layout[fact.source]
        rows = validate_fact_rows(
            fact, self.extracts, self.star, target, by_date=self.by_month
        )
        valid_partition = key_month("date_key") if self.by_month else UNPARTITIONED
        partition = when(col("reason").isNotNull(), REJECTED).otherwise(valid_partition)
        partitions = warehouse.write_parts(
            f"star/{fact.name}", rows, partition, gather=False, order_by=fact.key
        )

        rejected = (
            {REJECTED: partitions.pop(REJECTED)} if REJECTED in partitions else {}
        )
        quarantine = warehouse.register(
            f"quarantine/{fact.source}",
            to_ddl({**source_schema, "reason": TEXT}),
            rejected,
        )
        if self.strict:
            require_no_constraint_violations(fact, quarantine)
        warehouse.register(f"star/{fact.name}", to_ddl(target.columns), partitions)


def validate_fact_rows(
    fact: Fact,
    extracts: Extracts,
    star: StoredStar,
    target: Fact | None = None,
    *,
    by_date: bool = False,
) -> DataFrame:
    """Return deduplicated rows in the ``target`` schema. Rejected rows also have their source columns and a ``reason``.

    With ``by_date``, rows are range-partitioned by time. Duplicates share the same time and key, so the same
    shuffle also co-locates them for deduplication.
    """
    target, source = target or star.as_stored(fact), extracts[fact.source]
    source_only = [
        name for name in extracts.layout[fact.source] if name not in target.columns
    ]
    projection = [
        *target.columns,
        *(f"IF(reason IS NULL, NULL, {name}) AS {name}" for name in source_only),
        "reason",
    ]
    num_tasks = _task_count(source)

    def validate(tables: Mapping[str, DataFrame]) -> DataFrame:
        rows = build_fact_validation(fact, extracts.replacing(tables), star).judged()
        return target.conform(
            with_surrogate_keys(rows, target, star), *source_only, "reason"
        )

    def repartition(rows: DataFrame, time_column: str) -> DataFrame:
        return (
            rows.repartitionByRange(num_tasks, time_column, fact.key)
            if by_date
            else rows.repartition(num_tasks, fact.key)
        )

    if fact.belongs_to_order:
        return repartition(validate({}), "date_key").distinct().selectExpr(*projection)
    if fact is ORDERS:
        # Reuse the payment join's shuffle to deduplicate orders.
        orders, payments = (
            rows.repartition(num_tasks, fact.key)
            for rows in (source, extracts["payment"])
        )
        orders = validate(
            {fact.source: orders.distinct(), "payment": payments}
        ).selectExpr(*projection)
        return repartition(orders, "date_key") if by_date else orders
    if CUSTOMER.key in target.columns:
        # Spark can split a skewed key only at map task boundaries, so repartition a single-partition source first.
        if num_tasks > 1 and source.rdd.getNumPartitions() == 1:
            source = source.repartition(num_tasks)
        source = _with_customer_key(source, fact, star)
    return validate(
        {fact.source: repartition(source, EVENT_TIME_COLUMNS[fact]).distinct()}
    ).selectExpr(*projection)


def _with_customer_key(source: DataFrame, fact: Fact, star: StoredStar) -> DataFrame:
    """Add the customer surrogate key.

    The dimension may be too large to broadcast, so the join runs while rows are narrow and skips anonymous rows.
    """
    identified = lookup_key(
        source.filter("customer_id IS NOT NULL"),
        fact,
        CUSTOMER,
        star.dimension(CUSTOMER),
    )
    return identified.unionByName(
        source.filter("customer_id IS NULL").withColumn(CUSTOMER.key, lit(UNKNOWN_KEY))
    )


def _task_count(rows: DataFrame) -> int:
    """Return the task count: one per core, with fewer for small inputs and more for large ones."""
    row_count = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1, min(cores, row_count // MIN_TASK_ROWS), ceil(row_count / MAX_TASK_ROWS)
    )


def with_surrogate_keys(rows: DataFrame, fact: Fact, star: StoredStar) -> DataFrame:
    """Add any missing surrogate key columns to a fact's validated source rows."""
    existing_columns = set(rows.columns)
    for key, dimension in fact.parents.items():
        if key not in existing_columns:
            rows = lookup_key(rows, fact, dimension, star.dimension(dimension))
    return rows


def lookup_key(
    rows: DataFrame, fact: Fact, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Add a dimension's surrogate key. Unmatched rows get the unknown member's key, or null if there is none."""
    keys = members.select(dimension.key, *dimension.natural_key.values())
    if not dimension.unknown_member:
        return lookup(rows, keys, dimension.natural_key)
    joined = lookup(rows, keys, dimension.natural_key, spread_nulls_by=fact.key)
    return joined.withColumn(dimension.key, coalesce(dimension.key, lit(UNKNOWN_KEY)))


def find_fact_violations(fact: Fact, rows: DataFrame, star: StoredStar) -> DataFrame:
    """Return the constraint violations in ``rows``, checking foreign keys against the dimensions of ``star``."""
    parents = {
        key: star.dimension(dimension).selectExpr(f"{dimension.key} AS {key}")
        for key, dimension in fact.parents.items()
    }
    return find_violations(fact, rows, parents)


def require_no_constraint_violations(fact: Fact, quarantine: DataFrame) -> None:
    """Raise if any row was quarantined for a constraint violation."""
    violations = (
        quarantine.filter(col("reason").isin(*CONSTRAINT_REASONS))
        .groupBy("reason")
        .count()
    )
    if counts := sorted(violations.collect()):
        raise ConstraintError(
            f"{fact.name}: "
            + ", ".join(f"{count} rows {reason}" for reason, count in counts)
        )


def load_rejects(star: StoredStar) -> DataFrame:
    """Return each quarantined row's ``source_table``, ``row_id`` and ``reason``, flagging constraint violations."""
    rejects = union_all(
        star.quarantine(fact).selectExpr(
            f"'{fact.source}' AS source_table", f"{fact.key} AS row_id", "reason"
        )
        for fact in FACTS
    )
    return rejects.withColumn(
        "breaks_constraint", col("reason").isin(*CONSTRAINT_REASONS)
    )
