"""Star schema read interface for marts and reports: facts enriched with dimension attributes.

:class:`StoredStar` reads from a warehouse. :class:`LiveStar` computes the same facts from the extracts on demand,
for ad hoc queries that don't justify a warehouse load. Code written against :class:`Star` works with either.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from copy import copy
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from tillhouse import codes
from tillhouse.functions.dates import is_weekend, key_date, key_month
from tillhouse.functions.text import label
from tillhouse.operators.counting import count_distinct_ids
from tillhouse.operators.lookups import lookup
from tillhouse.session import map_concurrently, materialize
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.extracts import Extracts, open_extracts
from tillhouse.sources.schemas import EXTRACT_COLUMNS
from tillhouse.sources.warehouse import MissingTableError, Warehouse
from tillhouse.star import facts, model
from tillhouse.star.dimensions import MEMBER_BUILDERS
from tillhouse.star.model import Dimension, Fact

# Maps each attribute name to its dimension and column. The known_* IDs are null for unknown members.
ATTRIBUTES: dict[str, tuple[Dimension, str]] = {
    "channel": (model.CHANNEL, "name"),
    "channel_code": (model.CHANNEL, "code"),
    "province": (model.PROVINCE, "name"),
    "province_code": (model.PROVINCE, "code"),
    "status": (model.ORDER_STATUS, "status"),
    "method": (model.PAYMENT_METHOD, "method"),
    "method_name": (model.PAYMENT_METHOD, "method_name"),
    "product_id": (model.PRODUCT, "product_id"),
    "product": (model.PRODUCT, "name"),
    "category": (model.PRODUCT, "category"),
    "traffic_source": (model.TRAFFIC, "source"),
    "traffic_device": (model.TRAFFIC, "device"),
    "source_name": (model.TRAFFIC, "source_name"),
    "known_customer_id": (model.CUSTOMER, "customer_id"),
    "known_store_id": (model.STORE, "store_id"),
}

# An attribute derived without a join: its source fact column and the function that computes it.
Formula = tuple[str, Callable[[str], Column]]
CALENDAR_FORMULAS: dict[str, Formula] = {
    "date": ("date_key", key_date),
    "month": ("date_key", key_month),
    "is_weekend": ("date_key", lambda key: is_weekend(key_date(key))),
}

# An aggregation of one fact table that several marts are derived from.
Summary = Callable[["Star"], DataFrame]

# The label of the single partition of a fact table that isn't partitioned by month.
UNPARTITIONED = "whole"


class Star(ABC):
    """Base class for reading dimensions and facts, independent of their source."""

    formulas: Mapping[str, Formula] = CALENDAR_FORMULAS

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self._summaries: dict[Summary, DataFrame] = {}

    @abstractmethod
    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's members with their attributes."""

    @abstractmethod
    def fact(
        self, fact: Fact, *, sales_only: bool = False, copies_allowed: bool = False
    ) -> DataFrame:
        """Return a fact table's rows. Set ``copies_allowed`` if duplicates can't affect the caller's result."""

    @abstractmethod
    def link(self, dimension: Dimension) -> Mapping[str, str]:
        """Return a dimension's join keys as a mapping from fact column to dimension column."""

    @abstractmethod
    def logins(self, *, copies_allowed: bool = True) -> DataFrame:
        """Return logged-in sessions with the customer ID as ``login_id``, even for unknown customers."""

    @abstractmethod
    def _count(
        self,
        df: DataFrame,
        fact: Fact,
        keys: Sequence[str],
        conditions: Mapping[str, Column],
    ) -> DataFrame:
        """Count the distinct fact rows matching each condition, per group. ``df`` may contain duplicates."""

    def describe(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Add ``attributes`` to fact rows, joining only the required dimensions."""
        existing_columns = set(df.columns)
        columns_by_dimension: dict[Dimension, list[str]] = defaultdict(list)
        for name in attributes:
            if name in existing_columns:
                continue
            if name in self.formulas:
                source_column, formula = self.formulas[name]
                df = df.withColumn(name, formula(source_column))
            else:
                dimension, column = ATTRIBUTES[name]
                columns_by_dimension[dimension].append(f"{column} AS {name}")
        for dimension, columns in columns_by_dimension.items():
            join_keys = self.link(dimension)
            df = lookup(
                df,
                self.dimension(dimension).selectExpr(*join_keys.values(), *columns),
                join_keys,
            )
        return df

    def summarize(
        self, df: DataFrame, attributes: Sequence[str], *measures: Column
    ) -> DataFrame:
        """Aggregate fact rows by the keys underlying ``attributes``, then join dimensions to the smaller result.

        Dimension members that share a name remain separate rows, which the caller must roll up.
        """
        df, keys = self._grouping(df, attributes)
        return self.describe(df.groupBy(*keys).agg(*measures), *attributes)

    def tally(
        self, fact: Fact, attributes: Sequence[str], **conditions: Column
    ) -> DataFrame:
        """Count the fact rows matching each named condition, grouped as in :meth:`summarize`."""
        df, keys = self._grouping(self.fact(fact, copies_allowed=True), attributes)
        return self.describe(self._count(df, fact, keys, conditions), *attributes)

    def _grouping(
        self, df: DataFrame, attributes: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        existing_columns = set(df.columns)
        keys: list[str] = []
        for name in attributes:
            if name in existing_columns:
                keys.append(name)
            else:
                keys += (
                    [self.formulas[name][0]]
                    if name in self.formulas
                    else self.link(ATTRIBUTES[name][0])
                )
        if CALENDAR_FORMULAS.keys() & attributes == {"month"}:
            df = df.withColumn("date_key", expr("date_key - date_key % 100 + 1"))
        return df, list(dict.fromkeys(keys))

    def keeping(self, *summaries: Summary) -> Self:
        """Return a copy with ``summaries`` materialized, so marts built on the same summary share a single pass."""
        uncached = [summary for summary in summaries if summary not in self._summaries]
        materialized_dfs = map_concurrently(
            self.spark, lambda summary: materialize(summary(self)), uncached
        )
        return self.using(dict(zip(uncached, materialized_dfs)))

    def using(self, summaries: Mapping[Summary, DataFrame]) -> Self:
        """Return a copy that uses the given precomputed summaries."""
        star = copy(self)
        star._summaries = self._summaries | dict(summaries)
        return star

    def summary(self, summary: Summary) -> DataFrame:
        """Return the precomputed summary if available, otherwise compute it from the fact table."""
        return self._summaries[summary] if summary in self._summaries else summary(self)

    def orders(self) -> DataFrame:
        """Return all loaded orders, regardless of status."""
        return self.fact(model.ORDERS)

    def sales(self) -> DataFrame:
        """Return loaded orders that are paid or fulfilled."""
        return self.fact(model.ORDERS, sales_only=True)

    def sold_items(self) -> DataFrame:
        """Return the line items of paid or fulfilled orders."""
        return self.fact(model.ITEMS, sales_only=True)

    def deliveries(self) -> DataFrame:
        """Return delivered shipments, attributed to their order's date, channel and province."""
        return self.fact(model.SHIPMENTS).filter(col("status") == "DELIVERED")


class StoredStar(Star):
    """A star schema stored in a warehouse, whose facts reference dimensions by surrogate key."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, warehouse.settings)
        self.warehouse = warehouse
        self._months: Collection[str] | None = None
        self._order_ids: DataFrame | None = None

    @property
    def dimensions(self) -> list[Dimension]:
        return [
            table
            for table in model.DIMENSIONS
            if f"star/{table.name}" in self.warehouse
        ]

    @property
    def facts(self) -> list[Fact]:
        return [
            table for table in model.FACTS if f"star/{table.name}" in self.warehouse
        ]

    def as_stored(self, fact: Fact) -> Fact:
        """Return the fact definition without foreign keys to dimensions missing from this warehouse."""
        return fact.keyed_to(self.dimensions)

    def in_months(self, months: Collection[str]) -> StoredStar:
        """Return a copy with facts and summaries filtered to ``months``. Other months' partitions are pruned."""
        month_filter = col("month").isin(*months)
        star = self.using(
            {
                summary: df.filter(month_filter)
                for summary, df in self._summaries.items()
            }
        )
        star._months = months
        return star

    def of_orders(self, order_ids_df: DataFrame) -> StoredStar:
        """Return a copy with the order fact filtered to the given ``order_id`` values."""
        star = copy(self)
        star._order_ids = order_ids_df
        return star

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self.warehouse.read(f"star/{dimension.name}")

    def fact(
        self, fact: Fact, *, sales_only: bool = False, copies_allowed: bool = False
    ) -> DataFrame:
        if self._months is None:
            df = self.warehouse.read(f"star/{fact.name}")
        else:
            df = self.warehouse.read(
                f"star/{fact.name}", [*self._months, UNPARTITIONED]
            )
            df = df.filter(
                expr("date_key div 100").isin(
                    [int(month.replace("-", "")) for month in self._months]
                )
            )
        if fact is model.ORDERS and self._order_ids is not None:
            df = df.join(self._order_ids, "order_id", "left_semi")
        return df.filter("is_sale") if sales_only else df

    def link(self, dimension: Dimension) -> Mapping[str, str]:
        return {dimension.key: dimension.key}

    def logins(self, *, copies_allowed: bool = True) -> DataFrame:
        sessions_df = self.fact(model.SESSIONS).filter("is_logged_in")
        return sessions_df.withColumn(
            "login_id", expr("bigint(substring(active_user_key, 2))")
        )

    def _count(
        self,
        df: DataFrame,
        fact: Fact,
        keys: Sequence[str],
        conditions: Mapping[str, Column],
    ) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )

    def quarantine(self, fact: Fact) -> DataFrame:
        """Return a fact's rejected source rows with all their columns and the rejection ``reason``."""
        return self.warehouse.read(f"quarantine/{fact.source}")


class LiveStar(Star):
    """A star schema view over the extracts. Nothing is stored, so joins use natural keys instead of surrogate keys."""

    formulas = {
        **CALENDAR_FORMULAS,
        "method_name": ("method", lambda code: label(code, codes.PAYMENT_METHODS)),
        "source_name": (
            "traffic_source",
            lambda code: label(code, codes.TRAFFIC_SOURCES),
        ),
    }

    def __init__(self, extracts: Extracts) -> None:
        super().__init__(extracts.spark, extracts.settings)
        self.extracts = extracts
        self._sales: DataFrame | None = None

    def keeping_sales(self, *columns: str) -> LiveStar:
        """Return a copy with the given sales columns materialized, for queries that read them more than once."""
        star = copy(self)
        star._sales = materialize(self.sales().select(*columns))
        return star

    def dimension(self, dimension: Dimension) -> DataFrame:
        return MEMBER_BUILDERS[dimension](self.extracts)

    def fact(
        self, fact: Fact, *, sales_only: bool = False, copies_allowed: bool = False
    ) -> DataFrame:
        if fact is model.ORDERS and sales_only and self._sales is not None:
            return self._sales
        if fact is model.ORDERS:
            return facts.get_valid_orders(self.extracts, sales_only=sales_only)
        return build_fact_validation(
            fact, self.extracts, self, sales_only=sales_only
        ).admitted(keep_copies=copies_allowed)

    def link(self, dimension: Dimension) -> Mapping[str, str]:
        return dimension.natural_key

    def logins(self, *, copies_allowed: bool = True) -> DataFrame:
        logged_in_star = LiveStar(
            self.extracts.filtered("web_session", "customer_id IS NOT NULL")
        )
        sessions_df = logged_in_star.fact(model.SESSIONS, copies_allowed=copies_allowed)
        return sessions_df.withColumn("login_id", col("customer_id"))

    def _count(
        self,
        df: DataFrame,
        fact: Fact,
        keys: Sequence[str],
        conditions: Mapping[str, Column],
    ) -> DataFrame:
        return count_distinct_ids(df, fact.key, keys, **conditions)


def build_fact_validation(
    fact: Fact, extracts: Extracts, star: Star, *, sales_only: bool = False
) -> facts.FactValidation:
    """Build the validation for a fact's source, checking against the orders and products in ``star`` as needed."""
    if not fact.belongs_to_order:
        standalone_validators = {
            model.ORDERS: facts.screen_orders,
            model.SESSIONS: facts.screen_sessions,
            model.NPS_RESPONSES: facts.screen_answers,
        }
        return standalone_validators[fact](extracts)
    orders_df = star.fact(model.ORDERS, sales_only=sales_only)
    orders_df = orders_df.select(
        "order_id", *_inherited_columns(fact, star, orders_df.columns)
    )
    if fact is model.ITEMS:
        keys = dict.fromkeys(["product_id", *star.link(model.PRODUCT)])
        products_df = star.dimension(model.PRODUCT).selectExpr(
            *keys, "name AS product", "category"
        )
        return facts.build_item_validation(extracts, orders_df, products_df)
    return (
        facts.screen_payments if fact is model.PAYMENTS else facts.screen_shipments
    )(extracts, orders_df)


def _inherited_columns(fact: Fact, star: Star, order_columns: list[str]) -> list[str]:
    """Return the columns a fact inherits from its order: dimension keys and attributes that avoid a later join."""
    join_keys = {
        key for dimension in fact.parents.values() for key in star.link(dimension)
    }
    inheritable_columns = {"is_sale", *join_keys, *ATTRIBUTES} - set(
        EXTRACT_COLUMNS[fact.source]
    )
    return [name for name in order_columns if name in inheritable_columns]


def open_live_star(
    spark: SparkSession, extracts_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> LiveStar:
    """Open a star schema view over a directory of extracts."""
    return LiveStar(open_extracts(spark, extracts_dir, settings))


def open_star(
    spark: SparkSession, root: str, required_fact: Fact = model.ORDERS
) -> StoredStar:
    """Open the published star schema in the warehouse at ``root``, which must contain ``required_fact``."""
    star = StoredStar(Warehouse(spark, root))
    if required_fact not in star.facts:
        missing_fact = required_fact if model.ORDERS in star.facts else model.ORDERS
        raise MissingTableError(
            f"The warehouse at {root} has no {missing_fact.name}; run the refresh first"
        )
    return star
