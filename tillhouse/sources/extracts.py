"""Read the order system's twelve extracts by table name, using their declared schemas."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from copy import copy
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.text import sql_list
from tillhouse.session import TABLE_COMPRESSION, map_concurrently, materialize
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.csv_files import read_typed_csv
from tillhouse.sources.files import Location
from tillhouse.sources.normalized import NORMALIZED_COLUMNS, denormalize
from tillhouse.sources.schemas import (
    CHANNEL_TABLE,
    EXTRACT_COLUMNS,
    ExtractError,
    to_ddl,
)

# These tables are extracted without pagination. The others use overlapping pages, so they may contain duplicates.
DUPLICATE_FREE_TABLES = ("province", "product_category", "store", "product")
SETTINGS_FILE = "settings.json"


class Extracts:
    """A delivery of extracts and the settings used to read it. Tables are loaded lazily.

    ``layout`` defines the tables and columns returned by ``open_table``. A ``normalized`` layout has a channel table.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        settings: Settings = DEFAULT_SETTINGS,
        *,
        normalized: bool = False,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.normalized = normalized
        self.layout = NORMALIZED_COLUMNS if normalized else EXTRACT_COLUMNS
        self.delivered = cache(open_table)
        self.kept: Mapping[str, DataFrame] = {}
        self._replaced: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        """Return an extract with its declared columns, regardless of layout and including duplicates."""
        if table in self._replaced:
            return self._replaced[table]
        return (
            denormalize(self.delivered, table, self.settings)
            if self.normalized
            else self.delivered(table)
        )

    def unique(self, table: str, where: Column | str | None = None) -> DataFrame:
        """Return a table deduplicated by key. Duplicates are identical, so the filter is pushed down to the scan."""
        df = self.kept[table] if table in self.kept else self[table]
        df = df if where is None else df.filter(where)
        return df if table in (*DUPLICATE_FREE_TABLES, *self.kept) else deduplicate(df)

    def keeping(self, tables: Mapping[str, DataFrame]) -> Extracts:
        """Return a copy with the given intermediate tables eagerly materialized.

        A table that shares an extract's name is treated as the deduplicated version of that extract.
        """
        extracts = copy(self)
        materialize_table = partial(materialize, compression=TABLE_COMPRESSION)
        extracts.kept = dict(
            zip(
                tables, map_concurrently(self.spark, materialize_table, tables.values())
            )
        )
        return extracts

    def replacing(self, tables: Mapping[str, DataFrame]) -> Extracts:
        """Return a copy with the given tables overridden, for example by a later batch of orders."""
        extracts = copy(self)
        extracts.kept, extracts._replaced = {}, self._replaced | dict(tables)
        return extracts

    def amended(self, updates: Mapping[str, DataFrame]) -> Extracts:
        """Return the delivered extracts with ``updates`` upserted by primary key. Both must use the same layout."""

        def open_table(table: str) -> DataFrame:
            df = self.delivered(table)
            if table not in updates:
                return df
            return df.join(updates[table], df.columns[0], "left_anti").unionByName(
                updates[table]
            )

        return Extracts(
            self.spark, open_table, self.settings, normalized=self.normalized
        )

    def filtered(self, table: str, condition: Column | str) -> Extracts:
        """Return a copy with ``table`` filtered by ``condition``."""
        return self.replacing({table: self[table].filter(condition)})

    def referenced(
        self, table: str, ids_df: DataFrame, by: str | None = None
    ) -> Extracts:
        """Return a copy with ``table`` semi-joined to ``ids_df`` on its primary key, or on ``by`` if given.

        ``ids_df`` must have a single column. If it is small, Spark broadcasts it and unmatched rows are never shuffled.
        """
        df = self[table]
        join_key = by or df.columns[0]
        matched_df = df.join(ids_df.toDF(join_key).distinct(), join_key, "left_semi")
        return self.replacing({table: matched_df.select(*df.columns)})


def deduplicate(
    df: DataFrame, code_lists: Mapping[str, Collection[str]] | None = None
) -> DataFrame:
    """Deduplicate on the first column. Partial aggregation collapses any number of duplicates before the shuffle.

    Spark falls back from hash to sort aggregation for string values, so columns known to contain only the values in
    their ``code_lists`` are encoded as list positions during aggregation.
    """
    key, *value_columns = df.columns

    def aggregate_column(name: str) -> Column:
        """Pick any value, since duplicates are identical. ``max`` uses half the memory of ``first``."""
        if name not in (code_lists or {}):
            return expr(f"max(`{name}`) AS `{name}`")
        codes = f"array({sql_list(code_lists[name])})"
        return expr(
            f"get({codes}, max(int(array_position({codes}, `{name}`))) - 1) AS `{name}`"
        )

    return df.groupBy(key).agg(*map(aggregate_column, value_columns))


def open_extracts(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    verify: bool = False,
    parse_once: bool = False,
) -> Extracts:
    """Open a folder containing ``TABLE.parquet`` or ``TABLE.csv`` (a file or a folder of part files) for each table.

    The folder's ``settings.json``, if present, overrides ``settings``. ``verify`` validates all tables and their
    columns up front so that long jobs fail fast. ``parse_once`` materializes each CSV table as Parquet in scratch
    space, which speeds up jobs that read it several times.
    """
    # The standard twelve-table layout may also include an unreferenced channel table.
    normalized = has_table(spark, folder, CHANNEL_TABLE) and not has_table(
        spark, folder, "customer_account"
    )

    def open_table(table: str) -> DataFrame:
        return read_table(
            spark,
            folder,
            table,
            extracts.layout[table],
            verify=verify,
            parse_once=parse_once,
        )

    extracts = Extracts(
        spark,
        open_table,
        load_extract_settings(spark, folder, settings),
        normalized=normalized,
    )
    if verify:
        map_concurrently(spark, extracts.delivered, extracts.layout)
    return extracts


def load_extract_settings(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> Settings:
    """Return ``settings`` with overrides from the delivery's optional settings file, mainly used to set the period."""
    file = Location(spark, folder) / SETTINGS_FILE
    try:
        return (
            settings.overridden(json.loads(file.read_text()))
            if file.exists()
            else settings
        )
    except (ArithmeticError, TypeError, ValueError) as error:
        raise ExtractError(f"{SETTINGS_FILE}: {error}") from error


def has_table(spark: SparkSession, folder: str, table: str) -> bool:
    return any(
        Location(spark, f"{folder}/{table}.{suffix}").exists()
        for suffix in ("parquet", "csv")
    )


def read_table(
    spark: SparkSession,
    folder: str,
    table: str,
    columns: Mapping[str, str],
    *,
    verify: bool,
    parse_once: bool,
) -> DataFrame:
    """Read a table from ``folder`` with its declared ``columns``. See :func:`open_extracts` for the options."""
    parquet, csv = (
        Location(spark, folder) / f"{table}.{suffix}" for suffix in ("parquet", "csv")
    )
    if parquet.exists():
        if verify:
            actual_columns = spark.read.parquet(str(parquet)).columns
            if missing_columns := [
                name for name in columns if name not in actual_columns
            ]:
                raise ExtractError(
                    f"{table}: missing column {', '.join(missing_columns)}"
                )
        return spark.read.schema(to_ddl(columns)).parquet(str(parquet))
    if csv.exists():
        df = read_typed_csv(spark, table, str(csv), columns)
        return materialize(df, TABLE_COMPRESSION) if parse_once else df
    raise ExtractError(f"{table}: found neither {parquet} nor {csv}")
