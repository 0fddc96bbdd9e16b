"""Ingest a delivery of CSV extracts into typed tables and profile their columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, count_if, try_sum, when

from tillhouse.functions.measures import to_money_total, zero_if_null
from tillhouse.operators.counting import bitmap_bit_mask, bitmap_word_index
from tillhouse.operators.grids import literal_table, union_all
from tillhouse.session import map_concurrently
from tillhouse.sources.extracts import Extracts, open_extracts
from tillhouse.sources.schemas import CHANNEL_TABLE, MONEY, TEXT, TIME
from tillhouse.sources.warehouse import MissingTableError, Warehouse

LAYER = "source"
# Layer holding the rows that later deliveries inserted or updated in each extract.
AMENDED = "amended"


def ingest(extracts: Extracts, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write all extracts as Parquet, including duplicates, and publish them atomically, replacing earlier ones.

    A missing file, missing column or type mismatch fails the run with an error that names the table.
    """
    tables = store_extracts(extracts, warehouse)
    warehouse.publish(built_on_source=False)
    return tables


def store_extracts(extracts: Extracts, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Replace the source layer with the delivered tables, preserving their layout. The caller must publish."""

    def write_table(name: str) -> DataFrame:
        return warehouse.write(f"{LAYER}/{name}", extracts.delivered(name))

    warehouse.forget(LAYER)
    return dict(
        zip(
            extracts.layout,
            map_concurrently(extracts.spark, write_table, extracts.layout),
        )
    )


def stored_extracts(warehouse: Warehouse) -> Extracts:
    """Return the source layer as extracts, using the warehouse's settings."""
    normalized = f"{LAYER}/{CHANNEL_TABLE}" in warehouse
    return Extracts(
        warehouse.spark,
        lambda name: warehouse.read(f"{LAYER}/{name}"),
        warehouse.settings,
        normalized=normalized,
    )


def warehouse_extracts(warehouse: Warehouse) -> Extracts:
    """Return the star schema's source extracts: those from the last refresh, with later amendments upserted."""
    if warehouse.notes.get("built_on_source"):
        base = stored_extracts(warehouse)
    elif folder := warehouse.notes.get("extracts"):
        base = open_extracts(warehouse.spark, folder, parse_once=True)
        base.settings = warehouse.settings
    else:
        raise MissingTableError(
            f"The warehouse at {warehouse.root} names no extracts; run the refresh first"
        )
    return base.amended(
        {
            table: warehouse.read(f"{AMENDED}/{table}")
            for table in warehouse.tables(AMENDED)
        }
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus total text length or money total by type."""
    columns = [
        (table, name, dtype)
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    text_dfs, numeric_dfs = [], []
    for table, df in tables.items():
        fields = [
            (i, name, dtype)
            for i, (source_table, name, dtype) in enumerate(columns)
            if source_table == table
        ]
        text_dfs += _unpivot_columns(
            df, {i: f"`{name}`" for i, name, dtype in fields if dtype == TEXT}
        )
        numeric_dfs += _unpivot_columns(
            df,
            {
                i: _as_integer_sql(name, dtype)
                for i, name, dtype in fields
                if dtype != TEXT
            },
        )
    stats_df = union_all(
        [
            _profile_text_values(union_all(text_dfs)),
            _profile_numeric_values(union_all(numeric_dfs)),
        ]
    )
    totals_df = stats_df.groupBy("number").agg(
        *(F.sum(name).alias(name) for name in stats_df.columns[1:])
    )

    columns_df = literal_table(
        stats_df.sparkSession,
        ((i, *column) for i, column in enumerate(columns)),
        "number int, table_name string, column_name string, kind string",
    )
    return columns_df.join(totals_df, "number", "left").select(
        "table_name",
        "column_name",
        *(
            zero_if_null(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        when(col("kind") == TEXT, zero_if_null("text_length")).alias("text_length"),
        when(col("kind") == MONEY, to_money_total(zero_if_null("total") / 100)).alias(
            "money_total"
        ),
    )


def _as_integer_sql(name: str, dtype: str) -> str:
    """Return SQL that encodes a column as an integer for distinct counting: cents, seconds or the value itself."""
    if dtype == TIME:
        return f"bigint(`{name}` - TIMESTAMP_NTZ '1970-01-01')"
    return f"bigint(`{name}` * 100)" if dtype == MONEY else f"bigint(`{name}`)"


def _unpivot_columns(df: DataFrame, exprs: Mapping[int, str]) -> list[DataFrame]:
    """Unpivot ``exprs`` to rows of column ``number`` and ``value``. Return a one-item list, or [] without ``exprs``."""
    wide_df = df.selectExpr(*(f"{expr} AS `{i}`" for i, expr in exprs.items()))
    return (
        [
            wide_df.unpivot([], None, "number", "value").selectExpr(
                "int(number) AS number", "value"
            )
        ]
        if exprs
        else []
    )


def _profile_text_values(values_df: DataFrame) -> DataFrame:
    return (
        values_df.groupBy("number", "value")
        .count()
        .selectExpr(
            "number",
            "count AS row_count",
            "IF(value IS NULL, count, 0) AS null_count",
            "int(value IS NOT NULL) AS distinct_count",
            "length(value) * count AS text_length",
        )
    )


def _profile_numeric_values(values_df: DataFrame) -> DataFrame:
    """Compute statistics per bitmap word. IDs and timestamps are dense, so bitmaps greatly reduce the shuffle."""
    word_stats_df = values_df.groupBy(
        "number", bitmap_word_index("value").alias("word")
    ).agg(
        count("*").alias("row_count"),
        count_if(col("value").isNull()).alias("null_count"),
        bit_count(bit_or(bitmap_bit_mask("value"))).alias("distinct_count"),
        try_sum("value").cast("decimal(28,0)").alias("total"),
    )
    return word_stats_df.drop("word")
