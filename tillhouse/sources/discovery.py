"""Schema inference for a folder of CSV files with no declared schema, based on a full scan of each column.

Spark's built-in inference reads the postal code 0446 as the number 446. This module only infers a type if it
represents every value in the column losslessly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    concat,
    count,
    instr,
    lit,
    octet_length,
    posexplode,
    when,
)

from tillhouse.operators.grids import literal_table
from tillhouse.session import map_concurrently
from tillhouse.sources.csv_files import TYPE_PATTERNS, read_csv_text
from tillhouse.sources.files import Location
from tillhouse.sources.schemas import TEXT, TIME, quoted

SUFFIX = ".csv"
DESCRIPTION_COLUMNS = (
    "table_name string, column_name string, position int, kind string, row_count bigint"
)

# One bit flag per type, in order of precedence. A value's mask has the flags of all compatible types set.
TYPE_FLAGS = {"integer": 1, "number": 2, "boolean": 4, "timestamp": 8}
NUMBER_PATTERN = r"^-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?\z"

BIGINT_DIGITS = 18
DECIMAL_DIGITS = 38


@dataclass(frozen=True)
class DiscoveredTable:
    """A CSV table cast to its inferred schema. ``kinds`` holds each column's logical type, in column order."""

    name: str
    rows: DataFrame
    row_count: int
    kinds: dict[str, str]


def discover_tables(spark: SparkSession, folder: str) -> list[DiscoveredTable]:
    """Register each ``NAME.csv`` in a folder (a file or a folder of part files) as the temporary view ``NAME``."""
    names = [
        entry.removesuffix(SUFFIX)
        for entry in Location(spark, folder).names()
        if entry.endswith(SUFFIX)
    ]
    tables = map_concurrently(
        spark,
        lambda name: _discover_table(spark, name, f"{folder}/{name}{SUFFIX}"),
        names,
    )
    for table in tables:
        table.rows.createOrReplaceTempView(quoted(table.name))
    return tables


def describe_tables(spark: SparkSession, tables: list[DiscoveredTable]) -> DataFrame:
    """Return one row per discovered column with its position, inferred type and table row count."""
    columns = [
        (table.name, name, position, inferred_type, table.row_count)
        for table in tables
        for position, (name, inferred_type) in enumerate(table.kinds.items(), start=1)
    ]
    return literal_table(spark, columns, DESCRIPTION_COLUMNS)


def _discover_table(spark: SparkSession, name: str, path: str) -> DiscoveredTable:
    raw_df = read_csv_text(spark, name, path)
    unpivoted = raw_df.select(
        posexplode(array(*map(quoted, raw_df.columns))).alias("position", "value")
    )
    decimal_point_pos = instr(concat("value", lit(".")), ".")
    column_stats = unpivoted.groupBy("position").agg(
        count("*").alias("rows"),
        bit_and(_compatible_type_mask(col("value"))).alias("fits"),
        F.max(decimal_point_pos - 1).alias("whole_digits"),
        F.max(octet_length("value") - decimal_point_pos).alias("decimals"),
    )
    stats_by_column = {
        raw_df.columns[stats.position]: stats for stats in column_stats.collect()
    }

    inferred_types, typed_columns = {}, []
    for column in raw_df.columns:
        stats = stats_by_column.get(column)
        inferred_types[column] = next(
            (
                type_name
                for type_name, flag in TYPE_FLAGS.items()
                if stats and (stats.fits or 0) & flag
            ),
            "text",
        )
        sql_type = (
            _number_type(stats.whole_digits, stats.decimals)
            if inferred_types[column] in ("integer", "number")
            else None
        )
        sql_type = sql_type or {"boolean": "boolean", "timestamp": TIME}.get(
            inferred_types[column], TEXT
        )
        typed_columns.append(col(quoted(column)).cast(sql_type).alias(column))
    return DiscoveredTable(
        name,
        raw_df.select(*typed_columns),
        max((stats.rows for stats in stats_by_column.values()), default=0),
        inferred_types,
    )


def _compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the value's compatible types, or null for an empty field, which matches any type."""
    numeric_mask = when(value.contains("."), TYPE_FLAGS["number"]).otherwise(
        TYPE_FLAGS["integer"] | TYPE_FLAGS["number"]
    )
    has_timestamp_format = (
        octet_length(value) == len("yyyy-MM-dd HH:mm:ss")
    ) & value.rlike(TYPE_PATTERNS[TIME])
    return (
        when(
            has_timestamp_format & value.try_cast(TIME).isNotNull(),
            TYPE_FLAGS["timestamp"],
        )
        .when(value.rlike(NUMBER_PATTERN), numeric_mask)
        .when(value.isin("true", "false"), TYPE_FLAGS["boolean"])
        .when(value.isNotNull(), 0)
    )


def _number_type(integer_digits: int, scale: int) -> str:
    """Return bigint or the narrowest exact decimal type, falling back to string beyond the maximum precision."""
    scale = max(scale, 0)
    if not scale and integer_digits <= BIGINT_DIGITS:
        return "bigint"
    return (
        f"decimal({integer_digits + scale},{scale})"
        if integer_digits + scale <= DECIMAL_DIGITS
        else TEXT
    )
