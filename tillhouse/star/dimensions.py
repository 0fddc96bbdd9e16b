"""Build the dimension tables and assign their surrogate keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    dayofmonth,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

from tillhouse import codes
from tillhouse.functions.dates import date_key, is_weekend, month_of, period_days
from tillhouse.functions.text import label
from tillhouse.operators.grids import literal_table
from tillhouse.operators.hierarchy import flatten_hierarchy
from tillhouse.operators.numbering import number_few_rows, number_rows
from tillhouse.settings import Settings
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.relations import store_locations
from tillhouse.sources.schemas import CHANNEL_TABLE, to_ddl
from tillhouse.star import model
from tillhouse.star.model import UNKNOWN_KEY, Dimension


def calendar_days(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return one row per ``date`` in the business period."""
    return spark.tvf.explode(period_days(settings)).toDF("date")


def dates(extracts: Extracts) -> DataFrame:
    """Build one member per day in the period. Weeks and weekdays are ISO: Monday is 1 and a week may span two years."""
    return calendar_days(extracts.spark, extracts.settings).withColumns(
        {
            "date_key": date_key("date"),
            "full_date": col("date"),
            "year": year("date"),
            "quarter": quarter("date"),
            "month": month("date"),
            "month_name": date_format("date", "MMMM"),
            "year_month": month_of("date"),
            "week_of_year": weekofyear("date"),
            "day": dayofmonth("date"),
            "day_of_week": weekday("date") + 1,
            "day_name": date_format("date", "EEEE"),
            "is_weekend": is_weekend(col("date")),
        }
    )


def customers(extracts: Extracts) -> DataFrame:
    """Build one member per customer account, even when accounts share an email."""
    return extracts.unique("customer_account").withColumns(
        {
            "full_name": concat("first_name", lit(" "), "last_name"),
            "status_name": label("status", codes.CUSTOMER_STATUSES, default="Unknown"),
        }
    )


def category_tree(extracts: Extracts) -> DataFrame:
    """Return the product categories as the adjacency list expected by the hierarchy operators."""
    return extracts["product_category"].selectExpr(
        "category_id AS node", "name", "parent_id AS parent"
    )


def products(extracts: Extracts) -> DataFrame:
    """Return every product with its ``category`` and that category's direct parent as ``family``."""
    return flatten_hierarchy(
        extracts["product"],
        "category_id",
        category_tree(extracts),
        ["category", "family"],
    )


def stores(extracts: Extracts) -> DataFrame:
    return store_locations(extracts).withColumnRenamed("province", "province_name")


def normalize_traffic_value(name: str) -> Column:
    """Replace a null session source or device with the traffic dimension's unknown value."""
    return coalesce(name, lit(codes.UNKNOWN_TRAFFIC))


def traffic(extracts: Extracts) -> DataFrame:
    """Return the distinct (source, device) pairs across all sessions, regardless of date."""
    pairs = extracts["web_session"].select(
        *(normalize_traffic_value(name).alias(name) for name in ("source", "device"))
    )
    return pairs.distinct().withColumn(
        "source_name", label("source", codes.TRAFFIC_SOURCES)
    )


def channels(extracts: Extracts) -> DataFrame:
    """Return the channel table for normalized extracts, otherwise the two predefined channels with codes as names."""
    if extracts.normalized:
        return extracts.unique(CHANNEL_TABLE)
    rows = [(key, key, code, code) for key, code in enumerate(codes.CHANNELS, start=1)]
    return literal_table(extracts.spark, rows, to_ddl(model.CHANNEL.columns))


def provinces(extracts: Extracts) -> DataFrame:
    return extracts["province"]


def payment_methods(extracts: Extracts) -> DataFrame:
    """Return the distinct payment methods in the data, including any missing from the code list."""
    methods = extracts["payment"].select("method").distinct()
    return methods.withColumn("method_name", label("method", codes.PAYMENT_METHODS))


def order_statuses(extracts: Extracts) -> DataFrame:
    rows = [
        (key, status, description, status in codes.SALE_STATUSES)
        for key, (status, description) in enumerate(
            codes.ORDER_STATUSES.items(), start=1
        )
    ]
    return literal_table(extracts.spark, rows, to_ddl(model.ORDER_STATUS.columns))


MEMBER_BUILDERS: dict[Dimension, Callable[[Extracts], DataFrame]] = {
    model.DATE: dates,
    model.CUSTOMER: customers,
    model.PRODUCT: products,
    model.STORE: stores,
    model.TRAFFIC: traffic,
    model.CHANNEL: channels,
    model.PROVINCE: provinces,
    model.PAYMENT_METHOD: payment_methods,
    model.ORDER_STATUS: order_statuses,
}


def build_dimension(dimension: Dimension, extracts: Extracts) -> DataFrame:
    """Build a dimension table with its declared schema, including its unknown member if it has one."""
    members = assign_surrogate_keys(dimension, MEMBER_BUILDERS[dimension](extracts))
    return (
        members.unionByName(unknown_member(extracts.spark, dimension))
        if dimension.unknown_member
        else members
    )


def assign_surrogate_keys(
    dimension: Dimension, members: DataFrame, first_key: int = 1
) -> DataFrame:
    """Assign surrogate keys in natural key order, unless already present, and conform to the dimension's schema."""
    if dimension.key not in members.columns:
        attributes = members.select(
            *(name for name in dimension.columns if name != dimension.key)
        )
        add_row_numbers = number_few_rows if dimension.fixed_size else number_rows
        members = add_row_numbers(
            attributes, list(dimension.natural_key.values()), dimension.key, first_key
        )
    return dimension.conform(members)


def unknown_member(spark: SparkSession, dimension: Dimension) -> DataFrame:
    """Build the unknown member row, used for all null or unmatched references to a dimension."""
    values = {dimension.key: UNKNOWN_KEY, **dimension.unknown_member}
    return literal_table(
        spark,
        [[values.get(name) for name in dimension.columns]],
        to_ddl(dimension.columns),
    )
