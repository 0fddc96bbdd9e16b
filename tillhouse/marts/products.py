"""Product rankings by item revenue, excluding tax and shipping. Products with the same name are grouped together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.measures import double_casts, sums
from tillhouse.marts.sales import FILTER_COLUMNS, validate_province_names
from tillhouse.operators.ranking import with_rank
from tillhouse.operators.totals import cube_per_member
from tillhouse.star.model import PRODUCT
from tillhouse.star.views import Star

PRODUCT_COLUMNS = ("product", "category")
MEASURES = ("units", "item_revenue")


def aggregate_items(star: Star, *attributes: str) -> DataFrame:
    """Return units and exact revenue for each combination of ``attributes`` with at least one sold line item.

    Line items are pre-aggregated by key, so long product names are joined to groups instead of individual items.
    """
    measures = F.sum("quantity").alias("units"), F.sum("line_total").alias(
        "item_revenue"
    )
    return (
        star.summarize(star.sold_items(), attributes, *measures)
        .groupBy(*attributes)
        .agg(*sums(*MEASURES))
    )


def monthly_items(star: Star) -> DataFrame:
    """Build the monthly line item summary that both product marts are derived from."""
    return aggregate_items(star, *FILTER_COLUMNS, *PRODUCT_COLUMNS)


def rank_products_monthly(star: Star) -> DataFrame:
    """Return units, exact revenue and ``month_rank`` per month and product name."""
    return _with_revenue_rank(
        star,
        _with_cents(aggregate_items(star, "month", "product")),
        ["month"],
        "month_rank",
    )


def product_ranking(star: Star) -> DataFrame:
    """Return units and revenue per month, channel, province and product, with the product's overall monthly rank."""
    detail = star.keeping(monthly_items).summary(monthly_items)
    monthly_revenue = _with_cents(
        detail.groupBy("month", "product").agg(*sums("item_revenue"))
    ).drop("item_revenue")
    ranked = detail.join(
        _with_revenue_rank(star, monthly_revenue, ["month"], "month_rank"),
        ["month", "product"],
    )
    return ranked.select(*detail.columns, "month_rank").withColumns(
        double_casts("item_revenue")
    )


def product_rank_cube(star: Star) -> DataFrame:
    """Rank products within every combination of month, channel and province, including totals."""
    validate_province_names(star)
    cells = cube_per_member(
        star.summary(monthly_items),
        PRODUCT_COLUMNS,
        FILTER_COLUMNS,
        star.settings.total_label,
        *sums(*MEASURES),
    )
    return _with_revenue_rank(
        star,
        _with_cents(cells).withColumns(double_casts("item_revenue")),
        FILTER_COLUMNS,
        "rank",
    )


def _with_cents(df: DataFrame) -> DataFrame:
    """Add revenue in integer cents, which preserves exact ties like a wide decimal but sorts much faster."""
    return df.withColumn("_cents", (col("item_revenue") * 100).cast("bigint"))


def _with_revenue_rank(
    star: Star, df: DataFrame, partition_by: Sequence[str], rank_column: str
) -> DataFrame:
    """Rank by revenue within each group. The product dimension's row count is an upper bound on group size."""
    return with_rank(
        df,
        partition_by,
        "_cents",
        rank_column,
        largest_group=star.dimension(PRODUCT).count(),
    ).drop("_cents")
