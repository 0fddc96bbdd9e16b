"""Product and category sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tillhouse.functions.measures import to_money_total, zero_if_null, sums
from tillhouse.marts.products import MEASURES, aggregate_items, rank_products_monthly
from tillhouse.operators.hierarchy import build_closure_table
from tillhouse.operators.lookups import lookup
from tillhouse.star.dimensions import category_tree
from tillhouse.star.model import PRODUCT
from tillhouse.star.views import LiveStar, Star


def product_catalog(star: Star) -> DataFrame:
    """Return all products with their category, family and list price, ordered by product id."""
    products = star.dimension(PRODUCT).select(
        "product_id", "sku", "name", "category", "family", "list_price"
    )
    return products.orderBy("product_id")


def product_rank_by_month(star: Star) -> DataFrame:
    """Return units, item revenue and rank per product name and month."""
    return rank_products_monthly(star).withColumn(
        "item_revenue", to_money_total("item_revenue")
    )


def product_months_at_top(star: Star) -> DataFrame:
    """Count each product name's months with sales and months ranked first, with its best rank and all-time sales."""
    return (
        rank_products_monthly(star)
        .groupBy("product")
        .agg(
            count("*").alias("months_sold"),
            count_if(col("month_rank") == 1).alias("months_at_top"),
            F.min("month_rank").alias("best_rank"),
            F.sum("units").alias("units"),
            to_money_total(F.sum("item_revenue")).alias("item_revenue"),
        )
    )


def category_tree_sales(star: LiveStar) -> DataFrame:
    """Return each category's depth, root and sales, rolled up to include all its descendants.

    A category under a missing parent or in a cycle has no root, but its sales still count once for every ancestor.
    Requires the star's extracts because the product dimension stores only two levels of category names.
    """
    tree = category_tree(star.extracts)
    closure = build_closure_table(tree)
    roots = tree.filter("parent IS NULL").select("node")
    depth_and_root = (
        lookup(closure, roots, {"ancestor": "node"}, found="is_root")
        .groupBy("node")
        .agg(
            F.max("steps").alias("depth"),
            expr("max(IF(is_root, ancestor, NULL)) AS root_id"),
        )
    )
    product_categories = star.extracts["product"].selectExpr(
        "product_id", "category_id AS node"
    )
    direct_sales = (
        aggregate_items(star, "product_id")
        .join(product_categories, "product_id")
        .groupBy("node")
        .agg(*sums(*MEASURES))
    )
    subtree_sales = (
        lookup(closure, direct_sales, "node", "inner")
        .groupBy(col("ancestor").alias("node"))
        .agg(*sums(*MEASURES))
    )
    return (
        tree.join(depth_and_root, "node")
        .join(subtree_sales, "node", "left")
        .select(
            col("node").alias("category_id"),
            "name",
            "depth",
            "root_id",
            zero_if_null("units").alias("units"),
            to_money_total(zero_if_null("item_revenue")).alias("item_revenue"),
        )
    )
