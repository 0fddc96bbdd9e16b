"""Query plan checks that ensure the jobs scale to large, skewed tables."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence, xxhash64

from tillhouse.operators.lookups import lookup
from tillhouse.queries import QUERIES
from tillhouse.session import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.load import validate_fact_rows, load_star
from tillhouse.star.model import CUSTOMER, ORDERS, SESSIONS

LAZY_QUERIES = [
    "tax_breakdown",
    "revenue_growth",
    "rolling_active_users",
    "daily_fulfilment_backlog",
    "cohort_retention",
    "customer_profile",
    "delivery_windows",
    "reprice_orders",
    "dq_customer_timeline",
    "dq_shared_addresses",
    "dq_survey_timing",
    "source_monthly_scorecard",
]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_avoids_single_partition_cartesian_broadcast_and_python_udfs(
    at_scale, unruly, name
):
    plan = get_query_plan(QUERIES[name](at_scale, unruly))
    assert re.findall("SinglePartition|Cartesian|Broadcast|Python|Pandas", plan) == []


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, unruly):
    plan = get_query_plan(QUERIES["sales_by_month_channel"](spark, unruly), "formatted")
    scan = re.search(
        r"sales_order\.parquet.*\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    assert all(
        predicate in scan[1]
        for predicate in ("In(status", "In(channel", "GreaterThanOrEqual(order_date")
    )
    expected_columns = {
        "order_id",
        "channel",
        "order_date",
        "shipping_address_id",
        "status",
        "total_amount",
    }
    assert set(re.findall(r"(\w+):", scan[2])) == expected_columns
    assert "struct<payment_id:bigint,order_id:bigint>" in plan


def test_lookup_uses_skew_join_between_aggregations_on_join_key(at_scale):
    at_scale.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    at_scale.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    at_scale.conf.set("spark.sql.shuffle.partitions", "32")
    df = at_scale.range(0, 150_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 1, id) AS key", "hash(id) AS size"
    )
    dim_df = (
        at_scale.range(150_000)
        .groupBy(expr("id div 2 AS key"))
        .agg(F.max("id").alias("value"))
    )
    totals = (
        lookup(df, dim_df, "key")
        .groupBy("key")
        .agg(F.sum("size").alias("size"), F.max("value").alias("value"))
    )
    result = totals.agg(F.max("size"), F.max("value"))
    result.collect()
    assert "skew=true" in get_query_plan(result)


@pytest.mark.parametrize(
    ("fact", "hot_keys"),
    [(ORDERS, {"customer_id", "shipping_address_id"}), (SESSIONS, {"customer_id"})],
)
def test_fact_load_uses_skew_joins_for_hot_keys(at_scale, shop, root, fact, hot_keys):
    shop.web_sale()
    extracts = shop.extracts(at_scale)
    star = load_star(extracts, Warehouse(at_scale, root), [], [CUSTOMER])
    at_scale.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    at_scale.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "3")
    at_scale.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    at_scale.conf.set("spark.sql.shuffle.partitions", "16")
    large_df = extracts[fact.source].withColumn(
        fact.key, explode(sequence(lit(1), lit(60_000).cast("long")))
    )
    skewed_df = large_df.withColumns(
        dict.fromkeys(hot_keys, expr(f"IF({fact.key} % 3 = 0, 1, {fact.key})"))
    )

    validated_df = validate_fact_rows(
        fact, extracts.replacing({fact.source: materialize(skewed_df)}), star
    )
    result = validated_df.agg(F.max(xxhash64(*validated_df.columns)))
    result.collect()
    plan = get_query_plan(result)
    assert {
        key for key in hot_keys if re.search(rf"skew=true\) \[[^\]]*{key}", plan)
    } == hot_keys
    assert fact is ORDERS or "SortAggregate" not in plan
