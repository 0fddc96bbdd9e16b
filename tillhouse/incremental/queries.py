"""End-to-end updates. Each builds a scratch warehouse from a folder of extracts and applies its change feed."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.deliveries import read_delivery
from tillhouse.incremental.facts import classify_merged_rows
from tillhouse.incremental.update import UpdateResult, apply_delivery
from tillhouse.marts.store import PRODUCTS, write_subjects
from tillhouse.plans.refresh import full_refresh
from tillhouse.session import create_scratch_folder
from tillhouse.sources.extracts import open_extracts
from tillhouse.sources.warehouse import Warehouse, scratch_warehouse
from tillhouse.star.load import load_star
from tillhouse.star.model import ITEMS, ORDERS

# Time between the extracts' cutoff and the change feed's cutoff.
FEED_SPAN = timedelta(weeks=2)


def _run_update(spark: SparkSession, folder: str, root: str) -> UpdateResult:
    settings = Warehouse(spark, root).settings
    extended_settings = replace(settings, last_day=settings.last_day + FEED_SPAN)
    return apply_delivery(spark, root, read_delivery(spark, folder), extended_settings)


def warehouse_incremental_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply an incremental delivery and return added and removed row counts for all thirty warehouse tables."""
    root = create_scratch_folder(spark, "warehouse")
    full_refresh(spark, folder, root)
    return _run_update(spark, folder, root).summary()


def incremental_line_fact_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Apply an incremental delivery and return every order line present before or after it, with its change type."""
    warehouse = scratch_warehouse(spark)
    dimensions = {*ORDERS.parents.values(), *ITEMS.parents.values()}
    write_subjects(
        load_star(open_extracts(spark, folder), warehouse, [ITEMS], dimensions),
        [PRODUCTS],
    )
    warehouse.publish(extracts=folder)
    result = _run_update(spark, folder, str(warehouse.root))
    return classify_merged_rows(result.merges[ITEMS], result.star)
