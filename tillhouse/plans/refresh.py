"""Full refresh job: rebuild the whole warehouse from one delivery of extracts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.dates import key_month
from tillhouse.marts.reconcile import compute_mart_totals, assert_totals_match
from tillhouse.marts.store import write_all_marts
from tillhouse.operators.grids import literal_table
from tillhouse.plans.catalog import register_views
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.extracts import open_extracts
from tillhouse.sources.ingest import AMENDED, store_extracts, stored_extracts
from tillhouse.sources.schemas import EXTRACT_COLUMNS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.load import load_star
from tillhouse.star.model import DIMENSIONS, FACTS, Dimension, Fact
from tillhouse.star.reconcile import compute_control_totals, require_reconciled
from tillhouse.star.views import UNPARTITIONED, StoredStar

log = logging.getLogger(__name__)

SUMMARY_COLUMNS = (
    "table_name string, layer string, row_count bigint, rejected_rows bigint"
)


def full_refresh(
    spark: SparkSession,
    extract_folder: str,
    root: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    strict: bool = False,
    by_month: bool = True,
    keep_extracts: bool = False,
) -> DataFrame:
    """Load, validate, reconcile and export the star schema and marts, then publish at ``root`` and register views.

    The run fails fast, leaving readers on the previous release. ``strict`` and ``by_month`` are passed to
    :func:`load_star`. Incremental updates re-read the extracts, so they must remain in ``extract_folder`` unless
    ``keep_extracts`` is set, which stores typed copies in the warehouse. Returns the :func:`table_sizes` summary.
    """
    extracts = open_extracts(
        spark, extract_folder, settings, verify=True, parse_once=not keep_extracts
    )
    warehouse = Warehouse(spark, root)
    warehouse.settings = extracts.settings
    warehouse.forget(AMENDED)
    if keep_extracts:
        store_extracts(extracts, warehouse)
        extracts = stored_extracts(warehouse)
    star = load_star(extracts, warehouse, strict=strict, by_month=by_month)
    log.info("Loaded the star; building marts and exports")
    run_concurrently(
        spark,
        lambda: _build_marts(star),
        lambda: _export_star(star, by_month),
        lambda: require_reconciled(compute_control_totals(extracts, star)),
    )

    summary_df = table_sizes(warehouse)
    warehouse.publish(extracts=extract_folder, built_on_source=keep_extracts)
    log.info("Published release %d of %s", warehouse.release, root)
    register_views(warehouse, {table: extracts[table] for table in EXTRACT_COLUMNS})
    return summary_df


def _build_marts(star: StoredStar) -> None:
    write_all_marts(star)
    assert_totals_match(compute_mart_totals(star.warehouse))


def _export_star(star: StoredStar, by_month: bool) -> None:
    """Export the star schema. Facts keep their partitioning so that updates can overwrite individual partitions."""

    def export_table(table: Dimension | Fact) -> None:
        if isinstance(table, Dimension):
            star.warehouse.export(f"export/{table.name}", star.dimension(table))
        else:
            partition_col = key_month("date_key") if by_month else lit(UNPARTITIONED)
            star.warehouse.export_parts(
                f"export/{table.name}", star.fact(table), partition_col
            )

    map_concurrently(star.spark, export_table, (*FACTS, *DIMENSIONS))


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the layer, row count and rejected source row count for each dimension, fact and mart."""
    sources = {fact.name: fact.source for fact in FACTS}
    row_counts = warehouse.row_counts("star", "mart", "quarantine")
    summary = [
        (name, "mart", row_counts[f"mart/{name}"], 0)
        for name in warehouse.tables("mart")
    ]
    for name in warehouse.tables("star"):
        layer, rejected = (
            ("fact", row_counts[f"quarantine/{sources[name]}"])
            if name in sources
            else ("dimension", 0)
        )
        summary.append((name, layer, row_counts[f"star/{name}"], rejected))
    return literal_table(
        warehouse.spark, sorted(summary, key=lambda row: row[1]), SUMMARY_COLUMNS
    )
