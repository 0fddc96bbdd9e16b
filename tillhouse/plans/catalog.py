"""Expose warehouse tables as temporary views for ad hoc SQL."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.ingest import AMENDED, warehouse_extracts
from tillhouse.sources.schemas import EXTRACT_COLUMNS
from tillhouse.sources.warehouse import MissingTableError, Warehouse
from tillhouse.streaming import settlement

# View name prefix for each layer exposed to SQL.
VIEW_PREFIXES = {
    "source": "",
    "star": "",
    "mart": "",
    "quarantine": "rejected_",
    "stream": "stream_",
}


def register_views(warehouse: Warehouse, extracts: Mapping[str, DataFrame]) -> None:
    """Register ``extracts`` and every dimension, fact and mart as temporary views under their table names.

    Quarantine tables are prefixed with ``rejected_`` and streaming outputs with ``stream_``.
    Views stay pinned to the release they were created from.
    """
    for layer, prefix in VIEW_PREFIXES.items():
        for table in warehouse.tables(layer):
            warehouse.read(f"{layer}/{table}").createOrReplaceTempView(prefix + table)
    if settlement.STATE_TABLE in warehouse:
        settlement.current_settlements(warehouse).createOrReplaceTempView(
            f"stream_{settlement.JOB}"
        )
    for table, df in extracts.items():
        df.createOrReplaceTempView(table)


def run_sql(spark: SparkSession, root: str, statement: str) -> DataFrame:
    """Run Spark SQL against the warehouse at ``root`` and the extracts used for its last refresh.

    The extracts also include all later deliveries. They are opened only if the statement references one, so other
    queries still work after the extracts have been archived.
    """
    warehouse = Warehouse(spark, root)
    if not warehouse.release:
        raise MissingTableError(
            f"Nothing has been published at {root}; run the refresh first"
        )
    tokens = re.findall(r"\w+", statement.lower())
    views = {}
    tables = {*EXTRACT_COLUMNS, *warehouse.tables(AMENDED)}.intersection(tokens)
    if tables and warehouse.notes.get("extracts"):
        extracts = warehouse_extracts(warehouse)
        views = {
            table: (
                extracts[table]
                if table in EXTRACT_COLUMNS
                else extracts.delivered(table)
            )
            for table in tables
        }
    register_views(warehouse, views)
    return spark.sql(statement)
