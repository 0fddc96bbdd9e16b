"""The export job: every mart as CSV in a fixed row order, so that two runs can be compared record by record."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, nullif

from tillhouse.marts.reconcile import all_time_ranking
from tillhouse.marts.store import MARTS, export_sorted, read_mart
from tillhouse.operators.grids import union_all
from tillhouse.operators.lookups import lookup
from tillhouse.operators.numbering import number_rows
from tillhouse.session import map_concurrently
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RANKING = all_time_ranking.__name__
# The columns by which records of any export are compared: their type, and where each may come from, by preference.
RECORD_COLUMNS = {
    "period": ("string", "date", "period", "month"),
    **{
        name: ("string", name)
        for name in (
            "channel",
            "province",
            "province_code",
            "source",
            "product",
            "category",
        )
    },
    "rank": ("bigint", "rank", "month_rank"),
    "value": ("double", "revenue", "item_revenue", "active_users", "nps"),
}


def export_marts(
    warehouse: Warehouse, marts: Iterable = MARTS
) -> dict[str, tuple[str, int]]:
    """Export and publish stored marts and the whole all-time product ranking. Returns each one's folder and rows."""
    tables = {mart.__name__: read_mart(warehouse, mart) for mart in marts} | {
        RANKING: all_time_ranking(warehouse)
    }

    def export(name: str) -> tuple[str, int]:
        count = export_sorted(warehouse, name, tables[name]).count()
        (folder,) = warehouse.folders(f"export/{name}").values()
        log.info("Exported %d rows of %s to %s", count, name, folder)
        return folder, count

    report = dict(zip(tables, map_concurrently(warehouse.spark, export, tables)))
    warehouse.publish()
    return report


def read_exported_records(warehouse: Warehouse, names: Iterable[str]) -> DataFrame:
    """The records of exports as read back, with their ``position`` from 1 through a table's files in name order."""

    def records(name: str) -> DataFrame:
        rows, shown = warehouse.read(f"export/{name}"), []
        for column, (kind, *sources) in RECORD_COLUMNS.items():
            value = next(
                (col(source) for source in sources if source in rows.columns), lit(None)
            ).cast(kind)
            shown.append(
                (nullif(value, lit("")) if kind == "string" else value).alias(column)
            )
        place = col("_metadata.file_name").alias(
            "file"
        ), monotonically_increasing_id().alias("place")
        return rows.select(lit(name).alias("table_name"), *place, *shown)

    numbered = number_rows(
        union_all(map(records, names)), ["table_name", "file", "place"], "number"
    )
    firsts = numbered.groupBy("table_name").agg(F.min("number").alias("first"))
    placed = lookup(numbered, firsts, "table_name")
    return placed.selectExpr(
        "table_name", "number - first + 1 AS position", *RECORD_COLUMNS
    )
