"""Per-channel load audit for warehouses built from a delivery that includes a channel table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.measures import zero_if_null
from tillhouse.marts.nps import nps_cube
from tillhouse.marts.sales import sales_cube
from tillhouse.marts.store import read_mart
from tillhouse.operators.grids import union_all
from tillhouse.sources.ingest import LAYER
from tillhouse.star.model import NPS_RESPONSES, CHANNEL, ORDERS
from tillhouse.star.views import StoredStar

# Source table -> (fact, cube mart, KPI measure), for facts with a channel dimension.
CHANNEL_KPIS = {
    "sales_order": (ORDERS, sales_cube, "revenue"),
    "nps_response": (NPS_RESPONSES, nps_cube, "nps"),
}


def channel_audit(star: StoredStar) -> DataFrame:
    """Return the row count, channel, ``loaded_rows`` and ``mart_value`` per source table and ``channel_id``.

    ``mart_value`` is the overall revenue or NPS for the channel name, which several ids may share. A table without
    ``channel_id`` produces a single row. Requires the extracts to be stored in the warehouse.
    """
    warehouse = star.warehouse
    total_label = star.settings.total_label
    channel_df = star.dimension(CHANNEL).selectExpr(
        "channel_id", "channel_key", "code AS channel_code", "name AS channel_name"
    )

    def audit_table(table: str) -> DataFrame:
        source_df = warehouse.read(f"{LAYER}/{table}")
        row_count = count("*").alias("row_count")
        if "channel_id" not in source_df.columns:
            return source_df.agg(row_count)
        counts_df = (
            source_df.groupBy("channel_id")
            .agg(row_count)
            .join(channel_df, "channel_id", "left")
        )
        if table not in CHANNEL_KPIS:
            return counts_df
        fact, cube, measure = CHANNEL_KPIS[table]
        cube_df = read_mart(warehouse, cube)
        for col_name in {"month", "province"} & set(cube_df.columns):
            cube_df = cube_df.filter(col(col_name) == total_label)
        kpi_df = cube_df.selectExpr(
            "channel AS channel_name", f"{measure} AS mart_value"
        )
        with_kpi_df = counts_df.join(kpi_df, "channel_name", "left")
        joined_df = with_kpi_df.join(
            star.fact(fact).groupBy("channel_key").count(), "channel_key", "left"
        )
        return joined_df.withColumn("loaded_rows", zero_if_null("count"))

    audits = union_all(
        audit_table(table).withColumn("table_name", lit(table))
        for table in warehouse.tables(LAYER)
    )
    return audits.select(
        "table_name",
        "channel_id",
        "row_count",
        *channel_df.columns[1:],
        "loaded_rows",
        "mart_value",
    )
