"""Support for normalized extracts: table dumps of the order system's database, which has a separate channel table.

These deliveries have thirteen tables. Orders and NPS responses reference ``channel`` by ID, accounts are stored in
``customer``, and the columns that the extract job adds from other systems are missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillhouse.operators.lookups import lookup
from tillhouse.settings import Settings
from tillhouse.sources.schemas import (
    CHANNEL_COLUMNS,
    CHANNEL_TABLE,
    EXTRACT_COLUMNS,
    ID,
)

STORED_NAMES = {"customer_account": "customer"}
EXTRACT_NAMES = {stored_name: table for table, stored_name in STORED_NAMES.items()}
# Default values for the missing columns. Tariffs come from the settings instead.
MISSING_COLUMN_DEFAULTS = {
    "province": {"shipping_tariff": None, "has_depot": False, "hub_cities": None},
    "payment": {"reversed_at": None},
}
NORMALIZED_COLUMNS: dict[str, dict[str, str]] = {CHANNEL_TABLE: CHANNEL_COLUMNS} | {
    STORED_NAMES.get(table, table): dict(
        ("channel_id", ID) if name == "channel" else (name, dtype)
        for name, dtype in columns.items()
        if name not in MISSING_COLUMN_DEFAULTS.get(table, {})
    )
    for table, columns in EXTRACT_COLUMNS.items()
}


def denormalize(
    read_table: Callable[[str], DataFrame], table: str, settings: Settings
) -> DataFrame:
    """Build an extract with its declared columns from the normalized tables returned by ``read_table``.

    Orders and NPS responses also keep ``channel_id`` and gain ``channel_name``. An ID missing from the channel table
    gets a null name and is used as the channel code.
    """
    df = read_table(STORED_NAMES.get(table, table))
    if table == CHANNEL_TABLE:
        return df
    schema = EXTRACT_COLUMNS[table]
    if "channel" in schema:
        channels = (
            read_table(CHANNEL_TABLE)
            .distinct()
            .toDF("channel_id", "channel", "channel_name")
        )
        joined_df = lookup(df, channels, "channel_id").withColumn(
            "channel", expr("nvl(channel, string(channel_id))")
        )
        return joined_df.select(*schema, "channel_id", "channel_name")
    defaults = {
        name: lit(value)
        for name, value in MISSING_COLUMN_DEFAULTS.get(table, {}).items()
    }
    if table == "province":
        fees = (
            when(col("province_id") == province_id, str(fee))
            for province_id, fee in settings.shipping_tariffs
        )
        defaults["shipping_tariff"] = coalesce(*fees, lit(None))
    return df.select(
        *(
            defaults.get(name, col(name)).cast(dtype).alias(name)
            for name, dtype in schema.items()
        )
    )
