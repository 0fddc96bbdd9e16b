"""Row-level diff between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def table_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows found in only one table, with a leading ``side`` of 'old' or 'new'. Nulls compare equal."""
    combined = old_df.withColumn("_new", lit(False)).unionByName(
        new_df.withColumn("_new", lit(True))
    )
    distinct_rows = combined.groupBy(*old_df.columns).agg(
        F.min("_new").alias("_only_new"), F.max("_new").alias("_in_new")
    )
    side = when(col("_in_new"), "new").otherwise("old")
    return distinct_rows.filter("_only_new = _in_new").select(
        side.alias("side"), *old_df.columns
    )
