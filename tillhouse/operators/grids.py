"""Build small literal tables and densify data with rows for missing combinations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, explode, lead, lit, sequence, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed ``rows`` in the query plan, so Spark knows their size and needs no Python worker to read them."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def explode_combinations(
    df: DataFrame, values_by_col: Mapping[str, Sequence | Column]
) -> DataFrame:
    """Repeat each row per combination of ``values_by_col``, which maps new columns to a short list or an array column.

    Rows are exploded within their partition, without a join or a shuffle.
    """
    for name, values in values_by_col.items():
        df = df.withColumn(
            name, explode(values if isinstance(values, Column) else lit(list(values)))
        )
    return df


def fill_gaps(
    df: DataFrame,
    by: Sequence[str],
    step_col: str,
    last_step: Column,
    zero: Sequence[str],
) -> DataFrame:
    """Forward-fill each row over gaps in ``step_col``, a date or number, until its group's next row or ``last_step``.

    The columns in ``zero`` are set to 0 in the added rows. A group has one row per step, so its size is bounded.
    """
    fill_until = coalesce(
        lead(step_col).over(Window.partitionBy(*by).orderBy(step_col)) - 1, last_step
    )
    filled = df.withColumn("_until", fill_until).withColumn(
        "_step", explode(sequence(step_col, "_until"))
    )
    zero_filled = {
        name: when(col("_step") == col(step_col), col(name)).otherwise(0)
        for name in zero
    }
    return filled.withColumns({**zero_filled, step_col: col("_step")}).drop(
        "_until", "_step"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
