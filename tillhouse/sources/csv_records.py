"""Split CSV files of any size into records in parallel, supporting line breaks in quoted fields.

Quotes are escaped by doubling, so a line with an odd quote count either opens or closes a multiline record.
The number of such lines before it in the file determines which. Misplaced quotes fail the read before any lines
are collected into records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.measures import zero_if_null, sums
from tillhouse.session import materialize, materialize_and_observe
from tillhouse.sources.schemas import ExtractError

FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
VALID_RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\r?\z"
# A larger multiline record indicates two stray quotes far apart, and would have to fit in one task's memory.
MAX_RECORD_BYTES = 2**26
MALFORMED_QUOTE_ERROR = "a quote is misplaced or never closed"
HEADER_MISMATCH_ERROR = "a part file has another header"


def split_records(spark: SparkSession, table: str, path: str, header: str) -> DataFrame:
    """Split a file, or each file in a folder, into raw ``record`` strings, excluding the ``header`` line.

    A first pass counts lines with an odd quote count per block. With none, each line is a record and isn't shuffled.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("record"),
        ((octet_length("value") - octet_length(replace("value", lit('"')))) % 2).alias(
            "odd"
        ),
        col("value").isin(header, f"{header}\r").alias("like_header"),
    )
    block_counts = lines.groupBy("file", "block").agg(
        *sums("odd"),
        expr("count_if(like_header) AS headers"),
        expr("min_by(like_header, place) AS starts_with_header"),
        bool_or(_is_misquoted(lit(0))).alias("misquoted"),
    )
    validation_flags = struct(
        expr("any(block = 0 AND NOT starts_with_header)"),
        expr("any(odd > 0 OR misquoted OR headers > int(block = 0))"),
    )
    block_stats, (has_header_mismatch, needs_assembly) = materialize_and_observe(
        block_counts, validation_flags
    )
    if has_header_mismatch:
        raise ExtractError(f"{table}: {HEADER_MISMATCH_ERROR}")
    return (
        _assemble_records(table, lines, block_stats)
        if needs_assembly
        else lines.filter("NOT like_header").select("record")
    )


def _assemble_records(
    table: str, lines: DataFrame, block_stats: DataFrame
) -> DataFrame:
    # With one row per block, each window partition fits in a single task, even for a multi-terabyte file.
    block_prefix_sums = block_stats.select(
        "file",
        "block",
        _preceding_odd_line_count(Window.partitionBy("file").orderBy("block")).alias(
            "earlier"
        ),
    )
    block_window = Window.partitionBy("file", "block").orderBy("place")
    numbered_lines = lines.join(block_prefix_sums, ["file", "block"]).withColumns(
        {
            "before": col("earlier") + _preceding_odd_line_count(block_window),
            "number": row_number().over(block_window),
        }
    )
    data_lines = materialize(
        numbered_lines.filter("block > 0 OR number > 1").withColumn(
            "misquoted", _is_misquoted(col("before"))
        )
    )

    is_fragment = expr("odd = 1 OR before % 2 = 1")
    by_record = data_lines.filter(is_fragment | col("misquoted")).groupBy(
        "file", expr("before div 2")
    )
    is_malformed_sql = f"any(misquoted) OR sum(odd) != 2 OR sum(octet_length(record) + 1) > {MAX_RECORD_BYTES}"
    if (
        not by_record.agg(expr(is_malformed_sql).alias("faulty"))
        .filter("faulty")
        .isEmpty()
    ):
        raise ExtractError(f"{table}: {MALFORMED_QUOTE_ERROR}")
    sorted_fragments = expr(
        "array_sort(collect_list(struct(block, number, record))).record"
    )
    multiline_records = by_record.agg(
        array_join(sorted_fragments, "\n").alias("record")
    )
    return (
        data_lines.filter(~is_fragment)
        .select("record")
        .union(multiline_records.select("record"))
    )


def _is_misquoted(preceding_odd_count: Column) -> Column:
    """Return whether a line is invalid CSV after balancing any quotes opened or closed on other lines."""
    opening_quote, closing_quote = (
        when(count % 2 == 1, '"').otherwise("")
        for count in (preceding_odd_count, preceding_odd_count + col("odd"))
    )
    return col("record").contains('"') & ~concat(
        opening_quote, "record", closing_quote
    ).rlike(VALID_RECORD_PATTERN)


def _preceding_odd_line_count(window: WindowSpec) -> Column:
    return zero_if_null(
        F.sum("odd").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
