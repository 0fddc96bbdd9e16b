"""Exact sets of integer ids, with a fraction of the usual shuffle.

Ids are packed 64 to a word: one bit each, under the number of their word. Neighbouring ids, as an order system
hands them out, then merge on the map side, and so do copies. Scattered ids cost what a plain distinct count does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    expr,
    isnotnull,
    when,
)

from tillhouse.functions.measures import zero_if_null
from tillhouse.operators.lookups import lookup
from tillhouse.session import materialize

WORD_BITS = 6
COUNTERS_PER_ROW = 16


def bitmap_word_index(name: str) -> Column:
    """The number of the word that holds an id."""
    return expr(f"shiftright(bigint(`{name}`), {WORD_BITS})")


def bitmap_bit_mask(name: str) -> Column:
    """The id's own bit in its word."""
    return expr(f"shiftleft(1L, int(`{name}` & {2**WORD_BITS - 1}))")


def count_distinct_ids(
    rows: DataFrame, id_column: str, by: Sequence[str], **conditions: Column
) -> DataFrame:
    """Per group, count the distinct values of the non-null ``id_column`` that meet each named condition."""
    bit = bitmap_bit_mask(id_column)
    words = rows.groupBy(*by, bitmap_word_index(id_column)).agg(
        *(
            bit_or(when(holds, bit).otherwise(0)).alias(name)
            for name, holds in conditions.items()
        )
    )
    return words.groupBy(*by).agg(
        *(zero_if_null(F.sum(bit_count(name))).alias(name) for name in conditions)
    )


def count_occurrences(rows: DataFrame, id_column: str, by: Sequence[str]) -> DataFrame:
    """Per group, each id, null included, with its ``occurrences``. Neighbours share a row of counters on the way."""
    slot = f"nvl(`{id_column}` & {COUNTERS_PER_ROW - 1}, 0)"
    counters = ", ".join(
        f"count_if({slot} = {number})" for number in range(COUNTERS_PER_ROW)
    )
    blocks = rows.groupBy(*by, expr(f"`{id_column}` - {slot} AS _first")).agg(
        expr(f"array({counters}) AS _counts")
    )
    slots = blocks.selectExpr(
        *by, "_first", "posexplode(_counts) AS (_slot, occurrences)"
    ).filter("occurrences > 0")
    return slots.selectExpr(*by, f"_first + _slot AS `{id_column}`", "occurrences")


def build_id_bitmap(
    rows: DataFrame, id_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """The set of ids per group, as rows of a ``word`` and its ``bits``."""
    words = rows.groupBy(*by, bitmap_word_index(id_column).alias("word"))
    return words.agg(bit_or(bitmap_bit_mask(id_column)).alias("bits"))


def materialize_id_bitmap(rows: DataFrame, id_column: str) -> DataFrame:
    """:func:`pack_ids` computed now. Its size is then known, so a small set is broadcast before any row is shuffled."""
    return materialize(build_id_bitmap(rows, id_column))


def with_membership(
    rows: DataFrame, id_column: str, packed: DataFrame, name: str, spread_nulls_by: str
) -> DataFrame:
    """Add the column ``name``: whether a row's id is in the packed set. A null id isn't."""
    probes = rows.withColumn("_word", bitmap_word_index(id_column))
    words = packed.selectExpr("word", "bits AS _bits")
    probed = lookup(probes, words, {"_word": "word"}, spread_nulls_by=spread_nulls_by)
    is_member = isnotnull("_bits") & (
        col("_bits").bitwiseAND(bitmap_bit_mask(id_column)) != 0
    )
    return probed.withColumn(name, is_member).drop("_word", "_bits")


def filter_not_in_bitmap(
    rows: DataFrame, id_column: str, packed: DataFrame
) -> DataFrame:
    """The rows whose id is neither null nor in the set that :func:`pack_ids` made."""
    return (
        _probe_bitmap(rows, id_column, packed, (), "left")
        .filter("NOT _among")
        .drop("_among")
    )


def filter_in_bitmap(
    rows: DataFrame, id_column: str, packed: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """The rows whose id is in their group's packed set."""
    return (
        _probe_bitmap(rows, id_column, packed, by, "inner")
        .filter("_among")
        .drop("_among")
    )


def find_missing_ids(
    used: DataFrame, known: DataFrame, id_column: str, by: Sequence[str]
) -> DataFrame:
    """Per group, the packed set of ids that ``used`` has and ``known`` lacks, found without a join."""
    sides = [
        side.selectExpr(*by, id_column, f"{side is known} AS known")
        for side in (used, known)
    ]
    ids = sides[0].union(sides[1]).dropna(subset=[id_column])
    bit = bitmap_bit_mask(id_column)
    is_known = col("known")
    used_bits, known_bits = (
        bit_or(when(side, bit).otherwise(0)) for side in (~is_known, is_known)
    )
    words = ids.groupBy(*by, bitmap_word_index(id_column).alias("word"))
    return words.agg(
        used_bits.bitwiseAND(bitwise_not(known_bits)).alias("bits")
    ).filter("bits != 0")


def _probe_bitmap(
    rows: DataFrame, id_column: str, packed: DataFrame, by: Sequence[str], how: str
) -> DataFrame:
    probes = rows.filter(isnotnull(id_column)).withColumn(
        "_word", bitmap_word_index(id_column)
    )
    keys = {"_word": "word", **{name: name for name in by}}
    probed = lookup(probes, packed.selectExpr(*by, "word", "bits AS _bits"), keys, how)
    return probed.withColumn(
        "_among", zero_if_null("_bits").bitwiseAND(bitmap_bit_mask(id_column)) != 0
    ).drop("_word", "_bits")
