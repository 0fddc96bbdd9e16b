"""A DataFrame-backed Bloom filter that lets most rows skip a shuffle."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.session import materialize

log = logging.getLogger(__name__)

FILTER_WORDS = 1 << 24
MIN_FOLDED_WORDS = 1 << 10
MAX_FILTER_WORDS = 1 << 29
WORD_BITS = 64
BLOCK_WORDS = 32
BITS_PER_KEY = 4
# Fill ratios (fraction of bits set), giving false positive rates of about 0.1% and 90% respectively.
FOLDED_FILL, USELESS_FILL = 1 / 8, 0.975


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter: a key sets ``BITS_PER_KEY`` bits in one of ``size`` 64-bit words.

    A lookup is a single broadcast join. The filter is built with ``max_words`` words, then folded in half while it
    stays sparse, so the broadcast takes 4 to 8 bytes per key and never exceeds ``max_words``. With up to four keys
    per word, the false positive rate is under 1%. It rises as the filter fills, but there are no false negatives.
    A saturated filter has no ``blocks``: it is not broadcast and reports every key as possibly present.
    """

    blocks: DataFrame | None
    size: int

    @classmethod
    def of(
        cls, rows: DataFrame, key: Column, max_words: int = FILTER_WORDS
    ) -> BloomFilter:
        """Build a filter containing every key in ``rows``."""
        return cls._merged(rows.select(*_word_and_mask(key, max_words)), max_words)

    @classmethod
    def of_repeated(
        cls, rows: DataFrame, key: Column, max_words: int = FILTER_WORDS
    ) -> BloomFilter:
        """Build a filter from (word, mask) pairs seen more than once. Only pair counts are shuffled, not rows."""
        position_counts = rows.groupBy(*_word_and_mask(key, max_words)).count()
        return cls._merged(position_counts.filter(col("count") > 1), max_words)

    @classmethod
    def _merged(cls, positions: DataFrame, size: int) -> BloomFilter:
        if not 0 < size <= MAX_FILTER_WORDS:
            raise ValueError(
                f"A filter is broadcast, so it must have 1 to {MAX_FILTER_WORDS} words, not {size}"
            )
        words = materialize(
            positions.groupBy("_word").agg(bit_or("_mask").alias("_mask"))
        )
        set_bits = words.selectExpr("nvl(sum(bit_count(_mask)), 0)").first()[0]
        if set_bits > USELESS_FILL * WORD_BITS * size:
            log.warning(
                "A Bloom filter of %d words is full, so no row skips the shuffle", size
            )
            return cls(None, size)
        while (
            size % 2 == 0
            and size > MIN_FOLDED_WORDS
            and set_bits <= FOLDED_FILL * WORD_BITS * size / 2
        ):
            size //= 2
        return cls(materialize(_fold_words(words, size)), size)

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by key into (definitely absent, possibly present) without a shuffle."""
        if self.blocks is None:
            return rows.limit(0), rows
        hashed = rows.select("*", *_word_and_mask(key, self.size)).select(
            "*", _block_index()
        )
        probed = hashed.join(broadcast(self.blocks), "_block", "left")
        might_contain = expr(
            f"nvl(_words[int(_word % {BLOCK_WORDS})], 0) & _mask = _mask"
        )
        return probed.filter(~might_contain).select(*rows.columns), probed.filter(
            might_contain
        ).select(*rows.columns)


def _word_and_mask(key: Column, size: int) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    bit_offsets = (
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in bit_offsets
        ),
    )
    return (shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % size).alias(
        "_word"
    ), mask.alias("_mask")


def _block_index() -> Column:
    return expr(f"_word DIV {BLOCK_WORDS}").alias("_block")


def _fold_words(words: DataFrame, size: int) -> DataFrame:
    """Fold a filter to ``size`` words, a divisor of its word count, and pack them in blocks to cut per-row overhead."""
    word_masks = (
        expr(f"bit_or(IF(_word % {BLOCK_WORDS} = {offset}, _mask, 0L))")
        for offset in range(BLOCK_WORDS)
    )
    return (
        words.withColumn("_word", col("_word") % size)
        .groupBy(_block_index())
        .agg(array(*word_masks).alias("_words"))
    )
