from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tests.test_scale import get_query_plan
from tillhouse.llm.bloom import (
    BLOCK_WORDS,
    MAX_FILTER_WORDS,
    MIN_FOLDED_WORDS,
    BloomFilter,
)

NON_MEMBER_COUNT = 100_000


def measure_false_positive_rate(spark, bloom: BloomFilter, num_keys: int) -> float:
    """Return the false positive rate of a filter built on ``range(num_keys)``, asserting no false negatives."""
    absent_df, maybe_present_df = bloom.split(
        spark.range(num_keys + NON_MEMBER_COUNT), col("id")
    )
    true_positives, false_positives = maybe_present_df.selectExpr(
        f"count_if(id < {num_keys})", f"count_if(id >= {num_keys})"
    ).first()
    assert (true_positives, absent_df.count()) == (
        num_keys,
        NON_MEMBER_COUNT - false_positives,
    )
    return false_positives / NON_MEMBER_COUNT


@pytest.mark.parametrize("keys", [3_000, 130_000])
def test_filter_size_scales_with_key_count(spark, keys):
    bloom = BloomFilter.of(spark.range(keys), col("id"))
    assert 3.5 * keys <= 8 * bloom.size <= 8 * keys
    assert bloom.blocks.count() <= bloom.size / BLOCK_WORDS
    assert measure_false_positive_rate(spark, bloom, keys) < 0.002


@pytest.mark.parametrize("max_words", [4096, 5001])
def test_filter_size_is_capped_at_max_words(spark, max_words):
    num_keys = 4 * max_words
    bloom = BloomFilter.of(spark.range(num_keys), col("id"), max_words)
    assert bloom.size == max_words
    assert measure_false_positive_rate(spark, bloom, num_keys) < 0.01


def test_saturated_filter_is_not_broadcast(spark):
    bloom = BloomFilter.of(spark.range(10_000), col("id"), 16)
    assert measure_false_positive_rate(spark, bloom, 10_000) == 1
    assert not any(
        "Broadcast" in get_query_plan(df)
        for df in bloom.split(spark.range(9), col("id"))
    )


def test_empty_filter_matches_no_rows(spark):
    bloom = BloomFilter.of(spark.range(0), col("id"))
    assert (bloom.size, measure_false_positive_rate(spark, bloom, 0)) == (
        MIN_FOLDED_WORDS,
        0,
    )


def test_rejects_filter_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="is broadcast"):
        BloomFilter.of(spark.range(1), col("id"), 2 * MAX_FILTER_WORDS)
