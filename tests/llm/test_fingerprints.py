from __future__ import annotations

import random
from itertools import groupby
from string import ascii_letters

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_as_dict
from tests.llm.corpus import edge_case_rows, table
from tillhouse.llm.fingerprints import (
    ALPHABET,
    MULTIPLIER,
    fingerprint_documents,
    fingerprint_similarity,
    piecewise_hash,
)
from tillhouse.operators.grids import literal_table


def random_letters(seed: int, length: int) -> str:
    return "".join(random.Random(seed).choices(ascii_letters + " é", k=length))


def reference_signature(text: str, block_size: int) -> str:
    """Compute the expected signature with a sequential, byte-by-byte rolling hash."""
    window = 0
    chunk_hashes = [0]
    multiplier = int(MULTIPLIER)
    for byte in text.encode():
        window = window >> 8 | byte << 56
        window_hash = (window | 0xFF) * multiplier % 2**64
        window_hash = (window_hash ^ window_hash >> 32) * multiplier % 2**64
        chunk_hashes[-1] += window_hash
        if window_hash < 2**64 // block_size:
            chunk_hashes.append(0)
    return "".join(
        chr(ALPHABET[chunk_hash * multiplier % 2**64 >> 58])
        for chunk_hash, _ in groupby(chunk_hashes)
        if chunk_hash
    )


def test_signatures_match_reference_rolling_hash(spark):
    rows = [
        *edge_case_rows(),
        *(
            (length, random_letters(length, length))
            for length in (3, 64, 65, 5000, 280_000)
        ),
    ]
    actual = fingerprint_documents(table(spark, rows)).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    for (_, text), (_, fingerprint) in zip(rows, actual):
        block_size = int(fingerprint.partition(":")[0])
        assert (
            fingerprint
            == f"{block_size}:{reference_signature(text or '', block_size)}:{reference_signature(text or '', 2 * block_size)}"
        )
        assert len(fingerprint) < 300


def test_similarity_reflects_text_overlap(spark):
    text = random_letters(1, 6000)
    variants = {
        "same": text,
        "shifted": "a new opening " + text,
        "quarter": text[:4500] + random_letters(2, 1500),
        "doubled": text + random_letters(3, 6000),
        "unrelated": random_letters(4, 6000),
        "far shorter": text[:500],
    }
    pairs_df = literal_table(
        spark, variants.items(), "name string, b string"
    ).withColumn("a", lit(text))
    left = piecewise_hash(col("a"))
    right = piecewise_hash(col("b"))
    scores_df = pairs_df.select(
        "name",
        fingerprint_similarity(left, right).alias("forth"),
        fingerprint_similarity(right, left).alias("back"),
    )
    scores = collect_as_dict(scores_df, "name", "forth back")
    assert all(forward == reverse for forward, reverse in scores.values())
    assert [scores[name][0] for name in variants] == pytest.approx(
        [1, 0.97, 0.75, 0.5, 0, 0], abs=0.15
    )
    assert scores["same"][0] == 1 > scores["shifted"][0]


def test_fingerprints_are_compared_at_common_block_size(spark):
    cases = [
        ("4:abcd:xy", "4:abed:zz", 0.75),
        ("4:abcd:xy", "8:xyzw:q", 0.5),
        ("4:abcd:xy", "16:abcd:xy", 0.0),
        ("1::", "1::", 1.0),
        ("1::", "1:a:a", 0.0),
        (None, "1::", 0.0),
    ]
    pairs_df = literal_table(spark, cases, "one string, other string, expected double")
    assert (
        pairs_df.filter(
            ~fingerprint_similarity(col("one"), col("other")).eqNullSafe(
                col("expected")
            )
        ).collect()
        == []
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(table(spark, [])).isEmpty()
