"""Near-duplicate detection by SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Texts are split into words on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle size forms a
single shingle. Null or blank texts have fingerprint 0 and are matched like any other. Each connected component of
matching fingerprints forms a group of near-duplicates. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tillhouse.llm.bloom import BloomFilter
from tillhouse.llm.groups import join_groups, summarize_groups
from tillhouse.llm.texts import map_texts, to_utf8_bytes
from tillhouse.operators.components import connected_components
from tillhouse.session import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 65_535


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes, including repeats."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint(data.lower().split(), shingle_words)
                for data in to_utf8_bytes(texts)
            ],
            pa.int64(),
        )

    return map_texts(text, compute_fingerprints, "long")


def _fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return int(np.packbits(2 * bit_counts > shingle_count).view("<i8")[0])


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` (its group's smallest id) and ``group_size``.

    Duplicate rows are counted separately. Rows with a null id are grouped too, but ``component_id`` is null only if
    every id in the group is null.
    """
    grouped = _group_near_duplicates(documents, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id"), "group_size"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    A Bloom filter of the rows that have duplicates avoids shuffling the text of nearly all unique rows.
    """
    duplicates = materialize(
        _group_near_duplicates(documents, shingle_words, max_distance).filter(
            "group_size > 1"
        )
    )
    rows = documents.select(struct("*").alias("row"), "doc_id", _row_key())
    unique, candidates = BloomFilter.of(duplicates, col("row_key")).split(
        rows, col("row_key")
    )
    keys_to_drop = duplicates.filter("row_key != first.row_key").selectExpr(
        "doc_id AS loser_id", "row_key AS loser_key"
    )
    retained = candidates.join(
        keys_to_drop, expr("doc_id <=> loser_id AND row_key = loser_key"), "left_anti"
    )
    return unique.unionByName(retained.dropDuplicates(["doc_id", "row_key"])).select(
        "row.*"
    )


def _row_key() -> Column:
    return xxhash64("doc_id", "text").alias("row_key")


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row with its group's ``first`` row and size. Each distinct fingerprint is searched only once."""
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    rows = materialize(documents.select("doc_id", _row_key(), fingerprint))
    first = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")).alias(
        "first"
    )
    distinct = materialize(
        summarize_groups(
            rows, "fingerprint", "row_key", first, count("*").alias("group_size")
        )
    )

    components = connected_components(find_hamming_pairs(distinct, max_distance))
    linked = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    aggregates = F.min("first").alias("first"), F.sum("group_size").alias("group_size")
    groups = summarize_groups(linked, "component", "fingerprint", *aggregates)
    merged = join_groups(
        linked.drop("first", "group_size"), groups, "component", "fingerprint"
    ).drop("component")
    unlinked = distinct.join(linked, "fingerprint", "left_anti")
    return join_groups(rows, unlinked.unionByName(merged), "fingerprint", "row_key")


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = 2,
    num_segments: int = 2,
    bucket_limit: int | None = None,
) -> DataFrame:
    """Find all pairs (``one``, ``other``) of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    The bits are split into segments, each of which indexes a table. Two close fingerprints must be closer still in
    at least one segment, so the search probes a small Hamming ball around each segment and then verifies the full
    distance of each candidate. A pair is returned once per segment that finds it.

    Buckets with more than ``bucket_limit`` fingerprints are never scanned. Probes that hit one enumerate the remaining
    bits and look up full fingerprints instead, which finds the same pairs. The default limit is the size of that
    enumeration, which bounds the cost of a probe regardless of cluster density.
    """
    if not (
        0 <= max_distance < FINGERPRINT_BITS and 0 < num_segments <= FINGERPRINT_BITS
    ):
        raise ValueError(
            f"Can't search {FINGERPRINT_BITS} bits in {num_segments} segments to a distance of {max_distance}"
        )
    radius, remainder = divmod(max_distance, num_segments)
    # If the first remainder + 1 segments all differ in more than radius bits, another differs in fewer than radius.
    segment_ids = range(min(num_segments, max_distance + 1))
    balls = [
        (range(index, FINGERPRINT_BITS, num_segments), radius - (index > remainder))
        for index in segment_ids
    ]
    if bucket_limit is None:
        bucket_limit = sum(
            comb(FINGERPRINT_BITS - FINGERPRINT_BITS // num_segments, flips)
            for flips in range(max_distance + 1)
        )

    queries = fingerprints.selectExpr("fingerprint AS one", "fingerprint AS probe")
    targets = fingerprints.selectExpr("fingerprint AS other")
    probes = _union(
        [
            _expand_hamming_ball(queries, bits, flips).withColumn(
                "segment", _bit_mask(bits)
            )
            for bits, flips in balls
        ]
    )
    probes = probes.withColumn("key", expr("probe & segment")).filter(
        "key <= one & segment"
    )
    index_df = targets.withColumn(
        "segment", explode(array(*(_bit_mask(bits) for bits, _ in balls)))
    )
    index_df = index_df.withColumn("key", expr("other & segment"))

    bucket_keys = ["segment", "key"]
    fallback_matches = []
    skewed_buckets = materialize(
        index_df.groupBy(bucket_keys).count().filter(col("count") > bucket_limit)
    )
    if not skewed_buckets.isEmpty():
        index_df = materialize(index_df.join(skewed_buckets, bucket_keys, "left_anti"))
        skewed_probes = materialize(
            probes.join(skewed_buckets, bucket_keys, "left_semi").repartition("one")
        )
        for bits, _ in balls:
            remaining_bits = [bit for bit in range(FINGERPRINT_BITS) if bit not in bits]
            full_probes = _expand_hamming_ball(
                skewed_probes.filter(col("segment") == _bit_mask(bits)),
                remaining_bits,
                max_distance,
            )
            fallback_matches.append(full_probes.join(targets, expr("probe = other")))
    candidates = _union([probes.join(index_df, bucket_keys), *fallback_matches])
    canonical_order = "(key < one & segment OR other < one)"
    return candidates.filter(
        f"{canonical_order} AND bit_count(one ^ other) <= {max_distance}"
    ).select("one", "other")


def _expand_hamming_ball(
    probes: DataFrame, bits: Sequence[int], radius: int
) -> DataFrame:
    """Emit one row per combination of ``bits`` flipped in ``probe`` that stays within ``radius`` of ``one``."""
    positions = f"CAST(array({', '.join(map(str, bits))}) AS array<int>)"
    flippable_bits = f"filter({positions}, bit -> bit < last_bit AND bit_count(one ^ probe) < {radius})"
    probes = probes.withColumn("last_bit", lit(FINGERPRINT_BITS))
    for _ in range(radius):
        probes = probes.withColumn(
            "last_bit", explode(expr(f"array_append({flippable_bits}, -1)"))
        )
        probes = probes.withColumn(
            "probe", expr("IF(last_bit < 0, probe, probe ^ shiftleft(1L, last_bit))")
        )
    return probes.drop("last_bit")


def _bit_mask(bits: Sequence[int]) -> Column:
    return lit(
        sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
    ).cast("long")


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
