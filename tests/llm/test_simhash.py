from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    edge_case_rows,
    generate_text,
    table,
)
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_hamming_pairs,
)
from tillhouse.operators.grids import literal_table

ROWS = [
    *edge_case_rows(),
    *(
        (doc_id, f"{generate_text(doc_id % 4, 1500)} edition {doc_id}")
        for doc_id in range(24)
    ),
    *[
        (50, "Ärger IM Haus heute"),
        (51, "Ärger im\vhaus\n\nHEUTE"),
        (52, "ärger im haus heute"),
        (53, "two words"),
    ],
]


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles
    )
    bit_counts = (
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def brute_force_groups(rows):
    groups = []
    for doc_id, text in rows:
        doc_hash = fingerprint(text)
        matching_groups = [
            group
            for group in groups
            if any(
                (doc_hash ^ member_hash).bit_count() <= 2 for *_, member_hash in group
            )
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            sum(matching_groups, [(doc_id, text, doc_hash)])
        ]
    return [sorted(group, key=lambda row: (row[0] is None, row[0])) for group in groups]


def test_find_near_duplicates_matches_brute_force(spark):
    groups = brute_force_groups(ROWS)
    assert any(len({row[2] for row in group}) > 2 for group in groups)
    expected = [
        (doc_id, signed(doc_hash), group[0][0], len(group))
        for group in groups
        for doc_id, _, doc_hash in group
    ]
    assert_same_rows(find_near_duplicates(table(spark, ROWS)), expected)


def test_keeps_one_row_per_duplicate_group(spark):
    documents = table(spark, ROWS)
    deduplicated_df = drop_near_duplicates(documents)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        (group[0][:2] for group in brute_force_groups(ROWS)),
    )
    assert_columns_preserved(deduplicated_df, documents)


@pytest.mark.parametrize(
    ("distance", "segments", "bucket_limit"),
    [(2, 2, None), (2, 2, 3), (0, 2, None), (3, 2, 10), (5, 3, None)],
)
def test_hamming_pairs_match_brute_force_including_oversized_buckets(
    spark, distance, segments, bucket_limit
):
    rng = random.Random(1)
    cluster_centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_positions = [0, 1, 2, 3, 5, 7, 9, 30, 31, 32, 33, 62, 63]
    fingerprints = {
        rng.choice(cluster_centres)
        ^ sum(1 << bit for bit in rng.sample(flip_positions, rng.randrange(5)))
        for _ in range(500)
    }
    fingerprints_df = literal_table(
        spark, ([signed(value)] for value in fingerprints), "fingerprint long"
    )
    matching_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    expected = {frozenset(map(signed, pair)) for pair in matching_pairs}
    assert (
        set(
            map(
                frozenset,
                find_hamming_pairs(
                    fingerprints_df, distance, segments, bucket_limit
                ).collect(),
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).isEmpty()
