from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import combinations

from tests.compare import assert_same_rows, collect_as_dict
from tests.llm.corpus import edge_case_rows, generate_text, table
from tillhouse.llm.sharding import assign_shards, write_shards
from tillhouse.operators.grids import literal_table
from tillhouse.session import materialize


def get_shard_sizes(manifest) -> list[int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous."""
    rows_by_shard = defaultdict(list)
    for row in manifest:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    return [
        sum(row.size for row in rows_by_shard[shard]) for shard in sorted(rows_by_shard)
    ]


def test_duplicates_are_colocated_unless_shard_would_overflow(spark):
    rows = [
        (doc_id, generate_text(doc_id % 1100, 10 + doc_id % 1100 % 30))
        for doc_id in range(1200)
    ]
    rows += [
        (doc_id, generate_text("a third of all rows", 25))
        for doc_id in range(2000, 2600)
    ]
    manifest = assign_shards(table(spark, rows), shards=4).collect()

    sizes = get_shard_sizes(manifest)
    shard_by_doc = {row.doc_id: row.shard for row in manifest}
    assert len(manifest) == len(shard_by_doc) == len(rows)
    assert len(sizes) == 4 and max(sizes) < 1.03 * min(sizes)
    assert (
        sum(
            shard_by_doc[doc_id] == shard_by_doc[doc_id + 1100] for doc_id in range(100)
        )
        >= 95
    )


def test_communities_are_colocated_when_every_document_is_linked(spark):
    pairs = [
        pair
        for start in range(0, 320, 8)
        for pair in combinations(range(start, start + 8), 2)
    ]
    edges_df = literal_table(
        spark, [*pairs, (0, 999), (None, 1), (2, 2)], "one long, other long"
    )
    documents = table(spark, ((doc_id, f"{doc_id:09}") for doc_id in range(320)))
    manifest = assign_shards(
        documents, 4, edges_df, slack=0.05, max_iterations=5
    ).collect()

    shard_by_doc = {row.doc_id: row.shard for row in manifest}
    assert max(get_shard_sizes(manifest)) <= 800 * 1.05
    # Random shard assignment would cut three quarters of the edges.
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in pairs
    ) < 0.2 * len(pairs)


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    documents = table(spark, edge_case_rows())
    output_dir = str(tmp_path / "shards")
    manifest_df = materialize(assign_shards(documents, shards=3))
    encoded_rows = [
        (doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()
    ]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_rows
    ]
    assert_same_rows(manifest_df.drop("shard", "slot"), expected)
    assert sum(get_shard_sizes(manifest_df.collect())) == sum(
        size for _, size, _ in expected
    )

    write_shards(documents, manifest_df, output_dir)
    written_df = spark.read.parquet(output_dir).select(
        "shard", "slot", "document.doc_id", "document.text"
    )
    assert_same_rows(written_df.drop("shard", "slot"), edge_case_rows())
    assert collect_as_dict(written_df, "shard slot", "doc_id") == collect_as_dict(
        manifest_df, "shard slot", "doc_id"
    )


def test_rows_with_same_id_and_text_are_all_written(spark, tmp_path):
    rows = [
        (1, "same", "web"),
        (1, "same", "books"),
        (1, "same", "books"),
        (None, None, "web"),
        (None, "", None),
    ]
    documents = table(spark, rows, "doc_id long, text string, source string")
    output_dir = str(tmp_path / "shards")
    manifest_df = materialize(assign_shards(documents, shards=2))
    write_shards(documents, manifest_df, output_dir)
    written_df = spark.read.parquet(output_dir)
    assert_same_rows(
        written_df.select("document.doc_id", "document.text", "document.source"), rows
    )
    assert_same_rows(
        written_df.select("shard", "slot"), manifest_df.select("shard", "slot")
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(table(spark, []), shards=1).isEmpty()
