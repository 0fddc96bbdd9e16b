from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    edge_case_rows,
    generate_text,
    table,
)
from tests.test_scale import get_query_plan
from tillhouse.llm.bloom import BloomFilter
from tillhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillhouse.llm.queries import get_sql_definition, exact_duplicate_groups

ROWS = [
    *edge_case_rows(),
    *((doc_id, generate_text(doc_id % 70, 8)) for doc_id in range(100)),
    *((doc_id, "one text for a third of the rows") for doc_id in range(200, 260)),
    *[
        (301, "a b"),
        (302, "a \t\v\f\r\nb"),
        (303, "ab"),
        (304, "a b"),
        (305, "A b"),
        (None, "x"),
    ],
]


def brute_force_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[
            hashlib.sha256(re.sub(r"[ \t-\r]", "", text or "").encode()).hexdigest()
        ].append((doc_id, text))
    for digest, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        for rank, (doc_id, text) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, digest, text


@pytest.mark.parametrize(
    "filter_words", [1, 4096], ids=["saturated filter", "roomy filter"]
)
def test_find_exact_duplicates_matches_brute_force(spark, filter_words):
    assert_same_rows(
        find_exact_duplicates(table(spark, ROWS), filter_words),
        (row[:5] for row in brute_force_duplicates(ROWS)),
    )


def test_keeps_one_row_per_duplicate_group(spark):
    documents = table(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(documents)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        ((row[0], row[5]) for row in brute_force_duplicates(ROWS) if row[3]),
    )
    assert_columns_preserved(deduplicated_df, documents)
    assert not re.search("Python|Arrow|Cartesian", get_query_plan(deduplicated_df))


def test_unique_keys_bypass_shuffle(spark):
    df = spark.range(20_000).selectExpr("IF(id < 100, id % 10, id) AS key")
    unique_df, candidates_df = BloomFilter.of_repeated(df, col("key")).split(
        df, col("key")
    )
    assert (unique_df.count(), candidates_df.count()) == (19_900, 100)
    assert "hashpartitioning" not in get_query_plan(unique_df)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(table(spark, [])).isEmpty()
    assert drop_exact_duplicates(table(spark, [])).isEmpty()


def test_query_matches_sql_definition(spark, samples):
    data_dir = samples / "sf0.01"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(get_sql_definition(exact_duplicate_groups)).fetchall()
    assert_same_rows(exact_duplicate_groups(spark, str(data_dir)), expected)
