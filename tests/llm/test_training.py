from __future__ import annotations

from collections import Counter

from tests.compare import assert_same_rows
from tests.llm.corpus import table
from tillhouse.llm.training import build_balanced_sample

LABELLED_SCHEMA = "doc_id long, text string, label string"


def test_heavily_duplicated_id_is_sampled_once(spark):
    df = spark.range(90).selectExpr(
        "least(id, 60) AS doc_id", "string(id) AS text", "'only' AS label"
    )
    assert sorted(
        int(row.text) for row in build_balanced_sample(df, df, 61).collect()
    ) == [*range(60), 89]


def test_keeps_all_minority_class_rows_within_sample_limit(spark):
    df = spark.range(2000).selectExpr(
        "id AS doc_id", "string(id) AS text", "IF(id < 10, 'rare', 'common') AS label"
    )
    assert Counter(
        row.label for row in build_balanced_sample(df, df, 50).collect()
    ) == {"rare": 10, "common": 40}


def test_excludes_null_ids_and_null_or_conflicting_labels(spark):
    rows = [
        (1, "a", "en"),
        (1, "b", "de"),
        (2, "c", None),
        (None, "d", "en"),
        (3, None, "en"),
        (4, "e", "de"),
    ]
    labelled_df = table(spark, [*rows, (4, "e", None)], LABELLED_SCHEMA)
    assert_same_rows(
        build_balanced_sample(labelled_df, labelled_df, 10), [("en", ""), ("de", "e")]
    )
