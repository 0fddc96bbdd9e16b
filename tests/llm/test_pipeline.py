"""End-to-end pipeline tests on a corpus with injected bad records. The toxic examples are synthetic."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import (
    assert_columns_preserved,
    edge_case_rows,
    generate_text,
    table,
)
from tillhouse.session import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 900, lang), lang)
        for n, lang in enumerate(["en", "de", "es"] * 40)
    ]
    toxic_rows = [
        (n, f"{generate_text(n, 25)} idiot {generate_text(-n, 25)}", "en")
        for n in range(200, 240)
    ]
    exact_duplicates = [(300, clean_rows[0][1].replace(" ", "", 5), "en")]
    near_duplicates = [(400, clean_rows[3][1].upper(), "en")]
    rows = [
        *clean_rows,
        *toxic_rows,
        *exact_duplicates,
        *near_duplicates,
        *((*row, None) for row in edge_case_rows()),
    ]
    labels = [
        (row[0], 1, int(row in toxic_rows)) for row in (clean_rows + toxic_rows)[::2]
    ] + [(1, None, None), (None, 0, 1)]
    table(spark, labels, LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))

    input_df = documents = table(spark, rows, DOCUMENTS_SCHEMA)
    remaining_ids = {row[0] for row in rows}
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        documents = materialize(stage(spark, documents, str(tmp_path)))
        output_ids = {row.doc_id for row in documents.select("doc_id").collect()}
        remaining_ids, removed_ids[name] = output_ids, remaining_ids - output_ids
        if name != "packing":
            assert_columns_preserved(documents, input_df)

    assert removed_ids["toxicity"] == set(range(200, 240))
    assert removed_ids["exact_dedup"] == {300, 9000, 9001, 9004}
    assert removed_ids["simhash_near_dedup"] == {400}
    assert sum(n in removed_ids["mixing"] for n in range(2, 120, 3)) > sum(
        n in removed_ids["mixing"] for n in range(0, 120, 3)
    )
    assert remaining_ids and not removed_ids["packing"]


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
