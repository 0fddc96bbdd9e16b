from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, collect_as_dict
from tests.llm.corpus import WORDS_BY_LANGUAGE, edge_case_rows, generate_text, table
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.queries import language_predictions
from tillhouse.llm.training import build_balanced_sample

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 40, lang), lang)
        for doc_id, lang in enumerate([*WORDS_BY_LANGUAGE] * 30)
    ]
    rows += [
        (900, None, "xx"),
        (901, "123", "xx"),
        (902, "unlabelled", None),
        (None, "no id", "xx"),
        rows[0],
    ]
    return train_language_model(table(spark, rows, LABELLED_SCHEMA))


def test_distinguishes_languages_in_same_family(spark, model):
    assert {
        family: list(classifier.classes)
        for family, classifier in model.languages.items()
    } == {
        "germanic": ["de", "en", "nl"],
        "romance": ["es", "pt"],
        "slavic": ["ru"],
    }
    expected = dict(enumerate([*WORDS_BY_LANGUAGE] * 20))
    held_out_df = table(
        spark,
        (
            (doc_id, generate_text(f"unseen {doc_id}", 15, lang).upper())
            for doc_id, lang in expected.items()
        ),
    )
    assert (
        collect_as_dict(identify_languages(held_out_df, model), "doc_id", "lang")
        == expected
    )


def test_prediction_uses_full_text(spark, model):
    documents = table(
        spark, [(1, f"{generate_text(1, 3000, 'en')} {generate_text(1, 60_000, 'pt')}")]
    )
    assert identify_languages(documents, model).first().lang == "pt"


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(table(spark, edge_case_rows()), model).collect()
    for (doc_id, text), row in zip(edge_case_rows(), predictions, strict=True):
        assert row.doc_id == doc_id
        if any(map(str.isalpha, text or "")):
            assert row.lang in WORDS_BY_LANGUAGE and 0 < row.score <= 1
        else:
            assert (row.lang, row.score) == ("und", 0)


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert_same_rows(
        identify_languages(table(spark, [(1, "words")]), untrained_model),
        [(1, "und", "und", 0.0)],
    )
    assert identify_languages(table(spark, []), untrained_model).isEmpty()


def test_training_sample_is_capped_and_favours_rare_labels(spark):
    label_expr = "IF(id < 20, 'rare', 'common') AS label"
    documents = spark.range(6000).selectExpr(
        "id AS doc_id", "string(id) AS text", label_expr
    )
    sample_df = build_balanced_sample(documents, documents, 200)
    assert collect_as_dict(sample_df.groupBy("label").count(), "label", "count") == {
        "rare": 20,
        "common": 180,
    }


def test_accuracy_on_held_out_documents(spark, samples):
    data_dir = samples / "sf0.01"
    expected = collect_as_dict(
        spark.read.parquet(str(data_dir / "documents.parquet")), "doc_id", "lang"
    )
    predictions = collect_as_dict(
        language_predictions(spark, str(data_dir)).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        sum(expected[doc_id] == lang for doc_id, lang in predictions.items())
        >= 0.98 * len(predictions)
        > 200
    )
