from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    edge_case_rows,
    generate_text,
    table,
)
from tillhouse.llm.mixing import (
    Mixture,
    fit_rates,
    mix_documents,
    train_domain_classifier,
)

LABELLED_SCHEMA = "doc_id long, text string, domain string"
SINGLE_DOMAIN_ROWS = [
    (n, generate_text(n, 20 + n % 50, lang), lang)
    for n, lang in enumerate(["en", "en", "en", "de", "es"] * 200)
]
MIXED_DOMAIN_ROWS = [
    (n, f"{generate_text(n, 30, 'de')} {generate_text(n, 30, 'es')}", None)
    for n in range(2000, 2100)
]
WEIGHTS = {"de": 0.3, "en": 0.2, "es": 0.5}


@pytest.fixture(scope="module")
def documents(spark):
    return table(spark, SINGLE_DOMAIN_ROWS + MIXED_DOMAIN_ROWS, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def classifier(documents):
    return train_domain_classifier(documents, documents, max_training_documents=150)


def domain_token_shares(rows, weight_column: str) -> np.ndarray:
    """Return each domain's tokens as a fraction of the input total, weighting each document by ``weight_column``."""
    domain_tokens = sum(
        row[weight_column]
        * row.tokens
        * np.array([entry.posterior for entry in row.posteriors])
        for row in rows
    )
    return domain_tokens / sum(row.tokens for row in rows)


@pytest.mark.parametrize(
    "max_rate", [4.0, 2.2], ids=["free rates", "some rates at their bound"]
)
def test_token_shares_match_target_weights(documents, classifier, max_rate):
    rows = fit_rates(
        documents, classifier, Mixture(WEIGHTS | {"unheard of": 1.0}, max_rate=max_rate)
    ).collect()
    assert domain_token_shares(rows, "rate") == pytest.approx(
        list(WEIGHTS.values()), abs=1e-3
    )
    assert domain_token_shares(rows, "copies") == pytest.approx(
        list(WEIGHTS.values()), abs=0.04
    )
    assert all(
        0 <= row.rate <= max_rate and abs(row.copies - row.rate) < 1 for row in rows
    )
    assert (max(row.rate for row in rows) == max_rate) == (max_rate < 4)


def test_mixed_domain_document_counts_towards_both_domains(documents, classifier):
    mixed_domain_rows = (
        fit_rates(documents, classifier, Mixture({})).filter("doc_id >= 2000").collect()
    )
    assert {row.rate for row in mixed_domain_rows} == {1.0}
    assert domain_token_shares(mixed_domain_rows, "rate") == pytest.approx(
        [0.5, 0, 0.5], abs=0.2
    )


def test_unreachable_target_samples_domain_at_max_rate(documents, classifier):
    rows = fit_rates(
        documents, classifier, Mixture({"es": 1.0}, max_rate=1.0, tolerance=1e-2)
    ).collect()
    assert {row.rate for row in rows if row.doc_id < 2000 and row.domain == "es"} == {
        1.0
    }
    assert max(row.rate for row in rows if row.domain == "en") < 0.05


def test_output_row_counts_match_planned_copies(spark, classifier):
    input_df = table(
        spark, [*(row[:2] for row in SINGLE_DOMAIN_ROWS), *edge_case_rows()]
    )
    mixture = Mixture(WEIGHTS, token_share=1.5, tolerance=1e-2)
    sampling_plan = fit_rates(input_df, classifier, mixture).collect()
    assert len(sampling_plan) == input_df.count() and {
        row.rate for row in sampling_plan if not row.tokens
    } == {0}

    mixed_df = mix_documents(input_df, classifier, mixture)
    expected = Counter(row.doc_id for row in sampling_plan for _ in range(row.copies))
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect()) == expected
    )
    assert_columns_preserved(mixed_df, input_df)


def test_handles_empty_labels_and_documents(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    untrained_classifier = train_domain_classifier(empty_df, empty_df)
    assert mix_documents(empty_df, untrained_classifier, Mixture(WEIGHTS)).isEmpty()
    assert (
        fit_rates(
            table(spark, [(1, "words")]),
            untrained_classifier,
            Mixture(WEIGHTS, token_share=0.5),
        )
        .first()
        .rate
        == 0.5
    )
