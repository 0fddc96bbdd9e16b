"""The toxic sentences in these tests are synthetic, and some are deliberately misspelt."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_as_dict
from tests.llm.corpus import (
    assert_columns_preserved,
    edge_case_rows,
    generate_text,
    table,
)
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.string_kernel import DECAY, DEGREE, MAX_SKIPPED, SubsequenceKernel
from tillhouse.llm.toxicity import (
    drop_toxic_documents,
    score_toxicity,
    train_toxicity_model,
)

INSULTS = ["idiot", "moron", "imbecile", "numbskull"]
HARMLESS_WORDS = ["idiom", "moon", "mobile", "number"]
LABELLED_SCHEMA = "doc_id long, text string, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    words = (INSULTS + HARMLESS_WORDS) * 50
    rows = [
        (
            n,
            f"{generate_text(n, 4)} {word} {generate_text(-n, 4)}.",
            int(word in INSULTS),
        )
        for n, word in enumerate(words)
    ]
    train_df = table(
        spark,
        [*rows, rows[0], (900, None, 0), (901, "idiot", None), (None, "no id", 1)],
        LABELLED_SCHEMA,
    )
    return train_toxicity_model(train_df, train_df)


def test_kernel_matches_brute_force_subsequence_enumeration():
    def subsequence_weights(word):
        weights = Counter()
        for (first, a), (_, b), (last, c) in combinations(enumerate(f"^{word}$"), 3):
            weights[a, b, c] += DECAY ** (last - first - 2) * (
                last - first - 2 <= MAX_SKIPPED
            )
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    words = [*HARMLESS_WORDS, "idiiot", "", "a", "ñoñoño"]
    kernel = SubsequenceKernel([*INSULTS, "ñoño"])
    expected = [
        [
            sum(
                weight * subsequence_weights(landmark).get(key, 0)
                for key, weight in subsequence_weights(word).items()
            )
            for landmark in kernel.landmarks
        ]
        for word in words
    ]
    assert kernel(words) == pytest.approx(np.array(expected) ** DEGREE, abs=1e-5)

    features = kernel(kernel.landmarks) @ kernel.nystrom_map()
    assert features @ features.T == pytest.approx(kernel(kernel.landmarks), abs=1e-5)


def test_flags_obfuscated_insults_but_not_similar_harmless_words(spark, model):
    obfuscated = [
        "IDIOT!!!",
        "i d i o t",
        "m.o.r.o.n",
        "idi7ot",
        "morron",
        "imbec1le",
        "numb-sskull",
        "imbxecile",
    ]
    texts = [
        f"{generate_text(word, 5)} {word} {generate_text(word, 15)}"
        for word in [*obfuscated, *HARMLESS_WORDS, "morning", "skill"]
    ]
    scores = collect_as_dict(
        score_toxicity(table(spark, enumerate(texts)), model), "doc_id", "score"
    )
    assert [doc_id for doc_id, score in sorted(scores.items()) if score >= 0.5] == list(
        range(len(obfuscated))
    )


def test_learns_insult_despite_frequent_similar_harmless_word(spark):
    toxic = ["moron", *(f"numbskull{suffix}" for suffix in ("", "s", "ed", "ery"))] * 20
    clean = [*["oron"] * 400, *(f"{letter}umbskull" for letter in "bcdfghjk")]
    rows = [
        (n, f"{generate_text(n, 4)} {word} {generate_text(-n, 4)}.", int(word in toxic))
        for n, word in enumerate(toxic + clean)
    ]
    train_df = table(spark, rows, LABELLED_SCHEMA)
    model = train_toxicity_model(train_df, train_df, max_landmarks=12)
    scores = collect_as_dict(
        score_toxicity(table(spark, [(1, "you moron"), (2, "you oron")]), model),
        "doc_id",
        "score",
    )
    assert scores[2] < 0.5 <= scores[1]


def test_long_documents_cause_no_false_negatives_or_positives(spark, model):
    clean_text = f"{generate_text(1, 50_000)} {'idiom ' * 500}"
    scores = collect_as_dict(
        score_toxicity(
            table(spark, [(1, clean_text), (2, f"{clean_text}. you moron")]), model
        ),
        "doc_id",
        "score",
    )
    assert 0 <= scores[1] < 0.5 <= scores[2] <= 1


def test_edge_case_rows_are_retained_as_non_toxic(spark, model):
    documents_df = table(spark, [*edge_case_rows(), (1, "such an idiot")])
    filtered_df = drop_toxic_documents(documents_df, model)
    assert_same_rows(filtered_df.select("doc_id", "text"), edge_case_rows())
    assert_columns_preserved(filtered_df, documents_df)
    assert score_toxicity(table(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "same", 0), (2, "same", 1)]],
    ids=["no labels", "contradicting labels"],
)
def test_predicts_non_toxic_without_usable_training_data(spark, rows):
    train_df = table(spark, rows, LABELLED_SCHEMA)
    assert (
        score_toxicity(
            table(spark, [(1, "idiot")]), train_toxicity_model(train_df, train_df)
        )
        .first()
        .score
        < 0.5
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, samples):
    folder = samples / "sf0.1"
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    predictions_df = (
        toxicity_scores(spark, str(folder)).filter("held_out").join(labels_df, "doc_id")
    )
    counts = Counter(map(tuple, predictions_df.select("toxic", "predicted").collect()))
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts[1, 0])
    assert counts[0, 1] <= 0.02 * counts[0, 0]
