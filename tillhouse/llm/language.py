"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear SVMs over character n-grams. Each pairwise SVM is trained on only its two
languages, so it learns the features that distinguish them rather than the features their family shares.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.llm.texts import map_texts
from tillhouse.llm.training import (
    FEATURE_BATCH_SIZE,
    collect_features,
    fit_svm,
    build_balanced_sample,
    ngram_features,
    sigmoid,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "cy ga gd",
    "indo-iranian": "bn fa hi mr ne pa ur",
    "semitic": "am ar he mt",
    "turkic": "az kk tr uz",
    "uralic": "et fi hu",
    "austronesian": "id jv ms tl",
}
EXCERPT_CHARACTERS = 48
SVM_COST = 1.0
# Maps a decision value of 1 (the edge of the SVM margin) to 98% confidence.
LOG_ODDS_PER_MARGIN = 4.0


@dataclass(frozen=True)
class OneVsOneSVM:
    """Multiclass classifier with one binary SVM per pair of classes."""

    classes: np.ndarray
    machines: dict[tuple[int, int], tuple[np.ndarray, float]]

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> OneVsOneSVM:
        classes, estimators = np.unique(labels), {}
        for i, j in combinations(range(len(classes)), 2):
            pair_mask = np.isin(labels, classes[[i, j]])
            pair_features = features if pair_mask.all() else features[pair_mask]
            estimators[i, j] = fit_svm(
                pair_features, labels[pair_mask] == classes[i], SVM_COST
            )
        return cls(classes, estimators)

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class and its minimum pairwise confidence, which also breaks ties."""
        votes, min_confidence = np.zeros((2, len(features), len(self.classes)))
        min_confidence += 1
        for (i, j), (weights, bias) in self.machines.items():
            prob = sigmoid(
                LOG_ODDS_PER_MARGIN * (np.einsum("ij,j->i", features, weights) + bias)
            )
            for index, class_prob in ((i, prob), (j, 1 - prob)):
                votes[:, index] += class_prob > 0.5
                min_confidence[:, index] = np.minimum(
                    min_confidence[:, index], class_prob
                )
        best_indices = np.argmax(votes + min_confidence / 2, axis=1)
        return (
            self.classes[best_indices],
            min_confidence[np.arange(len(features)), best_indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    families: OneVsOneSVM | None
    languages: Mapping[str, OneVsOneSVM]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        families, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            valid_indices = np.flatnonzero(
                pc.match_substring_regex(texts, LETTER_PATTERN)
            )
            features = ngram_features(texts.take(valid_indices))
            families[valid_indices], scores[valid_indices] = self.families.play(
                features
            )
            for family, classifier in self.languages.items():
                family_mask = families[valid_indices] == family
                languages[valid_indices[family_mask]], confidence = classifier.play(
                    features[family_mask]
                )
                scores[valid_indices[family_mask]] *= confidence
        columns = (
            pa.array(families, pa.string()),
            pa.array(languages, pa.string()),
            scores.round(6),
        )
        return pa.StructArray.from_arrays(columns, ["family", "lang", "score"])


def train_language_model(
    documents: DataFrame,
    max_training_documents: int = 2400,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of up to ``max_training_documents`` rows, sampled evenly across languages.

    Each document is used twice, in full and as a short excerpt, so the model also handles short texts. Rows with a
    null id, a null language or no letters are ignored, and duplicates count once. Training uses 48 KB per document.
    """
    sample = build_balanced_sample(
        documents,
        documents.selectExpr("doc_id", "lang AS label"),
        max_training_documents,
    )
    excerpts = sample.withColumn(
        "text", expr(f"substring(text, length(text) DIV 2, {EXCERPT_CHARACTERS})")
    )
    languages, features = collect_features(
        sample.union(excerpts).filter(col("text").rlike(LETTER_PATTERN)), ngram_features
    )
    if not len(languages):
        return LanguageModel(None, {})
    family_by_language = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    family_labels = np.array(
        [family_by_language.get(language, language) for language in languages]
    )
    classifiers = {
        str(name): OneVsOneSVM.fit(
            features[family_labels == name], languages[family_labels == name]
        )
        for name in set(family_labels)
    }
    return LanguageModel(OneVsOneSVM.fit(features, family_labels), classifiers)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``family``, ``lang`` and a ``score`` in [0, 1] for each row, using only its full text.

    Null texts and texts without letters get 'und' with a score of 0, as do all texts if the model had no training
    data. Exact ties are broken alphabetically. No shuffle is needed: duplicate rows and null ids pass through, and
    empty input returns no rows.
    """
    prediction = map_texts(
        col("text"),
        model.predict,
        "family string, lang string, score double",
        FEATURE_BATCH_SIZE,
    )
    return documents.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )
