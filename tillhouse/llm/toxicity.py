"""Toxicity scoring with a sentence-level support vector machine (SVM) and a subsequence string kernel.

Sentence similarity is the sum of all pairwise word similarities. The kernel is approximated from landmark words
(the Nyström method): likely toxic words and the non-toxic words most similar to them. Since subsequences may skip
characters, a toxic word is still recognised with characters inserted, doubled or replaced. Punctuation inside a
word is dropped, and spaced-out letters are joined into one word. The trade-off is that a non-toxic word one
character away from a toxic one is a false positive unless it appears in the labelled data.

A text's score is the maximum over its sentences, so length doesn't dilute toxicity. Labels may apply to sentences or
whole documents. A document's label is assigned to its highest-scoring sentence, which is reselected after each fit.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.sentences import Sentences
from tillhouse.llm.string_kernel import SubsequenceKernel
from tillhouse.llm.texts import WordCache, blocks, map_texts, concat_list_groups
from tillhouse.llm.training import (
    collect_features,
    fit_softmax,
    build_balanced_sample,
    sigmoid,
    fit_svm_newton,
)
from tillhouse.session import materialize

KERNEL_BLOCK_BYTES = 1 << 13
# A candidate toxic term must be at least this many times as frequent in toxic texts as in non-toxic ones.
MIN_RATE_RATIO = 8
STEM_CHARACTERS = 6
CANDIDATES_PER_TEXT = 3
NUM_FIT_ROUNDS = 2
SVM_COST = 3.0
NON_TOXIC_PENALTY = 30
# The margin of a sentence with no similarity to any landmark. Fixed so that such a sentence is always non-toxic.
SVM_BIAS = -1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence classifier whose log-odds are ``bias`` plus the words' kernel values times the landmark ``weights``."""

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1, where 0.5 or more means the highest-scoring sentence is classified as toxic."""

        def compute_max_scores(sentences: Sentences, margins: np.ndarray) -> pa.Array:
            return pa.array(
                sigmoid(np.maximum.reduceat(margins, sentences.text_starts)).round(6)
            )

        return self._judge(text, compute_max_scores, "double")

    def worst_sentence(self, text: Column) -> Column:
        """Return the sorted words of the text's highest-scoring sentence, taking the first sentence on ties."""

        def extract_top_sentences(
            sentences: Sentences, margins: np.ndarray
        ) -> pa.Array:
            margins_by_text = np.split(margins.round(6), sentences.text_starts[1:])
            top_indices = sentences.text_starts + [
                text_margins.argmax() for text_margins in margins_by_text
            ]
            return pa.array(
                [
                    " ".join(sorted(words))
                    for words in sentences.word_lists().take(top_indices).to_pylist()
                ]
            )

        return self._judge(text, extract_top_sentences, "string")

    def word_margins(self, words: pa.Array) -> pa.Array:
        block_margins = (
            self.kernel(block.to_pylist()) @ self.weights
            for block in blocks(words, KERNEL_BLOCK_BYTES)
        )
        return pa.array(np.concatenate([np.zeros(0), *block_margins]))

    def features(self, sentences: pa.Array) -> np.ndarray:
        """Compute the kernel values between each output of :meth:`worst_sentence` and the landmarks."""
        word_lists = pc.split_pattern(sentences, " ")
        encoded = word_lists.values.dictionary_encode()
        kernel_values = self.kernel(encoded.dictionary.to_pylist())
        return np.add.reduceat(
            kernel_values[encoded.indices.to_numpy()],
            word_lists.offsets.to_numpy()[:-1],
        )

    def _judge(
        self,
        text: Column,
        aggregate: Callable[[Sentences, np.ndarray], pa.Array],
        return_type: str,
    ) -> Column:
        word_margins = WordCache(self.word_margins)

        def score_block(texts: pa.Array) -> pa.Array:
            sentences = Sentences.of(texts)
            return aggregate(
                sentences,
                self.bias
                + sentences.sums(word_margins(sentences.vocabulary).to_numpy()),
            )

        return map_texts(text, score_block, return_type)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_documents: int = 8000,
    max_landmarks: int = 384,
) -> ToxicityModel:
    """Train on a class-balanced sample of at most ``max_training_documents`` using ``labels`` (doc_id, toxic: 0 or 1).

    Null labels are ignored and texts are deduplicated. If no term discriminates the toxic texts, for example when
    a class has no examples, the model classifies every text as non-toxic.
    """
    boolean_labels = labels.selectExpr("doc_id", "CAST(toxic AS boolean) AS label")
    sample = build_balanced_sample(documents, boolean_labels, max_training_documents)
    texts = _tokenize_sample(sample)
    toxic_terms = _find_discriminative_terms(texts)
    toxic_landmarks = (
        _select_toxic_landmarks(texts, toxic_terms, max_landmarks * 2 // 3)
        if toxic_terms is not None
        else []
    )
    model = ToxicityModel(
        SubsequenceKernel(toxic_landmarks), np.ones(len(toxic_landmarks)), SVM_BIAS
    )
    if not toxic_landmarks:
        return model

    sentences = _select_most_toxic_sentences(sample, model)
    kernel = SubsequenceKernel(
        toxic_landmarks
        + _select_non_toxic_landmarks(sentences, toxic_terms, model, max_landmarks // 3)
    )
    projection = kernel.nystrom_map()
    unfitted = ToxicityModel(kernel, np.zeros(0), 0.0)
    # Non-toxic landmarks must never raise a score, so synthetic negative examples penalise positive weights on them.
    examples = [
        (
            NON_TOXIC_PENALTY * projection[len(toxic_landmarks) :],
            np.zeros(len(projection) - len(toxic_landmarks), bool),
        )
    ]
    for fit_round in range(NUM_FIT_ROUNDS):
        if fit_round:
            sentences = _select_most_toxic_sentences(sample, model)
        obfuscated = sentences.withColumn(
            "text", map_texts(col("text"), _obfuscate_words, "string")
        )
        is_toxic, features = collect_features(
            sentences.union(obfuscated), unfitted.features
        )
        examples.append((features @ projection, is_toxic))
        weights = projection @ fit_svm_newton(
            *map(np.concatenate, zip(*examples)), SVM_COST, SVM_BIAS
        )
        # Platt scaling turns margins into log-odds.
        margins = np.c_[features @ weights + SVM_BIAS, np.ones(len(features))]
        slope, intercept = fit_softmax(margins, is_toxic.astype(int), cost=1.0) @ [
            -1.0,
            1.0,
        ]
        model = ToxicityModel(kernel, slope * weights, slope * SVM_BIAS + intercept)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and toxicity ``score``, computed independently from its full text.

    Null or empty text is scored as a sentence with no words. There is no shuffle, so duplicate rows and null ids
    pass through. Empty input returns no rows.
    """
    return documents.select("doc_id", model.score(col("text")).alias("score"))


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that score below ``threshold``, preserving all columns."""
    return documents.filter(model.score(col("text")) < threshold)


def _tokenize_sample(sample: DataFrame) -> DataFrame:
    """Return each text's ``label``, its hash as ``text`` and its distinct ``words``."""

    def extract_words(texts: pa.Array) -> pa.Array:
        sentences = Sentences.of(texts)
        words_by_text = concat_list_groups(
            sentences.word_lists(),
            np.append(sentences.text_starts, len(sentences.sentence_starts)),
        )
        return words_by_text.cast(pa.list_(pa.string()))

    distinct_words = array_except(
        map_texts(col("text"), extract_words, "array<string>"), lit([""])
    )
    return materialize(
        sample.select(
            "label", xxhash64("text").alias("text"), distinct_words.alias("words")
        )
    )


def _find_discriminative_terms(texts: DataFrame) -> DataFrame | None:
    """Return the words and stems (``form``) that indicate toxicity and their ``evidence``; None if a class is empty."""
    num_toxic, num_non_toxic = texts.selectExpr(
        "count_if(label)", "count_if(NOT label)"
    ).first()
    if not num_toxic or not num_non_toxic:
        return None
    terms = texts.select(
        "label", explode(array_union("words", transform("words", _stem))).alias("form")
    )
    counts = terms.groupBy("form").agg(
        expr("count_if(label) AS toxic"), expr("count_if(NOT label) AS clean")
    )
    prior = num_toxic / (num_toxic + num_non_toxic)
    # Log-likelihood ratio against the null hypothesis that the term is equally frequent in both classes.
    evidence = expr(
        f"toxic * ln(toxic / (toxic + clean) / {prior}D) + nvl(clean * ln(clean / (toxic + clean) / {1 - prior}D), 0)"
    )
    is_discriminative = (
        col("toxic") / num_toxic >= MIN_RATE_RATIO * col("clean") / num_non_toxic
    )
    counts = materialize(
        counts.select("form", when(is_discriminative, evidence).alias("evidence"))
    )
    vocab_size, max_evidence = counts.selectExpr(
        "count(*)", "nvl(max(evidence), 0)"
    ).first()
    return counts.filter(
        col("evidence") >= min(math.log(vocab_size + 1), max_evidence) / 2
    )


def _select_toxic_landmarks(
    texts: DataFrame, toxic_terms: DataFrame, limit: int
) -> list[str]:
    """Select up to ``limit`` words with the strongest evidence of toxicity.

    Each toxic text contributes only its top-ranked words. Otherwise every rare word in a heavily duplicated toxic
    text would appear toxic. A word also inherits its stem's evidence, which pools counts across rare variants.
    """
    occurrences = texts.filter("label").select("text", explode("words").alias("word"))
    occurrences = occurrences.withColumn(
        "form", explode(array("word", _stem(col("word"))))
    ).join(toxic_terms, "form")
    ranked = sort_array(collect_list(struct("evidence", "word")), asc=False).alias(
        "ranked"
    )
    ranked_by_text = (
        occurrences.groupBy("text", "word")
        .agg(F.max("evidence").alias("evidence"))
        .groupBy("text")
        .agg(ranked)
    )
    candidates = ranked_by_text.select(
        inline(F.slice("ranked", 1, CANDIDATES_PER_TEXT))
    ).distinct()
    return [
        row.word
        for row in candidates.orderBy(desc("evidence"), "word").limit(limit).collect()
    ]


def _stem(word: Column) -> Column:
    truncated = concat(word.substr(1, STEM_CHARACTERS), lit("-"))
    return when(length(word) > STEM_CHARACTERS, truncated).otherwise(word)


def _select_most_toxic_sentences(sample: DataFrame, model: ToxicityModel) -> DataFrame:
    return materialize(
        sample.select("label", model.worst_sentence(col("text")).alias("text"))
    )


def _select_non_toxic_landmarks(
    sentences: DataFrame, toxic_terms: DataFrame, model: ToxicityModel, limit: int
) -> list[str]:
    """Select hard negatives: frequent words in non-toxic sentences that are similar to toxic landmarks.

    Without its own landmark, such a word's score could only be lowered by down-weighting the toxic word. Similarity
    is capped at 1 so that matches for a toxic word with many variants don't dominate the selection. Words whose stem
    is in ``toxic_terms`` are excluded, as appearing in a non-toxic text doesn't make them harmless.
    """
    word_counts = (
        sentences.filter("NOT label")
        .select(explode(split("text", " ")).alias("word"))
        .groupBy("word")
        .count()
    )
    candidates = word_counts.filter(~col("word").isin("", *model.kernel.landmarks))
    candidates = candidates.join(
        toxic_terms, _stem(col("word")) == col("form"), "left_anti"
    )
    similarity = least(map_texts(col("word"), model.word_margins, "double"), lit(1.0))
    scored = candidates.withColumn("loss", col("count") * F.round(similarity, 6) ** 2)
    return [
        row.word for row in scored.orderBy(desc("loss"), "word").limit(limit).collect()
    ]


def _obfuscate_words(sentences: pa.Array) -> pa.Array:
    """Insert or replace a character in each word longer than three characters, to train on obfuscated spellings."""

    def obfuscate(sentence: str) -> str:
        rng = random.Random(sentence)
        words = sentence.split(" ")
        for index, word in enumerate(words):
            if len(word) > 3:
                position = rng.randrange(1, len(word) - 1)
                should_replace = len(word) > 4 and rng.random() < 0.25
                words[index] = (
                    word[:position]
                    + rng.choice(ascii_lowercase + digits)
                    + word[position + should_replace :]
                )
        return " ".join(words)

    return pa.array(map(obfuscate, sentences.to_pylist()), pa.string())
