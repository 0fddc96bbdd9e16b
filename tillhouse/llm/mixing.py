"""Resample a corpus to target domain weights using soft domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains. A document sampled
``rate`` times contributes ``rate * tokens * posterior`` to the expected per-domain token totals. Projected gradient
descent finds the sampling rates, between 0 and a maximum, that minimize the squared error against the targets.

Rates are never collected or persisted between iterations. Each step is just one value per domain, so tasks replay
the step history on their own documents, and each iteration is one narrow aggregation over the materialized posteriors.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    element_at,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.texts import map_texts, to_utf8_bytes
from tillhouse.llm.training import (
    FEATURE_BATCH_SIZE,
    NGRAM_BITS,
    collect_features,
    fit_softmax,
    build_balanced_sample,
    ngram_features,
    softmax,
)
from tillhouse.session import materialize

UNKNOWN_DOMAIN = "unknown"
REGRESSION_COST = 30.0
# Keeps the gradient steps finite when the classifier can't distinguish two domains.
RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class DomainClassifier:
    domains: tuple[str, ...]
    weights: np.ndarray

    def describe(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count (``tokens``) and its ``posterior``, ordered like ``domains``."""
        posteriors = softmax(
            ngram_features(texts) @ self.weights.astype(np.float64)
        ).round(9)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(self.domains)
        token_counts = pa.array(
            [len(data.split()) for data in to_utf8_bytes(texts)], pa.int64()
        )
        columns = token_counts, pa.ListArray.from_arrays(offsets, posteriors.ravel())
        return pa.StructArray.from_arrays(columns, ["tokens", "posterior"])


def train_domain_classifier(
    documents: DataFrame, labels: DataFrame, max_training_documents: int = 3000
) -> DomainClassifier:
    """Train a text classifier for the domains, such as sources, given in ``labels`` (doc_id, domain).

    Samples up to ``max_training_documents`` evenly across domains. Training uses 24 KB per document.
    Null labels are ignored. If there are no labels, the classifier has a single domain, 'unknown'.
    """
    domain_labels = labels.selectExpr("doc_id", "CAST(domain AS string) AS label")
    sample_labels, features = collect_features(
        build_balanced_sample(documents, domain_labels, max_training_documents),
        ngram_features,
    )
    if not len(sample_labels):
        return DomainClassifier(
            (UNKNOWN_DOMAIN,), np.zeros((1 << NGRAM_BITS, 1), np.float32)
        )
    domains, class_indices = np.unique(sample_labels, return_inverse=True)
    return DomainClassifier(
        tuple(domains.tolist()), fit_softmax(features, class_indices, REGRESSION_COST)
    )


@dataclass(frozen=True)
class Mixture:
    """Target mixture: a budget of ``token_share`` of the corpus's tokens, split across domains by ``weights``.

    Domains without a weight have a target of 0. Weights for domains unknown to the classifier are ignored; if none
    remain, the existing proportions are preserved. ``max_rate`` caps each document's sampling rate. Fitting stops
    early when every total is within ``tolerance`` times the token budget of its target, or the totals stop changing.
    """

    weights: Mapping[str, float]
    token_share: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_iterations: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.weights.values(), default=0) < 0
            or self.token_share <= 0
            or self.max_rate <= 0
        ):
            raise ValueError(
                "Weights can't be negative, and the token share and the maximum rate must be positive"
            )


def fit_rates(
    documents: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Return ``doc_id``, ``tokens``, the most likely ``domain``, ``posteriors``, ``rate`` and ``copies`` per row.

    ``copies`` is the rate stochastically rounded using a hash of the row, so it is deterministic and unbiased.
    Infeasible targets are approximated as closely as the rate bounds allow. Null or empty texts have no tokens and
    a rate of 0. Duplicate rows each count and get the same result, null ids are treated like any other id, ties
    between domains are broken alphabetically, and empty input returns no rows.
    """
    domains = lit(list(classifier.domains))
    top_domain = element_at(
        domains, expr("int(array_position(posterior, array_max(posterior)))")
    )
    posteriors = zip_with(
        domains,
        "posterior",
        lambda name, p: struct(name.alias("domain"), p.alias("posterior")),
    )
    classified_df = materialize(_classify_documents(documents, classifier).drop("row"))
    rates_df = _with_copies(
        classified_df,
        _run_gradient_descent(classified_df, classifier.domains, mixture),
        mixture.seed,
    )
    return rates_df.select(
        "doc_id",
        "tokens",
        top_domain.alias("domain"),
        posteriors.alias("posteriors"),
        "rate",
        "copies",
    )


def mix_documents(
    documents: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Return the resampled corpus: each row, with all its columns, repeated ``copies`` times (see :func:`fit_rates`).

    Texts are classified twice, which is cheaper than shuffling them to join with their rates.
    """
    classified_df = _classify_documents(documents, classifier)
    history = _run_gradient_descent(
        materialize(classified_df.select("tokens", "posterior")),
        classifier.domains,
        mixture,
    )
    rates_df = _with_copies(classified_df, history, mixture.seed)
    return rates_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _classify_documents(
    documents: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    prediction = map_texts(
        col("text"),
        classifier.describe,
        "tokens long, posterior array<double>",
        FEATURE_BATCH_SIZE,
    )
    base_columns = (
        struct("*").alias("row"),
        "doc_id",
        xxhash64("doc_id", "text").alias("key"),
    )
    return documents.select(*base_columns, prediction.alias("described")).select(
        "row", "doc_id", "key", "described.*"
    )


def _with_copies(
    classified_df: DataFrame, history: _DescentHistory, seed: int
) -> DataFrame:
    rate = when(col("tokens") > 0, F.round(history.rate(), 6)).otherwise(0.0)
    uniform_draw = shiftrightunsigned(xxhash64("key", lit(seed)), 11) / (1 << 53)
    return classified_df.withColumn("rate", rate).withColumn(
        "copies", floor(col("rate") + uniform_draw).cast("int")
    )


@dataclass(frozen=True)
class _DescentHistory:
    """The initial rate and each step's momentum and gradient, used to recompute rates from posteriors."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rate(self) -> Column:
        def replay_steps(posterior: pa.Array) -> pa.Array:
            probs = posterior.flatten().to_numpy().reshape(len(posterior), -1)
            rates = prev_rates = np.full(len(posterior), self.start)
            for momentum, gradient in self.steps:
                lookahead = rates + momentum * (rates - prev_rates)
                rates, prev_rates = (
                    np.clip(lookahead - probs @ gradient, 0, self.max_rate),
                    rates,
                )
            return pa.array(rates, pa.float64())

        return arrow_udf(replay_steps, "double")("posterior")


def _run_gradient_descent(
    classified_df: DataFrame, domains: tuple[str, ...], mixture: Mixture
) -> _DescentHistory:
    """Run accelerated projected gradient descent, starting from uniform rates.

    Residuals are preconditioned with the inverse of the domain overlap matrix. This makes the step size exactly 1,
    and a single step is enough as long as no rate hits a bound.
    """
    history = _DescentHistory(
        float(min(mixture.token_share, mixture.max_rate)), mixture.max_rate
    )
    total_exprs = [
        F.sum(col("rate") * col("tokens") * col("posterior")[index])
        for index in range(len(domains))
    ]
    overlap_df = (
        classified_df.select("*", posexplode("posterior").alias("domain", "rate"))
        .groupBy("domain")
        .agg(*total_exprs)
    )
    overlap = np.array([row[1:] for row in sorted(overlap_df.collect())])
    if not overlap.any():
        return history
    available_tokens = overlap.sum(axis=0)
    weights = np.array([mixture.weights.get(domain, 0.0) for domain in domains])
    weights = weights if weights.any() else available_tokens
    token_budget = mixture.token_share * available_tokens.sum()
    targets = token_budget * weights / weights.sum()
    abs_tol = mixture.tolerance * token_budget
    preconditioner = np.linalg.pinv(overlap + RIDGE_PENALTY * np.diag(available_tokens))

    totals = prev_totals = history.start * available_tokens
    for iteration in range(mixture.max_iterations):
        if (
            np.abs(totals - targets).max() <= abs_tol
            or iteration
            and np.abs(totals - prev_totals).max() <= abs_tol / 10
        ):
            break
        residual = totals - targets
        overshot = residual @ preconditioner @ (totals - prev_totals) > 0
        momentum = 0.0 if overshot else max(iteration - 1, 0) / (iteration + 2)
        gradient = preconditioner @ (residual + momentum * (totals - prev_totals))
        history = replace(
            history, steps=(*history.steps, (momentum, gradient.round(9)))
        )
        totals, prev_totals = (
            np.array(
                classified_df.withColumn("rate", history.rate())
                .agg(*total_exprs)
                .first()
            ),
            totals,
        )
    return history
