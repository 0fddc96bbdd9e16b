"""Shared classifier training utilities: bounded labelled sampling, distributed feature extraction and linear models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, shiftrightunsigned, xxhash64

from tillhouse.llm.texts import map_texts, sliding_windows, text_or_empty, to_utf8_bytes
from tillhouse.session import materialize

NGRAM_BITS = 12
NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
# Odd multipliers, one for each n-gram length.
NGRAM_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)
NGRAM_BATCH_SIZE = 1 << 16
FEATURE_BATCH_SIZE = 512


def build_balanced_sample(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct (``label``, ``text``) rows, balanced across labels as far as class sizes allow.

    ``labels`` has ``doc_id`` and ``label`` columns. Nulls, unknown ids and ids with conflicting labels are ignored,
    and documents are deduplicated to one text per id. Ids are sampled by hash before any text is read, so the sample
    is deterministic and only the sampled texts are shuffled.
    """
    label_bounds = F.min("label").alias("label"), F.max("label").alias("highest")
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(*label_bounds)
        .filter("label = highest")
    )
    matched_labels = materialize(
        valid_labels.drop("highest").join(
            documents.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    class_sizes = (
        matched_labels.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(limit)
    )
    approx_rank = (
        shiftrightunsigned(xxhash64("doc_id"), 11) / (1 << 53) * col("count")
    ).alias("turn")
    ranked_ids = matched_labels.join(broadcast(class_sizes), "label").select(
        approx_rank, "doc_id", "label"
    )
    sampled_ids = (
        ranked_ids.filter(col("turn") < 2 * limit)
        .orderBy(*ranked_ids.columns)
        .limit(limit)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return materialize(deduplicated.select("label", "text").distinct())


def collect_features(
    sample: DataFrame, featurize: Callable[[pa.Array], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a sample's labels and feature matrix in a deterministic order. The texts stay on the executors."""

    def serialize_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in featurize(texts).astype(np.float16)], pa.binary()
        )

    features = map_texts(col("text"), serialize_features, "binary", FEATURE_BATCH_SIZE)
    rows = sorted(map(tuple, sample.select("label", features).collect()))
    matrix = np.array([np.frombuffer(row, np.float16) for _, row in rows], np.float32)
    return np.array([label for label, _ in rows]), matrix


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Encode each full, lowercased text as a unit vector of the square roots of its hashed 1-4 byte n-gram frequencies."""
    counts = np.zeros((len(texts), 1 << NGRAM_BITS), np.float32)
    for row, data in zip(counts, to_utf8_bytes(pc.utf8_lower(texts))):
        windows = sliding_windows(b" " + data + b"   ", 4)
        for start in range(0, len(windows), NGRAM_BATCH_SIZE):
            hashes = windows[start : start + NGRAM_BATCH_SIZE].copy() & NGRAM_MASKS
            hashes *= NGRAM_MULTIPLIERS
            hashes >>= 32 - NGRAM_BITS
            row += np.bincount(hashes.ravel(), minlength=len(row))
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(np.asarray(values, np.float64) / 2)


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp((scores - scores.max(axis=1, keepdims=True)).astype(np.float64))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear support vector machine with squared hinge loss and return its weights and bias."""
    targets = np.where(is_positive, 1.0, -1.0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        slack = np.maximum(
            0, 1 - targets * (features @ weights.astype(np.float32) + bias)
        )
        score_grad = (-2 * cost * targets * slack).astype(np.float32)
        return weights @ weights / 2 + cost * slack @ slack, np.append(
            weights + score_grad @ features, score_grad.sum()
        )

    solution = _minimize_lbfgs(objective, features.shape[1] + 1)
    return solution[:-1].astype(np.float32), float(solution[-1])


def fit_svm_newton(
    features: np.ndarray,
    is_positive: np.ndarray,
    cost: float,
    bias: float,
    max_iter: int = 50,
) -> np.ndarray:
    """Solve for exact squared-hinge SVM weights by Newton's method (Chapelle, 2007), for a fixed bias and few features."""
    targets = np.where(is_positive, 1.0, -1.0)
    weights = np.zeros(features.shape[1])

    def slack(params: np.ndarray) -> np.ndarray:
        return np.maximum(
            0, 1 - targets * (np.einsum("ij,j->i", features, params) + bias)
        )

    def loss(params: np.ndarray) -> float:
        return params @ params / 2 + cost * np.square(slack(params)).sum()

    for _ in range(max_iter):
        support_mask = slack(weights) > 0
        hessian = np.eye(len(weights)) / (2 * cost)
        rhs = 0
        for indices in np.array_split(
            np.flatnonzero(support_mask), 1 + len(features) // 4096
        ):
            vectors = features[indices].astype(np.float64)
            hessian = hessian + vectors.T @ vectors
            rhs = rhs + (targets[indices] - bias) @ vectors
        candidate = np.linalg.solve(hessian, rhs)
        current_loss = loss(weights)
        if np.array_equal(slack(candidate) > 0, support_mask):
            return candidate
        while loss(candidate) > current_loss and not np.allclose(candidate, weights):
            candidate = (weights + candidate) / 2
        weights = candidate
    return weights


def fit_softmax(features: np.ndarray, classes: np.ndarray, cost: float) -> np.ndarray:
    """Fit a multinomial logistic regression and return its weights, with one column per class 0, 1, ..."""
    one_hot = np.eye(classes.max() + 1)[classes]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        probs = softmax(
            features @ params.reshape(one_hot.shape[1], -1).T.astype(np.float32)
        )
        loss = -np.log((probs * one_hot).sum(axis=1) + 1e-300).sum()
        score_grad = (cost * (probs - one_hot)).astype(np.float32)
        return (
            params @ params / 2 + cost * loss,
            params + (score_grad.T @ features).ravel(),
        )

    solution = _minimize_lbfgs(objective, one_hot.shape[1] * features.shape[1])
    return solution.reshape(one_hot.shape[1], -1).T.astype(np.float32)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimize a convex function with L-BFGS, starting at the origin. ``objective`` returns its value and gradient."""
    params, history = np.zeros(size), deque(maxlen=12)
    value, gradient = objective(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(1.0, np.linalg.norm(direction))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        for _ in range(20):
            new_value, new_gradient = objective(params + direction)
            if new_value <= value + 1e-4 * gradient @ direction:
                break
            direction = direction / 2
        if value - new_value <= 1e-5 * value:
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        params = params + direction
        value = new_value
        gradient = new_gradient
    return params
