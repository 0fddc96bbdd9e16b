"""Fit generalized linear models on Spark and evaluate binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, expr, floor, lit

# Light regularization keeps the fit well-defined when features are constant or collinear.
L2_PENALTY = 1e-4
MAX_ITERATIONS = 15
TOLERANCE = 1e-3
PROBABILITY_BINS = 10_000


@dataclass(frozen=True)
class ClassifierMetrics:
    """Ranking and calibration metrics for a binary classifier. ``auc`` is None unless both classes are present."""

    rows: int
    auc: float | None
    mean_probability: float | None
    positive_share: float | None


def fit(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, family: str
) -> Column:
    """Fit a GLM of ``label_col`` on numeric features and return its prediction as a plain column expression.

    ``family`` is 'binomial' for a probability or 'poisson' for a count. Each iteration scans ``train_df`` to produce
    one small matrix, so materialize it first. A constant label is predicted as is; with no labels the prediction is 0.
    """
    train_df = train_df.withColumn("_label", col(label_col).cast("double"))
    min_label, max_label = train_df.agg(F.min("_label"), F.max("_label")).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="_features"
    ).transform(train_df)
    model = GeneralizedLinearRegression(
        family=family,
        featuresCol="_features",
        labelCol="_label",
        regParam=L2_PENALTY,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(assembled)
    terms = (
        f"{weight!r}D * `{name}`"
        for name, weight in zip(feature_cols, map(float, model.coefficients))
    )
    linear_predictor = expr(" + ".join([f"{model.intercept!r}D", *terms]))
    return (
        exp(linear_predictor)
        if family == "poisson"
        else 1 / (1 + exp(-linear_predictor))
    )


def evaluate_classifier(predictions: DataFrame, label_col: str) -> ClassifierMetrics:
    """Evaluate the ``probability`` column against a boolean label, using counts per probability bin of width 0.0001."""
    bins = predictions.groupBy(
        floor(col("probability") * PROBABILITY_BINS).alias("step")
    ).agg(count_if(col(label_col)), count_if(~col(label_col)), F.sum("probability"))
    positives = negatives = concordant_pairs = prob_sum = 0
    for _, bin_positives, bin_negatives, bin_prob_sum in sorted(bins.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        prob_sum = prob_sum + bin_prob_sum
    row_count = positives + negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return ClassifierMetrics(
        row_count,
        auc,
        *((prob_sum / row_count, positives / row_count) if row_count else (None, None)),
    )
