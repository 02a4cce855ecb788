"""Logistic regression on binary features, and evaluation metrics for predictors.

Examples with identical features are interchangeable, so Spark aggregates them in one pass into
counts for at most 2^features feature combinations. Newton's method then needs no further scans.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlint.functions.quoting import quote_name

MAX_FEATURES = 18
_TOLERANCE = 1e-14


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model's intercept and per-feature coefficients, in log-odds."""

    intercept: float
    coefficients: Mapping[str, float]

    def probability(self) -> Column:
        terms = [
            f"if({quote_name(name)}, {coef}D, 0)"
            for name, coef in self.coefficients.items()
        ]
        return F.expr(f"1 / (1 + exp(-({self.intercept}D + {' + '.join(terms)})))")


def fit_logistic(
    counts_df: DataFrame, features: Sequence[str], l2_penalty: float
) -> LogisticModel | None:
    """Fit by minimizing mean log loss plus `l2_penalty` times the sum of squared coefficients.

    `counts_df` holds the boolean feature columns with their `examples` and `positives` counts.
    Returns None unless both classes are present.
    """
    if len(features) > MAX_FEATURES:
        raise ValueError(
            f"At most {MAX_FEATURES} features keep the table of patterns small."
        )
    pattern_counts = (
        counts_df.groupBy(*features)
        .agg(F.sum("examples"), F.sum("positives"))
        .collect()
    )
    data = np.array(sorted(pattern_counts), dtype=float).reshape(-1, len(features) + 2)
    examples, positives = data[:, -2], data[:, -1]
    if not 0 < positives.sum() < examples.sum():
        return None
    design = np.column_stack([np.ones(len(data)), data[:, :-2]])
    ridge = np.array([0.0] + [l2_penalty] * len(features))
    weights = _solve_newton(
        design, examples / examples.sum(), positives / examples.sum(), ridge
    )
    return LogisticModel(float(weights[0]), dict(zip(features, weights[1:].tolist())))


def _solve_newton(
    design: np.ndarray,
    example_frac: np.ndarray,
    positive_frac: np.ndarray,
    ridge: np.ndarray,
) -> np.ndarray:
    """Minimize the convex objective with damped Newton steps until convergence."""

    def objective(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            example_frac @ np.logaddexp(0, logits)
            - positive_frac @ logits
            + ridge @ weights**2
        )

    weights = np.zeros(design.shape[1])
    while True:
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (example_frac * probs - positive_frac) + 2 * ridge * weights
        )
        hessian = (design.T * (example_frac * probs * (1 - probs))) @ design + np.diag(
            2 * ridge
        )
        step = np.linalg.solve(hessian, gradient)
        prev_loss = objective(weights)
        while objective(weights - step) > prev_loss:
            step /= 2
        weights = weights - step
        if prev_loss - objective(weights) < _TOLERANCE:
            return weights


def evaluate_predictors(
    counts_df: DataFrame, predictors: Mapping[str, Column]
) -> DataFrame:
    """Return the ROC AUC and Brier score (mean squared error) for each `predictor`.

    The window holds one row per distinct prediction, so predictors must have low cardinality, as
    functions of binary features do.
    """
    predictions = counts_df.select(
        "examples",
        "positives",
        *[value.cast("double").alias(name) for name, value in predictors.items()],
    ).unpivot(["examples", "positives"], list(predictors), "predictor", "value")
    class_counts = predictions.groupBy("predictor", "value").agg(
        F.sum("positives").alias("yes"), F.expr("sum(examples - positives) AS no")
    )
    cumulative_negatives = F.sum("no").over(
        Window.partitionBy("predictor").orderBy("value")
    )
    ranked_df = class_counts.withColumn(
        "outranked", cumulative_negatives - F.col("no") / 2
    )
    squared_error_sql = "yes * pow(1 - value, 2) + no * pow(value, 2)"
    return ranked_df.groupBy("predictor").agg(
        F.expr("sum(yes + no) AS examples"),
        F.expr(
            "try_divide(sum(yes * outranked), double(sum(yes)) * sum(no)) AS roc_auc"
        ),
        F.expr(f"sum({squared_error_sql}) / sum(yes + no) AS squared_error"),
    )
