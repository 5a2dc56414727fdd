"""Positive-unlabelled (PU) logistic regression, fitted on all rows of a table.

The class prior comes from best-bin estimation (Garg et al., 2021), and the weights minimise the
non-negative risk estimator (Kiryo et al., 2017). With logistic loss, that risk is the maximum of
two convex functions, so about ten Newton steps suffice. Each step is one Spark pass in which
tasks sum losses and derivatives; only those sums are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.llm.workers import map_partitions

_MAX_PASSES = 20
_TOLERANCE = 1e-4
_SCORE_BINS = 1000
_CONFIDENCE = 0.9


@dataclass(frozen=True)
class LogisticModel:
    """Feature weights and the class prior (estimated fraction of positives in the unlabelled set)."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array column."""
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda x, weight: x * weight
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )


def fit_positive_unlabelled(
    examples: DataFrame, n_features: int, ridge: float, prior: float | None = None
) -> LogisticModel:
    """Fit a model to a stored table of `features` (`n_features` numbers) and `trusted` (boolean).

    All rows form the unlabelled set, and trusted rows also form the positive set. If there are no
    trusted rows, the model scores every row 0.5.
    """
    n_unlabelled, n_positive = examples.agg(F.count("*"), F.count_if("trusted")).first()
    if not n_positive:
        return LogisticModel((0.0,) * n_features, 0.5 if prior is None else prior)
    # Each risk is a weighted sum of three mean losses: positives treated as positive, positives
    # treated as negative, and unlabelled rows treated as negative.
    inverse_counts = 1 / np.array([n_positive, n_positive, n_unlabelled])
    if prior is None:
        balanced_coefs = inverse_counts * [[0.5, 0, 0.5], [0.5, 0, 0.5]]
        discriminator = LogisticModel(
            _minimise_risk(examples, n_features, ridge, balanced_coefs), 0.5
        )
        prior = _estimate_best_bin_prior(
            examples, discriminator.score(F.col("features"))
        )
    # prior * P+ + max(0, U- - prior * P-), expressed as the maximum of two risks.
    non_negative_risk_coefs = inverse_counts * [[prior, 0, 0], [prior, -prior, 1]]
    return LogisticModel(
        _minimise_risk(examples, n_features, ridge, non_negative_risk_coefs), prior
    )


def _estimate_best_bin_prior(examples: DataFrame, score: Column) -> float:
    """Estimate the class prior as the ratio of unlabelled to positive fractions above a threshold.

    Assumes only positives score above it. The threshold minimises the ratio's upper confidence bound.
    """
    bins = examples.groupBy(F.floor(score * _SCORE_BINS)).agg(
        F.count("*"), F.count_if("trusted")
    )
    tail_counts = np.cumsum(
        [counts for _, *counts in sorted(bins.collect(), reverse=True)], axis=0
    )
    totals = tail_counts[-1]
    unlabelled_fractions, positive_fractions = (
        tail_counts[tail_counts[:, 1] > 0] / totals
    ).T
    confidence_margin = np.sqrt(math.log(4 / (1 - _CONFIDENCE)) / (2 * totals)).sum()
    best_bin = np.argmin(
        (unlabelled_fractions + confidence_margin) / positive_fractions
    )
    return min(
        float(unlabelled_fractions[best_bin] / positive_fractions[best_bin]), 1.0
    )


def _minimise_risk(
    examples: DataFrame, n_features: int, ridge: float, risk_coefs: np.ndarray
) -> tuple[float, ...]:
    """Return the weights that minimise the maximum of two risks plus a ridge penalty."""
    best_weights = np.zeros(n_features)
    best_risk = math.inf
    step = np.zeros(n_features)
    for _ in range(_MAX_PASSES):
        weights = best_weights + step
        sums = np.tensordot(risk_coefs, _aggregate_losses(examples, weights), 1)
        risks = sums[:, 0, 0] + ridge / 2 * weights @ weights
        if risks.max() > best_risk + _TOLERANCE:
            step /= 2
            continue
        improvement = best_risk - risks.max()
        best_weights = weights
        best_risk = risks.max()
        if improvement < _TOLERANCE:
            break
        gradients = sums[:, 0, 1:] + ridge * weights
        step = _compute_newton_step(
            risks, gradients, sums[:, 1:, 1:] + ridge * np.eye(n_features)
        )
    return tuple(best_weights.tolist())


def _compute_newton_step(
    risks: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Return the Newton step for the risk mixture with the highest predicted post-step value."""
    mixture_weights = np.linspace([0, 1], [1, 0], 501)
    mixed_gradients = mixture_weights @ gradients
    steps = -np.linalg.solve(
        np.tensordot(mixture_weights, hessians, 1), mixed_gradients[..., None]
    )[..., 0]
    return steps[
        np.argmax(mixture_weights @ risks + (mixed_gradients * steps).sum(axis=1) / 2)
    ]


def _aggregate_losses(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Return a matrix for each of the three losses: sum and gradient in row 0, Hessian below."""
    sums = np.zeros((3, len(weights) + 1, len(weights) + 1))
    partial_sums = map_partitions(
        examples, partial(_sum_partition_losses, weights), "entry long, part double"
    )
    for flat_index, total in partial_sums.groupBy("entry").sum("part").collect():
        sums.flat[flat_index] = total
    return sums


def _sum_partition_losses(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    sums = np.zeros((3, len(weights) + 1, len(weights) + 1))
    for batch in batches:
        features = (
            batch["features"]
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(-1, len(weights))
        )
        positive_features = features[batch["trusted"].to_numpy(zero_copy_only=False)]
        for total, signed_features in zip(
            sums, (positive_features, -positive_features, -features)
        ):
            losses = np.logaddexp(0, -signed_features @ weights)
            errors = -np.expm1(-losses)
            total[0, 0] += losses.sum()
            total[0, 1:] -= errors @ signed_features
            total[1:, 1:] += (
                signed_features.T * (errors * (1 - errors))
            ) @ signed_features
    yield [np.arange(sums.size), sums.ravel()]
