"""A text quality classifier trained by positive-unlabelled (PU) learning, with trusted texts as the positives.

Given the fraction ``prior`` of positives in the unlabelled data, the risk of a score ``f`` under the logistic loss is

    prior * mean_trusted(loss(f)) + max(0, mean_unlabelled(loss(-f)) - prior * mean_trusted(loss(-f)))

The second term is the unbiased estimate of the loss on negatives, clamped at zero (Kiryo et al., 2017).
For a linear ``f`` the risk is the maximum of two convex functions, so Newton's method converges in a few
passes. Each pass scans all rows and aggregates them into a few hundred sums.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
)

from daybook.functions.vectors import sigmoid
from daybook.llm.frames import with_fields
from daybook.llm.text_features import FEATURES
from daybook.scratch import stage

log = logging.getLogger(__name__)

THRESHOLD = 0.7

_WIDTH = len(FEATURES) + 1
_RATIO_BINS = 100
_TOLERANCE = 1e-5

# Lowering the prior lowers the scores of positives proportionally, and they must stay above the threshold.
_MAX_CONFIDENCE_PENALTY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """One weight per feature followed by the bias, and the positive class prior used to fit them."""

    weights: tuple[float, ...]
    prior: float
    converged: bool = True


def fit_quality_model(
    trusted_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float | None = None,
    ridge: float = 0.1,
    most_passes: int = 50,
) -> QualityModel:
    """Minimise the non-negative PU risk over all rows of two DataFrames produced by ``with_text_features``.

    ``prior`` is estimated if omitted. ``ridge`` is the L2 penalty expressed as an equivalent number of trusted rows,
    so its effect shrinks as the trusted set grows. Rows with null features are skipped; rows are not deduplicated.
    If either input has no rows with features, there is no evidence of low quality and the model scores every text 1.
    """
    samples = trusted_df.select("features", lit(True).alias("trusted"))
    samples = stage(
        samples.union(unlabelled_df.select("features", lit(False))).filter(
            isnotnull("features")
        )
    )
    weights = np.zeros(_WIDTH)
    trusted_loss, unlabelled_loss = _mean_losses(samples, weights)
    if not trusted_loss.rows or not unlabelled_loss.rows:
        return QualityModel((*[0.0] * len(FEATURES), float("inf")), 1.0)

    # At zero weights, the gradient is half the mean of the inputs and the Hessian is a quarter of their second moments.
    trusted_mean = 2 * trusted_loss.slope
    penalty = np.eye(_WIDTH) * ridge / trusted_loss.rows
    if prior is None:
        prior = _estimate_prior(
            samples,
            np.linalg.solve(
                4 * unlabelled_loss.curvature + 100 * penalty, trusted_mean
            ),
        )
    risk = _Risk(prior, trusted_mean, penalty)

    branches = risk.branches(weights, trusted_loss, unlabelled_loss)
    step = _newton_step(*branches)
    for _ in range(most_passes):
        current_risk = max(branch.value for branch in branches)
        if current_risk - max(branch.after(step) for branch in branches) < _TOLERANCE:
            return QualityModel(tuple(weights.tolist()), prior)
        trial_branches = risk.branches(
            weights + step, *_mean_losses(samples, weights + step)
        )
        if max(branch.value for branch in trial_branches) < current_risk:
            weights, branches, step = (
                weights + step,
                trial_branches,
                _newton_step(*trial_branches),
            )
        else:
            step = step / 2
    log.warning("the quality model was still improving after %d passes", most_passes)
    return QualityModel(tuple(weights.tolist()), prior, converged=False)


def with_quality(
    features_df: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of high quality, and ``predicted``: 1 if ``score >= threshold``, else 0.

    ``features_df`` is the output of ``with_text_features``. Null, empty and whitespace-only texts score 0.
    """
    score = coalesce(sigmoid(_linear_score(model.weights)), lit(0.0))
    result = struct(
        score.alias("score"), (score >= threshold).cast("int").alias("predicted")
    )
    return with_fields(features_df, result, ["score", "predicted"])


@dataclass(frozen=True)
class _QuadraticApproximation:
    """A second-order Taylor approximation of a function around the current weights."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray
    rows: int = 0

    def after(self, step: np.ndarray) -> float:
        return self.value + self.slope @ step + step @ self.curvature @ step / 2


@dataclass(frozen=True)
class _Risk:
    prior: float
    trusted_mean: np.ndarray
    penalty: np.ndarray

    def branches(
        self,
        weights: np.ndarray,
        trusted_loss: _QuadraticApproximation,
        unlabelled_loss: _QuadraticApproximation,
    ) -> list[_QuadraticApproximation]:
        """Return the clamped risk (second term zero) and the unbiased risk. Both use loss(f) = loss(-f) - f."""
        linear_term = self.prior * self.trusted_mean
        return [
            _QuadraticApproximation(
                scale * loss.value
                - linear_term @ weights
                + weights @ self.penalty @ weights / 2,
                scale * loss.slope - linear_term + self.penalty @ weights,
                scale * loss.curvature + self.penalty,
            )
            for scale, loss in ((self.prior, trusted_loss), (1.0, unlabelled_loss))
        ]


def _newton_step(
    clamped: _QuadraticApproximation, unbiased: _QuadraticApproximation
) -> np.ndarray:
    """Find the step that minimises the maximum of the two approximations, by bisection on their mixing weight."""
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        alpha = (low + high) / 2
        hessian = (1 - alpha) * clamped.curvature + alpha * unbiased.curvature
        step = -np.linalg.solve(
            hessian, (1 - alpha) * clamped.slope + alpha * unbiased.slope
        )
        low, high = (
            (alpha, high)
            if unbiased.after(step) > clamped.after(step)
            else (low, alpha)
        )
    return step


def _mean_losses(
    samples: DataFrame, weights: np.ndarray
) -> list[_QuadraticApproximation]:
    """Compute the mean negative-class loss, gradient and Hessian for the trusted rows and for the unlabelled rows."""
    shape = (2, 2 + _WIDTH + _WIDTH**2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), len(FEATURES))
            )
            inputs = np.column_stack([features, np.ones(len(batch))])
            is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            sums += [
                _loss_sums(inputs[is_trusted], weights),
                _loss_sums(inputs[~is_trusted], weights),
            ]
        yield pa.record_batch({"sums": [sums.ravel()]})

    partial_sums = samples.mapInArrow(aggregate_partition, "sums array<double>")
    zeros_df = samples.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(0.0), shape[0] * shape[1])
    )
    total = (
        partial_sums.union(zeros_df)
        .agg(Summarizer.sum(array_to_vector("sums")))
        .first()[0]
        .toArray()
        .reshape(shape)
    )
    means = total[:, 1:] / np.maximum(total[:, :1], 1)
    return [
        _QuadraticApproximation(
            mean[0],
            mean[1 : 1 + _WIDTH],
            mean[1 + _WIDTH :].reshape(_WIDTH, _WIDTH),
            round(row_count),
        )
        for row_count, mean in zip(total[:, 0], means)
    ]


def _loss_sums(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = inputs @ weights
    losses = np.logaddexp(0, logits)
    probabilities = np.exp(logits - losses)
    hessian = (inputs.T * (probabilities * (1 - probabilities))) @ inputs
    return np.concatenate(
        [[len(inputs), losses.sum()], probabilities @ inputs, hessian.ravel()]
    )


def _estimate_prior(samples: DataFrame, ratio_weights: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data using best bin estimation (Garg et al., 2021).

    Rows are ranked by a least-squares estimate of the trusted-to-unlabelled density ratio. Above a threshold that
    retains only positives, the fraction of unlabelled rows equals the prior times the fraction of trusted rows.
    The threshold with the lowest upper confidence bound is used. The estimate is biased upwards, which would cause
    false positives, so it is reduced by its sampling error.
    """
    bin_col = greatest(
        lit(0),
        least(floor(_linear_score(ratio_weights) * _RATIO_BINS / 2), lit(_RATIO_BINS)),
    )
    counts = np.zeros((2, _RATIO_BINS + 1))
    for is_trusted, bin_idx, row_count in (
        samples.groupBy("trusted", bin_col).count().collect()
    ):
        counts[int(is_trusted), _RATIO_BINS - bin_idx] = row_count
    totals = counts.sum(axis=1, keepdims=True)
    unlabelled_frac, trusted_frac = (counts.cumsum(axis=1) / totals)[
        :, counts[1].cumsum() > 0
    ]
    error = np.sqrt(0.25 / totals).sum()
    best_idx = np.argmin((unlabelled_frac + 3 * error) / trusted_frac)
    return float(
        min(unlabelled_frac[best_idx] / trusted_frac[best_idx], 1.0)
        / (1 + min(error, _MAX_CONFIDENCE_PENALTY))
    )


def _linear_score(weights: np.ndarray | tuple[float, ...]) -> Column:
    terms = (
        col("features")[i] * float(weight) for i, weight in enumerate(weights[:-1])
    )
    return sum(terms, lit(float(weights[-1])))
