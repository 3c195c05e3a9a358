"""Reproducible synthetic features, labels and targets for a keyed table.

These provide training data with a known ground truth: a random label that no model can predict, or a linear
relationship that a model should recover. A row's values depend only on the seed and its ID.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from daybook.functions.draws import normal, uniform
from daybook.functions.evaluation import optimization_barrier
from daybook.functions.vectors import binarize, is_complete, linear_score, sigmoid


def with_random_features(
    df: DataFrame, id_col: str, num_features: int, seed: int
) -> DataFrame:
    """Add ``features``, an array of ``num_features`` independent standard normal values."""
    feature_values = (
        normal(col(id_col), seed, f"feature/{index}") for index in range(num_features)
    )
    return df.withColumn("features", optimization_barrier(array(*feature_values)))


def with_random_target(df: DataFrame, id_col: str, seed: int) -> DataFrame:
    """Add ``random_target``, a standard normal value independent of the other columns."""
    return df.withColumn("random_target", normal(col(id_col), seed, "target"))


def with_random_label(df: DataFrame, id_col: str, seed: int) -> DataFrame:
    """Add ``coin_label``, 0.0 or 1.0 with equal probability and independent of the other columns."""
    return df.withColumn("coin_label", binarize(uniform(col(id_col), seed, "coin")))


def with_linear_target(
    df: DataFrame, id_col: str, num_features: int, noise_std: float, seed: int
) -> DataFrame:
    """Add standard normal ``weights`` and ``bias``, constant across rows, and the resulting ``noisy_target``.

    ``noise_std`` is the standard deviation of the noise. Rows with incomplete ``features`` are dropped.
    """
    *weights, bias = (
        np.random.default_rng(seed).standard_normal(num_features + 1).tolist()
    )
    features = col("features")
    target = linear_score(features, weights, bias) + noise_std * normal(
        col(id_col), seed, "target noise"
    )
    columns = {"weights": lit(weights), "bias": lit(bias), "noisy_target": target}
    return df.filter(is_complete(features, num_features)).withColumns(columns)


def with_logistic_label(
    df: DataFrame,
    id_col: str,
    weights: Sequence[float],
    bias: float,
    noise_std: float,
    seed: int,
) -> DataFrame:
    """Add ``noise``, ``probability`` (the sigmoid of the noisy linear score) and the binary ``derived_label``.

    ``noise_std`` is the standard deviation of the noise. Rows with incomplete ``features`` are dropped.
    """
    features = col("features")
    return (
        df.filter(is_complete(features, len(weights)))
        .withColumn("noise", noise_std * normal(col(id_col), seed, "label noise"))
        .withColumn(
            "probability", sigmoid(linear_score(features, weights, bias) + col("noise"))
        )
        .withColumn("derived_label", binarize(col("probability")))
    )
