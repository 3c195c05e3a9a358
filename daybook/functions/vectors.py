"""Linear scores and activations over feature arrays.

Arrays are accessed by index because Spark evaluates higher-order functions in interpreted mode
and cannot include them in whole-stage code generation.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array_size, coalesce, exp, get, lit, when

from daybook.functions.numbers import is_finite


def elements(features: Column, num_features: int) -> list[Column]:
    """Return the first ``num_features`` elements as doubles, with null for missing elements."""
    return [get(features, index).cast("double") for index in range(num_features)]


def is_complete(features: Column, num_features: int) -> Column:
    """Check whether the array has exactly ``num_features`` values, all finite. Never returns null."""
    checks = [
        array_size(features) == num_features,
        *map(is_finite, elements(features, num_features)),
    ]
    return coalesce(reduce(operator.and_, checks), lit(False))


def linear_score(features: Column, weights: Sequence[float], bias: float) -> Column:
    """Return the dot product with ``weights`` plus ``bias``, or null if the array fails ``is_complete``."""
    terms = (
        value * weight
        for value, weight in zip(elements(features, len(weights)), weights)
    )
    return when(is_complete(features, len(weights)), reduce(operator.add, terms) + bias)


def relu(value: Column) -> Column:
    """Return ``max(value, 0)``. Nulls are preserved."""
    return when(value < 0, 0.0).otherwise(value)


def sigmoid(value: Column) -> Column:
    return 1.0 / (1.0 + exp(-value))


def binarize(value: Column, threshold: float = 0.5) -> Column:
    """Return 1.0 if the value is strictly above the threshold, otherwise 0.0. Nulls are preserved."""
    return (value > threshold).cast("double")
