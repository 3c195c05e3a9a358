"""Deterministic pseudorandom numbers derived from a seed, a stream name and a row ID.

Spark's ``rand`` and ``randn`` depend on partitioning and row order, so a task retry or a different
cluster size can change a row's values. Hashing the ID avoids this. Samples from different streams are
independent of each other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, ln, shiftrightunsigned, sqrt, xxhash64

_FRACTION_BITS = 52


def uniform(row_id: Column, seed: int, stream: str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    bits = shiftrightunsigned(
        xxhash64(row_id, lit(f"{seed}/{stream}")), 64 - _FRACTION_BITS
    )
    return (bits + 0.5) * 2.0**-_FRACTION_BITS


def normal(row_id: Column, seed: int, stream: str) -> Column:
    """Sample a finite standard normal value using the Box-Muller transform (1958)."""
    radius = sqrt(-2.0 * ln(uniform(row_id, seed, f"{stream}/radius")))
    return radius * cos(math.tau * uniform(row_id, seed, f"{stream}/angle"))
