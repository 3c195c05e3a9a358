"""Network architecture and parameters, with conversion to and from DataFrames.

The DataFrame has one row per parameter: ``network`` (its name), ``layer_no`` and ``unit_no`` (1-based),
``input_no`` (1-based, with 0 for the bias) and ``weight``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

PARAMETER_KEY = ("layer_no", "unit_no", "input_no")


@dataclass(frozen=True)
class Architecture:
    """Layer ``sizes`` from the input layer to the single output unit. Hidden layers use ReLU."""

    sizes: tuple[int, ...]
    sigmoid_output: bool

    def __post_init__(self) -> None:
        if len(self.sizes) < 2 or min(self.sizes) < 1 or self.sizes[-1] != 1:
            raise ValueError(
                f"layer sizes must be positive and end in a single output, not {self.sizes}"
            )

    def __str__(self) -> str:
        return f"{'-'.join(map(str, self.sizes))} (ReLU, {'sigmoid' if self.sigmoid_output else 'linear'} output)"

    @property
    def width(self) -> int:
        return self.sizes[0]

    @property
    def shapes(self) -> list[tuple[int, int]]:
        """The shape of each layer's matrix: one row per unit, with its bias followed by one weight per input."""
        return [(fan_out, fan_in + 1) for fan_in, fan_out in pairwise(self.sizes)]

    @property
    def addresses(self) -> list[tuple[int, int, int]]:
        """The ``(layer_no, unit_no, input_no)`` key of each parameter, in parameter vector order."""
        return [
            (layer_no, unit + 1, input_no)
            for layer_no, shape in enumerate(self.shapes, start=1)
            for unit, input_no in np.ndindex(shape)
        ]

    def tabulate(
        self, spark: SparkSession, value_col: str, values: np.ndarray | None
    ) -> DataFrame:
        """Return one row per parameter, with its key and its entry from ``values`` (or null) in ``value_col``."""
        columns = dict(zip(PARAMETER_KEY, np.array(self.addresses, dtype=np.int32).T))
        columns[value_col] = (
            pa.nulls(len(self.addresses), pa.float64()) if values is None else values
        )
        return spark.createDataFrame(pa.table(columns))


class Scaling(NamedTuple):
    """Statistics for standardising with ``(value - mean) / scale``: one entry per feature, then one for the target."""

    means: np.ndarray
    scales: np.ndarray


@dataclass(frozen=True, eq=False)
class Network:
    """An architecture and its parameter vector."""

    architecture: Architecture
    parameters: np.ndarray

    @classmethod
    def seeded(cls, architecture: Architecture, seed: int) -> Network:
        """Initialise a network with parameters drawn uniformly within ``+/- 1 / sqrt(fan_in)``."""
        rng = np.random.default_rng(seed)
        layers = [
            rng.uniform(-1, 1, shape) / np.sqrt(shape[1] - 1)
            for shape in architecture.shapes
        ]
        return cls(architecture, np.concatenate(layers, axis=None))

    @classmethod
    def from_table(
        cls, weights: DataFrame, name: str, architecture: Architecture
    ) -> Network:
        """Load network ``name``, which must have exactly one row per parameter of ``architecture`` and no extras."""
        expected_keys = architecture.addresses
        # Fetching one extra row is enough to detect too many parameters.
        saved = (
            weights.filter(col("network") == name)
            .select(*PARAMETER_KEY, "weight")
            .orderBy(*PARAMETER_KEY)
        )
        rows = saved.take(len(expected_keys) + 1)
        if [row[:3] for row in rows] != expected_keys:
            raise ValueError(
                f"the saved parameters of {name!r} are not those of a {architecture} network"
            )
        parameters = np.array([row.weight for row in rows], dtype=float)
        if not np.isfinite(parameters).all():
            raise ValueError(f"{name!r} has parameters that are not finite")
        return cls(architecture, parameters)

    def to_table(self, spark: SparkSession, name: str) -> DataFrame:
        return self.architecture.tabulate(spark, "weight", self.parameters).select(
            lit(name).alias("network"), "*"
        )

    @property
    def layers(self) -> list[np.ndarray]:
        """The parameters as one matrix per layer; see ``Architecture.shapes``."""
        shapes = self.architecture.shapes
        end_offsets = np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(self.parameters, end_offsets[:-1]), shapes)
        ]

    def absorbing(self, scaling: Scaling) -> Network:
        """Convert a network trained on standardised values to an equivalent network for raw values.

        Scaling is linear, so it can be folded into the first and last layers, and a saved network needs no
        separate scaler.
        """
        means, scales = scaling
        layers = [layer.copy() for layer in self.layers]
        first_layer, last_layer = layers[0], layers[-1]
        first_layer[:, 1:] /= scales[:-1]
        first_layer[:, 0] -= first_layer[:, 1:] @ means[:-1]
        last_layer *= scales[-1]
        last_layer[:, 0] += means[-1]
        return replace(self, parameters=np.concatenate(layers, axis=None))
