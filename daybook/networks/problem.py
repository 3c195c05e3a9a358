"""Define a supervised learning problem and the validity checks for its training rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit

from daybook.functions.numbers import is_finite
from daybook.functions.vectors import is_complete
from daybook.networks.model import Architecture

CROSS_ENTROPY = "cross-entropy"
SQUARED_ERROR = "squared error"


@dataclass(frozen=True)
class Problem:
    """Predict column ``target`` from ``inputs``, which names one array column or several numeric columns.

    A ``binary`` target must be 0 or 1; any other target must be finite.
    """

    architecture: Architecture
    inputs: str | tuple[str, ...]
    target: str
    binary: bool
    loss: str

    def __post_init__(self) -> None:
        if self.loss not in (CROSS_ENTROPY, SQUARED_ERROR):
            raise ValueError(f"unknown loss {self.loss!r}")
        if self.loss == CROSS_ENTROPY and not (
            self.binary and self.architecture.sigmoid_output
        ):
            raise ValueError("cross-entropy needs a 0/1 target and a sigmoid output")
        if (
            not isinstance(self.inputs, str)
            and len(self.inputs) != self.architecture.width
        ):
            raise ValueError(
                f"{len(self.inputs)} input columns do not fit a {self.architecture} network"
            )

    @property
    def features(self) -> Column:
        """The input features as a single array column."""
        if isinstance(self.inputs, str):
            return col(self.inputs)
        return array(*(col(name).cast("double") for name in self.inputs))

    @property
    def has_target(self) -> Column:
        target = col(self.target).cast("double")
        return coalesce(
            target.isin(0.0, 1.0) if self.binary else is_finite(target), lit(False)
        )

    @property
    def is_usable(self) -> Column:
        """Whether a row is valid for training: it has a complete feature vector and a valid target."""
        return is_complete(self.features, self.architecture.width) & self.has_target
