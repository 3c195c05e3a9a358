"""Checkpoint training state to shared storage so that a run can be resumed."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import desc

from daybook.folders import Folder
from daybook.networks.optimizers import OptimizerState

_VECTOR = pa.list_(pa.float64())
_ARROW_SCHEMA = pa.schema(
    {
        "run": pa.string(),
        "epoch": pa.int32(),
        "losses": _VECTOR,
        "parameters": _VECTOR,
        "measured": _VECTOR,
        "memory": pa.map_(pa.string(), _VECTOR),
    }
)
_SCHEMA = (
    "run string, epoch int, losses array<double>, parameters array<double>, measured array<double>, "
    "memory map<string, array<double>>"
)


@dataclass(frozen=True, eq=False)
class TrainingState:
    """A snapshot of a training run.

    ``losses`` has one entry per epoch. ``parameters`` and ``measured`` are the parameters after and before the last
    step, respectively. ``memory`` is the optimiser state.
    """

    losses: tuple[float, ...]
    parameters: np.ndarray
    measured: np.ndarray
    memory: OptimizerState


@dataclass(frozen=True)
class Checkpoints:
    """Save training state to ``folder`` at intervals of ``every`` epochs and after the final epoch.

    Each checkpoint is a single row in its own Parquet file, so writes are atomic.
    """

    folder: str
    every: int = 10

    def save(
        self, spark: SparkSession, run_signature: str, state: TrainingState
    ) -> None:
        row = {"run": run_signature, "epoch": len(state.losses), **vars(state)}
        table = pa.Table.from_pylist([row], _ARROW_SCHEMA)
        spark.createDataFrame(table).write.parquet(self.folder, mode="append")

    def latest(self, spark: SparkSession, run_signature: str) -> TrainingState | None:
        """Load the checkpoint with the highest epoch, if any. It must match ``run_signature``."""
        if not Folder(spark, self.folder).exists():
            return None
        row = (
            spark.read.schema(_SCHEMA)
            .parquet(self.folder)
            .orderBy(desc("epoch"))
            .first()
        )
        if row is None:
            return None
        if row.run != run_signature:
            raise ValueError(
                f"{self.folder} holds checkpoints of {row.run}, not of {run_signature}"
            )
        optimizer_state = {
            name: np.array(values) for name, values in row.memory.items()
        }
        return TrainingState(
            tuple(row.losses),
            np.array(row.parameters),
            np.array(row.measured),
            optimizer_state,
        )
