"""Cache valid training rows on the executors for repeated passes."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, xxhash64
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from daybook.functions.numbers import widen_for_sum
from daybook.functions.vectors import elements
from daybook.networks import backprop
from daybook.networks.model import Network, Scaling
from daybook.networks.problem import CROSS_ENTROPY, Problem

log = logging.getLogger(__name__)

# Pickle by value so that executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(backprop)

# Partial sums from up to this many tasks are collected directly. Above that, executors aggregate them first.
DIRECT_SUMS = 512

_MIN_ROWS_PER_TASK = 8192
_TASKS_PER_CORE = 4

# A block's hidden activations should fit in the CPU cache.
_BLOCK_ROWS = 2048

# Values beyond this many mean absolute deviations are outliers if excluding them shrinks the spread by this factor.
_OUTLIER_DISTANCES = 3

# Multiplied by the row count to get the feature clipping threshold. A feature that large already forces a classifier
# to get its row right; larger values only increase the number of passes that Newton's method needs.
_DECISIVE_REACH_PER_ROW = 1e6

_SUMS_SCHEMA = StructType([StructField("sums", ArrayType(DoubleType()))])

Summary = Callable[[np.ndarray], np.ndarray]


class TrainingSet:
    """Cached training data. Use as a context manager to unpersist it on exit.

    Rows are packed once into blocks of doubles to avoid per-row conversion on each pass. The cache spills to
    disk, and Spark recomputes lost partitions from the source table. Every pass sums over all rows
    and divides once, so results do not depend on the partitioning.
    """

    def __init__(self, rows: DataFrame, problem: Problem):
        self.spark = rows.sparkSession
        self.rows = rows
        self.problem = problem
        n_features = problem.architecture.width
        self._usable = valid_df = _usable_values(rows, problem)

        rows_read = rows.count()
        self._tasks = valid_df.rdd.getNumPartitions()
        min_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(rows_read / _MIN_ROWS_PER_TASK),
        )
        if self._tasks < min_partitions:
            valid_df = valid_df.repartition(min_partitions)
            self._tasks = min_partitions
        self._cache = self._blocks = _pack_blocks(valid_df).persist()

        self.rows_used = int(self._sum(lambda block: np.array([block.shape[1]]), 1)[0])
        self.rows_left_out = rows_read - self.rows_used
        log.info(
            "%d usable rows x %d inputs; %d rows left out",
            self.rows_used,
            n_features,
            self.rows_left_out,
        )

        # Passes over cached data are fast, so task scheduling overhead would dominate with too many partitions.
        max_partitions = _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        if self._tasks > max_partitions:
            self._blocks = self._cache.coalesce(max_partitions)
            self._tasks = max_partitions

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._cache.unpersist()

    def fingerprint(self) -> str:
        """Return an order-independent hash of the valid rows."""
        hash_sum = self._usable.agg(F.sum(widen_for_sum(xxhash64("*")))).first()[0]
        return f"{int(hash_sum or 0) % 2**64:016x}"

    def loss_and_gradient(
        self, network: Network, scaling: Scaling | None = None
    ) -> tuple[float, np.ndarray]:
        """Compute the mean loss and its gradient in one pass.

        With ``scaling``, rows are standardised and the loss is uncapped, so the optimiser cannot ignore any row.
        """
        summarize = _gradient_summary(self.problem, network, capped=scaling is None)
        means = self._mean(summarize, 1 + network.parameters.size, scaling)
        return float(means[0]), means[1:]

    def linear_derivatives(
        self, weights: np.ndarray, scaling: Scaling
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the mean loss, gradient and Hessian of a linear model with the given ``weights`` (bias first)."""
        is_classifier = self.problem.loss == CROSS_ENTROPY
        clip_threshold = (
            _DECISIVE_REACH_PER_ROW * self.rows_used if is_classifier else math.inf
        )
        summarize = partial(
            backprop.linear_sums,
            weights=weights,
            cross_entropy=is_classifier,
            reach=clip_threshold,
        )
        size = len(weights)
        (loss,), gradient, hessian = np.split(
            self._mean(summarize, 1 + size + size**2, scaling), [1, 1 + size]
        )
        return float(loss), gradient, hessian.reshape(size, size)

    def standard_scaling(self) -> Scaling:
        """Compute a scaling to zero mean and roughly unit variance for the features and a linear output's target.

        Extreme outliers would compress all other values into a tiny range, so they are excluded from a classifier's
        feature statistics. They are trimmed iteratively using sums, which unlike approximate quartiles do not depend
        on the partitioning. Outliers are still used for training.
        """
        size = self.problem.architecture.width + 1
        means, mean_abs_devs, stddevs = stats = self._spread(
            np.zeros(size), np.full(size, math.inf)
        )
        while self.problem.architecture.sigmoid_output:
            trimmed_means, trimmed_abs_devs, _ = trimmed_stats = self._spread(
                means, _OUTLIER_DISTANCES * mean_abs_devs
            )
            has_variance = trimmed_abs_devs > 1e-12 * np.abs(trimmed_means)
            has_outliers = has_variance & (
                _OUTLIER_DISTANCES * trimmed_abs_devs < mean_abs_devs
            )
            if not has_outliers.any():
                break
            means, mean_abs_devs, stddevs = stats = np.where(
                has_outliers, trimmed_stats, stats
            )
        is_constant = stddevs <= 1e-12 * np.abs(means)
        scales = np.where(is_constant, np.maximum(np.abs(means), 1.0), stddevs)
        if self.problem.architecture.sigmoid_output:
            means[-1], scales[-1] = 0.0, 1.0
        return Scaling(means, scales)

    def _spread(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return means, mean absolute deviations and standard deviations of values within ``radii`` of ``centres``."""

        def compute_moments(about: np.ndarray) -> np.ndarray:
            summarize = partial(
                backprop.moment_sums, centres=centres, radii=radii, about=about
            )
            counts, *sums = self._sum(summarize, 4 * len(centres)).reshape(4, -1)
            return sums / np.maximum(counts, 1)

        means = compute_moments(np.zeros(len(centres)))[0]
        _, mean_abs_devs, variances = compute_moments(means)
        return np.array([means, mean_abs_devs, np.sqrt(variances)])

    def _mean(
        self, summarize: Summary, size: int, scaling: Scaling | None = None
    ) -> np.ndarray:
        if scaling is None:
            return self._sum(summarize, size) / self.rows_used
        means = scaling.means[:, None]
        scales = scaling.scales[:, None]
        return (
            self._sum(lambda block: summarize((block - means) / scales), size)
            / self.rows_used
        )

    def _sum(self, summarize: Summary, size: int) -> np.ndarray:
        return _sum_blocks(self._blocks, self._tasks, self.problem, summarize, size)


def mean_gradient(
    rows: DataFrame, problem: Problem, network: Network
) -> np.ndarray | None:
    """Compute the gradient of the mean loss over valid rows in one uncached pass; return ``None`` if there are none."""
    valid_df = _usable_values(rows, problem)
    summarize = _gradient_summary(problem, network, capped=True)

    def sum_and_count(block: np.ndarray) -> np.ndarray:
        return np.append(summarize(block), block.shape[1])

    sums = _sum_blocks(
        _pack_blocks(valid_df),
        valid_df.rdd.getNumPartitions(),
        problem,
        sum_and_count,
        2 + network.parameters.size,
    )
    return sums[1:-1] / sums[-1] if sums[-1] else None


def _usable_values(rows: DataFrame, problem: Problem) -> DataFrame:
    columns = [
        *elements(problem.features, problem.architecture.width),
        col(problem.target).cast("double"),
    ]
    return rows.filter(problem.is_usable).select(
        *(column.alias(f"v{i}") for i, column in enumerate(columns))
    )


def _gradient_summary(problem: Problem, network: Network, capped: bool) -> Summary:
    return partial(
        backprop.loss_and_gradient_sums,
        layers=network.layers,
        sigmoid_output=network.architecture.sigmoid_output,
        cross_entropy=problem.loss == CROSS_ENTROPY,
        capped=capped,
    )


def _sum_blocks(
    blocks: DataFrame,
    n_partitions: int,
    problem: Problem,
    summarize: Summary,
    size: int,
) -> np.ndarray:
    """Sum ``summarize(block)``, a vector of length ``size``, over all blocks."""
    values_per_sample = problem.architecture.width + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            for block in batch.column(0):
                sums += summarize(
                    np.frombuffer(block.as_buffer()).reshape(values_per_sample, -1)
                )
        yield pa.record_batch({"sums": [sums]})

    partial_sums = blocks.mapInArrow(sum_partition, _SUMS_SCHEMA)
    if n_partitions <= DIRECT_SUMS:
        return sum(
            (np.array(row.sums) for row in partial_sums.collect()), np.zeros(size)
        )
    totals = partial_sums.select(posexplode("sums")).groupBy("pos").agg(F.sum("col"))
    return np.array([total for _, total in sorted(totals.collect())])


def _pack_blocks(df: DataFrame) -> DataFrame:
    block_rows = _BLOCK_ROWS

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.stack([column.to_numpy() for column in batch.columns])
            blocks = [
                matrix[:, start : start + block_rows].tobytes()
                for start in range(0, len(batch), block_rows)
            ]
            yield pa.record_batch({"block": pa.array(blocks, pa.binary())})

    return df.mapInArrow(pack_partition, "block binary")
