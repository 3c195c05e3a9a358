"""Full-batch training: each epoch is one Spark pass over all valid rows, followed by one optimizer step."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybook.networks.checkpoints import Checkpoints, TrainingState
from daybook.networks.model import Network, Scaling
from daybook.networks.optimizers import LBFGS, Optimizer
from daybook.networks.samples import TrainingSet
from daybook.networks.scoring import evaluate
from daybook.networks.warm_start import warm_start

log = logging.getLogger(__name__)

StopRule = Callable[[Sequence[float]], bool]

# fit_from_seed stops early once the loss on standardised data improves by less than _MIN_IMPROVEMENT over _PATIENCE epochs.
_PATIENCE = 5
_MIN_IMPROVEMENT = 0.002


@dataclass(frozen=True)
class Fit:
    """The result of a training run. Each loss is computed before that epoch's optimizer step.

    ``network`` is the model after the final step; ``measured`` is the one that produced the final loss. With no
    valid rows, ``losses`` is empty and both are the initial network. ``converged`` is true if a stopping rule
    ended the run rather than an iteration limit; it is ``None`` for a run with a fixed number of epochs.
    """

    network: Network
    measured: Network
    losses: tuple[float, ...]
    rows_used: int
    rows_left_out: int
    converged: bool | None = None

    @property
    def final_loss(self) -> float | None:
        return self.losses[-1] if self.losses else None

    def loss_curve(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``epoch`` (1-based) with its ``loss`` and ``rows_used``."""
        columns = {
            "epoch": pa.array(range(1, len(self.losses) + 1), pa.int32()),
            "loss": pa.array(self.losses, pa.float64()),
            "rows_used": pa.array([self.rows_used] * len(self.losses), pa.int64()),
        }
        return spark.createDataFrame(pa.table(columns))


def fit(
    training_set: TrainingSet,
    initial_network: Network,
    optimizer: Optimizer,
    epochs: int,
    *,
    until: StopRule | None = None,
    checkpoints: Checkpoints | None = None,
    scaling: Scaling | None = None,
    log_every: int = 1,
) -> Fit:
    """Train for ``epochs`` in total, stopping early if the loss history satisfies ``until``.

    With ``checkpoints``, resume from the latest checkpoint. The result matches that of an uninterrupted run.
    """
    architecture = training_set.problem.architecture
    if initial_network.architecture != architecture:
        raise ValueError(
            f"the problem needs a {architecture} network, not {initial_network.architecture}"
        )
    run_key = (
        checkpoints
        and f"{optimizer} on {training_set.rows_used} rows ({training_set.fingerprint()}) of {training_set.problem}"
    )
    saved_state = (
        checkpoints.latest(training_set.spark, run_key) if checkpoints else None
    )
    state = saved_state or TrainingState(
        (), initial_network.parameters, initial_network.parameters, {}
    )
    log.info(
        "training a %s network with %s from epoch %d",
        architecture,
        optimizer,
        len(state.losses) + 1,
    )

    while (
        training_set.rows_used
        and len(state.losses) < epochs
        and not (until and until(state.losses))
    ):
        epoch = len(state.losses) + 1
        loss, gradient = training_set.loss_and_gradient(
            Network(architecture, state.parameters), scaling
        )
        parameters, optimizer_state = optimizer.step(
            epoch, state.parameters, loss, gradient, state.memory
        )
        state = TrainingState(
            (*state.losses, loss), parameters, state.parameters, optimizer_state
        )
        if epoch % log_every == 0:
            log.info("epoch %d: loss %.6f", epoch, loss)
        if checkpoints and (epoch % checkpoints.every == 0 or epoch == epochs):
            checkpoints.save(training_set.spark, run_key, state)

    networks = Network(architecture, state.parameters), Network(
        architecture, state.measured
    )
    converged = bool(until(state.losses)) if until else None
    if converged is False and training_set.rows_used:
        log.warning(
            "the limit of %d epochs ended training before the loss had levelled off",
            epochs,
        )
    result = Fit(
        *networks,
        state.losses,
        training_set.rows_used,
        training_set.rows_left_out,
        converged,
    )
    log.info("final loss %s after %d epochs", result.final_loss, len(result.losses))
    return result


def fit_from_seed(training_set: TrainingSet, seed: int, max_epochs: int = 200) -> Fit:
    """Train a new network to convergence in few passes, with no hyperparameter tuning.

    Training uses standardised data and warm-starts from the best linear model, so the result is at least as
    good. The returned ``network`` takes unscaled inputs and is the one that produced the final loss. Losses are
    in the target's units. ``converged`` is false if the loss is still improving at ``max_epochs``.
    """
    if not training_set.rows_used:
        untrained = Network.seeded(training_set.problem.architecture, seed)
        return Fit(untrained, untrained, (), 0, training_set.rows_left_out)

    def has_plateaued(losses: Sequence[float]) -> bool:
        return (
            len(losses) > _PATIENCE
            and min(losses[:-_PATIENCE]) - losses[-1] < _MIN_IMPROVEMENT
        )

    def should_stop(losses: Sequence[float]) -> bool:
        """Stop on a plateau or at the epoch limit, but never right after an overshoot, since that step is reverted."""
        return (has_plateaued(losses) or len(losses) >= max_epochs) and losses[
            -1
        ] <= min(losses) + 1e-12

    scaling = training_set.standard_scaling()
    initial_network, warm_start_converged = warm_start(training_set, scaling, seed)
    scaled_fit = fit(
        training_set,
        initial_network,
        LBFGS(),
        2 * max_epochs,
        until=should_stop,
        scaling=scaling,
    )
    if not (
        converged := warm_start_converged
        and scaled_fit.converged
        and has_plateaued(scaled_fit.losses)
    ):
        log.warning(
            "a limit on passes ended training while the network was still improving"
        )
    network = scaled_fit.measured.absorbing(scaling)
    # Folding the scaling into the weights adds rounding error, so recompute the final loss with the returned network.
    earlier_losses = (
        float(loss * scaling.scales[-1] ** 2) for loss in scaled_fit.losses[:-1]
    )
    losses = (
        *earlier_losses,
        evaluate(training_set.rows, {training_set.problem: network}).first().loss,
    )
    return replace(
        scaled_fit,
        network=network,
        measured=network,
        losses=losses,
        converged=converged,
    )


def levelled_off(tolerance: float, after: int) -> StopRule:
    """Return a rule that stops training past epoch ``after`` once the relative loss change is within ``tolerance``."""
    return (
        lambda losses: len(losses) > max(after, 1)
        and abs(losses[-1] - losses[-2]) <= tolerance * losses[-2]
    )
