"""Warm-start initialisation of a network from the best linear model.

Newton's method solves least squares in one step and logistic regression in a few, even with strongly
correlated features or arbitrarily large outliers. Gradient descent from random weights needs dozens of
passes to reach the same loss, and stalls on such inputs.
"""

from __future__ import annotations

import math

import numpy as np

from daybook.networks.model import Network, Scaling
from daybook.networks.problem import CROSS_ENTROPY
from daybook.networks.samples import TrainingSet

_MAX_NEWTON_PASSES = 200

# Newton's method stops when the expected decrease in the loss, summed over all rows, falls below this. While one
# extreme outlier dominates the Hessian, the expected decrease is at most that row's own loss.
_MIN_TOTAL_IMPROVEMENT = 1e-9


def warm_start(
    training_set: TrainingSet, scaling: Scaling, seed: int
) -> tuple[Network, bool]:
    """Return a seeded network that reproduces the linear model's score ``s``, and whether that model converged.

    Two units in each hidden layer compute ``relu(s)`` and ``relu(-s)``, whose difference is ``s``. The other
    units keep their random weights and start to contribute during training. Falls back to plain seeded
    initialisation if the network is too narrow or has no equivalent linear model.
    """
    architecture = training_set.problem.architecture
    seeded_network = Network.seeded(architecture, seed)
    has_linear_equivalent = architecture.sigmoid_output == (
        training_set.problem.loss == CROSS_ENTROPY
    )
    if not has_linear_equivalent or min(architecture.sizes[1:-1], default=2) < 2:
        return seeded_network, True

    layers = [layer.copy() for layer in seeded_network.layers]
    score_weights, converged = _fit_linear_model(training_set, scaling)
    for layer in layers[:-1]:
        layer[:2] = score_weights, -score_weights
        score_weights = np.zeros(len(layer) + 1)
        score_weights[1:3] = 1, -1
    layers[-1][0] = score_weights
    return Network(architecture, np.concatenate(layers, axis=None)), converged


def _fit_linear_model(
    training_set: TrainingSet, scaling: Scaling
) -> tuple[np.ndarray, bool]:
    """Return the fitted bias and weights, and whether Newton's method converged within the iteration limit."""
    best_weights = weights = np.zeros(training_set.problem.architecture.width + 1)
    best_loss = math.inf
    for _ in range(_MAX_NEWTON_PASSES):
        loss, gradient, hessian = training_set.linear_derivatives(weights, scaling)
        if not loss <= best_loss * (1 + 1e-12):
            weights = (weights + best_weights) / 2
            continue
        best_weights, best_loss = weights, loss
        # Precondition the Hessian so that one high-curvature direction does not make the others look like rounding error.
        scales = np.sqrt(np.maximum(hessian.diagonal(), 1.0))
        step = (
            np.linalg.lstsq(
                hessian / np.outer(scales, scales), gradient / scales, rcond=None
            )[0]
            / scales
        )
        if gradient @ step * training_set.rows_used < _MIN_TOTAL_IMPROVEMENT:
            return best_weights, True
        weights = best_weights - step
    return best_weights, False
