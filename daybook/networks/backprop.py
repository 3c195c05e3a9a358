"""Loss, gradient and moment computations for a single block of training samples.

A block has one column per sample, containing its features followed by its target. This module imports nothing from
the package because it is serialised and sent to the executors with each task.
"""

from __future__ import annotations

import numpy as np

# Cap on the per-sample loss, which would otherwise be infinite for a fully confident wrong prediction.
MAX_CROSS_ENTROPY = 100.0


def loss_and_gradient_sums(
    block: np.ndarray,
    layers: list[np.ndarray],
    sigmoid_output: bool,
    cross_entropy: bool,
    capped: bool = True,
) -> np.ndarray:
    """Return the block's total loss, followed by its gradient with respect to the parameters."""
    activations, target = [block[:-1]], block[-1:]
    for layer in layers[:-1]:
        hidden = _affine(layer, activations[-1])
        activations.append(np.maximum(hidden, 0.0, out=hidden))
    loss, delta = _loss_and_gradient(
        _affine(layers[-1], activations[-1]),
        target,
        sigmoid_output,
        cross_entropy,
        capped,
    )

    gradients = []
    for layer_index in reversed(range(len(layers))):
        gradients.append(
            np.column_stack([delta.sum(axis=1), delta @ activations[layer_index].T])
        )
        if layer_index:
            delta = layers[layer_index][:, 1:].T @ delta
            delta *= activations[layer_index] > 0.0
    return np.concatenate([[loss], *reversed(gradients)], axis=None)


def linear_sums(
    block: np.ndarray, weights: np.ndarray, cross_entropy: bool, reach: float
) -> np.ndarray:
    """Return the block's summed loss, gradient and Hessian for logistic or linear regression.

    Feature vectors are clipped to an infinity norm of ``reach``, preserving their direction.
    """
    features = block[:-1] / np.maximum(np.abs(block[:-1]).max(axis=0) / reach, 1.0)
    design = np.vstack([np.ones(block.shape[1]), features])
    loss, delta = _loss_and_gradient(
        weights @ design, block[-1], cross_entropy, cross_entropy, capped=False
    )
    curvature = np.abs(delta) * (1.0 - np.abs(delta)) if cross_entropy else 2.0
    return np.concatenate(
        [[loss], design @ delta, (design * curvature) @ design.T], axis=None
    )


def moment_sums(
    block: np.ndarray, centres: np.ndarray, radii: np.ndarray, about: np.ndarray
) -> np.ndarray:
    """Return counts and sums of signed, absolute and squared deviations from ``about`` for each feature and the
    target. Only values within ``radii`` of ``centres`` are included.
    """
    in_range = np.abs(block - centres[:, None]) <= radii[:, None]
    deviations = np.where(in_range, block - about[:, None], 0.0)
    with np.errstate(over="ignore"):
        terms = in_range, deviations, np.abs(deviations), np.square(deviations)
        return np.concatenate([term.sum(axis=1) for term in terms])


def _affine(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    outputs = layer[:, 1:] @ inputs
    outputs += layer[:, :1]
    return outputs


def _loss_and_gradient(
    score: np.ndarray,
    target: np.ndarray,
    sigmoid_output: bool,
    cross_entropy: bool,
    capped: bool,
) -> tuple[float, np.ndarray]:
    """Return the total loss and its per-sample gradient with respect to the pre-activation output ``score``."""
    with np.errstate(over="ignore", divide="ignore"):
        output = 1.0 / (1.0 + np.exp(-score)) if sigmoid_output else score
        error = output - target
        if cross_entropy and not capped:
            return (
                np.logaddexp(0.0, np.where(target == 1.0, -score, score)).sum(),
                error,
            )
        if cross_entropy:
            losses = -np.log(np.where(target == 1.0, output, 1.0 - output))
            return np.minimum(losses, MAX_CROSS_ENTROPY).sum(), error
        delta = 2.0 * error * output * (1.0 - output) if sigmoid_output else 2.0 * error
        return np.square(error).sum(), delta
