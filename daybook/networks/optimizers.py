"""Optimisers that update the parameters after each pass over the data.

Optimiser objects are stateless. Each step takes and returns a ``state`` dict, which starts empty and can be
checkpointed directly.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np

OptimizerState = dict[str, np.ndarray]


class Optimizer(Protocol):
    def step(
        self,
        epoch: int,
        parameters: np.ndarray,
        loss: float,
        gradient: np.ndarray,
        state: OptimizerState,
    ) -> tuple[np.ndarray, OptimizerState]:
        """Return the parameters for the next epoch and the updated state. ``epoch`` is 1-based."""


@dataclass(frozen=True)
class GradientDescent:
    """Gradient descent without momentum or decay."""

    rate: float

    def step(self, epoch, parameters, loss, gradient, state):
        return parameters - self.rate * gradient, state


@dataclass(frozen=True)
class Adam:
    """Adam with bias correction (Kingma and Ba, 2015)."""

    rate: float
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8

    def step(self, epoch, parameters, loss, gradient, state):
        moment1 = self.beta1 * state.get("mean", 0.0) + (1 - self.beta1) * gradient
        moment2 = self.beta2 * state.get("square", 0.0) + (1 - self.beta2) * gradient**2
        direction = (moment1 / (1 - self.beta1**epoch)) / (
            np.sqrt(moment2 / (1 - self.beta2**epoch)) + self.epsilon
        )
        return parameters - self.rate * direction, {"mean": moment1, "square": moment2}


@dataclass(frozen=True)
class LBFGS:
    """Limited-memory BFGS (Liu and Nocedal, 1989), for workloads where passes over the data dominate the cost.

    It needs no learning rate and several times fewer passes than gradient descent or Adam. If a step increases the
    loss, it backtracks and retries with a smaller step, so the loss curve can have spikes.
    """

    history: int = 10
    shortening: float = 0.25

    def step(self, epoch, parameters, loss, gradient, state):
        steps = grad_diffs = np.empty((0, parameters.size))
        if state:
            step = parameters - state["parameters"]
            grad_diff = gradient - state["gradient"]
            if not loss <= state["loss"][0]:
                return state["parameters"] + self.shortening * step, state
            steps, grad_diffs = (
                state[name].reshape(-1, parameters.size)
                for name in ("moves", "changes")
            )
            if step @ grad_diff > 1e-10 * (grad_diff @ grad_diff):
                steps = np.vstack([steps, step])[-self.history :]
                grad_diffs = np.vstack([grad_diffs, grad_diff])[-self.history :]
        accepted = {
            "parameters": parameters,
            "gradient": gradient,
            "loss": np.array([loss]),
        }
        state = {**accepted, "moves": steps.ravel(), "changes": grad_diffs.ravel()}
        return parameters - _newton_direction(gradient, steps, grad_diffs), state


def _newton_direction(
    gradient: np.ndarray, steps: np.ndarray, grad_diffs: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not len(steps):
        return gradient / max(np.linalg.norm(gradient), 1e-12)
    direction, alphas = gradient, []
    for step, grad_diff in zip(steps[::-1], grad_diffs[::-1]):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = (
        direction * (steps[-1] @ grad_diffs[-1]) / (grad_diffs[-1] @ grad_diffs[-1])
    )
    for step, grad_diff, alpha in zip(steps, grad_diffs, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
