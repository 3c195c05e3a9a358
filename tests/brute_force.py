"""A naive reference implementation of the neural networks that shares no numerical code with the library.

Gradients use complex-step differentiation of the forward pass, so a backpropagation bug in the library
cannot be duplicated here.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq

from daybook.plans.models.recipes import Recipe


def records(data_dir: str, dataset: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{dataset}.parquet").to_pylist()


def extract_inputs(record: dict, recipe: Recipe) -> list[float] | None:
    """Return the record's input features, or None if the width is wrong or any value is null or non-finite."""
    input_cols = recipe.problem.inputs
    features = (
        (record[input_cols] or [])
        if isinstance(input_cols, str)
        else [record[name] for name in input_cols]
    )
    is_complete = len(features) == recipe.problem.architecture.width and all(
        map(_is_finite, features)
    )
    return features if is_complete else None


def is_usable(record: dict, recipe: Recipe) -> bool:
    target = record[recipe.problem.target]
    return extract_inputs(record, recipe) is not None and (
        target in (0, 1) if recipe.problem.binary else _is_finite(target)
    )


def training_rows(data_dir: str, recipe: Recipe) -> tuple[np.ndarray, np.ndarray]:
    valid_records = [
        record
        for record in records(data_dir, recipe.dataset)
        if is_usable(record, recipe)
    ]
    targets = [record[recipe.problem.target] for record in valid_records]
    return np.array(
        [extract_inputs(record, recipe) for record in valid_records], float
    ), np.array(targets, float)


def saved_weights(data_dir: str, recipe: Recipe) -> dict[tuple[int, int, int], float]:
    weight_rows = [
        row
        for row in records(data_dir, "start_weights")
        if row["network"] == recipe.network
    ]
    return dict(
        sorted(
            ((row["layer_no"], row["unit_no"], row["input_no"]), row["weight"])
            for row in weight_rows
        )
    )


def predict(recipe: Recipe, weights: dict, inputs: np.ndarray) -> np.ndarray:
    sizes = recipe.problem.architecture.sizes
    activations = inputs
    for layer in range(1, len(sizes)):
        matrix = [
            [weights[layer, unit + 1, n] for unit in range(sizes[layer])]
            for n in range(sizes[layer - 1] + 1)
        ]
        activations = np.column_stack(
            [np.ones(len(activations)), activations]
        ) @ np.array(matrix)
        if layer < len(sizes) - 1:
            activations = np.where(activations.real > 0, activations, 0)
    return (
        1 / (1 + np.exp(-activations[:, 0]))
        if recipe.problem.architecture.sigmoid_output
        else activations[:, 0]
    )


def mean_loss(recipe: Recipe, outputs: np.ndarray, targets: np.ndarray) -> float:
    if recipe.problem.loss == "cross-entropy":
        return -np.mean(np.log(np.where(targets == 1, outputs, 1 - outputs)))
    return np.mean((outputs - targets) ** 2)


def gradient(
    recipe: Recipe, weights: dict, inputs: np.ndarray, targets: np.ndarray
) -> dict:
    step, grads = 1e-30, {}
    for key, value in weights.items():
        outputs = predict(recipe, {**weights, key: value + step * 1j}, inputs)
        grads[key] = mean_loss(recipe, outputs, targets).imag / step
    return grads


def train(
    data_dir: str, recipe: Recipe, epochs: int, lr: float, adam: bool = False
) -> tuple[list[float], dict]:
    """Train the network and return the loss before each step along with the final weights."""
    (inputs, targets), weights = training_rows(data_dir, recipe), saved_weights(
        data_dir, recipe
    )
    losses = []
    moment1 = dict.fromkeys(weights, 0.0)
    moment2 = dict.fromkeys(weights, 0.0)
    for epoch in range(1, epochs + 1 if len(targets) else 1):
        losses.append(
            float(mean_loss(recipe, predict(recipe, weights, inputs), targets))
        )
        for key, grad in gradient(recipe, weights, inputs, targets).items():
            if adam:
                moment1[key] += 0.1 * (grad - moment1[key])
                moment2[key] += 0.001 * (grad * grad - moment2[key])
                grad = (
                    moment1[key]
                    / (1 - 0.9**epoch)
                    / (math.sqrt(moment2[key] / (1 - 0.999**epoch)) + 1e-8)
                )
            weights[key] -= float(lr * grad)
    return losses, weights


def best_linear_loss(recipe: Recipe, inputs: np.ndarray, targets: np.ndarray) -> float:
    """Return the loss of a least-squares or logistic regression (Newton's method) fit with an intercept."""
    design = np.column_stack([np.ones(len(inputs)), inputs])
    if recipe.problem.loss != "cross-entropy":
        return mean_loss(recipe, design @ np.linalg.lstsq(design, targets)[0], targets)
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        outputs = 1 / (1 + np.exp(-design @ weights))
        weights -= np.linalg.solve(
            (design.T * outputs * (1 - outputs)) @ design,
            design.T @ (outputs - targets),
        )
    return mean_loss(recipe, outputs, targets)


def _is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)
