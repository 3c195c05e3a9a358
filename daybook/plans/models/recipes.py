"""Model configurations: the target, dataset and default hyperparameters of each model."""

from __future__ import annotations

from dataclasses import dataclass

from daybook.networks import (
    CROSS_ENTROPY,
    SQUARED_ERROR,
    Adam,
    Architecture,
    GradientDescent,
    Problem,
)
from daybook.networks.optimizers import Optimizer

CLASSIFIER = Architecture((4, 8, 1), sigmoid_output=True)
SIGNAL_NETWORK = Architecture((10, 5, 3, 1), sigmoid_output=True)
REGRESSOR = Architecture((8, 16, 8, 1), sigmoid_output=False)

# Feature columns per corridor and day, in the input order expected by the delay network.
METRICS = ("avg_speed_kmh", "reported_incidents", "rainfall_mm", "event_intensity")

# Manually chosen coefficients of the linear risk model: one weight per feature, and the bias.
RISK_WEIGHTS = (0.8, 0.6, 0.7, 0.5)
RISK_BIAS = -1.0

# Standard deviations of the noise in synthetic risk labels and revenue targets.
LABEL_NOISE = 0.3
TARGET_NOISE = 0.5


@dataclass(frozen=True)
class Recipe:
    """Training configuration for a model. ``network`` is the name under which its parameters are saved."""

    network: str
    dataset: str
    problem: Problem
    optimizer: Optimizer
    epochs: int
    log_every: int = 1


RISK = Recipe(
    network="risk",
    dataset="risk_samples",
    problem=Problem(
        CLASSIFIER, "features", "risk_label", binary=True, loss=CROSS_ENTROPY
    ),
    optimizer=GradientDescent(rate=0.05),
    epochs=15,
)
CONTROL = Recipe(
    network="control",
    dataset="risk_samples",
    problem=Problem(
        CLASSIFIER, "features", "control_label", binary=True, loss=CROSS_ENTROPY
    ),
    optimizer=GradientDescent(rate=0.05),
    epochs=50,
)
HIGH_DELAY = Recipe(
    network="delay",
    dataset="corridor_days",
    problem=Problem(CLASSIFIER, METRICS, "high_delay", binary=True, loss=CROSS_ENTROPY),
    optimizer=GradientDescent(rate=0.05),
    epochs=10,
)
SIGNAL = Recipe(
    network="signal",
    dataset="signal_samples",
    problem=Problem(
        SIGNAL_NETWORK, "features", "outcome", binary=False, loss=SQUARED_ERROR
    ),
    optimizer=GradientDescent(rate=0.01),
    epochs=20,
)
SIGNAL_FLAG = Recipe(
    network="signal",
    dataset="signal_samples",
    problem=Problem(
        SIGNAL_NETWORK, "features", "outcome_flag", binary=True, loss=SQUARED_ERROR
    ),
    optimizer=GradientDescent(rate=0.01),
    epochs=20,
    log_every=5,
)
REVENUE = Recipe(
    network="revenue",
    dataset="revenue_samples",
    problem=Problem(REGRESSOR, "features", "revenue", binary=False, loss=SQUARED_ERROR),
    optimizer=Adam(rate=0.01),
    epochs=30,
)

BY_NAME = {
    "risk": RISK,
    "control": CONTROL,
    "high-delay": HIGH_DELAY,
    "signal": SIGNAL,
    "signal-flag": SIGNAL_FLAG,
    "revenue": REVENUE,
}
