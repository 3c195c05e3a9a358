"""Distributed training and inference for small dense neural networks on tables of any size.

Data stays on the executors. Only parameters and gradients, a few hundred values, are exchanged with the driver.
"""

from daybook.networks.model import Architecture, Network
from daybook.networks.optimizers import LBFGS, Adam, GradientDescent
from daybook.networks.problem import CROSS_ENTROPY, SQUARED_ERROR, Problem
from daybook.networks.samples import TrainingSet
from daybook.networks.scoring import evaluate, with_prediction
from daybook.networks.training import Fit, fit, fit_from_seed, levelled_off

__all__ = [
    "CROSS_ENTROPY",
    "LBFGS",
    "SQUARED_ERROR",
    "Adam",
    "Architecture",
    "Fit",
    "GradientDescent",
    "Network",
    "Problem",
    "TrainingSet",
    "evaluate",
    "fit",
    "fit_from_seed",
    "levelled_off",
    "with_prediction",
]
