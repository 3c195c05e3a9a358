"""Catalogue of built-in queries across all domains, discovered by function signature."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daybook.plans.delays import queries as delays
from daybook.plans.deliveries import queries as deliveries
from daybook.plans.incidents import queries as incidents
from daybook.plans.models import queries as models
from daybook.plans.sales import queries as sales


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions whose required parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: member
        for module in (deliveries, incidents, sales, delays, models)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and _required_parameters(member) == ["spark", "data_dir"]
    }


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
