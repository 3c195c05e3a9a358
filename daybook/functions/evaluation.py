"""Prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def optimization_barrier(value: Column) -> Column:
    """Wrap an expression so that downstream operators reuse its result. Use at most one per ``select``.

    Catalyst inlines a projected expression into every filter that it pushes below the projection, so a
    range filter on a parsed date would parse each string four times. It does not inline through a generator.
    """
    return explode(array(value))
