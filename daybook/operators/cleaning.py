"""Missing value detection and imputation, and repair of derived values.

Null, empty strings, NaN and infinity all count as missing. Every fill function treats them the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from daybook.functions.numbers import finite_or_null
from daybook.functions.text import empty_to_null, quote_name

UNKNOWN = "UNKNOWN"


def value_or_null(rows: DataFrame, col_name: str) -> Column:
    """Return the column with missing values normalised to null."""
    value = col(quote_name(col_name))
    data_type = rows.schema[col_name].dataType
    if isinstance(data_type, StringType):
        return empty_to_null(value)
    if isinstance(data_type, (FloatType, DoubleType)):
        return finite_or_null(value)
    return value


def fill_missing(
    rows: DataFrame, fill_values: Mapping[str, Column | str | float]
) -> DataFrame:
    """Fill missing values in each given column with a constant or a column expression."""
    return rows.withColumns(
        {
            name: coalesce(value_or_null(rows, name), lit(value))
            for name, value in fill_values.items()
        }
    )


def fill_by_type(rows: DataFrame, text: str = UNKNOWN, number: int = 0) -> DataFrame:
    """Fill missing strings with ``text`` and missing numeric values with ``number``. Dates are not filled."""
    fill_values = {
        field.name: text if isinstance(field.dataType, StringType) else number
        for field in rows.schema
        if isinstance(field.dataType, (StringType, NumericType))
    }
    return fill_missing(rows, fill_values)


def column_mean(rows: DataFrame, col_name: str) -> Column:
    """Return the mean of the non-missing values (null if there are none) as a scalar subquery that runs once."""
    return rows.agg(avg(value_or_null(rows, col_name))).scalar()


def drop_missing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    for name in columns:
        rows = rows.filter(value_or_null(rows, name).isNotNull())
    return rows


def needs_repair(
    recorded: Column, recomputed: Column, tolerance: float = 0.0
) -> Column:
    """Return whether ``recorded`` is null or differs from ``recomputed`` by more than ``tolerance``."""
    return recorded.isNull() | (F.abs(recorded - recomputed) > tolerance)
