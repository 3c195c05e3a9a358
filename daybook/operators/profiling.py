"""Data profiling: shape, row preview, missing values and distinct values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, inline, lit, struct
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
)

from daybook.operators.cleaning import value_or_null
from daybook.operators.numbering import top_k_per_group, with_row_number

_TYPE_NAMES = {StringType: "text", IntegralType: "integer", FractionalType: "float"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, missing count, mean and the table's shape, computed in one pass."""
    summaries = []
    for ordinal, field in enumerate(df.schema, start=1):
        value = value_or_null(df, field.name)
        mean = avg(value) if isinstance(field.dataType, NumericType) else lit(None)
        summaries.append(
            struct(
                lit(field.name).alias("column_name"),
                lit(ordinal).alias("column_no"),
                lit(_type_name(field.dataType)).alias("column_type"),
                count_if(value.isNull()).alias("missing_count"),
                mean.cast("double").alias("mean_value"),
            )
        )
    stats_df = df.agg(count("*").alias("row_count"), array(*summaries).alias("columns"))
    return stats_df.select("row_count", inline("columns")).select(
        "column_name",
        "column_no",
        "column_type",
        "row_count",
        lit(len(summaries)).alias("column_count"),
        "missing_count",
        "mean_value",
    )


def audit_missing_values(
    df: DataFrame, fill_fn: Callable[[DataFrame], DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Count missing values in ``columns`` before and after applying ``fill_fn``, in one pass.

    ``fill_fn`` must preserve all rows and pass through any extra columns.
    """
    filled_df = fill_fn(
        df.withColumns(
            {
                f"_missing{i}": value_or_null(df, name).isNull()
                for i, name in enumerate(columns)
            }
        )
    )
    missing_counts = (
        struct(
            lit(name).alias("column_name"),
            count_if(f"_missing{i}").alias("missing_before"),
            count_if(value_or_null(filled_df, name).isNull()).alias("missing_after"),
        )
        for i, name in enumerate(columns)
    )
    return filled_df.agg(array(*missing_counts).alias("columns")).select(
        inline("columns")
    )


def first_rows(df: DataFrame, num_rows: int = 5, position: str = "row_id") -> DataFrame:
    """Return the first ``num_rows`` rows in input order, with a 0-based ``row_no``."""
    return top_k_per_group(df, num_rows, [col(position)]).select(
        (col("place") - 1).alias("row_no"), *df.columns
    )


def distinct_in_order(
    df: DataFrame, col_name: str, position: str = "row_id"
) -> DataFrame:
    """Return each distinct value with its ``first_row_id`` and its rank by first occurrence in ``place``."""
    first_seen_df = df.groupBy(col_name).agg(F.min(position).alias("first_row_id"))
    return with_row_number(first_seen_df, [col("first_row_id")])


def _type_name(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType) and data_type.scale == 0:
        return "integer"
    return next(
        (
            name
            for base_type, name in _TYPE_NAMES.items()
            if isinstance(data_type, base_type)
        ),
        data_type.simpleString(),
    )
