"""Deduplication by key, keeping the first or last row in input order."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct, when


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str] = ("row_id",),
    *,
    nulls_distinct: bool = False,
    taken: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the first row and excluding keys that already exist in ``taken``.

    Rows that tie on ``order_by`` must be exact duplicates. Nulls in a key compare equal unless
    ``nulls_distinct`` is set, in which case they never conflict, as in a SQL unique constraint.

    Existing keys are unioned in as marker rows, so deduplication and the existence check share one
    shuffle. Partial aggregation emits one candidate per key per task, regardless of the number of duplicates.
    """
    candidates_df = df.withColumn("_taken", lit(False))
    group_cols = list(key_cols)
    if nulls_distinct:
        candidates_df = candidates_df.withColumn(
            "_alone", when(has_null(key_cols), _position(order_by))
        )
        group_cols.append("_alone")
    if taken is not None:
        existing_keys_df = taken.select(*key_cols, lit(True).alias("_taken"))
        candidates_df = candidates_df.unionByName(
            existing_keys_df, allowMissingColumns=True
        )
    first_values = [
        min_by(name, _position(order_by)).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    deduplicated_df = candidates_df.groupBy(*group_cols).agg(
        F.max("_taken").alias("_taken"), *first_values
    )
    return deduplicated_df.filter(~col("_taken")).select(*df.columns)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Deduplicate by key, keeping the last row. Nulls in a key compare equal."""
    last_values = [
        max_by(name, _position(order_by)).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*last_values).select(*df.columns)


def has_null(key_cols: Sequence[str]) -> Column:
    """Return whether any key column is null."""
    return reduce(operator.or_, (col(name).isNull() for name in key_cols))


def null_safe_join_condition(
    left_alias: str, right_alias: str, key_cols: Sequence[str]
) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    conditions = (
        col(f"{left_alias}.{name}").eqNullSafe(col(f"{right_alias}.{name}"))
        for name in key_cols
    )
    return reduce(operator.and_, conditions)


def _position(order_by: Sequence[str]) -> Column:
    # A plain column allows hash aggregation; a struct forces sort-based aggregation.
    return col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
