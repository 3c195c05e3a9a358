"""Approximate aggregations using mergeable sketches. Tasks shuffle fixed-size summaries instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnull,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch with m slots has an error of at most 3.5 / m of the row count and a load factor of 3/4.
_TRACKED_ITEMS_TIMES_ERROR = 3.5 * 0.75
_MERGE_GROUPS = 256

# A KLL sketch of size k has a rank error below 3 / k with 99% confidence. Twice that is five standard errors.
_KLL_SIZE_TIMES_ERROR = 6


def estimate_distinct_counts(
    df: DataFrame, group_col: str, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the exact ``row_count`` and an approximate distinct count for each key, per group and overall.

    ``keys`` maps each output column to the columns it counts; nulls compare equal. The grand total row,
    flagged by ``overall``, merges the per-group sketches to avoid a second pass.
    """
    hashes = {
        name: xxhash64(*columns, *map(isnull, columns))
        for name, columns in keys.items()
    }
    sketches = (hll_sketch_agg(name, _REGISTER_BITS).alias(name) for name in keys)
    grouped_df = (
        df.withColumns(hashes)
        .groupBy(group_col)
        .agg(count("*").alias("row_count"), *sketches)
    )
    overall_df = grouped_df.agg(
        F.sum("row_count").alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in keys),
    )
    combined_df = grouped_df.withColumn("overall", lit(False)).unionByName(
        overall_df.withColumn("overall", lit(True)), allowMissingColumns=True
    )
    # An unmerged sketch estimates from its update history, which depends on row order.
    # Merging it with itself makes the estimate depend only on the distinct keys.
    estimates = {name: hll_sketch_estimate(hll_union(name, name)) for name in keys}
    return combined_df.withColumns(estimates).fillna(0, ["row_count", *keys])


def estimate_frequent_values(
    df: DataFrame, col_name: str, share: float, slack: float
) -> DataFrame:
    """Return all values with a relative frequency of at least ``share``, and none below ``share - slack``.

    The error in ``approx_rows`` is less than ``slack / 2`` times ``row_count``, the exact table size.
    Partial sketches are merged in two stages, so no single task receives all of them.
    """
    max_tracked_items = math.ceil(_TRACKED_ITEMS_TIMES_ERROR / (slack / 2))
    cutoff = share - slack / 2
    max_frequent_items = math.ceil(1 / (share - slack))
    partial_df = df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        call_function(
            "approx_top_k_accumulate", col(col_name), lit(max_tracked_items)
        ).alias("sketch"),
        count("*").alias("row_count"),
    )
    # Group by a constant so that empty input yields no rows; a global merge fails when there are no sketches.
    merged_df = partial_df.groupBy(lit("all")).agg(
        call_function(
            "approx_top_k_combine", col("sketch"), lit(max_tracked_items)
        ).alias("sketch"),
        F.sum("row_count").alias("row_count"),
    )
    estimates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(max_frequent_items)
    )
    return (
        merged_df.select(inline(estimates), "row_count")
        .filter(col("count") >= cutoff * col("row_count"))
        .select(
            col("item").alias(col_name), col("count").alias("approx_rows"), "row_count"
        )
    )


def estimate_quantiles(
    df: DataFrame,
    group_col: str,
    measure: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Return the non-null ``row_count`` and approximate ``quantiles`` of ``measure`` for each group.

    Each estimate is an input value whose rank error is at most ``rank_error`` times the group size, with a
    failure probability of about one in a million. Integers are never cast to double, so they keep full precision.
    """
    sql_type = (
        "bigint" if isinstance(df.schema[measure].dataType, IntegralType) else "double"
    )
    sketch_size = lit(math.ceil(_KLL_SIZE_TIMES_ERROR / rank_error))
    sketch = call_function(
        f"kll_sketch_agg_{sql_type}", col(measure).cast(sql_type), sketch_size
    )
    estimates = call_function(
        f"kll_sketch_get_quantile_{sql_type}", sketch, lit(list(quantiles.values()))
    )
    grouped = df.filter(col(measure).isNotNull()).groupBy(group_col)
    return grouped.agg(
        count("*").alias("row_count"), estimates.alias("_estimates")
    ).select(
        group_col,
        "row_count",
        *(col("_estimates")[i].alias(name) for i, name in enumerate(quantiles)),
    )
