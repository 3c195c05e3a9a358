"""Row numbering, ranking and top-k without sorting an entire table or group in a single task.

Both numbering functions split the sort order into ranges, number each range independently and offset the
result by the row count of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
)

from daybook.operators.keys import null_safe_join_condition
from daybook.scratch import checkpoint

# IDs are bucketed this many bits at a time, which bounds window partition size for any ID distribution.
_SLICE_BITS = 16


def number_rows(
    df: DataFrame,
    position: str,
    output_col: str,
    condition: Column | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Add a consecutive 0-based index as ``output_col``, ordered by the unique integer column ``position``.

    With ``condition``, the value is the number of preceding rows that satisfy it. ``bounds`` gives the
    minimum and maximum position, if already known.

    Rows are bucketed into fixed ranges of ``position``, and the buckets are grouped recursively until one remains.
    This needs no sampling or materialisation, and is deterministic when a task is recomputed.
    """
    min_position, max_position = (
        bounds or df.agg(F.min(position), F.max(position)).first()
    )
    varying_bits = (((min_position or 0) ^ (max_position or 0)) % 2**64).bit_length()
    sized_df = df.withColumn(
        "_size", lit(1) if condition is None else condition.cast("int")
    )
    return _with_start_offset(sized_df, position, varying_bits).select(
        *df.columns, col("_start").alias(output_col)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based row number in each ``within`` group. ``order_by`` must have no ties.

    Range partitioning spreads a large group across many tasks. The input is checkpointed first, because a
    float sum recomputed after executor loss may differ in its last digit and move to another partition.
    It is checkpointed again after repartitioning, because range boundary sampling is non-deterministic.
    """
    checkpointed_df = checkpoint(df)
    local_row_number = (
        row_number()
        .over(Window.partitionBy("_slice", *within).orderBy(*order_by))
        .cast("bigint")
    )
    # Spark coalesces the partitions of a small result, and a single partition needs no range partitioning.
    if checkpointed_df.rdd.getNumPartitions() <= 1:
        return checkpointed_df.withColumn("_slice", spark_partition_id()).select(
            *df.columns, local_row_number.alias("place")
        )

    partitioned_df = checkpoint(
        checkpointed_df.repartitionByRange(*within, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    sizes_df = _sum_sizes(partitioned_df.withColumn("_size", lit(1)), "_slice", *within)
    offsets_df = sizes_df.withColumn("_start", _preceding_size(within, "_slice")).alias(
        "starts"
    )
    numbered_df = partitioned_df.withColumn("_number", local_row_number).alias(
        "numbered"
    )
    return numbered_df.join(
        offsets_df, null_safe_join_condition("numbered", "starts", ["_slice", *within])
    ).select(
        *(f"numbered.{name}" for name in df.columns),
        (col("_start") + col("_number")).alias("place"),
    )


def top_k_per_group(
    df: DataFrame, k: int, order_by: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each ``within`` group, sorted by ``order_by``, with their rank in ``place``.

    Spark limits each task to ``k`` rows per group before the shuffle, but only up to a configured threshold.
    For larger ``k``, all rows are ranked with ``with_row_number``.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = with_row_number(df, order_by, within)
    else:
        ranked_df = df.withColumn(
            "place", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
        )
    return ranked_df.filter(col("place") <= k).withColumn(
        "place", col("place").cast("int")
    )


def ranking_order(total_col: str, name_col: str) -> list[Column]:
    """Return the sort order for all rankings: total descending, then name in code point order, nulls last."""
    return [desc_nulls_last(total_col), asc_nulls_last(name_col)]


def _with_start_offset(df: DataFrame, position: str, varying_bits: int) -> DataFrame:
    """Add ``_start``, the sum of ``_size`` over all rows with a lower ``position``."""
    if varying_bits <= _SLICE_BITS:
        return df.withColumn("_start", _preceding_size([], position))
    bucket_col = f"_slice{varying_bits}"
    bucketed_df = df.withColumn(bucket_col, shiftright(position, _SLICE_BITS))
    numbered_df = bucketed_df.withColumn(
        "_start", _preceding_size([bucket_col], position)
    )
    sizes_df = _sum_sizes(bucketed_df, bucket_col)
    if varying_bits <= 2 * _SLICE_BITS:
        sizes_df = sizes_df.coalesce(1)
    offsets_df = _with_start_offset(
        sizes_df, bucket_col, varying_bits - _SLICE_BITS
    ).select(bucket_col, col("_start").alias("_earlier"))
    return numbered_df.join(offsets_df, bucket_col).withColumn(
        "_start", col("_start") + col("_earlier")
    )


def _sum_sizes(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.sum("_size").alias("_size"))


def _preceding_size(within: Sequence[str], order_by: str) -> Column:
    running_window = (
        Window.partitionBy(*within)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_size").over(running_window) - col("_size")
