"""Shared reporting helpers for profiling job input and combining reports into one DataFrame."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.functions.dates import month_start
from daybook.networks import Fit
from daybook.operators.profiling import distinct_in_order
from daybook.scratch import checkpoint

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
_CATEGORIES_PER_LINE = 50


@dataclass(frozen=True)
class DeliveryOverview:
    """Overview of an input batch: its first rows, its shape and the data type of its parsed dates."""

    first_rows: list[Row]
    row_count: int
    column_count: int
    date_type: str


@dataclass(frozen=True)
class FullRun[Report]:
    """A pipeline run's ``report``, ``training`` result, and metrics ``summary`` by ``stage`` and ``measure``."""

    report: Report
    training: Fit
    summary: DataFrame


def preview(df: DataFrame) -> list[Row]:
    """Log and return the first rows in input order."""
    first_rows = df.orderBy("row_id").take(PREVIEW_ROWS)
    log.info("first rows:%s", "".join(f"\n  {row.asDict()}" for row in first_rows))
    return first_rows


def overview(df: DataFrame, date_col: str, row_count: int) -> DeliveryOverview:
    """Log and return an overview of an input batch that already includes the parsed ``date_col``."""
    columns = df.drop("row_id", date_col).columns
    result = DeliveryOverview(
        preview(df),
        row_count,
        len(columns),
        df.schema[date_col].dataType.simpleString(),
    )
    log.info(
        "%d rows x %d columns; dates are of type %s",
        result.row_count,
        result.column_count,
        result.date_type,
    )
    return result


def monthly_category_totals(
    cleaned_df: DataFrame, date_col: str, category_col: str, measure_col: str
) -> DataFrame:
    """Compute the sum of ``measure_col`` and the minimum ``row_id`` per category and ``month`` in one pass.

    Reports by category or month use this aggregate instead of the detail rows. Undated rows have a null month.
    """
    grouped = cleaned_df.groupBy(
        category_col, month_start(col(date_col)).alias("month")
    )
    return checkpoint(
        grouped.agg(
            F.sum(measure_col).alias(measure_col), F.min("row_id").alias("row_id")
        )
    )


def distinct_categories(df: DataFrame, category_col: str) -> DataFrame:
    """Return distinct categories in order of appearance, streaming all of them to the log if INFO is enabled."""
    categories_df = distinct_in_order(df, category_col)
    if log.isEnabledFor(logging.INFO):
        for batch in batched(
            categories_df.orderBy("place").toLocalIterator(), _CATEGORIES_PER_LINE
        ):
            log.info(
                "distinct values of %s: %s",
                category_col,
                [row[category_col] for row in batch],
            )
    return categories_df


def to_report_section(
    name: str, df: DataFrame, item: Column, value: Column, rank: Column | None = None
) -> DataFrame:
    """Project a report onto the common schema: ``report``, ``item``, ``place`` and ``value``."""
    return df.select(
        lit(name).alias("report"),
        item.cast("string").alias("item"),
        lit(rank).cast("int").alias("place"),
        value.alias("value"),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_metrics_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame of run metrics, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def stage_summary(
    spark: SparkSession, metrics: Iterable[tuple], training: Fit
) -> DataFrame:
    """Return the job and training metrics as rows of ``stage``, ``measure`` and ``amount``."""
    training_metrics = [
        ("training", "rows_used", training.rows_used),
        ("training", "final_loss", training.final_loss),
    ]
    rows = (
        (stage, name, None if value is None else float(value))
        for stage, name, value in [*metrics, *training_metrics]
    )
    return create_metrics_df(spark, "stage string, measure string, amount double", rows)
