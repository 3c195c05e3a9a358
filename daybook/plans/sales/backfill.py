"""Backfill sales that the strict rule drops because of their date format."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    when,
)

from daybook.functions.dates import (
    DAY_FIRST,
    ISO,
    MONTH_FIRST,
    day_text,
    parse_date,
    time_of_day,
    strip_time,
)
from daybook.functions.evaluation import optimization_barrier
from daybook.functions.text import trim_whitespace
from daybook.plans.sales.records import parse_sale_dates, impute_with_zero
from daybook.scratch import stage
from daybook.session import run_concurrently
from daybook.tables import KeyedTable, Load

# Ledger dates are expected to be day-first, so month-first is the last fallback.
_DATE_FORMATS = (ISO, DAY_FIRST, MONTH_FIRST)

_LEDGER_SCHEMA = (
    "row_id bigint, sale_date string, date_pattern string, sale_day date, sold_at string, product string, "
    "quantity double, price double, total double"
)


@dataclass(frozen=True)
class BackfillResult:
    recovered: Load
    quarantined: Load


def ledger_table(spark: SparkSession, name: str) -> KeyedTable:
    """Return a table that stores each row of a single ledger once.

    ``date_pattern`` and ``sold_at`` are set only for rows whose date was recovered by a backfill.
    """
    return KeyedTable(spark, name, _LEDGER_SCHEMA, "sale_day", ["sale_day", "row_id"])


def store_strictly_dated(ledger_df: DataFrame, table: KeyedTable) -> Load:
    """Store the ledger rows that have a valid date in strict day-first format."""
    valid_df = impute_with_zero(parse_sale_dates(ledger_df)).filter(
        isnotnull("sale_day")
    )
    return table.append(
        valid_df.withColumns({"date_pattern": lit(None), "sold_at": lit(None)})
    )


def backfill_dates(
    ledger_df: DataFrame, table: KeyedTable, quarantine: KeyedTable
) -> BackfillResult:
    """Reparse dates that failed strict parsing; append recovered rows to ``table`` and the rest to ``quarantine``.

    Dates may have surrounding whitespace and a time suffix. The format is detected per row. Both tables
    deduplicate on their key, so the backfill is idempotent.
    """
    trimmed_date = trim_whitespace(col("sale_date"))
    rejected_df = impute_with_zero(parse_sale_dates(ledger_df)).filter(
        isnull("sale_day")
    )
    rejected_df = rejected_df.withColumns(
        {"day_part": strip_time(trimmed_date), "time_part": time_of_day(trimmed_date)}
    )
    rejected_df = rejected_df.withColumn(
        "days",
        optimization_barrier(
            array(*(parse_date(col("day_part"), fmt) for fmt in _DATE_FORMATS))
        ),
    )
    candidates = [col("days")[i] for i in range(len(_DATE_FORMATS))]
    date_columns = {
        "date_pattern": coalesce(
            *(
                when(date.isNotNull(), fmt)
                for date, fmt in zip(candidates, _DATE_FORMATS)
            )
        ),
        "sale_day": coalesce(*candidates),
        "sold_at": concat(day_text(coalesce(*candidates)), lit(" "), col("time_part")),
    }
    staged_df = stage(
        rejected_df.withColumns(date_columns).select(*table.schema.fieldNames())
    )
    loads = run_concurrently(
        ledger_df.sparkSession,
        lambda: table.append(staged_df.filter(isnotnull("sale_day"))),
        lambda: quarantine.append(staged_df.filter(isnull("sale_day"))),
    )
    return BackfillResult(*loads)


def backfilled_rows(table: KeyedTable, quarantine: KeyedTable) -> DataFrame:
    """Return the backfilled and quarantined rows, distinguished by the ``recovered`` flag."""
    combined_df = (
        table.read().filter(isnotnull("date_pattern")).union(quarantine.read())
    )
    is_recovered = isnotnull("sale_day").alias("recovered")
    return combined_df.select(
        "row_id",
        is_recovered,
        "date_pattern",
        "sale_day",
        "sold_at",
        "product",
        "total",
    )
