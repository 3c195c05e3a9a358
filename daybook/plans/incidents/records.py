"""Cleaning, deduplication and table definitions for incident records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.functions.dates import DAY_FIRST, month_start
from daybook.functions.text import empty_to_null, normalize
from daybook.operators.cleaning import drop_missing, fill_missing
from daybook.operators.dating import with_parsed_date
from daybook.operators.keys import first_per_key
from daybook.tables import KeyedTable, TotalsTable

KEY = ("incident_day", "system_name", "incident_type")
COLUMNS = ("row_id", *KEY, "incident_count")

# Placeholder for a missing incident type.
MISSING_INCIDENT_TYPE = "NAN"


def normalize_incidents(parsed_df: DataFrame) -> DataFrame:
    """Drop rows without a date, fill missing counts with 0 and normalise incident types.

    System names are left unchanged, except that empty strings become null.
    """
    filled_df = fill_missing(
        drop_missing(parsed_df, ["incident_day"]),
        {"incident_type": MISSING_INCIDENT_TYPE, "incident_count": 0},
    )
    normalized_cols = {
        "system_name": empty_to_null(col("system_name")),
        "incident_type": normalize(col("incident_type")),
    }
    return filled_df.withColumns(normalized_cols).select(*COLUMNS)


def clean_incidents(raw_df: DataFrame, date_format: str = DAY_FIRST) -> DataFrame:
    """Parse the dates in the raw incident log and normalise its records."""
    return normalize_incidents(
        with_parsed_date(raw_df, "incident_date", "incident_day", date_format)
    )


def deduplicate_incidents(cleaned_df: DataFrame) -> DataFrame:
    """Keep the first row per key, treating nulls as distinct, as a load into an empty table would."""
    return first_per_key(cleaned_df, KEY, nulls_distinct=True)


def incident_table(spark: SparkSession, table_name: str) -> KeyedTable:
    """Return the table that stores the first record per day, system and type.

    Records with a null system cannot be identified as duplicates, so all of them are kept.
    """
    schema = (
        "incident_id bigint, row_id bigint, incident_day date, system_name string, incident_type string, "
        "incident_count bigint"
    )
    return KeyedTable(
        spark,
        table_name,
        schema,
        "incident_day",
        KEY,
        nulls_distinct=True,
        id_column="incident_id",
    )


def refresh_monthly_totals(source_table: KeyedTable, table_name: str) -> TotalsTable:
    """Incrementally update the totals per month and type with the rows loaded since the last refresh."""
    schema = "year int, month date, incident_type string, total bigint"
    totals_table = TotalsTable(
        source_table.spark,
        table_name,
        schema,
        ["year", "month", "incident_type"],
        period="year",
    )
    derived_cols = {
        "month": month_start(col("incident_day")),
        "total": col("incident_count"),
    }
    totals_table.catch_up(
        source_table, lambda inserted_df: inserted_df.withColumns(derived_cols)
    )
    return totals_table
