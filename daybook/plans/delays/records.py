"""Cleaning and storage of delay records from the log and the message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybook.functions.dates import ISO
from daybook.functions.text import normalize
from daybook.operators.cleaning import drop_missing, fill_by_type
from daybook.operators.dating import with_parsed_date
from daybook.tables import KeyedTable

KEY = ("delay_day", "corridor", "delay_type")

# Sort columns that define the arrival order of records.
LOG_ORDER = ("row_id",)
FEED_ORDER = ("received_at", "message_id")


def parse_delay_dates(raw_df: DataFrame, date_format: str = ISO) -> DataFrame:
    """Add ``delay_day``, parsed from ``delay_date``, to the raw log or feed."""
    return with_parsed_date(raw_df, "delay_date", "delay_day", date_format)


def normalize_delays(parsed_df: DataFrame) -> DataFrame:
    """Fill missing strings with 'UNKNOWN' and numbers with 0, then normalise ``delay_type``. Null dates are kept."""
    return fill_by_type(parsed_df.drop("delay_date")).withColumn(
        "delay_type", normalize(col("delay_type"))
    )


def clean_delays(raw_df: DataFrame, date_format: str = ISO) -> DataFrame:
    """Parse dates, fill missing values and normalise delay types in the raw log or feed."""
    return normalize_delays(parse_delay_dates(raw_df, date_format))


def log_to_table_rows(cleaned_df: DataFrame) -> DataFrame:
    """Add the null ``message_id`` column that the table schema requires to cleaned log rows."""
    return cleaned_df.withColumn("message_id", lit(None))


def feed_to_table_rows(cleaned_df: DataFrame) -> DataFrame:
    """Add the null ``row_id`` column that the table schema requires to cleaned feed messages."""
    return cleaned_df.withColumn("row_id", lit(None))


def delay_table(spark: SparkSession, table_name: str) -> KeyedTable:
    """Return the delay table, keyed by day, corridor and type, with each record's source row or message ID.

    Records with a null date share one key per corridor and type. A correction rewrites at most one monthly
    partition of one load.
    """
    schema = "row_id bigint, message_id bigint, delay_day date, corridor string, delay_type string, minutes_delayed bigint"
    return KeyedTable(spark, table_name, schema, "delay_day", KEY, by_month=True)


def merge_corrections(table: KeyedTable, messages_df: DataFrame) -> DataFrame:
    """Upsert ``minutes_delayed`` from the latest cleaned message per key and return the merge outcomes.

    Messages with a null date are dropped because they cannot be matched to the record they correct.
    """
    return table.upsert(
        feed_to_table_rows(drop_missing(messages_df, ["delay_day"])),
        ["minutes_delayed"],
        FEED_ORDER,
    )
