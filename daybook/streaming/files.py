"""Ingest delay CSV files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, current_date, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.dates import ISO
from daybook.scratch import cached
from daybook.session import run_concurrently
from daybook.sources import layouts
from daybook.sources.csv_lines import (
    with_file_metadata,
    number_lines,
    scan_lines,
    with_read_order,
)
from daybook.sources.datasets import file_source_options
from daybook.streaming.schedule import MicroBatch, Schedule
from daybook.tables import AppendTable, Table

_LAYOUT = layouts.with_date_parsing(layouts.DELAYS, "delay_day", ISO)


def ingested_table(spark: SparkSession, name: str) -> AppendTable:
    """Return the table of accepted, typed rows, each with its source file and line number."""
    fields_ddl = ", ".join(f"{field.name} {field.type}" for field in _LAYOUT)
    return AppendTable(
        spark, name, f"file_name string, line_no bigint, {fields_ddl}", "delay_day"
    )


def quarantine_table(spark: SparkSession, name: str) -> AppendTable:
    """Return the table of rejected lines and their reasons, including all lines of rejected files."""
    schema = "file_name string, line_no bigint, line_text string, reason string, rejected_on date"
    return AppendTable(spark, name, schema, "rejected_on")


def ingest_delay_files(
    spark: SparkSession,
    folder: str,
    table: str,
    quarantine_name: str,
    schedule: Schedule,
    **text_options,
) -> StreamingQuery:
    """Append valid lines from files landing under ``folder`` exactly once, and quarantine the rest.

    Files must appear atomically, e.g. via a move. Batches consist of whole files, so every line is in the same batch
    as its header. ``text_options`` are passed to ``file_source_options``.
    """
    target = ingested_table(spark, table)
    rejects = quarantine_table(spark, quarantine_name)

    def process_batch(batch: MicroBatch) -> None:
        with cached(with_read_order(batch.rows)) as lines:
            result = scan_lines(number_lines(lines), _LAYOUT)
            rejected = result.rejected.withColumn("rejected_on", current_date())
            run_concurrently(
                spark,
                lambda: target.append(result.accepted, batch.tag),
                lambda: rejects.append(rejected, batch.tag),
            )

    text_df = spark.readStream.options(**file_source_options(**text_options)).text(
        folder
    )
    return schedule.start(with_file_metadata(text_df, folder), process_batch)


def ingested_files(spark: SparkSession, table: str) -> DataFrame:
    """Return the stored row count, undated row count and total delay minutes per file."""
    return (
        Table(spark, table)
        .read()
        .groupBy("file_name")
        .agg(
            count("*").alias("rows_stored"),
            count_if(isnull("delay_day")).alias("undated_rows"),
            coalesce(F.sum("minutes_delayed"), lit(0)).alias("total_minutes"),
        )
    )
