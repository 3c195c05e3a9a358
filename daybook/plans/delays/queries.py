"""Queries on a data directory's ``delay_log`` and ``delay_feed`` (messages received after the log)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from daybook.operators.cleaning import drop_missing
from daybook.operators.sketches import estimate_quantiles
from daybook.operators.totals import monthly_totals
from daybook.plans import sql
from daybook.plans.delays import records, reports
from daybook.plans.delays.records import FEED_ORDER, KEY, LOG_ORDER
from daybook.plans.reporting import create_metrics_df
from daybook.scratch import checkpoint, scratch_database, scratch_folder
from daybook.sources.csv_files import export_csv
from daybook.sources.datasets import read_dataset

log = logging.getLogger(__name__)


def _read_cleaned_delays(
    spark: SparkSession, data_dir: str, dataset: str = "delay_log"
) -> DataFrame:
    return records.clean_delays(read_dataset(spark, data_dir, dataset))


def first_per_key_sql(rows: str, order: str) -> str:
    return f"SELECT * FROM ({rows}) QUALIFY row_number() OVER (PARTITION BY {', '.join(KEY)} ORDER BY {order}) = 1"


_CLEANED_COLUMNS_SQL = f"""
{sql.parse_iso_date("delay_date")} AS delay_day, {sql.fill_empty("corridor", "UNKNOWN")} AS corridor,
{sql.normalized(sql.fill_empty("delay_type", "UNKNOWN"))} AS delay_type, coalesce(minutes_delayed, 0) AS minutes_delayed"""

CLEANED_LOG_SQL = f"SELECT row_id, {_CLEANED_COLUMNS_SQL} FROM delay_log"
CLEANED_FEED_SQL = (
    f"SELECT message_id, received_at, {_CLEANED_COLUMNS_SQL} FROM delay_feed"
)
STORED_LOG_SQL = first_per_key_sql(CLEANED_LOG_SQL, "row_id")


def delay_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log rows with missing values filled by column type and delay types normalised."""
    return _read_cleaned_delays(spark, data_dir).select(
        "row_id", *KEY, "minutes_delayed"
    )


def delay_missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per log column, before and after filling."""
    return reports.audit_missing_delay_values(
        records.parse_delay_dates(read_dataset(spark, data_dir, "delay_log"))
    )


DELAY_MISSING_AUDIT_SQL = f"""
SELECT 'delay_date' AS column_name, count(*) AS missing_before, count(*) AS missing_after
FROM ({CLEANED_LOG_SQL}) WHERE delay_day IS NULL
UNION ALL SELECT 'corridor', count(*), 0 FROM delay_log WHERE coalesce(corridor, '') = ''
UNION ALL SELECT 'delay_type', count(*), 0 FROM delay_log WHERE coalesce(delay_type, '') = ''
UNION ALL SELECT 'minutes_delayed', count(*), 0 FROM delay_log WHERE minutes_delayed IS NULL"""


def corridor_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row counts and delay minutes by corridor, type and month, omitting months with no rows."""
    sum_columns = {"total_minutes": "minutes_delayed"}
    totals_df = monthly_totals(
        _read_cleaned_delays(spark, data_dir),
        "delay_day",
        sum_columns,
        by=["corridor", "delay_type"],
    )
    return totals_df.withColumnRenamed("month", "delay_month")


CORRIDOR_MONTHLY_TOTALS_SQL = f"""
SELECT corridor, delay_type, date_trunc('month', delay_day)::DATE AS delay_month, count(*) AS row_count,
       sum(minutes_delayed)::BIGINT AS total_minutes
FROM ({CLEANED_LOG_SQL}) WHERE delay_day IS NOT NULL GROUP BY ALL"""


def top_corridors_by_month(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Return the five most delayed corridors per month and export them to CSV, ordered by month and rank."""
    top_df = checkpoint(
        reports.top_delayed_corridors_by_month(_read_cleaned_delays(spark, data_dir))
    )
    export_csv(top_df, export_dir or f"{scratch_folder(spark)}/top_corridors")
    return top_df


TOP_CORRIDORS_BY_MONTH_SQL = f"""
WITH totals AS (
    SELECT {sql.month_label("delay_day")} AS month_label, corridor, sum(minutes_delayed)::BIGINT AS total_minutes
    FROM ({STORED_LOG_SQL}) WHERE delay_day IS NOT NULL GROUP BY ALL)
SELECT month_label, (row_number() OVER (PARTITION BY month_label ORDER BY total_minutes DESC, corridor))::INT AS place,
       corridor, total_minutes
FROM totals QUALIFY place <= 5"""


def delay_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log, simulate a feed load interrupted between write and commit, retry it and return the table rows."""
    table_name = f"{scratch_database(spark)}.delays"
    feed_df = records.feed_to_table_rows(
        _read_cleaned_delays(spark, data_dir, "delay_feed")
    )
    table = records.delay_table(spark, table_name)
    table.append(
        records.log_to_table_rows(_read_cleaned_delays(spark, data_dir)),
        order=LOG_ORDER,
    )
    uncommitted = table.prepare(feed_df, FEED_ORDER)

    table = records.delay_table(spark, table_name)
    log.info(
        "%d rows were written but not committed; readers see %d",
        uncommitted.load.rows_inserted,
        table.count(),
    )
    table.append(feed_df, order=FEED_ORDER)
    origin = when(isnull("message_id"), "log").otherwise("feed").alias("origin")
    return table.read().select(
        origin,
        coalesce("row_id", "message_id").alias("origin_id"),
        *KEY,
        "minutes_delayed",
    )


_LOG_THEN_FEED_SQL = f"""
SELECT 'log' AS origin, row_id AS origin_id, * FROM ({CLEANED_LOG_SQL})
UNION ALL BY NAME SELECT 'feed' AS origin, message_id AS origin_id, * FROM ({CLEANED_FEED_SQL})"""

STORED_AFTER_FEED_SQL = f"""
SELECT origin, origin_id, {", ".join(KEY)}, minutes_delayed
FROM ({first_per_key_sql(_LOG_THEN_FEED_SQL, "origin DESC, received_at, origin_id")})"""


def delay_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log, the feed and the log again, returning load metrics and table totals after each load."""
    table = records.delay_table(spark, f"{scratch_database(spark)}.delays")
    log_df = records.log_to_table_rows(_read_cleaned_delays(spark, data_dir))
    feed_df = records.feed_to_table_rows(
        _read_cleaned_delays(spark, data_dir, "delay_feed")
    )
    load_metrics = []
    for batch_df, order in (
        (log_df, LOG_ORDER),
        (feed_df, FEED_ORDER),
        (log_df, LOG_ORDER),
    ):
        load = table.append(batch_df, order=order)
        table_totals = (
            table.read()
            .agg(count("*"), coalesce(F.sum("minutes_delayed"), lit(0)))
            .first()
        )
        rows_ignored = load.rows_offered - load.rows_inserted
        load_metrics.append(
            (
                load.load_no,
                load.rows_offered,
                load.rows_inserted,
                rows_ignored,
                *table_totals,
            )
        )
    schema = (
        "load_no int, rows_offered bigint, rows_inserted bigint, rows_ignored bigint, rows_stored bigint, "
        "minutes_stored bigint"
    )
    return create_metrics_df(spark, schema, load_metrics)


DELAY_LOAD_COUNTS_SQL = f"""
WITH kept AS ({STORED_AFTER_FEED_SQL}),
loads AS (
    SELECT 1 AS load_no, (SELECT count(*) FROM delay_log) AS rows_offered, count(*) AS rows_inserted,
           count(*) AS rows_stored, sum(minutes_delayed) AS minutes
    FROM kept WHERE origin = 'log'
    UNION ALL
    SELECT 2, (SELECT count(*) FROM delay_feed), count(*) FILTER (origin = 'feed'), count(*), sum(minutes_delayed)
    FROM kept
    UNION ALL
    SELECT 3, (SELECT count(*) FROM delay_log), 0, count(*), sum(minutes_delayed) FROM kept)
SELECT load_no, rows_offered, rows_inserted, rows_offered - rows_inserted AS rows_ignored, rows_stored,
       coalesce(minutes, 0)::BIGINT AS minutes_stored
FROM loads"""


def delay_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed message per key and return current and previous delay minutes, excluding null dates."""
    table = records.delay_table(spark, f"{scratch_database(spark)}.delays")
    table.append(
        records.log_to_table_rows(
            drop_missing(_read_cleaned_delays(spark, data_dir), ["delay_day"])
        ),
        order=LOG_ORDER,
    )
    changes_df = records.merge_corrections(
        table, _read_cleaned_delays(spark, data_dir, "delay_feed")
    )

    merged_df = table.read().join(
        changes_df.select(*KEY, "previous", "merge_outcome"), list(KEY), "left"
    )
    previous_minutes = when(isnull("merge_outcome"), col("minutes_delayed")).otherwise(
        col("previous.minutes_delayed")
    )
    outcome = coalesce("merge_outcome", lit("unchanged"))
    return merged_df.select(
        *KEY,
        "minutes_delayed",
        previous_minutes.alias("previous_minutes"),
        outcome.alias("merge_outcome"),
    )


CORRECTED_DELAYS_SQL = f"""
SELECT {", ".join(KEY)}, coalesce(message.minutes_delayed, kept.minutes_delayed) AS minutes_delayed,
       kept.minutes_delayed AS previous_minutes,
       CASE WHEN kept.row_id IS NULL THEN 'inserted'
            WHEN message.minutes_delayed <> kept.minutes_delayed THEN 'updated'
            ELSE 'unchanged' END AS merge_outcome
FROM ({STORED_LOG_SQL}) AS kept
FULL JOIN ({first_per_key_sql(CLEANED_FEED_SQL, "received_at DESC, message_id DESC")}) AS message
USING ({", ".join(KEY)})
WHERE delay_day IS NOT NULL"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of delay minutes for each delay type."""
    delays_df = records.normalize_delays(
        drop_missing(read_dataset(spark, data_dir, "delay_log"), ["minutes_delayed"])
    )
    return estimate_quantiles(
        delays_df,
        "delay_type",
        "minutes_delayed",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        rank_error=0.001,
    )
