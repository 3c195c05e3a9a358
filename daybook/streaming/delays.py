"""Streaming aggregations over the feed of delay messages, which arrive in ``received_at`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from daybook.operators.cleaning import drop_missing
from daybook.plans.delays.records import (
    FEED_ORDER,
    clean_delays,
    delay_table,
    feed_to_table_rows,
)
from daybook.plans.delays.reports import top_delayed_corridors
from daybook.session import run_concurrently
from daybook.streaming.schedule import MicroBatch, Schedule
from daybook.tables import AppendTable, KeyedTable, SnapshotTable, Table, TotalsTable

# A message is on time if it is received at most this many days after its event date.
ALLOWED_LATENESS_DAYS = 7

_MESSAGE_SCHEMA = (
    "message_id bigint, received_at timestamp_ntz, written_date string, delay_day date, corridor string, "
    "delay_type string, minutes_delayed bigint"
)


def rank_corridors(
    feed: DataFrame,
    table: str,
    totals_table: str,
    top_table: str,
    year: int,
    schedule: Schedule,
) -> StreamingQuery:
    """Store the first message per key, and publish the most delayed corridors of ``year`` after each batch.

    The ranking uses running totals per corridor, so its cost does not grow with the number of stored messages.
    """
    spark = feed.sparkSession
    delays = delay_table(spark, table)
    top_corridors = SnapshotTable(spark, top_table)
    schema = "year int, corridor string, minutes_delayed bigint"
    totals = TotalsTable(
        spark, totals_table, schema, ["year", "corridor"], period="year"
    )
    top_corridors.create(top_delayed_corridors(totals.read()).schema)

    def process_batch(batch: MicroBatch) -> None:
        delays.append(batch.rows, batch.tag, FEED_ORDER)
        totals.catch_up(delays)
        top_corridors.replace(
            top_delayed_corridors(totals.read().filter(col("year") == year))
        )

    return schedule.start(
        feed_to_table_rows(drop_missing(clean_delays(feed), ["delay_day"])),
        process_batch,
    )


def aggregate_delays_by_day(
    feed: DataFrame, totals_table: str, side_table: str, schedule: Schedule
) -> StreamingQuery:
    """Aggregate deduplicated messages by day and type, routing late or undated ones to a side output table.

    Messages are deduplicated against ``<totals_table>_messages``, and lateness depends only on a message's event and
    received dates. There is no watermark, so the result is independent of arrival order and batch boundaries.
    """
    spark = feed.sparkSession
    seen_messages = _message_table(spark, f"{totals_table}_messages")
    totals = _daily_table(spark, totals_table)
    side_output = _side_output_table(spark, side_table)
    is_on_time = datediff("received_day", "delay_day") <= ALLOWED_LATENESS_DAYS
    agg_inputs = {
        "year": F.year("delay_day"),
        "on_time_messages": lit(1),
        "on_time_minutes": col("minutes_delayed"),
    }

    def process_batch(batch: MicroBatch) -> None:
        new_messages = seen_messages.read_load(
            seen_messages.append(batch.rows, batch.tag, order=["message_id"]).load_no
        )
        run_concurrently(
            spark,
            lambda: side_output.append(
                new_messages.filter(isnull("delay_day") | ~is_on_time), batch.tag
            ),
            lambda: totals.catch_up(
                seen_messages,
                lambda messages: messages.filter(is_on_time).withColumns(agg_inputs),
            ),
        )

    date_columns = {
        "written_date": col("delay_date"),
        "received_day": col("received_at").cast("date"),
    }
    return schedule.start(clean_delays(feed.withColumns(date_columns)), process_batch)


def daily_delays(spark: SparkSession, totals_table: str, side_table: str) -> DataFrame:
    """Return the current on-time and late message counts and delay minutes per day and type."""
    keys = ["delay_day", "delay_type"]
    late_totals = (
        drop_missing(Table(spark, side_table).read(), ["delay_day"])
        .groupBy(*keys)
        .agg(
            count("*").alias("late_messages"),
            F.sum("minutes_delayed").alias("late_minutes"),
        )
    )
    on_time_totals = (
        Table(spark, totals_table)
        .read()
        .select(*keys, "on_time_messages", "on_time_minutes")
    )
    return on_time_totals.join(late_totals, keys, "full").fillna(0)


def _message_table(spark: SparkSession, name: str) -> KeyedTable:
    """Return the deduplication table. Redeliveries keep their first arrival time, so only a batch's days are read."""
    schema = f"{_MESSAGE_SCHEMA}, received_day date"
    return KeyedTable(
        spark,
        name,
        schema,
        "received_day",
        ["received_day", "message_id"],
        by_month=True,
    )


def _daily_table(spark: SparkSession, name: str) -> TotalsTable:
    schema = "year int, delay_day date, delay_type string, on_time_messages bigint, on_time_minutes bigint"
    return TotalsTable(
        spark, name, schema, ["year", "delay_day", "delay_type"], period="year"
    )


def _side_output_table(spark: SparkSession, name: str) -> AppendTable:
    return AppendTable(spark, name, _MESSAGE_SCHEMA, "delay_day")
