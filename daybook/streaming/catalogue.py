"""Registry of named streaming jobs that read incoming Parquet files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.plans.models.jobs import load_model
from daybook.plans.models.recipes import HIGH_DELAY
from daybook.sources.datasets import BATCH_BYTES, stream_dataset
from daybook.streaming import delays, incidents, readings, sales
from daybook.streaming.schedule import Schedule

# The input dataset for each stream.
DATASETS = {
    "incidents": "incident_log",
    "monthly-sales": "sales_ledger",
    "top-corridors": "delay_feed",
    "daily-delays": "delay_feed",
    "risk-scores": "corridor_days",
}


def start_stream(
    spark: SparkSession,
    name: str,
    folder: str,
    table: str,
    schedule: Schedule,
    year: int | None = None,
    model_table: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start a stream that updates ``table`` from files landing under ``folder``. Helper tables use it as a prefix.

    ``top-corridors`` requires ``year``; ``risk-scores`` requires a ``model_table`` containing the high-delay model.
    """
    stream_df = stream_dataset(
        spark, folder, DATASETS[name], maxBytesPerTrigger=batch_bytes
    )
    if name == "incidents":
        return incidents.load_incidents(stream_df, table, schedule)
    if name == "monthly-sales":
        return sales.aggregate_sales_by_month(stream_df, table, schedule)
    if name == "daily-delays":
        return delays.aggregate_delays_by_day(
            stream_df, table, f"{table}_set_aside", schedule
        )
    if name == "top-corridors":
        if year is None:
            raise ValueError("the top corridors need a year")
        return delays.rank_corridors(
            stream_df, f"{table}_messages", f"{table}_totals", table, year, schedule
        )
    network = load_model(spark, HIGH_DELAY, model_table) if model_table else None
    if network is None:
        raise ValueError("the risk scores need a table with a trained high-delay model")
    return readings.score_readings(stream_df, network, table, schedule)
