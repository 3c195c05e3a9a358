"""Score corridor readings as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from daybook.networks import Network, with_prediction
from daybook.plans.models.recipes import HIGH_DELAY
from daybook.streaming.schedule import Schedule
from daybook.tables import KeyedTable

FLAG_THRESHOLD = 0.5


def score_table(spark: SparkSession, name: str) -> KeyedTable:
    """Return the table with one score per reading. Duplicates share a date, so only a batch's dates are checked."""
    schema = "reading_id bigint, service_date date, corridor string, probability double, flagged boolean"
    return KeyedTable(
        spark, name, schema, "service_date", ["service_date", "reading_id"]
    )


def score_readings(
    readings: DataFrame, network: Network, table: str, schedule: Schedule
) -> StreamingQuery:
    """Store each reading's probability of a high-delay day exactly once, even with duplicate or late deliveries."""
    scores = score_table(readings.sparkSession, table)
    predictions = with_prediction(
        readings, network, HIGH_DELAY.problem.features, "probability"
    )
    output_df = predictions.withColumn(
        "flagged", col("probability") > FLAG_THRESHOLD
    ).select(*scores.schema.fieldNames())
    return schedule.start(
        output_df,
        lambda batch: scores.append(batch.rows, batch.tag, order=["reading_id"]),
    )
