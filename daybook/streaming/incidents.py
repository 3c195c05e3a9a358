"""Load incidents as they are reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.plans.incidents.records import clean_incidents, incident_table
from daybook.streaming.schedule import Schedule


def load_incidents(
    incident_log: DataFrame, table: str, schedule: Schedule
) -> StreamingQuery:
    """Load the incident table from a stream of raw rows that arrive in ``row_id`` order.

    Deduplication keeps the first record per key, no matter how late a duplicate arrives.
    """
    incidents = incident_table(incident_log.sparkSession, table)
    return schedule.start(
        clean_incidents(incident_log),
        lambda batch: incidents.append(batch.rows, batch.tag),
    )
