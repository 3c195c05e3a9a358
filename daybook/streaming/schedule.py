"""Trigger and checkpoint configuration for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.scratch import cached


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of a stream. ``stream_id`` and the one-based batch ``number`` are stable across replays."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def tag(self) -> str:
        return f"{self.stream_id}-{self.number}"


@dataclass(frozen=True)
class Schedule:
    """Trigger at the interval ``every``, such as '1 minute', or by default process all available data and stop.

    A stream restarted with the same ``checkpoint_dir`` resumes where it stopped.
    """

    checkpoint_dir: str
    every: str | None = None

    def start(
        self, stream_df: DataFrame, handler: Callable[[MicroBatch], object]
    ) -> StreamingQuery:
        """Start the query, passing each batch's new or updated rows to ``handler``, cached to avoid recomputation."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with cached(batch_df):
                handler(MicroBatch(batch_df, stream_id, batch_id + 1))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint_dir).start()
