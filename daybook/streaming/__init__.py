"""Structured Streaming jobs that keep tables up to date.

Each job takes a streaming DataFrame, its table names and a ``Schedule``, and returns the running
query. Spark may replay a batch after a restart; table writes are idempotent, so it is applied only once.

Records may arrive arbitrarily late, so deduplication and aggregation state is kept in the tables rather than in
Spark's state store, which could never evict it.
"""

from daybook.streaming.schedule import Schedule

__all__ = ["Schedule"]
