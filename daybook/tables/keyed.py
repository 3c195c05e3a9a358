"""A table with a unique key, enforced on each load because Parquet has no constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    isnull,
    struct,
    when,
    xxhash64,
    year,
)

from daybook.functions.text import quote_name
from daybook.operators.keys import (
    first_per_key,
    has_null,
    last_per_key,
    null_safe_join_condition,
)
from daybook.operators.numbering import number_rows
from daybook.scratch import stage
from daybook.session import run_concurrently
from daybook.tables.append import (
    LOAD_COLUMN,
    MONTH_COLUMN,
    YEAR_COLUMN,
    AppendTable,
    Load,
    PendingLoad,
)

# Maximum number of 8-byte key hashes to broadcast from a batch when prefiltering the existing rows.
BROADCAST_KEYS = 2_000_000

# Prefiltering costs an extra pass over the batch, so it only pays off at this ratio of table rows to batch rows.
_PREFILTER_THRESHOLD = 10

# Maximum number of batch dates to list in the table scan filter. Above this, only partition filters are used.
MOST_NAMED_DAYS = 200


@dataclass(frozen=True)
class _DeliveryStats:
    """A batch's row count, a filter for the existing rows it may conflict with, and its min and max position."""

    rows: int
    overlap: Column
    first: int
    last: int


class KeyedTable(AppendTable):
    """A table with one row per ``key``, which must include the date column ``day``.

    Keys use null-safe equality, so reloading a batch inserts nothing. With ``nulls_distinct``, keys containing
    nulls never conflict, as in a SQL unique constraint. If ``id_column`` is given, it is populated with positive
    surrogate IDs. A batch's rows are numbered in input order, starting after the highest existing ID, so rows
    that are not inserted leave gaps.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: str,
        day: str,
        key: Sequence[str],
        *,
        nulls_distinct: bool = False,
        id_column: str | None = None,
        by_month: bool = False,
    ):
        if day not in key:
            raise ValueError(f"the key {list(key)} must include the day column {day}")
        self.key = list(key)
        self.nulls_distinct = nulls_distinct
        self.id_column = id_column
        super().__init__(spark, name, columns, day, by_month=by_month)

    def append(
        self,
        rows: DataFrame,
        tag: str | None = None,
        order: Sequence[str] = ("row_id",),
    ) -> Load:
        """Insert rows with new keys only, deduplicating the batch to the first row per key by ``order``."""
        return self._replayed(tag) or self.commit(self.prepare(rows, order), tag)

    def prepare(
        self, rows: DataFrame, order: Sequence[str] = ("row_id",)
    ) -> PendingLoad:
        """Stage the rows ``append`` would insert, for ``commit`` to publish. An abandoned load needs no cleanup."""
        rows = self._typed(rows)
        load_no = self.last_load_no() + 1
        stats = self._extent(rows, order[-1])
        if self.id_column:
            rows = self._with_ids(rows, order, stats)
        existing_df = self._colliding(rows, stats) if load_no > 1 else None
        inserts_df = first_per_key(
            rows, self.key, order, nulls_distinct=self.nulls_distinct, taken=existing_df
        )
        return self._write(inserts_df, load_no, stats.rows)

    def upsert(
        self,
        rows: DataFrame,
        value_cols: Sequence[str],
        order: Sequence[str] = ("row_id",),
    ) -> DataFrame:
        """Upsert the latest row per key, updating ``value_cols`` for existing keys and inserting new keys.

        Returns those latest rows, each with its ``previous`` values as a struct and its ``merge_outcome``:
        inserted, updated or unchanged. Only partitions containing updated rows are rewritten. An interrupted
        upsert can be completed by rerunning it.
        """
        if self.nulls_distinct:
            raise ValueError("rows cannot be matched by a key whose nulls are distinct")
        rows = self._typed(rows)
        load_no = self.last_load_no() + 1
        stats = self._extent(rows, order[-1])
        existing_df = self._colliding(rows, stats)
        latest_df = last_per_key(rows, self.key, order).alias("new")
        previous_df = existing_df.select(
            *self.key, struct(*value_cols).alias("previous"), LOAD_COLUMN
        ).alias("old")
        outcome = (
            when(col("previous").isNull(), "inserted")
            .when(col("previous").eqNullSafe(struct(*value_cols)), "unchanged")
            .otherwise("updated")
        )
        joined_df = latest_df.join(
            previous_df, null_safe_join_condition("new", "old", self.key), "left"
        )
        changes_df = stage(
            joined_df.select(
                "new.*", "previous", outcome.alias("merge_outcome"), LOAD_COLUMN
            )
        )

        updates_df = changes_df.filter(col("merge_outcome") == "updated")
        inserts_df = changes_df.filter(col("merge_outcome") == "inserted").select(
            *rows.columns
        )
        if self.id_column:
            inserts_df = self._with_ids(
                inserts_df, order, self._extent(inserts_df, order[-1])
            )
        _, pending = run_concurrently(
            self.spark,
            lambda: self._rewrite(updates_df, value_cols),
            lambda: self._write(inserts_df, load_no, stats.rows),
        )
        self.commit(pending)
        return changes_df.drop(LOAD_COLUMN)

    def _rewrite(self, updates_df: DataFrame, value_cols: Sequence[str]) -> None:
        """Apply updates by rewriting the partitions that contain an updated key (copy-on-write)."""
        partition_columns = [LOAD_COLUMN, *self._periods]
        partition = concat_ws("/", *partition_columns)
        affected = [
            name
            for (name,) in updates_df.withColumns(self._periods)
            .select(partition)
            .distinct()
            .collect()
        ]
        if not affected:
            return
        old_df = self.read().filter(partition.isin(affected))
        new_df = updates_df.select(*self.key, struct(*value_cols).alias("_new")).alias(
            "new"
        )
        joined_df = (
            old_df.alias("old")
            .join(new_df, null_safe_join_condition("old", "new", self.key), "left")
            .select("old.*", "_new")
        )
        update_exprs = {
            c: when(isnull("_new"), col(c)).otherwise(col("_new")[c])
            for c in value_cols
        }
        merged_df = (
            joined_df.withColumns(update_exprs)
            .select(*old_df.columns)
            .hint("rebalance", *partition_columns)
        )
        merged_df.sortWithinPartitions(*partition_columns, self.day).write.insertInto(
            self.name, overwrite=True
        )

    def _extent(self, rows: DataFrame, position: str) -> _DeliveryStats:
        agg_exprs = (
            count("*").alias("rows"),
            collect_set(self.day).cast("array<string>").alias("days"),
            collect_set(F.month(self.day)).alias("months"),
            F.min(position).alias("first"),
            F.max(position).alias("last"),
        )
        # Safe to collect: the result has one row per year, each with at most 366 dates.
        yearly_stats = (
            rows.groupBy(year(self.day).alias("year")).agg(*agg_exprs).collect()
        )
        date_literals = [f"DATE '{day}'" for row in yearly_stats for day in row.days]
        overlap = col(YEAR_COLUMN).isin([row.year for row in yearly_stats if row.days])
        if MONTH_COLUMN in self._periods:
            month_keys = [
                12 * row.year + month for row in yearly_stats for month in row.months
            ]
            overlap &= expr(
                f"12 * {YEAR_COLUMN} + {MONTH_COLUMN} IN ({', '.join(map(str, month_keys)) or 'NULL'})"
            )
        if any(row.year is None for row in yearly_stats):
            overlap |= isnull(YEAR_COLUMN)
        if 0 < len(date_literals) <= MOST_NAMED_DAYS:
            overlap &= isnull(self.day) | expr(
                f"{quote_name(self.day)} IN ({', '.join(date_literals)})"
            )
        return _DeliveryStats(
            rows=sum(row.rows for row in yearly_stats),
            overlap=overlap,
            first=min((row.first for row in yearly_stats), default=0),
            last=max((row.last for row in yearly_stats), default=0),
        )

    def _colliding(self, rows: DataFrame, stats: _DeliveryStats) -> DataFrame:
        """Return a superset of the existing rows that share a key with ``rows``.

        Only the batch's partitions or dates are scanned. For a small batch, such as a streaming micro-batch, the
        scan is also prefiltered with a broadcast semi join, so the shuffle scales with the batch, not the table.
        """
        existing_df = self.read().filter(stats.overlap)
        if self.nulls_distinct:
            existing_df = existing_df.filter(~has_null(self.key))
        if (
            stats.rows > BROADCAST_KEYS
            or self.rows_stored() < _PREFILTER_THRESHOLD * stats.rows
        ):
            return existing_df
        key_hashes_df = rows.select(xxhash64(*self.key).alias("_key_hash"))
        return existing_df.join(
            broadcast(key_hashes_df),
            xxhash64(*self.key) == col("_key_hash"),
            "left_semi",
        )

    def _with_ids(
        self, rows: DataFrame, order: Sequence[str], stats: _DeliveryStats
    ) -> DataFrame:
        if len(order) != 1:
            raise ValueError(
                "ids need a single integer column that gives the input order"
            )
        numbered_df = number_rows(
            rows, order[0], self.id_column, bounds=(stats.first, stats.last)
        )
        return numbered_df.withColumn(
            self.id_column, col(self.id_column) + self._highest_id() + 1
        )

    def _highest_id(self) -> int:
        """Return the highest ID. IDs increase across loads, so only the last non-empty load is scanned."""
        for load_no in range(self.last_load_no(), 0, -1):
            if self._load_folder(load_no).matches(f"{YEAR_COLUMN}=*"):
                return self.read_load(load_no).agg(F.max(self.id_column)).first()[0]
        return 0

    def _rules(self) -> dict[str, str]:
        return {
            "kind": "keyed",
            "key": ",".join(self.key),
            "nulls": "distinct" if self.nulls_distinct else "equal",
        }
