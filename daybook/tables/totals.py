"""A table of running totals that is updated incrementally per load rather than recomputed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, format_string, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from daybook.tables.append import AppendTable
from daybook.tables.catalog import TableDefinition, Table

_LAST_LOAD_COLUMN = "last_load_no"
_BUCKET_COLUMN = "bucket"


class TotalsTable(Table):
    """Sums all non-key columns per ``key``. ``period`` is a key column such as a year or month.

    The table is partitioned by ``period``, and only partitions with new data are rewritten. Each row records
    the last load applied to it, so a load that was interrupted after writing some of its partitions can be
    retried without double counting. Loads must therefore come from a single source and be applied in
    ascending order.

    With ``buckets`` above 1, each period is also hash-partitioned by key, so a few late-arriving rows rewrite
    only part of it. This is worthwhile once a period no longer fits in a single file.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: str,
        key: Sequence[str],
        period: str,
        buckets: int = 1,
    ):
        if period not in key:
            raise ValueError(f"the key {list(key)} must include the period {period}")
        super().__init__(spark, name)
        self.key = list(key)
        self.period = period
        # Checkpoint location: an empty <source>/<load_no> directory marks the last fully applied load.
        self._progress = self._folder / ".progress"
        self._types = {
            field.name: field.dataType for field in StructType.fromDDL(columns)
        }
        self.columns = list(self._types)
        self._bucket = (
            {_BUCKET_COLUMN: pmod(xxhash64(*key), lit(buckets)).cast("int")}
            if buckets > 1
            else {}
        )
        rules = {"kind": "totals", "key": ",".join(key)} | {
            "buckets": str(buckets) for _ in self._bucket
        }
        schema_ddl = ", ".join(
            [columns, *(f"{name} int" for name in (_LAST_LOAD_COLUMN, *self._bucket))]
        )
        self._create(TableDefinition(schema_ddl, [period, *self._bucket], rules))

    def read(self) -> DataFrame:
        return super().read().select(*self.columns)

    def catch_up(
        self,
        source: AppendTable,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Add every unprocessed load of ``source`` to the totals, applying ``transform`` first if given.

        Totals track inserts only. Upserts that update rows from earlier loads are not reflected.
        """
        for load_no in range(
            self._last_added(source.name) + 1, source.last_load_no() + 1
        ):
            load_df = source.read_load(load_no)
            self.add(transform(load_df) if transform else load_df, source.name, load_no)

    def add(self, df: DataFrame, source: str, load_no: int) -> None:
        """Add ``df``, which must have the table's columns, as load ``load_no`` (1-based) of ``source``."""
        last_applied = self._last_added(source)
        if load_no <= last_applied:
            return
        checkpoint = self._progress / source / str(last_applied)
        checkpoint.create()
        df = self._placed(df)
        affected_partitions_df = (
            df.select(self.period, *self._bucket)
            .distinct()
            .select(self._partition_name())
        )
        partitions = [name for (name,) in affected_partitions_df.collect()]
        if None in partitions:
            raise ValueError(f"{self.period} must not be null")
        if partitions:
            self._merge(df, partitions, load_no)
        checkpoint.rename(self._progress / source / str(load_no))

    def _placed(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema, then assign buckets. The key hash depends on the column types."""
        return df.select(
            *(col(name).cast(dtype) for name, dtype in self._types.items())
        ).withColumns(self._bucket)

    def _merge(self, df: DataFrame, partitions: list[str], load_no: int) -> None:
        existing_df = super().read().filter(self._partition_name().isin(partitions))
        combined_df = existing_df.unionByName(df, allowMissingColumns=True)
        is_existing = col(_LAST_LOAD_COLUMN).isNotNull()
        already_applied = F.max(_LAST_LOAD_COLUMN) >= load_no
        sum_exprs = (
            when(already_applied, F.sum(when(is_existing, col(name))))
            .otherwise(F.sum(name))
            .alias(name)
            for name in self.columns
            if name not in self.key
        )
        merged_df = combined_df.groupBy(*self.key, *self._bucket).agg(
            *sum_exprs, lit(load_no).alias(_LAST_LOAD_COLUMN)
        )
        merged_df.select(*existing_df.columns).write.insertInto(
            self.name, overwrite=True
        )

    def _partition_name(self) -> Column:
        """Return the partition name as a string, since dates before 1583 do not round-trip through Python."""
        return concat(
            col(self.period).cast("string"),
            *(format_string("/%d", name) for name in self._bucket),
        )

    def _last_added(self, source: str) -> int:
        other_sources = set(self._progress.entries()) - {source}
        if other_sources:
            raise ValueError(
                f"{self.name} sums up {other_sources.pop()}, so it cannot take the loads of {source}"
            )
        return max(map(int, (self._progress / source).entries()), default=0)
