"""An append-only table written in numbered loads, each of which is committed atomically."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month
from pyspark.sql.types import StructType

from daybook.folders import Folder
from daybook.tables.catalog import (
    LOAD_COLUMN,
    TableDefinition,
    Table,
    observe_row_count,
)

log = logging.getLogger(__name__)

YEAR_COLUMN = "year"
MONTH_COLUMN = "month_no"

_ROW_COUNT_FILE = ".rows-stored"

# A single task can write this many rows, so loads up to this size never need a partition split across tasks.
SMALL_LOAD_ROWS = 1_000_000
_MAX_SMALL_LOAD_TASKS = 64


@dataclass(frozen=True)
class Load:
    """The load number and row counts of a single load."""

    load_no: int
    rows_offered: int
    rows_inserted: int


@dataclass(frozen=True)
class PendingLoad:
    """An uncommitted load whose files are staged in ``folder`` and not yet visible to readers."""

    load: Load
    folder: Folder


class AppendTable(Table):
    """A table partitioned by ``load_no`` (starting at 1) and by the ``year`` of the date column ``day``.

    With ``by_month``, each year is further partitioned by ``month_no``, which suits tables that receive updates.

    The table is created on open if it does not exist. Each load is staged in a hidden directory and committed by
    renaming that directory. Spark's built-in append would publish files one at a time, and would also publish
    any completed task output that a killed run left in its temporary directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: str,
        day: str,
        *,
        by_month: bool = False,
    ):
        super().__init__(spark, name)
        self.schema = StructType.fromDDL(columns)
        self.day = day
        self._periods = {YEAR_COLUMN: F.year(day)} | (
            {MONTH_COLUMN: month(day)} if by_month else {}
        )
        partition_columns = [LOAD_COLUMN, *self._periods]
        schema_ddl = ", ".join(
            [columns, *(f"{name} int" for name in partition_columns)]
        )
        self._create(TableDefinition(schema_ddl, partition_columns, self._rules()))
        self._last_entered = self._count_loads()

    def read_year(self, year: int) -> DataFrame:
        """Return the rows of one calendar year, pruning the partitions of all other years."""
        return self.read().filter(col(YEAR_COLUMN) == year)

    def read_load(self, load_no: int) -> DataFrame:
        """Return the rows inserted by the given load."""
        return self.read().filter(col(LOAD_COLUMN) == load_no)

    def last_load_no(self) -> int:
        """Return the number of the last committed load, including empty loads, or 0 if there is none.

        Also registers in the catalog any loads committed since the last call, by this or another application.
        """
        while self._load_folder(self._last_entered + 1).exists():
            self._add_partitions(self._last_entered + 1)
            self._last_entered += 1
        return self._last_entered

    def rows_stored(self) -> int:
        """Return the table's row count, using the count recorded by the last load to avoid a scan."""
        if not (load_no := self.last_load_no()):
            return 0
        recorded_count = self._load_folder(load_no).read_text(_ROW_COUNT_FILE)
        return int(recorded_count) if recorded_count else self.count()

    def append(self, rows: DataFrame, tag: str | None = None) -> Load:
        """Append all rows as a new load.

        Callers that may replay a batch, such as streams or retried jobs, should pass a ``tag`` as an idempotency
        key. If a load with that tag is already committed, ``rows`` is not read and the result refers to that load.
        """
        if existing_load := self._replayed(tag):
            return existing_load
        # Rebalance micro-batches: each of their many small partitions would otherwise write one file per year.
        return self.commit(
            self._write(
                self._typed(rows), self.last_load_no() + 1, gather=tag is not None
            ),
            tag,
        )

    def commit(self, pending: PendingLoad, tag: str | None = None) -> Load:
        """Publish a staged load. Fails if another load has been committed since this one started."""
        load = pending.load
        pending.folder.write_text(
            _ROW_COUNT_FILE, str(self.rows_stored() + load.rows_inserted)
        )
        if tag is not None:
            (pending.folder / _tag_marker(tag)).create()
            (self._attempts(tag) / str(load.load_no)).create()
        pending.folder.rename(self._load_folder(load.load_no))
        self.last_load_no()
        log.info(
            "load %d put %d of %d rows into %s",
            load.load_no,
            load.rows_inserted,
            load.rows_offered,
            self.name,
        )
        return load

    def _typed(self, rows: DataFrame) -> DataFrame:
        """Cast the columns that ``rows`` shares with the table schema to the table's types."""
        common_fields = (field for field in self.schema if field.name in rows.columns)
        return rows.withColumns(
            {
                field.name: col(field.name).cast(field.dataType)
                for field in common_fields
            }
        )

    def _write(
        self,
        rows: DataFrame,
        load_no: int,
        rows_offered: int | None = None,
        gather: bool = False,
    ) -> PendingLoad:
        staging_dir = self._folder / f".pending-{uuid.uuid4().hex}"
        staging_dir.create_temporary()
        output_df = rows.select(*self.schema.fieldNames()).withColumns(self._periods)
        if (
            MONTH_COLUMN in self._periods
            and rows_offered is not None
            and rows_offered <= SMALL_LOAD_ROWS
        ):
            # Opening files dominates the cost of a small load. Spark sizes tasks by bytes and would use only one.
            num_tasks = min(
                self.spark.sparkContext.defaultParallelism, _MAX_SMALL_LOAD_TASKS
            )
            output_df = output_df.repartition(num_tasks, *self._periods)
        elif gather or MONTH_COLUMN in self._periods:
            output_df = output_df.hint("rebalance", *self._periods)
        # Sort by date so that narrow range queries can skip most of a year using Parquet statistics.
        sorted_df, observation = observe_row_count(
            output_df.sortWithinPartitions(*self._periods, self.day)
        )
        sorted_df.write.partitionBy(*self._periods).parquet(
            staging_dir.path, mode="append"
        )
        row_count = observation.get["rows"]
        return PendingLoad(
            Load(
                load_no, row_count if rows_offered is None else rows_offered, row_count
            ),
            staging_dir,
        )

    def _replayed(self, tag: str | None) -> Load | None:
        if tag is None:
            return None
        candidate_load_nos = [
            self.last_load_no(),
            *map(int, self._attempts(tag).entries()),
        ]
        load_no = next(
            (
                n
                for n in candidate_load_nos
                if (self._load_folder(n) / _tag_marker(tag)).exists()
            ),
            None,
        )
        if load_no is None:
            return None
        log.info("%s already holds %s as load %d", self.name, tag, load_no)
        return Load(load_no, rows_offered=0, rows_inserted=0)

    def _attempts(self, tag: str) -> Folder:
        """Return the directory of load numbers attempted for ``tag``. Only a load's own marker confirms a commit."""
        return self._folder / f".tags/{_tag_marker(tag)}"

    def _rules(self) -> dict[str, str]:
        return {"kind": "append"}


def _tag_marker(tag: str) -> str:
    return f".tag-{quote(tag, safe='')}"
