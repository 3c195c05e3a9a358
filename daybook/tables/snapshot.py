"""A full-refresh table whose data and schema are replaced on each write."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from daybook.tables.catalog import TableDefinition, Table, observe_row_count

log = logging.getLogger(__name__)

PARTITION_COLUMN = "snapshot"
_DEFINITION = TableDefinition(
    columns=None, partition_by=[PARTITION_COLUMN], rules={"kind": "snapshot"}
)


class SnapshotTable(Table):
    """A full-refresh table, created by ``create`` or by the first ``replace``.

    All rows are stored in a single partition. Spark overwrites a partition by staging the new files and
    swapping them in at the end, whereas it truncates an unpartitioned table first. A failed overwrite therefore
    leaves the old data intact, and the new data can be derived from the old.
    """

    def __init__(self, spark: SparkSession, name: str):
        super().__init__(spark, name)
        self._open_for_writing(_DEFINITION)

    def read(self) -> DataFrame:
        return super().read().drop(PARTITION_COLUMN)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist, so that it can be queried before the first write."""
        if not self.exists():
            self._define(_DEFINITION)
            self._enter_anew(schema)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the row count. Empty input leaves the table unchanged."""
        self._define(_DEFINITION)
        observed_df, observation = observe_row_count(df)
        self._overwrite_partitions(
            observed_df.withColumn(PARTITION_COLUMN, lit("current"))
        )
        row_count = observation.get["rows"]
        if row_count == 0:
            log.info("no rows; %s is left as it is", self.name)
            return 0
        if self.exists() and self.read().dtypes == df.dtypes:
            self.spark.catalog.refreshTable(self.name)
        else:
            self._enter_anew(df.schema)
        log.info("replaced %s with %d rows", self.name, row_count)
        return row_count

    def clear(self, schema: StructType) -> None:
        """Truncate the table and set its schema to ``schema``."""
        self._define(_DEFINITION)
        empty_df = self.spark.createDataFrame([], schema).limit(0)
        empty_df.write.parquet(
            f"{self.location}/{PARTITION_COLUMN}=current", mode="overwrite"
        )
        self._enter_anew(schema)

    def _enter_anew(self, schema: StructType) -> None:
        """Recreate the catalog entry. The table is external, so dropping it does not delete any data files."""
        if self.exists():
            self.spark.sql(f"DROP TABLE {self.name}")
        self._enter(f"{schema.toNullable().toDDL()}, {PARTITION_COLUMN} string")
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD PARTITION ({PARTITION_COLUMN} = 'current')"
        )
