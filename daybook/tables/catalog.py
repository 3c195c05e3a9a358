"""Base class for stored tables: a catalog entry backed by a directory under the database location.

Tables are external and store their definition alongside their data files. A session without a persistent
metastore therefore recovers the data and key from earlier runs as soon as it opens a table.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daybook.folders import Folder

LOAD_COLUMN = "load_no"

_TABLE_NAME_PATTERN = re.compile(r"(?:(\w+)\.)?(\w+)", re.ASCII)
_DEFINITION_FILE = ".definition.json"
_RECOVERED_MARKER = ".recovered"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LOCATION_PROPERTY = "daybook.location"


@dataclass(frozen=True)
class TableDefinition:
    """A table's ``columns`` as DDL (None if inferred from its files), partitioning and ``rules`` for writers."""

    columns: str | None
    partition_by: list[str]
    rules: dict[str, str]


class Table:
    """Read access to a table of any kind, identified by ``name`` or ``database.name``."""

    def __init__(self, spark: SparkSession, name: str):
        match = _TABLE_NAME_PATTERN.fullmatch(name.lower())
        if not match:
            raise ValueError(f"{name!r} is not of the form table or database.table")
        self.spark = spark
        self._database = match[1] or spark.catalog.currentDatabase()
        self.name = f"{self._database}.{match[2]}"
        self.location = f"{_database_folder(spark, self._database)}/{match[2]}"
        self._folder = Folder(spark, self.location)

        definition_json = self._folder.read_text(_DEFINITION_FILE)
        self._definition = (
            TableDefinition(**json.loads(definition_json)) if definition_json else None
        )
        if self.exists() and self.properties().get(_LOCATION_PROPERTY) != self.location:
            raise ValueError(f"{self.name} exists but was not created by daybook")
        if self._definition:
            self._attach()

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self.read().count() if self.exists() else 0

    def query(self, sql: str, /, **parameters) -> DataFrame:
        """Run a Spark SQL query with bound ``:name`` parameters. ``IDENTIFIER(:table)`` refers to this table."""
        return self.spark.sql(sql, args={"table": self.name, **parameters})

    def properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def _attach(self) -> None:
        """Sync the catalog with the data files, in case a run stopped before registering its last partitions."""
        if not self.exists() and (
            schema_ddl := self._definition.columns or self._columns_of_files()
        ):
            self._enter(schema_ddl)
            self.spark.catalog.recoverPartitions(self.name)
        elif self._definition.partition_by[0] == LOAD_COLUMN:
            self._enter_last_loads()
        elif self.exists():
            self.spark.catalog.recoverPartitions(self.name)

    def _enter_last_loads(self) -> None:
        """Register missing loads. Loads are registered in order, so search back only to the last registered one."""
        unregistered_loads = []
        for load_no in range(self._count_loads(), 0, -1):
            if self.spark.sql(
                f"SHOW PARTITIONS {self.name} PARTITION ({LOAD_COLUMN} = {load_no})"
            ).collect():
                break
            unregistered_loads.append(load_no)
        for load_no in reversed(unregistered_loads):
            self._add_partitions(load_no)

    def _count_loads(self) -> int:
        """Count the loads. Load numbers are consecutive, so a binary search avoids a full directory listing."""
        upper_bound = 1
        while self._load_folder(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda load_no: not self._load_folder(load_no).exists(),
        )

    def _add_partitions(self, load_no: int) -> None:
        pattern = "/".join(f"{name}=*" for name in self._definition.partition_by[1:])
        partition_paths = self._load_folder(load_no).matches(pattern)
        partition_specs = (
            ", ".join(path.parts).replace(_NULL_PARTITION, "NULL")
            for path in partition_paths
        )
        if partitions := " ".join(
            f"PARTITION ({LOAD_COLUMN} = {load_no}, {spec})" for spec in partition_specs
        ):
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")

    def _load_folder(self, load_no: int) -> Folder:
        return self._folder / f"{LOAD_COLUMN}={load_no}"

    def _create(self, definition: TableDefinition) -> None:
        """Create the table if it does not exist."""
        self._open_for_writing(definition)
        self._define(definition)
        if not self.exists():
            self._enter(definition.columns)

    def _open_for_writing(self, definition: TableDefinition) -> None:
        if self._definition not in (None, definition):
            raise ValueError(
                f"{self.name} has the {self._definition}, not the {definition}"
            )
        if self._definition:
            self._finish_killed_overwrites()

    def _define(self, definition: TableDefinition) -> None:
        if self._definition is None:
            if any(
                not entry.startswith((".", "_")) for entry in self._folder.entries()
            ):
                raise ValueError(
                    f"{self.location} holds files that daybook did not write"
                )
            self._folder.write_text(
                _DEFINITION_FILE, json.dumps(asdict(definition), indent=2)
            )
            self._definition = definition

    def _enter(self, schema_ddl: str) -> None:
        """Register the table in the catalog, exposing its rules to other users as table properties."""
        properties = {
            f"daybook.{rule}": value for rule, value in self._definition.rules.items()
        }
        sql_params = {f"value{n}": value for n, value in enumerate(properties.values())}
        assignments = ", ".join(
            f"'{key}' = :{param}" for key, param in zip(properties, sql_params)
        )
        if not self.spark.catalog.databaseExists(self._database):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database}")
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl})
            USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY ({", ".join(self._definition.partition_by)})
            LOCATION :location
            TBLPROPERTIES ('{_LOCATION_PROPERTY}' = :location, {assignments})
            """,
            args={"location": self.location, **sql_params},
        )

    def _finish_killed_overwrites(self) -> None:
        """Recover interrupted partition overwrites.

        Spark overwrites a partition by deleting it and then moving the completed replacement into place. A run
        killed between those steps leaves the new partitions in its staging directory. They are rewritten from
        there, and the directory is marked as recovered because any later write to the table makes them stale.
        """
        for marker in self._folder.matches(".spark-staging-*/_SUCCESS"):
            staging_dir = self._folder / marker.parent
            if (
                staging_dir.matches("*=*")
                and not (staging_dir / _RECOVERED_MARKER).exists()
            ):
                schema_ddl = self._definition.columns
                reader = (
                    self.spark.read.schema(schema_ddl)
                    if schema_ddl
                    else self.spark.read
                )
                self._overwrite_partitions(reader.parquet(staging_dir.path))
                (staging_dir / _RECOVERED_MARKER).create()
                self._attach()
                self.spark.catalog.refreshTable(self.name)

    def _overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. Does not update the catalog."""
        writer = df.write.partitionBy(*self._definition.partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.location, mode="overwrite")

    def _columns_of_files(self) -> str | None:
        if not self._folder.matches("*=*/*.parquet"):
            return None
        return self.spark.read.parquet(self.location).schema.toDDL()


def _database_folder(spark: SparkSession, database: str) -> str:
    """Return the database location, or its default location if it is not in the catalog, without creating it."""
    if spark.catalog.databaseExists(database):
        return unquote(spark.catalog.getDatabase(database).locationUri).rstrip("/")
    return Folder(
        spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/{database}.db"
    ).qualified_path()


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an attached observation whose ``rows`` metric holds the row count after the write.

    Do not shuffle the result: Spark counts write-stage tasks once, but double-counts recomputed map tasks.
    """
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation
