"""Storage for intermediate results that survives executor loss.

All files are written under the directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from daybook.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_databases: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a local temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="daybook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted on application exit, and return its path."""
    folder = Folder(spark, f"{shared_folder(spark)}/daybook-{uuid.uuid4().hex}")
    folder.create_temporary()
    return folder.qualified_path()


def scratch_database(spark: SparkSession) -> str:
    """Create an empty database that is dropped on application exit, and return its name."""
    name = f"daybook_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :folder",
        args={"folder": scratch_folder(spark)},
    )
    _scratch_databases.append(name)
    return name


@atexit.register
def drop_scratch_databases() -> None:
    """Drop this application's scratch databases from the metastore. Call it before explicitly stopping the session."""
    spark = SparkSession.getActiveSession()
    while spark and _scratch_databases:
        spark.sql(f"DROP DATABASE IF EXISTS {_scratch_databases.pop()} CASCADE")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage, preserving the partitioning."""
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    # Spark coalesces small results, but needs an explicit coalesce(1) to avoid downstream shuffles.
    return (
        checkpointed_df.coalesce(1)
        if checkpointed_df.rdd.getNumPartitions() == 1
        else checkpointed_df
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, so that later scans benefit from column pruning."""
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_metrics(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and return the staged DataFrame with the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    staged_df = stage(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return staged_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
