"""Run a checkpointed pipeline over a corpus, so that an interrupted run resumes after its last completed stage."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from daybook.folders import Folder
from daybook.tables.catalog import observe_row_count

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_INPUTS = ("documents", "labels", "benchmark")
_MANIFEST_FILE = "_receipt.json"


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], corpus_dir: str, work_dir: str
) -> DataFrame:
    """Apply the stages to ``documents`` in order, log each output row count, and return the final output.

    Each output is checkpointed as Parquet under ``work_dir`` and read back. It is renamed to ``<number>-<stage>``
    only once fully written, and later runs skip stages that already have a checkpoint. A checkpoint from different
    input files or a different sequence of stages raises ``ValueError``. Changes to a stage's code are not detected
    and require a new ``work_dir``.
    """
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    lineage = [_fingerprint_inputs(spark, corpus_dir)]
    root = Folder(spark, work_dir)
    for index, (name, apply) in enumerate(stages, 1):
        lineage.append(name)
        output = root / f"{index}-{name}"
        if not output.exists():
            _commit_stage_output(
                apply(spark, docs, corpus_dir),
                lineage,
                root / f"pending-{uuid.uuid4().hex}",
                output,
            )
        manifest = json.loads(output.read_text(_MANIFEST_FILE) or "{}")
        if manifest.get("origin") != lineage:
            raise ValueError(f"{output.path} comes from other input or other stages")
        log.info("%s kept %d rows", name, manifest["rows"])
        docs = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            output.path
        )
    return docs


def _commit_stage_output(
    df: DataFrame, lineage: list[str], staging: Folder, output: Folder
) -> None:
    staging.create_temporary()
    observed, metrics = observe_row_count(df)
    observed.write.parquet(staging.path, mode="append")
    staging.write_text(
        _MANIFEST_FILE,
        json.dumps({"origin": lineage, "schema": df.schema.jsonValue()} | metrics.get),
    )
    staging.rename(output)


def _fingerprint_inputs(spark: SparkSession, corpus_dir: str) -> str:
    """Hash the paths, sizes and modification times of the input files without reading their contents."""
    tables = (Folder(spark, f"{corpus_dir}/{name}.parquet") for name in _INPUTS)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([table.path for table in tables if table.exists()])
    return files.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]
