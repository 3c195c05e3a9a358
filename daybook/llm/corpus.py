"""Schemas and read helpers for the Parquet tables in a corpus directory."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from daybook.folders import Folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_MIN_BYTES_PER_TASK = 2**20
_SMALL_BYTES_PER_CORE = 8 * 2**20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<corpus_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{corpus_dir}/{name}.parquet")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input read from a few small files, so that cores do not sit idle during text processing."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) >= cores:
        return df
    total_bytes = sum(Folder(spark, unquote(file)).size() for file in files)
    num_partitions = min(cores, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if len(files) < num_partitions and total_bytes <= cores * _SMALL_BYTES_PER_CORE
        else df
    )
