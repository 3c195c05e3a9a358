"""Load folders of CSV files into typed tables using schema inference."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    regexp_extract,
    struct,
)

from daybook.functions.csv_fields import (
    COMMON_MARKERS,
    infer_narrowest_type,
    marker_to_null,
    deduplicate_column_names,
    unquote,
)
from daybook.functions.text import quote_name
from daybook.plans.reporting import create_metrics_df, union_by_name
from daybook.sources.csv_lines import count_rejections, file_headers, split_lines
from daybook.tables import SnapshotTable
from daybook.tables.snapshot import PARTITION_COLUMN

_SUMMARY_SCHEMA = "folder string, column_name string, column_type string, rows_stored bigint, missing_count bigint, value_sum double"


@dataclass(frozen=True)
class FolderTable:
    """The target table for a folder. ``columns`` maps CSV header names to table column names."""

    folder: str
    table: SnapshotTable
    columns: dict[str, str]


@dataclass(frozen=True)
class UntypedLoadResult:
    tables: list[FolderTable]
    rejected_lines: int
    rejected_files: int


def load_folders(lines_df: DataFrame, database: str) -> UntypedLoadResult:
    """Overwrite one table per top-level folder with the parseable lines of its files.

    Each schema is the union of the folder's header columns, using the narrowest lossless type for each.
    Names are matched exactly, and the first occurrence is used if a header has duplicates. Columns missing
    from a file are null in that file's rows.
    """
    folder_col = regexp_extract("file_name", r"\A([^/]*+)/", 1).alias("folder")
    scan = split_lines(lines_df)
    accepted_df = scan.accepted.select(folder_col, "names", "fields")
    cells_df = accepted_df.select("*", explode(array_distinct("names")).alias("name"))
    cells_df = cells_df.select(
        "folder", "name", _parse_field(col("name")).alias("cell")
    )
    headers_df = file_headers(lines_df).select(
        folder_col, explode("names").alias("name"), lit(None).cast("string")
    )
    # Collects only one row per table column, so the result is bounded by the size of the schemas.
    schema_rows = (
        cells_df.union(headers_df)
        .groupBy("folder", "name")
        .agg(infer_narrowest_type(col("cell")))
        .collect()
    )

    tables = []
    for folder, fields in groupby(sorted(schema_rows), key=lambda row: row.folder):
        _, headers, dtypes = zip(*fields)
        column_names = deduplicate_column_names(headers, taken=[PARTITION_COLUMN])
        typed_cols = (
            _parse_field(lit(header)).cast(dtype).alias(name)
            for header, dtype, name in zip(headers, dtypes, column_names)
        )
        typed_df = accepted_df.filter(col("folder") == folder).select(*typed_cols)
        table = SnapshotTable(
            lines_df.sparkSession, f"{database}.{_table_name(folder)}"
        )
        if not table.replace(typed_df):
            table.clear(typed_df.schema)
        tables.append(FolderTable(folder, table, dict(zip(headers, column_names))))
    return UntypedLoadResult(tables, *count_rejections(scan.rejected))


def profile_stored_columns(spark: SparkSession, tables: list[FolderTable]) -> DataFrame:
    """Profile each column of each folder's table: type (number or text), row count, null count and numeric sum."""
    summary_dfs = [create_metrics_df(spark, _SUMMARY_SCHEMA, [])]
    for folder_table in tables:
        table_df = folder_table.table.read()
        column_stats = []
        for header, column_name in folder_table.columns.items():
            column = col(quote_name(column_name))
            is_text = dict(table_df.dtypes)[column_name] == "string"
            value_sum = (
                lit(None).cast("double") if is_text else F.sum(column.cast("double"))
            )
            labels = map(
                lit, (folder_table.folder, header, "text" if is_text else "number")
            )
            column_stats.append(
                struct(*labels, count("*"), count_if(column.isNull()), value_sum)
            )
        summary_df = table_df.agg(array(*column_stats).alias("columns")).select(
            inline("columns")
        )
        summary_dfs.append(summary_df.toDF(*summary_dfs[0].columns))
    return union_by_name(summary_dfs)


def _parse_field(header: Column) -> Column:
    field = get("fields", array_position("names", header).cast("int") - 1)
    return marker_to_null(unquote(field), COMMON_MARKERS)


def _table_name(folder: str) -> str:
    """Return the folder name if it is a valid table identifier, otherwise a name derived from its hash."""
    if re.fullmatch("[a-z][a-z0-9_]{0,99}", folder):
        return folder
    return f"folder_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
