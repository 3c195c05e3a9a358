"""Validate and read folders of potentially malformed CSV files line by line.

The input is a DataFrame of ``file_name``, ``line_no`` and ``line_text``, with one record per line and the
header on line 1. Column order may vary between files, and no file has to fit into a single task.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    substr,
    when,
)

from daybook.folders import Folder
from daybook.functions.csv_fields import (
    header_names,
    marker_to_null,
    split_fields,
    type_of_rank,
    type_rank,
    unquote,
)
from daybook.functions.dates import parse_date
from daybook.functions.evaluation import optimization_barrier
from daybook.functions.numbers import parse_float, parse_integer
from daybook.functions.text import decode_path
from daybook.operators.joins import join_lookup
from daybook.scratch import checkpoint
from daybook.sources.layouts import Field, Layout

log = logging.getLogger(__name__)

# Rejection reasons: the first two apply to whole files, the last two to individual lines.
UNREADABLE_HEADER = "unreadable_header"
MISSING_COLUMN = "missing_column"
BROKEN_QUOTING = "broken_quoting"
TOO_MANY_FIELDS = "too_many_fields"


@dataclass(frozen=True)
class ScanResult:
    """Typed rows and rejected lines. Both keep ``file_name`` and ``line_no``.

    ``rejected`` has ``line_text`` and ``reason``. It contains every line of a rejected file, including the
    header, so that the file can be repaired from the quarantine alone.
    """

    accepted: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as numbered lines, with file names relative to it."""
    text_df = with_file_metadata(
        spark.read.text(folder, recursiveFileLookup=True), folder
    )
    return number_lines(checkpoint(with_read_order(text_df)))


def with_file_metadata(text_df: DataFrame, folder: str) -> DataFrame:
    """Select ``file_name``, ``split_start`` and ``line_text`` from a batch or streaming text read of ``folder``."""
    prefix = Folder(text_df.sparkSession, folder).qualified_path().rstrip("/") + "/"
    path = decode_path(col("_metadata.file_path"))
    return text_df.select(
        substr(path, lit(len(prefix) + 1)).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def with_read_order(lines: DataFrame) -> DataFrame:
    """Add ``read_no``, which increments by one per line within a file split."""
    return lines.withColumn("read_no", monotonically_increasing_id())


def number_lines(lines: DataFrame) -> DataFrame:
    """Number lines within their files without shuffling them. ``lines`` must be cached or checkpointed."""
    split_keys = ["file_name", "split_start"]
    splits = lines.groupBy(*split_keys).agg(
        F.min("read_no").alias("first"), count("*").alias("size")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    ) - col("size")
    offsets = splits.select(
        *split_keys, (lines_before + 1 - col("first")).alias("shift")
    )
    joined = join_lookup(lines, offsets, split_keys, "read_no")
    return joined.select(
        "file_name", (col("read_no") + col("shift")).alias("line_no"), "line_text"
    )


def filter_by_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Keep only lines from files under the given top-level folder."""
    return lines.filter(col("file_name").startswith(f"{folder}/"))


def scan_lines(lines: DataFrame, layout: Layout) -> ScanResult:
    """Parse each file using its own header.

    Empty lines are skipped and short lines are padded with nulls. Lines with malformed quoting or too many
    fields are rejected, as are files whose header is unreadable or is missing a layout column.
    """
    positions = array(
        *(array_position("names", field.header).cast("int") for field in layout)
    )
    headers = file_headers(lines).select(
        "file_name", array_size("names").alias("width"), positions.alias("places")
    )
    result = _validate_lines(lines, headers)
    return ScanResult(_typed_rows(result.accepted, layout), result.rejected)


def split_lines(lines: DataFrame) -> ScanResult:
    """Like ``scan_lines`` without a layout: accepted lines have their header's ``names`` and quoted ``fields``."""
    no_positions = array().cast("array<int>")
    return _validate_lines(
        lines,
        file_headers(lines).withColumns(
            {"width": array_size("names"), "places": no_positions}
        ),
    )


def quarantine(rejected: DataFrame, folder: str) -> None:
    """Append rejected lines to a Parquet folder, skipping those already stored."""
    spark = rejected.sparkSession
    if Folder(spark, folder).exists():
        rejected = rejected.subtract(spark.read.schema(rejected.schema).parquet(folder))
    rejected.write.parquet(folder, mode="append")


def count_rejections(rejected: DataFrame) -> tuple[int, int]:
    """Log and return the number of individually rejected lines and of rejected files."""
    is_file_level = col("reason").isin(UNREADABLE_HEADER, MISSING_COLUMN)
    counts = rejected.agg(
        count_if(~is_file_level), count_distinct(when(is_file_level, col("file_name")))
    )
    line_count, file_count = counts.first()
    log.info("rejected %d lines and %d files", line_count, file_count)
    return line_count, file_count


def validate_files(lines: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Validate each file's header against its folder's layout and count its data lines by category.

    Lines are pre-aggregated by file and field count before the join with headers, so large files do not cause skew.
    """
    text = col("line_text")
    is_data = col("line_no") != 1
    width = when(text == "", 0).otherwise(array_size(split_fields(text)))
    line_counts = lines.groupBy("file_name", width.alias("width")).agg(
        count_if(is_data).alias("lines")
    )

    matches_layout = lit(False)
    for folder, layout in layouts.items():
        missing_columns = array_except(lit([field.header for field in layout]), "names")
        matches_layout |= col("file_name").startswith(f"{folder}/") & (
            array_size(missing_columns) == 0
        )
    header_checks = matches_layout.alias("header_ok"), array_size("names").alias(
        "header_fields"
    )
    headers = file_headers(lines).select("file_name", *header_checks)

    width = col("width")
    expected_width = col("header_fields")
    categories = {
        "empty_lines": width == 0,
        "broken_lines": width.isNull(),
        "short_lines": (width > 0) & (width < expected_width),
        "long_lines": width > expected_width,
        "good_lines": (width > 0) & (width == expected_width),
    }
    return (
        line_counts.join(headers, "file_name", "left")
        .fillna({"header_ok": False, "header_fields": 0})
        .groupBy("file_name", "header_ok", "header_fields")
        .agg(
            *(
                F.sum(when(cond, col("lines")).otherwise(0)).alias(name)
                for name, cond in categories.items()
            )
        )
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return each file's column names, types inferred from all accepted lines, and missing value counts.

    Cells are pre-aggregated by file, field count and column before the join with headers, so only
    aggregates are shuffled.
    """
    data_lines = lines.filter((col("line_no") != 1) & (col("line_text") != ""))
    split_df = data_lines.select(
        "file_name",
        optimization_barrier(split_fields(col("line_text"))).alias("fields"),
    )
    fields = split_df.select(
        "file_name", array_size("fields").alias("width"), posexplode("fields")
    )
    cells = fields.withColumn("cell", unquote(col("col"))).withColumn(
        "cell", marker_to_null(col("cell"))
    )
    summaries = cells.groupBy("file_name", "width", "pos").agg(
        count("*").alias("lines"),
        count("cell").alias("values"),
        F.max(type_rank(col("cell"))).alias("rank"),
    )

    headers = file_headers(lines)
    header_widths = headers.select(
        "file_name", array_size("names").alias("header_fields")
    )
    accepted = summaries.join(header_widths, "file_name").filter(
        col("width") <= col("header_fields")
    )
    column_stats = accepted.groupBy("file_name", "pos").agg(
        F.sum("lines").alias("lines"),
        F.sum("values").alias("values"),
        F.max("rank").alias("rank"),
    )

    # Every accepted line has a first column, so the maximum line count is the file's row count.
    columns = headers.select("file_name", posexplode("names")).join(
        column_stats, ["file_name", "pos"], "left"
    )
    columns = columns.fillna(0, ["lines", "values"])
    columns = columns.withColumn(
        "row_count", F.max("lines").over(Window.partitionBy("file_name"))
    )
    padding_rank = when(
        col("lines") < col("row_count"), type_rank(lit(None).cast("string"))
    )
    return columns.select(
        "file_name",
        (col("pos") + 1).alias("column_no"),
        col("col").alias("column_name"),
        type_of_rank(greatest("rank", padding_rank)).alias("inferred_type"),
        "row_count",
        (col("row_count") - col("values")).alias("missing_count"),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and column ``names`` from each file's first line. ``names`` is null if it is unreadable."""
    header_lines = lines.filter(col("line_no") == 1)
    return header_lines.select(
        "file_name", optimization_barrier(header_names(col("line_text"))).alias("names")
    )


def _validate_lines(lines: DataFrame, headers: DataFrame) -> ScanResult:
    filtered = lines.filter((col("line_text") != "") | (col("line_no") == 1))
    joined = join_lookup(filtered, headers, ["file_name"], "line_no")
    split_df = joined.withColumn(
        "fields", optimization_barrier(split_fields(col("line_text")))
    )
    validated = split_df.withColumn("reason", _rejection_reason())
    return ScanResult(
        accepted=validated.filter(isnull("reason") & (col("line_no") != 1)),
        rejected=validated.filter(isnotnull("reason")).select(
            "file_name", "line_no", "line_text", "reason"
        ),
    )


def _rejection_reason() -> Column:
    """Derive the reason from a line's ``fields`` and its header's ``width`` and column positions (``places``)."""
    return (
        when(isnull("width"), UNREADABLE_HEADER)
        .when(array_contains("places", 0), MISSING_COLUMN)
        .when(col("line_no") == 1, None)
        .when(isnull("fields"), BROKEN_QUOTING)
        .when(array_size("fields") > col("width"), TOO_MANY_FIELDS)
    )


def _typed_rows(accepted: DataFrame, layout: Layout) -> DataFrame:
    fields = (
        get("fields", col("places")[i] - 1).alias(field.name)
        for i, field in enumerate(layout)
    )
    cells = accepted.select("file_name", "line_no", *fields)
    for transform in unquote, marker_to_null:
        cells = cells.withColumns(
            {field.name: transform(col(field.name)) for field in layout}
        )
    return cells.withColumns({field.name: _typed(field) for field in layout})


def _typed(field: Field) -> Column:
    cell = col(field.name)
    if field.type == "date":
        return parse_date(cell, field.date_format)
    if field.type == "bigint":
        return parse_integer(cell)
    if field.type == "double":
        return parse_float(cell)
    return cell
