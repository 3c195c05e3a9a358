"""Split CSV files into records in parallel, even when quoted fields contain line breaks.

A task that starts mid-file cannot know whether it is inside a quoted field. Quotes come in pairs, however, so a line
starts inside quotes if and only if it follows an odd number of "odd lines" (lines with an odd quote count). The first
pass counts odd lines per file split and validates every line under both parities. A cumulative sum over those
summaries determines the actual parity and rejects malformed input before any row is used. The second pass reads the
records and shuffles only the multiline ones. Neither result depends on file size or cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    format_string,
    get,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    raise_error,
    replace,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from daybook.folders import Folder
from daybook.functions.csv_fields import header_names, is_header, is_well_quoted
from daybook.functions.text import decode_path
from daybook.operators.joins import join_lookup
from daybook.scratch import stage_with_metrics

_SPLIT_COLUMNS = ["file", "start", "length"]
_SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"
_SUMMARY_BYTES = 64


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of an arbitrary file in ``path``, or an empty list if all files are empty."""
    if not Folder(spark, path).matches_anything():
        raise FileNotFoundError(f"{path} does not exist")
    lines = (
        spark.read.text(path)
        .filter("value <> ''")
        .select("value", "_metadata.file_block_start")
    )
    names = header_names(col("value"))
    row = lines.filter("file_block_start = 0").select(names).first()
    if not row:
        row = (
            lines.withColumn("position", _partition_row_index())
            .orderBy("file_block_start", "position")
            .select(names)
            .first()
        )
    if row and row[0] is None:
        raise ValueError(f"the header of {path} has broken quoting")
    return row[0] if row else []


def read_records(
    spark: SparkSession, path: str, header: list[str], multiline: bool = True
) -> DataFrame:
    """Return ``row_id`` and ``text`` for each data record. Every file must start with ``header``.

    ``row_id`` numbers the non-header lines by file name and position. Both passes must use the same file splits, so
    if the session does not set a minimum partition count, it is pinned to the current default parallelism.
    """
    if spark.conf.get(_SPLIT_COUNT_SETTING, None) is None:
        spark.conf.set(_SPLIT_COUNT_SETTING, spark.sparkContext.defaultParallelism)
    lines = _read_split_lines(spark, path, multiline)

    splits, metrics = stage_with_metrics(
        _placed(_summarize_splits(lines, header, multiline)),
        fault=F.min("fault"),
        odd_lines=F.sum("odd_lines"),
        size=F.sum(octet_length("file") + _SUMMARY_BYTES),
    )
    if error := metrics["fault"]:
        raise ValueError(f"{error.name} {error.description}")

    offsets = splits.select(
        *_SPLIT_COLUMNS,
        struct("position", "lines", "id_shift", "odd_shift", "header_id").alias(
            "split"
        ),
    )
    is_in_range = (col("position") - col("split.position")).between(
        0, col("split.lines") - 1
    )
    input_changed_error = raise_error(
        f"{path} or the size of its splits changed while it was read"
    )
    split = when(is_in_range, col("split")).otherwise(input_changed_error)
    numbered_lines = join_lookup(
        lines, offsets, _SPLIT_COLUMNS, "position", metrics["size"] or 0
    ).withColumns(
        {
            "row_id": col("position") + split.id_shift,
            "odd_before": col("odd_before") + split.odd_shift,
        }
    )
    is_fragment = col("is_odd") | (col("odd_before") % 2 == 1)
    is_skipped = (
        col("row_id").eqNullSafe(split.header_id) | is_fragment | (col("text") == "")
    )
    records = numbered_lines.filter(~is_skipped).select("row_id", "text")
    if not metrics["odd_lines"]:
        return records
    # The n-th pair of odd lines opens and closes the n-th multiline record.
    multiline_groups = numbered_lines.filter(is_fragment).groupBy(
        shiftright("odd_before", 1).alias("span")
    )
    text = array_join(
        sort_array(collect_list(struct("row_id", "value")))["value"], "\n"
    )
    return records.union(
        multiline_groups.agg(F.min("row_id"), _strip_carriage_return(text)).drop("span")
    )


def _read_split_lines(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read each line with its file split, plus its ``position`` and preceding odd-line count within its partition."""
    metadata_columns = (
        f"_metadata.file_{field}" for field in ("path", "block_start", "block_length")
    )
    lines = (
        spark.read.text(path, lineSep="\n")
        .select(*metadata_columns, "value")
        .toDF(*_SPLIT_COLUMNS, "value")
    )
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    lines = lines.withColumns(
        {
            "position": _partition_row_index(),
            "is_odd": lit(multiline) & (quote_count % 2 == 1),
        }
    )
    # A counter in a conditional branch only advances for rows in that branch, giving a running count without a shuffle.
    odd_before = when(col("is_odd"), _partition_row_index()).otherwise(
        col("position") - _partition_row_index()
    )
    return lines.withColumns(
        {"odd_before": odd_before, "text": _strip_carriage_return(col("value"))}
    )


def _summarize_splits(
    lines: DataFrame, header: list[str], multiline: bool
) -> DataFrame:
    """Compute each split's line counts and its first non-empty, header and (per parity) malformed line."""
    text, is_odd = col("text"), col("is_odd")

    def first_position(condition: Column) -> Column:
        return F.min(when(condition, col("position")))

    def is_malformed(starts_quoted: Column) -> Column:
        """Check for invalid quoting after adding the enclosing quotes that a multiline fragment lacks."""
        opening, closing = (
            when(quoted, '"').otherwise("")
            for quoted in (starts_quoted, starts_quoted != is_odd)
        )
        return text.contains('"') & ~is_well_quoted(
            concat(opening, text, closing), stray_quotes=not multiline
        )

    return lines.groupBy(*_SPLIT_COLUMNS).agg(
        count("*").alias("lines"),
        count_if(is_odd).alias("odd_lines"),
        F.min("position").alias("position"),
        F.min("odd_before").alias("odd_before"),
        first_position(text != "").alias("first_filled"),
        first_position(is_header(text, header)).alias("first_header"),
        F.max(when(is_odd, col("position"))).alias("last_odd"),
        array(
            *(
                first_position(is_malformed(col("odd_before") % 2 != parity))
                for parity in (0, 1)
            )
        ).alias("first_broken"),
    )


def _placed(summaries: DataFrame) -> DataFrame:
    """Add offsets that convert partition-local counts to global ones, and each split's first error (``fault``)."""

    def sum_preceding(value: Column, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy("name", "start")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    def build_error(line_no: Column, template: str) -> Column:
        return struct(
            "name",
            line_no.alias("line"),
            format_string(template, line_no).alias("description"),
        )

    # One row per split fits in a single partition, which avoids a shuffle.
    splits = summaries.coalesce(1).withColumns(
        {"name": decode_path(col("file")), "all": spark_partition_id()}
    )
    line_count = col("lines")
    position = col("position")
    file_window = Window.partitionBy("name")
    header_count = (col("start") == 0).cast("int")
    with_offsets = splits.withColumns(
        {
            "id_shift": sum_preceding(line_count - header_count, "all")
            - header_count
            - position,
            "odd_shift": sum_preceding(col("odd_lines"), "all") - col("odd_before"),
            "line_shift": sum_preceding(line_count, "name") + 1 - position,
        }
    )
    first_line = F.min(col("first_filled") + col("line_shift")).over(file_window)
    header_line = F.min(col("first_header") + col("line_shift")).over(file_window)
    unclosed_line = when(
        F.sum("odd_lines").over(file_window) % 2 == 1,
        F.max(col("last_odd") + col("line_shift")).over(file_window),
    )
    malformed_line = least(
        get("first_broken", pmod("odd_shift", lit(2)).cast("int")) + col("line_shift"),
        unclosed_line,
    )
    error = when(
        ~first_line.eqNullSafe(header_line),
        build_error(first_line, "has another header in line %d"),
    ).when(
        malformed_line.isNotNull(),
        build_error(
            malformed_line,
            "has a quote in line %d that is out of place or has no partner",
        ),
    )
    header_id = header_line - col("line_shift") + col("id_shift")
    return with_offsets.withColumns({"fault": error, "header_id": header_id})


def _partition_row_index() -> Column:
    """Return the zero-based row index within a partition. Spark stores the partition ID above the low 33 bits."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
