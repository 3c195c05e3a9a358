"""Read CSV files with headers into typed, ordered rows, and write them losslessly.

Reads are all-or-nothing: every file must be correctly quoted and share the same header. For folders whose files
may be malformed or have different headers, use ``csv_lines``, which rejects individual lines.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, coalesce, col, get, lit, size
from pyspark.sql.types import StructType

from daybook.folders import Folder
from daybook.functions.csv_fields import (
    COMMON_MARKERS,
    split_fields_unchecked,
    infer_narrowest_type,
    marker_to_null,
    deduplicate_column_names,
    unquote,
)
from daybook.functions.evaluation import optimization_barrier
from daybook.functions.numbers import parse_integer, to_integer
from daybook.operators.cleaning import value_or_null
from daybook.operators.dating import with_parsed_date
from daybook.scratch import stage
from daybook.sources.csv_splits import read_header, read_records
from daybook.sources.layouts import Field, Layout

log = logging.getLogger(__name__)

# RFC 4180 escapes quotes by doubling them, whereas Spark defaults to a backslash.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_ENTRY = re.compile(r"part-.*\.csv|_SUCCESS|_temporary|\..*\.crc")


def read_csv(
    spark: SparkSession, path: str, layout: Layout | None = None, **options
) -> DataFrame:
    """Parse the files once with ``scan_csv`` and stage the result for reuse."""
    return stage(scan_csv(spark, path, layout, **options))


def scan_csv(
    spark: SparkSession,
    path: str,
    layout: Layout | None = None,
    *,
    markers: Sequence[str] = COMMON_MARKERS,
    multiline: bool = True,
) -> DataFrame:
    """Read a file, folder or glob, prepending a ``row_id`` column that increases by file name and line.

    Columns are matched by header name, in any order. Empty cells, null ``markers`` and values that do not match the
    type in ``layout`` become null. Without a layout, all columns are read and each type is inferred from all values.
    If a source column is named ``row_id``, it keeps that name and the generated column is renamed.

    Quoted fields may contain line breaks. A misplaced or unclosed quote makes record boundaries ambiguous, so it
    raises ``ValueError`` with the file and line. With ``multiline=False``, every line is a
    record, and a quote inside an unquoted field is treated as a literal.

    Every action on the result parses the files again.
    """
    header = read_header(spark, path)
    if not header:
        return empty_dataframe(spark, layout or ())
    missing_columns = [
        field.header for field in layout or () if field.header not in header
    ]
    if missing_columns:
        raise ValueError(
            f"{path} lacks the columns {missing_columns}; its header is {header}"
        )

    records, cells = _split_fields(
        read_records(spark, path, header, multiline), len(header), markers
    )
    if layout is None:
        types = records.agg(
            *(infer_narrowest_type(cell, gaps_as_floats=True) for cell in cells)
        ).first()
        *names, row_id_name = deduplicate_column_names([*header, "row_id"])
        return records.select(
            "row_id", *(cell.cast(dtype) for cell, dtype in zip(cells, types))
        ).toDF(row_id_name, *names)
    typed_columns = (
        _typed(cells[header.index(field.header)], field).alias(field.name)
        for field in layout
    )
    df = records.select("row_id", *typed_columns)
    for field in layout:
        if field.type == "date":
            df = with_parsed_date(df, field.name, field.name, field.date_format)
    return df


def scan_untyped(spark: SparkSession, path: str, **options) -> DataFrame:
    """Run ``scan_csv`` without a layout and drop the generated row ID column."""
    df = scan_csv(spark, path, **options)
    return df.drop(df.columns[0])


def scan_csv_if_present(
    spark: SparkSession, path: str, layout: Layout, **options
) -> tuple[DataFrame, bool]:
    """Return the ``scan_csv`` result and whether the path exists. A missing path is logged and yields no rows."""
    try:
        return scan_csv(spark, path, layout, **options), True
    except FileNotFoundError:
        log.warning("%s does not exist; treating it as empty", path)
        return empty_dataframe(spark, layout), False


def empty_dataframe(spark: SparkSession, layout: Layout) -> DataFrame:
    """Return an empty DataFrame with the schema that ``scan_csv`` produces for ``layout``."""
    columns = (lit(None).cast(field.type).alias(field.name) for field in layout)
    return spark.range(0).select(col("id").alias("row_id"), *columns)


def export_csv(df: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files, each with a header, overwriting any previous export.

    Missing values become empty fields; all other values are preserved exactly. For a sorted DataFrame, file names
    follow the sort order. Raises if the folder contains anything but an export, since overwriting would delete it.
    """
    unexpected = [
        name
        for name in Folder(df.sparkSession, folder).entries()
        if not _EXPORT_ENTRY.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(f"{folder} is not a CSV export: it holds {unexpected[0]}")
    output_df = df.select(*(value_or_null(df, name).alias(name) for name in df.columns))
    output_df.write.options(**_WRITE_OPTIONS).csv(folder, mode="overwrite")


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``export_csv``. Only empty fields become null, and malformed records raise an error."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if read_header(spark, folder) not in ([], schema.names):
        raise ValueError(f"the header of {folder} is not {schema.names}")
    records, cells = _split_fields(
        read_records(spark, folder, schema.names), len(schema), markers=()
    )
    width_check = assert_true(
        col("width") == len(schema),
        f"a record of {folder} has too many or too few fields",
    )
    typed_columns = (
        cell.cast(field.dataType).alias(field.name)
        for cell, field in zip(cells, schema)
    )
    return records.filter(width_check.isNull()).select(*typed_columns)


def _split_fields(
    records: DataFrame, num_fields: int, markers: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Split records into ``num_fields`` string columns and return the DataFrame and the column expressions."""
    names = [f"cell{index}" for index in range(num_fields)]
    split_df = records.select(
        "row_id",
        optimization_barrier(split_fields_unchecked(col("text"))).alias("fields"),
    )
    fields = (get("fields", index).alias(name) for index, name in enumerate(names))
    cells = split_df.select("row_id", size("fields").alias("width"), *fields)
    cells = cells.withColumns({name: unquote(col(name)) for name in names})
    return cells, [marker_to_null(col(name), markers) for name in names]


def _typed(cell: Column, field: Field) -> Column:
    if field.type == "bigint":
        return coalesce(parse_integer(cell), to_integer(cell.try_cast("double")))
    return cell.try_cast("double") if field.type == "double" else cell
