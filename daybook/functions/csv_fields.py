"""Field parsing for single-line CSV records (RFC 4180).

Spark's ``from_csv`` silently repairs invalid quoting and needs the field count in advance, so it
cannot distinguish valid lines from malformed ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    concat,
    count,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from daybook.functions.numbers import is_number, is_plain_decimal

BYTE_ORDER_MARK = "\ufeff"

# Strings treated as null, in addition to the empty string.
MISSING_MARKERS = ("NA", "N/A", "NULL", "NaN", "None")

# MISSING_MARKERS plus the variants written by spreadsheets, databases and C libraries.
COMMON_MARKERS = (
    *MISSING_MARKERS,
    *("n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "null", "nan", "-NaN", "-nan"),
    *("1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# Column types, from the narrowest to the widest.
_TYPES = ("integer", "float", "text")

# Possessive quantifiers give linear-time matching and constant stack usage, regardless of line length.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?>{_QUOTED}|[^",]*+)'
_FIELD_WITH_STRAY_QUOTES = rf'(?>{_QUOTED}|(?!")[^,]*+)'

# Integers with up to this many characters are exactly representable as doubles.
_FLOAT_DIGITS = 15


def is_well_quoted(record: Column, stray_quotes: bool = False) -> Column:
    """Check that each field is fully quoted or contains no quotes.

    With ``stray_quotes``, an unquoted field may contain quotes as long as it does not start with one.
    """
    field_pattern = _FIELD_WITH_STRAY_QUOTES if stray_quotes else _FIELD
    return record.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z")


def split_fields_unchecked(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Assumes the quoting is valid."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_WITH_STRAY_QUOTES})")
    )
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is invalid."""
    return when(
        ~line.contains('"') | is_well_quoted(line), split_fields_unchecked(line)
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_fields``."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def marker_to_null(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return when(~text.isin("", *markers), text)


def header_names(line: Column) -> Column:
    """Parse column names from a header line. Return null if the line is empty or its quoting is invalid."""
    text = regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")
    return when(text != "", transform(split_fields(text), unquote))


def is_header(line: Column, names: Sequence[str]) -> Column:
    """Check whether ``header_names`` would return ``names``. This is cheap enough to run on every line."""

    def build_name_pattern(name: str) -> str:
        quoted = re.escape('"' + name.replace('"', '""') + '"')
        return (
            quoted if '"' in name or "," in name else f"(?:{quoted}|{re.escape(name)})"
        )

    pattern = rf"\A{BYTE_ORDER_MARK}?{','.join(map(build_name_pattern, names))}\z"
    return line.contains(max(names, key=len).replace('"', '""')) & line.rlike(pattern)


def type_rank(cell: Column) -> Column:
    """Return the ``_TYPES`` index of the cell's narrowest type. A null promotes an integer column to float."""
    integer_rank, float_rank, text_rank = range(len(_TYPES))
    return (
        when(~is_plain_decimal(cell), text_rank)
        .when(~cell.contains("."), integer_rank)
        .otherwise(float_rank)
    )


def type_of_rank(rank: Column) -> Column:
    """Return the type name for a ``type_rank`` value, defaulting to text for a column with no rows."""
    return coalesce(get(lit(list(_TYPES)), rank), lit("text"))


def infer_narrowest_type(cell: Column, gaps_as_floats: bool = False) -> Column:
    """Build an aggregate that infers the narrowest Spark type for all non-null cells, or string if there are none.

    With ``gaps_as_floats``, an integer column containing nulls is promoted to double unless that could lose precision.
    """
    is_float = ~bool_and(cell.rlike(r"\A[+-]?[0-9]{1,38}\z"))
    if gaps_as_floats:
        is_float |= bool_or(cell.isNull()) & (F.max(length(cell)) <= _FLOAT_DIGITS)
    return (
        when(~bool_and(is_number(cell)).eqNullSafe(True), "string")
        .when(is_float, "double")
        .when(
            count(cell)
            == count(when(cell.rlike(r"\A[+-]?[0-9]++\z"), cell.try_cast("bigint"))),
            "bigint",
        )
        .otherwise("decimal(38,0)")
    )


def deduplicate_column_names(
    headers: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Make column names unique. Empty names become ``Unnamed``; case-insensitive duplicates get a numeric suffix."""
    names = []
    used_names = {name.lower() for name in taken}
    for header in headers:
        name, suffix = header or "Unnamed", 0
        while name.lower() in used_names:
            suffix += 1
            name = f"{header or 'Unnamed'}_{suffix}"
        names.append(name)
        used_names.add(name.lower())
    return names
