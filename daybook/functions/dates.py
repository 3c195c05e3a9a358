"""Strict date parsing, calendar buckets and date ranges. Nothing here depends on the session's time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    trunc,
    try_to_date,
    when,
)

ISO = "yyyy-MM-dd"
MONTH_FIRST = "M/d/yyyy"
DAY_FIRST = "d/M/yyyy"
MIXED = "mixed"

# Formats to try, in order, when a date's format is unknown.
KNOWN_FORMATS = (ISO, MONTH_FIRST, DAY_FIRST)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SLASH_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_TIME_SUFFIX_PATTERN = r"[ T]((?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)\z"


def parse_date(text: Column, date_format: str) -> Column:
    """Parse the full, untrimmed ``text`` as a date in ``date_format``. Return null if it is invalid.

    ``date_format`` is any Spark datetime pattern, or ``MIXED`` to use the first known format that matches
    each row. Known formats use a regex check and a cast, which is nearly twice as fast as the
    pattern parser. That parser also throws and catches an exception for every invalid date.
    """
    if date_format == MIXED:
        return coalesce(*(parse_date(text, fmt) for fmt in KNOWN_FORMATS))
    if date_format == ISO:
        return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    if date_format in (DAY_FIRST, MONTH_FIRST):
        first_part = substring_index(text, "/", 1)
        second_part = substring_index(substring_index(text, "/", 2), "/", -1)
        day, month = (
            (first_part, second_part)
            if date_format == DAY_FIRST
            else (second_part, first_part)
        )
        ymd_text = concat_ws("-", substring_index(text, "/", -1), month, day)
        return when(text.rlike(_SLASH_DATE_PATTERN), ymd_text.try_cast("date"))
    return try_to_date(text, date_format)


def detect_date_format(text: Column) -> Column:
    """Return the first known format that parses ``text`` as a valid date, or ``MIXED`` if none does."""
    format_matches = (
        when(parse_date(text, fmt).isNotNull(), fmt) for fmt in KNOWN_FORMATS
    )
    return coalesce(*format_matches, lit(MIXED))


def strip_time(text: Column) -> Column:
    """Remove a valid ``HH:mm`` or ``HH:mm:ss`` suffix and its space or ``T`` separator, if present."""
    return regexp_replace(text, _TIME_SUFFIX_PATTERN, "")


def time_of_day(text: Column) -> Column:
    """Extract the time that ``strip_time`` removes as ``HH:mm:ss``, defaulting to midnight."""
    time = regexp_extract(text, _TIME_SUFFIX_PATTERN, 1)
    return concat(time, substring(lit("00:00:00"), length(time) + 1, 8))


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def day_text(day: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return day.cast("string")


def month_label(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(day_text(day), "-", 2)


def timestamp_text(moment: Column) -> Column:
    """Format a date or a timestamp without time zone as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(moment.cast("timestamp_ntz").cast("string"), ".", 1)


def in_range(day: Column, start: date, end: date) -> Column:
    """Check whether ``start <= day < end``. Null dates never match."""
    return (day >= _date_literal(start)) & (day < _date_literal(end))


def in_year(day: Column, year: int) -> Column:
    """Check whether the date is in ``year``. Unlike ``year(day) = ...``, this allows Parquet predicate pushdown."""
    return in_period(day, f"{year:04d}")


def in_period(day: Column, prefix: str) -> Column:
    """Check whether the date, formatted as ``yyyy-MM-dd``, starts with ``prefix``.

    A prefix that specifies a full year, month or day is converted to a date range, which avoids
    formatting and can be pushed down to a Parquet scan.
    """
    try:
        start_date = date.fromisoformat(
            {4: f"{prefix}-01-01", 7: f"{prefix}-01", 10: prefix}[len(prefix)]
        )
    except (KeyError, ValueError):
        start_date = None
    if start_date is None or not start_date.isoformat().startswith(prefix):
        return day_text(day).startswith(prefix)
    end_date = {
        4: start_date.replace(month=12, day=31),
        7: start_date.replace(
            day=calendar.monthrange(start_date.year, start_date.month)[1]
        ),
        10: start_date,
    }[len(prefix)]
    return day.between(_date_literal(start_date), _date_literal(end_date))


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")
