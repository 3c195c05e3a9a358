"""Test column functions against Python's built-in arithmetic, date and Unicode handling."""

import csv
import io
import math
import re
import sys
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from daybook.functions import csv_fields, dates, numbers, text, vectors
from daybook.plans.reporting import create_metrics_df

# Each Hypothesis example is a full column of values, so a few examples give enough coverage.
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def apply_column_function(spark, data_type, function, values):
    df = create_metrics_df(spark, f"n int, value {data_type}", enumerate(values))
    return [row[0] for row in df.orderBy("n").select(function(col("value"))).collect()]


def date_or_none(year, month, day):
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def test_parse_date_validates_day_first_and_month_first_dates(spark):
    parts = ["0", "00", "1", "02", "4", "12", "13", "29", "30", "31", "32"]
    cases = [
        (a, b, year)
        for a in parts
        for b in parts
        for year in ("0000", "0001", "1900", "2000", "2011", "2024")
    ]
    date_strings = ["/".join(case) for case in cases]

    assert apply_column_function(
        spark, "string", lambda c: dates.parse_date(c, dates.DAY_FIRST), date_strings
    ) == [date_or_none(year, b, a) for a, b, year in cases]
    assert apply_column_function(
        spark, "string", lambda c: dates.parse_date(c, dates.MONTH_FIRST), date_strings
    ) == [date_or_none(year, a, b) for a, b, year in cases]


@pytest.mark.parametrize("date_format", [*dates.KNOWN_FORMATS, dates.MIXED])
def test_parse_date_returns_null_for_padded_or_malformed_input(spark, date_format):
    values = [" 1/2/2023", "1/2/2023\n", "1/2/23", "١/٢/٢٠٢٣", "2023", "", None]
    values += ["2023-1-2", "2023-01-02 ", "2023-01-02T0"]
    assert apply_column_function(
        spark, "string", lambda c: dates.parse_date(c, date_format), values
    ) == [None] * len(values)


def test_parse_date_accepts_custom_spark_pattern(spark):
    parsed = apply_column_function(
        spark,
        "string",
        lambda c: dates.parse_date(c, "dd.MM.yyyy"),
        ["01.02.2023", "31.02.2023"],
    )
    assert parsed == [date(2023, 2, 1), None]


def test_date_formatting_is_time_zone_independent(spark):
    days = [date(2011, 12, 30), date(1, 1, 1), None]
    assert apply_column_function(spark, "date", dates.day_text, days) == [
        "2011-12-30",
        "0001-01-01",
        None,
    ]
    assert apply_column_function(spark, "date", dates.month_label, days) == [
        "2011-12",
        "0001-01",
        None,
    ]
    assert apply_column_function(spark, "date", dates.timestamp_text, days) == [
        "2011-12-30 00:00:00",
        "0001-01-01 00:00:00",
        None,
    ]


@pytest.mark.parametrize(
    "prefix",
    [
        "2024",
        "2024-02",
        "2024-02-29",
        "202",
        "2024-0",
        "2024-13",
        "2024-W09-4",
        "9999",
        "",
        "soon",
    ],
)
def test_in_period_matches_iso_date_prefix(spark, prefix):
    days = [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(2024, 12, 31),
        date.max,
    ]
    actual = apply_column_function(
        spark, "date", lambda c: dates.in_period(c, prefix), days
    )
    assert actual == [day.isoformat().startswith(prefix) for day in days]


def test_in_range_excludes_end_date(spark):
    days = [date(2024, 12, 31), date(2025, 1, 1), date(2025, 2, 1), None]
    actual = apply_column_function(
        spark,
        "date",
        lambda c: dates.in_range(c, date(2025, 1, 1), date(2025, 2, 1)),
        days,
    )
    assert actual == [False, True, False, None]


def test_whitespace_matches_unicode_definition():
    # str.isspace() also accepts four control characters that Unicode does not define as whitespace.
    whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    } - set("\x1c\x1d\x1e\x1f")
    assert set(text.WHITE_SPACE) == whitespace


@few_examples
@given(
    st.lists(
        st.text(text.WHITE_SPACE + "aZßéŉ\x1f\u200b异", max_size=6),
        min_size=200,
        max_size=200,
    )
)
def test_normalize_trims_and_uppercases(spark, values):
    assert apply_column_function(spark, "string", text.normalize, values) == [
        value.strip(text.WHITE_SPACE).upper() for value in values
    ]


@few_examples
@given(st.lists(st.floats(), min_size=200, max_size=200))
def test_floats_are_truncated_toward_zero(spark, generated_values):
    values = [*generated_values, 2.7, -2.7, 2.0**63, -(2.0**63), math.nan, -math.inf]
    truncated = [int(value) if math.isfinite(value) else None for value in values]
    finite = [value for value in values if math.isfinite(value)]

    assert apply_column_function(spark, "double", numbers.truncate, finite) == [
        int(value) for value in finite
    ]
    assert apply_column_function(spark, "double", numbers.to_integer, values) == [
        value if value is not None and -(2**63) <= value < 2**63 else None
        for value in truncated
    ]


def test_numeric_parsing_accepts_only_plain_decimals(spark):
    values = [
        "007",
        "-0.9",
        "9223372036854775807.9",
        "9223372036854775808",
        "1.",
        ".5",
        "+1",
        "1e3",
        " 1",
        "1\n",
        "١",
    ]
    assert (
        apply_column_function(spark, "string", numbers.parse_integer, values)
        == [7, 0, 2**63 - 1] + [None] * 8
    )
    assert (
        apply_column_function(spark, "string", numbers.parse_float, values)
        == [7.0, -0.9, 2.0**63, 2.0**63] + [None] * 7
    )


@few_examples
@given(st.lists(st.text('a", ', min_size=1, max_size=9), min_size=300, max_size=300))
def test_split_fields_matches_python_csv_and_returns_null_for_malformed_lines(
    spark, lines
):
    def parse_line(line):
        well_formed = re.fullmatch(r'(,("([^"]|"")*"|[^",]*))+', "," + line)
        return next(csv.reader(io.StringIO(line))) if well_formed else None

    actual = apply_column_function(
        spark,
        "string",
        lambda c: transform(csv_fields.split_fields(c), csv_fields.unquote),
        lines,
    )
    assert actual == [parse_line(line) for line in lines]


def test_only_complete_vectors_are_scored(spark):
    features = [
        [1.0, 2.0],
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    assert (
        apply_column_function(
            spark, "array<float>", lambda c: vectors.is_complete(c, 2), features
        )
        == [True] + [False] * 7
    )
    assert (
        apply_column_function(
            spark,
            "array<float>",
            lambda c: vectors.linear_score(c, [3, 0.5], -1),
            features,
        )
        == [3.0] + [None] * 7
    )


def test_activations_propagate_nulls_and_saturate(spark):
    values = [-1000.0, 0.0, 0.5, 1000.0, None]
    assert apply_column_function(spark, "double", vectors.relu, values) == [
        0.0,
        0.0,
        0.5,
        1000.0,
        None,
    ]
    assert apply_column_function(spark, "double", vectors.sigmoid, values) == [
        0.0,
        0.5,
        pytest.approx(0.6224593312),
        1.0,
        None,
    ]
    assert apply_column_function(spark, "double", vectors.binarize, values) == [
        0.0,
        0.0,
        0.0,
        1.0,
        None,
    ]
