"""Tests for reading and exporting well-formed CSV. All malformed lines are synthetic."""

import csv
import gzip
import itertools
import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from daybook.functions.dates import DAY_FIRST
from daybook.operators.dating import INFER, INFER_WITH_TIME
from daybook.operators.profiling import profile_columns
from daybook.sources import layouts
from daybook.sources.csv_files import (
    export_csv,
    read_csv,
    read_export,
    scan_csv,
    scan_csv_if_present,
    scan_untyped,
)
from daybook.sources.layouts import Field
from tests.comparing import collect_sorted_rows
from tests.test_plans import get_query_plan

NUMBERED_TEXT_FIELDS = (Field("N", "n", "bigint"), Field("Text", "text"))
SPECIAL_CHAR_TEXTS = [
    "".join(chars)
    for size in (1, 2, 3)
    for chars in itertools.product('a "\\,\n\r\0#', repeat=size)
]


def collect_in_order(df):
    return [row[1:] for row in collect_sorted_rows(df)]


def write_records(path: Path, records, line_terminator="\n") -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_terminator).writerows(
            [["N", "Text"], *records]
        )
    return str(path)


@pytest.fixture(params=["whole files", "split files"])
def any_file_size(request, configure):
    """Run a test once with one task per file and once with many input splits per file."""
    if request.param == "split files":
        configure("spark.sql.files.maxPartitionBytes", "700b")


@pytest.mark.parametrize("multiline", [True, False])
def test_resolves_columns_by_name_and_casts_types(
    spark, tmp_path, any_file_size, multiline
):
    path = tmp_path / "in + 100%.csv"
    path.write_bytes(
        '\ufeff"Count",Note,Incident_Type,System,Date\r\n'
        '3.9,x,"a,""b""", web ,1/2/2023\r\n'
        "\r\n"
        'many,x,N/A,"",31/2/2023\r\n'
        "9007199254740993\r\n"
        "1e2,x,t,s,2/2/2023,surplus\r\n".encode()
    )
    layout = layouts.with_date_parsing(layouts.INCIDENTS, "day", DAY_FIRST)

    assert collect_in_order(
        read_csv(spark, str(path), layout, multiline=multiline)
    ) == [
        (date(2023, 2, 1), " web ", 'a,"b"', 3),
        (None, None, None, None),
        (None, None, None, 9007199254740993),
        (date(2023, 2, 2), "s", "t", 100),
    ]


def test_preserves_embedded_newlines_and_quotes(spark, tmp_path, any_file_size):
    records = list(enumerate([*SPECIAL_CHAR_TEXTS, "long\n" * 500]))
    for part in range(3):
        write_records(
            tmp_path / f"part{part}.csv", records[part * 300 : (part + 1) * 300]
        )

    assert (
        collect_in_order(read_csv(spark, str(tmp_path), NUMBERED_TEXT_FIELDS))
        == records
    )


def test_row_ids_follow_file_and_line_order_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1k")
    numbers = iter(range(10**6))
    for name, num_rows in {"a": 3, "b": 2000, "c": 0, "d": 500}.items():
        write_records(
            tmp_path / f"{name}.csv", [(next(numbers), "x") for _ in range(num_rows)]
        )

    df = scan_csv(spark, str(tmp_path), NUMBERED_TEXT_FIELDS, multiline=False)

    assert df.rdd.getNumPartitions() > 10
    assert [n for n, _ in collect_in_order(df)] == list(range(2503))
    indexed_df = read_csv(spark, str(tmp_path), NUMBERED_TEXT_FIELDS, multiline=False)
    assert collect_sorted_rows(indexed_df, "row_id", "n") == [
        (n, n) for n in range(2503)
    ]


def test_row_ids_are_stable_when_parallelism_changes(spark, tmp_path, configure):
    for name in "abc":
        write_records(tmp_path / f"{name}.csv", [(1, name), (2, name)])
    df = read_csv(spark, str(tmp_path), NUMBERED_TEXT_FIELDS)
    expected = collect_sorted_rows(df, "row_id", "text")

    configure("spark.sql.files.minPartitionNum", 1)
    assert collect_sorted_rows(df, "row_id", "text") == expected


def test_reads_gzip_compressed_file(spark, tmp_path, any_file_size):
    records = [(n, f"{n}\n" * (n % 4) or "x") for n in range(500)]
    gzip_path = tmp_path / "packed.csv.gz"
    gzip_path.write_bytes(
        gzip.compress(Path(write_records(tmp_path / "plain.csv", records)).read_bytes())
    )
    assert (
        collect_in_order(read_csv(spark, str(gzip_path), NUMBERED_TEXT_FIELDS))
        == records
    )


def test_single_line_records_are_not_shuffled(spark, tmp_path, any_file_size):
    path = write_records(tmp_path / "a.csv", [(n, 'say "hi"') for n in range(500)])
    assert "- Exchange" not in get_query_plan(
        scan_csv(spark, path, NUMBERED_TEXT_FIELDS)
    )


@pytest.mark.parametrize(
    "damage",
    [{500: '5" pipe'}, {500: '"torn'}, {500: '5" pipe', 700: '7" pipe'}, {500: '"a"b'}],
    ids=str,
)
def test_misplaced_or_unclosed_quote_raises_with_line_number(
    spark, tmp_path, any_file_size, damage
):
    path = tmp_path / "pipes.csv"
    path.write_text(
        "N,Text\n" + "".join(f"{n},{damage.get(n, 'valve')}\n" for n in range(1000))
    )

    with pytest.raises(
        ValueError, match="pipes.csv has a quote in line 502 .* has no partner"
    ):
        scan_csv(spark, str(path), NUMBERED_TEXT_FIELDS)


def test_single_line_mode_keeps_stray_quotes_and_rejects_unclosed_quotes(
    spark, tmp_path, any_file_size
):
    path = tmp_path / "pipes.csv"
    path.write_text('N,Text\n1,5" pipe\n2,valve\n3,7" pipe\n')
    df = read_csv(spark, str(path), NUMBERED_TEXT_FIELDS, multiline=False)
    assert collect_in_order(df) == [(1, '5" pipe'), (2, "valve"), (3, '7" pipe')]

    path.write_text('N,Text\n1,"torn\n2,valve\n')
    with pytest.raises(ValueError, match="line 2"):
        scan_csv(spark, str(path), NUMBERED_TEXT_FIELDS, multiline=False)


@pytest.mark.parametrize(
    ("setting", "value"), [("maxPartitionBytes", "700b"), ("minPartitionNum", 1)]
)
def test_raises_when_splits_change_between_passes(
    spark, tmp_path, configure, setting, value
):
    configure("spark.sql.files.minPartitionNum", 8)
    for name in "ab":
        write_records(tmp_path / name, [(n, "x") for n in range(500)])
    df = scan_csv(spark, str(tmp_path), NUMBERED_TEXT_FIELDS)
    configure(f"spark.sql.files.{setting}", value)
    with pytest.raises(Exception, match="changed while it was read"):
        df.count()


def test_skips_empty_lines_before_header(spark, tmp_path, any_file_size):
    (tmp_path / "a.csv").write_text("N,Text\n1,x")
    (tmp_path / "b.csv").write_text("\n" * 800 + "N,Text\n2,y\n")
    assert collect_in_order(read_csv(spark, str(tmp_path), NUMBERED_TEXT_FIELDS)) == [
        (1, "x"),
        (2, "y"),
    ]
    assert collect_in_order(
        read_csv(spark, str(tmp_path / "b.csv"), NUMBERED_TEXT_FIELDS)
    ) == [(2, "y")]


def test_rejects_files_with_mismatched_headers(spark, tmp_path, any_file_size):
    (tmp_path / "a.csv").write_text("N,Text\n1,x\n")
    (tmp_path / "b.csv").write_text("Text,N\ny,2\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), NUMBERED_TEXT_FIELDS).collect()


def test_headers_allow_special_characters_and_per_file_quoting(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a.b (c),"x,""y""",\\E é\n1,2,3\n')
    (tmp_path / "b.csv").write_text('"a.b (c)","x,""y""","\\E é"\n4,5,6\n')
    df = scan_untyped(spark, str(tmp_path))
    assert (df.columns, collect_sorted_rows(df)) == (
        ["a.b (c)", 'x,"y"', "\\E é"],
        [(1, 2, 3), (4, 5, 6)],
    )


def test_missing_column_raises_with_column_name(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns .*System"):
        read_csv(spark, write_records(tmp_path / "a.csv", []), layouts.INCIDENTS)


def test_types_are_inferred_from_all_values(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text(
        "whole,gappy,unit.price,mixed\n" + "1,2,3,4\n" * 2000 + "-5,NA,0.5,four\n"
    )

    df = read_csv(spark, str(path))

    assert df.dtypes[1:] == [
        ("whole", "bigint"),
        ("gappy", "double"),
        ("unit.price", "double"),
        ("mixed", "string"),
    ]
    assert collect_in_order(df)[-1] == (-5, None, 0.5, "four")


def test_untyped_scan_preserves_all_columns_and_numeric_precision(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text(
        "row_id,big,gappy,a,A,\n7,12345678901234567890,9007199254740993,null,x,1\n8,1,n/a,1.0E7,y,2\n"
    )

    df = scan_untyped(spark, str(path))

    assert df.columns == ["row_id", "big", "gappy", "a", "A_1", "Unnamed"]
    assert collect_sorted_rows(df) == [
        (7, 12345678901234567890, 2**53 + 1, None, "x", 1),
        (8, 1, None, 1e7, "y", 2),
    ]
    assert collect_sorted_rows(
        profile_columns(df).filter("column_name = 'big'"),
        "column_type",
        "missing_count",
    ) == [("integer", 0)]


def test_export_round_trip_preserves_types_without_schema(spark, frame, tmp_path):
    df = frame(
        "row_id bigint, text string, number double",
        (1, "a", 1e7),
        (-(2**63), "b", 5e-324),
    )
    export_csv(df, str(tmp_path / "out"))
    reloaded_df = scan_untyped(spark, str(tmp_path / "out"))
    assert (reloaded_df.dtypes, collect_sorted_rows(reloaded_df)) == (
        df.dtypes,
        collect_sorted_rows(df),
    )


def test_inferring_dates_with_time_is_opt_in(spark, tmp_path):
    path = write_records(
        tmp_path / "a.csv",
        [(1, "2023-05-04 08:15:00"), (2, "2023-05-05"), (3, "2023-05-06 25:00")],
    )
    layout = [
        Field("Text", "strict", "date", INFER),
        Field("Text", "day", "date", INFER_WITH_TIME),
    ]
    dates = collect_in_order(read_csv(spark, path, layout))
    assert dates == [(None, date(2023, 5, 4)), (date(2023, 5, 5),) * 2, (None, None)]


def test_custom_null_markers_override_defaults(spark, tmp_path):
    path = write_records(tmp_path / "a.csv", [(1, "NA"), (2, "-")])
    assert collect_in_order(
        read_csv(spark, path, NUMBERED_TEXT_FIELDS, markers=["-"])
    ) == [(1, "NA"), (2, None)]


def test_infers_date_format_on_read(spark, tmp_path):
    path = write_records(
        tmp_path / "a.csv", [(1, ""), (2, "25/04/2024"), (3, "03/04/2024")]
    )
    dates = collect_in_order(
        read_csv(spark, path, [Field("Text", "day", "date", INFER)])
    )
    assert dates == [(None,), (date(2024, 4, 25),), (date(2024, 4, 3),)]


def test_optional_scan_returns_no_rows_for_missing_or_empty_input(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    header_only_df = read_csv(
        spark, write_records(tmp_path / "header.csv", []), NUMBERED_TEXT_FIELDS
    )

    for name, expected in {
        "absent.csv": False,
        "absent*.csv": False,
        "empty.csv": True,
        "header.csv": True,
    }.items():
        df, exists = scan_csv_if_present(
            spark, str(tmp_path / name), NUMBERED_TEXT_FIELDS
        )
        assert (exists, df.count(), df.dtypes) == (expected, 0, header_only_df.dtypes)
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent.csv"), NUMBERED_TEXT_FIELDS)


def test_export_round_trips_through_spark_and_stdlib_csv(
    spark, frame, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2k")
    texts = [*SPECIAL_CHAR_TEXTS, "NA", "\ufeff", "é\u2028", "x" * 100_000]
    numbers = itertools.cycle([0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e21, 2e-3])
    records = [
        (text, n, number) for n, (text, number) in enumerate(zip(texts, numbers))
    ]
    df = frame("text string, n bigint, number double", *records).repartition(5)

    export_csv(df, str(tmp_path / "out"))

    assert collect_sorted_rows(
        read_export(spark, str(tmp_path / "out"), df.schema)
    ) == sorted(records)
    parsed = []
    for part_file in (tmp_path / "out").glob("part-*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == df.columns
        parsed += [(text, int(n), float(number)) for text, n, number in rows]
    assert sorted(parsed) == sorted(records)


def test_missing_values_are_exported_as_empty_fields(frame, tmp_path):
    df = frame(
        "n int, text string, number double", (1, "", math.nan), (2, None, -math.inf)
    ).coalesce(1)
    export_csv(df, str(tmp_path / "out"))
    assert (
        next((tmp_path / "out").glob("part-*.csv")).read_text()
        == "n,text,number\n1,,\n2,,\n"
    )


def test_export_overwrites_previous_export(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    export_csv(spark.range(100).repartition(4), output_dir)
    export_csv(spark.range(2).select(col("id") + 7).toDF("id"), output_dir)
    assert collect_sorted_rows(read_export(spark, output_dir, "id bigint")) == [
        (7,),
        (8,),
    ]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for target in tmp_path, tmp_path / "notes.txt":
        with pytest.raises(FileExistsError):
            export_csv(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"
