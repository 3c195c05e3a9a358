"""Tests for validating and reading malformed CSV files. All malformed lines are synthetic."""

import pytest

from daybook.operators import joins
from daybook.plans.deliveries.queries import SCANNED_INCIDENTS_SQL, csv_scan_incidents
from daybook.sources import csv_lines, layouts
from tests.comparing import assert_matches_sql, collect_sorted_rows

FILES = {
    "incidents/a.csv": [
        "\ufeffSystem,Date,Incident_Type,Count",
        'web,1/2/2023,"a, ""b""",2.9',
        "",
        'web,"1/2/2023,x,1',
        "web,1/2/2023,x,1,surplus",
        "NA",
    ],
    "incidents/renamed.csv": ["Day,System,Incident_Type,Count", "1/2/2023,web,x,1"],
    "incidents/torn.csv": ['"Date,System', "1/2/2023,web"],
}


@pytest.fixture
def lines(frame):
    rows = [
        (name, n, text)
        for name, file_lines in FILES.items()
        for n, text in enumerate(file_lines, start=1)
    ]
    return frame("file_name string, line_no bigint, line_text string", *rows)


def test_lines_are_accepted_skipped_or_rejected_with_reason(lines):
    scan = csv_lines.scan_lines(lines, layouts.INCIDENTS)

    assert collect_sorted_rows(scan.accepted) == [
        ("incidents/a.csv", 2, "1/2/2023", "web", 'a, "b"', 2),
        ("incidents/a.csv", 6, None, None, None, None),
    ]
    assert collect_sorted_rows(scan.rejected, "file_name", "line_no", "reason") == [
        ("incidents/a.csv", 4, "broken_quoting"),
        ("incidents/a.csv", 5, "too_many_fields"),
        ("incidents/renamed.csv", 1, "missing_column"),
        ("incidents/renamed.csv", 2, "missing_column"),
        ("incidents/torn.csv", 1, "unreadable_header"),
        ("incidents/torn.csv", 2, "unreadable_header"),
    ]
    assert csv_lines.count_rejections(scan.rejected) == (2, 2)


def test_files_are_validated(lines):
    assert collect_sorted_rows(csv_lines.validate_files(lines, layouts.BY_FOLDER)) == [
        ("incidents/a.csv", True, 4, 1, 1, 1, 1, 1),
        ("incidents/renamed.csv", False, 4, 0, 0, 0, 0, 1),
        ("incidents/torn.csv", False, 0, 0, 0, 0, 1, 0),
    ]


def test_parses_long_and_wide_lines_without_truncation(frame):
    long_field = 'x""' * 100_000
    file_lines = [
        "Date,System,Incident_Type,Count",
        f'd,"{long_field}",t,1',
        '"a",' * 100_000,
        f'd,"{long_field}',
    ]
    lines_df = frame(
        "file_name string, line_no bigint, line_text string",
        *(("f", n, text) for n, text in enumerate(file_lines, 1)),
    )

    scan = csv_lines.scan_lines(lines_df, layouts.INCIDENTS)

    assert collect_sorted_rows(scan.accepted, "system_name") == [('x"' * 100_000,)]
    assert collect_sorted_rows(scan.rejected, "line_no", "reason") == [
        (3, "too_many_fields"),
        (4, "broken_quoting"),
    ]


def test_results_match_when_headers_exceed_broadcast_threshold(
    spark, odd_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)

    assert_matches_sql(
        csv_scan_incidents(spark, odd_dir, str(tmp_path)),
        SCANNED_INCIDENTS_SQL,
        odd_dir,
    )
    assert spark.read.parquet(str(tmp_path)).select("reason").distinct().count() == 4


def test_line_numbers_are_correct_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "500b")
    configure("spark.sql.files.openCostInBytes", "10")
    root, expected = tmp_path / "drop box", []
    for name, num_lines in {
        "sales/big+100%.csv": 900,
        "sales/é.csv": 2,
        "delays/2025/x.csv": 3,
    }.items():
        file_lines = [f"line {n}" if n % 7 else "" for n in range(1, num_lines + 1)]
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("\r\n".join(file_lines) + "\r\n")
        expected += [(name, n, text) for n, text in enumerate(file_lines, start=1)]

    assert collect_sorted_rows(csv_lines.read_lines(spark, str(root))) == sorted(
        expected
    )
