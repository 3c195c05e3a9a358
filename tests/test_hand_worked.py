"""Test queries on small synthetic tables against hand-computed results."""

import itertools
from datetime import date, datetime

import pytest

from daybook.plans.delays import queries as delays
from daybook.plans.deliveries import queries as deliveries
from daybook.plans.deliveries.untyped import load_folders
from daybook.plans.incidents import queries as incidents
from daybook.plans.sales import queries as sales
from daybook.sources.datasets import SCHEMAS
from tests.comparing import collect_sorted_rows

MAX_BIGINT = 2**63 - 1

INCIDENT_LOG = [
    (1, "2/1/2025", "web", "spam", 5),
    (2, "02/01/2025", "web", " SPAM", 9),
    (3, "2/1/2025", "web", "Spam", 5),
    (4, "25/3/2025", "db", "probe", None),
    (5, "25/3/2025", "db", "probe", 0),
    (6, "25/3/2025", "", "probe", 2),
    (7, "25/3/2025", None, "probe", 3),
    (8, "never", "web", "spam", 100),
]
# The mean of the non-null prices is 3.
SALES_LEDGER = [
    (1, "1/2/2023", "Tea", 2.5, 2.0, 5.0),
    (2, "01/02/2023", "Tea", 1.0, 4.0, 9.0),
    (3, "3/5/2023", "Jam", 3.5, None, 10.0),
    (4, "someday", "", 1.0, 5.0, None),
    (5, "1/1/2024", "Jam", 2.0, 1.0, 2.005),
]
DELAY_LOG = [
    (1, "2025-01-05", "Ring", "snow", 10),
    (2, "2025-01-05", "Ring", "SNOW ", 99),
    (3, "2025-02-01", None, "works", 4),
    (4, "soon", "Ring", "snow", 3),
]
DELAY_FEED = [
    (9, datetime(2025, 9, 1), "2025-01-05", "Ring", "snow", 11),
    (8, datetime(2025, 9, 2), "2025-01-05", "Ring", "snow", 12),
    (7, datetime(2025, 9, 2), "2025-09-01", "Ring", "snow", 20),
    (7, datetime(2025, 9, 2), "2025-09-01", "Ring", "snow", 20),
    (6, datetime(2025, 9, 2), "2025-09-01", "Ring", "snow", None),
    (5, datetime(2025, 9, 3), "later", "Ring", "snow", 50),
]


@pytest.fixture
def answer(spark, frame, tmp_path_factory):
    """Return a helper that writes lists of rows as Parquet datasets, runs a query and collects its sorted rows."""

    def run_query(query, *args, **datasets):
        data_dir = tmp_path_factory.mktemp("tables")
        for name, rows in datasets.items():
            frame(SCHEMAS[name], *rows).repartition(2).write.parquet(
                f"{data_dir}/{name}.parquet"
            )
        return collect_sorted_rows(query(spark, str(data_dir), *args))

    return run_query


def make_line_rows(files):
    return [
        (name, n, line)
        for name, text in files.items()
        for n, line in enumerate(text.split("\n"), start=1)
    ]


def test_load_conflicts(answer):
    assert answer(incidents.incident_load_conflicts, incident_log=INCIDENT_LOG) == [
        (date(2025, 1, 2), "web", "SPAM", 1, 5, 2, 14, 1)
    ]


def test_overflow_is_raised_only_when_output_sum_exceeds_bigint(answer):
    def make_log(*counts):
        return [
            (row_id, "1/1/2025", "web", "x", count)
            for row_id, count in enumerate(counts)
        ]

    assert answer(
        incidents.incident_load_conflicts, incident_log=make_log(MAX_BIGINT, 1)
    )[0][4:] == (MAX_BIGINT, 1, 1, 1)
    (reconciled,) = answer(
        incidents.incident_load_reconciliation,
        incident_log=make_log(MAX_BIGINT, MAX_BIGINT, -MAX_BIGINT),
    )
    assert reconciled[2:] == (3, MAX_BIGINT, 1, MAX_BIGINT, 2, 0)
    with pytest.raises(Exception, match="OVERFLOW"):
        answer(
            incidents.incident_load_conflicts, incident_log=make_log(0, MAX_BIGINT, 1)
        )


def test_load_reconciliation(answer):
    assert answer(
        incidents.incident_load_reconciliation, incident_log=INCIDENT_LOG
    ) == [
        (2025, "PROBE", 4, 5, 3, 5, 1, 0),
        (2025, "SPAM", 3, 19, 1, 5, 2, 14),
    ]


def test_date_reading_audit(answer):
    assert answer(incidents.date_reading_audit, incident_log=INCIDENT_LOG) == [
        ("2025-01", 3, 19, 0, 0),
        ("2025-02", 0, 0, 3, 19),
        ("2025-03", 4, 5, 0, 0),
        ("invalid", 1, 100, 5, 105),
    ]


def test_totals_refresh(answer):
    updates = [
        (1, "2/1/2025", "web", "spam", 70),
        (2, "9/1/2025", "web", "spam", 1),
        (3, "1/10/2025", None, None, 4),
    ]
    assert answer(
        incidents.incident_totals_refresh,
        incident_log=INCIDENT_LOG,
        incident_updates=updates,
    ) == [
        ("2025-01", "SPAM", 5, 1, 1, 6),
        ("2025-03", "PROBE", 5, 0, 0, 5),
        ("2025-10", "NAN", 0, 1, 4, 4),
    ]


def test_total_mismatches(answer):
    assert answer(sales.sales_total_mismatches, sales_ledger=SALES_LEDGER) == [
        (2, 9, 4, "wrong_total"),
        (3, 10, 10.5, "missing_input"),
        (4, None, 5, "missing_total"),
    ]


def test_repair_impact(answer):
    assert answer(sales.sales_repair_impact, sales_ledger=SALES_LEDGER) == [
        ("2023-02", 2, 1, 14, 9),
        ("2023-05", 1, 1, 10, 10.5),
        ("2024-01", 1, 0, 2.005, 2),
        ("undated", 1, 0, 5, 5),
    ]


def test_variant_comparison(answer):
    assert answer(sales.sales_variant_comparison, sales_ledger=SALES_LEDGER) == [
        *[
            ("append", "2023-02", 2, 9),
            ("append", "2023-05", 1, 0),
            ("append", "2024-01", 1, 2),
        ],
        ("append", "undated", 1, 5),
        *[
            ("imputed", "2023-02", 1, 5),
            ("imputed", "2023-05", 1, 10.5),
            ("imputed", "2024-01", 1, 2),
        ],
        ("imputed", "undated", 1, 5),
        *[
            ("strict", "2023-02", 2, 9),
            ("strict", "2023-05", 1, 0),
            ("strict", "2024-01", 1, 2),
        ],
    ]


def test_product_ranking_breaks_ties_by_name(answer):
    assert answer(sales.product_ranking_by_year, sales_ledger=SALES_LEDGER) == [
        (2023, "Jam", 1, 3.5, 0),
        (2023, "Tea", 2, 3.5, 9),
        (2024, "Jam", 1, 2, 2),
    ]


def test_backfill_parses_fallback_date_formats_and_is_idempotent(
    spark, answer, database
):
    dates = [
        "1/2/2023",
        "2023-05-04T08:15",
        "　3/4/2023 23:59:59\n",
        "12/25/2023",
        "1/2/2023 24:00",
        "",
        None,
    ]
    ledger = [
        (row_id, date_string, None, 2.0, 1.5, None)
        for row_id, date_string in enumerate(dates)
    ]

    for _ in range(2):
        assert answer(sales.sales_date_backfill, database, sales_ledger=ledger) == [
            (
                1,
                True,
                "yyyy-MM-dd",
                date(2023, 5, 4),
                "2023-05-04 08:15:00",
                "Unknown",
                3,
            ),
            (
                2,
                True,
                "d/M/yyyy",
                date(2023, 4, 3),
                "2023-04-03 23:59:59",
                "Unknown",
                3,
            ),
            (
                3,
                True,
                "M/d/yyyy",
                date(2023, 12, 25),
                "2023-12-25 00:00:00",
                "Unknown",
                3,
            ),
            *((row_id, False, None, None, None, "Unknown", 3) for row_id in (4, 5, 6)),
        ]
    assert collect_sorted_rows(
        spark.table(f"{database}.sales"), "row_id", "load_no"
    ) == [(0, 1), (1, 2), (2, 2), (3, 2)]
    assert (
        collect_sorted_rows(
            spark.table(f"{database}.undated_sales"), "row_id", "sale_date"
        )
        == list(enumerate(dates))[4:]
    )


def test_delay_load_counts(answer):
    assert answer(
        delays.delay_load_counts, delay_log=DELAY_LOG, delay_feed=DELAY_FEED
    ) == [
        (1, 4, 3, 1, 3, 17),
        (2, 6, 1, 5, 4, 17),
        (3, 4, 0, 4, 4, 17),
    ]


def test_delay_corrections(answer):
    assert answer(
        delays.delay_corrections_upsert, delay_log=DELAY_LOG, delay_feed=DELAY_FEED
    ) == [
        (date(2025, 1, 5), "Ring", "SNOW", 12, 10, "updated"),
        (date(2025, 2, 1), "UNKNOWN", "WORKS", 4, 4, "unchanged"),
        (date(2025, 9, 1), "Ring", "SNOW", 20, None, "inserted"),
    ]


def test_quantiles_preserve_bigint_precision(answer):
    log = [
        (1, None, None, "a", 2**53 + 1),
        (2, None, None, "b", MAX_BIGINT),
        (3, None, None, "c", None),
    ]
    expected = [("A", 1, *[2**53 + 1] * 3), ("B", 1, *[MAX_BIGINT] * 3)]
    assert answer(delays.approx_delay_quantiles, delay_log=log) == expected


def test_inferred_schemas(answer):
    files = {
        "a.csv": '﻿n,"x,y",z\n1,2,a\n\n-3,NA\n"torn\n1,2,3,4',
        "b.csv": "only",
        "c.csv": '"torn\n1',
    }
    assert answer(deliveries.csv_infer_schema, csv_lines=make_line_rows(files)) == [
        ("a.csv", 1, "n", "integer", 2, 0),
        ("a.csv", 2, "x,y", "float", 2, 1),
        ("a.csv", 3, "z", "text", 2, 1),
        ("b.csv", 1, "only", "text", 0, 0),
    ]


def test_untyped_load_merges_headers_and_preserves_columns_and_precision(
    spark, frame, answer, database
):
    files = {
        "f/a.csv": 'n,N,n,snapshot\n+1,x,9,#N/A\n"-1.0E1",1e999\n1,2,3,4,5',
        "f/deep/b.csv": ",n,big\n.5,<NA>,12345678901234567890\n\n",
        "f/torn.csv": '"n\n1',
        "loose.csv": "a b",
    }
    assert answer(
        deliveries.csv_load_untyped, database, csv_lines=make_line_rows(files)
    ) == [
        ("", "a b", "text", 0, 0, None),
        ("f", "", "number", 3, 2, 0.5),
        ("f", "N", "text", 3, 1, None),
        ("f", "big", "number", 3, 2, 12345678901234567890.0),
        ("f", "n", "number", 3, 1, -9),
        ("f", "snapshot", "text", 3, 3, None),
    ]
    assert collect_sorted_rows(spark.table(f"{database}.f"), "big")[0] == (
        12345678901234567890,
    )

    result = load_folders(
        frame(
            SCHEMAS["csv_lines"],
            *make_line_rows({"f/c.csv": "n\n1,2", "f/torn.csv": '"'}),
        ),
        database,
    )
    assert (
        result.rejected_lines,
        result.rejected_files,
        result.tables[0].table.count(),
    ) == (1, 1, 0)


def test_rescan_quarantines_only_new_rejected_lines(spark, answer, tmp_path):
    header = "Date,System,Incident_Type,Count"
    quarantine_path = str(tmp_path / "quarantine")
    for names in itertools.accumulate("ab"):
        files = {f"incidents/{name}": f'{header}\n"torn' for name in names}
        answer(
            deliveries.csv_scan_incidents,
            quarantine_path,
            csv_lines=make_line_rows(files),
        )
    assert collect_sorted_rows(spark.read.parquet(quarantine_path), "file_name") == [
        ("incidents/a",),
        ("incidents/b",),
    ]
