"""Streaming jobs process records exactly once, even if every batch fails after its writes and is retried."""

import itertools
import os
from datetime import date, datetime

import pytest

from daybook.functions.dates import ISO
from daybook.networks import Network
from daybook.plans.incidents.records import clean_incidents, incident_table
from daybook.plans.models.recipes import CLASSIFIER
from daybook.sources import datasets, layouts
from daybook.sources.csv_lines import filter_by_folder, scan_lines
from daybook.sources.datasets import SCHEMAS, read_dataset, stream_dataset
from daybook.streaming import Schedule, delays, files, incidents, readings, sales
from daybook.tables import SnapshotTable
from tests.comparing import collect_sorted_rows


class CrashBeforeCommit(Schedule):
    """A schedule that fails after processing a batch, before Spark commits it to the checkpoint."""

    def start(self, stream, process_batch):
        def process_and_fail(batch_df):
            process_batch(batch_df)
            raise RuntimeError("power cut")

        return super().start(stream, process_and_fail)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def crash_and_resume(tmp_path):
    def run(start_query):
        with pytest.raises(Exception, match="power cut"):
            start_query(
                CrashBeforeCommit(str(tmp_path / "progress"))
            ).awaitTermination()
        start_query(Schedule(str(tmp_path / "progress"))).awaitTermination()

    return run


@pytest.fixture
def arrive(spark, frame, landing, crash_and_resume):
    """Write rows to the landing directory and run ``job(stream, schedule)`` through a crash and restart."""
    batch_ids = itertools.count()

    def write_and_process(dataset, job, *rows):
        frame(SCHEMAS[dataset], *rows).write.parquet(
            str(landing / str(next(batch_ids)))
        )
        crash_and_resume(
            lambda schedule: job(stream_dataset(spark, str(landing), dataset), schedule)
        )

    return write_and_process


def test_incident_deduplication_keeps_first_record_across_batches_and_loads(
    spark, frame, database, arrive
):
    table = f"{database}.incidents"
    incident_table(spark, table).append(
        clean_incidents(frame(SCHEMAS["incident_log"], (0, "1/1/2025", "db", "x", 1)))
    )

    def job(stream, schedule):
        return incidents.load_incidents(stream, table, schedule)

    day = "01/01/2025"
    arrive(
        "incident_log",
        job,
        (1, day, "web", "x", 5),
        (2, day, None, "x", 1),
        (3, day, "db", "x", 7),
    )
    arrive(
        "incident_log",
        job,
        (4, day, "web", " X", 9),
        (5, day, None, "x", 1),
        (6, "1/1/1970", "a", "x", 2),
    )

    assert [
        row_id
        for _, row_id in collect_sorted_rows(
            spark.table(table), "incident_id", "row_id"
        )
    ] == [0, 1, 2, 5, 6]


def test_late_sales_are_aggregated_by_event_month(
    spark, database, arrive, landing, tmp_path
):
    def job(stream, schedule):
        return sales.aggregate_sales_by_month(stream, f"{database}.totals", schedule)

    arrive(
        "sales_ledger",
        job,
        (1, "1/1/2023", "Tea", 2.0, 3.0, None),
        (2, "1/6/2024", "Tea", 1.0, 1.0, None),
    )
    arrive(
        "sales_ledger",
        job,
        (3, "9/1/2023", "Tea", 0.5, 4.0, None),
        (4, "someday", "Tea", 1.0, 1.0, None),
    )

    expected = [("Tea", "2023-01", 2, 2.5, 8.0), ("Tea", "2024-06", 1, 1.0, 1.0)]
    assert (
        collect_sorted_rows(sales.monthly_sales(spark, f"{database}.totals"))
        == expected
    )
    with pytest.raises(Exception, match="cannot take the loads"):
        job(
            stream_dataset(spark, str(landing), "sales_ledger"),
            Schedule(str(tmp_path / "new")),
        ).awaitTermination()


def test_top_corridors_are_published_after_each_batch(spark, database, arrive):
    def job(stream, schedule):
        return delays.rank_corridors(
            stream,
            f"{database}.d",
            f"{database}.sums",
            f"{database}.top",
            2025,
            schedule,
        )

    def make_message(message_id, hour, day, corridor, minutes):
        return message_id, datetime(2025, 9, 1, hour), day, corridor, "snow", minutes

    arrive(
        "delay_feed",
        job,
        make_message(9, 1, "2025-09-01", "Ring", 5),
        make_message(2, 2, "2025-09-01", "Ring", 50),
    )
    assert collect_sorted_rows(SnapshotTable(spark, f"{database}.top").read()) == [
        (1, "Ring", 5)
    ]

    next_batch = [
        (3, 3, "2025-09-01", "Ring", 70),
        (4, 3, "2025-01-01", None, 6),
        (5, 3, "2024-12-31", "Ring", 80),
    ]
    arrive("delay_feed", job, *itertools.starmap(make_message, next_batch))
    assert collect_sorted_rows(SnapshotTable(spark, f"{database}.top").read()) == [
        (1, "UNKNOWN", 6),
        (2, "Ring", 5),
    ]


def test_daily_totals_allow_one_week_of_lateness_and_ignore_duplicates(
    spark, database, arrive
):
    tables = f"{database}.totals", f"{database}.aside"

    def job(stream, schedule):
        return delays.aggregate_delays_by_day(stream, *tables, schedule)

    first = (1, datetime(2025, 9, 1, 8), "2025-09-01", "Ring", "snow", 5)
    last_on_time = (
        2,
        datetime(2025, 9, 8, 23, 59, 59),
        "2025-09-01",
        "Ring",
        "snow",
        7,
    )
    late = (3, datetime(2025, 9, 9), "2025-09-01", "Ring", "snow", 100)
    invalid_date = (4, datetime(2025, 12, 1), "soon", "Ring", "snow", 1000)
    arrive("delay_feed", job, first, first, last_on_time)
    arrive("delay_feed", job, last_on_time, late, invalid_date)
    arrive("delay_feed", job, first, invalid_date)

    assert collect_sorted_rows(delays.daily_delays(spark, *tables)) == [
        (date(2025, 9, 1), "SNOW", 2, 12, 1, 100)
    ]
    assert collect_sorted_rows(
        spark.table(tables[1]), "message_id", "written_date"
    ) == [(3, "2025-09-01"), (4, "soon")]


def test_month_old_out_of_order_message_is_counted_once(spark, database, arrive):
    tables = f"{database}.totals", f"{database}.aside"

    def job(stream, schedule):
        return delays.aggregate_delays_by_day(stream, *tables, schedule)

    latest = (1, datetime(2025, 10, 5), "2025-10-05", "Ring", "snow", 5)
    out_of_order = (2, datetime(2025, 9, 1), "2025-09-01", "Ring", "snow", 7)
    for batch in [latest], [out_of_order], [out_of_order, latest]:
        arrive("delay_feed", job, *batch)

    expected = [
        (date(2025, 9, 1), "SNOW", 1, 7, 0, 0),
        (date(2025, 10, 5), "SNOW", 1, 5, 0, 0),
    ]
    assert collect_sorted_rows(delays.daily_delays(spark, *tables)) == expected


def test_backlog_is_processed_in_bounded_batches_of_whole_files(
    spark, database, landing, tmp_path, monkeypatch
):
    monkeypatch.setattr(datasets, "BATCH_BYTES", 100)
    for name in "abc":
        (landing / name).write_text(
            "Date,Corridor,Delay_Type,Minutes_Delayed\n" + "2025-01-01,R,x,1\n" * 20
        )
    tables = f"{database}.rows", f"{database}.quarantine"

    files.ingest_delay_files(
        spark, str(landing), *tables, Schedule(str(tmp_path / "progress"))
    ).awaitTermination()

    assert files.ingested_table(spark, tables[0]).last_load_no() == 3
    assert collect_sorted_rows(files.ingested_files(spark, tables[0])) == [
        (name, 20, 0, 20) for name in "abc"
    ]


def test_each_reading_is_scored_once(spark, database, arrive):
    def job(stream, schedule):
        return readings.score_readings(
            stream, Network.seeded(CLASSIFIER, 0), f"{database}.scores", schedule
        )

    complete = (1, date(2025, 1, 1), "Ring", 30.0, 1, 0.0, 2.0, None)
    incomplete = (2, None, None, None, 1, 0.0, 2.0, 1)
    arrive("corridor_days", job, complete, complete, incomplete)
    arrive("corridor_days", job, incomplete, complete, (3, *complete[1:]))

    first, second, third = collect_sorted_rows(
        spark.table(f"{database}.scores"), "reading_id", "probability", "flagged"
    )
    assert first[1:] == third[1:] == (first[1], first[1] > 0.5)
    assert second == (2, None, None)


def test_landing_files_are_ingested_or_quarantined_once(
    spark, database, landing, crash_and_resume
):
    tables = f"{database}.rows", f"{database}.quarantine"

    def ingest():
        crash_and_resume(
            lambda schedule: files.ingest_delay_files(
                spark, str(landing), *tables, schedule
            )
        )

    # The malformed line and invalid header are synthetic test data.
    header = "Date,Corridor,Delay_Type,Minutes_Delayed"
    (landing / "a.csv").write_text(
        f'{header}\n2025-01-01,R,x,5.9\n"torn\nsoon,R,x,two\n'
    )
    (landing / "b.csv").write_text("Day,Corridor\n2025-01-01,R\n")
    ingest()
    (landing / "old.csv").write_text(
        "Minutes_Delayed,Date,Corridor,Delay_Type\n7,2025-01-01\n"
    )
    os.utime(landing / "old.csv", (1e9, 1e9))
    ingest()

    assert collect_sorted_rows(files.ingested_files(spark, tables[0])) == [
        ("a.csv", 2, 1, 5),
        ("old.csv", 1, 0, 7),
    ]
    assert collect_sorted_rows(
        spark.table(tables[1]), "file_name", "line_no", "reason"
    ) == [
        ("a.csv", 3, "broken_quoting"),
        ("b.csv", 1, "missing_column"),
        ("b.csv", 2, "missing_column"),
    ]


def test_streaming_file_ingestion_matches_batch_scan(
    spark, database, landing, tmp_path, odd_dir
):
    lines_df = filter_by_folder(read_dataset(spark, odd_dir, "csv_lines"), "delays")
    (landing / "delays").mkdir()
    for name, file_lines in itertools.groupby(
        collect_sorted_rows(lines_df), key=lambda line: line[0]
    ):
        (landing / name).write_text("".join(f"{text}\r\n" for _, _, text in file_lines))
    tables = (f"{database}.rows", f"{database}.quarantine")
    schedule = Schedule(str(tmp_path / "progress"), "1 second")

    query = files.ingest_delay_files(
        spark, str(landing), *tables, schedule, maxFilesPerTrigger=6
    )
    query.processAllAvailable()
    query.stop()

    target_table = files.ingested_table(spark, tables[0])
    expected_df = scan_lines(
        lines_df, layouts.with_date_parsing(layouts.DELAYS, "delay_day", ISO)
    ).accepted
    assert target_table.last_load_no() == 2
    assert collect_sorted_rows(
        target_table.read(), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
