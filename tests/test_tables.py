"""Stored tables: keys, ids, replacement, and what a stop at any point leaves behind."""

import random
import shutil
import sqlite3
from contextlib import closing
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from daybook.folders import Folder
from daybook.tables import (
    AppendTable,
    KeyedTable,
    Load,
    SnapshotTable,
    Table,
    TotalsTable,
    append,
    keyed,
)
from tests.comparing import collect_sorted_rows

SCHEMA = "row_id bigint, day date, name string, amount bigint"
KEY_COLUMNS = ["day", "name"]
MAY = date(2025, 5, 1)
JUNE = date(2025, 6, 1)
LAST_YEAR = date(2024, 1, 1)


@pytest.fixture
def delivery(frame):
    return lambda *rows: frame(SCHEMA, *rows)


@pytest.fixture
def open_keyed(spark, database):
    name = f"{database}.t"
    return lambda columns=SCHEMA, key=KEY_COLUMNS, **options: KeyedTable(
        spark, name, columns, "day", key, **options
    )


@pytest.fixture
def open_totals(spark, database):
    columns = "year int, name string, amount bigint"
    return lambda: TotalsTable(
        spark, f"{database}.sums", columns, ["year", "name"], "year"
    )


def drop_catalog_entry(table):
    """Lose the catalog entry, as a session without a lasting metastore does when it ends."""
    table.spark.sql(f"DROP TABLE {table.name}")


def fail_on_last_row(rows):
    """The same rows, but computing the last one fails."""
    last = rows.agg(F.max("row_id")).first()[0]
    amount = when(col("row_id") == last, raise_error("executor lost")).otherwise(
        col("amount")
    )
    return rows.repartition(2).withColumn("amount", amount)


def stop(*_):
    raise KeyboardInterrupt


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_stored_rows_win_and_then_the_first_row(
    open_keyed, delivery, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(keyed, "BROADCAST_KEYS", broadcast_keys)
    table = open_keyed()

    assert table.append(
        delivery((2, MAY, "a", 9), (1, MAY, "a", 5), (3, None, "a", 1))
    ) == Load(1, 3, 2)
    assert table.append(
        delivery((1, MAY, "a", 7), (2, None, "a", 2), (3, LAST_YEAR, "a", 4))
    ) == Load(2, 3, 1)
    assert table.append(delivery()) == Load(3, 0, 0)
    assert collect_sorted_rows(table.read(), "load_no", "day", "amount") == [
        (1, MAY, 5),
        (1, None, 1),
        (2, LAST_YEAR, 4),
    ]


@pytest.mark.parametrize(("nulls_distinct", "stored"), [(False, 1), (True, 4)])
def test_nulls_in_a_key_collide_unless_they_are_distinct(
    open_keyed, delivery, nulls_distinct, stored
):
    table = open_keyed(nulls_distinct=nulls_distinct)
    for _ in range(2):
        table.append(delivery((1, MAY, None, 5), (2, MAY, None, 5)))
    assert table.count() == stored


def test_random_deliveries_end_as_under_a_unique_constraint_in_sqlite(
    open_keyed, delivery
):
    table = open_keyed(f"id bigint, {SCHEMA}", nulls_distinct=True, id_column="id")
    draw = random.Random(3)
    with closing(sqlite3.connect(":memory:")) as sqlite:
        sqlite.execute(
            "CREATE TABLE t (day, name, amount, UNIQUE (day, name) ON CONFLICT IGNORE)"
        )
        for size in 12, 1, 40:
            days, names = [MAY, JUNE, LAST_YEAR, None], [*"abcdeA", None]
            rows = [
                (n, draw.choice(days), draw.choice(names), draw.randrange(1000))
                for n in range(size)
            ]
            table.append(delivery(*draw.sample(rows, size)).repartition(3))
            sqlite.executemany(
                "INSERT INTO t VALUES (?, ?, ?)",
                [(day and str(day), *rest) for _, day, *rest in rows],
            )
        expected = sqlite.execute("SELECT * FROM t ORDER BY rowid").fetchall()

    assert [
        row[1:]
        for row in collect_sorted_rows(
            table.read().selectExpr("id", "string(day)", "name", "amount")
        )
    ] == expected


def test_keys_match_whatever_type_a_delivery_gives_them(open_keyed, delivery, frame):
    table = open_keyed(key=["day", "amount"])
    table.append(delivery((1, MAY, "a", 5)))
    narrower = frame(
        "row_id int, day string, name string, amount int", (1, "2025-05-01", "b", 5)
    )
    assert table.append(narrower).rows_inserted == 0


def test_ids_continue_above_the_highest_even_after_an_empty_load(open_keyed, delivery):
    table = open_keyed(f"id bigint, {SCHEMA}", id_column="id")
    table.append(delivery((11, JUNE, "a", 1), (10, MAY, "b", 1)))
    table.append(delivery((5, MAY, "b", 1)))
    drop_catalog_entry(table)
    table = open_keyed(f"id bigint, {SCHEMA}", id_column="id")
    table.append(delivery((2**62, MAY, "c", 1), (-(2**62), MAY, "d", 1)))

    assert collect_sorted_rows(table.read(), "id", "name") == [
        (1, "b"),
        (2, "a"),
        (3, "d"),
        (4, "c"),
    ]


def test_a_table_records_its_key_and_refuses_other_uses(spark, open_keyed, delivery):
    table = open_keyed()
    table.append(delivery((1, MAY, "a", 5)))
    assert table.properties()["daybook.key"] == "day,name"

    for lost_entry in False, True:
        if lost_entry:
            drop_catalog_entry(table)
        for reopen in (
            lambda: open_keyed(key=["day"]),
            lambda: open_keyed(SCHEMA.replace("amount bigint", "amount double")),
            lambda: AppendTable(spark, table.name, SCHEMA, "day"),
            lambda: SnapshotTable(spark, table.name),
        ):
            with pytest.raises(ValueError):
                reopen()
    assert open_keyed().count() == 1


def test_tables_and_folders_of_others_are_left_alone(spark, database):
    spark.range(3).write.saveAsTable(f"{database}.theirs")
    spark.range(3).write.parquet(Table(spark, f"{database}.loose").location)

    for name in "theirs", "loose":
        with pytest.raises(ValueError, match="daybook"):
            SnapshotTable(spark, f"{database}.{name}").replace(spark.range(1))
    assert spark.table(f"{database}.theirs").count() == 3


def test_table_names_cannot_carry_sql(spark):
    # The hostile name is made up for the test.
    with pytest.raises(ValueError):
        SnapshotTable(spark, "t; DROP TABLE u")


def test_a_load_that_fails_or_is_abandoned_stays_unseen(open_keyed, delivery):
    table = open_keyed()
    second = delivery((1, MAY, "b", 1), (2, LAST_YEAR, "c", 1))
    table.append(delivery((1, MAY, "a", 5)))
    with pytest.raises(Exception, match="executor lost"):
        table.append(fail_on_last_row(second))
    table.prepare(second)
    drop_catalog_entry(table)

    table = open_keyed()
    assert table.count() == 1
    assert table.append(second) == Load(2, 2, 2)
    assert collect_sorted_rows(table.read(), "name") == [("a",), ("b",), ("c",)]


def test_a_stop_between_commit_and_catalog_loses_nothing(
    open_keyed, delivery, monkeypatch
):
    table = open_keyed()
    rows = delivery((1, MAY, "a", 5))
    monkeypatch.setattr(table, "_add_partitions", stop)
    with pytest.raises(KeyboardInterrupt):
        table.append(rows)

    assert open_keyed().append(rows).rows_inserted == 0
    assert open_keyed().count() == 1


def test_a_load_by_another_application_is_noticed(spark, open_keyed, delivery):
    table = open_keyed()
    rows = delivery((1, MAY, "a", 5))
    open_keyed().append(rows)
    spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (load_no = 1, year = 2025)")

    assert table.append(rows) == Load(2, 1, 0)


@pytest.mark.parametrize(("most_named_days", "names_days"), [(2, True), (1, False)])
def test_a_load_looks_only_at_the_stored_days_or_years_of_its_delivery(
    open_keyed, delivery, monkeypatch, most_named_days, names_days
):
    monkeypatch.setattr(keyed, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(keyed, "MOST_NAMED_DAYS", most_named_days)
    table = open_keyed()
    rows = delivery((1, MAY, "b", 1), (2, date.max, "b", 1))
    table.append(
        delivery(
            (1, MAY, "a", 1),
            (2, JUNE, "a", 1),
            (3, LAST_YEAR, "a", 1),
            (4, None, "a", 1),
        )
    )

    looked_at = table._colliding(rows, table._extent(rows, "row_id"))

    assert collect_sorted_rows(looked_at, "day") == (
        [(MAY,)] if names_days else [(MAY,), (JUNE,)]
    )


def test_a_small_delivery_sifts_the_stored_keys_and_a_large_one_does_not(
    spark, open_keyed
):
    table = open_keyed()
    many = spark.sql(
        "SELECT id AS row_id, DATE '2025-05-01' AS day, string(id) AS name, 1 AS amount FROM range(5000)"
    )
    table.append(many)

    for rows, looked_at in (many.filter("row_id < 3"), 3), (
        many.filter("row_id < 4000"),
        5000,
    ):
        assert (
            table._colliding(rows, table._extent(rows, "row_id")).count() == looked_at
        )


def test_of_two_overlapping_loads_only_one_commits(open_keyed, delivery):
    table = open_keyed()
    rows = delivery((1, MAY, "a", 5))
    slower = table.prepare(rows)
    open_keyed().append(rows)

    with pytest.raises(FileExistsError):
        table.commit(slower)
    assert table.count() == 1


def test_appends_add_up_unless_they_share_a_tag(spark, database, delivery):
    table = AppendTable(spark, f"{database}.t", SCHEMA, "day")
    rows = delivery((1, MAY, "a", 5), (2, None, "a", 5))
    loads = [
        table.append(rows, tag) for tag in (None, None, "drop/1*", "drop/1*", "drop/10")
    ]
    assert [(load.load_no, load.rows_inserted) for load in loads] == [
        (1, 2),
        (2, 2),
        (3, 2),
        (3, 0),
        (4, 2),
    ]
    assert table.count() == 8


def test_an_upsert_rewrites_only_what_changed_and_can_be_repeated(open_keyed, delivery):
    table = open_keyed()
    table.append(
        delivery(
            (1, MAY, "a", 1),
            (2, MAY, "b", 2),
            (3, LAST_YEAR, "a", 3),
            (4, None, None, 4),
        )
    )
    untouched = {name for name in table.read().inputFiles() if "year=2024" in name}
    known = (
        (1, MAY, "a", 8),
        (2, MAY, "a", None),
        (3, LAST_YEAR, "a", 3),
        (4, None, None, 6),
    )
    feed = delivery(*known, (5, JUNE, "c", 7))

    outcomes = collect_sorted_rows(
        table.upsert(feed, ["amount"]), "row_id", "previous.amount", "merge_outcome"
    )

    assert outcomes == [
        (2, 1, "updated"),
        (3, 3, "unchanged"),
        (4, 4, "updated"),
        (5, None, "inserted"),
    ]
    assert untouched and untouched < set(table.read().inputFiles())
    assert collect_sorted_rows(
        table.upsert(feed, ["amount"]).select("merge_outcome").distinct()
    ) == [("unchanged",)]
    assert collect_sorted_rows(table.read(), "row_id", "amount") == [
        (1, None),
        (2, 2),
        (3, 3),
        (4, 6),
        (5, 7),
    ]


def test_one_correction_rewrites_one_month(open_keyed, delivery):
    table = open_keyed(by_month=True)
    table.append(
        delivery(
            (1, MAY, "a", 1),
            (2, JUNE, "a", 2),
            (3, date(2024, 5, 1), "a", 3),
            (4, None, "a", 4),
        )
    )
    before = set(table.read().inputFiles())

    table.upsert(delivery((1, MAY, "a", 9)), ["amount"])

    assert [
        name.split("/")[-3:-1] for name in before - set(table.read().inputFiles())
    ] == [["year=2025", "month_no=5"]]
    assert collect_sorted_rows(table.read(), "row_id", "amount") == [
        (1, 9),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


@pytest.mark.parametrize(
    "small_load_rows", [0, append.SMALL_LOAD_ROWS], ids=["large load", "small load"]
)
def test_a_load_of_any_size_gathers_each_month_in_one_file(
    open_keyed, delivery, monkeypatch, small_load_rows
):
    monkeypatch.setattr(append, "SMALL_LOAD_ROWS", small_load_rows)
    rows = [(n, (MAY, JUNE, LAST_YEAR, None)[n % 4], str(n), n) for n in range(40)]
    table = open_keyed(by_month=True)

    loads = [table.append(delivery(*rows).repartition(5)) for _ in range(2)]

    assert loads == [Load(1, 40, 40), Load(2, 40, 0)]
    assert (
        collect_sorted_rows(table.read(), "row_id", *KEY_COLUMNS, "amount"),
        len(table.read().inputFiles()),
    ) == (rows, 4)


def test_the_fiftieth_load_lists_no_more_of_the_table_than_the_third(
    spark, open_keyed, delivery, monkeypatch
):
    listed = []

    def recording(listing):
        return lambda *arguments: listed.extend(found := listing(*arguments)) or found

    for listing in Folder.entries, Folder.matches:
        monkeypatch.setattr(Folder, listing.__name__, recording(listing))
    monkeypatch.setattr(Folder, "size", stop)
    monkeypatch.setattr(type(spark.catalog), "recoverPartitions", stop)
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )

    def cost_of_load(month):
        """Open the table and load a new month along with a repeat of the one before."""
        before = len(listed) + files_discovered.getCount()
        rows = delivery(
            (1, date(2025, month - 1, 1), "a", 1), (2, date(2025, month, 1), "a", 1)
        )
        load = open_keyed(by_month=True).append(rows, tag=f"month {month}")
        return load.load_no, len(listed) + files_discovered.getCount() - before

    *_, (third, early_cost) = map(cost_of_load, (2, 3, 4))
    folder = Path(urlparse(open_keyed(by_month=True).location).path)
    # Copies of the first load stand in for the loads in between.
    for load_no in range(4, 49):
        shutil.copytree(folder / "load_no=1", folder / f"load_no={load_no}")
    *_, (fiftieth, late_cost) = map(cost_of_load, (5, 6))

    assert (third, fiftieth) == (3, 50)
    assert 0 < late_cost <= early_cost


def test_a_tag_whose_commit_failed_is_not_taken_for_a_later_load(
    spark, database, delivery, monkeypatch
):
    table = AppendTable(spark, f"{database}.t", SCHEMA, "day")
    rows = delivery((1, MAY, "a", 5))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "rename", stop)
        table.append(rows, "first")

    assert [table.append(rows, tag) for tag in ("second", "first")] == [
        Load(1, 1, 1),
        Load(2, 1, 1),
    ]
    assert table.rows_stored() == 2


def test_looking_for_a_table_creates_no_database_but_writing_one_does(spark):
    assert not Table(spark, "mistyped.t").exists()
    assert not spark.catalog.databaseExists("mistyped")
    SnapshotTable(spark, "brand_new.t").replace(spark.range(2))
    assert Table(spark, "brand_new.t").count() == 2


def test_a_question_binds_its_parameters_as_values(spark, open_keyed, delivery):
    # The hostile value is made up for the test.
    table = open_keyed()
    table.append(delivery((1, MAY, "a' OR true --", 1), (2, MAY, "b", 2)))
    drop_catalog_entry(table)

    question = (
        "SELECT amount FROM IDENTIFIER(:table) WHERE name = :name AND day >= :start"
    )
    assert collect_sorted_rows(
        Table(spark, table.name).query(question, name="a' OR true --", start=MAY)
    ) == [(1,)]
    assert open_keyed().append(delivery((1, MAY, "b", 3))).rows_inserted == 0


def test_a_snapshot_takes_new_rows_and_a_new_schema_from_itself(
    spark, database, delivery
):
    table = SnapshotTable(spark, f"{database}.t")
    assert (table.exists(), table.count()) == (False, 0)

    assert (
        table.replace(delivery((1, MAY, "a", 5), (2, MAY, "a", 5), (3, MAY, "b", 1)))
        == 3
    )
    assert table.replace(table.read().filter("name = 'a'")) == 2
    assert table.replace(table.read().groupBy("name").count()) == 1
    drop_catalog_entry(table)
    assert collect_sorted_rows(SnapshotTable(spark, table.name).read()) == [("a", 2)]


def test_a_failed_or_empty_replacement_keeps_the_old_rows(spark, database, delivery):
    table = SnapshotTable(spark, f"{database}.t")
    table.replace(delivery((1, MAY, "a", 5)))

    assert table.replace(delivery().drop("name")) == 0
    with pytest.raises(Exception, match="executor lost"):
        table.replace(fail_on_last_row(delivery((1, MAY, "b", 1), (2, MAY, "c", 1))))
    assert collect_sorted_rows(table.read()) == [(1, MAY, "a", 5)]


def test_files_keep_their_rows_in_day_order(spark, database, delivery):
    rows = delivery((1, JUNE, "a", 1), (2, MAY, "b", 1), (3, JUNE, "c", 1)).coalesce(1)
    appended = AppendTable(spark, f"{database}.a", SCHEMA, "day")
    snapshot = SnapshotTable(spark, f"{database}.s")
    appended.append(rows)
    snapshot.replace(rows.sortWithinPartitions("day"))

    for table in appended, snapshot:
        (file,) = table.read().inputFiles()
        days = pq.ParquetFile(Path(unquote(urlparse(file).path))).read()["day"]
        assert days.to_pylist() == [MAY, JUNE, JUNE]


def test_totals_catch_up_with_every_load_once(open_keyed, open_totals, delivery):
    source = open_keyed()
    source.append(delivery((1, MAY, "a", 1), (2, LAST_YEAR, None, 2)))
    open_totals().catch_up(source)
    source.append(delivery((1, JUNE, "a", 10)))
    source.append(delivery((1, date(2024, 2, 2), None, 20), (2, JUNE, "a", 999)))
    drop_catalog_entry(open_totals())
    for _ in range(2):
        open_totals().catch_up(source)

    assert collect_sorted_rows(open_totals().read()) == [
        (2024, None, 22),
        (2025, "a", 11),
    ]


def test_a_late_row_rewrites_only_its_bucket_of_the_totals(spark, database, frame):
    columns = "year int, n bigint, amount bigint"
    totals = TotalsTable(
        spark, f"{database}.sums", columns, ["year", "n"], "year", buckets=4
    )
    totals.add(
        spark.range(40).selectExpr("2025 AS year", "id AS n", "1 AS amount"), "feed", 1
    )
    before = set(totals.read().inputFiles())

    totals.add(frame("year int, n int, amount int", (2025, 7, 5)), "feed", 2)

    assert (len(before), len(before - set(totals.read().inputFiles()))) == (4, 1)
    assert collect_sorted_rows(totals.read()) == [
        (2025, n, 6 if n == 7 else 1) for n in range(40)
    ]


def test_totals_that_stopped_between_periods_are_completed_exactly(
    open_totals, frame, monkeypatch
):
    totals = open_totals()
    amounts = frame(
        "year int, name string, amount bigint", (2024, "a", 1), (2025, "a", 2)
    )
    totals.add(amounts, "feed", 1)
    merge = totals._merge

    def merge_one_year_and_stop(rows, _periods, load_no):
        merge(rows.filter("year = 2024"), ["2024"], load_no)
        stop()

    monkeypatch.setattr(totals, "_merge", merge_one_year_and_stop)
    with pytest.raises(KeyboardInterrupt):
        totals.add(amounts, "feed", 2)

    open_totals().add(amounts, "feed", 2)
    assert collect_sorted_rows(open_totals().read()) == [(2024, "a", 2), (2025, "a", 4)]


def simulate_interrupted_overwrite(table, partition, run, removed):
    """Leave the folder as a killed overwrite does: the new partition staged, the old one more or less removed."""
    folder = Path(urlparse(table.location).path)
    shutil.copytree(folder / partition, folder / f".spark-staging-{run}" / partition)
    (folder / f".spark-staging-{run}" / "_SUCCESS").touch()
    if removed != "nothing":
        for file in (folder / partition).iterdir():
            file.unlink()
    if removed == "folder":
        (folder / partition).rmdir()


@pytest.mark.parametrize("removed", ["files", "folder"])
def test_a_killed_overwrite_is_finished_from_its_own_staging_folder(
    open_totals, frame, removed
):
    amounts = frame(
        "year int, name string, amount bigint", (2024, "a", 1), (2025, "a", 2)
    )
    open_totals().add(amounts, "feed", 1)
    for earlier_run in "a", "z":
        simulate_interrupted_overwrite(
            open_totals(), "year=2025", earlier_run, removed="nothing"
        )
    open_totals().add(amounts, "feed", 2)

    simulate_interrupted_overwrite(open_totals(), "year=2025", "m", removed)

    assert collect_sorted_rows(open_totals().read()) == [(2024, "a", 2), (2025, "a", 4)]


def test_killed_overwrites_of_snapshots_and_keyed_tables_are_finished(
    spark, database, open_keyed, delivery
):
    rows = delivery((1, None, "a", 5))
    snapshot = SnapshotTable(spark, f"{database}.s")
    keyed_table = open_keyed()
    snapshot.replace(rows)
    keyed_table.append(rows)

    simulate_interrupted_overwrite(snapshot, "snapshot=current", "a", removed="folder")
    simulate_interrupted_overwrite(
        keyed_table, "load_no=1/year=__HIVE_DEFAULT_PARTITION__", "a", removed="folder"
    )
    drop_catalog_entry(snapshot)

    assert collect_sorted_rows(
        SnapshotTable(spark, snapshot.name).read()
    ) == collect_sorted_rows(rows)
    assert collect_sorted_rows(open_keyed().read()) == [(1, None, "a", 5, 1, None)]


def test_totals_refuse_a_second_source(open_totals, frame):
    amounts = frame("year int, name string, amount bigint", (2024, "a", 1))
    open_totals().add(amounts, "feed", 1)
    with pytest.raises(ValueError, match="sums up feed"):
        open_totals().add(amounts, "other", 1)
