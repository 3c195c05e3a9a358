"""End-to-end job tests, from CSV to table and export, using small synthetic files with hand-computed results."""

import logging
from datetime import date
from pathlib import Path

import pytest

from daybook.networks import Network
from daybook.operators.dating import INFER
from daybook.plans.delays.jobs import run_delay_job
from daybook.plans.delays.queries import top_corridors_by_month
from daybook.plans.incidents.jobs import run_incident_job
from daybook.plans.models.recipes import SIGNAL_NETWORK
from daybook.plans.sales import jobs as sales
from daybook.sources.csv_files import read_csv, read_export
from daybook.sources.datasets import read_dataset
from tests.comparing import collect_sorted_rows

INCIDENTS_CSV = """Date,System,Incident_Type,Count
02/01/2025,web, spam ,5
2/1/2025,web,SPAM,9
25/03/2025,mail,Probe,7
04/03/2025,,,2
04/03/2025,db,probe,N/A
31/12/2024,db,Spam,100
never,db,Spam,1000
"""
SALES_CSV = """Date,Product,Quantity,Price,Total
01/02/2023,Tea,2.5,2,99
1/2/2023,Tea,1,4,4
03/05/2023,Jam,3,,
someday,,1,6,6
01/01/2024,Jam,,4,1
"""
DELAYS_CSV = """Date,Corridor,Delay_Type,Minutes_Delayed
2025-01-05,Ring, snow,10
2025-01-05,Ring,SNOW,99
2025-02-01,,Works,4
2025-02-30,Ring,,3
2024-02-01,Bridge,Works,
"""


@pytest.fixture
def deliver(tmp_path):
    def write_csv(content):
        (tmp_path / "delivery.csv").write_text(content)
        return str(tmp_path / "delivery.csv")

    return write_csv


def collect_reports(result):
    """Map each report name to its (item, amount) pairs ordered by `place`, omitting zero `by_month` totals."""
    stacked_df, reports = result.stacked(), {}
    for report, _, item, amount in collect_sorted_rows(
        stacked_df, "report", "place", "item", stacked_df.columns[-1]
    ):
        if report != "by_month" or amount:
            reports.setdefault(report, []).append((item, amount))
    return reports


def exported(export_dir: Path):
    (part_file,) = export_dir.glob("part-*.csv")
    return part_file.read_text()


def test_incident_job_aggregates_input_but_reads_yearly_reports_from_table(
    spark, database, deliver, tmp_path
):
    def run_job():
        return run_incident_job(
            spark, deliver(INCIDENTS_CSV), f"{database}.t", 2025, str(tmp_path / "top")
        )

    result = run_job()

    assert collect_reports(result) == {
        "by_type": [("SPAM", 114), ("PROBE", 7), ("NAN", 2)],
        "by_month": [("2025-01", 14), ("2025-03", 9)],
        "year_total": [("2025", 14)],
        "top_systems": [("mail", 7), ("web", 5), (None, 2)],
    }
    assert exported(tmp_path / "top") == "System,Total\nmail,7\nweb,5\n,2\n"
    assert collect_sorted_rows(result.types, "place", "incident_type") == [
        (1, "SPAM"),
        (2, "PROBE"),
        (3, "NAN"),
    ]
    overview = result.overview
    assert (overview.row_count, overview.column_count, overview.date_type) == (
        7,
        4,
        "date",
    )
    assert [row.incident_count for row in overview.first_rows] == [5, 9, 7, 2, None]

    assert run_job().load.rows_inserted == 1
    stored_rows = collect_sorted_rows(
        spark.table(f"{database}.t"), "incident_id", "system_name"
    )
    assert [system for _, system in stored_rows] == [
        "web",
        "mail",
        None,
        "db",
        "db",
        None,
    ]


def test_format_inference_parses_ambiguous_day_first_dates_as_month_first(
    spark, database, deliver, tmp_path
):
    result = run_incident_job(
        spark,
        deliver(INCIDENTS_CSV),
        f"{database}.t",
        2025,
        str(tmp_path / "top"),
        INFER,
    )
    assert collect_reports(result)["by_month"] == [("2025-02", 14), ("2025-04", 2)]


def test_delay_job_audits_and_fills_missing_values_and_deduplicates_by_key(
    spark, database, deliver, tmp_path
):
    def run_job():
        return run_delay_job(
            spark, deliver(DELAYS_CSV), f"{database}.t", 2025, str(tmp_path / "top")
        )

    result = run_job()

    assert collect_reports(result) == {
        "by_type": [("SNOW", 109), ("UNKNOWN", 3), ("WORKS", 4)],
        "by_month": [("2025-01", 109), ("2025-02", 4)],
        "year_total": [("2025", 14)],
        "top_corridors": [("Ring", 10), ("UNKNOWN", 4)],
        "load": [("rows_inserted", 4)],
    }
    assert result.missing == {
        "delay_date": (1, 1),
        "corridor": (1, 0),
        "delay_type": (1, 0),
        "minutes_delayed": (1, 0),
    }
    assert run_job().load.rows_inserted == 0
    assert exported(tmp_path / "top") == "Corridor,Total_Minutes\nRing,10\nUNKNOWN,4\n"


SALES_BY_RULE = {
    "imputed": {
        "product_quantity": [("Jam", 3), ("Tea", 3.5), ("Unknown", 1)],
        "monthly_sales": [("2023-02", 9), ("2023-05", 12)],
        "year_sales": [("2023", 17)],
        "year_products": [("Jam", 3), ("Tea", 2)],
    },
    "strict": {
        "product_quantity": [("Tea", 3.5), ("Jam", 3)],
        "monthly_sales": [
            ("2023-02", 9),
            ("2023-03", 0),
            ("2023-04", 0),
            ("2023-05", 0),
        ],
        "year_sales": [("2023", 9)],
        "year_products": [("Tea", 3), ("Jam", 3)],
    },
    "append": {
        "product_quantity": [("Jam", 3), ("Tea", 3.5), ("Unknown", 1)],
        "monthly_sales": [("2023-02", 9), ("2023-05", 0), ("2024-01", 0)],
        "year_sales": [("2023", 9)],
        "year_products": [("Tea", 3.5), ("Jam", 3)],
    },
}


@pytest.mark.parametrize(
    ("rule", "stored"), [("imputed", [4, 4]), ("strict", [4, 4]), ("append", [5, 10])]
)
def test_sales_job_reports_and_rerun_row_counts_per_rule(
    spark, database, deliver, rule, stored
):
    table_name = f"{database}.t"
    run_job = sales.JOBS_BY_RULE[rule]

    assert (
        collect_reports(run_job(spark, deliver(SALES_CSV), table_name, 2023))
        == SALES_BY_RULE[rule]
    )
    assert spark.table(table_name).count() == stored[0]
    run_job(spark, deliver(SALES_CSV), table_name, 2023)
    assert spark.table(table_name).count() == stored[1]


def test_strict_job_preserves_table_when_input_has_no_valid_rows(
    spark, database, deliver, tmp_path
):
    table_name = f"{database}.t"
    header = SALES_CSV.splitlines()[0]
    sales.run_strict_job(spark, deliver(SALES_CSV), table_name, 2023)

    for content, rows_read in (
        (None, 0),
        ("", 0),
        (header, 0),
        (f"{header}\nsomeday,Tea,1,1,1", 1),
    ):
        result = sales.run_strict_job(
            spark,
            str(tmp_path / "absent") if content is None else deliver(content),
            table_name,
            2023,
        )
        assert result.intake == sales.IngestResult(content is not None, rows_read, 0)
        assert result.stacked().count() == 0
    assert collect_sorted_rows(spark.table(table_name), "sale_day")[-1] == (
        date(2024, 1, 1),
    )


def test_malformed_csv_does_not_overwrite_existing_table(spark, database, deliver):
    sales.run_strict_job(spark, deliver(SALES_CSV), f"{database}.t", 2023)
    with pytest.raises(ValueError, match="line 3"):
        sales.run_strict_job(
            spark,
            deliver(SALES_CSV.replace("Tea,1,", '"Tea,1,')),
            f"{database}.t",
            2023,
        )
    assert spark.table(f"{database}.t").count() == 4


@pytest.mark.parametrize("split_bytes", ["90b", "1m"])
@pytest.mark.parametrize("rule", ["strict", "append"])
def test_fractional_quantities_sum_exactly_regardless_of_partitioning(
    spark, database, deliver, configure, rule, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    fractional_lines = [f"1/{1 + n % 3}/2023,Jam,0.1,1," for n in range(10)]
    ledger_csv = "\n".join(
        [
            SALES_CSV.splitlines()[0],
            *fractional_lines,
            "1/1/2023,Tea,1.0,1,",
            "1/1/2023,Sand,1e300,0,",
        ]
    )

    reports = collect_reports(
        sales.JOBS_BY_RULE[rule](spark, deliver(ledger_csv), f"{database}.t", 2023)
    )

    assert reports["year_products"] == [("Sand", 1e300), ("Jam", 1), ("Tea", 1)]


def test_all_distinct_types_are_logged(spark, database, deliver, tmp_path, caplog):
    caplog.set_level(logging.INFO, "daybook")
    incidents_csv = "\n".join(
        [INCIDENTS_CSV.splitlines()[0], *(f"1/1/2025,web,T{n},1" for n in range(120))]
    )
    run_incident_job(
        spark, deliver(incidents_csv), f"{database}.t", 2025, str(tmp_path / "top")
    )
    assert all(f"'T{n}'" in caplog.text for n in range(120))


@pytest.mark.parametrize("delivered", [True, False])
def test_full_pipeline_trains_model_with_or_without_sales_input(
    spark, database, deliver, tmp_path, odd_dir, delivered
):
    path = deliver(SALES_CSV) if delivered else str(tmp_path / "absent.csv")
    samples_df = read_dataset(spark, odd_dir, "signal_samples")
    initial_network = Network.seeded(SIGNAL_NETWORK, 0)
    export_dir = tmp_path / "reports"

    result = sales.run_all_stages(
        spark,
        path,
        f"{database}.t",
        2023,
        str(export_dir),
        samples_df,
        initial_network,
        f"{database}.model",
    )

    ledger_metrics = {"rows_read": 5, "rows_kept": 4, "rows_stored": 4, "year_sales": 9}
    expected = ledger_metrics if delivered else {"rows_read": 0, "rows_kept": 0}
    training_metrics = {
        "rows_used": result.training.rows_used,
        "final_loss": result.training.losses[19],
    }
    assert (
        dict(collect_sorted_rows(result.summary, "measure", "amount"))
        == expected | training_metrics
    )
    assert spark.catalog.tableExists(f"{database}.t") == delivered
    assert spark.table(f"{database}.model").count() == 77
    assert export_dir.exists() == delivered
    if delivered:
        assert collect_sorted_rows(
            read_export(spark, str(export_dir), result.report.stacked().schema)
        ) == collect_sorted_rows(result.report.stacked())


def test_monthly_ranking_export_preserves_sort_order(
    spark, small_dir, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranking_df = top_corridors_by_month(spark, small_dir, str(tmp_path / "top"))
    assert [
        row[1:] for row in collect_sorted_rows(read_csv(spark, str(tmp_path / "top")))
    ] == collect_sorted_rows(ranking_df)
