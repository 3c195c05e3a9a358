"""Test the physical plan properties that queries depend on to scale."""

import contextlib
import io
import re
from datetime import date

import pytest

from daybook import scratch
from daybook.plans.delays import queries as delays
from daybook.plans.deliveries import queries as deliveries
from daybook.plans.incidents import queries as incidents
from daybook.plans.incidents.records import clean_incidents, incident_table
from daybook.plans.incidents.reports import TYPE_TOTALS_SQL
from daybook.plans.models import queries as models
from daybook.plans.sales import queries as sales
from daybook.session import run_concurrently
from daybook.sources.datasets import read_dataset

EXPECTED_SHUFFLE_COUNTS = {
    sales.sales_clean_strict: 0,
    delays.delay_clean: 0,
    incidents.first_rows: 0,
    deliveries.csv_scan_incidents: 0,
    deliveries.parse_dates_inferred: 0,
    models.network_predict: 0,
    models.random_features: 0,
    incidents.system_monthly_calendar: 1,
    sales.product_monthly_resample: 1,
    sales.sales_days_by_prefix: 1,
    delays.corridor_monthly_totals: 1,
    delays.delay_missing_audit: 1,
    incidents.top_systems_of_year: 2,
    incidents.incident_load_conflicts: 2,
}


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize(
    "query", EXPECTED_SHUFFLE_COUNTS, ids=lambda query: query.__name__
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs_or_cross_joins(
    spark, odd_dir, query
):
    plan = get_query_plan(query(spark, odd_dir))
    assert len(re.findall(r"- Exchange ", plan)) == EXPECTED_SHUFFLE_COUNTS[query]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_plan_parses_dates_once_and_prunes_unused_columns(spark, odd_dir):
    plan = get_query_plan(sales.sales_days_by_prefix(spark, odd_dir), "formatted")
    assert plan.count("RLIKE") == 1
    assert "ReadSchema: struct<sale_date:string,quantity:double,price:double>" in plan


def test_top_k_limit_is_applied_before_shuffle(spark, odd_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        incidents.top_systems_of_year(spark, odd_dir)
    )
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(incidents.top_systems_by_type(spark, odd_dir)),
    )


def test_single_year_query_uses_partition_pruning_and_predicate_pushdown(
    spark, database, odd_dir
):
    table = incident_table(spark, f"{database}.incidents")
    table.append(clean_incidents(read_dataset(spark, odd_dir, "incident_log")))

    plan = get_query_plan(
        table.query(TYPE_TOTALS_SQL, start=date(2025, 1, 1), end=date(2026, 1, 1)),
        "formatted",
    )

    assert re.findall(r"/year=(\d+)", plan) == ["2025"]
    assert (
        "GreaterThanOrEqual(incident_day,2025-01-01), LessThan(incident_day,2026-01-01)"
        in plan
    )


@pytest.mark.parametrize(
    "query", [models.network_predict, models.network_mse_loss, models.network_bce_loss]
)
def test_scoring_codegen_stays_below_jit_method_size_limit(
    spark, odd_dir, configure, query
):
    configure("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(query(spark, odd_dir), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < 8000


def test_run_concurrently_propagates_job_group_and_waits_for_all_steps_before_raising(
    spark,
):
    sc, recorded_job_groups = spark.sparkContext, []

    def run_slow_step():
        spark.range(10).count()
        recorded_job_groups.append(sc.getLocalProperty("spark.jobGroup.id"))

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_step)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert recorded_job_groups == ["nightly"]


def test_intermediate_results_are_staged_in_configured_shared_directory(spark):
    (staged_file,) = scratch.stage(spark.range(1).coalesce(1)).inputFiles()
    assert scratch.shared_folder(spark).removeprefix("file:") in staged_file


def test_scratch_databases_are_dropped_from_metastore(spark):
    database_name = scratch.scratch_database(spark)
    incident_table(spark, f"{database_name}.incidents")
    scratch.drop_scratch_databases()
    assert not spark.catalog.databaseExists(database_name)


def test_scratch_folder_raises_on_cluster_without_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.checkpoint.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.scratch_folder(spark)
