"""Incident ETL job: load a CSV delivery into the incident table and export the most affected systems."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, month

from daybook.functions.dates import DAY_FIRST, month_label
from daybook.networks import Network
from daybook.operators.totals import (
    grand_total,
    monthly_calendar,
    ranked_totals,
    top_totals,
)
from daybook.plans.incidents.records import incident_table, normalize_incidents
from daybook.plans.models.generated import generate_samples
from daybook.plans.models.jobs import run_training
from daybook.plans.models.recipes import CONTROL
from daybook.plans.reporting import (
    FullRun,
    DeliveryOverview,
    distinct_categories,
    create_metrics_df,
    monthly_category_totals,
    overview,
    to_report_section,
    union_by_name,
)
from daybook.scratch import checkpoint, stage_with_metrics
from daybook.session import run_concurrently
from daybook.sources import layouts
from daybook.sources.csv_files import export_csv, scan_csv
from daybook.tables import Load

TOP_SYSTEMS = 3


@dataclass(frozen=True)
class IncidentReport:
    """Results of the incident job.

    ``types``, ``by_type`` and ``by_month`` are computed from the input ``delivery``, including duplicates.
    ``year_total`` and ``top_systems`` are computed from the target table, which is deduplicated by key.
    """

    year: int
    delivery: DataFrame
    overview: DeliveryOverview
    load: Load
    types: DataFrame
    by_type: DataFrame
    by_month: DataFrame
    year_total: DataFrame
    top_systems: DataFrame

    def stacked(self) -> DataFrame:
        """Union the four reports as ``report``, ``place``, ``item`` and ``total``."""
        total, rank = col("total"), col("place")
        sections = [
            to_report_section(
                "by_type", self.by_type, col("incident_type"), total, rank
            ),
            to_report_section(
                "by_month",
                self.by_month,
                month_label(col("month")),
                total,
                month("month"),
            ),
            to_report_section(
                "year_total", self.year_total, lit(self.year), total, lit(1)
            ),
            to_report_section(
                "top_systems", self.top_systems, col("system_name"), total, rank
            ),
        ]
        return union_by_name(sections).select(
            "report", "place", "item", col("value").alias("total")
        )


def run_incident_job(
    spark: SparkSession,
    input_path: str,
    table: str,
    year: int,
    export_dir: str,
    date_format: str = DAY_FIRST,
    **csv_options,
) -> IncidentReport:
    """Clean and aggregate a delivery, insert new keys into ``table`` and report on ``year`` from that table.

    The top systems are exported to ``export_dir`` with the header ``System,Total``. A rerun inserts only the
    rows with a missing system name. ``csv_options`` are passed to ``scan_csv``.
    """
    layout = (
        *layouts.INCIDENTS,
        layouts.Field("Date", "incident_day", "date", date_format),
    )
    staged_df, read_metrics = stage_with_metrics(
        scan_csv(spark, input_path, layout, **csv_options), rows=count("*")
    )
    cleaned_df = normalize_incidents(staged_df)
    target_table = incident_table(spark, table)

    def compute_totals() -> tuple[DataFrame, DataFrame, DataFrame]:
        totals_df = monthly_category_totals(
            cleaned_df, "incident_day", "incident_type", "incident_count"
        )
        by_month_df = monthly_calendar(
            totals_df, "month", {"total": "incident_count"}, year
        ).drop("row_count")
        return (
            distinct_categories(totals_df, "incident_type"),
            ranked_totals(totals_df, "incident_type", "incident_count"),
            by_month_df,
        )

    def load_and_export() -> tuple[Load, DataFrame]:
        load = target_table.append(cleaned_df)
        top_df = top_totals(
            target_table.read_year(year), "system_name", "incident_count", TOP_SYSTEMS
        )
        top_df = checkpoint(top_df.orderBy("place"))
        export_csv(
            top_df.select("system_name", "total").toDF("System", "Total"), export_dir
        )
        return load, top_df

    input_overview, (types_df, by_type_df, by_month_df), (load, top_systems_df) = (
        run_concurrently(
            spark,
            lambda: overview(staged_df, "incident_day", read_metrics["rows"]),
            compute_totals,
            load_and_export,
        )
    )
    year_total_df = grand_total(target_table.read_year(year), "incident_count")
    return IncidentReport(
        year,
        staged_df,
        input_overview,
        load,
        types_df,
        by_type_df,
        by_month_df,
        year_total_df,
        top_systems_df,
    )


def run_all_stages(
    spark: SparkSession,
    input_path: str,
    table: str,
    year: int,
    export_dir: str,
    start: Network,
    model_table: str,
    seed: int = 0,
    date_format: str = DAY_FIRST,
    **csv_options,
) -> FullRun[IncidentReport]:
    """Run the incident job, then train the control classifier on one synthetic sample per input row.

    The labels are random, so the loss is a baseline for data with no signal. The summary has an ``amount``
    for each metric, the ``system_name`` for each exported rank and the training ``loss``.
    """
    report = run_incident_job(
        spark, input_path, table, year, export_dir, date_format, **csv_options
    )
    training = run_training(
        generate_samples(report.delivery, "row_id", CONTROL, seed),
        CONTROL,
        start,
        model_table,
    )
    metrics = [
        ("analysis", "rows_read", None, report.overview.row_count, None),
        ("analysis", "rows_kept", None, report.load.rows_offered, None),
        (
            "database",
            "rows_stored",
            None,
            incident_table(spark, table).rows_stored(),
            None,
        ),
        ("database", "year_total", None, report.year_total.first().total, None),
        *(
            ("export", f"place_{row.place}", row.system_name, row.total, None)
            for row in report.top_systems.collect()
        ),
        ("training", "rows_used", None, training.rows_used, training.final_loss),
    ]
    schema = (
        "stage string, measure string, system_name string, amount bigint, loss double"
    )
    return FullRun(report, training, create_metrics_df(spark, schema, metrics))
