"""Delay ETL job: load a CSV delivery into the delay table and export the most delayed corridors."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from daybook.functions.dates import ISO, month_label
from daybook.networks import Network
from daybook.operators.totals import grand_total, group_totals, monthly_calendar
from daybook.plans.delays.records import (
    LOG_ORDER,
    parse_delay_dates,
    delay_table,
    log_to_table_rows,
    normalize_delays,
)
from daybook.plans.delays.reports import (
    audit_missing_delay_values,
    top_delayed_corridors,
)
from daybook.plans.models.jobs import run_training
from daybook.plans.models.recipes import HIGH_DELAY
from daybook.plans.reporting import (
    FullRun,
    DeliveryOverview,
    distinct_categories,
    create_metrics_df,
    monthly_category_totals,
    overview,
    to_report_section,
    union_by_name,
    stage_summary,
)
from daybook.scratch import checkpoint, stage_with_metrics
from daybook.session import run_concurrently
from daybook.sources import layouts
from daybook.sources.csv_files import export_csv, scan_csv
from daybook.tables import Load

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DelayReport:
    """Results of the delay job.

    ``missing``, ``types``, ``by_type`` and ``by_month`` are computed from the input, including duplicates.
    ``missing`` maps each column to its missing value counts before and after filling. ``year_total`` and
    ``top_corridors`` are computed from the target table, which is deduplicated by key.
    """

    year: int
    overview: DeliveryOverview
    missing: dict[str, tuple[int, int]]
    load: Load
    types: DataFrame
    by_type: DataFrame
    by_month: DataFrame
    year_total: DataFrame
    top_corridors: DataFrame

    def stacked(self) -> DataFrame:
        """Union the four reports and the inserted row count as ``report``, ``item``, ``place`` and ``total``."""
        total = col("total")
        inserted_count_df = create_metrics_df(
            self.by_type.sparkSession, "total bigint", [(self.load.rows_inserted,)]
        )
        sections = [
            to_report_section("by_type", self.by_type, col("delay_type"), total),
            to_report_section(
                "by_month", self.by_month, month_label(col("month")), total
            ),
            to_report_section("year_total", self.year_total, lit(self.year), total),
            to_report_section(
                "top_corridors",
                self.top_corridors,
                col("corridor"),
                col("total_minutes"),
                col("place"),
            ),
            to_report_section("load", inserted_count_df, lit("rows_inserted"), total),
        ]
        return union_by_name(sections).withColumnRenamed("value", "total")


def run_delay_job(
    spark: SparkSession,
    input_path: str,
    table: str,
    year: int,
    export_dir: str,
    date_format: str = ISO,
    **csv_options,
) -> DelayReport:
    """Audit, clean and aggregate a delivery, insert new keys into ``table`` and report on ``year`` from that table.

    The top corridors are exported to ``export_dir`` with the header ``Corridor,Total_Minutes``. The load is
    idempotent: a rerun inserts no rows. ``csv_options`` are passed to ``scan_csv``.
    """
    parsed_df = parse_delay_dates(
        scan_csv(spark, input_path, layouts.DELAYS, **csv_options), date_format
    )
    staged_df, read_metrics = stage_with_metrics(parsed_df, rows=count("*"))
    cleaned_df = normalize_delays(staged_df)
    target_table = delay_table(spark, table)

    def profile_input() -> tuple[DeliveryOverview, dict[str, tuple[int, int]]]:
        missing_counts = {
            name: (before, after)
            for name, before, after in audit_missing_delay_values(staged_df).collect()
        }
        log.info("missing values before and after filling: %s", missing_counts)
        return overview(staged_df, "delay_day", read_metrics["rows"]), missing_counts

    def compute_totals() -> tuple[DataFrame, DataFrame, DataFrame]:
        totals_df = monthly_category_totals(
            cleaned_df, "delay_day", "delay_type", "minutes_delayed"
        )
        by_type_df = group_totals(
            totals_df, ["delay_type"], {"total": "minutes_delayed"}
        )
        by_month_df = monthly_calendar(
            totals_df, "month", {"total": "minutes_delayed"}, year
        )
        return (
            distinct_categories(totals_df, "delay_type"),
            by_type_df.drop("row_count"),
            by_month_df.drop("row_count"),
        )

    def load_and_export() -> tuple[Load, DataFrame]:
        load = target_table.append(log_to_table_rows(cleaned_df), order=LOG_ORDER)
        top_df = checkpoint(
            top_delayed_corridors(target_table.read_year(year)).orderBy("place")
        )
        export_csv(
            top_df.select("corridor", "total_minutes").toDF(
                "Corridor", "Total_Minutes"
            ),
            export_dir,
        )
        return load, top_df

    (
        (input_overview, missing_counts),
        (types_df, by_type_df, by_month_df),
        (load, top_df),
    ) = run_concurrently(spark, profile_input, compute_totals, load_and_export)
    year_total_df = grand_total(target_table.read_year(year), "minutes_delayed")
    return DelayReport(
        year,
        input_overview,
        missing_counts,
        load,
        types_df,
        by_type_df,
        by_month_df,
        year_total_df,
        top_df,
    )


def run_all_stages(
    spark: SparkSession,
    input_path: str,
    table: str,
    year: int,
    export_dir: str,
    samples: DataFrame,
    start: Network,
    model_table: str,
    date_format: str = ISO,
    **csv_options,
) -> FullRun[DelayReport]:
    """Run the delay job, then train the high-delay classifier on the corridor readings in ``samples``.

    The summary has an ``amount`` for each metric. The export stage reports one metric per exported corridor.
    """
    report = run_delay_job(
        spark, input_path, table, year, export_dir, date_format, **csv_options
    )
    training = run_training(samples, HIGH_DELAY, start, model_table)
    metrics = [
        ("analysis", "rows_read", report.overview.row_count),
        (
            "analysis",
            "total_minutes",
            grand_total(report.by_type, "total").first().total,
        ),
        ("database", "rows_inserted", report.load.rows_inserted),
        ("database", "year_minutes", report.year_total.first().total),
        *(
            ("export", row.corridor, row.total_minutes)
            for row in report.top_corridors.collect()
        ),
    ]
    return FullRun(report, training, stage_summary(spark, metrics, training))
