"""Sales jobs that load a CSV ledger into a table and build a yearly report, one job per cleaning rule.

Every job passes ``csv_options`` through to ``scan_csv``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from daybook.functions.dates import DAY_FIRST, in_year, month_label, month_start
from daybook.functions.numbers import exact_sum, truncate
from daybook.networks import Network
from daybook.operators.cleaning import value_or_null
from daybook.operators.totals import (
    grand_total,
    group_totals,
    monthly_resample,
    monthly_totals,
    ranked_totals,
)
from daybook.plans.models.jobs import run_training
from daybook.plans.models.recipes import SIGNAL_FLAG
from daybook.plans.reporting import (
    FullRun,
    preview,
    to_report_section,
    union_by_name,
    stage_summary,
)
from daybook.plans.sales import records
from daybook.scratch import checkpoint, stage_with_metrics
from daybook.session import run_concurrently
from daybook.sources import layouts
from daybook.sources.csv_files import (
    export_csv,
    empty_dataframe,
    scan_csv,
    scan_csv_if_present,
)
from daybook.tables import SnapshotTable
from daybook.tables.catalog import observe_row_count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """Outcome of ingesting an input batch."""

    input_found: bool
    rows_read: int
    rows_written: int


@dataclass(frozen=True)
class SalesReport:
    """Reports produced by a sales job, each with its amount in ``total``.

    ``product_quantity`` and ``monthly_sales`` cover the cleaned input batch, including duplicates.
    ``year_sales`` and ``year_products`` cover the stored table.
    """

    year: int
    intake: IngestResult
    product_quantity: DataFrame
    monthly_sales: DataFrame
    year_sales: DataFrame
    year_products: DataFrame

    def stacked(self) -> DataFrame:
        """Union the four reports as ``report``, ``item``, ``place`` (null unless ranked) and ``amount``."""
        reports = {
            "product_quantity": (self.product_quantity, col("product")),
            "monthly_sales": (self.monthly_sales, month_label(col("month"))),
            "year_sales": (self.year_sales, lit(self.year)),
            "year_products": (self.year_products, col("product")),
        }
        amount = col("total").cast("double")
        sections = (
            to_report_section(
                name, df, item, amount, col("place") if "place" in df.columns else None
            )
            for name, (df, item) in reports.items()
        )
        return union_by_name(sections).withColumnRenamed("value", "amount")


def run_imputed_job(
    spark: SparkSession,
    input_path: str,
    table: str,
    year: int,
    date_format: str = DAY_FIRST,
    **csv_options,
) -> SalesReport:
    """Impute missing prices with the mean and store one row per day and product. The job is idempotent."""
    parsed_df = records.parse_sale_dates(
        scan_csv(spark, input_path, layouts.SALES, **csv_options), date_format
    )
    staged_df, metrics = stage_with_metrics(
        parsed_df, mean_price=avg(value_or_null(parsed_df, "price"))
    )
    imputed_df = records.impute_with_price(staged_df, metrics["mean_price"])
    sales = records.keyed_sales_table(spark, table)
    load = sales.append(records.truncate_quantities(imputed_df))
    stored_df = sales.read_year(year)
    return SalesReport(
        year=year,
        intake=IngestResult(True, load.rows_offered, load.rows_inserted),
        product_quantity=group_totals(imputed_df, ["product"], {"total": "quantity"}),
        monthly_sales=monthly_totals(
            imputed_df.filter(in_year(col("sale_day"), year)),
            "sale_day",
            {"total": "total"},
        ),
        year_sales=grand_total(stored_df, "total"),
        year_products=ranked_totals(stored_df, "product", "quantity"),
    )


def run_append_job(
    spark: SparkSession,
    input_path: str,
    table: str,
    year: int,
    date_format: str = DAY_FIRST,
    **csv_options,
) -> SalesReport:
    """Append every row to a keyless table. The job is not idempotent: a rerun duplicates the rows."""
    ledger_df = scan_csv(spark, input_path, _dated_layout(date_format), **csv_options)
    sales = records.keyless_sales_table(spark, table)
    load = sales.append(records.impute_with_zero(ledger_df))
    # The load contains exactly the cleaned batch, so read it back to avoid parsing the CSV twice.
    cleaned_df = sales.read_load(load.load_no).select(*records.COLUMNS)
    stored_df = sales.read_year(year)
    preview(
        cleaned_df.withColumns(
            {
                "original_day": col("sale_day"),
                "sale_month": month_start(col("sale_day")),
            }
        )
    )
    return SalesReport(
        year=year,
        intake=IngestResult(True, load.rows_offered, load.rows_inserted),
        product_quantity=group_totals(cleaned_df, ["product"], {"total": "quantity"}),
        monthly_sales=monthly_totals(cleaned_df, "sale_day", {"total": "total"}),
        year_sales=grand_total(stored_df, "total"),
        year_products=ranked_totals(stored_df, "product", "quantity"),
    )


def replace_sales(
    sales: SnapshotTable, input_path: str, date_format: str = DAY_FIRST, **csv_options
) -> IngestResult:
    """Overwrite the sales table with the input rows that have a valid date, without staging them.

    The table is left unchanged if the input is missing, empty or has no valid dates. Malformed input is rejected.
    """
    ledger_df, input_found = scan_csv_if_present(
        sales.spark, input_path, _dated_layout(date_format), **csv_options
    )
    if not input_found:
        return IngestResult(False, 0, 0)
    ledger_df, observation = observe_row_count(ledger_df)
    rows_written = sales.replace(
        records.clean_strict(ledger_df).sortWithinPartitions("sale_day")
    )
    ingest_result = IngestResult(True, observation.get["rows"], rows_written)
    log.info(
        "kept and stored %d of %d rows",
        ingest_result.rows_written,
        ingest_result.rows_read,
    )
    return ingest_result


def run_strict_job(
    spark: SparkSession,
    input_path: str,
    table: str,
    year: int,
    date_format: str = DAY_FIRST,
    **csv_options,
) -> SalesReport:
    """Drop undated rows and overwrite the table. If no rows remain, the table is unchanged and reports are empty."""
    sales = SnapshotTable(spark, table)
    ingest_result = replace_sales(sales, input_path, date_format, **csv_options)
    stored_df = (
        sales.read()
        if ingest_result.rows_written
        else empty_dataframe(spark, _dated_layout(date_format))
    )
    # Pre-aggregate so that all four reports share a single table scan.
    agg_exprs = exact_sum(col("quantity")).alias("quantity"), F.sum("total").alias(
        "total"
    )
    stored_df = checkpoint(
        stored_df.groupBy(
            "product", month_start(col("sale_day")).alias("sale_day")
        ).agg(*agg_exprs)
    )
    year_df = stored_df.filter(in_year(col("sale_day"), year))
    year_sales_df = grand_total(year_df, "total")
    all_products_df, year_products_df = run_concurrently(
        spark,
        *(
            partial(ranked_totals, df, "product", "quantity")
            for df in (stored_df, year_df)
        ),
    )
    return SalesReport(
        year=year,
        intake=ingest_result,
        product_quantity=all_products_df,
        monthly_sales=monthly_resample(stored_df, "sale_day", {"total": "total"}, year),
        year_sales=(
            year_sales_df
            if ingest_result.rows_written
            else year_sales_df.filter(lit(False))
        ),
        year_products=year_products_df.withColumn("total", truncate(col("total"))),
    )


JOBS_BY_RULE = {
    "imputed": run_imputed_job,
    "strict": run_strict_job,
    "append": run_append_job,
}


def run_all_stages(
    spark: SparkSession,
    input_path: str,
    table: str,
    year: int,
    export_dir: str,
    samples: DataFrame,
    start: Network,
    model_table: str,
    date_format: str = DAY_FIRST,
    **csv_options,
) -> FullRun[SalesReport]:
    """Analyse and store the ledger using the strict rule, then train the signal network on ``samples``.

    The combined reports are exported to ``export_dir``. Training does not depend on the ledger, so it runs
    even if there is nothing to store or export.
    """
    report = run_strict_job(spark, input_path, table, year, date_format, **csv_options)
    metrics = [
        ("analysis", "rows_read", report.intake.rows_read),
        ("analysis", "rows_kept", report.intake.rows_written),
    ]
    if report.intake.rows_written:
        export_csv(report.stacked(), export_dir)
        metrics.append(("database", "rows_stored", report.intake.rows_written))
        metrics.append(("database", "year_sales", report.year_sales.first().total))
    training = run_training(samples, SIGNAL_FLAG, start, model_table)
    return FullRun(report, training, stage_summary(spark, metrics, training))


def _dated_layout(date_format: str) -> layouts.Layout:
    return layouts.with_date_parsing(layouts.SALES, "sale_day", date_format)
