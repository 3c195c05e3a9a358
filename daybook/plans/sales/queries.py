"""Queries on the ``sales_ledger`` dataset in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, year

from daybook.functions.dates import day_text, month_start
from daybook.operators.sketches import estimate_frequent_values
from daybook.plans import sql
from daybook.plans.reporting import create_metrics_df
from daybook.plans.sales import backfill, records, reports
from daybook.scratch import scratch_database
from daybook.sources.datasets import read_dataset
from daybook.tables import SnapshotTable

log = logging.getLogger(__name__)

REPORT_YEAR = 2023


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "sales_ledger")


def _read_imputed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_sale_dates(
        records.impute_with_mean(_read_ledger(spark, data_dir))
    )


def _read_strict_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.clean_strict(records.parse_sale_dates(_read_ledger(spark, data_dir)))


def _repaired_sql(default_price: str) -> str:
    return f"""
    SELECT *, quantity * price AS total FROM (
        SELECT row_id, {sql.parse_day_first("sale_date")} AS sale_day, {sql.fill_empty("product", "Unknown")} AS product,
               coalesce({sql.finite_or_null("quantity")}, 0) AS quantity,
               coalesce({sql.finite_or_null("price")}, {default_price}) AS price
        FROM sales_ledger)"""


MEAN_FILLED_SQL = _repaired_sql(
    "(SELECT avg(price) FROM sales_ledger WHERE isfinite(price))"
)
ZERO_FILLED_SQL = _repaired_sql("0")
STRICT_SQL = f"SELECT * FROM ({ZERO_FILLED_SQL}) WHERE sale_day IS NOT NULL"


def sales_clean_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales with missing products and quantities defaulted, prices mean-imputed and totals recomputed."""
    return _read_imputed_sales(spark, data_dir).select(
        *records.COLUMNS, "price_imputed"
    )


SALES_CLEAN_IMPUTED_SQL = f"""
SELECT repaired.*, {sql.finite_or_null("raw.price")} IS NULL AS price_imputed
FROM ({MEAN_FILLED_SQL}) AS repaired JOIN sales_ledger AS raw USING (row_id)"""


def sales_clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with valid dates and nulls filled, adding the date string, year and month. Log the row count."""
    cleaned_df = _read_strict_sales(spark, data_dir)
    sale_day = col("sale_day")
    log.info("kept %d sales", cleaned_df.count())
    date_columns = (
        day_text(sale_day).alias("day_text"),
        year(sale_day).alias("sale_year"),
        month_start(sale_day).alias("sale_month"),
    )
    return cleaned_df.select(
        "row_id", sale_day, *date_columns, "product", "quantity", "price", "total"
    )


SALES_CLEAN_STRICT_SQL = f"""
SELECT row_id, sale_day, sale_day::VARCHAR AS day_text, year(sale_day)::INT AS sale_year,
       date_trunc('month', sale_day)::DATE AS sale_month, product, quantity, price, total
FROM ({STRICT_SQL})"""


def sales_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose recorded total is missing or differs from the recomputed total, with the reason."""
    return reports.total_mismatches(_read_ledger(spark, data_dir))


SALES_TOTAL_MISMATCHES_SQL = f"""
SELECT row_id, {sql.finite_or_null("raw.total")} AS recorded_total, repaired.total AS repaired_total,
       CASE WHEN recorded_total IS NULL THEN 'missing_total'
            WHEN isfinite(raw.quantity) AND isfinite(raw.price) THEN 'wrong_total'
            ELSE 'missing_input' END AS reason
FROM ({MEAN_FILLED_SQL}) AS repaired JOIN sales_ledger AS raw USING (row_id)
WHERE recorded_total IS NULL OR abs(recorded_total - repaired_total) > 0.01"""


def sales_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded and recomputed sales per month, and count the rows whose recorded total is overridden."""
    return reports.repair_impact(_read_ledger(spark, data_dir))


SALES_REPAIR_IMPACT_SQL = f"""
WITH compared AS (
    SELECT sale_day, coalesce({sql.finite_or_null("raw.total")}, repaired.total) AS recorded, repaired.total AS recomputed
    FROM ({MEAN_FILLED_SQL}) AS repaired JOIN sales_ledger AS raw USING (row_id))
SELECT coalesce({sql.month_label("sale_day")}, 'undated') AS month_label, count(*) AS row_count,
       count(*) FILTER (abs(recorded - recomputed) > 0.01) AS overruled_rows,
       round(sum(recorded), 4) AS recorded_sales, round(sum(recomputed), 4) AS repaired_sales
FROM compared GROUP BY 1"""


def product_monthly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series per product, from its first to its last sale in the report year."""
    return reports.product_monthly_series(
        _read_strict_sales(spark, data_dir), REPORT_YEAR
    )


PRODUCT_MONTHLY_RESAMPLE_SQL = f"""
WITH sales AS (SELECT *, month(sale_day) AS month_no FROM ({STRICT_SQL}) WHERE year(sale_day) = 2023),
spans AS (
    SELECT product, unnest(generate_series(min(month_no), max(month_no))) AS month_no FROM sales GROUP BY product)
SELECT product, printf('2023-%02d', month_no) AS month_label, count(row_id) AS row_count,
       round(coalesce(sum(total), 0), 4) AS total
FROM spans LEFT JOIN sales USING (product, month_no) GROUP BY ALL"""


def product_ranking_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by quantity sold within each year."""
    return reports.yearly_ranking(_read_strict_sales(spark, data_dir))


PRODUCT_RANKING_BY_YEAR_SQL = f"""
WITH totals AS (
    SELECT year(sale_day)::INT AS sale_year, product, round(sum(quantity), 4) AS total_quantity,
           round(sum(total), 4) AS total_sales
    FROM ({STRICT_SQL}) GROUP BY ALL)
SELECT sale_year, product, row_number() OVER (PARTITION BY sale_year ORDER BY total_quantity DESC, product) AS place,
       total_quantity, total_sales
FROM totals"""


def sales_days_by_prefix(
    spark: SparkSession, data_dir: str, prefix: str = str(REPORT_YEAR)
) -> DataFrame:
    """Return daily sales for the year, month or day specified by ``prefix``."""
    return reports.daily_totals(_read_strict_sales(spark, data_dir), prefix)


SALES_DAYS_BY_PREFIX_SQL = f"""
SELECT sale_day::VARCHAR AS day_text, count(*) AS row_count, round(sum(total), 4) AS total
FROM ({STRICT_SQL}) WHERE day_text LIKE '2023%' GROUP BY ALL"""


def sales_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare, per month, what the imputed, strict and append rules would store from the same ledger."""
    return reports.compare_load_rules(_read_ledger(spark, data_dir))


SALES_VARIANT_COMPARISON_SQL = f"""
WITH kept AS (
    (SELECT 'imputed' AS load_rule, sale_day, total FROM ({MEAN_FILLED_SQL})
     QUALIFY row_number() OVER (PARTITION BY sale_day, product ORDER BY row_id) = 1)
    UNION ALL SELECT 'strict', sale_day, total FROM ({STRICT_SQL})
    UNION ALL SELECT 'append', sale_day, total FROM ({ZERO_FILLED_SQL}))
SELECT load_rule, coalesce({sql.month_label("sale_day")}, 'undated') AS month_label, count(*) AS stored_rows,
       round(sum(total), 4) AS stored_total
FROM kept GROUP BY ALL"""


def sales_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the imputed ledger into a keyed table twice and return its rows. The second load inserts nothing."""
    table = records.keyed_sales_table(spark, f"{scratch_database(spark)}.sales")
    batch_df = records.truncate_quantities(_read_imputed_sales(spark, data_dir))
    table.append(batch_df)
    table.append(batch_df)
    return table.read().select(*records.COLUMNS)


KEYED_SALES_SQL = f"""
SELECT * REPLACE (try_cast(trunc(quantity) AS BIGINT) AS quantity) FROM ({MEAN_FILLED_SQL})
QUALIFY row_number() OVER (PARTITION BY sale_day, product ORDER BY row_id) = 1"""


def sales_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ledger to a keyless table twice and return the insert count and table metrics after each load."""
    table_name = f"{scratch_database(spark)}.sales"
    batch_df = records.parse_sale_dates(
        records.impute_with_zero(_read_ledger(spark, data_dir))
    )
    load_metrics = []
    for _ in range(2):
        table = records.keyless_sales_table(spark, table_name)
        load = table.append(batch_df)
        stats_df = table.read().agg(
            count("*"), count_if(isnull("sale_day")), coalesce(F.sum("total"), lit(0))
        )
        load_metrics.append((load.load_no, load.rows_inserted, *stats_df.first()))
    schema_ddl = "load_no int, rows_inserted bigint, rows_stored bigint, undated_rows bigint, total_stored double"
    return create_metrics_df(spark, schema_ddl, load_metrics)


SALES_APPEND_LOAD_SQL = f"""
WITH delivery AS (
    SELECT unnest([1, 2]) AS load_no, count(*) AS sales, count(*) FILTER (sale_day IS NULL) AS undated,
           coalesce(sum(total), 0) AS amount
    FROM ({ZERO_FILLED_SQL}))
SELECT load_no, sales AS rows_inserted, load_no * sales AS rows_stored, load_no * undated AS undated_rows,
       load_no * amount AS total_stored
FROM delivery"""


def sales_replace_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned sales, overwrite them with a deduplicated snapshot and return the result."""
    table = SnapshotTable(spark, f"{scratch_database(spark)}.sales")
    cleaned_df = _read_strict_sales(spark, data_dir)
    table.create(cleaned_df.schema)
    table.replace(cleaned_df)
    records.deduplicate_stored_sales(table)
    return table.read()


UNIQUE_SALES_SQL = f"""
SELECT * FROM ({STRICT_SQL})
QUALIFY row_number() OVER (PARTITION BY sale_day, product, quantity, price ORDER BY row_id) = 1"""


def sales_date_backfill(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Backfill the sales that a strict load drops and return the recovered and quarantined rows."""
    ledger_df, database = _read_ledger(spark, data_dir), database or scratch_database(
        spark
    )
    table, quarantine = (
        backfill.ledger_table(spark, f"{database}.{name}")
        for name in ("sales", "undated_sales")
    )
    backfill.store_strictly_dated(ledger_df, table)
    backfill.backfill_dates(ledger_df, table, quarantine)
    return backfill.backfilled_rows(table, quarantine)


BACKFILLED_SALES_SQL = f"""
WITH odd AS (
    SELECT row_id, repaired.product, repaired.total, {sql.trimmed("sale_date")} AS written,
           regexp_extract(written, '[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$') AS clock,
           left(written, length(written) - length(clock)) AS rest
    FROM ({ZERO_FILLED_SQL}) AS repaired JOIN sales_ledger USING (row_id) WHERE sale_day IS NULL),
tried AS (
    SELECT *, {sql.parse_iso_date("rest")} AS iso, {sql.parse_day_first("rest")} AS day_first,
           coalesce(iso, day_first, {sql.parse_month_first("rest")}) AS sale_day
    FROM odd)
SELECT row_id, sale_day IS NOT NULL AS recovered,
       CASE sale_day WHEN iso THEN 'yyyy-MM-dd' WHEN day_first THEN 'd/M/yyyy' WHEN sale_day THEN 'M/d/yyyy'
       END AS date_pattern,
       sale_day, sale_day::VARCHAR || ' ' || if(clock = '', '00:00', clock[2:])::TIME::VARCHAR AS sold_at,
       product, total
FROM tried"""


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of a keyed load: approximate distinct product and key counts, per month and overall."""
    return reports.load_size_estimates(
        records.parse_sale_dates(_read_ledger(spark, data_dir))
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products in at least 0.5% of ledger rows, and none below 0.4%, with estimated row counts."""
    frequent_df = estimate_frequent_values(
        records.fill_missing_products(_read_ledger(spark, data_dir)),
        "product",
        share=0.005,
        slack=0.001,
    )
    return frequent_df.withColumnRenamed("row_count", "ledger_rows")
