"""Queries on the unparsed files in ``csv_lines`` and on the raw logs in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybook.functions.csv_fields import COMMON_MARKERS
from daybook.functions.dates import DAY_FIRST, month_start, parse_date
from daybook.operators.dating import infer_date_format
from daybook.operators.profiling import profile_columns
from daybook.plans import sql
from daybook.plans.deliveries import untyped
from daybook.plans.reporting import union_by_name
from daybook.scratch import scratch_database, scratch_folder
from daybook.sources import csv_lines, layouts
from daybook.sources.csv_files import export_csv, read_export
from daybook.sources.datasets import read_dataset

_DATE_COLUMNS = {
    "incident_log": "incident_date",
    "incident_updates": "incident_date",
    "delay_log": "delay_date",
}

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

SPLIT_LINES_SQL = f"""
WITH unmarked AS (
    SELECT file_name, line_no, if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text) AS line
    FROM csv_lines),
split AS (
    SELECT *, CASE WHEN line <> '' AND regexp_full_match(',' || line, '(?:,{_FIELD_PATTERN})+') THEN
        [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(',' || line, ',{_FIELD_PATTERN}', 1)] END AS fields
    FROM unmarked)
SELECT split.*, first_line.fields AS names,
       [if(field IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None'), NULL, field) FOR field IN split.fields] AS cells,
       split.line_no <> 1 AND len(split.fields) <= len(first_line.fields) AS accepted
FROM split LEFT JOIN (FROM split WHERE line_no = 1) AS first_line USING (file_name)"""


def accepted_lines_sql(folder: str) -> str:
    """Build SQL that selects a folder's accepted lines, with one string column per header in its layout."""
    headers = [field.header for field in layouts.BY_FOLDER[folder]]
    select_list = ", ".join(
        f"cells[list_position(names, '{header}')] AS {header.lower()}_cell"
        for header in headers
    )
    return f"""
    SELECT file_name, line_no, {select_list} FROM ({SPLIT_LINES_SQL})
    WHERE accepted AND starts_with(file_name, '{folder}/') AND list_has_all(names, {headers})"""


def _is_decimal_sql(text: str) -> str:
    return f"regexp_full_match({text}, '-?[0-9]+([.][0-9]+)?')"


def integer_sql(text: str) -> str:
    return f"CASE WHEN {_is_decimal_sql(text)} THEN try_cast(split_part({text}, '.', 1) AS BIGINT) END"


def _float_sql(text: str) -> str:
    return f"CASE WHEN {_is_decimal_sql(text)} THEN try_cast({text} AS DOUBLE) END"


def csv_scan_incidents(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Parse incident files into typed rows. Rejected records are quarantined once, with the rejection reason."""
    lines_df = csv_lines.filter_by_folder(
        read_dataset(spark, data_dir, "csv_lines"), "incidents"
    )
    scan = csv_lines.scan_lines(lines_df, layouts.INCIDENTS)
    csv_lines.quarantine(
        scan.rejected, quarantine_dir or f"{scratch_folder(spark)}/quarantine"
    )
    return scan.accepted


SCANNED_INCIDENTS_SQL = f"""
SELECT file_name, line_no, date_cell AS incident_date, system_cell AS system_name, incident_type_cell AS incident_type,
       {integer_sql("count_cell")} AS incident_count
FROM ({accepted_lines_sql("incidents")})"""


def csv_scan_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sales files with day-first dates into typed rows and log the rejection counts."""
    lines_df = csv_lines.filter_by_folder(
        read_dataset(spark, data_dir, "csv_lines"), "sales"
    )
    scan = csv_lines.scan_lines(
        lines_df, layouts.with_date_parsing(layouts.SALES, "sale_day", DAY_FIRST)
    )
    csv_lines.count_rejections(scan.rejected)
    sale_month = month_start(col("sale_day")).alias("sale_month")
    return scan.accepted.select(
        "file_name",
        "line_no",
        "sale_day",
        sale_month,
        "product",
        "quantity",
        "price",
        "total",
    )


SCANNED_SALES_SQL = f"""
SELECT file_name, line_no, {sql.parse_day_first("date_cell")} AS sale_day, date_trunc('month', sale_day)::DATE AS sale_month,
       product_cell AS product, {_float_sql("quantity_cell")} AS quantity, {_float_sql("price_cell")} AS price,
       {_float_sql("total_cell")} AS total
FROM ({accepted_lines_sql("sales")})"""


def csv_validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each input file's header and count its valid and malformed lines."""
    return csv_lines.validate_files(
        read_dataset(spark, data_dir, "csv_lines"), layouts.BY_FOLDER
    )


VALIDATED_FILES_SQL = f"""
WITH lines AS (SELECT *, coalesce(len(names), 0)::INT AS header_fields FROM ({SPLIT_LINES_SQL}))
SELECT file_name,
       coalesce(list_has_all(names, CASE
           WHEN starts_with(file_name, 'sales/') THEN ['Date', 'Product', 'Quantity', 'Price', 'Total']
           WHEN starts_with(file_name, 'incidents/') THEN ['Date', 'System', 'Incident_Type', 'Count']
           WHEN starts_with(file_name, 'delays/') THEN ['Date', 'Corridor', 'Delay_Type', 'Minutes_Delayed']
       END), false) AS header_ok,
       header_fields,
       count(*) FILTER (line_no <> 1 AND line = '') AS empty_lines,
       count(*) FILTER (line_no <> 1 AND line <> '' AND fields IS NULL) AS broken_lines,
       count(*) FILTER (line_no <> 1 AND len(fields) < header_fields) AS short_lines,
       count(*) FILTER (line_no <> 1 AND len(fields) > header_fields) AS long_lines,
       count(*) FILTER (line_no <> 1 AND len(fields) = header_fields) AS good_lines
FROM lines GROUP BY 1, 2, 3"""


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema from all of its values to detect schema drift."""
    return csv_lines.infer_schemas(read_dataset(spark, data_dir, "csv_lines"))


INFERRED_SCHEMAS_SQL = f"""
WITH numbered AS (
    SELECT *, unnest(range(1, len(names) + 1))::INT AS column_no FROM ({SPLIT_LINES_SQL}) WHERE names IS NOT NULL),
all_cells AS (SELECT *, names[column_no] AS column_name, if(accepted, cells[column_no], NULL) AS cell FROM numbered)
SELECT file_name, column_no, column_name,
       CASE WHEN count(*) FILTER (accepted) = 0 OR bool_or(NOT {_is_decimal_sql("cell")}) THEN 'text'
            WHEN bool_or(accepted AND (cell IS NULL OR contains(cell, '.'))) THEN 'float'
            ELSE 'integer' END AS inferred_type,
       count(*) FILTER (accepted) AS row_count, count(*) FILTER (accepted AND cell IS NULL) AS missing_count
FROM all_cells GROUP BY 1, 2, 3"""


def csv_load_untyped(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load each input folder into a table with an inferred schema and profile the stored columns."""
    load_result = untyped.load_folders(
        read_dataset(spark, data_dir, "csv_lines"), database or scratch_database(spark)
    )
    return untyped.profile_stored_columns(spark, load_result.tables)


UNTYPED_COLUMNS_SQL = f"""
WITH lines AS (
    SELECT *, regexp_extract(file_name, '^([^/]*)/', 1) AS folder,
           count(*) FILTER (accepted) OVER (PARTITION BY folder) AS rows_stored
    FROM ({SPLIT_LINES_SQL})),
named AS (SELECT *, unnest(list_distinct(names)) AS column_name FROM lines),
all_cells AS (
    SELECT *, fields[list_position(names, column_name)] AS field,
           if(accepted AND field NOT IN {("", *COMMON_MARKERS)}, field, NULL) AS cell,
           CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN {sql.finite_or_null("try_cast(cell AS DOUBLE)")} END AS number
    FROM named)
SELECT folder, column_name, if(count(cell) > 0 AND count(cell) = count(number), 'number', 'text') AS column_type,
       rows_stored, rows_stored - count(cell) AS missing_count,
       if(column_type = 'number', sum(number), NULL) AS value_sum
FROM all_cells GROUP BY folder, column_name, rows_stored"""


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the ledger to CSV, overwriting any previous export in ``export_dir``, and read it back."""
    ledger_df = read_dataset(spark, data_dir, "sales_ledger")
    output_dir = export_dir or f"{scratch_folder(spark)}/ledger"
    export_csv(ledger_df, output_dir)
    return read_export(spark, output_dir, ledger_df.schema)


EXPORTED_LEDGER_SQL = f"""
SELECT row_id, nullif(sale_date, '') AS sale_date, nullif(product, '') AS product,
       {sql.finite_or_null("quantity")} AS quantity, {sql.finite_or_null("price")} AS price, {sql.finite_or_null("total")} AS total
FROM sales_ledger"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three raw logs: shape, column types, missing value counts and means."""
    return union_by_name(
        profile_columns(read_dataset(spark, data_dir, dataset).drop("row_id")).select(
            lit(dataset).alias("table_name"), "*"
        )
        for dataset in ("sales_ledger", "incident_log", "delay_log")
    )


def _profile_sql(dataset: str, layout: layouts.Layout) -> str:
    selects = []
    for column_no, field in enumerate(layout, start=1):
        column_type = {"string": "text", "bigint": "integer", "double": "float"}[
            field.type
        ]
        value_expr = (
            f"nullif({field.name}, '')"
            if column_type == "text"
            else sql.finite_or_null(f"{field.name}::DOUBLE")
        )
        selects.append(f"""
        SELECT '{dataset}' AS table_name, '{field.name}' AS column_name, {column_no} AS column_no,
               '{column_type}' AS column_type, count(*) AS row_count, {len(layout)} AS column_count,
               count(*) - count({value_expr}) AS missing_count,
               {"NULL" if column_type == "text" else f"avg({value_expr})"}::DOUBLE AS mean_value
        FROM {dataset}""")
    return " UNION ALL ".join(selects)


TABLE_PROFILE_SQL = f"""
{_profile_sql("sales_ledger", layouts.SALES)}
UNION ALL {_profile_sql("incident_log", layouts.INCIDENTS)}
UNION ALL {_profile_sql("delay_log", layouts.DELAYS)}"""


def parse_dates_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates of three datasets, inferring each dataset's format from its first date value."""
    parsed_dfs = []
    for dataset, date_col in _DATE_COLUMNS.items():
        raw_df = read_dataset(spark, data_dir, dataset)
        date_format = infer_date_format(raw_df, date_col)
        parsed_dfs.append(
            raw_df.select(
                lit(dataset).alias("table_name"),
                "row_id",
                lit(date_format).alias("date_pattern"),
                parse_date(col(date_col), date_format).alias("parsed_day"),
            )
        )
    return union_by_name(parsed_dfs)


def inferred_days_sql(dataset: str, text: str) -> str:
    return f"""
    WITH readings AS (
        SELECT row_id, {text} AS written, {sql.parse_iso_date(text)} AS iso, {sql.parse_month_first(text)} AS month_first,
               {sql.parse_day_first(text)} AS day_first
        FROM {dataset}),
    chosen AS (
        SELECT *, coalesce((
            SELECT CASE WHEN iso IS NOT NULL THEN 'yyyy-MM-dd' WHEN month_first IS NOT NULL THEN 'M/d/yyyy'
                        WHEN day_first IS NOT NULL THEN 'd/M/yyyy' END
            FROM readings WHERE written <> '' ORDER BY row_id LIMIT 1), 'mixed') AS date_pattern
        FROM readings)
    SELECT '{dataset}' AS table_name, row_id, date_pattern,
           CASE date_pattern WHEN 'yyyy-MM-dd' THEN iso WHEN 'M/d/yyyy' THEN month_first WHEN 'd/M/yyyy' THEN day_first
                ELSE coalesce(iso, month_first, day_first) END AS parsed_day
    FROM chosen"""


INFERRED_DAYS_SQL = " UNION ALL ".join(
    f"({inferred_days_sql(dataset, date_col)})"
    for dataset, date_col in _DATE_COLUMNS.items()
)
