"""Queries on the ``incident_log`` dataset and its follow-up batch, ``incident_updates``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.functions.dates import in_year, month_label
from daybook.operators import profiling
from daybook.operators.joins import filter_unmatched_rows
from daybook.operators.numbering import number_rows
from daybook.operators.totals import monthly_totals, top_totals
from daybook.plans import sql
from daybook.plans.incidents import reports
from daybook.plans.incidents.jobs import TOP_SYSTEMS
from daybook.plans.incidents.records import (
    KEY,
    clean_incidents,
    deduplicate_incidents,
    incident_table,
    refresh_monthly_totals,
)
from daybook.scratch import scratch_database
from daybook.sources.datasets import read_dataset

REPORT_YEAR = 2025


def _read_cleaned_incidents(
    spark: SparkSession, data_dir: str, dataset: str = "incident_log"
) -> DataFrame:
    return clean_incidents(read_dataset(spark, data_dir, dataset))


def cleaned_sql(dataset: str, day: str = sql.parse_day_first("incident_date")) -> str:
    return f"""
    SELECT row_id, {day} AS incident_day, nullif(system_name, '') AS system_name,
           {sql.normalized(sql.fill_empty("incident_type", "NAN"))} AS incident_type,
           coalesce(incident_count, 0) AS incident_count
    FROM {dataset} WHERE incident_day IS NOT NULL"""


def is_stored_sql(order: str = "row_id") -> str:
    return f"system_name IS NULL OR row_number() OVER (PARTITION BY {', '.join(KEY)} ORDER BY {order}) = 1"


CLEANED_SQL = cleaned_sql("incident_log")
STORED_SQL = f"SELECT * FROM ({CLEANED_SQL}) QUALIFY {is_stored_sql()}"
STORED_AFTER_UPDATES_SQL = f"""
SELECT * FROM (SELECT 1 AS delivery, * FROM ({CLEANED_SQL})
               UNION ALL SELECT 2, * FROM ({cleaned_sql("incident_updates")}))
QUALIFY {is_stored_sql("delivery, row_id")}"""


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the raw incident log."""
    return profiling.first_rows(read_dataset(spark, data_dir, "incident_log"))


FIRST_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY row_id) - 1)::INT AS row_no, * FROM incident_log QUALIFY row_no < 5"""


def incident_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned log with a consecutive, zero-based ``row_no``."""
    numbered_df = number_rows(
        _read_cleaned_incidents(spark, data_dir), "row_id", "row_no"
    )
    return numbered_df.select("row_id", "row_no", *KEY, "incident_count")


INCIDENT_CLEAN_SQL = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_no, * EXCLUDE (row_id) FROM ({CLEANED_SQL})"""


def incident_types_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cleaned incident types in order of first appearance."""
    types_df = profiling.distinct_in_order(
        _read_cleaned_incidents(spark, data_dir), "incident_type"
    )
    return types_df.select("incident_type", col("place").cast("int"), "first_row_id")


INCIDENT_TYPES_SEEN_SQL = f"""
SELECT incident_type, (row_number() OVER (ORDER BY min(row_id)))::INT AS place, min(row_id) AS first_row_id
FROM ({CLEANED_SQL}) GROUP BY incident_type"""


def date_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how monthly totals change and how many rows are lost if day-first dates are parsed month-first."""
    return reports.audit_date_parsing(read_dataset(spark, data_dir, "incident_log"))


DATE_READING_AUDIT_SQL = f"""
WITH readings AS (
    SELECT true AS day_first, {sql.parse_day_first("incident_date")} AS day, incident_count FROM incident_log
    UNION ALL SELECT false, {sql.parse_month_first("incident_date")}, incident_count FROM incident_log)
SELECT coalesce({sql.month_label("day")}, 'invalid') AS month_label,
       count(*) FILTER (day_first) AS day_first_rows,
       coalesce(sum(incident_count) FILTER (day_first), 0)::BIGINT AS day_first_total,
       count(*) FILTER (NOT day_first) AS month_first_rows,
       coalesce(sum(incident_count) FILTER (NOT day_first), 0)::BIGINT AS month_first_total
FROM readings GROUP BY 1"""


def top_systems_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three systems by incident count in the report year, after deduplicating by key."""
    report_year_df = _read_cleaned_incidents(spark, data_dir).filter(
        in_year(col("incident_day"), REPORT_YEAR)
    )
    top_systems_df = top_totals(
        deduplicate_incidents(report_year_df),
        "system_name",
        "incident_count",
        TOP_SYSTEMS,
    )
    return top_systems_df.select("place", "system_name", "total")


TOP_SYSTEMS_OF_YEAR_SQL = f"""
SELECT (row_number() OVER (ORDER BY sum(incident_count) DESC, system_name NULLS LAST))::INT AS place,
       system_name, sum(incident_count)::BIGINT AS total
FROM ({STORED_SQL}) WHERE year(incident_day) = 2025 GROUP BY system_name QUALIFY place <= 3"""


def top_systems_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three systems by incident count per year and type, after deduplicating by key."""
    return reports.most_affected_systems(
        _read_cleaned_incidents(spark, data_dir), TOP_SYSTEMS
    )


TOP_SYSTEMS_BY_TYPE_SQL = f"""
WITH totals AS (
    SELECT year(incident_day)::INT AS incident_year, incident_type, system_name, sum(incident_count)::BIGINT AS total
    FROM ({STORED_SQL}) GROUP BY ALL)
SELECT incident_year, incident_type, (row_number() OVER ranking)::INT AS place, system_name, total
FROM totals
WINDOW ranking AS (PARTITION BY incident_year, incident_type ORDER BY total DESC, system_name NULLS LAST)
QUALIFY place <= 3"""


def system_monthly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve monthly totals per system for the report year, zero-filling months without incidents."""
    return reports.system_calendar(
        _read_cleaned_incidents(spark, data_dir), REPORT_YEAR
    )


SYSTEM_MONTHLY_CALENDAR_SQL = f"""
WITH named AS (
    SELECT *, {sql.month_label("incident_day")} AS month_label FROM ({CLEANED_SQL}) WHERE system_name IS NOT NULL),
calendar AS (
    SELECT system_name, printf('2025-%02d', unnest(range(1, 13))) AS month_label
    FROM (SELECT DISTINCT system_name FROM named))
SELECT system_name, month_label, coalesce(sum(incident_count), 0)::BIGINT AS total
FROM calendar LEFT JOIN named USING (system_name, month_label) GROUP BY ALL"""


def incident_unseen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows of the update batch whose key is not in the log."""
    return filter_unmatched_rows(
        _read_cleaned_incidents(spark, data_dir, "incident_updates"),
        _read_cleaned_incidents(spark, data_dir),
        KEY,
    )


INCIDENT_UNSEEN_KEYS_SQL = f"""
SELECT * FROM ({cleaned_sql("incident_updates")}) ANTI JOIN ({CLEANED_SQL}) USING ({", ".join(KEY)})"""


def incident_load_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys for which loading the log silently drops a duplicate with a conflicting count."""
    return reports.find_load_conflicts(_read_cleaned_incidents(spark, data_dir))


INCIDENT_LOAD_CONFLICTS_SQL = f"""
WITH marked AS (
    SELECT *, first(row_id) OVER reports AS kept_row_id, first(incident_count) OVER reports AS kept_count
    FROM ({CLEANED_SQL}) WHERE system_name IS NOT NULL
    WINDOW reports AS (PARTITION BY {", ".join(KEY)} ORDER BY row_id))
SELECT {", ".join(KEY)}, kept_row_id, kept_count, count(*) AS discarded_rows,
       sum(incident_count)::BIGINT AS discarded_total, count(*) FILTER (incident_count <> kept_count) AS differing_rows
FROM marked WHERE row_id <> kept_row_id GROUP BY ALL HAVING differing_rows > 0"""


def incident_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals before and after the deduplicating load, per year and type."""
    return reports.reconcile_load(_read_cleaned_incidents(spark, data_dir))


INCIDENT_LOAD_RECONCILIATION_SQL = f"""
SELECT year(incident_day)::INT AS incident_year, incident_type,
       count(*) AS cleaned_rows, sum(incident_count)::BIGINT AS cleaned_total,
       count(*) FILTER (kept) AS stored_rows, (sum(incident_count) FILTER (kept))::BIGINT AS stored_total,
       count(*) FILTER (NOT kept) AS discarded_rows,
       coalesce(sum(incident_count) FILTER (NOT kept), 0)::BIGINT AS discarded_total
FROM (SELECT *, {is_stored_sql()} AS kept FROM ({CLEANED_SQL})) GROUP BY ALL"""


def incident_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log and then the updates, and return the stored rows with their load number and incident ID."""
    table = incident_table(spark, f"{scratch_database(spark)}.incidents")
    table.append(_read_cleaned_incidents(spark, data_dir))
    table.append(_read_cleaned_incidents(spark, data_dir, "incident_updates"))
    return table.read().select(
        col("load_no").alias("delivery"),
        "row_id",
        "incident_id",
        *KEY,
        "incident_count",
    )


def stored_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the report year's incident types by total, using a parameterised SQL query on the stored table."""
    table = incident_table(spark, f"{scratch_database(spark)}.incidents")
    table.append(_read_cleaned_incidents(spark, data_dir))
    totals_df = reports.stored_type_totals(
        table, date(REPORT_YEAR, 1, 1), date(REPORT_YEAR + 1, 1, 1)
    )
    return totals_df.select(
        "incident_type", col("place").cast("int"), "stored_rows", "total"
    )


STORED_TYPE_TOTALS_SQL = f"""
SELECT incident_type, (row_number() OVER (ORDER BY sum(incident_count) DESC, incident_type))::INT AS place,
       count(*) AS stored_rows, sum(incident_count)::BIGINT AS total
FROM ({STORED_SQL}) WHERE year(incident_day) = 2025 GROUP BY incident_type"""


def incident_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored monthly totals before and after the updates. Late-arriving rows count in their incident month."""
    database = scratch_database(spark)
    source_table = incident_table(spark, f"{database}.incidents")
    source_table.append(_read_cleaned_incidents(spark, data_dir))
    refresh_monthly_totals(source_table, f"{database}.monthly_totals")
    load_result = source_table.append(
        _read_cleaned_incidents(spark, data_dir, "incident_updates")
    )
    totals_table = refresh_monthly_totals(source_table, f"{database}.monthly_totals")

    inserted_df = source_table.read_load(load_result.load_no)
    added_df = monthly_totals(
        inserted_df,
        "incident_day",
        {"total_added": "incident_count"},
        by=["incident_type"],
    )
    joined_df = (
        totals_table.read()
        .join(added_df, ["month", "incident_type"], "left")
        .fillna(0, ["row_count", "total_added"])
    )
    return joined_df.select(
        month_label(col("month")).alias("month_label"),
        "incident_type",
        (col("total") - col("total_added")).alias("total_before"),
        col("row_count").alias("rows_added"),
        "total_added",
        col("total").alias("total_after"),
    )


INCIDENT_TOTALS_REFRESH_SQL = f"""
SELECT {sql.month_label("incident_day")} AS month_label, incident_type,
       coalesce(sum(incident_count) FILTER (delivery = 1), 0)::BIGINT AS total_before,
       count(*) FILTER (delivery = 2) AS rows_added,
       coalesce(sum(incident_count) FILTER (delivery = 2), 0)::BIGINT AS total_added,
       sum(incident_count)::BIGINT AS total_after
FROM ({STORED_AFTER_UPDATES_SQL}) GROUP BY ALL"""
