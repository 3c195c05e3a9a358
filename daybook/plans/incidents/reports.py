"""Incident reports: totals, most affected systems, and data lost to deduplication or incorrect date parsing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, min_by, posexplode, when

from daybook.functions.dates import DAY_FIRST, MONTH_FIRST, month_label, parse_date
from daybook.functions.numbers import widen_for_sum
from daybook.operators.numbering import ranking_order, with_row_number
from daybook.operators.totals import group_totals, monthly_calendar, top_totals
from daybook.plans.incidents.records import KEY, deduplicate_incidents
from daybook.tables import KeyedTable

# The predicate on the year column enables partition pruning.
TYPE_TOTALS_SQL = """
SELECT incident_type, count(*) AS stored_rows, sum(incident_count) AS total
FROM IDENTIFIER(:table)
WHERE incident_day >= :start AND incident_day < :end AND year BETWEEN year(:start) AND year(date_sub(:end, 1))
GROUP BY incident_type
"""


def stored_type_totals(table: KeyedTable, start: date, end: date) -> DataFrame:
    """Rank incident types by their stored total from ``start`` (inclusive) to ``end`` (exclusive)."""
    totals_df = table.query(TYPE_TOTALS_SQL, start=start, end=end)
    return with_row_number(totals_df, ranking_order("total", "incident_type"))


def system_calendar(cleaned_df: DataFrame, year: int) -> DataFrame:
    """Return the twelve monthly totals of ``year`` for every system with an incident in any year."""
    known_systems_df = cleaned_df.filter(col("system_name").isNotNull())
    monthly_df = monthly_calendar(
        known_systems_df,
        "incident_day",
        {"total": "incident_count"},
        year,
        by=["system_name"],
    )
    return monthly_df.select(
        "system_name", month_label(col("month")).alias("month_label"), "total"
    )


def most_affected_systems(cleaned_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` systems by incident count per year and type, after deduplicating by key."""
    deduplicated_df = deduplicate_incidents(cleaned_df).withColumn(
        "incident_year", F.year("incident_day")
    )
    top_systems_df = top_totals(
        deduplicated_df,
        "system_name",
        "incident_count",
        k,
        within=["incident_year", "incident_type"],
    )
    return top_systems_df.select(
        "incident_year", "incident_type", "place", "system_name", "total"
    )


def find_load_conflicts(cleaned_df: DataFrame) -> DataFrame:
    """Return the keys with conflicting incident counts, and what a load keeps and discards for each.

    Rows are pre-aggregated by key and incident count to avoid joining the retained count back to them.
    """
    versions_df = (
        cleaned_df.filter(col("system_name").isNotNull())
        .groupBy(*KEY, "incident_count")
        .agg(count("*").alias("rows"), F.min("row_id").alias("first_row_id"))
    )
    kept_count = min_by("incident_count", "first_row_id")
    matching_row_count = min_by("rows", "first_row_id")
    key_stats_df = versions_df.groupBy(*KEY).agg(
        F.min("first_row_id").alias("kept_row_id"),
        kept_count.alias("kept_count"),
        (F.sum("rows") - 1).alias("discarded_rows"),
        (F.sum(widen_for_sum(col("incident_count")) * col("rows")) - kept_count)
        .cast("bigint")
        .alias("discarded_total"),
        (F.sum("rows") - matching_row_count).alias("differing_rows"),
    )
    return key_stats_df.filter(col("differing_rows") > 0)


def reconcile_load(cleaned_df: DataFrame) -> DataFrame:
    """Return a load's cleaned, stored and discarded row counts and incident totals per year and type."""
    null_key_row_id = when(col("system_name").isNull(), col("row_id"))
    key_stats_df = cleaned_df.groupBy(*KEY, null_key_row_id).agg(
        count("*").alias("rows"),
        F.sum(widen_for_sum(col("incident_count"))).alias("total"),
        widen_for_sum(min_by("incident_count", "row_id")).alias("kept_count"),
    )
    return key_stats_df.groupBy(
        F.year("incident_day").alias("incident_year"), "incident_type"
    ).agg(
        F.sum("rows").alias("cleaned_rows"),
        F.sum("total").cast("bigint").alias("cleaned_total"),
        count("*").alias("stored_rows"),
        F.sum("kept_count").cast("bigint").alias("stored_total"),
        (F.sum("rows") - count("*")).alias("discarded_rows"),
        (F.sum("total") - F.sum("kept_count")).cast("bigint").alias("discarded_total"),
    )


def audit_date_parsing(raw_df: DataFrame) -> DataFrame:
    """Compare the raw log's monthly row counts and totals under day-first and month-first parsing.

    Unparseable dates are grouped under 'invalid'. The log is pre-aggregated by date string, so each
    distinct string is parsed once per format.
    """
    formats = {"day_first": DAY_FIRST, "month_first": MONTH_FIRST}
    date_totals_df = group_totals(
        raw_df.fillna({"incident_count": 0}),
        ["incident_date"],
        {"total": "incident_count"},
    )
    month_labels = (
        month_label(parse_date(col("incident_date"), date_format))
        for date_format in formats.values()
    )
    parsed_df = date_totals_df.select(
        "*", posexplode(array(*month_labels)).alias("reading", "month_label")
    )
    agg_exprs = (
        F.sum(when(col("reading") == format_index, col(measure)).otherwise(0)).alias(
            f"{format_name}_{suffix}"
        )
        for format_index, format_name in enumerate(formats)
        for suffix, measure in (("rows", "row_count"), ("total", "total"))
    )
    return (
        parsed_df.fillna({"month_label": "invalid"})
        .groupBy("month_label")
        .agg(*agg_exprs)
    )
