"""Delay reports: missing value counts and top corridors by total delay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from daybook.functions.dates import month_label, month_start
from daybook.operators.cleaning import drop_missing, fill_by_type
from daybook.operators.keys import first_per_key
from daybook.operators.profiling import audit_missing_values
from daybook.operators.totals import top_totals
from daybook.plans.delays.records import KEY
from daybook.sources import layouts

TOP_CORRIDORS = 5


def audit_missing_delay_values(parsed_df: DataFrame) -> DataFrame:
    """Count missing values per column before and after filling. Unparseable dates count as missing in both."""
    typed_df = parsed_df.withColumn("delay_date", col("delay_day"))
    return audit_missing_values(
        typed_df, fill_by_type, [field.name for field in layouts.DELAYS]
    )


def top_delayed_corridors(
    delays_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the most delayed corridors per ``within`` group as ``place``, ``corridor`` and ``total_minutes``."""
    top_df = top_totals(delays_df, "corridor", "minutes_delayed", TOP_CORRIDORS, within)
    return top_df.select(
        *within, "place", "corridor", col("total").alias("total_minutes")
    )


def top_delayed_corridors_by_month(cleaned_df: DataFrame) -> DataFrame:
    """Deduplicate by key and return the most delayed corridors per month, ordered by month and rank."""
    deduplicated_df = first_per_key(drop_missing(cleaned_df, ["delay_day"]), KEY)
    top_df = top_delayed_corridors(
        deduplicated_df.withColumn("month", month_start(col("delay_day"))),
        within=["month"],
    )
    labelled_df = top_df.select(
        month_label(col("month")).alias("month_label"),
        "place",
        "corridor",
        "total_minutes",
    )
    return labelled_df.orderBy("month_label", "place")
