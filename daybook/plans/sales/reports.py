"""Sales reports: time series, rankings, and the impact of the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from daybook.functions.dates import day_text, in_period, month_label, month_start
from daybook.operators.cleaning import fill_missing, needs_repair, value_or_null
from daybook.operators.keys import first_per_key
from daybook.operators.numbering import ranking_order, with_row_number
from daybook.operators.sketches import estimate_distinct_counts
from daybook.operators.totals import group_totals, monthly_resample
from daybook.plans.sales.records import (
    KEY,
    parse_sale_dates,
    fill_missing_products,
    impute_with_mean,
    impute_with_zero,
)

# Sums are rounded to this many decimals to mask differences caused by floating-point summation order.
DECIMALS = 4

# A recorded total may be off by a cent, because point-of-sale systems record whole cents.
TOTAL_TOLERANCE = 0.01


def round_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.round(name, DECIMALS) for name in columns})


def total_mismatches(ledger_df: DataFrame) -> DataFrame:
    """Return rows whose recorded total is missing or differs from the recomputed total, with the ``reason``."""
    audit_columns = {
        "recorded_total": value_or_null(ledger_df, "total"),
        "had_quantity": value_or_null(ledger_df, "quantity").isNotNull(),
    }
    imputed_df = impute_with_mean(ledger_df.withColumns(audit_columns))
    reason = (
        when(col("recorded_total").isNull(), "missing_total")
        .when(col("price_imputed") | ~col("had_quantity"), "missing_input")
        .otherwise("wrong_total")
    )
    mismatched_df = imputed_df.filter(
        needs_repair(col("recorded_total"), col("total"), TOTAL_TOLERANCE)
    )
    return mismatched_df.select(
        "row_id",
        "recorded_total",
        col("total").alias("repaired_total"),
        reason.alias("reason"),
    )


def repair_impact(ledger_df: DataFrame) -> DataFrame:
    """Compare recorded and recomputed sales per month. Missing recorded totals fall back to the recomputed value."""
    imputed_df = impute_with_mean(ledger_df.withColumn("recorded_total", col("total")))
    filled_df = parse_sale_dates(
        fill_missing(imputed_df, {"recorded_total": col("total")})
    )
    measures = {
        "overruled_rows": when(
            F.abs(col("recorded_total") - col("total")) > TOTAL_TOLERANCE, 1
        ).otherwise(0),
        "recorded_sales": "recorded_total",
        "repaired_sales": "total",
    }
    monthly_df = group_totals(
        filled_df, [month_start(col("sale_day")).alias("month")], measures
    )
    labelled_df = monthly_df.select(
        _month_or_undated().alias("month_label"), "row_count", *measures
    )
    return round_columns(labelled_df, "recorded_sales", "repaired_sales")


def product_monthly_series(cleaned_df: DataFrame, year: int) -> DataFrame:
    """Return each product's monthly sales from its first to its last sale in ``year``, filling gaps with zero."""
    monthly_df = monthly_resample(
        cleaned_df, "sale_day", {"total": "total"}, year, by=["product"]
    )
    labelled_df = monthly_df.select(
        "product", month_label(col("month")).alias("month_label"), "row_count", "total"
    )
    return round_columns(labelled_df, "total")


def yearly_ranking(cleaned_df: DataFrame) -> DataFrame:
    """Rank all products by quantity sold within each year."""
    measures = {"total_quantity": "quantity", "total_sales": "total"}
    totals_df = round_columns(
        group_totals(
            cleaned_df, [F.year("sale_day").alias("sale_year"), "product"], measures
        ),
        *measures,
    )
    ranked_df = with_row_number(
        totals_df.drop("row_count"),
        ranking_order("total_quantity", "product"),
        within=["sale_year"],
    )
    return ranked_df.select("sale_year", "product", "place", *measures)


def daily_totals(cleaned_df: DataFrame, prefix: str) -> DataFrame:
    """Return daily sales for dates whose ``yyyy-MM-dd`` string starts with ``prefix`` (a year, month or day)."""
    daily_df = group_totals(
        cleaned_df.filter(in_period(col("sale_day"), prefix)),
        ["sale_day"],
        {"total": "total"},
    )
    return round_columns(
        daily_df.select(
            day_text(col("sale_day")).alias("day_text"), "row_count", "total"
        ),
        "total",
    )


def compare_load_rules(ledger_df: DataFrame) -> DataFrame:
    """Return the monthly row counts and sales that each of the three rules would store from the raw ledger."""
    group_keys = [month_start(col("sale_day")).alias("month")]
    measures = {"stored_total": "total"}
    imputed_df = group_totals(
        first_per_key(parse_sale_dates(impute_with_mean(ledger_df)), KEY),
        group_keys,
        measures,
    )
    # The strict and append rules differ only in how they handle undated rows, so they share one aggregation.
    zero_filled_df = group_totals(
        parse_sale_dates(impute_with_zero(ledger_df)), group_keys, measures
    )
    applicable_rules = when(col("month").isNull(), lit(["append"])).otherwise(
        lit(["strict", "append"])
    )
    comparison_df = imputed_df.withColumn("load_rule", lit("imputed")).unionByName(
        zero_filled_df.withColumn("load_rule", explode(applicable_rules))
    )
    return round_columns(comparison_df, *measures).select(
        "load_rule",
        _month_or_undated().alias("month_label"),
        col("row_count").alias("stored_rows"),
        "stored_total",
    )


def load_size_estimates(parsed_df: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct product and key counts, per month and overall (labelled 'all')."""
    keys = {"approx_products": ["product"], "approx_keys": KEY}
    counts_df = estimate_distinct_counts(
        fill_missing_products(parsed_df).withColumn(
            "month", month_start(col("sale_day"))
        ),
        "month",
        keys,
    )
    label = when(col("overall"), "all").otherwise(_month_or_undated())
    return counts_df.select(label.alias("month_label"), "row_count", *keys)


def _month_or_undated() -> Column:
    return coalesce(month_label(col("month")), lit("undated"))
