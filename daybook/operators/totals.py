"""Aggregations by category and by month.

``sums`` maps each output column to the input column or expression to sum. Spark performs partial
aggregation before the shuffle, so a skewed category costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    make_date,
    when,
)

from daybook.functions.dates import in_year, month_start
from daybook.functions.numbers import exact_sum
from daybook.operators.numbering import ranking_order, top_k_per_group, with_row_number

Sums = Mapping[str, Column | str]

_MONTHS = range(1, 13)


def grand_total(
    rows: DataFrame, measure: str, default: float | None = None
) -> DataFrame:
    """Return a single row with the ``total`` of ``measure``, using ``default`` if there are no non-null values."""
    return rows.agg(coalesce(F.sum(measure), lit(default)).alias("total"))


def group_totals(rows: DataFrame, by: Sequence[Column | str], sums: Sums) -> DataFrame:
    """Return ``row_count`` and the sums for each group. Null keys form their own group."""
    sum_exprs = (F.sum(value).alias(name) for name, value in sums.items())
    return rows.groupBy(*by).agg(count("*").alias("row_count"), *sum_exprs)


def ranked_totals(rows: DataFrame, category: str, measure: str) -> DataFrame:
    """Rank all categories by ``total`` descending, with the rank in ``place``."""
    totals_df = rows.groupBy(category).agg(_rankable_total(rows, measure))
    return with_row_number(totals_df, ranking_order("total", category))


def top_totals(
    rows: DataFrame, category: str, measure: str, k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` categories by ``total`` in each ``within`` group, with their rank in ``place``."""
    totals_df = rows.groupBy(*within, category).agg(_rankable_total(rows, measure))
    return top_k_per_group(totals_df, k, ranking_order("total", category), within)


def monthly_totals(
    rows: DataFrame, date_col: str, sums: Sums, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and the sums for each ``month`` with data. Rows with a null date are excluded."""
    dated_df = rows.filter(col(date_col).isNotNull())
    return group_totals(
        dated_df, [*by, month_start(col(date_col)).alias("month")], sums
    )


def monthly_calendar(
    rows: DataFrame, date_col: str, sums: Sums, year: int, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``monthly_totals``, but return all twelve months of ``year``, zero-filling months with no data.

    Every group gets twelve months, even if all of its rows fall in other years.
    """
    return _unpivot_months(
        _pivot_months(rows, date_col, sums, year, by), sums, year, by
    )


def monthly_resample(
    rows: DataFrame, date_col: str, sums: Sums, year: int, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``monthly_calendar``, but only from each group's first to its last month with data in ``year``."""
    pivoted_df = _pivot_months(
        rows.filter(in_year(col(date_col), year)), date_col, sums, year, by
    )
    return _unpivot_months(
        pivoted_df.withColumn(
            "_months", expr("slice(_months, _first, _last - _first + 1)")
        ),
        sums,
        year,
        by,
    )


def _rankable_total(rows: DataFrame, measure: str) -> Column:
    """Sum ``measure``, avoiding order-dependent float rounding error so that equal totals tie in rankings."""
    sum_fn = exact_sum if dict(rows.dtypes)[measure] in ("float", "double") else F.sum
    return sum_fn(col(measure)).alias("total")


def _pivot_months(
    rows: DataFrame, date_col: str, sums: Sums, year: int, by: Sequence[str]
) -> DataFrame:
    """Aggregate each group into an array of monthly totals, so gap filling needs no join or second shuffle."""
    sum_cols = {
        f"_sum{i}": col(value) if isinstance(value, str) else value
        for i, value in enumerate(sums.values())
    }
    with_month_df = rows.withColumns(
        {"_month": when(in_year(col(date_col), year), F.month(date_col)), **sum_cols}
    )

    def build_month_sql(month: int) -> str:
        sums_sql = "".join(
            f", coalesce(sum(if(_month = {month}, {name}, NULL)), 0) AS {name}"
            for name in sum_cols
        )
        return f"struct({month} AS _month, count_if(_month = {month}) AS row_count{sums_sql})"

    months = expr(f"array({', '.join(map(build_month_sql, _MONTHS))})").alias("_months")
    return with_month_df.groupBy(*by).agg(
        months, F.min("_month").alias("_first"), F.max("_month").alias("_last")
    )


def _unpivot_months(
    pivoted_df: DataFrame, sums: Sums, year: int, by: Sequence[str]
) -> DataFrame:
    return pivoted_df.select(*by, inline("_months")).select(
        *by,
        make_date(lit(year), "_month", lit(1)).alias("month"),
        "row_count",
        *(col(f"_sum{i}").alias(name) for i, name in enumerate(sums)),
    )
