"""Running sales totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.dates import month_label, month_start
from daybook.plans.sales.records import clean_strict, parse_sale_dates
from daybook.plans.sales.reports import round_columns
from daybook.streaming.schedule import Schedule
from daybook.tables import Table, TotalsTable


def aggregate_sales_by_month(
    ledger: DataFrame, table: str, schedule: Schedule, num_buckets: int = 1
) -> StreamingQuery:
    """Add each batch's dated sales to the stored totals per product and month, no matter how late they arrive.

    With many millions of products, increase ``num_buckets``: a late sale rewrites only its own bucket.
    """
    schema = "product string, month date, row_count bigint, total_quantity double, total_sales double"
    totals = TotalsTable(
        ledger.sparkSession,
        table,
        schema,
        ["product", "month"],
        period="month",
        buckets=num_buckets,
    )
    sales = clean_strict(parse_sale_dates(ledger)).select(
        "product",
        month_start(col("sale_day")).alias("month"),
        lit(1).alias("row_count"),
        col("quantity").alias("total_quantity"),
        col("total").alias("total_sales"),
    )
    return schedule.start(
        sales, lambda batch: totals.add(batch.rows, batch.stream_id, batch.number)
    )


def monthly_sales(spark: SparkSession, table: str) -> DataFrame:
    """Return the current row count, total quantity and total sales per product and month."""
    sum_columns = "total_quantity", "total_sales"
    totals = round_columns(Table(spark, table).read(), *sum_columns)
    return totals.select(
        "product",
        month_label(col("month")).alias("month_label"),
        "row_count",
        *sum_columns,
    )
