"""Cleaning rules and table definitions for sales.

The three rules produce different results from the same ledger:

======== ============= ============ =================================================
rule     missing price undated row  stored
======== ============= ============ =================================================
imputed  the mean      kept         first row per day and product, integer quantities
strict   0             dropped      every row, overwriting existing rows
append   0             kept         every row, appended to existing rows
======== ============= ============ =================================================

All three default a missing product to 'Unknown' and a missing quantity to 0, and recompute the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.functions.dates import DAY_FIRST
from daybook.functions.numbers import to_integer
from daybook.operators.cleaning import (
    column_mean,
    drop_missing,
    fill_missing,
    value_or_null,
)
from daybook.operators.dating import with_parsed_date
from daybook.operators.keys import first_per_key
from daybook.tables import AppendTable, KeyedTable, SnapshotTable

KEY = ("sale_day", "product")
COLUMNS = ("row_id", *KEY, "quantity", "price", "total")

# Default for sales recorded without a product.
UNKNOWN_PRODUCT = "Unknown"


def parse_sale_dates(ledger_df: DataFrame, date_format: str = DAY_FIRST) -> DataFrame:
    """Parse the raw ledger's ``sale_date`` into a new ``sale_day`` column."""
    return with_parsed_date(ledger_df, "sale_date", "sale_day", date_format)


def fill_missing_products(sales_df: DataFrame) -> DataFrame:
    return fill_missing(sales_df, {"product": UNKNOWN_PRODUCT})


def impute_with_price(sales_df: DataFrame, price: Column | float | None) -> DataFrame:
    """Fill missing products and quantities, fill missing prices with ``price``, and recompute the totals."""
    filled_df = fill_missing(
        sales_df, {"product": UNKNOWN_PRODUCT, "quantity": 0.0, "price": price}
    )
    return filled_df.withColumn("total", col("quantity") * col("price"))


def impute_with_mean(sales_df: DataFrame) -> DataFrame:
    """Fill missing prices with the mean over all rows, and flag them in ``price_imputed``."""
    flagged_df = sales_df.withColumn(
        "price_imputed", value_or_null(sales_df, "price").isNull()
    )
    return impute_with_price(flagged_df, column_mean(sales_df, "price"))


def impute_with_zero(sales_df: DataFrame) -> DataFrame:
    """Fill missing prices with 0."""
    return impute_with_price(sales_df, 0.0)


def clean_strict(parsed_df: DataFrame) -> DataFrame:
    """Drop rows without a valid date and fill missing numeric values with 0."""
    return impute_with_zero(drop_missing(parsed_df, ["sale_day"])).select(*COLUMNS)


def truncate_quantities(imputed_df: DataFrame) -> DataFrame:
    """Truncate quantities toward zero to match the keyed table's schema. Totals are not recomputed."""
    return imputed_df.withColumn("quantity", to_integer(col("quantity"))).select(
        *COLUMNS
    )


def keyed_sales_table(spark: SparkSession, name: str) -> KeyedTable:
    """Return a table that keeps the first sale per day and product. A product's undated sales share one key."""
    schema_ddl = "row_id bigint, sale_day date, product string, quantity bigint, price double, total double"
    return KeyedTable(spark, name, schema_ddl, "sale_day", KEY)


def keyless_sales_table(spark: SparkSession, name: str) -> AppendTable:
    """Return an append-only table that keeps every sale from every batch."""
    schema_ddl = "row_id bigint, sale_day date, product string, quantity double, price double, total double"
    return AppendTable(spark, name, schema_ddl, "sale_day")


def deduplicate_stored_sales(table: SnapshotTable) -> int:
    """Deduplicate the table by day, product, quantity and price, keeping the first row. Return the new row count."""
    return table.replace(first_per_key(table.read(), [*KEY, "quantity", "price"]))
