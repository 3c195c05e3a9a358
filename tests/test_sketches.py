"""Test that sketch estimates stay within their documented error bounds of the exact results."""

import math

import pytest

from daybook.operators.sketches import estimate_frequent_values
from daybook.plans.delays.queries import CLEANED_LOG_SQL, approx_delay_quantiles
from daybook.plans.sales.queries import (
    ZERO_FILLED_SQL,
    approx_distinct_keys,
    approx_top_products,
)
from daybook.plans.sales.records import parse_sale_dates
from daybook.plans.sales.reports import load_size_estimates
from daybook.sources.datasets import read_dataset
from tests.comparing import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["odd", "empty", "large"])
def any_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def query_exact_results(data_dir, sql):
    return {
        key: values for key, *values in connect_duckdb(data_dir).execute(sql).fetchall()
    }


def test_approx_distinct_counts_are_within_five_percent(spark, any_dir):
    counts_sql = f"count(*), count(DISTINCT product), count(DISTINCT (sale_day, product)) FROM ({ZERO_FILLED_SQL})"
    monthly_sql = f"SELECT coalesce(left(sale_day::VARCHAR, 7), 'undated'), {counts_sql} GROUP BY 1"
    expected = query_exact_results(
        any_dir, f"{monthly_sql} UNION ALL SELECT 'all', {counts_sql}"
    )

    actual = collect_sorted_rows(approx_distinct_keys(spark, any_dir))

    assert [row[:2] for row in actual] == [
        (label, expected[label][0]) for label in sorted(expected)
    ]
    for label, _, *estimates in actual:
        assert estimates == pytest.approx(expected[label][1:], rel=0.05, abs=3)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark, large_dir):
    sales_df = parse_sale_dates(read_dataset(spark, large_dir, "sales_ledger"))
    expected_df, actual_df = (
        load_size_estimates(df).drop("row_count")
        for df in (sales_df, sales_df.union(sales_df).repartition(5))
    )
    assert collect_sorted_rows(expected_df) == collect_sorted_rows(actual_df)


def test_approx_top_products_finds_all_heavy_hitters(spark, any_dir):
    sql = f"SELECT product, count(*) FROM ({ZERO_FILLED_SQL}) GROUP BY 1"
    exact_counts = {
        name: count for name, (count,) in query_exact_results(any_dir, sql).items()
    }
    total = sum(exact_counts.values())

    actual = collect_sorted_rows(approx_top_products(spark, any_dir))

    assert {name for name, count in exact_counts.items() if count >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for name, estimate, ledger_row_count in actual:
        assert ledger_row_count == total
        assert exact_counts[name] >= 0.004 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total


def test_frequent_values_respect_thresholds_when_sketch_capacity_is_exceeded(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 250 = 1 AND id > 1 THEN 'just out' ELSE string(id) END"
    df = spark.range(0, 1_000_000, 1, 7).selectExpr(f"{value_expr} AS value")

    ((name, estimate, total),) = collect_sorted_rows(
        estimate_frequent_values(df, "value", share=0.005, slack=0.001)
    )

    assert (name, total) == ("just in", 1_000_000)
    assert abs(estimate - 5000) < 500


def test_approx_delay_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    non_null_delays_sql = f"({CLEANED_LOG_SQL}) SEMI JOIN (FROM delay_log WHERE minutes_delayed IS NOT NULL) USING (row_id)"
    expected = query_exact_results(
        any_dir,
        f"SELECT delay_type, list_sort(list(minutes_delayed)) FROM {non_null_delays_sql} GROUP BY 1",
    )

    actual = collect_sorted_rows(approx_delay_quantiles(spark, any_dir))

    assert [row[:2] for row in actual] == [
        (delay_type, len(expected[delay_type][0])) for delay_type in sorted(expected)
    ]
    for delay_type, row_count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.002) * row_count), 1)
            max_rank = math.ceil((quantile + 0.002) * row_count)
            assert estimate in expected[delay_type][0][min_rank - 1 : max_rank]
