"""Test operators on small DataFrames and compare distributed operators with plain Python equivalents."""

import math
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col, spark_partition_id

from daybook.operators import (
    cleaning,
    dating,
    joins,
    keys,
    numbering,
    profiling,
    totals,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def largest_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), *df.columns).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_null_empty_and_non_finite_values_are_treated_as_missing(frame):
    df = frame(
        "t string, n bigint, x double, d date",
        ("", None, math.nan, None),
        (" ", 3, -math.inf, None),
    )
    filled_df = cleaning.fill_by_type(df)
    assert filled_df.dtypes == df.dtypes
    assert collect_sorted_rows(filled_df) == [
        (" ", 3, 0.0, None),
        ("UNKNOWN", 0, 0.0, None),
    ]
    assert collect_sorted_rows(cleaning.drop_missing(df, ["t", "n"]), "n") == [(3,)]


def test_mean_imputation_is_not_truncated_in_integer_column(frame):
    df = frame("price int", (2,), (3,), (None,))
    filled_df = cleaning.fill_missing(df, {"price": cleaning.column_mean(df, "price")})
    assert collect_sorted_rows(filled_df) == [(2.0,), (2.5,), (3.0,)]


def test_fill_missing_accepts_column_expression(frame):
    df = frame(
        "quantity double, price double, total double", (2.0, 3.0, None), (2.0, 3.0, 5.0)
    )
    filled_df = cleaning.fill_missing(df, {"total": col("quantity") * col("price")})
    assert collect_sorted_rows(filled_df, "total") == [(5.0,), (6.0,)]


@pytest.mark.parametrize(
    ("first", "expected"),
    [
        ("03/04/2024", [date(2024, 3, 4), None, date(2024, 5, 6), None]),
        ("13/04/2024", [date(2024, 4, 13), date(2024, 4, 25), date(2024, 6, 5), None]),
        ("2024-04-03", [date(2024, 4, 3), None, None, date(2024, 7, 8)]),
        ("soon", [None, date(2024, 4, 25), date(2024, 5, 6), date(2024, 7, 8)]),
    ],
)
def test_date_format_is_inferred_from_first_non_empty_value(frame, first, expected):
    date_strings = [None, "", first, "25/04/2024", "05/06/2024", "2024-07-08"]
    df = frame(
        "row_id bigint, text string", *reversed(list(enumerate(date_strings)))
    ).repartition(3)
    parsed_dates = [
        row[-1]
        for row in collect_sorted_rows(
            dating.with_parsed_date(df, "text", "day", dating.INFER)
        )
    ]
    assert parsed_dates == [None, None, *expected]


def test_deduplication_keeps_entire_row_including_null_values(frame):
    df = frame(
        "row_id bigint, k string, v int",
        (5, "a", 9),
        (2, "a", None),
        (3, None, 1),
        (4, None, 2),
        (6, "b", 7),
    )
    existing_keys_df = frame("k string", ("b",), (None,))

    assert collect_sorted_rows(keys.first_per_key(df, ["k"])) == [
        (2, "a", None),
        (3, None, 1),
        (6, "b", 7),
    ]
    assert collect_sorted_rows(keys.last_per_key(df, ["k"])) == [
        (4, None, 2),
        (5, "a", 9),
        (6, "b", 7),
    ]
    assert collect_sorted_rows(
        keys.first_per_key(df, ["k"], taken=existing_keys_df), "row_id"
    ) == [(2,)]
    assert collect_sorted_rows(
        keys.first_per_key(df, ["k"], nulls_distinct=True, taken=existing_keys_df),
        "row_id",
    ) == [(2,), (3,), (4,)]


def test_skewed_join_key_is_distributed_across_partitions(
    spark, frame, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = spark.range(200_000).selectExpr(
        "id AS row_id", "if(id % 10 = 0, 'cold', 'hot') AS k"
    )

    unmatched_df = joins.filter_unmatched_rows(
        df, frame("k string", ("cold",), ("cold",)), ["k"]
    )
    joined_df = joins.join_lookup(
        df, frame("k string, v int", ("hot", 1)), ["k"], "row_id"
    )

    assert collect_sorted_rows(unmatched_df.groupBy("k").count()) == [("hot", 180_000)]
    assert collect_sorted_rows(joined_df.groupBy("k", "v").count()) == [
        ("cold", None, 20_000),
        ("hot", 1, 180_000),
    ]
    assert largest_partition_share(unmatched_df) < 0.4
    assert largest_partition_share(joined_df) < 0.4


def test_number_rows_supports_full_bigint_id_range(frame, many_partitions):
    rng = random.Random(1)
    ids = {
        -(2**63),
        2**63 - 1,
        *range(-3, 3),
        *range(2**16 - 3, 2**16 + 3),
        *range(2**40 - 3, 2**40 + 3),
    }
    ids = sorted(
        ids
        | {
            rng.randrange(-(2**bits), 2**bits)
            for bits in (18, 42, 62)
            for _ in range(100)
        }
    )
    df = frame("row_id bigint", *zip(ids)).repartition(5)

    assert collect_sorted_rows(numbering.number_rows(df, "row_id", "n")) == list(
        zip(ids, range(len(ids)))
    )
    preceding_even_counts = [
        sum(row_id % 2 == 0 for row_id in ids[:n]) for n in range(len(ids))
    ]
    assert collect_sorted_rows(
        numbering.number_rows(df, "row_id", "n", col("row_id") % 2 == 0)
    ) == list(zip(ids, preceding_even_counts))


@pytest.mark.parametrize("within", [[], ["g"]])
def test_row_numbers_are_exact_and_skewed_group_spans_partitions(
    frame, many_partitions, configure, within
):
    rng = random.Random(2)
    groups = ["big"] * 20 + ["a", "z", None]
    amounts = [1.0] * 9 + [2.5, -1.0, None]
    records = [
        (rng.choice(groups), f"name{n}" if n else None, rng.choice(amounts))
        for n in range(3000)
    ]
    df = frame("g string, name string, total double", *records).repartition(4)
    order_columns = ("total", "name")
    group_counts, expected = Counter(), []
    for record in sorted(
        records, key=lambda r: (r[2] is None, -(r[2] or 0), r[1] is None, r[1] or "")
    ):
        group_counts[record[0] if within else ""] += 1
        expected.append((*record, group_counts[record[0] if within else ""]))

    ranked_df = numbering.with_row_number(
        df, numbering.ranking_order(*order_columns), within
    )

    assert set(collect_sorted_rows(ranked_df)) == set(expected)
    assert largest_partition_share(ranked_df) < 0.6
    for threshold in 1000, 2:
        configure("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
        top_df = numbering.top_k_per_group(
            df, 3, numbering.ranking_order(*order_columns), within
        )
        assert set(collect_sorted_rows(top_df)) == {
            row for row in expected if row[-1] <= 3
        }


def test_ranking_breaks_ties_by_code_point_with_nulls_last(frame):
    df = frame(
        "name string, n int",
        (None, 1),
        ("\U0001f600", 1),
        ("\uff5e", 1),
        ("a", 1),
        ("B", 1),
        ("z", 2),
    )
    ranked_rows = collect_sorted_rows(
        totals.ranked_totals(df, "name", "n"), "place", "name"
    )
    assert [name for _, name in ranked_rows] == [
        "z",
        "B",
        "a",
        "\uff5e",
        "\U0001f600",
        None,
    ]


def test_monthly_totals_resample_and_calendar_handle_missing_months(frame):
    days = [
        date(2025, 2, 3),
        date(2025, 2, 28),
        date(2025, 5, 1),
        date(2024, 12, 31),
        None,
    ]
    df = frame("day date, n int", *((day, 2) for day in days))
    sum_columns = {"total": "n"}

    def collect_series(result_df):
        return [
            (month.month, total) for month, _, total in collect_sorted_rows(result_df)
        ]

    assert collect_series(totals.monthly_totals(df, "day", sum_columns)) == [
        (12, 2),
        (2, 4),
        (5, 2),
    ]
    assert collect_series(totals.monthly_resample(df, "day", sum_columns, 2025)) == [
        (2, 4),
        (3, 0),
        (4, 0),
        (5, 2),
    ]
    assert collect_series(
        totals.monthly_calendar(df, "day", sum_columns, 2025)
    ) == list(enumerate([0, 4, 0, 0, 2] + [0] * 7, 1))
    assert collect_series(totals.monthly_resample(df, "day", sum_columns, 2020)) == []
    assert collect_series(
        totals.monthly_calendar(df, "day", sum_columns, 2020)
    ) == list(enumerate([0] * 12, 1))


def test_grand_total_of_empty_input_returns_null_or_default(frame):
    assert collect_sorted_rows(totals.grand_total(frame("n bigint"), "n")) == [(None,)]
    assert collect_sorted_rows(
        totals.grand_total(frame("n bigint"), "n", default=0)
    ) == [(0,)]


def test_grand_total_raises_on_bigint_overflow(frame):
    with pytest.raises(ArithmeticException):
        totals.grand_total(frame("n bigint", (2**63 - 1,), (1,)), "n").collect()


def test_profile_columns_handles_special_column_names_and_mixed_types(frame):
    df = frame(
        "`unit.price` float, `a``b` date",
        (1.0, None),
        (math.nan, date(2025, 1, 1)),
        (2.0, None),
    )
    assert collect_sorted_rows(profiling.profile_columns(df)) == [
        ("a`b", 2, "date", 3, 2, 2, None),
        ("unit.price", 1, "float", 3, 2, 1, 1.5),
    ]
