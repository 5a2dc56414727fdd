"""Tests that estimates match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

from siftline.operators.rules import LABELS
from siftline.operators.sketches import estimate_distinct, estimate_quantiles
from siftline.queries import profiling, quality, sql
from tests.compare import assert_rows_equal, open_tables


def assert_is_quantile(value, sorted_values, probability, rank_error):
    count_below = bisect_left(sorted_values, value)
    count_at_or_below = bisect_right(sorted_values, value)
    assert count_at_or_below > count_below, f"{value} does not occur"
    assert count_below <= (probability + rank_error) * len(sorted_values) + 1
    assert count_at_or_below >= (probability - rank_error) * len(sorted_values) - 1


def test_distinct_estimates(spark, data_dir):
    database = open_tables(data_dir)
    estimates = profiling.approx_distinct_profile(spark, data_dir).collect()
    assert len(estimates) == 38
    for table, column, non_null_count, estimate in estimates:
        value_expr = "whole_row" if column == "*" else column
        exact_sql = f"SELECT count({value_expr}), count(DISTINCT {value_expr}) FROM {table} whole_row"
        ((exact_non_null, exact_distinct),) = database.sql(exact_sql).fetchall()
        assert estimate <= non_null_count == exact_non_null
        assert abs(estimate - exact_distinct) <= max(0.05 * exact_distinct, 2)


def test_distinct_estimates_distinguish_null_positions_but_not_signed_zeros(spark):
    rows = [(None, 1.0), (1.0, None), (None, None), (0.0, math.nan), (-0.0, math.nan)]
    estimates_df = estimate_distinct(spark.createDataFrame(rows, "a double, b double"))
    assert_rows_equal(estimates_df, [("*", 5, 4), ("a", 3, 2), ("b", 3, 2)])


def test_price_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT {sql.money_text(sql.upper("currency"))}, list(total_price ORDER BY total_price)
        FROM {sql.VALID_TRANSACTIONS} GROUP BY 1"""
    prices = dict(open_tables(data_dir).sql(exact_sql).fetchall())
    quantiles = profiling.approx_amount_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 6 * len(prices)
    for currency, per_mille, row_count, value in quantiles:
        assert row_count == len(prices[currency])
        assert_is_quantile(value, prices[currency], per_mille / 1000, 0.001)


def test_split_points(spark, data_dir):
    database = open_tables(data_dir)
    split_points = profiling.approx_split_points(spark, data_dir).collect()
    for table, column in [
        ("bank_transactions", "transaction_id"),
        ("accounts", "row_id"),
    ]:
        exact_sql = (
            f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY 1"
        )
        keys = [key for (key,) in database.sql(exact_sql).fetchall()]
        table_split_points = sorted(
            point for point in split_points if point.source_table == table
        )
        assert [point.cut_no for point in table_split_points] == (
            list(range(1, 16)) if keys else []
        )
        for point in table_split_points:
            assert point.filled_count == len(keys)
            assert_is_quantile(point.cut_value, keys, point.cut_no / 16, 0.005)


def test_quantiles_of_many_ids_exceeding_double_precision(spark):
    ids = range(2**62 + 1, 2**62 + 3_000_000, 2)
    df = spark.range(ids.start, ids.stop, ids.step, numPartitions=12)
    quantiles = sorted(estimate_quantiles(df, "id", range(1, 10), 10, 0.001).collect())
    assert [row.quantile for row in quantiles] == sorted(
        row.quantile for row in quantiles
    )
    for row in quantiles:
        assert_is_quantile(row.quantile, ids, row.part / 10, 0.001)


def test_sampled_reject_rates(spark, data_dir):
    exact_sql = f"SELECT {sql.reasons('bank_transactions')} FROM bank_transactions"
    reasons = [text for (text,) in open_tables(data_dir).sql(exact_sql).fetchall()]
    estimates = quality.sampled_reject_rate(spark, data_dir).collect()
    assert sorted(row.label for row in estimates) == sorted([*LABELS, "Any"])
    for label, sample_size, estimated_rate in estimates:
        assert (
            abs(sample_size - 0.1 * len(reasons))
            <= 5 * math.sqrt(0.09 * len(reasons)) + 1
        )
        if sample_size == 0:
            assert estimated_rate is None
            continue
        reject_count = sum(
            text != "" if label == "Any" else label in text for text in reasons
        )
        exact_rate = reject_count / len(reasons)
        margin = (
            5 * math.sqrt(exact_rate * (1 - exact_rate) / sample_size) + 3 / sample_size
        )
        assert abs(estimated_rate - exact_rate) <= margin
