"""Tests for reporting operators, covering hand-computed results and query plans."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from siftline import validate
from siftline.operators import monitoring, rejections
from siftline.operators.audits import summarize_cleansing_changes, find_recoverable_rows
from siftline.operators.clusters import build_shared_contact_edges
from siftline.operators.duplicates import find_conflicting_keys
from siftline.operators.lookups import find_unmatched_rows
from siftline.operators.profiling import compare_column_roles, profile_columns
from siftline.operators.rollups import aggregate_calendar_totals
from siftline.operators.rules import INVALID_DATES, Rules
from siftline.queries import cleansing, quality, rules, tables
from tests import samples
from tests.compare import assert_rows_equal
from tests.plans import physical_plan, measure_shuffle_bytes
from tests.samples import make_payment


def test_spike_requires_more_than_twice_the_28_day_baseline(spark):
    start = date(2024, 1, 1)
    invalid_counts_by_offset = {0: 1, 28: 2, 57: 1, 58: 3}
    rows = [
        (start + timedelta(offset), i - invalid_count)
        for offset, invalid_count in invalid_counts_by_offset.items()
        for i in range(3)
    ]
    validation = validate(spark.createDataFrame(rows, "day date, price int"))
    assert_rows_equal(
        monitoring.detect_reject_spikes(validation, F.col("day")).select(
            "baseline_rate", "is_spike"
        ),
        [(None, False), (1 / 3, False), (None, False), (1 / 3, True)],
    )


def test_rank_by_invalid_rows_breaks_ties_by_smallest_value(spark):
    rows = [
        make_payment(1, "b", amount="?"),
        make_payment(2, "b", day="?"),
        make_payment(3, "b"),
    ]
    rows += [
        make_payment(4, "c", day="?"),
        make_payment(5, "a", day="?"),
        make_payment(6, "d"),
    ]
    validation = validate(samples.create_payments_df(spark, rows))
    assert_rows_equal(
        rejections.rank_by_invalid_rows(
            validation, F.col("customer_id"), "customer", top=2
        ),
        [(1, "b", 3, 2, "Invalid dates"), (2, "a", 1, 1, "Invalid dates")],
    )


def test_two_failures_in_one_column_count_as_single_column_failures(spark):
    df = samples.create_payments_df(
        spark, [make_payment(1, None), make_payment(2, None, day="?")]
    )
    assert_rows_equal(
        rejections.count_failures(validate(df)),
        [
            ("customer_id", "Null values", 2, 1),
            ("customer_id", "Missing customer id", 2, 1),
            ("transaction_date", "Invalid dates", 1, 0),
        ],
    )


def test_find_conflicting_keys_handles_skewed_key(spark):
    hot_key_df = spark.range(100_000).selectExpr(
        "0 AS `the.key`", "nullif(id % 2, 0) AS price"
    )
    other_keys_df = spark.createDataFrame(
        [(1, 5), (1, 5), (2, 5), (2, 6), (None, 1)], "a int, b long"
    )
    assert_rows_equal(
        find_conflicting_keys(hot_key_df.union(other_keys_df), "the.key"),
        [(0, 100_000, 2, 1, "price"), (2, 2, 2, 2, "price")],
    )


def test_find_unmatched_rows_ignores_duplicate_and_null_master_keys(spark):
    df = spark.createDataFrame(zip([1, 1, 2, 2, None]), "account int")
    master_df = spark.createDataFrame(zip([1, 1, None]), "account bigint")
    assert_rows_equal(
        find_unmatched_rows(df, {"unknown": master_df}),
        [(2, True), (2, True), (None, True)],
    )


def test_rollup_distinguishes_null_dates_from_subtotals(spark):
    schema = (
        "currency string, customer string, fee int, Year int, Quarter int, Month int"
    )
    df = spark.createDataFrame(
        [("X", "a", 1, 2024, 1, 2), ("X", "a", 2, *[None] * 3)], schema
    )
    totals_df = aggregate_calendar_totals(df, "currency", "fee", "customer")
    assert totals_df.count() == 7
    assert_rows_equal(
        totals_df.where("grain = 'all'"), [("X", "all", None, None, None, 2, 3, 1)]
    )


def test_invalid_amounts_are_recoverable_only_if_valid_after_cleansing(spark):
    rows = [
        make_payment(1, amount=amount)
        for amount in ("$1,200.00", "1e3", "n/a", "$-5", "5")
    ]
    recoverable_df = find_recoverable_rows(
        samples.create_payments_df(spark, rows)
    ).select("raw.amount", "amount")
    assert_rows_equal(recoverable_df, [("$1,200.00", "1200.00"), ("1e3", "13")])


def test_profile_columns_handles_mixed_types(spark):
    rows = [(" 🙂", 0.0, [1]), ("  ", -0.0, [1]), (None, None, [])]
    assert_rows_equal(
        profile_columns(
            spark.createDataFrame(rows, "`a.b` string, c double, d array<int>")
        ),
        [
            ("a.b", 3, 1, 2, 1, 1, 1, 2),
            ("c", 3, 1, 1, 2, None, None, None),
            ("d", 3, 0, 2, 2, None, None, None),
        ],
    )


def test_string_reports_are_empty_without_string_columns(spark):
    df = spark.range(3)
    assert compare_column_roles(df).isEmpty()
    assert summarize_cleansing_changes(df).isEmpty()
    date_rule = Rules.for_schema(df.schema).only(INVALID_DATES)
    assert rejections.get_failed_cells(df, date_rule).isEmpty()


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    contacts_df = spark.range(9).withColumn("email", F.hex("id"))
    edges_df = build_shared_contact_edges(
        contacts_df, "id", [F.col("email")], placeholder_above=50
    )
    for result_df in (edges_df, quality.error_examples_per_reason(spark, small_dir)):
        limit_nodes = [
            line
            for line in physical_plan(result_df).splitlines()
            if "WindowGroupLimit" in line
        ]
        assert any(line.endswith("Partial") for line in limit_nodes)


def test_single_rule_prunes_columns_and_avoids_shuffle(spark, small_dir):
    plan = physical_plan(rules.rule_invalid_numeric(spark, small_dir))
    assert "ReadSchema: struct<transaction_id:bigint,amount:string>" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [quality.unknown_references, cleansing.duplicates_after_cleansing]
)
def test_selective_reports_shuffle_a_fraction_of_the_table(spark, medium_dir, query):
    valid_df = validate(tables.read(spark, medium_dir, tables.TRANSACTIONS)).valid
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: query(spark, medium_dir).collect()
    )
    assert shuffle_bytes < measure_shuffle_bytes(spark, valid_df.collect) / 3


def test_invalid_dates_are_summarized_by_pattern_and_frequency(spark):
    days = ["03/05/2024", "1/2/24", "n/a", "n/a", "n/a", "2024-03-05", None]
    df = samples.create_payments_df(spark, [make_payment(1, day=day) for day in days])
    failures_df = rejections.get_failed_cells(
        df, Rules.for_schema(df.schema).only(INVALID_DATES)
    )
    assert_rows_equal(
        rejections.summarize_value_patterns(failures_df).drop("column_name"),
        [("9/9/9", 2, 2, "03/05/2024"), ("a/a", 3, 1, "n/a")],
    )
    assert_rows_equal(
        rejections.find_frequent_values(failures_df, one_in=4),
        [("transaction_date", "n/a", 5, 3)],
    )
    assert rejections.find_frequent_values(failures_df, one_in=5).count() == 3


def test_get_examples_per_reason_selects_largest_keys(spark):
    rows = [make_payment(transaction_id, amount="?") for transaction_id in (1, 2, 3)]
    rows += [make_payment(3, amount="!"), make_payment(1, day="?"), make_payment(9)]
    invalid_df = validate(samples.create_payments_df(spark, rows)).invalid
    examples_df = rejections.get_examples_per_reason(
        invalid_df, "transaction_id", examples=2
    )
    assert_rows_equal(
        examples_df.select("reason_rows", "example_no", "transaction_id", "amount"),
        [(4, 1, 3, "?"), (4, 1, 3, "!"), (4, 2, 2, "?"), (1, 1, 1, "1")],
    )


def test_reject_rates_count_distinct_rows_in_each_group(spark):
    rows = [
        make_payment(1),
        make_payment(1),
        make_payment(2),
        make_payment(3),
        make_payment(4, amount="?"),
    ]
    validation = validate(
        samples.create_payments_df(spark, [*rows, make_payment(5, branch=None)])
    )
    assert_rows_equal(
        monitoring.compute_reject_rates(validation, F.col("branch_name")),
        [("west", 5, 3, 1, 1, 0.25), (None, 1, 0, 1, 0, 1.0)],
    )


def test_cleansing_summary_counts_changed_emptied_and_merged_values(spark):
    df = spark.createDataFrame(
        zip(["USD", " USD", "usd", "eur", "", None]), "currency string"
    )
    assert_rows_equal(summarize_cleansing_changes(df), [("currency", 6, 3, 2, 5, 2)])


def test_name_based_roles_are_compared_with_majority_value_type(spark):
    rows = [("ann", "2024-01-02", "1.5"), ("bob", "2024-3", "x"), (None, "2024", None)]
    assert_rows_equal(
        compare_column_roles(
            spark.createDataFrame(rows, "updated_by string, born string, price string")
        ),
        [
            ("updated_by", 2, 0, 0, "date", "text", False),
            ("born", 3, 1, 2, "text", "date", False),
            ("price", 2, 1, 0, "number", "text", False),
        ],
    )
