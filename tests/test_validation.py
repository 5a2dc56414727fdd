"""Tests for validation rules, deduplication and the split into valid and invalid rows."""

import math
from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftline import Counts, Roles, validate
from siftline.operators.duplicates import count_copies
from siftline.queries import tables
from tests import odd_tables, samples
from tests.compare import assert_rows_equal
from tests.plans import physical_plan


def test_validate_splits_rows_and_orders_rejection_reasons(spark):
    validation = validate(samples.create_payments_df(spark))
    assert_rows_equal(validation.valid, samples.VALID_ROWS)
    assert_rows_equal(validation.invalid, samples.REJECTED_ROWS_WITH_REASONS)
    assert validation.counts() == Counts(14, 4, 8, 2)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("column", "good", "bad"),
    [
        ("due_date", odd_tables.VALID_DATES, odd_tables.INVALID_DATES),
        ("amount", odd_tables.VALID_AMOUNTS, odd_tables.INVALID_AMOUNTS),
        ("customer", odd_tables.CUSTOMERS, ["", "  ", None]),
        ("note", odd_tables.EDGE_CASE_STRINGS, [None]),
    ],
)
def test_string_column_rules(spark, set_conf, ansi, column, good, bad):
    set_conf("spark.sql.ansi.enabled", ansi)
    df = spark.createDataFrame(zip(good + bad), f"{column} string")
    assert_rows_equal(validate(df).valid, zip(good))


def test_only_numbers_below_zero_are_negative(spark):
    valid_values = [0.0, math.nan, math.inf, 5e-324]
    df = spark.createDataFrame(
        zip([*valid_values, -0.0, -5e-324, -math.inf]), "price double"
    )
    assert_rows_equal(validate(df).valid, zip(valid_values))


def test_nulls_nans_signed_zeros_and_reordered_maps_count_as_duplicates(spark):
    rows = [(None, {}), (math.nan, {}), (0.0, {"a": 1, "b": 2})]
    duplicates = [(None, {}), (math.nan, {}), (-0.0, {"b": 2, "a": 1})]
    df = spark.createDataFrame(rows + duplicates, "row double, count map<string,int>")
    assert_rows_equal(count_copies(df), [(*row, 2) for row in rows])


def test_nulls_in_optional_columns_are_valid(spark):
    df = spark.createDataFrame([(1, None, None)], "id int, price double, amount string")
    assert_rows_equal(
        validate(df, Roles(required="ID")).annotated, [(1, None, None, True, "")]
    )


def test_explicit_roles_override_inferred_roles(spark):
    df = spark.createDataFrame(
        [("bob", date(2024, 1, 1))], "updated_by string, order_date date"
    )
    assert validate(df).invalid.first().validation_errors == "Invalid dates"
    assert validate(df, Roles(dates=["order_date"])).invalid.isEmpty()


def test_all_rules_can_be_disabled(spark):
    empty_roles = Roles(required=[], dates=[], amounts=[], customers=[])
    assert validate(samples.create_payments_df(spark), empty_roles).counts() == Counts(
        14, 12, 0, 2
    )


def test_unknown_role_column_is_rejected(spark):
    with pytest.raises(ValueError, match="missing"):
        validate(samples.create_payments_df(spark), Roles(amounts=["missing"]))


def test_types_without_a_rule_are_only_checked_for_nulls(spark):
    schema = "total_flag boolean, dates array<string>, customer struct<id:string>"
    assert (
        validate(spark.createDataFrame([(False, ["x"], ("",))], schema)).valid.count()
        == 1
    )


def test_special_column_names_do_not_collide_with_internal_columns(spark):
    schema = "`a.b` int, `c``d` int, COPIES int, copies_ int"
    validation = validate(spark.createDataFrame([(1, 2, 3, 4)] * 2, schema))
    assert_rows_equal(validation.valid, [(1, 2, 3, 4)])
    assert validation.counts() == Counts(2, 1, 0, 1)


def test_empty_table_has_zero_counts_and_keeps_error_column(spark):
    validation = validate(samples.create_payments_df(spark, []))
    assert validation.counts() == Counts(0, 0, 0, 0)
    assert validation.invalid.columns[-1] == "validation_errors"


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(st.sampled_from(samples.ROWS), max_size=40),
    partitions=st.integers(1, 5),
)
def test_row_counts_reconcile_regardless_of_partitioning(spark, rows, partitions):
    df = samples.create_payments_df(spark, rows).repartition(partitions)
    validation = validate(df)
    invalid_df = validation.invalid.drop("validation_errors")
    assert_rows_equal(validation.valid, df.distinct().exceptAll(invalid_df))
    validity_counts = Counter(row in samples.VALID_ROWS for row in set(rows))
    expected = Counts(
        len(rows),
        validity_counts[True],
        validity_counts[False],
        len(rows) - len(set(rows)),
    )
    assert validation.counts() == expected


@pytest.mark.parametrize("view", ["valid", "invalid", "annotated"])
def test_view_plan_has_one_scan_one_shuffle_and_no_python_udfs(spark, small_dir, view):
    validation = validate(tables.read(spark, small_dir, tables.TRANSACTIONS))
    plan = physical_plan(getattr(validation, view))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Python")) == (
        1,
        1,
        0,
    )
    assert "HashAggregate" in plan.partition("Exchange")[2]
    assert "- Filter" not in plan.partition("Exchange")[0]
