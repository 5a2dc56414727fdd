"""Tests for the cleansing steps and their options."""

import math
import random
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from siftline import Roles, cleanse
from siftline.queries import tables
from tests import samples
from tests.compare import assert_rows_equal
from tests.plans import physical_plan


def test_applies_all_cleansing_steps(spark):
    cleansed_df = cleanse(samples.create_payments_df(spark, samples.VALID_ROWS))
    assert cleansed_df.columns[-5:] == ["Year", "Month", "Quarter", "Week", "Day"]
    assert_rows_equal(
        cleansed_df.drop("transaction_id", "customer_id", "total_price"),
        [
            ("NORTH", "USD", "10.50", date(2024, 3, 5), 2024, 3, 1, 10, 5),
            ("NORTH", "USD", "10.50", date(2024, 3, 5), 2024, 3, 1, 10, 5),
            ("SOUTH", "", "0", date(2021, 1, 1), 2021, 1, 1, 53, 1),
            ("EAST", "G", "-0.00", date(2024, 12, 30), 2024, 12, 4, 1, 30),
        ],
    )


def test_trimming_removes_spaces_only(spark):
    df = spark.createDataFrame(zip([" a b ", " \ta\n ", "  ", None]), "note string")
    assert_rows_equal(cleanse(df), zip(["a b", "\ta\n", "", None]))


@pytest.mark.parametrize(
    ("fold_case", "expected"),
    [
        (False, ["", "G", "12.50", "5", "", None]),
        (True, ["USD", "GBP", "12.50", "5", "SS", None]),
    ],
)
def test_normalizes_monetary_strings(spark, fold_case, expected):
    df = spark.createDataFrame(
        zip(["usd", "Gbp", "(12.50)", "5\n", "ß", None]), "amount string"
    )
    assert_rows_equal(cleanse(df, fold_case=fold_case), zip(expected))


def test_formats_doubles_as_shortest_strings(spark):
    texts = [
        "12.0",
        "0.001",
        "1.0E7",
        "1.23456789E7",
        "-2.0E23",
        "2.82879384806159E17",
        "4.5E-4",
    ]
    df = spark.createDataFrame(
        zip([*map(float, texts), math.nan, -math.inf]), "amount double"
    )
    assert_rows_equal(cleanse(df), zip([*texts, "NN", "-I"]))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_amounts_to_strings_unless_keep_numeric_is_set(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    schema = "branch_id int, amount decimal(12,8), fee_amount double, price double"
    df = spark.createDataFrame([(7, Decimal(0), None, 1.5)], schema)
    assert_rows_equal(cleanse(df), [("7", "0.00000000", None, 1.5)])
    assert_rows_equal(cleanse(df, keep_numeric=True), [("7", Decimal(0), None, 1.5)])


def test_converts_timestamps_to_dates_regardless_of_session_time_zone(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    end_of_day = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    schema = "created_at timestamp, swiped_at timestamp_ntz"
    df = spark.createDataFrame(
        [(end_of_day.replace(tzinfo=timezone.utc), end_of_day)], schema
    )
    assert_rows_equal(cleanse(df), [(end_of_day.date(), end_of_day.date())])
    assert cleanse(df, Roles(timestamps=[])).schema == df.schema


def test_calendar_column_overwrites_existing_column_in_place(spark):
    cleansed_df = cleanse(
        spark.createDataFrame([(0, "2024-5")], "year int, `order.date` string")
    )
    assert cleansed_df.columns == [
        "Year",
        "order.date",
        "Month",
        "Quarter",
        "Week",
        "Day",
    ]
    assert_rows_equal(cleansed_df, [(2024, date(2024, 5, 1), 5, 2, 18, 1)])


def test_cleansing_is_idempotent(spark, small_dir):
    cleansed_df = cleanse(tables.read(spark, small_dir, tables.LOANS))
    assert_rows_equal(cleanse(cleansed_df), cleansed_df)


def test_cleansing_uses_no_shuffles_or_python_udfs(spark, small_dir):
    plan = physical_plan(cleanse(tables.read(spark, small_dir, tables.LOANS)))
    assert "Exchange" not in plan and "Python" not in plan


def test_doubles_round_trip_with_same_digit_count_as_python_repr(spark):
    rng = random.Random(0)
    values = [rng.uniform(1, 10) * 10.0 ** rng.randint(-30, 30) for _ in range(30_000)]
    values += [4.960720902955028e18, *(2.0**power for power in range(-1_000, 1_000))]
    df = spark.createDataFrame(zip(values, values), "value double, amount double")
    for value, text in cleanse(df).collect():
        digit_counts = [
            len(Decimal(s).normalize().as_tuple().digits) for s in (text, repr(value))
        ]
        assert float(text) == value and digit_counts[0] == digit_counts[1]
