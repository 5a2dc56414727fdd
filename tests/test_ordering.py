"""Tests for row numbers and running totals across partitions."""

import pytest
from pyspark.sql import functions as F

from siftline.operators.ordering import with_row_number, with_exclusive_prefix_sum
from tests.compare import assert_rows_equal


@pytest.mark.parametrize("size", [0, 2, 500])
def test_row_numbers_and_prefix_sums_continue_across_partitions(spark, set_conf, size):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(size)
    assert_rows_equal(
        with_row_number(df, [F.desc("id")], "n"),
        [(i, size - 1 - i) for i in range(size)],
    )
    assert_rows_equal(
        with_exclusive_prefix_sum(df, ["id"], F.col("id"), "part"),
        [(i, sum(range(i))) for i in range(size)],
    )
