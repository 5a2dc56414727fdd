"""Tests that salting spreads hot keys across partitions without changing join results."""

import pytest
from pyspark.sql import functions as F

from siftline.operators.skew import find_hot_keys, salted_join
from tests.plans import largest_partition_share


@pytest.fixture
def facts(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "16")
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 7).when(row_id % 101 > 0, row_id % 1000).cast("int")
    return spark.range(0, 100_000, numPartitions=32).select(
        key.alias("key"), row_id.alias("salt")
    )


@pytest.fixture
def master(spark):
    return spark.range(1_000).select((F.col("id") % 500).alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, master, how):
    salted_df = salted_join(facts, master, "key", how)
    expected_df = facts.join(master, "key", how)
    assert salted_df.columns == expected_df.columns
    assert (
        salted_df.exceptAll(expected_df).isEmpty()
        and salted_df.count() == expected_df.count()
    )


def test_salted_join_spreads_hot_key_across_partitions(facts, master):
    assert len(find_hot_keys(facts, "key")) == 1
    assert largest_partition_share(facts.join(master, "key", "left")) > 0.5
    assert largest_partition_share(salted_join(facts, master, "key", "left")) < 0.2


def test_total_salt_count_is_bounded_across_hot_keys(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "2000")
    salt_counts = find_hot_keys(
        spark.range(3_000_000).selectExpr("id % 50 AS key"), "key"
    )
    assert len(salt_counts) == 50 and sum(salt_counts.values()) < 9 * 2000


def test_join_types_that_would_duplicate_rows_are_rejected(facts, master):
    with pytest.raises(ValueError, match="full"):
        salted_join(facts, master, "key", "full")


def test_join_key_types_that_hash_differently_are_rejected(facts, master):
    with pytest.raises(TypeError, match="same types"):
        salted_join(
            facts, master.withColumn("key", F.col("key").cast("decimal(9,2)")), "key"
        )
