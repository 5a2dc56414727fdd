"""Tests for merging corrections into a stored table and resolving error report entries."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from siftline import Job
from siftline.sinks import rewrites
from siftline.sinks.tables import write_table
from tests.compare import assert_rows_equal
from tests.plans import measure_rows_read, measure_shuffle_bytes
from tests.samples import make_payment, make_replacement, make_void

PUBLISHED_ROWS = [
    make_payment(1, day="2021"),
    make_payment(2, day="2022"),
    make_payment(3, day="2023"),
    make_payment(3, day=" 2023"),
    make_payment(4, day="2023"),
    make_payment(4, day=" 2023"),
]
CORRECTIONS = [
    make_replacement(10, 5, make_payment(2, amount="2", day="2024")),
    make_void(11, 4, 2),
    make_void(12, None, 2),
    make_replacement(13, 1, make_payment(3, day="2023")),
    make_void(14, 1, 3),
    make_replacement(15, 1, make_payment(5, amount="5", day="2023")),
    make_replacement(16, 9, make_payment(5, amount="n/a")),
    (17, "Void", 1, *make_payment(4)),
]
EXPECTED_MERGED_ROWS = [
    (1, "1", 2021),
    (2, "2", 2024),
    (4, "1", 2023),
    (4, "1", 2023),
    (5, "5", 2023),
]


@pytest.fixture
def job(tmp_path):
    return Job("pay", str(tmp_path), "parquet", "Year")


def read_comparison_columns(spark, table):
    return table.read(spark).select("transaction_id", "amount", "Year")


def generate_rows_with_notes(spark, num_rows, tasks):
    note = F.sha2(F.col("id").cast("string"), 512)
    return spark.range(num_rows, numPartitions=tasks).withColumns(
        {"note": note, "Year": F.lit(2024)}
    )


@pytest.fixture
def small_tasks(set_conf):
    """Disable auto-broadcast and shrink partitions so a few thousand rows simulate a large table."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.files.maxPartitionBytes", "180k")


def test_rewrite_does_not_shuffle_unchanged_rows(spark, job, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = generate_rows_with_notes(spark, 20_000, tasks=4)
    table = write_table(df, job.export_path, "parquet", "Year")
    stored_bytes = sum(
        path.stat().st_size for path in Path(table.path).rglob("*.parquet")
    )

    def delete_rows():
        rewrites.replace_rows_by_key(table, "id", df.where("id % 100 = 0"), df.limit(0))

    assert measure_shuffle_bytes(spark, delete_rows) < stored_bytes / 5
    assert_rows_equal(table.read(spark), df.where("id % 100 != 0"))


def test_rewrite_scans_table_once_for_keys_and_once_to_copy(spark, job):
    df = generate_rows_with_notes(spark, 5_000, tasks=4)
    table = write_table(df, job.export_path, "parquet", "Year")
    keys_df = spark.createDataFrame([(0,), (4_999,)], "id long")
    rows_read = measure_rows_read(
        spark, lambda: rewrites.replace_rows_by_key(table, "id", keys_df, df.limit(0))
    )
    assert 5_000 <= rows_read < 2 * 5_000
    assert_rows_equal(table.read(spark), df.where("id NOT IN (0, 4999)"))


def test_rewrite_preserves_null_keys_and_drops_only_empty_partitions(spark, tmp_path):
    def create_df(*rows):
        return spark.createDataFrame(list(rows), "id long, path string")

    stored_df = create_df(
        (None, "a b"), (1, "a b"), (1, "a b"), (1, "100%"), (2, "c+d"), (3, None)
    )
    table = write_table(stored_df, str(tmp_path / "odd name"), "parquet", "path")
    rewrites.replace_rows_by_key(table, "id", create_df(), create_df())
    assert_rows_equal(table.read(spark), stored_df)

    rewrites.replace_rows_by_key(
        table, "id", stored_df.select("id").distinct(), create_df((2, "c+d"))
    )
    assert_rows_equal(table.read(spark), [(None, "a b"), (2, "c+d")])
    assert {directory.name for directory in Path(table.path).glob("path=*")} == {
        "path=a b",
        "path=c+d",
    }


@pytest.mark.parametrize("output_format", ["parquet", "avro"])
def test_rewrite_preserves_unmatched_rows_in_files_split_across_tasks(
    spark, job, small_tasks, output_format
):
    df = generate_rows_with_notes(spark, 4_000, tasks=2)
    table = write_table(df, job.export_path, output_format, "Year")
    rewrites.replace_rows_by_key(table, "id", df.where("id % 100 = 0"), df.limit(0))
    assert table.read(spark).count() == 3_960
    assert_rows_equal(table.read(spark), df.where("id % 100 != 0"))


def test_rewrite_replaces_all_keys_when_broadcast_limit_is_exceeded(
    spark, job, small_tasks, monkeypatch
):
    monkeypatch.setattr(rewrites, "_GROUP_KEY_BYTES", 800)
    df = generate_rows_with_notes(spark, 5_000, tasks=10)
    table = write_table(df, job.export_path, "parquet", "Year")
    is_changed = F.expr("id % 100 = 0 OR id < 500 OR (id < 1000 AND id % 2 = 0)")
    changed_df = df.where(is_changed).withColumn("note", F.lit("changed"))
    rewrites.replace_rows_by_key(table, "id", changed_df, changed_df)
    assert_rows_equal(table.read(spark), df.where(~is_changed).union(changed_df))


@pytest.mark.parametrize("output_format", ["parquet", "csv", "avro"])
def test_callback_derives_replacements_from_deleted_rows(
    spark, job, small_tasks, monkeypatch, output_format
):
    monkeypatch.setattr(rewrites, "_GROUP_KEY_BYTES", 800)
    # One ID appears in every file, and one partition value is null.
    df = generate_rows_with_notes(spark, 5_000, tasks=10).withColumns(
        {
            "id": F.expr("if(id % 50 = 1, 0, id)"),
            "Year": F.expr("if(id < 4000, 2024, NULL)"),
        }
    )
    table = write_table(df, job.export_path, output_format, "Year")
    is_changed = F.expr("id % 100 = 0 OR id < 500 OR (id < 1000 AND id % 2 = 0)")

    def uppercase_notes(deleted_df):
        return deleted_df.withColumn("note", F.upper("note"))

    rewrites.replace_rows_by_key(
        table, "id", df.where(is_changed).select("id").distinct(), uppercase_notes
    )
    assert_rows_equal(
        table.read(spark),
        df.where(~is_changed).union(uppercase_notes(df.where(is_changed))),
    )


def test_callback_receives_deleted_hot_key_rows_once(spark, job, monkeypatch):
    monkeypatch.setattr(rewrites, "_GROUP_KEY_BYTES", 80)
    key = "pay.id"
    columns = ["`pay.id`", "note", "Year"]
    df = generate_rows_with_notes(spark, 60_000, tasks=2).withColumn(
        key, F.expr("if(id % 3 = 0, id, 0)")
    )
    table = write_table(df.select(columns), job.export_path, "parquet", "Year")
    assert rewrites.find_hot_keys(table.read(spark), key)
    rewrites.replace_rows_by_key(
        table,
        key,
        df.where("id IN (0, 3)"),
        lambda deleted_df: deleted_df.union(deleted_df),
    )
    assert table.read(spark).count() == 60_000 + 40_002


def test_callback_failure_leaves_table_unchanged(spark, job):
    df = generate_rows_with_notes(spark, 10, tasks=1)
    table = write_table(df, job.export_path, "parquet", "Year")

    def raise_error(deleted_df):
        raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        rewrites.replace_rows_by_key(table, "id", df.where("id < 5"), raise_error)
    assert_rows_equal(table.read(spark), df)
    rewrites.replace_rows_by_key(
        table, "id", df.where("id < 5"), lambda deleted_df: deleted_df.where("id > 0")
    )
    assert_rows_equal(table.read(spark), df.where("id > 0"))
