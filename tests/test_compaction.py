"""Tests for in-place compaction of a table's small files."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from siftline import Compaction
from siftline.plans import compaction
from siftline.sinks.rewrites import replace_rows_by_key
from siftline.sinks.tables import write_table
from tests.compare import assert_rows_equal


@pytest.fixture
def rows(spark):
    """Return rows that produce one small file for year 0, many for year 1 and an oversized one for null years."""
    year_expr = "CASE WHEN id < 3 THEN 0 WHEN id < 20 THEN NULL ELSE 1 END AS Year"
    ids_df = spark.range(400, numPartitions=20).where("id < 20 OR id % 20 < 2")
    return ids_df.selectExpr("id % 4 AS value", year_expr)


@pytest.fixture
def table(rows, tmp_path):
    return write_table(rows, str(tmp_path / "table"), "parquet", "Year")


def get_file_row_counts(table):
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(table.path).rglob("*.parquet")
    }


def test_rewrites_only_partitions_that_miss_target_file_size(spark, rows, table):
    (untouched_file,) = Path(table.path, "Year=0").glob("*.parquet")
    Compaction(spark, table, target_rows=10).run()
    row_counts = get_file_row_counts(table)
    assert untouched_file in row_counts and len(row_counts) == 1 + 2 + 4
    assert all(0 < count <= 10 for count in row_counts.values())
    assert_rows_equal(table.read(spark), rows)

    Compaction(spark, table, target_rows=10).run()
    assert get_file_row_counts(table) == row_counts
    assert all("=" in path.name for path in Path(table.path).iterdir() if path.is_dir())


def test_recovers_from_interrupted_partition_replacement_without_data_loss(
    spark, rows, table, monkeypatch
):
    def delete_partition_and_fail(*_, **__):
        shutil.rmtree(Path(table.path, "Year=1"))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(compaction, "replace_partitions", delete_partition_and_fail)
        Compaction(spark, table, target_rows=10).run()
    with pytest.raises(RuntimeError, match="run it again"):
        replace_rows_by_key(table, "value", rows, rows)

    Compaction(spark, table, target_rows=10).run()
    assert_rows_equal(table.read(spark), rows)
