"""Tests for cutoff-based incremental loads, including restarts."""

from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from siftline import Counts, Job
from siftline.plans.incremental import IncrementalLoad, RunWindow
from siftline.sinks.tables import write_table
from tests.compare import assert_rows_equal
from tests.plans import physical_plan

JANUARY, FEBRUARY, MARCH = (
    datetime(2024, month, 1, tzinfo=timezone.utc) for month in (1, 2, 3)
)


@pytest.fixture
def load(spark, tmp_path):
    rows = [
        (1, "2024", JANUARY),
        (2, "2024", FEBRUARY),
        (3, "2023", MARCH),
        (4, "2024", None),
    ]
    rows.append(rows[1])
    df = spark.createDataFrame(rows, "id int, value_date string, recorded timestamp")
    source = write_table(df, str(tmp_path / "raw"))
    return IncrementalLoad(
        spark, source, Job("pay", str(tmp_path), "parquet", "Year"), "recorded"
    )


def test_each_row_is_loaded_by_exactly_one_run(spark, load):
    first_run = load.run(FEBRUARY)
    second_run = load.run(MARCH)
    last_run = load.run(None)
    assert_rows_equal(
        last_run.export.read(spark).select("id", "Year", "run_no"),
        [(1, 2024, 1), (2, 2024, 2), (3, 2023, 3)],
    )
    assert second_run.counts == Counts(2, 1, 0, 1)
    assert first_run.error_report.read(spark).isEmpty()
    assert_rows_equal(
        last_run.error_report.read(spark), [(4, "2024", None, "Null values")]
    )


def test_cutoff_filter_is_pushed_down_to_source(spark, load):
    df = load.source.read(spark).where(
        RunWindow(2, JANUARY, MARCH).holds(F.col("recorded"))
    )
    assert "GreaterThanOrEqual(recorded" in physical_plan(df)


def test_interrupted_run_can_restart_with_later_but_not_earlier_cutoff(spark, load):
    load.write(load.begin(MARCH))
    with pytest.raises(ValueError, match="stopped run"):
        load.run(FEBRUARY)
    export = load.run(None).export
    assert_rows_equal(
        export.read(spark).select("id", "run_no"), [(1, 1), (2, 1), (3, 1)]
    )


def test_cutoffs_only_move_forward(load):
    load.commit(load.begin(FEBRUARY.replace(tzinfo=None)))
    with pytest.raises(ValueError, match="before the saved one"):
        load.begin(JANUARY)
    load.commit(load.begin(None))
    with pytest.raises(ValueError, match="closed"):
        load.begin(MARCH)


def test_restart_after_source_change_does_not_duplicate_rows(spark, load):
    load.write(load.begin(None))
    corrected_df = spark.createDataFrame([(3, "2024", MARCH)], load.source.schema)
    write_table(corrected_df, load.source.path)
    assert_rows_equal(
        load.run(None).export.read(spark).select("id", "Year"), [(3, 2024)]
    )


def test_readme_example_loads_corrects_and_streams(spark, load, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    (example,) = [block for block in readme.split("```") if "IncrementalLoad(" in block]
    raw_df = load.source.read(spark).toDF("transaction_id", "value_date", "created_at")
    void_exprs = [
        "1 AS correction_id",
        "'void' AS change_kind",
        "1 AS submitted_at",
        "*",
    ]
    namespace = {
        "spark": spark,
        "source": write_table(raw_df, str(tmp_path / "source")),
        "job": load.job,
        "last_midnight": MARCH,
        "corrections": raw_df.where("transaction_id = 2").selectExpr(*void_exprs),
    }
    (tmp_path / "inbox").mkdir()
    exec(example.removeprefix("python").replace("hdfs://", str(tmp_path)), namespace)
    (stream,) = spark.streams.active
    stream.stop()
    assert_rows_equal(
        spark.read.load(load.job.export_path).select("transaction_id", "run_no"),
        [(1, 1)],
    )
