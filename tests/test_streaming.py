"""Tests that streaming matches batch output regardless of micro-batch boundaries or restarts."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from siftline import FileTable, Job, cleanse
from siftline.functions.columns import quoted_cols
from siftline.functions.dates import parse_date
from siftline.functions.digests import digest
from siftline.operators.duplicates import deduplicate_rows
from siftline.streaming.publishing import DeduplicatingStream, PublishingStream
from siftline.streaming.runtime import Schedule
from siftline.streaming.summary import DailySummary
from tests import samples
from tests.compare import assert_rows_equal
from tests.plans import measure_rows_read, measure_shuffle_bytes
from tests.samples import make_payment


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the input directory and runs a stream to completion.

    With `drop_commit`, the batch is written but its commit log entry is deleted, so the next
    start replays it.
    """
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = tmp_path / "checkpoint"

    def run_batch(consumer, df, drop_commit=False):
        df.write.mode("append").parquet(input_dir)
        stream_df = FileTable(input_dir, schema=df.schema).read_stream(spark)
        query = consumer.start(stream_df, Schedule(str(checkpoint_dir)))
        assert query.awaitTermination(120)
        if drop_commit:
            batch_id = query.lastProgress["batchId"]
            for filename in (str(batch_id), f".{batch_id}.crc"):
                (checkpoint_dir / "commits" / filename).unlink()
        return query

    return run_batch


def test_publishing_stream_matches_batch_job(spark, tmp_path, deliver):
    job = Job("pay", str(tmp_path / "out"), "parquet", "Year")
    publisher = PublishingStream(job, samples.create_payments_df(spark).schema)
    assert publisher.read(spark).isEmpty()

    deliver(publisher, samples.create_payments_df(spark, samples.ROWS[::3] * 2))
    deliver(
        publisher, samples.create_payments_df(spark, samples.ROWS[:7]), drop_commit=True
    )
    deliver(publisher, samples.create_payments_df(spark, samples.ROWS[6:]))
    assert_rows_equal(
        publisher.read(spark),
        cleanse(samples.create_payments_df(spark, samples.VALID_ROWS)),
    )
    assert_rows_equal(
        publisher.read_quarantine(spark), samples.REJECTED_ROWS_WITH_REASONS
    )


def test_publishing_scans_micro_batch_at_most_four_times(spark, tmp_path, deliver):
    df = samples.create_payments_df(spark, map(make_payment, range(500)))
    publisher = PublishingStream(
        Job("pay", str(tmp_path / "out"), "parquet"), df.schema
    )
    # One scan each for the state store, the materialized batch, the export and the quarantine.
    assert 500 <= measure_rows_read(spark, lambda: deliver(publisher, df)) <= 4 * 500
    assert_rows_equal(publisher.read(spark), cleanse(df))


def test_input_columns_do_not_collide_with_state_columns(spark, tmp_path, deliver):
    valid_row = ("k", 1, "r", "e")
    invalid_row = (None,) * 4
    df = spark.createDataFrame(
        [valid_row, invalid_row] * 2, ["key", "rank", "row", "entry"]
    )
    publisher = PublishingStream(
        Job("pay", str(tmp_path / "out"), "parquet"), df.schema
    )
    for batch_df in (df, df.limit(0), df):
        deliver(publisher, batch_df)
    assert_rows_equal(publisher.read(spark), [valid_row])
    assert_rows_equal(publisher.read_quarantine(spark), [(*invalid_row, "Null values")])


def test_deduplication_handles_null_keys_empty_batches_and_replays(
    spark, tmp_path, deliver
):
    def create_messages_df(rows):
        return spark.createDataFrame(rows, "ref string, note string")

    edge_case_rows = [(None, None), ("", ""), ("a", None)]
    deduplicator = DeduplicatingStream(
        str(tmp_path / "out"), create_messages_df([]).schema, "ref"
    )
    deliver(deduplicator, create_messages_df(edge_case_rows * 2))
    deliver(deduplicator, create_messages_df([]))
    deliver(deduplicator, create_messages_df(edge_case_rows), drop_commit=True)
    deliver(deduplicator, create_messages_df([(None, "later"), ("b", None)]))
    assert_rows_equal(deduplicator.read(spark), [*edge_case_rows, ("b", None)])


def test_identical_rows_are_deduplicated_before_shuffle(spark, tmp_path, deliver):
    df = spark.range(100_000, numPartitions=2).select(F.lit("again").alias("note"))
    deduplicator = DeduplicatingStream(str(tmp_path / "out"), df.schema, "note")
    assert measure_shuffle_bytes(spark, lambda: deliver(deduplicator, df)) < 2_000
    assert_rows_equal(deduplicator.read(spark), [("again",)])


def test_deduplication_keeps_first_record_per_key(spark, tmp_path, deliver):
    def create_messages_df(*rows):
        return spark.createDataFrame(rows, "ref string, route array<string>")

    deduplicator = DeduplicatingStream(
        str(tmp_path / "out"), create_messages_df().schema, "ref"
    )
    deliver(
        deduplicator, create_messages_df(("a", [None]), ("a", [None])), drop_commit=True
    )
    deliver(deduplicator, create_messages_df(("a", ["later"]), ("A", None)))
    assert_rows_equal(deduplicator.read(spark), [("a", [None]), ("A", None)])


def test_stream_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, tmp_path, deliver
):
    df = samples.create_payments_df(spark)
    original_conf = spark.conf.getAll
    query = deliver(
        DeduplicatingStream(str(tmp_path / "out"), df.schema, df.columns), df
    )
    (state_operator,) = query.lastProgress["stateOperators"]
    assert any(
        metric.startswith("rocksdb") for metric in state_operator["customMetrics"]
    )
    assert spark.conf.getAll == original_conf


def test_summary_updates_after_each_batch_without_double_counting(
    spark, tmp_path, deliver
):
    summary = DailySummary(str(tmp_path / "out"), parse_date(F.col("transaction_date")))
    valid_row = make_payment(1)
    invalid_row = make_payment(2, amount="?")
    undated_row = make_payment(3, day=None)
    assert summary.read(spark).isEmpty()

    deliver(
        summary, samples.create_payments_df(spark, [valid_row, valid_row, undated_row])
    )
    assert_rows_equal(
        summary.read(spark), [(date(2024, 1, 1), 2, 1, 0, 1), (None, 1, 0, 1, 0)]
    )
    deliver(
        summary,
        samples.create_payments_df(spark, [valid_row, invalid_row]),
        drop_commit=True,
    )
    deliver(summary, samples.create_payments_df(spark, [invalid_row]))
    deliver(summary, samples.create_payments_df(spark, [undated_row]))
    assert_rows_equal(
        summary.read(spark), [(date(2024, 1, 1), 5, 1, 1, 3), (None, 2, 0, 1, 1)]
    )


@pytest.mark.parametrize("summarise", [False, True])
def test_state_size_does_not_grow_with_string_length(
    spark, tmp_path, deliver, summarise
):
    notes = [random.Random(seed).randbytes(10_000).hex() for seed in range(100)]
    df = spark.createDataFrame(zip(notes), "note string")
    path = str(tmp_path / "out")
    summary = DailySummary(path, F.lit(date(2024, 1, 1)))
    deliver(summary if summarise else DeduplicatingStream(path, df.schema, "note"), df)
    state_files = [
        path
        for path in (tmp_path / "checkpoint" / "state").rglob("*")
        if path.is_file()
    ]
    assert (
        0 < sum(path.stat().st_size for path in state_files) < sum(map(len, notes)) / 20
    )


def test_digest_equality_matches_group_by_semantics(spark):
    rows = [
        (number, text, items, labels)
        for number in (0.0, -0.0, float("nan"), None)
        for text in ("", None)
        for items in ([None, 0.0], [-0.0, None], [0.0, None], None)
        for labels in ({"a": 1, "b": 2}, {"b": 2, "a": 1}, {})
    ]
    df = spark.createDataFrame(
        rows, "a double, b string, c array<float>, d map<string, int>"
    )
    hashed_df = df.withColumn("digest", digest(df, quoted_cols(df.columns)))
    for input_df in (df, hashed_df, hashed_df.select("digest")):
        assert deduplicate_rows(input_df).count() == 3 * 2 * 3 * 2
