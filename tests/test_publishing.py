"""Tests for end-to-end publishing, job reports and running multiple jobs."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from siftline import (
    Counts,
    FileTable,
    Job,
    Request,
    cleanse,
    publish,
    run_job,
    run_requests,
)
from siftline.plans.reconciliation import reconcile
from siftline.sinks.tables import write_table
from siftline.storage import shared_folder
from tests import samples
from tests.compare import assert_rows_equal

SAMPLE_COUNTS = Counts(14, 4, 8, 2)


def list_visible_entries(folder):
    return sorted(
        path.name for path in folder.iterdir() if not path.name.startswith(".")
    )


@pytest.mark.parametrize(
    ("output_format", "partition_by"),
    [("csv", ()), ("parquet", "Year"), ("avro", ["branch_name", "Month"])],
)
def test_export_and_reports_are_consistent(
    spark, tmp_path, output_format, partition_by
):
    job = Job("pay", str(tmp_path), output_format, partition_by)
    run = publish(samples.create_payments_df(spark), job, "bank.payments")

    assert run.counts == SAMPLE_COUNTS
    assert_rows_equal(
        run.export.read(spark),
        cleanse(samples.create_payments_df(spark, samples.VALID_ROWS)),
    )
    assert_rows_equal(run.error_report.read(spark), samples.REJECTED_ROWS_WITH_REASONS)
    assert (tmp_path / "pay_execution_report.txt").read_text().split("\n") == [
        "Connection Status: Success",
        "Table: bank.payments",
        "Total Records Read: 14",
        "Valid Records: 4",
        "Invalid Records: 8",
        "Duplicates Removed: 2",
        f"Output Format: {output_format.upper()}",
        f"Output Folder: {tmp_path}/pay_{output_format}",
    ]


@pytest.mark.parametrize(
    "rows", [[], samples.VALID_ROWS, list(samples.REJECTION_REASONS)]
)
def test_empty_output_has_zero_count(spark, tmp_path, rows):
    run = publish(
        samples.create_payments_df(spark, rows),
        Job("pay", str(tmp_path), "parquet", "Month"),
    )
    valid_count = len(set(rows) & set(samples.VALID_ROWS))
    assert run.counts == Counts(len(rows), valid_count, len(rows) - valid_count, 0)


def test_non_file_source_is_read_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    df = samples.create_payments_df(
        spark, spark.sparkContext.parallelize(samples.ROWS).map(count_row)
    )
    assert publish(df, Job("pay", str(tmp_path))).counts == SAMPLE_COUNTS
    assert rows_read.value == len(samples.ROWS)


def test_scan_once_keeps_outputs_consistent_for_nondeterministic_input(spark, tmp_path):
    ids_df = write_table(spark.range(2_000), str(tmp_path / "raw")).read(spark)
    random_price = F.expr("double(reflect('java.lang.Math', 'random')) - 0.5")
    run = publish(
        ids_df.withColumn("price", random_price),
        Job("pay", str(tmp_path)),
        scan_once=True,
    )
    outputs = [
        table.read(spark).select("id") for table in (run.export, run.error_report)
    ]
    assert_rows_equal(outputs[0].union(outputs[1]), ids_df)


@pytest.mark.parametrize(
    ("name", "stem"),
    [("bank.pay", "bank_pay"), ("_a / b-c!", "a_b-c"), ("../..", "output")],
)
def test_job_names_are_sanitized_to_prevent_path_traversal(name, stem):
    job = Job(name, "out", report_dir="reports")
    assert job.export_path == f"out/{stem}_csv"
    assert job.error_report_path == f"reports/{stem}_error_report"


@pytest.mark.parametrize("fault", [{"output_format": "CSV"}, {"partition_by": "CSV"}])
def test_invalid_job_option_is_reported_before_writing(spark, tmp_path, fault):
    with pytest.raises(ValueError, match="CSV"):
        publish(samples.create_payments_df(spark), Job("pay", str(tmp_path), **fault))
    assert list_visible_entries(tmp_path) == []


@pytest.mark.parametrize("output_format", ["csv", "parquet"])
def test_publish_supports_special_column_names_and_maps(spark, tmp_path, output_format):
    schema = "`Acct.ID` int, `Limit, AMOUNT` int, copies int, row map<string,int>"
    df = spark.createDataFrame([(1, 5, 7, {"a": 1})] * 2 + [(2, -5, 7, {})], schema)
    run = publish(df, Job("pay", str(tmp_path), output_format, "acct.id"))
    assert_rows_equal(run.export.read(spark), [(1, "5", 7, {"a": 1})])
    assert_rows_equal(
        run.error_report.read(spark), [(2, -5, 7, {}, "Negative amounts")]
    )


def test_invalid_avro_column_names_are_rejected_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="Order No"):
        publish(spark.range(1).toDF("Order No"), Job("pay", str(tmp_path), "avro"))
    assert list_visible_entries(tmp_path) == []


def test_job_does_not_overwrite_its_source(spark, tmp_path):
    source = write_table(
        samples.create_payments_df(spark), str(tmp_path / "pay_parquet" / "raw")
    )
    with pytest.raises(ValueError, match="destroy the source"):
        run_job(spark, source, Job("pay", tmp_path.as_uri(), "parquet"))
    with pytest.raises(ValueError, match="destroy the source"):
        publish(source.read(spark).limit(5), Job("pay", str(tmp_path), "parquet"))
    assert_rows_equal(source.read(spark), samples.ROWS)


def with_failing_column(df):
    return df.withColumn("note", F.raise_error("source lost").cast("string"))


def test_failed_extraction_preserves_previous_output(spark, tmp_path):
    job = Job("pay", str(tmp_path))
    previous_run = publish(samples.create_payments_df(spark), job)
    with pytest.raises(Exception, match="source lost"):
        publish(with_failing_column(spark.range(1)), job)
    assert previous_run.export.read(spark).count() == SAMPLE_COUNTS.valid_records
    assert "Success" in Path(job.execution_report_path).read_text()


def test_failed_write_clears_stale_success_status(spark, tmp_path):
    job = Job("pay", str(tmp_path))
    df = write_table(samples.create_payments_df(spark), str(tmp_path / "raw")).read(
        spark
    )
    publish(df, job)
    with pytest.raises(Exception, match="source lost"):
        publish(with_failing_column(df), job)
    assert "Success" not in Path(job.execution_report_path).read_text()


def test_publish_supports_wide_tables(spark, tmp_path):
    role_exprs = {"amount": "id - 1", "date": "2000 + id", "cust": "id"}
    columns = [
        f"string({expr}) AS {role}{n}"
        for n in range(100)
        for role, expr in role_exprs.items()
    ]
    run = publish(
        spark.range(3).selectExpr(columns), Job("wide", str(tmp_path), "parquet")
    )
    assert run.counts == Counts(3, 2, 1, 0)
    assert (
        run.error_report.read(spark).first().validation_errors.count("Negative") == 100
    )


def test_single_error_file_is_replaced_by_notice_after_clean_run(spark, tmp_path):
    shared_dir = Path(shared_folder(spark))
    entries_before = list_visible_entries(shared_dir)
    job = Job("pay", str(tmp_path), single_error_file=True)
    run = publish(samples.create_payments_df(spark), job)
    assert run.counts == SAMPLE_COUNTS
    assert_rows_equal(run.error_report.read(spark), samples.REJECTED_ROWS_WITH_REASONS)
    with open(job.error_report_path, newline="", encoding="utf-8") as file:
        reasons = [row["validation_errors"] for row in csv.DictReader(file)]
    assert sorted(reasons) == sorted(samples.REJECTION_REASONS.values())

    publish(samples.create_payments_df(spark, samples.VALID_ROWS), job)
    assert Path(job.error_report_path).read_text() == "No validation errors detected.\n"
    assert list_visible_entries(tmp_path) == [
        "pay_csv",
        "pay_error_report.csv",
        "pay_execution_report.txt",
    ]
    assert list_visible_entries(shared_dir) == entries_before


def test_failed_request_does_not_stop_other_requests(spark, tmp_path):
    source = write_table(samples.create_payments_df(spark), str(tmp_path / "raw"))
    failed, completed = run_requests(
        spark,
        [
            Request(FileTable(str(tmp_path / "nowhere")), Job("lost", str(tmp_path))),
            Request(source, Job("pay", str(tmp_path))),
        ],
    )
    assert failed.status == "Failed" and "nowhere" in str(failed.error)
    assert completed.status == "Completed" and completed.run.counts == SAMPLE_COUNTS


def test_requests_with_same_output_path_are_rejected(spark):
    requests = [Request(FileTable("raw"), Job(name, "out")) for name in ("a.b", "a b")]
    with pytest.raises(ValueError, match="a_b_csv"):
        run_requests(spark, requests)


def test_reconciliation_detects_month_with_missing_row(spark, tmp_path):
    df = samples.create_payments_df(spark)
    run = publish(df, Job("pay", str(tmp_path)))
    incomplete_export = write_table(
        run.export.read(spark).where("transaction_id <> 2"), f"{tmp_path}/cut"
    )

    def get_unbalanced_months(job_run):
        monthly_df = reconcile(
            df, job_run, time="transaction_date", money="total_price"
        )
        return [
            str(row.month) for row in monthly_df.where(~F.col("balanced")).collect()
        ]

    assert get_unbalanced_months(run) == []
    assert get_unbalanced_months(replace(run, export=incomplete_export)) == [
        "2021-01-01"
    ]
