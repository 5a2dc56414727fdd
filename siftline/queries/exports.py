"""Round-trip queries that write each file format and error report, then read it back."""

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.frames import run_concurrently, union_all
from siftline.operators.cleansing import add_calendar_columns, cleanse
from siftline.operators.validation import validate
from siftline.plans.job import Job
from siftline.queries import sql, tables
from siftline.sinks.reports import write_error_file, write_error_report
from siftline.sinks.tables import write_table
from siftline.storage import new_temp_path, read_first_line


def _export_and_read(
    df: DataFrame, output_format: str, *partition_by: str
) -> DataFrame:
    spark = df.sparkSession
    return write_table(
        df, new_temp_path(spark, "output"), output_format, partition_by
    ).read(spark)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw wire transfers as CSV, serializing nested values as JSON."""
    return _export_and_read(tables.read(spark, data_dir, tables.WIRE_TRANSFERS), "csv")


def export_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw wire transfers as Avro, preserving structs and arrays."""
    return _export_and_read(tables.read(spark, data_dir, tables.WIRE_TRANSFERS), "avro")


ALL_WIRE_TRANSFERS_SQL = "SELECT * FROM wire_transfers"


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw loans as Snappy-compressed Parquet."""
    return _export_and_read(tables.read(spark, data_dir, tables.LOANS), "parquet")


ALL_LOANS_SQL = "SELECT * FROM loan_contracts"


def export_csv_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all transactions, cleansed but not validated, as CSV partitioned by year and month."""
    cleansed_df = cleanse(tables.read(spark, data_dir, tables.TRANSACTIONS))
    return _export_and_read(cleansed_df, "csv", "Year", "Month")


def export_parquet_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export accounts with calendar columns as Parquet, partitioned by opening year and quarter."""
    accounts_df = add_calendar_columns(tables.read(spark, data_dir, tables.ACCOUNTS))
    return _export_and_read(accounts_df, "parquet", "Year", "Quarter")


ACCOUNTS_WITH_CALENDAR_SQL = f"SELECT *, {sql.calendar('opened_date')} FROM accounts"


def export_avro_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw card payments as Avro, partitioned by the skewed `approved` column."""
    return _export_and_read(
        tables.read(spark, data_dir, tables.CARD_PAYMENTS), "avro", "approved"
    )


ALL_CARD_PAYMENTS_SQL = "SELECT * FROM card_payments"


def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invalid transactions, unchanged and with their errors, and return that report."""
    invalid_df = validate(tables.read(spark, data_dir, tables.TRANSACTIONS)).invalid
    path = tables.new_job(spark, tables.TRANSACTIONS).error_report_path
    return write_error_report(invalid_df, path).read(spark)


def error_report_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write single-file error reports for loans and branches, and summarize the two files."""
    output_dir = new_temp_path(spark, "output")

    def write_and_summarize(table: str) -> DataFrame:
        path = Job(table, output_dir, single_error_file=True).error_report_path
        report = write_error_file(
            validate(tables.read(spark, data_dir, table)).invalid, path
        )
        return report.read(spark).agg(
            F.lit(posixpath.basename(path)).alias("file_name"),
            F.lit(read_first_line(spark, path)).alias("first_line"),
            F.count("*").alias("record_count"),
        )

    write_tasks = [
        partial(write_and_summarize, table) for table in (tables.LOANS, tables.BRANCHES)
    ]
    return union_all(run_concurrently(spark, write_tasks))


ERROR_FILES_SQL = sql.union(f"""
    SELECT '{table}_error_report.csv' AS file_name,
        CASE WHEN count(*) = 0 THEN 'No validation errors detected.'
             ELSE '{",".join(sql.COLUMNS[table])},validation_errors' END AS first_line,
        count(*) AS record_count
    FROM {sql.invalid(table)}""" for table in (tables.LOANS, tables.BRANCHES))
