"""Per-run reports: an error report of rejected rows and an eight-line execution report."""

import csv
import io
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline import storage
from siftline.operators.validation import Counts
from siftline.sinks.tables import WriteMetrics, write_table
from siftline.sources.files import FileTable

# The full content of a single-file error report when no rows were rejected.
NO_ERRORS_NOTICE = "No validation errors detected.\n"

UNFINISHED_NOTICE = "Status: A later run has started and not finished"


def write_error_report(
    invalid: DataFrame, path: str, tally: WriteMetrics | None = None
) -> FileTable:
    """Overwrite a directory with the rejected rows as CSV files, written in parallel.

    The files preserve details that can cause a rejection: padding, and null versus empty string.
    """
    return write_table(invalid, path, "csv", tally=tally)


def write_error_file(
    invalid: DataFrame, path: str, tally: WriteMetrics | None = None
) -> FileTable:
    """Overwrite a single CSV file with the rejected rows, or with a notice if there are none.

    Part files are written in parallel, then concatenated through a single stream. This suits
    reports meant for download; use `write_error_report` for larger ones.
    """
    spark = invalid.sparkSession
    with storage.WorkFolder(spark) as staging_dir:
        staged_table = write_table(
            invalid, staging_dir.path, "csv", tally=tally, options={"header": "false"}
        )
        non_empty_parts = [
            posixpath.join(staging_dir.path, name)
            for name, size in storage.list_folder(spark, staging_dir.path).items()
            if name.startswith("part-") and size > 0
        ]
        first_line = (
            _format_csv_line(staged_table.schema.names)
            if non_empty_parts
            else NO_ERRORS_NOTICE
        )
        storage.write_file(spark, path, first_line, followed_by=non_empty_parts)
    return FileTable(path, "csv", staged_table.schema)


def _format_csv_line(values: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(values)
    return buffer.getvalue()


def write_execution_report(
    spark: SparkSession, path: str, table: str, counts: Counts, export: FileTable
) -> None:
    """Write the text summary of a completed run, overwriting any previous report."""
    # One (label, content) pair per report line, in output order.
    lines = (
        ("Connection Status", "Success"),
        ("Table", " ".join(table.splitlines())),
        ("Total Records Read", counts.total_records),
        ("Valid Records", counts.valid_records),
        ("Invalid Records", counts.invalid_records),
        ("Duplicates Removed", counts.duplicates_removed),
        ("Output Format", export.format.upper()),
        ("Output Folder", export.path),
    )
    storage.write_file(
        spark, path, "\n".join(f"{label}: {content}" for label, content in lines)
    )


def invalidate_execution_report(spark: SparkSession, path: str) -> None:
    """Invalidate any previous report, since the outputs it describes are about to be replaced."""
    if storage.exists(spark, path):
        storage.write_file(spark, path, UNFINISHED_NOTICE)


def read_execution_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse an execution report into `line_no`, `label` and `content` columns."""
    lines_df = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split("value", "\n")).alias("position", "line")
    )
    parts = F.split("line", ": ", 2)
    return lines_df.select(
        (F.col("position") + 1).alias("line_no"),
        parts[0].alias("label"),
        F.get(parts, 1).alias("content"),
    )
