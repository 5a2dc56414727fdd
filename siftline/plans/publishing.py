"""The end-to-end publishing pipeline: deduplicate, validate, cleanse, export and report."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from siftline.formats import get_file_format
from siftline.frames import has_input_files, reads_from_path, run_concurrently
from siftline.operators.validation import (
    Counts,
    Validation,
    filter_invalid_rows,
    filter_valid_rows,
    validate,
)
from siftline.plans.job import Job
from siftline.sinks import reports
from siftline.sinks.tables import (
    Increment,
    WriteMetrics,
    resolve_partition_columns,
    write_increment,
    write_table,
)
from siftline.sources.database import DatabaseTable
from siftline.sources.files import FileTable
from siftline.storage import snapshot

Source = FileTable | DatabaseTable

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """The row counts and output tables of a completed job."""

    counts: Counts
    export: FileTable
    error_report: FileTable


class Publication:
    """A job applied to a validated table, in steps that each overwrite their own output.

    A run interrupted after any step can therefore be recovered by rerunning it. The constructor
    writes nothing, and raises if the format, roles or partitioning are incompatible with the table.

    With an `increment`, the rows are appended to the output of earlier increments.
    """

    def __init__(
        self, validation: Validation, job: Job, increment: Increment | None = None
    ):
        if increment and job.single_error_file:
            raise ValueError(
                "A table that grows by increments cannot have a single error file"
            )
        self._job = job
        self._increment = increment
        self._copies = validation.copies
        self._accepted = job.cleanse(
            filter_valid_rows(validation.distinct, validation.rules)
        )
        self._rejected = filter_invalid_rows(validation.distinct, validation.rules)
        export_cols = [name for name in self._accepted.columns if name != self._copies]
        self._partition_by = resolve_partition_columns(job.partition_by, export_cols)
        get_file_format(job.output_format).check_names(
            set(export_cols) - set(self._partition_by)
        )

    def write_export(self) -> tuple[FileTable, WriteMetrics]:
        """Write the deduplicated valid rows after cleansing."""
        metrics = WriteMetrics(self._copies)
        increment = self._increment
        write_args = self._job.export_path, self._job.output_format, self._partition_by
        if increment:
            return (
                write_increment(
                    self._accepted, *write_args, increment=increment, tally=metrics
                ),
                metrics,
            )
        return write_table(self._accepted, *write_args, tally=metrics), metrics

    def write_errors(self) -> tuple[FileTable, WriteMetrics]:
        """Write the deduplicated invalid rows, unchanged, with their validation errors."""
        metrics = WriteMetrics(self._copies)
        path = self._job.error_report_path
        if self._increment:
            path = self._increment.folder_in(path)
        if self._job.single_error_file:
            return reports.write_error_file(self._rejected, path, metrics), metrics
        return reports.write_error_report(self._rejected, path, metrics), metrics

    def write(self) -> Run:
        """Write the export and the error report concurrently, counting rows during the writes."""
        (export, export_metrics), (error_report, error_metrics) = run_concurrently(
            self._accepted.sparkSession, [self.write_export, self.write_errors]
        )
        total = export_metrics.copies + error_metrics.copies
        duplicates = total - export_metrics.rows - error_metrics.rows
        return Run(
            Counts(total, export_metrics.rows, error_metrics.rows, duplicates),
            export,
            error_report,
        )


def check_source_not_overwritten(rows: DataFrame, *output_paths: str) -> None:
    """Raise if `rows` is read from one of the paths that are about to be overwritten."""
    for path in output_paths:
        if reads_from_path(rows, path):
            raise ValueError(f"Writing {path} would destroy the source; rename the job")


@contextmanager
def prepare_publication(
    rows: DataFrame,
    job: Job,
    increment: Increment | None = None,
    scan_once: bool = False,
) -> Iterator[Publication]:
    """Yield a publication whose export and error report are guaranteed to read the same rows.

    A file source has a fixed file listing, so each output scans it directly unless `scan_once` is
    set. Any other source is snapshotted to shared storage once, after the job has been checked
    against its schema. This keeps the outputs consistent even if the source changes or an executor
    is lost. Raises if `rows` is read from one of the output paths.
    """
    check_source_not_overwritten(rows, job.export_path, job.error_report_path)
    publication = Publication(validate(rows, job.roles), job, increment)
    if has_input_files(rows) and not scan_once:
        yield publication
    else:
        with snapshot(rows) as snapshot_df:
            yield Publication(validate(snapshot_df, job.roles), job, increment)


def publish(
    rows: DataFrame, job: Job, table_name: str | None = None, *, scan_once: bool = False
) -> Run:
    """Publish a DataFrame: write its export, its error report and finally its execution report.

    The order is fixed: exact duplicates are dropped, then raw values are validated, and only valid
    rows are cleansed. So `$5` is rejected rather than repaired, and rows that differ only in
    padding are all published. Each output shuffles only its own rows, and nothing is cached.

    Args:
        table_name: The source's name in the execution report. Defaults to the job's name.
        scan_once: Compute `rows` only once, even if it is read from files. Set this if it is
            expensive, non-deterministic, or joined to a source that may change.
    """
    spark = rows.sparkSession
    report_path = job.execution_report_path
    with prepare_publication(rows, job, scan_once=scan_once) as publication:
        reports.invalidate_execution_report(spark, report_path)
        run = publication.write()
    reports.write_execution_report(
        spark, report_path, table_name or job.name, run.counts, run.export
    )
    _log.info("Published %s: %s", run.export.path, run.counts)
    return run


def run_job(spark: SparkSession, source: Source, job: Job) -> Run:
    """Publish a file table or a database table. A database or CSV table is read only once."""
    is_text_format = (
        isinstance(source, FileTable) and get_file_format(source.format).flat
    )
    return publish(source.read(spark), job, source.name, scan_once=is_text_format)
