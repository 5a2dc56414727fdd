"""Run several publishing jobs concurrently, isolating failures so the other jobs continue."""

import logging
import posixpath
from collections import Counter
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siftline.frames import create_literal_df, run_concurrently
from siftline.operators.validation import COUNTS_SCHEMA, Counts
from siftline.plans.job import Job
from siftline.plans.publishing import Run, Source, run_job

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Request:
    """A source table and the job to run on it."""

    source: Source
    job: Job


@dataclass(frozen=True)
class RequestOutcome:
    """The result of a request: its completed run, or the exception it failed with."""

    request: Request
    run: Run | None = None
    error: Exception | None = None

    @property
    def status(self) -> str:
        return "Failed" if self.run is None else "Completed"


def _try_run_request(spark: SparkSession, request: Request) -> RequestOutcome:
    try:
        return RequestOutcome(request, run=run_job(spark, request.source, request.job))
    except Exception as error:
        _log.error("Job %r failed: %s", request.job.name, error)
        return RequestOutcome(request, error=error)


def run_requests(
    spark: SparkSession, requests: Sequence[Request], max_workers: int = 4
) -> list[RequestOutcome]:
    """Run up to `max_workers` requests at a time and return their outcomes in request order.

    Raises if several jobs resolve to the same output path, as they would overwrite each other.
    """
    path_counts = Counter(
        path
        for request in requests
        for path in (request.job.export_path, request.job.execution_report_path)
    )
    conflicting_paths = [path for path, count in path_counts.items() if count > 1]
    if conflicting_paths:
        raise ValueError(f"Several jobs would write to {', '.join(conflicting_paths)}")
    return run_concurrently(
        spark,
        [partial(_try_run_request, spark, request) for request in requests],
        max_workers,
    )


def summarize_outcomes(
    spark: SparkSession, outcomes: Sequence[RequestOutcome]
) -> DataFrame:
    """Return one row per outcome, with its counts and the `exported_rows` found in its export."""

    def build_summary_row(outcome: RequestOutcome) -> tuple[str | int, ...]:
        request, run = outcome.request, outcome.run
        request_fields = (
            request.source.name,
            outcome.status,
            request.job.output_format.upper(),
        )
        if run is None:
            return *request_fields, "", *astuple(Counts()), 0
        folder = posixpath.basename(run.export.path)
        return (
            *request_fields,
            folder,
            *astuple(run.counts),
            run.export.read(spark).count(),
        )

    schema = (
        "source_table string, job_status string, output_format string, output_folder string,"
        f" {COUNTS_SCHEMA}, exported_rows bigint"
    )
    rows = run_concurrently(
        spark, [partial(build_summary_row, outcome) for outcome in outcomes]
    )
    return create_literal_df(spark, rows, schema)
