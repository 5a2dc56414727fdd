"""Incrementally load the rows recorded since the previous run."""

import json
import posixpath
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from siftline import storage
from siftline.functions.columns import quoted_col
from siftline.plans.job import Job
from siftline.plans.publishing import Run, Source, prepare_publication
from siftline.sinks.tables import Increment

RUN_COLUMN = "run_no"


@dataclass(frozen=True)
class RunWindow:
    """The time window of one run, from `start` (inclusive) to `end` (exclusive).

    The first run has no start. A final run has no end and also includes rows with a null timestamp.
    """

    run_no: int
    start: datetime | None
    end: datetime | None

    def holds(self, recorded_at: Column) -> Column:
        """Return a predicate for rows in this window that can be pushed down to the source."""
        since_start = F.lit(True) if self.start is None else recorded_at >= self.start
        if self.end is None:
            return since_start | recorded_at.isNull()
        return since_start & (recorded_at < self.end)


@dataclass(frozen=True)
class IncrementalLoad:
    """A job that appends each run's new rows to one export and saves its cut-off as a watermark.

    Duplicate rows have the same timestamp, so they always fall in the same run and no run needs
    to read earlier output. Each run writes its own `run_no=<n>` partitions, which a retry
    overwrites; its cut-off is committed only after they are written.

    Attributes:
        recorded_at: The timestamp column holding the time at which the source recorded a row.
    """

    spark: SparkSession
    source: Source
    job: Job
    recorded_at: str

    def run(self, cut_off: datetime | None) -> Run:
        """Load the rows from the saved cut-off up to this one. `None` loads all remaining rows."""
        window = self.begin(cut_off)
        result = self.write(window)
        self.commit(window)
        return result

    def begin(self, cut_off: datetime | None) -> RunWindow:
        """Determine and record the next run's window. A naive cut-off is treated as UTC."""
        if cut_off is not None and cut_off.tzinfo is None:
            cut_off = cut_off.replace(tzinfo=timezone.utc)
        markers = storage.list_folder(self.spark, self._notes_folder)
        completed_runs = sum(name.endswith(".done") for name in markers)
        start = self._read_note(completed_runs, "done") if completed_runs else None
        if completed_runs and start is None:
            raise ValueError(
                f"Run {completed_runs} had no cut-off, so it has closed this load"
            )
        if start and cut_off and cut_off < start:
            raise ValueError(
                f"The cut-off {cut_off} lies before the saved one, {start}"
            )

        window = RunWindow(completed_runs + 1, start, cut_off)
        if _marker_name(window.run_no, "begun") in markers:
            attempted_cut_off = self._read_note(window.run_no, "begun")
            if cut_off and (attempted_cut_off is None or cut_off < attempted_cut_off):
                raise ValueError(
                    f"The stopped run {window.run_no} went beyond {cut_off}"
                )
        self._write_note(window, "begun")
        return window

    def write(self, window: RunWindow) -> Run:
        """Write the export partition and the error report for this window."""
        df = self.source.read(self.spark).where(
            window.holds(quoted_col(self.recorded_at))
        )
        with prepare_publication(
            df, self.job, Increment(RUN_COLUMN, window.run_no)
        ) as publication:
            return publication.write()

    def commit(self, window: RunWindow) -> None:
        """Save the window's end as the cut-off that the next run starts from."""
        self._write_note(window, "done")

    @property
    def _notes_folder(self) -> str:
        return self.job.report_path("cut_offs")

    def _read_note(self, run_no: int, status: str) -> datetime | None:
        path = posixpath.join(self._notes_folder, _marker_name(run_no, status))
        cut_off = json.loads(storage.read_text(self.spark, path))["cut_off"]
        return cut_off and datetime.fromisoformat(cut_off)

    def _write_note(self, window: RunWindow, status: str) -> None:
        path = posixpath.join(self._notes_folder, _marker_name(window.run_no, status))
        marker = {"cut_off": window.end and window.end.isoformat()}
        storage.write_file(self.spark, path, json.dumps(marker))


def _marker_name(run_no: int, status: str) -> str:
    return f"{run_no:06d}.{status}"
