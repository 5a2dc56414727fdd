"""Streaming merge of out-of-order corrections into a published table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siftline.functions.columns import quoted_col
from siftline.operators.corrections import (
    CorrectionLayout,
    is_usable,
    screen_corrections,
)
from siftline.plans.corrections import apply_winning_corrections, quarantine_path
from siftline.plans.job import Job
from siftline.sinks.reports import write_error_report
from siftline.sinks.tables import Increment
from siftline.sources.files import FileTable
from siftline.storage import snapshot
from siftline.streaming.runtime import BATCH_COLUMN, Schedule
from siftline.streaming.state import get_new_top_records, track_top_records


@dataclass(frozen=True)
class CorrectionStream:
    """Merges a stream of corrections into the partitioned `table` published by `job`.

    The state store tracks the highest rank seen per key, including voids, and each micro-batch
    applies only corrections that outrank it. A stale, late-arriving correction therefore cannot
    overwrite a newer one or restore a voided key. Invalid corrections are quarantined once. Each
    micro-batch rewrites the files that contain its keys.
    """

    table: FileTable
    layout: CorrectionLayout
    job: Job

    def start(self, stream_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start or resume the streaming merge."""
        layout, job = self.layout, self.job
        screened_df = screen_corrections(stream_df, layout, job.roles)
        # Deduplicate valid corrections by key, and invalid ones only against their redeliveries.
        dedup_key = [
            quoted_col(layout.key),
            F.when(~is_usable(), quoted_col(layout.correction_id)),
        ]

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with get_new_top_records(
                batch_df, stream_df.sparkSession
            ) as top_records, snapshot(top_records.all) as top_df:
                quarantine_dir = Increment(BATCH_COLUMN, batch_id).folder_in(
                    quarantine_path(job)
                )
                write_error_report(top_df.where(~is_usable()), quarantine_dir)
                apply_winning_corrections(
                    self.table, top_df.where(is_usable()), layout, job
                )

        return schedule.start(
            track_top_records(screened_df, dedup_key, layout.precedence), write_batch
        )
