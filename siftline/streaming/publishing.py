"""Stream publishing with exactly-once writes.

Each micro-batch writes its own `batch_no=<n>` partitions, which are overwritten on replay. Batches
never read earlier output, so their cost does not grow with the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from siftline import storage
from siftline.frames import create_empty_df
from siftline.functions.columns import (
    quoted_cols,
    to_name_tuple,
    make_unique_column_name,
)
from siftline.operators.duplicates import COPIES
from siftline.operators.rules import Rules
from siftline.operators.validation import Validation, validate
from siftline.plans.job import Job
from siftline.plans.publishing import Publication
from siftline.sinks.tables import Increment, write_table
from siftline.sources.files import FileTable
from siftline.streaming.runtime import BATCH_COLUMN, Schedule
from siftline.streaming.state import get_new_top_records, track_top_records


def _read_or_empty(spark: SparkSession, table: FileTable) -> DataFrame:
    return (
        table.read(spark)
        if storage.exists(spark, table.path)
        else create_empty_df(spark, table.schema)
    )


@dataclass(frozen=True)
class PublishingStream:
    """Runs the full job on a stream of raw rows with `schema`. The result matches a batch run."""

    job: Job
    schema: StructType

    def start(self, stream_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start or resume publishing valid rows and quarantining invalid ones."""
        count_column = make_unique_column_name(COPIES, self.schema.names)
        rules = Rules.for_schema(self.schema, self.job.roles)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with get_new_top_records(
                batch_df, stream_df.sparkSession, count_column
            ) as new_records:
                # Duplicates share a validation result, so each output can use `TopRecords.where`.
                validation = Validation(new_records, count_column, rules)
                Publication(
                    validation, self.job, Increment(BATCH_COLUMN, batch_id)
                ).write()

        return schedule.start(
            track_top_records(stream_df, quoted_cols(stream_df.columns)), write_batch
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows published so far."""
        return _read_or_empty(
            spark, self.job.export_of(create_empty_df(spark, self.schema))
        )

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        """Read the rows quarantined so far, with their rejection reasons."""
        error_schema = validate(
            create_empty_df(spark, self.schema), self.job.roles
        ).invalid.schema
        return _read_or_empty(
            spark, FileTable(self.job.error_report_path, "csv", error_schema)
        )


@dataclass(frozen=True)
class DeduplicatingStream:
    """Writes the first record received for each `key`, unchanged, to a Parquet table at `path`."""

    path: str
    schema: StructType
    key: str | Sequence[str]

    def start(self, stream_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start or resume appending records with new keys and dropping duplicates."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with get_new_top_records(batch_df, stream_df.sparkSession) as new_records:
                write_table(
                    new_records.all,
                    Increment(BATCH_COLUMN, batch_id).folder_in(self.path),
                )

        return schedule.start(
            track_top_records(stream_df, quoted_cols(to_name_tuple(self.key))),
            write_batch,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the deduplicated rows written so far."""
        return _read_or_empty(spark, FileTable(self.path, "parquet", self.schema))
