"""Streaming daily counts of total, valid, invalid and duplicate rows."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siftline import storage
from siftline.frames import create_literal_df
from siftline.functions.columns import quoted_cols
from siftline.functions.digests import digest
from siftline.operators.roles import DEFAULT_ROLES, Roles
from siftline.operators.rules import Rules
from siftline.operators.validation import COUNTS_SCHEMA
from siftline.sinks.tables import write_table
from siftline.streaming.runtime import Schedule
from siftline.streaming.state import batch_timestamp, is_first_seen

_SCHEMA = f"day date, {COUNTS_SCHEMA}"
_RETAINED_VERSIONS = 3


@dataclass(frozen=True, eq=False)
class DailySummary:
    """A daily summary table maintained by a streaming query.

    Each batch derives a new version from the previous batch's version, so replays are never
    double-counted. Versions rotate through a fixed set of directories, and a pointer file records
    the latest complete one.
    """

    path: str
    day: Column
    roles: Roles = DEFAULT_ROLES

    def start(self, stream_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start or resume counting rows by `day`, however late they arrive."""
        timestamped_df = stream_df.select(
            self.day.alias("day"),
            digest(stream_df, quoted_cols(stream_df.columns)).alias("row"),
            Rules.for_schema(stream_df.schema, self.roles).broken.alias("broken"),
            batch_timestamp().alias("stamp"),
        )
        # Keep one state entry per row digest to detect new rows, and one per day for the total.
        grouped = timestamped_df.groupingSets(
            [["day", "row", "broken"], ["day"]], "day", "row", "broken"
        )
        updates_df = grouped.agg(
            F.count("*").alias("rows"), is_first_seen("stamp").alias("is_new")
        )
        is_new = F.col("is_new")
        is_invalid = F.col("broken")
        changes_df = updates_df.select(
            "day",
            F.when(is_invalid.isNull(), F.col("rows")).alias("total_records"),
            F.when(is_new & ~is_invalid, 1).otherwise(0).alias("valid_records"),
            F.when(is_new & is_invalid, 1).otherwise(0).alias("invalid_records"),
        )
        return schedule.start(changes_df, self._write_version)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the four counts for each `day` as of the latest completed batch."""
        if not storage.exists(spark, self._latest_note):
            return create_literal_df(spark, [], _SCHEMA)
        return self._read_version(
            spark, int(storage.read_text(spark, self._latest_note))
        )

    def _write_version(self, changes_df: DataFrame, batch_id: int) -> None:
        spark = changes_df.sparkSession
        if batch_id > 0:
            changes_df = changes_df.union(
                self._read_version(spark, batch_id - 1).select(*changes_df.columns)
            )
        total = F.max("total_records")
        valid = F.sum("valid_records")
        invalid = F.sum("invalid_records")
        summary_df = changes_df.groupBy("day").agg(
            total.alias("total_records"),
            valid.alias("valid_records"),
            invalid.alias("invalid_records"),
            (total - valid - invalid).alias("duplicates_removed"),
        )
        write_table(summary_df, self._version_folder(batch_id))
        storage.write_file(spark, self._latest_note, str(batch_id))

    def _read_version(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(_SCHEMA).parquet(self._version_folder(batch_id))

    def _version_folder(self, batch_id: int) -> str:
        return posixpath.join(self.path, f"version-{batch_id % _RETAINED_VERSIONS}")

    @property
    def _latest_note(self) -> str:
        return posixpath.join(self.path, "latest_batch")
