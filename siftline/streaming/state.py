"""Streaming state that tracks each key's digest and highest rank across micro-batches.

The state is a streaming aggregation and must be written in update mode. Unlike `dropDuplicates`, an
aggregation combines a batch's duplicates before the shuffle, so a hot key cannot overload a single
task. Row payloads bypass the state store, so each entry has a fixed size. There is no watermark,
because duplicates must be detected however late they arrive; the state therefore grows with the
number of distinct keys.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.functions.columns import make_unique_column_name, whole_row
from siftline.functions.digests import digest
from siftline.storage import WorkFolder


def batch_timestamp() -> Column:
    """Return the start time identifying this micro-batch, which Spark logs and reuses on replay.

    Results only require distinct timestamps, so they are unaffected if the clock moves backwards.
    """
    return F.unix_micros(F.current_timestamp())


def is_first_seen(timestamp_column: str) -> Column:
    """Return an aggregate that is true if all rows of a just-updated group are from this batch."""
    return F.min(timestamp_column) == F.max(timestamp_column)


def track_top_records(
    stream_df: DataFrame, key: Sequence[Column], precedence: Sequence[Column] = ()
) -> DataFrame:
    """Track the highest rank per key, producing the input stream for `get_new_top_records`.

    Emits every input row, plus a marker row for each key whose top record is unchanged. Only
    redelivered and outranked keys get a marker, so a stream of new rows produces none.
    """
    timestamped_df = stream_df.select(
        digest(stream_df, key).alias("key"),
        F.struct(*precedence or [F.lit(0)]).alias("rank"),
        whole_row(stream_df.columns).alias("row"),
        batch_timestamp().alias("stamp"),
    )
    # The highest rank is new only if every row with that rank arrived in the current batch.
    earliest = -F.max(F.struct("rank", (-F.col("stamp")).alias("stamp")))["stamp"]
    latest = F.max(F.struct("rank", "stamp"))["stamp"]
    markers_df = (
        timestamped_df.groupBy("key")
        .agg(earliest.alias("earliest"), latest.alias("latest"))
        .where(
            (F.col("earliest") != batch_timestamp())
            | (F.col("latest") != batch_timestamp())
        )
    )
    return timestamped_df.drop("stamp").unionByName(
        markers_df.select("key"), allowMissingColumns=True
    )


@dataclass(frozen=True, eq=False)
class TopRecords:
    """Lazy views of a materialized batch's new top records. Each costs one scan and one shuffle."""

    batch: DataFrame
    copies: str | None

    @property
    def all(self) -> DataFrame:
        """The top-ranked record for each key that has a new one."""
        return self._among(self.batch)

    def where(self, condition: Column) -> DataFrame:
        """Return the new top records matching `condition`, which must be constant within a key.

        Spark cannot infer that the predicate is safe to push down, so filtering `all` would also
        shuffle the non-matching rows.
        """
        entry_column = make_unique_column_name(
            "entry", self.batch.select("row.*").columns
        )
        flat_df = self.batch.select(
            "row.*", whole_row(self.batch.columns).alias(entry_column)
        )
        filtered_df = flat_df.where(F.col(entry_column)["row"].isNull() | condition)
        return self._among(filtered_df.select(f"{entry_column}.*"))

    def _among(self, entries_df: DataFrame) -> DataFrame:
        is_marker = F.col("row").isNull()
        top_per_key_df = entries_df.groupBy("key").agg(
            F.max_by("row", "rank").alias("row"),
            F.count_if(~is_marker).alias("rows"),
            F.bool_and(~is_marker).alias("leads"),
        )
        count_columns = [F.col("rows").alias(self.copies)] if self.copies else []
        return top_per_key_df.where("leads").select("row.*", *count_columns)


@contextmanager
def get_new_top_records(
    batch: DataFrame, spark: SparkSession, copies: str | None = None
) -> Iterator[TopRecords]:
    """Yield the records in a `track_top_records` batch that outrank all earlier ones for their key.

    Ties go to the earlier batch, so without a precedence these are the first-seen records.
    `copies` names an optional output column holding the key's row count in this batch.

    The batch is materialized, so the result can be read repeatedly while the state is updated only
    once. It is read through `spark` because the batch's own session disables adaptive execution.
    """
    with WorkFolder(spark) as work_folder:
        yield TopRecords(work_folder.store(batch), copies)
