"""Trigger, checkpoint and state store setup for resumable streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_no"

# Use RocksDB because the state outgrows the heap. Tracking row counts would add a read per write.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs while a starting query clones the session.

    The number of state partitions is permanently fixed to the shuffle partition count at first
    start. If that count is unset, local mode uses one partition per core.
    """
    defaults = dict(_STATE_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class Schedule:
    """Trigger and checkpoint settings for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. Reusing it resumes the query.
        every: Trigger interval, such as `1 minute`. By default, the query processes all available
            data and then stops.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self, updates_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start the query, passing each micro-batch and its batch ID to `write_batch`.

        On restart, an unfinished batch is replayed with the same ID and rows, so `write_batch`
        must be idempotent.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _apply_state_defaults(updates_df.sparkSession):
            return (
                updates_df.writeStream.outputMode("update")
                .option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .foreachBatch(write_batch)
                .start()
            )
