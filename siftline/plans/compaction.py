"""Compaction of the small files that repeated loads leave in a Parquet table."""

import logging
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftline import storage
from siftline.functions.columns import quoted_cols
from siftline.sinks.rewrites import (
    COMPACTION_MARKER,
    resume_interrupted_rewrite,
    resolve_stored_layout,
)
from siftline.sinks.tables import replace_partitions, write_table
from siftline.sources.files import FileTable

TARGET_ROWS = 1_000_000

_NEW_FILE = "_new_file"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Compaction:
    """Compacts a partitioned table in place, using only its files and leaving the data unchanged.

    A partition is skipped if none of its files is empty or exceeds `target_rows` rows, and it has
    no more files than it would need at half of `target_rows` each. Other non-empty partitions are
    rewritten into the minimum number of evenly sized files. Concurrent writers are not supported.

    Spark's overwrite deletes a partition just before moving its replacement in. The affected rows
    are therefore staged first, and a run interrupted after that resumes from the staged copy.
    """

    spark: SparkSession
    table: FileTable
    target_rows: int = TARGET_ROWS

    def run(self) -> None:
        """Compact the partitions that miss the file size target. A second run is a no-op."""
        if (
            self.table.format != "parquet"
            or not self.table.partition_by
            or not self.table.schema
        ):
            raise ValueError(
                f"{self.table.path} must be partitioned Parquet with a known schema"
            )
        if pending_folder := storage.read_note(self.spark, self._note):
            staging_path = posixpath.join(self.table.path, pending_folder)
            self._commit(staging_path)
            _log.warning(
                "Completed a stopped compaction; %s is no longer needed", staging_path
            )
        resume_interrupted_rewrite(self.spark, self.table)

        staging_folder = storage.WorkFolder(self.spark, self.table.path, hidden=True)
        try:
            if self.stage(staging_folder.path):
                storage.write_file(
                    self.spark, self._note, posixpath.basename(staging_folder.path)
                )
                self._commit(staging_folder.path)
        finally:
            if not storage.read_note(self.spark, self._note):
                staging_folder.remove()

    def stage(self, folder: str) -> bool:
        """Stage the rows to compact with their output file index; return whether there are any."""
        table = resolve_stored_layout(self.spark, self.table)
        df = table.read(self.spark).select(
            F.struct("*").alias("row"), "_metadata.file_path", "_metadata.row_index"
        )
        with storage.snapshot(self._files_to_replace(df)) as files_df:
            if files_df.isEmpty():
                return False
            row_offset = F.col("rows_before") + F.col("row_index")
            file_index = F.call_function(
                "div", row_offset * F.col("new_files"), F.col("folder_rows")
            )
            staged_df = df.join(files_df, "file_path").select(
                "row.*", file_index.alias(_NEW_FILE)
            )
            write_table(staged_df, folder, "parquet", table.partition_by)
        return True

    def _files_to_replace(self, rows: DataFrame) -> DataFrame:
        """List the files of partitions to compact, with each file's row offset in its partition."""
        files_df = self.spark.read.load(
            self.table.path, "binaryFile", recursiveFileLookup=True
        )
        partition_window = Window.partitionBy(
            F.regexp_replace("file_path", "/[^/]*$", "")
        )
        file_rows = F.zeroifnull("count")
        partition_rows = F.sum(file_rows).over(partition_window)
        needs_compaction = (
            (
                F.count("*").over(partition_window)
                > F.ceil(2 * partition_rows / self.target_rows)
            )
            | (F.max(file_rows).over(partition_window) > self.target_rows)
            | (F.min(file_rows).over(partition_window) == 0)
        )
        return (
            files_df.select("_metadata.file_path")
            .join(rows.groupBy("file_path").count(), "file_path", "left")
            .select(
                "file_path",
                partition_rows.alias("folder_rows"),
                F.ceil(partition_rows / self.target_rows).alias("new_files"),
                (
                    F.sum(file_rows).over(partition_window.orderBy("file_path"))
                    - file_rows
                ).alias("rows_before"),
                needs_compaction.alias("misses_target"),
            )
            .where(F.col("misses_target") & (F.col("folder_rows") > 0))
        )

    def _commit(self, folder: str) -> None:
        declared_table = self.table
        schema = declared_table.schema[:].add(_NEW_FILE, "long")
        staged_table = FileTable(folder, "parquet", schema, declared_table.partition_by)
        staged_table = resolve_stored_layout(self.spark, staged_table)
        file_keys = quoted_cols([*staged_table.partition_by, _NEW_FILE])
        staged_df = (
            staged_table.read(self.spark)
            .repartition(*file_keys)
            .sortWithinPartitions(*file_keys)
        )
        target_table = FileTable(
            declared_table.path, "parquet", partition_by=staged_table.partition_by
        )
        replace_partitions(
            staged_df.drop(_NEW_FILE),
            target_table,
            maxRecordsPerFile=str(self.target_rows),
        )
        storage.write_file(self.spark, self._note, "")

    @property
    def _note(self) -> str:
        return posixpath.join(self.table.path, COMPACTION_MARKER)
