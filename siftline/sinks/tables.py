"""Table writers for CSV, Parquet and Avro."""

import posixpath
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from siftline import storage
from siftline.formats import get_file_format
from siftline.frames import create_empty_df, run_concurrently
from siftline.functions.columns import quoted_cols, resolve_column_names
from siftline.functions.numbers import sum_or_zero
from siftline.sources.files import FileTable

# Low-cardinality partition columns, for which one file per task and value is acceptable.
_COARSE_PARTITION_COLUMNS = {"Year", "Quarter"}


class Increment(NamedTuple):
    """A numbered incremental load, such as a run or micro-batch, stored in its own partitions."""

    column: str
    number: int

    def folder_in(self, path: str) -> str:
        return posixpath.join(path, f"{self.column}={self.number}")


class WriteMetrics:
    """Collects the output row count and the pre-deduplication row count during a write.

    The metrics are observed in the write stage, where Spark counts each task once regardless of
    retries, so lost executors cannot inflate them.
    """

    def __init__(self, copies_column: str) -> None:
        self._copies = copies_column
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach the observation to the DataFrame and drop its copy count column."""
        metrics = F.count("*").alias("rows"), sum_or_zero(self._copies).alias("copies")
        return rows.observe(self._observation, *metrics).drop(self._copies)

    @property
    def rows(self) -> int:
        """The number of rows written. Blocks until the write completes."""
        return self._observation.get["rows"]

    @property
    def copies(self) -> int:
        """The number of source rows, including duplicates, that the written rows represent."""
        return self._observation.get["copies"]


def resolve_partition_columns(
    partition_by: str | Sequence[str], columns: Sequence[str]
) -> tuple[str, ...]:
    """Validate the partition columns and resolve them to the table's column names."""
    partition_columns = resolve_column_names(partition_by, columns)
    if set(partition_columns) == set(columns):
        raise ValueError("At least one column must be left out of the partitioning")
    return partition_columns


def _rebalance_for_write(
    rows: DataFrame,
    partition_columns: tuple[str, ...],
    tally: WriteMetrics | None,
    rebalance: bool = True,
) -> DataFrame:
    """Rebalance a finely partitioned write, coalescing small partitions and splitting large ones.

    Otherwise every task would write a small file to every partition directory.
    """
    if rebalance and not _COARSE_PARTITION_COLUMNS.issuperset(partition_columns):
        rows = rows.hint("rebalance", *quoted_cols(partition_columns))
    return rows if tally is None else tally.watch(rows)


def _save(rows: DataFrame, table: FileTable, options: Mapping[str, str]) -> None:
    file_format = get_file_format(table.format)
    defaults = file_format.options_for_writing(
        len(rows.columns) - len(table.partition_by)
    )
    (
        file_format.encode(rows)
        .write.format(file_format.provider)
        .options(**{**defaults, **options})
        .partitionBy(*table.partition_by)
        .save(table.path, mode="overwrite")
    )


def write_table(
    rows: DataFrame,
    path: str,
    output_format: str = "parquet",
    partition_by: str | Sequence[str] = (),
    *,
    tally: WriteMetrics | None = None,
    options: Mapping[str, str] | None = None,
    rebalance: bool = True,
) -> FileTable:
    """Overwrite the entire directory at `path` and return a `FileTable` for the output.

    Disable `rebalance` to avoid a shuffle if the rows are already clustered by partition.
    """
    partition_columns = resolve_partition_columns(partition_by, rows.columns)
    rows = _rebalance_for_write(rows, partition_columns, tally, rebalance)
    table = FileTable(path, output_format, rows.schema, partition_columns)
    _save(rows, table, {"partitionOverwriteMode": "static", **(options or {})})
    return table


def replace_partitions(rows: DataFrame, table: FileTable, **options: str) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite."""
    _save(rows, table, {"partitionOverwriteMode": "dynamic", **options})


def write_empty_file(spark: SparkSession, table: FileTable, folder: str) -> None:
    """Overwrite a directory with one zero-row file in the table's format and data schema."""
    data_fields = [
        field for field in table.schema if field.name not in table.partition_by
    ]
    write_table(create_empty_df(spark, data_fields), folder, table.format)


def write_increment(
    rows: DataFrame,
    path: str,
    output_format: str = "parquet",
    partition_by: str | Sequence[str] = (),
    *,
    increment: Increment,
    tally: WriteMetrics | None = None,
) -> FileTable:
    """Write rows to the increment's partitions and return a `FileTable` for the whole table.

    Rewriting an increment overwrites it completely, including partitions that receive no rows
    this time, so a retry never creates duplicates even if the data has changed.
    """
    if increment.column.lower() in map(str.lower, rows.columns):
        raise ValueError(f"The table already has a column named {increment.column}")
    partition_columns = resolve_partition_columns(partition_by, rows.columns)
    rows = _rebalance_for_write(rows, partition_columns, tally).withColumn(
        increment.column, F.lit(increment.number)
    )
    table = FileTable(
        path, output_format, rows.schema, (*partition_columns, increment.column)
    )
    partition_glob = posixpath.join(
        storage.escape_glob(path), *["*=*"] * len(partition_columns)
    )
    spark = rows.sparkSession
    existing_folders = storage.expand_glob(spark, increment.folder_in(partition_glob))
    run_concurrently(
        spark,
        [
            partial(write_empty_file, spark, table, folder)
            for folder in existing_folders
        ],
    )
    replace_partitions(rows, table)
    return table
