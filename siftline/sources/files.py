"""File-based table sources."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from siftline.formats import get_file_format
from siftline.storage import escape_glob


@dataclass(frozen=True)
class FileTable:
    """A table backed by a CSV, Parquet or Avro file or directory.

    An explicit `schema` sets the column order and types, which prevents a partition value such as
    `007` from being inferred as a number. Without one, Parquet and Avro use their embedded schemas
    and all CSV columns are read as strings.

    CSV values may contain line breaks, so each file is parsed by a single task. If there are no
    multiline values, set `one_line_records` to let Spark split large files across tasks.
    """

    path: str
    format: str = "parquet"
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    one_line_records: bool = False

    @property
    def name(self) -> str:
        """The base name of the path, without the format extension."""
        return posixpath.basename(self.path.rstrip("/")).removesuffix(f".{self.format}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current files as a batch DataFrame."""
        return self._load(spark.read, self.path)

    def read_files(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read a subset of the table's files, including partition values from their paths."""
        return self._load(
            spark.read.option("basePath", self.path), list(map(escape_glob, paths))
        )

    def read_stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read existing and newly arriving files as a stream. Requires a schema."""
        if self.schema is None:
            raise ValueError(f"Reading {self.path} as a stream needs its schema")
        reader = spark.readStream
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._load(reader, self.path)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, path: str | list[str]
    ) -> DataFrame:
        file_format = get_file_format(self.format)
        reader = reader.format(file_format.provider).options(**file_format.read_options)
        if self.one_line_records:
            reader = reader.option("multiLine", False)
        if self.schema is None:
            return reader.load(path)
        raw_df = reader.schema(file_format.stored_schema(self.schema)).load(path)
        return file_format.decode(raw_df, self.schema)
