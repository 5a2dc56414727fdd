"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

import io
import posixpath
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import siftline
from siftline.storage import WorkFolder, write_file

_SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 512
_ARCHIVE_PREFIX = "siftline-code-"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it, once per Spark application."""
    sc = spark.sparkContext
    if any(_ARCHIVE_PREFIX in name for name in sc.listFiles):
        return
    package_dir = Path(siftline.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = WorkFolder(spark).until_exit().path
    path = posixpath.join(folder, f"{_ARCHIVE_PREFIX}{uuid.uuid4().hex}.zip")
    write_file(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)


def iter_slices(values: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array, each up to `slice_bytes` plus one value."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def map_values(
    spark: SparkSession,
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to a non-null string or binary column, in size-bounded slices."""

    def apply_in_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[chunk]) for chunk in iter_slices(batch, slice_bytes)]
        )

    ship_package(spark)
    return F.arrow_udf(apply_in_slices, return_type)(values)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    output_schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. `func` must yield lists of columns."""
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Sequence], output_schema: str
) -> DataFrame:
    """Flat-map `func` over rows, passing each row's fields as keyword arguments.

    Intended for rows that each represent a large unit of work.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (func(**row) for batch in batches for row in batch.to_pylist())

    return map_partitions(df, process_partition, output_schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    output_schema: str,
) -> DataFrame:
    """Group rows by an integer key and apply `func` to each group.

    The caller must bound the group size. Unlike `applyInArrow`, this packs many small groups into
    each input and output batch.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys, starts = np.unique(batch[key].to_numpy(), return_index=True)
            for key_value, (start, stop) in zip(
                keys, pairwise([*starts.tolist(), len(batch)])
            ):
                yield key_value, batch.slice(start, stop - start)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        results = []
        for _, group in groupby(split_by_key(batches), key=lambda item: item[0]):
            results.append(func(pa.concat_batches([batch for _, batch in group])))
            if len(results) == 1000:
                yield [np.concatenate(column) for column in zip(*results)]
                results = []
        if results:
            yield [np.concatenate(column) for column in zip(*results)]

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_partition, output_schema
    )
