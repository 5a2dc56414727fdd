"""Utilities for building DataFrames and running Spark actions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from siftline.storage import qualify_path


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, so evaluating it needs no Python worker."""
    records = F.array(*[F.struct(*[F.lit(value) for value in row]) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(records.cast(f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, fields: Iterable[StructField]) -> DataFrame:
    """Create an empty DataFrame with the given fields."""
    return spark.range(0).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    )


def has_input_files(df: DataFrame) -> bool:
    """Check whether a DataFrame reads files. Paths stay in the JVM, as there may be millions."""
    return len(df._jdf.inputFiles()) > 0


def reads_from_path(df: DataFrame, path: str) -> bool:
    """Check whether a DataFrame reads the file at `path` or any file under that directory."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    converters = jvm.scala.jdk.javaapi.CollectionConverters
    sorted_files = jvm.java.util.TreeSet(converters.asJavaCollection(input_files))
    uri = jvm.org.apache.hadoop.fs.Path(qualify_path(spark, path)).toUri()
    uri_with_authority = (
        f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{uri.getRawPath()}"
    )
    return any(
        sorted_files.contains(target)
        or (sorted_files.ceiling(f"{target}/") or "").startswith(f"{target}/")
        for target in (uri.toString(), uri_with_authority)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], max_workers: int = 4
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Overlapping the actions keeps the cluster busy while each one finishes its last tasks. All
    actions finish before any error is raised, and all inherit the caller's job group.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def override_session_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action in this context as soon as it finishes.

    If a job materializes its steps, peak disk usage is then that of the largest step rather than
    the sum of all steps.
    """
    with override_session_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        yield
