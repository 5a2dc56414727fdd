"""Helpers for inspecting Spark query plans and execution metrics."""

import contextlib
import io
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def physical_plan(df: DataFrame) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the shuffle bytes written, using the session's task metrics."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - before


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows read from files, using the session's task metrics."""
    jvm_context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    no_quantiles = gateway.new_array(gateway.jvm.double, 0)

    def get_input_records_by_stage() -> dict[int, int]:
        jvm_context.listenerBus().waitUntilEmpty()
        stage_list = jvm_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        stages = map(stage_list.apply, range(stage_list.size()))
        return {stage.stageId(): stage.inputRecords() for stage in stages}

    before = get_input_records_by_stage()
    action()
    return sum(
        count
        for stage_id, count in get_input_records_by_stage().items()
        if stage_id not in before
    )
