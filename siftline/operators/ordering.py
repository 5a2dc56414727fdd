"""Global row numbers and running totals, without moving all rows to a single partition.

Rows are range-partitioned, and each partition's local result is offset by the totals of the
preceding partitions. Range boundaries are sampled and can change on recomputation, so the
partitions are materialized before they are counted.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftline.functions.columns import quoted_col, make_unique_column_name
from siftline.storage import materialize

SortOrder = Sequence[Column | str]

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def cumulative_bucket_offset(df: DataFrame, bucket: Column, weight: Column) -> Column:
    """Return, for each row, the total weight of all lower-numbered buckets.

    Buckets are numbered from 0. One total per bucket is collected to the driver, so the bucket
    count must be small, on the order of the number of partitions or files.
    """
    totals = dict(df.groupBy(bucket).agg(F.sum(weight)).collect())
    preceding_totals = (
        totals.get(bucket_id) or 0 for bucket_id in range(max(totals, default=0))
    )
    offsets = ",".join(map(str, accumulate(preceding_totals, initial=0)))
    return F.split(F.lit(offsets), ",").cast("array<long>")[bucket]


def sort_with_row_marker(
    df: DataFrame, order_by: SortOrder, marker_col: str
) -> DataFrame:
    """Range-partition and sort the rows, adding `marker_col` for `row_number_from_marker`."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(marker_col, F.monotonically_increasing_id())


def row_number_from_marker(materialized: DataFrame, marker_col: str) -> Column:
    """Return zero-based row numbers for a materialized result of `sort_with_row_marker`."""
    partition_id = F.shiftright(quoted_col(marker_col), _ROW_BITS)
    return (
        cumulative_bucket_offset(materialized, partition_id, F.lit(1))
        + quoted_col(marker_col)
        - F.shiftleft(partition_id, _ROW_BITS)
    )


def with_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add `output_col` with consecutive zero-based row numbers in the given order."""
    materialized = materialize(sort_with_row_marker(df, order_by, output_col))
    return materialized.withColumn(
        output_col, row_number_from_marker(materialized, output_col)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: SortOrder, weight: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with the sum of the integer `weight` over all preceding rows."""
    partition_col = make_unique_column_name("part", [*df.columns, output_col])
    preceding_window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    materialized = materialize(
        df.repartitionByRange(*order_by)
        .withColumn(partition_col, F.spark_partition_id())
        .withColumn(
            output_col, F.coalesce(F.sum(weight).over(preceding_window), F.lit(0))
        )
    )
    offset = cumulative_bucket_offset(materialized, F.col(partition_col), weight)
    return materialized.withColumn(output_col, quoted_col(output_col) + offset).drop(
        partition_col
    )
