"""Single-scan approximate statistics that shuffle sketches instead of rows."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from siftline.formats import NESTED_TYPES, serialize_nested_to_json
from siftline.functions.columns import quoted_cols, quoted_col, get_column_type
from siftline.functions.numbers import sum_or_zero

# Merge sketches in two stages so that no task receives one from every input partition.
_MERGE_BUCKETS = 256

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A KLL sketch of size k has a rank error below 3 / k in 99% of cases; this allows a wide margin.
_SIZE_TIMES_RANK_ERROR = 10


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("_lane")


def _hash_rows_and_cells(rows: DataFrame) -> DataFrame:
    """Return a 64-bit hash of each row, followed by one hash per column (null for null values)."""
    columns = [
        (
            serialize_nested_to_json(quoted_col(f.name))
            if isinstance(f.dataType, NESTED_TYPES)
            else quoted_col(f.name)
        )
        for f in rows.schema
    ]
    hash_names = [f"hash{position}" for position in range(len(columns))]
    hashes_df = rows.select(
        *[F.when(column.isNotNull(), F.xxhash64(column)) for column in columns]
    )
    # Spark's hash skips nulls, so (null, x) and (x, null) would otherwise collide.
    row_hash = F.xxhash64(*[F.coalesce(name, F.lit(0)) for name in hash_names])
    return hashes_df.toDF(*hash_names).select(row_hash.alias("row_hash"), *hash_names)


def estimate_distinct(rows: DataFrame) -> DataFrame:
    """Return `filled_count` and `approx_distinct` per `column_name`, using `*` for whole rows."""
    hashes_df = _hash_rows_and_cells(rows)
    partial_aggs, estimates = [], []
    for name, hash_name in zip(["*", *rows.columns], hashes_df.columns):
        partial_aggs.append(F.count(hash_name).alias(f"{hash_name}_filled"))
        partial_aggs.append(
            F.hll_sketch_agg(hash_name, _REGISTER_BITS).alias(f"{hash_name}_sketch")
        )
        non_null_count = sum_or_zero(f"{hash_name}_filled")
        approx_distinct = F.hll_sketch_estimate(F.hll_union_agg(f"{hash_name}_sketch"))
        estimates.append(
            F.struct(
                F.lit(name), non_null_count, F.least(approx_distinct, non_null_count)
            )
        )
    return (
        hashes_df.groupBy(_merge_bucket())
        .agg(*partial_aggs)
        .agg(F.array(*estimates).alias("estimates"))
        .select(
            F.inline("estimates").alias(
                "column_name", "filled_count", "approx_distinct"
            )
        )
    )


def _smallest_step(data_type: DataType) -> Decimal | int:
    if isinstance(data_type, IntegralType):
        return 1
    if isinstance(data_type, DecimalType) and data_type.precision <= 18:
        return Decimal(1).scaleb(-data_type.scale)
    raise TypeError(
        f"Quantiles need integers or decimals of up to 18 digits, not {data_type}"
    )


def estimate_quantiles(
    rows: DataFrame,
    column: str,
    parts: Sequence[int],
    out_of: int,
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate the `part / out_of` quantiles of each group's non-null values.

    Returns `by`, `part`, the exact `filled_count` and `quantile`. The sketch uses 64-bit integers
    rather than doubles, so every quantile is an actual input value, even for very large IDs.
    """
    data_type = get_column_type(rows, column)
    step = _smallest_step(data_type)
    group_columns = quoted_cols(by)
    sketch_size = math.ceil(_SIZE_TIMES_RANK_ERROR / rank_error)
    unscaled_value = (quoted_col(column) * int(1 / step)).cast("bigint")
    probabilities = F.lit([part / out_of for part in parts])
    return (
        rows.where(quoted_col(column).isNotNull())
        .groupBy(*group_columns, _merge_bucket())
        .agg(F.kll_sketch_agg_bigint(unscaled_value, sketch_size).alias("_sketch"))
        .groupBy(*group_columns)
        .agg(F.kll_merge_agg_bigint("_sketch", sketch_size).alias("_sketch"))
        .withColumn("filled_count", F.kll_sketch_get_n_bigint("_sketch"))
        .where(F.col("filled_count") > 0)
        .select(
            "*",
            F.posexplode(F.kll_sketch_get_quantile_bigint("_sketch", probabilities)),
        )
        .select(
            *group_columns,
            F.lit(list(parts))[F.col("pos")].alias("part"),
            "filled_count",
            (F.col("col") * step).cast(data_type).alias("quantile"),
        )
    )
