"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from siftline.functions.columns import (
    quoted_cols,
    to_name_tuple,
    get_column_type,
    make_unique_column_name,
)

SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_ROWS = 20_000
_SALTS_PER_PARTITION = 8

# Maps each hot key's hash to its number of salts.
HotKeys = Mapping[int, int]


def _key_types(df: DataFrame, key: str | Sequence[str]) -> list[str]:
    """Return the key column types, normalizing integers to `bigint` and ignoring nullability."""
    data_types = [get_column_type(df, name) for name in to_name_tuple(key)]
    return [
        "bigint" if isinstance(data_type, IntegralType) else data_type.simpleString()
        for data_type in data_types
    ]


def _hash_key(df: DataFrame, key: str | Sequence[str]) -> Column:
    typed_columns = zip(quoted_cols(to_name_tuple(key)), _key_types(df, key))
    return F.xxhash64(
        *[
            column.cast(type_name) if type_name == "bigint" else column
            for column, type_name in typed_columns
        ]
    )


def find_hot_keys(df: DataFrame, key: str | Sequence[str]) -> HotKeys:
    """Find the keys that would each fill more than half of an average shuffle partition.

    Key frequencies are estimated from a sample. They only affect partitioning, so a missed key
    hurts performance but never changes results. There are at most twice as many hot keys as
    partitions. Keys with fewer than `MIN_HOT_KEY_ROWS` rows do not overload a task and are ignored.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_counts = (
        df.sample(SAMPLE_FRACTION, seed=0)
        .select(_hash_key(df, key).alias("fingerprint"))
        .rollup("fingerprint")
        .agg(F.count("*").alias("hits"))
        .orderBy(F.desc("hits"))
        .take(2 * num_partitions + 1)
    )
    samples_per_partition = top_counts[0].hits / num_partitions if top_counts else 0
    threshold = max(samples_per_partition / 2, MIN_HOT_KEY_ROWS * SAMPLE_FRACTION)
    return {
        row.fingerprint: math.ceil(
            _SALTS_PER_PARTITION * row.hits / samples_per_partition
        )
        for row in top_counts
        if row.fingerprint is not None and row.hits > threshold
    }


def has_hot_key(df: DataFrame, key: str | Sequence[str], hot_keys: HotKeys) -> Column:
    """Return whether a row's key is one of the hot keys from `find_hot_keys`."""
    return _hash_key(df, key).isin(list(hot_keys)) if hot_keys else F.lit(False)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the equivalent of `left_df.join(right_df, key, how)`, salting the left side's hot keys.

    Left rows with a hot key are salted by source partition ID, which is stable across task retries.
    Matching right rows are replicated once per salt. Each key gets salts in proportion to its row
    count, so the total number of salts is a small multiple of the partition count.

    Pass `hot_keys` if they are already known or cheaper to compute from another DataFrame.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the repeated rows of its right side"
        )
    join_keys = list(to_name_tuple(key))
    if _key_types(left_df, join_keys) != _key_types(right_df, join_keys):
        raise TypeError(f"Cast {join_keys} to the same types on both sides of the join")
    if hot_keys is None:
        hot_keys = find_hot_keys(left_df, join_keys)
    if not hot_keys:
        return left_df.join(right_df, join_keys, how)

    num_salts_by_hash = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    is_hot = has_hot_key(left_df, join_keys, hot_keys)
    num_salts = F.when(
        is_hot, num_salts_by_hash[_hash_key(left_df, join_keys)]
    ).otherwise(1)
    salt_column = make_unique_column_name("salt", left_df.columns + right_df.columns)
    salted_df = left_df.withColumn(salt_column, F.spark_partition_id() % num_salts)
    replicated_df = right_df.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, salt_column], how).drop(
        salt_column
    )
