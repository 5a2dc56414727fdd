"""Discovery of minimal keys, the column combinations that uniquely identify a table's rows."""

import json
from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.frames import create_literal_df
from siftline.functions.digests import canonicalize
from siftline.storage import WorkFolder

ColumnSet = tuple[int, ...]

_SMALLEST_SAMPLE_ROWS = 1_000
_SAMPLE_GROWTH = 16
_SETS_PER_SCAN = 512


def find_minimal_keys(df: DataFrame, max_size: int = 4) -> DataFrame:
    """Return every minimal key of up to `max_size` columns, as `key_columns` and `key_size`.

    A column set is a key if its values are unique across rows, with nulls comparing equal. It is
    minimal if none of its proper subsets is a key.

    A duplicate in a sample is also a duplicate in the table, so progressively larger samples prune
    most candidates cheaply. Samples cannot prove uniqueness, so every returned key is verified on
    the full table.
    """
    aliased = df.toDF(*[_column_alias(position) for position in range(len(df.columns))])
    non_keys: set[ColumnSet] = {()}
    with WorkFolder(df.sparkSession) as work_folder:
        for sample in reversed(list(_iter_table_and_samples(aliased, work_folder))):
            non_keys, keys = _search_keys(sample, non_keys, max_size)
    key_rows = [
        (",".join(df.columns[position] for position in key), len(key)) for key in keys
    ]
    return create_literal_df(
        df.sparkSession, sorted(key_rows), "key_columns string, key_size int"
    )


def _column_alias(position: int) -> str:
    return f"column{position}"


def _iter_table_and_samples(
    df: DataFrame, work_folder: WorkFolder
) -> Iterator[DataFrame]:
    """Yield the table, then progressively smaller samples, each drawn from the previous one."""
    size = df.count()
    while True:
        yield df
        size //= _SAMPLE_GROWTH
        if size < _SMALLEST_SAMPLE_ROWS:
            return
        df = work_folder.store(df.sample(1 / _SAMPLE_GROWTH, seed=size))


def _search_keys(
    df: DataFrame, non_keys: set[ColumnSet], max_size: int
) -> tuple[set[ColumnSet], set[ColumnSet]]:
    """Search column sets bottom-up and return the updated non-keys and the minimal keys of `df`."""
    non_keys, keys = set(non_keys), set()
    while candidates := sorted(
        _generate_candidate_keys(non_keys, len(df.columns), max_size) - keys
    ):
        batch = candidates[:_SETS_PER_SCAN]
        non_unique = _find_non_unique_sets(df, batch)
        non_keys |= non_unique
        keys |= set(batch) - non_unique
    return non_keys, keys


def _generate_candidate_keys(
    non_keys: set[ColumnSet], num_columns: int, max_size: int
) -> set[ColumnSet]:
    """Return the column sets outside `non_keys` whose proper subsets are all in `non_keys`."""
    supersets = {
        (*columns, position)
        for columns in non_keys
        if len(columns) < max_size
        for position in range(max(columns, default=-1) + 1, num_columns)
    }
    return {
        columns
        for columns in supersets - non_keys
        if non_keys.issuperset(combinations(columns, len(columns) - 1))
    }


def _find_non_unique_sets(
    df: DataFrame, column_sets: list[ColumnSet]
) -> set[ColumnSet]:
    """Return the column sets that have duplicate values in `df`.

    Only the set index and a hash are shuffled for each row, and a set with no duplicate hash is a
    key. For the other sets, the rows sharing one duplicate hash are compared by value to rule out
    a collision.
    """
    hashes = [
        F.xxhash64(canonicalize(F.col(field.name), field.dataType))
        for field in df.schema
    ]
    members = [F.get("members", index) for index in range(max(map(len, column_sets)))]
    hashed_df = (
        df.withColumn("hashes", F.array(*hashes))
        .select(
            "*",
            F.posexplode(_array_literal(column_sets, "array<array<int>>")).alias(
                "set_no", "members"
            ),
        )
        .withColumn(
            "hash", F.xxhash64(*[F.get("hashes", member) for member in members])
        )
    )
    duplicate_hashes = (
        hashed_df.groupBy("set_no", "hash").count().where(F.col("count") > 1)
    )
    hash_by_set = dict(duplicate_hashes.groupBy("set_no").min("hash").collect())
    if not hash_by_set:
        return set()
    hash_lookup = _array_literal(
        [hash_by_set.get(index) for index in range(len(column_sets))], "array<long>"
    )
    confirmed = _confirm_non_unique_sets(
        hashed_df.where(F.col("hash") == hash_lookup[F.col("set_no")]), column_sets
    )
    if collisions := list(hash_by_set.keys() - confirmed):
        confirmed |= _confirm_non_unique_sets(
            hashed_df.where(F.col("set_no").isin(collisions)), column_sets
        )
    return {column_sets[index] for index in confirmed}


def _confirm_non_unique_sets(
    hashed_df: DataFrame, column_sets: list[ColumnSet]
) -> set[int]:
    """Return the indices of the column sets that have duplicates when compared by value."""
    masked_cols = [
        F.when(F.array_contains("members", position), F.col(_column_alias(position)))
        for position in sorted(set().union(*column_sets))
    ]
    non_unique = (
        hashed_df.groupBy(F.struct("set_no", *masked_cols).alias("values"))
        .count()
        .where(F.col("count") > 1)
        .select("values.set_no")
        .distinct()
    )
    return {row.set_no for row in non_unique.collect()}


def _array_literal(values: list, array_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), array_type)
