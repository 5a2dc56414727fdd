"""Deduplication of identical rows and detection of conflicting rows that share a key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.columns import quoted_col, make_unique_column_name, whole_row
from siftline.functions.numbers import sum_or_zero
from siftline.operators.roles import DEFAULT_ROLES, Roles
from siftline.operators.rules import Rules
from siftline.operators.skew import find_hot_keys, has_hot_key
from siftline.storage import materialize

COPIES = "copies"


def count_rows(df: DataFrame) -> DataFrame:
    """Return one row with `total_records`, the row count including duplicates."""
    return df.agg(F.count("*").alias("total_records"))


def count_copies(df: DataFrame, count_col: str = COPIES) -> DataFrame:
    """Return each distinct row with its occurrence count.

    Rows are compared by value, so hash collisions cannot merge different rows. Nulls compare
    equal, as do NaNs and signed zeros. Duplicates are aggregated before the shuffle, so even a
    heavily duplicated row reaches its reducer only once per map task.
    """
    counts = df.groupBy(whole_row(df.columns).alias("row")).count()
    return counts.select("row.*", F.col("count").alias(count_col))


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows."""
    count_col = make_unique_column_name(COPIES, df.columns)
    return count_copies(df, count_col).drop(count_col)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row with `duplicates_removed`, the number of rows deduplication would drop."""
    count_col = make_unique_column_name(COPIES, df.columns)
    duplicate_count = F.col(count_col) - 1
    return count_copies(df, count_col).agg(
        sum_or_zero(duplicate_count).alias("duplicates_removed")
    )


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows that occur more than once, each with its number of `copies`."""
    count_col = make_unique_column_name(COPIES, df.columns)
    return count_copies(df, count_col).where(F.col(count_col) > 1)


def _has_multiple_values(column: Column) -> Column:
    """Return an aggregate that is true if a group has multiple distinct values, including null."""
    return (F.min(column) != F.max(column)) | F.count(column).between(
        1, F.count("*") - 1
    )


def find_rows_with_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a duplicated non-null key, detected using only the key column.

    Hot keys are known to be duplicated, so their rows bypass the join and its shuffle.
    """
    keyed_df = df.where(quoted_col(key).isNotNull())
    duplicate_keys = materialize(
        find_duplicate_rows(keyed_df.select(quoted_col(key))).select(quoted_col(key))
    )
    is_hot = has_hot_key(keyed_df, key, find_hot_keys(keyed_df, key))
    non_hot_duplicates = keyed_df.where(~is_hot).join(duplicate_keys, key, "left_semi")
    return keyed_df.where(is_hot).unionByName(non_hot_duplicates)


def find_conflicting_keys(
    df: DataFrame, key: str, roles: Roles = DEFAULT_ROLES
) -> DataFrame:
    """Find non-null keys with multiple distinct row versions, and the columns that differ.

    Returns the key, `raw_rows`, `versions`, `valid_versions` and `differing_columns`. Unique keys
    are filtered out using only the key column, before full rows are compared.
    """
    count_col = make_unique_column_name(COPIES, df.columns)
    versions = count_copies(find_rows_with_duplicate_keys(df, key), count_col)
    differing_cols = [
        F.when(_has_multiple_values(quoted_col(name)), name)
        for name in df.columns
        if name != key
    ]
    return (
        versions.groupBy(quoted_col(key))
        .agg(
            F.sum(count_col).alias("raw_rows"),
            F.count("*").alias("versions"),
            F.count_if(~Rules.for_schema(df.schema, roles).broken).alias(
                "valid_versions"
            ),
            F.concat_ws(",", *differing_cols).alias("differing_columns"),
        )
        .where(F.col("versions") > 1)
    )
