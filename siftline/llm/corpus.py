"""Column expressions and joins shared by all document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.columns import make_unique_column_name

ROW_KEY = "row_key"
_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Build a composite key of id and content hash to handle null or duplicate document ids.

    The key is never null and sorts by id, with null ids last.
    """
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("id"),
        F.xxhash64("doc_id", "text").alias("hash"),
    )


def join_on_row_key(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to `results_df`, which must have at most one row per `row_key`."""
    result_cols = [name for name in results_df.columns if name != ROW_KEY]
    join_key = make_unique_column_name(ROW_KEY, docs.columns + result_cols)
    keyed_df = docs.drop(*result_cols).withColumn(join_key, row_key())
    return keyed_df.join(
        results_df.withColumnRenamed(ROW_KEY, join_key), join_key, how
    ).drop(join_key)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark otherwise re-evaluates expressions inside higher-order array functions for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array `[0, ..., count - 1]`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def remove_at_indices(items: Column, indices: Column) -> Column:
    """Remove the array elements at the given zero-based indices, in linear time."""
    return let(
        items,
        lambda array: F.transform(
            F.array_except(index_range(F.size(array)), indices), lambda i: array[i]
        ),
    )
