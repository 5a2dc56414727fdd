"""Audits of the changes cleansing makes and the rejected rows it could recover."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from siftline.frames import create_literal_df
from siftline.functions.columns import quoted_col, make_unique_column_name, whole_row
from siftline.functions.numbers import sum_or_zero
from siftline.operators.cleansing import cleanse
from siftline.operators.roles import DEFAULT_ROLES, Roles
from siftline.operators.rules import Rules
from siftline.operators.validation import ERRORS_COLUMN, filter_valid_rows, validate

RAW = "raw"

_CELLS_TYPE = "array<struct<column_name string, after string, changed_from string>>"


def _cleanse_preserving_raw(
    df: DataFrame, cleanser: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, str]:
    """Return cleansed rows and the name of a struct column that preserves their raw values."""
    raw_col = make_unique_column_name(RAW, df.columns)
    return cleanser(df.withColumn(raw_col, whole_row(df.columns))), raw_col


def _get_string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def summarize_cleansing_changes(
    df: DataFrame, cleanser: Callable[[DataFrame], DataFrame] = cleanse
) -> DataFrame:
    """Summarize the changes to each column that is a string both before and after cleansing.

    Returns `column_name`, `row_count`, `changed_rows`, `emptied_rows`, `distinct_before` and
    `distinct_after`. All columns share one scan and one chain of aggregations.
    """
    cleansed, raw_col = _cleanse_preserving_raw(df, cleanser)
    string_cols = [
        name
        for name in _get_string_columns(df)
        if name in _get_string_columns(cleansed)
    ]
    # Keep the raw value only where it changed, which nearly halves the shuffle size.
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            quoted_col(name).alias("after"),
            F.nullif(F.col(raw_col)[name], quoted_col(name)).alias("changed_from"),
        )
        for name in string_cols
    ]
    per_raw_value = (
        cleansed.select(F.inline(F.array(*cells).cast(_CELLS_TYPE)))
        .groupBy("column_name", "after", "changed_from")
        .agg(F.count("*").alias("rows"))
    )
    changed_count = F.sum(
        F.when(F.col("changed_from").isNotNull(), F.col("rows")).otherwise(0)
    )
    metrics = {
        "row_count": F.sum("rows"),
        "changed_rows": changed_count,
        "emptied_rows": F.when(F.col("after") == "", changed_count).otherwise(0),
        "distinct_before": F.count("after"),
        "distinct_after": F.col("after").isNotNull().cast("bigint"),
    }
    per_cleansed_value = per_raw_value.groupBy("column_name", "after").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    column_names_df = create_literal_df(
        df.sparkSession, zip(string_cols), "column_name string"
    )
    return (
        per_cleansed_value.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*[sum_or_zero(name).alias(name) for name in metrics])
    )


def find_recoverable_rows(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Cleanse the distinct invalid rows and return those that become valid, with a `raw` struct.

    Cleansing can corrupt a value (`1e3` becomes `13`), so these rows need manual review.
    """
    rejected = validate(df, roles).invalid.drop(ERRORS_COLUMN)
    cleansed, _ = _cleanse_preserving_raw(
        rejected, lambda raw_df: cleanse(raw_df, roles)
    )
    return filter_valid_rows(cleansed, Rules.for_schema(cleansed.schema, roles))
