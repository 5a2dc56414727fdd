"""Exact column profiling, used to choose validation rules and column roles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from siftline.frames import create_literal_df
from siftline.functions.columns import quoted_col
from siftline.functions.dates import parse_date
from siftline.functions.numbers import is_numeric_string, sum_or_zero
from siftline.functions.text import is_blank
from siftline.operators.roles import AMOUNT_KEYWORDS, DATE_KEYWORDS, name_contains

_TEXT_SLOT = "value0"
_ROLE_COUNTS_TYPE = (
    "array<struct<column_name string, filled_count bigint, number_count bigint,"
    " date_count bigint, role_by_name string>>"
)


def _compute_value_frequencies(rows: DataFrame) -> DataFrame:
    """Count the occurrences of each value in each column, using one scan and one shuffle.

    Values are unpivoted into one column per data type, so they are compared without casting.
    """
    data_types = list(
        dict.fromkeys([StringType(), *[field.dataType for field in rows.schema]])
    )
    value_columns = [f"value{index}" for index in range(len(data_types))]
    typed_nulls = [F.lit(None).cast(data_type) for data_type in data_types]
    stack_args = []
    for position, field in enumerate(rows.schema):
        column = quoted_col(field.name)
        stack_args += [F.lit(position), column.isNotNull()]
        stack_args += [
            column if field.dataType == data_type else null
            for data_type, null in zip(data_types, typed_nulls)
        ]
    return (
        rows.select(
            F.stack(F.lit(len(rows.columns)), *stack_args).alias(
                "position", "filled", *value_columns
            )
        )
        .groupBy("position", "filled", *value_columns)
        .agg(F.count("*").alias("cells"))
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute exact statistics over the full input, with one output row per column.

    Returns `column_name`, `row_count`, `null_count`, `distinct_count` and `top_value_count` (the
    frequency of the most common value). String columns also get `blank_count`, `padded_count` and
    `max_length`.
    """
    frequency = F.col("cells")
    is_not_null = F.col("filled")
    string_value = F.col(_TEXT_SLOT)
    column_name = F.lit(rows.columns)[F.col("position")]
    is_string = F.lit([field.dataType == StringType() for field in rows.schema])[
        F.col("position")
    ]
    is_padded = (F.trim(string_value) != string_value) & ~is_blank(string_value)

    def count_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, frequency))

    positions_df = create_literal_df(
        rows.sparkSession, zip(range(len(rows.columns))), "position int"
    )
    return (
        _compute_value_frequencies(rows)
        .unionByName(positions_df, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            column_name.alias("column_name"),
            sum_or_zero(frequency).alias("row_count"),
            count_where(~is_not_null).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.max(F.when(is_not_null, frequency).otherwise(0)).alias("top_value_count"),
            F.when(is_string, count_where(is_blank(string_value))).alias("blank_count"),
            F.when(is_string, count_where(is_padded)).alias("padded_count"),
            F.max(F.length(string_value)).alias("max_length"),
        )
        .drop("position")
    )


def _infer_role_from_name(name: str) -> str:
    if name_contains(name, DATE_KEYWORDS):
        return "date"
    return "number" if name_contains(name, AMOUNT_KEYWORDS) else "text"


def _count_role_matches(name: str) -> Column:
    """Build an aggregate that counts a string column's non-null, numeric and date values."""
    column = quoted_col(name)
    is_date = parse_date(column).isNotNull() & ~is_numeric_string(column)
    return F.struct(
        F.lit(name),
        F.count(column),
        F.count_if(is_numeric_string(column)),
        F.count_if(is_date),
        F.lit(_infer_role_from_name(name)),
    )


def compare_column_roles(rows: DataFrame) -> DataFrame:
    """Compare the roles inferred from each string column's name and from its values.

    Returns `column_name`, `filled_count`, `number_count`, `date_count`, `role_by_name`,
    `role_by_values` and `agrees`. `role_by_values` is `date` or `number` if more than half of the
    non-null values parse as that type.
    """
    string_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    counts = F.array(*[_count_role_matches(name) for name in string_columns]).cast(
        _ROLE_COUNTS_TYPE
    )
    role_by_values = (
        F.when(2 * F.col("date_count") > F.col("filled_count"), "date")
        .when(2 * F.col("number_count") > F.col("filled_count"), "number")
        .otherwise("text")
    )
    return (
        rows.agg(counts.alias("counts"))
        .select(F.inline("counts"))
        .withColumns(
            {
                "role_by_values": role_by_values,
                "agrees": role_by_values == F.col("role_by_name"),
            }
        )
    )
