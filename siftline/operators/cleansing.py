"""Row-level cleansing transformations that Spark collapses into one projection, with no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from siftline.functions.columns import quoted_col
from siftline.functions.dates import as_date, calendar_parts
from siftline.functions.text import as_text, keep_money_characters
from siftline.operators.roles import DEFAULT_ROLES, Roles


def _rewrite_as_text(
    rows: DataFrame, fields: list[StructField], transform: Callable[[Column], Column]
) -> DataFrame:
    return rows.withColumns(
        {
            field.name: transform(as_text(quoted_col(field.name), field.dataType))
            for field in fields
        }
    )


def trim_string_columns(rows: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Trim leading and trailing spaces from string columns, preserving tabs and line breaks."""
    return _rewrite_as_text(rows, roles.texts_in(rows.schema), F.trim)


def uppercase_branches(rows: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Uppercase branch columns. Numeric branch IDs are cast to strings."""
    return _rewrite_as_text(rows, roles.branches_in(rows.schema), F.upper)


def standardize_money(
    rows: DataFrame,
    roles: Roles = DEFAULT_ROLES,
    *,
    fold_case: bool = False,
    keep_numeric: bool = False,
) -> DataFrame:
    """Remove all characters except `A-Z`, `0-9`, `.` and `-` from currency and amount columns.

    By default, lowercase letters are removed and numeric columns are cast to strings. `fold_case`
    uppercases the letters instead, and `keep_numeric` leaves numeric columns unchanged.
    """
    fields = [
        field
        for field in roles.currencies_in(rows.schema)
        if not (keep_numeric and isinstance(field.dataType, NumericType))
    ]
    return _rewrite_as_text(
        rows, fields, lambda text: keep_money_characters(text, fold_case)
    )


def convert_to_dates(rows: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Convert date and timestamp columns to dates. Unparseable values become null."""
    fields = roles.dates_in(rows.schema) + roles.timestamps_in(rows.schema)
    return rows.withColumns(
        {
            field.name: as_date(quoted_col(field.name), field.dataType)
            for field in fields
        }
    )


def add_calendar_columns(rows: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Add `Year`, `Month`, `Quarter`, `Week` and `Day` if the table has a calendar source column.

    Existing columns with these names (case-insensitive) are replaced and keep their position.
    """
    source = roles.calendar_in(rows.schema)
    if source is None:
        return rows
    return rows.withColumns(
        calendar_parts(as_date(quoted_col(source.name), source.dataType))
    )


def cleanse(
    rows: DataFrame,
    roles: Roles = DEFAULT_ROLES,
    *,
    fold_case: bool = False,
    keep_numeric: bool = False,
) -> DataFrame:
    """Apply all five cleansing steps, preserving the row count and nulls."""
    return (
        rows.transform(trim_string_columns, roles)
        .transform(uppercase_branches, roles)
        .transform(
            standardize_money, roles, fold_case=fold_case, keep_numeric=keep_numeric
        )
        .transform(convert_to_dates, roles)
        .transform(add_calendar_columns, roles)
    )
