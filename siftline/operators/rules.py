"""Data quality rules, built as column expressions from a schema."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from siftline.functions.columns import any_of, quoted_col
from siftline.functions.dates import TEMPORAL_TYPES, as_date
from siftline.functions.numbers import is_negative_numeric_string, is_numeric_string
from siftline.functions.text import is_blank
from siftline.operators.roles import DEFAULT_ROLES, Roles

# Rejection reasons, as they appear in the error report.
NULL_VALUES = "Null values"
INVALID_DATES = "Invalid dates"
INVALID_NUMERIC = "Invalid numeric data"
NEGATIVE_AMOUNTS = "Negative amounts"
MISSING_CUSTOMER = "Missing customer id"
LABELS = (
    NULL_VALUES,
    INVALID_DATES,
    INVALID_NUMERIC,
    NEGATIVE_AMOUNTS,
    MISSING_CUSTOMER,
)
LABEL_SEPARATOR = "; "


@dataclass(frozen=True, eq=False)
class Check:
    """A rule applied to one column. `fails` is never null, so every row either passes or fails."""

    label: str
    field: StructField
    fails: Column


def _null_checks(fields: list[StructField]) -> Iterator[Check]:
    for field in fields:
        yield Check(NULL_VALUES, field, F.isnull(quoted_col(field.name)))


def _date_checks(fields: list[StructField]) -> Iterator[Check]:
    for field in fields:
        if not isinstance(field.dataType, TEMPORAL_TYPES):
            column = quoted_col(field.name)
            is_unparseable = as_date(column, field.dataType).isNull()
            yield Check(INVALID_DATES, field, column.isNotNull() & is_unparseable)


def _amount_checks(fields: list[StructField]) -> Iterator[Check]:
    for field in fields:
        column = quoted_col(field.name)
        is_not_null = column.isNotNull()
        if isinstance(field.dataType, StringType):
            yield Check(
                INVALID_NUMERIC, field, is_not_null & ~is_numeric_string(column)
            )
            yield Check(
                NEGATIVE_AMOUNTS,
                field,
                is_not_null & is_negative_numeric_string(column),
            )
        elif isinstance(field.dataType, NumericType):
            yield Check(NEGATIVE_AMOUNTS, field, is_not_null & (column < 0))


def _customer_checks(fields: list[StructField]) -> Iterator[Check]:
    for field in fields:
        column = quoted_col(field.name)
        is_missing = column.isNull()
        if isinstance(field.dataType, StringType):
            is_missing |= is_blank(column)
        yield Check(MISSING_CUSTOMER, field, is_missing)


@dataclass(frozen=True, eq=False)
class Rules:
    """The checks for a table, in the order their labels are reported.

    All expressions are row-level, so they work on both batch and streaming DataFrames.
    """

    checks: tuple[Check, ...]

    @classmethod
    def for_schema(cls, schema: StructType, roles: Roles = DEFAULT_ROLES) -> "Rules":
        """Build the null, date, amount and customer checks for the given column roles."""
        return cls(
            (
                *_null_checks(roles.required_in(schema)),
                *_date_checks(roles.dates_in(schema)),
                *_amount_checks(roles.amounts_in(schema)),
                *_customer_checks(roles.customers_in(schema)),
            )
        )

    def only(self, *labels: str) -> "Rules":
        """Return only the checks with one of the given labels."""
        return Rules(tuple(check for check in self.checks if check.label in labels))

    def by_column(self) -> dict[str, "Rules"]:
        """Group the checks by column name, omitting columns without checks."""
        checks_by_column: dict[str, list[Check]] = {}
        for check in self.checks:
            checks_by_column.setdefault(check.field.name, []).append(check)
        return {name: Rules(tuple(checks)) for name, checks in checks_by_column.items()}

    @cached_property
    def broken(self) -> Column:
        """Whether a row fails any check."""
        return any_of(check.fails for check in self.checks)

    @cached_property
    def reasons(self) -> Column:
        """The concatenated labels of a row's failed checks, or an empty string for a valid row.

        Labels repeat for each failing column, except the null label, which appears at most once.
        """
        null_label = F.when(self.only(NULL_VALUES).broken, NULL_VALUES)
        other_labels = [
            F.when(check.fails, check.label)
            for check in self.checks
            if check.label != NULL_VALUES
        ]
        return F.concat_ws(LABEL_SEPARATOR, null_label, *other_labels)
