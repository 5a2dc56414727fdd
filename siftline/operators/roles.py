"""Column roles, which select the columns that each rule and cleansing step applies to."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

from siftline.formats import NESTED_TYPES
from siftline.functions.columns import resolve_column_names
from siftline.functions.dates import TIMESTAMP_TYPES

# Keywords for inferring a column's role from its name (case-insensitive substring match).
DATE_KEYWORDS = ("date",)
AMOUNT_KEYWORDS = ("amount", "price", "total")
CUSTOMER_KEYWORDS = ("cust",)
BRANCH_KEYWORDS = ("branch",)
CURRENCY_KEYWORDS = ("currency", "amount")

ColumnSelection = str | Sequence[str] | None


def name_contains(name: str, keywords: Sequence[str]) -> bool:
    """Return whether the lowercased column name contains any of the keywords."""
    return any(keyword in name.lower() for keyword in keywords)


def _filter_by_name(schema: StructType, keywords: Sequence[str]) -> list[StructField]:
    return [field for field in schema if name_contains(field.name, keywords)]


def _filter_by_type(
    schema: StructType, types: type | tuple[type, ...]
) -> list[StructField]:
    return [field for field in schema if isinstance(field.dataType, types)]


def _exclude_nested(fields: list[StructField]) -> list[StructField]:
    return [field for field in fields if not isinstance(field.dataType, NESTED_TYPES)]


def _resolve_fields(
    schema: StructType, selection: ColumnSelection, default: list[StructField]
) -> list[StructField]:
    if selection is None:
        return default
    names = resolve_column_names(selection, schema.names)
    return [field for field in schema if field.name in names]


@dataclass(frozen=True)
class Roles:
    """Configuration that assigns columns to roles. Only top-level columns are supported.

    A role left as `None` is inferred from column names and types. This needs no setup but can give
    false positives: `updated_by` is treated as a date. An explicit list overrides the inference,
    and an empty list disables the role. Columns are always processed in schema order.

    Attributes:
        required: Must not be null. Defaults to all columns.
        dates: Must parse as dates, and are converted to dates. Defaults to names containing `date`.
        amounts: Must be non-negative numbers. Defaults to names containing `amount`, `price` or
            `total`.
        customers: Must not be null or blank. Defaults to names containing `cust`.
        texts: Trimmed of leading and trailing spaces. Defaults to all string columns.
        branches: Converted to uppercase. Defaults to names containing `branch`.
        currencies: Stripped of characters other than `A-Z 0-9 . -`. Defaults to names containing
            `currency` or `amount`.
        timestamps: Truncated to the day. Defaults to all timestamp columns.
        calendar: The source of the calendar columns. Defaults to the first of `dates`.
    """

    required: ColumnSelection = None
    dates: ColumnSelection = None
    amounts: ColumnSelection = None
    customers: ColumnSelection = None
    texts: ColumnSelection = None
    branches: ColumnSelection = None
    currencies: ColumnSelection = None
    timestamps: ColumnSelection = None
    calendar: ColumnSelection = None

    def required_in(self, schema: StructType) -> list[StructField]:
        return _resolve_fields(schema, self.required, list(schema))

    def dates_in(self, schema: StructType) -> list[StructField]:
        return _resolve_fields(
            schema, self.dates, _exclude_nested(_filter_by_name(schema, DATE_KEYWORDS))
        )

    def amounts_in(self, schema: StructType) -> list[StructField]:
        return _resolve_fields(
            schema, self.amounts, _filter_by_name(schema, AMOUNT_KEYWORDS)
        )

    def customers_in(self, schema: StructType) -> list[StructField]:
        return _resolve_fields(
            schema, self.customers, _filter_by_name(schema, CUSTOMER_KEYWORDS)
        )

    def texts_in(self, schema: StructType) -> list[StructField]:
        return _resolve_fields(schema, self.texts, _filter_by_type(schema, StringType))

    def branches_in(self, schema: StructType) -> list[StructField]:
        return _resolve_fields(
            schema,
            self.branches,
            _exclude_nested(_filter_by_name(schema, BRANCH_KEYWORDS)),
        )

    def currencies_in(self, schema: StructType) -> list[StructField]:
        return _resolve_fields(
            schema, self.currencies, _filter_by_name(schema, CURRENCY_KEYWORDS)
        )

    def timestamps_in(self, schema: StructType) -> list[StructField]:
        return _resolve_fields(
            schema, self.timestamps, _filter_by_type(schema, TIMESTAMP_TYPES)
        )

    def calendar_in(self, schema: StructType) -> StructField | None:
        return next(
            iter(_resolve_fields(schema, self.calendar, self.dates_in(schema))), None
        )


DEFAULT_ROLES = Roles()
