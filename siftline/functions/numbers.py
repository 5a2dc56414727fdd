"""Expressions for numeric columns and numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

# Optional minus sign, ASCII digits and optional fraction. `$` allows one trailing line break.
NUMBER_PATTERN = r"^-?\d+(\.\d+)?$"

# Line breaks that the pattern allows but a cast does not trim.
_UNICODE_LINE_BREAKS = "\u0085\u2028\u2029"

_MAX_DIGITS = 38


def is_numeric_string(text: Column) -> Column:
    """Check whether a string is a plain decimal number such as `7`, `-0.00` or `0012.50`."""
    return text.rlike(NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a string to the nearest double, returning null if it is not numeric."""
    return F.rtrim(text, F.lit(_UNICODE_LINE_BREAKS)).try_cast("double")


def is_negative_numeric_string(text: Column) -> Column:
    """Check whether a string is a plain negative number. Most rows short-circuit on the sign."""
    return text.startswith("-") & is_numeric_string(text) & (parse_number(text) < 0)


def format_double(value: Column) -> Column:
    """A double in the fewest digits that identify it, such as `21.07` or `1.23456789E7`.

    Java before version 19 prints surplus digits for some very large and very small values
    (`2e23` as `1.9999999999999998E23`), so those are shortened here. Its digits are not exact
    either, so both neighbours with 16 digits are tried, not only the one they round to.
    """
    digits_15, digits_16, digits_17 = (
        F.format_string(f"%.{n}e", value) for n in (14, 15, 16)
    )
    mantissa = F.substring_index(digits_17, "e", 1).try_cast("decimal(18, 16)")
    neighbours = [
        F.concat(
            round_fn(mantissa, 15), F.lit("e"), F.substring_index(digits_17, "e", -1)
        )
        for round_fn in (F.floor, F.ceil)
    ]
    candidates = [digits_15, digits_16, *neighbours, digits_17]
    shortest = F.coalesce(
        *[F.when(text.try_cast("double") == value, text) for text in candidates]
    )
    normalized = F.regexp_replace(shortest, r"(\.\d+?)0*e\+?(-?)0*(\d+)$", "$1E$2$3")
    is_safe_to_cast = F.abs(value).between(1e-3, 1e15) | (value == 0)
    return F.when(is_safe_to_cast, value.cast("string")).otherwise(normalized)


def sum_or_zero(values: Column | str) -> Column:
    """Sum a column, returning zero if it has no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_money(amounts: Column, money_type: DataType) -> Column:
    """Sum monetary amounts, preserving scale and widening precision to avoid overflow."""
    total_type = money_type
    if isinstance(money_type, DecimalType):
        total_type = DecimalType(_MAX_DIGITS, money_type.scale)
    elif isinstance(money_type, IntegralType):
        total_type = DecimalType(_MAX_DIGITS, 0)
    return sum_or_zero(amounts.cast(total_type)).cast(total_type)
