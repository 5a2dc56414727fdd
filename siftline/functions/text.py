"""Expressions for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

from siftline.functions.numbers import format_double

# Characters allowed in a currency code or amount: A-Z, digits, decimal point and minus sign.
MONEY_CHARACTERS = r"[A-Z0-9.\-]"


def as_text(value: Column, data_type: DataType) -> Column:
    """Cast any value to string. Decimals never use scientific notation, regardless of ANSI mode."""
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, DoubleType):
        return format_double(value)
    return value.try_cast("string")


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or all spaces. Tabs and line breaks do not count."""
    return F.trim(text) == ""


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def trim_and_uppercase(text: Column) -> Column:
    """Normalize a name for comparison by trimming spaces and converting it to uppercase."""
    return F.upper(F.trim(text))


def keep_characters(text: Column, char_class: str) -> Column:
    """Keep only the characters that match a regex character class such as `[0-9]`.

    Matches are extracted and joined because Java 17 is several times slower on a negated class.
    """
    return F.array_join(F.regexp_extract_all(text, F.lit(f"{char_class}+"), 0), "")


def keep_money_characters(text: Column, fold_case: bool = False) -> Column:
    """Keep only uppercase letters, digits, decimal points and minus signs.

    Lowercase letters are removed by default, so `usd` becomes an empty string. With `fold_case`
    they are uppercased first, so `usd` becomes `USD`.
    """
    is_clean = text.rlike(rf"^{MONEY_CHARACTERS}*+\z")
    stripped = keep_characters(F.upper(text) if fold_case else text, MONEY_CHARACTERS)
    return F.when(is_clean, text).otherwise(stripped)


def extract_value_pattern(text: Column) -> Column:
    """Replace letter runs with `a` and digit runs with `9`, so `$1,200.00` becomes `$9,9.9`."""
    return F.regexp_replace(F.regexp_replace(text, "[A-Za-z]+", "a"), "[0-9]+", "9")
