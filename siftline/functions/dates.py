"""Date expressions that are independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from siftline.functions.text import as_text

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400

TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
TEMPORAL_TYPES = (DateType, *TIMESTAMP_TYPES)


def parse_date(text: Column) -> Column:
    """Parse `yyyy`, `yyyy-m` or `yyyy-m-d` as a date, returning null for any other string.

    Surrounding whitespace is ignored, as is any suffix separated from the day by a space or `T`.
    """
    return F.try_to_date(text)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(
        F.pmod(F.unix_seconds(timestamp), _SECONDS_PER_DAY) / _SECONDS_PER_HOUR
    )


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def as_date(value: Column, data_type: DataType) -> Column:
    """Convert a value to a date.

    Timestamps use their UTC date, while dates and timestamps without a time zone are cast
    directly. Other types are parsed as strings.
    """
    if isinstance(data_type, TimestampType):
        return utc_day(value)
    if isinstance(data_type, TEMPORAL_TYPES):
        return value.cast("date")
    return parse_date(as_text(value, data_type))


def calendar_parts(date: Column) -> dict[str, Column]:
    """Extract calendar columns from a date. `Week` is the ISO week; `Year` is the calendar year."""
    return {
        "Year": F.year(date),
        "Month": F.month(date),
        "Quarter": F.quarter(date),
        "Week": F.weekofyear(date),
        "Day": F.dayofmonth(date),
    }
