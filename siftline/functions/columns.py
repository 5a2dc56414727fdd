"""Helpers for building expressions over columns whose names are not known in advance."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a top-level column by its literal name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def quoted_cols(names: Iterable[str]) -> list[Column]:
    """Reference top-level columns by their literal names."""
    return [quoted_col(name) for name in names]


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return a column's data type, matching its name case-insensitively."""
    (resolved_name,) = resolve_column_names(name, df.columns)
    return df.schema[resolved_name].dataType


def whole_row(names: Iterable[str]) -> Column:
    """Combine the named columns into a single struct.

    Grouping by the struct is equivalent to grouping by the columns. It is faster when nearly all
    rows are distinct, because Spark skips a first-level hash map that only benefits
    low-cardinality keys.
    """
    return F.struct(*quoted_cols(names))


def to_name_tuple(names: str | Iterable[str]) -> tuple[str, ...]:
    """Normalize a column name or an iterable of names to a tuple."""
    return (names,) if isinstance(names, str) else tuple(names)


def resolve_column_names(
    requested: str | Iterable[str], available: Sequence[str]
) -> tuple[str, ...]:
    """Resolve names to the table's actual column names, case-insensitively as Spark does."""
    name_lookup = {name.lower(): name for name in available}
    names = to_name_tuple(requested)
    unknown = [name for name in names if name.lower() not in name_lookup]
    if unknown:
        raise ValueError(f"Unknown columns {unknown}; the table has {list(available)}")
    return tuple(name_lookup[name.lower()] for name in names)


def make_unique_column_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Return a helper column name that does not collide with any existing column."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to avoid stack overflow on wide tables."""
    terms = list(conditions)
    if len(terms) <= 1:
        return terms[0] if terms else F.lit(False)
    middle = len(terms) // 2
    return any_of(terms[:middle]) | any_of(terms[middle:])
