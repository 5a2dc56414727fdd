"""Helpers for exact comparison of column names, types and rows, ignoring row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')")
    return conn


def _normalize_value(value):
    if isinstance(value, float) and math.isnan(value):
        return ("nan",)
    if isinstance(value, dict):
        return tuple(
            sorted((key, _normalize_value(item)) for key, item in value.items())
        )
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    return bytes(value) if isinstance(value, bytearray) else value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a multiset in which NaNs compare equal."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _arrow_to_multiset(table: pa.Table) -> Counter:
    # Compare dates as days since the epoch, because Python dates only cover years 1 to 9999.
    columns = [
        c.cast(pa.int32()) if pa.types.is_date32(c.type) else c for c in table.columns
    ]
    return to_multiset(zip(*[column.to_pylist() for column in columns]))


def _assert_multisets_equal(actual: Counter, expected: Counter) -> None:
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert not extra and not missing, f"surplus: {extra[:3]}\nmissing: {missing[:3]}"


def assert_rows_equal(actual_df: DataFrame, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, given as a DataFrame or tuples."""
    _assert_multisets_equal(to_multiset(actual_df), to_multiset(expected))


def assert_matches_sql(
    actual_df: DataFrame, conn: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame matches the query result in column names, types and rows."""
    expected = conn.sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    _assert_multisets_equal(
        _arrow_to_multiset(actual_df.toArrow()), _arrow_to_multiset(expected)
    )
