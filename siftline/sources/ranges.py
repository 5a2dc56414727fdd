"""Split column selection and range partitioning for parallel extraction."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from siftline.frames import create_literal_df
from siftline.functions.columns import quoted_col

# Names that identify an integer column as a row ID (case-insensitive).
ROW_ID_COLUMN_NAMES = ("id", "row_id", "pk", "identity")


class KeySpan(NamedTuple):
    """The row count for split keys in [`low`, `high`]. Both bounds occur in the data."""

    low: int
    high: int
    rows: int


def choose_split_column(schema: StructType) -> str | None:
    """Return the first integer column with a row ID name, or else the first integer column."""
    int_columns = [
        field.name for field in schema if isinstance(field.dataType, IntegralType)
    ]
    return min(
        int_columns,
        key=lambda name: name.lower() not in ROW_ID_COLUMN_NAMES,
        default=None,
    )


def get_split_bounds(rows: DataFrame) -> DataFrame:
    """Return one row of `split_column`, `lower_bound` and `upper_bound`; nulls if unsplittable."""
    split_column = choose_split_column(rows.schema)
    if split_column is None:
        schema = "split_column string, lower_bound bigint, upper_bound bigint"
        return create_literal_df(rows.sparkSession, [(None, None, None)], schema)
    split_key = quoted_col(split_column).cast("bigint")
    return rows.agg(
        F.when(F.min(split_key).isNotNull(), split_column).alias("split_column"),
        F.min(split_key).alias("lower_bound"),
        F.max(split_key).alias("upper_bound"),
    )


def compute_split_points(
    spans: Sequence[KeySpan], ranges: int, null_rows: int = 0
) -> list[int]:
    """Return the split points that yield up to `ranges` ranges with similar row counts.

    Each split point starts a new range, and null keys belong to the first range. Each range targets
    an equal share of the remaining rows, so the others stay balanced when a hot key overfills one.
    """
    split_points: list[int] = []
    range_rows = null_rows
    remaining = null_rows + sum(span.rows for span in spans)
    for span in sorted(spans):
        if range_rows and range_rows + span.rows / 2 > remaining / (
            ranges - len(split_points)
        ):
            split_points.append(span.low)
            range_rows, remaining = 0, remaining - range_rows
        range_rows += span.rows
    return split_points


def build_range_predicates(key: str, split_points: Sequence[int]) -> list[str]:
    """Build non-overlapping SQL predicates on `key` that cover all rows, including null keys."""
    return [
        f"{key} < {split_points[0]} OR {key} IS NULL",
        *[f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(split_points)],
        f"{key} >= {split_points[-1]}",
    ]
