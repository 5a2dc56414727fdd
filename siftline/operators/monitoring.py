"""Reject rates by group and over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.operators.validation import Validation


def _distinct_record_count() -> Column:
    return F.col("valid_records") + F.col("invalid_records")


def compute_reject_rates(validation: Validation, *group_cols: Column) -> DataFrame:
    """Return each group's validation counts and `reject_rate` (invalid rows / distinct rows)."""
    reject_rate = F.try_divide("invalid_records", _distinct_record_count())
    return validation.summary(*group_cols).withColumn("reject_rate", reject_rate)


def detect_reject_spikes(
    validation: Validation, day: Column, baseline_days: int = 28, factor: int = 2
) -> DataFrame:
    """Compare each day's reject rate with that of the preceding `baseline_days` calendar days.

    Returns `day`, `distinct_rows`, `invalid_rows`, `reject_rate`, `baseline_rate` and `is_spike`,
    which is true if the rate exceeds `factor` times the baseline. Null days are excluded.
    """
    daily_counts = validation.summary(day.alias("day")).where(F.col("day").isNotNull())
    # Replicate each day's counts to that day and to every later day whose baseline includes it.
    exploded = daily_counts.select(
        "day",
        _distinct_record_count().alias("distinct"),
        F.col("invalid_records").alias("invalid"),
        F.explode(F.sequence(F.lit(0), F.lit(baseline_days))).alias("days_later"),
    )
    is_same_day = F.col("days_later") == 0
    with_baseline = exploded.groupBy(F.date_add("day", "days_later").alias("day")).agg(
        F.sum(F.when(is_same_day, F.col("distinct"))).alias("distinct_rows"),
        F.sum(F.when(is_same_day, F.col("invalid"))).alias("invalid_rows"),
        F.sum(F.when(~is_same_day, F.col("distinct"))).alias("distinct_before"),
        F.sum(F.when(~is_same_day, F.col("invalid"))).alias("invalid_before"),
    )
    is_spike = _multiply_exact(
        "invalid_rows", "distinct_before"
    ) > factor * _multiply_exact("invalid_before", "distinct_rows")
    return with_baseline.where(F.col("distinct_rows").isNotNull()).select(
        "day",
        "distinct_rows",
        "invalid_rows",
        (F.col("invalid_rows") / F.col("distinct_rows")).alias("reject_rate"),
        (F.col("invalid_before") / F.col("distinct_before")).alias("baseline_rate"),
        F.coalesce(is_spike, F.lit(False)).alias("is_spike"),
    )


def _multiply_exact(left_col: str, right_col: str) -> Column:
    """Multiply two count columns exactly, using decimals to avoid bigint overflow."""
    return F.col(left_col).cast("decimal(18,0)") * F.col(right_col).cast(
        "decimal(18,0)"
    )
