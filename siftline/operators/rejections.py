"""Analysis of rejected rows by cell, column, value, rejection reason and grouping key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftline.functions.columns import quoted_cols, quoted_col
from siftline.functions.text import as_text, extract_value_pattern
from siftline.operators.roles import DEFAULT_ROLES, Roles
from siftline.operators.rules import LABELS, NULL_VALUES, Rules
from siftline.operators.skew import salted_join
from siftline.operators.validation import ERRORS_COLUMN, Validation
from siftline.storage import materialize

ANY_LABEL = "Any"

_CELLS_TYPE = "array<struct<column_name string, label string, raw_value string>>"


def get_failed_cells(
    df: DataFrame, rules: Rules, *passthrough_columns: Column
) -> DataFrame:
    """Return one row per failed check.

    The output has `passthrough_columns`, `column_name`, `label` and `raw_value` as a string.
    """
    failure_structs = [
        F.when(
            check.fails,
            F.struct(
                F.lit(check.field.name).alias("column_name"),
                F.lit(check.label).alias("label"),
                as_text(quoted_col(check.field.name), check.field.dataType).alias(
                    "raw_value"
                ),
            ),
        )
        for check in rules.checks
    ]
    failures = F.inline(F.array(*failure_structs).cast(_CELLS_TYPE))
    return (
        df.where(rules.broken)
        .select(*passthrough_columns, failures)
        .where(F.col("label").isNotNull())
    )


def get_null_columns(
    df: DataFrame, rules: Rules, *passthrough_columns: Column
) -> DataFrame:
    """Return `passthrough_columns`, `null_columns` and `null_count` for rows failing a null check."""
    null_rules = rules.only(NULL_VALUES)
    null_column_names = [
        F.when(check.fails, check.field.name) for check in null_rules.checks
    ]
    return df.where(null_rules.broken).select(
        *passthrough_columns,
        F.concat_ws(",", *null_column_names).alias("null_columns"),
        _count_true([check.fails for check in null_rules.checks]).alias("null_count"),
    )


def _count_true(conditions: list[Column]) -> Column:
    return F.size(F.array_remove(F.array(F.lit(False), *conditions), False))


def count_failures(validation: Validation) -> DataFrame:
    """Count the distinct `failing_rows` and `only_column_rows` per `column_name` and `label`.

    `only_column_rows` fail in no other column, so fixing that column would make them valid.
    """
    rules = validation.rules
    failed_column_count = _count_true(
        [column_rules.broken for column_rules in rules.by_column().values()]
    )
    return (
        get_failed_cells(
            validation.distinct, rules, (failed_column_count == 1).alias("alone")
        )
        .groupBy("column_name", "label")
        .agg(
            F.count("*").alias("failing_rows"),
            F.count_if("alone").alias("only_column_rows"),
        )
    )


def _count_values(failed_cells_df: DataFrame) -> DataFrame:
    return failed_cells_df.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("cells")
    )


def summarize_value_patterns(failed_cells_df: DataFrame) -> DataFrame:
    """Group failed cells by column and value pattern.

    Returns `column_name`, the pattern as `shape`, `cell_count`, `distinct_values` and `example`.
    """
    pattern = extract_value_pattern(F.col("raw_value")).alias("shape")
    return (
        _count_values(failed_cells_df)
        .groupBy("column_name", pattern)
        .agg(
            F.sum("cells").alias("cell_count"),
            F.count("*").alias("distinct_values"),
            F.min("raw_value").alias("example"),
        )
    )


def find_frequent_values(failed_cells_df: DataFrame, one_in: int = 100) -> DataFrame:
    """Find the values that account for at least `1 / one_in` of a column's failed cells.

    Returns `column_name`, `raw_value`, `bad_cells` (the column total) and `cells` (the value's
    count). Failed cells are rare and pre-aggregated before the shuffle, so exact counts are cheap
    and no sketch is needed.
    """
    value_counts_df = _count_values(failed_cells_df)
    column_totals_df = value_counts_df.groupBy("column_name").agg(
        F.sum("cells").alias("bad_cells")
    )
    return (
        value_counts_df.join(F.broadcast(column_totals_df), "column_name")
        .where(F.col("cells") * one_in >= F.col("bad_cells"))
        .select("column_name", "raw_value", "bad_cells", "cells")
    )


def get_examples_per_reason(
    invalid_df: DataFrame, key: str, examples: int = 5
) -> DataFrame:
    """Return the rows with the largest keys for each combination of rejection reasons.

    `reason_rows` is the combination's total row count, and `example_no` is 1 for the largest key.
    Only the keys are ranked, and each task emits just its local top N, so the rows for a reason
    are never shuffled into a single partition.
    """
    invalid_df = materialize(invalid_df)
    key_counts_df = invalid_df.groupBy(
        ERRORS_COLUMN, quoted_col(key).alias("key")
    ).count()
    reason_counts_df = key_counts_df.groupBy(ERRORS_COLUMN).agg(
        F.sum("count").alias("reason_rows")
    )
    rank_window = Window.partitionBy(ERRORS_COLUMN).orderBy(F.desc("key"))
    top_keys_df = (
        key_counts_df.withColumn("example_no", F.row_number().over(rank_window))
        .where(F.col("example_no") <= examples)
        .join(reason_counts_df, ERRORS_COLUMN)
        .select(ERRORS_COLUMN, F.col("key").alias(key), "reason_rows", "example_no")
    )
    raw_columns = quoted_cols(
        name for name in invalid_df.columns if name != ERRORS_COLUMN
    )
    return salted_join(invalid_df, top_keys_df, [ERRORS_COLUMN, key]).select(
        ERRORS_COLUMN, "reason_rows", "example_no", *raw_columns
    )


def rank_by_invalid_rows(
    validation: Validation, group_key: Column, key_alias: str, top: int = 100
) -> DataFrame:
    """Return the `top` non-null values of `group_key`, ranked by invalid row count.

    The output has `rank_no`, the value as `key_alias`, `distinct_rows`, `invalid_rows` and
    `main_errors` (the group's most common combination of reasons). Ties are broken by ascending key.
    """
    reason_counts_df = (
        validation.distinct.select(
            group_key.alias("owner"), validation.rules.reasons.alias(ERRORS_COLUMN)
        )
        .where(F.col("owner").isNotNull())
        .groupBy("owner", ERRORS_COLUMN)
        .agg(F.count("*").alias("rows"))
    )
    is_invalid = F.col(ERRORS_COLUMN) != ""
    most_common_errors = F.min(
        F.when(is_invalid, F.struct(-F.col("rows"), ERRORS_COLUMN))
    )[ERRORS_COLUMN]
    rank_order = [F.desc("invalid_rows"), F.asc("owner")]
    return (
        reason_counts_df.groupBy("owner")
        .agg(
            F.sum("rows").alias("distinct_rows"),
            F.sum(F.when(is_invalid, F.col("rows"))).alias("invalid_rows"),
            most_common_errors.alias("main_errors"),
        )
        .where(F.col("invalid_rows") > 0)
        .orderBy(*rank_order)
        .limit(top)
        .select(
            F.row_number().over(Window.orderBy(*rank_order)).alias("rank_no"),
            F.col("owner").alias(key_alias),
            "distinct_rows",
            "invalid_rows",
            "main_errors",
        )
    )


def estimate_reject_rates(
    df: DataFrame, fraction: float, roles: Roles = DEFAULT_ROLES, seed: int = 0
) -> DataFrame:
    """Estimate rejection rates from a random sample, without shuffling the input rows.

    Returns `sample_rows` and `estimated_share` per `label`. Each raw row is sampled independently
    with probability `fraction`. The label `Any` covers rows that fail at least one check.
    """
    rules = Rules.for_schema(df.schema, roles)
    conditions = {label: rules.only(label).broken for label in LABELS} | {
        ANY_LABEL: rules.broken
    }
    reject_rates = [
        F.avg(condition.cast("double")).alias(label)
        for label, condition in conditions.items()
    ]
    return (
        df.sample(fraction=float(fraction), seed=seed)
        .agg(F.count("*").alias("sample_rows"), *reject_rates)
        .unpivot("sample_rows", quoted_cols(conditions), "label", "estimated_share")
        .select("label", "sample_rows", "estimated_share")
    )
