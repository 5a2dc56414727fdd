"""Validation: remove exact duplicates, then split rows into valid and invalid."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.columns import make_unique_column_name
from siftline.functions.numbers import sum_or_zero
from siftline.operators.duplicates import COPIES, count_copies
from siftline.operators.roles import DEFAULT_ROLES, Roles
from siftline.operators.rules import Rules

ERRORS_COLUMN = "validation_errors"
COUNTS_SCHEMA = "total_records bigint, valid_records bigint, invalid_records bigint, duplicates_removed bigint"


@dataclass(frozen=True)
class Counts:
    """Record counts by validation outcome. The last three fields sum to `total_records`."""

    total_records: int = 0
    valid_records: int = 0
    invalid_records: int = 0
    duplicates_removed: int = 0


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass all rules."""
    return df.where(~rules.broken)


def filter_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail any rule, with raw values and reasons in `validation_errors`."""
    return df.where(rules.broken).withColumn(ERRORS_COLUMN, rules.reasons)


def with_validation_columns(df: DataFrame, rules: Rules) -> DataFrame:
    """Add `is_valid` and `validation_errors` to every row. Neither is ever null."""
    return df.withColumns(
        {"is_valid": rules.reasons == "", ERRORS_COLUMN: rules.reasons}
    )


@dataclass(frozen=True, eq=False)
class Validation:
    """Lazy views of a validated table. Each costs one scan and at most one shuffle of rows.

    Duplicate rows have the same validation result, so Spark pushes the filter below the
    deduplication: `valid` and `invalid` each shuffle only their own rows.

    Attributes:
        distinct: The deduplicated rows, with occurrence counts in the column named by `copies`.
    """

    distinct: DataFrame
    copies: str
    rules: Rules

    @property
    def valid(self) -> DataFrame:
        """The distinct rows that pass all rules."""
        return filter_valid_rows(self.distinct.drop(self.copies), self.rules)

    @property
    def invalid(self) -> DataFrame:
        """The distinct rows that fail any rule, with `validation_errors`."""
        return filter_invalid_rows(self.distinct.drop(self.copies), self.rules)

    @property
    def annotated(self) -> DataFrame:
        """All distinct rows, with `is_valid` and `validation_errors`."""
        return with_validation_columns(self.distinct.drop(self.copies), self.rules)

    def summary(self, *group_columns: Column) -> DataFrame:
        """Return the `Counts` fields as columns, with one row per group or one row if ungrouped."""
        results_df = self.distinct.select(
            *group_columns,
            F.col(self.copies).alias("_copies"),
            self.rules.broken.alias("_broken")
        )
        total_count = sum_or_zero("_copies")
        distinct_count = F.count("*")
        invalid_count = F.count_if("_broken")
        return results_df.groupBy(
            *[results_df[index] for index in range(len(group_columns))]
        ).agg(
            total_count.alias("total_records"),
            (distinct_count - invalid_count).alias("valid_records"),
            invalid_count.alias("invalid_records"),
            (total_count - distinct_count).alias("duplicates_removed"),
        )

    def counts(self) -> Counts:
        """Compute and collect the record counts for the whole table."""
        return Counts(**self.summary().first().asDict())


def validate(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> Validation:
    """Validate a table's raw values. Nothing runs until one of the views is evaluated."""
    count_column = make_unique_column_name(COPIES, df.columns)
    return Validation(
        count_copies(df, count_column), count_column, Rules.for_schema(df.schema, roles)
    )
