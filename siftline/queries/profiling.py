"""Profiling of raw tables to help choose validation rules, keys and an extraction strategy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.functions.text import keep_money_characters
from siftline.operators.keys import find_minimal_keys
from siftline.operators.profiling import compare_column_roles, profile_columns
from siftline.operators.sketches import estimate_distinct, estimate_quantiles
from siftline.operators.validation import validate
from siftline.queries import sql, tables
from siftline.sources.ranges import choose_split_column, get_split_bounds

_TEXT_COLUMNS = {
    tables.TRANSACTIONS: (
        "customer_id branch_name channel currency amount transaction_date note"
    ).split(),
    tables.LOANS: (
        "customer_id payer_cust_id branch_code currency principal_amount interest_total"
        " start_date maturity_date terms"
    ).split(),
    tables.HOLDERS: (
        "customer_id full_name email phone street_address home_branch custom_tag updated_by"
        " birth_date"
    ).split(),
}
_PROFILED_TABLES = (tables.TRANSACTIONS, tables.LOANS, tables.HOLDERS)
_LARGE_TABLES = (tables.TRANSACTIONS, tables.CARD_PAYMENTS, tables.LOANS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew, blanks, padding and length per column of three tables."""
    return tables.union_table_reports(
        spark, data_dir, _PROFILED_TABLES, profile_columns
    )


_TEXT_METRICS = """
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
    count(*) FILTER (regexp_matches(cell, '^ | $') AND regexp_matches(cell, '[^ ]'))
        AS padded_count,
    CAST(max(length(cell)) AS INTEGER) AS max_length"""
_NULL_TEXT_METRICS = """
    NULL::BIGINT AS blank_count, NULL::BIGINT AS padded_count, NULL::INTEGER AS max_length"""

COLUMN_PROFILE_SQL = sql.union(f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
        coalesce(max(frequency), 0) AS top_value_count,
        {_TEXT_METRICS if column in _TEXT_COLUMNS[table] else _NULL_TEXT_METRICS}
    FROM (
        SELECT {column} AS cell, count({column}) OVER (PARTITION BY {column}) AS frequency
        FROM {table})""" for table in _PROFILED_TABLES for column in sql.COLUMNS[table])


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare text column roles inferred by name and by value. Mismatches need explicit `Roles`."""
    return tables.union_table_reports(
        spark, data_dir, _PROFILED_TABLES, compare_column_roles
    )


_ROLE_COUNTS = sql.union(f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, count({column}) AS filled_count,
        count(*) FILTER ({sql.is_number(column)}) AS number_count,
        count({sql.date(column)}) FILTER (NOT {sql.is_number(column)}) AS date_count
    FROM {table}""" for table in _PROFILED_TABLES for column in _TEXT_COLUMNS[table])

ROLE_COMPARISON_SQL = f"""
    SELECT *,
        CASE WHEN column_name LIKE '%date%' THEN 'date'
             WHEN regexp_matches(column_name, 'amount|price|total') THEN 'number'
             ELSE 'text' END AS role_by_name,
        CASE WHEN date_count > filled_count / 2 THEN 'date'
             WHEN number_count > filled_count / 2 THEN 'number'
             ELSE 'text' END AS role_by_values,
        role_by_name = role_by_values AS agrees
    FROM ({_ROLE_COUNTS})"""


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct row and value counts to identify duplication and partition columns."""
    return tables.union_table_reports(spark, data_dir, _LARGE_TABLES, estimate_distinct)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles of valid transactions per currency, within 0.1% rank error."""
    valid_df = validate(tables.read(spark, data_dir, tables.TRANSACTIONS)).valid
    prices_df = valid_df.withColumn(
        "currency", keep_money_characters(F.col("currency"), fold_case=True)
    )
    per_mille = [10, 250, 500, 750, 990, 999]
    return estimate_quantiles(
        prices_df,
        "total_price",
        per_mille,
        out_of=1000,
        rank_error=0.001,
        by=["currency"],
    ).toDF("currency", "per_mille", "row_count", "total_price_quantile")


def minimal_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all minimal unique keys of up to four columns in the accounts table."""
    return find_minimal_keys(tables.read(spark, data_dir, tables.ACCOUNTS), max_size=4)


def partition_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's split column and its bounds for partitioned extraction."""
    source_tables = (
        *_LARGE_TABLES,
        tables.WIRE_TRANSFERS,
        tables.ACCOUNTS,
        tables.HOLDERS,
    )
    return tables.union_table_reports(spark, data_dir, source_tables, get_split_bounds)


_SPLIT_COLUMNS = {
    tables.TRANSACTIONS: "transaction_id",
    tables.CARD_PAYMENTS: "payment_id",
    tables.LOANS: "loan_id",
    tables.WIRE_TRANSFERS: "NULL::BIGINT",
    tables.ACCOUNTS: "row_id",
    tables.HOLDERS: "holder_id",
}

SPLIT_BOUNDS_SQL = sql.union(f"""
    SELECT '{table}' AS source_table, if(count({column}) > 0, '{column}', NULL) AS split_column,
        min({column}) AS lower_bound, max({column}) AS upper_bound
    FROM {table}""" for table, column in _SPLIT_COLUMNS.items())


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 15 points that divide a split column into balanced ranges despite id gaps."""

    def estimate_split_points(df: DataFrame) -> DataFrame:
        column = choose_split_column(df.schema)
        quantiles_df = estimate_quantiles(
            df, column, range(1, 16), out_of=16, rank_error=0.005
        )
        return quantiles_df.toDF("cut_no", "filled_count", "cut_value")

    return tables.union_table_reports(
        spark, data_dir, (tables.TRANSACTIONS, tables.ACCOUNTS), estimate_split_points
    )
