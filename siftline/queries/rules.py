"""One query per validation rule, reporting failed cells with the first column as the record ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.frames import union_all
from siftline.functions.numbers import parse_number
from siftline.operators import rules
from siftline.operators.rejections import get_failed_cells, get_null_columns
from siftline.operators.roles import DEFAULT_ROLES, Roles
from siftline.queries import sql, tables

_NULL_CHECK_TABLES = (
    tables.TRANSACTIONS,
    tables.CARD_PAYMENTS,
    tables.LOANS,
    tables.ACCOUNTS,
)
_SIGN_CHECK_TABLES = (tables.TRANSACTIONS, tables.LOANS, tables.CARD_PAYMENTS)
_CUSTOMER_CHECK_TABLES = (tables.TRANSACTIONS, tables.LOANS, tables.ACCOUNTS)


def _record_id(df: DataFrame) -> Column:
    return df[0].alias("record_id")


def _cells(
    spark: SparkSession, data_dir: str, label: str, roles: dict[str, Roles]
) -> DataFrame:
    """Return the cells that fail the rule named by `label`, using each table's column roles."""
    failed_dfs = []
    for table, table_roles in roles.items():
        df = tables.read(spark, data_dir, table)
        rule = rules.Rules.for_schema(df.schema, table_roles).only(label)
        failed_dfs.append(
            tables.with_source_table(table, get_failed_cells(df, rule, _record_id(df)))
        )
    return union_all(failed_dfs).select(
        "source_table", "column_name", "record_id", "raw_value"
    )


def _default_roles_by_table(*table_names: str) -> dict[str, Roles]:
    return dict.fromkeys(table_names, DEFAULT_ROLES)


def _failed_cells_sql(label: str, *table_names: str) -> str:
    return sql.union(
        f"""
        SELECT '{table}' AS source_table, '{column}' AS column_name,
            {sql.COLUMNS[table][0]} AS record_id, CAST({column} AS VARCHAR) AS raw_value
        FROM {table} WHERE {condition}"""
        for table in table_names
        for column, check_label, condition in sql.CHECKS[table]
        if check_label == label
    )


def rule_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names and count of the null columns for each row that contains nulls."""

    def build_report(df: DataFrame) -> DataFrame:
        return get_null_columns(df, rules.Rules.for_schema(df.schema), _record_id(df))

    return tables.union_table_reports(spark, data_dir, _NULL_CHECK_TABLES, build_report)


NULL_COLUMNS_SQL = sql.union(f"""
    SELECT '{table}' AS source_table, {sql.COLUMNS[table][0]} AS record_id,
        concat_ws(',', {", ".join(f"if({c} IS NULL, '{c}', NULL)" for c in sql.COLUMNS[table])})
            AS null_columns,
        CAST(len(string_split(null_columns, ',')) AS INTEGER) AS null_count
    FROM {table} WHERE null_columns <> ''""" for table in _NULL_CHECK_TABLES)


def rule_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strings in date columns that do not parse as valid dates."""
    roles = _default_roles_by_table(tables.TRANSACTIONS, tables.LOANS) | {
        tables.HOLDERS: tables.HOLDER_ROLES
    }
    return _cells(spark, data_dir, rules.INVALID_DATES, roles)


INVALID_DATES_SQL = f"""
    SELECT *
    FROM ({_failed_cells_sql("Invalid dates", tables.TRANSACTIONS, tables.LOANS, tables.HOLDERS)})
    WHERE column_name <> 'updated_by'"""


def rule_invalid_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strings in amount columns that are not plain decimal numbers."""
    roles = _default_roles_by_table(tables.TRANSACTIONS, tables.LOANS)
    return _cells(spark, data_dir, rules.INVALID_NUMERIC, roles)


MALFORMED_AMOUNTS_SQL = _failed_cells_sql(
    "Invalid numeric data", tables.TRANSACTIONS, tables.LOANS
)


def _negative_cells(
    spark: SparkSession, data_dir: str, roles: dict[str, Roles]
) -> DataFrame:
    failed_df = _cells(spark, data_dir, rules.NEGATIVE_AMOUNTS, roles)
    return failed_df.withColumn(
        "negative_value", parse_number(F.col("raw_value"))
    ).drop("raw_value")


def rule_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the negative amounts in both numeric and string columns."""
    roles = _default_roles_by_table(*_SIGN_CHECK_TABLES)
    return _negative_cells(spark, data_dir, roles)


NEGATIVE_AMOUNTS_SQL = f"""
    SELECT * EXCLUDE (raw_value), CAST(regexp_extract(raw_value, '^[!-~]+') AS DOUBLE)
        AS negative_value
    FROM ({_failed_cells_sql("Negative amounts", *_SIGN_CHECK_TABLES)})"""


def rule_negative_text_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the negative amounts in string columns, which a database constraint would miss."""
    roles = {
        tables.TRANSACTIONS: Roles(amounts=["amount"]),
        tables.LOANS: Roles(amounts=["principal_amount", "interest_total"]),
    }
    return _negative_cells(spark, data_dir, roles)


NEGATIVE_TEXT_AMOUNTS_SQL = f"""
    SELECT * FROM ({NEGATIVE_AMOUNTS_SQL})
    WHERE column_name IN ('amount', 'principal_amount', 'interest_total')"""


def rule_missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing customer IDs, each classified as `null`, `empty` or `spaces`."""
    roles = _default_roles_by_table(*_CUSTOMER_CHECK_TABLES)
    value = F.col("raw_value")
    missing_kind = (
        F.when(value.isNull(), "null").when(value == "", "empty").otherwise("spaces")
    )
    failed_df = _cells(spark, data_dir, rules.MISSING_CUSTOMER, roles)
    return failed_df.withColumn("missing_kind", missing_kind).drop("raw_value")


MISSING_CUSTOMERS_SQL = f"""
    SELECT * EXCLUDE (raw_value),
        CASE WHEN raw_value IS NULL THEN 'null' WHEN raw_value = '' THEN 'empty' ELSE 'spaces' END
            AS missing_kind
    FROM ({_failed_cells_sql("Missing customer id", *_CUSTOMER_CHECK_TABLES)})"""
