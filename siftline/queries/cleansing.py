"""Queries for individual cleansing steps, the full cleansing pipeline, and cleansing audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.functions.text import keep_money_characters
from siftline.operators import audits
from siftline.operators.cleansing import (
    add_calendar_columns,
    cleanse,
    convert_to_dates,
    standardize_money,
    trim_string_columns,
    uppercase_branches,
)
from siftline.operators.duplicates import (
    find_duplicate_rows,
    find_rows_with_duplicate_keys,
)
from siftline.operators.roles import DEFAULT_ROLES, Roles
from siftline.operators.validation import validate
from siftline.queries import sql, tables

_BRANCH_COLUMNS = {
    tables.TRANSACTIONS: "branch_name",
    tables.LOANS: "branch_code",
    tables.ACCOUNTS: "branch_id",
    tables.HOLDERS: "home_branch",
}


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the string columns of the customer master."""
    return trim_string_columns(tables.read(spark, data_dir, tables.HOLDERS))


TRIMMED_HOLDERS_SQL = f"""
    SELECT holder_id, {sql.trimmed("COLUMNS(* EXCLUDE (holder_id, updated_at))")}, updated_at
    FROM account_holders"""


def uppercase_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct value of the branch columns, with its uppercase form and row count."""

    def count_branch_values(df: DataFrame) -> DataFrame:
        branch_col = DEFAULT_ROLES.branches_in(df.schema)[0].name
        counts_df = (
            df.dropna(subset=branch_col)
            .groupBy(branch_col)
            .agg(F.count("*").alias("row_count"))
        )
        uppercased_df = uppercase_branches(
            counts_df.withColumn("raw_value", F.col(branch_col).cast("string"))
        )
        return uppercased_df.select(
            "raw_value", F.col(branch_col).alias("upper_value"), "row_count"
        )

    return tables.union_table_reports(
        spark, data_dir, _BRANCH_COLUMNS, count_branch_values
    )


BRANCH_SPELLINGS_SQL = sql.union(
    f"""
    SELECT '{table}' AS source_table, raw_value, {sql.upper("raw_value")} AS upper_value,
        count(*) AS row_count
    FROM (SELECT CAST({column} AS VARCHAR) AS raw_value FROM {table})
    WHERE raw_value IS NOT NULL GROUP BY raw_value"""
    for table, column in _BRANCH_COLUMNS.items()
)


def standardize_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each transaction's currency and amount, both with and without case folding."""
    money_df = tables.read(spark, data_dir, tables.TRANSACTIONS).select(
        "transaction_id",
        "currency",
        "amount",
        keep_money_characters(F.col("currency"), fold_case=True).alias(
            "currency_folded"
        ),
        keep_money_characters(F.col("amount"), fold_case=True).alias("amount_folded"),
    )
    return standardize_money(money_df, Roles(currencies=["currency", "amount"]))


STANDARDIZED_MONEY_SQL = f"""
    SELECT transaction_id, {sql.money_text("raw.currency")} AS currency,
        {sql.money_text("raw.amount")} AS amount,
        {sql.money_text(sql.upper("raw.currency"))} AS currency_folded,
        {sql.money_text(sql.upper("raw.amount"))} AS amount_folded
    FROM bank_transactions raw"""


def convert_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each loan's three date columns to dates. Unparseable values become null."""
    loans_df = convert_to_dates(tables.read(spark, data_dir, tables.LOANS))
    return loans_df.select("loan_id", "start_date", "maturity_date", "review_date")


LOAN_DATES_SQL = f"""
    SELECT loan_id, {sql.date("start_date")} AS start_date,
        {sql.date("maturity_date")} AS maturity_date, review_date
    FROM loan_contracts"""


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar columns for card payments from a timestamp that no default role matches."""
    payments_df = tables.read(spark, data_dir, tables.CARD_PAYMENTS).select(
        "payment_id", "swiped_at"
    )
    return add_calendar_columns(
        convert_to_dates(payments_df), Roles(calendar="swiped_at")
    )


SWIPE_CALENDAR_SQL = f"""
    SELECT *, {sql.calendar("swiped_at")}
    FROM (SELECT payment_id, CAST(swiped_at AS DATE) AS swiped_at FROM card_payments)"""


def cleanse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleansing steps to the transactions, keeping duplicates and invalid rows."""
    return cleanse(tables.read(spark, data_dir, tables.TRANSACTIONS))


CLEANSED_TRANSACTIONS_SQL = (
    f"SELECT * FROM {sql.cleansed_transactions('bank_transactions')}"
)


def cleanse_keep_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the card payments for analysis: amounts stay numeric and `usd` becomes `USD`."""
    payments_df = tables.read(spark, data_dir, tables.CARD_PAYMENTS)
    return cleanse(payments_df, fold_case=True, keep_numeric=True)


CARD_PAYMENTS_FOR_ANALYSIS_SQL = f"""
    SELECT * REPLACE (
        {sql.trimmed("merchant")} AS merchant, {sql.trimmed("terminal_code")} AS terminal_code,
        {sql.money_text(sql.upper("currency_code"))} AS currency_code,
        CAST(swiped_at AS DATE) AS swiped_at)
    FROM card_payments"""


def cleanse_first_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected transactions that cleansing would repair, with raw and repaired amounts."""
    return audits.find_recoverable_rows(
        tables.read(spark, data_dir, tables.TRANSACTIONS)
    ).select(
        "transaction_id",
        F.col(audits.RAW)["amount"].alias("raw_amount"),
        F.col("amount").alias("repaired_amount"),
        "total_price",
    )


REPAIRABLE_AMOUNTS_SQL = f"""
    SELECT transaction_id, amount AS raw_amount, {sql.money_text("amount")} AS repaired_amount,
        total_price
    FROM {sql.INVALID_TRANSACTIONS}
    WHERE validation_errors = 'Invalid numeric data' AND {sql.number("repaired_amount")} >= 0"""


def cleansing_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published values that cleansing changes, empties or merges, per string column."""
    valid_df = validate(tables.read(spark, data_dir, tables.TRANSACTIONS)).valid
    return audits.summarize_cleansing_changes(valid_df)


_CLEANSED_TEXT_EXPRS = {
    "customer_id": sql.trimmed("customer_id"),
    "branch_name": sql.upper(sql.trimmed("branch_name")),
    "channel": sql.trimmed("channel"),
    "currency": sql.money_text("currency"),
    "amount": sql.money_text("amount"),
    "note": sql.trimmed("note"),
}

CLEANSING_CHANGES_SQL = f"WITH valid AS {sql.VALID_TRANSACTIONS} " + sql.union(f"""
    SELECT '{raw}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({raw} <> {cleansed}) AS changed_rows,
        count(*) FILTER ({raw} <> '' AND {cleansed} = '') AS emptied_rows,
        count(DISTINCT {raw}) AS distinct_before, count(DISTINCT {cleansed}) AS distinct_after
    FROM valid""" for raw, cleansed in _CLEANSED_TEXT_EXPRS.items())


def duplicates_after_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published rows that become duplicates only after cleansing.

    Cleansing does not change the ID, so only rows with duplicate IDs are compared.
    """
    transactions_df = tables.read(spark, data_dir, tables.TRANSACTIONS)
    valid_df = validate(
        find_rows_with_duplicate_keys(transactions_df, "transaction_id")
    ).valid
    return find_duplicate_rows(cleanse(valid_df))


PUBLISHED_DUPLICATES_SQL = f"""
    SELECT *, count(*) AS copies FROM {sql.PUBLISHED_TRANSACTIONS} GROUP BY ALL HAVING copies > 1"""
