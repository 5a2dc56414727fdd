"""End-to-end ETL jobs covering each of the bank's tables and each output format."""

import posixpath
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from siftline.operators.rollups import aggregate_totals
from siftline.operators.validation import validate
from siftline.plans.job import Job
from siftline.plans.publishing import Publication, run_job
from siftline.plans.requests import Request, summarize_outcomes, run_requests
from siftline.queries import sql, tables
from siftline.sinks.reports import read_execution_report
from siftline.storage import new_temp_path


def _publish_and_read(
    spark: SparkSession, data_dir: str, table: str, **settings: Any
) -> DataFrame:
    job = tables.new_job(spark, table, **settings)
    return run_job(spark, tables.source(data_dir, table), job).export.read(spark)


def etl_transactions_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transactions as Parquet, with both reports, and return the export."""
    return _publish_and_read(
        spark, data_dir, tables.TRANSACTIONS, output_format="parquet"
    )


def etl_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transactions as CSV (the default format), preserving free-text values."""
    return _publish_and_read(spark, data_dir, tables.TRANSACTIONS)


PUBLISHED_TRANSACTIONS_SQL = f"SELECT * FROM {sql.PUBLISHED_TRANSACTIONS}"


def etl_accounts_parquet_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed accounts table as Parquet, partitioned by account opening year."""
    return _publish_and_read(
        spark, data_dir, tables.ACCOUNTS, output_format="parquet", partition_by="Year"
    )


PUBLISHED_ACCOUNTS_SQL = f"""
    SELECT account_id, customer_key, CAST(branch_id AS VARCHAR) AS branch_id,
        {sql.trimmed("product")} AS product, {sql.money_text("currency")} AS currency,
        {sql.money_text("overdraft_amount")} AS overdraft_amount, balance, total_locked,
        opened_date, {sql.utc_day("last_activity_at")} AS last_activity_at, row_id,
        {sql.calendar("opened_date")}
    FROM {sql.valid("accounts")}"""


def etl_card_payments_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the card payments as Avro, including double, binary and naive timestamp columns."""
    return _publish_and_read(
        spark, data_dir, tables.CARD_PAYMENTS, output_format="avro"
    )


PUBLISHED_CARD_PAYMENTS_SQL = f"""
    WITH spelled AS (
        SELECT *, CAST(abs(billed_amount) AS VARCHAR) AS plain,
            trim(replace(split_part(plain, 'e', 1), '.', ''), '0') AS digits,
            TRY_CAST(split_part(printf('%.14e', billed_amount), 'e', 2) AS INTEGER) AS exponent
        FROM {sql.valid("card_payments")})
    SELECT payment_id, account_id, {sql.trimmed("merchant")} AS merchant,
        {sql.trimmed("terminal_code")} AS terminal_code,
        {sql.money_text("currency_code")} AS currency_code,
        CASE WHEN isnan(billed_amount) THEN 'NN'
             WHEN isinf(billed_amount) THEN 'I'
             WHEN billed_amount = 0 OR (billed_amount >= 1e-3 AND billed_amount < 1e7) THEN plain
             ELSE digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0') || 'E' || exponent
        END AS billed_amount,
        abs(unit_price) AS unit_price, approved, card_token, CAST(swiped_at AS DATE) AS swiped_at
    FROM spelled"""


def etl_loans_avro_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the loans as Avro, partitioned by branch code. An empty code reads back as null."""
    return _publish_and_read(
        spark, data_dir, tables.LOANS, output_format="avro", partition_by="branch_code"
    )


PUBLISHED_LOANS_SQL = f"""
    SELECT *, {sql.calendar("start_date")} FROM (
        SELECT loan_id, {sql.trimmed("customer_id")} AS customer_id,
            {sql.trimmed("payer_cust_id")} AS payer_cust_id,
            nullif({sql.upper(sql.trimmed("branch_code"))}, '') AS branch_code,
            {sql.money_text("currency")} AS currency,
            {sql.money_text("principal_amount")} AS principal_amount,
            {sql.money_text("fee_amount")} AS fee_amount, interest_total,
            abs(collateral_price) AS collateral_price, total_instalments,
            {sql.date("start_date")} AS start_date, {sql.date("maturity_date")} AS maturity_date,
            review_date, {sql.trimmed("terms")} AS terms
        FROM {sql.valid("loan_contracts")})"""


def etl_wire_transfers_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wire transfers as Parquet. Structs and arrays pass through unchanged."""
    return _publish_and_read(
        spark, data_dir, tables.WIRE_TRANSFERS, output_format="parquet"
    )


PUBLISHED_WIRE_TRANSFERS_SQL = f"""
    SELECT {sql.trimmed("transfer_ref")} AS transfer_ref,
        {sql.trimmed("customer_id")} AS customer_id, {sql.money_text("currency")} AS currency,
        {sql.money_text("amount")} AS amount, value_date, beneficiary, route,
        {sql.trimmed("details")} AS details, {sql.calendar("value_date")}
    FROM {sql.valid("wire_transfers")}"""


def etl_holders_explicit_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer master with explicit roles, since its column names imply wrong ones."""
    return _publish_and_read(
        spark,
        data_dir,
        tables.HOLDERS,
        output_format="parquet",
        roles=tables.HOLDER_ROLES,
    )


PUBLISHED_HOLDERS_SQL = f"""
    SELECT *, {sql.calendar("birth_date")} FROM (
        SELECT holder_id, {sql.trimmed("customer_id")} AS customer_id,
            {sql.trimmed("full_name")} AS full_name, {sql.trimmed("email")} AS email,
            {sql.trimmed("phone")} AS phone, {sql.trimmed("street_address")} AS street_address,
            {sql.upper(sql.trimmed("home_branch"))} AS home_branch,
            {sql.trimmed("custom_tag")} AS custom_tag, {sql.trimmed("updated_by")} AS updated_by,
            {sql.date("birth_date")} AS birth_date, {sql.utc_day("updated_at")} AS updated_at
        FROM account_holders
        WHERE full_name IS NOT NULL AND NOT {sql.is_missing("customer_id")}
            AND NOT {sql.is_invalid_date("birth_date")})"""


def etl_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a batch of five requests and return their outcomes.

    One uses the unsupported uppercase format name `CSV` and fails without affecting the others.
    """
    output_dir = new_temp_path(spark, "output")
    jobs = {
        tables.TRANSACTIONS: Job("bank.postings", output_dir, "parquet", "Year"),
        tables.LOANS: Job("loans / 2025", output_dir),
        tables.ACCOUNTS: Job("accounts", output_dir, "CSV"),
        tables.CARD_PAYMENTS: Job("_cards!", output_dir, "avro"),
        tables.ORDER_LINES: Job("order-lines", output_dir, "parquet"),
    }
    requests = [
        Request(tables.source(data_dir, table), job) for table, job in jobs.items()
    ]
    return summarize_outcomes(spark, run_requests(spark, requests))


def _completed_request_sql(table: str, output_format: str, folder: str) -> str:
    return f"""
        SELECT '{table}' AS source_table, 'Completed' AS job_status,
            '{output_format}' AS output_format, '{folder}' AS output_folder, {sql.VALIDATION_COUNTS},
            count(*) FILTER (is_valid) AS exported_rows
        FROM {sql.validated(table)}"""


REQUEST_OUTCOMES_SQL = sql.union(
    [
        _completed_request_sql("bank_transactions", "PARQUET", "bank_postings_parquet"),
        _completed_request_sql("loan_contracts", "CSV", "loans_2025_csv"),
        "SELECT 'accounts', 'Failed', 'CSV', '', 0, 0, 0, 0, 0",
        _completed_request_sql("card_payments", "AVRO", "cards_avro"),
        _completed_request_sql("lineitem", "PARQUET", "order-lines_parquet"),
    ]
)


def etl_rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a job restart and return yearly totals for all data in the export directory.

    A completed run partitioned by month is followed by a run partitioned by year, which is
    interrupted after its export and retried. No output from the first two runs may remain.
    """
    source = tables.source(data_dir, tables.TRANSACTIONS)
    yearly_job = tables.new_job(
        spark, source.name, output_format="parquet", partition_by="Year"
    )
    run_job(spark, source, replace(yearly_job, partition_by="Month"))
    Publication(validate(source.read(spark)), yearly_job).write_export()
    export = run_job(spark, source, yearly_job).export
    return aggregate_totals(export.read(spark), ["Year"], "total_price")


YEARLY_TOTALS_SQL = f"""
    SELECT "Year", count(*) AS row_count, {sql.total("total_price")} AS total_price_sum
    FROM {sql.PUBLISHED_TRANSACTIONS} GROUP BY ALL"""


def execution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transactions and return the eight lines of the execution report.

    The export path is replaced with its basename so the result is stable across runs.
    """
    job = tables.new_job(spark, tables.TRANSACTIONS, output_format="parquet")
    run_job(spark, tables.source(data_dir, tables.TRANSACTIONS), job)
    report_df = read_execution_report(spark, job.execution_report_path)
    return report_df.replace(
        job.export_path, posixpath.basename(job.export_path), "content"
    )


EXECUTION_REPORT_SQL = f"""
    SELECT CAST(unnest(range(1, 9)) AS INTEGER) AS line_no,
        unnest(['Connection Status', 'Table', 'Total Records Read', 'Valid Records',
            'Invalid Records', 'Duplicates Removed', 'Output Format', 'Output Folder']) AS label,
        unnest(['Success', 'bank_transactions', total_records::VARCHAR, valid_records::VARCHAR,
            invalid_records::VARCHAR, duplicates_removed::VARCHAR, 'PARQUET',
            'bank_transactions_parquet']) AS content
    FROM (SELECT {sql.VALIDATION_COUNTS} FROM {sql.VALIDATED_TRANSACTIONS})"""
