"""Queries that publish derived tables by flattening or joining their sources."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.frames import run_concurrently
from siftline.operators.skew import find_hot_keys, salted_join
from siftline.plans.flattening import MessageLayout, publish_flat
from siftline.plans.publishing import Run, run_job
from siftline.queries import sql, tables
from siftline.queries.publishing import PUBLISHED_ACCOUNTS_SQL
from siftline.sinks.tables import write_table

_WIRE_TRANSFER = MessageLayout(
    key="transfer_ref",
    entries="route",
    entry_columns=("hop_no", "bank"),
    document="details",
    members={"purpose": "string", "invoice": "bigint"},
)


def flatten_wire_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wire transfers as CSV tables of transfers and route hops, then join the two.

    A transfer without hops has one row, with `hop_no` 0.
    """
    transfers_df = tables.read(spark, data_dir, tables.WIRE_TRANSFERS)
    flat_tables = publish_flat(
        transfers_df, _WIRE_TRANSFER, tables.new_job(spark, "transfers")
    )
    joined_df = flat_tables.messages.read(spark).join(
        flat_tables.entries.read(spark), "transfer_ref", "left"
    )
    return joined_df.select(
        "transfer_ref",
        F.zeroifnull("hop_no").alias("hop_no"),
        *["bank", "customer_id", "currency", "amount", "value_date"],
        *["full_name", "bank_branch", "fee_amount", "purpose", "invoice"],
    )


FLAT_WIRE_TRANSFERS_SQL = f"""
    WITH objects AS MATERIALIZED (
        SELECT *, unnest(range(least(len(route), 1), len(route) + 1)) AS hop
        FROM {sql.valid("wire_transfers")} WHERE json_type(TRY_CAST(details AS JSON)) = 'OBJECT')
    SELECT transfer_ref, CAST(hop AS INTEGER) AS hop_no, {sql.trimmed("route[hop]")} AS bank,
        {sql.trimmed("customer_id")} AS customer_id, {sql.money_text("currency")} AS currency,
        {sql.money_text("amount")} AS amount, value_date,
        {sql.trimmed("beneficiary.full_name")} AS full_name,
        {sql.upper(sql.trimmed("beneficiary.bank_branch"))} AS bank_branch,
        {sql.money_text("beneficiary.fee_amount")} AS fee_amount,
        if(json_type(details, '$.purpose') = 'VARCHAR', details ->> '$.purpose', NULL) AS purpose,
        if(json_type(details, '$.invoice') LIKE '%BIGINT',
            TRY_CAST(details ->> '$.invoice' AS BIGINT), NULL) AS invoice
    FROM objects"""


def publish_joined_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish transactions, accounts and branches, then one table that joins their exports.

    Every published transaction is kept, and `account_status` explains any missing account details.
    """

    def publish_table(table: str) -> Run:
        job = tables.new_job(spark, table, output_format="parquet")
        return run_job(spark, tables.source(data_dir, table), job)

    table_names = (tables.TRANSACTIONS, tables.ACCOUNTS, tables.BRANCHES)
    runs = run_concurrently(
        spark, [partial(publish_table, name) for name in table_names]
    )
    transactions_df, accounts_df, branches_df = (run.export.read(spark) for run in runs)
    rejected_accounts_df = runs[1].error_report.read(spark)

    home_districts_df = branches_df.select(
        "branch_id", F.col("district").alias("home_district")
    )
    account_details_df = salted_join(
        accounts_df, home_districts_df, "branch_id", "left"
    ).select(
        "account_id",
        F.lit("published").alias("account_status"),
        "product",
        F.col("currency").alias("account_currency"),
        "home_district",
    )
    rejected_status_df = rejected_accounts_df.select(
        "account_id", F.lit("rejected").alias("account_status")
    )
    account_details_df = account_details_df.unionByName(
        rejected_status_df, allowMissingColumns=True
    )
    posting_districts_df = branches_df.groupBy("branch_name").agg(
        F.min_by("district", F.col("branch_id").cast("bigint")).alias(
            "posting_district"
        )
    )

    joined_df = transactions_df
    for lookup_df, join_key in (
        (account_details_df, "account_id"),
        (posting_districts_df, "branch_name"),
    ):
        joined_df = salted_join(
            joined_df,
            lookup_df,
            join_key,
            "left",
            find_hot_keys(transactions_df, join_key),
        )
    columns = [
        *transactions_df.columns,
        *account_details_df.columns[1:],
        "posting_district",
    ]
    joined_df = joined_df.fillna("unknown", "account_status").select(columns)
    job = tables.new_job(spark, "joined_transactions", output_format="parquet")
    return write_table(joined_df, job.export_path, "parquet", "Year").read(spark)


JOINED_TRANSACTIONS_SQL = f"""
    SELECT t.*,
        CASE WHEN a.account_id IS NOT NULL THEN 'published'
             WHEN t.account_id IN (SELECT account_id FROM accounts) THEN 'rejected'
             ELSE 'unknown' END AS account_status,
        a.product, a.currency AS account_currency,
        (SELECT {sql.trimmed("district")} FROM branches b
         WHERE CAST(b.branch_id AS VARCHAR) = a.branch_id) AS home_district,
        (SELECT arg_min({sql.trimmed("district")}, branch_id) FROM branches b
         WHERE {sql.upper(sql.trimmed("b.branch_name"))} = t.branch_name) AS posting_district
    FROM {sql.PUBLISHED_TRANSACTIONS} t
    LEFT JOIN ({PUBLISHED_ACCOUNTS_SQL}) a ON a.account_id = t.account_id"""
