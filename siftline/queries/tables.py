"""Bank table names and shared query helpers for reading and publishing the tables."""

import posixpath
from collections.abc import Callable, Iterable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.frames import run_concurrently, union_all
from siftline.operators.corrections import CorrectionLayout
from siftline.operators.roles import Roles
from siftline.plans.job import Job
from siftline.sources.files import FileTable
from siftline.storage import new_temp_path

TRANSACTIONS = "bank_transactions"
CORRECTIONS = "transaction_corrections"
CARD_PAYMENTS = "card_payments"
LOANS = "loan_contracts"
WIRE_TRANSFERS = "wire_transfers"
ACCOUNTS = "accounts"
HOLDERS = "account_holders"
BRANCHES = "branches"
ORDER_LINES = "lineitem"

# Name-based inference would treat `updated_by` as a date and `custom_tag` as a customer ID.
HOLDER_ROLES = Roles(
    required=["holder_id", "customer_id", "full_name"],
    customers=["customer_id"],
    dates=["birth_date"],
)

TRANSACTION_CORRECTIONS = CorrectionLayout(key="transaction_id")


def source(data_dir: str, table: str) -> FileTable:
    """Return the Parquet source for a table in `data_dir`."""
    return FileTable(posixpath.join(data_dir, f"{table}.parquet"))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table from `data_dir`."""
    return source(data_dir, table).read(spark)


def with_source_table(table: str, df: DataFrame) -> DataFrame:
    """Prepend a `source_table` column containing the table name."""
    return df.select(F.lit(table).alias("source_table"), "*")


def union_table_reports(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str],
    build_report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build a report for each table and union the results, labeled by `source_table`."""

    def build_table_report(table: str) -> DataFrame:
        return with_source_table(table, build_report(read(spark, data_dir, table)))

    return union_all(
        run_concurrently(
            spark, [partial(build_table_report, table) for table in tables]
        )
    )


def new_job(spark: SparkSession, name: str, **settings: Any) -> Job:
    """Create a job that writes to a new temporary directory on shared storage."""
    return Job(name, new_temp_path(spark, "output"), **settings)
