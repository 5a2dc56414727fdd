"""Maintenance of the published transactions: incremental loads, corrections and control totals."""

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.operators.corrections import table_difference
from siftline.operators.rollups import aggregate_calendar_totals, aggregate_totals
from siftline.operators.validation import validate
from siftline.plans.corrections import (
    RECOVERED,
    merge_into,
    replay_error_report,
    with_corrections,
)
from siftline.plans.incremental import RUN_COLUMN, IncrementalLoad
from siftline.plans.job import Job
from siftline.plans.publishing import Publication, publish
from siftline.plans.reconciliation import reconcile
from siftline.queries import sql, tables
from siftline.sinks.reports import write_error_report
from siftline.sinks.tables import write_table
from siftline.sources.files import FileTable


def yearly_transactions_job(spark: SparkSession) -> Job:
    """Create a job that writes the transactions as Parquet, partitioned by year."""
    return tables.new_job(
        spark, tables.TRANSACTIONS, output_format="parquet", partition_by="Year"
    )


def export_transactions(spark: SparkSession, data_dir: str, job: Job) -> FileTable:
    """Write only the transactions export, without the reports of a full run."""
    validation = validate(tables.read(spark, data_dir, tables.TRANSACTIONS), job.roles)
    export, _ = Publication(validation, job).write_export()
    return export


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions in three incremental runs and return totals by run and year.

    The second run is interrupted after writing, before it commits its watermark, and is retried.
    """
    source = tables.source(data_dir, tables.TRANSACTIONS)
    load = IncrementalLoad(
        spark, source, yearly_transactions_job(spark), recorded_at="created_at"
    )
    jan_cutoff, jul_cutoff = (
        datetime(2024, month, 1, tzinfo=timezone.utc) for month in (1, 7)
    )
    load.run(jan_cutoff)
    load.write(load.begin(jul_cutoff))
    load.run(jul_cutoff)
    export = load.run(None).export
    return aggregate_totals(export.read(spark), [RUN_COLUMN, "Year"], "total_price")


RUN_TOTALS_SQL = f"""
    SELECT CASE WHEN created_at < DATE '2024-01-01' THEN 1
                WHEN created_at < DATE '2024-07-01' THEN 2 ELSE 3 END AS run_no,
        "Year", count(*) AS row_count, {sql.total("total_price")} AS total_price_sum
    FROM {sql.PUBLISHED_TRANSACTIONS} GROUP BY ALL"""


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transactions, merge their corrections into the stored table, and return it."""
    job = yearly_transactions_job(spark)
    table = export_transactions(spark, data_dir, job)
    corrections_df = tables.read(spark, data_dir, tables.CORRECTIONS)
    merge_into(table, corrections_df, tables.TRANSACTION_CORRECTIONS, job)
    return table.read(spark)


_WINNING_CORRECTIONS = f"""(
    SELECT * FROM transaction_corrections
    WHERE change_kind = 'void'
        OR (change_kind = 'replace' AND {sql.reasons(tables.TRANSACTIONS)} = '')
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY submitted_at DESC NULLS LAST, correction_id DESC) = 1)"""
_WINNING_REPLACEMENTS = (
    f"(SELECT * FROM {_WINNING_CORRECTIONS} WHERE change_kind = 'replace')"
)

CORRECTED_TRANSACTIONS_SQL = f"""
    SELECT * FROM {sql.PUBLISHED_TRANSACTIONS}
    WHERE transaction_id NOT IN (SELECT transaction_id FROM {_WINNING_CORRECTIONS})
    UNION ALL
    SELECT * FROM {sql.cleansed_transactions(_WINNING_REPLACEMENTS)}"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the error report with the corrections and return each rejected id's outcome."""
    job = tables.new_job(spark, tables.TRANSACTIONS, output_format="parquet")
    invalid_df = validate(tables.read(spark, data_dir, tables.TRANSACTIONS)).invalid
    report_df = write_error_report(invalid_df, job.error_report_path).read(spark)
    corrections_df = tables.read(spark, data_dir, tables.CORRECTIONS)
    replay = replay_error_report(
        report_df,
        corrections_df,
        tables.TRANSACTION_CORRECTIONS,
        job,
        job.report_path("replay"),
    )
    return replay.outcomes.read(spark).select(
        "transaction_id",
        "rejected_rows",
        "outcome",
        "winner.correction_id",
        F.when(F.col("outcome") == RECOVERED, F.col("winner.total_price")).alias(
            "recovered_total"
        ),
    )


REPLAY_OUTCOMES_SQL = f"""
    SELECT transaction_id, rejected_rows,
        CASE WHEN change_kind = 'void' THEN 'voided'
             WHEN change_kind = 'replace' THEN 'recovered'
             WHEN transaction_id IN (
                SELECT transaction_id FROM transaction_corrections WHERE change_kind = 'replace')
                THEN 'still_invalid'
             ELSE 'open' END AS outcome,
        correction_id, CASE WHEN change_kind = 'replace' THEN total_price END AS recovered_total
    FROM (
        SELECT transaction_id, count(*) AS rejected_rows FROM {sql.INVALID_TRANSACTIONS} GROUP BY 1)
    LEFT JOIN {_WINNING_CORRECTIONS} USING (transaction_id)"""


def run_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the transactions before and after corrections and return the ids that differ."""
    job = tables.new_job(spark, "before", output_format="parquet")
    before_df = export_transactions(spark, data_dir, job).read(spark)
    corrections_df = tables.read(spark, data_dir, tables.CORRECTIONS)
    corrected_df = with_corrections(
        before_df, corrections_df, tables.TRANSACTION_CORRECTIONS, job
    )
    after_df = write_table(corrected_df, replace(job, name="after").export_path).read(
        spark
    )
    return table_difference(before_df, after_df, "transaction_id", "total_price")


CORRECTION_EFFECTS_SQL = f"""
    WITH old AS {sql.PUBLISHED_TRANSACTIONS}, new AS ({CORRECTED_TRANSACTIONS_SQL}),
    unmatched AS ((FROM old EXCEPT ALL FROM new) UNION ALL (FROM new EXCEPT ALL FROM old)),
    per_id AS (
        SELECT transaction_id, count(*) FILTER (side < 0) AS rows_before,
            count(*) FILTER (side > 0) AS rows_after,
            {sql.total("side * total_price")} AS total_price_change
        FROM (SELECT *, -1 AS side FROM old UNION ALL SELECT *, 1 FROM new)
        WHERE transaction_id IN (SELECT transaction_id FROM unmatched) GROUP BY 1)
    SELECT transaction_id,
        CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END
            AS difference,
        rows_before, rows_after, total_price_change
    FROM per_id"""


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transactions and reconcile monthly row counts and totals against the source."""
    source_df = tables.read(spark, data_dir, tables.TRANSACTIONS)
    run = publish(
        source_df, tables.new_job(spark, tables.TRANSACTIONS, output_format="parquet")
    )
    monthly_totals_df = reconcile(
        source_df, run, time="created_at", money="total_price"
    )
    return monthly_totals_df.withColumnRenamed("month", "created_month")


CONTROL_TOTALS_SQL = f"""
    SELECT {sql.utc_month("created_at")} AS created_month,
        CAST(sum(copies) AS BIGINT) AS source_rows,
        {sql.total("copies * total_price")} AS source_total,
        count(*) FILTER (is_valid) AS exported_rows,
        {sql.total("if(is_valid, total_price, 0)")} AS exported_total,
        count(*) FILTER (NOT is_valid) AS rejected_rows,
        {sql.total("if(is_valid, 0, total_price)")} AS rejected_total,
        CAST(sum(copies - 1) AS BIGINT) AS duplicate_rows,
        {sql.total("(copies - 1) * total_price")} AS duplicate_total, true AS balanced
    FROM {sql.VALIDATED_TRANSACTIONS} GROUP BY 1"""


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the published transactions per currency by month, quarter, year and grand total."""
    published_df = export_transactions(
        spark, data_dir, yearly_transactions_job(spark)
    ).read(spark)
    return aggregate_calendar_totals(
        published_df, per="currency", money="total_price", customer="customer_id"
    )


CALENDAR_TOTALS_SQL = f"""
    SELECT currency,
        CASE WHEN "Year" IS NULL THEN 'all' WHEN "Quarter" IS NULL THEN 'year'
             WHEN "Month" IS NULL THEN 'quarter' ELSE 'month' END AS grain,
        "Year", "Quarter", "Month", count(*) AS row_count,
        {sql.total("total_price")} AS total_price_sum, count(DISTINCT customer_id) AS customer_count
    FROM {sql.PUBLISHED_TRANSACTIONS} GROUP BY currency, ROLLUP ("Year", "Quarter", "Month")"""
