"""Data quality reports that show data stewards the causes, sources and trends of rejections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.frames import union_all
from siftline.functions.dates import month_start, utc_day
from siftline.functions.text import trim_to_null, trim_and_uppercase
from siftline.operators import monitoring, rejections
from siftline.operators.duplicates import find_conflicting_keys, deduplicate_rows
from siftline.operators.lookups import find_unmatched_rows
from siftline.operators.rules import INVALID_DATES, INVALID_NUMERIC, Rules
from siftline.operators.validation import Validation, filter_valid_rows, validate
from siftline.queries import sql, tables

_TEXT_HEAVY_TABLES = (tables.TRANSACTIONS, tables.LOANS)


def _validated_transactions(spark: SparkSession, data_dir: str) -> Validation:
    return validate(tables.read(spark, data_dir, tables.TRANSACTIONS))


def _unparsable_cells(rows: DataFrame) -> DataFrame:
    format_rules = Rules.for_schema(rows.schema).only(INVALID_DATES, INVALID_NUMERIC)
    return rejections.get_failed_cells(rows, format_rules)


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections by column and rule, including how many rows fail only on that column."""
    return tables.union_table_reports(
        spark,
        data_dir,
        _TEXT_HEAVY_TABLES,
        lambda rows: rejections.count_failures(validate(rows)),
    )


def _failure_counts_sql(table: str) -> str:
    null_checks = [
        (column, "Null values", f"{column} IS NULL") for column in sql.COLUMNS[table]
    ]
    failed_cells_sql = sql.union(
        f"SELECT row_no, '{column}' AS column_name, '{label}' AS label FROM numbered WHERE {predicate}"
        for column, label, predicate in null_checks + sql.CHECKS[table]
    )
    return f"""
        WITH numbered AS MATERIALIZED (
            SELECT *, row_number() OVER () AS row_no FROM (SELECT DISTINCT * FROM {table}))
        SELECT '{table}' AS source_table, column_name, label, count(*) AS failing_rows,
            count(*) FILTER (bad_columns = 1) AS only_column_rows
        FROM (
            SELECT *, count(DISTINCT column_name) OVER (PARTITION BY row_no) AS bad_columns
            FROM ({failed_cells_sql}))
        GROUP BY column_name, label"""


FAILURE_COUNTS_SQL = sql.union(map(_failure_counts_sql, _TEXT_HEAVY_TABLES))


def quality_by_branch_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation counts and the reject rate by branch and month."""
    return monitoring.compute_reject_rates(
        _validated_transactions(spark, data_dir),
        trim_and_uppercase(F.col("branch_name")).alias("branch_name"),
        month_start(utc_day(F.col("created_at"))).alias("created_month"),
    )


BRANCH_MONTH_QUALITY_SQL = f"""
    SELECT {sql.upper(sql.trimmed("branch_name"))} AS branch_name,
        {sql.utc_month("created_at")} AS created_month, {sql.VALIDATION_COUNTS},
        count(*) FILTER (NOT is_valid) / count(*) AS reject_rate
    FROM {sql.VALIDATED_TRANSACTIONS} GROUP BY 1, 2"""


def reject_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily reject rates and flag those above twice the rate of the preceding 28 days."""
    validation = _validated_transactions(spark, data_dir)
    daily_rates_df = monitoring.detect_reject_spikes(
        validation, utc_day(F.col("created_at"))
    )
    return daily_rates_df.withColumnRenamed("day", "created_day")


REJECT_SPIKES_SQL = f"""
    WITH daily AS (
        SELECT {sql.utc_day("created_at")} AS created_day, count(*) AS distinct_rows,
            count(*) FILTER (NOT is_valid) AS invalid_rows
        FROM {sql.VALIDATED_TRANSACTIONS} WHERE created_at IS NOT NULL GROUP BY 1)
    SELECT *, invalid_rows / distinct_rows AS reject_rate,
        sum(invalid_rows) OVER earlier / sum(distinct_rows) OVER earlier AS baseline_rate,
        coalesce(invalid_rows * sum(distinct_rows) OVER earlier
            > 2 * distinct_rows * sum(invalid_rows) OVER earlier, false) AS is_spike
    FROM daily
    WINDOW earlier AS (
        ORDER BY created_day
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""


def top_rejected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by rejected transactions, with their most common errors."""
    customer_id = trim_to_null(F.col("customer_id"))
    validation = _validated_transactions(spark, data_dir)
    return rejections.rank_by_invalid_rows(
        validation, customer_id, "customer_id", top=100
    )


MOST_REJECTED_CUSTOMERS_SQL = f"""
    WITH per_reason AS (
        SELECT {sql.trimmed("customer_id")} AS customer, validation_errors, is_valid, count(*) AS n
        FROM {sql.VALIDATED_TRANSACTIONS} WHERE customer <> '' GROUP BY ALL),
    per_customer AS (
        SELECT customer AS customer_id, CAST(sum(n) AS BIGINT) AS distinct_rows,
            CAST(sum(n) FILTER (NOT is_valid) AS BIGINT) AS invalid_rows,
            first(validation_errors ORDER BY is_valid, n DESC, validation_errors) AS main_errors
        FROM per_reason GROUP BY ALL HAVING invalid_rows > 0)
    SELECT CAST(row_number() OVER (ORDER BY invalid_rows DESC, customer_id) AS INTEGER) AS rank_no,
        customer_id, distinct_rows, invalid_rows, main_errors
    FROM per_customer QUALIFY rank_no <= 100"""


def error_examples_per_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each error combination's row count, with example rows for its five highest ids."""
    invalid_df = _validated_transactions(spark, data_dir).invalid
    return rejections.get_examples_per_reason(invalid_df, "transaction_id", examples=5)


REASON_EXAMPLES_SQL = f"""
    SELECT validation_errors, count(*) OVER (PARTITION BY validation_errors) AS reason_rows,
        CAST(dense_rank() OVER (PARTITION BY validation_errors ORDER BY transaction_id DESC)
            AS INTEGER) AS example_no,
        * EXCLUDE (validation_errors)
    FROM {sql.INVALID_TRANSACTIONS} QUALIFY example_no <= 5"""


def bad_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparsable dates and amounts by pattern to show which source formats need fixing."""
    raw_dfs = [tables.read(spark, data_dir, table) for table in _TEXT_HEAVY_TABLES]
    return rejections.summarize_value_patterns(
        union_all(map(_unparsable_cells, raw_dfs))
    )


def _unparsable_cells_sql(*table_names: str) -> str:
    return sql.union(
        f"SELECT '{column}' AS column_name, {column} AS raw_value FROM {table} WHERE {predicate}"
        for table in table_names
        for column, label, predicate in sql.CHECKS[table]
        if label in ("Invalid dates", "Invalid numeric data")
    )


BAD_VALUE_PATTERNS_SQL = f"""
    SELECT column_name,
        regexp_replace(regexp_replace(raw_value, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g')
            AS shape,
        count(*) AS cell_count, count(DISTINCT raw_value) AS distinct_values,
        min(raw_value) AS example
    FROM ({_unparsable_cells_sql(*_TEXT_HEAVY_TABLES)}) GROUP BY ALL"""


def frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholders, such as `n/a`, that cause at least 1% of a column's format rejections."""
    failed_cells_df = _unparsable_cells(
        tables.read(spark, data_dir, tables.TRANSACTIONS)
    )
    frequent_values_df = rejections.find_frequent_values(failed_cells_df, one_in=100)
    return frequent_values_df.withColumnRenamed("cells", "estimated_cells")


FREQUENT_BAD_VALUES_SQL = f"""
    SELECT column_name, raw_value,
        CAST(sum(count(*)) OVER (PARTITION BY column_name) AS BIGINT) AS bad_cells,
        count(*) AS estimated_cells
    FROM ({_unparsable_cells_sql(tables.TRANSACTIONS)})
    GROUP BY column_name, raw_value QUALIFY 100 * estimated_cells >= bad_cells"""


def sampled_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rule's reject rate from a 10% sample of the transactions."""
    transactions_df = tables.read(spark, data_dir, tables.TRANSACTIONS)
    return rejections.estimate_reject_rates(transactions_df, fraction=0.1)


def conflicting_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with multiple versions after deduplication and list the columns that differ."""
    return find_conflicting_keys(
        tables.read(spark, data_dir, tables.TRANSACTIONS), "transaction_id"
    )


_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{column}]) > 1 THEN '{column}' END"
    for column in sql.COLUMNS[tables.TRANSACTIONS]
)

CONFLICTING_IDS_SQL = f"""
    SELECT transaction_id, CAST(sum(copies) AS BIGINT) AS raw_rows, count(*) AS versions,
        count(*) FILTER (is_valid) AS valid_versions,
        concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
    FROM {sql.VALIDATED_TRANSACTIONS} GROUP BY transaction_id HAVING count(*) > 1"""


def unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid transactions whose customer, account or branch is not in its master table."""
    customer_id = F.trim("customer_id").alias("customer_id")
    branch_name = trim_and_uppercase(F.col("branch_name")).alias("branch_name")
    lookup_dfs = {
        "unknown_customer": tables.read(spark, data_dir, tables.HOLDERS).select(
            customer_id
        ),
        "unknown_account": tables.read(spark, data_dir, tables.ACCOUNTS).select(
            "account_id"
        ),
        "unknown_branch": tables.read(spark, data_dir, tables.BRANCHES).select(
            branch_name
        ),
    }
    raw_df = tables.read(spark, data_dir, tables.TRANSACTIONS)
    keys = ["transaction_id", "account_id", customer_id, branch_name]
    valid_df = filter_valid_rows(raw_df, Rules.for_schema(raw_df.schema))
    unmatched_df = find_unmatched_rows(
        valid_df.select(*keys, F.struct("*").alias("raw")), lookup_dfs
    )
    return deduplicate_rows(unmatched_df).drop("raw")


UNKNOWN_REFERENCES_SQL = f"""
    SELECT *,
        NOT EXISTS (FROM account_holders h WHERE {sql.trimmed("h.customer_id")} = t.customer_id)
            AS unknown_customer,
        NOT EXISTS (FROM accounts a WHERE a.account_id = t.account_id) AS unknown_account,
        NOT EXISTS (FROM branches b WHERE {sql.upper(sql.trimmed("b.branch_name"))} = t.branch_name)
            AS unknown_branch
    FROM (
        SELECT transaction_id, account_id, customer_id, branch_name
        FROM {sql.PUBLISHED_TRANSACTIONS}) t
    WHERE unknown_customer OR unknown_account OR unknown_branch"""
