"""Entity resolution for customer records that refer to one person but are not exact duplicates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftline.functions.contacts import normalize_email, normalize_phone
from siftline.functions.dates import parse_date
from siftline.functions.numbers import sum_or_zero
from siftline.functions.text import trim_to_null
from siftline.operators.clusters import cluster_records
from siftline.operators.golden_records import (
    latest_non_null_values,
    nullify_placeholders,
)
from siftline.operators.matching import find_fuzzy_matches
from siftline.queries import sql, tables
from siftline.sinks.tables import write_table

_UNKNOWN_BIRTH_DATE = date(1900, 1, 1)


def _known_birth_date() -> Column:
    return F.nullif(parse_date(F.col("birth_date")), F.lit(_UNKNOWN_BIRTH_DATE))


def _contact_keys() -> dict[str, Column]:
    return {
        "email": normalize_email(F.col("email")),
        "phone": normalize_phone(F.col("phone")),
    }


def near_duplicate_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer record pairs with the same birth date and a name edit distance of at most 2."""
    holders_df = tables.read(spark, data_dir, tables.HOLDERS).select(
        F.col("holder_id").alias("id"),
        _known_birth_date().alias("block"),
        F.upper(trim_to_null(F.col("full_name"))).alias("name"),
    )
    pairs_df = find_fuzzy_matches(holders_df, max_edits=2)
    return pairs_df.toDF("holder_id_a", "holder_id_b", "birth_date", "name_distance")


# DuckDB computes edit distance on bytes, so each name pair is re-encoded to one byte per character.
NEAR_DUPLICATE_HOLDERS_SQL = f"""
    WITH people AS (
        SELECT holder_id, {sql.date("birth_date")} AS born,
            {sql.upper(sql.trimmed("full_name"))} AS name
        FROM account_holders WHERE name <> '' AND born <> DATE '1900-01-01'),
    pairs AS (
        SELECT a.holder_id AS holder_id_a, b.holder_id AS holder_id_b, a.born AS birth_date,
            a.name AS name_a, b.name AS name_b,
            array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS alphabet,
            array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS single_bytes
        FROM people a JOIN people b ON a.born = b.born AND a.holder_id < b.holder_id)
    SELECT holder_id_a, holder_id_b, birth_date,
        CAST(levenshtein(translate(name_a, alphabet, single_bytes),
            translate(name_b, alphabet, single_bytes)) AS INTEGER) AS name_distance
    FROM pairs WHERE name_distance <= 2"""


def holder_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer records into connected components linked by shared emails or phones."""
    holders_df = tables.read(spark, data_dir, tables.HOLDERS)
    return cluster_records(holders_df, "holder_id", list(_contact_keys().values()))


HOLDER_CLUSTERS_SQL = f"""
    WITH RECURSIVE contacts AS (
        SELECT holder_id, 'email' AS kind, translate({sql.trimmed("email")},
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
        FROM account_holders
        UNION ALL
        SELECT holder_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM account_holders),
    personal AS (
        SELECT * FROM contacts WHERE contact <> ''
        QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 50),
    links AS (
        SELECT a.holder_id AS one, b.holder_id AS other
        FROM personal a JOIN personal b USING (kind, contact)),
    reached(holder_id, member) AS (
        SELECT holder_id, holder_id FROM account_holders
        UNION
        SELECT holder_id, other FROM reached JOIN links ON one = member)
    SELECT holder_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1"""


def holder_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one golden record per person, with the latest usable value of each field.

    Also writes a cross-reference table that maps each `holder_id` to its `cluster_id`.
    """
    job = tables.new_job(spark, "customer_master", output_format="parquet")
    clusters_df = holder_duplicate_clusters(spark, data_dir).drop("cluster_size")
    cross_reference_df = write_table(
        clusters_df, job.report_path("cross_reference")
    ).read(spark)

    holders_df = tables.read(spark, data_dir, tables.HOLDERS)
    for column, contact_key in _contact_keys().items():
        holders_df = nullify_placeholders(holders_df, column, contact_key)
    text_columns = ("customer_id", "full_name", "email", "phone", "street_address")
    fields = {name: trim_to_null(F.col(name)) for name in text_columns} | {
        "home_branch": F.upper(trim_to_null(F.col("home_branch"))),
        "birth_date": _known_birth_date(),
    }
    accounts_df = tables.read(spark, data_dir, tables.ACCOUNTS)
    account_counts_df = accounts_df.groupBy(
        F.col("customer_key").alias("holder_id")
    ).count()
    golden_records_df = (
        holders_df.join(cross_reference_df, "holder_id")
        .join(account_counts_df, "holder_id", "left")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("cluster_size"),
            *latest_non_null_values(fields, ["updated_at", "holder_id"]),
            sum_or_zero("count").alias("account_count"),
        )
    )
    return write_table(golden_records_df, job.export_path).read(spark)


def _latest_value_sql(expr: str) -> str:
    newest_first = "updated_at DESC NULLS LAST, holder_id DESC"
    return (
        f"first({expr} ORDER BY {newest_first}) FILTER (CAST({expr} AS VARCHAR) <> '')"
    )


GOLDEN_RECORDS_SQL = f"""
    WITH members AS (
        SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
            translate({sql.trimmed("email")},
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address,
            nullif({sql.date("birth_date")}, DATE '1900-01-01') AS born,
            (SELECT count(*) FROM accounts WHERE customer_key = holder_id) AS held
        FROM account_holders JOIN ({HOLDER_CLUSTERS_SQL}) USING (holder_id)),
    screened AS (
        SELECT *, if(count(*) OVER (PARTITION BY address) <= 50, email, NULL) AS own_email,
            if(digits <> '' AND count(*) OVER (PARTITION BY digits) <= 50, phone, NULL) AS own_phone
        FROM members)
    SELECT cluster_id, cluster_size, {_latest_value_sql(sql.trimmed("customer_id"))} AS customer_id,
        {_latest_value_sql(sql.trimmed("full_name"))} AS full_name,
        {_latest_value_sql(sql.trimmed("own_email"))} AS email,
        {_latest_value_sql(sql.trimmed("own_phone"))} AS phone,
        {_latest_value_sql(sql.trimmed("street_address"))} AS street_address,
        {_latest_value_sql(sql.upper(sql.trimmed("home_branch")))} AS home_branch,
        {_latest_value_sql("born")} AS birth_date, CAST(sum(held) AS BIGINT) AS account_count
    FROM screened GROUP BY cluster_id, cluster_size"""
