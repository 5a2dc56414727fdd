"""Tests for the JDBC source, using the Derby database embedded in Spark's JVM."""

import logging
import uuid
from dataclasses import replace
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftline import (
    Connection,
    Counts,
    DatabaseTable,
    Job,
    postgres,
    run_job,
    sql_server,
)
from siftline.plans.publishing import prepare_publication
from siftline.sources.connections import create_connection
from siftline.sources.ranges import KeySpan, choose_split_column, compute_split_points
from tests import samples
from tests.compare import assert_rows_equal
from tests.plans import largest_partition_share

# Dummy credentials used only in these tests.
CREDENTIALS = {"user": "loader", "password": "not-a-real-password"}


@pytest.fixture
def database():
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    return Connection(url, "org.apache.derby.iapi.jdbc.AutoloadedDriver", **CREDENTIALS)


def insert_rows(df, database, table_name="bank.payments"):
    df.coalesce(1).write.jdbc(database.url, table_name, "append", database.properties())
    return DatabaseTable(database, table_name)


def test_postgres_settings():
    connection = postgres("db.example", "core bank", **CREDENTIALS)
    assert connection.url == "jdbc:postgresql://db.example:5432/core%20bank"
    assert connection.jdbc_class == "org.postgresql.Driver"
    assert CREDENTIALS.items() <= connection.properties().items()
    assert int(connection.properties()["fetchsize"]) > 0


def test_sql_server_encrypts_unless_disabled():
    encrypted = sql_server("db.example", "bank", **CREDENTIALS)
    assert (
        encrypted.url
        == "jdbc:sqlserver://db.example:1433;databaseName=bank;encrypt=true"
    )
    unencrypted = sql_server(
        "db.example", "a;b}", **CREDENTIALS, port=1500, encrypt=False
    )
    assert unencrypted.url.endswith(
        "1500;databaseName={a;b}}};encrypt=false;trustServerCertificate=true"
    )


def test_timeout_custom_options_and_certificate_trust_settings():
    assert (
        postgres("db.example", "bank", **CREDENTIALS).properties()["connectTimeout"]
        == "10"
    )
    settings = {"connect_timeout": 3, "options": {"fetchsize": "5"}, **CREDENTIALS}
    trust_cert_connection = sql_server(
        "db.example", "bank", trust_certificate=True, **settings
    )
    assert trust_cert_connection.url.endswith(
        "encrypt=true;trustServerCertificate=true"
    )
    for connection in (
        trust_cert_connection,
        postgres("db.example", "bank", **settings),
    ):
        assert {
            "loginTimeout": "3",
            "fetchsize": "5",
        }.items() <= connection.properties().items()


def test_rejects_unknown_database_type():
    with pytest.raises(ValueError, match="postgres, sqlserver"):
        create_connection("other")


@pytest.mark.parametrize(
    ("schema", "expected"),
    [
        ("qty int, ID bigint, pk int", "ID"),
        ("id string, b short, a int", "b"),
        ("id double", None),
    ],
)
def test_choose_split_column(spark, schema, expected):
    assert choose_split_column(StructType.fromDDL(schema)) == expected


def test_hot_keys_and_nulls_get_dedicated_ranges():
    rare_key_spans = [KeySpan(key, key, 1) for key in range(1, 10)]
    assert compute_split_points(rare_key_spans, ranges=4, null_rows=100) == [1, 4, 7]
    assert compute_split_points([KeySpan(0, 0, 100), *rare_key_spans], ranges=4) == [
        1,
        4,
        7,
    ]
    assert (
        compute_split_points(rare_key_spans, ranges=1)
        == compute_split_points([], ranges=4)
        == []
    )


def test_partitions_are_balanced_despite_nulls_and_key_gaps(spark, database):
    id_col = F.col("id")
    key = (
        F.when(id_col % 50 == 0, None)
        .when(id_col < 3_000, id_col - 99)
        .otherwise(id_col + 2**62)
    )
    df = spark.range(4_000).select(id_col.alias("serial"), key.alias("row_id"))
    extracted_df = insert_rows(df, database).read(spark)
    assert_rows_equal(extracted_df, df)
    assert extracted_df.rdd.getNumPartitions() == 8
    assert largest_partition_share(extracted_df) < 0.16


@pytest.mark.parametrize(
    "keys",
    [[], [None, None], [5, 5, None], [1, 1, 1, 2, 3, None], [-(2**63), 0, 2**63 - 1]],
)
def test_reads_each_row_once_with_edge_case_keys(spark, database, keys):
    df = spark.createDataFrame(
        [(key, "x") for key in keys], "`Odd Key` bigint, note string"
    )
    assert_rows_equal(insert_rows(df, database).read(spark), df)


def test_table_without_integer_columns_is_read_as_one_partition(spark, database):
    table = insert_rows(
        samples.create_payments_df(spark).drop("transaction_id"), database
    )
    assert table.read(spark).rdd.getNumPartitions() == 1
    with pytest.raises(ValueError, match="integers"):
        replace(table, split_column="amount").read(spark)


@pytest.mark.parametrize("alias", ["", " refunds"])
def test_accepts_subquery_as_table_name(spark, database, alias):
    insert_rows(samples.create_payments_df(spark), database)
    query = (
        '(SELECT "transaction_id" FROM bank.payments WHERE "total_price" < 0)' + alias
    )
    assert_rows_equal(DatabaseTable(database, query).read(spark), [(9,), (11,)])


def test_jdbc_job_does_not_leak_password(spark, database, tmp_path, caplog):
    table = insert_rows(samples.create_payments_df(spark), database)
    with caplog.at_level(logging.DEBUG, logger="siftline"):
        run = run_job(spark, table, Job("pay", str(tmp_path)))
    assert run.counts == Counts(14, 4, 8, 2)
    assert_rows_equal(run.error_report.read(spark), samples.REJECTED_ROWS_WITH_REASONS)
    report = (tmp_path / "pay_execution_report.txt").read_text()
    assert "Table: bank.payments" in report
    assert CREDENTIALS["password"] not in report + caplog.text + repr(table)


def test_invalid_table_or_connection_fails_before_writing(spark, database, tmp_path):
    unreachable = replace(database, url="jdbc:derby:memory:absent")
    for connection in (database, unreachable):
        with pytest.raises((PySparkException, Py4JJavaError)):
            run_job(
                spark, DatabaseTable(connection, "missing"), Job("pay", str(tmp_path))
            )
    assert list(tmp_path.iterdir()) == []


def test_outputs_exclude_rows_inserted_during_run(spark, database, tmp_path):
    table = insert_rows(samples.create_payments_df(spark), database)
    late_df = samples.create_payments_df(
        spark, [samples.make_payment(20), samples.make_payment(21, amount="n/a")]
    )
    with prepare_publication(
        table.read(spark), Job("pay", str(tmp_path))
    ) as publication:
        insert_rows(late_df, database)
        run = publication.write()
    assert run.counts == Counts(14, 4, 8, 2)
    assert (run.export.read(spark).count(), run.error_report.read(spark).count()) == (
        4,
        8,
    )


def test_live_tables_and_queries_are_partitioned_only_with_explicit_split_column(
    spark, database
):
    table = replace(insert_rows(samples.create_payments_df(spark), database), ranges=2)
    for source in (
        replace(table, live=True),
        replace(table, name="(SELECT * FROM bank.payments)"),
    ):
        assert source.read(spark).rdd.getNumPartitions() == 1
        partitioned_source = replace(source, split_column="transaction_id")
        assert partitioned_source.read(spark).rdd.getNumPartitions() == 2


def test_all_column_types_round_trip_through_jdbc(spark, database):
    values = {
        "boolean": True,
        "int": -(2**31),
        "bigint": 2**63 - 1,
        "float": 1.5,
        "double": 0.1 + 0.2,
        "decimal(14,2)": Decimal("-123456789012.34"),
        "date": date(2024, 2, 29),
        "timestamp": datetime(2024, 3, 31, 2, 30, 0, 123_456, timezone.utc),
        "binary": b"\x00\xff",
        "string": ' "ß🙂"\r\n' * 10_000,
    }
    schema = ", ".join(
        f"column{index} {data_type}" for index, data_type in enumerate(values)
    )
    df = spark.createDataFrame([tuple(values.values()), (None,) * len(values)], schema)
    extracted_df = insert_rows(df, database).read(spark)
    assert extracted_df.dtypes == df.dtypes
    assert_rows_equal(extracted_df, df)
