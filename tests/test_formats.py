"""Round-trip tests for every supported file format."""

import csv
import math
from dataclasses import replace
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siftline import FileTable
from siftline.formats import FORMATS
from siftline.sinks.tables import Increment, write_increment, write_table
from tests import odd_tables
from tests.compare import assert_rows_equal

parametrize_formats = pytest.mark.parametrize("output_format", FORMATS)


def list_subdirectories(folder):
    return sorted(path.name for path in folder.iterdir() if path.is_dir())


@parametrize_formats
def test_all_types_round_trip(spark, tmp_path, output_format):
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 123_456)
    values = {
        "id bigint": 2**63 - 1,
        "ratio double": math.nan,
        "money decimal(38,10)": Decimal("0.0000000001"),
        "flag boolean": False,
        "token binary": b"\x00\xff,",
        "day date": date(1, 1, 1),
        "instant timestamp": timestamp.replace(tzinfo=timezone.utc),
        "wall timestamp_ntz": timestamp,
        "route array<string>": [None, "", 'a"b'],
        "party struct<name:string,fee:double>": (None, -math.inf),
        "extras map<string,int>": {"a": None},
    }
    df = spark.createDataFrame(
        [tuple(values.values()), (None,) * len(values)], ",".join(values)
    )
    assert_rows_equal(write_table(df, str(tmp_path), output_format).read(spark), df)


@parametrize_formats
def test_edge_case_strings_round_trip_in_any_column(spark, tmp_path, output_format):
    strings = [*odd_tables.EDGE_CASE_STRINGS, None]
    df = spark.createDataFrame(
        zip(strings, reversed(strings)), "first string, last string"
    )
    assert_rows_equal(write_table(df, str(tmp_path), output_format).read(spark), df)


@parametrize_formats
def test_single_column_table_preserves_nulls_and_blanks(spark, tmp_path, output_format):
    df = spark.createDataFrame(zip([None, "", " ", "x"]), "note string")
    assert_rows_equal(write_table(df, str(tmp_path), output_format).read(spark), df)


_CELLS = st.none() | st.text(
    alphabet='a ,"\\\n\r\t#\x00\x85\N{BYTE ORDER MARK}é', max_size=6
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(cells=st.lists(st.tuples(_CELLS, _CELLS), min_size=60, max_size=100))
def test_csv_round_trips_arbitrary_strings(spark, tmp_path_factory, cells):
    df = spark.createDataFrame(cells, "first string, last string")
    assert_rows_equal(
        write_table(df, str(tmp_path_factory.mktemp("csv")), "csv").read(spark), cells
    )


def test_csv_output_is_readable_by_standard_parser(spark, tmp_path):
    rows = [[text, "x"] for text in odd_tables.EDGE_CASE_STRINGS]
    write_table(
        spark.createDataFrame(rows, "a string, b string").coalesce(1),
        str(tmp_path),
        "csv",
    )
    with next(tmp_path.glob("*.csv")).open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["a", "b"], *rows]


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "raw.csv").write_bytes(b'id,amount\r\n1,"2,5"\r\n2,7\r\n3,\r\n')
    df = FileTable(str(tmp_path / "raw.csv"), "csv").read(spark)
    assert_rows_equal(
        df.select("id", "amount"), [("1", "2,5"), ("2", "7"), ("3", None)]
    )


def test_parquet_uses_snappy_and_avro_has_magic_bytes(spark, tmp_path):
    for output_format in ("parquet", "avro"):
        write_table(
            spark.range(9).coalesce(1), str(tmp_path / output_format), output_format
        )
    footer = pq.read_metadata(next(tmp_path.glob("parquet/*.parquet")))
    assert footer.row_group(0).column(0).compression == "SNAPPY"
    assert next(tmp_path.glob("avro/*.avro")).read_bytes().startswith(b"Obj\x01")


@parametrize_formats
def test_partition_values_round_trip(spark, tmp_path, output_format):
    preserved_rows = [
        ("007", 1),
        ("7", 2),
        ("N/A", 3),
        ("HQ=1", 4),
        ("50%", 5),
        (None, 6),
    ]
    df = spark.createDataFrame([*preserved_rows, ("", 7)], "code string, id int")
    table = write_table(df, str(tmp_path), output_format, "CODE")
    assert_rows_equal(table.read(spark), [*preserved_rows, (None, 7)])


def test_writes_one_file_per_small_partition_and_splits_skewed_partitions(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    code = F.when(F.col("id") % 1000 == 0, "cold").otherwise("hot").alias("code")
    df = spark.range(0, 200_000, numPartitions=8).select(
        F.xxhash64("id").alias("noise"), code
    )
    write_table(df, str(tmp_path), "parquet", "code")
    assert len(list(tmp_path.glob("code=hot/*.parquet"))) >= 4
    write_table(df.where("code = 'cold'"), str(tmp_path), "parquet", "code")
    assert len(list(tmp_path.glob("*/*.parquet"))) == 1


def test_write_overwrites_all_partitions_despite_dynamic_overwrite_mode(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for year in (2023, 2024):
        df = spark.range(1).withColumn("Year", F.lit(year))
        write_table(df, str(tmp_path), "parquet", "Year")
    assert list_subdirectories(tmp_path) == ["Year=2024"]


@pytest.mark.parametrize("partition_by", [(), "Year"])
def test_write_increment_is_idempotent(spark, tmp_path, partition_by):
    df = spark.range(1).withColumn("Year", F.lit(2024))
    for run_number in (1, 2, 2):
        increment = Increment("run_no", run_number)
        table = write_increment(
            df, str(tmp_path), "csv", partition_by, increment=increment
        )
    assert_rows_equal(table.read(spark), [(0, 2024, 1), (0, 2024, 2)])


def test_csv_with_single_line_records_is_splittable(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    df = spark.range(1_000, numPartitions=1).withColumn("note", F.lit('a, "b"'))
    table = replace(write_table(df, str(tmp_path), "csv"), one_line_records=True)
    assert table.read(spark).rdd.getNumPartitions() > 4
    assert_rows_equal(table.read(spark), df)
