"""Tests for the command-line interface."""

import json

import pytest

from siftline import cli
from siftline.sinks.tables import write_table
from tests import samples


def test_files_command_writes_partitioned_output(spark, tmp_path, capsys):
    write_table(samples.create_payments_df(spark), str(tmp_path / "pay.parquet"))
    options = "--format avro --partition-by Year --required transaction_id --customers".split()
    cli.main(
        [
            "files",
            str(tmp_path / "pay.parquet"),
            "--output-dir",
            str(tmp_path),
            *options,
        ]
    )
    assert json.loads(capsys.readouterr().out)["valid_records"] == 7
    assert (tmp_path / "pay_avro" / "Year=2021").is_dir()


def test_count_only_on_csv_writes_no_files(spark, tmp_path, capsys):
    write_table(samples.create_payments_df(spark), str(tmp_path / "raw"), "csv")
    cli.main(["files", str(tmp_path / "raw"), "--source-format", "csv", "--count-only"])
    assert list(json.loads(capsys.readouterr().out).values()) == [14, 4, 8, 2]
    assert [path.name for path in tmp_path.iterdir()] == ["raw"]


@pytest.mark.parametrize(
    ("command", "url"),
    [
        ("postgres --database bank", "jdbc:postgresql://localhost:5432/bank"),
        (
            "postgres --database bank --host db --port 6000",
            "jdbc:postgresql://db:6000/bank",
        ),
        ("sqlserver --database bank", "localhost:1433;databaseName=bank;encrypt=true"),
        ("sqlserver --database bank --no-encrypt", "encrypt=false"),
        (
            "jdbc --url jdbc:other:bank --jdbc-class org.example.Other",
            "jdbc:other:bank",
        ),
    ],
)
def test_parses_database_arguments(monkeypatch, command, url):
    # These are dummy credentials for this test.
    monkeypatch.setenv(cli.PASSWORD_VARIABLE, "not-a-real-password")
    argv = f"{command} core.pay --user loader --ranges 3 --count-only".split()
    table = cli.build_source(cli.build_parser().parse_args(argv))
    assert (table.name, table.ranges) == ("core.pay", 3)
    assert url in table.connection.url
    assert (table.connection.user, table.connection.password) == (
        "loader",
        "not-a-real-password",
    )


def test_parses_connection_and_csv_options():
    def parse_source(command):
        return cli.build_source(
            cli.build_parser().parse_args([*command.split(), "--count-only"])
        )

    options = (
        "--live --trust-certificate --connect-timeout 3 --option applicationName=a=b"
    )
    table = parse_source(f"sqlserver core.pay --database bank {options}")
    assert table.live and table.connection.url.endswith(
        "encrypt=true;trustServerCertificate=true"
    )
    assert table.connection.options == {"loginTimeout": "3", "applicationName": "a=b"}
    assert parse_source(
        "files pay.csv --source-format csv --one-line-records"
    ).one_line_records
