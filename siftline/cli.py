"""Publish one table from the command line, or through `spark-submit`."""

import argparse
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import asdict, fields

from pyspark.sql import SparkSession

from siftline.formats import FORMATS
from siftline.operators.roles import Roles
from siftline.operators.validation import validate
from siftline.plans.job import Job
from siftline.plans.publishing import Source, run_job
from siftline.sources.connections import (
    CONNECTION_FACTORIES,
    Connection,
    create_connection,
)
from siftline.sources.database import DEFAULT_NUM_RANGES, DatabaseTable
from siftline.sources.files import FileTable

# Read the password from the environment, since other users on the host can see CLI arguments.
PASSWORD_VARIABLE = "SIFTLINE_PASSWORD"

_ROLE_FIELD_NAMES = [role.name for role in fields(Roles)]
_SERVER_OPTIONS = (
    "host",
    "port",
    "database",
    "encrypt",
    "trust_certificate",
    "connect_timeout",
)


def _build_job_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    mode_group = parser.add_mutually_exclusive_group(required=True)
    mode_group.add_argument("--output-dir", help="the folder that receives the export")
    mode_group.add_argument(
        "--count-only", action="store_true", help="validate, but write nothing"
    )

    job = parser.add_argument_group("job")
    job.add_argument("--name", help="names the outputs (default: the source's name)")
    job.add_argument("--format", choices=FORMATS, default="csv", help="of the export")
    job.add_argument("--partition-by", nargs="+", default=(), metavar="COLUMN")
    job.add_argument(
        "--report-dir", help="the folder for the reports (default: the output's)"
    )
    job.add_argument(
        "--single-error-file", action="store_true", help="one CSV file, no folder"
    )
    job.add_argument(
        "--fold-case", action="store_true", help="turn usd into USD, not into nothing"
    )
    job.add_argument(
        "--keep-numeric", action="store_true", help="leave numeric amounts as numbers"
    )

    roles = parser.add_argument_group(
        "roles", "column lists that replace the choice by name"
    )
    for role in _ROLE_FIELD_NAMES:
        roles.add_argument(f"--{role}", nargs="*", metavar="COLUMN")
    return parser


def _build_database_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("table", help="table, schema.table or a query in parentheses")
    parser.add_argument(
        "--user", help=f"the password is taken from ${PASSWORD_VARIABLE}"
    )
    parser.add_argument(
        "--ranges", type=int, default=DEFAULT_NUM_RANGES, help="connections to use"
    )
    parser.add_argument(
        "--split-column", help="an integer column that is never updated"
    )
    parser.add_argument(
        "--live", action="store_true", help="the table changes while it is read"
    )
    parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further JDBC option",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per source type."""
    parser = argparse.ArgumentParser(prog="siftline", description=__doc__)
    subparsers = parser.add_subparsers(dest="kind", required=True)
    job_parser = _build_job_options_parser()
    db_parser = _build_database_options_parser()

    files_parser = subparsers.add_parser(
        "files", parents=[job_parser], help="a file or a folder of files"
    )
    files_parser.add_argument("path")
    files_parser.add_argument("--source-format", choices=FORMATS, default="parquet")
    files_parser.add_argument(
        "--one-line-records",
        action="store_true",
        help="split CSV: no value holds a line break",
    )

    for db_type in CONNECTION_FACTORIES:
        server_parser = subparsers.add_parser(
            db_type, parents=[db_parser, job_parser], help=f"a {db_type} table"
        )
        server_parser.add_argument("--host", default="localhost")
        server_parser.add_argument("--port", type=int, default=argparse.SUPPRESS)
        server_parser.add_argument("--database", required=True)
        server_parser.add_argument(
            "--connect-timeout", type=int, default=argparse.SUPPRESS, metavar="S"
        )
    sql_server_parser = subparsers.choices["sqlserver"]
    sql_server_parser.add_argument("--no-encrypt", dest="encrypt", action="store_false")
    sql_server_parser.add_argument(
        "--trust-certificate", action="store_true", help="even if self-signed"
    )

    jdbc_parser = subparsers.add_parser(
        "jdbc", parents=[db_parser, job_parser], help="a table in another database"
    )
    jdbc_parser.add_argument("--url", required=True)
    jdbc_parser.add_argument("--jdbc-class", required=True)
    jdbc_parser.add_argument(
        "--name-quote", default='"', help="what the database quotes names with"
    )
    return parser


def build_source(args: argparse.Namespace) -> Source:
    """Build the file or database source from the parsed arguments."""
    if args.kind == "files":
        return FileTable(
            args.path, args.source_format, one_line_records=args.one_line_records
        )
    connection_kwargs = {
        "user": args.user,
        "password": os.environ.get(PASSWORD_VARIABLE),
        "options": dict(option.split("=", 1) for option in args.option),
    }
    if args.kind == "jdbc":
        connection = Connection(
            args.url, args.jdbc_class, name_quote=args.name_quote, **connection_kwargs
        )
    else:
        server_kwargs = {
            name: value for name, value in vars(args).items() if name in _SERVER_OPTIONS
        }
        connection = create_connection(args.kind, **server_kwargs, **connection_kwargs)
    return DatabaseTable(
        connection, args.table, args.ranges, args.split_column, args.live
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job and print its counts as JSON. Spark configuration comes from `spark-submit`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("siftline").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("siftline")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )

    source = build_source(args)
    roles = Roles(**{role: getattr(args, role) for role in _ROLE_FIELD_NAMES})
    if args.count_only:
        counts = validate(source.read(spark), roles).counts()
    else:
        job = Job(
            args.name or source.name,
            args.output_dir,
            args.format,
            args.partition_by,
            report_dir=args.report_dir,
            roles=roles,
            fold_case=args.fold_case,
            keep_numeric=args.keep_numeric,
            single_error_file=args.single_error_file,
        )
        counts = run_job(spark, source, job).counts
    print(json.dumps(asdict(counts)))
