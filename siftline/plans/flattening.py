"""Publish nested messages as two flat tables, for consumers that do not support nested types."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftline.frames import run_concurrently
from siftline.functions.columns import quoted_col
from siftline.functions.json_text import is_json_object, extract_json_field
from siftline.operators.validation import ERRORS_COLUMN, validate
from siftline.plans.job import Job
from siftline.plans.publishing import check_source_not_overwritten
from siftline.sinks.reports import write_error_report
from siftline.sinks.tables import write_table
from siftline.sources.files import FileTable
from siftline.storage import snapshot

MALFORMED_JSON = "Malformed JSON"


@dataclass(frozen=True)
class MessageLayout:
    """The nested columns of a message. Struct fields are always flattened into columns.

    Attributes:
        key: The unique message ID. It is the join key of the two tables, so it is not cleansed.
        entries: The string array column that is exploded into the second table.
        entry_columns: That table's column names for an entry's 1-based position and its value.
        document: The string column that must contain a single JSON object.
        members: The JSON fields to extract as columns, mapped to their types.
    """

    key: str
    entries: str
    entry_columns: tuple[str, str]
    document: str
    members: Mapping[str, str]


@dataclass(frozen=True)
class FlatTables:
    """The output tables: one row per message, one row per array entry, and the error report."""

    messages: FileTable
    entries: FileTable
    error_report: FileTable


def publish_flat(df: DataFrame, layout: MessageLayout, job: Job) -> FlatTables:
    """Deduplicate and validate messages, then flatten, cleanse and export the valid ones.

    Only top-level values are validated. An otherwise valid message with malformed JSON is also
    written to the error report, unchanged. The entries table is named `<job>_<entries>`.
    """
    entries_path = replace(job, name=f"{job.name}_{layout.entries}").export_path
    check_source_not_overwritten(
        df, job.export_path, entries_path, job.error_report_path
    )
    annotated_df = validate(df, job.roles).annotated
    is_malformed = F.col("is_valid") & ~is_json_object(quoted_col(layout.document))
    errors = F.when(is_malformed, MALFORMED_JSON).otherwise(F.col(ERRORS_COLUMN))
    with snapshot(
        annotated_df.withColumn(ERRORS_COLUMN, errors).drop("is_valid")
    ) as validated_df:
        valid_df = validated_df.where(F.col(ERRORS_COLUMN) == "").drop(ERRORS_COLUMN)
        messages_df = _flatten_messages(valid_df, layout, job)
        write_tasks = [
            partial(
                write_table,
                messages_df,
                job.export_path,
                job.output_format,
                job.partition_by,
            ),
            partial(
                write_table,
                _explode_entries(valid_df, layout),
                entries_path,
                job.output_format,
            ),
            partial(
                write_error_report,
                validated_df.where(F.col(ERRORS_COLUMN) != ""),
                job.error_report_path,
            ),
        ]
        return FlatTables(*run_concurrently(df.sparkSession, write_tasks))


def _flatten_messages(
    valid_df: DataFrame, layout: MessageLayout, job: Job
) -> DataFrame:
    columns: dict[str, Column] = {}
    for field in valid_df.drop(layout.entries, layout.document).schema:
        if isinstance(field.dataType, StructType):
            columns |= {
                name: quoted_col(field.name)[name] for name in field.dataType.names
            }
        else:
            columns[field.name] = quoted_col(field.name)
    for name, field_type in layout.members.items():
        columns[name] = extract_json_field(
            quoted_col(layout.document), name, field_type
        )
    flat_df = valid_df.select(*[column.alias(name) for name, column in columns.items()])

    # Cleansing skips struct fields, so wrap the key and JSON fields in a struct to preserve them.
    passthrough_cols = [layout.key, *layout.members]
    wrapped_df = flat_df.withColumn(
        "verbatim", F.struct(*map(quoted_col, passthrough_cols))
    ).drop(*passthrough_cols)
    return job.cleanse(wrapped_df).select("verbatim.*", "*").drop("verbatim")


def _explode_entries(valid_df: DataFrame, layout: MessageLayout) -> DataFrame:
    position_col, value_col = layout.entry_columns
    exploded = F.posexplode(quoted_col(layout.entries)).alias(position_col, value_col)
    return valid_df.select(quoted_col(layout.key), exploded).withColumns(
        {
            position_col: quoted_col(position_col) + 1,
            value_col: F.trim(quoted_col(value_col)),
        }
    )
