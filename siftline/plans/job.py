"""Configuration and output paths for a publishing job."""

import posixpath
import re
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame

from siftline.functions.columns import resolve_column_names
from siftline.operators.cleansing import cleanse
from siftline.operators.roles import DEFAULT_ROLES, Roles
from siftline.sources.files import FileTable

# Matches sequences of characters that are not allowed in output names.
_UNSAFE_NAME_CHARS = re.compile(r"[^a-zA-Z0-9_-]+")
_FALLBACK_NAME = "output"


@dataclass(frozen=True)
class Job:
    """The format, destination and options for publishing a table.

    Attributes:
        name: The base name of the outputs, sanitized to letters, digits, `_` and `-`.
        output_dir: The parent directory of the export, which is written to `<name>_<format>`.
        output_format: Exactly `csv`, `parquet` or `avro`.
        partition_by: Partition columns of the cleansed table, including derived ones like `Year`.
        report_dir: The directory for the error and execution reports. Defaults to `output_dir`.
        roles: The columns that the validation rules and cleansing steps apply to.
        fold_case: Uppercase the lowercase letters in money columns instead of removing them.
        keep_numeric: Keep numeric amounts as numbers instead of converting them to strings.
        single_error_file: Write the error report as a single file instead of a directory.
    """

    name: str
    output_dir: str
    output_format: str = "csv"
    partition_by: str | Sequence[str] = ()
    _: KW_ONLY
    report_dir: str | None = None
    roles: Roles = DEFAULT_ROLES
    fold_case: bool = False
    keep_numeric: bool = False
    single_error_file: bool = False

    @property
    def export_path(self) -> str:
        return posixpath.join(self.output_dir, f"{self._stem}_{self.output_format}")

    @property
    def error_report_path(self) -> str:
        return self.report_path(
            "error_report.csv" if self.single_error_file else "error_report"
        )

    @property
    def execution_report_path(self) -> str:
        return self.report_path("execution_report.txt")

    def report_path(self, suffix: str) -> str:
        """Return the path of `<name>_<suffix>` in the job's report directory."""
        return posixpath.join(
            self.report_dir or self.output_dir, f"{self._stem}_{suffix}"
        )

    def cleanse(self, df: DataFrame) -> DataFrame:
        """Cleanse a DataFrame using this job's roles and options."""
        return cleanse(
            df, self.roles, fold_case=self.fold_case, keep_numeric=self.keep_numeric
        )

    def export_of(self, raw_df: DataFrame) -> FileTable:
        """Return this job's existing export, with a schema derived from `raw_df`. Reads no data."""
        schema = self.cleanse(raw_df).schema
        partition_cols = resolve_column_names(self.partition_by, schema.names)
        return FileTable(self.export_path, self.output_format, schema, partition_cols)

    @property
    def _stem(self) -> str:
        return _UNSAFE_NAME_CHARS.sub("_", self.name).strip("_") or _FALLBACK_NAME
