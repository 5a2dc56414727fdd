"""Supported file formats and the read/write options needed for lossless round trips."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from siftline.functions.columns import quoted_col

NESTED_TYPES = (ArrayType, MapType, StructType)

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_NESTED_JSON_OPTIONS = {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}

# RFC 4180 quoting with whitespace preserved. Null is an empty field; an empty string is `""`.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads both empty fields and strings equal to `nullValue` (default `""`) as null. This
# sentinel starts with a Unicode noncharacter, so it does not collide with real data.
_NULL_SENTINEL = "\uffff:siftline:null"


def serialize_nested_to_json(value: Column) -> Column:
    """Serialize a struct, array or map to JSON, preserving nulls and full timestamp precision."""
    return F.to_json(value, _NESTED_JSON_OPTIONS)


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its read/write options.

    A `flat` format does not support binary or nested types, so binary values are stored as hex
    strings and nested values as JSON.
    """

    provider: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    flat: bool = False
    plain_names_only: bool = False

    def check_names(self, columns: Iterable[str]) -> None:
        """Fail fast on unsupported column names, before the writer clears the output directory."""
        invalid_names = sorted(name for name in columns if not name.isidentifier())
        if self.plain_names_only and invalid_names:
            raise ValueError(
                f"This format allows only letters, digits and _ in names: {invalid_names}"
            )

    def options_for_writing(self, num_stored_columns: int) -> Mapping[str, str]:
        """Return the write options.

        Single-column flat files use the null sentinel, because blank lines are skipped.
        """
        if self.flat and num_stored_columns == 1:
            return {**self.write_options, "nullValue": _NULL_SENTINEL}
        return self.write_options

    def stored_schema(self, schema: StructType) -> StructType:
        """Return the on-disk schema for a table with the given schema."""
        encoded_fields = self._held_as_text(schema)
        return StructType(
            [
                StructField(f.name, StringType() if f in encoded_fields else f.dataType)
                for f in schema
            ]
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Serialize columns that the format cannot store natively to strings."""
        encoded_cols = {}
        for column in self._held_as_text(df.schema):
            serialize = (
                F.hex
                if isinstance(column.dataType, BinaryType)
                else serialize_nested_to_json
            )
            encoded_cols[column.name] = serialize(quoted_col(column.name))
        return df.withColumns(encoded_cols) if encoded_cols else df

    def decode(self, encoded_df: DataFrame, schema: StructType) -> DataFrame:
        """Reverse `encode`, restoring the columns to their original `schema`."""
        columns = {name: quoted_col(name) for name in schema.names}
        for column in self._held_as_text(schema):
            text = columns[column.name]
            is_binary = isinstance(column.dataType, BinaryType)
            value = (
                F.unhex(text)
                if is_binary
                else F.from_json(text, column.dataType, _NESTED_JSON_OPTIONS)
            )
            columns[column.name] = value.alias(column.name)
        return encoded_df.select(*columns.values())

    def _held_as_text(self, schema: StructType) -> list[StructField]:
        unsupported_types = (BinaryType, *NESTED_TYPES) if self.flat else ()
        return [
            column
            for column in schema
            if isinstance(column.dataType, unsupported_types)
        ]


FORMATS = {
    "csv": FileFormat(
        "csv",
        write_options={**_CSV_DIALECT, **_TIMESTAMP_OPTIONS, "lineSep": "\n"},
        read_options={
            **_CSV_DIALECT,
            "timeZone": "UTC",
            "multiLine": "true",
            "nullValue": _NULL_SENTINEL,
            "mode": "FAILFAST",
        },
        flat=True,
    ),
    "parquet": FileFormat("parquet", write_options={"compression": "snappy"}),
    # The class ships with Spark itself, whereas the short name `avro` needs an extra package.
    "avro": FileFormat(
        "org.apache.spark.sql.avro.AvroFileFormat", plain_names_only=True
    ),
}


def get_file_format(name: str) -> FileFormat:
    """Look up a file format by its case-sensitive name."""
    if name not in FORMATS:
        raise ValueError(f"Unknown format {name!r}; choose one of {', '.join(FORMATS)}")
    return FORMATS[name]
