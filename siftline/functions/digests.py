"""Short stand-ins for values of any type and length, equal where grouping finds values equal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
)

from siftline.formats import serialize_nested_to_json


def canonicalize(value: Column, data_type: DataType) -> Column:
    """A value with texts as bytes, one sign of zero, and maps as sorted lists of entries."""
    if isinstance(data_type, StringType):
        return value.cast("binary")
    if isinstance(data_type, (FloatType, DoubleType)):
        return value + 0.0
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: canonicalize(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entry = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(canonicalize(F.map_entries(value), ArrayType(entry)))
    if isinstance(data_type, StructType):
        fields = [
            canonicalize(value[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def digest(rows: DataFrame, columns: Sequence[Column]) -> Column:
    """The 32 bytes of SHA-256 over some columns of a frame, for which no collision is known."""
    fields = zip(columns, rows.select(*columns).schema)
    values = [
        canonicalize(column, f.dataType).alias(str(n))
        for n, (column, f) in enumerate(fields)
    ]
    return F.unhex(F.sha2(serialize_nested_to_json(F.struct(*values)), 256))
