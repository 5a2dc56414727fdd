"""Expressions for JSON documents stored in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether a string is exactly one well-formed JSON object. Never returns null.

    Spark's parser ignores trailing content. To detect it, the string is wrapped in an array and
    followed by a sentinel element, which is parsed second only if there is no trailing content.
    """
    sentinel = F.sha2(text, 256)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    second_element = F.get(
        F.from_json(wrapped, "array<struct<seal: string>>", _STRICT_JSON), 1
    )
    return F.coalesce(
        text.rlike(r"^\s*\{") & (second_element["seal"] == sentinel), F.lit(False)
    )


def extract_json_field(text: Column, name: str, field_type: str) -> Column:
    """Extract a JSON field if it has `field_type` (`string`, `bigint` or `boolean`), else null."""
    value = F.from_json(text, f"`{name}` variant", _STRICT_JSON)[name]
    return F.when(
        F.schema_of_variant(value) == field_type.upper(), value.try_cast(field_type)
    )
