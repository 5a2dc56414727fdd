"""Field-level survivorship rules for merging a person's records into a golden record."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.columns import quoted_col, make_unique_column_name
from siftline.operators.clusters import PLACEHOLDER_THRESHOLD
from siftline.operators.skew import salted_join
from siftline.storage import materialize


def nullify_placeholders(
    df: DataFrame,
    column: str,
    contact: Column,
    placeholder_above: int = PLACEHOLDER_THRESHOLD,
) -> DataFrame:
    """Set `column` to null where the normalized `contact` is empty or a frequent placeholder."""
    contact_col, flag_col = (
        make_unique_column_name(name, df.columns) for name in ("form", "is_common")
    )
    normalized = df.withColumn(contact_col, contact)
    contact_flags = normalized.groupBy(contact_col).agg(
        (F.count("*") > placeholder_above).alias(flag_col)
    )
    flagged = salted_join(
        normalized, materialize(contact_flags.where(flag_col)), contact_col, "left"
    )
    is_real_contact = (F.col(contact_col) != "") & F.col(flag_col).isNull()
    return flagged.withColumn(column, F.when(is_real_contact, quoted_col(column))).drop(
        contact_col, flag_col
    )


def latest_non_null_values(
    fields: Mapping[str, Column], precedence: Sequence[str]
) -> list[Column]:
    """Return aggregates that select each field's non-null value with the highest `precedence`.

    Nulls in the `precedence` columns rank lowest.
    """
    sort_key = F.struct(*map(quoted_col, precedence))
    return [
        F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
        for name, value in fields.items()
    ]
