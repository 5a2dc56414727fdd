"""Referential integrity checks against master tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.functions.columns import (
    quoted_cols,
    any_of,
    make_unique_column_name,
    whole_row,
)
from siftline.operators.skew import salted_join
from siftline.storage import materialize, snapshot


def find_unmatched_rows(df: DataFrame, masters: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows with no match in at least one master table, with a flag for each master.

    Only distinct key combinations are looked up. The full rows are joined once, to the unmatched
    combinations, which needs no shuffle if those are few enough to broadcast. Master tables are
    deduplicated to prevent join fan-out, and null keys never match.

    Args:
        masters: Maps each flag column to a table of valid keys, with column names matching `df`.
    """
    key_cols = list(
        dict.fromkeys(name for master in masters.values() for name in master.columns)
    )
    join_key = make_unique_column_name("keys", [*df.columns, *masters])
    with snapshot(df.select(*quoted_cols(key_cols)).distinct()) as flagged:
        for flag_col, master in masters.items():
            master_keys = master.distinct().withColumn(flag_col, F.lit(False))
            flagged = salted_join(flagged, master_keys, master.columns, "left")
        unmatched = flagged.fillna(True, list(masters)).where(
            any_of(quoted_cols(masters))
        )
        unmatched = materialize(
            unmatched.select(whole_row(key_cols).alias(join_key), *quoted_cols(masters))
        )
    return salted_join(
        df.withColumn(join_key, whole_row(key_cols)), unmatched, join_key
    ).drop(join_key)
