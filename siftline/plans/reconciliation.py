"""Control totals that reconcile row counts and amounts between a source and its outputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.columns import (
    quoted_col,
    get_column_type,
    make_unique_column_name,
)
from siftline.functions.dates import as_date, month_start
from siftline.functions.numbers import sum_money, sum_or_zero
from siftline.operators.duplicates import COPIES, count_copies
from siftline.plans.publishing import Run

_DESTINATIONS = ("exported", "rejected", "duplicate")


def _monthly_totals(
    df: DataFrame, time: str, money: str, **weights: Column
) -> DataFrame:
    """Aggregate `<name>_rows` and `<name>_total` by month for each named row weight."""
    month = month_start(as_date(quoted_col(time), get_column_type(df, time)))
    agg_exprs = []
    money_type = get_column_type(df, money)
    for name, weight in weights.items():
        agg_exprs.append(F.sum(weight).alias(f"{name}_rows"))
        agg_exprs.append(
            sum_money(quoted_col(money) * weight, money_type).alias(f"{name}_total")
        )
    return df.groupBy(month.alias("month")).agg(*agg_exprs)


def _is_reconciled(measure: str) -> Column:
    return F.col(f"source_{measure}") == sum(
        F.col(f"{name}_{measure}") for name in _DESTINATIONS
    )


def reconcile(source_df: DataFrame, run: Run, time: str, money: str) -> DataFrame:
    """Reconcile a source against a run's output files, grouped by the month of the `time` column.

    Returns `month`, then `_rows` and `_total` for each of `source`, `exported`, `rejected` and
    `duplicate`, then `balanced`. The run's own counts are not used: duplicates are recounted in
    the source, so missing or duplicated rows in the output files are detected.
    """
    spark = source_df.sparkSession
    copies_col = make_unique_column_name(COPIES, source_df.columns)
    source_totals_df = _monthly_totals(
        count_copies(source_df, copies_col),
        time,
        money,
        source=F.col(copies_col),
        duplicate=F.col(copies_col) - 1,
    )
    # Cleansing may have converted the money column to a string.
    money_type = get_column_type(source_df, money)
    exported_df = run.export.read(spark).withColumn(
        money, quoted_col(money).try_cast(money_type)
    )
    exported_totals_df = _monthly_totals(exported_df, time, money, exported=F.lit(1))
    rejected_totals_df = _monthly_totals(
        run.error_report.read(spark), time, money, rejected=F.lit(1)
    )

    agg_exprs = []
    for name in ("source", *_DESTINATIONS):
        agg_exprs.append(sum_or_zero(f"{name}_rows").alias(f"{name}_rows"))
        agg_exprs.append(
            sum_money(F.col(f"{name}_total"), money_type).alias(f"{name}_total")
        )
    return (
        source_totals_df.unionByName(exported_totals_df, allowMissingColumns=True)
        .unionByName(rejected_totals_df, allowMissingColumns=True)
        .groupBy("month")
        .agg(*agg_exprs)
        .withColumn("balanced", _is_reconciled("rows") & _is_reconciled("total"))
    )
