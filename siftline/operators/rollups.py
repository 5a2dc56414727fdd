"""Rollups of a published table by calendar period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from siftline.functions.columns import quoted_cols, quoted_col, get_column_type
from siftline.functions.numbers import sum_money

_PERIODS = ("Year", "Quarter", "Month")


def aggregate_totals(
    published_df: DataFrame, group_columns: Sequence[str], money: str
) -> DataFrame:
    """Compute `row_count` and the exact `<money>_sum` for each group."""
    total = sum_money(quoted_col(money), get_column_type(published_df, money)).alias(
        f"{money}_sum"
    )
    return published_df.groupBy(*quoted_cols(group_columns)).agg(
        F.count("*").alias("row_count"), total
    )


def aggregate_calendar_totals(
    published_df: DataFrame, per: str, money: str, customer: str
) -> DataFrame:
    """Compute monthly, quarterly, yearly and overall totals for each value of `per`.

    Returns `per`, `grain`, the three calendar columns, `row_count`, `<money>_sum` and the exact
    `customer_count`. Rows are pre-aggregated before being expanded for each grain. The customer
    stays in the grouping key until counted, so even the largest group is spread across all tasks.
    """
    df = published_df.select(
        quoted_col(per), quoted_col(money), quoted_col(customer), *_PERIODS
    )
    df = df.toDF("group", "money", "customer", *_PERIODS)
    money_sum = sum_money(F.col("money_sum"), get_column_type(published_df, money))
    totals_df = _group_by_grains(
        aggregate_totals(df, ["group", *_PERIODS], "money"), ["group"]
    ).agg(
        _grain_label(),
        F.sum("row_count").alias("row_count"),
        money_sum.alias("money_sum"),
    )
    return (
        totals_df.unionByName(_count_distinct_customers(df), allowMissingColumns=True)
        .groupBy(F.col("group").alias(per), "grain", *_PERIODS)
        .agg(
            F.sum("row_count").alias("row_count"),
            money_sum.alias(f"{money}_sum"),
            F.sum("customers").alias("customer_count"),
        )
    )


def _group_by_grains(df: DataFrame, keys: list[str]) -> GroupedData:
    grouping_sets = [[*keys, *_PERIODS[:depth]] for depth in range(len(_PERIODS) + 1)]
    return df.groupingSets(grouping_sets, *keys, *_PERIODS)


def _grain_label() -> Column:
    return (
        F.when(F.grouping("Year") == 1, "all")
        .when(F.grouping("Quarter") == 1, "year")
        .when(F.grouping("Month") == 1, "quarter")
        .otherwise("month")
        .alias("grain")
    )


def _count_distinct_customers(df: DataFrame) -> DataFrame:
    """Return partial `customers` counts that sum to each period's distinct customer count.

    A customer's active months in a year are encoded as a bitmask, with bit 0 for a null month.
    Only a few thousand bitmasks are possible, so they are expanded per period instead of customers.
    """
    month_bit = F.expr("shiftleft(1, coalesce(Month, 0))")
    activity_df = df.groupBy("group", "customer", "Year").agg(
        F.bit_or(month_bit).alias("pattern")
    )
    # Referencing the bitmask here too lets both uses of `activity_df` share one scan and shuffle.
    customer_count = F.count_distinct(F.when(F.col("pattern") != 0, F.col("customer")))
    overall_df = activity_df.groupBy("group").agg(
        F.lit("all").alias("grain"), customer_count.alias("customers")
    )
    month = F.nullif("bit", F.lit(0))
    active_months_df = (
        activity_df.groupBy("group", "Year", "pattern")
        .agg(F.count("customer").alias("customers"))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(12))))
        .where(F.getbit("pattern", "bit") == 1)
        .withColumns({"Month": month, "Quarter": F.ceil(month / 3).cast("int")})
    )
    return (
        _group_by_grains(active_months_df, ["group", "pattern"])
        .agg(_grain_label(), F.max("customers").alias("customers"))
        .where(F.col("grain") != "all")
        .unionByName(overall_df, allowMissingColumns=True)
    )
