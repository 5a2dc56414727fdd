"""Anomaly scoring and ranking of valid rows against their peer-group baselines."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftline.functions.columns import quoted_cols
from siftline.operators.ordering import with_exclusive_prefix_sum
from siftline.operators.skew import salted_join
from siftline.storage import WorkFolder, materialize

# Weight of the parent group's baseline, as an equivalent row count, when smoothing a baseline.
PARENT_GROUP_WEIGHT = 10

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_BINS_PER_MIN_SPREAD = 10


@dataclass(frozen=True, eq=False)
class Signal:
    """A numeric feature that is expected to be similar within a peer group.

    Attributes:
        name: Reported as `main_signal` for rows where this signal has the largest deviation.
        value: The feature expression, on a scale with a limited range, such as a log scale. Null
            and NaN have zero deviation, and infinite values have infinite deviation.
        min_spread: Lower bound on the estimated standard deviation.
        period: The period of a cyclic feature, such as 24 for hours.
    """

    name: str
    value: Column
    min_spread: float
    period: float | None = None

    def norm(self, value: Column, weight: Column) -> Column:
        """Aggregate a histogram into an outlier-robust baseline of `centre` and `spread`."""
        if self.period is None:
            quartiles = F.percentile(value, [0.25, 0.5, 0.75], weight)
            centre = quartiles[1]
            spread = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
        else:
            radius = self.period / math.tau
            sin_sum, cos_sum = (
                F.sum(weight * trig_fn(value / radius)) for trig_fn in (F.sin, F.cos)
            )
            resultant_length = F.hypot(sin_sum, cos_sum) / F.sum(
                F.when(value.isNotNull(), weight)
            )
            centre = radius * F.atan2(sin_sum, cos_sum)
            spread = radius * F.sqrt(F.abs(2 * F.log(resultant_length + 1e-12)))
        spread = F.greatest(spread, F.lit(self.min_spread))
        return F.struct(
            F.round(centre, 6).alias("centre"), F.round(spread, 6).alias("spread")
        )

    def blend(self, group: Column, parent: Column, group_weight: Column) -> Column:
        """Interpolate between a group's baseline and its parent's baseline."""
        centre = parent["centre"] + group_weight * self._gap(
            group["centre"], parent["centre"]
        )
        spread = parent["spread"] + group_weight * (group["spread"] - parent["spread"])
        blended = F.struct(centre.alias("centre"), spread.alias("spread"))
        return F.when(centre.isNull(), parent).otherwise(blended)

    def deviation(self, baseline: Column) -> Column:
        """Return the absolute z-score of a row's value against the baseline."""
        z_score = (
            F.abs(self._gap(self.finite_value, baseline["centre"])) / baseline["spread"]
        )
        return F.when(F.abs(self.value) == math.inf, math.inf).otherwise(
            F.zeroifnull(z_score)
        )

    def _gap(self, value: Column, centre: Column) -> Column:
        if self.period is None:
            return value - centre
        return F.pmod(value - centre + self.period / 2, self.period) - self.period / 2

    @property
    def finite_value(self) -> Column:
        return F.when(F.abs(self.value) < math.inf, self.value.cast("double"))

    @property
    def binned_value(self) -> Column:
        bin_width = self.min_spread / _BINS_PER_MIN_SPREAD
        return F.rint(self.finite_value / bin_width) * bin_width


def rank_anomalies(
    df: DataFrame, peer_cols: Sequence[str], signals: Sequence[Signal]
) -> DataFrame:
    """Fit baselines on `df` and add `anomaly_score`, `main_signal` and `anomaly_rank`."""
    with WorkFolder(df.sparkSession) as work_folder:
        df = work_folder.store(df)
        baselines = work_folder.store(fit_baselines(df, peer_cols, signals))
        return _rank_by_score(
            materialize(score_rows(df, baselines, peer_cols, signals))
        )


def fit_baselines(
    df: DataFrame, peer_cols: Sequence[str], signals: Sequence[Signal]
) -> DataFrame:
    """Return each group's `peer_cols` and a `_norms` array with one baseline per signal.

    Each baseline is shrunk towards that of its parent group, which omits the last peer column,
    recursively up to the whole table. Smaller groups are shrunk more strongly.
    """
    group_stats = materialize(_compute_group_statistics(df, peer_cols, signals))
    group, parent = F.col("_own"), F.col("_norms")
    group_weight = F.col("_rows") / (F.col("_rows") + PARENT_GROUP_WEIGHT)
    blended = F.array(
        *[s.blend(group[i], parent[i], group_weight) for i, s in enumerate(signals)]
    )
    baselines = group_stats.where(F.col("_depth") == 0).withColumn("_norms", group)
    for depth in range(len(peer_cols)):
        child_stats = group_stats.where(F.col("_depth") == depth + 1)
        baselines = _join_baselines(
            child_stats, baselines, peer_cols[:depth]
        ).withColumn("_norms", blended)
    return baselines.select(*quoted_cols(peer_cols), "_norms")


def _join_baselines(
    df: DataFrame, baselines: DataFrame, peer_cols: Sequence[str]
) -> DataFrame:
    """Add each row's group `_norms` using a null-safe left join on `peer_cols`."""
    join_key = F.struct(F.lit(0), *quoted_cols(peer_cols)).alias("_group")
    joined = salted_join(
        df.select("*", join_key), baselines.select(join_key, "_norms"), "_group", "left"
    )
    return joined.drop("_group")


def _compute_group_statistics(
    df: DataFrame, peer_cols: Sequence[str], signals: Sequence[Signal]
) -> DataFrame:
    """Compute `_rows` and unsmoothed `_own` baselines, grouped by the first `_depth` peer columns.

    Rows are pre-aggregated into histograms before the shuffle, which keeps every group small.
    """
    group_cols = quoted_cols(peer_cols)
    signal_index = F.col("_signal")
    weight = F.col("count")
    values = F.posexplode(F.array(*[signal.binned_value for signal in signals]))
    baseline_exprs = [
        signal.norm(F.when(signal_index == index, F.col("_value")), weight)
        for index, signal in enumerate(signals)
    ]
    return (
        df.select(*group_cols, values.alias("_signal", "_value"))
        .groupBy(*group_cols, "_signal", "_value")
        .count()
        .rollup(*group_cols)
        .agg(
            (len(peer_cols) - F.bit_count(F.grouping_id())).alias("_depth"),
            (F.sum(weight) / len(signals)).alias("_rows"),
            F.array(*baseline_exprs).alias("_own"),
        )
    )


def score_rows(
    df: DataFrame,
    baselines: DataFrame,
    peer_cols: Sequence[str],
    signals: Sequence[Signal],
) -> DataFrame:
    """Add `anomaly_score`, the Euclidean norm of the signals' z-scores, and `main_signal`."""
    joined = _join_baselines(df, baselines, peer_cols)
    deviations = F.array(
        *[s.deviation(F.col("_norms")[i]) for i, s in enumerate(signals)]
    )

    deviations_col = F.col("_deviations")
    distance = F.sqrt(sum(deviations_col[index] ** 2 for index in range(len(signals))))
    max_position = F.array_position(deviations_col, F.array_max(deviations_col)).cast(
        "int"
    )
    return joined.withColumn("_deviations", deviations).select(
        *quoted_cols(df.columns),
        (F.rint(distance * 100) / 100).alias("anomaly_score"),
        F.element_at(F.lit([signal.name for signal in signals]), max_position).alias(
            "main_signal"
        ),
    )


def _rank_by_score(scored: DataFrame) -> DataFrame:
    """Add `anomaly_rank`, starting at 1 for the highest score. Ties share a rank.

    Ranks are computed from a histogram of the scores to avoid a global sort of the rows.
    """
    histogram = scored.groupBy("anomaly_score").count()
    ranks = with_exclusive_prefix_sum(
        histogram, [F.desc("anomaly_score")], F.col("count"), "higher"
    )
    ranks = ranks.select("anomaly_score", (F.col("higher") + 1).alias("anomaly_rank"))
    ranked = salted_join(scored, ranks, "anomaly_score")
    return ranked.select(*quoted_cols(scored.columns), "anomaly_rank")
