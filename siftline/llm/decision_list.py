"""Decision lists of threshold rules, learned by sequential covering.

Implements incremental reduced error pruning (Fürnkranz and Widmer, 1994), with the growing and
pruning metrics from Cohen's "Fast effective rule induction" (1995).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_PRUNING_STRIDE = 3
_MIN_COVERED = 2
_MIN_PRECISION = 0.75

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one statistic: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = values[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects the documents it matches."""

    conditions: tuple[Condition, ...]

    def holds(self, values: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(and_, [condition.holds(values) for condition in self.conditions])

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A list of rules, evaluated in order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the first matching rule as a string, or null."""
        expression = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            expression = expression.when(rule.holds(statistics), str(rule))
        return expression


def learn_decision_list(examples: Examples, is_bad: np.ndarray) -> DecisionList:
    """Learn rules that cover the bad examples. The examples must already be shuffled.

    Each rule is grown on two thirds of the remaining examples and pruned on the other third, then
    the examples it covers are removed. Learning stops at the first rule with insufficient coverage
    or precision.
    """
    rules, remaining = [], np.ones(len(is_bad), bool)
    while (remaining & is_bad).any():
        pruning_mask = np.zeros(len(is_bad), bool)
        for class_mask in (is_bad, ~is_bad):
            pruning_mask[
                np.flatnonzero(remaining & class_mask)[
                    _PRUNING_STRIDE - 1 :: _PRUNING_STRIDE
                ]
            ] = True
        conditions = _grow_rule(examples, is_bad, remaining & ~pruning_mask)
        if not conditions:
            break
        rule = _prune_rule(conditions, examples, is_bad, pruning_mask)
        covered = remaining & rule.holds(examples)
        if (
            is_bad[covered].sum() < _MIN_COVERED
            or is_bad[covered].mean() < _MIN_PRECISION
        ):
            break
        holdout_labels = is_bad[covered & pruning_mask]
        if len(holdout_labels) and holdout_labels.mean() <= 0.5:
            break
        rules.append(rule)
        remaining &= ~covered
    return DecisionList(tuple(rules))


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Add the condition with the highest information gain until no good example is covered."""
    conditions = []
    while not is_bad[covered].all():
        candidates = [
            _find_best_threshold(statistic, values[covered], is_bad[covered], above)
            for statistic, values in examples.items()
            for above in (True, False)
        ]
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return conditions


def _find_best_threshold(
    statistic: str, values: np.ndarray, is_bad: np.ndarray, above: bool
) -> tuple[float, float, Condition | None]:
    """Return the gain, normalised gap width and condition of the best split on one statistic."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    cumulative_bad = np.cumsum(is_bad[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (cumulative_bad[:-1] > 0))
    if not len(splits):
        return 0.0, 0.0, None
    gains = cumulative_bad[splits] * np.log2(
        cumulative_bad[splits] / (splits + 1) / is_bad.mean()
    )
    low, high = sorted(values[splits[gains.argmax()] :][:2].tolist())
    return (
        gains.max(),
        (high - low) / values.std(),
        Condition(statistic, above, _round_midpoint(low, high)),
    )


def _round_midpoint(low: float, high: float) -> float:
    """Round the midpoint of `low` and `high` to a few significant digits to keep rules readable."""
    rounded = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 18))
    margin = (high - low) / 4
    return next(
        (value for value in rounded if low + margin < value < high - margin), low
    )


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    is_bad: np.ndarray,
    pruning_mask: np.ndarray,
) -> Rule:
    """Keep the prefix of `conditions` that scores best on the pruning set, the shortest on ties."""

    def score_rule(rule: Rule) -> float:
        labels = is_bad[pruning_mask & rule.holds(examples)]
        return 2 * labels.mean() - 1 if len(labels) else 0.0

    return max(
        (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))),
        key=score_rule,
    )
