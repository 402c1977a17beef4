"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

The procedure is IREP* from Cohen (1995), "Fast Effective Rule Induction".
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Condition(NamedTuple):
    """A statistic is above a threshold, or at most that."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, statistics: Mapping) -> np.ndarray | Column:
        """Test statistics that are given as arrays or as columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """One ``CASE`` expression: the wording of the first rule whose conditions all hold, or null."""
    cases = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        cases = cases.when(
            _matches_rule(rule, statistics), " AND ".join(map(str, rule))
        )
    return cases


def learn_rules(
    statistics: Mapping[str, np.ndarray],
    targets: np.ndarray,
    min_precision: float = 0.8,
    min_rows: int = 3,
) -> list[Rule]:
    """Rules that single out the rows marked in ``targets``, in the order in which they apply.

    Each is grown on two thirds of the rows that earlier rules leave, and cut back to what holds up on every third
    row. Learning ends with the first rule that finds fewer than ``min_rows`` targets or misses ``min_precision``.
    """
    rules: list[Rule] = []
    left = np.ones(len(targets), bool)
    for_pruning = np.arange(len(targets)) % 3 == 2
    while grown := _grow_rule(statistics, targets, left & ~for_pruning):
        rule = _prune_rule(grown, statistics, targets, left & for_pruning)
        covered = left & _matches_rule(rule, statistics)
        if targets[covered].sum() < max(min_rows, min_precision * covered.sum()):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def _matches_rule(rule: Rule, statistics: Mapping) -> np.ndarray | Column:
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


def _grow_rule(
    statistics: Mapping[str, np.ndarray], targets: np.ndarray, rows: np.ndarray
) -> Rule:
    """Add the condition with the greatest gain until only targets are covered. The earlier statistic wins a tie."""
    rule: Rule = ()
    while 0 < targets[rows].sum() < rows.sum():
        cuts = [
            cut
            for name, values in statistics.items()
            for cut in _find_best_splits(name, values[rows], targets[rows])
        ]
        gain, condition = max(cuts, key=operator.itemgetter(0), default=(0, None))
        if gain <= 0:
            break
        rule += (condition,)
        rows = rows & condition.holds(statistics)
    return rule


def _find_best_splits(
    name: str, values: np.ndarray, targets: np.ndarray
) -> list[tuple[float, Condition]]:
    """For either direction, the threshold between two observed values with the greatest FOIL information gain."""
    levels, level_of = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    rows_below, hits_below = (
        np.cumsum(np.bincount(level_of, weights))[:-1] for weights in (None, targets)
    )
    sides = {
        True: (len(targets) - rows_below, targets.sum() - hits_below),
        False: (rows_below, hits_below),
    }
    cuts = []
    for above, (rows, hits) in sides.items():
        gains = hits * np.log(np.maximum(hits, 1) / rows / targets.mean())
        best = gains.argmax()
        cuts.append(
            (
                gains[best],
                Condition(name, above, _round_between(levels[best], levels[best + 1])),
            )
        )
    return cuts


def _round_between(low: float, high: float) -> float:
    """A number with few digits near the middle, at least ``low`` and below ``high``."""
    middle = (low + high) / 2
    leeway = (high - low) / 4
    rounded = (float(f"{middle:.{digits}g}") for digits in range(1, 16))
    return next(
        (value for value in rounded if low + leeway < value < high - leeway), float(low)
    )


def _prune_rule(
    rule: Rule,
    statistics: Mapping[str, np.ndarray],
    targets: np.ndarray,
    rows: np.ndarray,
) -> Rule:
    """The shortest beginning of the rule whose precision on ``rows`` is within a standard error of the best."""

    def precision_and_error(beginning: Rule) -> tuple[float, float]:
        covered = targets[rows & _matches_rule(beginning, statistics)]
        precision = (covered.sum() + 1) / (len(covered) + 2)
        return precision, np.sqrt(precision * (1 - precision) / (len(covered) + 2))

    judged = {
        rule[:length]: precision_and_error(rule[:length])
        for length in range(1, len(rule) + 1)
    }
    best, error = max(judged.values())
    return next(
        beginning
        for beginning, (precision, _) in judged.items()
        if precision >= best - error
    )
