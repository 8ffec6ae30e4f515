"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the rows not covered by earlier rules and pruned on the other third (Fürnkranz and
Widmer, "Incremental Reduced Error Pruning", 1994). Learning stops when no rule passes the minimum description length
(MDL) test.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tallyloom.functions.values import all_of

Features = Mapping[str, np.ndarray]

# Every third row is held out for pruning.
_PRUNING_STEP = 3
# Number of seed conditions to grow rules from, since the highest-gain seed may not produce the best rule.
_N_SEED_CONDITIONS = 5


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Any]) -> Any:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that predicts ``verdict`` for rows matching all of its conditions."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A classifier that applies the first matching rule, or predicts ``default`` if none matches."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """Return the prediction as a single ``CASE WHEN`` expression."""
        return self._first_match(features, lambda rule: rule.verdict, lit(self.default))

    def deciding_rule(self, features: Mapping[str, Column]) -> Column:
        """Return the text of the first matching rule, or null if none matches."""
        return self._first_match(features, str, lit(None).cast("string"))

    def _first_match(
        self,
        features: Mapping[str, Column],
        value_fn: Callable[[Rule], Any],
        default: Column,
    ) -> Column:
        cases = None
        for rule in self.rules:
            predicate = all_of(
                condition.holds(features) for condition in rule.conditions
            )
            cases = (
                when(predicate, value_fn(rule))
                if cases is None
                else cases.when(predicate, value_fn(rule))
            )
        return default if cases is None else cases.otherwise(default)


def learn_decision_list(features: Features, labels: np.ndarray) -> DecisionList:
    """Learn rules that each cover the minority class of the remaining boolean ``labels``.

    With no training rows, the list always predicts true.
    """
    rules = []
    while True:
        default = bool(2 * labels.sum() >= len(labels))
        conditions = _learn_next_rule(features, labels != default)
        if not conditions:
            return DecisionList(tuple(rules), default)
        rules.append(Rule(conditions, not default))
        uncovered = ~_matches_all(conditions, features)
        features = _select_rows(features, uncovered)
        labels = labels[uncovered]


def _select_rows(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}


def _matches_all(conditions: Sequence[Condition], features: Features) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(features) for condition in conditions]
    )


def _learn_next_rule(
    features: Features, is_target: np.ndarray
) -> tuple[Condition, ...]:
    """Return the highest-precision candidate rule that passes the MDL test, or an empty tuple if none does.

    Each condition counts as an extra false positive, which penalises longer rules.
    """

    def score_rule(conditions: tuple[Condition, ...]) -> float:
        covered = _matches_all(conditions, features)
        return is_target[covered].sum() / (covered.sum() + len(conditions))

    is_holdout = np.arange(len(is_target)) % _PRUNING_STEP == 0
    grow_set, prune_set = (
        (_select_rows(features, mask), is_target[mask])
        for mask in (~is_holdout, is_holdout)
    )
    grown = (
        _grow_rule(seed, *grow_set)
        for seed in _rank_conditions_by_gain(*grow_set)[:_N_SEED_CONDITIONS]
    )
    pruned = (
        _drop_redundant_conditions(_prune_rule(conditions, *prune_set))
        for conditions in grown
    )
    return max(
        (
            rule
            for rule in pruned
            if rule and _passes_mdl_test(rule, features, is_target)
        ),
        key=score_rule,
        default=(),
    )


def _grow_rule(
    seed_condition: Condition, features: Features, is_target: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the condition with the highest information gain until none has positive gain."""
    conditions, candidates = [], [seed_condition]
    while candidates:
        conditions.append(candidates[0])
        covered = candidates[0].holds(features)
        features = _select_rows(features, covered)
        is_target = is_target[covered]
        candidates = _rank_conditions_by_gain(features, is_target)
    return tuple(conditions)


def _rank_conditions_by_gain(
    features: Features, is_target: np.ndarray
) -> list[Condition]:
    """Return the best positive-gain condition for each feature and direction, in descending order of gain."""
    if is_target.all() or not is_target.any():
        return []
    splits = [
        _find_best_split(name, values, above, is_target)
        for name, values in features.items()
        for above in (True, False)
    ]
    return [
        condition
        for gain, _, condition in sorted(
            splits, key=lambda split: split[:2], reverse=True
        )
        if gain > 0
    ]


def _drop_redundant_conditions(
    conditions: tuple[Condition, ...],
) -> tuple[Condition, ...]:
    """Drop conditions implied by a later condition on the same feature."""
    return tuple(
        {
            (condition.feature, condition.above): condition for condition in conditions
        }.values()
    )


def _find_best_split(
    name: str, values: np.ndarray, above: bool, is_target: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the gain, normalised gap width (a tie-breaker) and condition of a feature's best split."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(is_target[order])[:-1]
    gaps = np.abs(np.diff(values))
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    gains = np.where(
        gaps > 0, true_positives * np.log2(precision / is_target.mean()), 0
    )
    best = int(gains.argmax())
    return (
        gains[best],
        gaps[best] / (values.std() or 1),
        Condition(name, above, float(values[best : best + 2].mean())),
    )


def _prune_rule(
    conditions: tuple[Condition, ...], features: Features, is_target: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest rule prefix that maximises true positives minus false positives.

    Return an empty tuple if every prefix scores below zero.
    """
    scores = [
        np.sum(2 * is_target[_matches_all(conditions[: end + 1], features)] - 1)
        for end in range(len(conditions))
    ]
    return (
        conditions[: int(np.argmax(scores)) + 1] if scores and max(scores) >= 0 else ()
    )


def _passes_mdl_test(
    conditions: Sequence[Condition], features: Features, is_target: np.ndarray
) -> bool:
    """Return whether a rule has precision above 0.5 and saves more bits on the labels than it takes to encode."""
    covered = _matches_all(conditions, features)
    bits_saved = (
        _label_description_length(is_target)
        - _label_description_length(is_target[covered])
        - _label_description_length(is_target[~covered])
    )
    return is_target[covered].mean() > 0.5 and bits_saved > len(conditions) * math.log2(
        len(features) * len(is_target)
    )


def _label_description_length(labels: np.ndarray) -> float:
    return sum(
        -count * math.log2(count / len(labels))
        for count in np.bincount(labels)
        if count
    )
