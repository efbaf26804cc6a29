"""Decision lists of threshold rules, learned by sequential covering and evaluated as a CASE WHEN.

Each rule is grown on two thirds of the uncovered examples by information gain and pruned on the
other third, as in Cohen, "Fast Effective Rule Induction", 1995. A single split can be noisy, so
each rule is the most precise candidate from several random grow/prune splits.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.defaults import SEED

Examples = Mapping[str, np.ndarray]

# Cap rule and list length to limit overfitting and keep the model interpretable.
MAX_CONDITIONS = 5
MAX_RULES = 50


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature > threshold``, or ``feature <= threshold`` if ``above`` is false."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctive rules that predict the positive class. The first match applies."""

    rules: tuple[Rule, ...]

    @classmethod
    def learn(
        cls,
        examples: Examples,
        labels: np.ndarray,
        min_precision: float = 0.8,
        min_support: int = 3,
        n_splits: int = 8,
        seed: int = SEED,
    ) -> DecisionList:
        """Learn rules until none covers ``min_support`` new positives at ``min_precision``."""
        rng, rules = np.random.default_rng(seed), []
        while len(rules) < MAX_RULES and labels.sum() >= min_support:
            candidates = []
            for grow_mask in (_sample_grow_set(labels, rng) for _ in range(n_splits)):
                if grown_rule := _grow_rule(
                    _select_examples(examples, grow_mask), labels[grow_mask]
                ):
                    rule = _prune_rule(
                        grown_rule,
                        _select_examples(examples, ~grow_mask),
                        labels[~grow_mask],
                    )
                    covered_labels = labels[_covers(rule, examples)]
                    if covered_labels.sum() >= max(
                        min_support, min_precision * len(covered_labels)
                    ):
                        # Penalize rule length: each condition counts as one false positive.
                        candidates.append(
                            (
                                covered_labels.sum()
                                / (len(covered_labels) + len(rule)),
                                rule,
                            )
                        )
            if not candidates:
                break
            _, rule = max(candidates, key=operator.itemgetter(0))
            rules.append(rule)
            uncovered = ~_covers(rule, examples)
            examples, labels = _select_examples(examples, uncovered), labels[uncovered]
        return cls(tuple(rules))

    def fired(self, features: Mapping[str, Column]) -> Column:
        """Return the text of the first matching rule, or null if none matches."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _covers(rule, features), " AND ".join(map(str, rule))
            )
        return case_expr

    def to_json(self) -> str:
        """Serialize the rules to JSON for review, editing and storage."""
        return json.dumps(
            [[astuple(condition) for condition in rule] for rule in self.rules]
        )

    @classmethod
    def from_json(cls, text: str) -> DecisionList:
        """Deserialize a decision list written by ``to_json``."""
        return cls(
            tuple(
                tuple(Condition(*fields) for fields in rule)
                for rule in json.loads(text)
            )
        )


def _covers(rule: Sequence[Condition], features: Mapping):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _select_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}


def _sample_grow_set(labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    grow_mask = np.ones(len(labels), bool)
    for class_indices in (np.flatnonzero(labels), np.flatnonzero(~labels)):
        grow_mask[rng.permutation(class_indices)[2::3]] = False
    return grow_mask


def _grow_rule(examples: Examples, labels: np.ndarray) -> Rule:
    """Greedily add the condition with the highest gain until no negative example is covered."""
    rule = []
    while len(rule) < MAX_CONDITIONS and not labels.all():
        candidates = [
            candidate
            for feature, values in examples.items()
            for candidate in _best_thresholds(feature, values, labels)
        ]
        gain, _, condition = max(
            candidates, key=lambda candidate: candidate[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule.append(condition)
        covered = condition.holds(examples)
        examples, labels = _select_examples(examples, covered), labels[covered]
    return tuple(rule)


def _best_thresholds(feature: str, values: np.ndarray, labels: np.ndarray):
    """Yield (FOIL gain, tie-breaking margin, condition) for the best split in each direction."""
    order = np.argsort(values)
    values = values[order]
    split_indices = np.flatnonzero(np.diff(values))
    if len(split_indices) == 0:
        return
    positives_below = np.cumsum(labels[order])[split_indices]
    total_below = split_indices + 1
    counts_by_direction = {
        False: (positives_below, total_below),
        True: (labels.sum() - positives_below, len(values) - total_below),
    }
    for above, (n_positive, n_covered) in counts_by_direction.items():
        gains = n_positive * np.log2(
            np.maximum(n_positive, 1) / n_covered / labels.mean()
        )
        low, high = values[split_indices[gains.argmax()] :][:2].tolist()
        yield gains.max(), (high - low) / values.std(), Condition(
            feature, above, _between(low, high)
        )


def _between(low: float, high: float) -> float:
    """Return a threshold near the midpoint with as few significant digits as possible."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (value for value in candidates if abs(value - midpoint) < (high - low) / 8), low
    )


def _prune_rule(rule: Rule, examples: Examples, labels: np.ndarray) -> Rule:
    """Return the shortest rule prefix with the highest smoothed precision on the pruning set."""

    def smoothed_precision(prefix: Rule) -> float:
        covered_labels = labels[_covers(prefix, examples)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=smoothed_precision
    )
