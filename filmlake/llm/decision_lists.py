"""Decision lists: ordered rules of a few thresholds each, learned by sequential covering.

A rule is grown on two thirds of the examples, one threshold at a time, and pruned on the other
third. If it holds up there, it joins the list and the examples that it covers are set aside. Rarer
outcomes get their rules first, and the most frequent one is the default (Fürnkranz and Widmer,
1994; Cohen, 1995). The list is applied as one ``CASE WHEN`` expression, which people can read.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Outcome = bool | int | str
Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A feature is ``above`` a threshold, or else at most that threshold."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Works on arrays and on columns alike."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


class Rule(NamedTuple):
    """Conditions that must all hold, and how many examples they ``covered`` and got ``right``."""

    conditions: tuple[Condition, ...]
    outcome: Outcome
    covered: int = 0
    right: int = 0

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """The first rule that applies decides. A condition on a null does not hold."""

    rules: tuple[Rule, ...]
    default: Outcome

    def to_json(self) -> str:
        """The list as text that can be reviewed, edited and kept under version control."""
        rules = [
            rule._asdict()
            | {"conditions": [condition._asdict() for condition in rule.conditions]}
            for rule in self.rules
        ]
        return json.dumps({"rules": rules, "default": self.default}, indent=2)

    @classmethod
    def from_json(cls, text: str) -> DecisionList:
        """Read what ``to_json`` wrote. A rule added by hand may leave out its two counts."""
        saved = json.loads(text)
        rules = tuple(
            Rule(
                **rule
                | {"conditions": tuple(Condition(**own) for own in rule["conditions"])}
            )
            for rule in saved["rules"]
        )
        if not all(rule.conditions for rule in rules):
            raise ValueError("every rule needs a condition")
        return cls(rules, saved["default"])

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """The outcome of each row."""
        return self._first(
            features, [rule.outcome for rule in self.rules], F.lit(self.default)
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """The text of the deciding rule, or null where the default decides."""
        return self._first(
            features, list(map(str, self.rules)), F.lit(None).cast("string")
        )

    def _first(
        self, features: Mapping[str, Column], values: list, default: Column
    ) -> Column:
        tested = {
            condition.feature for rule in self.rules for condition in rule.conditions
        }
        if unknown := sorted(tested - set(features)):
            raise ValueError(
                f"the rules test {unknown}, but the features are {list(features)}"
            )
        cases = F.when(F.lit(False), default)
        for rule, value in zip(self.rules, values):
            cases = cases.when(_all_conditions_hold(rule.conditions, features), value)
        return cases.otherwise(default)

    def __str__(self) -> str:
        cases = [
            f"WHEN {r} THEN {r.outcome!r}  -- {r.right} of {r.covered}"
            for r in self.rules
        ]
        lines = ["CASE", *cases, f"ELSE {self.default!r} END"]
        return "\n".join(lines) if cases else repr(self.default)


@dataclass(frozen=True)
class RuleLearningConfig:
    """How long a list may grow, and what a rule must prove."""

    max_rules: int = 16
    max_conditions: int = 4
    #: The precision that a rule needs on the pruning examples, with one added to right and wrong.
    min_precision: float = 0.7
    seed: int = 0


def learn_decision_list(
    examples: pa.Table, label: str, covering: RuleLearningConfig = RuleLearningConfig()
) -> DecisionList:
    """Learn to tell ``label`` from all other columns, which are numbers.

    There must be an example, and no value may be null. Of equally frequent outcomes, the greatest
    is the default. Of equally good conditions, the one with the widest margin is taken.
    """
    labels = examples[label].to_numpy()
    features = {
        name: examples[name].to_numpy()
        for name in examples.column_names
        if name != label
    }
    outcomes, counts = np.unique(labels, return_counts=True)
    *rarer, default = outcomes[np.argsort(counts, kind="stable")].tolist()
    random = np.random.default_rng(covering.seed)
    rules = []
    for outcome in rarer:
        while len(rules) < covering.max_rules:
            wanted = labels == outcome
            conditions = _learn_next_rule(features, wanted, covering, random)
            if not conditions:
                break
            covered = _all_conditions_hold(conditions, features)
            rules.append(
                Rule(
                    conditions, outcome, int(covered.sum()), int(wanted[covered].sum())
                )
            )
            features = _select_rows(features, ~covered)
            labels = labels[~covered]
    return DecisionList(tuple(rules), default)


def _all_conditions_hold(conditions: Sequence[Condition], features):
    return reduce(and_, [condition.holds(features) for condition in conditions])


def _select_rows(features: Features, chosen: np.ndarray) -> Features:
    return {name: values[chosen] for name, values in features.items()}


def _learn_next_rule(
    features: Features,
    wanted: np.ndarray,
    covering: RuleLearningConfig,
    random: np.random.Generator,
) -> tuple[Condition, ...]:
    """The start of a grown rule that does best on unseen examples; empty if none is good enough."""
    unseen = np.zeros(len(wanted), bool)
    unseen[np.lexsort((random.random(len(wanted)), ~wanted))[::3]] = True
    grown = _grow_rule(
        _select_rows(features, ~unseen), wanted[~unseen], covering.max_conditions
    )
    best, best_gain = (), 0
    for length in range(1, len(grown) + 1):
        hits = wanted[unseen & _all_conditions_hold(grown[:length], features)]
        gain = 2 * hits.sum() - len(hits)
        if (
            gain > best_gain
            and (hits.sum() + 1) / (len(hits) + 2) >= covering.min_precision
        ):
            best, best_gain = grown[:length], gain
    # A later threshold on the same side of a feature is tighter, and replaces the earlier one.
    return tuple(
        {(condition.feature, condition.above): condition for condition in best}.values()
    )


def _grow_rule(
    features: Features, wanted: np.ndarray, max_conditions: int
) -> list[Condition]:
    """Add the most informative condition until the rule covers only wanted examples."""
    conditions = []
    while len(conditions) < max_conditions and wanted.any() and not wanted.all():
        offers = [
            offer
            for item in features.items()
            for offer in _find_best_splits(*item, wanted)
        ]
        if not offers:
            break
        *_, condition = max(offers)
        conditions.append(condition)
        inside = condition.holds(features)
        features, wanted = _select_rows(features, inside), wanted[inside]
    return conditions


def _find_best_splits(feature: str, values: np.ndarray, wanted: np.ndarray):
    """For each side that gains information: the highest gain, its margin and its condition."""
    levels, level_of = np.unique(values, return_inverse=True)
    below = np.cumsum(np.bincount(level_of))[:-1]
    hits_below = np.cumsum(np.bincount(level_of, wanted))[:-1]
    sides = {
        False: (hits_below, below),
        True: (wanted.sum() - hits_below, len(wanted) - below),
    }
    for above, (hits, covered) in sides.items():
        gains = hits * np.log2(np.maximum(hits, 1) / covered / wanted.mean())
        if gains.max(initial=0) > 0:
            low, high = levels[gains.argmax() :][:2].tolist()
            margin = (high - low) / values.std()
            yield gains.max(), margin, Condition(
                feature, above, _pick_round_threshold(low, high)
            )


def _pick_round_threshold(low: float, high: float) -> float:
    """A number with few digits in the middle half of a gap."""
    middle = (low + high) / 2
    shortened = (float(f"{middle:.{digits}g}") for digits in range(1, 18))
    return next(
        (x for x in shortened if abs(x - middle) <= (high - low) / 4 and x < high), low
    )
