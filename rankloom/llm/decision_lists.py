"""Learn a decision list of threshold rules by sequential covering.

Each rule is grown greedily on two thirds of the examples not covered by earlier rules, and pruned
on the remaining third (Fuernkranz and Widmer, 1994). Examples are never collected to the driver:
each step is a single aggregation that returns a histogram of bounded size.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<'} {self.threshold}"

    def holds(self) -> Column:
        value = col(self.feature)
        return value > self.threshold if self.above else value < self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string representation is valid Spark SQL."""

    conditions: tuple[Condition, ...] = ()

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def covers(self) -> Column:
        return reduce(operator.and_, (c.holds() for c in self.conditions), lit(True))


def first_match(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(), str(rule))
    return case_expr


@dataclass(frozen=True)
class RuleLearningConfig:
    """Acceptance criteria for rules. Learning stops at the first rule that fails them.

    A rule has at most `max_conditions` conditions. The positive examples it covers must number at
    least `min_support` and make up at least `min_share` of all examples. It must also reach
    `min_precision` both overall and on the pruning set.
    """

    max_conditions: int = 4
    min_precision: float = 0.8
    min_support: int = 3
    min_share: float = 0.001

    def learn(
        self, examples: DataFrame, features: Sequence[str], is_positive: Column
    ) -> list[Rule]:
        """Learn rules that cover the positive examples, using finite, non-negative `features`.

        Examples with a null feature or label are dropped. Duplicates are always assigned to the
        same side of the grow/prune split.
        """
        in_pruning_set = pmod(xxhash64(*features), 3) == 0
        remaining = examples.select(
            *features, is_positive.alias("_positive"), in_pruning_set.alias("_pruning")
        ).dropna()
        n_examples, n_positive = remaining.agg(
            count("*"), count_if("_positive")
        ).first()
        required_support = max(self.min_support, self.min_share * n_examples)
        rules = []
        while n_positive >= required_support:
            grown_rule = self._grow(remaining.where("NOT _pruning"), features)
            if not grown_rule.conditions:
                break
            rule, coverage = _prune_rule(grown_rule, remaining)
            if coverage.hits < max(
                required_support, self.min_precision * coverage.rows
            ):
                break
            if coverage.pruning_hits < self.min_precision * coverage.pruning_rows:
                break
            rules.append(rule)
            remaining = remaining.where(~rule.covers())
            n_positive = n_positive - coverage.hits
        return rules

    def _grow(self, examples: DataFrame, features: Sequence[str]) -> Rule:
        rule = Rule()
        while len(rule.conditions) < self.max_conditions:
            bins = _compute_histograms(examples.where(rule.covers()), features)
            by_feature = groupby(bins, operator.attrgetter("feature"))
            splits = [
                split
                for _, group in by_feature
                for split in _candidate_splits(list(group))
            ]
            if not splits:
                break
            best_split = max(splits, key=lambda split: (split.gain, split.margin))
            rule = Rule((*rule.conditions, best_split.condition))
            if best_split.is_pure:
                break
        return rule


@dataclass(frozen=True)
class _Split:
    condition: Condition
    gain: float
    margin: float
    is_pure: bool


def _compute_histograms(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    """Return the counts and value ranges of each feature's log-scale bins, in ascending order."""
    values = examples.select(
        "_positive", *(col(name).cast("double") for name in features)
    )
    bins = (
        values.unpivot("_positive", list(features), "feature", "value")
        .groupBy("feature", floor(log2("value") * BINS_PER_DOUBLING))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("rows"),
            count_if("_positive").alias("hits"),
        )
    )
    return sorted(bins.collect(), key=operator.attrgetter("feature", "low"))


def _candidate_splits(bins: list[Row]) -> Iterator[_Split]:
    """Yield the splits between one feature's bins that improve precision, with their FOIL gain."""
    total_rows = sum(b.rows for b in bins)
    total_hits = sum(b.hits for b in bins)
    rows_below = hits_below = 0
    for lower, upper in pairwise(bins):
        rows_below = rows_below + lower.rows
        hits_below = hits_below + lower.hits
        threshold = _choose_round_threshold(lower.high, upper.low)
        margin = (upper.low - lower.high) / (bins[-1].high - bins[0].low)
        for above, rows, hits in (
            (False, rows_below, hits_below),
            (True, total_rows - rows_below, total_hits - hits_below),
        ):
            if hits * total_rows > total_hits * rows:
                gain = hits * math.log2(hits * total_rows / (total_hits * rows))
                yield _Split(
                    Condition(lower.feature, above, threshold),
                    gain,
                    margin,
                    hits == rows,
                )


def _choose_round_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of [low, high]."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )


def _prune_rule(grown_rule: Rule, examples: DataFrame) -> tuple[Rule, Row]:
    """Return the shortest rule prefix with the lowest pruning-set error, and its coverage."""
    prefixes = [
        Rule(grown_rule.conditions[: n + 1]) for n in range(len(grown_rule.conditions))
    ]
    is_positive = col("_positive")
    in_pruning_set = col("_pruning")

    def count_coverage(is_covered: Column) -> Column:
        return struct(
            count_if(is_covered).alias("rows"),
            count_if(is_covered & is_positive).alias("hits"),
            count_if(is_covered & in_pruning_set).alias("pruning_rows"),
            count_if(is_covered & in_pruning_set & is_positive).alias("pruning_hits"),
        )

    stats = examples.agg(
        array(*(count_coverage(rule.covers()) for rule in prefixes))
    ).first()[0]
    return max(
        zip(prefixes, stats),
        key=lambda pair: 2 * pair[1].pruning_hits - pair[1].pruning_rows,
    )
