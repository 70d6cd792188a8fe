"""Sparse rule ensembles (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow gradient-boosted trees are fitted on a sample, the path to each node becomes a candidate
rule, and lasso logistic regression selects a sparse subset of the rules.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.binding import bind_once
from tallyhouse.llm.lasso import (
    SparseFeature,
    fit_lasso,
    logistic,
    prior_log_odds,
    probability,
)

Sample = Mapping[str, np.ndarray]

_LEARNING_RATE = 0.2
_MIN_LEAF_ROWS = 3


class Condition(NamedTuple):
    """A predicate on one feature: `> threshold` if `above` is true, otherwise `<= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Sample | Column) -> np.ndarray | Column:
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of log-odds as an intercept plus matching rule weights. `str()` lists the rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self, features: Column) -> Column:
        """Return the probability of label 1 for a feature struct, as a native Spark expression."""

        def compute_margin(values: Column) -> Column:
            terms = [
                F.when(_evaluate_rule(r, values), w).otherwise(0.0)
                for r, w in self.weights.items()
            ]
            term_array = F.array(*terms).cast("array<double>")
            return F.aggregate(
                term_array, F.lit(self.intercept), lambda total, term: total + term
            )

        return logistic(bind_once(features, compute_margin))

    def __str__(self) -> str:
        lines = [
            f"{w:+.2f} if {' and '.join(map(str, rule))}"
            for rule, w in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rules(
    sample: Sample,
    labels: np.ndarray,
    n_trees: int = 60,
    max_depth: int = 3,
    l1: float = 0.5,
) -> RuleEnsemble:
    """Fit a rule ensemble on feature columns and their 0/1 labels."""
    rules = sorted(
        set(_generate_candidate_rules(sample, labels, n_trees, max_depth)),
        key=lambda r: (len(r), r),
    )
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in rules:
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, sample)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())

    ones = np.ones(len(labels))
    matched_rows = [np.flatnonzero(_evaluate_rule(rule, sample)) for rule in rules]
    features = [SparseFeature(rows, ones[: len(rows)]) for rows in matched_rows]
    intercept, weights = fit_lasso(features, labels, l1)
    return RuleEnsemble(intercept, {r: w for r, w in zip(rules, weights.tolist()) if w})


def _evaluate_rule(rule: Rule, features: Sample | Column) -> np.ndarray | Column:
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _generate_candidate_rules(
    sample: Sample, labels: np.ndarray, n_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the path to each non-root node as a rule."""
    rng = np.random.default_rng(0)
    margin = np.full(len(labels), prior_log_odds(labels))
    for _ in range(n_trees):
        p = probability(margin)
        residuals, hessian = labels - p, p * (1 - p)
        nodes: list[tuple[Rule, np.ndarray]] = [((), rng.random(len(labels)) < 0.7)]
        while nodes:
            path, node_mask = nodes.pop()
            feature_subset = rng.permutation(sorted(sample))[
                : (len(sample) + 1) // 2
            ].tolist()
            split = (
                _find_best_split(sample, feature_subset, residuals, node_mask)
                if len(path) < max_depth
                else None
            )
            if split:
                branches = (split, split._replace(above=False))
                nodes += [
                    ((*path, branch), node_mask & branch.holds(sample))
                    for branch in branches
                ]
                yield from (tuple(sorted((*path, branch))) for branch in branches)
            elif path:
                leaf_value = residuals[node_mask].sum() / (hessian[node_mask].sum() + 1)
                margin[_evaluate_rule(path, sample)] += _LEARNING_RATE * leaf_value


def _find_best_split(
    sample: Sample,
    feature_names: list[str],
    residuals: np.ndarray,
    node_mask: np.ndarray,
) -> Condition | None:
    """Find the split, midway between adjacent values, that most reduces a node's squared error."""
    residuals = residuals[node_mask]
    n_left = np.arange(_MIN_LEAF_ROWS, len(residuals) - _MIN_LEAF_ROWS + 1)
    best_gain, best_split = 1e-9, None
    for feature in feature_names if len(n_left) else []:
        values = sample[feature][node_mask]
        order = np.argsort(values, kind="stable")
        lower = values[order[n_left - 1]]
        upper = values[order[n_left]]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[n_left - 1]
        gains = (
            (lower < upper)
            * left_sums**2
            * len(residuals)
            / (n_left * (len(residuals) - n_left))
        )
        if gains[split_idx := gains.argmax()] > best_gain:
            best_gain = gains[split_idx]
            best_split = Condition(
                feature, True, float(lower[split_idx] + upper[split_idx]) / 2
            )
    return best_split
