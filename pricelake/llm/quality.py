"""An interpretable quality classifier based on RuleFit (Friedman and Popescu, 2008).

Shallow boosted trees are trained on text statistics, and the path to each node becomes a rule: a
conjunction of thresholds. A lasso logistic regression selects and weights a sparse subset of rules.
These are compiled into one Spark expression, so scoring is a projection with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, exp, lit, when, xxhash64

from pricelake.llm.logistic import fit_logistic, sigmoid
from pricelake.llm.text_statistics import STATISTIC_NAMES, text_statistics

_BINS = 64
_MIN_SAMPLES_LEAF = 3
_LEARNING_RATE = 0.3
_SUBSAMPLING_RATE = 0.7
_FEATURES_PER_SPLIT = 8


class Condition(NamedTuple):
    """A threshold predicate on one statistic: ``>`` if ``above``, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a struct column or a mapping of names to arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Model the log odds of good quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """Return the probability of good quality as an expression over a struct of statistics."""
        terms = [lit(self.intercept)] + [
            when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        # Sum pairwise to keep the expression tree shallow, however many rules there are.
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + exp(-terms[0]))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 20,
    max_depth: int = 3,
    lasso: float = 5e-4,
) -> RuleEnsemble:
    """Train a model to predict ``labels.quality`` (0 or 1) from ``text``, joined on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by hash, which bounds the data that is
    broadcast and collected. Null ids and labels are ignored, and multiple labels for a document are
    averaged. If all labels agree, every text gets that score; with no labels, every text scores 1.
    """
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", text_statistics().alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    targets = examples["label"].to_numpy()
    if targets.all() or not targets.any():
        return RuleEnsemble(np.inf if targets.all() else -np.inf, {})

    statistics = {name: examples[name].to_numpy() for name in STATISTIC_NAMES}
    # Deduplicate rules that match the same examples, keeping the shortest.
    by_length = sorted(
        _generate_boosted_rules(statistics, targets, n_trees, max_depth),
        key=len,
        reverse=True,
    )
    rules = list(
        {
            _evaluate_rule(rule, statistics).tobytes(): rule for rule in by_length
        }.values()
    )
    rule_matrix = np.array(
        [_evaluate_rule(rule, statistics) for rule in rules], np.float32
    )
    rule_matrix = rule_matrix.reshape(len(rules), len(targets))
    weights, intercept = fit_logistic(
        lambda coefs: coefs.astype(np.float32) @ rule_matrix,
        lambda residuals: rule_matrix @ residuals.astype(np.float32),
        targets,
        lasso=lasso,
    )
    return RuleEnsemble(intercept, {r: w for r, w in zip(rules, weights.tolist()) if w})


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Add ``statistics``, ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    The score depends only on ``text``. Null and empty texts are scored with all statistics at 0.
    """
    return (
        docs.withColumn("statistics", text_statistics())
        .withColumn("score", model.score(col("statistics")))
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
    )


def _evaluate_rule(rule: Rule, statistics):
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return quantiles plus evenly spaced values, so splits can also fall between clusters."""
    fractions = np.linspace(0, 1, _BINS)
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _generate_boosted_rules(
    statistics: dict[str, np.ndarray], targets: np.ndarray, n_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Train gradient-boosted trees and yield the path to each node as a rule."""
    rng = np.random.RandomState(0)
    bin_edges = {
        name: _candidate_thresholds(values) for name, values in statistics.items()
    }
    binned = {
        name: np.searchsorted(bin_edges[name], values)
        for name, values in statistics.items()
    }
    logits = np.full(len(targets), np.log(targets.mean() / (1 - targets.mean())))

    def find_best_split(
        name: str, rows: np.ndarray, residuals: np.ndarray
    ) -> tuple[float, str, float]:
        n_left = np.cumsum(np.bincount(binned[name][rows]))
        left_sums = np.cumsum(
            np.bincount(binned[name][rows], residuals[rows] - residuals[rows].mean())
        )
        n_right = len(rows) - n_left
        gain = (
            left_sums**2
            / np.maximum(n_left * n_right, 1)
            * (np.minimum(n_left, n_right) >= _MIN_SAMPLES_LEAF)
        )
        best_bins = np.flatnonzero(gain == gain.max())
        return (
            gain.max(),
            name,
            float(bin_edges[name].take(best_bins[len(best_bins) // 2], mode="clip")),
        )

    def grow_tree(
        path: Rule, node_mask: np.ndarray, sample_mask: np.ndarray, probs: np.ndarray
    ):
        rows = np.flatnonzero(node_mask & sample_mask)
        residuals = targets - probs
        gain = 0.0
        if len(path) < max_depth and len(rows):
            feature_subset = rng.permutation(STATISTIC_NAMES)[
                :_FEATURES_PER_SPLIT
            ].tolist()
            gain, name, threshold = max(
                find_best_split(name, rows, residuals) for name in feature_subset
            )
        if gain < 1e-12:
            hessian = 1 + (probs * (1 - probs))[rows].sum()
            logits[node_mask] += _LEARNING_RATE * residuals[rows].sum() / hessian
            return
        for above in (False, True):
            condition = Condition(name, above, threshold)
            yield (*path, condition)
            yield from grow_tree(
                (*path, condition),
                node_mask & condition.holds(statistics),
                sample_mask,
                probs,
            )

    for _ in range(n_trees):
        sample_mask = rng.random_sample(len(targets)) < _SUBSAMPLING_RATE
        yield from grow_tree(
            (), np.ones(len(targets), bool), sample_mask, sigmoid(logits)
        )
