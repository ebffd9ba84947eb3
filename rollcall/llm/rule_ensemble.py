"""Sparse rule ensembles (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow boosted trees are trained on a sample. The path to each node becomes a candidate rule, and lasso logistic
regression selects and weights a few of them. The resulting model is interpretable and compiles to a column expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_JITTERED_ROWS = 4_000
_LEARNING_RATE = 0.3
_MAX_NEWTON_STEPS = 25
_MAX_SWEEPS = 100
_TOLERANCE = 1e-3


class Condition(NamedTuple):
    """A split predicate: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    threshold: float
    above: bool

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping of arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model where a row's log-odds are `intercept` plus the weights of the rules it satisfies."""

    intercept: float
    weights: dict[Rule, float]

    @property
    def features(self) -> set[str]:
        return {condition.feature for rule in self.weights for condition in rule}

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a column expression over a struct of features."""
        terms = (
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        def format_rule(rule: Rule) -> str:
            return " and ".join(
                f"{cond.feature} {'>' if cond.above else '<='} {cond.threshold:.4g}"
                for cond in rule
            )

        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        return "\n".join(
            [
                f"{self.intercept:+.2f}",
                *(f"{w:+.2f} if {format_rule(rule)}" for rule, w in ranked),
            ]
        )


@dataclass(frozen=True)
class RuleLearner:
    """Trains `n_trees` of up to `depth` levels with at least `min_leaf` rows per leaf, then a lasso with `penalty`.

    Features are first jittered with multiplicative noise of scale `noise`. This favors rules with a wide margin over
    those that barely separate the sample and would not generalize to new rows.
    """

    n_trees: int = 30
    depth: int = 3
    min_leaf: int = 3
    penalty: float = 0.001
    noise: float = 0.05
    seed: int = 0

    def fit(self, features: dict[str, np.ndarray], labels: np.ndarray) -> RuleEnsemble:
        """Fit an ensemble to 0/1 labels. If either class is missing, it has only the smoothed prior and no rules."""
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(np.unique(labels)) < 2:
            return RuleEnsemble(prior, {})
        features, labels = self._blurred(features, labels)
        # Deduplicate rules that match the same rows, keeping the shortest.
        longest_first = sorted(
            self._boosted_rules(features, labels, prior), key=len, reverse=True
        )
        rules = list(
            {
                _evaluate_rule(rule, features).tobytes(): rule for rule in longest_first
            }.values()
        )
        if not rules:
            return RuleEnsemble(prior, {})
        intercept, weights = _fit_lasso_logistic(
            [_evaluate_rule(rule, features) for rule in rules], labels, self.penalty
        )
        return RuleEnsemble(
            intercept,
            {rule: weight for rule, weight in zip(rules, weights.tolist()) if weight},
        )

    def _blurred(
        self, features: dict[str, np.ndarray], labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Jitter features with log-normal noise, replicating small samples so each row gets a range of noise values."""
        rows = np.tile(np.arange(len(labels)), -(-_MIN_JITTERED_ROWS // len(labels)))
        factors = np.random.default_rng(self.seed).lognormal(
            0, self.noise, (len(features), len(rows))
        )
        return {
            name: values[rows] * jitter
            for (name, values), jitter in zip(features.items(), factors)
        }, labels[rows]

    def _boosted_rules(
        self, features: dict[str, np.ndarray], labels: np.ndarray, prior: float
    ) -> Iterator[Rule]:
        """Yield the decision paths of gradient-boosted trees, each trained on a random half of the features."""
        rng = np.random.default_rng(self.seed)
        log_odds = np.full(len(labels), prior)
        for _ in range(self.n_trees):
            sampled_names = rng.permutation(list(features))[
                : (len(features) + 1) // 2
            ].tolist()
            probs = _sigmoid(log_odds)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            nodes = [((), np.flatnonzero(rng.random(len(labels)) < 0.75))]
            for rule, rows in nodes:
                node_features = {name: features[name][rows] for name in sampled_names}
                if len(rule) < self.depth and (
                    split := self._best_split(node_features, residuals[rows])
                ):
                    branches = (Condition(*split, above) for above in (False, True))
                    nodes += [
                        ((*rule, branch), rows[branch.holds(node_features)])
                        for branch in branches
                    ]
                elif rule:
                    leaf_value = residuals[rows].sum() / (hessians[rows].sum() + 1)
                    log_odds += (
                        _LEARNING_RATE * leaf_value * _evaluate_rule(rule, features)
                    )
            yield from (rule for rule, _ in nodes[1:])

    def _best_split(
        self, features: dict[str, np.ndarray], residuals: np.ndarray
    ) -> tuple[str, float] | None:
        """Return the feature and midpoint threshold that most reduce residual variance, or None if no split helps."""
        n_left = np.arange(self.min_leaf, len(residuals) - self.min_leaf + 1)
        if not len(n_left):
            return None
        best_split, best_gain = None, 1e-12
        for name, values in features.items():
            order = np.argsort(values, kind="stable")
            below = values[order[n_left - 1]]
            above = values[order[n_left]]
            left_sums = np.cumsum(residuals[order] - residuals.mean())[n_left - 1]
            gains = (
                (below < above) * left_sums**2 / (n_left * (len(residuals) - n_left))
            )
            if gains[idx := gains.argmax()] > best_gain:
                best_split = (name, float(below[idx] + above[idx]) / 2)
                best_gain = gains[idx]
        return best_split


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_lasso_logistic(
    columns: Sequence[np.ndarray], labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize the mean log loss plus `penalty` times the weights' L1 norm.

    Uses damped Newton steps, each solved by coordinate descent, on deduplicated rows weighted by their frequency.
    """
    packed, counts = np.unique(
        np.packbits(np.column_stack([labels > 0, *columns]), axis=1),
        axis=0,
        return_counts=True,
    )
    unique_rows = np.unpackbits(packed, axis=1, count=len(columns) + 1).astype(float)
    y = unique_rows[:, 0]
    x = unique_rows[:, 1:]
    sample_weights = counts / counts.sum()

    def loss(coefs: np.ndarray) -> float:
        log_odds = coefs[0] + x @ coefs[1:]
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - y * log_odds)
            + penalty * np.abs(coefs[1:]).sum()
        )

    coefs = np.zeros(len(columns) + 1)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _sigmoid(coefs[0] + x @ coefs[1:])
        residuals = sample_weights * (y - probs)
        hessians = sample_weights * np.maximum(probs * (1 - probs), 1e-5)
        means = hessians @ x / hessians.sum()
        centered = x - means
        weights = _coordinate_descent(
            centered.T * hessians @ centered, residuals @ centered, coefs[1:], penalty
        )
        target = np.append(
            coefs[0] + residuals.sum() / hessians.sum() - means @ (weights - coefs[1:]),
            weights,
        )
        next_coefs = min(
            (target + (coefs - target) * damping for damping in (0, 0.5, 0.9)), key=loss
        )
        if loss(coefs) - loss(next_coefs) < 1e-7:
            break
        coefs = next_coefs
    return float(coefs[0]), coefs[1:]


def _coordinate_descent(
    hessian: np.ndarray, neg_grad: np.ndarray, initial: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize an L1-penalized quadratic, given its Hessian and negative gradient at the `initial` weights."""
    weights = initial.copy()
    neg_grad = neg_grad.copy()
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for j in np.flatnonzero((weights != 0) | (np.abs(neg_grad) > penalty)):
            rho = neg_grad[j] + hessian[j, j] * weights[j]
            weight = np.sign(rho) * max(abs(rho) - penalty, 0) / hessian[j, j]
            neg_grad -= hessian[j] * (weight - weights[j])
            weights[j] = weight
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights
