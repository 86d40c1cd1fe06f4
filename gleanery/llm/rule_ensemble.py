"""Sparse rule ensemble (RuleFit; Friedman and Popescu, 2008), trained on a bounded sample and scored in Spark.

Candidate rules are the decision paths to every node of shallow gradient-boosted trees. L1-regularised logistic
regression weights the rules and drops most of them, leaving a short, interpretable list that compiles to a column
expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.sources.tables import create_lookup_table
from gleanery.sources.warehouse import Warehouse

TREES, MAX_DEPTH, LEARNING_RATE = 60, 3, 0.1
# Each tree samples half of the features and half of the rows, capped at TREE_ROWS rows.
TREE_ROWS, LEAF_ROWS = 4000, 3
# Candidate L1 penalties for cross-validation, in descending order.
PENALTIES = np.geomspace(0.03, 0.0003, 9)
FOLDS = 3

_MODEL_SCHEMA = """
    names array<string>, intercept double,
    rules array<array<struct<place: int, is_above: boolean, threshold: double>>>, weights array<double>"""


class Condition(NamedTuple):
    """A split on the feature at index ``place``: ``> threshold`` if ``is_above``, otherwise ``<= threshold``."""

    place: int
    is_above: bool
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        return value > self.threshold if self.is_above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds are the ``intercept`` plus the ``weights`` of all matching rules."""

    names: tuple[str, ...]
    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        names: Sequence[str],
        seed: int = 0,
    ) -> RuleEnsemble:
        """Fit on a feature matrix and 0/1 labels. Return an intercept-only model unless both classes are present."""
        if len(np.unique(labels)) < 2:
            return cls(tuple(names), _log_odds(labels), {})
        rng = np.random.default_rng(seed)
        folds = rng.permutation(len(labels)) % FOLDS
        losses = np.zeros(len(PENALTIES))
        for fold in range(FOLDS):
            is_train = folds != fold
            matches = _evaluate_rules(
                _generate_candidate_rules(features[is_train], labels[is_train], rng),
                features,
            )
            path = lasso_path(matches[:, is_train], labels[is_train], PENALTIES)
            losses += _log_loss(path @ matches[:, ~is_train], labels[~is_train])
        rules = _generate_candidate_rules(features, labels, rng)
        weights = lasso_path(
            _evaluate_rules(rules, features), labels, PENALTIES[: np.argmin(losses) + 1]
        )[-1].tolist()
        return cls(
            tuple(names),
            weights[0],
            {rule: weight for rule, weight in zip(rules, weights) if rule and weight},
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> RuleEnsemble:
        names, intercept, serialized_rules, weights = warehouse.read(name).first()
        rules = [tuple(map(Condition._make, rule)) for rule in serialized_rules]
        return cls(tuple(names), intercept, dict(zip(rules, weights)))

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Save the model as a single-row table so that new text can be scored consistently without labels."""
        rules = [[condition._asdict() for condition in rule] for rule in self.weights]
        row = self.names, self.intercept, rules, list(self.weights.values())
        warehouse.write(
            name, create_lookup_table(warehouse.spark, [row], _MODEL_SCHEMA)
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for a struct of features, using only built-ins that support codegen."""
        terms = [
            F.when(self._holds(rule, features), weight).otherwise(0)
            for rule, weight in self.weights.items()
        ]
        # Sum in chunks to keep the expression tree shallow when there are many rules.
        partial_sums = [
            reduce(add, terms[start : start + 16]) for start in range(0, len(terms), 16)
        ]
        return 1 / (1 + F.exp(-reduce(add, partial_sums, F.lit(self.intercept))))

    def reasons(self, features: Column) -> Column:
        """Return the matching ``(rule, weight)`` pairs, ordered by descending absolute weight.

        The weights and the intercept sum to the log-odds.
        """
        contributions = [
            F.when(
                self._holds(rule, features),
                F.struct(F.lit(self._wording(rule)), F.lit(weight)),
            )
            for rule, weight in self._ranked()
        ]
        return F.array_compact(
            F.array(*contributions).cast("array<struct<rule: string, weight: double>>")
        )

    def describe(self) -> list[str]:
        """Return one line per rule, ordered by descending absolute weight."""
        return [
            f"{weight:+.3f} if {self._wording(rule)}" for rule, weight in self._ranked()
        ]

    def _ranked(self) -> list[tuple[Rule, float]]:
        return sorted(self.weights.items(), key=lambda item: -abs(item[1]))

    def _holds(self, rule: Rule, features: Column) -> Column:
        return reduce(
            and_,
            [
                condition.holds(features[self.names[condition.place]])
                for condition in rule
            ],
        )

    def _wording(self, rule: Rule) -> str:
        return " and ".join(
            f"{self.names[index]} {'>' if is_above else '<='} {threshold:.4g}"
            for index, is_above, threshold in rule
        )


def lasso_path(
    matches: np.ndarray, labels: np.ndarray, penalties: Sequence[float]
) -> np.ndarray:
    """Return, for each penalty, the weights that minimise the L1-regularised mean logistic loss.

    ``matches`` has shape (rules, rows). Its first rule is the intercept, which always matches and is not penalised.
    Each fit is warm-started from the previous one and takes Newton steps on an active set: the nonzero weights plus
    the few that most violate the KKT conditions.
    """
    weights = np.zeros(len(matches))
    path = []
    design = matches.astype(np.float32)
    weights[0] = _log_odds(labels)
    for penalty in penalties:
        l1_penalties = np.append(0, np.full(len(matches) - 1, penalty))
        for _ in range(100):
            probs = _sigmoid(weights[weights != 0] @ matches[weights != 0])
            gradient = design @ (probs - labels).astype(np.float32) / len(labels)
            violations = np.where(
                weights != 0,
                np.abs(gradient + l1_penalties * np.sign(weights)),
                np.abs(gradient) - l1_penalties,
            )
            if violations.max() < 0.01 * penalty:
                break
            active = np.union1d(np.flatnonzero(weights), np.argsort(-violations)[:10])
            weights[active] = _newton_step(
                matches[active].astype(np.float64),
                labels,
                weights[active],
                l1_penalties[active],
            )
        path.append(weights.copy())
    return np.array(path)


def _newton_step(
    design: np.ndarray,
    labels: np.ndarray,
    initial_weights: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    """Run coordinate descent on the quadratic approximation at ``initial_weights``.

    A backtracking line search then halves the step until the true objective no longer increases.
    """
    probs = _sigmoid(initial_weights @ design)
    weights = initial_weights.copy()
    hessian = (design * (probs * (1 - probs))) @ design.T / len(labels) + 1e-9 * np.eye(
        len(initial_weights)
    )
    gradient = design @ (probs - labels) / len(labels)
    for _ in range(30):
        for i, (penalty, curvature) in enumerate(
            zip(l1_penalties.tolist(), hessian.diagonal().tolist())
        ):
            rho = weights[i] * curvature - gradient[i]
            new_weight = (rho - min(max(rho, -penalty), penalty)) / curvature
            if new_weight != weights[i]:
                gradient += hessian[i] * (new_weight - weights[i])
                weights[i] = new_weight

    def objective(candidate: np.ndarray) -> float:
        return _log_loss(candidate @ design, labels) / len(
            labels
        ) + l1_penalties @ np.abs(candidate)

    max_objective = objective(initial_weights) + 1e-12
    while objective(weights) > max_objective:
        weights = (weights + initial_weights) / 2
    return weights


def _generate_candidate_rules(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> list[Rule]:
    """Return the empty rule followed by the decision paths of gradient-boosted trees.

    Rules that match the same rows are deduplicated, keeping the shortest.
    """
    rules = [()]
    log_odds = np.full(len(labels), _log_odds(labels))
    for tree_index in range(TREES):
        row_indices = rng.permutation(len(labels))[
            : min(TREE_ROWS, -(-len(labels) // 2))
        ]
        feature_indices = rng.permutation(features.shape[1])[
            : -(-features.shape[1] // 2)
        ]
        residuals = labels - _sigmoid(log_odds)
        for rule, leaf_value in _tree_paths(
            (),
            features[row_indices],
            residuals[row_indices],
            feature_indices,
            1 + tree_index % MAX_DEPTH,
        ):
            rules.append(rule)
            # The second derivative of the logistic loss is at most 1/4, so this step never overshoots.
            log_odds += (
                LEARNING_RATE * 4 * leaf_value * _evaluate_rules([rule], features)[0]
            )
    rules.sort(key=len, reverse=True)
    rules_by_mask = {
        np.packbits(mask).tobytes(): rule
        for rule, mask in zip(rules, _evaluate_rules(rules, features))
    }
    return sorted(rules_by_mask.values(), key=len)


def _tree_paths(
    path: Rule,
    features: np.ndarray,
    residuals: np.ndarray,
    feature_indices: np.ndarray,
    max_depth: int,
) -> Iterator[tuple[Rule, float]]:
    """Fit a least-squares regression tree and yield ``(rule, value)`` for each node.

    The value is the mean residual for a leaf and 0 for an internal node.
    """
    order = (
        np.argsort(features[:, feature_indices], axis=0)
        if len(path) < max_depth
        else np.empty((0, len(feature_indices)), int)
    )
    sorted_values = np.take_along_axis(features[:, feature_indices], order, axis=0)
    left_sizes = np.arange(1, len(order))[:, None]
    gains = np.cumsum(residuals[order] - residuals.mean(), axis=0)[:-1] ** 2 / (
        left_sizes * left_sizes[::-1]
    )
    gains *= (sorted_values[:-1] < sorted_values[1:]) & (
        np.minimum(left_sizes, left_sizes[::-1]) >= LEAF_ROWS
    )
    if gains.max(initial=0) < 1e-12:
        yield path, residuals.mean()
        return
    yield path, 0.0
    split, column = np.unravel_index(gains.argmax(), gains.shape)
    for is_above in (False, True):
        condition = Condition(
            int(feature_indices[column]),
            is_above,
            float(sorted_values[split : split + 2, column].mean()),
        )
        mask = condition.holds(features[:, condition.place])
        yield from _tree_paths(
            (*path, condition),
            features[mask],
            residuals[mask],
            feature_indices,
            max_depth,
        )


def _evaluate_rules(rules: Sequence[Rule], features: np.ndarray) -> np.ndarray:
    all_true = np.ones(len(features), bool)
    return np.array(
        [
            reduce(
                and_,
                [condition.holds(features[:, condition.place]) for condition in rule],
                all_true,
            )
            for rule in rules
        ]
    )


def _log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _log_loss(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return (np.logaddexp(0, log_odds) - labels * log_odds).sum(axis=-1)
