"""Gradient-boosted trees for a small labelled sample, emitted as a SQL expression.

Uses Newton boosting on the logistic loss (Friedman, 2001; Chen and Guestrin, 2016). Features must
be small non-negative integers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEARNING_RATE = 0.4
L2_REGULARIZATION = 1.0
MIN_SPLIT_GAIN = 0.5


@dataclass(frozen=True)
class Tree:
    """A leaf `value`, or a split on `features[feature] <= bound` with left and right subtrees."""

    value: float = 0.0
    feature: int = 0
    bound: int = 0
    branches: tuple[Tree, ...] = ()

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        if not self.branches:
            return np.full(len(features), self.value)
        branch_predictions = (branch.predict(features) for branch in self.branches)
        return np.where(features[:, self.feature] <= self.bound, *branch_predictions)

    def sql(self, features: str) -> str:
        """Return a SQL expression that evaluates this tree on an array of features."""
        if not self.branches:
            return f"{self.value!r}D"
        branch_exprs = ", ".join(branch.sql(features) for branch in self.branches)
        return f"IF({features}[{self.feature}] <= {self.bound}, {branch_exprs})"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(margins / 2))


def fit_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> list[Tree]:
    """Fit trees whose summed predictions are the log-odds of label 1."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(_grow_tree(features, labels - probs, probs * (1 - probs), depth))
        margins += trees[-1].predict(features)
    return trees


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_score = residual_sum**2 / (hessian_sum + L2_REGULARIZATION) + MIN_SPLIT_GAIN
    best_split = None
    for feature, column in enumerate(features.T if depth and len(features) else ()):
        left_residual, left_hessian = (
            np.bincount(column, weights).cumsum() for weights in (residuals, hessians)
        )
        scores = left_residual**2 / (left_hessian + L2_REGULARIZATION) + (
            residual_sum - left_residual
        ) ** 2 / (hessian_sum - left_hessian + L2_REGULARIZATION)
        if scores.max() > best_score:
            best_score = scores.max()
            best_split = (feature, int(scores.argmax()))
    if best_split is None:
        return Tree(
            float(LEARNING_RATE * residual_sum / (hessian_sum + L2_REGULARIZATION))
        )
    feature, threshold = best_split
    left_mask = features[:, feature] <= threshold
    branches = tuple(
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
        for mask in (left_mask, ~left_mask)
    )
    return Tree(feature=feature, bound=threshold, branches=branches)


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    identity_coefs = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefs)
        gradient = inputs.T @ (labels - probs) - L2_REGULARIZATION * (
            coefs - identity_coefs
        )
        hessian = (
            inputs.T * probs * (1 - probs)
        ) @ inputs + L2_REGULARIZATION * np.eye(2)
        coefs += np.linalg.solve(hessian, gradient)
    return float(coefs[0]), float(coefs[1])


def threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that reaches `precision`, or 1 if none does."""
    for threshold in [0.5, *np.unique(probs[probs > 0.5])]:
        selected_labels = labels[probs >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return 1.0
