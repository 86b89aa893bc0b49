"""Gradient-boosted trees for binary classification, fitted on a bounded sample and applied as a SQL expression."""

from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows with `feature` <= `cut` to `low`. Each child is another split or a leaf value."""

    feature: int
    cut: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to a margin, which `slope` and `intercept` map to calibrated log odds."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        max_depth: int = 5,
        learning_rate: float = 0.4,
    ) -> Self:
        """Fit by Newton boosting on the logistic loss (Friedman, 2001). Features must be small non-negative integers."""
        margins, trees = np.zeros(len(labels)), []
        for _ in range(num_trees):
            probs = _sigmoid(margins)
            trees.append(
                _grow_tree(
                    features,
                    learning_rate * (labels - probs),
                    probs * (1 - probs),
                    max_depth,
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> Self:
        """Return a copy calibrated with Platt scaling. The input rows must be held out from training."""
        design_matrix = np.column_stack([self._margins(features), np.ones(len(labels))])
        targets = np.where(
            labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )
        coefficients = np.zeros(2)
        for _ in range(30):
            probs = _sigmoid(design_matrix @ coefficients)
            hessian = design_matrix.T * (
                probs * (1 - probs)
            ) @ design_matrix + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(
                hessian, design_matrix.T @ (targets - probs)
            )
        return type(self)(self.trees, *coefficients.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self._margins(features) + self.intercept)

    def sql(self, features_col: str) -> str:
        """Return the SQL equivalent of `probabilities` for the feature array named by `features_col`."""
        tree_exprs = ", ".join(_tree_sql(tree, features_col) for tree in self.trees)
        margin = f"aggregate(array({tree_exprs}), 0D, (margin, leaf) -> margin + leaf)"
        return f"1 / (1 + exp(-({self.slope!r}D * {margin} + {self.intercept!r}D)))"

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )


def find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, beta: float
) -> float:
    """Return the threshold with the highest F-beta score. If several tie, return the middle one."""
    thresholds = np.linspace(0.05, 0.95, 19)
    predictions = probabilities >= thresholds[:, None]
    scores = (predictions & labels).sum(axis=1) / np.maximum(
        beta**2 * labels.sum() + predictions.sum(axis=1), 1
    )
    best_thresholds = thresholds[scores == scores.max()]
    return float(best_thresholds[len(best_thresholds) // 2])


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
) -> Split | float:
    leaf_value = float(residuals.sum() / (hessians.sum() + 1))
    if not max_depth or not len(features):
        return leaf_value
    num_features = features.shape[1]
    num_bins = features.max() + 1
    bins = (features + np.arange(num_features) * num_bins).ravel()
    low_residuals, low_hessians = (
        np.bincount(bins, np.repeat(weights, num_features), num_features * num_bins)
        .reshape(num_features, num_bins)
        .cumsum(axis=1)
        for weights in (residuals, hessians)
    )
    gains = low_residuals**2 / (low_hessians + 1) + (
        residuals.sum() - low_residuals
    ) ** 2 / (hessians.sum() - low_hessians + 1)
    if gains.max() < leaf_value * residuals.sum() + 0.05:
        return leaf_value
    feature, threshold = map(int, np.unravel_index(gains.argmax(), gains.shape))
    low_mask = features[:, feature] <= threshold
    return Split(
        feature,
        threshold,
        *(
            _grow_tree(features[mask], residuals[mask], hessians[mask], max_depth - 1)
            for mask in (low_mask, ~low_mask)
        ),
    )


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    low = _predict_tree(tree.low, features)
    high = _predict_tree(tree.high, features)
    return np.where(features[:, tree.feature] <= tree.cut, low, high)


def _tree_sql(tree: Split | float, features_col: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low = _tree_sql(tree.low, features_col)
    high = _tree_sql(tree.high, features_col)
    return f"if({features_col}[{tree.feature}] <= {tree.cut}, {low}, {high})"


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
