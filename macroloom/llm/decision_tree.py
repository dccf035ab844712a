"""A binary decision tree classifier for small labelled datasets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A tree node: either a leaf that predicts ``verdict``, or a split on ``feature <= threshold``."""

    verdict: bool
    feature: int = -1
    threshold: float = 0.0
    low: DecisionTree | None = None
    high: DecisionTree | None = None

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        max_depth: int,
        min_samples_leaf: int,
    ) -> DecisionTree:
        """Fit a tree greedily by Gini impurity. Tied splits use the earlier feature, and tied leaves predict true."""
        leaf = cls(bool(2 * labels.sum() >= len(labels)))
        if max_depth == 0 or labels.all() or not labels.any():
            return leaf
        splits = [
            (*_find_best_split(column, labels, min_samples_leaf), feature)
            for feature, column in enumerate(features.T)
        ]
        impurity, threshold, feature = min(splits, key=lambda split: split[0])
        if impurity == np.inf:
            return leaf
        low_mask = features[:, feature] <= threshold
        low, high = (
            cls.fit(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
            for mask in (low_mask, ~low_mask)
        )
        return low if low == high else cls(leaf.verdict, feature, threshold, low, high)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the label for each row."""
        predictions = np.full(len(features), self.verdict)
        if self.low and self.high:
            low_mask = features[:, self.feature] <= self.threshold
            predictions[low_mask], predictions[~low_mask] = self.low.predict(
                features[low_mask]
            ), self.high.predict(features[~low_mask])
        return predictions


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    """Return the impurity and threshold of the best split on a single feature."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    positives_below = np.cumsum(labels[order])[:-1]
    n_below = np.arange(1, len(values))
    n_above = len(values) - n_below
    positives_above = labels.sum() - positives_below
    impurity = positives_below * (1 - positives_below / n_below) + positives_above * (
        1 - positives_above / n_above
    )
    impurity[
        (values[:-1] == values[1:]) | (np.minimum(n_below, n_above) < min_samples_leaf)
    ] = np.inf
    best_idx = impurity.argmin()
    return float(impurity[best_idx]), float(values[best_idx] + values[best_idx + 1]) / 2
