"""Gradient-boosted trees for binary classification on a bounded matrix of binned features.

Trees are grown level by level from histograms, with the second-order gain and leaf values of Chen and Guestrin
(KDD 2016). All trees are grown to full depth, so a forest is stored as three arrays for vectorized inference.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64

_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """Tree ensemble, one row per tree. Node n routes to 2n + 2 if ``row[features[n]] > cuts[n]``, else to 2n + 1."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        *,
        trees: int,
        depth: int,
        learning_rate: float,
    ) -> Forest:
        """Fit a forest by minimizing the logistic loss on ``labels``. Values in ``rows`` must be below ``BINS``."""
        splits = np.zeros((trees, (1 << depth) - 1), np.int64)
        forest = cls(splits, splits.copy(), np.zeros((trees, 1 << depth)))
        bin_idx = np.arange(rows.shape[1]) * BINS + rows
        margins = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            forest.features, forest.cuts, forest.leaves
        ):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            nodes = np.zeros(len(rows), np.int64)
            for num_nodes in 1 << np.arange(depth):
                level = slice(num_nodes - 1, 2 * num_nodes - 1)
                features[level], thresholds[level] = _find_best_splits(
                    bin_idx, nodes, num_nodes, residuals, hessians
                )
                nodes = 2 * nodes + (
                    rows[np.arange(len(rows)), features[level][nodes]]
                    > thresholds[level][nodes]
                )
            resid_sum, hess_sum = (
                np.bincount(nodes, values, len(leaves))
                for values in (residuals, hessians)
            )
            leaves[:] = learning_rate * resid_sum / (hess_sum + _L2_PENALTY)
            margins += leaves[nodes]
        return forest

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for each row."""
        tree_idx = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(rows), len(tree_idx)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.cuts[tree_idx, nodes])
        return self.leaves[tree_idx, nodes - num_internal_nodes].sum(axis=1)


def _find_best_splits(
    bin_idx: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest gain for each node in a tree level."""
    num_cols = bin_idx.shape[1]
    hist_idx = (nodes[:, None] * (num_cols * BINS) + bin_idx).ravel()
    resid_sum, hess_sum = (
        np.bincount(hist_idx, np.repeat(values, num_cols), num_nodes * num_cols * BINS)
        .reshape(num_nodes, num_cols, BINS)
        .cumsum(2)
        for values in (residuals, hessians)
    )
    left_gain = resid_sum**2 / (hess_sum + _L2_PENALTY)
    right_gain = (resid_sum[..., -1:] - resid_sum) ** 2 / (
        hess_sum[..., -1:] - hess_sum + _L2_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).reshape(num_nodes, -1).argmax(axis=1), BINS
    )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])
