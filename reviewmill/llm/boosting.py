"""Gradient-boosted trees for binary classification, with isotonic calibration, fitted on a bounded sample."""

from typing import NamedTuple

import numpy as np

NUM_TREES = 60
TREE_DEPTH = 3
LEARNING_RATE = 0.15
NUM_BINS = 64
# Added to a leaf's Hessian sum, which shrinks the values of leaves with few samples.
L2_REGULARIZATION = 3.0
# A split must improve the log-likelihood by about half of this.
MIN_GAIN = 3.0


class BoostedTrees(NamedTuple):
    """An ensemble of complete binary trees. Node n routes to 2n + 1 if the feature exceeds the threshold, else to 2n."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        margins = np.full(len(samples), self.bias)
        sample_idx = np.arange(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node_ids = np.ones(len(samples), np.int64)
            for _ in range(TREE_DEPTH):
                node_ids = 2 * node_ids + (
                    samples[sample_idx, features[node_ids]] > thresholds[node_ids]
                )
            margins += leaves[node_ids - 2**TREE_DEPTH]
        return margins


class CalibratedTrees(NamedTuple):
    """Boosted trees with a monotonic calibration curve through (``margins``, ``rates``) that maps margins to probabilities."""

    trees: BoostedTrees
    margins: np.ndarray
    rates: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each sample."""
        return np.interp(self.trees.margins(samples), self.margins, self.rates)


def fit_calibrated(
    samples: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> CalibratedTrees:
    """Fit trees on all samples and calibrate them on out-of-fold margins."""
    oof_margins = np.zeros(len(samples))
    for fold in np.unique(folds):
        held_out = folds == fold
        oof_margins[held_out] = fit_trees(
            samples[~held_out], labels[~held_out]
        ).margins(samples[held_out])
    return CalibratedTrees(
        fit_trees(samples, labels), *fit_isotonic(oof_margins, labels)
    )


def fit_trees(samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, growing them level-wise from feature histograms."""
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    shape = (NUM_TREES, 2**TREE_DEPTH)
    model = BoostedTrees(
        bias, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
    )

    margins = np.full(len(samples), bias)
    sample_idx = np.arange(len(samples))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probabilities = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        node_ids = np.ones(len(samples), np.int64)
        for width in 2 ** np.arange(TREE_DEPTH):
            gains = _compute_split_gains(
                bins, node_ids - width, width, residuals, hessians
            )
            split_feature, split_bin = np.divmod(gains.argmax(axis=1), NUM_BINS)
            features[width : 2 * width] = split_feature
            thresholds[width : 2 * width] = np.where(
                gains.max(axis=1) >= MIN_GAIN,
                bin_edges[split_feature, split_bin],
                np.inf,
            )
            node_ids = 2 * node_ids + (
                samples[sample_idx, features[node_ids]] > thresholds[node_ids]
            )
        residual_sum, hessian_sum = (
            np.bincount(node_ids - 2**TREE_DEPTH, values, 2**TREE_DEPTH)
            for values in (residuals, hessians)
        )
        leaves[:] = LEARNING_RATE * residual_sum / (hessian_sum + L2_REGULARIZATION)
        margins += leaves[node_ids - 2**TREE_DEPTH]
    return model


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of labels on margins by pooling adjacent violators, and return its breakpoints."""
    unique_margins, inverse_idx, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, count in zip(
        unique_margins, np.bincount(inverse_idx, labels), counts
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, high, positives, count))
    breakpoints = {
        margin: positives / count
        for low, high, positives, count in pools
        for margin in (low, high)
    }
    breakpoints = breakpoints or {0.0: 0.0}
    return np.array(list(breakpoints)), np.array(list(breakpoints.values()))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of ``NUM_BINS`` bins, halfway between observed values. Unused bins end at infinity."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) >= NUM_BINS:
        # Place half the edges at quantiles and spread the rest over the distinct values to cover a sparse feature's tail.
        quantile_idx = np.searchsorted(
            values,
            np.quantile(column, np.linspace(0, 1, NUM_BINS // 2, endpoint=False)),
        )
        uniform_idx = np.linspace(0, len(midpoints) - 1, NUM_BINS // 2 - 1).astype(
            np.int64
        )
        midpoints = midpoints[
            np.union1d(quantile_idx.clip(max=len(midpoints) - 1), uniform_idx)
        ]
    return np.append(midpoints, np.full(NUM_BINS - len(midpoints), np.inf))


def _compute_split_gains(
    bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Compute, for each node, the gain from splitting after each bin of each feature."""

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, values, num_nodes * NUM_BINS).reshape(num_nodes, NUM_BINS)
            for idx in node_ids * NUM_BINS + bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + L2_REGULARIZATION)

    left_residual = build_cumulative_histograms(residuals)
    left_hessian = build_cumulative_histograms(hessians)
    total_residual = left_residual[..., -1:]
    total_hessian = left_hessian[..., -1:]
    split_scores = score_leaf(left_residual, left_hessian) + score_leaf(
        total_residual - left_residual, total_hessian - left_hessian
    )
    return (split_scores - score_leaf(total_residual, total_hessian)).reshape(
        num_nodes, -1
    )
