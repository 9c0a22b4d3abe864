"""Gradient-boosted oblivious trees for binary classification.

An oblivious tree uses the same split for every node at a given depth, so scoring a batch takes
only a few array comparisons. This lets a task score document nodes as it parses them, without
creating a DataFrame row per node.
"""

from dataclasses import dataclass

import numpy as np

from flightlake.llm.learning import sigmoid

N_BINS = 16
_ROWS_PER_TREE = 6000
_SHRINKAGE = 0.4
_L2_PENALTY = 3.0


def to_bins(features: np.ndarray) -> np.ndarray:
    """Quantize features in [0, 1] to the bin indices that trees split on."""
    return np.rint(features * (N_BINS - 1)).astype(np.uint8)


@dataclass(frozen=True)
class Tree:
    splits: list[tuple[int, int]]  # (feature, threshold); bins <= threshold go left
    values: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        leaf_ids = np.zeros(bins.shape[1], np.uint16)
        for feature, threshold in self.splits:
            leaf_ids = 2 * leaf_ids + (bins[feature] > threshold)
        return self.values[leaf_ids]


def predict_log_odds(trees: list[Tree], bins: np.ndarray) -> np.ndarray:
    """Return the log-odds of each sample. ``bins`` has shape ``(n_features, n_samples)``."""
    return sum(tree.predict(bins) for tree in trees)


def fit_trees(
    bins: np.ndarray, labels: np.ndarray, n_trees: int, depth: int = 8
) -> list[Tree]:
    """Fit the ensemble by Newton boosting on the logistic loss.

    Splits are chosen on a residual-based importance sample with inverse probability weighting.
    Leaf values are computed from all samples.
    """
    rng = np.random.default_rng(0)
    scores = np.zeros(len(labels))
    trees = []
    for _ in range(n_trees):
        predicted = sigmoid(scores)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        importance = np.abs(residuals) + np.abs(residuals).mean() + 1e-12
        sample_probs = np.minimum(_ROWS_PER_TREE * importance / importance.sum(), 1)
        sampled = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        weighted = (
            values[sampled] / sample_probs[sampled] for values in (residuals, hessians)
        )
        splits = _choose_splits(bins[:, sampled], *weighted, depth)

        leaf_ids = Tree(splits, np.arange(2**depth)).predict(bins)
        leaf_values = np.bincount(leaf_ids, residuals, 2**depth)
        leaf_values /= np.bincount(leaf_ids, hessians, 2**depth) + _L2_PENALTY
        trees.append(Tree(splits, _SHRINKAGE * leaf_values))
        scores += _SHRINKAGE * leaf_values[leaf_ids]
    return trees


def _choose_splits(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    n_features, splits = len(bins), []
    bin_ids = bins + N_BINS * np.arange(n_features)[:, None]
    tiled = [np.tile(values, n_features) for values in (residuals, hessians)]
    leaf_ids = np.zeros(bins.shape[1], np.intp)
    for level in range(depth):
        shape = (2**level, n_features, N_BINS)
        keys = (bin_ids + leaf_ids * n_features * N_BINS).ravel()
        g, h = (
            np.bincount(keys, w, np.prod(shape)).reshape(shape).cumsum(axis=2)
            for w in tiled
        )
        gain = g**2 / (h + _L2_PENALTY) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + _L2_PENALTY
        )
        feature, threshold = divmod(int(gain.sum(axis=0).argmax()), N_BINS)
        splits.append((feature, threshold))
        leaf_ids = 2 * leaf_ids + (bins[feature] > threshold)
    return splits
