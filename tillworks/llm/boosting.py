"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from tillworks.llm.arrays import sigmoid


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row. The children of node ``n`` are ``2n+1`` and ``2n+2``.

    A sample goes to the right child when its value for the node's feature exceeds the threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of label 1, vectorized over samples and trees."""
        num_trees, num_splits = self.features.shape
        tree_idx = np.arange(num_trees)
        sample_idx = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_splits.bit_length()):
            go_right = (
                samples[sample_idx, self.features[tree_idx, nodes]]
                > self.thresholds[tree_idx, nodes]
            )
            nodes = 2 * nodes + 1 + go_right
        return sigmoid(
            self.prior + self.leaves[tree_idx, nodes - num_splits].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``shrinkage`` is the L2 penalty on leaf values."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    shrinkage: float = 2.0
    min_leaf_cases: int = 5

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Minimize log loss with Newton steps. With no samples, the model always predicts 0.5."""
        quantiles = np.arange(1, self.bins) / self.bins
        bin_edges = np.full((samples.shape[1], self.bins), np.inf)
        if len(samples):
            bin_edges[:, :-1] = np.quantile(samples, quantiles, axis=0).T
        binned = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T, strict=True)]
        )

        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        logits = np.full(len(labels), prior)
        fitted_trees = []
        for _ in range(self.trees):
            probs = sigmoid(logits)
            features, split_bins, leaf_values, leaf_idx = self._grow(
                binned, labels - probs, probs
            )
            logits += leaf_values[leaf_idx]
            fitted_trees.append(
                (features, bin_edges[features, split_bins], leaf_values)
            )
        return Forest(prior, *map(np.array, zip(*fitted_trees, strict=True)))

    def _grow(
        self, binned: np.ndarray, residuals: np.ndarray, probs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow a tree level-wise; return features, split bins, leaf values and each sample's leaf."""
        hessians = probs * (1 - probs)
        sample_idx = np.arange(len(residuals))
        nodes, levels = np.zeros(len(residuals), np.int64), []
        for level in range(self.depth):
            histograms = [
                self._histograms(binned, nodes, level, weights)
                for weights in (residuals, hessians, None)
            ]
            features, split_bins = self._best_splits(np.array(histograms, float))
            nodes = 2 * nodes + (
                binned[features[nodes], sample_idx] > split_bins[nodes]
            )
            levels.append((features, split_bins))
        residual_sum, hessian_sum = (
            np.bincount(nodes, weights, 2**self.depth)
            for weights in (residuals, hessians)
        )
        leaf_values = self.learning_rate * residual_sum / (hessian_sum + self.shrinkage)
        return *np.concatenate(levels, axis=1), leaf_values, nodes

    def _histograms(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        level: int,
        weights: np.ndarray | None,
    ) -> np.ndarray:
        """Sum the weights by node, feature and bin."""
        node_offsets = nodes * self.bins
        num_cells = 2**level * self.bins
        sums = np.array(
            [np.bincount(node_offsets + bins, weights, num_cells) for bins in binned]
        )
        return sums.reshape(len(binned), 2**level, self.bins).swapaxes(0, 1)

    def _best_splits(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best feature and last left bin (the final bin if there is no gain)."""
        left = histograms.cumsum(axis=-1)
        right = left[..., -1:] - left
        scores = sum(
            residual_sum**2 / (hessian_sum + self.shrinkage)
            for residual_sum, hessian_sum, _ in (left, right)
        )
        is_valid = np.minimum(left[2], right[2]) >= self.min_leaf_cases
        is_valid[..., -1] = True
        best_idx = (
            np.where(is_valid, scores, -np.inf).reshape(len(scores), -1).argmax(axis=1)
        )
        return np.divmod(best_idx, self.bins)
