"""A tree-structured conditional random field (CRF) with binary node labels.

A positive node scores the weighted sum of its features, plus a pairwise potential for its kind if
its parent is also positive. A negative node scores zero, so negative children never penalise their
parent. Sum-product message passing (an upward and a downward pass) gives exact marginals; each step
is vectorised over one depth level of all trees.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

from tillworks.llm.arrays import sigmoid


class Forest:
    """A set of trees, stored as each node's parent index (-1 for a root) and kind."""

    def __init__(self, parents: np.ndarray, kinds: np.ndarray, kind_count: int) -> None:
        self.parents = parents
        self.kinds = kinds
        self.kind_count = kind_count
        depths = (parents >= 0).astype(np.int64)
        ancestors = np.where(parents < 0, np.arange(len(parents)), parents)
        while depths[ancestors].any():
            depths = depths + depths[ancestors]
            ancestors = ancestors[ancestors]
        by_depth = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))
        )
        # One (nodes, parents) pair per depth level, excluding the roots.
        self.levels = [(nodes, parents[nodes]) for nodes in by_depth[1:-1]]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node's subtree."""
        sums = values.astype(np.int64)
        for nodes, parents in reversed(self.levels):
            np.add.at(sums, parents, sums[nodes])
        return sums

    def holds(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its descendants is set in ``mask``."""
        return self.below(mask) > 0

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is set in ``mask``."""
        propagated = mask.copy()
        for nodes, parents in self.levels:
            propagated[nodes] |= propagated[parents]
        return propagated


@dataclass(frozen=True)
class TreeModel:
    """CRF parameters: feature weights and one parent-child potential per node kind."""

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each node is positive."""
        return self._propagate(forest, features @ self.weights)[0]

    @classmethod
    def fit(
        cls,
        forest: Forest,
        features: np.ndarray,
        labels: np.ndarray,
        penalty: float = 0.1,
    ) -> Self:
        """Fit a model to ``labels`` by maximum likelihood with an L2 ``penalty``."""
        features, split_indices = features.astype(float), [features.shape[1]]

        def sufficient_stats(
            node_probs: np.ndarray, edge_probs: np.ndarray
        ) -> np.ndarray:
            by_kind = np.bincount(forest.kinds, edge_probs, forest.kind_count)
            return np.concatenate([node_probs @ features, by_kind])

        observed = sufficient_stats(
            labels, labels & labels[forest.parents] & (forest.parents >= 0)
        )

        def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(*np.split(parameters, split_indices))
            node_probs, edge_probs, log_z = model._propagate(
                forest, features @ model.weights
            )
            value = (
                log_z - parameters @ observed + penalty / 2 * parameters @ parameters
            )
            return (
                value,
                sufficient_stats(node_probs, edge_probs)
                - observed
                + penalty * parameters,
            )

        return cls(
            *np.split(_minimise_lbfgs(loss, np.zeros(len(observed))), split_indices)
        )

    def _propagate(
        self, forest: Forest, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return node marginals, parent-child joint marginals and the log partition function."""
        logits = scores.astype(float)
        potentials = self.potentials[forest.kinds]
        for nodes, parents in reversed(forest.levels):
            child_logits = logits[nodes]
            messages = np.logaddexp(0, child_logits + potentials[nodes]) - np.logaddexp(
                0, child_logits
            )
            np.add.at(logits, parents, messages)

        node_probs = sigmoid(logits)
        edge_probs = np.zeros(len(logits))
        probs_given_parent = sigmoid(logits + potentials)
        for nodes, parents in forest.levels:
            edge_probs[nodes] = node_probs[parents] * probs_given_parent[nodes]
            node_probs[nodes] = (
                edge_probs[nodes] + (1 - node_probs[parents]) * node_probs[nodes]
            )
        return node_probs, edge_probs, np.logaddexp(0, logits).sum()


def _minimise_lbfgs(
    loss: Callable, point: np.ndarray, max_iter: int = 150
) -> np.ndarray:
    """Minimise a convex ``loss`` returning (value, gradient), using L-BFGS with backtracking."""
    (value, gradient), history = loss(point), deque(maxlen=30)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        if -gradient @ direction < 1e-2:
            break
        while (trial := loss(point + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 4
        history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial
    return point
