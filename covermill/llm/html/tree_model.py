"""A conditional random field over a forest, with a binary label per node.

A node's unary potential is the sum of its feature weights, and a pairwise potential scores the parent and child
labels on each edge. Exact marginals are computed by sum-product belief propagation in log-odds space, with an
upward and a downward pass vectorized over all nodes at the same depth.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

FEATURE_COUNT = 1 << 16
EDGE_KINDS = 2


@dataclass(frozen=True)
class Forest:
    """Trees stored as per-node arrays: ``parent`` (arbitrary for roots), ``depth`` and the parent edge's ``edge_kind``.

    Features are stored sparsely: node ``owners[i]`` has feature ``features[i]``.
    """

    parent: np.ndarray
    depth: np.ndarray
    edge_kind: np.ndarray
    owners: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting at depth 1."""
        return group_nodes_by_depth(self.depth)


def group_nodes_by_depth(depth: np.ndarray) -> list[np.ndarray]:
    """Return node indices grouped by depth, starting at depth 1."""
    return np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth)))[
        1:-1
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with one weight per feature and log-potentials indexed by (edge kind, parent label, child label)."""

    weights: np.ndarray
    potentials: np.ndarray

    def _pass_messages(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal P(label = 1) and conditional P(label = 1 | parent label)."""
        belief = np.bincount(
            forest.owners, self.weights[forest.features], len(forest.parent)
        )
        pairwise = self.potentials[forest.edge_kind]
        messages = np.zeros(len(belief))
        for nodes in reversed(forest.levels):
            parent_scores = np.logaddexp(
                pairwise[nodes, :, 0], pairwise[nodes, :, 1] + belief[nodes, None]
            )
            messages[nodes] = parent_scores[:, 1] - parent_scores[:, 0]
            np.add.at(belief, forest.parent[nodes], messages[nodes])
        conditional = _sigmoid(pairwise[:, :, 1] - pairwise[:, :, 0] + belief[:, None])
        for nodes in forest.levels:
            cavity_belief = belief[forest.parent[nodes]] - messages[nodes]
            child_scores = np.logaddexp(
                pairwise[nodes, 0], pairwise[nodes, 1] + cavity_belief[:, None]
            )
            belief[nodes] += child_scores[:, 1] - child_scores[:, 0]
        return _sigmoid(belief), conditional

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's marginal probability of label 1, given its entire tree."""
        return self._pass_messages(forest)[0]

    def gradients(
        self, forest: Forest, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return negative log-likelihood gradients (expected minus observed counts) for the weights and potentials."""
        marginal, conditional = self._pass_messages(forest)
        children = np.flatnonzero(forest.depth)
        parents = forest.parent[children]
        kinds = forest.edge_kind[children]
        p_parent = np.stack([1 - marginal[parents], marginal[parents]], axis=1)
        edge_grads = np.stack(
            [p_parent * (1 - conditional[children]), p_parent * conditional[children]],
            axis=2,
        )
        edge_grads[np.arange(len(children)), labels[parents], labels[children]] -= 1
        weight_grads = np.bincount(
            forest.features, (marginal - labels)[forest.owners], FEATURE_COUNT
        )
        return weight_grads, np.tensordot(np.eye(EDGE_KINDS)[kinds], edge_grads, (0, 0))


def train_tree_model(
    forest: Forest, labels: np.ndarray, steps: int = 120, l2_penalty: float = 0.01
) -> TreeModel:
    """Fit the model to binary ``labels`` by maximum likelihood, using Adam with L2 regularization."""
    model = TreeModel(np.zeros(FEATURE_COUNT), np.zeros((EDGE_KINDS, 2, 2)))
    states = [
        (params, np.zeros_like(params), np.zeros_like(params))
        for params in (model.weights, model.potentials)
    ]
    for step in range(steps):
        learning_rate = 0.3 * (1 - step / steps)
        for (params, first_moment, second_moment), gradient in zip(
            states, model.gradients(forest, labels)
        ):
            gradient += l2_penalty * params
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            params -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
