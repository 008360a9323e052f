"""A tree-structured conditional random field (CRF) that labels each node as content (1) or non-content (0).

A labelling's score is the sum of its content nodes' feature weights plus, for each edge, an entry of a 2x2 potential
table indexed by parent and child state. Sum-product message passing computes exact marginals, vectorised across all
trees one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

FEATURE_BITS = 16
EDGE_KINDS = 5


@dataclass
class Forest:
    """A batch of trees stored as per-node arrays.

    `parent` holds the parent index (a root is its own parent) and `edge` the type of the edge to the parent.
    `features` has one column per node.
    """

    parent: np.ndarray
    depth: np.ndarray
    edge: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by increasing depth, excluding the roots."""
        return np.split(
            np.argsort(self.depth, kind="stable"),
            np.cumsum(np.bincount(self.depth))[:-1],
        )[1:]


@dataclass(frozen=True)
class TreeModel:
    """CRF parameters: feature `weights` and log `potentials` indexed by edge type, parent state and child state."""

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's content probability, both marginal and conditional on each parent state."""
        logits = self.weights[forest.features].sum(axis=0)
        potentials = self.potentials[forest.edge]
        for nodes in reversed(forest.levels):
            message = np.logaddexp(
                potentials[nodes, :, 0], potentials[nodes, :, 1] + logits[nodes, None]
            )
            np.add.at(logits, forest.parent[nodes], message[:, 1] - message[:, 0])

        probs = _sigmoid(logits)
        cond_probs = _sigmoid(
            potentials[:, :, 1] - potentials[:, :, 0] + logits[:, None]
        )
        for nodes in forest.levels:
            p_parent = probs[forest.parent[nodes]]
            probs[nodes] = (1 - p_parent) * cond_probs[
                nodes, 0
            ] + p_parent * cond_probs[nodes, 1]
        return probs, cond_probs

    def gradient(self, forest: Forest, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient (observed minus expected counts) for the weights, then the potentials."""
        probs, cond_probs = self.marginals(forest)
        residuals = np.tile(labels - probs, len(forest.features))
        weight_grad = np.bincount(forest.features.ravel(), residuals, len(self.weights))
        potential_grad = np.zeros_like(self.potentials)
        p_parent = probs[forest.parent]
        for parent_state, child_state in np.ndindex(2, 2):
            p_child = cond_probs[:, parent_state]
            expected = (p_parent if parent_state else 1 - p_parent) * (
                p_child if child_state else 1 - p_child
            )
            observed = (labels[forest.parent] == parent_state) & (labels == child_state)
            edge_residuals = (observed - expected) * (forest.depth > 0)
            potential_grad[:, parent_state, child_state] = np.bincount(
                forest.edge, edge_residuals, EDGE_KINDS
            )
        return np.concatenate([weight_grad, potential_grad.ravel()])


def fit(
    forest: Forest, labels: np.ndarray, steps: int = 150, l2_penalty: float = 1.0
) -> TreeModel:
    """Fit the model by maximising the L2-regularised log-likelihood with Adam (Kingma and Ba, 2015).

    The regularisation term is `l2_penalty` times half the sum of the squared parameters.
    """
    parameters = np.zeros((1 << FEATURE_BITS) + 4 * EDGE_KINDS)
    model = TreeModel(
        parameters[: 1 << FEATURE_BITS],
        parameters[1 << FEATURE_BITS :].reshape(EDGE_KINDS, 2, 2),
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        grad = model.gradient(forest, labels) - l2_penalty * parameters
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        lr = 0.2 * (1 - step / (steps + 1))
        parameters += (
            lr
            * (first_moment / (1 - 0.8**step))
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
