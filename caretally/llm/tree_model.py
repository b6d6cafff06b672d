"""A conditional random field on trees, with exact marginals by sum-product message passing.

A node's state is frame (layout that wraps the article), content, or boilerplate. Each edge has a
transition table of the child's state given the parent's, computed from the child's features. Each node
also has a unary potential, scaled by its fraction of the page's text, so that evidence propagates up
from the text without a large number of comments outweighing the element that marks them as comments.
"""

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

FRAME, CONTENT, BOILERPLATE = STATES = range(3)

# Content nodes cannot have frame children, and boilerplate nodes have only boilerplate children.
_ALLOWED_TRANSITIONS = np.triu(np.ones((3, 3)))
# The transition tables could offset a bias in the unary potentials, so those are regularized heavily.
_REGULARIZATION_WEIGHTS = np.array([1, 1, 1, 200])[:, None]


@dataclass(frozen=True)
class Trees:
    """The structure of a forest whose nodes are indexed in document order."""

    parents: np.ndarray
    depths: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting with the roots."""
        by_depth = np.argsort(self.depths, kind="stable")
        return np.split(by_depth, np.cumsum(np.bincount(self.depths))[:-1])

    @cached_property
    def tree_of(self) -> np.ndarray:
        """The index of the tree that each node belongs to."""
        return np.cumsum(self.depths == 0) - 1

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(float)
        for level in self.levels[1:]:
            sums[level] += sums[self.parents[level]]
        return sums


@dataclass(frozen=True)
class TreeFeatures:
    """Trees with each node's feature indices and the fraction of page text it directly contains.

    Nodes listed in ``tied`` always have their parent's state.
    """

    trees: Trees
    features: np.ndarray
    text_shares: np.ndarray
    tied: np.ndarray = field(default_factory=lambda: np.zeros(0, int))


@dataclass(frozen=True)
class TreeModel:
    """CRF weights: per feature, three rows for the transition table and one for the unary potential."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: list[tuple[TreeFeatures, np.ndarray]],
        n_features: int,
        epochs: int = 4,
        learning_rate: float = 0.2,
        weight_decay: float = 0.02,
    ) -> "TreeModel":
        """Maximize the likelihood of the given states using RMSProp with weight decay."""
        model = cls(np.zeros((n_features, 4, 3)))
        mean_square = np.zeros_like(model.weights)
        lr_schedule = np.linspace(
            learning_rate, 0, len(batches) * epochs, endpoint=False
        )
        for lr, (inputs, states) in zip(lr_schedule, batches * epochs):
            gradient = (
                model._gradient(inputs, states)
                - weight_decay * _REGULARIZATION_WEIGHTS * model.weights
            )
            mean_square = 0.8 * mean_square + 0.2 * gradient**2
            model = cls(model.weights + lr * gradient / np.sqrt(mean_square + 1))
        return model

    def potentials(self, inputs: TreeFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's transition table (parent state by own state) and log unary potential.

        A root is treated as the child of a frame node.
        """
        scores = sum(self.weights.take(column, axis=0) for column in inputs.features.T)
        transitions = np.exp(scores[:, :3]) * _ALLOWED_TRANSITIONS
        transitions[inputs.tied] = np.eye(3)
        return (
            _normalize_tables(transitions),
            scores[:, 3] * inputs.text_shares[:, None],
        )

    def edge_marginals(self, inputs: TreeFeatures) -> np.ndarray:
        """Return, for each node, the joint posterior of its parent's state and its own."""
        trees = inputs.trees
        factors, log_beliefs = self.potentials(inputs)
        for depth, level in reversed(list(enumerate(trees.levels))):
            logits = log_beliefs[level]
            factors[level] *= np.exp(
                np.maximum(logits - logits.max(axis=1)[:, None], -200)
            )[:, None]
            if depth:
                np.add.at(
                    log_beliefs,
                    trees.parents[level],
                    np.log(factors[level].sum(axis=2)),
                )
        # Dividing by the upward message gives a child's posterior conditional on its parent's state.
        joint = _normalize_tables(factors)
        joint[trees.levels[0], FRAME + 1 :] = 0
        for level in trees.levels[1:]:
            joint[level] *= joint[trees.parents[level]].sum(axis=1)[:, :, None]
        return joint

    def marginals(self, inputs: TreeFeatures) -> np.ndarray:
        """Return each node's posterior distribution over states."""
        return self.edge_marginals(inputs).sum(axis=1)

    def _gradient(self, inputs: TreeFeatures, states: np.ndarray) -> np.ndarray:
        parents = inputs.trees.parents
        residuals = -self.edge_marginals(inputs)
        residuals[
            np.arange(len(states)),
            np.where(parents < 0, FRAME, states[parents]),
            states,
        ] += 1
        transitions, _ = self.potentials(inputs)
        transition_grad = residuals - transitions * residuals.sum(axis=2, keepdims=True)
        transition_grad[inputs.tied] = 0
        unary_grad = (
            residuals.sum(axis=1, keepdims=True) * inputs.text_shares[:, None, None]
        )
        node_grads = np.concatenate([transition_grad, unary_grad], axis=1).reshape(
            len(states), -1
        )
        features = inputs.features.ravel()
        width = inputs.features.shape[1]
        sums = [
            np.bincount(features, grad.repeat(width), len(self.weights))
            for grad in node_grads.T
        ]
        return np.transpose(sums).reshape(self.weights.shape)


def _normalize_tables(tables: np.ndarray) -> np.ndarray:
    return tables / tables.sum(axis=2, keepdims=True)
