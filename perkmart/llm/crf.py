"""A skip-chain conditional random field, with loopy belief propagation for training and labelling.

See Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities in Information
Extraction" (2004). Score arrays have one row per label and one column per token or edge.
"""

from typing import NamedTuple

import numpy as np

_PROPAGATION_ITERATIONS = 6
_LEARNING_RATE = 1.0


class Graph(NamedTuple):
    """Tokens with one feature key per template, plus chain and skip edges as token index pairs."""

    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(indices, row, size) for row in values])


def propagate_beliefs(
    unary: np.ndarray,
    edges: list[np.ndarray],
    potentials: np.ndarray,
    iterations: int = _PROPAGATION_ITERATIONS,
) -> tuple[np.ndarray, np.ndarray]:
    """Run synchronous sum-product belief propagation, starting from the unary log scores.

    Returns each token's marginals and, per edge set, the expected count of each label pair.
    """
    factors, beliefs = np.exp(potentials), unary
    messages = [np.zeros((2, len(unary), pairs.shape[1])) for pairs in edges]

    def compute_cavities(pairs: np.ndarray, incoming: np.ndarray) -> list[np.ndarray]:
        return [
            _softmax(beliefs[:, nodes] - message)
            for nodes, message in zip(pairs, incoming)
        ]

    for _ in range(iterations):
        new_beliefs = unary.copy()
        for pairs, factor, incoming in zip(edges, factors, messages):
            first, second = compute_cavities(pairs, incoming)
            incoming[:] = np.log(factor @ second), np.log(factor.T @ first)
            for nodes, message in zip(pairs, incoming):
                new_beliefs += _scatter_add(nodes, message, unary.shape[1])
        beliefs = new_beliefs

    expected = np.zeros_like(potentials)
    for pairs, factor, incoming, counts in zip(edges, factors, messages, expected):
        first, second = compute_cavities(pairs, incoming)
        counts += factor * (first / (first * (factor @ second)).sum(axis=0) @ second.T)
    return _softmax(beliefs), expected


class SkipChainCrf(NamedTuple):
    """Weights for the sorted feature ``keys``, and a pairwise label potential per edge set."""

    keys: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    def columns(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's weight column. Unknown features map to the last, all-zero column."""
        indices = np.searchsorted(self.keys, features)
        is_known = np.append(self.keys, np.uint64(0))[indices] == features
        return np.where(is_known, indices, len(self.keys))

    def labels(self, graph: Graph) -> np.ndarray:
        """Predict the label with the highest marginal for each token. Label 0 means no entity."""
        unary = self.weights[:, self.columns(graph.features)].sum(axis=1)
        return propagate_beliefs(unary, [graph.chain, graph.skip], self.potentials)[
            0
        ].argmax(axis=0)


def fit(
    graph: Graph,
    labels: np.ndarray,
    label_count: int,
    steps: int = 80,
    l2_penalty: float = 1.0,
) -> SkipChainCrf:
    """Train a CRF by maximising the L2-regularised likelihood with AdaGrad.

    The likelihood is approximated by belief propagation. Features seen fewer than three times get
    no weight.
    """
    keys, counts = np.unique(graph.features, return_counts=True)
    keys, edges = keys[counts >= 3], [graph.chain, graph.skip]
    shapes = (label_count, len(keys) + 1), (len(edges), label_count, label_count)
    model = SkipChainCrf(keys, *map(np.zeros, shapes))
    accumulators = list(map(np.zeros, shapes))
    columns = model.columns(graph.features)
    one_hot = np.eye(label_count)[:, labels]
    observed = np.stack(
        [one_hot[:, first] @ one_hot[:, second].T for first, second in edges]
    )
    for learning_rate in np.linspace(_LEARNING_RATE, 0, steps, endpoint=False):
        unary = model.weights[:, columns].sum(axis=1)
        marginals, expected = propagate_beliefs(unary, edges, model.potentials)
        weight_grad = sum(
            _scatter_add(row, one_hot - marginals, len(keys) + 1) for row in columns
        )
        weight_grad[:, -1] = 0
        for params, likelihood_grad, accumulator in zip(
            model[1:], (weight_grad, observed - expected), accumulators
        ):
            gradient = likelihood_grad - l2_penalty * params
            accumulator += gradient**2
            params += learning_rate * gradient / np.sqrt(accumulator + 1)
    return model
