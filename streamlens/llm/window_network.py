"""A small network that predicts a masked symbol from the symbols on both sides of it.

Each neighbour has an embedding that depends on its symbol and relative position, and the sum goes
through tanh. The output is a two-level hierarchical softmax, over classes of symbols and then
within the class (Goodman, "Classes for Fast Maximum Entropy Training", 2001), so probabilities are
exactly normalised at a fraction of the cost of a full softmax.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

from streamlens.llm.arrays import offsets_to_row_indices, run_offsets

_ROWS_PER_PREDICTION = 8192


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions: context ``radius``, ``width`` hidden units, and the vocabulary layout."""

    radius: int = 2
    width: int = 16
    classes: int = 48
    class_size: int = 48

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    def layers(self) -> list[tuple[int, ...]]:
        # One extra input symbol is the padding beyond either end of a text.
        num_inputs = 2 * self.radius * (self.symbols + 1)
        member_shape = self.classes, self.width, self.class_size
        return [(num_inputs, self.width), (self.width, self.classes), member_shape]

    def contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the input indices around every symbol of ragged texts, one row per distance."""
        positions = np.arange(len(symbols)) + self.radius * (
            offsets_to_row_indices(offsets) + 1
        )
        padded = np.full(
            len(symbols) + self.radius * len(offsets), self.symbols, np.int32
        )
        padded[positions] = symbols
        distances = [d for d in range(-self.radius, self.radius + 1) if d]
        return np.stack(
            [
                padded[positions + d] + row * (self.symbols + 1)
                for row, d in enumerate(distances)
            ]
        )


class WindowNetwork:
    """A network whose layers are views of flat ``weights``. The last hidden unit is a bias of 1."""

    def __init__(self, shape: NetworkConfig, weights: np.ndarray | None = None) -> None:
        sizes = list(map(math.prod, shape.layers()))
        self.shape = shape
        self.weights = np.zeros(sum(sizes), np.float32) if weights is None else weights
        flat_layers = np.split(self.weights, np.cumsum(sizes)[:-1])
        self.inputs, self.to_class, self.to_member = map(
            np.reshape, flat_layers, shape.layers()
        )

    @classmethod
    def from_counts(
        cls, shape: NetworkConfig, counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialise a network to predict symbols roughly in proportion to positive ``counts``."""
        network = cls(shape)
        network.weights[:] = np.random.default_rng(seed).normal(
            0, 0.05, len(network.weights)
        )
        count_matrix = counts.reshape(shape.classes, shape.class_size)
        network.to_class[-1] = np.log(count_matrix.sum(axis=1) / count_matrix.sum())
        network.to_member[:, -1] = np.log(
            count_matrix / count_matrix.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each symbol given its context."""
        result = np.empty(len(symbols))
        for start in range(0, len(symbols), _ROWS_PER_PREDICTION):
            batch = slice(start, start + _ROWS_PER_PREDICTION)
            forward = _ForwardPass(self, contexts[:, batch], symbols[batch])
            result[start + forward.order] = forward.log_probabilities()
        return result

    def gradient(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood, laid out like ``weights``."""
        forward = _ForwardPass(self, contexts, symbols)
        grad = WindowNetwork(self.shape)
        class_error = _softmax_gradient(forward.class_odds, forward.classes)
        member_error = _softmax_gradient(forward.member_odds, forward.members)
        grad.to_class[:] = forward.hidden.T @ class_error
        hidden_grad = class_error @ self.to_class.T
        for class_id, rows in forward.runs:
            grad.to_member[class_id] = forward.hidden[rows].T @ member_error[rows]
            hidden_grad[rows] += member_error[rows] @ self.to_member[class_id].T
        hidden_grad *= 1 - forward.hidden**2
        units = np.arange(self.shape.width)
        for inputs in forward.contexts:
            weight_indices = (inputs * self.shape.width)[:, None] + units
            np.add.at(grad.weights, weight_indices.ravel(), hidden_grad.ravel())
        return grad.weights


class _ForwardPass:
    """One forward pass, with rows sorted by target class. ``order`` holds the sort indices."""

    def __init__(
        self, network: WindowNetwork, contexts: np.ndarray, symbols: np.ndarray
    ) -> None:
        classes, members = np.divmod(symbols, network.shape.class_size)
        self.order = np.argsort(classes.astype(np.uint16), kind="stable")
        self.classes, self.members = classes[self.order], members[self.order]
        self.contexts = contexts.take(self.order, axis=1)
        bounds = itertools.pairwise(run_offsets(self.classes).tolist())
        self.runs = [(self.classes[start], slice(start, end)) for start, end in bounds]

        self.hidden = np.tanh(network.inputs.take(self.contexts, axis=0).sum(axis=0))
        self.hidden[:, -1] = 1
        self.class_odds = np.exp(self.hidden @ network.to_class)
        self.member_odds = np.empty(
            (len(symbols), network.shape.class_size), self.hidden.dtype
        )
        for class_id, rows in self.runs:
            np.matmul(
                self.hidden[rows],
                network.to_member[class_id],
                out=self.member_odds[rows],
            )
        np.exp(self.member_odds, out=self.member_odds)

    def log_probabilities(self) -> np.ndarray:
        rows = np.arange(len(self.order))
        class_probs = self.class_odds[rows, self.classes] / _row_sums(self.class_odds)
        member_probs = self.member_odds[rows, self.members] / _row_sums(
            self.member_odds
        )
        return np.log(class_probs) + np.log(member_probs)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _softmax_gradient(exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Convert ``exp_logits`` in place to softmax probabilities minus the one-hot ``targets``."""
    exp_logits *= (1 / _row_sums(exp_logits))[:, None]
    exp_logits[np.arange(len(targets)), targets] -= 1
    return exp_logits


class Trainer:
    """AdaGrad on shuffled minibatches, which start small and grow as training converges."""

    _FIRST_BATCH, _LAST_BATCH, _GROWTH = 512, 8192, 1.01

    def __init__(self, network: WindowNetwork, learning_rate: float, seed: int) -> None:
        self.network, self.examples = network, 0
        self._rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._squares = np.ones_like(network.weights)
        self._batch = self._FIRST_BATCH

    def learn(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        remaining = self._random.permutation(len(symbols))
        while len(remaining):
            batch = remaining[: self._batch]
            remaining = remaining[self._batch :]
            grad = self.network.gradient(contexts.take(batch, axis=1), symbols[batch])
            self._squares += grad * grad
            self.network.weights -= self._rate * grad / np.sqrt(self._squares)
            self._batch = min(math.ceil(self._batch * self._GROWTH), self._LAST_BATCH)
        self.examples += len(symbols)
