"""A small neural network that predicts a masked token from its context window.

Each window position has its own embedding table, so the summed embeddings form the first layer.
The output is a two-level hierarchical softmax: first a class, then a member of that class. The
most frequent tokens are singleton classes and skip the second level.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import prod

import numpy as np

from flightlake.llm.learning import softmax

N_SINGLES, N_GROUPS, GROUP_SIZE = 16, 32, 64
N_UNITS = N_SINGLES + N_GROUPS * GROUP_SIZE
# Padding token for positions beyond either end of a text.
PAD_UNIT = N_UNITS


class WindowNetwork:
    """Stores all parameters as views of ``weights``, so they update and sum as one flat vector."""

    def __init__(self, reach: int, hidden_size: int, weights: np.ndarray | None = None):
        shapes = [
            (2 * reach * (N_UNITS + 1), hidden_size),
            (N_SINGLES + N_GROUPS, hidden_size + 1),
            (N_GROUPS, GROUP_SIZE, hidden_size + 1),
        ]
        end_offsets = np.cumsum([prod(shape) for shape in shapes])
        self.reach, self.hidden = reach, hidden_size
        self.weights = (
            np.zeros(end_offsets[-1], np.float32) if weights is None else weights
        )
        parts = zip(np.split(self.weights, end_offsets[:-1]), shapes, strict=True)
        self._embeddings, self._classes, self._members = (
            p.reshape(shape) for p, shape in parts
        )

    @classmethod
    def from_counts(
        cls, token_counts: np.ndarray, reach: int, hidden_size: int
    ) -> "WindowNetwork":
        """Create an untrained network whose predictions approximate the unigram distribution."""
        if reach < 1 or hidden_size < 2 or hidden_size % 2:
            raise ValueError("reach must be positive, and hidden positive and even")
        network = cls(reach, hidden_size)
        network.weights[:] = np.random.default_rng(0).normal(
            0, 0.05, len(network.weights)
        )
        member_counts = token_counts[N_SINGLES:].reshape(N_GROUPS, GROUP_SIZE) + 0.01
        class_counts = np.concatenate(
            [token_counts[:N_SINGLES] + 0.01, member_counts.sum(axis=1)]
        )
        network._classes[:, -1] = np.log(class_counts / class_counts.sum())
        network._members[..., -1] = np.log(
            member_counts / member_counts.sum(axis=1, keepdims=True)
        )
        return network

    def with_weights(self, weights: np.ndarray) -> "WindowNetwork":
        return WindowNetwork(self.reach, self.hidden, weights.astype(np.float32))

    def log_probabilities(
        self, token_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each masked token at ``positions``, given its context."""
        order = np.argsort(token_ids[positions], kind="stable")
        _, activations = self._forward(token_ids, positions[order])
        log_probs = np.zeros(len(positions))
        for layer, rows, labels in self._decisions(token_ids[positions[order]]):
            probabilities = softmax(layer @ activations[rows].T)[
                labels, np.arange(len(labels))
            ]
            log_probs[order[rows]] += np.log(np.maximum(probabilities, 1e-30))
        return log_probs

    def gradient(self, token_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood with respect to the weights."""
        positions = positions[np.argsort(token_ids[positions], kind="stable")]
        inputs, activations = self._forward(token_ids, positions)
        grads = WindowNetwork(self.reach, self.hidden)
        hidden_grad = np.zeros_like(activations)
        output_layers = zip(
            self._decisions(token_ids[positions]), grads._layers(), strict=True
        )
        for (layer, rows, labels), layer_grad in output_layers:
            logit_grad = softmax(layer @ activations[rows].T)
            logit_grad[labels, np.arange(len(labels))] -= 1
            layer_grad[:] = logit_grad @ activations[rows]
            hidden_grad[rows] += logit_grad.T @ layer
        hidden_grad *= 1 - activations * activations

        # View float32 pairs as complex64 so each scatter-add updates two values at once.
        grad_pairs = np.ascontiguousarray(hidden_grad[:, :-1]).view(np.complex64)
        flat_indices = np.arange((N_UNITS + 1) * grad_pairs.shape[1]).reshape(
            N_UNITS + 1, -1
        )
        tables = grads._embeddings.view(np.complex64).reshape(len(inputs), -1)
        for table, context_ids in zip(tables, inputs, strict=True):
            np.add.at(
                table,
                flat_indices.take(context_ids, axis=0).ravel(),
                grad_pairs.ravel(),
            )
        return grads.weights

    def _forward(
        self, token_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return the token ids per window offset and the hidden activations plus a bias column."""
        offsets = [offset for offset in range(-self.reach, self.reach + 1) if offset]
        inputs = [token_ids[positions + offset].astype(np.intp) for offset in offsets]
        tables = self._embeddings.reshape(len(offsets), N_UNITS + 1, self.hidden)
        summed = sum(
            table.take(ids, axis=0) for table, ids in zip(tables, inputs, strict=True)
        )
        activations = np.ones((len(positions), self.hidden + 1), np.float32)
        activations[:, :-1] = np.tanh(summed)
        return inputs, activations

    def _layers(self) -> list[np.ndarray]:
        return [self._classes, *self._members]

    def _decisions(
        self, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """Yield each softmax layer, its slice of the sorted ``targets``, and their labels."""
        group, member = np.divmod(targets.astype(np.intp) - N_SINGLES, GROUP_SIZE)
        yield self._classes, slice(None), np.where(
            group < 0, targets, N_SINGLES + group
        )
        bounds = pairwise(np.searchsorted(group, np.arange(N_GROUPS + 1)).tolist())
        for layer, (start, end) in zip(self._members, bounds, strict=True):
            yield layer, slice(start, end), member[start:end]
