"""A linear-chain conditional random field (Lafferty et al., 2001) over batches of word sequences."""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Words per lane. A batch is split into fixed-length lanes so the forward pass can be vectorized across them.
_LANE = 128


@dataclass
class SequenceBatch:
    """Concatenated word sequences. Features are stored once per distinct word."""

    words: np.ndarray
    opens_sequence: np.ndarray
    features: np.ndarray
    feature_words: np.ndarray


@dataclass
class LinearChainCRF:
    """A CRF parameterized by the log potentials `weights[label, feature]` and `transitions[label, next label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batch: SequenceBatch,
        labels: np.ndarray,
        num_features: int,
        steps: int = 40,
        penalty: float = 1.0,
    ) -> Self:
        """Maximize the conditional log-likelihood of `labels` with Adagrad, using L2 regularization `penalty`."""
        num_labels = labels.max() + 1
        active_features, feature_indices = np.unique(
            batch.features, return_inverse=True
        )
        batch = SequenceBatch(
            batch.words, batch.opens_sequence, feature_indices, batch.feature_words
        )
        model = cls(
            np.zeros((num_labels, len(active_features))),
            np.zeros((num_labels, num_labels)),
        )
        transition_ids = (labels[:-1] * num_labels + labels[1:])[
            ~batch.opens_sequence[1:]
        ]
        observed = np.bincount(
            transition_ids, minlength=num_labels * num_labels
        ).reshape(num_labels, num_labels)
        squared_grad_sums = [
            np.ones_like(model.weights),
            np.ones_like(model.transitions),
        ]
        for _ in range(steps):
            posteriors, expected = model.expectations(batch)
            errors = [
                np.bincount(batch.words, (labels == label) - posteriors[label])
                for label in range(num_labels)
            ]
            likelihood_grad = np.array(
                [
                    np.bincount(batch.features, error[batch.feature_words])
                    for error in errors
                ]
            )
            grads = (
                likelihood_grad - penalty * model.weights,
                observed - expected - penalty * model.transitions,
            )
            for params, grad, squared_grad_sum in zip(
                (model.weights, model.transitions), grads, squared_grad_sums
            ):
                squared_grad_sum += grad**2
                params += 0.4 * grad / np.sqrt(squared_grad_sum)
        weights = np.zeros((num_labels, num_features), np.float32)
        weights[:, active_features] = model.weights
        return cls(weights, model.transitions)

    def posteriors(self, batch: SequenceBatch) -> np.ndarray:
        """Return each word's marginal label probabilities given its sequence, indexed by `[label, position]`."""
        forward, emissions, backward = self._forward_backward(batch)
        return _normalize(forward * emissions * backward)

    def expectations(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the `posteriors` and the expected transition counts."""
        forward, emissions, backward = self._forward_backward(batch)
        left = (forward * emissions)[:, :-1]
        right = (emissions * backward)[:, 1:]
        transitions = np.exp(self.transitions)
        scale = ~batch.opens_sequence[1:] / (transitions.T @ left * right).sum(axis=0)
        return _normalize(forward * emissions * backward), transitions * (
            left * scale @ right.T
        )

    def _forward_backward(
        self, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the forward messages, emission potentials and backward messages, indexed by `[label, position]`."""
        scores = np.array(
            [
                np.bincount(batch.feature_words, row.take(batch.features))
                for row in self.weights
            ]
        )
        emissions = np.exp(scores - scores.max(axis=0)).take(batch.words, axis=1)
        transitions = np.exp(self.transitions)
        forward = _forward_pass(emissions, batch.opens_sequence, transitions)
        backward = _forward_pass(
            emissions[:, ::-1], np.roll(batch.opens_sequence, -1)[::-1], transitions.T
        )[:, ::-1]
        return forward, emissions, backward


def _forward_pass(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position.

    Each lane starts from a uniform state and is then recomputed from the previous lane's final state until the
    messages converge. The initial state's influence decays quickly, so the cost per word doesn't grow with length.
    """
    num_labels, length = emissions.shape
    padding = -length % _LANE
    lanes = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1).reshape(
        num_labels, -1, _LANE
    )
    lanes = lanes.transpose(2, 0, 1).copy()
    is_start = np.pad(is_start, (0, padding)).reshape(-1, _LANE).T
    messages = np.zeros_like(lanes)
    state = np.ones(lanes.shape[1:])
    for iteration in range(lanes.shape[2]):
        for position in range(_LANE):
            message = np.where(is_start[position], 1.0, transitions.T @ state)
            if iteration and np.allclose(
                message, messages[position], rtol=1e-13, atol=0
            ):
                return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :length]
            messages[position] = message
            state = _normalize(message * lanes[position])
        state = np.roll(state, 1, axis=1)
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :length]


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)
