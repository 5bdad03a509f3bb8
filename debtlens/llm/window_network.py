"""A small neural network that predicts a masked token's class, and its slot in that class, from bidirectional context."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Initial probability of an empty slot, so that its bias is finite and can be averaged.
_MIN_PROBABILITY = 1e-12

# Logits up to this magnitude can be exponentiated in float32 without shifting.
_MAX_SAFE_LOGIT = 60

# BLAS multiplies tiles this small without copying them first, which is faster for narrow matrices.
_TILE_ROWS = 256


class WindowNetwork(NamedTuple):
    """Concatenated context-window embeddings, one tanh hidden layer and a softmax over the classes.

    The softmax is hierarchical: each of the first ``len(slot_bias)`` classes has a second softmax over its slots.
    """

    embeddings: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    slot_weights: np.ndarray
    slot_bias: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate([weights.ravel() for weights in self])

    def with_flat(self, flat_weights: np.ndarray) -> WindowNetwork:
        """Return a network of the same shape with a copy of the given weights."""
        parts = np.split(
            flat_weights.astype(np.float32),
            np.cumsum([weights.size for weights in self])[:-1],
        )
        return self._make(
            part.reshape(weights.shape) for part, weights in zip(parts, self)
        )

    def log_probabilities(
        self,
        windows: np.ndarray,
        classes: np.ndarray,
        slots: np.ndarray | None = None,
        batch_size: int | None = None,
    ) -> np.ndarray:
        """Return the log-probability of each class, or class and slot, given the corresponding row of ``windows``."""
        layers = _Layers(self)
        log_probs = np.empty(len(classes), np.float32)
        for batch in _batch_slices(len(classes), batch_size):
            log_probs[batch] = layers.score(
                windows[batch], classes[batch], None if slots is None else slots[batch]
            )
        return log_probs

    def learn(
        self,
        windows: np.ndarray,
        classes: np.ndarray,
        rate: float,
        slots: np.ndarray | None = None,
        batch_size: int | None = None,
    ) -> None:
        """Run gradient descent on the mean cross-entropy in place: one step, or one per ``batch_size`` examples.

        The learning rate is scaled down for a partial final batch.
        """
        layers = _Layers(self)
        for batch in _batch_slices(len(classes), batch_size):
            batch_rate = (
                rate * (len(classes[batch]) / (batch.stop - batch.start)) ** 0.5
            )
            layers.step(
                windows[batch],
                classes[batch],
                None if slots is None else slots[batch],
                batch_rate,
            )
        self.output_weights[:], self.output_bias[:] = (
            layers.output[:-1],
            layers.output[-1],
        )
        self.slot_weights[:], self.slot_bias[:] = (
            layers.slots[:, :-1],
            layers.slots[:, -1],
        )


class _Layers:
    """Network weights in a layout optimized for processing many batches.

    ``output`` and ``slots`` are copies of the softmax weights with the bias as the last row, paired with a constant
    hidden unit of 1, so the matrix products also add the biases and compute their gradients. Other weights are shared.
    """

    def __init__(self, network: WindowNetwork) -> None:
        self.network = network
        self.output = np.vstack([network.output_weights, network.output_bias])
        self.slots = np.concatenate(
            [network.slot_weights, network.slot_bias[:, None]], axis=1
        )
        self._forwards, self._backwards = list(self.slots), [
            weights[:-1].T for weights in self.slots
        ]
        # Scatter-add cost scales with the element count, and one complex element updates two weights.
        self._element = np.float32 if network.embeddings.shape[1] % 2 else np.complex64
        elements = network.embeddings.view(self._element)
        self._elements = elements.reshape(-1)
        self._cells = np.arange(elements.size).reshape(elements.shape)

    def score(
        self, windows: np.ndarray, classes: np.ndarray, slots: np.ndarray | None
    ) -> np.ndarray:
        hidden = _append_bias_column(self._forward(windows)[1])
        log_probs = _log_softmax(_tiled_matmul(hidden, self.output), classes)
        if slots is not None:
            token_indices, logits, _ = self._slot_logits(hidden, classes)
            log_probs[token_indices] += _log_softmax(logits, slots[token_indices])
        return log_probs

    def step(
        self,
        windows: np.ndarray,
        classes: np.ndarray,
        slots: np.ndarray | None,
        rate: float,
    ) -> None:
        inputs, activations = self._forward(windows)
        hidden = _append_bias_column(activations)
        output_grad = _cross_entropy_gradient(
            _tiled_matmul(hidden, self.output), classes
        )
        hidden_grad = _tiled_matmul(output_grad, self.output[:-1].T)
        step_size = np.float32(rate / len(classes))
        self.output[:-1] -= step_size * (activations.T @ output_grad)
        self.output[-1] -= step_size * np.einsum("ij->j", output_grad)
        # Free this now so the next large array can reuse its memory while it is still in the CPU cache.
        del output_grad
        if slots is not None:
            hidden_grad += self._step_slots(hidden, classes, slots, rate)

        activations *= activations
        hidden_grad *= np.subtract(1, activations, out=activations)
        symbols = windows.ravel()
        input_grad = _tiled_matmul(hidden_grad, self.network.hidden_weights.T).reshape(
            len(symbols), -1
        )
        self.network.hidden_weights[:] -= step_size * (inputs.T @ hidden_grad)
        self.network.hidden_bias[:] -= step_size * np.einsum("ij->j", hidden_grad)
        # Scale each symbol's step by 1/sqrt(count), so rare symbols learn quickly and frequent ones stay stable.
        input_grad *= (
            -rate / np.sqrt(np.bincount(symbols).take(symbols), dtype=np.float32)
        )[:, None]
        np.add.at(
            self._elements,
            self._cells.take(symbols, axis=0).ravel(),
            input_grad.view(self._element).ravel(),
        )

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.network.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        pre_activations = _tiled_matmul(inputs, self.network.hidden_weights)
        pre_activations += self.network.hidden_bias
        return inputs, np.tanh(pre_activations, out=pre_activations)

    def _slot_logits(
        self, hidden: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """Return the indices of tokens whose class has slots (sorted by class), their logits, and per-class groups.

        Each group holds the class id, its start and end offsets, and views of its hidden activations and logits.
        """
        order = classes.argsort()
        bounds = classes[order].searchsorted(np.arange(len(self.slots) + 1)).tolist()
        token_indices, groups = order[: bounds[-1]], []
        hidden = hidden.take(token_indices, axis=0)
        logits = np.empty((len(token_indices), self.slots.shape[2]), np.float32)
        for class_id, (start, end) in enumerate(pairwise(bounds)):
            if start < end:
                class_hidden = hidden[start:end]
                groups.append(
                    (
                        class_id,
                        start,
                        end,
                        class_hidden,
                        class_hidden.dot(self._forwards[class_id], logits[start:end]),
                    )
                )
        return token_indices, logits, groups

    def _step_slots(
        self, hidden: np.ndarray, classes: np.ndarray, slots: np.ndarray, rate: float
    ) -> np.ndarray:
        """Update the slot softmax weights and return the gradient with respect to each token's hidden activations."""
        token_indices, logits, groups = self._slot_logits(hidden, classes)
        _cross_entropy_gradient(logits, slots[token_indices])
        hidden_grad = np.zeros(
            (len(token_indices) + 1, hidden.shape[1] - 1), np.float32
        )
        n_tokens = len(classes)
        for class_id, start, end, class_hidden, logit_grad in groups:
            logit_grad.dot(self._backwards[class_id], hidden_grad[start:end])
            # Each class is trained on only its share of the batch, so rare classes get a larger step size.
            logit_grad *= rate / ((end - start) * n_tokens) ** 0.5
            self._forwards[class_id] -= class_hidden.T.dot(logit_grad)
        grad_indices = np.full(n_tokens, len(token_indices))
        grad_indices[token_indices] = np.arange(len(token_indices))
        return hidden_grad.take(grad_indices, axis=0)


def initialize_network(
    n_symbols: int,
    window_size: int,
    embedding_dim: int,
    hidden_dim: int,
    class_priors: np.ndarray,
    slot_priors: np.ndarray | None = None,
) -> WindowNetwork:
    """Create an untrained network that predicts approximately ``class_priors`` for any input.

    ``slot_priors`` has one row for each of the leading classes, holding the slot probabilities within that class.
    """
    slot_priors = np.ones((0, 1)) if slot_priors is None else slot_priors
    rng = np.random.default_rng(0)
    weights = (
        rng.normal(0, 0.3, (n_symbols, embedding_dim)),
        rng.normal(
            0,
            (window_size * embedding_dim) ** -0.5,
            (window_size * embedding_dim, hidden_dim),
        ),
        np.zeros(hidden_dim),
        rng.normal(0, 0.1, (hidden_dim, len(class_priors))),
        np.log(class_priors),
        np.zeros((len(slot_priors), hidden_dim, slot_priors.shape[1])),
        np.log(np.maximum(slot_priors, _MIN_PROBABILITY)),
    )
    return WindowNetwork(*(part.astype(np.float32) for part in weights))


def _batch_slices(n_examples: int, batch_size: int | None) -> list[slice]:
    size = batch_size or max(n_examples, 1)
    return [slice(start, start + size) for start in range(0, n_examples, size)]


def _append_bias_column(inputs: np.ndarray) -> np.ndarray:
    augmented = np.empty((len(inputs), inputs.shape[1] + 1), np.float32)
    augmented[:, :-1], augmented[:, -1] = inputs, 1
    return augmented


def _tiled_matmul(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    if len(inputs) % _TILE_ROWS:
        return inputs @ weights
    return (
        inputs.reshape(-1, _TILE_ROWS, inputs.shape[1]) @ np.ascontiguousarray(weights)
    ).reshape(len(inputs), -1)


def _stabilize_logits(logits: np.ndarray) -> np.ndarray:
    """Shift logits in place for a numerically stable softmax. Row maxima are slow, so shift only when needed."""
    if (
        logits.max(initial=0) > _MAX_SAFE_LOGIT
        or logits.min(initial=0) < -_MAX_SAFE_LOGIT
    ):
        logits -= logits.max(axis=1, keepdims=True)
    return logits


def _log_softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-probability of each row's target. Overwrites ``logits``."""
    target_logits = _stabilize_logits(logits)[np.arange(len(targets)), targets]
    return target_logits - np.log(np.einsum("ij->i", np.exp(logits, out=logits)))


def _cross_entropy_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the gradient of each row's cross-entropy loss. Overwrites ``logits``."""
    grad = np.exp(_stabilize_logits(logits), out=logits)
    grad /= np.einsum("ij->i", grad)[:, None]
    grad[np.arange(len(targets)), targets] -= 1
    return grad
