"""A NumPy bidirectional GRU with attention pooling, including backpropagation.

A batch consists of ``inputs``, with one vector per distinct token, and ``windows``, a matrix of
indices into ``inputs`` with shape (time steps, windows). Short windows are padded with -1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

# Mask value for padding: drives both gate activations and attention weights to zero.
_CLOSED_GATE_LOGIT = np.float32(-40)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights. The first two GRU axes are direction and (update, reset, candidate)."""
    weights = {
        "input": rng.normal(0, 0.5 / np.sqrt(n_inputs), (2, 3, n_inputs, n_hidden)),
        "state": rng.normal(0, 0.5 / np.sqrt(n_hidden), (2, 3, n_hidden, n_hidden)),
        "gate_bias": np.zeros((2, 3, 1, n_hidden)),
        "attention": rng.normal(0, 0.1, (2, n_hidden)),
        "output": rng.normal(0, 0.1, (2, n_hidden)),
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


class _Step(NamedTuple):
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class ForwardPass:
    """A forward pass over one batch. ``logits`` holds one value per window."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        windows: np.ndarray,
        *,
        training: bool = False,
    ) -> None:
        self._weights = weights
        self._inputs = inputs
        self._windows = windows
        # Project each distinct token only once. Padding leaves the hidden state unchanged.
        projected = inputs @ weights["input"] + weights["gate_bias"]
        projected = np.insert(projected, len(inputs), _CLOSED_GATE_LOGIT, axis=2)
        self._states = np.empty(
            (2, *windows.shape, projected.shape[-1]), projected.dtype
        )
        self._steps: dict[tuple[int, int], _Step] = {}
        for direction in (0, 1):
            state = np.zeros_like(self._states[0, 0])
            for t in self._times(direction):
                input_proj = projected[direction].take(windows[t], axis=1)
                hidden_proj = state @ weights["state"][direction]
                update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
                candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
                if training:
                    step = _Step(state, update, reset, hidden_proj[2], candidate)
                    self._steps[direction, t] = step
                self._states[direction, t] = state = state + update * (
                    candidate - state
                )

        scores = np.where(windows < 0, _CLOSED_GATE_LOGIT, self._read("attention"))
        exp_scores = np.exp(scores - scores.max(axis=0))
        self._attention = exp_scores / exp_scores.sum(axis=0)
        self._votes = self._read("output")
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def _times(self, direction: int) -> range:
        return range(len(self._windows))[:: -1 if direction else 1]

    def _read(self, name: str) -> np.ndarray:
        forward, backward = self._weights[name]
        return self._states[0] @ forward + self._states[1] @ backward

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the weight and input gradients.

        Requires a forward pass with ``training=True``.
        """
        weights = self._weights
        grad_outputs = self._attention * grad_logits
        grad_scores = grad_outputs * (self._votes - self._pooled)
        grads = {
            "attention": np.einsum("tb,dtbh->dh", grad_scores, self._states),
            "output": np.einsum("tb,dtbh->dh", grad_outputs, self._states),
            "output_bias": grad_logits.sum(keepdims=True),
            "state": np.zeros_like(weights["state"]),
        }
        grad_input_proj = np.empty((2, 3, *self._states.shape[1:]), self._states.dtype)
        for direction in (0, 1):
            grad_from_pooling = grad_outputs[..., None] * weights["output"][direction]
            grad_from_pooling += (
                grad_scores[..., None] * weights["attention"][direction]
            )
            grad_state = 0
            for t in reversed(self._times(direction)):
                prev_state, update, reset, hidden_proj, candidate = self._steps[
                    direction, t
                ]
                grad_state = grad_state + grad_from_pooling[t]
                grad_candidate = grad_state * update * (1 - candidate**2)
                grad_update = (
                    grad_state * (candidate - prev_state) * update * (1 - update)
                )
                grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
                grad_input_proj[direction, :, t] = (
                    grad_update,
                    grad_reset,
                    grad_candidate,
                )
                grad_hidden_proj = np.stack(
                    [grad_update, grad_reset, grad_candidate * reset]
                )
                grads["state"][direction] += prev_state.T @ grad_hidden_proj
                grad_from_gates = (
                    grad_hidden_proj @ weights["state"][direction].mT
                ).sum(axis=0)
                grad_state = grad_state * (1 - update) + grad_from_gates

        token_indices = self._windows[self._windows >= 0]
        grad_input_proj = grad_input_proj[:, :, self._windows >= 0]
        grads["input"] = self._inputs[token_indices].T @ grad_input_proj
        grads["gate_bias"] = grad_input_proj.sum(axis=2, keepdims=True)
        grad_tokens = (grad_input_proj @ weights["input"].mT).sum(axis=(0, 1))
        return grads, scatter_add_rows(token_indices, grad_tokens, len(self._inputs))


def scatter_add_rows(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum ``rows`` into a matrix of ``size`` rows at the given row ``indices``."""
    return np.column_stack(
        [np.bincount(indices, column, size) for column in rows.T]
    ).astype(rows.dtype)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *value.shape)) for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rates: dict[str, float]) -> None:
        self._steps += 1
        bias_correction = np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self._moments[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            self._weights[name] -= (
                learning_rates[name]
                * bias_correction
                * exp_avg
                / (np.sqrt(exp_avg_sq) + 1e-4)
            )
