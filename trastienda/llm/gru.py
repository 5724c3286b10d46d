"""A bidirectional gated recurrent network (Cho et al., 2014) that labels every byte of a window.

For a byte ``x`` and the previous hidden state ``h``, each direction computes

    update    = clip(inputs[0][x] + h @ recurrent[0], 0, 1)
    reset     = clip(inputs[1][x] + h @ recurrent[1], 0, 1)
    candidate = tanh(inputs[2][x] + reset * (h @ recurrent[2]))
    h        += update * (candidate - h)

and a position's logits are the sum of both directions' ``h @ outputs``. The gates are hard
sigmoids, which cost a tenth as much as smooth sigmoids and can reach exactly zero. Padding forces
the update gate to zero, so it leaves the hidden state unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
_CLOSED_GATE_LOGIT = -1e4
_UPDATE, _RESET, _CANDIDATE = range(3)
# Gates span only [0, 1], so they use smaller initial weights and learning rates than the candidate.
_GATE_SCALES = np.array([0.2, 0.4, 1], np.float32)[:, None, None]
_MAX_GRADIENT_NORM = 1.0
_MOMENTUM, _VARIANCE_MOMENTUM = 0.9, 0.99


class GruNetwork(NamedTuple):
    """The weights of a bidirectional GRU.

    Except for ``bias``, the first axis is the direction. The second axis of ``inputs`` and
    ``recurrent`` is the gate.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_units: int, n_labels: int, rng: np.random.Generator
    ) -> GruNetwork:
        """Initialize random weights, varying the update gate biases to cover several time scales."""
        inputs = rng.normal(0, 0.5, (2, 3, PADDING + 1, n_units)) * _GATE_SCALES
        inputs[:, _UPDATE] += np.geomspace(0.05, 0.6, n_units)
        inputs[:, _RESET] += 0.5
        inputs[:, _UPDATE, PADDING] = _CLOSED_GATE_LOGIT
        recurrent = (
            rng.normal(0, 1 / n_units**0.5, (2, 3, n_units, n_units)) * _GATE_SCALES
        )
        outputs = rng.normal(0, 1 / n_units**0.5, (2, n_units, n_labels))
        weights = inputs, recurrent, outputs, np.zeros(n_labels)
        return cls(*(param.astype(np.float32) for param in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by (label, position, window) for equal-length windows."""
        symbols = np.ascontiguousarray(windows.T, np.intp)
        logits = np.empty((len(symbols), len(self.bias), len(windows)), self.bias.dtype)
        logits[:] = self.bias[:, None]
        for direction, step in enumerate((1, -1)):
            _accumulate_logits(self, direction, symbols[::step], logits[::step])
        return _softmax(logits, axis=1).transpose(1, 0, 2)

    def loss_and_gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, GruNetwork]:
        """Return the mean per-byte cross-entropy against the window labels, and its gradient."""
        symbols = windows.T
        activations = [
            _Activations(
                *map(np.stack, zip(*_forward_steps(self, direction, symbols[::step])))
            )
            for direction, step in enumerate((1, -1))
        ]
        states = activations[0].states, activations[1].states[::-1]
        probs = _softmax(sum(map(np.matmul, states, self.outputs)) + self.bias, axis=2)

        loss_weights = (symbols != PADDING) / np.count_nonzero(symbols != PADDING)
        label_index = np.s_[:, np.arange(len(labels)), labels]
        loss = -np.sum(loss_weights * np.log(np.maximum(probs[label_index], 1e-30)))
        probs[label_index] -= 1
        grad_logits = probs * loss_weights[..., None].astype(probs.dtype)

        grads_by_direction = (
            _backpropagate(
                self,
                direction,
                symbols[::step],
                activations[direction],
                grad_logits[::step],
            )
            for direction, step in enumerate((1, -1))
        )
        return loss, GruNetwork(
            *map(np.stack, zip(*grads_by_direction)), grad_logits.sum(axis=(0, 1))
        )


def train(
    network: GruNetwork,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> GruNetwork:
    """Train a copy of the network on batches of windows and labels.

    Uses Adam (Kingma and Ba, 2015) with gradient clipping and linear learning rate decay to zero.
    """
    network = GruNetwork(*map(np.copy, network))
    means, variances = ([np.zeros_like(param) for param in network] for _ in range(2))
    for step, batch in zip(range(1, steps + 1), batches):
        _, gradient = network.loss_and_gradient(*batch)
        norm = sum(np.vdot(grad, grad) for grad in gradient) ** 0.5
        clip_factor = _MAX_GRADIENT_NORM / max(norm, _MAX_GRADIENT_NORM)
        bias_correction = (1 - _VARIANCE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        step_size = learning_rate * bias_correction * (1 - (step - 1) / steps)
        for weights, grad, mean, variance, lr_scale in zip(
            network, gradient, means, variances, (_GATE_SCALES, _GATE_SCALES, 1, 1)
        ):
            mean += (1 - _MOMENTUM) * (clip_factor * grad - mean)
            variance += (1 - _VARIANCE_MOMENTUM) * (
                (clip_factor * grad) ** 2 - variance
            )
            weights -= step_size * lr_scale * mean / (np.sqrt(variance) + 1e-8)
    return network


def _accumulate_logits(
    network: GruNetwork, direction: int, symbols: np.ndarray, logits: np.ndarray
) -> None:
    """Add one direction's outputs to ``logits`` in place.

    This is the inference version of :func:`_forward_steps`: it stores no activations and uses one
    matrix product per position.
    """
    inputs = np.hstack(network.inputs[direction])
    n_units = network.outputs.shape[1]
    weights = np.hstack(
        [*network.recurrent[direction], network.outputs[direction]]
    ).T.copy()
    state, projections = (
        np.zeros((n, symbols.shape[1]), inputs.dtype) for n in (n_units, len(weights))
    )
    embeddings = np.empty((symbols.shape[1], 3 * n_units), inputs.dtype)
    sigmoid_gates, candidate, outputs = np.split(
        projections, [2 * n_units, 3 * n_units]
    )
    update, reset = np.split(sigmoid_gates, 2)
    gate_inputs, candidate_inputs = np.split(embeddings.T, [2 * n_units])
    for step_symbols, step_logits in zip(symbols, logits):
        inputs.take(step_symbols, axis=0, out=embeddings, mode="clip")
        sigmoid_gates += gate_inputs
        sigmoid_gates.clip(0, 1, out=sigmoid_gates)
        candidate *= reset
        candidate += candidate_inputs
        np.tanh(candidate, out=candidate)
        candidate -= state
        candidate *= update
        state += candidate
        np.dot(weights, state, out=projections)
        step_logits += outputs


class _Activations(NamedTuple):
    """One direction's activations at a single time step, or stacked in processing order.

    ``recalled`` is the candidate's recurrent term before the reset gate is applied.
    """

    states: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


def _forward_steps(
    network: GruNetwork, direction: int, symbols: np.ndarray
) -> Iterator[_Activations]:
    inputs = network.inputs[direction]
    recurrent = network.recurrent[direction]
    state = np.zeros((symbols.shape[1], inputs.shape[-1]), inputs.dtype)
    for step_symbols in symbols:
        gates = inputs.take(step_symbols, axis=1)
        recurrent_terms = state @ recurrent
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoid_gates += recurrent_terms[:_CANDIDATE]
        sigmoid_gates.clip(0, 1, out=sigmoid_gates)
        candidate += gates[_RESET] * recurrent_terms[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        state = state + gates[_UPDATE] * (candidate - state)
        yield _Activations(state, gates, recurrent_terms[_CANDIDATE])


def _backpropagate(
    network: GruNetwork,
    direction: int,
    symbols: np.ndarray,
    activations: _Activations,
    grad_logits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Backpropagate through time for one direction's input, recurrent and output gradients."""
    prev_states = np.concatenate(
        [np.zeros_like(activations.states[:1]), activations.states[:-1]]
    )
    update, reset, candidate = activations.gates.swapaxes(0, 1)

    # Derivatives of each step's new state with respect to its three pre-activations.
    d_candidate = update * (1 - candidate**2)
    d_update = (candidate - prev_states) * ((update > 0) & (update < 1))
    d_reset = d_candidate * activations.recalled * ((reset > 0) & (reset < 1))
    d_recurrent_terms = np.stack([d_update, d_reset, d_candidate * reset])

    grad_states = grad_logits @ network.outputs[direction].T
    recurrent_transposed = network.recurrent[direction].swapaxes(1, 2)
    for step in range(len(symbols) - 1, 0, -1):
        grad = grad_states[step]
        grad_states[step - 1] += grad * (1 - update[step]) + sum(
            grad * d_recurrent_terms[:, step] @ recurrent_transposed
        )

    def flatten_steps(values: np.ndarray) -> np.ndarray:
        return values.reshape(*values.shape[:-3], -1, values.shape[-1])

    order = np.argsort(symbols.ravel(), kind="stable")
    unique_symbols, starts = np.unique(symbols.ravel()[order], return_index=True)
    grad_preactivations = flatten_steps(
        grad_states * np.stack([d_update, d_reset, d_candidate])
    )
    grad_inputs = np.zeros_like(network.inputs[direction])
    grad_inputs[:, unique_symbols] = np.add.reduceat(
        grad_preactivations[:, order], starts, axis=1
    )
    grad_recurrent = flatten_steps(prev_states).T @ flatten_steps(
        grad_states * d_recurrent_terms
    )
    return (
        grad_inputs,
        grad_recurrent,
        flatten_steps(activations.states).T @ flatten_steps(grad_logits),
    )


def _softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Compute the softmax in place, overwriting ``logits``."""
    logits -= logits.max(axis, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs /= probs.sum(axis, keepdims=True)
    return probs
