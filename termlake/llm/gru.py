"""A bidirectional gated recurrent unit (GRU) network for per-byte classification, and its training loop."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Symbol used to pad a window after its last byte.
PADDING = 256
UPDATE, RESET, CANDIDATE = range(3)
DIRECTIONS = (slice(None), slice(None, None, -1))

# Standard Adam hyperparameters (beta1, beta2, epsilon).
ADAM_DECAY = 0.9
ADAM_SQUARE_DECAY = 0.999
ADAM_EPSILON = 1e-8


class _StepActivations(NamedTuple):
    """Activations of one time step, each with shape (windows, units)."""

    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteGru(NamedTuple):
    """GRU weights. Methods take ``symbols`` with shape (positions, windows) and process the windows as a batch."""

    inputs: np.ndarray  # direction, gate, symbol, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class, 1

    @classmethod
    def untrained(
        cls, units: int, class_count: int, rng: np.random.Generator
    ) -> ByteGru:
        inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, units))
        inputs[:, UPDATE] += np.linspace(
            -1, 3, units
        )  # Bias the units to range from short-term to long-term memory
        inputs[:, UPDATE, PADDING] = (
            1000  # Saturate the gate so padding preserves the state and gets no gradient
        )
        recurrent = rng.normal(0, units**-0.5, (2, 3, units, units))
        outputs = rng.normal(0, units**-0.5, (2, class_count, units))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, outputs, np.zeros((class_count, 1)))
            )
        )

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (positions, classes, windows). Padded positions are 0."""
        return self._read_out(
            symbols, [self._sweep(direction, symbols) for direction in range(2)]
        )

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Compute the gradient of the mean per-byte cross-entropy loss, given one label per window."""
        activations = [list(self._sweep(direction, symbols)) for direction in range(2)]
        is_byte = symbols != PADDING
        d_logits = self._read_out(symbols, activations)
        d_logits[:, labels, np.arange(len(labels))] -= is_byte
        d_logits /= is_byte.sum()
        direction_grads = [
            self._backpropagate(
                direction, activations[direction], symbols[order], d_logits[order]
            )
            for direction, order in enumerate(DIRECTIONS)
        ]
        return ByteGru(
            *map(np.stack, zip(*direction_grads)), d_logits.sum((0, 2))[:, None]
        )

    def _sweep(self, direction: int, symbols: np.ndarray) -> Iterator[_StepActivations]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((symbols.shape[1], inputs.shape[-1]), inputs.dtype)
        for step_symbols in symbols[DIRECTIONS[direction]]:
            input_proj = inputs.take(step_symbols, axis=1)
            hidden_proj = state @ recurrent
            gates = input_proj[:CANDIDATE]
            candidate = input_proj[CANDIDATE]
            gates += hidden_proj[:CANDIDATE]
            _sigmoid_in_place(gates)
            candidate += gates[RESET] * hidden_proj[CANDIDATE]
            np.tanh(candidate, out=candidate)
            prev_state = state
            state = candidate + gates[UPDATE] * (state - candidate)
            yield _StepActivations(
                prev_state,
                gates[UPDATE],
                gates[RESET],
                hidden_proj[CANDIDATE],
                candidate,
                state,
            )

    def _read_out(self, symbols: np.ndarray, activations: list) -> np.ndarray:
        scores = np.tile(self.bias, (len(symbols), 1, symbols.shape[1]))
        for outputs, order, steps in zip(self.outputs, DIRECTIONS, activations):
            for score, step in zip(scores[order], steps):
                score += outputs @ step.state.T
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (symbols != PADDING)[:, None] / scores.sum(1, keepdims=True)
        return scores

    def _backpropagate(
        self,
        direction: int,
        steps: list[_StepActivations],
        symbols: np.ndarray,
        d_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate through time and return one direction's input, recurrent and output weight gradients."""
        prev_state, update, reset, hidden_proj, candidate, state = map(
            np.stack, zip(*steps)
        )
        candidate_deriv = (1 - update) * (1 - candidate**2)
        update_deriv = (prev_state - candidate) * update * (1 - update)
        reset_deriv = candidate_deriv * hidden_proj * reset * (1 - reset)
        input_proj_deriv = np.stack((update_deriv, reset_deriv, candidate_deriv))
        hidden_proj_deriv = np.stack(
            (update_deriv, reset_deriv, candidate_deriv * reset)
        )

        d_state = d_logits.transpose(0, 2, 1) @ self.outputs[direction]
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1)
        for t in range(len(steps) - 1, 0, -1):
            d_state[t - 1] += d_state[t] * update[t] + (
                (d_state[t] * hidden_proj_deriv[:, t]) @ recurrent_transposed
            ).sum(0)

        units = state.shape[-1]
        one_hot = (symbols.ravel() == np.arange(PADDING + 1)[:, None]).astype(
            state.dtype
        )
        return (
            one_hot @ (d_state * input_proj_deriv).reshape(3, -1, units),
            prev_state.reshape(-1, units).T
            @ (d_state * hidden_proj_deriv).reshape(3, -1, units),
            (d_logits @ state).sum(0),
        )


def train(
    network: ByteGru,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> ByteGru:
    """Train ``network`` in place on (symbols, labels) batches with Adam, gradient clipping and learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in zip(range(1, steps + 1), batches):
        gradients = network.gradients(*batch)
        clip_divisor = max(
            1.0, float(sum(np.square(gradient).sum() for gradient in gradients)) ** 0.5
        )
        bias_correction = (1 - ADAM_SQUARE_DECAY**step) ** 0.5 / (1 - ADAM_DECAY**step)
        step_size = (
            learning_rate * bias_correction * min(1.0, 2 * (steps + 1 - step) / steps)
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += (1 - ADAM_DECAY) * (gradient / clip_divisor - m)
            v += (1 - ADAM_SQUARE_DECAY) * (np.square(gradient / clip_divisor) - v)
            weights -= step_size * m / (np.sqrt(v) + ADAM_EPSILON)
    return network


def _sigmoid_in_place(values: np.ndarray) -> None:
    """Apply the sigmoid in place using tanh, which is vectorized and cannot overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
