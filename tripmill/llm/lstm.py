"""A bidirectional LSTM in NumPy that outputs one logit per sequence element.

Sequences are concatenated and passed with their `lengths`. Timestep t processes the t-th element
from each end of every sequence that is long enough, so no padding or truncation is needed.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tripmill.llm.words import lengths_to_offsets

_DIRECTIONS = np.arange(2)[:, None]


class BiLstm:
    """Bidirectional LSTM with `weights` stacked by direction and an input skip connection."""

    def __init__(
        self, input_size: int, hidden: int, seed: int = 0, dtype: type = np.float32
    ):
        self._random = np.random.default_rng(seed)
        # Gate order along the last axis: input, forget, output, cell candidate.
        initial_bias = np.tile(np.repeat([0, 1, 0, 0], hidden), (2, 1, 1))
        weights = {
            "input": self._random.normal(0, 0.05, (2, input_size, 4 * hidden)),
            "recurrent": self._random.normal(
                0, 0.5 / hidden**0.5, (2, hidden, 4 * hidden)
            ),
            "bias": initial_bias,
            "output": self._random.normal(0, 1 / hidden**0.5, (2, hidden, 1)),
            "direct": np.zeros(input_size),
        }
        self.weights = {name: values.astype(dtype) for name, values in weights.items()}

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row of the inputs."""
        return self._read_out(inputs, self._states(inputs, lengths))

    def fit(
        self,
        sequences: Sequence[tuple[np.ndarray, np.ndarray]],
        steps: int,
        batch_size: int = 24,
        learning_rate: float = 0.03,
    ) -> None:
        """Minimize cross-entropy on (inputs, labels) pairs using Adam with learning rate decay."""
        moment1 = {name: np.zeros_like(values) for name, values in self.weights.items()}
        moment2 = {name: np.zeros_like(values) for name, values in self.weights.items()}
        for step in range(1, steps + 1):
            batch_indices = self._random.integers(len(sequences), size=batch_size)
            inputs, labels = zip(
                *(sequences[index] for index in batch_indices), strict=True
            )
            lengths = np.array([len(sequence_labels) for sequence_labels in labels])
            gradients = self.gradients(
                np.vstack(inputs), lengths, np.concatenate(labels)
            )
            step_size = (
                learning_rate
                * min(1, 2 - 2 * step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
            )
            for name, gradient in gradients.items():
                moment1[name] += 0.1 * (gradient - moment1[name])
                moment2[name] += 0.01 * (gradient**2 - moment2[name])
                direction = (
                    moment1[name] / (1 - 0.9**step) / (np.sqrt(moment2[name]) + 1e-6)
                )
                self.weights[name] -= step_size * direction

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy using backpropagation through time."""
        tape = []
        states = self._states(inputs, lengths, tape)
        d_logits = (_sigmoid(self._read_out(inputs, states)) - labels) / len(labels)
        dh_output = d_logits[:, None] * self.weights["output"].mT
        d_preacts = np.zeros(
            (2, len(inputs), self.weights["bias"].shape[2]), states.dtype
        )
        prev_states = np.zeros_like(states)
        dh_next, dc_next = np.zeros((2, 2, len(lengths), states.shape[2]), states.dtype)
        for rows, prev_state, prev_cell, gates, candidate, tanh_cell in reversed(tape):
            active = np.s_[:, : rows.shape[1]]
            in_gate, forget_gate, out_gate = _split_gates(gates)
            dh = dh_next[active] + dh_output[_DIRECTIONS, rows]
            dc = dc_next[active] + dh * out_gate * (1 - tanh_cell**2)
            d_gates = np.dstack([dc * candidate, dc * prev_cell, dh * tanh_cell])
            d_preact = np.dstack(
                [d_gates * gates * (1 - gates), dc * in_gate * (1 - candidate**2)]
            )
            d_preacts[_DIRECTIONS, rows], prev_states[_DIRECTIONS, rows] = (
                d_preact,
                prev_state,
            )
            dh_next[active], dc_next[active] = (
                d_preact @ self.weights["recurrent"].mT,
                dc * forget_gate,
            )
        return {
            "input": inputs.T @ d_preacts,
            "recurrent": prev_states.mT @ d_preacts,
            "bias": d_preacts.sum(axis=1, keepdims=True),
            "output": states.mT @ d_logits[:, None],
            "direct": d_logits @ inputs,
        }

    def _states(
        self, inputs: np.ndarray, lengths: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        hidden = self.weights["recurrent"].shape[1]
        input_proj = inputs @ self.weights["input"]
        input_proj += self.weights["bias"]
        states = np.zeros((2, len(inputs), hidden), input_proj.dtype)
        state = cell = np.zeros((2, len(lengths), hidden), input_proj.dtype)
        for rows in _iter_timesteps(lengths):
            prev_state = state[:, : rows.shape[1]]
            prev_cell = cell[:, : rows.shape[1]]
            preact = (
                input_proj[_DIRECTIONS, rows] + prev_state @ self.weights["recurrent"]
            )
            gates = _sigmoid(preact[..., : 3 * hidden])
            candidate = np.tanh(preact[..., 3 * hidden :])
            in_gate, forget_gate, out_gate = _split_gates(gates)
            cell = forget_gate * prev_cell + in_gate * candidate
            tanh_cell = np.tanh(cell)
            states[_DIRECTIONS, rows] = state = out_gate * tanh_cell
            if tape is not None:
                tape.append((rows, prev_state, prev_cell, gates, candidate, tanh_cell))
        return states

    def _read_out(self, inputs: np.ndarray, states: np.ndarray) -> np.ndarray:
        return (states @ self.weights["output"]).sum(
            axis=(0, 2)
        ) + inputs @ self.weights["direct"]


def _iter_timesteps(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each timestep's row indices for both directions, with the longest sequences first."""
    offsets = lengths_to_offsets(lengths)
    order = np.argsort(-lengths, kind="stable")
    endpoints = np.stack([offsets[order], offsets[order + 1] - 1])
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    for step, count in enumerate(active_counts):
        yield endpoints[:, :count] + [[step], [-step]]


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    width = gates.shape[2] // 3
    return gates[..., :width], gates[..., width : 2 * width], gates[..., 2 * width :]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
