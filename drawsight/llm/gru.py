"""Task-local training and scoring for a gated recurrent unit (GRU) language model (Cho et al., 2014).

The output layer is a class-factored softmax (Goodman, 2001): one softmax predicts the next symbol's class, and a
second predicts the symbol within that class. Text is batched into parallel streams, so every time step is a matrix
multiplication. Symbol 0 marks the end of a document and resets the hidden state.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from drawsight.llm.ragged import RaggedArray, lengths_to_offsets, ranges

END_SYMBOL = 0
BPTT_STEPS = 16
BATCH_SIZE = 512
LEARNING_RATE = 0.02

_MIN_UPDATES = 64
_SCORED_AT_A_TIME = 8192


@dataclass(frozen=True)
class GruNetwork:
    """The model architecture: the hidden state size and the boundaries of each class of consecutive symbols.

    Parameters are stored in one flat float32 array so that they are easy to update, serialize and average.
    """

    hidden: int
    class_bounds: np.ndarray

    def initial(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution given by ``frequencies``."""
        parameters = np.zeros(sum(map(math.prod, self._shapes.values())), np.float32)
        parts = self._parts(parameters)
        rng = np.random.default_rng(seed)
        for name in ("embedding", "input", "recurrent"):
            parts[name][:] = rng.normal(0, self.hidden**-0.5, parts[name].shape)
        # Spread the update gate biases so that units retain state over timescales from one word to hundreds.
        parts["gate_bias"][: self.hidden, 0] = np.linspace(0, 4, self.hidden)
        parts["symbol_bias"][:, 0] = np.log(frequencies / frequencies.sum())
        parts["class_bias"][:, 0] = np.log(
            np.add.reduceat(frequencies, self.class_bounds[:-1]) / frequencies.sum()
        )
        return parameters

    def log_likelihoods(
        self, parameters: np.ndarray, documents: RaggedArray
    ) -> np.ndarray:
        """Return each document's log-likelihood (natural log). The hidden state is carried across the whole document."""
        parts = self._parts(parameters)
        lengths = documents.lengths
        # Sort documents longest first and assign each to a stream by its start offset in their concatenation.
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths[order])[:-1]
        stride = max(-(-len(documents.values) // BATCH_SIZE), lengths.max() // 2)
        _, first_docs, stream_ids = np.unique(
            starts // stride, return_index=True, return_inverse=True
        )
        steps = ranges(starts - starts[first_docs][stream_ids], lengths[order])
        flat_indices = steps.values * len(first_docs) + stream_ids[steps.owners]
        batch = np.full(
            (steps.values.max() + 2, len(first_docs)),
            END_SYMBOL,
            documents.values.dtype,
        )
        batch[1:].reshape(-1)[flat_indices] = documents.take(order).values
        stream_lengths = np.bincount(stream_ids, lengths[order])

        scores = np.zeros(batch[1:].shape, np.float32)
        state = np.zeros((self.hidden, len(first_docs)), parameters.dtype)
        step = 0
        while len(active := np.flatnonzero(stream_lengths > step)):
            window = batch[step : step + _SCORED_AT_A_TIME // len(active) + 2, active]
            states, _ = self._recur(parts, window[:-1], state[:, active])
            log_probs = self._output(
                parts, _flatten_states(states), window[1:].ravel()
            )[0]
            scores[step : step + len(states), active], state[:, active] = (
                log_probs.reshape(len(states), -1),
                states[-1],
            )
            step += len(states)
        return steps.sums(scores.ravel()[flat_indices])[np.argsort(order)]

    def gradient(
        self, parameters: np.ndarray, window: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's mean negative log-likelihood, and the hidden state for the next window.

        ``window`` has shape (steps, streams). Backpropagation through time is truncated at its first row.
        """
        hidden_size = self.hidden
        gradient = np.zeros_like(parameters)
        parts = self._parts(parameters)
        grads = self._parts(gradient)
        states, (embedded, carry_masks, prev_states, hidden_projs, gates) = self._recur(
            parts, window[:-1], state
        )
        d_states = self._output(
            parts, _flatten_states(states), window[1:].ravel(), grads
        )[1]
        d_states = np.ascontiguousarray(
            d_states.reshape(len(states), -1, hidden_size).transpose(0, 2, 1)
        )

        d_input_projs = np.empty_like(gates)
        d_hidden_projs = np.empty_like(gates)
        d_next = 0
        for step in reversed(range(len(states))):
            update, reset, candidate = gates[step].reshape(3, hidden_size, -1)
            d_update, d_reset, d_candidate = d_input_projs[step].reshape(
                3, hidden_size, -1
            )
            d_hidden = d_states[step] + d_next
            d_skip = d_hidden * update
            d_hidden -= d_skip
            np.multiply(d_hidden, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_hidden * update, prev_states[step] - candidate, out=d_update)
            d_candidate_proj = np.multiply(
                d_candidate, reset, out=d_hidden_projs[step, 2 * hidden_size :]
            )
            np.multiply(
                d_candidate_proj * hidden_projs[step, 2 * hidden_size :],
                1 - reset,
                out=d_reset,
            )
            d_hidden_projs[step, : 2 * hidden_size] = d_input_projs[
                step, : 2 * hidden_size
            ]
            d_next = (
                parts["recurrent"].T @ d_hidden_projs[step] + d_skip
            ) * carry_masks[step]

        grads["recurrent"][:] = (d_hidden_projs @ prev_states.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads["input"][:] = (d_input_projs @ embedded).sum(axis=0)
        grads["gate_bias"][:, 0] = d_input_projs.sum(axis=0).sum(axis=1)
        d_embedded = parts["input"].T @ d_input_projs
        inputs = window[:-1].ravel().astype(np.intp)
        for unit in range(hidden_size):
            grads["embedding"][:, unit] = np.bincount(
                inputs, d_embedded[:, unit].ravel(), self.class_bounds[-1]
            )
        return gradient / len(inputs), states[-1]

    @property
    def _shapes(self) -> dict[str, tuple[int, int]]:
        hidden_size = self.hidden
        num_classes = len(self.class_bounds) - 1
        vocab_size = int(self.class_bounds[-1])
        return {
            "embedding": (vocab_size, hidden_size),
            "input": (3 * hidden_size, hidden_size),
            "recurrent": (3 * hidden_size, hidden_size),
            "gate_bias": (3 * hidden_size, 1),
            "class": (num_classes, hidden_size),
            "class_bias": (num_classes, 1),
            "symbol": (vocab_size, hidden_size),
            "symbol_bias": (vocab_size, 1),
        }

    def _parts(self, parameters: np.ndarray) -> dict[str, np.ndarray]:
        views = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in self._shapes.values()])
        )
        return {
            name: view.reshape(shape)
            for (name, shape), view in zip(self._shapes.items(), views)
        }

    def _recur(
        self, parts: dict[str, np.ndarray], inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Run the forward pass. Return the hidden states, shaped (steps, units, streams), and a backpropagation cache."""
        hidden_size = self.hidden
        embedded = parts["embedding"].take(inputs, axis=0)
        gates = parts["input"] @ embedded.transpose(0, 2, 1)
        gates += parts["gate_bias"]
        carry_masks = (inputs != END_SYMBOL).astype(state.dtype)
        hidden_projs = np.empty_like(gates)
        prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
        for mask, prev_state, hidden_proj, gate, next_state in zip(
            carry_masks, prev_states, hidden_projs, gates, states
        ):
            np.dot(
                parts["recurrent"],
                np.multiply(state, mask, out=prev_state),
                out=hidden_proj,
            )
            sigmoid_gates = gate[: 2 * hidden_size]
            candidate = gate[2 * hidden_size :]
            sigmoid_gates += hidden_proj[: 2 * hidden_size]
            sigmoid_gates *= 0.5
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += sigmoid_gates[hidden_size:] * hidden_proj[2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=next_state)
            state *= sigmoid_gates[:hidden_size]
            state += candidate
        return states, (embedded, carry_masks, prev_states, hidden_projs, gates)

    def _output(
        self,
        parts: dict[str, np.ndarray],
        states: np.ndarray,
        targets: np.ndarray,
        grads: dict | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log-probability.

        If ``grads`` is given, write the output layers' gradients into it and also return the hidden state gradients.
        """
        bounds = self.class_bounds
        classes = np.repeat(
            np.arange(len(bounds) - 1, dtype=np.uint16), np.diff(bounds)
        ).take(targets)
        order = np.argsort(classes, kind="stable")
        states, targets, classes = (
            states.take(order, axis=0),
            targets[order],
            classes[order],
        )
        log_probs = np.zeros(len(order), states.dtype)
        d_states = np.zeros_like(states) if grads else None

        def apply_softmax(
            layer: str, units: slice, tokens: slice, labels: np.ndarray
        ) -> None:
            weights = parts[layer][units]
            inputs = states[tokens]
            logits = weights @ inputs.T
            logits += parts[f"{layer}_bias"][units]
            logits -= logits.max(axis=0)
            label_indices = labels * len(inputs) + np.arange(len(inputs))
            label_logits = logits.take(label_indices)
            exp_sums = np.exp(logits, out=logits).sum(axis=0)
            log_probs[tokens] += label_logits - np.log(exp_sums)
            if grads:
                logits *= 1 / exp_sums
                logits.reshape(-1)[label_indices] -= 1
                grads[layer][units], grads[f"{layer}_bias"][units, 0] = (
                    logits @ inputs,
                    logits.sum(axis=1),
                )
                d_states[tokens] += logits.T @ weights

        apply_softmax("class", slice(None), slice(None), classes.astype(np.intp))
        class_offsets = np.searchsorted(classes, np.arange(len(bounds)))
        for low, high, start, end in zip(
            bounds, bounds[1:], class_offsets, class_offsets[1:]
        ):
            if start < end and high - low > 1:
                apply_softmax(
                    "symbol",
                    slice(low, high),
                    slice(start, end),
                    targets[start:end] - low,
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            d_states.take(inverse_order, axis=0) if grads else None
        )


class AdamTrainer:
    """Trains a task-local copy of the parameters with the Adam optimizer (Kingma and Ba, 2015)."""

    def __init__(
        self,
        network: GruNetwork,
        parameters: np.ndarray,
        learning_rate: float = LEARNING_RATE,
    ):
        self.parameters = parameters.copy()
        self.symbols_seen = 0
        self._network = network
        self._rate = learning_rate
        self._updates = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated documents. Short inputs use a smaller batch to get enough updates."""
        batch_size = int(
            np.clip(len(symbols) // (BPTT_STEPS * _MIN_UPDATES), 1, BATCH_SIZE)
        )
        num_steps = -(-len(symbols) // batch_size)
        batch = symbols.take(
            np.arange(-1, num_steps)[:, None] + num_steps * np.arange(batch_size),
            mode="wrap",
        )
        state = np.zeros((self._network.hidden, batch_size), np.float32)
        for step in range(0, num_steps, BPTT_STEPS):
            window = batch[step : step + BPTT_STEPS + 1]
            gradient, state = self._network.gradient(self.parameters, window, state)
            self._update(
                gradient,
                self._rate * (window[1:].size / (BPTT_STEPS * BATCH_SIZE)) ** 0.25,
            )
        self.symbols_seen += len(symbols)

    def _update(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient + 1e-12 - self._square)
        learning_rate *= math.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        self.parameters -= learning_rate * self._mean / np.sqrt(self._square)


def _flatten_states(states: np.ndarray) -> np.ndarray:
    return states.transpose(0, 2, 1).reshape(-1, states.shape[1])
