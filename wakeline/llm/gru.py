"""A GRU language model over token IDs, with a class-factored softmax.

The probability of a token is P(class) * P(token | class), which takes two small softmaxes instead
of one over the full vocabulary. Hidden states are stored as columns, one for each sequence in the
batch.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from wakeline.llm.words import lengths_to_offsets, time_major_order, owners

END = 0

_SCORED_AT_ONCE = 16_384

# Chosen to balance series truncation error against rounding error in ``_fast_shifted_exp``.
_HALVINGS = 7


class Gru:
    """A GRU whose weights are views into one flat vector, so replicas are easy to average.

    Class ``c`` covers the token IDs in ``[classes[c], classes[c + 1])``. Every sequence ends with
    the ``END`` token, which is also the first input of the next sequence, with a zero state.
    """

    def __init__(
        self, classes: np.ndarray, hidden_size: int, vector: np.ndarray | None = None
    ):
        self.classes, self.hidden = classes, hidden_size
        self._class_of = owners(classes).astype(np.int16)
        vocab_size = classes[-1]
        gate_size = 3 * hidden_size
        # Where a matrix has ``hidden_size + 1`` columns, the last one is the bias.
        shapes = [
            (vocab_size, hidden_size),
            (gate_size, hidden_size + 1),
            (gate_size, hidden_size),
            (len(classes) - 1, hidden_size + 1),
            (vocab_size, hidden_size + 1),
        ]
        offsets = lengths_to_offsets([rows * columns for rows, columns in shapes])
        self.vector = np.zeros(offsets[-1], np.float32) if vector is None else vector
        self.embedding, self.entry, self.recurrence, self.to_class, self.to_token = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.vector, offsets[1:-1]), shapes)
        )

    @classmethod
    def untrained(
        cls, classes: np.ndarray, hidden_size: int, counts: np.ndarray, seed: int
    ) -> "Gru":
        """Randomly initialise a network near the unigram model of ``counts`` (all positive)."""
        network = cls(classes, hidden_size)
        network.vector[:] = np.random.default_rng(seed).normal(
            0, 0.1, len(network.vector)
        )
        class_counts = np.add.reduceat(counts, classes[:-1])
        network.to_class[:, -1] = np.log(class_counts / class_counts.sum())
        network.to_token[:, -1] = np.log(counts / class_counts[network._class_of])
        # Spread the update gate biases so the units cover both short and long timescales.
        network.entry[hidden_size : 2 * hidden_size, -1] = np.linspace(
            -2, 3, hidden_size
        )
        return network

    def log_probabilities(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability given the earlier tokens in its sequence."""
        order, step_offsets = time_major_order(offsets)
        inputs = np.roll(tokens, 1)[order]
        targets = tokens[order]
        state = np.zeros((self.hidden, len(offsets) - 1), self.vector.dtype)
        log_probs = np.empty(len(tokens), self.vector.dtype)
        window_starts = np.flatnonzero(
            np.diff(step_offsets[:-1] // _SCORED_AT_ONCE, prepend=-1)
        )
        embedding = self._padded_embedding()
        for first, last in pairwise([*window_starts, len(step_offsets) - 1]):
            window = slice(step_offsets[first], step_offsets[last])
            input_proj = self.entry @ embedding.take(inputs[window], axis=0).T
            states = np.empty((self.hidden, input_proj.shape[1]), state.dtype)
            for start, end in pairwise(
                (step_offsets[first : last + 1] - window.start).tolist()
            ):
                state, *_ = self._step(
                    input_proj[:, start:end], state[:, : end - start]
                )
                states[:, start:end] = state
            log_probs[order[window]] = self._predict(states, targets[window])[0]
        return log_probs

    def gradients(
        self, tokens: np.ndarray, lanes: int, window: int
    ) -> Iterator[np.ndarray]:
        """Run truncated backpropagation over concatenated sequences split into ``lanes`` streams.

        Yields the gradient of the summed loss for every ``window`` steps, using the weights current
        at that point. Hidden states carry over to the next window; gradients do not.
        """
        length = -(-len(tokens) // lanes)
        inputs, targets = (
            np.resize(ids, (lanes, length)).T for ids in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((self.hidden, lanes), self.vector.dtype)
        gradient = Gru(self.classes, self.hidden, np.zeros_like(self.vector))
        for start in range(0, length, window):
            gradient.vector[:] = 0
            steps = slice(start, start + window)
            state = self._backpropagate(inputs[steps], targets[steps], state, gradient)
            yield gradient.vector

    def _padded_embedding(self) -> np.ndarray:
        """Return the embedding matrix with a column of ones appended for the bias term."""
        return np.hstack([self.embedding, np.ones_like(self.embedding[:, :1])])

    def _step(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next state, reset gate, update gate, recurrent term and candidate state."""
        split = 2 * self.hidden
        hidden_proj = self.recurrence @ state
        gates = hidden_proj[:split]
        recurrent = hidden_proj[split:]
        gates += input_proj[:split]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        reset = gates[: self.hidden]
        update = gates[self.hidden :]
        candidate = np.tanh(input_proj[split:] + reset * recurrent)
        return (
            candidate + update * (state - candidate),
            reset,
            update,
            recurrent,
            candidate,
        )

    def _backpropagate(self, inputs, targets, state, gradient: "Gru") -> np.ndarray:
        embedded = self._padded_embedding().take(inputs, axis=0)
        carry_masks = (inputs != END).astype(state.dtype)
        cache = []
        for vectors, carry_mask in zip(embedded, carry_masks):
            prev_state = state * carry_mask
            state, *activations = self._step(self.entry @ vectors.T, prev_state)
            cache.append((state, prev_state, *activations))
        _, grad_outputs = self._predict(
            np.hstack([step[0] for step in cache]), targets.ravel(), gradient
        )

        grad_next = 0
        grad_inputs = np.empty((self.hidden, *inputs.shape), state.dtype)
        grad_outputs = grad_outputs.reshape(grad_inputs.shape)
        grad_proj = np.empty((3 * self.hidden, inputs.shape[1]), state.dtype)
        grad_reset, grad_update, grad_candidate = np.split(grad_proj, 3)
        for step in reversed(range(len(inputs))):
            _, prev_state, reset, update, recurrent, candidate = cache[step]
            grad_state = grad_outputs[:, step] + grad_next
            grad_carry = grad_state * update
            grad_tanh = grad_state - grad_carry
            np.multiply(grad_tanh, 1 - candidate * candidate, out=grad_candidate)
            grad_recurrent = grad_candidate * reset
            np.multiply(grad_recurrent * recurrent, 1 - reset, out=grad_reset)
            np.multiply(grad_tanh * update, prev_state - candidate, out=grad_update)
            gradient.entry += grad_proj @ embedded[step]
            grad_inputs[:, step] = self.entry[:, :-1].T @ grad_proj
            # The hidden projection has the same gate gradients, but reset scales its candidate part.
            grad_candidate[:] = grad_recurrent
            gradient.recurrence += grad_proj @ prev_state.T
            grad_next = (grad_carry + self.recurrence.T @ grad_proj) * carry_masks[step]
        input_ids = inputs.ravel().astype(np.intp)
        for unit, values in enumerate(grad_inputs):
            gradient.embedding[:, unit] = np.bincount(
                input_ids, values.ravel(), self.classes[-1]
            )
        return state

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Gru | None" = None
    ):
        """Return target log probabilities and, if accumulating ``gradient``, state gradients."""
        order = np.argsort(self._class_of.take(targets), kind="stable")
        targets = targets.take(order)
        columns = np.arange(len(order))
        class_ids = self._class_of.take(targets).astype(np.intp)
        group_offsets = lengths_to_offsets(
            np.bincount(class_ids, minlength=len(self.to_class))
        )
        positions = targets - self.classes.take(class_ids)
        cells = (
            positions * np.diff(group_offsets).take(class_ids)
            + columns
            - group_offsets.take(class_ids)
        )
        grouped = np.ones((self.hidden + 1, len(order)), states.dtype)
        states.take(order, axis=1, out=grouped[:-1], mode="clip")
        grad_weights = gradient and gradient.to_class
        log_probs, grad_states = _softmax(
            self.to_class, grouped, class_ids * len(order) + columns, grad_weights
        )
        spans = zip(pairwise(self.classes.tolist()), pairwise(group_offsets.tolist()))
        for (low, high), (start, end) in spans:
            if start < end:
                rows, group = slice(low, high), slice(start, end)
                grad_weights = gradient and gradient.to_token[rows]
                token_log_probs, grad_group = _softmax(
                    self.to_token[rows], grouped[:, group], cells[group], grad_weights
                )
                log_probs[group] += token_log_probs
                if gradient:
                    grad_states[:, group] += grad_group
        inverse_order = np.empty_like(order)
        inverse_order[order] = columns
        return log_probs.take(inverse_order), gradient and grad_states.take(
            inverse_order, axis=1, mode="clip"
        )


def _softmax(weights, states, cells, gradient: np.ndarray | None):
    """Return log probabilities at the flat indices ``cells`` (one per column) and state gradients.

    The last row of ``states`` must be all ones, for the bias term.
    """
    scores = weights @ states
    max_scores = scores.max(axis=0)
    log_probs = scores.take(cells) - max_scores
    sum_exp = _fast_shifted_exp(scores, max_scores).sum(axis=0)
    log_probs -= np.log(sum_exp)
    if gradient is None:
        return log_probs, None
    scores.put(cells, scores.take(cells) - sum_exp)
    inv_sum_exp = 1 / sum_exp
    gradient += scores @ (states * inv_sum_exp).T
    return log_probs, weights[:, :-1].T @ scores * inv_sum_exp


def _fast_shifted_exp(values: np.ndarray, top: np.ndarray) -> np.ndarray:
    """Compute ``exp(values - top)`` in place for ``values <= top``, to within 0.00005 in float32.

    ``np.exp`` is not vectorised on every CPU, and then costs more than all the matrix products.
    This uses scaling and squaring: evaluate ``1 + y + y * y / 2`` at a small ``y``, then square.
    """
    scale = float(1 << _HALVINGS)
    if values.dtype != np.float32 or top.max() - values.min() > scale:
        return np.exp(values - top, out=values)
    values -= top - scale
    np.square(values, out=values)
    values *= 0.5 / scale**2
    values += 0.5
    for _ in range(_HALVINGS):
        np.square(values, out=values)
    return values
