"""A gated recurrent unit (GRU) language model with a class-factored softmax.

A token's probability is P(class) * P(token | class) (Mikolov et al., "Extensions of recurrent
neural network language model", 2011), so a prediction computes about 2 * sqrt(vocabulary size)
logits. Sequences are batched, with one column of the hidden state per sequence.
"""

import math

import numpy as np

from tabwright.llm import arrays

# End-of-document token. As an input, it starts the next document and resets the hidden state.
END = 0
_SCORING_WINDOW = 64
_SCORING_BATCH_SIZE = 512


class Network:
    """A GRU whose weights are views of one flat ``vector``. Classes are contiguous token id ranges."""

    def __init__(
        self, class_offsets: np.ndarray, width: int, vector: np.ndarray | None = None
    ):
        n_tokens = int(class_offsets[-1])
        n_classes = len(class_offsets) - 1
        shapes = [(n_tokens, width), (3 * width, width)]
        shapes += [
            (rows, n) for rows in (3 * width, n_classes, n_tokens) for n in (width, 1)
        ]
        bounds = arrays.lengths_to_offsets([math.prod(shape) for shape in shapes])
        self.class_offsets = class_offsets
        self.width = width
        self.class_of = arrays.offsets_to_row_indices(class_offsets)
        self.vector = np.zeros(bounds[-1], np.float32) if vector is None else vector
        views = list(map(np.reshape, np.split(self.vector, bounds[1:-1]), shapes))
        self.embedding, self.recurrent, self.input, self.input_bias = views[:4]
        self.classes, self.class_bias, self.tokens, self.token_bias = views[4:]

    def __reduce__(self):
        return type(self), (self.class_offsets, self.width, self.vector)

    @classmethod
    def from_frequencies(
        cls, frequencies: np.ndarray, width: int, seed: int
    ) -> "Network":
        """Initialize a network to predict these frequencies. Frequent tokens get small classes."""
        cumulative_mass = np.cumsum(np.sqrt(frequencies))
        bounds = np.searchsorted(
            cumulative_mass,
            np.linspace(0, cumulative_mass[-1], math.isqrt(len(cumulative_mass)) + 1),
            "right",
        )
        network = cls(np.unique(bounds), width)
        rng = np.random.default_rng(seed)
        for weights in (network.embedding, network.recurrent, network.input):
            weights[:] = rng.normal(0, 0.5 / math.sqrt(width), weights.shape)
        # Vary the update gate biases so units retain state for about 2 to 100 tokens.
        network.input_bias[:width, 0] = np.linspace(-4.5, 0, width)
        network.token_bias[:, 0] = np.log(frequencies)
        network.class_bias[:, 0] = np.log(
            arrays.row_sums(frequencies, network.class_offsets)
        )
        return network

    def with_vector(self, vector: np.ndarray) -> "Network":
        """Return a network of the same shape that uses ``vector`` as its weights."""
        return Network(self.class_offsets, self.width, vector)

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's log-likelihood in nats. Documents must end with ``END``."""
        lengths = np.diff(offsets)
        totals = np.zeros(len(offsets) - 1)
        inputs = np.roll(tokens, 1)
        longest_first = np.argsort(-lengths, kind="stable")
        for docs in np.split(
            longest_first, range(_SCORING_BATCH_SIZE, len(lengths), _SCORING_BATCH_SIZE)
        ):
            state = np.zeros((self.width, len(docs)), self.vector.dtype)
            for start in range(0, lengths[docs].max(initial=0), _SCORING_WINDOW):
                docs = docs[lengths[docs] > start]
                steps = np.arange(
                    start, min(start + _SCORING_WINDOW, lengths[docs[0]])
                )[:, None]
                positions = np.minimum(offsets[docs] + steps, len(tokens) - 1)
                states = self._forward(inputs[positions], state[:, : len(docs)])
                log_probs = self._predict(states, tokens[positions])[0] * (
                    steps < lengths[docs]
                )
                totals[docs] += log_probs.sum(axis=0, dtype=np.float64)
                state = states[-1]
        return totals

    def gradient(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray):
        """Run truncated backpropagation through time on one window of shape (steps, batch_size).

        Returns the window's summed loss, its gradient, and the state to carry into the next window.
        """
        grads = self.with_vector(np.zeros_like(self.vector))
        tape = []
        width = self.width
        states = self._forward(inputs, state, tape)
        log_probs, d_outputs = self._predict(states, targets, grads)
        d_next, d_embedded = 0, []
        for d_output, step in zip(d_outputs[::-1], reversed(tape)):
            embedded, state_mask, prev_state, gates, hidden_proj, candidate = step
            d_state = d_next + d_output
            d_candidate = d_state * gates[:width] * (1 - candidate * candidate)
            d_update = d_state * (candidate - prev_state)
            d_reset = d_candidate * hidden_proj
            d_proj = np.concatenate([d_update, d_reset, d_candidate])
            d_proj[: 2 * width] *= gates * (1 - gates)
            grads.input += d_proj @ embedded
            grads.input_bias += d_proj.sum(axis=1, keepdims=True)
            d_embedded.append(self.input.T @ d_proj)
            d_proj[2 * width :] *= gates[width:]
            grads.recurrent += d_proj @ prev_state.T
            d_next = (
                d_state * (1 - gates[:width]) + self.recurrent.T @ d_proj
            ) * state_mask
        input_ids = inputs[::-1].ravel().astype(np.intp)
        for unit, values in enumerate(np.concatenate(d_embedded, axis=1)):
            grads.embedding[:, unit] = np.bincount(
                input_ids, values, len(self.embedding)
            )
        return -log_probs.sum(dtype=np.float64), grads.vector, states[-1]

    def _forward(self, inputs: np.ndarray, state: np.ndarray, tape: list | None = None):
        """Return the hidden state after each step, with shape (steps, width, batch_size)."""
        width = self.width
        states = np.empty((len(inputs), *state.shape), state.dtype)
        state_masks = (inputs != END).astype(state.dtype)
        for embedded, state_mask, next_state in zip(
            self.embedding.take(inputs, axis=0), state_masks, states
        ):
            prev_state = state * state_mask
            input_proj = self.input @ embedded.T + self.input_bias
            hidden_proj = self.recurrent @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[: 2 * width] + hidden_proj[: 2 * width])
            )
            candidate = np.tanh(
                input_proj[2 * width :] + gates[width:] * hidden_proj[2 * width :]
            )
            state = np.add(
                prev_state, gates[:width] * (candidate - prev_state), out=next_state
            )
            if tape is not None:
                tape.append(
                    (
                        embedded,
                        state_mask,
                        prev_state,
                        gates,
                        hidden_proj[2 * width :],
                        candidate,
                    )
                )
        return states

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: "Network | None" = None
    ):
        """Return target log-probabilities and, given ``grads``, the loss gradient w.r.t. ``states``."""
        order = np.argsort(targets.ravel(), kind="stable")
        target_ids = targets.ravel()[order].astype(np.intp)
        hidden = states.transpose(0, 2, 1).reshape(-1, self.width).take(order, axis=0)
        log_probs, d_logits = _softmax(
            self.classes, self.class_bias, hidden, self.class_of[target_ids], grads
        )
        if grads:
            grads.classes[:], grads.class_bias[:, 0] = d_logits @ hidden, d_logits.sum(
                axis=1
            )
            d_hidden = d_logits.T @ self.classes
        bounds = np.searchsorted(target_ids, self.class_offsets)
        for c in np.flatnonzero(
            (np.diff(bounds) > 0) & (np.diff(self.class_offsets) > 1)
        ).tolist():
            class_tokens = slice(*self.class_offsets[c : c + 2])
            rows = slice(*bounds[c : c + 2])
            layer = self.tokens[class_tokens], self.token_bias[class_tokens]
            token_log_probs, d_logits = _softmax(
                *layer, hidden[rows], target_ids[rows] - class_tokens.start, grads
            )
            log_probs[rows] += token_log_probs
            if grads:
                grads.tokens[class_tokens] = d_logits @ hidden[rows]
                grads.token_bias[class_tokens, 0] = d_logits.sum(axis=1)
                d_hidden[rows] += d_logits.T @ self.tokens[class_tokens]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        log_probs = log_probs[inverse_order].reshape(targets.shape)
        if not grads:
            return log_probs, None
        return (
            log_probs,
            d_hidden.take(inverse_order, axis=0)
            .reshape(*targets.shape, -1)
            .transpose(0, 2, 1)
            .copy(),
        )


def train(
    network: Network,
    tokens: np.ndarray,
    window: int,
    n_updates: int,
    learning_rate: float,
) -> Network:
    """Train one epoch with truncated backpropagation and Adam, decaying the learning rate to zero.

    The tokens are split into parallel sequences, with the batch size chosen to give about
    ``n_updates`` windows. Each sequence carries its hidden state from one window to the next.
    """
    network = network.with_vector(network.vector.copy())
    batch_size = math.ceil(len(tokens) / (window * n_updates))
    # Pad the last sequence by wrapping around to the first tokens.
    targets = np.resize(tokens, (batch_size, math.ceil(len(tokens) / batch_size)))
    inputs = np.resize(np.roll(tokens, 1), targets.shape)
    state = np.zeros((network.width, batch_size), np.float32)
    first_moment, second_moment = np.zeros((2, len(network.vector)), np.float32)
    starts = range(0, targets.shape[1], window)
    for update, start in enumerate(starts, 1):
        steps = slice(start, start + window)
        _, grad, state = network.gradient(
            inputs[:, steps].T, targets[:, steps].T, state
        )
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad * grad - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.99**update)) + 0.1
        step_size = learning_rate * (1 - (update - 1) / len(starts)) / (1 - 0.9**update)
        network.vector -= step_size * first_moment / denominator
    return network


def _softmax(weights, bias, hidden: np.ndarray, targets: np.ndarray, compute_grad):
    """Return each row's target log-probability and, if requested, the loss gradient w.r.t. logits."""
    logits = weights @ hidden.T
    logits += bias
    logits -= logits.max(axis=0)
    target_indices = targets * len(hidden) + np.arange(len(hidden))
    target_logits = logits.take(target_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits /= sum_exp
        logits.ravel()[target_indices] -= 1
    return target_logits - np.log(sum_exp), logits
