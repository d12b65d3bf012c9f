"""A GRU language model with a class-factored softmax, trained with truncated backpropagation through time (BPTT).

The model predicts token ids. A token's class is its id divided by the number of classes, so a prediction costs two
small softmaxes instead of one large one. Token 0 marks the end of a text; as an input it starts the next text and
resets the hidden state. Arrays keep the batch dimension last so that NumPy can vectorise over it.
"""

import math
from typing import NamedTuple

import numpy as np

from jobdeck.llm.arrays import lengths_to_offsets

END = 0

_MAX_LANES = 256
_STEPS_PER_LANE = 2048
_CONSTANT_RATE_UPDATES = 100
_MOMENTUM, _VARIANCE_MEMORY = 0.9, 0.99


class Weights(NamedTuple):
    """Views into a flat parameter vector. All but the first two matrices store a bias in their last column."""

    embeddings: np.ndarray
    recurrent: np.ndarray
    inputs: np.ndarray
    classes: np.ndarray
    members: np.ndarray


class _ForwardCache(NamedTuple):
    """Per-step activations from a window's forward pass, cached for the backward pass."""

    embedded: np.ndarray
    carried: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class Gru:
    """A GRU with vocabulary size ``classes * classes``, hidden size ``hidden`` and parameter vector ``flat``."""

    def __init__(self, classes: int, hidden: int, flat: np.ndarray | None = None):
        self.classes, self.hidden = classes, hidden
        self._shapes = Weights(
            embeddings=(classes * classes, hidden),
            recurrent=(3 * hidden, hidden),
            inputs=(3 * hidden, hidden + 1),
            classes=(classes, hidden + 1),
            members=(classes, classes, hidden + 1),
        )
        self.flat = (
            np.zeros(sum(map(math.prod, self._shapes)), np.float32)
            if flat is None
            else flat
        )

    @classmethod
    def starting_from(cls, token_freqs: np.ndarray, hidden: int) -> "Gru":
        """Initialise a model that approximates the unigram distribution given by ``token_freqs``."""
        model = cls(math.isqrt(len(token_freqs)), hidden)
        weights = model._views(model.flat)
        rng = np.random.default_rng(0)
        for matrix, scale in zip(
            weights, (0.1, hidden**-0.5, hidden**-0.5, 0.05, 0.05)
        ):
            matrix[:] = rng.normal(0, scale, matrix.shape)
        # Vary the update gate biases so that the hidden state covers short and long timescales from the start.
        weights.inputs[:, -1] = np.concatenate(
            [np.linspace(-1, 3, hidden), np.zeros(2 * hidden)]
        )
        freqs_by_class = token_freqs.reshape(model.classes, model.classes)
        weights.classes[:, -1] = np.log(freqs_by_class.sum(axis=1) / token_freqs.sum())
        weights.members[:, :, -1] = np.log(
            freqs_by_class / freqs_by_class.sum(axis=1, keepdims=True)
        )
        return model

    def log_probabilities(
        self, tokens: np.ndarray, offsets: np.ndarray, window: int
    ) -> np.ndarray:
        """Return the natural log probability of each text, carrying the hidden state across windows."""
        weights = self._views(self.flat)
        lengths = np.diff(offsets)
        prev_tokens = np.roll(tokens, 1)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for text_indices in np.split(
            longest_first, range(_MAX_LANES, len(lengths), _MAX_LANES)
        ):
            state = np.zeros((self.hidden, len(text_indices)), self.flat.dtype)
            for start in range(0, lengths[text_indices[0]], window):
                text_indices = text_indices[lengths[text_indices] > start]
                steps = np.arange(start, start + window)[:, None]
                positions = offsets[text_indices] + np.minimum(
                    steps, lengths[text_indices] - 1
                )
                states = self._forward(
                    weights, prev_tokens[positions], state[:, : len(text_indices)]
                ).after
                log_probs = self._predict(weights, states, tokens[positions])[
                    0
                ].reshape(positions.shape)
                totals[text_indices] += log_probs.sum(
                    axis=0, dtype=np.float64, where=steps < lengths[text_indices]
                )
                state = states[-1]
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss over one (steps, batch) window, and the final hidden state."""
        flat_grads = np.zeros_like(self.flat)
        weights = self._views(self.flat)
        grads = self._views(flat_grads)
        cache = self._forward(weights, inputs, state)
        _, state_grads = self._predict(weights, cache.after, targets, grads)
        self._backward(weights, cache, inputs, state_grads, grads)
        return flat_grads / targets.size, cache.after[-1]

    def _views(self, flat: np.ndarray) -> Weights:
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in self._shapes])[:-1]
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        size = self.hidden
        embedded = _with_bias(weights.embeddings).take(inputs, axis=0)
        gates = weights.inputs @ embedded.transpose(0, 2, 1)
        carry_mask = (inputs != END).astype(state.dtype)[:, None]
        hidden_projs = np.empty_like(gates)
        prev_states, next_states = np.empty((2, len(inputs), *state.shape), state.dtype)
        for step, gate in enumerate(gates):
            prev_state = np.multiply(state, carry_mask[step], out=prev_states[step])
            hidden_proj = np.matmul(
                weights.recurrent, prev_state, out=hidden_projs[step]
            )
            sigmoid_gates = gate[: 2 * size]
            update = gate[:size]
            reset = gate[size : 2 * size]
            candidate = gate[2 * size :]
            sigmoid_gates += hidden_proj[: 2 * size]
            _sigmoid_in_place(sigmoid_gates)
            candidate += reset * hidden_proj[2 * size :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, update * (prev_state - candidate), out=next_states[step]
            )
        return _ForwardCache(
            embedded, carry_mask, prev_states, hidden_projs, gates, next_states
        )

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ):
        """Return target log probabilities. Given ``grads``, also fill its output layer and return state gradients."""
        class_ids, member_ids = np.divmod(targets.ravel(), self.classes)
        order = np.argsort(class_ids, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        class_offsets = lengths_to_offsets(
            np.bincount(class_ids, minlength=self.classes)
        ).tolist()
        spans = [
            slice(start, end) for start, end in zip(class_offsets, class_offsets[1:])
        ]
        features = (
            _with_bias(states.transpose(0, 2, 1))
            .reshape(len(order), -1)
            .take(order, axis=0)
        )

        class_logits = weights.classes @ features.T
        member_logits = np.empty_like(class_logits)
        for matrix, span in zip(weights.members, spans):
            np.matmul(matrix, features[span].T, out=member_logits[:, span])
        compute_grads = grads is not None
        log_probs = _softmax(class_logits, class_ids[order], compute_grads) + _softmax(
            member_logits, member_ids[order], compute_grads
        )
        if not compute_grads:
            return log_probs[inverse_order], None

        grads.classes[:] = class_logits @ features
        feature_grads = class_logits.T @ weights.classes
        for matrix, grad, span in zip(weights.members, grads.members, spans):
            np.matmul(member_logits[:, span], features[span], out=grad)
            feature_grads[span] += member_logits[:, span].T @ matrix
        step_grads = feature_grads.take(inverse_order, axis=0).reshape(
            *targets.shape, -1
        )
        return log_probs[inverse_order], step_grads[:, :, :-1].transpose(0, 2, 1)

    def _backward(
        self,
        weights: Weights,
        cache: _ForwardCache,
        inputs: np.ndarray,
        d_output: np.ndarray,
        grads: Weights,
    ):
        update, reset, candidate = np.split(cache.gates, 3, axis=1)
        candidate_weight = 1 - update
        d_candidate = candidate_weight * (1 - candidate * candidate)
        d_gates = np.empty_like(cache.gates)
        d_update, d_reset, d_candidate_proj = np.split(d_gates, 3, axis=1)
        np.multiply((cache.before - candidate) * update, candidate_weight, out=d_update)
        np.multiply(d_candidate, reset, out=d_candidate_proj)
        np.multiply(
            d_candidate_proj * cache.recalled[:, 2 * self.hidden :],
            1 - reset,
            out=d_reset,
        )

        d_state = np.zeros_like(cache.after[0])
        for step in reversed(range(len(inputs))):
            d_state += d_output[step]
            d_candidate[step] *= d_state
            d_gates[step].reshape(3, *d_state.shape)[:] *= d_state
            d_state *= update[step]
            d_state += weights.recurrent.T @ d_gates[step]
            d_state *= cache.carried[step]

        grads.recurrent[:] = (d_gates @ cache.before.transpose(0, 2, 1)).sum(axis=0)
        # The input reaches the candidate directly, not through the reset gate.
        d_candidate_proj[:] = d_candidate
        grads.inputs[:] = (d_gates @ cache.embedded).sum(axis=0)
        d_embedded = weights.inputs[:, :-1].T @ d_gates
        tokens = inputs.ravel().astype(np.intp)
        for column in range(self.hidden):
            grads.embeddings[:, column] = np.bincount(
                tokens, d_embedded[:, column].ravel(), len(grads.embeddings)
            )


class Trainer:
    """Train a copy of ``model`` with Adam, decaying the learning rate with the total number of ``updates``."""

    def __init__(self, model: Gru, window: int, learning_rate: float, updates: float):
        self.model = Gru(model.classes, model.hidden, model.flat.copy())
        self.updates = updates
        self._window = window
        self._rate = learning_rate
        self._own_updates = 0
        self._mean, self._variance = np.zeros((2, len(model.flat)), np.float32)

    def learn(self, tokens: np.ndarray) -> None:
        """Run one pass of truncated BPTT on tokens split into parallel sequences, carrying state across windows."""
        batch_size = min(len(tokens) // _STEPS_PER_LANE + 8, _MAX_LANES, len(tokens))
        shape = (batch_size, -(-len(tokens) // batch_size))
        inputs, targets = (
            np.ascontiguousarray(np.resize(stream, shape).T)
            for stream in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((self.model.hidden, batch_size), np.float32)
        for start in range(0, len(inputs), self._window):
            steps = slice(start, start + self._window)
            gradient, state = self.model.gradient(inputs[steps], targets[steps], state)
            self._update(gradient)

    def _update(self, gradient: np.ndarray) -> None:
        self.updates += 1
        self._own_updates += 1
        # The epsilons keep the moment estimates of unused tokens from decaying into slow subnormal numbers.
        self._mean += (1 - _MOMENTUM) * (gradient + 1e-20 - self._mean)
        self._variance += (1 - _VARIANCE_MEMORY) * (
            gradient * gradient + 1e-10 - self._variance
        )
        bias_correction = math.sqrt(1 - _VARIANCE_MEMORY**self._own_updates) / (
            1 - _MOMENTUM**self._own_updates
        )
        step_size = (
            self._rate
            * bias_correction
            / math.sqrt(1 + self.updates / _CONSTANT_RATE_UPDATES)
        )
        self.model.flat -= step_size * self._mean / np.sqrt(self._variance)


def _with_bias(features: np.ndarray) -> np.ndarray:
    augmented = np.ones((*features.shape[:-1], features.shape[-1] + 1), features.dtype)
    augmented[..., :-1] = features
    return augmented


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax(
    logits: np.ndarray, targets: np.ndarray, compute_grads: bool
) -> np.ndarray:
    """Return each column's target log probability. Overwrites ``logits`` (with loss gradients if ``compute_grads``)."""
    target_indices = targets.astype(np.intp) * logits.shape[1] + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(target_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grads:
        logits *= 1 / sum_exp
        logits.ravel()[target_indices] -= 1
    return target_logits - np.log(sum_exp)
