"""A gated recurrent network (Cho et al., 2014) over a fixed symbol vocabulary, implemented in NumPy.

The output is a class-factored softmax (Goodman, 2001): P(symbol) = P(class) * P(symbol | class), so each token
needs softmaxes over 64 and 32 values instead of one over 2,048. Sequences are processed as a batch of parallel
streams; arrays have shape (step, feature, batch).
"""

import heapq
import math
from typing import NamedTuple

import numpy as np

from tillhouse.llm.batches import lengths_to_offsets, concat_ranges
from tillhouse.llm.network import Adam

NUM_CLASSES = 64
CLASS_SIZE = 32
NUM_SYMBOLS = NUM_CLASSES * CLASS_SIZE

# End-of-sequence symbol. As an input, it resets the hidden state for the next sequence.
END = 0

_EMBEDDING_DIM = 16
_TOKENS_PER_WINDOW = 2048
_TOKENS_PER_TILE = 16


class _ForwardCache(NamedTuple):
    """Activations from the forward pass over one window. ``states[0]`` is the initial hidden state."""

    embedded: np.ndarray
    carries_on: np.ndarray
    previous: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    states: np.ndarray


class GRU:
    """A GRU whose layers are views of a flat ``weights`` vector. Input and output layers end in a bias row or column."""

    def __init__(self, units: int, weights: np.ndarray | None = None):
        shapes = [
            (NUM_SYMBOLS, _EMBEDDING_DIM),
            (3 * units, _EMBEDDING_DIM + 1),
            (3 * units, units),
            (NUM_CLASSES, units + 1),
            (NUM_CLASSES, units + 1, CLASS_SIZE),
        ]
        offsets = lengths_to_offsets([math.prod(shape) for shape in shapes])
        self.units = units
        self.weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        layers = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.weights, offsets[1:-1]), shapes)
        )
        self.embedding, self.input, self.recurrent, self.to_class, self.to_member = (
            layers
        )

    @classmethod
    def of_frequencies(cls, units: int, frequencies: np.ndarray) -> "GRU":
        """Initialise a network to predict the unigram distribution given by ``frequencies``, which must be positive."""
        network = cls(units)
        rng = np.random.default_rng(0)
        for layer, std in (
            (network.embedding, 0.1),
            (network.input, 0.25),
            (network.recurrent, 0.1),
        ):
            layer[:] = rng.normal(0, std, layer.shape)
        # Spread the update gate biases so that units start with a mix of short and long memory timescales.
        network.input[:, -1] = np.concatenate(
            [np.linspace(-1, 4, units), np.zeros(2 * units)]
        )
        by_class = frequencies.reshape(NUM_CLASSES, CLASS_SIZE)
        network.to_class[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.to_member[:, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol, given the preceding symbols in its sequence.

        ``symbols`` concatenates sequences of the given ``lengths``, each terminated by ``END``. They are packed into
        parallel streams without being split, and the hidden state is carried across windows.
        """
        batch_size = max(1, min(len(symbols) // lengths.max(), 256))
        positions = _pack_sequences(lengths, batch_size)
        targets = np.full(
            (positions.max() // batch_size + 1, batch_size), END, np.int16
        )
        targets.flat[positions] = symbols
        inputs = np.roll(targets, 1, axis=0)
        log_probs = np.empty(targets.shape, self.weights.dtype)
        state = self.empty_state(batch_size)
        steps = _TOKENS_PER_WINDOW // batch_size
        for window in (
            slice(start, start + steps) for start in range(0, len(targets), steps)
        ):
            states = self._forward(inputs[window], state).states
            log_probs[window], state = (
                self._predict(states[1:], targets[window])[0],
                states[-1],
            )
        return log_probs.ravel()[positions]

    def train(
        self, symbols: np.ndarray, optimiser: Adam, learning_rate: float, window: int
    ) -> None:
        """Train for one epoch on ``END``-terminated sequences, truncating backpropagation to ``window`` steps."""
        batch_size = int(
            np.clip(
                len(symbols) // (300 * window), 1, max(1, _TOKENS_PER_WINDOW // window)
            )
        )
        # Pad to a multiple of the batch size by wrapping around to the start.
        padded = np.resize(symbols, -(-len(symbols) // batch_size) * batch_size)
        inputs, targets = (
            np.ascontiguousarray(part.reshape(batch_size, -1).T)
            for part in (np.roll(padded, 1), padded)
        )
        state = self.empty_state(batch_size)
        for start in range(0, len(targets), window):
            gradient, state = self.gradient(
                inputs[start : start + window], targets[start : start + window], state
            )
            optimiser.step(
                gradient,
                learning_rate
                * min(1, (optimiser.steps + 1) / 10)
                * (1 - 0.9 * start / len(targets)),
            )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's mean negative log-likelihood w.r.t. ``weights``, and the final state."""
        gradient = GRU(self.units, np.zeros_like(self.weights))
        cache = self._forward(inputs, state)
        _, grad_states = self._predict(cache.states[1:], targets, gradient)
        self._backward(inputs, cache, grad_states, gradient)
        gradient.weights /= targets.size
        return gradient.weights, cache.states[-1]

    def empty_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.units, batch_size), self.weights.dtype)

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        (steps, batch_size), units, dtype = inputs.shape, self.units, self.weights.dtype
        embedded = np.ones((steps, _EMBEDDING_DIM + 1, batch_size), dtype)
        embedded[:, :-1] = self.embedding.take(inputs, axis=0).transpose(0, 2, 1)
        state_mask = (inputs != END).astype(dtype)
        gates = self.input @ embedded
        hidden_projs = np.empty_like(gates)
        prev_states = np.empty((steps, units, batch_size), dtype)
        states = np.concatenate([state[None], prev_states])
        for step in range(steps):
            prev_state = np.multiply(
                states[step], state_mask[step], out=prev_states[step]
            )
            hidden_proj = np.dot(self.recurrent, prev_state, out=hidden_projs[step])
            sigmoid_gates = gates[step, : 2 * units]
            candidate = gates[step, 2 * units :]
            sigmoid_gates += hidden_proj[: 2 * units]
            _sigmoid_in_place(sigmoid_gates)
            update = sigmoid_gates[:units]
            reset = sigmoid_gates[units:]
            candidate += reset * hidden_proj[2 * units :]
            np.tanh(candidate, out=candidate)
            np.add(candidate, update * (prev_state - candidate), out=states[step + 1])
        return _ForwardCache(
            embedded,
            state_mask,
            prev_states,
            hidden_projs[:, 2 * units :],
            gates,
            states,
        )

    def _backward(
        self,
        inputs: np.ndarray,
        cache: _ForwardCache,
        grad_states: np.ndarray,
        gradient: "GRU",
    ) -> None:
        steps, batch_size = inputs.shape
        update, reset, candidate = np.split(cache.gates, 3, axis=1)
        # Derivatives of the state w.r.t. the gate pre-activations. The loop scales these by the state's gradient.
        d_candidate = (1 - update) * (1 - candidate * candidate)
        d_update = (cache.previous - candidate) * update * (1 - update)
        d_reset = d_candidate * cache.recalled * reset * (1 - reset)
        grad_preacts = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
        grad_carry = 0
        for step in reversed(range(steps)):
            grad_states[step] += grad_carry
            grad_preacts[step] *= grad_states[step]
            grad_carry = (
                self.recurrent.T @ grad_preacts[step].reshape(-1, batch_size)
                + grad_states[step] * update[step]
            )
            grad_carry *= cache.carries_on[step]

        grad_preacts = grad_preacts.reshape(steps, -1, batch_size)
        gradient.recurrent[:] = (grad_preacts @ cache.previous.transpose(0, 2, 1)).sum(
            axis=0
        )
        # The reset gate does not apply to the candidate's input term.
        grad_preacts[:, 2 * self.units :] = grad_states * d_candidate
        gradient.input[:] = (grad_preacts @ cache.embedded.transpose(0, 2, 1)).sum(
            axis=0
        )
        flat_indices = (
            inputs[:, None].astype(np.int64) * _EMBEDDING_DIM
            + np.arange(_EMBEDDING_DIM)[:, None]
        )
        np.add.at(
            gradient.embedding.ravel(),
            flat_indices.ravel(),
            (self.input[:, :-1].T @ grad_preacts).ravel(),
        )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: "GRU | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. Given ``gradient``, fill its output layers and also return state gradients."""
        hidden = np.ones((*targets.shape, self.units + 1), states.dtype)
        hidden[..., :-1] = states.transpose(0, 2, 1)
        hidden = hidden.reshape(targets.size, -1)
        classes, members = np.divmod(targets.ravel(), CLASS_SIZE)
        class_logits = hidden @ self.to_class.T

        # Group tokens into single-class tiles so that one batched matmul covers all classes.
        slots, tile_classes = _group_into_class_tiles(classes)
        tiles = np.zeros(
            (len(tile_classes), _TOKENS_PER_TILE, self.units + 1), states.dtype
        )
        _flatten_tiles(tiles)[slots] = hidden
        member_logits = tiles @ self.to_member[tile_classes]

        compute_gradient = gradient is not None
        log_probs = _target_log_probs(
            class_logits, np.arange(targets.size), classes, compute_gradient
        )
        log_probs += _target_log_probs(
            _flatten_tiles(member_logits), slots, members, compute_gradient
        )
        if not compute_gradient:
            return log_probs.reshape(targets.shape), None

        gradient.to_class[:] = class_logits.T @ hidden
        grad_per_tile = (tiles.transpose(0, 2, 1) @ member_logits).reshape(
            len(tiles), -1
        )
        class_tile_mask = (np.arange(NUM_CLASSES)[:, None] == tile_classes).astype(
            states.dtype
        )
        gradient.to_member[:] = (class_tile_mask @ grad_per_tile).reshape(
            self.to_member.shape
        )
        member_weights_t = np.ascontiguousarray(
            self.to_member[:, :-1].transpose(0, 2, 1)
        )[tile_classes]
        grad_hidden = class_logits @ self.to_class[:, :-1] + _flatten_tiles(
            member_logits @ member_weights_t
        ).take(slots, axis=0)
        grad_states = grad_hidden.reshape(*targets.shape, -1).transpose(0, 2, 1)
        return log_probs.reshape(targets.shape), np.ascontiguousarray(grad_states)


def _target_log_probs(
    logits: np.ndarray, rows: np.ndarray, targets: np.ndarray, compute_gradient: bool
) -> np.ndarray:
    """Return the log probabilities of ``targets`` in ``rows``. Overwrites ``logits``, with their gradient if requested."""
    # Logits start as log probabilities and stay small. Clipping prevents overflow in exp without a per-row max.
    np.clip(logits, -40, 40, out=logits)
    flat_indices = rows * logits.shape[1] + targets
    target_logits = logits.take(flat_indices)
    np.exp(logits, out=logits)
    exp_sums = logits @ np.ones(logits.shape[1], logits.dtype)
    if compute_gradient:
        logits *= (1 / exp_sums)[:, None]
        logits.ravel()[flat_indices] -= 1
    return target_logits - np.log(exp_sums[rows])


def _group_into_class_tiles(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign tokens to single-class tiles. Return each token's row index and each tile's class."""
    counts = np.bincount(classes, minlength=NUM_CLASSES)
    tiles_per_class = -(-counts // _TOKENS_PER_TILE)
    slots = np.empty(len(classes), np.int64)
    sort_order = np.argsort(classes.astype(np.uint8), kind="stable")
    slots[sort_order] = concat_ranges(
        lengths_to_offsets(tiles_per_class)[:-1] * _TOKENS_PER_TILE, counts
    )
    return slots, np.repeat(np.arange(NUM_CLASSES), tiles_per_class)


def _pack_sequences(lengths: np.ndarray, batch_size: int) -> np.ndarray:
    """Assign sequences, longest first, to the shortest stream. Return each token's flat index in a (step, batch) array."""
    free_positions = list(range(batch_size))
    starts = np.empty(len(lengths), np.int64)
    for seq_idx in np.argsort(-lengths, kind="stable").tolist():
        starts[seq_idx] = heapq.heapreplace(
            free_positions, free_positions[0] + int(lengths[seq_idx]) * batch_size
        )
    return concat_ranges(starts // batch_size, lengths) * batch_size + np.repeat(
        starts % batch_size, lengths
    )


def _flatten_tiles(tiles: np.ndarray) -> np.ndarray:
    return tiles.reshape(-1, tiles.shape[-1])


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
