"""A character-level bidirectional LSTM that produces the emission scores of a CRF (BiLSTM-CRF).

The architecture follows Lample et al., "Neural Architectures for Named Entity Recognition", 2016,
scaled down enough to process every character of a corpus. The input and forget gates are coupled
(Greff et al., "LSTM: A Search Space Odyssey", 2017), which keeps the cell state from drifting on
texts longer than those seen in training. The gates use hard sigmoids, which are much cheaper than
the logistic function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np

from earshot.llm import crf
from earshot.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)

# Each window scores WINDOW_STRIDE characters, with WINDOW_MARGIN characters of context per side.
WINDOW_STRIDE = 320
WINDOW_MARGIN = 32

# Each Latin-1 character has its own symbol id; all others are hashed into the remaining ids.
# Texts are padded with spaces.
_VOCAB_SIZE = 288
_N_LATIN1_CHARS = 256
_PADDING = ord(" ")

# The hard sigmoid is 0.5 at zero and linear with this slope until it saturates at 0 or 1.
_HARD_SIGMOID_SLOPE = 0.4

_INFERENCE_BATCH_SIZE = 1280
_TRAIN_BATCH_SIZE = 96


class _StepActivations(NamedTuple):
    """Activations of one time step, each indexed by (direction, unit, window).

    Attributes:
        read: Input embedding, previous hidden state and bias input, concatenated.
        before: Previous cell state.
        keep: Forget gate.
        show: Output gate.
        new: Candidate cell state.
        shown: Tanh of the updated cell state.
        state: Hidden state.
    """

    read: np.ndarray
    before: np.ndarray
    keep: np.ndarray
    show: np.ndarray
    new: np.ndarray
    shown: np.ndarray
    state: np.ndarray


class TaggerWeights(NamedTuple):
    """Trainable parameters. ``gates`` has one matrix per direction, with the bias column last."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls, n_tags: int, hidden_size: int, rng: np.random.Generator
    ) -> TaggerWeights:
        """Randomly initialize weights. Embeddings and each direction have ``hidden_size`` units."""
        shapes = (
            (hidden_size, _VOCAB_SIZE),
            (2, 3 * hidden_size, 2 * hidden_size + 1),
            (n_tags, 2 * hidden_size),
        )
        params = [rng.normal(0, 0.3, shape) for shape in shapes] + [
            np.zeros((n_tags, n_tags))
        ]
        return cls(*(param.astype(np.float32) for param in params))

    def emissions(self, symbols: np.ndarray, margin: int = 0) -> np.ndarray:
        """Return (position, tag, window) emission scores for (position, window) ``symbols``.

        The ``margin`` at each end is context only and is not scored. Hidden states are projected to
        scores step by step, so the network's working arrays fit in the CPU cache.
        """
        output = np.stack(np.hsplit(self.output, 2))
        n_positions = len(symbols) - 2 * margin
        scores = np.zeros(
            (n_positions, len(self.output), symbols.shape[1]), output.dtype
        )
        for position, step in enumerate(
            islice(self._steps(symbols), margin, margin + n_positions)
        ):
            forward, backward = output @ step.state
            scores[position] += forward
            scores[~position] += backward
        return scores

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, TaggerWeights]:
        """Return a batch's negative log-likelihood and gradients (backpropagation through time)."""
        hidden_size = len(self.embedding)
        steps = list(self._steps(symbols))
        states = np.array([step.state for step in steps])
        states = np.concatenate([states[:, 0], states[::-1, 1]], axis=1)
        emissions = (self.output @ states).transpose(0, 2, 1)
        loss, d_emissions, d_transitions = crf.loss_and_gradients(
            emissions, self.transitions, tags
        )
        d_emissions = d_emissions.astype(states.dtype).transpose(0, 2, 1)
        d_output = (d_emissions @ states.transpose(0, 2, 1)).sum(axis=0)
        d_states = self.output.T @ d_emissions
        d_states = np.stack(
            [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
        )

        d_gates = np.zeros_like(self.gates)
        d_embedded = []
        d_state = 0
        d_cell = 0
        for d_step, (
            inputs,
            prev_cell,
            forget_gate,
            output_gate,
            candidate,
            cell_tanh,
            _,
        ) in zip(d_states[::-1], steps[::-1]):
            d_state = d_state + d_step
            d_cell = d_cell + d_state * output_gate * (1 - cell_tanh**2)
            d_preact = np.concatenate(
                [
                    d_cell * (prev_cell - candidate) * _hard_sigmoid_grad(forget_gate),
                    d_state * cell_tanh * _hard_sigmoid_grad(output_gate),
                    d_cell * (1 - forget_gate) * (1 - candidate**2),
                ],
                axis=1,
            )
            d_gates += d_preact @ inputs.transpose(0, 2, 1)
            d_inputs = self.gates.transpose(0, 2, 1) @ d_preact
            d_embedded.append(d_inputs[:, :hidden_size])
            d_state = d_inputs[:, hidden_size:-1]
            d_cell = d_cell * forget_gate

        d_embedded = np.array(d_embedded)
        grads_by_dim = (d_embedded[::-1, 0] + d_embedded[:, 1]).transpose(1, 0, 2)
        d_embedding = [
            np.bincount(symbols.ravel(), grad.ravel(), _VOCAB_SIZE)
            for grad in grads_by_dim
        ]
        return loss, TaggerWeights(
            np.array(d_embedding), d_gates, d_output, d_transitions
        )

    def _steps(self, symbols: np.ndarray) -> Iterator[_StepActivations]:
        """Run the forward and backward LSTMs together, yielding each time step's activations."""
        hidden_size = len(self.embedding)
        symbols = np.ascontiguousarray(symbols)
        state = cell = np.zeros((2, hidden_size, symbols.shape[1]), self.gates.dtype)
        gate_weights = self.gates.copy()
        gate_weights[:, : 2 * hidden_size] *= _HARD_SIGMOID_SLOPE
        gate_weights[:, : 2 * hidden_size, -1] += 0.5
        for step_symbols in zip(symbols, symbols[::-1]):
            inputs = np.empty((2, 2 * hidden_size + 1, symbols.shape[1]), state.dtype)
            for embedded, symbol_ids in zip(inputs[:, :hidden_size], step_symbols):
                self.embedding.take(symbol_ids, axis=1, out=embedded, mode="wrap")
            inputs[:, hidden_size:-1], inputs[:, -1] = state, 1
            preact = gate_weights @ inputs
            for gates, candidate_preact in zip(
                preact[:, : 2 * hidden_size], preact[:, 2 * hidden_size :]
            ):
                np.clip(gates, 0, 1, out=gates)
                np.tanh(candidate_preact, out=candidate_preact)
            forget_gate = preact[:, :hidden_size]
            output_gate = preact[:, hidden_size : 2 * hidden_size]
            candidate = preact[:, 2 * hidden_size :]
            prev_cell, cell = cell, cell - candidate
            cell *= forget_gate
            cell += candidate
            cell_tanh = np.tanh(cell)
            state = cell_tanh * output_gate
            yield _StepActivations(
                inputs, prev_cell, forget_gate, output_gate, candidate, cell_tanh, state
            )


def _hard_sigmoid_grad(gate: np.ndarray) -> np.ndarray:
    return gate.dtype.type(_HARD_SIGMOID_SLOPE) * ((gate > 0) & (gate < 1))


def to_symbol_ids(code_points: np.ndarray) -> np.ndarray:
    """Map Unicode code points to symbol ids."""
    symbols = code_points.astype(np.int16)
    non_latin1 = np.flatnonzero(code_points >= _N_LATIN1_CHARS)
    symbols[non_latin1] = _N_LATIN1_CHARS + code_points[non_latin1] % (
        _VOCAB_SIZE - _N_LATIN1_CHARS
    )
    return symbols


def train(
    symbols: np.ndarray,
    tags: np.ndarray,
    n_tags: int,
    hidden_size: int,
    n_steps: int,
    seed: int,
) -> TaggerWeights:
    """Train on windows (one per row) using Adam with learning rate decay and gradient clipping."""
    rng = np.random.default_rng(seed)
    weights = TaggerWeights.random(n_tags, hidden_size, rng)
    # Zero the embeddings of symbols absent from the training data so they do not bias predictions.
    weights.embedding[:, np.bincount(symbols.ravel(), minlength=_VOCAB_SIZE) == 0] = 0
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(symbols), size=_TRAIN_BATCH_SIZE)
        _, gradients = weights.loss_and_gradients(symbols[batch].T, tags[batch].T)
        scale = max(
            2 * _TRAIN_BATCH_SIZE,
            np.sqrt(sum(np.square(grad).sum() for grad in gradients)),
        )
        learning_rate = (
            0.05
            * min(1, 2.1 - 2 * step / n_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / scale - m)
            v += 0.01 * ((gradient / scale) ** 2 - v)
            param -= learning_rate * m / (np.sqrt(v) + 1e-6)
    return weights


@dataclass(frozen=True)
class SpanTagger:
    """Finds spans of the given ``kinds`` in texts of any length. Tag ``n + 1`` is ``kinds[n]``."""

    kinds: tuple[str, ...]
    weights: TaggerWeights

    def spans(self, texts: RaggedArray) -> Iterator[tuple[int, str, int, int]]:
        """Yield ``(text index, kind, start, end)`` for each span, in order.

        Windows overlap, and each character takes its emissions from the window where it has the
        most context. Tags follow the Viterbi path over the whole text, so they are consistent
        across window boundaries.
        """
        if not self.kinds or not len(texts.values):
            return
        windows = _TextWindows.of(texts)
        transitions = self.weights.transitions
        gains = np.concatenate(
            [
                crf.compute_span_gains(batch, transitions).T
                for batch in self._emissions(windows, slice(None))
            ]
        )
        is_text = (np.arange(WINDOW_STRIDE) < windows.filled[:, None]).ravel()
        candidates = np.flatnonzero(
            crf.may_be_in_span(gains.ravel(), transitions) & is_text
        )
        if not len(candidates):
            return

        window_ids, window_index = np.unique(
            candidates // WINDOW_STRIDE, return_inverse=True
        )
        emissions = np.concatenate(list(self._emissions(windows, window_ids)), axis=2)
        text_ids = windows.owners[window_ids][window_index]
        positions = (
            windows.positions[window_ids][window_index] + candidates % WINDOW_STRIDE
        )
        segment_ids = np.cumsum(
            is_run_start(text_ids, positions - np.arange(len(candidates)))
        )
        sequence_index = np.arange(len(candidates)) + segment_ids
        sequence = crf.forced_outside_emissions(
            sequence_index[-1] + 1, len(transitions)
        )
        sequence[sequence_index] = emissions[
            candidates % WINDOW_STRIDE, :, window_index
        ]
        tags = crf.viterbi_decode(sequence, transitions)[sequence_index]

        is_start = is_run_start(segment_ids, tags)
        runs = (
            text_ids[is_start],
            tags[is_start],
            positions[is_start],
            positions[np.roll(is_start, -1)] + 1,
        )
        for text_id, tag, start, end in zip(*(column.tolist() for column in runs)):
            if tag != crf.OUTSIDE_TAG:
                yield text_id, self.kinds[tag - 1], start, end

    def _emissions(
        self, windows: _TextWindows, window_ids: np.ndarray | slice
    ) -> Iterator[np.ndarray]:
        starts = windows.starts[window_ids]
        views = np.lib.stride_tricks.sliding_window_view(
            windows.symbols, WINDOW_STRIDE + 2 * WINDOW_MARGIN
        )
        for batch_starts in np.array_split(
            starts, -(-len(starts) // _INFERENCE_BATCH_SIZE)
        ):
            yield self.weights.emissions(views[batch_starts].T, WINDOW_MARGIN)


class _TextWindows(NamedTuple):
    """Sliding windows over a batch of texts.

    Attributes:
        symbols: Symbol ids of the padded texts, concatenated.
        starts: Each window's start offset in ``symbols``.
        owners: The index of each window's text.
        positions: Each window's offset within its text.
        filled: The number of characters from that offset to the end of the text.
    """

    symbols: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    positions: np.ndarray
    filled: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> _TextWindows:
        n_windows = -(-texts.lengths // WINDOW_STRIDE)
        offsets = lengths_to_offsets(n_windows * WINDOW_STRIDE + WINDOW_MARGIN)
        symbols = np.full(offsets[-1] + WINDOW_MARGIN, _PADDING, dtype=np.int16)
        symbols[concat_ranges(offsets[:-1] + WINDOW_MARGIN, texts.lengths)] = (
            to_symbol_ids(texts.values)
        )
        text_ids = np.repeat(np.arange(len(texts)), n_windows)
        positions = WINDOW_STRIDE * concat_ranges(0, n_windows)
        n_remaining = texts.lengths[text_ids] - positions
        return cls(
            symbols, offsets[text_ids] + positions, text_ids, positions, n_remaining
        )
