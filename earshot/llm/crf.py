"""A linear-chain conditional random field (CRF). Tag 0 marks positions outside any span.

The score of a tag sequence is the sum of its ``emissions``, indexed by position and tag, and of the
``transitions`` between consecutive tags (Lafferty, McCallum and Pereira, 2001).
"""

from __future__ import annotations

import numpy as np

OUTSIDE_TAG = 0

_CHUNK_LENGTH = 64
_ROUNDING_TOLERANCE = 1e-3


def loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood of ``tags`` and its emission and transition gradients.

    ``tags`` is indexed by position, then by sequence.
    """
    max_emissions = emissions.max(axis=2, keepdims=True)
    exp_emissions = np.exp(emissions - max_emissions, dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    forward = exp_emissions.copy()
    scales = np.empty(max_emissions.shape)
    for position in range(len(exp_emissions)):
        if position:
            forward[position] *= forward[position - 1] @ exp_transitions
        scales[position] = forward[position].sum(axis=1, keepdims=True)
        forward[position] /= scales[position]

    backward = np.ones_like(exp_emissions)
    weighted_backward = exp_emissions / scales
    for position in range(len(exp_emissions) - 1, 0, -1):
        weighted_backward[position] *= backward[position]
        backward[position - 1] = weighted_backward[position] @ exp_transitions.T

    def count_transitions(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return np.tensordot(sources[:-1], targets[1:], axes=([0, 1], [0, 1]))

    one_hot = np.eye(len(transitions))[tags]
    observed_counts = count_transitions(one_hot, one_hot)
    score = (one_hot * emissions).sum() + (observed_counts * transitions).sum()
    loss = np.log(scales).sum() + max_emissions.sum() - score
    return (
        loss,
        forward * backward - one_hot,
        exp_transitions * count_transitions(forward, weighted_backward)
        - observed_counts,
    )


def compute_span_gains(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the maximum score gain from being in a span at each position. Tags are on axis 1."""
    transition_gains = (
        transitions[1:, 1:].max(axis=0) - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    )
    best = emissions[:, 1] + transition_gains[0]
    for tag in range(2, len(transitions)):
        np.maximum(best, emissions[:, tag] + transition_gains[tag - 1], out=best)
    return best - emissions[:, OUTSIDE_TAG]


def may_be_in_span(gains: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask that is False where no range gains enough to offset span entry and exit costs.

    The best path has the outside tag there, so only the remaining positions need to be decoded.
    """
    entry_score = (transitions[OUTSIDE_TAG, 1:] - transitions[1:, 1:].max(axis=0)).max()
    exit_score = (
        transitions[1:, OUTSIDE_TAG].max() - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    )
    prefix_sums = np.concatenate([[0], np.cumsum(gains, dtype=float)])
    best = np.maximum.accumulate(prefix_sums[:0:-1])[::-1] - np.minimum.accumulate(
        prefix_sums[:-1]
    )
    return best >= -(entry_score + exit_score + _ROUNDING_TOLERANCE)


def forced_outside_emissions(n_positions: int, n_tags: int) -> np.ndarray:
    """Return emissions that allow only the outside tag, for example to separate two texts."""
    return np.tile(
        np.where(np.arange(n_tags) == OUTSIDE_TAG, 0, -np.inf), (n_positions, 1)
    )


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best tags for a sequence of any length, assuming the outside tag on both sides.

    The sequence is split into chunks that are decoded in parallel, for every pair of entry and exit
    tags. A single pass over the chunks then combines them into the globally optimal path.
    """
    n_positions, n_tags = emissions.shape
    padded = np.vstack(
        [
            emissions,
            forced_outside_emissions(
                _CHUNK_LENGTH - n_positions % _CHUNK_LENGTH, n_tags
            ),
        ]
    )
    chunks = padded.reshape(-1, _CHUNK_LENGTH, n_tags).transpose(1, 0, 2)

    chunk_scores = transitions + chunks[0][:, None]
    backpointers = []
    for step_emissions in chunks[1:]:
        candidates = chunk_scores[:, :, None, :] + transitions.T
        backpointers.append(candidates.argmax(axis=3).astype(np.uint8))
        chunk_scores = candidates.max(axis=3) + step_emissions[:, None]

    boundary_tags = _resolve_boundary_tags(chunk_scores)
    tags = [boundary_tags[1:]]
    chunk_indices = np.arange(len(chunk_scores))
    for pointers in reversed(backpointers):
        tags.append(pointers[chunk_indices, boundary_tags[:-1], tags[-1]])
    return np.column_stack(tags[::-1]).ravel()[:n_positions]


def _resolve_boundary_tags(chunk_scores: np.ndarray) -> np.ndarray:
    """Return the chunk boundary tags, given each chunk's best score per entry and exit tag."""
    (scores,), backpointers = forced_outside_emissions(1, chunk_scores.shape[1]), []
    for chunk in chunk_scores:
        candidates = scores[:, None] + chunk
        backpointers.append(candidates.argmax(axis=0))
        scores = candidates.max(axis=0)
    boundary_tags = [OUTSIDE_TAG]
    for pointers in reversed(backpointers):
        boundary_tags.append(pointers[boundary_tags[-1]])
    return np.array(boundary_tags[::-1])
