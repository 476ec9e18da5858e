"""Seed chaining and pairwise alignment for sequences of word hashes."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# An extension scores 1 per word minus _EDIT_COST per edit, and stops _X_DROP below its best score.
_EDIT_COST = 3
_X_DROP = 8 * _EDIT_COST

# Number of words compared at a time when scanning a run of matches.
_STRIDE = 16


class SeedMatch(NamedTuple):
    """Seeds on one diagonal, covering ``span`` positions from ``start`` and ``source_start``."""

    start: int
    source_start: int
    span: int


class _MaxFenwickTree:
    """Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int):
        self._tree = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], entry)
            index += index & -index

    def best(self, prefix_len: int) -> tuple[float, int]:
        best = self._tree[0]
        while prefix_len:
            best = max(best, self._tree[prefix_len])
            prefix_len &= prefix_len - 1
        return best


def find_collinear_chains(
    matches: Sequence[SeedMatch], bonus: int, gap_cost: float
) -> list[list[SeedMatch]]:
    """Partition matches into collinear chains, returning the highest-scoring chain first.

    A match scores its span plus ``bonus``, and each word skipped in either text costs ``gap_cost``.
    The gap cost separates into one term per adjacent match, so the best predecessor of a match is
    a prefix maximum over the matches that end before it (Abouelhoda and Ohlebusch, "Chaining
    algorithms for multiple genome comparison", 2005).
    """
    matches = sorted(matches)
    ends = [
        (match.start + match.span, match.source_start + match.span) for match in matches
    ]
    source_ends = sorted({source_end for _, source_end in ends})
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    tree = _MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for match in matches:
        while ends[pending[-1]][0] <= match.start:
            index = pending.pop()
            entry = scores[index] + gap_cost * sum(ends[index]), index
            tree.offer(bisect_left(source_ends, ends[index][1]), entry)
        prefix_max, predecessor = tree.best(
            bisect_right(source_ends, match.source_start)
        )
        gain = prefix_max - gap_cost * (match.start + match.source_start)
        scores.append(match.span + bonus + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)

    chains, visited = [], {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def extend(
    a: Sequence[int], b: Sequence[int], from_a: int, from_b: int, to_a: int
) -> tuple[int, int, int]:
    """Align ``a[from_a:to_a]`` with ``b[from_b:]`` using greedy X-drop extension.

    Returns ``(words in a, words in b, edits)`` for the best-scoring extension. For each edit count,
    only the furthest-reaching point on each diagonal is tracked (Zhang, Schwartz, Wagner and
    Miller, "A greedy algorithm for aligning DNA sequences", 2000).
    """
    best, best_score = (0, 0, 0), 0
    wavefront = {from_b - from_a: from_a}
    edits = 0
    to_b = len(b)
    while wavefront:
        next_wavefront = {}
        score_offset = (from_a + from_b) / 2 + _EDIT_COST * edits
        for diag, pos in wavefront.items():
            end = to_a if to_a + diag < to_b else to_b - diag
            if pos > end:
                continue
            if pos < end and a[pos] == b[pos + diag]:
                pos = _find_first_mismatch(a, b, pos + 1, diag, end)
            score = pos + diag / 2 - score_offset
            if score > best_score:
                best = (pos - from_a, pos + diag - from_b, edits)
                best_score = score
            if score > best_score - _X_DROP and pos < end:
                _advance_wavefront(next_wavefront, diag, pos)
        wavefront, edits = next_wavefront, edits + 1
    return best


def extend_alignment(
    a: Sequence[int], b: Sequence[int], from_a: int, from_b: int, max_edits: int
) -> list[tuple[int, int, int]]:
    """Return progressively longer alignments of ``a[from_a:]`` with ``b[from_b:]``.

    Each is a ``(words in a, words in b, edits)`` tuple. It ends on a matching word or at the end of
    both texts, and reaches further than any alignment with fewer edits.
    """
    alignments = [(0, 0, 0)]
    wavefront = {from_b - from_a: from_a}
    to_a, to_b, furthest = len(a), len(b), from_a
    for edits in range(max_edits + 1):
        next_wavefront = {}
        for diag, pos in wavefront.items():
            end = to_a if to_a + diag < to_b else to_b - diag
            if pos > end:
                continue
            if is_matched := pos < end and a[pos] == b[pos + diag]:
                pos = _find_first_mismatch(a, b, pos + 1, diag, end)
            if pos > furthest and (is_matched or pos == to_a == to_b - diag):
                furthest = pos
                alignments.append((pos - from_a, pos + diag - from_b, edits))
            _advance_wavefront(next_wavefront, diag, pos)
        wavefront = next_wavefront
    return alignments


def _find_first_mismatch(
    a: Sequence[int], b: Sequence[int], pos: int, diag: int, end: int
) -> int:
    """Return the first index ``i >= pos`` where ``a[i] != b[i + diag]``, or ``end`` if none."""
    while (
        pos + _STRIDE <= end
        and a[pos : pos + _STRIDE] == b[pos + diag : pos + diag + _STRIDE]
    ):
        pos += _STRIDE
    while pos < end and a[pos] == b[pos + diag]:
        pos += 1
    return pos


def _advance_wavefront(wavefront: dict[int, int], diag: int, pos: int) -> None:
    """Record the three points reachable with one more edit, keeping the furthest per diagonal."""
    if diag not in wavefront or wavefront[diag] <= pos:
        wavefront[diag] = pos + 1
    if diag - 1 not in wavefront or wavefront[diag - 1] <= pos:
        wavefront[diag - 1] = pos + 1
    if diag + 1 not in wavefront or wavefront[diag + 1] < pos:
        wavefront[diag + 1] = pos


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in the passage.

    Only one row of the score matrix is kept, so the start is found by aligning backwards from the
    end.
    """
    score, query_end, end = _find_best_cell(query, passage)
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:end][::-1])
    return score, end - length, end


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum local score and the query and passage offsets where it first occurs."""
    gaps = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(gaps), dtype=np.int64)
    best = (0, 0, 0)
    for n_words, word in enumerate(query, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        # With linear gap costs, skipping passage words reduces to a running maximum.
        row = np.maximum.accumulate(np.maximum(row, 0) - gaps) + gaps
        end = int(row.argmax())
        if row[end] > best[0]:
            best = int(row[end]), n_words, end
    return best
