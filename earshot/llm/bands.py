"""Select the matches in a block to align, and build compound seeds for sources that they miss.

A *band* is a group of nearby matches in a document that lie on nearly the same diagonal of their
source. Each band is aligned once, regardless of how many seeds it contains.

Matches point only to the first occurrence of each k-mer. A text assembled from earlier fragments,
such as boilerplate lines, has almost no new k-mers, so its copies match those fragments instead of
the text itself. *Compound seeds* hash whole sequences of such fragments, which makes the first text
with the same sequence an additional source.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    argsort_rows,
)
from earshot.llm.passage_rule import PassageSearchConfig
from earshot.llm.seeds import DocumentBlock
from earshot.llm.words import HASH_MULTIPLIER

BAND_SCHEMA = (
    "block long, own_block long, doc_id long, offset long, n_words long, words binary,"
    " starts array<long>, source_starts array<long>, spans array<long>"
)

# Minimum seeds per band. Unrelated texts often share one or two k-mers by chance.
MIN_SEEDS = 3

# Maximum fragments per compound seed, and the grid width used to quantize their positions. A second
# grid is offset by half a cell, so that a small shift from an edit leaves one of the two unchanged.
_MAX_PARTS = 6
_GRID_SIZE = 64

# Larger than any position, so a group id and a position can be packed into one sort key.
_GROUP_STRIDE = 1 << 32


class MatchArrays(NamedTuple):
    """A block's matches as parallel arrays. Each is a run of ``span`` k-mers from ``start``."""

    start: np.ndarray
    source_block: np.ndarray
    source_start: np.ndarray
    span: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> MatchArrays:
        """Build from rows with the list columns ``starts``, ``source_blocks`` and so on."""
        columns = (pc.list_flatten(rows[f"{name}s"]) for name in cls._fields)
        return cls(*(column.to_numpy().astype(np.int64) for column in columns))

    @property
    def shift(self) -> np.ndarray:
        """The diagonal of each match: its source position minus its own position."""
        return self.source_start - self.start

    def end(self, k: int) -> np.ndarray:
        """Return the exclusive end position of each match, in words."""
        return self.start + self.span + k - 1

    def take(self, selection: np.ndarray) -> MatchArrays:
        """Select matches by index array or boolean mask."""
        return MatchArrays(*(column[selection] for column in self))

    def merged(self, k: int) -> MatchArrays:
        """Merge matches on the same diagonal whose words overlap."""
        ordered = self.take(argsort_rows(self.source_block, self.shift, self.start))
        diagonals = np.cumsum(is_run_start(ordered.source_block, ordered.shift))
        cluster_starts = _find_cluster_starts(diagonals, ordered.start, ordered.end(k))
        stops = np.maximum.reduceat(ordered.start + ordered.span, cluster_starts)
        return ordered.take(cluster_starts)._replace(
            span=stops - ordered.start[cluster_starts]
        )


def long_bands(
    block: DocumentBlock, rows: pa.Table, search: PassageSearchConfig
) -> dict:
    """Return the bands whose matches alone reach the minimum passage length, with their context."""
    matches, bands = _group_into_bands(block, MatchArrays.of(rows), search)
    return _build_band_rows(
        block, matches, bands, _is_long_band(matches, bands, search), search
    )


def open_bands(
    block: DocumentBlock, rows: pa.Table, search: PassageSearchConfig
) -> dict:
    """Return the remaining bands, of plain and compound matches, near text no passage covers."""
    k = search.seed_words
    n_uncovered = _count_uncovered_words(block, rows)
    matches, bands = _group_into_bands(
        block, MatchArrays.of(_filter_by_kind(rows, "match")), search
    )
    short = matches.take(~_is_long_band(matches, bands, search)[bands.owners])
    starts, stops = _expand_ranges(
        block, short.start, short.end(k), search.min_words - k
    )
    short = short.take(n_uncovered[starts] < n_uncovered[stops])
    compound = MatchArrays.of(_filter_by_kind(rows, "compound"))
    compound = compound.take(n_uncovered[compound.start] < n_uncovered[compound.end(k)])

    matches, bands = _group_into_bands(
        block, MatchArrays(*map(np.append, short, compound)), search
    )
    n_seeds = bands.holding(matches.span).sums()
    return _build_band_rows(block, matches, bands, n_seeds >= MIN_SEEDS, search)


def compound_seeds(
    block: DocumentBlock, rows: pa.Table, search: PassageSearchConfig
) -> dict:
    """Build a ``seed`` for each sequence of earlier fragments, with its leading ``span`` k-mers.

    Two occurrences of a seed match where those k-mers overlap when positioned at their ``origin``.
    """
    matches = MatchArrays.of(_filter_by_kind(rows, "match"))
    merged = matches.merged(search.seed_words)
    n_uncovered = _count_uncovered_words(block, rows)
    fragments = merged.take(_has_earlier_source(block, merged, search))
    fragments = fragments.take(
        n_uncovered[fragments.start] < n_uncovered[fragments.end(search.seed_words)]
    )
    window_seeds = _build_repeated_window_seeds(
        block, matches, merged, n_uncovered, search
    )
    sequence_seeds = _build_match_sequence_seeds(block, fragments, search)
    seed, start, origin, span = map(np.concatenate, zip(window_seeds, *sequence_seeds))
    columns = {
        "seed": seed.view(np.int64),
        "start": start,
        "origin": origin,
        "span": span,
    }
    return {"block": np.full(len(seed), block.name), **columns}


def _build_repeated_window_seeds(
    block: DocumentBlock,
    matches: MatchArrays,
    merged: MatchArrays,
    n_uncovered: np.ndarray,
    search: PassageSearchConfig,
) -> tuple:
    """Build seeds for the passage-length windows that have too few new k-mers to form a band.

    Windows contained in a single match are skipped, since the source contains them too. Every
    verbatim repeat of this length thus shares a band or one of these seeds with its first
    occurrence.
    """
    n_kmers = search.min_words - search.seed_words + 1
    n_positions = block.words.offsets[-1]
    matched = concat_ranges(matches.start, matches.span)
    n_matched = lengths_to_offsets(np.bincount(matched, minlength=n_positions))
    is_candidate = (
        n_matched[n_kmers:] - n_matched[: max(0, len(n_matched) - n_kmers)]
        > n_kmers - MIN_SEEDS
    )
    is_candidate[
        concat_ranges(merged.start, np.maximum(0, merged.span - n_kmers + 1))
    ] = False
    starts = np.flatnonzero(is_candidate[: max(0, n_positions - search.min_words + 1)])

    # Identify each k-mer by the position of its first occurrence.
    kmer_ids = _hash_columns(np.array([block.name])) + np.arange(
        n_positions, dtype=np.uint64
    )
    kmer_ids[matched] = np.repeat(_hash_columns(matches.source_block), matches.span)
    kmer_ids[matched] += concat_ranges(matches.source_start, matches.span).view(
        np.uint64
    )
    seeds = np.zeros(len(starts), dtype=np.uint64)
    for offset in range(n_kmers):
        seeds *= HASH_MULTIPLIER
        seeds += kmer_ids[offset:].take(starts)

    # One occurrence of a window suffices as a source. Keep repeats only if they could gain one.
    is_self_match = ~_has_earlier_source(block, matches, search)
    n_self_matched = lengths_to_offsets(
        np.bincount(
            matched[np.repeat(is_self_match, matches.span)], minlength=n_positions
        )
    )
    has_uncovered = n_uncovered[starts] < n_uncovered[starts + search.min_words]
    keep_mask = has_uncovered & (
        n_self_matched[starts] == n_self_matched[starts + n_kmers]
    )
    keep_mask[np.unique(seeds, return_index=True)[1]] = True
    starts = starts[keep_mask]
    return (
        seeds[keep_mask],
        starts,
        np.zeros_like(starts),
        np.full(len(starts), n_kmers),
    )


def _build_match_sequence_seeds(
    block: DocumentBlock, fragments: MatchArrays, search: PassageSearchConfig
) -> Iterator[tuple]:
    """Yield seeds for two or more consecutive matches, hashed by source and relative offset."""
    fragments = fragments.take(np.argsort(fragments.start))
    doc_indices = block.owners(fragments.start)
    is_new = is_run_start(doc_indices, fragments.source_block)
    is_new[1:] |= np.abs(np.diff(fragments.shift)) >= search.seed_words
    fragments = fragments.take(is_new)
    doc_indices = doc_indices[is_new]
    for phase in 0, _GRID_SIZE // 2:
        seeds = _hash_columns(
            fragments.source_block,
            (fragments.source_start + phase) // _GRID_SIZE * _GRID_SIZE + phase,
        )
        for n in range(1, min(_MAX_PARTS, len(doc_indices))):
            offset = (fragments.shift[n:] - fragments.shift[:-n] + phase) // _GRID_SIZE
            seeds = _hash_columns(seeds[:-1], fragments.source_block[n:], offset)
            is_near = fragments.start[n:] - fragments.start[:-n] <= search.flank
            first = np.flatnonzero(is_near & (doc_indices[n:] == doc_indices[:-n]))
            yield seeds[first], fragments.start[first], fragments.source_start[
                first
            ], fragments.span[first]


def _hash_columns(*columns: np.ndarray) -> np.ndarray:
    hashes = np.uint64(HASH_MULTIPLIER)
    for column in columns:
        hashes = mix64(hashes + column.view(np.uint64))
    return hashes


def _filter_by_kind(rows: pa.Table, kind: str) -> pa.Table:
    return rows.filter(pc.equal(rows["kind"], kind))


def _count_uncovered_words(block: DocumentBlock, rows: pa.Table) -> np.ndarray:
    """For each position, count the preceding words that no passage in ``rows`` covers."""
    passages = _filter_by_kind(rows, "passage")
    size = block.words.offsets[-1] + 1
    offsets = block.words.offsets[
        np.searchsorted(block.doc_ids, passages["doc_id"].to_numpy())
    ]
    boundaries = np.concatenate(
        [offsets + passages[column].to_numpy() for column in ("start", "end")]
    )
    order = np.argsort(boundaries)
    depths = lengths_to_offsets(np.where(order < len(passages), 1, -1))
    return lengths_to_offsets(
        np.repeat(depths == 0, np.diff(boundaries[order], prepend=0, append=size))
    )


def _find_cluster_starts(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the indices of ranges that overlap no earlier range in their group.

    The ranges must be sorted by group and start.
    """
    max_ends = np.maximum.accumulate(groups * _GROUP_STRIDE + ends)
    return np.flatnonzero(
        groups * _GROUP_STRIDE + starts >= np.append(0, max_ends)[:-1]
    )


def _has_earlier_source(
    block: DocumentBlock, matches: MatchArrays, search: PassageSearchConfig
) -> np.ndarray:
    is_other_doc = matches.source_block != block.name
    same_block = np.flatnonzero(~is_other_doc)
    doc_starts = block.words.offsets[block.owners(matches.start[same_block])]
    is_other_doc[same_block] = matches.source_start[same_block] < doc_starts
    return is_other_doc | search.within_documents & (matches.shift <= -search.min_words)


def _group_into_bands(
    block: DocumentBlock, matches: MatchArrays, search: PassageSearchConfig
) -> tuple[MatchArrays, RaggedArray]:
    """Return the matches to earlier text, sorted by band and start, and their indices per band."""
    matches = matches.take(_has_earlier_source(block, matches, search)).merged(
        search.seed_words
    )
    doc_indices = block.owners(matches.start)
    order = argsort_rows(doc_indices, matches.source_block, matches.shift)
    matches = matches.take(order)
    is_group_start = is_run_start(doc_indices[order], matches.source_block)
    is_group_start[1:] |= np.diff(matches.shift) > search.max_gap
    diagonal_groups = np.cumsum(is_group_start)
    matches = matches.take(argsort_rows(diagonal_groups, matches.start))
    band_starts = _find_cluster_starts(
        diagonal_groups, matches.start, matches.end(search.seed_words) + search.flank
    )
    return matches, RaggedArray(
        np.arange(len(diagonal_groups)), np.append(band_starts, len(diagonal_groups))
    )


def _is_long_band(
    matches: MatchArrays, bands: RaggedArray, search: PassageSearchConfig
) -> np.ndarray:
    return (
        bands.holding(matches.span + search.seed_words - 1).sums() >= search.min_words
    )


def _expand_ranges(
    block: DocumentBlock, starts: np.ndarray, ends: np.ndarray, margin: int
) -> np.ndarray:
    doc_indices = block.owners(starts)
    offsets = block.words.offsets
    return np.clip(
        [starts - margin, ends + margin], offsets[doc_indices], offsets[doc_indices + 1]
    )


def _build_band_rows(
    block: DocumentBlock,
    matches: MatchArrays,
    bands: RaggedArray,
    band_mask: np.ndarray,
    search: PassageSearchConfig,
) -> dict:
    """Build a row per selected band, keyed by source block, with its words and their context."""
    bands = bands.take(np.flatnonzero(band_mask))
    matches = matches.take(bands.values)
    band_starts = bands.offsets[:-1]
    ends = np.maximum.reduceat(matches.end(search.seed_words), band_starts)
    context_starts, context_ends = _expand_ranges(
        block, matches.start[band_starts], ends, search.flank
    )
    words = block.words.values
    doc_indices = block.owners(matches.start[band_starts])
    return {
        "block": matches.source_block[band_starts],
        "own_block": np.full(len(band_starts), block.name),
        "doc_id": block.doc_ids[doc_indices],
        "offset": context_starts - block.words.offsets[doc_indices],
        "n_words": context_ends - context_starts,
        "words": [
            words[start:end].tobytes()
            for start, end in zip(context_starts, context_ends)
        ],
        "starts": bands.holding(
            matches.start - context_starts[bands.owners]
        ).to_arrow(),
        "source_starts": bands.holding(matches.source_start).to_arrow(),
        "spans": bands.holding(matches.span).to_arrow(),
    }
