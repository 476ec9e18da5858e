"""Criteria for repeated passages, and alignment of two texts' seed matches into passages."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from earshot.llm.alignment import (
    SeedMatch,
    find_collinear_chains,
    extend,
    extend_alignment,
)


class Passage(NamedTuple):
    """A word range ``[start, end)`` aligned to a source range, with the number of ``edits``."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @classmethod
    def around(cls, pos: int, source_pos: int, left: tuple, right: tuple) -> Passage:
        """Build a passage from an anchor and two (target words, source words, edits) extensions."""
        target = (pos - left[0], pos + right[0])
        source = (source_pos - left[1], source_pos + right[1])
        return cls(*target, *source, left[2] + right[2])


@dataclass(frozen=True)
class PassageSearchConfig:
    """Thresholds and scoring parameters for the passage search.

    A passage has at least ``min_words`` words, and at least a ``min_identity`` fraction of them
    need no edit. It starts and ends on matching words, or at a boundary of both texts. Chaining
    scores 1 per matched word and subtracts ``gap_cost`` per word skipped in either text. A passage
    bridges at most ``max_gap`` consecutive unmatched words. With ``within_documents``, a passage
    may also repeat one that starts at least ``min_words`` earlier in the same document.
    """

    min_words: int = 50
    min_identity: float = 0.8
    gap_cost: float = 0.05
    max_gap: int = 20
    within_documents: bool = False

    def __post_init__(self):
        if self.min_words < 8 or not 0.5 < self.min_identity <= 1:
            raise ValueError(
                "A passage needs eight words or more, and an identity above a half."
            )

    @property
    def flank(self) -> int:
        """Number of context words available to an alignment on each side of its seeds."""
        return 2 * self.min_words

    @cached_property
    def seed_words(self) -> int:
        """Largest k, up to eight words, for which every passage has three or more intact k-mers."""
        return max(n for n in range(1, 9) if min(self.intact(n)) >= 3)

    def allowed_edits(self, n_words: int) -> int:
        """Return the maximum number of edits allowed in a passage of ``n_words`` words."""
        return int(n_words * (1 - self.min_identity) + 1e-9)

    def intact(self, n: int) -> dict[int, int]:
        """Map each minimum count of intact ``n``-grams to the largest window of positions for it.

        An edit breaks at most ``n`` of them. Only short passages are considered, because any longer
        passage contains a section that is as dense as one of these.
        """
        lengths = range(self.min_words, 2 * self.min_words)
        return {
            size - n + 1 - n * self.allowed_edits(size): size - n + 1
            for size in lengths
        }

    def accepts(self, passage: Passage) -> bool:
        """Return whether an alignment meets the length and identity thresholds."""
        length = passage.end - passage.start
        return length >= self.min_words and passage.edits <= self.allowed_edits(length)


def align_passages(
    target: np.ndarray,
    source: np.ndarray,
    matches: list[SeedMatch],
    search: PassageSearchConfig,
) -> list[Passage]:
    """Chain the seed matches of two texts, given as word hashes, and align the chains.

    A match inside a long enough verbatim run always yields that run, regardless of its chain.
    """
    if not _has_enough_words(target, source, search):
        return []
    aligner = _Aligner(target.tolist(), source.tolist(), search)
    passages = []
    matches_by_source = {}
    for match in matches:
        matches_by_source.setdefault((match.source_start, match.span), []).append(match)
    # Repetitive text matches the same source range many times. Chain only the first and last match.
    deduplicated = list(
        {group[index] for group in matches_by_source.values() for index in (0, -1)}
    )

    is_uncovered = np.ones(len(target), dtype=bool)

    def add_accepted(candidates: list[Passage]) -> None:
        for passage in filter(search.accepts, candidates):
            passages.append(passage)
            is_uncovered[passage.start : passage.end] = False

    def has_uncovered_words(match: SeedMatch, margin: int = 0) -> bool:
        end = match.start + match.span + search.seed_words - 1
        return is_uncovered[max(0, match.start - margin) : end + margin].any()

    for chain in find_collinear_chains(
        deduplicated, search.seed_words - 1, search.gap_cost
    ):
        if any(map(has_uncovered_words, chain)):
            add_accepted(aligner.along(chain))
            for match in filter(has_uncovered_words, chain):
                add_accepted(aligner.stretched(match))
    for match in matches if is_uncovered.any() else ():
        if aligner.may_be_verbatim(match) and has_uncovered_words(
            match, search.min_words
        ):
            add_accepted(aligner.verbatim(match))
    return minimal_span_cover(passages)


def minimal_span_cover(spans: list[tuple]) -> list[tuple]:
    """Return the smallest subset of ``(start, end, ...)`` spans covering the same words, sorted."""
    cover = []
    for span in sorted(spans, key=lambda span: (span[0], -span[1], span[2:])):
        if not cover or span[1] > cover[-1][1]:
            if len(cover) > 1 and span[0] <= cover[-2][1]:
                cover.pop()
            cover.append(span)
    return cover


def _has_enough_words(
    target: np.ndarray, source: np.ndarray, search: PassageSearchConfig
) -> bool:
    """Return whether any window could qualify if every word present in the source matched."""
    sorted_source = np.sort(source)
    in_source = sorted_source[np.searchsorted(sorted_source[:-1], target)] == target
    prefix_scores = np.append(0, np.cumsum(in_source - search.min_identity))
    end_scores = prefix_scores[search.min_words :]
    return (
        end_scores - np.minimum.accumulate(prefix_scores[: len(end_scores)]) > -1e-6
    ).any()


class _Aligner:
    def __init__(
        self, target: list[int], source: list[int], search: PassageSearchConfig
    ):
        self.own = target
        self.source = source
        self.search = search
        self.backwards = target[::-1], source[::-1]

    def along(self, chain: list[SeedMatch]) -> list[Passage]:
        """Extend each unaligned match in both directions and merge segments across short gaps."""
        target = self.own
        source = self.source
        segments = []
        for match in chain:
            prev_end = segments[-1].end if segments else 0
            overlap = max(0, prev_end - match.start)
            if overlap >= match.span:
                continue
            pos = match.start + overlap
            source_pos = match.source_start + overlap
            right = extend(target, source, pos, source_pos, len(target))
            left = extend(
                *self.backwards,
                len(target) - pos,
                len(source) - source_pos,
                len(target) - prev_end,
            )
            segment = Passage.around(pos, source_pos, left, right)
            if segments and (merged := self._bridged(segments[-1], segment)):
                segments[-1] = merged
            else:
                segments.append(segment)
        return segments

    def stretched(self, match: SeedMatch) -> list[Passage]:
        """Return the accepted passage through a match with the fewest edits, if there is one.

        A regular extension stops where edits outweigh matches, which can leave a short passage
        below the minimum length.
        """
        pos, source_pos, max_edits = *match[:2], self.search.allowed_edits(
            self.search.flank - 1
        )
        right_exts = extend_alignment(self.own, self.source, pos, source_pos, max_edits)
        left_exts = extend_alignment(
            *self.backwards,
            len(self.own) - pos,
            len(self.source) - source_pos,
            max_edits,
        )
        if left_exts[-1][0] + right_exts[-1][0] < self.search.min_words:
            return []
        candidates = (
            Passage.around(pos, source_pos, left, right)
            for left in left_exts
            for right in right_exts
        )
        passages = filter(self.search.accepts, candidates)
        return sorted(passages, key=lambda p: (p.edits, p.start - p.end))[:1]

    def may_be_verbatim(self, match: SeedMatch) -> bool:
        """Return whether half of ``min_words`` match exactly before or after the match's start."""
        (pos, source_pos, _), half = match, self.search.min_words // 2
        return self.own[pos : pos + half] == self.source[
            source_pos : source_pos + half
        ] or (
            min(pos, source_pos) >= half
            and self.own[pos - half : pos]
            == self.source[source_pos - half : source_pos]
        )

    def verbatim(self, match: SeedMatch) -> list[Passage]:
        """Return the maximal verbatim run that contains the match."""
        pos, source_pos = match[:2]
        right = extend_alignment(self.own, self.source, pos, source_pos, 0)[-1]
        left = extend_alignment(
            *self.backwards, len(self.own) - pos, len(self.source) - source_pos, 0
        )[-1]
        return [Passage.around(pos, source_pos, left, right)]

    def _bridged(self, first: Passage, second: Passage) -> Passage | None:
        gap = second.start - first.end
        source_gap = second.source_start - first.source_end
        gap_edits = max(gap, source_gap, gap - source_gap)
        merged = first._replace(
            end=second.end,
            source_end=second.source_end,
            edits=first.edits + gap_edits + second.edits,
        )
        source_advances = second.source_end > first.source_end
        meets_identity = merged.edits <= self.search.allowed_edits(
            merged.end - merged.start
        )
        return (
            merged
            if source_advances and meets_identity and gap_edits <= self.search.max_gap
            else None
        )
