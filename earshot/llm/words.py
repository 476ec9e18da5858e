"""64-bit hashing of words and word n-grams for batches of texts. Nulls are treated as empty."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)

# Texts are processed in slices of about this size to bound memory use per task.
SLICE_BYTES = 1 << 20

# Base of the polynomial rolling hash that combines a sequence of hashes.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``size`` bytes. A longer text is never split."""
    start_offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1
    )[:-1]
    bounds = [*np.flatnonzero(is_run_start(start_offsets // size)).tolist(), len(texts)]
    return (slice(start, end) for start, end in zip(bounds, bounds[1:]))


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``size`` bytes of ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], size)
    )


def concat_texts(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 texts, each followed by ``terminator``, and their offsets."""
    joined = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", terminator
    )
    offsets = lengths_to_offsets(pc.binary_length(joined).to_numpy())
    return joined.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    data = concat_texts(texts)[0].decode().encode("utf-32-le")
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return RaggedArray(np.frombuffer(data, "<u4"), lengths_to_offsets(lengths))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte offsets and lengths into ``data``."""

    data: bytes
    starts: RaggedArray
    lengths: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace and lowercase A-Z, preserving byte offsets within each text."""
        data, offsets = concat_texts(texts, b" ")
        return cls._split(data.lower(), offsets)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Words:
        """Extract lowercased runs of letters and digits in any script."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
        )
        data, offsets = concat_texts(normalized, b" ")
        return cls._split(data.translate(_PUNCTUATION_TO_SPACE), offsets)

    @classmethod
    def _split(cls, data: bytes, offsets: np.ndarray) -> Words:
        codes = np.frombuffer(data, dtype=np.uint8)
        in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, RaggedArray(starts, np.searchsorted(starts, offsets)), ends - starts
        )

    def stems(self, n_bytes: int) -> Words:
        """Truncate each word to its first ``n_bytes``."""
        return Words(self.data, self.starts, np.minimum(self.lengths, n_bytes))

    def hashes(self) -> RaggedArray:
        """Hash all the bytes of each word, in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        starts, lengths = self.starts.values, self.lengths
        hashes = mix64(blocks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])

        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_tail_blocks)
        block_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = (
            blocks[starts[word_ids] + block_offsets]
            & _BYTE_MASKS[np.minimum(lengths[word_ids] - block_offsets, 8)]
        )
        hashes[long_words] += RaggedArray(
            mix64(mix64(tail_blocks) + block_offsets.view(np.uint64)),
            lengths_to_offsets(n_tail_blocks),
        ).sums()
        return self.starts.holding(mix64(hashes + lengths.view(np.uint64)))


def hash_ngrams(word_hashes: RaggedArray, n: int) -> RaggedArray:
    """Hash every ``n``-gram of consecutive word hashes within each list, in order."""
    return hash_skipgrams(word_hashes, range(n))


def hash_skipgrams(word_hashes: RaggedArray, pattern: Sequence[int]) -> RaggedArray:
    """Like `hash_ngrams`, for the words at the relative offsets in ``pattern``, starting with 0."""
    counts = np.maximum(word_hashes.lengths - pattern[-1], 0)
    rolling = rolling_hash_sums(word_hashes.values, pattern)
    return RaggedArray(
        mix64(rolling[concat_ranges(word_hashes.offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def rolling_hash_sums(word_hashes: np.ndarray, pattern: Sequence[int]) -> np.ndarray:
    """Return the unmixed rolling hash for `hash_skipgrams` at each position where it fits."""
    rolling = word_hashes[: max(0, len(word_hashes) - pattern[-1])].astype(np.uint64)
    for offset in pattern[1:]:
        rolling *= HASH_MULTIPLIER
        rolling += word_hashes[offset : offset + len(rolling)]
    return rolling


def shingle_sets(texts: pa.Array, n: int) -> RaggedArray:
    """Return each text's distinct ``n``-word shingles. A shorter, non-empty text is one shingle."""
    word_hashes = Words.between_spaces(texts).hashes()
    pad_lengths = np.where(
        word_hashes.lengths > 0, np.maximum(n - word_hashes.lengths, 0), 0
    )
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], pad_lengths), 0
    )
    return hash_ngrams(
        RaggedArray(padded, lengths_to_offsets(word_hashes.lengths + pad_lengths)), n
    ).distinct()
