"""Join every word k-mer in a corpus to its first occurrence, shuffling eight bytes per word.

Texts are stored as word hashes, sorted by id, in *blocks* of about a million words. Each block
deduplicates its k-mers before the shuffle, so even very common k-mers do not become hot keys. The
k-mers are sent in packed arrays to shards, which reply to each later block with the location of the
first occurrence. Adjacent k-mers whose first occurrences are also adjacent merge into one *match*.

Chance repeats become more common as a corpus grows, so data derived from matches grows faster than
the text. Each step therefore estimates its size first and then runs in multiple passes (*turns*),
which limits disk usage to a fixed number of bytes per corpus word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.llm.arrays import (
    RaggedArray,
    lookup_sorted,
    mix64,
    lengths_to_offsets,
    is_run_start,
    argsort_rows,
)
from earshot.llm.frames import store, stores_result, sanitize_text
from earshot.llm.words import Words, rolling_hash_sums, split_batches
from earshot.operators.skew import HotKeys, Sizing

BLOCK_WORDS = 1 << 20
MATCH_SCHEMA = (
    "block long, starts array<int>, source_blocks array<long>, source_starts array<int>,"
    " spans array<int>"
)

# Size of one match or repeated k-mer in a shuffle file.
MATCH_BYTES = 16

_TEXT_BYTES_PER_TASK = 24 << 20
_SEEDS_PER_SHARD = 1 << 21

# Hash k-mers in chunks of this size so that their arrays fit in the CPU cache.
_CACHED_SEEDS = 1 << 15

# Bytes that one pass may shuffle or store per corpus word, with a minimum to avoid tiny passes.
_PASS_BYTES_PER_WORD = 2
_LEAST_TURN_BYTES = 64 << 20

_BLOCK_SCHEMA = "block long, doc_ids array<long>, offsets array<long>, words binary"
_PACKET_SCHEMA = "shard long, block long, entries binary"
_REPLY_SCHEMA = "block long, n_places long, places binary, source_blocks binary, source_places binary"
_REPLY_DTYPES = {"places": "<i4", "source_blocks": "<i8", "source_places": "<i4"}


class DocumentBlock(NamedTuple):
    """A block of consecutive documents, identified by the id of its first document.

    Positions (``places`` in the reply schema) are word offsets from the start of the block.
    """

    name: int
    doc_ids: np.ndarray
    words: RaggedArray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, index: int = 0) -> DocumentBlock:
        """Deserialize a block from one stored row."""
        doc_ids, offsets = (
            rows[name][index].values.to_numpy() for name in ("doc_ids", "offsets")
        )
        words = np.frombuffer(rows["words"][index].as_buffer(), "<u4")
        return cls(rows["block"][index].as_py(), doc_ids, RaggedArray(words, offsets))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index within the block of the document that contains each position."""
        return np.searchsorted(self.words.offsets, positions, side="right") - 1

    def seeds(
        self, k: int, turn: int = 0, n_turns: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and position of every k-mer assigned to the given pass."""
        words = self.words.values
        ends = self.words.offsets[1:]
        is_valid_start = np.ones(len(words), dtype=bool)
        for n_remaining in range(1, k):
            is_valid_start[ends[ends >= n_remaining] - n_remaining] = False
        in_pass = np.arange(1 << 16) % n_turns == turn
        chunks = []
        for start in range(0, max(1, len(words)), _CACHED_SEEDS):
            hashes = mix64(
                rolling_hash_sums(
                    words[start : start + _CACHED_SEEDS + k - 1], range(k)
                )
            )
            mask = is_valid_start[start : start + len(hashes)] & in_pass.take(
                hashes.astype(np.uint16)
            )
            selected = np.flatnonzero(mask)
            chunks.append((hashes[selected], selected + start))
        return tuple(map(np.concatenate, zip(*chunks)))


@dataclass(frozen=True)
class Corpus:
    """Materialized ``blocks`` with ``n_words`` words in total and ``longest`` in the largest block.

    Each pass uses about ``turn_bytes`` of disk. A subset of a corpus contains only the blocks whose
    ids are within ``bounds``.
    """

    blocks: DataFrame
    n_words: int
    longest: int
    turn_bytes: int
    bounds: tuple[int, int] | None = None

    @classmethod
    def of(cls, texts: DataFrame) -> Corpus:
        """Build a corpus of word hashes from rows with a ``text`` and a unique ``doc_id``."""
        (n_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
        min_tasks = Sizing.of(texts.sparkSession).tasks(n_bytes / 16)
        n_tasks = max(min_tasks, math.ceil(n_bytes / _TEXT_BYTES_PER_TASK))
        sorted_texts = texts.repartitionByRange(n_tasks, "doc_id").sortWithinPartitions(
            "doc_id"
        )
        build_blocks = partial(_to_blocks, size=BLOCK_WORDS)
        blocks = store(
            sorted_texts.withColumn("text", sanitize_text()).mapInArrow(
                build_blocks, _BLOCK_SCHEMA
            )
        )
        length = F.element_at("offsets", -1)
        n_words, max_length = blocks.agg(F.sum(length), F.max(length)).fillna(0).first()
        return cls(
            blocks,
            n_words,
            max_length,
            max(_LEAST_TURN_BYTES, _PASS_BYTES_PER_WORD * n_words),
        )

    def n_turns(self, n_bytes: int) -> int:
        """Return the number of passes needed for a step that writes ``n_bytes`` to disk in total."""
        return max(1, math.ceil(n_bytes / self.turn_bytes))

    def parts(self, block_sizes: DataFrame) -> list[Corpus]:
        """Split the corpus into one block range per pass, given ``block`` and ``n_bytes`` rows."""
        totals = sorted(block_sizes.groupBy("block").sum("n_bytes").collect())
        block_ids, sizes = np.array(totals, dtype=np.int64).reshape(-1, 2).T
        if (n_turns := self.n_turns(sizes.sum())) == 1:
            return [self]

        def build_part(part_ids: np.ndarray) -> Corpus:
            part = replace(
                self,
                n_words=self.n_words // n_turns,
                bounds=(*part_ids[[0, -1]].tolist(),),
            )
            return replace(part, blocks=part.own(self.blocks))

        turns = lengths_to_offsets(sizes)[:-1] * n_turns // sizes.sum()
        return [build_part(block_ids[turns == turn]) for turn in np.unique(turns)]

    def own(self, rows: DataFrame) -> DataFrame:
        """Filter to the rows whose ``block`` is within this corpus's bounds."""
        return (
            rows
            if self.bounds is None
            else rows.where(F.col("block").between(*self.bounds))
        )

    def first_matches(self, k: int, densities: dict[int, int]) -> DataFrame:
        """Return each block's runs of k-mers with adjacent first occurrences, as parallel arrays.

        ``densities`` maps a minimum count to a window size. A repeated k-mer is kept only if it
        lies in a window of that size containing at least that many repeats.
        """
        return stores_result(self._exchange)(self.blocks, k, densities)

    def _exchange(
        self, blocks: DataFrame, k: int, densities: dict[int, int]
    ) -> DataFrame:
        n_turns = self.n_turns(8 * self.n_words)
        place_bits = self.longest.bit_length()
        n_shards = max(
            self._n_tasks, math.ceil(self.n_words / n_turns / _SEEDS_PER_SHARD)
        )
        build_packets = partial(
            _build_kmer_packets,
            k=k,
            n_turns=n_turns,
            n_shards=n_shards,
            place_bits=place_bits,
        )

        def build_shard_replies(packets: pa.Table) -> pa.Table:
            return _build_replies(packets, place_bits)

        def merge_replies(block_replies: pa.Table) -> pa.Table:
            return _replies_to_matches(block_replies, densities)

        replies = store(
            blocks.mapInArrow(partial(_find_repeats_in_block, k=k), _REPLY_SCHEMA)
        )
        for turn in range(n_turns):
            packets = blocks.mapInArrow(
                partial(build_packets, turn=turn), _PACKET_SCHEMA
            )
            shards = packets.repartition(self._n_tasks, "shard").groupBy("shard")
            replies = replies.union(
                store(shards.applyInArrow(build_shard_replies, _REPLY_SCHEMA))
            )

        def compute_matches(part: Corpus) -> DataFrame:
            by_block = (
                part.own(replies).repartition(part._n_tasks, "block").groupBy("block")
            )
            return store(by_block.applyInArrow(merge_replies, MATCH_SCHEMA))

        block_sizes = replies.selectExpr(
            "block", f"{MATCH_BYTES} * n_places AS n_bytes"
        )
        return reduce(DataFrame.union, map(compute_matches, self.parts(block_sizes)))

    def in_turns(
        self,
        rows: DataFrame,
        row_bytes_expr: str,
        func: Callable[[DocumentBlock, pa.Table], dict],
        schema: str,
        hot_keys: HotKeys | None = None,
        with_words: bool = True,
    ) -> DataFrame:
        """Run `by_block` in multiple passes, materializing the result of each.

        ``row_bytes_expr`` is a SQL expression for the size of a row in bytes.
        """
        word_bytes_expr = "4 * element_at(offsets, -1)" if with_words else "0"
        block_sizes = self.blocks.selectExpr(
            "block", f"16L * size(offsets) + {word_bytes_expr} AS n_bytes"
        )
        results = (
            store(part.by_block(part.own(rows), func, schema, hot_keys, with_words))
            for part in self.parts(
                block_sizes.union(rows.selectExpr("block", row_bytes_expr))
            )
        )
        return reduce(DataFrame.union, results)

    def by_block(
        self,
        rows: DataFrame,
        func: Callable[[DocumentBlock, pa.Table], dict],
        schema: str,
        hot_keys: HotKeys | None = None,
        with_words: bool = True,
    ) -> DataFrame:
        """Cogroup each block with its rows and apply ``func``, which returns the output columns.

        With ``hot_keys``, the rows of a skewed block are salted and the block is replicated across
        several tasks.
        """
        hot_keys = hot_keys or HotKeys("block", BLOCK_WORDS, 0)
        blocks = (
            self.blocks if with_words else self.blocks.withColumn("words", F.lit(b""))
        )
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def apply_to_block(block: pa.Table, block_rows: pa.Table) -> pa.Table:
            if not len(block_rows):
                return arrow_schema.empty_table()
            return pa.table(
                func(DocumentBlock.of(block), block_rows.combine_chunks()), arrow_schema
            )

        left, right = (
            side.repartition(self._n_tasks, *hot_keys.columns).groupBy(
                *hot_keys.columns
            )
            for side in (hot_keys.replicate(blocks), hot_keys.salt(rows, by="doc_id"))
        )
        return left.cogroup(right).applyInArrow(apply_to_block, schema)

    @property
    def _n_tasks(self) -> int:
        return Sizing.of(self.blocks.sparkSession).tasks(2 * self.n_words)


def _to_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    def build_block(chunks: list[tuple]) -> pa.RecordBatch:
        doc_ids, lengths, words = map(np.concatenate, zip(*chunks))
        row = doc_ids[0], doc_ids, lengths_to_offsets(lengths), words.tobytes()
        return pa.record_batch(
            [[value] for value in row], ["block", "doc_ids", "offsets", "words"]
        )

    buffer, n_buffered = [], 0
    for batch in split_batches(batches, size):
        words = Words.between_spaces(batch["text"]).hashes()
        buffer.append(
            (np.array(batch["doc_id"]), words.lengths, words.values.astype("<u4"))
        )
        n_buffered += len(words.values) + len(batch)
        if n_buffered >= size:
            yield build_block(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield build_block(buffer)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentBlock]:
    return (
        DocumentBlock.of(batch, index)
        for batch in batches
        for index in range(len(batch))
    )


def _first_occurrence_indices(hashes: np.ndarray) -> np.ndarray:
    """For each hash, return the index of the first hash with the same high bits."""
    index_bits = len(hashes).bit_length()
    first_indices = np.arange(len(hashes))
    packed = hashes >> index_bits
    mask = (1 << index_bits) - 1
    packed <<= index_bits
    packed |= first_indices.view(np.uint64)
    packed.sort()
    repeats = np.flatnonzero(packed[1:] ^ packed[:-1] <= mask) + 1
    is_first_repeat = is_run_start(repeats - np.arange(len(repeats)))
    group_starts = np.maximum.accumulate(np.where(is_first_repeat, repeats - 1, 0))
    first_indices[(packed[repeats] & mask).view(np.int64)] = packed[group_starts] & mask
    return first_indices


def _find_repeats_in_block(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield reply rows for the k-mers that occur more than once within the same block."""
    for block in _iter_blocks(batches):
        seeds, positions = block.seeds(k)
        first_indices = _first_occurrence_indices(seeds)
        yield from _to_reply_table(
            np.full(len(seeds), block.name), positions, first_indices
        ).to_batches()


def _build_kmer_packets(
    batches: Iterator[pa.RecordBatch],
    k: int,
    turn: int,
    n_turns: int,
    n_shards: int,
    place_bits: int,
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each block's k-mers and group them into one packet per shard.

    Each entry is a k-mer hash with the low bits replaced by its position. The shard is computed
    from the full hash.
    """
    for block in _iter_blocks(batches):
        seeds, positions = block.seeds(k, turn, n_turns)
        unique_indices = np.flatnonzero(
            _first_occurrence_indices(seeds) == np.arange(len(seeds))
        )
        seeds = seeds[unique_indices]
        positions = positions[unique_indices].view(np.uint64)
        shards = ((mix64(seeds) >> 32) * n_shards >> 32).astype(
            np.min_scalar_type(n_shards)
        )
        order = np.argsort(shards, kind="stable")
        shard_starts = np.flatnonzero(is_run_start(shards[order]))
        entries = (seeds >> place_bits << place_bits | positions)[order]
        packets = {
            "shard": shards[order[shard_starts]].astype(np.int64),
            "block": np.full(len(shard_starts), block.name),
            "entries": _to_binary_array(
                RaggedArray(entries, np.append(shard_starts, len(entries))), "<u8"
            ),
        }
        yield pa.record_batch(packets)


def _build_replies(packets: pa.Table, place_bits: int) -> pa.Table:
    packets = packets.sort_by("block")
    payloads = packets["entries"].to_pylist()
    entries = np.frombuffer(b"".join(payloads), "<i8")
    block_ids = np.repeat(
        packets["block"].to_numpy(), [len(payload) // 8 for payload in payloads]
    )
    positions = entries & (1 << place_bits) - 1
    return _to_reply_table(
        block_ids,
        positions,
        _first_occurrence_indices((entries - positions).view(np.uint64)),
    )


def _to_binary_array(lists: RaggedArray, dtype: str) -> pa.BinaryArray:
    lists = lists.holding(lists.values.astype(dtype, copy=False))
    return pa.array([lists[i].tobytes() for i in range(len(lists))], pa.binary())


def _to_reply_table(
    block_ids: np.ndarray, positions: np.ndarray, first_indices: np.ndarray
) -> pa.Table:
    repeats = np.flatnonzero(first_indices != np.arange(len(first_indices)))
    starts = np.flatnonzero(is_run_start(block_ids[repeats]))
    offsets = np.append(starts, len(repeats))
    columns = {"block": block_ids[repeats[starts]], "n_places": np.diff(offsets)}
    reply_arrays = (
        positions[repeats],
        block_ids[first_indices[repeats]],
        positions[first_indices[repeats]],
    )
    for (name, dtype), values in zip(_REPLY_DTYPES.items(), reply_arrays):
        columns[name] = _to_binary_array(RaggedArray(values, offsets), dtype)
    return pa.table(columns)


def _replies_to_matches(replies: pa.Table, densities: dict[int, int]) -> pa.Table:
    block_id = replies["block"][0].as_py()
    columns = [
        np.frombuffer(b"".join(replies[column].to_pylist()), dtype).astype(np.int64)
        for column, dtype in _REPLY_DTYPES.items()
    ]
    order = argsort_rows(columns[0])
    positions, source_blocks, source_positions = (column[order] for column in columns)

    # If the source of a within-block repeat is itself a repeat, resolve it to the earlier source.
    local_repeats = np.flatnonzero(source_blocks == block_id)
    found, source_indices = lookup_sorted(positions, source_positions[local_repeats])
    for column in source_blocks, source_positions:
        column[local_repeats[found]] = column[source_indices]

    indices = np.arange(len(positions))
    n_dense = np.zeros(len(positions), dtype=np.int64)
    for min_count, window_size in sorted(densities.items()):
        window_ends = positions[min_count - 1 :]
        n_dense[: len(window_ends)][
            window_ends - positions[: len(window_ends)] < window_size
        ] = min_count
    is_dense = np.maximum.accumulate(indices + n_dense) > indices
    positions = positions[is_dense]
    source_blocks = source_blocks[is_dense]
    source_positions = source_positions[is_dense]

    is_match_start = is_run_start(
        source_blocks,
        source_positions - positions,
        positions - np.arange(len(positions)),
    )
    matches = {
        "starts": positions[is_match_start].astype(np.int32),
        "source_blocks": source_blocks[is_match_start],
        "source_starts": source_positions[is_match_start].astype(np.int32),
        "spans": np.diff(np.flatnonzero(is_match_start), append=len(positions)).astype(
            np.int32
        ),
    }
    offsets = np.array([0, np.count_nonzero(is_match_start)])
    columns = {
        column: RaggedArray(values, offsets).to_arrow()
        for column, values in matches.items()
    }
    return pa.table({"block": [block_id], **columns})[: min(1, len(positions))]
