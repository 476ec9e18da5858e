"""Join each compound seed to its first occurrence, with the occurrences packed into arrays.

Each block deduplicates its seeds before the shuffle, so even a very common seed is not a hot key.
Repeated occurrences within a block bypass the shards and go directly to the stage that reads the
shards' replies for that block.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earshot.llm.arrays import RaggedArray, mix64, is_run_start, argsort_rows
from earshot.llm.frames import store
from earshot.llm.packets import iter_shard_slices, assign_shards
from earshot.llm.seeds import MATCH_SCHEMA

SEED_PACKET_SCHEMA = "block long, turn long, shard long, seed binary"

# Sentinel shard id for occurrences that stay with their block.
_LOCAL_SHARD = -1

_OCCURRENCE_DTYPES = [np.dtype(name) for name in ("<i8", "<i8", "<i4", "<i4", "<i4")]
_OCCURRENCE_BYTES = sum(dtype.itemsize for dtype in _OCCURRENCE_DTYPES)


class SeedOccurrences(NamedTuple):
    """Seed occurrences as parallel arrays. The field order is also the sort key order."""

    seed: np.ndarray
    block: np.ndarray
    start: np.ndarray
    origin: np.ndarray
    span: np.ndarray

    @classmethod
    def of(cls, packets: pa.Table) -> SeedOccurrences:
        """Deserialize one or more rows whose ``seed`` column was produced by `packed`."""

        def unpack(data: bytes) -> list[np.ndarray]:
            n = len(data) // _OCCURRENCE_BYTES
            offsets = np.cumsum(
                [0, *(n * dtype.itemsize for dtype in _OCCURRENCE_DTYPES)]
            )
            return [
                np.frombuffer(data, dtype, n, offset)
                for dtype, offset in zip(_OCCURRENCE_DTYPES, offsets)
            ]

        columns = zip(*map(unpack, packets["seed"].to_pylist()))
        return cls(*(np.concatenate(chunks, dtype=np.int64) for chunks in columns))

    def packed(self) -> bytes:
        """Serialize the occurrences to bytes, column by column."""
        return b"".join(
            column.astype(dtype).tobytes()
            for column, dtype in zip(self, _OCCURRENCE_DTYPES)
        )

    def take(self, indices: np.ndarray) -> SeedOccurrences:
        """Select occurrences by index."""
        return SeedOccurrences(*(column[indices] for column in self))

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each repeated occurrence and of its seed's first occurrence."""
        order = argsort_rows(*self)
        is_first = is_run_start(self.seed[order])
        return order[~is_first], order[is_first][np.cumsum(is_first)[~is_first] - 1]


def build_seed_packets(
    block_id: int, seeds: SeedOccurrences, n_turns: int, n_shards: int
) -> dict:
    """Build a block's `SEED_PACKET_SCHEMA` rows, for ``n_turns`` passes of ``n_shards`` each."""
    repeat_indices, first_indices = seeds.repeats()
    outgoing = np.delete(np.arange(len(seeds.seed)), repeat_indices)
    local = np.union1d(repeat_indices, first_indices)
    buckets = assign_shards(
        mix64(seeds.seed.view(np.uint64)), n_turns * n_shards
    ).astype(np.int64)
    pass_ids, shards = np.divmod(buckets, n_shards)
    packets = {"block": [], "turn": [], "shard": [], "seed": []}
    for indices, keys in (outgoing, buckets[outgoing]), (local, pass_ids[local]):
        for _, group in _group_indices(indices, keys):
            shard = shards[group[0]] if indices is outgoing else _LOCAL_SHARD
            row = block_id, pass_ids[group[0]], shard, seeds.take(group).packed()
            for column, value in zip(packets.values(), row):
                column.append(value)
    return packets


def match_first_occurrences(
    packets: DataFrame, n_turns: int, n_tasks: int
) -> DataFrame:
    """Match each block's seeds to their first occurrences. ``packets`` must be materialized."""

    def compute_pass_matches(pass_id: int) -> DataFrame:
        pass_packets = packets.where(f"turn = {pass_id}")
        by_shard = (
            pass_packets.where(f"shard != {_LOCAL_SHARD}")
            .repartition(n_tasks, "shard")
            .groupBy("shard")
        )
        replies = by_shard.applyInArrow(_build_replies, "block long, seed binary")
        occurrences = replies.union(
            pass_packets.where(f"shard = {_LOCAL_SHARD}").select("block", "seed")
        )
        by_block = occurrences.repartition(n_tasks, "block").groupBy("block")
        return store(by_block.applyInArrow(_replies_to_matches, MATCH_SCHEMA))

    return reduce(DataFrame.union, map(compute_pass_matches, range(n_turns)))


def _group_indices(
    indices: np.ndarray, keys: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Group ``indices`` by ``keys`` and return ``(key, indices)`` pairs."""
    order = argsort_rows(keys)
    return [
        (key, indices[order[key_slice]])
        for key, key_slice in iter_shard_slices(keys[order])
    ]


def _build_replies(packets: pa.Table) -> pa.Table:
    """Return, per block, the seeds that occurred earlier together with their first occurrences."""
    seeds = SeedOccurrences.of(packets)
    repeat_indices, first_indices = seeds.repeats()
    groups = _group_indices(
        np.append(repeat_indices, first_indices),
        np.tile(seeds.block[repeat_indices], 2),
    )
    blocks = pa.array([block for block, _ in groups], pa.int64())
    payloads = pa.array(
        [seeds.take(indices).packed() for _, indices in groups], pa.binary()
    )
    return pa.table({"block": blocks, "seed": payloads})


def _replies_to_matches(replies: pa.Table) -> pa.Table:
    """Match each repeat to its first occurrence where their k-mers overlap, placed by origin."""
    seeds = SeedOccurrences.of(replies)
    repeat, first = map(seeds.take, seeds.repeats())
    overlap_start = np.maximum(repeat.origin, first.origin)
    spans = (
        np.minimum(repeat.origin + repeat.span, first.origin + first.span)
        - overlap_start
    )
    is_match = (spans > 0) & (
        (repeat.block != first.block) | (repeat.start != first.start)
    )
    matches = {
        "starts": (repeat.start + overlap_start - repeat.origin).astype(np.int32),
        "source_blocks": first.block,
        "source_starts": (first.start + overlap_start - first.origin).astype(np.int32),
        "spans": spans.astype(np.int32),
    }
    order = np.flatnonzero(is_match)
    order = order[argsort_rows(*(values[order] for values in matches.values()))]
    order = order[is_run_start(*(values[order] for values in matches.values()))]
    offsets = np.array([0, len(order)])
    columns = {
        name: RaggedArray(values[order], offsets).to_arrow()
        for name, values in matches.items()
    }
    return pa.table({"block": replies["block"][:1], **columns})[: min(1, len(order))]
