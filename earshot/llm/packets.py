"""Packets: rows of compressed arrays, for shuffles where one row per value is too expensive.

Sorted hash keys and small counts take a few bytes each in a packet, versus about 30 as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import is_run_start

# Sender id for a shard's own data, as opposed to data sent to it. Sorts before all other senders.
RESIDENT_SENDER = -1

_SCHEMA = "kind string, shard long, sender long, totals array<double>, arrays map<string, binary>"
_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "shard": pa.int64(),
        "sender": pa.int64(),
        "totals": pa.list_(pa.float64()),
        "arrays": pa.map_(pa.string(), pa.binary()),
    }
)
_BATCH_BYTES = 4 << 20
_MERGE_ROWS = 600_000


@dataclass(frozen=True)
class Packet:
    """Named arrays routed to a ``shard``, plus a few ``totals`` that Spark can aggregate."""

    kind: str
    shard: int
    arrays: dict[str, np.ndarray]
    sender: int = RESIDENT_SENDER
    totals: Sequence[float] = ()

    def __getitem__(self, name: str) -> np.ndarray:
        return self.arrays[name]


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hash keys into equal-width shards, so sorted keys stay contiguous."""
    return (((keys >> 32) * n_shards) >> 32).astype(np.min_scalar_type(n_shards))


def iter_shard_slices(shards: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(shard, slice)`` for each shard in a sorted array of shard ids."""
    bounds = [*np.flatnonzero(is_run_start(shards)).tolist(), len(shards)]
    return (
        (int(shards[start]), slice(start, end))
        for start, end in zip(bounds, bounds[1:])
    )


def scatter(
    kind: str, sender: int, n_shards: int, **arrays: np.ndarray
) -> Iterator[Packet]:
    """Split the sorted ``keys`` array and its parallel arrays into one packet per shard."""
    for shard, part in iter_shard_slices(assign_shards(arrays["keys"], n_shards)):
        yield Packet(
            kind, shard, {name: values[part] for name, values in arrays.items()}, sender
        )


def concat_parts(parts: list[dict]) -> dict:
    """Concatenate arrays by name, emptying the input dicts to free memory."""
    return {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in list(parts[0])
    }


def merged(parts: Iterable[dict]) -> dict:
    """Aggregate the parts by ``keys``, sorted by key. Sum counts and keep one hash per key."""

    def merge(buffer: list[dict]) -> dict:
        arrays = concat_parts(buffer)
        order = np.argsort(arrays["keys"])
        starts = np.flatnonzero(is_run_start(arrays["keys"][order]))
        for name, values in arrays.items():
            is_hash = values.dtype == np.uint64
            arrays[name] = (
                values[order[starts]]
                if is_hash
                else np.add.reduceat(values[order], starts)
            )
        return arrays

    buffer, n_rows = [], 0
    for part in parts:
        if n_rows >= _MERGE_ROWS:
            buffer, n_rows = [merge(buffer)], 0
        buffer.append(part)
        n_rows += len(part["keys"])
    return merge(buffer)


def make_packets(
    rows: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable[Packet]]
) -> DataFrame:
    """Build a DataFrame of packets by applying ``func`` to each partition of ``rows``."""
    return rows.mapInArrow(lambda batches: _to_batches(func(batches)), _SCHEMA)


def map_packets(
    packets: DataFrame, func: Callable[[Packet], Iterable[Packet]]
) -> DataFrame:
    """Apply ``func`` to each packet and flatten the results."""
    return make_packets(
        packets,
        lambda batches: (
            out for packet in _from_batches(batches) for out in func(packet)
        ),
    )


def reduce_by_shard(
    packets: DataFrame,
    n_tasks: int,
    reducer: Callable[[int, Iterator[Packet]], Iterable],
    schema: str | None = None,
    number: str = "shard",
) -> DataFrame:
    """Stream each shard's packets through ``reducer``, sorted by sender.

    ``reducer`` yields packets, or record batches if ``schema`` is given. Shards are assigned to
    tasks round-robin by ``number``, a SQL expression that numbers them consecutively. Hash
    partitioning would leave a third of the tasks idle and give others many shards.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator:
        for shard, shard_packets in groupby(
            _from_batches(batches), attrgetter("shard")
        ):
            yield from reducer(shard, shard_packets)

    partition_id = F.expr(f"int(pmod({number}, {n_tasks}))")
    shuffled = packets.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "shard", "sender"
    )
    return (
        shuffled.mapInArrow(reduce_partition, schema)
        if schema
        else make_packets(shuffled, reduce_partition)
    )


def sum_totals(packets: DataFrame) -> np.ndarray:
    """Return the element-wise sum of ``totals`` across all packets."""
    sums = packets.selectExpr("posexplode(totals)").groupBy("pos").sum("col")
    return np.array([total for _, total in sorted(sums.collect())])


def _to_batches(packets: Iterable[Packet]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    rows = []
    n_bytes = 0
    for packet in packets:
        arrays = {
            name: _compress(values, compressor)
            for name, values in packet.arrays.items()
        }
        rows.append(
            {**vars(packet), "totals": [*map(float, packet.totals)], "arrays": arrays}
        )
        n_bytes += sum(map(len, arrays.values()))
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def _from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Packet]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for row in batch.to_pylist():
            arrays = {
                name: _decompress(data, decompressor)
                for name, data in row.pop("arrays")
            }
            yield Packet(arrays=arrays, **row)


def _compress(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress an array with byte stream splitting (one plane per byte position) and zstd.

    uint64 arrays are assumed to be sorted keys and are delta-encoded. Other integers must be
    non-negative and are decompressed as int64.
    """
    if values.dtype == np.uint64:
        values = np.diff(values, prepend=np.uint64(0))
    elif values.dtype.kind != "f" and (max_value := int(values.max(initial=0))) < 2**32:
        values = values.astype(np.min_scalar_type(max_value))
    stream = compressor.compressobj(size=values.nbytes)
    parts = [values.dtype.char.encode()]
    for plane in (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    ):
        parts += stream.compress(plane.copy()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, stream.flush()])


def _decompress(data: bytes, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    dtype = np.dtype(chr(data[0]))
    planes = np.frombuffer(decompressor.decompress(data[1:]), np.uint8).reshape(
        dtype.itemsize, -1
    )
    values = np.stack(planes, axis=1).view(dtype).ravel()
    if dtype == np.uint64:
        return np.cumsum(values)
    return values if dtype.kind == "f" else values.astype(np.int64)
