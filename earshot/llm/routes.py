"""Two-stage shuffle for key aggregation and lookup when there are too many shards for one stage.

If each of ``n`` senders wrote to each of ``n`` shards, a large corpus would need ``n * n`` tiny
packets. Instead, each sender writes to ``sqrt(n)`` shard *ranges*. A *relay* merges the packets
that a group of ``sqrt(n)`` senders produced for one range, roughly the size of one sender's total
output, and writes to the shards in that range. A key present in every sender therefore reaches its
shard once per group. Responses follow the reverse path. Results are the same as without relays.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import RaggedArray, lengths_to_offsets
from earshot.llm.frames import store
from earshot.llm.packets import (
    RESIDENT_SENDER,
    Packet,
    merged,
    reduce_by_shard,
    scatter,
)

# Up to this many shards, packets are large enough that a second shuffle is not worth its cost.
_DIRECT_SHARDS = 512


@dataclass(frozen=True)
class ShardRouter:
    """Routes packets to ``n_ranges`` ranges of ``span`` shards each. A span of 1 skips relays."""

    n_ranges: int
    span: int

    @classmethod
    def to(cls, n_shards: int) -> ShardRouter:
        """Create a router for at least this many shards. Its `n_shards` yields the same router."""
        span = 1 if n_shards <= _DIRECT_SHARDS else math.isqrt(n_shards)
        return cls(math.ceil(n_shards / span), span)

    @property
    def n_shards(self) -> int:
        """The total number of shards across all ranges."""
        return self.n_ranges * self.span

    def send(
        self, packets: DataFrame, n_senders: int, relay_fn: Callable | None = None
    ) -> DataFrame:
        """Route range-addressed packets from roughly ``n_senders`` senders to individual shards.

        Each relay calls ``relay_fn(relay, packets, n_shards)``. The default sums counts by key.
        """
        if self.span == 1:
            return packets
        n_groups = math.ceil(n_senders / self.n_ranges)
        relay = F.expr(f"pmod(xxhash64(sender), {n_groups}) * {self.n_ranges} + shard")
        reducer = partial(relay_fn or _relay_partial_sums, n_shards=self.n_shards)
        return reduce_by_shard(packets.withColumn("shard", relay), n_senders, reducer)

    def ask(
        self, requests: DataFrame, n_senders: int
    ) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
        """Route requests as `send` does, and also return a function that routes responses back.

        A response has the same kind as its request and one value per key, in request order. If it
        includes a ``known`` mask, its other arrays hold values only for the keys set in that mask.
        """
        if self.span == 1:
            return requests, lambda responses: responses
        relayed = store(self.send(requests, n_senders, _relay_requests))
        is_routing_table = F.col("sender") == RESIDENT_SENDER

        def route_responses(responses: DataFrame) -> DataFrame:
            return reduce_by_shard(
                relayed.where(is_routing_table).union(responses),
                n_senders,
                _relay_responses,
            )

        return relayed.where(~is_routing_table), route_responses


def _group_by_kind(packets: Iterator[Packet]) -> dict[str, list[Packet]]:
    packets_by_kind = defaultdict(list)
    for packet in packets:
        packets_by_kind[packet.kind].append(packet)
    return packets_by_kind


def _relay_partial_sums(
    relay: int, packets: Iterator[Packet], n_shards: int
) -> Iterator[Packet]:
    for kind, group in _group_by_kind(packets).items():
        yield from scatter(
            kind, relay, n_shards, **merged(packet.arrays for packet in group)
        )


def _relay_requests(
    relay: int, packets: Iterator[Packet], n_shards: int
) -> Iterator[Packet]:
    """Merge requests by key, and emit a routing table of each sender's indices into those keys."""
    for kind, group in _group_by_kind(packets).items():
        requested_keys = [packet["keys"] for packet in group]
        combined = merged(packet.arrays for packet in group)
        routing_table = {
            "senders": np.array([packet.sender for packet in group], np.int64),
            "n_asked": np.array([*map(len, requested_keys)], np.int64),
            "places": np.searchsorted(combined["keys"], np.concatenate(requested_keys)),
        }
        yield Packet(kind, relay, routing_table)
        yield from scatter(kind, relay, n_shards, **combined)


def _relay_responses(relay: int, packets: Iterator[Packet]) -> Iterator[Packet]:
    for kind, (routing_table, *responses) in _group_by_kind(packets).items():
        combined = {
            name: np.concatenate(
                [response[name] for response in responses if name in response.arrays]
            )
            for name in {name for response in responses for name in response.arrays}
        }
        known = combined.pop("known", None)
        key_indices = RaggedArray(
            routing_table["places"], lengths_to_offsets(routing_table["n_asked"])
        )
        value_indices = key_indices
        if known is not None:
            value_indices = key_indices.holding(
                np.cumsum(known)[key_indices.values] - 1
            )
            value_indices = value_indices.where(known[key_indices.values] > 0)
        for i, sender in enumerate(routing_table["senders"].tolist()):
            arrays = {
                name: values[value_indices[i]] for name, values in combined.items()
            }
            if known is not None:
                arrays["known"] = known[key_indices[i]]
            yield Packet(kind, sender, arrays, relay)
