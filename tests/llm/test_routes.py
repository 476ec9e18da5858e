"""Test that relayed routing produces the same sums as a direct shuffle with far fewer packets."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from earshot.llm.frames import store
from earshot.llm.packets import (
    Packet,
    sum_totals,
    make_packets,
    map_packets,
    reduce_by_shard,
    scatter,
    assign_shards,
)
from earshot.llm.routes import ShardRouter
from tests.support.frames import rows

KEYS = np.unique(np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64))


@given(st.integers(1, 10**8))
def test_each_shard_maps_to_one_range(min_shards):
    router = ShardRouter.to(min_shards)
    assert (
        min_shards <= router.n_shards < 1.05 * min_shards
        and ShardRouter.to(router.n_shards) == router
    )
    ranges = assign_shards(KEYS, router.n_shards) // router.span
    assert np.array_equal(ranges, assign_shards(KEYS, router.n_ranges))


def test_shards_are_evenly_distributed_across_tasks(spark):
    def emit_packets(batches):
        return (
            Packet("words", shard, {})
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    reduced = reduce_by_shard(
        make_packets(spark.range(60), emit_packets), 20, lambda _, packets: packets
    )
    counts_by_task = (
        reduced.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert rows(counts_by_task) == [(task, 3) for task in range(20)]


def test_shared_keys_reach_each_shard_once_per_sender_group(spark):
    router = ShardRouter(n_ranges=10, span=10)
    keys = KEYS

    def emit_packets(batches):
        for sender in (
            sender for batch in batches for sender in batch["id"].to_pylist()
        ):
            yield from scatter(
                "words", sender, 10, keys=keys, count=np.full(len(keys), sender)
            )

    def compute_totals(packet):
        n_misrouted = np.sum(assign_shards(packet["keys"], 100) != packet.shard)
        yield Packet(
            "tally", packet.shard, {}, totals=[packet["count"].sum(), n_misrouted]
        )

    routed = store(
        router.send(make_packets(spark.range(100, numPartitions=2), emit_packets), 20)
    )
    assert rows(routed.groupBy("shard").count()) == [(shard, 2) for shard in range(100)]
    assert sum_totals(map_packets(routed, compute_totals)).tolist() == [
        len(keys) * sum(range(100)),
        0,
    ]
