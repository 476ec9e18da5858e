"""Connected components of an undirected graph, given as an edge list of ids."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import mix64
from earshot.llm.frames import store, stores_result
from earshot.operators.skew import attach


def label_local_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node, numbered from 0, with the smallest node in its component.

    Edge ``i`` connects ``a[i]`` and ``b[i]``.
    """
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return root


@stores_result
def connected_components(links: DataFrame, task_links: int = 500_000) -> DataFrame:
    """Return each ``node`` of the edges ``a - b`` with ``component``, the smallest reachable id.

    Each iteration repartitions the edges evenly, ``task_links`` per task, so a high-degree node
    does not become a hot key. Every node is relabeled with the first node, in a new random order,
    that any task can connect it to, and nodes with the same label are contracted. The graph shrinks
    by a constant factor regardless of its topology.
    """
    links = store(links.where("a != b").select("a", "b"))
    label_maps = []
    while n_links := links.count():
        partitioned = links.repartition(math.ceil(n_links / task_links))
        propose = partial(_propose_labels, seed=len(label_maps))
        proposals = partitioned.mapInArrow(propose, "node long, label long, turn long")
        label_map = store(
            proposals.groupBy("node").agg(F.expr("min_by(label, turn) AS label"))
        )
        relabeled = links.join(label_map.toDF("a", "x"), "a").join(
            label_map.toDF("b", "y"), "b"
        )
        links = store(
            relabeled.where("x != y")
            .selectExpr("least(x, y) a", "greatest(x, y) b")
            .distinct()
        )
        label_maps.append(label_map)

    labels = label_maps.pop() if label_maps else links.toDF("node", "label")
    for label_map in reversed(label_maps):
        joined = label_map.join(labels.toDF("label", "later"), "label", "left")
        labels = store(joined.selectExpr("node", "coalesce(later, label) AS label"))
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return attach(labels, component_ids, "label").select("node", "component")


def _propose_labels(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    if not (batch_list := list(batches)):
        return
    links = pa.concat_batches(batch_list)
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    hashes = mix64(mix64(endpoints.view(np.uint64)) + seed).view(np.int64)
    priorities, first_indices, local_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    root = label_local_components(len(priorities), *local_ids.reshape(2, -1))
    yield pa.record_batch(
        {"node": nodes, "label": nodes[root], "turn": priorities[root]}
    )
