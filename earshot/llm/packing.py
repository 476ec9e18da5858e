"""Pack tokenized documents into training sequences using minimum bin slack bin packing.

Pieces of equal length are interchangeable, so packing is planned from the length histogram, which
has at most ``capacity`` entries regardless of corpus size. Each piece is then assigned a slot by
its rank among pieces of the same length. Packing is therefore global across the corpus, and the
result does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from earshot.llm.frames import store, sanitize_text
from earshot.llm.tokenizer import ENCODE_BATCH_BYTES, TokenizerFile
from earshot.llm.words import split_batches
from earshot.runtime import create_small_dataframe


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split only documents longer than ``capacity``.

    Each output row has the ``doc_id``, the ``piece`` index, the ``start`` and ``length`` of its
    token range in the document, and the token ``ids`` as little-endian 32-bit integers. A null or
    empty text yields only ``eos_id``. Every input row is a document, even if its id is null or
    duplicated. Empty input gives empty output, and other columns are ignored.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in split_batches(batches, ENCODE_BATCH_BYTES):
            encoded = encode(batch["text"])
            ids = np.insert(encoded.values, encoded.offsets[1:], eos_id)
            sizes = encoded.lengths + 1
            n_pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(batch)), n_pieces)
            piece = concat_ranges(0, n_pieces)
            length = np.minimum(sizes[row] - piece * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": piece * capacity,
                    "length": length,
                    "ids": RaggedArray(ids, lengths_to_offsets(length)).to_binary(),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    order_by: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every ``length`` must be
    between 1 and ``capacity``. The ``order_by`` columns break ties between pieces of equal length.
    """
    spark = pieces.sparkSession
    pieces = store(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )

    schema = "length long, first_rank long, n_ranks long, each long, sequence long, place long"
    slots = F.broadcast(
        create_small_dataframe(spark, list(_iter_slots(histogram, capacity)), schema)
    )
    return (
        _rank_within_length(pieces, histogram, order_by)
        .join(slots, "length")
        .where("rank >= first_rank AND rank < first_rank + n_ranks")
        .selectExpr(
            "row.*",
            "sequence + (rank - first_rank) div each AS sequence_id",
            "place + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` with its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of sequences using it.

    A pattern starts with the longest remaining piece and adds the combination of other pieces that
    minimizes slack (Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002). It
    remains optimal while enough of its pieces are left, so it is repeated as often as possible.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        available = {**remaining, longest: remaining[longest] - 1}
        pattern = Counter([longest]) + solve_subset_sum(available, capacity - longest)
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the piece counts by length with the largest total that fits in ``capacity``.

    ``reachable`` is a bitset where bit ``s`` is set if the lengths tried so far can sum to ``s``.
    Lengths are tried in the given order and earlier ones are preferred, which saves short pieces
    for filling the final gaps.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        # Binary decomposition: groups of 1, 2, 4, ... pieces can represent any piece count.
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            n_pieces = min(group_size, remaining)
            steps.append((length, n_pieces, reachable))
            reachable |= (reachable << length * n_pieces) & mask
            remaining = remaining - n_pieces
            group_size = 2 * group_size

    total = reachable.bit_length() - 1
    combination = Counter()
    for length, n_pieces, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            combination[length] += n_pieces
            total -= length * n_pieces
    return combination


def _iter_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, first sequence id and start offset for each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], repeats * count, count, sequence_id, offset
            next_rank[length] += repeats * count
            offset += length * count
        sequence_id += repeats


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], order_by: Sequence[str]
) -> DataFrame:
    """Assign each piece a 0-based rank among pieces of the same length.

    To avoid skew, pieces are ranked within hash buckets (``lane``) and offset by the cumulative
    bucket counts. Even for the most common length, with n pieces, each window partition has only
    about sqrt(n) rows.
    """
    n_buckets = math.isqrt(max(histogram.values(), default=1))
    rows = pieces.select(
        F.struct("*").alias("row"),
        F.col("length").cast("long"),
        F.pmod(F.xxhash64(*order_by), F.lit(n_buckets)).alias("lane"),
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    buckets = (
        rows.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("before"))
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        *(F.col("row")[c] for c in order_by)
    )
    return rows.join(buckets, ["length", "lane"]).select(
        "row",
        "length",
        (F.col("before") + F.row_number().over(bucket_window) - 1).alias("rank"),
    )
