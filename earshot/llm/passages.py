"""Detect and remove passages that repeat earlier text, verbatim or with edits.

Every word k-mer is a seed, and k is small enough that the edits allowed in a passage cannot break
them all. Each seed is joined only to its first occurrence (`earshot.llm.seeds`), so the cost per
document stays constant however many documents share a passage or phrase. A document's matches are
grouped into bands (`earshot.llm.bands`). Each band is chained and aligned once, co-located with its
source's words.

Long bands are processed first and account for most repeated text. Short bands, and those added by
compound seeds, are then processed where text is still uncovered. Every verbatim repeat of the
minimum length is found. An edited copy is found if it preserves three k-mers that first occurred in
its source, or a sequence of older fragments that first occurred together in its source.

"Earlier" means a lower ``doc_id``. Words are split on ASCII whitespace, with A-Z lowercased. Null,
empty and short texts have no passages, long texts are never truncated, and empty input gives empty
output. Rows with a null id are left unchanged. Rows that share an id are deduplicated, keeping the
maximum text. Other columns are passed through.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.alignment import SeedMatch
from earshot.llm.arrays import RaggedArray
from earshot.llm.bands import BAND_SCHEMA, compound_seeds, long_bands, open_bands
from earshot.llm.compounds import (
    SEED_PACKET_SCHEMA,
    SeedOccurrences,
    match_first_occurrences,
    build_seed_packets,
)
from earshot.llm.frames import (
    broadcast_if_small,
    map_rows,
    deduplicate_by_id,
    store,
    stores_result,
)
from earshot.llm.passage_rule import (
    Passage,
    PassageSearchConfig,
    minimal_span_cover,
    align_passages,
)
from earshot.llm.seeds import BLOCK_WORDS, MATCH_BYTES, DocumentBlock, Corpus
from earshot.operators.skew import HotKeys, Sizing

_WORD_AND_SPACE = re.compile(r"[^ \t-\r]+[ \t-\r]*")
_PASSAGE_SCHEMA = "doc_id long, source_id long, start int, end int, source_start int, source_end int, edits int"

# Estimated on-disk bytes per match or passage row, and per band row.
_MATCH_ROW_BYTES_EXPR = f"64 + {MATCH_BYTES}L * coalesce(array_size(starts), 0)"
_BAND_BYTES_EXPR = f"{_MATCH_ROW_BYTES_EXPR} + 4 * n_words"

# Bytes per compound seed in storage, and in the shuffles that join it to its first occurrence.
_SEED_BYTES = 16
_JOINED_SEED_BYTES = 80

# Shards are sorted in memory, so each seed counts as several rows and each task gets a few shards.
_ROWS_PER_SEED = 4
_SHARDS_PER_TASK = 4


@stores_result
def repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage that repeats earlier text. A document's passages may overlap.

    The zero-based word range ``[start, end)`` of ``doc_id`` is within ``edits`` edits of the range
    ``[source_start, source_end)`` of ``source_id``. Passages fully covered by others are dropped.
    If several sources are found for the same range, the one with the fewest edits is reported,
    with ties broken by the earliest source.
    """
    texts = documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text").dropna(
        subset="doc_id"
    )
    corpus = Corpus.of(deduplicate_by_id(texts, "doc_id", "text"))
    matches = corpus.first_matches(search.seed_words, search.intact(search.seed_words))

    first_pass = _extract_passages(matches, corpus, long_bands, search)
    compound_matches = _find_compound_matches(
        _union_with_kind(match=matches, passage=first_pass), corpus, search
    )
    known = _union_with_kind(
        match=matches, passage=first_pass, compound=compound_matches
    )
    second_pass = _extract_passages(known, corpus, open_bands, search)

    def drop_redundant_passages(doc_id: int, passages: list[dict]) -> Iterator[tuple]:
        spans = minimal_span_cover([tuple(passage.values()) for passage in passages])
        for start, end, edits, source_id, *source_range in spans:
            yield doc_id, source_id, start, end, *source_range, edits

    passage = F.struct(
        "start", "end", "edits", "source_id", "source_start", "source_end"
    )
    by_document = (
        first_pass.union(second_pass)
        .groupBy("doc_id")
        .agg(F.collect_list(passage).alias("passages"))
    )
    return map_rows(by_document, drop_redundant_passages, _PASSAGE_SCHEMA)


def group_passages_by_document(passages: DataFrame) -> DataFrame:
    """Return the sorted ``spans`` of each ``doc_id`` that has passages."""
    return passages.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(start, end))) AS spans")
    )


def build_passage_report(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Summarize the repeated passages of each document.

    ``shares_passage`` is true if the document contains a repeat or is the source of one.
    ``n_passages`` counts its passages that repeat earlier text, ``spans`` locates them, and
    ``repeated_words`` counts the words they cover. ``times_copied`` counts the later passages that
    have it as their source.
    """
    doc_ids = deduplicate_by_id(documents.select("doc_id"), "doc_id", "doc_id")
    copy_counts = passages.groupBy(F.col("source_id").alias("doc_id")).count()
    covered_words_expr = (
        "aggregate(spans, struct(0 AS n, 0 AS end), (seen, span) -> struct("
        "seen.n + greatest(0, span.end - greatest(seen.end, span.start)) AS n,"
        " greatest(seen.end, span.end) AS end)).n"
    )
    return (
        doc_ids.join(group_passages_by_document(passages), "doc_id", "left")
        .join(copy_counts, "doc_id", "left")
        .withColumn("spans", F.expr("coalesce(spans, array())"))
        .selectExpr(
            "doc_id",
            "size(spans) > 0 OR count IS NOT NULL AS shares_passage",
            "size(spans) AS n_passages",
            f"{covered_words_expr} AS repeated_words",
            "coalesce(count, 0) AS times_copied",
            "spans",
        )
    )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages from each document's ``text``, keeping all columns.

    Each word is removed along with its trailing whitespace. The rest of the text is unchanged.
    """
    documents = deduplicate_by_id(documents, "doc_id", "text")
    spans = store(group_passages_by_document(passages))
    joined = documents.select("doc_id", F.struct("*").alias("row")).join(
        broadcast_if_small(spans, 64 + 32 * F.size("spans")), "doc_id", "left"
    )

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    affected_text = F.when(F.col("spans").isNotNull(), F.make_valid_utf8("row.text"))
    # Nondeterministic, or a downstream filter on the text would run the UDF twice, in two workers.
    text = F.coalesce(
        remove_spans_udf.asNondeterministic()(affected_text, "spans"), "row.text"
    )
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def drop_repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence of each. See `remove_passages`."""
    return remove_passages(documents, repeated_passages(documents, search))


def _remove_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    words = _WORD_AND_SPACE.findall(text)
    parts = [text[: len(text) - sum(map(len, words))]]
    pos = 0
    for span in spans:
        parts += words[pos : span["start"]]
        pos = max(pos, span["end"])
    return "".join(parts + words[pos:])


def _union_with_kind(**dfs_by_kind: DataFrame) -> DataFrame:
    tagged_dfs = (
        df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def _estimate_block_bytes(
    known: DataFrame, corpus: Corpus, make: Callable, size: Callable[[dict], int]
) -> DataFrame:
    """Estimate ``n_bytes`` per block as the ``size`` of the ``make`` output, which is discarded."""

    def measure_block(block: DocumentBlock, rows: pa.Table) -> dict:
        return {"block": [block.name], "n_bytes": [size(make(block, rows))]}

    schema = "block long, n_bytes long"
    return corpus.in_turns(
        known, _MATCH_ROW_BYTES_EXPR, measure_block, schema, with_words=False
    )


def _find_compound_matches(
    known: DataFrame, corpus: Corpus, search: PassageSearchConfig
) -> DataFrame:
    """Match each later occurrence of a compound seed to its first occurrence.

    If there are too many seeds to store at once, they are recomputed for each hash bucket.
    """
    make_seeds = partial(compound_seeds, search=search)
    block_sizes = _estimate_block_bytes(
        known, corpus, make_seeds, lambda seeds: _SEED_BYTES * len(seeds["seed"])
    )
    (n_bytes,) = block_sizes.selectExpr("coalesce(sum(n_bytes), 0)").first()
    n_buckets = corpus.n_turns(n_bytes)

    def make_bucket_seeds(
        block: DocumentBlock, rows: pa.Table, bucket: int
    ) -> SeedOccurrences:
        seeds = SeedOccurrences(**make_seeds(block, rows))
        return seeds.take(np.flatnonzero(seeds.seed % n_buckets == bucket))

    seed_builders = (
        partial(make_bucket_seeds, bucket=bucket) for bucket in range(n_buckets)
    )
    n_seeds = n_bytes / _SEED_BYTES / n_buckets
    return reduce(
        DataFrame.union,
        (_join_seeds(known, corpus, builder, n_seeds) for builder in seed_builders),
    )


@stores_result
def _join_seeds(
    known: DataFrame, corpus: Corpus, make: Callable, n_seeds: float
) -> DataFrame:
    """Find matches among the seeds produced by ``make``. Equal seeds are joined in one batch."""
    n_batches = corpus.n_turns(_JOINED_SEED_BYTES * n_seeds)
    n_tasks = Sizing.of(known.sparkSession).tasks(_ROWS_PER_SEED * n_seeds / n_batches)

    def build_packets(block: DocumentBlock, rows: pa.Table) -> dict:
        return build_seed_packets(
            block.name, make(block, rows), n_batches, _SHARDS_PER_TASK * n_tasks
        )

    packets = corpus.in_turns(
        known,
        _MATCH_ROW_BYTES_EXPR,
        build_packets,
        SEED_PACKET_SCHEMA,
        with_words=False,
    )
    return match_first_occurrences(packets, n_batches, n_tasks)


def _extract_passages(
    known: DataFrame,
    corpus: Corpus,
    select_bands: Callable,
    search: PassageSearchConfig,
) -> DataFrame:
    """Extract passages from the selected bands, storing only one batch of bands at a time."""
    make_bands = partial(select_bands, search=search)

    def estimate_bytes(bands: dict) -> int:
        return 4 * bands["n_words"].sum() + MATCH_BYTES * len(bands["starts"].values)

    parts = corpus.parts(
        _estimate_block_bytes(known, corpus, make_bands, estimate_bytes)
    )
    return reduce(
        DataFrame.union,
        (_align_bands(known, part, make_bands, corpus, search) for part in parts),
    )


@stores_result
def _align_bands(
    known: DataFrame,
    part: Corpus,
    make_bands: Callable,
    corpus: Corpus,
    search: PassageSearchConfig,
) -> DataFrame:
    """Align the bands of one corpus part. Hot source blocks are spread across several tasks."""
    bands = part.in_turns(
        part.own(known), _MATCH_ROW_BYTES_EXPR, make_bands, BAND_SCHEMA
    )
    words_per_block = store(
        bands.groupBy("block").agg(F.sum("n_words").alias("n_rows"))
    )
    (n_words,) = words_per_block.selectExpr("coalesce(sum(n_rows), 0)").first()
    hot_keys = HotKeys("block", BLOCK_WORDS, n_words, words_per_block)
    align = partial(_align_with_block, search=search)
    schema = f"block long, {_PASSAGE_SCHEMA}"
    return corpus.in_turns(bands, _BAND_BYTES_EXPR, align, schema, hot_keys)


def _align_with_block(
    block: DocumentBlock, bands: pa.Table, search: PassageSearchConfig
) -> dict:
    starts, source_starts, spans = (
        RaggedArray.from_arrow(bands[name].chunk(0))
        for name in ("starts", "source_starts", "spans")
    )
    source_indices = block.owners(source_starts.values)
    source_positions = source_starts.values - block.words.offsets[source_indices]
    band_matches = starts.holding(
        np.column_stack([source_indices, starts.values, source_positions, spans.values])
    )

    rows = []
    margin = search.flank + search.max_gap + search.seed_words
    band_columns = (
        bands.select(["own_block", "doc_id", "offset", "words"]).to_pydict().values()
    )
    for index, (target_block, doc_id, offset, words) in enumerate(zip(*band_columns)):
        matches_by_source = {}
        for source_index, *match in band_matches[index].tolist():
            matches_by_source.setdefault(source_index, []).append(match)
        for source_index, matches in matches_by_source.items():
            window_start = max(
                0, min(source_pos for _, source_pos, _ in matches) - margin
            )
            window_end = (
                max(source_pos + span for _, source_pos, span in matches) + margin
            )
            target = np.frombuffer(words, "<u4")
            source = block.words[source_index][window_start:window_end]
            local_matches = [
                SeedMatch(pos, source_pos - window_start, span)
                for pos, source_pos, span in matches
            ]
            for passage in align_passages(target, source, local_matches, search):
                doc_passage = np.add(
                    passage, (offset, offset, window_start, window_start, 0)
                )
                rows.append(
                    (target_block, doc_id, block.doc_ids[source_index], *doc_passage)
                )
    column_names = "block", "doc_id", "source_id", *Passage._fields
    return dict(
        zip(
            column_names,
            np.array(rows, dtype=np.int64).reshape(-1, len(column_names)).T,
        )
    )
