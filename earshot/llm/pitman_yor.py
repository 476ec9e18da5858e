"""A hierarchical Pitman-Yor language model with distributed training and scoring.

In Chinese restaurant process terms, each word has a restaurant whose customers are the tokens that
follow it. These restaurants share one parent, whose customers are their tables and whose base
distribution is uniform over the vocabulary plus one unknown word (Teh, "A Hierarchical Bayesian
Language Model based on Pitman-Yor Processes", 2006). No counts are pruned. Word pairs (bigrams) are
hash-partitioned by pair, which spreads the restaurant of a very common word over all shards, and
each block of text deduplicates its words and pairs before the shuffle.

Text is split on ASCII whitespace, A-Z is lowercased, and words are compared by 64-bit hash. An end
token is appended, which also serves as the context of the first token. Null text is treated as
empty, and text is never truncated. Every row is a document, even if its id is null or duplicated,
and an empty input produces no scores. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm import seating
from earshot.llm.arrays import (
    RaggedArray,
    factorize,
    lookup_sorted,
    lengths_to_offsets,
    is_run_start,
)
from earshot.llm.frames import store, stores_result, sanitize_text
from earshot.llm.packets import (
    RESIDENT_SENDER,
    Packet,
    sum_totals,
    concat_parts,
    make_packets,
    map_packets,
    merged,
    reduce_by_shard,
    iter_shard_slices,
    scatter,
    assign_shards,
)
from earshot.llm.routes import ShardRouter
from earshot.llm.words import HASH_MULTIPLIER, Words, split_batches
from earshot.runtime import scratch_scope

_END_TOKEN_HASH = 0x5851F42D4C957F2D
_BLOCK_TOKENS = 1_400_000
_BLOCKS_PER_TASK = 1 << 24
_SHARD_TEXT_BYTES = 10 << 20
_MIN_SHARDS = 16
_SCORING_BATCH_SIZE = 1 << 16

# Few pairs occur more than once, so each task in a Gibbs sweep can process several shards.
_SHARDS_PER_SWEEP_TASK = 3

# Look up pairs in sequential passes, each over a subset of the shards, to reduce peak disk usage.
_LOOKUP_PARTS = 2

# Per-word arrays in each sample: the word's own table count, and its counts in the parent.
_SAMPLED_ARRAY_NAMES = ("own_tables", "parent_customers", "parent_tables")


@dataclass(frozen=True)
class ParentSample:
    """Totals and strength of the shared parent restaurant in one Gibbs sample."""

    customers: float
    tables: float
    strength: float


@dataclass(frozen=True)
class PitmanYorParams:
    """Global model parameters, excluding the sharded counts."""

    n_shards: int
    n_tokens: int
    n_words: int
    discount: float
    parent_discount: float
    strength: float
    parents: tuple[ParentSample, ...] = ()

    def parent_probability(
        self, word_mass: np.ndarray, parent: ParentSample
    ) -> np.ndarray:
        """Return each word's parent probability, given the mass of its tables in the parent."""
        backoff_mass = parent.strength + self.parent_discount * parent.tables
        return (word_mass + backoff_mass / (self.n_words + 1)) / (
            parent.strength + parent.customers
        )


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model, with its Gibbs samples materialized as word and pair ``shards``."""

    parameters: PitmanYorParams
    shards: DataFrame


def fit_pitman_yor(
    documents: DataFrame, burn_in: int = 3, samples: int = 3, seed: int = 42
) -> PitmanYorModel:
    """Fit the model by Gibbs sampling, keeping ``samples`` samples after ``burn_in`` sweeps.

    Each customer is initialized at its own table. A sweep resamples the parent's table counts, the
    strengths (that of the word restaurants only until the first sample), and the table counts of
    every pair that occurs more than once. Discounts are estimated from the counts. A model fitted
    on an empty corpus assigns probability 1 to every token.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError(
            "At least one sample is needed, after a burn-in of zero sweeps or more."
        )
    texts = _select_texts(documents)
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    router = ShardRouter.to(max(_MIN_SHARDS, math.ceil(n_bytes / _SHARD_TEXT_BYTES)))
    n_shards = router.n_shards
    n_ranges = router.n_ranges

    outer_context = copy_context()
    with scratch_scope(documents.sparkSession):
        partial_counts = make_packets(
            texts, partial(_emit_pair_counts, n_ranges=n_ranges)
        )
        if router.span > 1:
            # Materialize first: a retried task may produce different blocks, routed to other relays.
            partial_counts = router.send(store(partial_counts), n_shards, _relay_pairs)
        aggregated = store(
            reduce_by_shard(
                partial_counts, n_shards, partial(_count_pairs, n_ranges=n_ranges)
            )
        )
        pairs, seats, word_counts = (
            aggregated.where(F.col("kind") == kind)
            for kind in ("pairs", "seats", "words")
        )
        words = store(
            reduce_by_shard(router.send(word_counts, n_shards), n_shards, _count_words)
        )

        n_tokens, n_words, *rare_word_counts = np.resize(sum_totals(words), 4)
        parameters = PitmanYorParams(
            n_shards,
            int(n_tokens),
            int(n_words),
            discount=seating.estimate_discount(*np.resize(sum_totals(pairs), 2)),
            parent_discount=seating.estimate_discount(*rare_word_counts),
            strength=max(1.0, n_words),
        )
        parameters, sample_dfs = _run_gibbs_sampling(
            seats, words, parameters, burn_in, samples, seed
        )
        counts = map_packets(
            words, partial(_rename_arrays, names={"keys": "keys", "count": "count"})
        )
        shards = reduce(DataFrame.union, [pairs, counts, *sample_dfs])
        return PitmanYorModel(parameters, outer_context.run(store, shards))


@stores_result
def score_documents(documents: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, log10 probability ``score`` and ``perplexity``.

    A token's probability is its predictive probability averaged over the model's Gibbs samples.
    For comparison, ``n_known`` counts the tokens seen in training, and ``base_score`` is the log10
    probability under a unigram model with add-one smoothing.
    """
    router = ShardRouter.to(model.parameters.n_shards)
    blocks = store(make_packets(_select_texts(documents), _tokenize_into_blocks))
    task_id = f"shard div {_BLOCKS_PER_TASK}"
    block_index = f"shard % {_BLOCKS_PER_TASK}"
    counts = blocks.selectExpr(
        "greatest(1, count(*))", f"greatest(1, count_if({block_index} = 0))"
    )
    scoring_input, (n_blocks, n_tasks) = blocks, counts.first()
    index_in_part = f"shard div {_LOOKUP_PARTS * router.span} * {router.span} + shard % {router.span}"
    for part in range(_LOOKUP_PARTS):
        range_ids = range(part, router.n_ranges, _LOOKUP_PARTS)
        range_requests = map_packets(
            blocks,
            partial(_emit_lookup_requests, n_ranges=router.n_ranges, only=range_ids),
        )
        requests, route_responses = router.ask(range_requests, n_blocks)
        shards = model.shards.where(
            f"shard div {router.span} % {_LOOKUP_PARTS} = {part}"
        )
        n_shards = len(range_ids) * router.span
        responses = reduce_by_shard(
            shards.union(requests), n_shards, _answer, number=index_in_part
        )
        scoring_input = scoring_input.union(store(route_responses(responses)))

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    score_fn = partial(_score_block, model=model.parameters)
    partition_expr = f"{task_id} * {n_blocks} div {n_tasks} + {block_index}"
    scores = reduce_by_shard(scoring_input, n_blocks, score_fn, schema, partition_expr)
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def _tokenize_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Packet]:
    """Tokenize a partition into blocks of distinct ``words`` and ``tokens`` that index them."""
    buffer = []
    n_tokens = 0
    block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    for batch in split_batches(batches):
        words = Words.between_spaces(batch["text"]).hashes()
        ids = batch["doc_id"]
        buffer.append(
            {
                "doc_id": ids.fill_null(0).to_numpy().astype(np.uint64),
                "no_id": ids.is_null().to_numpy(zero_copy_only=False),
                "n_tokens": words.lengths + 1,
                "tokens": np.insert(words.values, words.offsets[1:], _END_TOKEN_HASH),
            }
        )
        n_tokens += len(buffer[-1]["tokens"])
        if n_tokens >= _BLOCK_TOKENS:
            yield _block(block_id, buffer)
            buffer, n_tokens, block_id = [], 0, block_id + 1
    if buffer:
        yield _block(block_id, buffer)


def _block(block_id: int, parts: list[dict]) -> Packet:
    arrays = concat_parts(parts)
    arrays["words"], arrays["tokens"] = factorize(arrays["tokens"])
    return Packet("block", block_id, arrays)


def _pair_keys(context_hashes: np.ndarray, target_hashes: np.ndarray) -> np.ndarray:
    return context_hashes * HASH_MULTIPLIER + target_hashes


def _token_pair_keys(block: Packet) -> np.ndarray:
    hashes = block["words"][block["tokens"]]
    return _pair_keys(np.roll(hashes, 1), hashes)


def _weighted_bincount(
    indices: np.ndarray, weights: np.ndarray, n_bins: int
) -> np.ndarray:
    return np.bincount(indices, weights, n_bins).astype(np.int64)


def _emit_pair_counts(
    batches: Iterator[pa.RecordBatch], n_ranges: int
) -> Iterator[Packet]:
    for block in _tokenize_into_blocks(batches):
        words = block["words"]
        tokens = block["tokens"]
        n_words = np.int64(len(block["words"]))
        codes, counts = np.unique(
            np.roll(tokens, 1) * n_words + tokens, return_counts=True
        )
        yield from _scatter_pairs(block.shard, n_ranges, words, codes, counts)


def _relay_pairs(
    relay: int, packets: Iterator[Packet], n_shards: int
) -> Iterator[Packet]:
    pairs = merged(map(_decode_pairs, packets))
    words, indices = factorize(pairs.pop("context"), pairs.pop("dish"))
    codes = np.ravel_multi_index(indices.reshape(2, -1), (len(words), len(words)))
    order = np.argsort(codes)
    return _scatter_pairs(relay, n_shards, words, codes[order], pairs["count"][order])


def _scatter_pairs(
    sender: int, n_shards: int, words: np.ndarray, codes: np.ndarray, counts: np.ndarray
) -> Iterator[Packet]:
    """Partition pairs by shard. ``codes`` are sorted flat indices into a word-by-word matrix."""
    n_words = np.int64(len(words))
    shards = assign_shards(
        _pair_keys(words[codes // n_words], words[codes % n_words]), n_shards
    )
    order = np.argsort(shards, kind="stable")
    for shard, shard_slice in iter_shard_slices(shards[order]):
        indices = order[shard_slice]
        word_ids, (context, target) = np.unique(
            np.divmod(codes[indices], n_words), return_inverse=True
        )
        arrays = {
            "words": words[word_ids],
            "context": context.astype(np.uint64),
            "dish": target,
        }
        yield Packet("pairs", shard, {**arrays, "count": counts[indices]}, sender)


def _decode_pairs(packet: Packet) -> dict:
    context = packet["words"][packet["context"]]
    target = packet["words"][packet["dish"]]
    keys = _pair_keys(context, target)
    return {"keys": keys, "context": context, "dish": target, "count": packet["count"]}


def _count_pairs(
    shard: int, packets: Iterator[Packet], n_ranges: int
) -> Iterator[Packet]:
    """Emit a shard's pair counts, partial word counts, and the initial seating of repeated pairs.

    A pair that occurs once has exactly one table in every sample, so its contribution to the
    per-word table counts is emitted only once, here.
    """
    pairs = merged(map(_decode_pairs, packets))
    words, indices = factorize(pairs.pop("context"), pairs.pop("dish"))
    count = pairs["count"]
    indices = indices.reshape(2, -1)
    yield Packet("pairs", shard, pairs, totals=[np.sum(count == 1), np.sum(count == 2)])
    yield from scatter(
        "words",
        shard,
        n_ranges,
        keys=words,
        count=_weighted_bincount(indices[1], count, len(words)),
        own_tables=_weighted_bincount(indices[0], count == 1, len(words)),
        parent_customers=_weighted_bincount(indices[1], count == 1, len(words)),
    )

    is_repeated = count > 1
    word_ids, (context, target) = np.unique(
        indices[:, is_repeated], return_inverse=True
    )
    seats = {
        "repeated": is_repeated,
        "words": words[word_ids],
        "context": context,
        "dish": target,
    }
    count = count[is_repeated]
    yield Packet(
        "seats", shard, {**seats, "count": count, "tables": count, "extra": 0 * count}
    )


def _count_words(shard: int, packets: Iterator[Packet]) -> Iterator[Packet]:
    words = merged(packet.arrays for packet in packets)
    count = words["count"]
    totals = [count.sum(), len(count), np.sum(count == 1), np.sum(count == 2)]
    yield Packet("words", shard, words, totals=totals)


def _run_gibbs_sampling(
    seats: DataFrame,
    words: DataFrame,
    model: PitmanYorParams,
    burn_in: int,
    samples: int,
    seed: int,
) -> tuple[PitmanYorParams, list[DataFrame]]:
    """Run the Gibbs sweeps. Return the final parameters and the sampled arrays for the shards."""
    n_shards = model.n_shards
    parent_discount = model.parent_discount
    n_sweeps = burn_in + samples
    rng = np.random.default_rng(seed)
    n_tasks = math.ceil(n_shards / _SHARDS_PER_SWEEP_TASK)
    parent = ParentSample(model.n_words, model.n_words, strength=1.0)
    sample_dfs = []
    router = ShardRouter.to(n_shards)
    for sweep in range(n_sweeps):
        rate = seating.sample_table_rates(
            parent.tables, parent_discount, parent.strength, rng
        )
        table_counts = map_packets(
            seats, partial(_emit_table_counts, n_ranges=router.n_ranges)
        )
        routed_counts, route_responses = router.ask(table_counts, n_shards)
        resample = partial(
            _resample_parent, model=model, rate=rate, seed=(seed, sweep, 0)
        )
        parent_seats = store(
            reduce_by_shard(words.union(routed_counts), n_tasks, resample)
        )

        totals = np.resize(sum_totals(parent_seats), 2 + len(seating.STRENGTH_GRID))
        log_likelihood = seating.strength_log_likelihood(
            totals[:1], totals[1:2], parent_discount
        )
        parent = ParentSample(
            *totals[:2].tolist(), seating.draw_strength(log_likelihood, rng)
        )
        # Skip sweep 0: the initial seating implies infinite strength, so the chain would not mix.
        if 0 < sweep <= burn_in:
            model = replace(model, strength=seating.draw_strength(totals[2:], rng))
        if is_sample := sweep >= burn_in:
            names = {
                name: f"{name} {len(model.parents)}" for name in _SAMPLED_ARRAY_NAMES
            }
            sample_dfs.append(
                map_packets(parent_seats, partial(_rename_arrays, names=names))
            )
            model = replace(model, parents=(*model.parents, parent))

        if sweep + 1 < n_sweeps:
            sample_rates = partial(
                _sample_rates, model=model, parent=parent, seed=(seed, sweep, 1)
            )
            resample = partial(
                _resample_pairs, model=model, tally=is_sample, seed=(seed, sweep, 2)
            )
            rates = route_responses(map_packets(parent_seats, sample_rates))
            seats = store(reduce_by_shard(seats.union(rates), n_tasks, resample))
    return model, [*sample_dfs, map_packets(seats, _extract_extra_tables)]


def _rename_arrays(packet: Packet, names: dict[str, str]) -> Iterator[Packet]:
    yield Packet(
        packet.kind, packet.shard, {new: packet[old] for old, new in names.items()}
    )


def _emit_table_counts(seats: Packet, n_ranges: int) -> Iterator[Packet]:
    words, tables = seats["words"], seats["tables"]
    return scatter(
        "tables",
        seats.shard,
        n_ranges,
        keys=words,
        own_tables=_weighted_bincount(seats["context"], tables, len(words)),
        parent_customers=_weighted_bincount(seats["dish"], tables, len(words)),
    )


def _resample_parent(
    shard: int,
    packets: Iterator[Packet],
    model: PitmanYorParams,
    rate: float,
    seed: tuple,
) -> Iterator[Packet]:
    """Sum the table counts for a shard of words and resample their table counts in the parent."""
    words = next(packets)
    own_tables = words["own_tables"]
    customers = words["parent_customers"]
    senders, indices = [], [np.empty(0, np.int64)]
    for packet in packets:
        senders.append(packet.sender)
        indices.append(np.searchsorted(words["keys"], packet["keys"]))
        own_tables[indices[-1]] += packet["own_tables"]
        customers[indices[-1]] += packet["parent_customers"]

    rates = np.full(len(customers), rate / (model.n_words + 1))
    rng = np.random.default_rng([*seed, shard])
    tables = seating.sample_table_counts(customers, rates, model.parent_discount, rng)
    log_likelihood = seating.strength_log_likelihood(
        words["count"], own_tables, model.discount
    )
    arrays = {
        **dict(zip(_SAMPLED_ARRAY_NAMES, (own_tables, customers, tables))),
        "senders": np.array(senders, np.int64),
        "n_reported": np.array([*map(len, indices[1:])], np.int64),
        "reported": np.concatenate(indices),
    }
    yield Packet(
        "words", shard, arrays, totals=[customers.sum(), tables.sum(), *log_likelihood]
    )


def _sample_rates(
    words: Packet, model: PitmanYorParams, parent: ParentSample, seed: tuple
) -> Iterator[Packet]:
    """Sample each word's table rate and parent weight, and send them to the shards that use it."""
    rng = np.random.default_rng([*seed, words.shard])
    rates = seating.sample_table_rates(
        words["own_tables"], model.discount, model.strength, rng
    )
    mass = words["parent_customers"] - model.parent_discount * words["parent_tables"]
    weights = model.parent_probability(rng.standard_gamma(mass), parent)
    rates = rates.astype(np.float32)
    weights = weights.astype(np.float32)
    indices_by_sender = RaggedArray(
        words["reported"], lengths_to_offsets(words["n_reported"])
    )
    for i, sender in enumerate(words["senders"].tolist()):
        indices = indices_by_sender[i]
        yield Packet(
            "tables",
            sender,
            {"rate": rates[indices], "weight": weights[indices]},
            words.shard,
        )


def _resample_pairs(
    shard: int,
    packets: Iterator[Packet],
    model: PitmanYorParams,
    tally: bool,
    seed: tuple,
) -> Iterator[Packet]:
    """Resample pair table counts. If ``tally``, add each previous count minus one to ``extra``."""
    seats, *responses = packets
    if not responses:
        yield seats
        return
    word_params = concat_parts([response.arrays for response in responses])
    rates = (
        word_params["rate"][seats["context"]].astype(np.float64)
        * word_params["weight"][seats["dish"]]
    )
    rng = np.random.default_rng([*seed, shard])
    tables = seating.sample_table_counts(seats["count"], rates, model.discount, rng)
    extra = seats["extra"] + tally * (seats["tables"] - 1)
    yield Packet("seats", shard, {**seats.arrays, "tables": tables, "extra": extra})


def _extract_extra_tables(seats: Packet) -> Iterator[Packet]:
    extra = np.zeros(len(seats["repeated"]), np.int64)
    extra[seats["repeated"] > 0] = seats["extra"] + seats["tables"] - 1
    yield Packet("pairs", seats.shard, {"extra": extra})


def _emit_lookup_requests(
    block: Packet, n_ranges: int, only: range
) -> Iterator[Packet]:
    pair_keys = np.sort(_token_pair_keys(block))
    for kind, keys in ("words", block["words"]), (
        "pairs",
        pair_keys[is_run_start(pair_keys)],
    ):
        requests = scatter(kind, block.shard, n_ranges, keys=keys)
        yield from (request for request in requests if request.shard in only)


def _answer(shard: int, packets: Iterator[Packet]) -> Iterator[Packet]:
    """Look up the requested keys in a shard. Responses keep request order, so they omit keys."""
    tables_by_kind = defaultdict(dict)
    for packet in packets:
        table = tables_by_kind[packet.kind]
        if packet.sender == RESIDENT_SENDER:
            table.update(packet.arrays)
            continue
        keys = table.get("keys", packet["keys"][:0])
        known, indices = lookup_sorted(keys, packet["keys"])
        values = {
            name: column[indices] for name, column in table.items() if name != "keys"
        }
        yield Packet(packet.kind, packet.sender, {"known": known, **values}, shard)


def _score_block(
    _: int, packets: Iterator[Packet], model: PitmanYorParams
) -> Iterator[pa.RecordBatch]:
    block = next(packets)
    pair_ids = _dense_rank(_token_pair_keys(block))
    responses = list(packets)

    def pop_values(kind: str, name: str) -> np.ndarray:
        payloads = [response.arrays for response in responses if response.kind == kind]
        values = np.concatenate([payload["known"] for payload in payloads])
        values[values > 0] = np.concatenate(
            [payload.pop(name, values[:0]) for payload in payloads]
        )
        return values

    count = pop_values("words", "count")
    pair_mass = pop_values("pairs", "count").astype(np.float64)
    pair_mass -= model.discount * (
        (pair_mass > 0) + pop_values("pairs", "extra") / len(model.parents)
    )
    backoff_mass, parent_probs = np.empty((2, len(count), len(model.parents)))
    for sample, parent in enumerate(model.parents):
        own_tables, customers, tables = (
            pop_values("words", f"{name} {sample}") for name in _SAMPLED_ARRAY_NAMES
        )
        word_mass = customers - model.parent_discount * tables
        parent_probs[:, sample] = model.parent_probability(word_mass, parent)
        backoff_mass[:, sample] = model.strength + model.discount * own_tables

    tokens = RaggedArray(block["tokens"], lengths_to_offsets(block["n_tokens"]))
    scores = np.empty(len(pair_ids))
    for indices in np.array_split(
        np.arange(len(pair_ids)), math.ceil(len(pair_ids) / _SCORING_BATCH_SIZE)
    ):
        targets = tokens.values[indices]
        contexts = tokens.values[indices - 1]
        parent_mass = np.einsum(
            "ij,ij->i", backoff_mass[contexts], parent_probs[targets]
        )
        mass = pair_mass[pair_ids[indices]] + parent_mass / len(model.parents)
        scores[indices] = np.log10(mass / (model.strength + count[contexts]))

    unigram_scores = np.log10((count + 1) / (model.n_tokens + model.n_words + 1))
    yield pa.record_batch(
        {
            "doc_id": pa.array(block["doc_id"].view(np.int64), mask=block["no_id"] > 0),
            "n_tokens": block["n_tokens"],
            "n_known": tokens.where((count > 0)[tokens.values]).lengths,
            "base_score": tokens.holding(unigram_scores[tokens.values]).sums(),
            "score": tokens.holding(scores).sums(),
        }
    )


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based dense rank, using half the memory of ``np.unique``."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), dtype=np.int32)
    ranks[order] = np.cumsum(is_run_start(keys[order]), dtype=np.int32) - 1
    return ranks
