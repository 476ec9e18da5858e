"""Test encoding, token count caching and packing against reference tokenizers and brute force."""

import json
import math
import os
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from earshot.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    solve_subset_sum,
    pack_pieces,
    plan_sequences,
)
from earshot.llm.token_counts import count_tokens
from earshot.llm.tokenizer import TokenizerFile
from tests.llm.support import RandomTextGenerator, create_test_df, join_word_lists
from tests.support.frames import rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

# Characters and strings where tokenization is likely to differ from splitting on spaces.
EDGE_CASE_CHARS = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301\0'sSa1.,-<ÉİΣßÿ×Ёй漢😀"]
EDGE_CASE_CHARS += ["  ", "<|endoftext|>"]


def load_reference_encoder(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name == PIECES:
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
def test_token_ids_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("earshot.llm.tokenizer._MEMO_BYTES", 20_000)
    encode = TokenizerFile.load(name).encoder()
    reference_encode = load_reference_encoder(name)

    @settings(deadline=None, database=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def check_batch(batch):
        ids = encode(pa.array(batch))
        assert [ids[row].tolist() for row in range(len(batch))] == [
            *map(reference_encode, batch)
        ]

    check_batch()


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_low_code_points_match_reference_at_each_word_position(name):
    corpus = [f"{c} {c}a,\nA{c}. {c}{c}\n{c}" for c in map(chr, range(0x900))]
    ids = TokenizerFile.load(name).encoder()(pa.array(corpus))
    reference_encode = load_reference_encoder(name)
    assert [ids[row].tolist() for row in range(len(corpus))] == [
        *map(reference_encode, corpus)
    ]


def test_tokenizer_with_cross_word_normalizer_encodes_full_text():
    config = json.loads(TokenizerFile.load(BYTES).contents)
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    encode = TokenizerFile("tokenizers", json.dumps(config).encode()).encoder()
    assert encode(pa.array(["a b"]))[0].tolist() == load_reference_encoder(BYTES)("c")


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, either_plan, tmp_path
):
    tokenizer = TokenizerFile.load(BYTES)
    encode = load_reference_encoder(BYTES)
    cache_dir = str(tmp_path)
    records = [
        (None, "é b"),
        (1, None),
        (2, ""),
        (3, "é b"),
        (3, "é b"),
        (4, "long " * 400_000),
    ]

    def expected_rows(cached):
        sizes = [(i, len((t or "").encode()), len(encode(t or ""))) for i, t in records]
        return [(*size, cached) for size in sizes]

    assert rows(
        count_tokens(create_test_df(spark, records), tokenizer, cache_dir)
    ) == expected_rows(False)
    assert spark.read.parquet(cache_dir).count() == 3
    second_run = count_tokens(
        create_test_df(spark, [*records, (5, "new")]), tokenizer, cache_dir
    )
    assert rows(second_run) == [*expected_rows(True), (5, 3, 1, False)]
    assert spark.read.parquet(cache_dir).count() == 4


def test_cache_is_keyed_by_tokenizer_and_normalised_content(spark, tmp_path):
    documents = create_test_df(
        spark, [(1, "Unbelievably  SO"), (2, "unbelievably  so")]
    )
    for name in (WORDS, PIECES):
        counts = count_tokens(
            documents, TokenizerFile.load(name), str(tmp_path), F.lower
        )
        n_tokens = len(load_reference_encoder(name)("unbelievably  so"))
        assert rows(counts, "n_tokens", "cached") == [(n_tokens, False)] * 2
    assert spark.read.parquet(str(tmp_path)).count() == 2


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4),
    st.integers(0, 60),
)
def test_subset_sum_solution_is_optimal(available, capacity):
    choices = product(
        *(range(0, length * n + 1, length) for length, n in available.items())
    )
    combination = solve_subset_sum(available, capacity)
    assert combination <= Counter(available)
    assert sum(combination.elements()) == max(
        sum(choice) for choice in choices if sum(choice) <= capacity
    )


def test_packing_plan_beats_best_fit_and_stays_compact_at_scale():
    assert [*plan_sequences({4: 2, 3: 4}, 10)] == [(Counter([4, 3, 3]), 2)]

    histogram = {length: 10**12 // (200 + length) for length in range(1, 2049)}
    plan = list(plan_sequences(histogram, 2048))
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 2048
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 10_000
    n_tokens = sum(length * count for length, count in histogram.items())
    assert 2048 * sum(repeats for _, repeats in plan) < 1.0001 * n_tokens


def test_documents_round_trip_through_packed_sequences(spark, either_plan):
    generator = RandomTextGenerator()
    encode = load_reference_encoder(WORDS)
    corpus = join_word_lists(
        generator.words(n, 99) for n in generator.random.geometric(0.1, 400)
    )
    corpus += [None, "", "a " * 63, "a " * 64, "b " * 100_000, *["one copy"] * 200]
    pieces = tokenize_and_split(
        create_test_df(spark, enumerate(corpus)), TokenizerFile.load(WORDS), 64
    )
    packed = pack_pieces(pieces, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }

    unpacked_ids = [[] for _ in corpus]
    for piece in packed.orderBy("doc_id", "piece").collect():
        assert piece.start == 64 * piece.piece == len(unpacked_ids[piece.doc_id])
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        unpacked_ids[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert unpacked_ids == [[*encode(text or ""), 0] for text in corpus]

    lengths = [len(ids) // 4 for ids in sequences.values()]
    n_tokens = sum(map(len, unpacked_ids))
    assert max(lengths) == 64 and sum(lengths) == n_tokens
    assert sorted(sequences) == list(range(math.ceil(n_tokens / 64)))


def test_packing_handles_edge_case_rows(spark):
    schema = "doc_id long, piece int, length int"
    pieces = create_test_df(
        spark, [(None, 0, 5), (None, 0, 5), (1, 0, 5), (1, 0, 5)], schema
    )
    packed = pack_pieces(pieces, 10)
    assert rows(packed, "sequence_id", "offset") == [(0, 0), (0, 5), (1, 0), (1, 5)]
    assert set(rows(packed, "rank", "row")) == {("x", "x")}
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_test_df(spark, [(1, 0, None), (2, 0, 0), (3, 0, 11)], schema), 10
        )
