"""Tests for the array kernels, packet serialization and graph helpers shared by several operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm.components import connected_components
from earshot.llm.frames import deduplicate_by_id
from earshot.llm.packets import Packet, _from_batches, _to_batches
from earshot.llm.words import Words, iter_text_slices
from earshot.runtime import create_small_dataframe
from tests.llm.support import reference_components, create_test_df, split_words
from tests.support.frames import rows

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.none() | st.text("aAbÉé\0\x1f\xa0 \t\n\v", max_size=60), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes = Words.between_spaces(pa.array(texts, pa.string())).hashes()
    word_lists = [split_words(text) for text in texts]
    assert hashes.lengths.tolist() == [len(words) for words in word_lists]
    all_words = [word for words in word_lists for word in words]
    assert (
        len(set(zip(all_words, hashes.values)))
        == len(set(all_words))
        == len(set(hashes.values))
    )


def test_hash_depends_on_every_byte_of_long_word():
    words = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert (
        len(set(Words.between_spaces(pa.array([" ".join(words)])).hashes().values))
        == 100
    )


def test_alphanumeric_words_ignore_case_and_punctuation():
    hashes = Words.alphanumeric(pa.array(["“Élan”—it's 42!", "élan it s 42"])).hashes()
    assert hashes[0].tolist() == hashes[1].tolist()


def test_slices_cover_all_texts_without_splitting_any():
    slices = list(
        iter_text_slices(pa.array(["a" * 50, None, "b", "c" * 7, "d"]), size=10)
    )
    assert slices == [slice(0, 1), slice(1, 4), slice(4, 5)]


@hypothesis_settings
@given(st.lists(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**63 - 1)))
def test_packet_serialization_round_trip(keys, counts):
    arrays = {"keys": np.array(keys, np.uint64), "counts": np.array(counts, np.int64)}
    arrays |= {
        "flags": arrays["counts"] > 5,
        "rates": arrays["counts"].astype(np.float32),
    }
    (decoded,) = _from_batches(_to_batches([Packet("kind", 3, arrays, 4, [1.5])]))
    assert (decoded.kind, decoded.shard, decoded.sender, decoded.totals) == (
        "kind",
        3,
        4,
        [1.5],
    )
    assert all(
        decoded[name].tolist() == values.tolist() for name, values in arrays.items()
    )


@pytest.mark.parametrize("task_links", [150, 10**6])
def test_connected_components_of_chain_star_and_isolated_pairs(spark, task_links):
    chain = np.random.default_rng(0).permutation(np.arange(-100, 100)).tolist()
    edges = [*zip(chain, chain[1:]), *((2**40, leaf) for leaf in range(200, 600))]
    edges += [(a, a + 1) for a in range(1000, 1100, 2)] * 2
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), task_links
    )
    assert dict(components_df.collect()) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_deduplicate_by_id_keeps_max_text(spark):
    records = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (2, None),
        (None, "c"),
        (None, "c"),
    ]
    deduplicated_df = deduplicate_by_id(
        create_test_df(spark, records), "doc_id", "text"
    )
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (None, "c"),
        (1, "b"),
        (2, None),
    ]
