"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest

from earshot.llm import jaccard
from earshot.llm.jaccard import (
    JaccardJoin,
    choose_size_boundary,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.support import (
    RandomTextGenerator,
    reference_components,
    create_test_df,
    join_word_lists,
    split_words,
)
from tests.support.frames import rows


def shingles(text, n):
    words = split_words(text)
    return {
        tuple(words[i : i + n]) for i in range(max(bool(words), len(words) - n + 1))
    }


def brute_force_similar_pairs(corpus, join):
    shingle_sets = [shingles(text, join.shingle_words) for text in corpus]
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x & y and Fraction(len(x & y), len(x | y)) >= Fraction(str(join.threshold))
    }


@pytest.fixture(scope="module")
def corpus():
    """Build successively edited copies of varied lengths, prefixes, and short two-word-vocabulary texts."""
    generator, word_lists = RandomTextGenerator(), []
    for size in (3, 8, 14, 25, 60, 150, 400):
        word_lists.append(generator.words(size))
        for _ in range(12):
            parent = word_lists[
                -1 - int(generator.random.integers(2)) * (len(word_lists[-1]) != size)
            ]
            word_lists.append(
                generator.edited(parent, generator.random.integers(2 + size // 40))
            )
    base_words = generator.words(45)
    word_lists += [base_words[:end] for end in range(1, 45)]
    word_lists += [
        generator.words(generator.random.integers(1, 14), vocabulary=2)
        for _ in range(120)
    ]
    return [*join_word_lists(word_lists), None, "", " \n", "W1  w0\tW1", "w1 w0 w1"]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(4, 0.85, boundary=0),
        JaccardJoin(5, 0.8, boundary=20),
        JaccardJoin(2, 0.5, subset_size=3, boundary=30),
    ],
    ids=["lists only", "both", "triples"],
)
def test_finds_all_similar_pairs_for_any_size_boundary(spark, at_scale, corpus, join):
    pairs_df, members_df = find_similar_pairs(
        create_test_df(spark, enumerate(corpus)), join
    )
    representative_ids = {
        doc_id
        for doc_id, _, representative in members_df.collect()
        if doc_id == representative
    }
    expected = {
        pair: score
        for pair, score in brute_force_similar_pairs(corpus, join).items()
        if representative_ids >= {*pair}
    }
    assert len(expected) > 100
    assert rows(pairs_df) == sorted((*pair, score) for pair, score in expected.items())


def test_groups_match_connected_components_of_similar_pairs(spark, either_plan, corpus):
    join = JaccardJoin(4, 0.85)
    component_ids = reference_components(
        range(len(corpus)), brute_force_similar_pairs(corpus, join)
    )
    expected = [
        (i, len(shingles(text, 4)), component_ids[i]) for i, text in enumerate(corpus)
    ]
    assert (
        rows(near_duplicate_groups(create_test_df(spark, enumerate(corpus)), join))
        == expected
    )


def test_groups_near_duplicates_without_all_pairs_comparison(spark):
    generator = RandomTextGenerator()
    original = generator.words(200)
    corpus = join_word_lists(generator.edited(original, 2) for _ in range(1500))
    pair_counts = []
    original_verify = jaccard._verified

    def spy_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    with mock.patch.object(jaccard, "_verified", spy_verify):
        groups = near_duplicate_groups(create_test_df(spark, enumerate(corpus)))
    assert set(rows(groups, "component_id")) == {(0,)}
    assert sum(pair_counts) < 10 * len(corpus)


def test_size_boundary_selects_subsets_for_small_sets_of_frequent_shingles(spark):
    def create_sets_df(size, spare, shared):
        return spark.range(500).selectExpr(
            f"{size}L size", f"{spare} spare", f"{shared} shared"
        )

    small_frequent = create_sets_df(10, 2, "array(0L, id)")
    large_rare = create_sets_df(900, 100, "array(id + 1, 0L)")
    assert choose_size_boundary(small_frequent.union(large_rare), 2) == 11
    assert choose_size_boundary(create_sets_df(10, 2, "array(id, 0L)"), 2) == 0


def test_handles_edge_case_rows(spark):
    long_text = " ".join(RandomTextGenerator().words(200_000))
    records = [
        (None, "a b"),
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (6, "A B"),
        (6, None),
    ]
    records += [
        (7, None),
        (8, None),
        (9, ""),
        (2**40, long_text),
        (-3, long_text + " more"),
    ]
    documents = create_test_df(spark, records)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert rows(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (-3,),
        (5,),
        (7,),
        (8,),
        (9,),
    ]
