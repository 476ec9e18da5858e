"""Test the pivotal prefix filter against brute-force enumeration of single-character edits."""

import itertools

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm.spelling import (
    find_candidate_pairs,
    select_min_weight_disjoint,
    near_words,
    spelling_variants,
    unify_spelling,
    extract_word_occurrences,
)
from tests.llm.support import create_test_df
from tests.support.frames import rows


def brute_force_near_pairs(words, alphabet):
    pairs = set()
    for word in words:
        for i, replacement in itertools.product(range(len(word)), ["", *alphabet]):
            if (
                edited := word[:i] + replacement + word[i + 1 :]
            ) != word and edited in words:
                pairs.add((min(word, edited), max(word, edited)))
    return sorted(pairs)


def create_words_df(spark, words):
    return create_test_df(spark, [(word,) for word in words], "word string")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), min_size=5, max_size=5, unique=True), st.data())
def test_selects_minimum_weight_disjoint_pivots(positions, data):
    weights = np.array(data.draw(st.lists(st.integers(1, 9), min_size=5, max_size=5)))
    disjoint_subsets = [
        list(subset)
        for subset in itertools.combinations(range(5), 3)
        if min(np.diff(sorted(positions[i] for i in subset))) >= 2
    ]
    (selected,) = select_min_weight_disjoint(np.array([positions]), weights[None], 3)
    assert sorted(selected) in disjoint_subsets
    assert weights[selected].sum() == min(
        weights[subset].sum() for subset in disjoint_subsets
    )


def test_near_words_matches_brute_force_with_repeated_bigrams(spark, either_plan):
    # The letters a and š have code points with the same low byte.
    rng = np.random.default_rng(0)
    alphabet = list("abš")
    samples = (rng.choice(alphabet, 4 + n % 11, p=[0.6, 0.3, 0.1]) for n in range(6000))
    words = set(map("".join, samples))
    assert rows(near_words(create_words_df(spark, words))) == brute_force_near_pairs(
        words, alphabet
    )


def test_candidate_pairs_are_pruned_when_words_share_bigrams(spark):
    words = list(map("".join, itertools.product("ab", repeat=14)))
    assert (
        find_candidate_pairs(create_words_df(spark, words)).count()
        < len(words) ** 2 / 2 / 300
    )


def test_variants_resolve_to_roots_with_lexicographic_tie_break(spark):
    counts = {
        "aaaaaaa": 2,
        "aaaaaab": 20,
        "aaaaabb": 200,
        "aaaabbb": 2000,
        "aaaabbbb": 20_000,
    }
    counts |= {"zzzzzzz": 3, "zzzzzzé": 30, "zzzzzzy": 30, "kkkkkkk": 3, "kkkkkkl": 29}
    counts |= {"aaaaaa": 50, "aaaaaac": 1}
    documents = create_test_df(
        spark, enumerate(f"{word} " * n for word, n in counts.items())
    )
    assert rows(spelling_variants(extract_word_occurrences(documents))) == [
        ("aaaaaaa", "aaaaaab", "aaaabbbb", 2, 1, 20),
        ("aaaaaab", "aaaaabb", "aaaabbbb", 20, 2, 200),
        ("aaaaabb", "aaaabbb", "aaaabbbb", 200, 2, 2000),
        ("aaaabbb", "aaaabbbb", "aaaabbbb", 2000, 2, 20_000),
        ("aaaabbbb", None, "aaaabbbb", 20_000, 1, None),
        ("kkkkkkk", None, "kkkkkkk", 3, 1, None),
        ("kkkkkkl", None, "kkkkkkl", 29, 1, None),
        ("zzzzzzy", None, "zzzzzzy", 30, 2, None),
        ("zzzzzzz", "zzzzzzy", "zzzzzzy", 3, 2, 30),
        ("zzzzzzé", None, "zzzzzzé", 30, 2, None),
    ]


def test_spelling_variants_handles_edge_case_rows(spark):
    long_word = "ab" * 2500
    records = [
        (None, "ÉLÉPHANT,ÉlÉphant"),
        (1, None),
        (2, ""),
        *[(3, "éléphant9x")] * 2,
    ]
    documents = create_test_df(
        spark, [*records, (4, f"{long_word} {long_word}c " * 2 + "short " * 200_000)]
    )
    assert rows(
        spelling_variants(extract_word_occurrences(documents)), "word", "n", "n_near"
    ) == [
        (long_word, 2, 1),
        (f"{long_word}c", 2, 1),
        ("ÉlÉphant", 2, 0),
        ("éléphant", 2, 0),
    ]
    assert spelling_variants(extract_word_occurrences(documents.limit(0))).isEmpty()


def test_unify_spelling_replaces_variants_and_preserves_other_text(spark, either_plan):
    word_roots = [
        ("listner", "listener"),
        ("listener", "listener"),
        ("écouteus", "écouteurs"),
    ]
    variants = create_test_df(spark, word_roots, "word string, root string")
    long_prefix = "la " * 100_000
    cases = [
        (
            None,
            "Listner, LISTNER; listners 😀listner9",
            "Listener, LISTENER; listners 😀listener9",
        ),
        *[(1, "des  écouteus\n", "des  écouteurs\n")] * 2,
        (1, "a LiStEnEr", "a LiStEnEr"),
        (2, None, None),
        (3, "", ""),
        (4, f"{long_prefix}listner", f"{long_prefix}listener"),
    ]
    documents = create_test_df(spark, cases, "doc_id long, text string, roots string")
    unified = unify_spelling(documents, variants)
    assert unified.columns == documents.columns
    assert rows(unified, "doc_id", "text") == rows(documents, "doc_id", "roots")


def test_unify_spelling_is_noop_for_empty_documents_or_variants(spark):
    documents = create_test_df(spark, [(1, "a listner")])
    variants = create_test_df(
        spark, [("listner", "listener")], "word string, root string"
    )
    assert unify_spelling(documents.limit(0), variants).isEmpty()
    assert rows(unify_spelling(documents, variants.limit(0))) == rows(documents)
