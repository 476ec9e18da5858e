"""Tests for seeded alignment, checked against brute-force alignment of all document-item pairs."""

from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import decontamination
from earshot.llm.alignment import smith_waterman
from earshot.llm.decontamination import find_benchmark_matches, drop_contaminated
from tests.llm.support import RandomTextGenerator, create_test_df, join_word_lists
from tests.support.frames import rows

ITEMS_SCHEMA = "item_id long, text string"


def local_alignment_score(a, b):
    row, best = [0] * (len(b) + 1), 0
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if x == y else -1),
                    prev_row[j + 1] - 1,
                    row[j] - 1,
                )
            )
        best = max(best, *row)
    return best


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
def test_smith_waterman_score_and_span_match_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == local_alignment_score(item, passage)
        == local_alignment_score(item, passage[start:end])
    )


def test_matches_brute_force_alignment_on_edited_copies(
    spark, either_plan, monkeypatch
):
    # A filter this small yields many false positives: n-grams that pass but are not seeds.
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 1024)
    generator = RandomTextGenerator()
    items = [generator.words(size) for size in (15, 20, 30, 40, 60, 120)]
    word_lists = [
        generator.words(30)
        + generator.edited(item, len(item) * percent // 100)
        + generator.words(30)
        for item in items
        for percent in (0, 10, 20, 25)
    ]
    word_lists += [
        generator.words(20) + items[-1][40 : 40 + n] + generator.words(20)
        for n in (0, 5, 12, 13)
    ]
    word_lists.append(items[0] + generator.words(200) + items[1])

    documents = create_test_df(spark, enumerate(join_word_lists(word_lists)))
    benchmark = enumerate(join_word_lists(items))
    result_df = find_benchmark_matches(
        documents, create_test_df(spark, benchmark, ITEMS_SCHEMA)
    )
    assert rows(result_df.where("NOT contaminated"), "doc_id") == [(24,), (25,), (26,)]
    matches = result_df.selectExpr("doc_id", "inline(matches)")
    assert rows(matches, "doc_id", "item_id", "score") == [
        (doc_id, item_id, score)
        for doc_id, words in enumerate(word_lists)
        for item_id, item in enumerate(items)
        if (score := local_alignment_score(item, words)) >= min(26, max(16, len(item)))
    ]
    assert rows(matches.where("doc_id = 0"), "similarity", "start", "end") == [
        (1, 30, 45)
    ]


def test_detects_widely_leaked_item_but_ignores_common_phrase(spark, at_scale):
    generator = RandomTextGenerator()
    leaked_item = generator.words(30)
    phrase = generator.words(7)
    word_lists = [
        generator.words(10) + (phrase if n % 3 else leaked_item) for n in range(900)
    ]
    benchmark = create_test_df(
        spark,
        enumerate(join_word_lists([leaked_item, phrase + generator.words(30)])),
        ITEMS_SCHEMA,
    )
    clean_df = drop_contaminated(
        create_test_df(spark, enumerate(join_word_lists(word_lists))), benchmark
    )
    assert rows(clean_df, "doc_id") == [(n,) for n in range(900) if n % 3]


@pytest.mark.parametrize("n_verbatim", [0, 1])
def test_detects_edited_copy_repeated_in_one_third_of_rows(spark, n_verbatim):
    generator = RandomTextGenerator()
    item = generator.words(40)
    # Both the item and this copy, which replaces every fifth word, are synthetic.
    edited_copy = [f"changed{i}" if i % 5 == 4 else word for i, word in enumerate(item)]
    word_lists = [generator.words(40) if n % 3 else edited_copy for n in range(90)] + [
        item
    ] * n_verbatim
    benchmark = create_test_df(spark, enumerate(join_word_lists([item])), ITEMS_SCHEMA)
    result_df = find_benchmark_matches(
        create_test_df(spark, enumerate(join_word_lists(word_lists))), benchmark
    )
    assert rows(
        result_df.selectExpr("doc_id", "inline(matches)"), "doc_id", "score"
    ) == [
        (doc_id, score)
        for doc_id, words in enumerate(word_lists)
        if (score := local_alignment_score(item, words)) >= 26
    ]


def test_detects_copies_with_every_third_word_substituted_inserted_or_deleted(spark):
    generator = RandomTextGenerator()
    items = [generator.words(40) for _ in range(21)]
    word_lists = []
    for item_id, item in enumerate(items):
        # Build a synthetic copy from two-word chunks of the item, optionally separated by a new word.
        stride, n_new = [(3, 1), (2, 1), (3, 0)][item_id % 3]
        chunks = (
            item[i : i + 2] + generator.words(n_new) for i in range(0, 40, stride)
        )
        word_lists.append(sum(chunks, []))
    benchmark = create_test_df(spark, enumerate(join_word_lists(items)), ITEMS_SCHEMA)
    result_df = find_benchmark_matches(
        create_test_df(spark, enumerate(join_word_lists(word_lists))), benchmark
    )
    assert rows(
        result_df.selectExpr("doc_id", "inline(matches)"), "doc_id", "item_id", "score"
    ) == [
        (n, n, local_alignment_score(item, words))
        for n, (item, words) in enumerate(zip(items, word_lists))
    ]


def test_shared_prompt_does_not_cause_all_pairs_alignment(spark):
    generator = RandomTextGenerator()
    prompt = generator.words(9)
    items = [prompt + generator.words(30) for _ in range(300)]
    word_lists = [
        generator.words(20) + prompt + generator.words(20) for _ in range(3000)
    ] + items[:5]
    benchmark = create_test_df(spark, enumerate(join_word_lists(items)), ITEMS_SCHEMA)
    pair_counts = []
    original_map_rows = decontamination.map_rows

    def spy_map_rows(pairs, *args):
        pair_counts.append(pairs.count())
        return original_map_rows(pairs, *args)

    with mock.patch.object(decontamination, "map_rows", spy_map_rows):
        result_df = find_benchmark_matches(
            create_test_df(spark, enumerate(join_word_lists(word_lists))), benchmark
        )
    contaminated = rows(result_df.where("contaminated"), "doc_id", "matches.item_id")
    assert (
        contaminated == [(3000 + n, [n]) for n in range(5)]
        and sum(pair_counts) < 300 * 3000 / 250
    )


def test_handles_edge_case_rows(spark):
    item = "Which émigré wrote first?"
    long_text = " ".join(RandomTextGenerator().words(300_000))
    items = [(4, item), (3, item.upper()), (3, item), (5, None), (6, ""), (7, "wrote")]
    benchmark = create_test_df(spark, [*items, (None, "one two three")], ITEMS_SCHEMA)
    records = [
        (None, item),
        (1, None),
        (2, ""),
        (3, "“WHICH” Émigré\nwrote—first"),
        (4, "wrote"),
    ]
    records += [
        (5, "One, two, three!"),
        (5, "One, two, three!"),
        (6, f"{long_text} {item}"),
    ]
    documents = create_test_df(spark, records)

    result_df = find_benchmark_matches(documents, benchmark)
    assert rows(result_df, "doc_id", "matches.item_id") == [
        (None, [3]),
        (1, []),
        (2, []),
        (3, [3]),
        (4, []),
        (5, [None]),
        (5, [None]),
        (6, [3]),
    ]
    clean_df = drop_contaminated(documents, benchmark)
    assert clean_df.columns == documents.columns and rows(clean_df, "doc_id") == [
        (1,),
        (2,),
        (4,),
    ]
    assert drop_contaminated(documents, benchmark.limit(0)).count() == len(records)
