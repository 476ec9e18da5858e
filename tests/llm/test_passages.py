"""Test chaining and alignment against naive dynamic programming, and detection on synthetic duplicates."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import passage_rule
from earshot.llm.alignment import SeedMatch, find_collinear_chains, extend
from earshot.llm.arrays import argsort_rows
from earshot.llm.compounds import (
    SeedOccurrences,
    match_first_occurrences,
    build_seed_packets,
)
from earshot.llm.passages import (
    PassageSearchConfig,
    remove_passages,
    drop_repeated_passages,
    build_passage_report,
    repeated_passages,
)
from earshot.llm.seeds import Corpus
from tests.llm.support import (
    RandomTextGenerator,
    collect_by_id,
    create_test_df,
    join_word_lists,
)
from tests.support.frames import rows

hypothesis_settings = settings(deadline=None, database=None)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def skipped(before, after):
    return after.start - before.start - before.span, after[1] - before[1] - before.span


@hypothesis_settings
@given(
    st.sets(
        st.builds(SeedMatch, st.integers(0, 60), st.integers(0, 60), st.integers(1, 8))
    )
)
def test_first_chain_has_optimal_score(matches):
    best_scores = {}
    for match in sorted(matches):
        gaps = {prev: skipped(prev, match) for prev in best_scores}
        gains = [
            best_scores[prev] - sum(gap) / 4
            for prev, gap in gaps.items()
            if min(gap) >= 0
        ]
        best_scores[match] = match.span + 2 + max([0, *gains])

    chains = find_collinear_chains(list(matches), bonus=2, gap_cost=0.25)
    assert sorted(match for chain in chains for match in chain) == sorted(matches)
    for chain in chains[:1]:
        gaps = np.array([*map(skipped, chain, chain[1:])])
        assert (gaps >= 0).all()
        assert sum(match.span + 2 for match in chain) - gaps.sum() / 4 == max(
            best_scores.values()
        )


@pytest.mark.parametrize("seed", range(20))
def test_extend_returns_edit_distance_and_stops_at_end_of_copy(seed):
    generator = RandomTextGenerator(seed)
    original = generator.words(80)
    suffix = generator.words(15)
    copy = generator.edited(original, 8)
    a = original + suffix + generator.words(30)
    b = copy + suffix + generator.words(30)
    assert extend(a, b, 0, 0, len(a)) == (
        95,
        len(copy) + 15,
        edit_distance(original, copy),
    )


def test_detects_injected_passages_without_false_positives(spark, either_plan):
    generator = RandomTextGenerator()
    random_words = generator.words
    passage = generator.words(120)
    other_passage = generator.words(70)
    near_duplicate = passage[:10] + generator.edited(passage[10:-10], 8) + passage[-10:]
    word_lists = [
        random_words(30) + passage + random_words(300) + other_passage,
        random_words(7) + passage + random_words(9),
        random_words(20) + near_duplicate + random_words(20),
        passage[:45] + random_words(15) + passage[45:90],
        random_words(5) + passage[:50] + random_words(5),
        random_words(5) + passage[:49] + random_words(5),
        passage + random_words(300) + other_passage,
        other_passage + passage,
        (repeated := random_words(60)) + random_words(25) + repeated,
        random_words(400),
    ]
    documents_df = create_test_df(spark, enumerate(join_word_lists(word_lists)))
    passages_df = repeated_passages(
        documents_df, PassageSearchConfig(within_documents=True)
    )
    assert rows(passages_df, "doc_id", "source_id", "start", "end") == [
        (1, 0, 7, 127),
        (2, 0, 20, 20 + len(near_duplicate)),
        (3, 0, 0, 105),
        (4, 0, 5, 55),
        (6, 0, 0, 120),
        (6, 0, 420, 490),
        (7, 0, 0, 70),
        (7, 0, 70, 190),
        (8, 8, 85, 145),
    ]
    for (
        doc_id,
        source_id,
        start,
        end,
        source_start,
        source_end,
        edits,
    ) in passages_df.collect():
        target = word_lists[doc_id][start:end]
        source = word_lists[source_id][source_start:source_end]
        assert edits == edit_distance(target, source)

    report = collect_by_id(build_passage_report(documents_df, passages_df))
    assert [
        doc_id for doc_id in sorted(report) if not report[doc_id].shares_passage
    ] == [5, 9]
    assert (report[0].times_copied, report[6].repeated_words) == (8, 190)
    deduplicated = collect_by_id(remove_passages(documents_df, passages_df), "text")
    assert deduplicated[0].split() == word_lists[0] and deduplicated[7] == ""
    assert deduplicated[1].split() == word_lists[1][:7] + word_lists[1][-9:]


def test_covers_all_exact_duplicates_when_seeds_first_occur_elsewhere(spark):
    generator = RandomTextGenerator(1)
    lines = [generator.words(size) for size in (7, 9, 11, 13, 16)]
    word_lists = [
        [
            word
            for line_idx in generator.random.integers(5, size=2 + n // 12)
            for word in lines[line_idx]
        ]
        for n in range(70)
    ]
    config = PassageSearchConfig(min_words=30)
    covered = [np.zeros(len(words), dtype=bool) for words in word_lists]
    for passage in repeated_passages(
        create_test_df(spark, enumerate(join_word_lists(word_lists))), config
    ).collect():
        target = word_lists[passage.doc_id][passage.start : passage.end]
        source = word_lists[passage.source_id][
            passage.source_start : passage.source_end
        ]
        assert (passage.source_id, passage.source_start) < (
            passage.doc_id,
            passage.start,
        )
        assert (
            edit_distance(target, source)
            <= passage.edits
            <= 0.2 * max(len(target), len(source))
        )
        covered[passage.doc_id][passage.start : passage.end] = True

    first_doc_by_ngram = {}
    for doc_id, words in enumerate(word_lists):
        for pos in range(len(words) - 29):
            if (
                first_doc_by_ngram.setdefault(tuple(words[pos : pos + 30]), doc_id)
                < doc_id
            ):
                assert covered[doc_id][pos : pos + 30].all()


def test_detects_exact_duplicate_of_near_duplicate(spark):
    generator = RandomTextGenerator()
    passage = generator.words(120)
    edited = passage[:45] + generator.words(15) + passage[45:90]
    passages_df = repeated_passages(
        create_test_df(
            spark, enumerate(join_word_lists([passage, edited, edited[:54]]))
        )
    )
    assert rows(passages_df) == [(1, 0, 0, 105, 0, 90, 15), (2, 1, 0, 54, 0, 54, 0)]


@pytest.mark.parametrize("block", [3, 1 << 20])
def test_detects_near_duplicate_whose_fragments_occur_earlier(
    spark, monkeypatch, block
):
    monkeypatch.setattr("earshot.llm.seeds.BLOCK_WORDS", block)
    generator = RandomTextGenerator()
    random_words = generator.words
    passage = generator.words(60)
    word_lists = [
        random_words(9) + half + random_words(9)
        for half in (passage[:30], passage[30:]) * 5
    ]
    word_lists += [passage, passage[:30] + random_words(1) + passage[31:]]
    passages_df = repeated_passages(
        create_test_df(spark, enumerate(join_word_lists(word_lists)))
    )
    assert rows(passages_df) == [(11, 10, 0, 60, 0, 60, 1)]


def find_passage_seeds(target, source):
    """Yield target positions where a word match extends to at least 50 words at 80% identity or more."""
    for pos, source_pos in np.argwhere(
        np.array(target)[:, None] == np.array(source)
    ).tolist():
        forward = extend(target, source, pos, source_pos, len(target))
        backward = extend(target[:pos][::-1], source[:source_pos][::-1], 0, 0, pos)
        n_target, n_source, edits = np.add(forward, backward)
        if n_target >= 50 and 5 * edits <= max(n_target, n_source):
            yield pos


def test_recall_on_heavily_edited_copies_matches_exhaustive_seed_extension(
    spark, at_scale
):
    generator = RandomTextGenerator()
    word_lists = []
    expected = set()
    sizes_and_edits = [(60, 6), (60, 9), (60, 12), (100, 20)] * 25
    cases = [
        (size, generator.random.choice(size, n, replace=False))
        for size, n in sizes_and_edits
    ]
    for size, edit_positions in [(54, range(4, 54, 5)), *cases]:
        source = generator.words(size)
        # Synthetic near-duplicate: substitute the words at the chosen positions.
        copy = [
            generator.words(1)[0] if pos in edit_positions else word
            for pos, word in enumerate(source)
        ]
        starts = [pos for pos in find_passage_seeds(copy, source) if pos + 4 <= size]
        if any(copy[pos : pos + 4] == source[pos : pos + 4] for pos in starts):
            expected.add((len(word_lists) + 1, len(word_lists)))
        word_lists += [source, copy]

    passages = repeated_passages(
        create_test_df(spark, enumerate(join_word_lists(word_lists)))
    ).collect()
    assert (1, 0) in expected and expected <= {passage[:2] for passage in passages}
    for doc_id, source_id, start, end, source_start, source_end, edits in passages:
        target, source = (
            word_lists[doc_id][start:end],
            word_lists[source_id][source_start:source_end],
        )
        assert (
            len(target) >= 50
            and edit_distance(target, source) <= edits <= len(target) / 5
        )


def contains_matching_passage(edit_mask):
    """Return whether any span of 50+ words starts and ends on unedited words and is at most 20% edited."""
    unedited_positions = np.flatnonzero(~edit_mask)
    cumulative_edits = np.cumsum(edit_mask)
    spans = (
        (b - a + 1, cumulative_edits[b] - cumulative_edits[a])
        for a in unedited_positions
        for b in unedited_positions
    )
    return any(length >= 50 and 5 * edits <= length for length, edits in spans)


def test_detects_all_short_near_duplicates_up_to_edit_limit(spark):
    generator = RandomTextGenerator()
    word_lists = []
    expected = []
    sizes_and_edits = [
        (50, 2),
        (50, 5),
        (50, 10),
        (55, 11),
        (60, 6),
        (60, 12),
        (100, 20),
        (60, 16),
    ]
    for size, n_edits in sizes_and_edits * 60:
        source, edit_mask = (
            generator.words(size),
            generator.random.permutation(size) < n_edits,
        )
        # Synthetic near-duplicate with random substitutions, standalone or embedded in a longer text.
        copy = np.where(edit_mask, generator.words(size), source).tolist()
        is_whole_text = 5 * n_edits <= size and generator.random.random() < 0.5
        if is_whole_text or contains_matching_passage(edit_mask):
            expected.append((len(word_lists) + 1, len(word_lists)))
        padding = 0 if is_whole_text else 40
        word_lists += [
            generator.words(padding) + words + generator.words(padding)
            for words in (source, copy)
        ]

    passages_df = repeated_passages(
        create_test_df(spark, enumerate(join_word_lists(word_lists)))
    )
    assert rows(passages_df.select("doc_id", "source_id").distinct()) == expected


def test_near_duplicate_of_boilerplate_lines_is_attributed_to_document_combining_them(
    spark,
):
    generator = RandomTextGenerator(3)
    lines = [generator.words(14) for _ in range(80)]
    word_lists = []
    word_lists += [
        generator.words(30) + line + generator.words(30) for line in lines * 2
    ]
    for start in range(0, 80, 4):
        doc_lines = lines[start : start + 4]
        # Synthetic near-duplicate: insert one word after each line.
        word_lists += [
            sum(doc_lines, []),
            sum((line + generator.words(1) for line in doc_lines), []),
        ]
    passages_df = repeated_passages(
        create_test_df(spark, enumerate(join_word_lists(word_lists)))
    )
    assert rows(passages_df, "doc_id", "source_id") == [
        (n + 1, n) for n in range(160, 200, 2)
    ]


def test_common_phrase_or_tandem_repeat_produces_at_most_one_band_per_document(spark):
    phrases = [
        RandomTextGenerator().words(4),
        RandomTextGenerator(1).words(12),
        ["la"] * 30,
        "to and fro".split() * 10,
    ]
    fillers = [[f"d{i}w{j}" for j in range(80)] for i in range(4000)]
    corpus = join_word_lists(
        words[:40] + phrases[n % 4] + words[40:] for n, words in enumerate(fillers)
    )
    band_counts = []
    original_by_block = Corpus.by_block

    def by_block_spy(corpus, rows, *args, **kwargs):
        band_counts.append(rows.count() if "own_block" in rows.columns else 0)
        return original_by_block(corpus, rows, *args, **kwargs)

    with mock.patch.object(Corpus, "by_block", by_block_spy):
        assert repeated_passages(create_test_df(spark, enumerate(corpus))).isEmpty()
    assert sum(band_counts) == 3 * 999


def test_long_tandem_repeat_is_extended_only_from_its_endpoints():
    matches = [SeedMatch(pos, 0, 1) for pos in range(5000)]
    target = np.zeros(5003, np.uint32)
    source = np.zeros(10, np.uint32)
    with mock.patch.object(passage_rule, "extend", wraps=extend) as extend_spy:
        assert (
            passage_rule.align_passages(target, source, matches, PassageSearchConfig())
            == []
        )
    assert extend_spy.call_count == 4


def test_high_frequency_passage_is_aligned_once_per_document(spark, at_scale):
    # Use unique filler words: across this many documents, random ones would collide and extend the match.
    passage = RandomTextGenerator().words(60)
    fillers = [[f"d{i}w{j}" for j in range(40)] for i in range(2000)]
    corpus = join_word_lists(words[:20] + passage + words[20:] for words in fillers)
    passages_df = repeated_passages(create_test_df(spark, enumerate(corpus)))
    assert rows(passages_df) == [
        (doc_id, 0, 20, 80, 20, 80, 0) for doc_id in range(1, 2000)
    ]


def test_bands_and_seeds_are_materialized_in_batches_without_losing_passages(
    spark, monkeypatch
):
    monkeypatch.setattr("earshot.llm.seeds.BLOCK_WORDS", 5000)
    monkeypatch.setattr("earshot.llm.seeds._LEAST_TURN_BYTES", 150_000)
    monkeypatch.setattr("earshot.llm.passages._SEED_BYTES", 400)
    monkeypatch.setattr("earshot.llm.passages._JOINED_SEED_BYTES", 800)
    generator = RandomTextGenerator(3)
    lines = [generator.words(14) for _ in range(80)]
    word_lists = [
        generator.words(30) + line + generator.words(30) for line in lines * 2
    ]
    for start in range(0, 80, 4):
        doc_lines = lines[start : start + 4]
        # Synthetic near-duplicate: insert one word after each line.
        word_lists += [
            sum(doc_lines, []),
            sum((line + generator.words(1) for line in doc_lines), []),
        ]
    passage = generator.words(60)
    fillers = ([f"d{i}w{j}" for j in range(40)] for i in range(400))
    word_lists += [words[:20] + passage + words[20:] for words in fillers]
    row_counts = {"own_block": [], "seed": []}
    original_in_turns = Corpus.in_turns

    def in_turns_spy(*args, **kwargs):
        result_df = original_in_turns(*args, **kwargs)
        for column in row_counts.keys() & result_df.columns:
            row_counts[column].append(result_df.count())
        return result_df

    with mock.patch.object(Corpus, "in_turns", in_turns_spy):
        passages_df = repeated_passages(
            create_test_df(spark, enumerate(join_word_lists(word_lists)))
        )
    expected = [(n + 1, n) for n in range(160, 200, 2)] + [
        (n, 200) for n in range(201, 600)
    ]
    assert rows(passages_df, "doc_id", "source_id") == expected
    assert all(max(counts) < 0.7 * sum(counts) for counts in row_counts.values())


def test_duplicate_of_long_periodic_text_is_fully_removed(spark):
    periodic_texts = join_word_lists(
        [RandomTextGenerator().words(20) * 2000, ["la"] * 20_000]
    )
    deduplicated_df = drop_repeated_passages(
        create_test_df(spark, enumerate(periodic_texts * 2))
    )
    assert rows(deduplicated_df, "doc_id", "text") == list(
        enumerate([*periodic_texts, "", ""])
    )


def test_drop_repeated_passages_handles_edge_case_rows(spark):
    generator = RandomTextGenerator()
    passage, long_text = join_word_lists(
        [generator.words(60), generator.words(200_000)]
    )
    unchanged_rows = [
        (None, passage),
        (-5, passage),
        (1, None),
        (2, ""),
        (3, "la di " * 99),
        (4, long_text),
    ]
    duplicate_rows = [(5, f" Ünï\xa0x\t{passage.upper()}\n\nend\r\n")] * 2 + [
        (2**40, f"{long_text} more")
    ]
    documents_df = create_test_df(spark, unchanged_rows + duplicate_rows)
    deduplicated_df = drop_repeated_passages(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        *unchanged_rows,
        (5, " Ünï\xa0x\tend\r\n"),
        (2**40, "more"),
    ]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(*[st.integers(-(2**n), 2**n - 1) for n in (1, 63, 20)]), max_size=40
    )
)
def test_argsort_rows_matches_stable_lexsort(records):
    columns = np.array(records * 2, dtype=np.int64).reshape(-1, 3).T
    assert argsort_rows(*columns).tolist() == np.lexsort(columns[::-1]).tolist()


def test_compound_seeds_are_deduplicated_per_block_and_matched_to_first_occurrence(
    spark,
):
    rng = np.random.default_rng(0)
    block_ids = (-7, 3, 2**40)
    records = [
        (int(seed), block_id, *rng.integers([0, 0, 1], [50, 9, 9]).tolist())
        for block_id in block_ids
        for seed in rng.integers(-20, 20, 200)
    ]
    first_by_seed, expected = {}, set()
    for seed, block, start, origin, span in sorted(records):
        source_block, source_start, source_origin, source_span = (
            first_by_seed.setdefault(seed, (block, start, origin, span))
        )
        overlap_start = max(origin, source_origin)
        overlap_end = min(origin + span, source_origin + source_span)
        if (block, start) != (
            source_block,
            source_start,
        ) and overlap_end > overlap_start:
            positions = (
                start + overlap_start - origin,
                source_block,
                source_start + overlap_start - source_origin,
            )
            expected.add((block, *positions, overlap_end - overlap_start))

    seeds = SeedOccurrences(*np.array(records).T.copy())
    block_packets = (
        build_seed_packets(block_id, seeds.take(seeds.block == block_id), 2, 3)
        for block_id in block_ids
    )
    packets = pa.concat_tables(map(pa.table, block_packets))
    sent_seeds = SeedOccurrences.of(packets.filter(packets["shard"].to_numpy() >= 0))
    assert sorted(zip(sent_seeds.seed, sent_seeds.block)) == sorted(
        {row[:2] for row in records}
    )
    matches_df = match_first_occurrences(
        spark.createDataFrame(packets), n_turns=2, n_tasks=2
    )
    explode_expr = "inline(arrays_zip(starts, source_blocks, source_starts, spans))"
    assert set(rows(matches_df.selectExpr("block", explode_expr))) == expected
