"""Test the built-in queries and the pipeline on the sample tables and on empty tables."""

import hashlib
import math
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from earshot.llm import queries, queries_sql
from earshot.runtime import materialize
from tests.llm.support import DOCUMENTS_SCHEMA, create_test_df, split_words
from tests.llm.test_personal_data import reference_spans
from tests.llm.test_tokens import BYTES, WORDS, load_reference_encoder
from tests.support.frames import assert_same_rows, rows

TABLES = ["documents", "labels", "benchmark", "embeddings", "pages"]
QUERIES = [
    queries.shingle_components,
    queries.language_model_scores,
    queries.passage_repeats,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.document_languages,
    queries.embedding_components,
    queries.packed_documents,
    queries.document_token_counts,
    queries.archived_pages,
    queries.personal_data_spans,
]


def submit_queries(spark, data_dir, query_fns):
    def run(query):
        return materialize(query(spark, data_dir))

    with ThreadPoolExecutor(6) as pool:
        futures = {query: pool.submit(run, query) for query in query_fns}
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    return submit_queries(spark, sample_dir, QUERIES)


@pytest.fixture(scope="module")
def on_nothing(spark, sample_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("no-corpus")
    for name in TABLES:
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, empty_dir / f"{name}.parquet")
    return submit_queries(spark, str(empty_dir), [corpus_pipeline.run, *QUERIES])


@pytest.fixture(scope="module")
def table(sample_dir):
    return lambda name: pd.read_parquet(f"{sample_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def with_documents(on_sample, table):
    def join_documents(query):
        result = on_sample(query).toArrow().to_pandas()
        assert set(result.doc_id) == set(table("documents").doc_id)
        return (
            result.merge(table("documents")).fillna({"text": ""}).sort_values("doc_id")
        )

    return join_documents


def ngram_hashes(text, n):
    words = split_words(text)
    return {hash(tuple(words[i : i + n])) for i in range(len(words) - n + 1)}


@pytest.mark.parametrize(
    "query, definition",
    [
        (queries.shingle_components, queries_sql.SHINGLE_COMPONENTS_SQL),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL),
    ],
    ids=["components", "archive"],
)
def test_query_matches_reference_sql(on_sample, sample_dir, query, definition):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(definition))
    assert_same_rows(on_sample(query).select(expected.column_names), expected)


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, *QUERIES], ids=lambda query: query.__name__
)
def test_empty_input_returns_empty_result(on_nothing, query):
    assert on_nothing(query).count() == 0


def test_language_model_beats_unigram_baseline_on_held_out_text(with_documents):
    result = with_documents(queries.language_model_scores)
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in result.doc_id
    ]
    tokens = result.text.map(lambda text: [*split_words(text), None])
    counts = Counter(
        token for doc_tokens in tokens[~result.held_out] for token in doc_tokens
    )
    denominator = counts.total() + len(counts) + 1
    assert set(result.train_tokens) == {counts.total()}
    assert result.base_score.tolist() == pytest.approx(
        [
            sum(math.log10((counts[token] + 1) / denominator) for token in doc_tokens)
            for doc_tokens in tokens
        ]
    )
    held_out = result.query("held_out")
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_passage_repeats_flags_verbatim_duplicates_but_not_unique_text(with_documents):
    seen = {50: set(), 10: set()}
    for row in with_documents(queries.passage_repeats).itertuples():
        doc_ngrams = {n: ngram_hashes(row.text, n) for n in seen}
        has_internal_repeats = len(doc_ngrams[10]) < len(split_words(row.text)) - 9
        assert row.repeated_words >= 50 or not doc_ngrams[50] & seen[50]
        assert (
            row.repeated_words == 0 or doc_ngrams[10] & seen[10] or has_internal_repeats
        )
        for n in seen:
            seen[n] |= doc_ngrams[n]


def test_benchmark_leaks_flags_only_contaminated_documents(with_documents, table):
    long_ngrams, short_ngrams = (
        set().union(*(ngram_hashes(t, n) for t in table("benchmark").text))
        for n in (13, 3)
    )
    result = with_documents(queries.benchmark_leaks)
    assert result.contaminated.any()
    for row in result.itertuples():
        assert row.contaminated or not ngram_hashes(row.text, 13) & long_ngrams
        assert not row.contaminated or ngram_hashes(row.text, 3) & short_ngrams


def test_toxicity_accuracy_on_held_out_documents(with_documents, table):
    held_out = (
        with_documents(queries.toxicity_scores).merge(table("labels")).query("held_out")
    )
    assert held_out.score.between(0, 1).all()
    assert (held_out.predicted == held_out.toxic).mean() > 0.95


def test_language_id_accuracy_on_held_out_documents(with_documents):
    held_out = with_documents(queries.document_languages).query("held_out")
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert held_out.rejected.mean() < 0.01


def test_packing_matches_reference_ids_with_near_minimal_sequence_count(with_documents):
    pieces = with_documents(queries.packed_documents)
    encode = load_reference_encoder(WORDS)
    for piece in pieces.itertuples():
        ids = np.array([*encode(piece.text), 0], "<u4")[
            piece.start : piece.start + 2048
        ]
        assert (piece.length, piece.ids_crc32) == (len(ids), zlib.crc32(ids))
    pieces = pieces.sort_values("offset")
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets.equals(pieces.offset + pieces.length) and end_offsets.max() == 2048
    )
    assert pieces.sequence_id.nunique() <= math.ceil(pieces.length.sum() / 2048) + 1


def test_token_counts_match_reference_tokenizer(with_documents):
    result = with_documents(queries.document_token_counts)
    encode = load_reference_encoder(BYTES)
    assert result.n_tokens.tolist() == [len(encode(text)) for text in result.text]
    assert result.n_bytes.tolist() == [len(text.encode()) for text in result.text]
    assert result.over_limit.equals(result.n_tokens > 1024)


def test_personal_data_spans_cover_pattern_matches_with_few_extras(with_documents):
    result = with_documents(queries.personal_data_spans)
    for row in result.itertuples():
        spans = reference_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        counts = Counter(
            email=row.n_email, ip=row.n_ip, card=row.n_card, phone=row.n_phone
        )
        assert counts == Counter(kind for kind, *_ in spans)
    assert result.has_personal_data.any() and result.n_learned.mean() < 0.005


def test_each_pipeline_stage_takes_effect(spark, sample_dir, table):
    documents = queries.read_corpus_table(spark, sample_dir, "documents")
    # Two synthetic rows that match none of the corpus languages.
    junk_rows = [
        (-1, "zqx jjkw vvzq " * 30, None, "made up", 420),
        (-2, None, "en", None, None),
    ]
    docs = documents.union(spark.createDataFrame(junk_rows, documents.schema))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents.dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        stage_outputs.append(docs.toArrow().to_pandas())
    language_filtered, doc_deduped, passage_deduped, decontaminated, pieces = (
        stage_outputs
    )

    assert (
        language_filtered.doc_id.min() >= 0
        and len(language_filtered) > 0.99 * documents.count()
    )
    assert not language_filtered.text.is_unique and doc_deduped.text.is_unique
    for stage, has_repeats in (doc_deduped, True), (passage_deduped, False):
        passages = [ngram for text in stage.text for ngram in ngram_hashes(text, 50)]
        assert (len(set(passages)) < len(passages)) == has_repeats
    assert passage_deduped.n_chars.tolist() == passage_deduped.text.str.len().tolist()
    for stage, has_leaks in (passage_deduped, True), (decontaminated, False):
        leaks = [
            item in text for item in table("benchmark").text for text in stage.text
        ]
        assert any(leaks) == has_leaks
    assert (
        set(pieces.doc_id) == set(decontaminated.doc_id)
        and len(decontaminated) > 0.7 * documents.count()
    )


def test_each_pipeline_stage_handles_edge_case_rows(spark, sample_dir, table):
    long_text = " ".join(f"w{n}" for n in range(60_000))
    leaked_text = table("benchmark").text[0]
    records = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, "twice")] * 2,
        (4, long_text),
        (5, long_text),
    ]
    unlabelled = [
        (*record, None, "made up", -1) for record in [*records, (6, leaked_text)]
    ]
    docs = create_test_df(
        spark,
        unlabelled,
        f"{DOCUMENTS_SCHEMA}, lang string, source string, n_chars long",
    )
    _, stages = zip(*corpus_pipeline.STAGES)
    with ThreadPoolExecutor(5) as pool:
        *filtered, pieces = pool.map(
            lambda stage: materialize(stage(spark, docs, sample_dir)), stages
        )

    assert all(result.dtypes == docs.dtypes for result in filtered)
    assert [
        [doc_id for (doc_id,) in rows(result, "doc_id")] for result in filtered
    ] == [
        [None, 1, 2, 3, 3, 4, 5, 6],
        [None, 1, 2, 3, 4, 6],
        [None, 3, 4, 6],
        [None, 1, 2, 3, 3, 4, 5],
    ]
    assert filtered[2].where("n_chars != length(text)").isEmpty()
    assert rows(pieces.where("doc_id < 3"), "doc_id", "length") == [(1, 1), (2, 1)]
    assert rows(pieces.where("piece = 0"), "doc_id") == rows(docs, "doc_id")
