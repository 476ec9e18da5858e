"""Predefined corpus queries: functions of ``(spark, data_dir)`` that use the production settings.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``, each
as ``<name>.parquet``. Tokenizer files are loaded from ``$TOKENIZER_DIR``. Queries that need a cache
or an archive write it to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import warc
from earshot.llm.archive import PAGE_ID_FIELD, REFERS_TO_PAGE_FIELD, CrawlArchive
from earshot.llm.decontamination import find_benchmark_matches
from earshot.llm.embeddings import CellSearchConfig, near_duplicate_vectors
from earshot.llm.frames import store
from earshot.llm.jaccard import JaccardJoin, near_duplicate_groups
from earshot.llm.language import fit_language_models
from earshot.llm.packing import tokenize_and_split, pack_pieces
from earshot.llm.passages import build_passage_report, repeated_passages
from earshot.llm.personal_data import PII_KINDS, fit_tagger, detect_personal_data
from earshot.llm.pitman_yor import fit_pitman_yor, score_documents
from earshot.llm.token_counts import count_tokens
from earshot.llm.tokenizer import TokenizerFile
from earshot.llm.toxicity import fit_toxicity, join_toxicity_labels
from earshot.runtime import new_folder

SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(doc_id) % n_folds`` equals ``fold``. Null ids belong to no fold."""
    return F.expr(f"crc32(CAST(doc_id AS string)) % {n_folds} <=> {fold}")


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of 4-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(
        documents, JaccardJoin(shingle_words=4, threshold=0.85)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Pitman-Yor model trained on six sevenths of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = fit_pitman_yor(documents.where(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.parameters.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def passage_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's passages of 50+ words that repeat earlier text, allowing edits."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return build_passage_report(documents, repeated_passages(documents))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and list the matching items."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_benchmark_matches(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "contaminated",
        "size(matches) AS n_items",
        "coalesce(get(matches, 0).similarity, 0) AS similarity",
        "matches",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on four fifths of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    model = fit_toxicity(join_toxicity_labels(documents, labels))
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return store(scored).withColumn("predicted", F.expr("int(score >= 0.5)"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language, training on two thirds of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = fit_language_models(documents.where(~held_out)).with_guesses(
        documents
    )
    return store(
        predictions.select("doc_id", held_out.alias("held_out"), "guess")
    ).selectExpr(
        "doc_id",
        "held_out",
        "guess.lang AS lang_pred",
        "guess.score",
        "guess.cross_entropy",
        "guess.rejected",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings at a cosine similarity threshold of 0.95."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return near_duplicate_vectors(embeddings, CellSearchConfig(threshold=0.95))


def build_token_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize the documents and split the token ids into pieces that fit in a sequence."""
    return tokenize_and_split(
        documents, TokenizerFile.load("word_bpe_49k.json"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions and checksums."""
    pieces = build_token_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenizer = TokenizerFile.load("byte_bpe_50k.json")
    return count_tokens(
        documents, tokenizer, new_folder(spark, "token-counts")
    ).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then read the records back and return their metadata."""
    archive = CrawlArchive(spark, new_folder(spark, "archive"))
    archive.write_pages(read_corpus_table(spark, data_dir, "pages"))
    records = archive.read().withColumn("header", warc.extract_header(F.col("record")))
    return records.select(
        warc.get_header_field(F.col("header"), PAGE_ID_FIELD)
        .cast("long")
        .alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.base32_digest(F.sha1("payload")).alias("payload_digest"),
        warc.get_header_field(F.col("header"), "WARC-Type").alias("record_type"),
        warc.get_header_field(F.col("header"), REFERS_TO_PAGE_FIELD)
        .cast("long")
        .alias("refers_to"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using patterns and a tagger trained on the pattern matches.

    The per-kind counts and ``base_sha256`` cover only pattern matches; ``spans`` lists all matches.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    tagger = fit_tagger(
        documents.select("text", detect_personal_data("text").alias("spans"))
    )
    detections = store(
        documents.select("doc_id", detect_personal_data("text", tagger).alias("spans"))
    )

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return detections.withColumn(
        "base", F.expr("filter(spans, s -> NOT s.learned)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        "bigint(size(spans) - size(base)) AS n_learned",
        "size(spans) > 0 AS has_personal_data",
    )
