"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that takes the full output of the previous
stage. All but the last return the document schema and pass any extra columns through unchanged.

No stage truncates long texts, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.decontamination import drop_contaminated
from earshot.llm.frames import set_small_batch_defaults, stores_result
from earshot.llm.jaccard import JaccardJoin, drop_near_duplicates
from earshot.llm.language import drop_rejected, fit_language_models
from earshot.llm.packing import pack_pieces
from earshot.llm.passages import drop_repeated_passages
from earshot.llm.queries import SEQUENCE_TOKENS, read_corpus_table, build_token_pieces


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model for each labelled language and drop documents that match none of them.

    Null and empty texts are dropped. Duplicate rows get the same result, and ties between
    languages have no effect. If no row has a ``lang``, no model is fitted and all rows are kept.
    """
    set_small_batch_defaults(spark)
    return drop_rejected(docs, fit_language_models(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 over 5-word shingles.

    The lowest id in each cluster is kept. Null and empty texts never match and are kept, as are
    rows with a null id. For duplicate ids, one row with the maximum text value is kept.
    """
    return drop_near_duplicates(docs, JaccardJoin(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 or more words and drop documents that end up blank.

    A passage is kept in the document with the lowest id, and ``n_chars`` is recomputed. Null and
    empty texts are dropped, and no passages are removed from rows with a null id. For duplicate
    ids, one row with the maximum text value is kept.
    """
    set_small_batch_defaults(spark)
    deduped = drop_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return deduped.where(F.col("text").rlike(r"[^ \t-\r]"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a copy of an item from the ``benchmark`` table.

    The filter depends only on the text, so duplicate rows are kept or dropped together, regardless
    of which item matches best. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece with its ids and position.

    A null or empty text yields only the end-of-text token, and duplicate rows are packed
    separately. Pieces of equal length are placed in id order. Extra columns are dropped.
    """
    return pack_pieces(build_token_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    Once a stage's result is written, its input and intermediate data are released.
    """

    @stores_result
    def apply_stages(docs: DataFrame, stages: list) -> DataFrame:
        *upstream, (_, stage) = stages
        return stage(spark, apply_stages(docs, upstream) if upstream else docs, sf_dir)

    return apply_stages(read_corpus_table(spark, sf_dir, "documents"), STAGES)
