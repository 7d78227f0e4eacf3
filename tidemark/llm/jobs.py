"""Corpus jobs over a folder that holds each table as ``<name>.parquet``.

Classifiers learn from four fifths of the documents, chosen by a checksum of
their id; the remaining fifth is marked as held out, so that a result can be
scored on documents the classifier never saw.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_pairs import encode_texts
from tidemark.llm.jaccard_join import jaccard_components
from tidemark.llm.language_id import identify_languages, learn_languages
from tidemark.llm.language_model import backoff_scores
from tidemark.llm.mixing import mix_sources
from tidemark.llm.nearest_vectors import nearest_vectors
from tidemark.llm.packing import pack_documents
from tidemark.llm.repeated_text import remove_repeated_text
from tidemark.llm.toxicity import learn_examples, score_toxicity
from tidemark.llm.vector_groups import similar_vectors
from tidemark.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def _held_out() -> Column:
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    return pack_documents(read_table(spark, base_dir, "documents"), _tokenizer(), with_ids=False)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text that they spell."""
    return encode_texts(read_table(spark, base_dir, "documents"), _tokenizer(), ("ids_sha256", "decoded_sha256"))


def corpus_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document, by stupid backoff."""
    return backoff_scores(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mix_sources(read_table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document by its nearest labelled examples."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    index = learn_examples(docs, read_table(spark, base_dir, "labels").where(~_held_out()))
    return score_toxicity(docs, index).select("doc_id", _held_out().alias("held_out"), "score", "predicted", "evidence")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector by inner product."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document and of its passages."""
    docs = read_table(spark, base_dir, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "spans")


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of nearly equal vectors of one label."""
    return similar_vectors(read_table(spark, base_dir, "embeddings"))


def repeated_text_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere in 200-byte strings, and a digest of the rest."""
    return remove_repeated_text(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's shingle count and its group of near copies."""
    return jaccard_components(read_table(spark, base_dir, "documents"))
