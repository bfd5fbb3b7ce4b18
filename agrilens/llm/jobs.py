"""The operators applied to the stored tables: one ``(spark, data_dir)`` function per query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilens.llm import (language_model, near_texts, near_vectors, nearest, packing, personal, pieces, quality, repeats,
                          resampling, sharding, url_rules)
from agrilens.session import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"),
                                  tokenizer_file(packing.TOKENIZER_FILE))


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a shard of at most 64 MiB of text."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), byte_limit=64 << 20)


def near_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles are at least 0.8 alike."""
    return near_texts.near_texts(read_table(spark, data_dir, "documents"))


def near_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicate embeddings."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def score_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document; a third of the ids is held out from learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    ranker = quality.fit_ranker(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(documents.select("doc_id", "text"), ranker).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def judge_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def encode_pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a SentencePiece vocabulary and decode it again."""
    return pieces.encode_pieces(read_table(spark, data_dir, "documents"), tokenizer_file(pieces.MODEL_FILE))


def remove_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the passages of 400 bytes that occur twice."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the plain spans, and all spans as text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal.find_personal_data(documents, personal.fit_tagger(documents))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count_of(kind) for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("plain"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def resample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark texts first."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def score_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = language_model.score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
