"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept and returns a table
with the columns of ``documents``; the last returns the packed pieces.
``run`` writes every stage to the shared folder and reads it again, so a
lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilens.llm import jobs, near_texts, packing, personal, quality, repeats
from agrilens.llm.common import stored
from agrilens.session import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects. It learns from the labelled documents."""
    ranker = quality.fit_ranker(docs, read_table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, ranker).where("score >= 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Rows with the same id and text count as one. Documents without an id get
    a number from their text, above all usual ids.
    """
    number = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    numbered = docs.withColumn("number", F.coalesce(F.col("doc_id").cast("long"), number))
    groups = (near_texts.near_texts(numbered.select(F.col("number").alias("doc_id"), "text"))
              .where("doc_id = class_id").select(F.col("doc_id").alias("number")).distinct())
    kept = numbered.join(groups, "number", "left_semi").dropDuplicates(["number", "text"])
    return kept.select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the passages of more than 50 words that occur twice."""

    @F.pandas_udf("string")
    def decoded(kept):
        return kept.map(lambda b: b.decode("utf-8"))

    text = F.when(F.col("n_removed") > 0, decoded("kept")).otherwise(F.col("text"))
    return with_text(repeats.remove_passages(docs, words=51), text).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind in brackets in place of every e-mail or IP address, card or phone number."""
    found = personal.find_personal_data(docs, personal.fit_tagger(docs))
    return with_text(personal.mask_personal_data(found), F.col("text")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens, ids included."""
    return packing.pack_documents(docs, jobs.tokenizer_file(packing.TOKENIZER_FILE), keep_ids=True)


def with_text(docs: DataFrame, text) -> DataFrame:
    """Replace the text and the number of its characters."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeats),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
