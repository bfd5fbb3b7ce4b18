"""Draw the documents that look most like a target collection.

Importance resampling on hashed n-grams: every n-gram of a text falls into
one of a fixed number of buckets, and a bucket's gain is the logarithm of
how much commoner it is in the target than in the corpus. A document's
weight is the sum of the gains of its n-grams. With a draw of Gumbel noise
added, the highest scores are a sample without replacement in which the
chance of a document follows its weight.

Inside a task the n-grams of a batch are interned in an open-addressed
table (see ``interning``), so each different n-gram is put into a bucket
once; its occurrences only look up their slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrilens.llm.common import stored
from agrilens.llm.interning import Words, byte_classes, intern, runs_of, words_of

#: Words are runs of digits, letters and characters outside ASCII.
CLASSES = byte_classes(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def feature_buckets(words: Words, width: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``width`` words: a slot per run, each slot's bucket and count, and every text's first run."""
    start, end, first = runs_of(words, width)
    slots, examples, _ = intern(words.data, start, end)
    data = words.data.tobytes()
    bucket = np.fromiter((zlib.crc32(data[a:b]) % buckets for a, b in zip(start[examples].tolist(), end[examples].tolist())),
                         np.int64, len(examples))
    return slots, bucket, np.bincount(slots, minlength=len(examples)), first


def bucket_counts(texts: DataFrame, width: int, buckets: int) -> np.ndarray:
    """How many n-grams of one to ``width`` words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for words in words_of(batch.column(0), CLASSES):
                for k in range(1, width + 1):
                    _, bucket, many, _ = feature_buckets(words, k, buckets)
                    np.add.at(total, bucket, many)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of target share over corpus share, one added to every bucket, rounded down."""
    corpus, target = corpus.astype(float), target.astype(float)
    n = len(corpus)
    return np.floor(1000 * np.log((target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n)))).astype(np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, width: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words in words_of(batch.column("text"), CLASSES):
                features = weight = np.zeros(len(words.first) - 1, np.int64)
                for k in range(1, width + 1):
                    slots, bucket, _, first = feature_buckets(words, k, len(gains))
                    upto = np.concatenate([[0], np.cumsum(gains[bucket][slots])])
                    weight = weight + upto[first[1:]] - upto[first[:-1]]
                    features = features + np.diff(first)
                rows.append((np.diff(words.first), features, weight))
            if rows:
                columns = [pa.array(np.concatenate(c)) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(
        weights, f"doc_id {id_type}, n_words bigint, n_features bigint, weight bigint")


def noise(seed: int):
    """A thousand times Gumbel noise, rounded down; it depends on the seed and the document's id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def with_places(rows: DataFrame, *order) -> DataFrame:
    """Add ``place``, from 1 in the given order, without sorting the rows in one task."""
    low = 33  # bits that monotonically_increasing_id() counts rows of a task in
    ordered = stored(rows.orderBy(*order).withColumn("nth", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("nth", low)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = ordered.groupBy(task.alias("task")).count()  # one row per task
    tasks = tasks.select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    place = F.col("earlier") + F.col("nth").bitwiseAND((1 << low) - 1) + 1
    return (ordered.withColumn("task", task).join(F.broadcast(tasks), "task")
            .withColumn("place", place).drop("task", "earlier", "nth"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, width: int = 1, buckets: int = 10_000,
             min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, by likeness to the ``target`` texts.

    One row per document: ``doc_id``, ``n_words``, ``n_features`` (n-grams,
    repeats counted), ``weight``, ``score`` and ``rank``: 1 for the best
    score among the drawn, ties to the smaller id, null for the others.

    A null or empty text has no words, weight 0 and is never drawn. Repeated
    rows are drawn each on their own; documents with a null id share one
    draw of noise. An empty target gives all n-grams their smoothed gain; an
    empty table gives no rows. Long texts are read whole. Other columns are
    ignored, whatever their names.
    """
    gains = bucket_gains(bucket_counts(documents, width, buckets), bucket_counts(target, width, buckets))
    scored = stored(weigh(documents, gains, width).withColumn("score", F.col("weight") + noise(seed)), "weights")
    able = F.col("n_words") >= min_words
    placed = with_places(scored, able.desc(), F.col("score").desc(), F.col("doc_id"))
    drawn = placed.where(able).agg(F.floor(F.count("*") * percent / 100).alias("drawn")).first()[0]
    rank = F.when(able & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))
