"""Document quality by pairwise ranking (Bradley-Terry).

A labelled good document is preferred to a labelled bad one. The chance
that a preference holds is the logistic function of the difference of two
scores, and a score is a weighted sum of text features; the weights
minimise the logistic loss over preference pairs in which every labelled
document takes part. Documents are then cut at a quantile of the scores: the
share of bad documents among the labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.llm.common import stored, text_slices, texts_of
from agrilens.llm.resampling import with_places
from agrilens.llm.shingles import shingle_sets, word_hashes

KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": bytes([*b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)]),
    "digit": b"0123456789",
    "space": b" \t",
    "line": b"\n\r",
    "stop": b".,;:?",
    "shout": b"!",
    "mark": b"#$%&*@^~|<>{}[]\\/=+_",
}


def features(texts: list[str]) -> np.ndarray:
    """One row of numbers per text: shares of character kinds, word length, repetition and length."""
    return np.vstack([_features(texts[part]) for part in text_slices(texts)])


def _features(texts: list[str]) -> np.ndarray:
    data = [t.encode("utf-8", "replace") for t in texts]
    joined = np.frombuffer(b"".join(data), np.uint8)
    ends = np.cumsum([len(d) for d in data])
    starts = ends - [len(d) for d in data]
    size = np.maximum(1, ends - starts)
    kinds = np.zeros(256, np.uint8)
    for i, members in enumerate(KINDS.values(), 1):
        kinds[[*members]] = i
    kind = kinds[joined]
    share = np.empty((len(texts), len(KINDS)))
    for i in range(len(KINDS)):
        total = np.concatenate([[0], np.cumsum(kind == i + 1, dtype=np.int64)])
        share[:, i] = (total[ends] - total[starts]) / size
    words = np.diff(word_hashes(texts)[1])
    runs = np.maximum(1, words - 2)
    fresh = np.array([len(s) for s in shingle_sets(texts, 3)]) / runs
    letters = share[:, 0] + share[:, 1]
    return np.column_stack([
        np.sqrt(share), share[:, 0] / np.maximum(letters, 1e-3), np.minimum(fresh, 1),
        np.minimum(size / np.maximum(1, words), 30) / 10, np.log1p(words) / 5])


@dataclass
class Ranker:
    """Feature weights and the score at which documents are cut."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, texts: list[str]) -> np.ndarray:
        """From 0 to 1; 0.5 at the cut."""
        rows = np.clip((features(texts) - self.mean) / self.spread, -8, 8)
        return 1 / (1 + np.exp(np.clip(self.cut - rows @ self.weights, -40, 40)))


def measured(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of all labelled documents, with ``good``.

    They are taken before the labels are joined, so that no text is shuffled.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = features(texts_of(batch))
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))], ["doc_id", "features"])

    known = labels.select("doc_id", (F.col("quality") == 1).alias("good")).dropna()
    return documents.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {id_type}, features array<double>").join(known, "doc_id").select("good", "features")


def preferences(rows: DataFrame, good: int, bad: int, least: int) -> DataFrame:
    """Pairs of a good and a bad document (``ahead``, ``behind``), at least ``least`` of them or all there are.

    Every document is in about as many pairs as the others of its label.
    """
    x, few = F.col("x"), min(good, bad)
    sides = {side: with_places(rows.where(F.col("good") == side).select("x"), F.xxhash64("x"), "x") for side in (True, False)}
    many = sides[good >= bad].select(x.alias("a"), F.explode(F.sequence(F.lit(1), F.lit(min(few, -(-least // max(good, bad)))))).alias("turn"),
                                     ((F.col("place") + F.col("turn")) % few + 1).alias("place"))
    pairs = many.join(sides[good < bad].select(x.alias("b"), "place"), "place")
    return pairs.select("turn", *(F.col(c).alias(n) for c, n in zip("ab" if good >= bad else "ba", ("ahead", "behind"))))


def fit_ranker(documents: DataFrame, labels: DataFrame, least_pairs: int = 100_000, penalty: float = 1e-3) -> Ranker:
    """Learn from all labelled documents.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null are ignored.
    """
    rows = stored(measured(documents, labels), "labelled")
    size = features([""]).shape[1]
    value = [F.col("features")[i] for i in range(size)]
    good, bad, *moments = rows.agg(F.count_if("good"), F.count_if(~F.col("good")), *map(F.avg, value), *map(F.stddev_pop, value)).first()
    if not good or not bad:
        return Ranker(np.zeros(size), np.ones(size), np.zeros(size), 0.0 if bad else -1.0)
    mean, spread = np.array(moments[:size]), np.array(moments[size:]) + 1e-6
    standard = [F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (v - float(m)) / float(d))) for v, m, d in zip(value, mean, spread)]
    rows = rows.select("good", F.array(*standard).alias("x"))
    # A preference reads the same both ways round, so that the model meets both answers.
    answer = F.pmod(F.xxhash64("ahead", "behind"), F.lit(2)).cast("double")
    gain = F.zip_with("ahead", "behind", lambda a, b: (a - b) * (F.col("answer") * 2 - 1))
    pairs = preferences(rows, good, bad, least_pairs).withColumn("answer", answer).select("answer", gain.alias("gain"))
    pairs = stored(pairs, "preferences").withColumn("gain", array_to_vector("gain"))
    model = LogisticRegression(featuresCol="gain", labelCol="answer", fitIntercept=False, standardization=False, regParam=penalty).fit(pairs)
    weights = model.coefficients.toArray()
    raw = rows.select(sum(F.col("x")[i] * float(w) for i, w in enumerate(weights)).alias("raw"))
    cut = with_places(raw, "raw").where(F.col("place").between(bad, bad + 1)).agg(F.avg("raw")).first()[0]
    return Ranker(mean, spread, weights, cut)


def score_quality(documents: DataFrame, ranker: Ranker) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to ``documents``.

    Only the text is read: a null text scores like an empty one, repeated
    rows score alike, all other columns are kept as they are, and an
    existing ``score`` is replaced.
    """
    documents = documents.drop("score")

    @F.pandas_udf("double")
    def score(text):
        import pandas as pd

        return pd.Series(ranker.score([t or "" for t in text]) if len(text) else np.zeros(0))

    return documents.withColumn("score", score("text"))
