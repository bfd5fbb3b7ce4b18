"""The word-pair model: plain scores against a simple count, filter levels against true counts, gain on held-out texts."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from agrilens.llm import language_model as lm


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), ""]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    phrases = [" ".join(rng.choices([f"Wort{i}" for i in range(400)], k=4)) for _ in range(60)]
    made = ["  ".join(rng.choices(phrases, k=rng.randint(1, 40))) for _ in range(200)]
    return [None, "", "\t \n", "É\xa0é one", "w" * 500, "so " * 4000, *made]


def plain_scores(texts, learn):
    counts = collections.Counter(w for t, own in zip(texts, learn) if own for w in tokens(t))
    total = counts.total() + 0.5 * (len(counts) + 1)
    return counts.total(), {i: (len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)),
                                sum(math.log10((counts[w] + 0.5) / total) for w in tokens(t))) for i, t in enumerate(texts)}


@pytest.mark.parametrize("common,part_bytes", [(1 << 18, 1 << 27), (8, 1000)])
def test_scores(spark, texts, monkeypatch, common, part_bytes):
    """Once with all words known to every task, once with few, and the filter in parts."""
    monkeypatch.setattr(lm, "COMMON_WORDS", common)
    monkeypatch.setattr(lm, "SEGMENT", 1 << 27 - 14 * (common == 8))
    monkeypatch.setattr(lm, "HELD", 3000)
    frame = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, word string, levels int")
    learn = [i % 5 != 1 for i in range(len(texts))]
    got = {r.doc_id: r for r in lm.score_texts(frame, F.col("doc_id") % 5 != 1, part_bytes).collect()}
    learned, plain = plain_scores(texts, learn)
    assert got.keys() == plain.keys()
    for i, (n, known, base) in plain.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (n, known, learned)
        assert got[i].base_score == pytest.approx(base, rel=1e-9)
    held = [i for i, own in enumerate(learn) if not own]
    assert sum(got[i].score for i in held) > 0.8 * sum(plain[i][2] for i in held)  # phrases make pairs foreseeable


def test_levels_tell_counts():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 63, 40_000, dtype=np.uint64) * np.uint64(2)
    counts = np.minimum(rng.zipf(1.5, len(keys)), 10**6)
    table = pa.table({"segment": [0], "keys": pa.array([keys.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary())})
    built = lm.segment_filter(table)
    held = np.frombuffer(built["filter"][0].as_py(), np.uint64)
    part = lm.FilterPart(0, 0, np.array([0, len(held)]), held)
    true = np.searchsorted(lm.BOUNDS, counts, side="right")
    found = part.levels(keys)
    assert (found >= true).all() and (found == true).mean() > 0.98
    unseen = rng.integers(0, 1 << 63, 100_000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    assert (part.levels(unseen) > 0).mean() < 0.01


def test_nothing_learned_or_no_documents(spark):
    some = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert [(r.n_known, r.base_score, r.score) for r in lm.score_texts(some, F.lit(False)).collect()] == [(0, 0, 0)] * 3
    assert lm.score_texts(some.limit(0), F.lit(True)).count() == 0


def test_small_pieces_store_no_text_again(spark, texts, monkeypatch):
    """However many pieces ask the filter, the texts are written once, and the scores are the same."""
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    with_text, store = [], lm.stored

    def noted(df, name):
        with_text.extend([name] if "text" in df.columns else [])
        return store(df, name)

    monkeypatch.setattr(lm, "stored", noted)
    monkeypatch.setattr(lm, "SEGMENT", 1 << 13)
    whole, cut = ({r.doc_id: r.score for r in lm.score_texts(frame, F.col("doc_id") % 5 != 1, size).collect()} for size in (1 << 27, 1000))
    assert with_text == ["texts", "texts"]
    assert cut == pytest.approx(whole, rel=1e-12)
