"""Interned n-grams and importance resampling against plain versions, on texts made up for the test."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from agrilens.llm import resampling
from agrilens.llm.interning import byte_classes, intern, runs_of, words_of, xxhashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdé9 Z-.東") for _ in range(rng.randint(1, 12))) for _ in range(300)]
    made = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 90))) for _ in range(60)]
    return [None, "", " .,", "x" * 40_000, "Wörd " * 3000, "same text " * 15, "same text " * 15, *made]


def test_hashes_equal_xxhash():
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    start = np.arange(200)
    end = start + np.arange(200) % 70
    assert xxhashes(data, start, end).tolist() == [xxhash.xxh64_intdigest(data[a:b].tobytes()) for a, b in zip(start, end)]


def test_equal_ranges_share_a_number(texts, monkeypatch):
    from agrilens.llm import interning

    plain = interning.xxhashes
    for weak in (False, True):  # with weak hashes, only the bytes tell n-grams apart
        if weak:
            monkeypatch.setattr(interning, "xxhashes", lambda *a: plain(*a) & np.uint64(7))
        for words in words_of(pa.array(texts[5:25]), byte_classes(b",.-")):
            start, end, _ = runs_of(words, 2)
            number, examples, _ = intern(words.data, start, end)
            grams = [words.data[a:b].tobytes() for a, b in zip(start, end)]
            assert [grams[e] for e in examples[number]] == grams and len(examples) == len(set(grams))


def plain_resample(documents, target, width, buckets, min_words, percent):
    def features(text):
        words = WORD.findall(lowered(text))
        grams = [" ".join(words[i:i + k]) for k in range(1, width + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(g.encode()) % buckets for g in grams]

    corpus = collections.Counter(b for _, t in documents for b in features(t)[1])
    wanted = collections.Counter(b for t in target for b in features(t)[1])
    s, t = corpus.total(), wanted.total()
    rows = []
    for doc_id, text in documents:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
                     for b in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    able = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for i, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = i
    return sorted(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("width,buckets", [(1, 10_000), (3, 50)])
def test_drawn_documents_equal_the_plain_version(spark, texts, width, buckets):
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, rank string, n int")
    wanted = texts[10:14]
    target = spark.createDataFrame([(t, 5) for t in wanted], "text string, bucket int")
    got = resampling.resample(documents, target, percent=30, width=width, buckets=buckets)
    rows = sorted(tuple(r) for r in got.select("doc_id", "n_features", "weight", "score", "rank").collect())
    assert rows == plain_resample(list(enumerate(texts)), wanted, width, buckets, 20, 30)


def test_no_documents_or_no_target(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(None, "a b " * 20), (None, "a b " * 20), (3, "a")], "doc_id long, text string")
    assert resampling.resample(none, some).count() == 0
    assert sorted(r["rank"] or 0 for r in resampling.resample(some, none, percent=50).collect()) == [0, 0, 1]
