"""Score texts with a word-pair language model kept in a log-frequency Bloom filter.

The filter holds, for every word and every pair of neighbours of the
learned texts, how often it occurs, on a logarithmic scale: a word of level
5 is put in five times, with the numbers 1 to 5. A count is read by asking
for 1, 2, ... until the answer is no. The counts are smoothed after Witten
and Bell: a pair's share of its first word's occurrences is mixed with the
second word's own share.

Twelve bits an entry let about one unseen pair in 200 pass for a seen one,
at every size of the corpus, since the filter grows with it. It lies in
segments, which no task holds together: pieces of the corpus send each
segment those of their words and pairs that belong there, once, and get the
levels back. So what is moved and held grows with the texts alone.

The plain word score beside it is exact. Tasks know the counts of the
commonest words, whose number is bounded; the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilens.llm.common import stored
from agrilens.llm.interning import byte_classes, intern, words_of
from agrilens.llm.shingles import mixed

CLASSES = byte_classes(b"\t\n\v\f\r")
END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text, and so for what precedes the next
COMMON_WORDS, COMMON_BYTES = 1 << 18, 64  # words whose counts every task knows, and bytes of the longest
SEGMENT = 1 << 20  # entries of a filter segment, about
HELD = 1 << 21  # entries that a segment looks up at once
PART_BYTES = 2 << 20  # of the texts that ask the filter together

#: Counts at which levels 1, 2, ... begin: 1, 2, 3, 4, 6, 8, 12, ... (powers of 1.5, rounded up).
BOUNDS = np.unique(np.ceil(1.5 ** np.arange(100))).astype(np.int64)
#: The count that a level stands for; 0 for level 0.
VALUES = np.concatenate([[0], np.sqrt(BOUNDS[:-1] * (BOUNDS[1:] - 1.0))])


# Counts ------------------------------------------------------------------------

def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word occurs in all texts (``n``) and in the learned ones (``learned``); the end is the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn, at = np.asarray(batch.column("learn").to_pylist(), bool), 0
            for t in tokens_of(batch.column("text")):
                own = np.repeat(learn[at:at + len(t.first) - 1], np.diff(t.first))
                at += len(t.first) - 1
                counts = [np.bincount(n, minlength=len(t.words)) for n in (t.numbers, t.numbers[own])]
                yield pa.RecordBatch.from_arrays([pa.array(t.words, pa.binary()), *map(pa.array, counts)], ["word", "n", "learned"])

    return (documents.select("text", "learn").mapInArrow(count, "word binary, n bigint, learned bigint")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned")))


def common_words(counts: DataFrame) -> tuple[dict[bytes, int], Column]:
    """Counts of at most COMMON_WORDS of the commonest words, and the condition that they meet."""
    level = F.floor(F.log2("n")).cast("int")
    short = F.octet_length("word") <= COMMON_BYTES
    sizes = {r["level"]: r["count"] for r in counts.where(short).groupBy(level.alias("level")).count().collect()}
    least, held = 64, 0
    while least and held + sizes.get(least - 1, 0) <= COMMON_WORDS:
        least -= 1
        held += sizes.get(least, 0)
    chosen = short & (level >= least)
    table = counts.where(chosen).select("word", "learned").toArrow()
    return dict(zip(table["word"].to_pylist(), table["learned"].to_pylist())), chosen


# The filter --------------------------------------------------------------------

@dataclass
class Tokens:
    """Words and ends of some texts: the number of each, the words with their hashes, and each text's first token.

    Number 0 is the end.
    """

    numbers: np.ndarray
    words: list[bytes]
    hashes: np.ndarray
    first: np.ndarray


def tokens_of(column: pa.Array, limit: int = PART_BYTES) -> Iterator[Tokens]:
    for words in words_of(column, CLASSES, limit):
        number, examples, hashes = intern(words.data, words.start, words.end)
        data = words.data.tobytes()
        spelled = [data[a:b] for a, b in zip(words.start[examples].tolist(), words.end[examples].tolist())]
        yield Tokens(np.insert(number + 1, words.first[1:], 0), [b"", *spelled], np.concatenate([[END], hashes]),
                     words.first + np.arange(len(words.first)))


def word_keys(hashes: np.ndarray) -> np.ndarray:
    return mixed(hashes) & ~np.uint64(1)


def pair_keys(hashes: np.ndarray) -> np.ndarray:
    """Keys of each word with the one before it; the first follows an end."""
    before = np.concatenate([[END], hashes[:-1]])
    return mixed(mixed(before) + hashes) | np.uint64(1)


def added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key, count = key[order], count[order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    return key[starts], np.add.reduceat(count, starts) if len(starts) else count


def packed(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second bytes and so on, which compress well where numbers are small."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def piece_keys(tokens: Tokens) -> np.ndarray:
    """The keys of the different words, then those of every token's pair with the word before it."""
    return np.concatenate([word_keys(tokens.hashes), pair_keys(tokens.hashes[tokens.numbers])])


def key_counts(documents: DataFrame, bits: int, part_bytes: int) -> DataFrame:
    """The keys of every piece of the corpus, with their counts in its learned texts, one row per filter segment.

    The first ``bits`` bits of a key name its segment. A piece is a run of
    ``row`` numbers without gaps, named by the first; ``keys`` has the
    distance of each key from the one before.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, learn = np.asarray(batch.column("row")), np.asarray(batch.column("learn").to_pylist(), bool)
            gaps = [0, *(np.flatnonzero(np.diff(row) != 1) + 1).tolist(), len(row)]
            for at, end in zip(gaps[:-1], gaps[1:]):
                for t in tokens_of(batch.column("text")[at:end], part_bytes):
                    texts = len(t.first) - 1
                    own = np.repeat(learn[at:at + texts], np.diff(t.first))
                    learned = np.concatenate([np.bincount(t.numbers[own], minlength=len(t.words)), own])
                    distinct, counts = added_up([piece_keys(t)], [learned.astype(np.uint32)])
                    segment = (distinct >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
                    cuts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1], [True]]))
                    spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(spans), row[at])), pa.array(segment[cuts[:-1]]),
                         pa.array([packed(np.diff(distinct[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                         pa.array([packed(counts[a:b].astype(np.uint32)) for a, b in spans], pa.binary())], ["piece", "segment", "keys", "counts"])
                    at += texts

    return documents.select("row", "text", "learn").mapInArrow(count, "piece bigint, segment bigint, keys binary, counts binary")


def probes(keys: np.ndarray, level: int, size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Two places of a segment of ``size`` numbers, with three bits each, for an entry of that level."""
    h = keys + np.uint64(level * int(END) % (1 << 64))
    for _ in range(2):
        h = mixed(h)
        bits = np.zeros(len(h), np.uint64)
        for k in (0, 6, 12):
            bits |= np.uint64(1) << (h >> np.uint64(k) & np.uint64(63))
        yield ((h >> np.uint64(32)) * size) >> np.uint64(32), bits


def segment_filter(runs: pa.Table) -> pa.Table:
    """The filter of one segment, its number of pairs, and how many words it has of each level."""
    keys, counts = added_up([np.frombuffer(b, np.uint64) for b in runs["keys"].to_pylist()],
                            [np.frombuffer(b, np.int64) for b in runs["counts"].to_pylist()])
    levels = np.searchsorted(BOUNDS, counts, side="right")
    held = np.zeros(int(levels.sum()) * 12 // 64 + 1, np.uint64)
    for level in range(1, int(levels.max()) + 1):
        for place, bits in probes(keys[levels >= level], level, np.uint64(len(held))):
            np.bitwise_or.at(held, place, bits)
    pair = (keys & np.uint64(1)).astype(bool)
    words = np.bincount(levels[~pair], minlength=len(VALUES))
    return pa.table({"segment": runs["segment"][:1], "size": [len(held)], "pairs": [int(pair.sum())], "words": [words.tolist()],
                     "filter": pa.array([held.tobytes()], pa.binary())})


@dataclass
class FilterPart:
    """Some segments of the filter, in a row, from segment ``first`` on."""

    bits: int
    first: int
    starts: np.ndarray
    held: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of every key, 0 for those that are not here."""
        segment = (keys >> np.uint64(63 - self.bits) >> np.uint64(1)).astype(np.int64) - self.first
        found = np.zeros(len(keys), np.uint8)
        left = np.flatnonzero((segment >= 0) & (segment < len(self.starts) - 1))
        start = self.starts[segment[left]]
        size = (self.starts[segment[left] + 1] - start).astype(np.uint64)
        left, start, size = left[size > 0], start[size > 0], size[size > 0]
        for level in range(1, len(VALUES)):
            here = np.ones(len(left), bool)
            for place, bits in probes(keys[left], level, size):
                here &= (self.held[start + place.astype(np.int64)] & bits) == bits
            left, start, size = left[here], start[here], size[here]
            found[left] = level
            if not len(left):
                break
        return found


def segment_levels(runs: pa.Table) -> pa.Table:
    """Build one segment of the filter and tell every piece the levels of its keys; a row without piece describes the segment."""
    asked = [np.cumsum(unpacked(b, np.uint64), dtype=np.uint64) for b in runs["keys"].to_pylist()]
    keys, counts = np.concatenate(asked), np.concatenate([unpacked(b, np.uint32) for b in runs["counts"].to_pylist()]).astype(np.int64)
    levels, pairs, words = np.zeros(len(keys), np.uint8), 0, []
    if counts.any():
        built = segment_filter(pa.table({"segment": runs["segment"][:1], "keys": pa.array([keys[counts > 0].tobytes()], pa.binary()),
                                         "counts": pa.array([counts[counts > 0].tobytes()], pa.binary())}))
        pairs, words = built["pairs"][0].as_py(), built["words"][0].as_py()
        held = np.frombuffer(built["filter"][0].as_py(), np.uint64)
        part = FilterPart(0, 0, np.array([0, len(held)]), held)
        for at in range(0, len(keys), HELD):
            levels[at:at + HELD] = part.levels(keys[at:at + HELD])
    ends = np.cumsum([len(a) for a in asked])
    n = len(asked)
    return pa.table({
        "piece": pa.array([*runs["piece"].to_pylist(), None], pa.int64()), "segment": pa.array([runs["segment"][0].as_py()] * (n + 1), pa.int64()),
        "levels": pa.array([*(v.tobytes() for v in np.split(levels, ends[:-1])), None], pa.binary()),
        "pairs": pa.array([None] * n + [pairs], pa.int64()), "words": pa.array([None] * n + [words], pa.list_(pa.int64()))})


# Scores ------------------------------------------------------------------------

@dataclass
class Smoothing:
    """What turns counts into probabilities: tokens and different tokens learned, and the growth of followers."""

    tokens: int
    different: int
    growth: float  # a word that occurs n times is followed by about n ** growth different words

    def word(self, count: np.ndarray) -> np.ndarray:
        return (count + 0.5) / (self.tokens + 0.5 * (self.different + 1))

    def pair(self, pair: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The chance of a word after another, from the counts of the pair and of both words."""
        followers = before ** self.growth + (before == 0)
        return (np.minimum(pair, np.minimum(before, word)) + followers * self.word(word)) / (before + followers)


def follower_growth(words: np.ndarray, pairs: int) -> float:
    """The power with which words' counts add up to the number of different pairs; ``words`` has their number per level."""
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (low, middle) if words[1:] @ VALUES[1:len(words)] ** middle > pairs else (middle, high)
    return low


def with_pieces(documents: DataFrame, starts) -> DataFrame:
    """Add the piece of every row: the last of the pieces' first rows (broadcast, sorted) up to it."""

    @F.pandas_udf("bigint")
    def piece(row: pd.Series) -> pd.Series:
        return pd.Series(starts.value[np.searchsorted(starts.value, row.to_numpy(), side="right") - 1])

    return documents.withColumn("piece", piece("row"))


def add_scores(documents: DataFrame, levels: DataFrame, smoothing: Smoothing, common) -> DataFrame:
    """Model score and plain score of every text; words that are not ``common`` (broadcast) are listed for a later join."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        t = next(tokens_of(texts["text"].combine_chunks(), 1 << 60))
        level = np.frombuffer(b"".join(found.sort_by("segment")["levels"].to_pylist()), np.uint8)
        value = VALUES[level[np.unique(piece_keys(t), return_inverse=True)[1]]]
        word, pair = value[:len(t.words)][t.numbers], value[len(t.words):]
        before = np.concatenate([word[t.numbers == 0][:1], word[:-1]])  # a text follows an end
        chance = np.log10(smoothing.pair(pair, before, word))
        count = np.array([common.value.get(w, -1) for w in t.words])[t.numbers]
        plain = np.where(count < 0, 0, np.log10(smoothing.word(np.maximum(count, 0))))
        rare, starts = np.flatnonzero(count < 0), t.first[:-1]
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, t.first), pa.int32()),
                                         pa.array(t.words, pa.binary()).take(pa.array(t.numbers[rare])))
        return pa.table({
            "row": texts["row"], "doc_id": texts["doc_id"], "n_tokens": np.diff(t.first),
            "n_known": np.add.reduceat((count > 0).astype(np.int64), starts), "base_score": np.add.reduceat(plain, starts),
            "score": np.add.reduceat(chance, starts), "rare": lists})

    return documents.groupBy("piece").cogroup(levels.groupBy("piece")).applyInArrow(
        score, f"row bigint, doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double, rare array<binary>")


def score_texts(documents: DataFrame, learn: Column, part_bytes: int = PART_BYTES) -> DataFrame:
    """Learn from the documents that meet ``learn`` and score all.

    One row per document: ``doc_id``, ``n_tokens`` (words, and one end),
    ``n_known`` (those that the learned texts hold), ``train_tokens`` (the
    tokens learned), ``base_score`` (the sum of the words' own log10
    probabilities, from exact counts) and ``score`` (the log10 probability
    of the text as the model sees it).

    Words are runs of characters between white space, with A-Z in lower
    case. A null or empty text is an end alone. A null ``learn`` counts as
    false; where nothing is learned, all scores are 0. Repeated rows are
    learned and scored each on their own, long texts whole. An empty table
    gives no rows; other columns are ignored, whatever their names.
    ``part_bytes`` bounds the texts that a task holds at once, but for one
    longer text.
    """
    context = documents.sparkSession.sparkContext
    texts = stored(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                                    F.coalesce(learn, F.lit(False)).alias("learn")), "texts")
    counts = stored(word_counts(texts), "word-counts")
    every, tokens, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("learned"), F.lit(0)),
                                          F.count_if(F.col("learned") > 0)).first()
    known, is_common = common_words(counts)
    bits = int(2 * every // SEGMENT).bit_length()
    levels = stored(key_counts(texts, bits, part_bytes).groupBy("segment").applyInArrow(
        segment_levels, "piece bigint, segment bigint, levels binary, pairs bigint, words array<bigint>"), "levels")
    pairs, *words = levels.where("piece is null").agg(F.coalesce(F.sum("pairs"), F.lit(0)), *[
        F.coalesce(F.sum(F.get("words", F.lit(i))), F.lit(0)) for i in range(len(VALUES))]).first()
    smoothing = Smoothing(tokens, different, follower_growth(np.array(words, float), pairs))

    asked = levels.where("piece is not null").select("piece", "segment", "levels")
    starts = context.broadcast(np.sort(asked.select("piece").distinct().toArrow()["piece"].to_numpy()))
    scored = stored(add_scores(with_pieces(texts.select("row", "doc_id", "text"), starts), asked, smoothing, context.broadcast(known)), "scores")

    chance = (F.col("learned") + 0.5) / (tokens + 0.5 * (different + 1))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.where(~is_common), "word")
            .groupBy("row").agg(F.sum(F.log10(chance)).alias("more_score"), F.count_if(F.col("learned") > 0).alias("more_known")))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_score", F.lit(0.0))).alias("base_score"), "score")
