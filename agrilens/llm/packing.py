"""Pack tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest. How
the pieces share sequences is planned on the histogram of their lengths,
which has at most ``max_tokens`` entries however large the corpus is:

1. Lengths are rounded up to a coarse grid, and every pattern of up to
   three grid lengths that fills a sequence is enumerated.
2. Non-negative least squares finds how often each pattern must repeat to
   reproduce the histogram; the counts are rounded down.
3. The pieces left over are packed by exact length, each into the fullest
   sequence that still has room (best fit, longest first).

The plan says, for each length, which ranks go to which sequences; every
piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import functools
import os
import threading
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrilens.llm.common import stored

TOKENIZER_FILE = "word_bpe_49k.json"
PUNCTUATION = ".,;:!?|&%$#*\"()"
CACHED_WORDS, CACHED_LENGTH = 450_000, 40  # words a task keeps before they age, and characters of the longest
GRID = 512
ROWS = 1000  # documents whose tokens are held at a time


@functools.cache
def ends_in_letter(char: str) -> bool:
    """Whether the tokenizer still sees a letter last: some become a letter and a mark, which joins what follows."""
    return unicodedata.normalize("NFC", char).lower().isalpha()


class WordIds(dict):
    """Token ids of words as little-endian bytes, filled on first use.

    The tokenizer splits at white space before anything else, so a text's
    ids are those of its words in a row. Only what the tokenizer itself had
    to split is kept. When the cache is full its words move to ``older``,
    from where those still in use come back; the rest go at the next move.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.older: dict[str, bytes] = {}
        self.timer: threading.Timer | None = None

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        if stem != word and stem.isalpha() and ends_in_letter(stem[-1]):  # what follows letters is a token of its own
            return self[stem] + self[word[len(stem):]]
        if stem.isascii() and not stem.islower() and stem.isalpha():
            return self[stem.lower()]
        found = self.older.get(word) or self.ids(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found

    def forget(self) -> None:
        self.clear()
        self.older = {}

    def encode(self, text: str) -> bytes:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # split() takes these for white space, the tokenizer does not
            return self.ids(text)
        return b"".join(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


@contextmanager
def words_in_use(path: str, idle_seconds: float = 1.0) -> Iterator[WordIds]:
    """The words for one task. The next task of the process goes on with them, unless it does not come soon.

    Processes serve other work afterwards, whose memory the words would take,
    and so would the freed batches, which Arrow keeps until it is told to return them.
    """
    words = word_ids(path)
    if words.timer:
        words.timer.cancel()
    yield words
    pa.default_memory_pool().release_unused()  # of this thread, so the timer can't do it
    words.timer = threading.Timer(idle_seconds, words.forget)
    words.timer.daemon = True
    words.timer.start()


def token_pieces(documents: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int,
                 keep_ids: bool = False) -> DataFrame:
    """Tokenize every document and cut it into pieces of at most ``max_tokens``.

    ``task`` and ``nth`` number the pieces of one length within the task
    that made them; together with the counts of all tasks they give a
    piece's rank without sorting the corpus.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"
              + (", ids array<int>" if keep_ids else ""))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with words_in_use(tokenizer_path) as words:
            yield from cut(batches, words)

    def cut(batches: Iterator[pa.RecordBatch], words: WordIds) -> Iterator[pa.RecordBatch]:
        end = array("I", [end_id]).tobytes()
        seen = [0] * (max_tokens + 1)
        task = TaskContext.get().partitionId()
        step = 4 * max_tokens
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            pa.default_memory_pool().release_unused()
            out: list[tuple] = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = words.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    length = len(part) // 4
                    out.append((row, piece, at // 4, length, zlib.crc32(part), seen[length], part))
                    seen[length] += 1
            if not out:
                continue
            row, piece, start, length, crc, nth, parts = zip(*out)
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                       pa.array([task] * len(out), pa.int32()), pa.array(nth, pa.int64())]
            if keep_ids:
                columns.append(pa.array([np.frombuffer(p, dtype="<i4") for p in parts], pa.list_(pa.int32())))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", *["ids"] * keep_ids]
            yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select("doc_id", "text").mapInArrow(pieces, schema)


def fill_patterns(size: int) -> np.ndarray:
    """All (a, b, c) with a >= b >= c >= 0 and a + b + c = size: up to three grid lengths."""
    c, b = np.meshgrid(np.arange(size // 3 + 1), np.arange(size // 2 + 1), indexing="ij")
    a = size - b - c
    keep = (b >= c) & (a >= b)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """Non-negative repeat counts x minimising |patterns' histogram · x - counts|².

    Active-set method: the pattern with the steepest gain joins the fitted
    set; patterns that the refit would make negative leave it. ``counts``
    is indexed by grid length; entry 0 (no document) is not fitted.
    """
    n = len(counts)
    scale = max(1.0, float(counts.max(initial=0)))
    target = counts / scale
    x = np.zeros(len(patterns))
    active: list[int] = []

    def matrix(chosen: list[int]) -> np.ndarray:
        m = np.zeros((n, len(chosen)))
        np.add.at(m, (patterns[chosen].T, np.arange(len(chosen))), 1.0)
        m[0] = 0
        return m

    for _ in range(3 * n):
        rest = target - matrix(active) @ x[active]
        rest[0] = 0
        gain = rest[patterns].sum(axis=1)
        gain[active] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= tolerance:
            break
        active.append(best)
        while active:
            chosen = matrix(active)
            gram = chosen.T @ chosen + 1e-9 * np.eye(len(active))
            fitted = np.linalg.solve(gram, chosen.T @ target)
            if (fitted > 0).all():
                break
            now = x[active]
            falling = fitted <= 0
            step = np.min(now[falling] / np.maximum(now[falling] - fitted[falling], 1e-300))
            now = now + step * (fitted - now)
            now[falling & (now <= 1e-12)] = 0
            x[:] = 0
            x[active] = now
            stay = [a for a, v in zip(active, now) if v > 0]
            if len(stay) == len(active):
                break
            active = stay
        else:
            fitted = np.zeros(0)
        x[:] = 0
        if active:
            x[active] = np.maximum(fitted, 0)
    return x * scale


def plan_sequences(histogram: dict[int, int], max_tokens: int, grid: int = GRID) -> dict[str, np.ndarray]:
    """Place all pieces of a length histogram into sequences.

    Returns runs, sorted by ``length`` and ``rank``: the pieces of a length
    from that rank on go, ``each`` at a time, to consecutive sequences from
    ``sequence`` on, side by side from ``offset`` on.
    """
    left = np.zeros(max_tokens + 1, dtype=np.int64)
    for length, n in histogram.items():
        left[length] = n
    ranks = np.zeros(max_tokens + 1, dtype=np.int64)
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def lay(lengths: list[tuple[int, int]], repeats: int) -> None:
        nonlocal sequences
        offset = 0
        for length, each in lengths:
            runs.append((length, ranks[length], each, sequences, offset))
            ranks[length] += each * repeats
            left[length] -= each * repeats
            offset += length * each
        sequences += repeats

    unit = -(-max_tokens // min(grid, max_tokens))
    size = max_tokens // unit
    cell = -(-np.arange(max_tokens + 1) // unit)
    counts = np.bincount(cell, weights=left, minlength=size + 2)
    counts[size + 1:] = 0  # too long for the grid: packed by exact length below
    patterns = fill_patterns(size)
    repeats = np.floor(fit_repeats(patterns, counts[:size + 1]) + 1e-6).astype(np.int64)
    for p in np.argsort(-repeats, kind="stable"):
        todo = int(repeats[p])
        if not todo:
            break
        while todo:
            chosen: list[int] = []
            for part in patterns[p]:
                if part:
                    inside = np.arange((part - 1) * unit + 1, part * unit + 1)
                    free = left[inside] - np.array([chosen.count(i) for i in inside])
                    if free.max() <= 0:
                        break
                    chosen.append(int(inside[free.argmax()]))
            else:
                lengths = [(v, chosen.count(v)) for v in sorted(set(chosen), reverse=True)]
                times = int(min(todo, *(left[v] // n for v, n in lengths)))
                lay(lengths, times)
                todo -= times
                continue
            break

    # Best fit over what is left: open sequences with equal contents are one entry.
    open_at: dict[int, list[list]] = {}
    room = np.zeros(max_tokens + 1, dtype=bool)

    def put(free: int, entry: list) -> None:
        open_at.setdefault(free, []).append(entry)
        room[free] = True

    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            tight = np.flatnonzero(room[length:])
            free = int(tight[0]) + length if len(tight) else max_tokens
            each = free // length
            if len(tight):
                many, inside = open_at[free].pop()
                room[free] = bool(open_at[free])
            else:
                many, inside = -(-n // each), []
            full = min(many, n // each)
            if full:
                put(free - each * length, [full, [*inside, (length, each)]])
            n -= full * each
            if full < many and n:
                put(free - n * length, [1, [*inside, (length, n)]])
                n, full = 0, full + 1
            if full < many and inside:
                put(free, [many - full, inside])
    for entries in list(open_at.values()):
        for many, inside in entries:
            lay(inside, many)

    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "each", "sequence", "offset"), table.T))


def place_pieces(pieces: DataFrame, plan: dict[str, np.ndarray]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that carry ``length`` and ``rank``."""
    span = 1 << 48  # ranks of one length stay below it
    keys = plan["length"] * span + plan["rank"]

    @F.arrow_udf("struct<sequence_id bigint, offset bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = np.searchsorted(keys, length * span + rank, side="right") - 1
        past = rank - plan["rank"][run]
        return pa.StructArray.from_arrays([plan["sequence"][run] + past // plan["each"][run],
                                           plan["offset"][run] + past % plan["each"][run] * length], ["sequence_id", "offset"])

    return pieces.withColumn("place", place("length", "rank")).select("*", "place.*").drop("place", "rank")


def pack_documents(documents: DataFrame, tokenizer_path: str, max_tokens: int = 4096, end_id: int = 1,
                   keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``max_tokens`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``sequence_id``, ``offset`` and, with
    ``keep_ids``, the ``ids`` themselves.

    A null or empty text is a piece of one token, the end mark. Repeated
    rows are packed each on their own; null ids are kept. An empty table
    gives an empty result. Other columns are ignored, whatever their names.
    """
    pieces = stored(token_pieces(documents, tokenizer_path, max_tokens, end_id, keep_ids), "token-pieces")
    made = pieces.groupBy("length", "task").agg((F.max("nth") + 1).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = made.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    histogram = {r["length"]: r["n"] for r in made.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    ranked = pieces.join(earlier, ["length", "task"]).withColumn("rank", F.col("earlier") + F.col("nth"))
    columns = [c for c in pieces.columns if c not in ("task", "nth")]
    return place_pieces(ranked.select(*columns, "rank"), plan_sequences(histogram, max_tokens))
