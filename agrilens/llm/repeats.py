"""Remove passages that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts
anywhere else. Texts are cut into segments around content-defined anchors
(see ``anchors``), so that equal strings meet in one group whatever
document they are in, and groups are spread over the cluster. Segments that
are equal as a whole are counted once. The others of a group go through a
suffix array (see ``suffixes``), whose neighbours show the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilens.llm.anchors import segments, word_segments
from agrilens.llm.common import key_runs, stored, text_slices, texts_of
from agrilens.llm.shingles import range_hashes, word_bounds
from agrilens.llm.suffixes import repeated_windows

BLOCK_BYTES = 1 << 18
FOUND = "row bigint, low int, high int"
RESULTS = ["kept", "n_bytes", "n_removed", "n_spans"]


def row_key() -> Column:
    """Tells texts apart; repeated rows share it, and need no more than one answer."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def find_segments(documents: DataFrame, length: int, words: int | None = None) -> DataFrame:
    """The segments of all texts: ``row``, ``first``, ``last``, ``anchor``, ``content``.

    With ``words``, of windows that long instead of ``length`` bytes.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows = texts_of(batch), np.asarray(batch.column("row"))
            for part in text_slices(texts):
                data = [t.encode("utf-8", "replace") for t in texts[part]]
                found = word_segments(data, words, length) if words else segments(data, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[part][found["text"]]), pa.array(found["first"].astype(np.int32)),
                     pa.array(found["last"].astype(np.int32)), pa.array(found["anchor"]), pa.array(found["content"])],
                    ["row", "first", "last", "anchor", "content"])

    return documents.select(row_key().alias("row"), "text").mapInArrow(
        find, "row bigint, first int, last int, anchor bigint, content bigint")


def cut_segments(documents: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of ``wanted`` segments (``row``, ``first``, ``last``, ...), each with its other columns."""
    names = wanted.columns
    others = [c for c in names if c != "row"]
    per_row = wanted.groupBy("row").agg(F.collect_list(F.struct(*others)).alias("segments"))
    texts = documents.select(row_key().alias("row"), "text").join(per_row, "row")
    schema = wanted.withColumn("bytes", F.lit(b"")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                lists = batch.column("segments")
                parent = np.asarray(pa.compute.list_parent_indices(lists))
                columns = dict(zip(others, lists.flatten().flatten()))
                data = [t.encode("utf-8", "replace") for t in texts_of(batch)]
                parts = [data[p][a:b + length] for p, a, b in zip(
                    parent.tolist(), columns["first"].to_pylist(), columns["last"].to_pylist())]
                rows = batch.column("row").take(pa.array(parent))
                yield pa.RecordBatch.from_arrays(
                    [rows if c == "row" else columns[c] for c in names] + [pa.array(parts, pa.binary())],
                    [*names, "bytes"])

    return texts.mapInArrow(cut, schema)


def sort_groups(cut: DataFrame, length: int) -> DataFrame:
    """Ranges of repeated windows (``row``, ``low``, ``high``) by a suffix array over each group of segments."""

    def repeats(tables: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(tables)
        first, last = np.asarray(table["first"]), np.asarray(table["last"])
        starts = last - first + 1
        again = repeated_windows(table["bytes"].to_pylist(), starts.tolist(), length)
        segment = np.repeat(np.arange(len(first)), starts)
        window = np.arange(len(again)) - np.repeat(np.cumsum(starts) - starts, starts) + first[segment]
        new = np.diff(segment, prepend=-1) != 0
        low = again & (new | ~np.append(False, again[:-1]))
        high = again & np.append(new[1:] | ~again[1:], True)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.asarray(table["row"])[segment[low]]), pa.array(window[low].astype(np.int32)),
             pa.array((window[high] + length).astype(np.int32))], ["row", "low", "high"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        size = 0
        for group in key_runs(batches, ["anchor"]):
            held.append(group)
            size += group["bytes"].nbytes
            if size >= BLOCK_BYTES:
                yield repeats(held)
                held, size = [], 0
        if held:
            yield repeats(held)

    return cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, FOUND)


def count_windows(cut: DataFrame, length: int) -> DataFrame:
    """The same ranges for groups too large for one task: every window is counted by its digest."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, first, last, data in zip(*(batch.column(c).to_pylist() for c in ("row", "first", "last", "bytes"))):
                digests = [hashlib.blake2b(data[i:i + length], digest_size=16).digest() for i in range(last - first + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(digests), pa.int64()), pa.array(range(first, last + 1), pa.int32()),
                     pa.array(digests, pa.binary())], ["row", "low", "digest"])

    windows = cut.mapInArrow(digest, "row bigint, low int, digest binary")
    often = windows.groupBy("digest").count().where("count > 1")
    return windows.join(often, "digest", "left_semi").select("row", "low", (F.col("low") + length).alias("high"))


def repeated_ranges(documents: DataFrame, length: int, group_segments: int, words: int | None = None) -> DataFrame:
    """Byte ranges (``row``, ``low``, ``high``) of all repeated windows; they may overlap.

    With ``words``, only those that can belong to a repeated run of so many words.
    """
    found = stored(find_segments(documents, length, words), "segments")
    classes = found.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "first", "last")).alias("at"))
    groups = (classes.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("all"))
              .where("all > 1").drop("all"))
    classes = stored(classes.join(groups, "anchor"), "segment-classes")
    equal = (found.join(classes.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
             .select("row", F.col("first").alias("low"), (F.col("last") + length).alias("high")))
    mixed = classes.where("kinds > 1").select("at.*", "anchor", "kinds")
    cut = stored(cut_segments(documents, mixed, length), "segment-bytes")
    return (equal.union(sort_groups(cut.where(F.col("kinds") <= group_segments), length))
            .union(count_windows(cut.where(F.col("kinds") > group_segments), length)))


def remove_repeats(documents: DataFrame, length: int = 400, group_segments: int = 4096) -> DataFrame:
    """Cut all repeated passages out of the texts.

    Returns ``documents`` with ``kept`` (the bytes that remain), ``n_bytes``
    (of the text in UTF-8), ``n_removed`` and ``n_spans`` (runs of removed
    bytes). Whether a string repeats is judged on the given texts, within
    and across documents; matches never cross the end of a text.

    A null text is read as empty, and texts shorter than ``length`` stay
    whole. Repeated rows repeat each other, so their long texts go. An
    empty table gives an empty result. Other columns are kept; those with
    the names of results are replaced.
    """
    documents = documents.drop(*RESULTS)
    return cut_ranges(documents, repeated_ranges(documents, length, group_segments))


def remove_passages(documents: DataFrame, words: int = 51, group_segments: int = 4096) -> DataFrame:
    """Cut all passages of ``words`` words or more that occur more than once.

    The same as ``remove_repeats``, but passages are measured in whole words
    (see ``shingles``), and what stands between two of them stays. Passages
    are equal if all their bytes are.
    """
    documents = documents.drop(*RESULTS)
    near = repeated_ranges(documents, 2 * words - 1, group_segments, words)  # one byte a word and one between two
    return cut_ranges(documents, repeated_words(documents, near, words))


def repeated_words(documents: DataFrame, near: DataFrame, words: int) -> DataFrame:
    """Byte ranges of the runs of ``words`` words that occur more than once.

    Such a run lies within the ranges ``near``, so only the runs in there are
    counted. Ranges that touch may repeat different places, which is why
    their joint length says nothing.
    """
    per_row = near.groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    texts = documents.select(row_key().alias("row"), "text").join(per_row, "row")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            texts = texts_of(batch)
            for part in text_slices(texts):
                rows, ranges = (batch.column(c).slice(part.start, part.stop - part.start) for c in ("row", "ranges"))
                data = [t.encode("utf-8", "replace") + b" " for t in texts[part]]
                joined = np.frombuffer(b"".join(data), np.uint8)
                begins = np.cumsum([0, *map(len, data)])
                depth = np.zeros(len(joined), np.int64)
                for at, (low, high) in zip(begins.tolist(), list_pairs(ranges)):
                    np.add.at(depth, at + low, 1)
                    np.add.at(depth, at + high, -1)
                outside = np.append(0, np.cumsum(np.cumsum(depth) == 0))  # bytes before each that no range covers
                start, end = word_bounds(joined)
                low, high = start[:max(0, len(start) - words + 1)], end[words - 1:]
                inside = outside[low] == outside[high]
                low, high = low[inside], high[inside]
                text = np.searchsorted(begins, low, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [rows.take(pa.array(text)), pa.array((low - begins[text]).astype(np.int32)),
                     pa.array((high - begins[text]).astype(np.int32)),
                     pa.array(range_hashes(joined, low, high).view(np.int64))], ["row", "low", "high", "content"])

    found = stored(texts.mapInArrow(runs, FOUND + ", content bigint"), "word-runs")
    often = found.groupBy("content").count().where("count > 1")
    return found.join(often, "content", "left_semi").select("row", "low", "high")


def cut_ranges(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``documents`` without the byte ranges ``found`` (``row``, ``low``, ``high``), and the result columns."""
    ranges = found.groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    keyed = documents.select(F.struct(*[c for c in documents.columns if c != "text"]).alias("others"), "text",
                             row_key().alias("row")).join(ranges, "row", "left").drop("row")
    schema = keyed.drop("ranges").select(
        "others", "text", F.lit(b"").alias("kept"), *[F.lit(0).cast("long").alias(c) for c in RESULTS[1:]]).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows = [kept_bytes(t.encode("utf-8", "replace"), r) for t, r in zip(
                    texts_of(batch), list_pairs(batch.column("ranges")))]
                kept, *counts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("others"), batch.column("text"), pa.array(kept, pa.binary()),
                     *[pa.array(c, pa.int64()) for c in counts]], schema.names)

    cleaned = keyed.mapInArrow(cut, schema)
    return cleaned.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in documents.columns],
                          *RESULTS)


def list_pairs(column: pa.ListArray) -> Iterator[np.ndarray | None]:
    """Each row's (low, high) pairs, or None."""
    low, high = (np.asarray(x) for x in column.flatten().flatten())
    at = 0
    for size in pa.compute.list_value_length(column).to_pylist():
        yield np.stack([low[at:at + size], high[at:at + size]]) if size else None
        at += size or 0


def kept_bytes(data: bytes, ranges: np.ndarray | None) -> tuple[bytes, int, int, int]:
    """What remains of a text, with its size, the number of removed bytes and that of removed runs."""
    if ranges is None:
        return data, len(data), 0, 0
    low, high = ranges[:, np.argsort(ranges[0], kind="stable")]
    high = np.maximum.accumulate(high)
    new = np.append(True, low[1:] > high[:-1])
    start, stop = low[new].tolist(), high[np.append(new[1:], True)].tolist()
    kept = b"".join(data[a:b] for a, b in zip([0, *stop], [*start, len(data)]))
    return kept, len(data), len(data) - len(kept), len(start)
