"""Similarity join of texts on word shingles, with Bayesian pruning.

Every text gets a MinHash signature. Texts that agree on a whole band of it
meet in a bucket. There their signatures are compared a few values at a
time: after m matches in n values, the posterior probability that the
Jaccard similarity reaches the bound is P(Bin(n + 1, bound) <= m) under a
uniform prior, and a pair below the tolerance is dropped. The pairs that
stay are checked exactly on their shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.llm.common import stored, texts_of
from agrilens.llm.links import blocks, link_blocks, met_before, with_groups
from agrilens.llm.shingles import mixed, shingle_sets

BANDS, BAND_ROWS = 26, 5  # a pair at 0.8 shares no band with probability 3e-5, one at 0.85 with 2e-7
HASHES = BANDS * BAND_ROWS
STEP = 26  # signature values compared at a time
SHINGLE_BYTES = 5  # of each hash that the exact check compares


def signature(shingles: np.ndarray, seeds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """HASHES minima over a shingle set, each folded to 16 bits."""
    flip, factor = seeds
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, ((short[at:at + 512] ^ flip) * factor).min(axis=1), out=least)
    return (least >> np.uint32(16)).astype(np.uint16) ^ least.astype(np.uint16)


def signature_seeds(seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    flip, factor = rng.integers(0, 1 << 32, (2, HASHES, 1), dtype=np.uint64).astype(np.uint32)
    return flip, factor | np.uint32(1)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """A number for every band of every signature: equal bands have equal numbers."""
    keys = np.zeros((len(signatures), BANDS), np.uint64)
    for k in range(BAND_ROWS):
        keys = mixed(keys + signatures[:, k::BAND_ROWS])
    return keys


def packed(shingles: np.ndarray) -> bytes:
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SHINGLE_BYTES].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // SHINGLE_BYTES, 8), np.uint8)
    wide[:, :SHINGLE_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, SHINGLE_BYTES)
    return wide.view("<u8").ravel()


def least_matches(bound: float, tolerance: float) -> list[int]:
    """For each number of compared values, the fewest matches that keep a pair."""
    fewest = [0]
    for n in range(1, HASHES + 1):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * bound ** m * (1 - bound) ** (n + 1 - m)
        fewest.append(m)
    return fewest


def signatures(documents: DataFrame, width: int, seed: int) -> DataFrame:
    """``id``, ``set_hash``, ``size`` (distinct shingles) and ``signature`` of each text."""
    seeds = signature_seeds(seed)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_hash, size, values = [], [], []
            for shingles in shingle_sets(texts_of(batch), width):
                set_hash.append(int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)))
                size.append(len(shingles))
                values.append(signature(shingles, seeds).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(set_hash, pa.int64()), pa.array(size, pa.int32()),
                 pa.array(values, pa.binary())], ["id", "set_hash", "size", "signature"])

    return documents.select("doc_id", "text").mapInArrow(
        sign, "id bigint, set_hash bigint, size int, signature binary")


def shingled(texts: DataFrame, width: int) -> DataFrame:
    """``row`` and its ``shingles`` as bytes, from ``row`` and ``text``."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [packed(s) for s in shingle_sets(texts_of(batch), width)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sets, pa.binary())], ["row", "shingles"])

    return texts.mapInArrow(shingle, "row bigint, shingles binary")


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements every set on the left has in common with every set on the right."""
    values, place = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    often = np.bincount(place, minlength=len(values)) > 1
    column = (np.cumsum(often) - 1)[place]
    row, column = row[often[place]], column[often[place]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(often.sum()), 4096):
        lo, hi = np.searchsorted(column, [at, at + 4096])
        present = np.zeros((len(left) + len(right), 4096), np.float32)
        present[row[lo:hi], column[lo:hi] - at] = 1
        total += present[:len(left)] @ present[len(left):].T
    return total


def near_texts(documents: DataFrame, similarity: float = 0.8, width: int = 5, tolerance: float = 1e-6,
               block_rows: int = 512, seed: int = 11) -> DataFrame:
    """Link texts whose word shingles have a Jaccard similarity of at least ``similarity``.

    One row per document: ``doc_id``, ``class_id`` (smallest id that links
    lead to), ``n_links`` (other documents linked directly, copies
    included) and ``copy_id`` (smallest id with the same shingles).

    Null texts and texts without a word link with nothing. Texts with the
    same shingles are one class and are compared once. Ids are whole
    numbers, unique but for repeated rows, which count as copies. An empty
    table gives an empty result, and other columns are ignored.
    """
    signed = stored(signatures(documents, width, seed), "signatures")
    alone = F.when(F.col("size") == 0, F.col("id"))  # no words: a class of its own
    signed = signed.withColumn("alone", alone)
    classes = signed.groupBy("set_hash", "size", "alone").agg(
        F.min("id").alias("row"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
    classes = stored(classes, "text-classes")
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring(
        F.col("signature"), i * (2 * BAND_ROWS) + 1, F.lit(2 * BAND_ROWS)))
    members = (classes.where("size > 0").select("row", F.posexplode(band).alias("table", "values"))
               .select("table", F.xxhash64("values").alias("bucket"), "row"))
    placed = stored(blocks(members, block_rows), "text-blocks")
    met = placed.select("row").distinct().hint("merge")  # grows with the corpus: the same plan at every size
    texts = documents.select(F.col("doc_id").cast("long").alias("row"), "text").join(met, "row", "left_semi")
    sets = shingled(texts, width).dropDuplicates(["row"])
    payload = stored(sets.join(classes.select("row", "copies", "signature"), "row"), "text-sets")
    fewest = least_matches(similarity, tolerance)

    def linked(left: pa.Table, right: pa.Table) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(t["signature"].to_pylist()), np.uint16).reshape(-1, HASHES)
                for t in (left, right))
        i, j = (x.ravel() for x in np.indices((len(a), len(b)), dtype=np.int32))
        if left is right or left.equals(right):
            i, j = i[i < j], j[i < j]
        matches = np.zeros(len(i), np.int16)
        for at in range(0, HASHES, STEP):
            for h in range(at, at + STEP):
                matches += a[i, h] == b[j, h]
            stay = matches >= fewest[at + STEP]
            i, j, matches = i[stay], j[stay], matches[stay]
        found = np.zeros((len(a), len(b)), bool)
        bands = [band_keys(s) for s in (a, b)]
        new = ~met_before(*bands, i, j, left["table"][0].as_py())
        i, j = i[new], j[new]
        if len(i):
            rows, columns = np.unique(i), np.unique(j)
            some, others = ([unpacked(s) for s in t["shingles"].take(pa.array(k)).to_pylist()]
                            for t, k in ((left, rows), (right, columns)))
            common = common_counts(some, others)[np.searchsorted(rows, i), np.searchsorted(columns, j)]
            size_a, size_b = (np.array([len(s) for s in sets]) for sets in (some, others))
            union = size_a[np.searchsorted(rows, i)] + size_b[np.searchsorted(columns, j)] - common
            found[i, j] = common >= similarity * union - 1e-6
        if len(a) == len(b) and left.equals(right):
            found |= found.T
        return found

    grouped = with_groups(classes.select("row", "copies"), link_blocks(placed.join(payload, "row"), linked))
    return (
        signed.join(classes.select("set_hash", "size", "alone", "row"),
                    signed["set_hash"].eqNullSafe(classes["set_hash"]) & signed["size"].eqNullSafe(classes["size"])
                    & signed["alone"].eqNullSafe(classes["alone"]), "left")
        .join(grouped, "row", "left")
        .select(F.col("id").alias("doc_id"), F.col("component").alias("class_id"),
                F.col("n_links").cast("long").alias("n_links"), F.col("row").alias("copy_id"))
    )
