"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Vectors are lifted by one coordinate so that the largest inner product is
the smallest Euclidean distance, then rotated at random, which spreads
their energy evenly over the coordinates. They lie in lists around
centroids; a query looks into its nearest lists. There it reads the
vectors in blocks of columns: from the first d of D coordinates a distance
is estimated, and a vector is abandoned once a hypothesis test says that
it can't be among the nearest. What stays is scored exactly. How near is near
enough, a query learns from the sample that the index is fitted on: the
k-th best score there is a lower bound of the one in the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilens.llm.common import checkpointed, key_runs, stored
from agrilens.llm.vectors import matrix, usable

COLUMNS = 16  # coordinates read at a time
DOUBT = 2.5  # standard errors that an estimate may lie above the bound
FEW = 1 / 32  # share of pairs below which they are read one by one
CHUNK_ROWS = 4096
PAIRS = 1 << 18  # of queries and vectors, compared at a time
QUERY_ROWS = 50_000
DISTANCES = 1 << 22  # held at a time
FOUND = "query_id bigint, vec_id bigint, score double"


class Index:
    """Centroids, rotation and number of lists to probe, fitted on a sample."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int, k: int, recall: float, seed: int):
        rng = np.random.default_rng(seed)
        self.longest = longest
        size = sample.shape[1] + 1
        self.rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
        self.sample, self.k = sample.astype(np.float32), k
        points = self.lift(sample)
        self.centroids = points[rng.choice(len(points), min(lists, len(points)), replace=False)]
        for _ in range(10):
            nearest = self.order(points, 1)[:, 0]
            full, starts, sizes = np.unique(np.sort(nearest), return_index=True, return_counts=True)
            sums = np.add.reduceat(points[np.argsort(nearest, kind="stable")], starts)
            self.centroids[full] = sums / sizes[:, None]
        self.probes = self.calibrated(sample, points, k, recall, rng)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest ** 2 - (vectors ** 2).sum(axis=1, keepdims=True)))
        return np.hstack([vectors, rest]) @ self.rotation

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        """Queries have no extra coordinate; scaled like the longest vector, which changes no order."""
        scale = self.longest / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.hstack([vectors * scale, np.zeros((len(vectors), 1))]) @ self.rotation

    def floors(self, vectors: np.ndarray) -> np.ndarray:
        """A score that the k-th nearest vector reaches at least, the query itself not counted."""
        if len(self.sample) <= self.k:
            return np.full(len(vectors), -np.inf)
        scores = vectors.astype(np.float32) @ self.sample.T
        error = 1e-5 * self.longest * np.linalg.norm(vectors, axis=1)  # of single precision
        return np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1] - error

    def order(self, points: np.ndarray, n: int) -> np.ndarray:
        """The n lists nearest to each point."""
        norms, step = (self.centroids ** 2).sum(axis=1), max(1, DISTANCES // len(self.centroids))
        found = [np.empty((0, min(n, len(norms))), np.int64)]
        for at in range(0, len(points), step):
            distance = norms - 2 * points[at:at + step] @ self.centroids.T
            found.append(distance.argmin(axis=1)[:, None] if n == 1 else np.argsort(distance, axis=1, kind="stable")[:, :n])
        return np.concatenate(found)

    def calibrated(self, sample: np.ndarray, points: np.ndarray, k: int, recall: float, rng) -> int:
        """The fewest lists that hold ``recall`` of the true neighbours of sampled queries."""
        own = self.order(points, 1)[:, 0]
        chosen = rng.choice(len(sample), min(256, len(sample)), replace=False)
        score = sample[chosen] @ sample.T
        score[np.arange(len(chosen)), chosen] = -np.inf
        best = np.argsort(-score, axis=1)[:, :min(k, max(1, len(sample) - 1))]
        rank = np.argsort(self.order(self.queries(sample[chosen]), len(self.centroids)), axis=1)
        needed = np.take_along_axis(rank, own[best], axis=1)
        return int(np.quantile(needed, recall, method="higher")) + 1


def scan(blocks: list[np.ndarray], queries: np.ndarray, bounds: np.ndarray, doubt: float) -> tuple[np.ndarray, np.ndarray]:
    """Each query's rows of a chunk, stored as blocks of columns, whose squared distance may be below the query's bound.

    Returns pairs of a query's and a row's number, sorted by query. A block is
    read for all pairs by one matrix product until few are left, then only
    for those. A pair is also abandoned, without any doubt, once what has
    been read of its distance is above the bound.
    """
    size = queries.shape[1]
    partial = np.zeros((len(queries), len(blocks[0])))
    stay = np.ones(partial.shape, bool)
    asks = rows = None
    for i, block in enumerate(blocks):
        seen = min(size, (i + 1) * COLUMNS)
        turned = queries[:, i * COLUMNS:seen]
        limits = bounds * min(1.0, (1 + doubt / math.sqrt(seen)) ** 2 * seen / size)
        if asks is None:
            partial += (turned ** 2).sum(axis=1)[:, None] + (block ** 2).sum(axis=1) - 2 * turned @ block.T
            stay &= partial <= limits[:, None]
            if seen == size or np.count_nonzero(stay) < FEW * stay.size:
                asks, rows = np.nonzero(stay)
                partial = partial[asks, rows]
        else:
            partial += ((block[rows] - turned[asks]) ** 2).sum(axis=1)
            near = partial <= limits[asks]
            asks, rows, partial = asks[near], rows[near], partial[near]
    return asks, rows


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, sample_rows: int = 20_000,
            list_rows: int = 2048, seed: int = 5) -> DataFrame:
    """The k vectors with the largest inner product with each query.

    Both tables have ``vec_id`` and ``embedding``; a query's own id is not
    among its results. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, exact in double precision; ties go to the smaller id, and
    there are fewer than k rows only where there are fewer candidates.

    The index is fitted on at most ``sample_rows`` vectors and holds all of
    them, in a list for every ``list_rows`` vectors (``sample_rows`` lists at most); it probes as many lists as held ``recall`` of the true neighbours
    in the sample. A query that finds fewer than k looks into every list again,
    without abandoning by estimate. Vectors that are null, zero or hold null or non-finite
    components take no part, nor do those of another length than most. Of
    equal vectors only the k + 1 smallest ids can be results, so no more
    are indexed. An empty table gives an empty result, and other columns
    are ignored.
    """
    valid = vectors.where(usable("embedding")).select("vec_id", "embedding")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    shapes = (valid.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(length).alias("longest"))
              .orderBy(F.desc("n"), "size").first())
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(ranked).alias("rank")
    if shapes is None:
        return valid.sparkSession.createDataFrame([], FOUND).select("query_id", rank, "vec_id", "score")
    valid = valid.where(F.size("embedding") == shapes["size"])
    asked = queries.where(usable("embedding") & (F.size("embedding") == shapes["size"])).select("vec_id", "embedding")
    sample = valid.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("embedding").toArrow()
    index = Index(matrix(sample["embedding"]), shapes["longest"], max(1, shapes["n"] // list_rows), k, recall, seed)

    copies = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")  # numbers sort faster than vectors
    distinct = valid.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = index.order(index.lift(matrix(batch.column("embedding"))), 1)[:, 0]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int64())],
                                                 ["vec_id", "embedding", "list"])

    kind = valid.schema["embedding"].dataType.simpleString()
    listed = stored(distinct.mapInArrow(assign, f"vec_id bigint, embedding {kind}, list bigint"), "vector-lists")
    found = stored(search_lists(index, listed, asked, k, index.probes, DOUBT), "neighbours")
    full = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    short = stored(asked.join(full, "vec_id", "left_anti"), "short-queries")
    again = search_lists(index, listed, short, k, len(index.centroids), math.inf)
    found = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(again)
    return found.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)


def search_lists(index: Index, listed: DataFrame, asked: DataFrame, k: int, probes: int, doubt: float) -> DataFrame:
    """Each query's best vectors (``query_id``, ``vec_id``, ``score``) from every chunk of its nearest lists.

    A chunk holds about CHUNK_ROWS vectors. Only a list that more than
    QUERY_ROWS queries look into is copied, once for each so many of them.
    """
    kind = asked.schema["embedding"].dataType.simpleString()

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                values = matrix(batch.column("embedding"))
                lists = index.order(index.queries(values), probes)
                offsets = pa.array(np.arange(len(lists) + 1, dtype=np.int32) * lists.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(index.floors(values)), pa.ListArray.from_arrays(offsets, pa.array(lists.ravel()))],
                    ["vec_id", "embedding", "floor", "lists"])

    asked = stored(asked.mapInArrow(probe, f"vec_id bigint, embedding {kind}, floor double, lists array<bigint>"), "probes")
    looks = asked.select(F.explode("lists").alias("list")).groupBy("list").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("parts"))
    plan = listed.groupBy("list").agg(F.ceil(F.count("*") / CHUNK_ROWS).alias("chunks")).join(looks, "list")
    plan = F.broadcast(checkpointed(plan))  # a row for each list

    def numbers(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    held = listed.join(plan, "list").select(
        "vec_id", "embedding", "list", F.pmod(F.xxhash64("vec_id"), "chunks").alias("chunk"), numbers("parts").alias("part"),
        F.lit(None).cast("double").alias("floor"), F.lit(0).alias("asks"))
    probing = asked.withColumn("list", F.explode("lists")).join(plan, "list").select(
        "vec_id", "embedding", "list", numbers("chunks").alias("chunk"), F.pmod(F.xxhash64("vec_id"), "parts").alias("part"),
        "floor", F.lit(1).alias("asks"))
    keys = ["list", "chunk", "part"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, keys):
            asks = np.asarray(table["asks"]) == 1
            if asks.all() or not asks.any():
                continue
            ids, values = np.asarray(table["vec_id"]), matrix(table["embedding"])
            mine, plain = ids[~asks], values[~asks]
            lifted = index.lift(plain)
            columns = [np.ascontiguousarray(lifted[:, i:i + COLUMNS]) for i in range(0, lifted.shape[1], COLUMNS)]
            names, vectors, floors = ids[asks], values[asks], np.asarray(table["floor"])[asks]
            bounds = 2 * index.longest * (index.longest - floors / np.linalg.norm(vectors, axis=1)) + 1e-9 * index.longest ** 2
            turned, step = index.queries(vectors), max(1, PAIRS // len(mine))
            for at in range(0, len(vectors), step):
                query, row = scan(columns, turned[at:at + step], bounds[at:at + step], doubt)
                query += at
                score = np.zeros(len(row))
                for i in range(0, len(row), CHUNK_ROWS):
                    some = slice(i, i + CHUNK_ROWS)
                    score[some] = np.einsum("ij,ij->i", plain[row[some]], vectors[query[some]])
                near = (score >= floors[query]) & (mine[row] != names[query])
                query, row, score = query[near], row[near], score[near]
                order = np.lexsort((mine[row], -score, query))  # by query already, so each keeps its places
                best = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
                yield pa.RecordBatch.from_arrays([pa.array(names[query[best]]), pa.array(mine[row[best]]), pa.array(score[best])],
                                                 ["query_id", "vec_id", "score"])

    return (held.unionByName(probing).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, FOUND))
