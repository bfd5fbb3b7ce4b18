"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length 1, where a cosine bound is a distance bound:
|x - y|² = 2 - 2 cos. A hash is floor((a · x + b) / width) for a random
direction a and shift b: near points mostly fall into one cell, far ones
rarely do. Several hashes make the key of a table, and several tables make
a miss unlikely. Vectors that share a bucket are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.llm.common import stored
from agrilens.llm.links import blocks, link_blocks, met_before, with_groups
from agrilens.llm.vectors import matrix, unit_rows, usable

WIDTH = 4.0  # of a cell, in units of the largest distance to find
FAR = math.sqrt(2)  # distance of unrelated vectors
BUCKET_ROWS = 64  # unrelated vectors that a bucket may hold on average


def same_cell(ratio: float) -> float:
    """Probability that two points share a cell ``ratio`` times as wide as their distance."""
    tail = math.erfc(ratio / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-ratio * ratio / 2))


def table_sizes(rows: int, distance: float, miss: float) -> tuple[int, int]:
    """Hashes per table and number of tables.

    Enough hashes that unrelated vectors fill a bucket with BUCKET_ROWS rows
    at most on average; enough tables that a pair at ``distance`` is missed
    with probability ``miss`` at most.
    """
    far = same_cell(WIDTH * distance / FAR)
    hashes = max(1, math.ceil(math.log(max(2.0, rows / BUCKET_ROWS)) / -math.log(far)))
    return hashes, math.ceil(math.log(miss) / math.log(1 - same_cell(WIDTH) ** hashes))


def hash_keys(vectors: DataFrame, hashes: int, tables: int, distance: float, seed: int) -> DataFrame:
    """Add ``keys``: each vector's bucket key in every table."""
    schema = vectors.withColumn("keys", F.array(F.lit(0).cast("long"))).schema

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, tuple] = {}
        for batch in batches:
            sizes = np.asarray(pa.compute.list_value_length(batch.column("vector")))
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                if size not in planes:
                    rng = np.random.default_rng([seed, size])
                    planes[size] = (rng.standard_normal((size, tables * hashes)), rng.random(tables * hashes),
                                    rng.integers(1, 1 << 62, hashes) | 1)
                across, shift, mix = planes[size]
                cells = np.floor(unit_rows(matrix(part.column("vector"))) @ across / (WIDTH * distance) + shift)
                keys = (cells.astype(np.int64).reshape(-1, tables, hashes) * mix).sum(axis=2)
                offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * tables)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))], schema.names)

    return vectors.mapInArrow(add_keys, schema)


def near_vectors(embeddings: DataFrame, cosine: float = 0.93, miss: float = 1e-3, block_rows: int = 1024,
                 seed: int = 7) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    One row per vector: ``vec_id``, ``n_links`` (other vectors linked to it
    directly), ``component_id`` (smallest id that links lead to) and
    ``kept`` (whether that is its own). Links are checked exactly in double
    precision; a pair at the bound is missed with probability ``miss``.

    Vectors with a null label, and those that are null, zero or hold null or
    non-finite components, link with nothing; vectors of different lengths
    aren't compared. Equal vectors are hashed once and counted each. An
    empty table gives an empty result, and other columns are ignored.
    """
    every = embeddings.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    valid = every.where(usable("vector") & F.col("label").isNotNull())
    classes = valid.groupBy("label", "vector").agg(F.min("id").alias("row"), F.count("*").alias("copies"))
    classes = stored(classes, "vector-classes")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    distance = math.sqrt(2 - 2 * cosine)
    hashes, tables = table_sizes(largest, distance, miss)
    hashed = stored(hash_keys(classes, hashes, tables, distance, seed), "vector-keys")
    members = hashed.select("row", F.posexplode("keys").alias("table", "key"), "label", F.size("vector").alias("size"))
    members = members.select("table", F.xxhash64("label", "size", "key").alias("bucket"), "row")
    placed = blocks(members, block_rows).join(hashed, "row")

    def linked(left: pa.Table, right: pa.Table) -> np.ndarray:
        table = left["table"][0].as_py()
        found = unit_rows(matrix(left["vector"])) @ unit_rows(matrix(right["vector"])).T >= cosine
        i, j = np.nonzero(found)
        found[i, j] = ~met_before(*(np.asarray(t["keys"].combine_chunks().flatten()).reshape(t.num_rows, -1)
                                    for t in (left, right)), i, j, table)
        return found

    grouped = with_groups(classes.select("row", "copies"), link_blocks(placed, linked))
    return (
        every.join(classes.select("label", "vector", "row"), ["label", "vector"], "left")
        .join(grouped, "row", "left")
        .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
