"""Links between similar rows: comparing within buckets, and connected groups.

Both near-duplicate operators hash rows into buckets and compare exactly
inside them. A bucket may hold a large part of the table, so it is split
into chunks of bounded size and every pair of chunks is one block: no task
holds a whole bucket, and no pair of rows is ever written out. A block
reports, for each of its rows, how many links it found and the smallest
row that they lead to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.llm.common import checkpointed, key_runs

LINKED = "row bigint, root bigint, n_links bigint"


def blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Give every member of a bucket its blocks.

    ``members`` has ``table`` (which hash table), ``bucket`` and ``row``.
    Buckets of one row are left out, and so are buckets with the same rows
    as one of an earlier table. A bucket of n rows has c = ceil(n /
    block_rows) chunks; a row of chunk k goes to the blocks (k, 0..c-1),
    ordered, with ``side`` 1 where it is on the right of two chunks.
    """
    sizes = (
        members.groupBy("table", "bucket")
        .agg(F.count("*").alias("size"), F.min("row").alias("least"), F.bit_xor(F.xxhash64("row")).alias("rows"))
        .where("size > 1")
        .groupBy("size", "least", "rows").agg(F.min(F.struct("table", "bucket")).alias("first"))
        .select("size", "first.*"))
    chunks = F.ceil(F.col("size") / block_rows)
    return (
        members.join(sizes, ["table", "bucket"])
        .withColumn("chunk", F.pmod(F.xxhash64("row"), chunks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
        .withColumn("low", F.least("chunk", "other"))
        .withColumn("high", F.greatest("chunk", "other"))
        .withColumn("side", F.when(F.col("chunk") > F.col("other"), 1).otherwise(0))
        .drop("size", "chunk", "other")
    )


def met_before(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray, table: int) -> np.ndarray:
    """Which pairs (i, j) share a bucket in a table before ``table``, where they were compared.

    ``left`` and ``right`` hold the rows' bucket keys, a column per table.
    """
    met = np.zeros(len(i), bool)
    for at in range(0, len(i), 1 << 16):
        part = slice(at, at + (1 << 16))
        met[part] = (left[i[part], :table] == right[j[part], :table]).any(axis=1)
    return met


def link_blocks(placed: DataFrame, linked: Callable[[pa.Table, pa.Table], np.ndarray]) -> DataFrame:
    """Compare the rows of each block and report their links.

    ``linked(left, right)`` returns a boolean matrix of the pairs to link;
    for a block of one chunk both tables are the same. ``copies`` in
    ``placed`` counts the equal rows that a row stands for: a link to it
    counts that often.
    """
    keys = ["table", "bucket", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_runs(batches, keys):
            row = np.asarray(table["row"])
            copies = np.asarray(table["copies"])
            side = np.asarray(table["side"])
            one_chunk = table["low"][0] == table["high"][0]
            left = np.flatnonzero(side == 0)
            right = left if one_chunk else np.flatnonzero(side == 1)
            if len(row) < 2 or not len(left) or not len(right):
                continue
            found = linked(table.take(pa.array(left)), table.take(pa.array(right)))
            if one_chunk:
                np.fill_diagonal(found, False)
            if not found.any():
                continue
            counts = np.zeros(len(row), np.int64)
            counts[left] = found @ copies[right]
            if not one_chunk:
                counts[right] = copies[left] @ found
            root = row.copy()
            a, b = np.nonzero(found)
            a, b = left[a], right[b]
            while True:  # every row takes the smallest row that its links lead to
                before = root.copy()
                np.minimum.at(root, a, before[b])
                np.minimum.at(root, b, root[a])
                if (root == before).all():
                    break
            some = counts > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[some]), pa.array(root[some]), pa.array(counts[some])], ["row", "root", "n_links"])

    return (placed.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(compare, LINKED))


def components(edges: DataFrame) -> DataFrame:
    """The smallest row of each connected group: ``row``, ``component``.

    ``edges`` has ``row`` and ``root``; rows without a link to another row
    are not returned. Alternates two steps until nothing changes: a row's
    larger neighbours, then its smaller ones, move to its least neighbour.
    The edges never grow in number, and each step is a grouped minimum and
    a join, so a row with very many neighbours needs no task of its own.
    """
    high, low = F.greatest("row", "root"), F.least("row", "root")
    now = checkpointed(edges.where("row != root").select(high.alias("u"), low.alias("v")).distinct())
    seen = None
    while True:
        state = tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == seen:
            return now.select(F.col("u").alias("row"), F.col("v").alias("component"))
        seen = state
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        other = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
        now = checkpointed(large.join(least, "u").select(other.alias("u"), F.col("m").alias("v")).distinct())


def with_groups(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component`` and ``n_links`` to ``rows`` (``row``, ``copies``) from reported links."""
    links = checkpointed(links)
    counts = links.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    return (
        rows.join(counts, "row", "left").join(components(links), "row", "left")
        .withColumn("component", F.coalesce("component", "row"))
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
    )
