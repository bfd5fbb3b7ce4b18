"""Split a table into shards under a byte limit by extendible hashing.

A row's address is a string of bits. The directory starts with one shard
for all addresses; only a shard over the limit splits, on its next bit,
until every shard fits. Shards therefore differ in depth, and adding data
splits the full ones without moving the rows of the others.

Only DataFrame functions are used. The directory is built from the byte
totals of address prefixes, so its size follows the number of shards.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.llm.common import checkpointed, stored

KEY_BITS, ROW_BITS = 34, 28
BITS = KEY_BITS + ROW_BITS
STEP = 6


def addresses(documents: DataFrame, key: str, content: str) -> DataFrame:
    """``key``, ``n_bytes`` and ``address`` of every row.

    The address begins with a hash of the key; the bits after it are a hash
    of the row's position, which tell rows of one key apart.
    """
    size = F.coalesce(F.octet_length(content), F.lit(0)).cast("long")
    by_key = F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - KEY_BITS)
    by_row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - ROW_BITS)
    return documents.select(F.col(key).alias("key"), size.alias("n_bytes"),
                            (F.shiftleft(by_key, ROW_BITS) + by_row).alias("address"))


def shard_documents(documents: DataFrame, byte_limit: int, key: str = "doc_id", content: str = "text") -> DataFrame:
    """Assign every row to a shard whose texts take at most ``byte_limit`` bytes.

    Returns the key, ``n_bytes`` (UTF-8 length of ``content``), ``shard``
    (the bits that all its addresses begin with; empty where one shard
    holds all), ``depth`` (their number) and ``shard_bytes``.

    Rows with equal keys share a shard while it fits; a key too large for
    one shard is split further. A single row over the limit has a shard of
    its own. Null keys hash like any other value, null texts take no bytes,
    repeated rows count each, an empty table gives an empty result, and
    other columns are ignored.
    """
    rows = stored(addresses(documents, key, content), "addresses")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    start = min(BITS, STEP + max(0, math.ceil(math.log2(max(1, total / byte_limit)))))
    todo = rows.withColumn("low", F.lit(0)).withColumn("fine", F.lit(start))
    parts = []
    while True:
        placed = todo.withColumn("cell", F.expr(f"shiftright(address, {BITS} - fine)"))
        cells = checkpointed(placed.groupBy("low", "fine", "cell").agg(
            F.sum("n_bytes").alias("bytes"), F.min("address").alias("a"), F.max("address").alias("b")))
        leaves = find_leaves(cells, byte_limit)
        parts.append(placed.join(leaves, ["fine", "cell"]).select("key", "n_bytes", "leaf.*"))
        common = F.lit(BITS) - F.length(F.bin(F.col("a").bitwiseXOR(F.col("b"))))
        over = checkpointed(cells.join(leaves, ["fine", "cell"], "left_anti").select(
            "fine", "cell", (common + 1).alias("next_low"), F.least(F.lit(BITS), common + STEP).alias("next_fine")))
        if over.isEmpty():
            break
        todo = (placed.join(over, ["fine", "cell"])
                .select("key", "n_bytes", "address", F.col("next_low").alias("low"), F.col("next_fine").alias("fine")))
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(node), depth, '0')"))
    return functools.reduce(DataFrame.union, parts).select(
        F.col("key").alias(key), "n_bytes", bits.alias("shard"), "depth", "shard_bytes")


def find_leaves(cells: DataFrame, byte_limit: int) -> DataFrame:
    """For each cell, the shallowest prefix that fits one shard: (``depth``, ``node``, ``shard_bytes``).

    A prefix that holds a single address can't be split and counts as fitting.
    """
    above = (cells.withColumn("depth", F.explode(F.sequence("low", "fine")))
             .withColumn("node", F.expr("shiftright(cell, fine - depth)")))
    nodes = (above.groupBy("depth", "node")
             .agg(F.sum("bytes").alias("shard_bytes"), F.min("a").alias("first"), F.max("b").alias("last"))
             .where((F.col("shard_bytes") <= byte_limit) | (F.col("first") == F.col("last")))
             .select("depth", "node", "shard_bytes"))
    return (above.join(nodes, ["depth", "node"])
            .groupBy("fine", "cell").agg(F.min(F.struct("depth", "node", "shard_bytes")).alias("leaf")))
