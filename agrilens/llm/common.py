"""Helpers shared by the operators: stored work tables and runs of equal keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from agrilens.session import ensure_checkpoint_dir, new_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage: a lost executor costs no recomputation of what came
    before, and several later readers share one computation.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` in the shared folder, for small tables inside loops."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def key_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split a stream of batches, sorted by integer ``keys``, into one table per key.

    Only the rows of the current key are held, so memory is bounded by the
    largest group that the caller lets arise.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([np.asarray(batch.column(k)) for k in keys])
        cuts = [0, *(np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            key = tuple(columns[:, lo].tolist())
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(lo, hi - lo))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's texts, null read as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def text_slices(texts: list[str], limit: int = 1 << 19) -> Iterator[slice]:
    """Cut a list of texts into runs of at most ``limit`` characters (or one longer text).

    Bounds the arrays that are made from a run, whatever the batch holds.
    """
    start = held = 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > limit:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
