"""A stored aggregate that micro-batches add to, each exactly once.

Every batch writes its own changes to a folder named by the batch's id and
then publishes them with a small record, so readers see a batch whole or not
at all. A batch that runs again after a crash replaces its unpublished
changes, and one that was published already adds nothing. Every so many
batches the changes are merged into a new copy of the aggregate, so that a
reader never adds up more than these.

Older copies and merged changes stay until you remove them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from agrilens.versions import last_published, publish


class MergedTable:
    """The aggregate at ``path``; ``merge`` turns partial rows, several per key, into one row per key."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], merge_every: int = 20):
        self.spark, self.path, self.merge, self.merge_every = spark, path, merge, merge_every

    def _folder(self, *names: object) -> str:
        return os.path.join(self.path, *map(str, names))

    def _published(self):
        """The last record: newest batch, the batch that the copy reaches to, and the batches with changes since."""
        return last_published(self.spark, self._folder("published"), "batch")

    def _publish(self, batch: int, copy: int, changes: list[int]) -> None:
        publish(self.spark, self._folder("published"), (batch, copy, changes), "batch bigint, copy bigint, changes array<bigint>")

    def start(self, rows: Callable[[], DataFrame]) -> None:
        """Store ``rows()`` as the first copy, unless there is one."""
        if self._published() is None:
            rows().write.mode("overwrite").parquet(self._folder("copies", -1))
            self._publish(-1, -1, [])

    def read(self) -> DataFrame:
        """The aggregate over all published batches."""
        last = self._published()
        paths = [self._folder("copies", last.copy), *(self._folder("changes", b) for b in last.changes)]
        return self.merge(self.spark.read.parquet(*paths))

    def add(self, changes: DataFrame, batch: int) -> None:
        """Add the partial rows of a batch; ids ascend."""
        last = self._published()
        if batch <= last.batch:
            return
        changes.write.mode("overwrite").parquet(self._folder("changes", batch))
        pending = [*last.changes, batch]
        if len(pending) < self.merge_every:
            self._publish(batch, last.copy, pending)
            return
        paths = [self._folder("copies", last.copy), *(self._folder("changes", b) for b in pending)]
        self.merge(self.spark.read.parquet(*paths)).write.mode("overwrite").parquet(self._folder("copies", batch))
        self._publish(batch, batch, [])
