"""Totals that a stream keeps as an append-only log of changes.

A micro-batch writes only what it adds, so a commit costs as much as the batch
and not as much as all keys ever seen.  Every few commits the log so far is
summed into one table, so that readers open few files.  Nothing written is ever
changed; a micro-batch that runs again after a failure writes its own folder
anew, with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.streaming.state import SnapshotStore


class ChangeLog(SnapshotStore):
    """``<root>/changes/micro_batch=N``, sums up to N in ``<root>/snapshots/batch_id=N``, and a log of both kinds of commit.

    ``schema`` names the key columns; the amount added is ``added bigint``.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, sum_every: int = 16):
        super().__init__(spark, root, f"{schema}, added long")
        self.keys, self.sum_every = [c.split()[0] for c in schema.split(", ")], sum_every
        self.sums = SnapshotStore(spark, f"{self.root}/sums", self.schema)

    def add(self, batch_id: int, changes: DataFrame) -> None:
        """Commit the changes of a micro-batch."""
        changes.select(*self.keys, "added").write.mode("overwrite").parquet(f"{self.root}/changes/micro_batch={batch_id}")
        self.log(batch_id)
        if (batch_id + 1) % self.sum_every == 0:
            self.sums.commit(batch_id, self.totals(batch_id))

    def totals(self, upto: int | None = None) -> DataFrame:
        """The sum of ``added`` per key over all committed micro-batches, or those up to ``upto``."""
        last = self.last_committed() if upto is None else upto
        if last is None:
            return self.read(None)
        summed = self.sums.last_committed(before=last + 1)
        changes = self.spark.read.schema(f"{self.schema}, micro_batch long").parquet(f"{self.root}/changes").where(
            F.col("micro_batch").between(-1 if summed is None else summed + 1, last))
        return (self.sums.read(summed).unionByName(changes.drop("micro_batch")).groupBy(*self.keys)
                .agg(F.sum("added").cast("long").alias("added")))


def change_stream(stream: DataFrame, log: ChangeLog, changes: Callable[[DataFrame], DataFrame], checkpoint: str,
                  once: Sequence[str] = (), trigger_once: bool = True):
    """Add ``changes(rows)`` (keys and ``added``) of every micro-batch to ``log``.

    Rows that share the columns ``once`` count once over all micro-batches.
    """
    def commit(batch: DataFrame, batch_id: int) -> None:
        fresh = log.unseen(batch, once, batch_id) if once else batch
        log.add(batch_id, changes(fresh))

    writer = stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()
