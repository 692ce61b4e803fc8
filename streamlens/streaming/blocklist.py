"""A word filter whose blocklist may change while the stream runs.

The list is a text file or folder, one word a line, matched exactly.  It is read
anew for a micro-batch if the last reading is older than ``max_age_seconds``; a
missing list blocks nothing.  What earlier micro-batches wrote stays as it is.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import checkpoint_root


class ReloadedList:
    """The words of a list, with a reading kept until it is too old."""

    def __init__(self, spark: SparkSession, path: str, max_age_seconds: float = 5, clock: Callable[[], float] = time.monotonic):
        self.spark, self.path, self.max_age, self.clock = spark, path, max_age_seconds, clock
        self.read_at, self.words = None, None
        checkpoint_root(spark)

    def current(self) -> DataFrame:
        """(word) of the list.  A reading is checkpointed, so replacing the file breaks no running job."""
        now = self.clock()
        if self.read_at is None or now - self.read_at > self.max_age:
            self.read_at, self.words = now, self._read()
        return self.words

    def _read(self) -> DataFrame:
        try:
            return self.spark.read.text(self.path).select(F.col("value").alias("word")).distinct().checkpoint()
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "FILE_NOT_EXIST" not in str(exc):
                raise
            return self.spark.createDataFrame([], "word string")


def filtered_words_stream(words: DataFrame, blocked: ReloadedList, output_dir: str, checkpoint: str, trigger_once: bool = True):
    """Write the rows of ``words`` whose ``word`` is not blocked, a folder per micro-batch."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.join(blocked.current(), "word", "left_anti").write.mode("overwrite").parquet(f"{output_dir}/micro_batch={batch_id}")

    writer = words.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()
