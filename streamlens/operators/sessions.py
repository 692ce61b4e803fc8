"""Sessions: rows of one key that follow each other without a long gap.

A very busy key would put all its rows in one task if they were ordered at
once.  Instead, sessions are first found within ranges of time, which spread
over tasks, and then merged where one range's last row and the next one's first
are close enough.  The merge sees one row per session and range, not per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.timing import MICROS


def _opened(at: Column, previous: Column, gap: int) -> Column:
    """``at`` where a session begins, else null."""
    return F.when(previous.isNull() | (at - previous > gap), at)


def with_session(df: DataFrame, keys: Sequence[str], gap_seconds: float, ts: str = "ts", range_seconds: int = 3600) -> DataFrame:
    """Add ``session``: the time, in microseconds, of the first row of each row's session.

    A row more than ``gap_seconds`` after its key's previous row begins a new
    session.  Keys must not be null.
    """
    keys, gap = list(keys), int(gap_seconds * MICROS)
    at = F.col("_at")
    rows = df.withColumn("_at", F.unix_micros(ts)).withColumn("_range", F.floor(at / (range_seconds * MICROS)))
    in_range = Window.partitionBy(*keys, "_range").orderBy("_at")
    local = (rows.withColumn("_open", _opened(at, F.lag("_at").over(in_range), gap))
             .withColumn("_open", F.max("_open").over(in_range)))
    parts = local.groupBy(*keys, "_open").agg(F.max("_at").alias("_end"))
    in_key = Window.partitionBy(*keys).orderBy("_open")
    merged = (parts.withColumn("session", _opened(F.col("_open"), F.lag("_end").over(in_key), gap))
              .withColumn("session", F.max("session").over(in_key)).select(*keys, "_open", "session"))
    return local.join(merged, [*keys, "_open"]).drop("_at", "_range", "_open")
