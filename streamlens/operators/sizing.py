"""Broadcasting tables that hold one short row per time window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN_ROWS = 2_000_000  # some 32 MB of window numbers with a value


def broadcast_span(df: DataFrame, lo: int, hi: int) -> DataFrame:
    """Broadcast ``df``, which has one row per number from ``lo`` to ``hi``, if that bounds its size.

    A longer span (one stray timestamp is enough) leaves the join to the planner.
    """
    return F.broadcast(df) if hi - lo + 1 <= SPAN_ROWS else df
