"""Keys that many rows share, found with mergeable Misra-Gries summaries."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trim(counts: Counter, counters: int) -> Counter:
    """Back to at most ``counters`` entries: subtract the next largest count from all."""
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return Counter({k: n - cut for k, n in counts.items() if n > cut})


def hot_keys(rows: DataFrame, key: str, counters: int, total: int) -> DataFrame:
    """At most ``counters`` keys, among them every key of more than ``3 * total / counters`` rows.

    Each task keeps a summary of ``counters`` entries, which undercounts a key
    by at most its share ``rows / (counters + 1)``, and leaves out entries not
    above that share.  Summed over tasks, a key of more than ``3 * total /
    (counters + 1)`` rows still shows more than a third of that, and since all
    shown counts add up to ``total`` at most, ``counters`` keys can.
    The result is therefore small enough to broadcast at every input size.
    """
    kind = rows.schema[key].dataType.simpleString()

    def summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, seen = Counter(), 0
        for batch in batches:
            seen += len(batch)
            counts.update(batch[key].dropna().value_counts().to_dict())
            if len(counts) > 2 * counters:
                counts = trim(counts, counters)
        counts = trim(counts, counters)
        shown = {k: n for k, n in counts.items() if n * (counters + 1) > seen}
        yield pd.DataFrame({key: list(shown), "n": list(shown.values())})

    return (rows.select(key).mapInPandas(summary, f"{key} {kind}, n long")
            .groupBy(key).agg(F.sum("n").alias("n"))
            .where(F.col("n") * (counters + 1) > total).select(key))
