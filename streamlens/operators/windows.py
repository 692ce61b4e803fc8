"""Event-time windows: slots, tumbling and sliding windows, rolling counts,
late-row detection.

Windows are ``[start, end)`` with starts aligned to the epoch.  Sliding
windows are computed from per-slide pre-aggregates (one row per slot and
key) that are then copied to the few windows covering each slot, so the
copy fan-out applies to aggregated rows, never to raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.timing import MICROS, bucket_index, index_start
from streamlens.operators.ordered import cumulative


def with_seen(df: DataFrame, order: str = "msgid", ts: str = "ts", span=None) -> DataFrame:
    """Add ``seen``: the greatest ``ts`` over all rows earlier in ``order``."""
    out = cumulative(df, [order], {"_seen": ("max", F.unix_micros(ts))}, inclusive=False, span=span)
    return out.withColumn("seen", F.timestamp_micros("_seen")).drop("_seen")


def drop_late(df: DataFrame, lag_seconds: float, order: str = "msgid", ts: str = "ts",
              span=None) -> DataFrame:
    """Keep rows no more than ``lag_seconds`` behind the event time seen before them."""
    seen = with_seen(df, order, ts, span)
    late = F.unix_micros("seen") - F.unix_micros(ts) > int(lag_seconds * MICROS)
    return seen.where(F.col("seen").isNull() | ~late).drop("seen")


def slot_counts(occurrences: DataFrame, ts: str, key: str, seconds: int,
                weight: Column | None = None) -> DataFrame:
    """Per key and slot (bucket number ``slot``): occurrence count or weight sum."""
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (occurrences.groupBy(bucket_index(ts, seconds).alias("slot"), key)
            .agg(w.cast("long").alias("count")))


def sliding_from_slots(slots: DataFrame, keys: list[str], slots_per_window: int) -> DataFrame:
    """Sum slot counts into windows made of ``slots_per_window`` slots.

    A window is named by its last slot ``end_slot``; slot s contributes to
    windows ending at s, s+1, ..., s+slots_per_window-1.
    """
    ends = F.sequence(F.col("slot"), F.col("slot") + (slots_per_window - 1))
    return (slots.select(F.explode(ends).alias("end_slot"), *keys, "count")
            .groupBy("end_slot", *keys).agg(F.sum("count").cast("long").alias("count")))


def sliding_sum(df: DataFrame, ts: str, value: str, length: int, slide: int) -> DataFrame:
    """Rows and value sums in windows ``[e - length, e)`` with e a multiple of slide."""
    win = F.window(ts, f"{length} seconds", f"{slide} seconds", f"{(-length) % slide} seconds")
    return (df.groupBy(win.alias("w"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce(F.col(value), F.lit(0))).cast("long").alias("sum"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows", "sum"))


def rolling_count(occurrences: DataFrame, ts: str, key: str, length: int = 300, emit: int = 60) -> DataFrame:
    """Rolling per-key counts over ``length`` seconds, emitted every ``emit``.

    Window ends run from the end of the slot holding the least ts to the
    end of the slot holding the greatest.  A key appears while its count is
    positive, and once more with count 0 in the first window after it drops
    out.  ``span_s`` is the part of the window covered since the first slot.
    """
    if length // emit < 2:
        raise ValueError("a rolling window needs at least two slots")
    nslots = length // emit
    slots = slot_counts(occurrences, ts, key, emit)
    bounds = slots.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi")).first()
    if bounds["lo"] is None:
        return occurrences.sparkSession.createDataFrame(
            [], "window_end timestamp, " + f"{key} string, count long, span_s long")
    lo, hi = bounds["lo"], bounds["hi"]
    # A weight-0 copy one slide after the slot's last window yields the final zero.
    live = F.transform(F.sequence(F.lit(0), F.lit(nslots - 1)),
                       lambda i: F.struct((F.col("slot") + i).alias("end_slot"), F.col("count").alias("w")))
    zero = F.array(F.struct((F.col("slot") + nslots).alias("end_slot"), F.lit(0).cast("long").alias("w")))
    rows = (slots.select(key, F.inline(F.concat(live, zero)))
            .where(F.col("end_slot") <= hi)
            .groupBy("end_slot", key).agg(F.sum("w").cast("long").alias("count")))
    window_end = index_start(F.col("end_slot") + 1, emit)
    span = F.least(F.lit(length).cast("long"), ((F.col("end_slot") + 1 - lo) * emit).cast("long"))
    return rows.select(window_end.alias("window_end"), key, "count", span.alias("span_s"))
