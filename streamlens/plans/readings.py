"""Jobs over the ``readings`` table: delivery batches, ordered scans, windows.

Readings arrive in micro-batches; a replayed batch comes again whole under a
higher attempt.  Every job counts a message once (first delivery), so its
result is the same however often batches were replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import batches, extend
from streamlens.operators.audit import out_of_sequence
from streamlens.operators.ordered import (count_windows, cumulative, int_div, lag_over, number_rows,
                                          span_of, tumbling_count_blocks)
from streamlens.sources.tables import read_table, readings_once


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def _msgid_span(spark: SparkSession, tables_dir: str):
    """Span of msgid over the raw readings (bounds the de-duplicated ones)."""
    return span_of(_readings(spark, tables_dir), "msgid")


def _numbered_with_total(spark: SparkSession, tables_dir: str):
    """Readings once per msgid, numbered 1, 2, ... in msgid order, and their number."""
    once = readings_once(_readings(spark, tables_dir), ["msgid", "value"]).select("msgid", "value")
    total = _readings(spark, tables_dir).agg(F.count_distinct("msgid")).first()[0]
    return number_rows(once, ["msgid"], span=_msgid_span(spark, tables_dir)), total


def _numbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _numbered_with_total(spark, tables_dir)[0]


def replay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message: its first delivery, with all fields unchanged."""
    return readings_once(_readings(spark, tables_dir), [
        "msgid", "batch_id", "attempt", "ts", "source_id", "counter", "value", "shard"]).select(
        "msgid", "batch_id", "attempt", "ts", "source_id", "counter", "value", "shard")


def global_count_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per delivery batch and the running total, replays counted once."""
    return batches.global_count_by_batch(_readings(spark, tables_dir))


def keyed_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and source: the new running count and the previous one."""
    return batches.keyed_count_changes(_readings(spark, tables_dir))


def bucket_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of sources between count buckets of width 10."""
    return batches.bucket_deltas(keyed_count_changes(spark, tables_dir))


def bucket_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources per count bucket after each batch, for the buckets it touched."""
    return batches.bucket_histogram(bucket_deltas(spark, tables_dir),
                                    span=span_of(_readings(spark, tables_dir), "batch_id"))


def idempotent_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch applied once to a stored running total of values."""
    return batches.idempotent_totals(_readings(spark, tables_dir))


def batch_arg_extreme(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole readings with the least and greatest value per batch."""
    content = batches.batch_content(_readings(spark, tables_dir))
    value = F.col("value")
    kinds = {"min": ("min", value, F.lit(True)), "max": ("max", value, F.lit(True))}
    return batches.arg_extreme(content, "batch_id", kinds, tie="msgid",
                               fields=["msgid", "source_id", "value", "ts"])


def merge_latest_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-shard partial counts merged by keeping each shard's latest.

    A shard's partial for a source is its running count; the merger's sum of
    each shard's latest partial at a message equals the source's running
    count at that message, which is computed directly per source.
    """
    cols = ["msgid", "source_id", "shard"]
    once = readings_once(_readings(spark, tables_dir), cols).select(*cols)
    one = F.lit(1).cast("long")
    span = _msgid_span(spark, tables_dir)
    parts = cumulative(once, ["msgid"], {"partial": ("sum", one)}, keys=["source_id", "shard"], span=span)
    merged = cumulative(parts, ["msgid"], {"count": ("sum", one)}, keys=["source_id"], span=span)
    return merged.select("msgid", "source_id", "shard", "partial", "count")


def running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sum of values in msgid order, and the running sum of those sums."""
    once = readings_once(_readings(spark, tables_dir), ["msgid", "value"]).select("msgid", "value")
    span = _msgid_span(spark, tables_dir)
    first = cumulative(once, ["msgid"], {"sum": ("sum", F.coalesce("value", F.lit(0)))}, span=span)
    second = cumulative(first, ["msgid"], {"total": ("sum", F.col("sum"))}, span=span)
    return second.select("msgid", "value", F.col("sum").cast("long"), F.col("total").cast("long"))


def count_window_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 10 readings, the row count and value sum of the last 30."""
    numbered, total = _numbered_with_total(spark, tables_dir)
    return count_windows(numbered, "value", 30, 10, total=total)


def count_window_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer average of each full block of three consecutive readings."""
    blocks = tumbling_count_blocks(_numbered(spark, tables_dir), "value", 3)
    return blocks.where("rows = 3").select("block", int_div("sum", 3).alias("avg"))


def count_window_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 3 readings, the sum of the last 5, added to a lasting total."""
    numbered, total = _numbered_with_total(spark, tables_dir)
    wins = count_windows(numbered, "value", 5, 3, total=total)
    return cumulative(wins, ["end_seq"], {"total": ("sum", F.col("sum"))}, span=(3, max(total, 3), total // 3)) \
        .select("end_seq", "sum", F.col("total").cast("long"))


def smoothed_window_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30/10 sliding sums, averaged over each full block of three sums."""
    numbered, total = _numbered_with_total(spark, tables_dir)
    wins = count_windows(numbered, "value", 30, 10, total=total)
    k = (F.col("end_seq") / 10).cast("long")
    blocks = (wins.groupBy(((k - 1) / 3).cast("long").alias("_b"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("sum").alias("s")))
    return blocks.where("n = 3").select((F.col("_b") + 1).alias("block"), int_div("s", 3).alias("avg"))


def window_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30/10 count window: what entered, what left, and the running sum."""
    blocks = tumbling_count_blocks(_numbered(spark, tables_dir), "value", 10) \
        .where("rows = 10").select((F.col("block") * 10).alias("end_seq"), F.col("sum").alias("added"))
    leaving = blocks.select((F.col("end_seq") + 30).alias("end_seq"), F.col("added").alias("expired"))
    moves = blocks.join(leaving, "end_seq", "left").select(
        "end_seq", "added", F.coalesce("expired", F.lit(0)).cast("long").alias("expired"))
    return cumulative(moves, ["end_seq"], {"sum": ("sum", F.col("added") - F.col("expired"))}) \
        .select("end_seq", "added", "expired", F.col("sum").cast("long"))


def sequence_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that break each source's 0, 1, 2, ... counter order.

    A failed reading leaves the expected value where it was, so after a gap
    every reading fails until the missing number arrives.
    """
    cols = ["msgid", "source_id", "counter"]
    once = readings_once(_readings(spark, tables_dir), cols).select(*cols)
    return out_of_sequence(once, "source_id", "msgid", "counter", span=_msgid_span(spark, tables_dir))


def nth_last_age(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Whole seconds since the source's Nth most recent reading (or the start)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    cols = ["msgid", "source_id", "ts"]
    once = readings_once(_readings(spark, tables_dir), cols).select(*cols)
    start = _readings(spark, tables_dir).agg(F.min("ts")).first()[0]
    if n > 1:
        aged = lag_over(once, ["source_id"], ["ts", "msgid"], "ts", n - 1, "_mark",
                        span=span_of(_readings(spark, tables_dir), "ts"))
    else:
        aged = once.withColumn("_mark", F.col("ts"))
    since = F.coalesce(F.col("_mark"), F.lit(start))
    age = F.floor((F.unix_micros("ts") - F.unix_micros(since)) / 1_000_000).cast("long")
    return aged.select("msgid", "source_id", "ts", age.alias("age_s"))


def top_n(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top sources by their latest running count, with the batch it came from."""
    from streamlens.operators.ranking import top_n as rank_top
    changes = keyed_count_changes(spark, tables_dir)
    latest = changes.groupBy("source_id").agg(
        F.max_by("count", "batch_id").alias("count"), F.max("batch_id").alias("last_batch_id"))
    return rank_top(latest, "source_id", "count", n, extra=["last_batch_id"])


def top_n_merge(spark: SparkSession, tables_dir: str, n: int = 10, rankers: int = 4) -> DataFrame:
    """Per-ranker entries merged into one top-N; a later entry replaces an earlier."""
    from streamlens.operators.ranking import merge_rankings
    entries = (keyed_count_changes(spark, tables_dir)
               .select("source_id", "count", F.col("batch_id").alias("seq"),
                       F.pmod("source_id", F.lit(rankers)).alias("ranker")))
    return merge_rankings(entries, "source_id", "count", "seq", n)


def udaf_combiner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user's associative aggregate (start, combine, zero) per source: a sum."""
    once = readings_once(_readings(spark, tables_dir), ["source_id", "value"]) \
        .select("source_id", F.coalesce("value", F.lit(0)).cast("long").alias("value"))
    return extend.combine_by_key(
        once, "source_id", "value",
        start=lambda v: v,
        combine=lambda a, b: a + b,
        zero=0, out="total")


def udf_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User code run once over all readings of each delivery batch."""
    import pandas as pd

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        vals = pdf.loc[pdf["known"], "value"]
        avg = None
        if not vals.empty:
            total = int(vals.sum())
            avg = abs(total) // len(vals) * (1 if total >= 0 else -1)
        return pd.DataFrame({"batch_id": [int(pdf["batch_id"].iloc[0])], "rows": [len(pdf)],
                             "sources": [int(pdf["source_id"].nunique())], "avg": [avg]})

    content = batches.batch_content(_readings(spark, tables_dir)).select(
        "batch_id", "source_id", F.coalesce("value", F.lit(0)).cast("long").alias("value"),
        F.col("value").isNotNull().alias("known"))  # a null would turn the batch's integers into doubles
    return extend.per_group(content, "batch_id", summarize,
                            "batch_id long, rows long, sources long, avg long")


def stateful_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running value sum per source in msgid order (the state a restart resumes)."""
    cols = ["msgid", "source_id", "value"]
    once = readings_once(_readings(spark, tables_dir), cols).select(*cols)
    sums = cumulative(once, ["msgid"], {"sum": ("sum", F.coalesce("value", F.lit(0)))},
                      keys=["source_id"], span=_msgid_span(spark, tables_dir))
    return sums.select("msgid", "source_id", F.col("sum").cast("long"))


def late_data(spark: SparkSession, tables_dir: str, lag_seconds: int = 5) -> DataFrame:
    """Readings more than ``lag_seconds`` behind the greatest event time seen before them."""
    from streamlens.operators.windows import with_seen
    seen = with_seen(readings_once(_readings(spark, tables_dir), ["msgid", "ts"]).select("msgid", "ts"),
                     span=_msgid_span(spark, tables_dir))
    behind = F.unix_micros("seen") - F.unix_micros("ts")
    return (seen.where(behind > lag_seconds * 1_000_000)
            .select("msgid", "ts", "seen", F.floor(behind / 1000).cast("long").alias("behind_ms")))


def event_time_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value sums in 5 s windows every 3 s by event time, late readings ignored."""
    from streamlens.operators.windows import drop_late, sliding_sum
    cols = ["msgid", "ts", "value"]
    once = readings_once(_readings(spark, tables_dir), cols).select(*cols)
    kept = drop_late(once, 5, span=_msgid_span(spark, tables_dir))
    return sliding_sum(kept, "ts", "value", length=5, slide=3)
