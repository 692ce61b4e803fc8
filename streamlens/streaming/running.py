"""Running values over an ordered stream, resumed from stored state after a restart.

Each micro-batch computes its values with the range-split scans that batch jobs
use, starting from the state that the micro-batch before it left.  Its rows
and its state are written under its own number and count once it is committed,
so one that runs again after a failure replaces its own files only.

Messages reach the stream in rising ``msgid`` order over micro-batches.  One that
is not beyond the last message counted was delivered again and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators import batches
from streamlens.operators.ordered import count_windows, cumulative, number_rows, span_of
from streamlens.sources.tables import readings_once
from streamlens.streaming.state import SnapshotStore

SUMS = "mark long, sum long, total long"
SOURCE_SUMS = "source_id long, mark long, sum long"
SOURCE_COUNTS = "source_id long, mark long, count long"
WINDOW_ROWS = "mark long, n long, value long, total long"

Step = Callable[[DataFrame, DataFrame], DataFrame]
Keep = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


def running_stream(stream: DataFrame, store: SnapshotStore, step: Step, keep: Keep, checkpoint: str, trigger_once: bool = True):
    """Store ``step(rows, state)`` of every micro-batch, and ``keep(rows, result, state)`` as the state for the next.

    The state has a column ``mark``, the last ``msgid`` counted.
    """
    def commit(batch: DataFrame, batch_id: int) -> None:
        state = store.read(store.last_committed(before=batch_id))
        mark = state.agg(F.max("mark")).first()[0]
        fresh = batch if mark is None else batch.where(F.col("msgid") > mark)
        path = f"{store.root}/rows/micro_batch={batch_id}"
        result = step(fresh, state)
        result.write.mode("overwrite").parquet(path)
        store.commit(batch_id, keep(fresh, store.spark.read.schema(result.schema).parquet(path), state))

    writer = stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def stored_rows(store: SnapshotStore) -> DataFrame:
    """The rows of all committed micro-batches."""
    return store.spark.read.parquet(f"{store.root}/rows").where(F.col("micro_batch") <= store.last_committed()).drop("micro_batch")


def _latest(rows: DataFrame, state: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """For each key, the row of either table with the greatest mark."""
    fields = ["mark", *[c for c in state.columns if c not in ("mark", *keys)]]
    both = state.select(*keys, *fields).unionByName(rows.select(*keys, *fields))
    return both.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("last")).where("last is not null").select(*keys, "last.*")


def _values(rows: DataFrame, *columns: str) -> DataFrame:
    """Each message once, with 0 for a missing value."""
    return readings_once(rows, ["value", *columns]).select("msgid", "value", *columns, F.coalesce("value", F.lit(0)).alias("_amount"))


def sums_and_their_sums(rows: DataFrame, state: DataFrame) -> DataFrame:
    """The running sum of values at each message, and the running sum of those sums."""
    last = state.first()
    before, total = (last["sum"], last["total"]) if last else (0, 0)
    span = span_of(rows, "msgid")
    sums = cumulative(_values(rows), ["msgid"], {"sum": ("sum", F.col("_amount"))}, span=span).withColumn("sum", F.col("sum") + before)
    both = cumulative(sums, ["msgid"], {"total": ("sum", F.col("sum"))}, span=span)
    return both.select("msgid", "value", F.col("sum").cast("long"), (F.col("total") + total).cast("long").alias("total"))


def keep_sums(rows: DataFrame, result: DataFrame, state: DataFrame) -> DataFrame:
    return _latest(result.withColumnRenamed("msgid", "mark"), state)


def source_sums(rows: DataFrame, state: DataFrame) -> DataFrame:
    """The running sum of its source's values at each message."""
    sums = cumulative(_values(rows, "source_id"), ["msgid"], {"sum": ("sum", F.col("_amount"))}, keys=["source_id"], span=span_of(rows, "msgid"))
    before = state.select("source_id", F.col("sum").alias("_before"))
    return sums.join(before, "source_id", "left").select(
        "msgid", "source_id", (F.col("sum") + F.coalesce("_before", F.lit(0))).cast("long").alias("sum"))


def keep_source_sums(rows: DataFrame, result: DataFrame, state: DataFrame) -> DataFrame:
    return _latest(result.withColumnRenamed("msgid", "mark"), state, ["source_id"])


class CountWindows:
    """Every ``slide`` messages, the sum of the last ``length`` values, and the total of all these sums.

    The state holds the messages that later windows still reach back to, with
    their numbers, and the total so far.
    """

    def __init__(self, length: int, slide: int):
        self.length, self.slide = length, slide

    def step(self, rows: DataFrame, state: DataFrame) -> DataFrame:
        seen, total = state.agg(F.max("n"), F.max("total")).first()
        seen, total = seen or 0, total or 0
        fresh = number_rows(_values(rows), ["msgid"], span=span_of(rows, "msgid")).select((F.col("n") + seen).alias("n"), "value")
        upto = seen + rows.agg(F.count_distinct("msgid")).first()[0]
        windows = count_windows(state.select("n", "value").unionByName(fresh), "value", self.length, self.slide, total=upto)
        run = cumulative(windows.where(F.col("end_seq") > seen), ["end_seq"], {"total": ("sum", F.col("sum"))},
                         span=(seen, upto, (upto - seen) // self.slide + 1))
        return run.select("end_seq", "sum", (F.col("total") + total).cast("long").alias("total"))

    def keep(self, rows: DataFrame, result: DataFrame, state: DataFrame) -> DataFrame:
        seen, before = state.agg(F.max("n"), F.max_by("total", "n")).first()
        total = result.agg(F.max_by("total", "end_seq")).first()[0]
        upto = (seen or 0) + rows.agg(F.count_distinct("msgid")).first()[0]
        last = _values(rows).orderBy(F.desc("msgid")).limit(self.length).select(F.col("msgid").alias("mark"), "value")
        kept = state.select("mark", "value").unionByName(last).orderBy(F.desc("mark")).limit(self.length)
        place = F.row_number().over(Window.orderBy(F.desc("mark")))  # over ``length`` rows
        return kept.select("mark", (F.lit(upto + 1) - place).cast("long").alias("n"), "value",
                           F.lit(total if total is not None else before or 0).cast("long").alias("total"))


def sources_per_bucket(rows: DataFrame, state: DataFrame, width: int = 10) -> DataFrame:
    """After each delivery batch, the number of sources in every count bucket that it touched.

    A delivery batch must reach the stream within one micro-batch, as it does
    when it lies in one landed file.
    """
    before = state.select("source_id", F.col("count").alias("_before"))
    changes = (batches.keyed_count_changes(rows).join(before, "source_id", "left")
               .select("batch_id", "source_id", (F.col("count") + F.coalesce("_before", F.lit(0))).alias("count"),
                       F.when(F.col("prev_count").isNotNull() | F.col("_before").isNotNull(),
                              F.coalesce("prev_count", F.lit(0)) + F.coalesce("_before", F.lit(0))).alias("prev_count")))
    held = state.groupBy(F.expr(f"count div {width}").alias("bucket")).agg(F.count(F.lit(1)).alias("_held"))
    return batches.bucket_histogram(batches.bucket_deltas(changes, width=width), span=span_of(rows, "batch_id")).join(held, "bucket", "left").select(
        "batch_id", "bucket", (F.col("sources") + F.coalesce("_held", F.lit(0))).cast("long").alias("sources"))


def keep_source_counts(rows: DataFrame, result: DataFrame, state: DataFrame) -> DataFrame:
    counted = rows.select("source_id", "batch_id", "msgid").distinct().groupBy("source_id").agg(
        F.max("msgid").alias("mark"), F.count(F.lit(1)).alias("count"))
    return state.unionByName(counted).groupBy("source_id").agg(F.max("mark").alias("mark"), F.sum("count").alias("count"))
