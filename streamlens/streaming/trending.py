"""The trending pipeline as a stream.

Posts, sampled tags and thresholds arrive as three streams, merged into one
tagged stream.  Each micro-batch:

1. stages its rows under ``stage/batch_id=<id>`` (overwritten on replay);
2. closes every window whose end is at least ``lag_seconds`` behind the
   greatest event time staged so far;
3. opens closed windows again from the first one that a late row changes,
   because counts are cumulative: that window's words count in all later ones;
4. computes these windows with the batch operators, seeding each word's count
   with the committed total, less what the reopened windows had added;
5. writes the windows' matched texts and trending words below a folder of this
   batch id, one folder per window, and commits which windows the batch holds.

Readers (``words``, ``matched_posts``) take every window from the last batch
that wrote it, so late rows are never left out, and a rerun replaces only its
own batch's folders.  After the input ends, ``close_all`` closes the remaining
windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.timing import bucket_index, index_start
from streamlens.operators import trending as TR
from streamlens.operators.ranking import cumulative_top_half
from streamlens.session import checkpoint_root
from streamlens.sources.tables import posts_once
from streamlens.streaming.state import SnapshotStore

UNION_SCHEMA = ("source string, ts timestamp, seq long, tag string, threshold int, post_id long, user_id long, "
                "lang string, text string, friends_count long, hashtags array<string>")
RECORD_END = "\n||\n"
# Windows from_w to to_w were last written by batch_id, when the greatest event time was max_us.
PARTS = "batch_id long, from_w long, to_w long, max_us long"


def tagged_union(posts: DataFrame, tags: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The three inputs (batch or streaming) as one stream with a ``source`` column."""
    p = posts.select(F.lit("posts").alias("source"), "ts", "post_id", "user_id", "lang", "text",
                     "friends_count", "hashtags")
    t = tags.select(F.lit("tags").alias("source"), "ts", "seq", "tag")
    h = thresholds.select(F.lit("thresholds").alias("source"), "ts", "seq", "threshold")
    merged = p.unionByName(t, allowMissingColumns=True).unionByName(h, allowMissingColumns=True)
    return merged.select(*[c.split(" ")[0] for c in UNION_SCHEMA.split(", ")])


class TrendingState:
    """Folders and committed state of one streaming trending job."""

    def __init__(self, spark: SparkSession, root: str, seconds: int = TR.WINDOW_SECONDS):
        self.spark, self.root, self.seconds = spark, root.rstrip("/"), seconds
        checkpoint_root(spark)
        self.counts = SnapshotStore(spark, f"{self.root}/counts", "word string, count long")
        self.progress = SnapshotStore(spark, f"{self.root}/progress", PARTS)

    def staged(self, upto: int) -> DataFrame:
        return (self.spark.read.schema(UNION_SCHEMA + ", batch_id long").parquet(f"{self.root}/stage")
                .where(F.col("batch_id") <= upto))

    def advance(self, batch_id: int, lag_seconds: float, close_all: bool = False) -> None:
        """Compute the windows that batch ``batch_id`` closes or changes, and commit it."""
        w = bucket_index("ts", self.seconds)
        matters = (F.col("source") != "posts") | (F.col("lang") == "en")
        new = self.staged(batch_id).where(F.col("batch_id") == batch_id).agg(
            F.min(w).alias("first"), F.min(F.when(matters, w)).alias("changed"),
            F.max(F.unix_micros("ts")).alias("max_us")).first()
        parts = self.progress.read(self.progress.last_committed(before=batch_id))
        old = parts.agg(F.min("from_w").alias("first"), F.max("to_w").alias("last"), F.max("max_us").alias("max_us")).first()
        if new["first"] is None and old["first"] is None:
            return
        first = min(x["first"] for x in (old, new) if x["first"] is not None)
        max_us = max(x["max_us"] for x in (old, new) if x["max_us"] is not None)
        last = first - 1 if old["last"] is None else old["last"]
        start = min(last + 1, last + 1 if new["changed"] is None else new["changed"])
        if old["first"] is not None and first < old["first"]:
            start = first
        width = self.seconds * 1_000_000
        due = max_us // width if close_all else (max_us - int(lag_seconds * 1_000_000)) // width - 1
        end = max(due, last)
        counts = self.counts.read(self.counts.last_committed(before=batch_id))
        if end >= start:
            counts = self._close(batch_id, first, start, end, self._counts_before(start, last, counts, parts))
        self.counts.commit(batch_id, counts)
        earlier = parts.where((F.col("from_w") < start) & (F.col("from_w") <= F.col("to_w"))).withColumn(
            "to_w", F.least("to_w", F.lit(start - 1)))
        self.progress.commit(batch_id, earlier.unionByName(
            self.spark.createDataFrame([(batch_id, start, end, max_us)], PARTS)))

    def _counts_before(self, start: int, last: int, counts: DataFrame, parts: DataFrame) -> DataFrame:
        """The committed counts without what windows from ``start`` on added to them."""
        if start > last:
            return counts
        added = self._current("increments", "w long, word string, inc long", F.col("w"), parts)
        undone = added.where(F.col("w") >= start).select("word", (-F.col("inc")).alias("count"))
        return (counts.unionByName(undone).groupBy("word").agg(F.sum("count").cast("long").alias("count"))
                .where(F.col("count") > 0))

    def _close(self, batch_id: int, first: int, start: int, end: int, before: DataFrame) -> DataFrame:
        """Write windows ``start`` to ``end``; returns the counts through the last of them."""
        staged = self.staged(batch_id)
        in_range = ((F.col("ts") >= index_start(F.lit(start).cast("long"), self.seconds))
                    & (F.col("ts") < index_start(F.lit(end + 1).cast("long"), self.seconds)))
        posts = posts_once(staged.where((F.col("source") == "posts") & (F.col("lang") == "en") & in_range)
                           .select("post_id", "ts", "user_id", "lang", "text", "friends_count", "hashtags"))
        tags = staged.where((F.col("source") == "tags") & in_range).select("seq", "ts", "tag")
        thresholds = staged.where(F.col("source") == "thresholds").select("seq", "ts", "threshold")
        matches = TR.tag_matches(posts, tags, thresholds, self.seconds, span=(first, end)).checkpoint(eager=True)
        self._folder(TR.trending_increments(matches), "increments", batch_id).save()
        added = self.spark.read.schema("w long, word string, inc long").parquet(
            f"{self.root}/increments/batch_id={batch_id}")
        incs = added.unionByName(before.select(F.lit(start).cast("long").alias("w"), "word", F.col("count").alias("inc")))
        ranked = cumulative_top_half(incs, start, end)
        window_start = index_start("w", self.seconds).alias("window_start")
        record = F.concat(F.coalesce("text", F.lit("")), F.lit(RECORD_END)).alias("record")
        for name, rows in (("matched_posts", matches.select(window_start, "post_id", "pos", "tag", record)),
                           ("words", ranked.select(window_start, "word", "count", "rank"))):
            self._folder(rows.hint("rebalance", "window_start"), name, batch_id).partitionBy("window_start").save()
        return incs.groupBy("word").agg(F.sum("inc").cast("long").alias("count"))

    def _folder(self, rows: DataFrame, name: str, batch_id: int) -> DataFrameWriter:
        return (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
                .option("path", f"{self.root}/{name}/batch_id={batch_id}").format("parquet"))

    def _current(self, name: str, schema: str, w: Column, parts: DataFrame) -> DataFrame:
        """Rows of each window from the last batch that wrote it."""
        rows = self.spark.read.schema(schema + ", batch_id long").parquet(f"{self.root}/{name}")
        held = parts.withColumnRenamed("batch_id", "of")
        return rows.join(held, (F.col("batch_id") == F.col("of")) & w.between(F.col("from_w"), F.col("to_w")), "left_semi")

    def matched_posts(self) -> DataFrame:
        """The committed matches, one row per window, post, hashtag and tag, with the post's text as a record."""
        return self._current("matched_posts", "post_id long, pos int, tag string, record string, window_start timestamp",
                             bucket_index("window_start", self.seconds), self.progress.latest()).drop("batch_id")

    def words(self) -> DataFrame:
        """The committed trending words, one row per window and word."""
        w = bucket_index("window_start", self.seconds)
        rows = self._current("words", "word string, count long, rank int, window_start timestamp", w, self.progress.latest())
        return rows.select("window_start", index_start(w + 1, self.seconds).alias("window_end"), "word", "count", "rank")


def trending_stream(stream: DataFrame, state: TrendingState, checkpoint: str, lag_seconds: float = 60,
                    trigger_once: bool = True):
    """Run the trending pipeline over a tagged union stream (see ``tagged_union``)."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("source").parquet(f"{state.root}/stage/batch_id={batch_id}")
        state.advance(batch_id, lag_seconds)

    writer = stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def close_all(state: TrendingState) -> None:
    """After the input has ended, close every remaining window."""
    last = state.progress.last_committed()
    state.advance((last if last is not None else -1) + 1, 0, close_all=True)
