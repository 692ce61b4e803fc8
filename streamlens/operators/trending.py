"""Control-stream driven filtering of posts: sampled tags and friend-count
thresholds per 30-second window, tag matches and trending words.

The control streams are small next to the posts, and every lookup is an
equi-join on the window number: the tag set of a window, and the threshold
in force at its end, carried forward from earlier windows by a range-split
running maximum (``operators.ordered.cumulative``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions import text as T
from streamlens.functions.timing import bucket_index, index_start
from streamlens.operators.ordered import cumulative
from streamlens.operators.ranking import cumulative_top_half
from streamlens.operators.sizing import broadcast_span

WINDOW_SECONDS = 30


def window_tags(tag_events: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Distinct sampled tags per window ``w``, compared exactly."""
    return tag_events.select(bucket_index("ts", seconds).alias("w"), "tag").distinct()


def window_span(seconds: int, *tables: DataFrame, ts: str = "ts") -> tuple[int | None, int | None]:
    """Least and greatest window number over the ``ts`` columns of tables.

    Pass raw tables: a min/max over one column is a cheap scan.
    """
    w = bucket_index(ts, seconds)
    spans = [t.agg(F.min(w).alias("lo"), F.max(w).alias("hi")) for t in tables]
    union = spans[0]
    for other in spans[1:]:
        union = union.unionByName(other)
    row = union.agg(F.min("lo"), F.max("hi")).first()
    return row[0], row[1]


def window_thresholds(thresholds: DataFrame, lo: int, hi: int, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Threshold in force at the end of every window ``w`` from ``lo`` to ``hi``.

    The last non-null threshold (greatest ts, then seq) with ts before the
    window end, carried over windows without one; 0 before the first.  One
    row per window: the table grows with the time span, not the data.
    """
    latest = (thresholds.where(F.col("threshold").isNotNull())
              .groupBy(bucket_index("ts", seconds).alias("w"))
              .agg(F.max(F.struct("ts", "seq", "threshold")).alias("_last")))
    spine = thresholds.sparkSession.range(lo, hi + 1).withColumnRenamed("id", "w").join(latest, "w", "left")
    carried = cumulative(spine, ["w"], {"_in_force": ("max", F.col("_last"))}, span=(lo, hi, hi - lo + 1))
    return carried.select("w", F.coalesce(F.col("_in_force.threshold"), F.lit(0)).cast("int").alias("threshold"))


def above_threshold(posts: DataFrame, thresholds: DataFrame, seconds: int = WINDOW_SECONDS,
                    span: tuple[int, int] | None = None) -> DataFrame:
    """Posts (with window ``w``) whose friends_count exceeds their window's threshold.

    ``span`` is the (first, last) window number to cover; by default it is
    taken from the posts and thresholds given.
    """
    lo, hi = span if span is not None else window_span(seconds, posts, thresholds)
    windowed = posts.withColumn("w", bucket_index("ts", seconds))
    if lo is None:
        return windowed.withColumn("threshold", F.lit(0)).where(F.col("friends_count") > 0)
    per_window = window_thresholds(thresholds, lo, hi, seconds)
    return windowed.join(broadcast_span(per_window, lo, hi), "w").where(F.col("friends_count") > F.col("threshold"))


def tag_matches(posts: DataFrame, tag_events: DataFrame, thresholds: DataFrame,
                seconds: int = WINDOW_SECONDS, extra=(), span: tuple[int, int] | None = None) -> DataFrame:
    """Every (English post, hashtag position, window tag) match.

    A match needs lang exactly 'en', friends_count above the window's
    threshold, and a lower-cased hashtag that contains the tag or is
    contained in it.  A post matching several times yields several rows.
    """
    english = posts.where(F.col("lang") == "en")
    qualified = above_threshold(english, thresholds, seconds, span)
    tags = window_tags(tag_events, seconds).withColumnRenamed("w", "_tw")
    hashtags = qualified.select("w", "post_id", "threshold", "text", *extra,
                               F.posexplode("hashtags").alias("pos", "hashtag"))
    low, tag = F.lower(F.col("hashtag")), F.col("tag")
    joined = hashtags.join(tags, on=[F.col("w") == F.col("_tw"), low.contains(tag) | tag.contains(low)])
    return joined.select("w", "post_id", F.col("pos").cast("int"), "hashtag", "tag",
                         "threshold", "text", *extra)


def trending_increments(matches: DataFrame) -> DataFrame:
    """Word increments per window: each match adds all tokens of its post."""
    words = F.filter(T.normalized_words("text"), lambda w: ~w.isin(list(T.STOP_WORDS)))
    return (matches.select("w", F.explode(words).alias("word"))
            .groupBy("w", "word").agg(F.count(F.lit(1)).cast("long").alias("inc")))


def trending_words(posts: DataFrame, tag_events: DataFrame, thresholds: DataFrame,
                   seconds: int = WINDOW_SECONDS, span: tuple[int, int] | None = None) -> DataFrame:
    """Per window, the more frequent half of all words matched so far.

    Every window from the earliest to the latest ts of the three inputs is
    reported (``span``, computed from the inputs when not given).
    """
    lo, hi = span if span is not None else window_span(seconds, posts, tag_events, thresholds)
    if lo is None:
        return posts.sparkSession.createDataFrame(
            [], "window_start timestamp, window_end timestamp, word string, count long, rank int")
    matches = tag_matches(posts, tag_events, thresholds, seconds, span=(lo, hi))
    ranked = cumulative_top_half(trending_increments(matches), lo, hi)
    return ranked.select(index_start("w", seconds).alias("window_start"),
                         index_start(F.col("w") + 1, seconds).alias("window_end"), "word", "count", "rank")


def window_collect(tag_events: DataFrame, matches: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window holding a tag: its distinct tags and the sorted matched texts."""
    tags = (tag_events.groupBy(bucket_index("ts", seconds).alias("w"))
            .agg(F.array_sort(F.collect_set("tag")).alias("tags")))
    texts = (matches.groupBy("w")
             .agg(F.array_sort(F.collect_list("text")).alias("texts"), F.count(F.lit(1)).alias("matches")))
    return (tags.join(texts, "w", "left")
            .select(index_start("w", seconds).alias("window_start"), "tags",
                    F.coalesce("texts", F.array().cast("array<string>")).alias("texts"),
                    F.coalesce("matches", F.lit(0)).cast("long").alias("matches")))
