"""Jobs over the post feed: tokenising, filtering, counting and time windows.

Posts are counted once per post_id (a re-delivered post is an exact copy).
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions import text as T
from streamlens.functions.timing import bucket_index, index_start
from streamlens.operators import extend, filters
from streamlens.operators.ordered import cumulative, span_of
from streamlens.operators.ranking import cumulative_top_half, first_n, top_n_per_group
from streamlens.operators.windows import rolling_count as rolling
from streamlens.operators.windows import sliding_from_slots, slot_counts as slots_of
from streamlens.sources.tables import posts_once, read_table

KEYWORDS = ("rain", "music", "coffee")


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_once(read_table(spark, tables_dir, "posts"))


def _pieces(posts: DataFrame, pieces, extra: Sequence[str] = ()) -> DataFrame:
    """One row per array element with its 0-based position."""
    return posts.select("post_id", *extra, F.posexplode(pieces).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def word_counts(posts: DataFrame) -> DataFrame:
    """Occurrences per single-space word (case and punctuation kept)."""
    words = posts.select(F.explode(T.split_space("text")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of each word of post texts, split on single spaces."""
    return word_counts(_posts(spark, tables_dir))


def filter_equals(spark: SparkSession, tables_dir: str, constant: str = "the") -> DataFrame:
    """Words exactly equal to a constant, case-sensitively."""
    return _pieces(_posts(spark, tables_dir), T.split_space("text")).where(F.col("word") == constant)


def filter_not_null(spark: SparkSession, tables_dir: str,
                    fields: Sequence[str] = ("text", "friends_count")) -> DataFrame:
    """Posts with no null in the chosen fields."""
    return _posts(spark, tables_dir).dropna(subset=list(fields)).select("post_id", *fields)


def filter_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts (lang exactly 'en')."""
    return filters.keep_language(_posts(spark, tables_dir)).select("post_id", "lang", "text")


def filter_keywords(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Posts with a normalised token equal to a keyword, and the keywords matched."""
    return filters.keep_keywords(_posts(spark, tables_dir), list(keywords)).select("post_id", "matched")


def _run_words(posts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Whitespace runs normalised, keeping the run position; empties dropped."""
    runs = _pieces(posts, T.whitespace_runs("text"), extra)
    return runs.withColumn("word", T.normalize("word")).where(F.col("word") != "")


def filter_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised words without stop words, repeats kept."""
    return filters.drop_stop_words(_run_words(_posts(spark, tables_dir)))


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case ASCII-letter words, positions counted among kept words."""
    return _pieces(_posts(spark, tables_dir), T.normalized_words("text"))


def split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-space tokens under each rule for empty tokens."""
    posts = _posts(spark, tables_dir).where(F.col("text").isNotNull())
    modes = F.array(*[F.struct(F.lit(m).alias("mode"), T.split_space("text", m).alias("pieces"))
                      for m in T.EMPTIES])
    per_mode = posts.select("post_id", F.inline(modes))
    return per_mode.select("mode", "post_id", F.posexplode("pieces").alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def upper_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each single-space word upper-cased by full Unicode case mapping."""
    return _pieces(_posts(spark, tables_dir), T.split_space("text")).withColumn("word", T.upper_full("word"))


def append_suffix(spark: SparkSession, tables_dir: str, suffix: str = "!!!", stages: int = 2) -> DataFrame:
    """Each whitespace-run word with the suffix appended by a chain of stages."""
    words = _pieces(_posts(spark, tables_dir), T.whitespace_runs("text"))
    for _ in range(stages):
        words = words.withColumn("word", F.concat("word", F.lit(suffix)))
    return words


def explode_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hashtag, in list order."""
    posts = _posts(spark, tables_dir)
    return posts.select("post_id", F.posexplode("hashtags").alias("pos", "hashtag")) \
        .withColumn("pos", F.col("pos").cast("int"))


def text_record(text) -> F.Column:
    """Archive record: the text, then a separator line of two pipes."""
    return F.concat(text if not isinstance(text, str) else F.col(text), F.lit("\n||\n"))


def post_text_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's text as an archive record ending with a separator line."""
    return _posts(spark, tables_dir).select("post_id", text_record("text").alias("record"))


def udf_map_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user's map (upper-case) and predicate (equals THE) on each word."""
    words = _pieces(_posts(spark, tables_dir), T.split_space("text"))
    return extend.map_filter(words, "word", T.upper_full, lambda w: w == "THE")


def _split_keep(pdf: pd.DataFrame) -> pd.DataFrame:
    """User flat-map: split on single spaces, keeping every piece."""
    rows = pdf.dropna(subset=["text"])
    pieces = rows["text"].str.split(" ", regex=False)
    out = pd.DataFrame({"post_id": rows["post_id"], "word": pieces}).explode("word")
    out["pos"] = out.groupby(level=0).cumcount().astype("int32")
    return out[["post_id", "pos", "word"]].reset_index(drop=True)


def udtf_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user's one-to-many split of post texts, run on Arrow batches."""
    posts = _posts(spark, tables_dir).select("post_id", "text")
    return extend.flat_map(posts, _split_keep, "post_id long, pos int, word string")


def running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's count so far at every occurrence, in arrival order."""
    words = _pieces(_posts(spark, tables_dir), T.whitespace_runs("text"), extra=["received_at"])
    span = span_of(read_table(spark, tables_dir, "posts"), "received_at")
    counted = cumulative(words, ["received_at", "post_id", "pos"],
                         {"count": ("sum", F.lit(1).cast("long"))}, keys=["word"], span=span)
    return counted.select("post_id", "pos", "word", "count")


def filter_blocklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised words not blocked by the blocklist version in force at the post's time."""
    blocklist = read_table(spark, tables_dir, "blocklist")
    latest = read_table(spark, tables_dir, "posts").agg(F.max(F.unix_micros("ts"))).first()[0]
    posts = _posts(spark, tables_dir).select("post_id", "ts", "text")
    words = _run_words(filters.versions_in_force(posts, "ts", blocklist, latest), extra=["version"])
    return filters.drop_blocked(words, blocklist).select("post_id", "pos", "word")


def blocklist_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the words that pass the blocklist in force."""
    return filter_blocklist(spark, tables_dir).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def union_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, tags and thresholds as one stream, each row tagged with its origin."""
    posts = read_table(spark, tables_dir, "posts").select(
        F.lit("posts").alias("source"), "ts", "post_id", "user_id", "lang", "text", "friends_count", "hashtags")
    tags = read_table(spark, tables_dir, "tag_events").select(F.lit("tags").alias("source"), "ts", "seq", "tag")
    thresholds = read_table(spark, tables_dir, "thresholds").select(
        F.lit("thresholds").alias("source"), "ts", "seq", "threshold")
    merged = posts.unionByName(tags, allowMissingColumns=True).unionByName(thresholds, allowMissingColumns=True)
    return merged.select("source", "ts", "seq", "tag", "threshold", "post_id", "user_id", "lang", "text",
                         "friends_count", "hashtags")


def stream_limit(spark: SparkSession, tables_dir: str, limit: int = 500_000) -> DataFrame:
    """The first ``limit`` post rows by arrival (repeats count), a global limit."""
    posts = read_table(spark, tables_dir, "posts").select("post_id", "received_at", "text")
    return first_n(posts, ["received_at", "post_id"], limit)


def stream_tap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts passed through unchanged while their row count is observed."""
    from streamlens.streaming.sinks import tap
    return tap(read_table(spark, tables_dir, "posts"), "posts_tap")


def _hashtag_occurrences(posts: DataFrame, lower: bool = True) -> DataFrame:
    tags = F.explode("hashtags").alias("hashtag")
    occ = posts.select("ts", "post_id", tags)
    return occ.withColumn("hashtag", F.lower("hashtag")) if lower else occ


def slot_counts(spark: SparkSession, tables_dir: str, seconds: int = 60) -> DataFrame:
    """Lower-cased hashtag counts per one-minute slot."""
    counts = slots_of(_hashtag_occurrences(_posts(spark, tables_dir)), "ts", "hashtag", seconds)
    return counts.select(index_start("slot", seconds).alias("slot_start"), "hashtag", "count")


def rolling_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag counts over five minutes, every minute, with a final zero."""
    return rolling(_hashtag_occurrences(_posts(spark, tables_dir)), "ts", "hashtag", 300, 60)


def rolling_count_skewed(spark: SparkSession, tables_dir: str, salts: int = 8) -> DataFrame:
    """Posts per author in 9 s windows every 3 s, with hot authors salted.

    Counts are first taken per 3 s slot, author and salt (a hash of the
    post id), so a very busy author is spread over ``salts`` tasks; the
    partial counts are then summed per slot and author, and slots are summed
    into windows.  The salt never changes a count.
    """
    posts = _posts(spark, tables_dir).select("ts", "user_id", "post_id")
    salted = (posts.groupBy(bucket_index("ts", 3).alias("slot"), "user_id",
                            F.pmod(F.xxhash64("post_id"), F.lit(salts)).alias("_salt"))
              .agg(F.count(F.lit(1)).alias("count")))
    per_slot = salted.groupBy("slot", "user_id").agg(F.sum("count").cast("long").alias("count"))
    wins = sliding_from_slots(per_slot, ["user_id"], 3)
    start = index_start(F.col("end_slot") - 2, 3)
    return wins.select(start.alias("window_start"), index_start(F.col("end_slot") + 1, 3).alias("window_end"),
                       "user_id", "count")


def rolling_top_words(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Top five lower-cased hashtags of the last 9 s, every 3 s."""
    slots = slots_of(_hashtag_occurrences(_posts(spark, tables_dir)), "ts", "hashtag", 3)
    wins = sliding_from_slots(slots, ["hashtag"], 3)
    ranked = top_n_per_group(wins, ["end_slot"], "hashtag", "count", n)
    return ranked.select(index_start(F.col("end_slot") - 2, 3).alias("window_start"),
                         index_start(F.col("end_slot") + 1, 3).alias("window_end"),
                         F.col("rank").cast("int"), "hashtag", "count")


def _hashtag_totals(posts: DataFrame, seconds: int) -> DataFrame:
    """Hashtag occurrences per slot, pre-aggregated per post (no explode)."""
    per_post = posts.select("ts", F.coalesce(F.size("hashtags"), F.lit(0)).alias("_n")).where("_n > 0")
    return per_post.groupBy(bucket_index("ts", seconds).alias("slot")) \
        .agg(F.sum("_n").cast("long").alias("count"))


def time_window_tumbling(spark: SparkSession, tables_dir: str, seconds: int = 3) -> DataFrame:
    """Hashtag occurrences in adjacent 3 s windows."""
    per = _hashtag_totals(_posts(spark, tables_dir), seconds)
    return per.select(index_start("slot", seconds).alias("window_start"),
                      index_start(F.col("slot") + 1, seconds).alias("window_end"), "count")


def time_window_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag occurrences in 6 s windows every 3 s."""
    per = _hashtag_totals(_posts(spark, tables_dir), 3)
    wins = sliding_from_slots(per.withColumn("_k", F.lit(0)), ["_k"], 2)
    return wins.select(index_start(F.col("end_slot") - 1, 3).alias("window_start"),
                       index_start(F.col("end_slot") + 1, 3).alias("window_end"), "count")


def top_fraction(spark: SparkSession, tables_dir: str, seconds: int = 30) -> DataFrame:
    """After each 30 s window, the more frequent half of all words seen so far."""
    words = filters.drop_stop_words(_run_words(_posts(spark, tables_dir), extra=["ts"]))
    w = bucket_index("ts", seconds)
    incs = words.select(w.alias("w"), "word", F.lit(1).cast("long").alias("inc"))
    bounds = read_table(spark, tables_dir, "posts").agg(F.min(w).alias("lo"), F.max(w).alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "window_start timestamp, word string, count long, rank int")
    ranked = cumulative_top_half(incs, bounds["lo"], bounds["hi"])
    return ranked.select(index_start("w", seconds).alias("window_start"), "word", "count", "rank")


def project_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only seq, the vehicle's name and the whole driver record."""
    return read_table(spark, tables_dir, "vehicles").select(
        "seq", F.col("vehicle.name").alias("vehicle_name"), "driver")


def batch_arg_extreme_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: slowest, fastest, least and most efficient vehicle report."""
    from streamlens.operators.batches import arg_extreme
    vehicles = read_table(spark, tables_dir, "vehicles")
    speed, eff = F.col("vehicle.max_speed"), F.col("vehicle.efficiency")
    has = F.col("vehicle").isNotNull()
    kinds = {"slowest": ("min", speed, has), "fastest": ("max", speed, has),
             "least_efficient": ("min", eff, has), "most_efficient": ("max", eff, has)}
    return arg_extreme(vehicles, "batch_id", kinds, tie="seq", fields=["seq", "vehicle", "driver"])
