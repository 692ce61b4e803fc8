"""Jobs that write their results out: feed ingest, delimited archives,
per-window folders and fan-out of the trending computation.

Each job writes below a fresh folder of the checkpoint root and returns
what it wrote, read back where the format allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.timing import index_start
from streamlens.operators import filters
from streamlens.operators import trending as TR
from streamlens.operators.ranking import cumulative_top_half, first_n
from streamlens.plans.posts import KEYWORDS
from streamlens.session import work_dir
from streamlens.sources import feed
from streamlens.sources.tables import posts_once, read_table
from streamlens.streaming import sinks

RECORD_END = "\n||\n"


def post_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed posts parsed from landed JSON lines, one per post id; rejected
    lines are written with file name, line number and reason."""
    posts, rejected = feed.ingest_batch(read_table(spark, tables_dir, "feed_lines"))
    rejected.write.mode("overwrite").parquet(work_dir(spark, "post_ingest") + "/rejected")
    return posts


def delimited_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post rows as pipe-delimited records, written into files of about 5 MB."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    posts = read_table(spark, tables_dir, "posts")
    line = sinks.delimited([F.col("post_id"), sinks.utc_text(F.col("ts"), zone), F.col("user_id"),
                            F.col("lang"), F.col("text")])
    records = posts.select("post_id", line.alias("line"))
    sinks.write_text_files(records, "line", work_dir(spark, "delimited") + "/records")
    return records.select("post_id", F.concat("line", F.lit("\n")).alias("record"))


def keyword_archive(spark: SparkSession, tables_dir: str, keywords: Sequence[str] = KEYWORDS,
                    limit: int = 500_000) -> DataFrame:
    """The first ``limit`` English keyword posts by arrival, archived as records."""
    posts = posts_once(filters.keep_language(read_table(spark, tables_dir, "posts")))
    matched = posts.where(F.col("text").isNotNull())
    if keywords:
        matched = filters.keep_keywords(matched, list(keywords))
    first = first_n(matched.select("post_id", "received_at", "text"), ["received_at", "post_id"], limit)
    sinks.write_text_files(first, "text", work_dir(spark, "keyword_archive") + "/records", line_sep=RECORD_END)
    return first.select("post_id", "received_at", F.concat("text", F.lit(RECORD_END)).alias("record"))


def keyword_archive_stream(posts_stream: DataFrame, root: str, checkpoint: str,
                           keywords: Sequence[str] = KEYWORDS, limit: int = 500_000) -> int:
    """Archive English keyword posts from a stream until ``limit`` records.

    Each micro-batch's records go to text files of about 5 MB below
    ``root/rows``; the job stops once the limit is reached.  Returns the
    number of records written.
    """
    english = filters.keep_language(posts_stream).where(F.col("text").isNotNull())
    matched = filters.keep_keywords(english, list(keywords)) if keywords else english
    records = matched.select("post_id", "received_at", "text")

    def write(rows: DataFrame, folder: str) -> None:
        sinks.write_text_files(rows, "text", folder, line_sep=RECORD_END)

    return sinks.capped_stream(records, ["received_at", "post_id"], limit, write, root, checkpoint,
                               distinct_key="post_id")


def _matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = posts_once(read_table(spark, tables_dir, "posts").where(F.col("lang") == "en"))
    tags, thresholds = read_table(spark, tables_dir, "tag_events"), read_table(spark, tables_dir, "thresholds")
    span = TR.window_span(TR.WINDOW_SECONDS, read_table(spark, tables_dir, "posts"), thresholds)
    return TR.tag_matches(posts, tags, thresholds, span=span)


def window_file_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched post texts written into one folder per 30 s window, read back."""
    matches = _matches(spark, tables_dir).select(
        index_start("w", TR.WINDOW_SECONDS).alias("window_start"), "post_id", "pos", "tag",
        F.concat(F.coalesce("text", F.lit("")), F.lit(RECORD_END)).alias("record"))
    path = work_dir(spark, "windows") + "/matched"
    sinks.write_per_window(matches, "window_start", path)
    return spark.read.parquet(path).select("window_start", "post_id", "pos", "tag", "record")


def multi_sink_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pass of the trending computation sent to a posts output and a words output."""
    raw = read_table(spark, tables_dir, "posts")
    tags, thresholds = read_table(spark, tables_dir, "tag_events"), read_table(spark, tables_dir, "thresholds")
    lo, hi = TR.window_span(TR.WINDOW_SECONDS, raw, tags, thresholds)
    matches = TR.tag_matches(posts_once(raw.where(F.col("lang") == "en")), tags, thresholds, span=(lo, hi))
    run = work_dir(spark, "fanout")

    def posts_out(m: DataFrame) -> DataFrame:
        return m.select(F.lit("posts").alias("sink"), index_start("w", TR.WINDOW_SECONDS).alias("window_start"),
                        F.concat(F.coalesce("text", F.lit("")), F.lit(RECORD_END)).alias("value"))

    def words_out(m: DataFrame) -> DataFrame:
        ranked = cumulative_top_half(TR.trending_increments(m), lo, hi)
        return ranked.select(F.lit("words").alias("sink"), index_start("w", TR.WINDOW_SECONDS).alias("window_start"),
                             F.col("word").alias("value"))

    sinks.fan_out(matches, {"posts": (posts_out, f"{run}/posts"), "words": (words_out, f"{run}/words")})
    return spark.read.parquet(f"{run}/posts").unionByName(spark.read.parquet(f"{run}/words"))
