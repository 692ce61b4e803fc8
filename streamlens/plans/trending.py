"""The trending pipeline: English posts filtered by each 30-second window's
sampled tags and friend-count threshold, and the words they make popular."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.timing import index_start
from streamlens.operators import trending as TR
from streamlens.sources.tables import posts_once, read_table


def _inputs(spark: SparkSession, tables_dir: str, english: bool = True):
    """Posts (once per id), tags and thresholds.  Repeated posts are exact
    copies, so the language filter can run before de-duplication, where
    the scan applies it."""
    posts = read_table(spark, tables_dir, "posts")
    if english:
        posts = posts.where(F.col("lang") == "en")
    return (posts_once(posts),
            read_table(spark, tables_dir, "tag_events"),
            read_table(spark, tables_dir, "thresholds"))


def _span(spark: SparkSession, tables_dir: str, *names: str):
    """Window span over the raw tables (cheap min/max scans)."""
    return TR.window_span(TR.WINDOW_SECONDS, *[read_table(spark, tables_dir, n) for n in names])


def matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag matches with the window number ``w`` (shared by the jobs below)."""
    return TR.tag_matches(*_inputs(spark, tables_dir), span=_span(spark, tables_dir, "posts", "thresholds"))


def window_tag_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match of an English post's hashtag with a tag of its window."""
    return matches(spark, tables_dir).select(
        index_start("w", TR.WINDOW_SECONDS).alias("window_start"),
        "post_id", "pos", "hashtag", "tag", "threshold", "text")


def window_threshold_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose friend count exceeds the threshold in force at their window's end."""
    posts, _, thresholds = _inputs(spark, tables_dir, english=False)
    kept = TR.above_threshold(posts, thresholds, span=_span(spark, tables_dir, "posts", "thresholds"))
    return kept.select("post_id", index_start("w", TR.WINDOW_SECONDS).alias("window_start"),
                       "friends_count", "threshold")


def window_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: the distinct sampled tags and the sorted matched texts."""
    posts, tags, thresholds = _inputs(spark, tables_dir)
    span = _span(spark, tables_dir, "posts", "thresholds")
    return TR.window_collect(tags, TR.tag_matches(posts, tags, thresholds, span=span))


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window, the more frequent half of all words matched so far."""
    span = _span(spark, tables_dir, "posts", "tag_events", "thresholds")
    return TR.trending_words(*_inputs(spark, tables_dir), span=span)

