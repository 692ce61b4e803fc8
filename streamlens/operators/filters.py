"""Row filters: constants, nulls, language, keywords, stop words and a
versioned blocklist."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.text import STOP_WORDS, normalized_words
from streamlens.functions.timing import MICROS


def keep_language(posts: DataFrame, langs: Sequence[str] = ("en",)) -> DataFrame:
    """Posts whose lang is exactly one of ``langs`` (pushed to the scan)."""
    return posts.where(F.col("lang").isin(list(langs)))


def keyword_matches(text: str, keywords: Sequence[str]):
    """Distinct keywords among a text's normalised tokens, sorted ascending."""
    kws = F.array(*[F.lit(k) for k in keywords]) if keywords else F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.filter(normalized_words(text), lambda t: F.array_contains(kws, t))))


def keep_keywords(posts: DataFrame, keywords: Sequence[str], text: str = "text",
                  out: str = "matched") -> DataFrame:
    """Posts with a token equal to a keyword; all posts when there are none."""
    matched = keyword_matches(text, keywords)
    tagged = posts.withColumn(out, F.coalesce(matched, F.array().cast("array<string>")))
    return tagged if not keywords else tagged.where(F.size(out) > 0)


def drop_stop_words(words: DataFrame, col: str = "word",
                    stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Drop empty tokens and stop words, keeping repeats."""
    return words.where((F.col(col) != "") & ~F.col(col).isin(list(stop_words)))


def versions_in_force(items: DataFrame, ts: str, versions: DataFrame, latest: int | None = None,
                      bucket_seconds: int = 3600) -> DataFrame:
    """Attach the version in force at each row's ``ts`` (greatest valid_from <= ts).

    An as-of lookup without a non-equi join over the big side: versions are
    spread over the time buckets they cover (a table sized by the time span,
    not by the data), rows join on their bucket, and a residual condition
    picks the version valid at ts.  Rows before the first version get null.
    ``latest`` is the greatest ts in microseconds; pass it where it can be had
    from a plain scan, else ``items`` is computed once more to find it.
    """
    # One row per version: a small table, ordered in one task.
    spans = (versions.select("version", "valid_from").distinct()
             .withColumn("_until", F.lead("valid_from").over(Window.orderBy("valid_from", "version"))))
    width = bucket_seconds * MICROS

    def b_of(c: Column) -> Column:
        return F.floor(F.unix_micros(c) / width).cast("long")

    if latest is None:
        latest = items.agg(F.max(F.unix_micros(ts))).first()[0]
    if latest is None:
        return items.withColumn("version", F.lit(None).cast("long"))
    hi = latest // width
    first = b_of(F.col("valid_from"))
    last = F.least(F.coalesce(b_of(F.col("_until")), F.lit(hi)), F.lit(hi))
    covered = spans.select("version", "valid_from", "_until", F.explode(
        F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))).alias("_vb"))
    # One row per version and hour covered.
    joined = items.withColumn("_b", b_of(F.col(ts))).join(
        covered,
        on=[F.col("_b") == F.col("_vb"), F.col(ts) >= F.col("valid_from"),
            F.col("_until").isNull() | (F.col(ts) < F.col("_until"))],
        how="left")
    return joined.drop("_b", "_vb", "valid_from", "_until")


def drop_blocked(words: DataFrame, blocklist: DataFrame, col: str = "word") -> DataFrame:
    """Drop words listed, exactly, in the blocklist version that their row names in ``version``.

    A version whose only word is null is an empty list; before the first
    version nothing is blocked.
    """
    listed = blocklist.where(F.col("word").isNotNull()).select("version", F.col("word").alias(col)).distinct()
    return words.join(listed, on=["version", col], how="left_anti").drop("version")
