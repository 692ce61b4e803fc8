"""Request jobs: each row of the request log is answered from the tables.

Requests are answered all together, as joins against the current state
(word counts, poster and follower edges) rather than one lookup at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions import text as T
from streamlens.operators import extend
from streamlens.plans.posts import word_counts
from streamlens.sources.tables import posts_once, read_table


def _requests(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_log").where(F.col("kind") == kind)


def _request_words(requests: DataFrame) -> DataFrame:
    """One row per piece of each request's args (single-space split)."""
    return requests.select("request_id", F.explode(T.split_space("args")).alias("word"))


def posters(posts: DataFrame, urls: DataFrame) -> DataFrame:
    """Distinct (url, user_id) for the requested URLs, compared exactly."""
    shared = posts.select("user_id", F.explode("urls").alias("url"))
    return shared.join(urls, "url", "left_semi").distinct()


def _reach_edges(spark: SparkSession, tables_dir: str):
    requests = _requests(spark, tables_dir, "reach").select("request_id", F.col("args").alias("url"))
    posts = read_table(spark, tables_dir, "posts")
    follows = read_table(spark, tables_dir, "follows").select("user_id", "follower_id")
    wanted = requests.select("url").where(F.col("url").isNotNull()).distinct()
    return requests, posters(posts, wanted), follows


def url_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct followers of all accounts that posted each requested URL."""
    requests, by_url, follows = _reach_edges(spark, tables_dir)
    # Only edges into posters of a requested URL matter; repeated edges are
    # absorbed by the distinct count.
    edges = follows.join(by_url.select("user_id").distinct(), "user_id", "left_semi")
    reached = (by_url.join(edges, "user_id")
               .groupBy("url").agg(F.count_distinct("follower_id").alias("reach")))
    return (requests.join(reached, "url", "left")
            .select("request_id", "url", F.coalesce("reach", F.lit(0)).cast("long").alias("reach")))


def approx_url_reach(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated reach from per-account follower sketches.

    Each account's followers are summarised once into an HLL sketch (built
    with partial aggregation, so a hot account is spread over tasks); a URL's
    reach is the estimate of the union of its posters' sketches.  No
    (poster, follower) pair per URL is ever materialised.  With lg_k = 14 the
    relative standard error is about 0.8%.
    """
    requests, by_url, follows = _reach_edges(spark, tables_dir)
    needed = by_url.select("user_id").distinct()
    sketches = (follows.join(needed, "user_id", "left_semi")
                .groupBy("user_id").agg(F.hll_sketch_agg("follower_id", lg_k).alias("sk")))
    per_url = (by_url.join(sketches, "user_id")
               .groupBy("url").agg(F.hll_sketch_estimate(F.hll_union_agg("sk", True)).alias("est")))
    return (requests.join(per_url, "url", "left")
            .select("request_id", "url", F.coalesce("est", F.lit(0)).cast("long").alias("reach_est")))


def lookup_static(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accounts that posted each requested URL; a miss gives a null row."""
    requests, by_url, _ = _reach_edges(spark, tables_dir)
    return answer_with_posters(requests, by_url)


def answer_with_posters(requests: DataFrame, by_url: DataFrame, parts: int = 128) -> DataFrame:
    """One row per request and account of its URL, or one with a null account.

    A popular URL has as many answers as requests times accounts, far more
    than the rows read for it.  Its accounts are therefore dealt into parts
    that are joined apart, in many more tasks than cores, so that a task which
    happens to get several parts of that URL does not hold up the others.
    """
    dealt = by_url.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(parts)))
    present = dealt.groupBy("url").agg(F.collect_set("part").alias("parts"))
    tasks = max(parts, 4 * requests.sparkSession.sparkContext.defaultParallelism)
    asked = (requests.join(present, "url", "left")
             .select("request_id", "url", F.explode_outer("parts").alias("part"))
             .repartition(tasks, "url", "part"))
    return asked.join(dealt, ["url", "part"], "left").select("request_id", "url", "user_id")


def lookup_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current count of each known word of each words request."""
    counts = word_counts(posts_once(read_table(spark, tables_dir, "posts")))
    pieces = _request_words(_requests(spark, tables_dir, "words")).distinct()
    return pieces.join(counts, "word").select("request_id", "word", "count")


def lookup_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the stored counts of a words request's words (repeats add again)."""
    counts = word_counts(posts_once(read_table(spark, tables_dir, "posts")))
    requests = _requests(spark, tables_dir, "words")
    found = (_request_words(requests).join(counts, "word")
             .groupBy("request_id").agg(F.sum("count").alias("total")))
    return (requests.select("request_id").join(found, "request_id", "left")
            .select("request_id", F.coalesce("total", F.lit(0)).cast("long").alias("total")))


def filtered_word_query(spark: SparkSession, tables_dir: str, word: str = "THE") -> DataFrame:
    """Count upper-cased words equal to THE, then answer words requests with it."""
    posts = posts_once(read_table(spark, tables_dir, "posts"))
    kept = (posts.select(F.explode(T.split_space("text")).alias("word"))
            .withColumn("word", T.upper_full("word")).where(F.col("word") == word))
    counts = kept.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    requests = _requests(spark, tables_dir, "words")
    found = (_request_words(requests).join(counts, "word")
             .groupBy("request_id").agg(F.sum("count").alias("total")))
    return (requests.select("request_id").join(found, "request_id", "left")
            .select("request_id", F.coalesce("total", F.lit(0)).cast("long").alias("total")))


def request_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Echo requests answered by a function (args with '!' appended)."""
    requests = _requests(spark, tables_dir, "echo")
    return extend.request_apply(
        requests, lambda r: r.select("request_id", F.concat("args", F.lit("!")).alias("result")))


def topic_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words requests answered from word counts of the published post texts."""
    return lookup_state(spark, tables_dir)
