"""Jobs that compare hashtags by the people who use them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.timing import bucket_index, index_start
from streamlens.session import work_dir
from streamlens.sources.tables import read_table

WINDOW = 300  # seconds
HISTORY = 12  # windows


def post_tags() -> Column:
    """A post's distinct hashtags in lower case, without nulls."""
    return F.array_distinct(F.filter(F.transform("hashtags", F.lower), lambda t: t.isNotNull()))


def rising_hashtags(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Every five minutes, the hashtags whose number of authors rose most above their mean of the hour before.

    Authors count once per window, so a busy account cannot make a hashtag rise,
    and posts that were delivered twice change nothing.  Rises are compared as
    whole numbers (twelve times the rise).
    """
    posts = read_table(spark, tables_dir, "posts").select("user_id", bucket_index("ts", WINDOW).alias("w"), "hashtags")
    first = posts.agg(F.min("w")).first()[0] or 0
    authors = (posts.select("w", "user_id", F.explode(post_tags()).alias("hashtag")).distinct()
               .groupBy("w", "hashtag").agg(F.count(F.lit(1)).alias("authors")))
    before = Window.partitionBy("hashtag").orderBy("w").rangeBetween(-HISTORY, -1)
    rises = authors.withColumn("past", F.coalesce(F.sum("authors").over(before), F.lit(0))).withColumn("rise", F.col("authors") * HISTORY - F.col("past"))
    place = F.row_number().over(Window.partitionBy("w").orderBy(F.desc("rise"), "hashtag"))
    return (rises.where((F.col("w") >= first + HISTORY) & (F.col("rise") > 0)).withColumn("rank", place).where(F.col("rank") <= top)
            .select(index_start("w", WINDOW).alias("window_start"), "rank", "hashtag", "authors", (F.col("past") / HISTORY).alias("usual")))


def used_both(used: DataFrame, pairs: DataFrame, most: int = 1000) -> DataFrame:
    """(hashtag, related, both): how many users used both hashtags of each of ``pairs``, in whichever posts.

    ``used`` has each user's hashtags once, and in ``pairs`` hashtag < related.  The pairs of
    users with up to ``most`` hashtags are counted in the tasks that hold these users, so that
    little more than the counts is shuffled.  The few others would bring up too many
    pairs; they are looked up for the given pairs only.
    """
    busy = used.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).select("user_id")
    own = used.join(busy, "user_id", "left_anti").groupBy("user_id").agg(F.collect_list("hashtag").alias("tags")).where(F.size("tags") > 1)
    counted = (own.select("tags", F.explode("tags").alias("hashtag")).select("hashtag", F.explode("tags").alias("related"))
               .where("hashtag < related").groupBy("hashtag", "related").agg(F.count(F.lit(1)).alias("both")))
    many = used.join(busy, "user_id", "left_semi")
    looked_up = (pairs.select("hashtag", "related").join(many, "hashtag").join(many.withColumnRenamed("hashtag", "related"), ["user_id", "related"], "left_semi")
                 .groupBy("hashtag", "related").agg(F.count(F.lit(1)).alias("both")))
    return counted.unionByName(looked_up).groupBy("hashtag", "related").agg(F.sum("both").alias("both"))


def related_hashtags(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """For each hashtag, those that the largest share of the users of either put into one post with it.

    Pairs are formed within a post only and counted once per user.  The share is a quotient of whole numbers; equal quotients give equal
    doubles, and different ones differ while two hashtags have fewer than 67 million users.
    """
    folder = work_dir(spark, "hashtag_users")
    uses = read_table(spark, tables_dir, "posts").select("user_id", post_tags().alias("tags")).where(F.size("tags") > 0)
    uses.select("user_id", F.explode("tags").alias("hashtag")).distinct().write.parquet(f"{folder}/used")
    used = spark.read.parquet(f"{folder}/used")
    users = used.groupBy("hashtag").agg(F.count(F.lit(1)).alias("users"))
    pairs = (uses.where(F.size("tags") > 1).select("user_id", "tags", F.explode("tags").alias("hashtag"))
             .select("user_id", "hashtag", F.explode("tags").alias("related")).where("hashtag < related").distinct()
             .groupBy("hashtag", "related").agg(F.count(F.lit(1)).alias("together")))
    sized = pairs.join(users, "hashtag").join(users.select(F.col("hashtag").alias("related"), F.col("users").alias("others")), "related")
    sized.select("hashtag", "related", "together", (F.col("users") + F.col("others")).alias("users")).write.parquet(f"{folder}/pairs")
    sized = spark.read.parquet(f"{folder}/pairs")
    both = used_both(used, sized)
    scored = sized.join(both, ["hashtag", "related"]).withColumn("score", F.col("together") / (F.col("users") - F.col("both")))
    either = scored.select(F.inline(F.array(F.struct("hashtag", "related"), F.struct(F.col("related").alias("hashtag"), F.col("hashtag").alias("related")))),
                           "together", "score")
    place = F.row_number().over(Window.partitionBy("hashtag").orderBy(F.desc("score"), "related"))
    return either.withColumn("rank", place).where(F.col("rank") <= top).select("hashtag", "rank", "related", "together", "score")
