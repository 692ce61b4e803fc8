"""Landed JSON feed lines parsed into typed post rows.

A line is a post when it parses as a JSON object with an integer ``id``, a
``timestamp_ms`` string of digits, a string ``text`` and a ``user`` object
with an integer ``id``.  Everything else (deletion notices, empty,
truncated or garbage lines) is rejected with a reason.  The schema is fixed,
so parsing is one ``from_json`` per line, JVM-side, and unknown fields are
ignored; an optional field of the wrong type reads as null without losing the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POST_JSON = ("id bigint, timestamp_ms variant, text variant, lang string, "
             "user struct<id: bigint, screen_name: string, friends_count: bigint>, "
             "entities struct<hashtags: array<struct<text: string>>, urls: array<struct<expanded_url: string>>>")

POST_COLUMNS = ["post_id", "ts", "user_id", "screen_name", "lang", "text", "friends_count", "hashtags", "urls"]

# The last millisecond that a timestamp can hold.
LAST_MS = (2**63 - 1) // 1000


def _one_value(line: Column) -> Column:
    """The line is a single JSON value: what follows a value may close an array or an object, never both."""
    return (F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))).isNotNull()
            & F.json_object_keys(F.concat(F.lit('{"of":'), line, F.lit("}"))).isNotNull())


def _string(value: Column) -> Column:
    """A JSON value's text if it is a string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _millis(p: Column) -> Column:
    digits = _string(p["timestamp_ms"])
    value = F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))
    return F.when(value <= LAST_MS, value)


def _reason(p: Column, line: Column) -> Column:
    """Why a line is no post, else null.  A post may have a ``delete`` field; a line without a post's fields is a notice by it."""
    lacking = (F.when(p["id"].isNull(), F.lit("missing or non-integer id"))
               .when(_millis(p).isNull(), F.lit("bad timestamp_ms"))
               .when(_string(p["text"]).isNull(), F.lit("missing text"))
               .when(p["user"]["id"].isNull(), F.lit("missing user id")))
    notice = F.get_json_object(line, "$.delete").isNotNull()
    return (F.when(p.isNull() | (F.trim(line) == "") | ~_one_value(line), F.lit("not json"))
            .otherwise(F.when(lacking.isNotNull() & notice, F.lit("deletion notice")).otherwise(lacking)))


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``reason`` (null for a valid post) and the typed post columns."""
    p = F.from_json(F.col(line), POST_JSON, {"allowSingleQuotes": "false"})
    parsed = lines.withColumn("_p", p)
    q = F.col("_p")
    return parsed.select(
        *lines.columns,
        _reason(q, F.col(line)).alias("reason"),
        q["id"].alias("post_id"),
        F.timestamp_millis(_millis(q)).alias("ts"),
        q["user"]["id"].alias("user_id"),
        q["user"]["screen_name"].alias("screen_name"),
        q["lang"].alias("lang"),
        _string(q["text"]).alias("text"),
        q["user"]["friends_count"].alias("friends_count"),
        F.transform(q["entities"]["hashtags"], lambda h: h["text"]).alias("hashtags"),
        F.transform(q["entities"]["urls"], lambda u: u["expanded_url"]).alias("urls"))


def rejected(parsed: DataFrame) -> DataFrame:
    """Lines that are not posts: file name, line number and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def first_posts(parsed: DataFrame) -> DataFrame:
    """One row per post id: the earliest line (by file name, line number)."""
    valid = parsed.where(F.col("reason").isNull())
    first = F.min_by(F.struct(*POST_COLUMNS[1:]), F.struct("file_name", "line_no"))
    return (valid.groupBy("post_id").agg(first.alias("_r"))
            .select("post_id", *[F.col(f"_r.{c}").alias(c) for c in POST_COLUMNS[1:]]))


def ingest_batch(feed_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed posts (one per id) and the rejected lines of a batch of feed lines."""
    parsed = parse_lines(feed_lines)
    return first_posts(parsed), rejected(parsed)


def ingest_stream(spark: SparkSession, landing_dir: str, glob: str, posts_dir: str, rejects_dir: str,
                  checkpoint: str, trigger_once: bool = True, files_per_batch: int = 1):
    """Ingest landed feed-line Parquet files as a stream.

    Each micro-batch writes its rejects to ``rejects_dir/batch=<id>`` and its
    new posts to ``posts_dir/batch=<id>``, both overwritten on replay, so a
    repeated batch rewrites rather than duplicates.  A post id already stored
    by an earlier batch is not stored again; stored ids are joined by merging,
    since every batch would otherwise collect them all.
    """
    schema = "file_name string, line_no bigint, line string"
    stream = (spark.readStream.schema(schema).option("pathGlobFilter", glob)
              .option("recursiveFileLookup", True).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))

    def commit(batch: DataFrame, batch_id: int) -> None:
        posts, bad = ingest_batch(batch)
        bad.write.mode("overwrite").parquet(f"{rejects_dir}/batch={batch_id}")
        try:
            earlier = spark.read.parquet(posts_dir).where(F.col("batch") < batch_id).select("post_id")
            posts = posts.join(earlier.hint("merge"), "post_id", "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
        posts.write.mode("overwrite").parquet(f"{posts_dir}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()
