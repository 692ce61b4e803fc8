"""Kafka topics as sources and sinks.

Uses Spark's ``kafka`` data source (the ``spark-sql-kafka`` package must be
on the classpath).  Consumption starts at the latest offsets when a query
first starts; after that the checkpoint holds the committed offsets, so a
failed batch is replayed with the same messages and a restarted query
resumes where it stopped.  Kafka's own sink is at-least-once;
``publish_batches`` records each published batch id in a log and skips a
batch already recorded, so a replayed batch is not published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions import text as T
from streamlens.streaming.state import SnapshotStore, apply_batch


def subscribe(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
              max_per_batch: int | None = None) -> DataFrame:
    """Messages of ``topic`` as strings: key, value, partition, offset, timestamp."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if max_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", max_per_batch)
    return reader.load().select(F.col("key").cast("string"), F.col("value").cast("string"),
                                "partition", "offset", "timestamp")


def as_messages(df: DataFrame, value: str, key: str | None = None) -> DataFrame:
    """Rows as topic messages: ``value`` as UTF-8, ``key`` too when given.

    A row with a null value publishes no message.
    """
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.where(F.col(value).isNotNull()).select(k.alias("key"), F.col(value).cast("string").alias("value"))


def publish(df: DataFrame, servers: str, topic: str, value: str, key: str | None = None) -> None:
    """Publish the rows of a batch DataFrame to ``topic``."""
    (as_messages(df, value, key).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def publish_stream(stream: DataFrame, servers: str, topic: str, value: str, checkpoint: str,
                   key: str | None = None):
    """Publish a stream's rows to ``topic`` (at least once, offsets in the checkpoint)."""
    return (as_messages(stream, value, key).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def publish_batches(stream: DataFrame, servers: str, topic: str, value: str, log_dir: str,
                    checkpoint: str, key: str | None = None):
    """Publish each micro-batch once: batches already in ``log_dir`` are skipped."""
    spark = stream.sparkSession

    def commit(batch: DataFrame, batch_id: int) -> None:
        try:
            done = spark.read.schema("batch_id long").parquet(log_dir).where(F.col("batch_id") == batch_id).count()
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            done = 0
        if done:
            return
        publish(batch, servers, topic, value, key)
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(log_dir)

    return stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint).start()


def count_words_stream(messages: DataFrame, store: SnapshotStore, checkpoint: str):
    """Count single-space words of consumed messages, committed once per batch."""
    words = messages.select(F.explode(T.split_space("value")).alias("word"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        apply_batch(store, batch, batch_id, ["word"], None)

    return words.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint).start()


def answer_words(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Each words request's distinct known words with their committed counts."""
    pieces = requests.select("request_id", F.explode(T.split_space("args")).alias("word")).distinct()
    return pieces.join(counts, "word").select("request_id", "word", "count")
