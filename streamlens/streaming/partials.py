"""Stored partial results that are merged later, without reading their input again.

A partial result covers one key and minute and holds a count and a sketch of
distinct values.  Every delivery is a folder of its own; when a key and minute
is delivered again, the latest delivery counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.timing import bucket_index

MINUTE = 60
SKETCH_BITS = 12  # a relative standard error of 1.6%


def minute_partials(rows: DataFrame, key: str, ts: str, distinct: str) -> DataFrame:
    """(key, minute, rows, sketch): the number of rows, and a sketch of the distinct values of ``distinct``."""
    return rows.groupBy(key, bucket_index(ts, MINUTE).alias("minute")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(distinct, SKETCH_BITS).alias("sketch"))


def deliver(partials: DataFrame, root: str, delivery: int) -> None:
    """Store partial results; a delivery that runs again writes its own folder anew."""
    partials.write.mode("overwrite").parquet(f"{root}/delivery={delivery}")


def stored(spark: SparkSession, root: str, key: str) -> DataFrame:
    """The latest partial result of every key and minute."""
    latest = F.max_by(F.struct("rows", "sketch"), "delivery").alias("latest")
    return spark.read.parquet(root).groupBy(key, "minute").agg(latest).select(key, "minute", "latest.*")


def roll_up(partials: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Merge partial results into fewer keys; the result can be rolled up again."""
    return partials.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.hll_union_agg("sketch").alias("sketch"))
