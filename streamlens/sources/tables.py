"""Landed tables and their canonical de-duplicated views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def posts_once(posts: DataFrame) -> DataFrame:
    """One row per post_id: repeated deliveries of a post are exact copies."""
    return posts.dropDuplicates(["post_id"])


def first_delivery(readings: DataFrame, key="msgid", order: str = "attempt") -> DataFrame:
    """One row per message: the delivery with the least attempt.

    An aggregate (with map-side partial aggregation) rather than a window, so
    a replayed hot batch never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in readings.columns if c not in keys]
    picked = F.min_by(F.struct(*cols), F.struct(F.col(order), *[F.col(c) for c in cols]))
    return (readings.groupBy(*keys).agg(picked.alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def readings_once(readings: DataFrame, cols=None) -> DataFrame:
    """Readings counted once per msgid (first delivery kept).

    ``cols`` limits the fields carried (msgid is always kept), so the scan
    reads only what the job needs.
    """
    if cols is not None:
        keep = ["msgid", "attempt"] + [c for c in cols if c not in ("msgid", "attempt")]
        readings = readings.select(*keep)
    return first_delivery(readings)
