"""Exact de-duplication that splits off the texts with many copies.

Texts are equal when they are identical after every run of ASCII white space
is replaced by one space; a null text counts as empty.  Their SHA-256 digests
stand for them.  A text copied millions of times would send millions of rows
to one task, so frequent digests are found first (``hot_keys``), their exact
group sizes and first rows are computed with map-side partial aggregation, and
this small table is broadcast: rows of frequent texts are settled where they
are read.  Only the remaining digests are shuffled, whose groups are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WHITE, text_of, written
from .hot_keys import hot_keys

COUNTERS = 20_000


def digest(column: str = "text") -> Column:
    """SHA-256 of the text with white-space runs collapsed, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(text_of(column), WHITE, " "), 256))


def _winners(keyed: DataFrame, counters: int) -> DataFrame:
    """Exact size and first row (least doc_id, null last) of each frequent digest."""
    frequent = hot_keys(keyed, "digest", counters, keyed.count())
    return (keyed.join(F.broadcast(frequent), "digest")
            .groupBy("digest").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")).alias("first"),
                                   F.count(F.lit(1)).alias("size")))


def _keyed(docs: DataFrame) -> DataFrame:
    return written(docs.select("doc_id", digest().alias("digest"),
                               F.monotonically_increasing_id().alias("row")), "digests")


def copy_groups(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """For every row of ``docs``: its group of equal texts and whether it stays.

    Returns doc_id, keep_id (least doc_id of the group, null if none has one),
    group_size, kept (true for one row of each group, also when the same
    doc_id occurs twice) and text_sha256.  Other columns of ``docs`` are ignored.
    """
    keyed = _keyed(docs)
    winners = _winners(keyed, counters)
    settled = keyed.join(F.broadcast(winners), "digest").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), "digest")
    group = Window.partitionBy("digest")
    rest = keyed.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "doc_id", F.min("doc_id").over(group).alias("keep_id"), F.count(F.lit(1)).over(group).alias("group_size"),
        (F.row_number().over(group.orderBy(F.col("doc_id").asc_nulls_last(), "row")) == 1).alias("kept"), "digest")
    return settled.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the least doc_id.

    Copies of frequent texts are removed before the shuffle, which carries
    whole rows.  All columns are kept, whatever their names.
    """
    winners = _winners(_keyed(docs), counters).select("digest", F.col("first.doc_id").alias("keep_id"),
                                                      F.lit(True).alias("frequent"))
    rows = docs.select(F.struct("*").alias("doc"), digest().alias("digest"))
    left = (rows.join(F.broadcast(winners), "digest", "left")
            .where(F.col("frequent").isNull() | F.col("doc.doc_id").eqNullSafe(F.col("keep_id"))))
    order = Window.partitionBy("digest").orderBy(F.col("doc.doc_id").asc_nulls_last())
    return left.withColumn("nth", F.row_number().over(order)).where("nth = 1").select("doc.*")
