"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint holds, for each bit, whether more than half of
its word shingles have that bit set in their hash.  Documents are linked when
their fingerprints differ in at most two bits, and each connected component is
one group.

Finding the links compares no two fingerprints that differ much and misses
none.  Every bit position gets one of the seven non-zero vectors of three
bits, and table v (again one of the seven) keeps the positions whose vector
has an odd product with v.  Any two positions leave some v that has an even
product with both, so two fingerprints that differ in at most two bits agree
on everything that some table keeps, and meet in a bucket there.  Buckets with
many different fingerprints are covered once more over the bits that their
table leaves out, after which at most 12 bits are free and no bucket can hold
more than 4,096.  Equal fingerprints are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import written
from .components import component_roots

BITS = 64
DISTANCE = 2
SHINGLE = 3
BUCKET = 4096
HASH_SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint as a signed 64-bit integer; zero for a text without words.

    A text of fewer than ``shingle`` words has one shingle, all its words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        joined = iter([b" ".join(words)])
    else:
        joined = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    n = max(1, len(words) - shingle + 1)
    hashed = (xxhash.xxh64_intdigest(s, HASH_SEED) for s in joined)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, CHUNK):
        part = np.fromiter(hashed, np.uint64, min(CHUNK, n - at))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: str = "text", shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")
    return run(text)


def cover(positions: list[int]) -> list[int]:
    """Seven masks over ``positions``; any two positions are left out together by one of them."""
    vectors = {p: i % 7 + 1 for i, p in enumerate(positions)}
    return [sum(1 << p for p, m in vectors.items() if (m & v).bit_count() % 2) for v in range(1, 8)]


def tables() -> tuple[list[int], dict[int, list[int]]]:
    """The masks of the seven tables, and for each table those that cover its free bits too."""
    first = cover(list(range(BITS)))
    return first, {i: [mask | sub for sub in cover([p for p in range(BITS) if not mask >> p & 1])]
                   for i, mask in enumerate(first)}


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def stars(prints: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    """Links from the first member of each component within one bucket to the others."""
    left, a, b = prints, [], []
    while len(left) > 1:
        root, left, front = left[0], left[1:], [left[0]]
        while front and len(left):
            # Of a signed number, bitwise_count counts the bits of its absolute value.
            near = np.bitwise_count((left ^ front.pop()).view(np.uint64)) <= distance
            if near.any():
                found = left[near]
                left = left[~near]
                front.extend(found)
                b.extend(found.tolist())
                a.extend([int(root)] * len(found))
    return a, b


def _bucket_links(buckets: DataFrame, distance: int, most: int) -> DataFrame:
    """Stream sorted buckets (tab, key, print) and return links (a, b, null), or
    (print, null, tab) for every member of a bucket with more than ``most``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, open_key, over = [], None, False

        def close() -> tuple[list, list, list]:
            if over or sum(map(len, held)) < 2:
                return [], [], []
            a, b = stars(np.concatenate(held), distance)
            return a, b, [None] * len(a)

        for batch in batches:
            tab, key, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if not len(tab):
                continue
            cuts = np.flatnonzero((tab[1:] != tab[:-1]) | (key[1:] != key[:-1])) + 1
            starts = np.r_[0, cuts]
            ends = np.r_[cuts, len(tab)]
            out = ([], [], [])
            # Only a bucket that goes on from the last batch, ends this one or has several members needs a look.
            look = np.flatnonzero((ends - starts > 1) | (starts == 0) | (ends == len(tab)))
            for s, e in zip(starts[look].tolist(), ends[look].tolist()):
                own = (tab[s], key[s])
                if own != open_key:
                    for to, values in zip(out, close()):
                        to.extend(values)
                    held, open_key, over = [], own, False
                held.append(prints[s:e])
                if over or sum(map(len, held)) > most:
                    members = np.concatenate(held).tolist()
                    held, over = [], True
                    for to, values in zip(out, (members, [None] * len(members), [int(tab[s])] * len(members))):
                        to.extend(values)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["a", "b", "tab"])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in close()], ["a", "b", "tab"])

    return (buckets.repartition("tab", "key").sortWithinPartitions("tab", "key")
            .mapInArrow(run, "a long, b long, tab long"))


def _in_tables(prints: Column, masks: list[int]) -> Column:
    return F.inline(F.array(*[F.struct(F.lit(i).cast("long").alias("tab"),
                                       prints.bitwiseAND(F.lit(signed(m))).alias("key"), prints.alias("print"))
                              for i, m in enumerate(masks)]))


def near_links(prints: DataFrame, most: int = BUCKET) -> DataFrame:
    """Links (a, b) that join all fingerprints of ``prints`` within two differing bits.

    Not every close pair is listed: within a bucket the members of one
    component hang on one of them.  ``prints`` has distinct values in ``print``.
    """
    first, second = tables()
    found = written(_bucket_links(prints.select(_in_tables(F.col("print"), first)), DISTANCE, most), "near")
    crowded = found.where("tab is not null").select(F.col("a").alias("print"), "tab")
    finer = [crowded.where(F.col("tab") == t).select(_in_tables(F.col("print"), masks)).withColumn(
        "tab", F.col("tab") + 7 * (t + 1)) for t, masks in second.items()]
    again = finer[0]
    for other in finer[1:]:
        again = again.unionByName(other)
    links = found.where("tab is null").unionByName(_bucket_links(again, DISTANCE, 1 << BITS))
    return links.select("a", "b")


def fingerprint_groups(rows: DataFrame) -> DataFrame:
    """(print, group, first): each fingerprint's component and the component's first row.

    ``rows`` has print, doc_id and row (any number that tells rows apart); the
    first row has the least doc_id, null last.
    """
    own = written(rows.groupBy("print").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")).alias("own")), "fingerprints")
    roots = written(component_roots(near_links(own.select("print"))).withColumnRenamed("node", "print"), "roots")
    first = own.join(roots, "print").groupBy("root").agg(F.min("own").alias("first"))
    linked = roots.join(first, "root").select("print", "root", "first")
    return written(own.join(linked, "print", "left").select(
        "print", F.coalesce("root", "print").alias("group"), F.coalesce("first", "own").alias("first")), "groups")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs``.

    component_id is the least doc_id of the component, null if no member has
    one.  Null and empty texts have the fingerprint zero, and are linked like
    any other.  Other columns of ``docs`` are ignored.
    """
    rows = written(docs.select("doc_id", fingerprint_column(shingle=shingle).alias("print"),
                               F.monotonically_increasing_id().alias("row")), "prints")
    groups = fingerprint_groups(rows).select("print", F.col("first.doc_id").alias("component_id"))
    return rows.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one row of each component, the one with the least doc_id, and all columns."""
    rows = written(docs.select(F.struct("*").alias("doc"), fingerprint_column(shingle=shingle).alias("print"),
                               F.monotonically_increasing_id().alias("row")), "prints")
    groups = fingerprint_groups(rows.select("doc.doc_id", "print", "row"))
    first = groups.select(F.col("first.row").alias("row")).distinct()
    return rows.join(first, "row", "left_semi").select("doc.*")
