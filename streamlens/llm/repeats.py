"""Removal of long passages that repeat across documents.

Every word that lies in ``LENGTH`` consecutive words which also stand in a
document with a smaller doc_id is removed.  The work is to find those places
without comparing every window of every text:

1. ``recompression`` rewrites each text into symbols of about eight words
   whose names agree wherever the deciding words agree.  Names are counted
   over the corpus with map-side aggregation; a name that occurs once proves
   that every window around its deciding words is unique.  In ordinary text
   these cover everything, so only shared high-level symbols leave windows open.
2. The windows still open, mostly true repeats, are compared exactly by hash:
   the least doc_id of each is found, frequent ones by broadcast, the rest by
   one shuffle.
3. The starts of repeated windows go back to their documents.

Texts equal word for word are settled as a whole and open no windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import text_of, white_words, written
from .hot_keys import hot_keys
from .recompression import WordNames, mix, recompress

LENGTH = 50
ROUNDS = 7
COUNTERS = 20_000
BATCH_WORDS = 1 << 16
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _batched(rows: Iterator[tuple], most: int = BATCH_WORDS) -> Iterator[list[tuple]]:
    """Groups of (..., words) rows with about ``most`` words each."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def symbols_of(texts: list[list[bytes]], names: WordNames, length: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, name, place) of the symbols that windows of ``length`` words can hold with all that decided them.

    The texts are parsed as one sequence with a stop between them; what a stop
    decided spans texts and is left out.  A place is the deciding range's
    start times 64 (or the next power of two above ``length``) plus its size.
    """
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    begin = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), np.uint64)
    stops = begin + sizes - 1
    words[np.delete(np.arange(len(words)), stops)] = names.of(list(chain.from_iterable(texts)))
    s = recompress(words, rounds)
    fits = (s.high - s.low <= length) & (s.low >= 0) & (s.high <= len(words))
    name, low, high = s.name[fits], s.low[fits], s.high[fits]
    owner = np.searchsorted(begin, low, "right") - 1
    inside = high <= stops[owner]
    owner, name, low, high = owner[inside], name[inside], low[inside], high[inside]
    return owner, name.view(np.int64), (low - begin[owner]) * span_unit(length) + (high - low)


def span_unit(length: int) -> int:
    return 1 << length.bit_length()


def open_windows(n_words: int, places: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Ranges [first, last] of window starts that no unique symbol rules out."""
    low, size = np.divmod(places, span_unit(length))
    change = np.zeros(n_words - length + 3, np.int64)
    first, last = np.maximum(low + size - length, 0), np.minimum(low, n_words - length)
    held = first <= last
    np.add.at(change, first[held] + 1, 1)
    np.add.at(change, last[held] + 2, -1)
    free = np.r_[False, np.cumsum(change)[1:-1] == 0, False]
    edges = np.flatnonzero(free[1:] != free[:-1])
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)], dtype=np.uint64)


class WindowHashes:
    """Two hashes of every window of ``length`` words, from running sums of weighted word names."""

    def __init__(self, length: int) -> None:
        self.length, self.up, self.down = length, {}, {}

    def of(self, words: np.ndarray) -> list[np.ndarray]:
        out = []
        for i, base in enumerate(BASES):
            if len(self.up.get(i, ())) < len(words):
                n = 1 << len(words).bit_length()
                self.up[i], self.down[i] = powers(base, n), powers(pow(base, -1, 1 << 64), n)
            sums = np.r_[np.uint64(0), np.cumsum(mix(words, i + 1) * self.up[i][:len(words)], dtype=np.uint64)]
            out.append((sums[self.length:] - sums[:-self.length]) * self.down[i][:len(words) - self.length + 1])
        return out


def _symbols(docs: DataFrame, length: int, rounds: int) -> DataFrame:
    """(name, doc_id, place) of all texts' symbols."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = WordNames()
        rows = ((d, _split(t.as_py())) for b in batches for d, t in zip(b.column(0).to_pylist(), b.column(1)))
        for group in _batched(rows):
            owner, name, place = symbols_of([words for _, words in group], names, length, rounds)
            ids = np.array([d for d, _ in group], np.int64)[owner]
            yield pa.RecordBatch.from_arrays([pa.array(name), pa.array(ids), pa.array(place)], ["name", "doc_id", "place"])

    return docs.select("doc_id", "text").mapInArrow(run, "name long, doc_id long, place long")


def _windows(docs: DataFrame, length: int) -> DataFrame:
    """(hash, more, doc_id, place) of the open windows of (doc_id, text, part, open)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, hashes = WordNames(), WindowHashes(length)
        rows = ((d, part, spans, _split(t.as_py())) for b in batches
                for d, part, spans, t in zip(*(b.column(c).to_pylist() for c in ("doc_id", "part", "open")), b.column("text")))
        for group in _batched(rows):
            ids, parts, spans, texts = zip(*group)
            text, first, last = np.array([(i, s["first"], s["last"]) for i, some in enumerate(spans) for s in some], np.int64).T
            at = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
            text = np.repeat(text, last - first + 1)
            begin = np.cumsum([0, *map(len, texts)])
            # The windows across two texts are hashed too, but no span has them.
            one, two = (h[begin[text] + at] for h in hashes.of(names.of(list(chain.from_iterable(texts)))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(one.view(np.int64)), pa.array((two >> np.uint64(32)).astype(np.int64)),
                 pa.array(np.array(ids)[text]), pa.array((np.array(parts)[text] << 32) + at)], ["hash", "more", "doc_id", "place"])

    return docs.select("doc_id", "text", "part", "open").mapInArrow(run, "hash long, more long, doc_id long, place long")


def _repeated(windows: DataFrame, counters: int) -> DataFrame:
    """(doc_id, place) of the windows that also start in a document with a smaller doc_id.

    Windows of frequent hashes know their first document from a broadcast
    table, so the shuffle may spread them over all tasks.
    """
    key = ["hash", "more"]
    frequent = hot_keys(windows, "hash", counters, windows.count())
    first = windows.join(F.broadcast(frequent), "hash").groupBy(*key).agg(F.min("doc_id").alias("first"))
    spread = F.when(F.col("first").isNotNull(), F.col("doc_id"))
    return (windows.join(F.broadcast(first), key, "left").withColumn("spread", spread)
            .withColumn("first", F.coalesce("first", F.min("doc_id").over(Window.partitionBy(*key, "spread"))))
            .where("doc_id > first").select("doc_id", "place"))


def repeated_starts(docs: DataFrame, length: int = LENGTH, rounds: int = ROUNDS, counters: int = COUNTERS) -> DataFrame:
    """(doc_id, whole, starts): documents with repeated windows.

    ``whole`` marks texts equal to one with a smaller doc_id.  ``starts``
    holds window starts; where several rows share a doc_id, each start also
    carries, above its lower 32 bits, which text it is for (``part_of``).
    """
    known = docs.where("doc_id is not null")
    words = white_words(text_of())
    texts = written(known.select("doc_id", part_of().alias("part"), F.size(words).alias("n_words"),
                                 F.unhex(F.sha2(F.array_join(words, " "), 256)).alias("digest")), "texts")
    long_enough = F.col("n_words") >= length
    copied = written(texts.where(long_enough).groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                     .where("first < last").select("digest", "first"), "copied")
    texts = texts.join(copied, "digest", "left").withColumn("whole", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)))

    unique = (_symbols(known, length, rounds).groupBy("name")
              .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"), F.min("place").alias("place"))
              .where("n = 1").groupBy("doc_id").agg(F.collect_list("place").alias("places")))

    @F.arrow_udf("array<struct<first:int,last:int>>")
    def still_open(n_words: pa.Array, places: pa.Array) -> pa.Array:
        none = np.zeros(0, np.int64)
        return pa.array([[{"first": a, "last": b} for a, b in open_windows(
            n, p.values.to_numpy() if p.is_valid else none, length)] for n, p in zip(n_words.to_pylist(), places)],
            pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))

    # A doc_id that several rows share says nothing about which of them a symbol is from.
    rows = texts.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.collect_list(F.when(long_enough, F.struct("part", "n_words", "whole"))).alias("texts"))
    checked = written(
        rows.join(unique, "doc_id", "left")
        .select("doc_id", "rows", F.when(F.col("rows") == 1, F.col("places")).alias("places"), F.explode("texts").alias("t"))
        .select("doc_id", "t.*", "rows", still_open("t.n_words", "places").alias("open"))
        .where("whole or size(open) > 0").distinct(), "open")
    own = checked.where("not whole").select("doc_id", "part", "rows", "open")
    windows = written(_windows(
        known.select("doc_id", "text").join(own.withColumnRenamed("part", "of"), "doc_id")
        .where((F.col("rows") == 1) | (part_of() == F.col("of")))
        .select("doc_id", "text", F.when(F.col("rows") == 1, 0).otherwise(F.col("of")).cast("long").alias("part"), "open"),
        length), "windows")
    starts = _repeated(windows, counters).groupBy("doc_id").agg(F.collect_set("place").alias("starts"))
    wholes = checked.where("whole").groupBy("doc_id").agg(F.collect_set("part").alias("whole"))
    return starts.join(wholes, "doc_id", "full")


def part_of(text: str = "text") -> Column:
    """A positive number that tells texts with the same doc_id apart."""
    return F.pmod(F.xxhash64(text_of(text)), F.lit((1 << 31) - 1)) + 1


def remove_repeats(docs: DataFrame, length: int = LENGTH, rounds: int = ROUNDS, counters: int = COUNTERS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the words that repeat an earlier document removed.

    Returns doc_id, n_words, n_removed and kept, the remaining words joined by
    one space.  Words are runs between ASCII white space.  Windows are judged
    on the input, so a passage stays in the document with the least doc_id
    that has it.  Rows with the same doc_id do not affect one another, and
    rows without doc_id are returned whole and affect none.  A null text has
    no words.  Other columns of ``docs`` are ignored.
    """
    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def cut(texts: pa.Array, parts: pa.Array, starts: pa.Array, wholes: pa.Array) -> pa.Array:
        out = []
        for text, part, at, whole in zip(texts, parts.to_pylist(), starts, wholes.to_pylist()):
            words = _split(text.as_py())
            n = len(words)
            if whole and part in whole:
                words = []
            elif at.is_valid:
                owner, first = np.divmod(at.values.to_numpy(), 1 << 32)
                first = first[(owner == 0) | (owner == part)]
                change = np.bincount(first, minlength=n + length + 1) - np.bincount(first + length, minlength=n + length + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:n] == 0).tolist()]
            out.append({"n_words": n, "n_removed": n - len(words), "kept": b" ".join(words).decode("utf-8", "surrogatepass")})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    found = repeated_starts(docs, length, rounds, counters)
    return (docs.select("doc_id", "text").join(found, "doc_id", "left")
            .select("doc_id", cut("text", part_of(), "starts", "whole").alias("cut")).select("doc_id", "cut.*"))
