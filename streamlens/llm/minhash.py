"""Near-duplicate documents by the similarity of their word shingles.

Documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``PERCENT`` hundredths; each connected component is one
group.  Links are confirmed on the full sets.

* **Sketches.**  A set is thrown into ``BANDS * ROWS`` bins, round after round.
  A round gives every shingle a random bin and a random value above those of
  earlier rounds; a bin keeps its least value.  Once all bins are filled, no
  later round can change them.  After as many rounds as there are bins, each
  further round aims at one bin, so the sketch of any non-empty set is full.
  The share of bins in which two sketches agree is concentrated around the
  similarity of the sets as if every bin had drawn on its own, at the price of
  one or two passes over a long text.
* **Bands.**  ``ROWS`` bins each make a key.  Documents at the threshold share
  none of the ``BANDS`` keys with a probability of 3 in 10 million.
* **Links.**  Documents with equal sets are one node.  In every bucket of nodes
  that share a key, the first is compared with all others, which joins most of a
  group of near copies at once without making its pairs.
* **Rest.**  Where a bucket still holds several components, any of its nodes may
  yet be linked across them.  These links are searched exactly: in an order that
  puts rare shingles first, two similar sets share one of their first few.
  Shingles that only one component has lead to none, and pairs within the
  largest component that has a shingle are never made.  A set's parity bits, its
  shingles dealt to 1,024 bits that each count odd or even, bound from below how
  much two sets differ, so that most pairs short of the threshold are dropped
  before their texts are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import written
from .components import component_roots
from .recompression import mix
from .repeats import _batched

SHINGLE = 3
PERCENT = 85
ROWS = 5
BANDS = 26
SIZE_STEP = 1.02
PARITY_WORDS = 16
PAIRS_A_TASK = 2000
EMPTY = np.uint64((1 << 64) - 1)
VALUE_BITS = np.uint64(54)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _named(words: list[bytes]) -> np.ndarray:
    """64-bit names of words; none are remembered, since a cache would take more memory than the texts."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingle_sets(texts: list[np.ndarray], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle) of the distinct shingles of texts given by their words' names, by text, then shingle.

    A text of fewer words than ``size`` has one shingle, all its words.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    words = np.concatenate([np.zeros(0, np.uint64), *texts])
    hashed = words[:max(0, len(words) - size + 1)]
    for i in range(1, size):
        hashed = mix(hashed, words[i:len(hashed) + i])
    own = owner[:len(hashed)]
    whole = own == owner[size - 1:]
    own, hashed = own[whole], hashed[whole]
    for i in np.flatnonzero((sizes > 0) & (sizes < size)).tolist():
        short = np.array([len(texts[i])], np.uint64)
        for word in texts[i]:
            short = mix(short, word)
        own, hashed = np.r_[own, i], np.r_[hashed, short]
    order = np.lexsort((hashed, own))
    own, hashed = own[order], hashed[order]
    new = np.r_[True, (own[1:] != own[:-1]) | (hashed[1:] != hashed[:-1])] if len(own) else np.zeros(0, bool)
    return own[new], hashed[new]


def sketches(own: np.ndarray, shingles: np.ndarray, texts: int, bins: int = BANDS * ROWS) -> np.ndarray:
    """The sketch of every text's set, one row each; the bins of an empty set stay ``EMPTY``."""
    made = np.full(texts * bins, EMPTY, np.uint64)
    for turn in range(2 * bins):
        if not len(own):
            break
        drawn = mix(shingles, turn + 1)
        if turn < bins:
            at = ((drawn >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            at = turn - bins
        np.minimum.at(made, own * bins + at, (np.uint64(turn) << VALUE_BITS) | (mix(drawn, 0) >> np.uint64(64) - VALUE_BITS))
        left = (made.reshape(texts, bins) == EMPTY).any(axis=1)[own]
        own, shingles = own[left], shingles[left]
    return made.reshape(texts, bins)


def band_keys(made: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One key per text and band."""
    bands = made.reshape(len(made), -1, rows)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(rows):
        keys = mix(keys, bands[:, :, i])
    return keys.view(np.int64)


def parity_bits(own: np.ndarray, shingles: np.ndarray, texts: int) -> np.ndarray:
    """64-bit words of parity bits, one row per text: at least as many shingles differ as bits do."""
    bits = np.zeros(texts * PARITY_WORDS, np.uint64)
    place = mix(shingles, 3)
    np.bitwise_xor.at(bits, own * PARITY_WORDS + (place >> np.uint64(32)).astype(np.int64) % PARITY_WORDS,
                      np.uint64(1) << (place & np.uint64(63)))
    return bits.view(np.int64).reshape(texts, PARITY_WORDS)


def _lists(values: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(values).ravel()))


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """(row, doc_id, text_hash, n_shingles, one, two, keys, bits): one and two together name the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r, _words(t.as_py())) for b in batches for r, t in zip(zip(*(b.column(i).to_pylist() for i in range(3))), b.column(3)))
        for group in _batched(rows):
            own, shingles = shingle_sets([_named(words) for _, words in group], size)
            sums = [np.zeros(len(group), np.uint64) for _ in range(2)]
            for i, total in enumerate(sums):
                np.add.at(total, own, mix(shingles, i + 1))
            keys = band_keys(sketches(own, shingles, len(group)))
            known = [pa.array(c, k) for c, k in zip(zip(*(r for r, _ in group)), kinds)]
            yield pa.RecordBatch.from_arrays(
                [*known, pa.array(np.bincount(own, minlength=len(group))), *(pa.array(t.view(np.int64)) for t in sums),
                 _lists(keys), _lists(parity_bits(own, shingles, len(group)))],
                ["row", "doc_id", "text_hash", "n_shingles", "one", "two", "keys", "bits"])

    kinds = [pa.int64()] * 3
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), _text_hash().alias("text_hash"), "text") \
        .mapInArrow(run, "row long, doc_id long, text_hash long, n_shingles long, one long, two long, keys array<long>, bits array<long>")


def _text_hash() -> Column:
    return F.xxhash64("text")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are similar enough.

    Pairs are few bytes but much work, so their number decides how they are spread.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, None
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            linked = []
            for i in range(len(a)):
                if a[i] != last:
                    last, first = a[i], shingle_sets([_named(_words(batch.column(2)[i].as_py()))], size)[1]
                other = shingle_sets([_named(_words(batch.column(3)[i].as_py()))], size)[1]
                both = np.concatenate([first, other])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([pa.array([x for x, on in zip(c, linked) if on], pa.int64()) for c in (a, b)], ["a", "b"])

    pairs = written(pairs, "pairs")
    dealt = pairs.repartitionByRange(pairs.count() // PAIRS_A_TASK + 1, "a", "b").sortWithinPartitions("a")
    left, right = (texts.select(F.col("node").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab")
    return (dealt.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"))


def _shingles(nodes: DataFrame, size: int) -> DataFrame:
    """(node, n, root, weight, shingle) of all shingles of (node, n, root, weight, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r, _words(t.as_py())) for b in batches for r, t in zip(zip(*(b.column(i).to_pylist() for i in range(4))), b.column(4)))
        for group in _batched(rows):
            own, shingles = shingle_sets([_named(words) for _, words in group], size)
            known = np.array([r for r, _ in group], np.int64)[own]
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in known.T), pa.array(shingles.view(np.int64))],
                                             ["node", "n", "root", "weight", "shingle"])

    return nodes.select("node", "n", "root", "weight", "text").mapInArrow(run, "node long, n long, root long, weight long, shingle long")


def _needed(n: Column, other: Column, percent: int) -> Column:
    """How many shingles sets of these sizes must share."""
    return F.ceil(percent * (n + other) / (100 + percent))


def _across(nodes: DataFrame, bits: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of ``nodes`` in different components, among them all that are similar enough.

    ``a`` has the larger set.  It looks for partners of every size class with
    as many of its first shingles as sets of these sizes can differ in.
    """
    found = written(_shingles(nodes, size), "shingles")
    shared = (found.groupBy("shingle").agg(F.count(F.lit(1)).alias("held"), F.min("root").alias("low"), F.max("root").alias("high"),
                                           F.max(F.struct("weight", "root")).alias("largest"))
              .where("low < high").select("shingle", "held", F.col("largest.root").alias("largest")))
    own = Window.partitionBy("node")
    nth = F.col("n") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("held", "shingle"))
    first = lambda partner: F.col("nth") - 1 + _needed(F.col("n"), partner, percent) <= F.col("n")
    placed = written(found.join(shared, "shingle").select("shingle", "node", "n", "root", (F.col("root") == F.col("largest")).alias("inner"), nth.alias("nth"))
                     .where(first(F.ceil(percent * F.col("n") / 100))).join(bits, "node"), "first_shingles")
    size_class = lambda n: F.floor(F.log(n.cast("double")) / F.lit(np.log(SIZE_STEP))).cast("int")
    larger = placed.withColumn("class", F.explode(F.sequence(size_class(F.ceil(percent * F.col("n") / 100)), size_class(F.col("n"))))).where(
        first(F.greatest(F.ceil(percent * F.col("n") / 100), F.floor(F.pow(F.lit(SIZE_STEP), F.col("class"))))))
    smaller = placed.withColumn("class", size_class(F.col("n"))).where(first(F.col("n")))

    def pairs(a: DataFrame, b: DataFrame) -> DataFrame:
        a, b = (df.select(*[F.col(c).alias(f"{c}_{k}") for c in df.columns]) for df, k in ((a, "a"), (b, "b")))
        fits = F.least(F.col("n_a") - F.col("nth_a"), F.col("n_b") - F.col("nth_b")) + 1 >= _needed(F.col("n_a"), F.col("n_b"), percent)
        order = F.struct("n_b", "node_b") < F.struct("n_a", "node_a")
        differ = sum(F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(PARITY_WORDS))
        close = differ + 2 * _needed(F.col("n_a"), F.col("n_b"), percent) <= F.col("n_a") + F.col("n_b")
        return a.join(b, (F.col("shingle_a") == F.col("shingle_b")) & (F.col("class_a") == F.col("class_b"))
                      & (F.col("root_a") != F.col("root_b")) & order & fits & close).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))

    return pairs(larger.where("not inner"), smaller).unionByName(pairs(larger.where("inner"), smaller.where("not inner"))).distinct()


def similar_links(nodes: DataFrame, docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(node, root) of all nodes that are linked; ``nodes`` has node, doc_id, text_hash, n_shingles, keys and bits."""
    banded = nodes.select("node", F.col("n_shingles").alias("n"), F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.min(F.struct("node", "n")).alias("first"), F.max("node").alias("last")).where("first.node < last")
    members = written(banded.join(shared.select("key", "first"), "key"), "buckets")
    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", F.col("doc_id").alias("of"), "text_hash")
    texts = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _text_hash().alias("hashed"))
                    .join(wanted, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("hashed") == F.col("text_hash")))
                    .select("node", "text").dropDuplicates(["node"]), "texts")
    close = 100 * F.least("n", "first.n") >= percent * F.greatest("n", "first.n")
    pairs = members.where(close & (F.col("first.node") < F.col("node"))).select(F.col("first.node").alias("a"), F.col("node").alias("b")).distinct()
    links = written(_confirmed(pairs, texts, size, percent), "links")
    roots = written(component_roots(links), "roots")
    placed = members.select("key", "node", "n").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    apart = written(placed.join(split, "key", "left_semi").select("node", "n", "root").distinct(), "apart")
    weights = apart.groupBy("root").agg(F.count(F.lit(1)).alias("weight"))
    more = _confirmed(_across(apart.join(weights, "root").join(texts, "node"), nodes.select("node", "bits"), size, percent), texts, size, percent)
    return component_roots(written(links.unionByName(more), "links"))


def similar_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    component_id is the least doc_id of the component, null if no member has
    one; kept marks the rows with that doc_id.  Texts are compared by words
    between ASCII white space, A-Z in lower case.  A null text or one without
    words has no shingles and is linked with nothing.  Repeated rows are linked
    if they have words.  Other columns of ``docs`` are ignored.
    """
    rows = written(_sketched(docs, size), "sketches")
    filled = rows.where("n_shingles > 0")
    own = filled.groupBy("one", "two").agg(F.min(F.struct("row", "doc_id", "text_hash", "n_shingles", "keys", "bits")).alias("r"),
                                           F.min("doc_id").alias("first"))
    nodes = written(own.select("one", "two", "first", F.col("r.row").alias("node"), "r.doc_id", "r.text_hash", "r.n_shingles", "r.keys", "r.bits"), "nodes")
    roots = similar_links(nodes, docs, size, percent)
    grouped = written(nodes.select("one", "two", "first", "node").join(roots, "node", "left")
                      .select("one", "two", "first", F.coalesce("root", "node").alias("root")), "groups")
    first = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(first, "root").select("one", "two", "component_id")
    linked = filled.join(named, ["one", "two"]).select("doc_id", "n_shingles", "component_id")
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
