"""Stretches of a text that repeat with a fixed period, found with an enhanced suffix array.

A run is a stretch of words that equal the word one period before them, at
least two periods long, which no neighbouring word continues.  All runs of a
text come from its suffix array:

1. Suffixes are sorted by prefix doubling.  The ranks of every doubling are
   kept: they tell at once whether two stretches of 2**k words are equal.
2. Each place between neighbouring suffixes splits the interval of suffixes
   that share its depth d (their common prefix) in two.  For every suffix i of
   the smaller part, the inverse suffix array says whether i + d or i - d lies
   in the other part.  If so, d words stand twice in a row and then differ: a
   square at the end of a run of period d.  No suffix tree is built; since only
   smaller parts are walked, the work is n log n at most.
3. Squares are rotated to the left as far as the period holds.  Those that
   end up as the same stretch are one run, whose period is the smallest.

Only texts in which half a shortest run stands twice can hold a run; the
others are ruled out by hashes before any sorting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .recompression import WordNames, mix
from .repeats import _batched, _split

LEAST = 12
WALKED = 1 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def sorted_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: ranks of all suffixes by their first 2**k symbols, until all differ.

    Suffixes that agree share the rank of the first of them, so the last ranks
    are the inverse suffix array.
    """
    n = len(symbols)
    active, key, group = np.arange(n), symbols, np.zeros(n, np.int64)
    rank, levels, width = np.zeros(n, np.int64), [], 1
    while True:
        order = np.argsort(key, kind="stable")
        active, key, group = active[order], key[order], group[order]
        at = np.arange(len(active))
        new = np.r_[True, key[1:] != key[:-1]]
        old = np.r_[True, group[1:] != group[:-1]]
        begin = np.maximum.accumulate(np.where(new, at, 0))
        rank = rank.copy()
        rank[active] = group + begin - np.maximum.accumulate(np.where(old, at, 0))
        levels.append(rank)
        alone = new & np.r_[new[1:], True]
        active = active[~alone]
        if not len(active):
            return levels
        after = active + width
        group = rank[active]
        key = group * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        width *= 2


def _equal_blocks(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many symbols agree from a and b on, or before a and b."""
    n, agreed = len(levels[0]), np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = (a - agreed - (1 << k), b - agreed - (1 << k)) if back else (a + agreed, b + agreed)
        inside = (x >= 0) & (y >= 0) & (x < n) & (y < n)
        agreed += (inside & (levels[k][x * inside] == levels[k][y * inside])).astype(np.int64) << k
    return agreed


def _parts(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place k between suffixes: where the left part of its interval begins and the right one ends."""
    depths = depth.tolist()
    begin, end, open_places = [0] * len(depths), [len(depths)] * len(depths), []
    for k, d in enumerate(depths):
        while open_places and depths[open_places[-1]] > d:
            end[open_places.pop()] = k
        if open_places:
            begin[k] = open_places[-1]
        open_places.append(k)
    return np.array(begin), np.array(end)


def branching_squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(start, half) of every square whose two halves are followed by different symbols."""
    rank = levels[-1]
    n = len(rank)
    suffix = np.empty(n, np.int64)
    suffix[rank] = np.arange(n)
    depth = np.r_[0, _equal_blocks(levels, suffix[:-1], suffix[1:])]
    begin, end = _parts(depth)
    split = np.flatnonzero(depth > 0)
    begin, end, depth = begin[split], end[split], depth[split]
    left = split - begin <= end - split
    first, last = np.where(left, begin, split), np.where(left, split, end)
    low, high = np.where(left, split, begin), np.where(left, end, split)
    total = np.cumsum(last - first)
    starts, halves = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(split):
        until = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + WALKED, "right")))
        size = (last - first)[at:until]
        own = np.repeat(np.arange(at, until), size)
        i = suffix[np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size) + first[own]]
        d = depth[own]
        for other, start in ((i + d, i), (i - d, i - d)):
            inside = (other >= 0) & (other < n)
            place = rank[other * inside]
            square = inside & (place >= low[own]) & (place < high[own])
            starts.append(start[square])
            halves.append(d[square])
        at = until
    return np.concatenate(starts), np.concatenate(halves)


def runs_of(symbols: np.ndarray, least: int = LEAST) -> np.ndarray:
    """All runs of at least ``least`` symbols as rows (start, length, period), by start, then period."""
    if len(symbols) < max(2, least):
        return np.zeros((0, 3), np.int64)
    levels = sorted_ranks(symbols)
    start, period = branching_squares(levels)
    end = start + 2 * period
    start = start - _equal_blocks(levels, start, start + period, back=True)
    long_enough = end - start >= least
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])] if len(start) else np.zeros(0, bool)
    runs = np.stack([start, end - start, period], axis=1)[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _may_repeat(symbols: np.ndarray, owner: np.ndarray, texts: int, least: int) -> np.ndarray:
    """Which texts have some stretch of half ``least`` symbols twice; no other can hold a run."""
    width = (least + 1) // 2
    found = np.zeros(texts, bool)
    if len(symbols) > width:
        hashed = symbols[:len(symbols) - width + 1]
        for i in range(1, width):
            hashed = mix(hashed, symbols[i:len(symbols) - width + 1 + i])
        order = np.argsort(hashed)
        twice = order[1:][hashed[order[1:]] == hashed[order[:-1]]]
        found[owner[twice]] = True
    return found


def runs_of_texts(texts: list[np.ndarray], least: int = LEAST) -> list[np.ndarray]:
    """``runs_of`` each text, given by its words' names; all texts are sorted together.

    Symbols are named by text as well, so nothing agrees across texts.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    symbols = mix(np.concatenate([np.zeros(0, np.uint64), *texts]), owner)
    may = _may_repeat(symbols, owner, len(texts), least)
    runs = runs_of(symbols[may[owner]], least)
    begin = np.cumsum(np.where(may, sizes, 0)) - np.where(may, sizes, 0)
    of = np.searchsorted(np.cumsum(np.where(may, sizes, 0)), runs[:, 0], "right")
    runs[:, 0] -= begin[of]
    return np.split(runs, np.searchsorted(of, np.arange(1, len(texts))))


def kept_words(n: int, runs: np.ndarray) -> np.ndarray:
    """Numbers of the words that no run has after its first period."""
    start, length, period = runs.T
    change = np.bincount(start + period, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    return np.flatnonzero(np.cumsum(change)[:n] == 0)


def collapse_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its runs, and its text with each run cut to one period.

    Returns doc_id, n_words, runs (start, length and period in words, by start,
    then period; at least ``least`` words long) and collapsed, the words left
    joined by one space.  Words are runs between ASCII white space; a null or
    empty text has none.  Each row stands alone, so repeated rows, ties and null
    ids need no rule.  Other columns of ``docs`` are ignored.  Nothing is
    shuffled, and a task holds about as many words as its longest text has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = WordNames()
        rows = ((d, _split(t.as_py())) for b in batches for d, t in zip(b.column(0), b.column(1)))
        for group in _batched(rows):
            texts = [words for _, words in group]
            found = runs_of_texts([names.of(words) for words in texts], least)
            left = [b" ".join(words if not len(runs) else [words[i] for i in kept_words(len(words), runs).tolist()])
                    for words, runs in zip(texts, found)]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            flat = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], fields=list(RUN))
            yield pa.RecordBatch.from_arrays(
                [pa.array([d.as_py() for d, _ in group], group[0][0].type), pa.array([len(w) for w in texts], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), flat),
                 pa.array([x.decode("utf-8", "surrogatepass") for x in left], pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
