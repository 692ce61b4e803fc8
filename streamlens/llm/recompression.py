"""Locally consistent parsing of word sequences by recompression.

Rounds rewrite a sequence of symbols, at first its words.  A round gives every
run of one symbol a name of its own, then splits the symbols into left and
right ones and gives every left symbol followed by a right one, a pair, one
name.  Names and sides are hashes of content, so equal stretches of any two
documents are rewritten alike wherever they stand, except near their ends.

How near is recorded: each symbol carries the range of words that decided it.
Wherever these words stand in the same order, the same symbol stands too.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pandas.util import hash_array

FAR = 1 << 40
M1, M2, M3 = (np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15))


class WordNames:
    """64-bit names of words."""

    def of(self, words: list[bytes]) -> np.ndarray:
        return hash_array(np.array(words, object), categorize=False)


def mix(a: np.ndarray, b) -> np.ndarray:
    """A 64-bit hash of pairs of 64-bit values."""
    x = a * M3 + np.asarray(b).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * M1
    x = (x ^ (x >> np.uint64(27))) * M2
    return x ^ (x >> np.uint64(31))


class Symbols(NamedTuple):
    """Names and, in word numbers, starts and deciding ranges [low, high).

    A symbol ends where the next one starts.  Neither end of the ranges ever
    decreases from one symbol to the next, so the outermost of neighbouring
    symbols tell the range of all.
    """
    name: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray


def name_runs(s: Symbols, words: np.ndarray) -> Symbols:
    """One symbol for every run of equal ones.

    A run ends where another symbol begins.  If that begins with another word
    than the run's symbol does, this word alone decides it; else all that
    decided the other symbol does, but not how often that is repeated.  The same
    holds before the run, with last words.
    """
    first = np.flatnonzero(np.r_[True, s.name[1:] != s.name[:-1]])
    last = np.r_[first[1:], len(s.name)] - 1
    name, start, low, high = s.name[first], s.start[first], s.low[first], s.high[last]
    long = np.flatnonzero(last > first)
    name[long] = mix(name[long], last[long] - first[long] + 1)
    border, opening, closing = start[1:], words[start], words[np.r_[start[1:], len(words)] - 1]
    high[:-1] = np.maximum(high[:-1], np.where(opening[1:] != opening[:-1], border + 1, s.high[first[1:]]))
    low[1:] = np.minimum(low[1:], np.where(closing[1:] != closing[:-1], border - 1, s.low[last[:-1]]))
    low[0], high[-1] = -FAR, FAR
    return Symbols(name, start, low, high)


def name_pairs(s: Symbols, turn: int) -> Symbols:
    """One symbol for every left one that a right one follows; a symbol left alone was decided by that neighbour too.

    Names are hashes, so any of their bits deals them into left and right ones.
    """
    left = (s.name >> np.uint64(turn % 64) & np.uint64(1)).astype(bool)
    first = np.flatnonzero(np.r_[True, ~left[:-1] | left[1:]])
    last = np.r_[first[1:], len(s.name)] - 1
    name = s.name[first]
    paired = np.flatnonzero(last > first)
    name[paired] = mix(name[paired], s.name[last[paired]])
    # A left symbol was decided up to the one after it, a right one from the one before it, paired or not.
    at = first + left[first]
    return Symbols(name, s.start[first], np.r_[-FAR, s.low][at], np.r_[s.high, FAR][at])


def recompress(words: np.ndarray, rounds: int) -> Symbols:
    """The symbols of a document after ``rounds`` rounds; ``words`` are its words' names."""
    at = np.arange(len(words), dtype=np.int64)
    s = Symbols(words, at, at, at + 1)
    for turn in range(rounds):
        s = name_pairs(name_runs(s, words), turn)
    return s
