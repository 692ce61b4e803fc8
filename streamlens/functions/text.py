"""Tokenizers and text normalisers, all as JVM-side column expressions.

Three splitting rules appear in the jobs:

* single-space split (``split_space``) with a choice of what to do with
  empty pieces: ``keep`` all, ``trim_trailing`` (drop empty pieces at the
  end only) or ``drop`` every empty piece;
* whitespace runs (``whitespace_runs``): maximal runs of characters other
  than space, tab, newline, carriage return and form feed;
* normalised words (``normalize``): a run lower-cased by Unicode rules with
  every character outside a-z deleted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of a whitespace run: space, tab, newline, carriage return, form feed.
WHITESPACE = "[ \\t\\n\\r\\f]+"

# Default English stop words dropped after normalisation.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is",
    "it", "of", "on", "or", "that", "the", "this", "to", "was", "with",
)

EMPTIES = ("keep", "trim_trailing", "drop")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_space(text, empties: str = "trim_trailing") -> Column:
    """Split on the single space character.

    ``keep`` keeps every piece (a null text gives null), ``trim_trailing``
    drops empty pieces at the end only, as Java's ``String.split(" ")``
    does, and ``drop`` keeps only non-empty pieces.
    """
    t = _col(text)
    if empties == "keep":
        return F.split(t, " ", -1)
    if empties == "trim_trailing":
        trimmed = F.regexp_replace(t, r" +\z", "")
        return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
            F.split(trimmed, " ", -1))
    if empties == "drop":
        return F.filter(F.split(t, " ", -1), lambda p: p != "")
    raise ValueError(f"empties must be one of {EMPTIES}, got {empties!r}")


def whitespace_runs(text) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and FF."""
    return F.filter(F.split(_col(text), WHITESPACE, -1), lambda p: p != "")


def normalize(token) -> Column:
    """Lower-case by Unicode rules, then delete every character outside a-z."""
    return F.regexp_replace(F.lower(_col(token)), "[^a-z]", "")


def normalized_words(text) -> Column:
    """Normalised words of a text, empties dropped, positions renumbered."""
    return F.filter(F.transform(whitespace_runs(text), normalize), lambda w: w != "")


def is_stop_word(word, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    return _col(word).isin(list(stop_words))


def upper_full(token) -> Column:
    """Upper-case by full Unicode case mapping (so ß becomes SS)."""
    return F.upper(_col(token))
