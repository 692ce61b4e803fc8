"""License scan: base phrases, and an exact set-similarity join with license notices.

A text is read as words (digits, letters a-z after lower-casing A-Z, and any
character outside ASCII).  Base phrases are counted wherever their words stand
consecutively.  Beyond them, a notice is found wherever a passage, of twice as
many words as the longest notice at most, contains at least a given share of
its distinct words.  An exact join finds the blocks of text that can have one:

* words are ordered by the number of documents that have them, rarest first,
  counted over the whole corpus;
* a block that contains ``need`` of a notice's ``size`` words has one of the
  notice's first ``size - need + 1``, so only those are join keys (prefix
  filter), and almost no document holds any;
* a block with fewer than ``need`` notice words is skipped (length filter),
  and so is a pair whose shared word stands too late in either order for
  ``need`` more to follow (positional filter);
* in what is left, every passage of the block is compared in full.

Blocks are twice as long as the longest passage and step by half their length,
so every passage lies whole in one of them, wherever it starts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import lower_ascii, text_of

# Anything but digits, a-z and characters outside ASCII.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# The sentences by which works commonly declare these licenses.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "mit": "Released under the MIT License",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "gpl-3.0": "Licensed under the GNU General Public License, version 3",
    "gpl-2.0": "Licensed under the GNU General Public License, version 2",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "cc0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work",
}
CONTAINMENT = 0.9


def notice_words(notice: str) -> list[str]:
    return [w for w in re.split(r"[^0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]+", lambda m: m[0].lower(), notice)) if w]


def _spaced(text: str) -> Column:
    """The words of a text, each followed by one space, after a leading space; one space if it has none."""
    return F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.concat(lower_ascii(text_of(text)), F.lit(" ")), GAP, " ")))


def _count(text: Column, part: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))


def _phrase_places(spaced: str, phrase: str) -> Column:
    """(n, first, last): places of a phrase and the word numbers where its first and last place start."""
    words = notice_words(phrase)
    mark = f" {' '.join(words)} "
    text = F.col(spaced)
    n = F.size(F.regexp_extract_all(text, F.lit(f"(?<= ){' '.join(words)}(?= )"), F.lit(0)))
    first = _count(F.substring_index(text, mark, 1), " ")
    last = _count(text, " ") - 1 - _count(F.substring_index(text, mark, -1), " ") - len(words)
    return F.when(text.contains(mark), F.struct(n.cast("long").alias("n"), first.cast("long").alias("first"),
                                                last.cast("long").alias("last")))


def _word_order(spaced: DataFrame, vocabulary: list[str]) -> list[str]:
    """The notices' words by the number of documents that have them, rarest first."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    counts = {r.word: r.n for r in spaced.select(F.explode(F.array_intersect(known, F.split("spaced", " "))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def notice_matches(spaced: DataFrame, notices: Mapping[str, str] = NOTICES,
                   containment: float = CONTAINMENT) -> DataFrame:
    """(key, labels, best): the notices found in each document, and the largest share of one that it has.

    ``spaced`` has key and spaced (words each followed by a space); rows
    without a match are absent.
    """
    parts = {label: notice_words(text) for label, text in notices.items()}
    order = _word_order(spaced, sorted({w for words in parts.values() for w in words}))
    index = []
    for label, words in parts.items():
        own = sorted(set(words), key=order.index)
        need = math.ceil(containment * len(own))
        index += [(word, i, label, own, need) for i, word in enumerate(own[:len(own) - need + 1])]
    keys = spaced.sparkSession.createDataFrame(
        index, "word string, place int, label string, own array<string>, need int")
    passage = 2 * max(map(len, parts.values()))
    rare = F.array(*[F.lit(w) for w in sorted({row[0] for row in index})])
    ordered = F.array(*[F.lit(w) for w in order])
    words = spaced.select("key", F.split(F.trim("spaced"), " ").alias("words")).where(F.arrays_overlap("words", rare))
    blocks = (words.select("key", "words", F.explode(F.sequence(F.lit(1), F.size("words"), F.lit(passage))).alias("at"))
              .select("key", F.slice("words", F.col("at"), F.lit(2 * passage)).alias("text"))
              .select("key", "text", F.array_intersect(ordered, "text").alias("block")))
    pairs = (blocks.select("key", "text", "block", F.posexplode("block").alias("at", "word"))
             .join(F.broadcast(keys), "word")
             .where((F.size("block") >= F.col("need"))
                    & (F.size("own") - F.col("place") >= F.col("need"))
                    & (F.size("block") - F.col("at") >= F.col("need"))
                    & (F.size(F.array_intersect("own", "block")) >= F.col("need"))))
    starts = F.sequence(F.lit(1), F.greatest(F.size("text") - passage + 1, F.lit(1)))
    passages = pairs.select("key", "label", "own", "need", "text", F.explode(starts).alias("start"))
    shared = F.size(F.array_intersect("own", F.slice("text", F.col("start"), F.lit(passage))))
    return (passages.where(shared >= F.col("need")).groupBy("key")
            .agg(F.collect_set("label").alias("labels"), F.max(shared / F.size("own")).alias("best")))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """License phrases and notices in every whole text of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of base phrases), first_word and
    last_word (where the first and last of them start, null without any),
    base_labels, labels (with those of notices; both sorted, comma-joined,
    empty without any) and score: 1 with a base phrase, else the largest share
    of a notice found.  Repeated rows get equal results; other columns of
    ``docs`` are ignored.
    """
    spaced = docs.select("doc_id", F.struct("doc_id", F.xxhash64("text").alias("text")).alias("key"),
                         _spaced("text").alias("spaced"))
    places = spaced.select("doc_id", "key", (_count(F.col("spaced"), " ") - 1).cast("long").alias("n_words"),
                           F.array(*[_phrase_places("spaced", p) for p in phrases]).alias("places"))
    labels = F.array(*[F.lit(x) for x in phrases.values()])
    base = places.select(
        "doc_id", "key", "n_words",
        F.aggregate("places", F.lit(0).cast("long"), lambda total, p: total + F.coalesce(p["n"], F.lit(0))).alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).alias("last_word"),
        F.array_sort(F.array_distinct(F.filter(labels, lambda x, i: F.get("places", i).isNotNull()))).alias("base"))
    found = notice_matches(spaced.select("key", "spaced"), notices, containment).withColumnRenamed("key", "of")
    return base.join(found, F.col("key").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("labels", F.array().cast("array<string>")))), ",")
        .alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
