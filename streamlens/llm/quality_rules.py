"""Quality rules: a table of thresholds over text statistics, compiled into one projection.

A rule names a statistic and the least and most it may be; ``compile_rules``
turns the whole table into a single boolean column.  All statistics are
built-in column functions, so scoring is one pass over the texts without
shuffle or user functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WHITE, let, text_of, white_words

SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auch auf das dem den der des die ein eine es für ich im ist mit nicht sich sie und von zu "
    "au aux ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une "
    "al como con del el la las lo los no para por que se su una y"
).split()


class Rule(NamedTuple):
    statistic: str
    least: float | None = None
    most: float | None = None


# Limits that ordinary prose in the four languages keeps, also in short texts.
RULES = (
    Rule("n_words", least=20),
    Rule("repeat_word_ratio", most=0.3),
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbol_word_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.02),
    Rule("duplicate_line_ratio", most=0.5),
)


def count_repeat_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more in the text.

    Runs are compared by 64-bit hash.  Texts whose runs are all different, the
    usual case, are settled by counting; only the others sort their runs.
    """
    def starts(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(pairs, lambda p: F.array_sort(F.transform(
            F.filter(p, lambda x, k: F.get(p, k - 1)["h"].eqNullSafe(x["h"]) | F.get(p, k + 1)["h"].eqNullSafe(x["h"])),
            lambda x: x["i"])))

    def covered(at: Column) -> Column:
        own = F.transform(at, lambda i, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - i, F.lit(window))))
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(w) - (window - 1)), lambda i: F.xxhash64(F.slice(w, i, window)))
        return F.when(F.size(w) <= window, F.lit(0).cast("long")).otherwise(let(runs, lambda h: F.when(
            F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(let(starts(h), covered))))

    return let(words, count)


def count_duplicate_lines(lines: Column) -> Column:
    """Lines that have a word and equal an earlier line."""
    worded = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(worded, lambda own: (F.size(own) - F.size(F.array_distinct(own))).cast("long"))


def with_statistics(docs: DataFrame, text: str = "text", stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """(doc, counts, ratios): each row of ``docs`` as a struct, with statistics of its whole text.

    A null text counts as empty.  Ratios of a text without words are zero.
    """
    split = docs.select(F.struct("*").alias("doc"), text_of(text).alias("t")).withColumn("w", white_words(F.col("t")))
    counted = split.select("doc", F.struct(
        F.size("w").cast("long").alias("n_words"),
        F.length(F.regexp_replace("t", WHITE, "")).cast("long").alias("word_chars"),
        (F.length("t") - F.length(F.regexp_replace("t", f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        count_duplicate_lines(F.split("t", "\n", -1)).alias("n_dup_lines"),
        count_repeat_words(F.col("w")).alias("n_repeat_words"),
        F.size(F.split("t", "\n", -1)).alias("n_lines"),
        F.size(F.filter("w", lambda w: F.lower(w).isin(*dict.fromkeys(stop_words)))).alias("n_stop_words"),
    ).alias("counts"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(f"counts.{part}"), F.col(f"counts.{whole}")), F.lit(0.0))
    return counted.select("doc", "counts", F.struct(
        F.col("counts.n_words").cast("double").alias("n_words"),
        share("n_repeat_words", "n_words").alias("repeat_word_ratio"),
        share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "n_words").alias("symbol_word_ratio"),
        share("n_stop_words", "n_words").alias("stop_word_ratio"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_ratio")).alias("ratios"))


def compile_rules(rules: Sequence[Rule], statistics: str = "ratios") -> Column:
    """One boolean column: every rule's statistic lies within its limits."""
    tests = []
    for rule in rules:
        value = F.col(f"{statistics}.{rule.statistic}")
        tests += [value >= rule.least] if rule.least is not None else []
        tests += [value <= rule.most] if rule.most is not None else []
    return reduce(Column.__and__, tests, F.lit(True))
