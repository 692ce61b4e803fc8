"""Mixing sources to target shares by Poisson replication.

Each source has a mean number of repetitions: its target share of the mixed
text divided by its present share, up to a greatest mean; what a tiny source
would get beyond that goes to the others.  A document's own number of copies is the
Poisson quantile, for that mean, of a uniform number hashed from the document
and a seed, so a rerun (also of a lost task) draws the same copies and no
state is shared between tasks.  Copies are then dealt to random partitions and
put in random order there, again by hash.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import let, text_of, written

UNIT = 2.0 ** -53
MOST_REPEATS = 16.0


def poisson_cdf(mean: float) -> tuple[int, list[float]]:
    """(first, values): the distribution function from ``first`` on, until it rounds to 1.

    Counts below ``first`` together have a probability under 1e-20.
    """
    if not mean > 0:
        return 0, [1.0]
    spread = 10 * math.sqrt(mean) + 40
    first, last = max(0, int(mean - spread)), int(mean + spread)
    total, values = 0.0, []
    for k in range(first, last + 1):
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        values.append(total)
        if total >= 1 - UNIT:
            break
    return first, values


def poisson_count(uniform: Column, first: Column, cdf: Column) -> Column:
    """Inverse distribution function: how many values lie at or below ``uniform``, from ``first`` on."""
    return let(uniform, lambda u: first + F.size(F.filter(cdf, lambda c: c <= u)))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.5,
                     epochs: float = 1.0, most: float = MOST_REPEATS) -> DataFrame:
    """source, chars, mean repetitions (rate) and expected share of the mixed text of each source.

    ``weights`` are target shares of the mixed text by source (others get
    none); without them a source's share is proportional to its size to the
    power ``smoothing``.  The mixed text has about ``epochs`` times as many
    characters as ``docs``.  Documents without source form one source.

    No source is repeated more than ``most`` times on average.  The rest of its
    share goes to the other sources in proportion to their weights, so the mixed
    text keeps its size unless all sources reach the limit.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(text_of())).alias("chars"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow(F.col("chars").cast("double"), F.lit(smoothing)))
    else:
        wanted = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()],
                                                   "source string, weight double")
        weighted = sizes.join(F.broadcast(wanted), sizes.source.eqNullSafe(wanted.source), "left") \
            .select(sizes.source, "chars", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    weighted = written(weighted, "source_sizes")
    filled = weighted.where("chars > 0 and weight > 0")
    every = weighted.agg(F.sum("chars").alias("chars")).first().chars
    target, scale = epochs * (every or 0), 0.0
    while True:
        # More characters for a unit of weight bring more sources to the limit, which leaves more for the others.
        limited = F.col("weight") * scale > most * F.col("chars")
        free, taken = filled.agg(F.sum(F.when(~limited, F.col("weight"))), F.sum(F.when(limited, most * F.col("chars")))).first()
        before, scale = scale, (target - (taken or 0.0)) / free if free else scale
        if scale <= before * (1 + 1e-12):
            break
    rate = F.when((F.col("chars") > 0) & (F.col("weight") > 0), F.least(F.lit(most), F.col("weight") * scale / F.col("chars"))).otherwise(0.0)
    mixed = (taken or 0.0) + (free or 0.0) * scale
    return weighted.select("source", "chars", rate.alias("rate")).withColumn(
        "share", F.col("rate") * F.col("chars") / mixed if mixed else F.lit(0.0))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.5,
                epochs: float = 1.0, seed: int = 0, most: float = MOST_REPEATS) -> DataFrame:
    """``docs`` replicated to the target shares, in random order over random partitions.

    Returns all columns of ``docs`` as ``doc``, with ``copy`` (from 1) and the
    source's mean repetitions ``rate``.  A document drawn zero times is absent;
    repeated rows draw the same count.  Sources whose texts are all empty have
    a rate of zero.
    """
    @F.pandas_udf("first long, cdf array<double>")
    def table(rates: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([poisson_cdf(r) for r in rates], columns=["first", "cdf"])

    rates = written(repetition_rates(docs, weights, smoothing, epochs, most)
                    .select(F.col("source").alias("of"), "rate", table("rate").alias("poisson")), "rates")
    rows = docs.select(F.struct("*").alias("doc"), "source",
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
    uniform = F.shiftrightunsigned("draw", 11).cast("double") * UNIT
    copies = rows.join(rates, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc", "rate", "draw", F.posexplode(F.array_repeat(F.lit(True), poisson_count(
            uniform, F.col("poisson.first"), F.col("poisson.cdf")).cast("int"))).alias("nth", "present"))
    return (copies.withColumn("place", F.xxhash64("draw", "nth", F.lit(seed)))
            .repartition("place").sortWithinPartitions("place")
            .select("doc", (F.col("nth") + 1).alias("copy"), "rate"))
