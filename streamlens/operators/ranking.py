"""Top-N rankings and cumulative top-fraction lists.

Ranking order is always count descending, then key ascending, so results
are exact and independent of how rows were spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from streamlens.session import work_dir


def _checked(df: DataFrame, key: str, count: str) -> DataFrame:
    """Fail the job on a null key or a negative count (checked lazily, per row)."""
    bad_key = F.raise_error(F.lit(f"ranking key {key} is null"))
    bad_count = F.raise_error(F.concat(F.lit(f"ranking count {count} is negative: "), F.col(count).cast("string")))
    key_type, count_type = df.schema[key].dataType, df.schema[count].dataType
    return (df.withColumn(key, F.when(F.col(key).isNull(), bad_key.cast(key_type)).otherwise(F.col(key)))
            .withColumn(count, F.when(F.col(count) < 0, bad_count.cast(count_type)).otherwise(F.col(count))))


def top_n(df: DataFrame, key: str, count: str, n: int, extra: Sequence[str] = ()) -> DataFrame:
    """Global top ``n`` rows by count desc, key asc, numbered from 1.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: each task keeps
    its own top n and only those reach the final merge.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    checked = _checked(df, key, count)
    top = checked.orderBy(F.col(count).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(count).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).alias("rank"), key, count, *extra)


def top_n_per_group(df: DataFrame, group: Sequence[str], key: str, count: str, n: int) -> DataFrame:
    """Top ``n`` keys within each group (planned with a per-task group limit)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*group).orderBy(F.col(count).desc(), F.col(key).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def merge_rankings(entries: DataFrame, key: str, count: str, seq: str, n: int) -> DataFrame:
    """Merge ranking entries: the latest entry per key replaces earlier ones.

    Entries with a zero count are removed before ranking; counts are never
    added across entries.
    """
    latest = entries.groupBy(key).agg(F.max_by(count, seq).alias(count))
    return top_n(latest.where(F.col(count) > 0), key, count, n).select("rank", key, count)


def cumulative_top_half(increments: DataFrame, lo: int, hi: int, word: str = "word",
                        fraction_den: int = 2) -> DataFrame:
    """Per window, the more frequent part of all words seen so far.

    ``increments`` holds ``(w, word, inc)`` with ``w`` a window number; every
    window from ``lo`` to ``hi`` is reported.  A word's count is its
    cumulative total through the window; words with count > 0 are ranked by
    count desc, word asc, and ranks up to ``floor(words so far /
    fraction_den)`` are kept.  A window with no increments repeats the
    previous standing.

    Each word's running total is computed once per change and written, then read
    twice: to count, per window, how many words have each count, and to rank.
    The counts tell where the kept part ends and how many words stand before
    those of the same count, so words below the cut are dropped before any
    shuffle, and only words with equal counts are sorted together.
    """
    spark = increments.sparkSession
    per = increments.groupBy("w", word).agg(F.sum("inc").cast("long").alias("inc"))
    by_word = Window.partitionBy(word).orderBy("w")
    runs = (per.withColumn("count", F.sum("inc").over(by_word.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("until", F.coalesce(F.lead("w").over(by_word), F.lit(hi + 1)) - 1)
            .where((F.col("count") > 0) & (F.col("w") <= hi)).select("w", "until", word, "count"))
    folder = work_dir(spark, "standings")
    runs.write.parquet(f"{folder}/runs")
    # A word's standing holds from the window of a change until the next change.
    standing = spark.read.schema(runs.schema).parquet(f"{folder}/runs").select(F.explode(F.sequence("w", "until")).alias("w"), word, "count")
    window = Window.partitionBy("w")
    more_frequent = F.coalesce(F.sum("words").over(window.orderBy(F.col("count").desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    kept = (standing.groupBy("w", "count").agg(F.count(F.lit(1)).alias("words"))
            .select("w", "count", more_frequent.alias("before"), F.floor(F.sum("words").over(window) / fraction_den).alias("kept"))
            .where("before < kept"))
    kept.write.parquet(f"{folder}/kept")
    ties = Window.partitionBy("w", "count").orderBy(word)
    ranked = standing.join(spark.read.schema(kept.schema).parquet(f"{folder}/kept"), ["w", "count"]).withColumn(
        "rank", F.col("before") + F.row_number().over(ties))
    return ranked.where("rank <= kept").select("w", word, "count", F.col("rank").cast("int"))


def first_n(df: DataFrame, order_cols: Sequence[str], n: int, buckets: int = 1000) -> DataFrame:
    """The first ``n`` rows in ``order_cols`` order, nulls first (all rows when fewer).

    ``orderBy().limit(n)`` sends up to ``n`` rows from every task to one
    merging task, which does not hold for a large ``n`` over many partitions.
    Instead, rows are counted in equal ranges of the first order column (a
    timestamp or integer), the range that crosses ``n`` is counted again in
    finer ones until it holds few rows or one value, and only that range is
    sorted.  Rows before it are taken as they are.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    first = order_cols[0]
    key = F.unix_micros(first) if isinstance(df.schema[first].dataType, TimestampType) else F.col(first).cast("long")
    low, high = df.agg(F.min(key), F.max(key)).first()
    if low is None:
        return df.orderBy(*order_cols).limit(n)
    before = df.where(key.isNull()).count()
    if before >= n:
        return df.where(key.isNull()).orderBy(*order_cols).limit(n)
    while True:
        width = (high - low) // buckets + 1
        counts = dict(df.where(key.between(low, high)).groupBy(F.floor((key - low) / width)).count().collect())
        crossing = None
        for bucket in sorted(counts):
            if before + counts[bucket] >= n:
                crossing = bucket
                break
            before += counts[bucket]
        if crossing is None:
            return df
        low, high = low + crossing * width, min(high, low + (crossing + 1) * width - 1)
        if width == 1 or counts[crossing] <= max(buckets, n // buckets):
            break
    settled = df.where(key.isNull() | (key < low))
    return settled.unionByName(df.where(key.between(low, high)).orderBy(*order_cols).limit(n - before))

