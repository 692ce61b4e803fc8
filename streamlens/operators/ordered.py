"""Running values over an ordered stream, computed without a global sort.

A window ``OVER (ORDER BY ...)`` with no ``PARTITION BY`` sends every row to
one task.  ``cumulative`` instead cuts the first order column into ranges
of roughly ``rows_per_range`` rows, computes running values inside each
range (partitioned by range, so ranges run in parallel), and adds the
totals of all earlier ranges, taken from a per-range table whose size is
bounded by ``max_ranges`` per key.  With partition keys, a hot key is split
over ranges too.

Built on it: global row numbering, running sums and maxima, count windows
(sliding, tumbling, cumulative), the running count per word, the sequence
audit and the age of the Nth latest mark.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

_RANGE = "_range"


def _numeric(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, TimestampType):
        return F.unix_micros(F.col(name))
    return F.col(name).cast("long")


def span_of(df: DataFrame, col: str) -> tuple[int | None, int | None, int]:
    """(min, max, row count) of a numeric or timestamp column, in one pass.

    Computed on a raw table column this is a cheap scan; it bounds the
    ranges of any table derived from it.
    """
    key = _numeric(df, col)
    row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    return row["lo"], row["hi"], row["n"]


def _ranges(df: DataFrame, order_col: str, rows_per_range: int, max_ranges: int, span=None):
    """Equal-width ranges over the first order column: (low, width)."""
    lo, hi, n = span if span is not None else span_of(df, order_col)
    if n == 0 or lo is None:
        return 0, 1
    nranges = max(1, min(max_ranges, math.ceil(n / rows_per_range)))
    width = max(1, math.ceil((hi - lo + 1) / nranges))
    return lo, width


def with_range(df: DataFrame, order_col: str, out: str, rows_per_range: int = 1 << 20, span: tuple | None = None,
               max_ranges: int = 4096) -> tuple[DataFrame, int]:
    """Add the number of each row's range of ``order_col``, and return the number of ranges too."""
    lo, hi, n = span if span is not None else span_of(df, order_col)
    lo, width = _ranges(df, order_col, rows_per_range, max_ranges, (lo, hi, n))
    number = F.floor((_numeric(df, order_col) - F.lit(lo)) / F.lit(width)).cast("long")
    return df.withColumn(out, number), 1 if hi is None else (hi - lo) // width + 1


def cumulative(df: DataFrame, order_cols: Sequence[str], aggs: dict[str, tuple[str, Column]],
               keys: Sequence[str] = (), inclusive: bool = True,
               rows_per_range: int = 1 << 20, max_ranges: int = 4096,
               span: tuple | None = None) -> DataFrame:
    """Add running aggregates in ``order_cols`` order, per ``keys``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind ``sum`` or
    ``max``.  ``inclusive`` counts the current row; otherwise only earlier
    rows (an empty prefix gives 0 for sums and null for maxima).  The order
    columns must give a total order within each key.  ``span`` (min, max,
    rows) of the first order column may be given when known, for example
    from the raw table, to save a pass over ``df``; it only sizes the
    ranges, so an upper bound on rows is fine.
    """
    order_cols = list(order_cols)
    keys = list(keys)
    lo, width = _ranges(df, order_cols[0], rows_per_range, max_ranges, span)
    staged = df.withColumn(_RANGE, F.floor((_numeric(df, order_cols[0]) - F.lit(lo)) / F.lit(width)).cast("long"))
    end = 0 if inclusive else -1
    fns = {"sum": F.sum, "max": F.max}
    # Range totals are summed before they are shuffled, so the rows themselves
    # are moved and sorted once only, for the running values.
    totals = staged.groupBy(*keys, _RANGE).agg(*[fns[kind](expr).alias(f"_t_{name}") for name, (kind, expr) in aggs.items()])
    local_w = Window.partitionBy(*keys, _RANGE).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    for name, (kind, expr) in aggs.items():
        staged = staged.withColumn(f"_l_{name}", fns[kind](expr).over(local_w))
    prior_w = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _RANGE, *[
        fns[kind](f"_t_{name}").over(prior_w).alias(f"_o_{name}") for name, (kind, _) in aggs.items()])
    if not keys:
        # One row per range, at most max_ranges rows: safe to broadcast.
        offsets = F.broadcast(offsets)
    out = staged.join(offsets, on=[*keys, _RANGE], how="left")
    for name, (kind, _) in aggs.items():
        local, offset = F.col(f"_l_{name}"), F.col(f"_o_{name}")
        if kind == "sum":
            value = F.coalesce(offset, F.lit(0)) + F.coalesce(local, F.lit(0))
        else:
            value = F.greatest(offset, local)
        out = out.withColumn(name, value)
    drop = [_RANGE] + [f"_{p}_{n}" for n in aggs for p in ("l", "o")]
    return out.drop(*drop)


def number_rows(df: DataFrame, order_cols: Sequence[str], out: str = "n", **kw) -> DataFrame:
    """Number rows 1, 2, ... in order (a distributed global row number)."""
    return cumulative(df, order_cols, {out: ("sum", F.lit(1).cast("long"))}, **kw)


def count_windows(numbered: DataFrame, value: str, length: int, slide: int,
                  n: str = "n", total: int | None = None) -> DataFrame:
    """Count-based sliding windows over numbered rows.

    At every ``n`` that is a multiple of ``slide`` (up to the last full
    slide), emit ``end_seq``, ``rows`` and ``sum`` over rows
    ``max(1, n - length + 1) .. n``; null values add 0.  Windows start and end
    at multiples of the greatest common divisor of length and slide, so rows
    are first summed in blocks of that size; only blocks are copied to the (at
    most ``ceil(length / slide)``) windows that hold them.
    """
    if length < 1 or slide < 1:
        raise ValueError("length and slide must be at least 1")
    last = (numbered.agg(F.max(n)).first()[0] if total is None else total) or 0
    last_end = (last // slide) * slide
    size, k = math.gcd(length, slide), math.ceil(length / slide)
    rows, amount = F.lit(1).cast("long").alias("_rows"), F.coalesce(F.col(value), F.lit(0)).alias("_sum")
    if size == 1:
        blocks = numbered.select(F.col(n).alias("_end"), rows, amount)
    else:
        end = F.expr(f"(({n} + {size - 1}) div {size}) * {size}")
        blocks = numbered.select(end.alias("_end"), rows, amount).groupBy("_end").agg(F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"))
    first_end = F.expr(f"((_end + {slide - 1}) div {slide}) * {slide}")
    ends = F.filter(F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: first_end + i * slide),
                    lambda e: (e < F.col("_end") + length) & (e <= F.lit(last_end)))
    return (blocks.select(F.explode(ends).alias("end_seq"), "_rows", "_sum").groupBy("end_seq")
            .agg(F.sum("_rows").alias("rows"), F.sum("_sum").cast("long").alias("sum")))


def tumbling_count_blocks(numbered: DataFrame, value: str, size: int, n: str = "n") -> DataFrame:
    """Blocks of ``size`` consecutive rows: block number, rows and sum."""
    return (numbered.groupBy(((F.col(n) - 1) / size).cast("long").alias("_b"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce(F.col(value), F.lit(0))).cast("long").alias("sum"))
            .select((F.col("_b") + 1).alias("block"), "rows", "sum"))


def int_div(expr: str, divisor: int) -> Column:
    """Integer division truncated toward zero (``-7 div 3`` is ``-2``)."""
    return F.expr(f"({expr}) div {int(divisor)}")


def lag_over(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], col: str, offset: int,
             out: str, span: tuple | None = None, rows_per_range: int = 1 << 20,
             max_ranges: int = 4096) -> DataFrame:
    """``lag(col, offset)`` per key in order, without one task per key.

    Rows are cut into ranges of the first order column as in
    ``cumulative``.  Inside a range the lag is a plain window function; the
    first ``offset`` rows of a range take their value from the last
    ``offset`` rows of the key's earlier ranges, carried in a table with one
    short array per key and range.
    """
    if offset < 1:
        raise ValueError("offset must be at least 1")
    keys, order_cols = list(keys), list(order_cols)
    lo, width = _ranges(df, order_cols[0], rows_per_range, max_ranges, span)
    staged = df.withColumn(_RANGE, F.floor((_numeric(df, order_cols[0]) - F.lit(lo)) / F.lit(width)).cast("long"))
    in_range = Window.partitionBy(*keys, _RANGE).orderBy(*order_cols)
    backwards = Window.partitionBy(*keys, _RANGE).orderBy(*[F.col(c).desc() for c in order_cols])
    staged = (staged.withColumn("_i", F.row_number().over(in_range))
              .withColumn("_local", F.lag(col, offset).over(in_range))
              .withColumn("_back", F.row_number().over(backwards)))
    tails = (staged.where(F.col("_back") <= offset)
             .groupBy(*keys, _RANGE)
             .agg(F.array_sort(F.collect_list(F.struct(F.col("_i"), F.col(col).alias("v")))).alias("_tail"))
             .select(*keys, _RANGE, F.transform("_tail", lambda t: t["v"]).alias("_tail")))
    # Every stored range has a row at least, so ``offset`` ranges hold enough.
    before = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(-offset, -1)
    carried = tails.select(*keys, _RANGE, F.flatten(F.collect_list("_tail").over(before)).alias("_carry"))
    joined = staged.join(carried, [*keys, _RANGE], "left")
    n_carry = F.coalesce(F.size("_carry"), F.lit(0))
    pos = n_carry + F.col("_i") - offset
    from_carry = F.when((F.col("_i") <= offset) & (pos >= 1), F.element_at("_carry", pos.cast("int")))
    value = F.when(F.col("_i") > offset, F.col("_local")).otherwise(from_carry)
    return joined.withColumn(out, value).drop(_RANGE, "_i", "_local", "_back", "_carry")
