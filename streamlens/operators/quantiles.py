"""Exact discrete percentiles for groups too large for one task's value map.

``percentile_disc`` merges, per group, a map of the group's distinct
values.  ``percentile_by_rank`` instead counts each group's rows, numbers
the rows in value order with the range-split scan of ``operators.ordered``
(so a huge group is spread over ranges of the value), and picks the row
whose rank is ``ceil(q * n)``: the smallest value with at least a fraction
``q`` of the group at or below it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.ordered import cumulative


def percentile_by_rank(df: DataFrame, group: str, value: str, tie: str, quantiles: dict[str, tuple[int, int]],
                       **kw) -> DataFrame:
    """Per group, one column per ``name -> (numerator, denominator)`` quantile.

    ``tie`` makes the value order total (any unique column).  Quantiles are
    given as integer fractions so ``ceil(q * n)`` is exact.
    """
    rows = df.where(F.col(value).isNotNull()).select(group, value, tie)
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    ranked = cumulative(rows, [value, tie], {"_rank": ("sum", F.lit(1).cast("long"))}, keys=[group], **kw)
    def at_rank(num: int, den: int):
        return F.min(F.when(F.col("_rank") >= F.expr(f"(_n * {num} + {den - 1}) div {den}"), F.col(value)))

    return ranked.join(sizes, group).groupBy(group).agg(*[at_rank(*q).alias(name) for name, q in quantiles.items()])


def fractions(names_and_values: Sequence[tuple[str, float]], den: int = 1000) -> dict[str, tuple[int, int]]:
    """Helper: ``[("p99", 0.99)]`` -> ``{"p99": (990, 1000)}``."""
    return {n: (round(q * den), den) for n, q in names_and_values}
