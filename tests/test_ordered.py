"""Range-split running values and lags equal a plain per-key scan, however
the order column is cut into ranges (including ranges of a few rows, empty
ranges and a key holding most rows)."""

import random

import pytest
from pyspark.sql import functions as F

from streamlens.operators.ordered import cumulative, lag_over


def rows(seed):
    rng = random.Random(seed)
    out, order = [], 0
    for _ in range(300):
        order += rng.choice([1, 1, 2, 50])  # gaps leave some ranges empty
        key = 0 if rng.random() < 0.6 else rng.randint(1, 5)  # key 0 is hot
        out.append((order, key, rng.choice([None, -3, 0, 1, 7, 40])))
    return out


def scan(data, offset):
    """Per key in order: running sum (nulls as 0), running max before, lag."""
    sums, maxes, seen, result = {}, {}, {}, {}
    for order, key, value in sorted(data):
        sums[key] = sums.get(key, 0) + (value or 0)
        before = maxes.get(key)
        hist = seen.setdefault(key, [])
        lag = hist[-offset] if len(hist) >= offset else None
        result[order] = (sums[key], before, lag)
        if value is not None:
            maxes[key] = value if before is None else max(before, value)
        hist.append(value)
    return result


@pytest.mark.parametrize("seed, per_range", [(1, 3), (2, 7), (3, 1 << 20)])
def test_range_split_matches_scan(spark, seed, per_range):
    data = rows(seed)
    df = spark.createDataFrame(data, "o long, k long, v long")
    summed = cumulative(df, ["o"], {"s": ("sum", F.coalesce("v", F.lit(0)))}, keys=["k"], rows_per_range=per_range)
    maxed = cumulative(df, ["o"], {"m": ("max", F.col("v"))}, keys=["k"], inclusive=False,
                       rows_per_range=per_range)
    lagged = lag_over(df, ["k"], ["o"], "v", 2, "lag", rows_per_range=per_range)
    got_s = {r.o: r.s for r in summed.collect()}
    got_m = {r.o: r.m for r in maxed.collect()}
    got_l = {r.o: r.lag for r in lagged.collect()}
    want = scan(data, 2)
    assert {o: w[0] for o, w in want.items()} == got_s
    assert {o: w[1] for o, w in want.items()} == got_m
    assert {o: w[2] for o, w in want.items()} == got_l


@pytest.mark.parametrize("keys", [["k"], []])
def test_rows_are_sorted_for_one_window_only(spark, keys):
    """The totals of ranges come from partial sums, so no second window orders all rows again."""
    df = spark.createDataFrame(rows(1), "o long, k long, v long")
    counted = cumulative(df, ["o"], {"n": ("sum", F.lit(1))}, keys=keys, span=(0, 1000, 300), rows_per_range=50)
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    over_rows = [line for line in plan.splitlines() if "Window [" in line and "o#" in line.split("windowspecdefinition")[1]]
    assert len(over_rows) == 1


def test_null_keys_and_null_order_values(spark):
    """Rows without an order value come before all others of their key; rows without a key form a key."""
    data = [(None, "a", 5), (1, "a", 1), (9, "a", 2), (1, None, 3), (2, None, None), (None, "b", None)]
    df = spark.createDataFrame(data, "o long, k string, v long")
    got = cumulative(df, ["o"], {"s": ("sum", F.col("v"))}, keys=["k"], rows_per_range=2).collect()
    assert sorted((r.o or 0, r.k or "", r.s) for r in got) == [
        (0, "a", 5), (0, "b", 0), (1, "", 3), (1, "a", 6), (2, "", 3), (9, "a", 8)]


def test_global_running_sum_without_keys(spark):
    data = rows(4)
    df = spark.createDataFrame(data, "o long, k long, v long")
    got = {r.o: r.s for r in cumulative(df, ["o"], {"s": ("sum", F.coalesce("v", F.lit(0)))},
                                        rows_per_range=5).collect()}
    total, want = 0, {}
    for order, _, value in sorted(data):
        total += value or 0
        want[order] = total
    assert got == want
