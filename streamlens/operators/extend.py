"""Adapters for user code: maps, predicates, flat maps, aggregates, per-group
functions and per-request functions.

User code plugs into Spark's own interfaces.  Column functions stay in the
JVM; pandas functions run on Arrow batches; nothing runs once per row through
a row-at-a-time Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_filter(df: DataFrame, col: str, fn: Callable[[Column], Column],
               keep: Callable[[Column], Column]) -> DataFrame:
    """Apply a one-to-one column function, then keep rows passing a predicate."""
    return df.withColumn(col, fn(F.col(col))).where(keep(F.col(col)))


def pandas_map_filter(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series],
                      keep: Callable[[pd.Series], pd.Series], return_type: str = "string") -> DataFrame:
    """Vectorised user map and predicate, for logic no column function covers."""
    mapped = F.pandas_udf(fn, return_type)
    kept = F.pandas_udf(keep, "boolean")
    out = df.withColumn(col, mapped(F.col(col)))
    return out.where(kept(F.col(col)))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a one-to-many function to Arrow batches of rows.

    ``fn`` receives a batch and returns all output rows for it; batching
    never changes the result because each input row is handled on its own.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if len(out):
                yield out
    return df.mapInPandas(run, schema)


def combine_by_key(df: DataFrame, key: str, value: str, start: Callable[[pd.Series], pd.Series],
                   combine: Callable, zero, out: str = "total", out_type: str = "long") -> DataFrame:
    """A user's associative aggregate given as start, combine and zero.

    Each task folds its rows into one partial per key; the partials, at most
    one per key and task, are then shuffled by key and merged with the same
    combine function.  Because combine is associative, the split of rows over
    tasks never changes the result.  Both steps read rows sorted by key and hold
    one open key, so memory does not grow with the number of keys.
    """
    key_type = df.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, {out} {out_type}"

    def folded(column: str, prepare: Callable[[pd.Series], pd.Series]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            open_key, total, started = None, zero, False
            for pdf in batches:
                done = []
                for k, part in prepare(pdf[column]).groupby(pdf[key], sort=False, dropna=False):
                    if started and not _same(k, open_key):
                        done.append((open_key, total))
                        total = zero
                    open_key, started = k, True
                    total = reduce(combine, part.tolist(), total)
                if done:
                    yield _pairs(done)
            if started:
                yield _pairs([(open_key, total)])
        return run

    def _pairs(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame({key: pd.Series([None if pd.isna(k) else k for k, _ in rows], dtype=object), out: [v for _, v in rows]})

    partials = df.select(key, value).sortWithinPartitions(key).mapInPandas(folded(value, start), schema)
    return partials.repartition(key).sortWithinPartitions(key).mapInPandas(folded(out, lambda s: s), schema)


def _same(a, b) -> bool:
    return (pd.isna(a) and pd.isna(b)) or a == b


def per_group(df: DataFrame, key: str, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run user code once on all rows of each group (for example a delivery
    batch).  Each group is handed over whole, so a group must fit in memory.

    Rows are hash-partitioned by key and sorted within partitions, then each
    partition streams through one Arrow channel: a group is cut out as soon
    as the next key starts, so many small groups cost one pandas call each
    rather than one Arrow exchange each.
    """
    ordered = df.repartition(key).sortWithinPartitions(key)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_key, pending = None, []
        for pdf in batches:
            done = []
            for k, group in pdf.groupby(key, sort=False, dropna=False):
                if pending and not _same(k, open_key):
                    done.append(fn(pd.concat(pending, ignore_index=True)))
                    pending = []
                open_key = k
                pending.append(group)
            if done:
                yield pd.concat(done, ignore_index=True)
        if pending:
            yield fn(pd.concat(pending, ignore_index=True))

    return ordered.mapInPandas(run, schema)


def request_apply(requests: DataFrame, fn: Callable[[DataFrame], DataFrame],
                  request_id: str = "request_id", result: str = "result") -> DataFrame:
    """Answer each request with ``fn`` and return exactly one answer per request.

    ``fn`` maps the request rows to ``(request_id, result)`` rows; requests it
    drops get a null answer, and answers without a request are discarded.
    """
    answers = fn(requests).select(request_id, result)
    return requests.select(request_id).join(answers, request_id, "left")
