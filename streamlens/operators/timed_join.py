"""One-to-one join of any number of streams whose rows arrive within a timeout.

The rule is sequential: a key's first row opens a group, further rows fill it,
and once every stream has given one, the group yields a row and closes.  After a
gap longer than the timeout no open group can still be completed, so a key's
rows are cut there, and the pieces are joined side by side however many rows
one key has.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import timedelta
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from streamlens.operators.sessions import with_session


def shared_fields(streams: Mapping[str, DataFrame], fields: Sequence[str], ts: str = "ts") -> list[str]:
    """The join key: all fields that every stream has.  Output fields must be in the key or in just one stream."""
    keys = [c for c in next(iter(streams.values())).columns if c != ts and all(c in s.columns for s in streams.values())]
    if not keys:
        raise ValueError("the streams share no field to join on")
    for field in fields:
        owners = [name for name, s in streams.items() if field in s.columns]
        if field == ts or not owners:
            raise ValueError(f"no stream has the output field {field!r}")
        if field not in keys and len(owners) > 1:
            raise ValueError(f"several streams have the output field {field!r}: {', '.join(owners)}")
    return keys


def timed_join(streams: Mapping[str, DataFrame], fields: Sequence[str], timeout_seconds: float, ts: str = "ts") -> DataFrame:
    """One row per completed group: ``fields``, opened_at and joined_at.

    A key's rows are taken by ``ts``; at equal times in the order of
    ``streams``, then by their own fields, nulls first.  A row more than the
    timeout after the group's first row discards the group and opens a new one.
    A row of a stream that is already in the group is dropped.  Rows with a null
    in the key match nothing.
    """
    keys = shared_fields(streams, fields, ts)
    used = {name: [c for c in s.columns if c not in (*keys, ts) and c in fields] for name, s in streams.items()}
    tagged = [s.select(*keys, F.col(ts).alias("_ts"), F.lit(n).alias("_side"), *used[name]) for n, (name, s) in enumerate(streams.items())]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged).dropna(subset=keys)
    cut = with_session(rows, keys, timeout_seconds, "_ts")
    own = [c for names in used.values() for c in names]
    columns = [*keys, "session", "_ts", "_side", *own]
    kinds = {f.name: f.dataType for f in rows.schema.fields}
    out = StructType([StructField(f, kinds[f]) for f in fields]
                     + [StructField(n, kinds["_ts"]) for n in ("opened_at", "joined_at")])
    schema, timeout, sides = to_arrow_schema(out), timedelta(seconds=timeout_seconds), len(streams)
    by_side = [[columns.index(c) for c in names] for names in used.values()]

    def completed(group: Iterator[tuple]) -> Iterator[list]:
        held: dict[int, tuple] = {}
        opened = None
        for row in group:
            at, side = row[len(keys) + 1], row[len(keys) + 2]
            if not held or at - opened > timeout:
                held, opened = {side: row}, at
            else:
                held.setdefault(side, row)
            if len(held) == sides:
                joined = list(row)
                for n, places in enumerate(by_side):
                    for i in places:
                        joined[i] = held[n][i]
                yield [*(joined[columns.index(f)] for f in fields), opened, at]
                held = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        found = []
        for _, group in groupby(rows, key=lambda r: r[:len(keys) + 1]):
            found += completed(group)
            if len(found) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    ordered = cut.select(*columns).repartition(*keys, "session").sortWithinPartitions(*keys, "session", "_ts", "_side", *own)
    return ordered.mapInArrow(run, out)
