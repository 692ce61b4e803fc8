"""Sequential per-key state machines over key-sorted partitions.

Some rules are sequential by definition (a counter audit where a failed row
leaves the expected value unchanged, a one-to-one join with timeouts and
duplicate rejection).  ``fold_sorted`` hash-partitions by key, sorts each
partition by key and order, and streams the rows through a small Python
step function in Arrow batches.  State is kept for the current key only, so
no group is ever materialised in memory, however large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType, _parse_datatype_string


def fold_sorted(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                make_state: Callable[[], object],
                step: Callable[[object, dict], list[dict]],
                finish: Callable[[object, tuple], list[dict]] | None,
                schema: StructType | str,
                num_partitions: int | None = None) -> DataFrame:
    """Run ``step(state, row) -> output rows`` over each key's rows in order.

    ``make_state()`` starts a key's state; ``finish(state, key)`` may emit
    rows when a key ends.  Output rows are dicts matching ``schema``.
    """
    keys, order = list(keys), list(order)
    cols = df.columns
    parted = df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    ordered = parted.sortWithinPartitions(*keys, *order)
    out_schema = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    out_names = [f.name for f in out_schema.fields]

    def frame(rows: list[dict]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=out_names)
        for name in out_names:
            if out[name].isna().all():
                out[name] = pd.Series([None] * len(out), dtype=object)
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        out: list[dict] = []
        for pdf in batches:
            for rec in pdf[cols].itertuples(index=False, name=None):
                row = dict(zip(cols, rec))
                k = tuple(row[c] for c in keys)
                if k != current:
                    if current is not None and finish is not None:
                        out.extend(finish(state, current))
                    current, state = k, make_state()
                out.extend(step(state, row))
            if len(out) >= 10_000:
                yield frame(out)
                out = []
        if current is not None and finish is not None:
            out.extend(finish(state, current))
        if out:
            yield frame(out)

    return ordered.mapInPandas(run, schema)
