"""Running values that resume from stored state, and counters checked over ranges, on small made-up readings."""

import datetime as dt
import random

import pytest

from streamlens.operators.audit import out_of_sequence
from streamlens.operators.extend import combine_by_key
from streamlens.operators.ordered import count_windows
from streamlens.plans import readings

SCHEMA = "msgid long, batch_id long, attempt int, ts timestamp, source_id long, counter long, value long, shard int"


def deliveries(rng, first, batches, size=7):
    """Made-up delivery batches, some of them delivered again, with null values and repeated rows."""
    rows, msgid = [], first * size
    for batch in range(first, first + batches):
        content = [(msgid + i, rng.choice([1, 1, 1, 2, 3]), rng.choice([None, rng.randint(-9, 9)])) for i in range(size)]
        msgid += size
        for attempt in range(rng.choice([1, 1, 2])):
            rows += [(m, batch, attempt, dt.datetime(2026, 3, 2), s, 0, v, 0) for m, s, v in content + content[:1]]
    return rows


def columns(spark, tmp_path, name):
    return getattr(readings, name)(spark, str(tmp_path)).columns


@pytest.mark.parametrize("rows_per_range", [3, 50, 10_000])
def test_out_of_sequence_over_ranges(spark, rows_per_range):
    rng = random.Random(rows_per_range)
    rows, want, expected = [], [], {1: 0, 2: 0, 3: 0}
    for msgid in range(400):
        source = rng.choice([1, 1, 1, 1, 2, 3])
        counter = max(0, expected[source] + rng.choice([0, 0, 0, 1, -1, -2, 2]))
        rows.append((msgid, source, counter))
        if counter == expected[source]:
            expected[source] += 1
        else:
            want.append((msgid, source, counter, expected[source]))
    df = spark.createDataFrame(rows, "msgid long, source_id long, counter long")
    got = sorted(tuple(r) for r in out_of_sequence(df, "source_id", "msgid", "counter", rows_per_range=rows_per_range).collect())
    assert got == want and expected[1] > 50


@pytest.mark.parametrize("length, slide", [(30, 10), (5, 3), (4, 6), (6, 4), (1, 1)])
def test_count_windows_of_any_size(spark, length, slide):
    values = [None if n % 7 == 0 else n * n for n in range(1, 48)]
    df = spark.createDataFrame(list(enumerate(values, 1)), "n long, value long")
    got = sorted(tuple(r) for r in count_windows(df, "value", length, slide).collect())
    want = [(end, min(end, length), sum(v or 0 for v in values[max(0, end - length):end])) for end in range(slide, 48, slide)]
    assert got == want


def test_combine_by_key_with_null_and_text_keys(spark):
    rows = [(k, v) for v in range(40) for k in ("a", None, "b")] + [("only", 2 ** 60)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(5)
    got = {r.k: r.total for r in combine_by_key(df, "k", "v", lambda v: v, max, -1).collect()}
    assert got == {"a": 39, None: 39, "b": 39, "only": 2 ** 60}
