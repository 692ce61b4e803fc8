"""Check that each key's counters arrive as 0, 1, 2, ..., with a busy key spread over tasks.

A row is accepted when its counter is the expected one, which then rises by 1;
any other row breaks the order and changes nothing.  Where a stretch of rows
leaves the expected counter depends only on where it was before the stretch:
a counter that does not occur in the stretch stays, and one that does leads along
the rows that follow it.  So the rows are cut into ranges, each range works out
where every counter in it would lead, and only the few counters that some range
leaves behind are followed from range to range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.fold import fold_sorted
from streamlens.operators.ordered import with_range
from streamlens.session import work_dir


def _leads_to(rows: DataFrame, key: str, order: str, counter: str) -> DataFrame:
    """Per key, range and counter in it: the counter expected after the range if this one was expected before it."""
    def step(ends, row):
        ends[row[counter]] = ends.get(row[counter] + 1, row[counter] + 1)
        return []

    def finish(ends, keys):
        return [{key: keys[0], "range": keys[1], "enters": e, "leaves": to} for e, to in ends.items()]

    return fold_sorted(rows, [key, "range"], [F.desc(order)], dict, step, finish, f"{key} long, range long, enters long, leaves long")


def _expected_at_start(rows: DataFrame, leads: DataFrame, key: str) -> DataFrame:
    """The counter expected at the start of every range of every key."""
    left_behind = leads.select(key, F.col("leaves").alias("enters")).unionByName(leads.select(key, F.lit(0).cast("long").alias("enters"))).distinct()
    moves = leads.join(left_behind, [key, "enters"], "left_semi").withColumn("opens", F.lit(1))
    none = F.lit(0).cast("long")
    ranges = rows.select(key, "range").distinct().select(key, "range", none.alias("enters"), none.alias("leaves"), F.lit(0).alias("opens"))

    def step(state, row):
        if row["opens"] == 0:
            state["before"] = state["after"]
            return [{key: row[key], "range": row["range"], "start": state["before"]}]
        if row["enters"] == state["before"]:
            state["after"] = row["leaves"]
        return []

    return fold_sorted(ranges.unionByName(moves), [key], ["range", "opens"], lambda: {"before": 0, "after": 0}, step, None,
                       f"{key} long, range long, start long")


def out_of_sequence(rows: DataFrame, key: str, order: str, counter: str, span: tuple | None = None, rows_per_range: int = 1 << 20) -> DataFrame:
    """Rows (``order``, ``key``, ``counter``) that break their key's sequence, with the counter ``expected`` instead.

    ``order`` must be unique; all three columns are integers without nulls.
    ``span`` (least and greatest ``order``, rows) saves a pass where it is known.
    """
    ranged, ranges = with_range(rows.select(order, key, counter), order, "range", rows_per_range, span)
    if ranges > 1:
        folder = work_dir(rows.sparkSession, "sequence")
        _leads_to(ranged, key, order, counter).write.parquet(f"{folder}/leads")
        leads = rows.sparkSession.read.parquet(f"{folder}/leads")
        ranged = ranged.join(_expected_at_start(ranged, leads, key), [key, "range"])
    else:
        ranged = ranged.withColumn("start", F.lit(0).cast("long"))

    def step(state, row):
        expected = state.setdefault("expected", row["start"])
        if row[counter] == expected:
            state["expected"] += 1
            return []
        return [{order: row[order], key: row[key], counter: row[counter], "expected": expected}]

    return fold_sorted(ranged, [key, "range"], [order], dict, step, None, f"{order} long, {key} long, {counter} long, expected long")
