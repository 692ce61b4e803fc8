"""Repair of conversations whose turns were lost, repeated, emptied or given a wrong role.

A conversation is sound if its roles, each by its first letter, follow the
grammar ``(s?(ua)+)?``: a system turn at most, then users and assistants in
pairs.  A generalised LR parser reads the turns with every edit that might mend
them: keep a turn, delete it, give it another role, or insert an empty one.
Alternatives share one graph-structured stack.  Since pairs are reduced as soon
as they are complete, a stack top says all that matters for what follows; so of
the stacks with equal tops only the best goes on, by cost, then by the letters
of its edits.

Long conversations are cut into segments of turn numbers, which are parsed side
by side from every possible top.  How the tops connect is a small table for
each segment; joined in order, these tables say where each segment begins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WHITE, written

SEGMENT = 1000
START, SYSTEM, USER, ASSISTANT = range(4)
SHIFT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
FINAL = (START, ASSISTANT)
NAMES = {"u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")
# What a row says of a turn: the first letter of its role, whether it must go, whether it is cut short.
Turn = tuple[str, bool, bool]
Tops = dict[int, tuple[int, int]]
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
EDITS = ("conv_id {0}, segment long, nth long, turn {1}, edit string, role string, text string, own_role string, fault string, cost long")


def next_role(top: int) -> str:
    """The role, user or assistant, that may follow."""
    return next(r for r in SHIFT[top] if r in NAMES)


def inserted(top: int) -> list[tuple[str, int]]:
    """Up to two insertions and the tops they lead to; more would only come back."""
    once = SHIFT[top][next_role(top)]
    return [("", top), ("I", once), ("II", SHIFT[once][next_role(once)])]


def parse(turns: Iterable[Turn], entry: int = START) -> tuple[list[dict[int, tuple[int, str]]], Tops]:
    """Links of the stack, for every turn and top to the top before and the edits between, and the last tops.

    A top has the cost of its edits and their place in the order of all tops'
    edits.  These end in an edit of the same turn, so none begins another, and
    places can stand for the edits themselves.
    """
    links, tops = [], {entry: (0, 0)}
    for initial, must_go, cut_short in turns:
        best: dict[int, tuple[int, int, str, int]] = {}
        for top, (cost, order) in tops.items():
            for more, reached in inserted(top):
                ways = [("D", COST["D"], reached)]
                if not must_go:
                    ways.append(("R", COST["R"] + cut_short, SHIFT[reached][next_role(reached)]))
                    if initial in SHIFT[reached]:
                        ways.append(("K", COST["K"] + cut_short, SHIFT[reached][initial]))
                for edit, price, to in ways:
                    way = (cost + COST["I"] * len(more) + price, order, more + edit, top)
                    if to not in best or way < best[to]:
                        best[to] = way
        places = {to: n for n, to in enumerate(sorted(best, key=lambda to: best[to][1:3]))}
        tops = {to: (way[0], places[to]) for to, way in best.items()}
        links.append({to: (way[3], way[2]) for to, way in best.items()})
    return links, tops


def close(tops: Tops) -> tuple[int, str]:
    """The top to end with, and the insertions that complete it."""
    ends = [(cost + COST["I"] * len(more), order, more, top) for top, (cost, order) in tops.items()
            for more, reached in inserted(top) if reached in FINAL]
    return min(ends)[3], min(ends)[2]


def trace(links: list[dict[int, tuple[int, str]]], top: int) -> list[tuple[int, str]]:
    """For every turn the top before it and its edits, on the stack that ends in ``top``."""
    path = []
    for step in reversed(links):
        path.append(step[top])
        top = path[-1][0]
    return path[::-1]


def connect(segments: list[dict[int, Tops]]) -> list[tuple[int, int]]:
    """The tops that the best parse has before and after each segment, from tops by entry of all segments in order."""
    links, tops = [], {START: (0, 0)}
    for table in segments:
        best: dict[int, tuple[int, int, int, int]] = {}
        for top, (cost, order) in tops.items():
            for to, (more, place) in table[top].items():
                way = (cost + more, order, place, top)
                if to not in best or way < best[to]:
                    best[to] = way
        places = {to: n for n, to in enumerate(sorted(best, key=lambda to: best[to][1:3]))}
        tops = {to: (way[0], places[to]) for to, way in best.items()}
        links.append({to: (way[3], "") for to, way in best.items()})
    last = close(tops)[0]
    entries = [top for top, _ in trace(links, last)]
    return list(zip(entries, [*entries[1:], last]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _turn(role: str, fault: str | None) -> Turn:
    return role[:1], fault in ("blank", "duplicate"), fault == "truncated"


def with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault, segment); fault is a turn's first of blank, duplicate and truncated."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    same = F.unhex(F.sha2(F.concat_ws("\n", F.coalesce(F.col("conv_id").cast("string"), F.lit("none")), F.length(role).cast("string"), role, text), 256))
    rows = written(turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), same.alias("same"),
                                F.monotonically_increasing_id().alias("row")), "turns")
    repeated = rows.groupBy("same").agg(F.min(F.struct("turn", "row")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    said = F.regexp_replace("text", WHITE, "")
    fault = (F.when(said == "", "blank").when(F.col("first.row") != F.col("row"), "duplicate")
             .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated"))
    # Turns without a number come first.
    segment = F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(-(1 << 62)))
    return rows.join(repeated, "same", "left").select("conv_id", "turn", "role", "text", fault.alias("fault"), segment.alias("segment"))


def _sorted_segments(turns: DataFrame, *more: str) -> DataFrame:
    again = F.coalesce(F.col("fault") == "duplicate", F.lit(False))
    return (turns.select("conv_id", "segment", "turn", "role", "fault", "text", *more).repartition("conv_id", "segment")
            .sortWithinPartitions("conv_id", "segment", "turn", "role", "text", again))


def _entries(turns: DataFrame) -> DataFrame:
    """(of, part, entry, leave) for the segments of conversations with several; leave is null for the last."""
    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv, segment), rows in groupby(_rows(batches), key=lambda r: r[:2]):
            held = [_turn(r[3], r[4]) for r in rows]
            ways = [[entry, to, *way] for entry in range(len(SHIFT)) for to, way in parse(held, entry)[1].items()]
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "segment": segment, "ways": ways}], schema)

    @F.arrow_udf("array<struct<part:long,entry:int,leave:int>>")
    def joined(parts: pa.Array) -> pa.Array:
        out = []
        for conversation in parts.to_pylist():
            held = [{e: {w[1]: (w[2], w[3]) for w in part["ways"] if w[0] == e} for e in range(len(SHIFT))} for part in conversation]
            out.append([{"part": p["segment"], "entry": a, "leave": b} for p, (a, b) in zip(conversation, connect(held))])
            out[-1][-1]["leave"] = None
        return pa.array(out, pa.list_(pa.struct([("part", pa.int64()), ("entry", pa.int32()), ("leave", pa.int32())])))

    kind = turns.schema["conv_id"].dataType
    long = turns.groupBy("conv_id").agg(F.min("segment").alias("low"), F.max("segment").alias("high")).where("low < high").select(F.col("conv_id").alias("of"))
    schema = pa.schema([("conv_id", pa.string() if kind.simpleString() == "string" else pa.int64()), ("segment", pa.int64()),
                        ("ways", pa.list_(pa.list_(pa.int64())))])
    ways = _sorted_segments(turns.join(long, F.col("conv_id").eqNullSafe(F.col("of")), "left_semi")).mapInArrow(
        tables, f"conv_id {kind.simpleString()}, segment long, ways array<array<long>>")
    chains = ways.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("segment", "ways"))).alias("parts"))
    return chains.select(F.col("conv_id").alias("of"), F.inline(joined("parts")))


def repair_chats(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns`` (conv_id, turn, role, text) sound.

    One row per edit: conv_id, segment and nth (which order them), turn, edit
    (K keep, R give another role, D delete, I insert), role and text after it,
    own_role before it, fault and cost.  The repaired conversation is all rows
    but the deleted ones.  Blank and repeated turns must go; a turn that ends
    without ``.``, ``!`` or ``?`` costs 1 unless deleted.  Of equally cheap
    repairs, the one whose edits come first by letter is taken.

    Turns are ordered by number, null first, ties by role and text; a null role
    or text counts as empty, and rows without conv_id are one conversation.
    conv_id is an integer or a string.  Other columns are ignored.  Turns that
    share a number are parsed in one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv, segment), group in groupby(_rows(batches), key=lambda r: r[:2]):
            rows = list(group)
            entry, leave = rows[0][6:]
            links, tops = parse((_turn(r[3], r[4]) for r in rows), entry)
            leave, more = close(tops) if leave is None else (leave, "")
            out = []
            for row, (top, edits) in zip([*rows, None], [*trace(links, leave), (leave, more)]):
                for edit in edits:
                    role, to = next_role(top), top
                    _, _, turn, own, fault, text, *_ = row if edit != "I" else (None,) * 8
                    if edit == "K":
                        role, to = own, SHIFT[top][own[0]]
                    elif edit == "D":
                        role = own
                    else:
                        role, to = NAMES[role], SHIFT[top][role]
                    out.append((conv, segment, len(out), turn, edit, role, text or "", own, fault,
                                COST[edit] + (fault == "truncated" and edit != "D")))
                    top = to
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)] if out else
                                             [pa.array([], f.type) for f in schema], schema=schema)

    kinds = [turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")]
    arrow = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}
    schema = pa.schema([(c.split()[0], arrow[c.split()[1].replace("long", "bigint")]) for c in EDITS.format(*kinds).split(", ")])
    faulty = written(with_faults(turns), "faults")
    entries = written(_entries(faulty), "entries")
    known = faulty.join(entries, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("segment") == F.col("part")), "left").withColumn(
        "entry", F.coalesce("entry", F.lit(START)))
    return _sorted_segments(known, "entry", "leave").mapInArrow(run, EDITS.format(*kinds))

