"""Timed joins, sessions, chains, influence and hashtag audiences on small made-up tables."""

import datetime as dt
import random

import pytest
from streamlens.operators.sessions import with_session
from streamlens.operators.timed_join import timed_join
from streamlens.plans.hashtags import used_both
from streamlens.streaming import partials

START = dt.datetime(2026, 3, 2)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def joined_by_hand(rows, timeout, sides=3):
    """``rows`` of one key as (seconds, side, value), sorted."""
    held, opened, out = {}, None, []
    for t, side, value in rows:
        if not held or t - opened > timeout:
            held, opened = {side: value}, t
        else:
            held.setdefault(side, value)
        if len(held) == sides:
            out.append((held[0], held[1], held[2], at(opened), at(t)))
            held = {}
    return out


def test_timed_join_of_three_streams(spark):
    rng = random.Random(4)
    big = 2 ** 62  # identifiers that a double cannot hold
    rows = sorted({(rng.choice(["x", "y"]), rng.randint(0, 20_000), rng.randint(0, 2), big + rng.randint(0, 5)) for _ in range(900)})
    streams = {name: spark.createDataFrame([(k, at(t), v) for k, t, s, v in rows if s == n] + [(None, at(5), big)], f"who string, ts timestamp, {name} long")
               for n, name in enumerate(("a", "b", "c"))}
    got = sorted(tuple(r) for r in timed_join(streams, ["who", "a", "b", "c"], 60).collect())
    want = sorted((k, *r) for k in "xy" for r in joined_by_hand([r[1:] for r in rows if r[0] == k], 60))
    assert got == want and want


def test_timed_join_rejects_fields(spark):
    a = spark.createDataFrame([], "id long, ts timestamp, name string, x long")
    b = spark.createDataFrame([], "id long, ts timestamp, y long")
    c = spark.createDataFrame([], "id long, ts timestamp, name string")
    assert timed_join({"a": a, "b": b}, ["x", "y"], 5).columns == ["x", "y", "opened_at", "joined_at"]
    for streams, fields in (({"a": a, "b": b}, ["z"]), ({"a": a, "b": b, "c": c}, ["name"]), ({"a": a, "b": b.drop("id")}, ["x"])):
        with pytest.raises(ValueError):
            timed_join(streams, fields, 5)


def test_sessions_over_time_ranges(spark):
    """Sessions longer than a range, gaps at a range's edge, equal times."""
    times = [0, 0, 9, 19, 29, 40, 51, 100, 110, 120, 121, 200]
    rows = spark.createDataFrame([(k, at(t)) for k in (1, 2) for t in times], "id long, ts timestamp")
    got = sorted((r.ts - START).seconds for r in with_session(rows, ["id"], 10, range_seconds=20).where("id = 1")
                 .selectExpr("timestamp_micros(session) as ts").collect())
    assert got == [0, 0, 0, 0, 0, 40, 51, 100, 100, 100, 100, 200]


def test_partial_delivered_again_replaces(spark, tmp_path):
    uses = spark.createDataFrame([("rain", at(t), u) for t, u in ((0, 1), (10, 1), (70, 2), (80, 3))], "tag string, ts timestamp, user long")
    first = partials.minute_partials(uses.where("user < 3"), "tag", "ts", "user")
    partials.deliver(first, str(tmp_path / "p"), 0)
    partials.deliver(partials.minute_partials(uses, "tag", "ts", "user").where(f"minute > {first.agg({'minute': 'min'}).first()[0]}"), str(tmp_path / "p"), 1)
    whole = partials.roll_up(partials.stored(spark, str(tmp_path / "p"), "tag"), ["tag"]).selectExpr("rows", "hll_sketch_estimate(sketch) as users").first()
    assert tuple(whole) == (4, 3)


def follower_edges():
    """Made-up edges with repeats, an account that follows itself and one that nearly all follow."""
    rng = random.Random(8)
    edges = [(rng.randint(1, 40), rng.randint(1, 25)) for _ in range(260)] + [(u, 7) for u in range(1, 38)] + [(3, 3), (7, 9), (7, 11)]
    return edges + edges[:30]


@pytest.mark.parametrize("most", [1, 4, 1000])
def test_users_of_both_hashtags(spark, most):
    rng = random.Random(most)
    tags = {user: set(rng.sample("abcdefgh", rng.randint(1, 7))) for user in range(30)}
    used = spark.createDataFrame([(user, tag) for user, own in tags.items() for tag in own], "user_id long, hashtag string")
    pairs = [(a, b) for a in "abcdefgh" for b in "abcdefgh" if a < b]
    want = {(a, b, sum({a, b} <= own for own in tags.values())) for a, b in pairs}
    got = {tuple(r) for r in used_both(used, spark.createDataFrame(pairs, "hashtag string, related string"), most).collect()}
    assert got == {w for w in want if w[2]}
