"""Jobs without a SQL statement of their result, checked against a plain
Python version of the same rule, or against their exact counterparts."""

import datetime as dt
import os
import random

from streamlens.plans import metrics, profiles, readings, requests

BASE = dt.datetime(2026, 3, 2, 0, 0, 0)


def profile_rule(rows, timeout=30):
    """The timed one-to-one join, applied row by row per user."""
    pairs, expired, dups = [], [], []
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    for user, items in by_user.items():
        items.sort(key=lambda r: (r[1], r[2], r[3] is not None, r[3] if r[3] is not None else 0))
        pending = {0: None, 1: None}
        for u, ts, side, val in items:
            for s in (0, 1):
                p = pending[s]
                if p and (ts - p[0]).total_seconds() > timeout:
                    expired.append((s, u, p[0]))
                    pending[s] = None
            other = 1 - side
            if pending[other]:
                g, a = ((ts, val), pending[other]) if side == 0 else (pending[other], (ts, val))
                pairs.append((u, g[1], a[1], g[0], a[0]))
                pending[other] = None
            elif pending[side]:
                dups.append((side, u, ts, pending[side][0]))
            else:
                pending[side] = (ts, val)
        for s in (0, 1):
            if pending[s]:
                expired.append((s, user, pending[s][0]))
    return pairs, expired, dups


def test_profile_join_matches_rule(spark, tables):
    rng = random.Random(7)
    genders, ages = [], []
    for user in range(60):
        t = rng.randint(0, 600)
        for _ in range(rng.randint(0, 3)):
            genders.append((user, BASE + dt.timedelta(seconds=t + rng.randint(0, 80)),
                            rng.choice(["female", "male", None])))
        for _ in range(rng.randint(0, 3)):
            ages.append((user, BASE + dt.timedelta(seconds=t + rng.randint(0, 80)), rng.choice([30, -1, None])))
    genders.append((99, BASE, "other"))
    ages.append((99, BASE, 40))  # equal ts: the gender row comes first and the age row joins it
    d = tables(genders=(genders, "user_id long, ts timestamp, gender string"),
               ages=(ages, "user_id long, ts timestamp, age int"))
    rows = [(u, ts, 0, g) for u, ts, g in genders] + [(u, ts, 1, a) for u, ts, a in ages]
    pairs, expired, dups = profile_rule(rows)
    got_pairs = sorted(((r.user_id, r.gender, r.age, r.gender_ts, r.age_ts)
                        for r in profiles.join_single(spark, d).collect()), key=repr)
    assert got_pairs == sorted(pairs, key=repr)
    sides = {"genders": 0, "ages": 1}
    got_exp = sorted((sides[r.source], r.user_id, r.ts) for r in profiles.join_expired(spark, d).collect())
    assert got_exp == sorted(expired)
    got_dup = sorted((sides[r.source], r.user_id, r.ts, r.pending_ts)
                     for r in profiles.join_duplicate_side(spark, d).collect())
    assert got_dup == sorted(dups)


def audit_rule(counters):
    expected, bad = 0, []
    for i, c in counters:
        if c == expected:
            expected += 1
        else:
            bad.append((i, c, expected))
    return bad


def test_sequence_audit_matches_rule(spark, tables):
    rng = random.Random(3)
    rows, want = [], []
    msgid = 0
    for source in range(5):
        seq = list(range(40))
        for _ in range(6):
            i = rng.randrange(39)
            seq[i], seq[i + 1] = seq[i + 1], seq[i]
        seq = [c for c in seq if rng.random() > 0.05]
        listed = []
        for c in seq:
            msgid += rng.randint(1, 5)
            listed.append((msgid, c))
            rows.append((msgid, 0, 0, BASE, source, c, 1, 0))
        want += [(m, source, c, e) for m, c, e in audit_rule(listed)]
    rows.append(rows[0][:2] + (1,) + rows[0][3:])  # a replayed copy is not audited twice
    d = tables(readings=(rows, "msgid long, batch_id long, attempt int, ts timestamp, source_id long, "
                               "counter long, value long, shard int"))
    got = sorted(tuple(r) for r in readings.sequence_audit(spark, d).collect())
    assert got == sorted(want)


def test_approx_reach_within_error(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    exact = {r.request_id: r.reach for r in requests.url_reach(spark, tables_dir).collect()}
    approx = {r.request_id: r.reach_est for r in requests.approx_url_reach(spark, tables_dir).collect()}
    assert exact.keys() == approx.keys()
    positive = [k for k, v in exact.items() if v > 0]
    assert all(approx[k] == 0 for k, v in exact.items() if v == 0)
    close = [k for k in positive if abs(approx[k] - exact[k]) <= 0.05 * exact[k]]
    assert len(close) >= 0.95 * len(positive)


def test_approx_percentiles_rank_error(spark, data_root):
    import math
    tables_dir = os.path.join(data_root, "sf0.01")
    log = spark.read.parquet(os.path.join(tables_dir, "request_log.parquet")).where(
        "status = 'ok' AND latency_ms IS NOT NULL").collect()
    groups = {}
    for r in log:
        hour = r.ts.replace(minute=0, second=0, microsecond=0)
        groups.setdefault((r.worker, hour), []).append(r.latency_ms)
    got = metrics.approx_latency_percentiles(spark, tables_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.worker, r.hour_start)])
        n = len(values)
        assert r.requests == n
        for q, v in ((0.5, r.p50_ms), (0.99, r.p99_ms), (0.999, r.p999_ms)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= slack for k in ranks)


def ingest_rule(lines):
    """Feed lines parsed with the json module, by the post rules."""
    import json
    posts = {}
    for file_name, line_no, line in sorted(lines, key=lambda r: (r[0], r[1])):
        try:
            o = json.loads(line)
        except ValueError:
            continue
        if not isinstance(o, dict):
            continue
        ok_id = isinstance(o.get("id"), int) and not isinstance(o.get("id"), bool)
        ts = o.get("timestamp_ms")
        user = o.get("user")
        if not (ok_id and isinstance(ts, str) and ts.isdigit() and ts.isascii() and isinstance(o.get("text"), str)
                and isinstance(user, dict) and isinstance(user.get("id"), int)):
            continue
        fc = user.get("friends_count")
        ent = o.get("entities")
        posts.setdefault(o["id"], (o["id"], int(ts), user["id"], o.get("lang"), o["text"],
                                   fc if isinstance(fc, int) else None,
                                   None if ent is None else [h["text"] for h in ent.get("hashtags", [])]))
    return posts


def test_post_ingest_matches_json_rules(spark, data_root):
    from streamlens.plans import outputs
    tables_dir = os.path.join(data_root, "odd")
    lines = [tuple(r) for r in spark.read.parquet(os.path.join(tables_dir, "feed_lines.parquet")).collect()]
    want = ingest_rule(lines)
    got = {r.post_id: (r.post_id, int(r.ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r.user_id,
                       r.lang, r.text, r.friends_count, r.hashtags)
           for r in outputs.post_ingest(spark, tables_dir).collect()}
    assert got == want
