"""Worked cases with known answers, built as small tables by each test."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamlens.functions import text as T
from streamlens.operators.ranking import merge_rankings, top_n
from streamlens.operators.windows import rolling_count
from streamlens.plans import posts, readings, requests, trending

BASE = dt.datetime(2026, 3, 2, 0, 0, 0)
READINGS = ("msgid long, batch_id long, attempt int, ts timestamp, source_id long, counter long, "
            "value long, shard int")
POSTS = ("post_id long, ts timestamp, received_at timestamp, user_id long, screen_name string, lang string, "
         "text string, friends_count long, hashtags array<string>, urls array<string>, repost_of long")


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def reading_rows(values, replay_first=True):
    rows = [(i + 1, i // 4, 0, at(i), 7, i, v, 0) for i, v in enumerate(values)]
    if replay_first:
        # A replayed delivery of the first message must not count again.
        first = rows[0]
        rows.append((first[0], first[1], 1, first[3], first[4], first[5], first[6], first[7]))
    return rows


def test_running_sum_and_sum_of_sums(spark, tables):
    d = tables(readings=(reading_rows([1, 2, 3, 4]), READINGS))
    got = [(r.sum, r.total) for r in readings.running_sum(spark, d).orderBy("msgid").collect()]
    assert got == [(1, 1), (3, 4), (6, 10), (10, 20)]


def test_running_sum_null_adds_zero(spark, tables):
    d = tables(readings=(reading_rows([1, None, 3]), READINGS))
    got = [r.sum for r in readings.running_sum(spark, d).orderBy("msgid").collect()]
    assert got == [1, 1, 4]


def test_sliding_count_window_and_smoothed_average(spark, tables):
    d = tables(readings=(reading_rows(list(range(1, 66))), READINGS))
    sums = [r.sum for r in readings.count_window_sliding(spark, d).orderBy("end_seq").collect()]
    assert sums == [55, 210, 465, 765, 1065, 1365]
    avgs = [r.avg for r in readings.smoothed_window_average(spark, d).orderBy("block").collect()]
    assert avgs == [243, 1065]
    changes = readings.window_changes(spark, d).orderBy("end_seq").collect()
    assert [r.sum for r in changes] == sums


def test_cumulative_count_window(spark, tables):
    d = tables(readings=(reading_rows(list(range(1, 10))), READINGS))
    got = [(r.sum, r.total) for r in readings.count_window_cumulative(spark, d).orderBy("end_seq").collect()]
    assert got == [(6, 6), (20, 26), (35, 61)]


def test_tumbling_average_truncates_toward_zero(spark, tables):
    d = tables(readings=(reading_rows([-3, -2, -2, 1, 1, 1, 5]), READINGS))
    got = [(r.block, r.avg) for r in readings.count_window_tumbling(spark, d).orderBy("block").collect()]
    assert got == [(1, -2), (2, 1)]


def test_sequence_audit_keeps_expected_after_gap(spark, tables):
    counters = [0, 1, 3, 4, 2, 3]
    rows = [(i + 1, 0, 0, at(i), 5, c, 1, 0) for i, c in enumerate(counters)]
    d = tables(readings=(rows, READINGS))
    got = [(r.msgid, r.counter, r.expected) for r in readings.sequence_audit(spark, d).orderBy("msgid").collect()]
    assert got == [(3, 3, 2), (4, 4, 2)]


@pytest.mark.parametrize("n, ages", [(1, [0] * 7), (2, [1, 2, 3, 4, 5, 6, 7]),
                                     (3, [1, 3, 5, 7, 9, 11, 13]), (5, [1, 3, 6, 10, 14, 18, 22])])
def test_nth_last_age(spark, tables, n, ages):
    times, t = [], 0
    for gap in range(1, 8):
        t += gap
        times.append(t)
    rows = [(i + 1, 0, 0, at(s), 1, i, 1, 0) for i, s in enumerate(times)]
    rows.append((100, 0, 0, at(0), 2, 0, 1, 0))  # another source fixes the start at time 0
    d = tables(readings=(rows, READINGS))
    got = readings.nth_last_age(spark, d, n).where("source_id = 1").orderBy("ts").collect()
    assert [r.age_s for r in got] == ages


def test_nth_last_age_rejects_n_below_one(spark, tables):
    d = tables(readings=(reading_rows([1]), READINGS))
    with pytest.raises(ValueError):
        readings.nth_last_age(spark, d, 0)


def test_split_rules_and_normalisation(spark):
    df = spark.createDataFrame([(" a  b  ", "Don't #Go2 café 42")], "s string, t string")
    row = df.select(*[T.split_space("s", m).alias(m) for m in T.EMPTIES],
                    T.normalized_words("t").alias("norm")).first()
    assert row["keep"] == ["", "a", "", "b", "", ""]
    assert row["trim_trailing"] == ["", "a", "", "b"]
    assert row["drop"] == ["a", "b"]
    assert row["norm"] == ["dont", "go", "caf"]


ROLLING = [
    (2, [3, 2, 0, 0, 1, 0, 0, 0], [3, 5, 2, 0, 1, 1, 0, None]),
    (3, [3, 2, 0, 0, 1, 0, 0, 0], [3, 5, 5, 2, 1, 1, 1, 0]),
    (4, [3, 2, 0, 0, 1, 0, 0, 0], [3, 5, 5, 5, 3, 1, 1, 1]),
    (5, [3, 2, 0, 0, 1, 0, 0, 0], [3, 5, 5, 5, 6, 3, 1, 1]),
    (5, [3, 11, 5, 13, 7, 17, 0, 3, 50, 600, 7000], [3, 14, 19, 32, 39, 53, 42, 40, 77, 670, 7653]),
]


@pytest.mark.parametrize("slots, per_slot, expected", ROLLING)
def test_rolling_counts(spark, slots, per_slot, expected):
    rows = [("k", at(60 * s + 1)) for s, n in enumerate(per_slot) for _ in range(n)]
    rows.append(("other", at(60 * (len(per_slot) - 1) + 1)))  # marks the last slot as observed
    occ = spark.createDataFrame(rows, "key string, ts timestamp")
    got = {r.window_end: r["count"] for r in rolling_count(occ, "ts", "key", 60 * slots, 60)
           .where("key = 'k'").collect()}
    assert [got.get(at(60 * (s + 1))) for s in range(len(per_slot))] == expected


def test_rolling_count_needs_two_slots(spark):
    occ = spark.createDataFrame([("k", at(1))], "key string, ts timestamp")
    with pytest.raises(ValueError):
        rolling_count(occ, "ts", "key", 60, 60)


def test_rolling_span_grows_to_the_window_length(spark):
    occ = spark.createDataFrame([("k", at(s)) for s in (1, 4, 7, 10)], "key string, ts timestamp")
    got = [r.span_s for r in rolling_count(occ, "ts", "key", 9, 3).orderBy("window_end").collect()]
    assert got == [3, 6, 9, 9]


def test_rankings_order_bound_merge_and_zeros(spark):
    counts = spark.createDataFrame([(k, c) for k, c in zip("GBFACDEH", [7, 2, 6, 1, 3, 4, 5, 8])],
                                   "key string, count long")
    assert [r.key for r in top_n(counts, "key", "count", 10).collect()] == list("HGFEDCBA")
    assert top_n(counts, "key", "count", 2).count() == 2
    entries = spark.createDataFrame([("A", 1, 1), ("A", 2, 2), ("A", 3, 3), ("Z", 0, 1), ("B", 2, 1),
                                     ("foo", 1, 1), ("Foo", 1, 1)], "key string, count long, seq long")
    got = [(r.key, r["count"]) for r in merge_rankings(entries, "key", "count", "seq", 10).collect()]
    assert got == [("A", 3), ("B", 2), ("Foo", 1), ("foo", 1)]


def test_rankings_reject_bad_input(spark):
    good = spark.createDataFrame([("a", 1)], "key string, count long")
    with pytest.raises(ValueError):
        top_n(good, "key", "count", 0)
    bad = spark.createDataFrame([(None, 1)], "key string, count long")
    with pytest.raises(Exception, match="null"):
        top_n(bad, "key", "count", 3).collect()
    negative = spark.createDataFrame([("a", -1)], "key string, count long")
    with pytest.raises(Exception, match="negative"):
        top_n(negative, "key", "count", 3).collect()


def test_trending_worked_example(spark, tables):
    tag_rows = [(0, at(1), "spark"), (1, at(2), "sparksql"), (2, at(31), "data"), (3, at(61), "zzz")]
    thr_rows = [(0, at(3), 9), (1, at(20), 5)]
    post_rows = [(1, at(5), 6, ["Spark"], "Red red, a fox!"), (2, at(25), 5, ["spark"], "lost"),
                 (3, at(35), 6, ["BigData"], "Owl owl OWL elk 42"), (4, at(40), 3, ["data"], "lost"),
                 (5, at(45), 9, ["spark"], "lost")]
    rows = [(i, ts, ts, 1, "u", "en", text, f, tags, None, None) for i, ts, f, tags, text in post_rows]
    d = tables(posts=(rows, POSTS), tag_events=(tag_rows, "seq long, ts timestamp, tag string"),
               thresholds=(thr_rows, "seq long, ts timestamp, threshold int"))
    matches = trending.window_tag_match(spark, d).collect()
    assert sorted((r.post_id, r.tag) for r in matches) == [(1, "spark"), (1, "sparksql"), (3, "data")]
    words = trending.trending_words(spark, d).orderBy("window_start", "rank").collect()
    got = [((r.window_start - BASE).seconds, r.word, r["count"]) for r in words]
    assert got == [(0, "red", 4), (30, "red", 4), (30, "owl", 3), (60, "red", 4), (60, "owl", 3)]


def test_keyword_filter_whole_tokens(spark, tables):
    texts = ["#Rain! today", "RAIN", "rain's gone", None, "coffee and music", "no match"]
    rows = [(i, at(i), at(i), 1, "u", "en", t, 1, None, None, None) for i, t in enumerate(texts)]
    d = tables(posts=(rows, POSTS))
    got = sorted((r.post_id, r.matched) for r in posts.filter_keywords(spark, d).collect())
    assert got == [(0, ["rain"]), (1, ["rain"]), (4, ["coffee", "music"])]
    everything = posts.filter_keywords(spark, d, keywords=[]).count()
    assert everything == len(texts)


def test_text_record_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("one line",), ("two\nlines",)], "text string")
    path = str(tmp_path / "records")
    df.select(F.col("text")).write.option("lineSep", "\n||\n").text(path)
    back = sorted(r.value for r in spark.read.option("lineSep", "\n||\n").text(path).collect())
    assert back == ["one line", "two\nlines"]


def test_per_group_sees_each_group_whole(spark):
    import pandas as pd

    from streamlens.operators.extend import per_group
    rows = [(k, i) for k, n in [(1, 1), (2, 7), (3, 2), (None, 4), (4, 11), (5, 3)] for i in range(n)]
    df = spark.createDataFrame(rows, "k long, v long")

    def summary(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [len(pdf)], "s": [int(pdf["v"].sum())]})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = sorted((r.k if r.k is not None else -1, r.n, r.s)
                     for r in per_group(df, "k", summary, "k long, n long, s long").collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == sorted([(1, 1, 0), (2, 7, 21), (3, 2, 1), (-1, 4, 6), (4, 11, 55), (5, 3, 3)])


@pytest.mark.parametrize("n", [1, 7, 50, 199, 200, 500])
def test_first_n_matches_sorted_limit(spark, n):
    from streamlens.operators.ranking import first_n
    rows = [(i % 37, BASE + dt.timedelta(seconds=(i * 7919) % 101)) for i in range(200)]
    df = spark.createDataFrame(rows, "post_id long, received_at timestamp")
    got = sorted(tuple(r) for r in first_n(df, ["received_at", "post_id"], n).collect())
    want = sorted(sorted(rows, key=lambda r: (r[1], r[0]))[:n])
    assert got == want


def test_percentile_by_rank_equals_percentile_disc(spark):
    import random

    from streamlens.operators.quantiles import fractions, percentile_by_rank
    rng = random.Random(5)
    rows = [(i, g, float(rng.choice([1, 2, 2, 3, 5, 8, 13, 100]) + rng.random() // 1))
            for i, g in enumerate([0] * 400 + [1] * 7 + [2])]
    df = spark.createDataFrame(rows, "id long, g long, v double")
    got = {r.g: (r.p50, r.p99, r.p999) for r in percentile_by_rank(
        df, "g", "v", "id", fractions([("p50", 0.5), ("p99", 0.99), ("p999", 0.999)]), rows_per_range=9).collect()}
    want = {r.g: (r.a, r.b, r.c) for r in df.groupBy("g").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY v)").alias("a"),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY v)").alias("b"),
        F.expr("percentile_disc(0.999) WITHIN GROUP (ORDER BY v)").alias("c")).collect()}
    assert got == want


def test_answers_to_a_popular_url_are_spread_over_tasks(spark, tables):
    hot = "https://t.example/hot"
    asked = [(i, "reach", hot) for i in range(50)] + [(50, "reach", "https://t.example/none"), (51, "reach", None)]
    rows = [(u, at(u), at(u), u, "a", "en", "t", 1, [], [hot], None) for u in range(400)]
    d = tables(request_log=(asked, "request_id long, kind string, args string"), posts=(rows + rows[:9], POSTS),
               follows=([], "user_id long, follower_id long"))
    found = requests.lookup_static(spark, d).withColumn("task", F.spark_partition_id())
    got = [(r.request_id, r.url, r.user_id, r.task) for r in found.collect()]
    hits = [(i, hot, u) for i in range(50) for u in range(400)]
    assert sorted(g[:3] for g in got if g[2] is not None) == hits
    assert sorted(g[0] for g in got if g[2] is None) == [50, 51]
    in_task = Counter(g[3] for g in got)
    assert max(in_task.values()) < len(got) / 12
