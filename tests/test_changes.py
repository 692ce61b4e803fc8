"""Streams that keep state other jobs read: change logs and a filter with a reloaded list."""

from pyspark.sql import functions as F

from streamlens.streaming.blocklist import ReloadedList, filtered_words_stream
from streamlens.streaming.changes import ChangeLog, change_stream


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def count_words(rows):
    return rows.groupBy("word").agg(F.count(F.lit(1)).alias("added"))


def test_log_over_restarts_and_replays(spark, tmp_path):
    """Rows delivered again, a restart between files, and a micro-batch that runs twice."""
    schema, landing = "id long, word string", str(tmp_path / "in")
    log = ChangeLog(spark, str(tmp_path / "log"), "word string", sum_every=2)
    want = {}
    for n, rows in enumerate([[(1, "a"), (2, "b"), (2, "b")], [(2, "b"), (3, "a")], [(4, "c"), (1, "a")], [(5, "a")]]):
        land(spark, landing, n, rows, schema)
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(landing)
        change_stream(stream, log, count_words, str(tmp_path / "checkpoint"), once=["id"]).awaitTermination()
        for i, word in set(rows):
            want[i] = word
        counts = {w: list(want.values()).count(w) for w in want.values()}
        assert {r.word: r.added for r in log.totals().collect()} == counts
        again = spark.createDataFrame(rows, schema)
        log.add(n, count_words(log.unseen(again, ["id"], n)))
        assert {r.word: r.added for r in log.totals().collect()} == counts
    assert {r.word: r.added for r in log.totals(1).collect()} == {"a": 2, "b": 1}


def test_blocklist_changes_while_words_stream_in(spark, tmp_path):
    listed, landing, out, now = tmp_path / "blocked.txt", str(tmp_path / "in"), str(tmp_path / "out"), [0.0]
    blocked = ReloadedList(spark, str(listed), clock=lambda: now[0])
    kept = []
    for n, (text, seconds) in enumerate([(None, 0), ("rain\nsun \n", 3), ("rain\nsun \n", 6), ("sun\n", 12), (None, 18)]):
        if text is None:
            listed.unlink(missing_ok=True)
        else:
            listed.write_text(text)
        now[0] = seconds
        land(spark, landing, n, [(n, w) for w in ("rain", "sun", "Rain")], "id long, word string")
        stream = spark.readStream.schema("id long, word string").option("recursiveFileLookup", True).parquet(landing)
        filtered_words_stream(stream, blocked, out, str(tmp_path / "checkpoint")).awaitTermination()
        kept.append(sorted(r.word for r in spark.read.parquet(out).where(F.col("id") == n).collect()))
    every = ["Rain", "rain", "sun"]
    # The second batch comes before the first reading is five seconds old.
    assert kept == [every, every, ["Rain", "sun"], ["Rain", "rain"], every]
    assert sorted(r.word for r in spark.read.parquet(out).where("id = 0").collect()) == every
