"""Streaming forms: stream equals batch, replayed batches change nothing, and
a stopped job resumes from its checkpoint without losing or repeating rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from streamlens.functions import text as T
from streamlens.sources import files

BASE = dt.datetime(2026, 3, 2)
POSTS = "post_id long, text string"
READINGS = "msgid long, source_id long, value long, attempt int"


def write_part(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_file_stream_reads_each_file_once_across_restart(spark, tmp_path):
    source, archive = str(tmp_path / "in"), str(tmp_path / "archive")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(source)

    def land(name, text):
        with open(os.path.join(source, name), "w", encoding="utf-8") as fh:
            fh.write(text)

    land("a.txt", "one\n\ntwo\n")
    land("b.txt", "three")
    files.stream_lines(spark, source, archive, out, ckpt).awaitTermination()
    land("c.txt", "four\nfive\n")
    files.stream_lines(spark, source, archive, out, ckpt).awaitTermination()
    got = sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in spark.read.parquet(out).collect())
    assert got == [("a.txt", 0, "one"), ("a.txt", 1, ""), ("a.txt", 2, "two"), ("b.txt", 0, "three"),
                   ("c.txt", 0, "four"), ("c.txt", 1, "five")]
    # Spark archives a committed batch's files once a later batch runs, so
    # only the files of the latest batch may still be in place.
    assert "a.txt" not in os.listdir(source) and "b.txt" not in os.listdir(source)
    archived = [f for _, _, names in os.walk(archive) for f in names if f.endswith(".txt")]
    assert sorted(archived) == ["a.txt", "b.txt"]


def test_quarantine_sets_unreadable_files_aside(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    (source / "good.json").write_text('{"a": 1}\n{"trunc\n', encoding="utf-8")
    (source / "bad.json").write_bytes(b"\x00\x01garbage\xff\n")  # made up for the test: binary garbage
    summary, passed = files.quarantine(files.read_files(spark, str(source)), str(tmp_path / "quarantine"))
    rows = {os.path.basename(r.file_path): (r.lines, r.quarantined, r.passed) for r in summary.collect()}
    assert rows == {"good.json": (2, False, 2), "bad.json": (1, True, 0)}
    assert passed.count() == 2
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


def test_trending_stream_equals_batch_across_restart(spark, data_root, tmp_path):
    from streamlens.plans import trending as batch_jobs
    from streamlens.streaming.trending import TrendingState, close_all, tagged_union, trending_stream

    tables_dir = os.path.join(data_root, "sf0.001")
    names = {"posts": "posts", "tag_events": "tags", "thresholds": "thresholds"}
    frames = {t: spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")) for t in names}
    # Posts land by arrival, so some come long after their window has closed.
    order = {"posts": "received_at", "tag_events": "ts", "thresholds": "ts"}
    lo, hi = [v.timestamp() for v in frames["posts"].agg(F.min("ts"), F.max("ts")).first()]
    cuts = [lo + (hi - lo) * k / 3 for k in (1, 2)]

    def chunk(df, k, by):
        secs = F.unix_micros(by) / 1e6
        if k == 0:
            return df.where(secs < cuts[0])
        if k == 1:
            return df.where((secs >= cuts[0]) & (secs < cuts[1]))
        return df.where(secs >= cuts[1])

    def land(k):
        for t in names:
            chunk(frames[t], k, order[t]).coalesce(1).write.parquet(str(tmp_path / "in" / t / f"chunk{k}"))

    def streams():
        return [spark.readStream.schema(frames[t].schema).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", True).parquet(str(tmp_path / "in" / t)) for t in names]

    state = TrendingState(spark, str(tmp_path / "state"))
    land(0)
    land(1)
    trending_stream(tagged_union(*streams()), state, str(tmp_path / "ckpt"), lag_seconds=0).awaitTermination()
    land(2)
    trending_stream(tagged_union(*streams()), state, str(tmp_path / "ckpt"), lag_seconds=0).awaitTermination()
    close_all(state)
    late = chunk(frames["posts"], 2, "received_at").where((F.unix_micros("ts") / 1e6 < cuts[1] - 60) & (F.col("lang") == "en"))
    assert late.count() > 0
    got = sorted(tuple(r) for r in state.words().collect())
    want = sorted(tuple(r) for r in batch_jobs.trending_words(spark, tables_dir).collect())
    assert got == want
    posted = sorted((r.window_start, r.post_id, r.pos, r.tag) for r in state.matched_posts().collect())
    matched = sorted((r.window_start, r.post_id, r.pos, r.tag)
                     for r in batch_jobs.window_tag_match(spark, tables_dir).collect())
    assert posted == matched


def test_capped_stream_stops_at_global_limit(spark, tmp_path):
    from streamlens.streaming.sinks import capped_stream
    landing = str(tmp_path / "landing")
    for part in range(4):
        rows = [(part * 100 + i, BASE + dt.timedelta(seconds=part * 100 + i)) for i in range(10)]
        write_part(spark, rows, "post_id long, received_at timestamp", landing, f"p{part}")
    stream = (spark.readStream.schema("post_id long, received_at timestamp").option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(landing))

    def write(rows, folder):
        rows.write.mode("overwrite").parquet(folder)

    total = capped_stream(stream, ["received_at", "post_id"], 25, write, str(tmp_path / "out"),
                          str(tmp_path / "ckpt"))
    assert total == 25
    got = sorted(r.post_id for r in spark.read.parquet(str(tmp_path / "out" / "rows")).collect())
    assert got == sorted(list(range(0, 10)) + list(range(100, 110)) + list(range(200, 205)))


def test_keyword_archive_stream_writes_first_records_once(spark, tmp_path):
    from streamlens.plans.outputs import keyword_archive_stream
    landing = str(tmp_path / "landing")
    schema = "post_id long, received_at timestamp, lang string, text string"
    chunks = [[(1, BASE, "en", "rain today"), (2, BASE, "es", "rain"), (3, BASE, "en", "dry")],
              [(1, BASE, "en", "rain today"), (4, BASE + dt.timedelta(seconds=5), "en", "Coffee!"),
               (5, BASE + dt.timedelta(seconds=6), "en", "music\nand more")],
              [(6, BASE + dt.timedelta(seconds=9), "en", "rain again")]]
    for i, rows in enumerate(chunks):
        write_part(spark, rows, schema, landing, f"p{i}")
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(landing))
    total = keyword_archive_stream(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), limit=3)
    assert total == 3
    back = spark.read.option("lineSep", "\n||\n").text(str(tmp_path / "out" / "rows")).collect()
    assert sorted(r.value for r in back) == ["Coffee!", "music\nand more", "rain today"]


def test_feed_ingest_stream_equals_batch(spark, data_root, tmp_path):
    from streamlens.sources import feed
    lines = spark.read.parquet(os.path.join(data_root, "odd", "feed_lines.parquet"))
    files_ = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    half = files_[len(files_) // 2]
    landing = str(tmp_path / "landing")
    lines.where(F.col("file_name") < half).coalesce(1).write.parquet(os.path.join(landing, "a"))
    lines.where(F.col("file_name") >= half).coalesce(1).write.parquet(os.path.join(landing, "b"))
    query = feed.ingest_stream(spark, landing, "*.parquet", str(tmp_path / "posts"), str(tmp_path / "rejects"),
                               str(tmp_path / "ckpt"))
    query.awaitTermination()
    posts, rejected = feed.ingest_batch(lines)
    got = spark.read.parquet(str(tmp_path / "posts")).drop("batch")
    assert got.count() == posts.count()
    assert sorted(r.post_id for r in got.collect()) == sorted(r.post_id for r in posts.collect())
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == rejected.count()
