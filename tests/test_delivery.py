"""Results that repeated, split, late or null deliveries must not change."""

from pyspark.sql import functions as F

from streamlens.functions.text import split_space
from streamlens.operators import ranking
from streamlens.plans import metrics, readings


def test_a_newline_after_a_space_is_a_piece(spark):
    df = spark.createDataFrame([("the \n",), ("a  ",)], "t string")
    assert [r[0] for r in df.select(split_space("t")).collect()] == [["the", "\n"], ["a"]]


def test_a_null_report_does_not_restart_a_counter(spark):
    rows = [(0, 100.0), (10, None), (20, 130.0), (30, 5.0)]
    frame = spark.createDataFrame([("w", "acked", t, v) for t, v in rows], "worker string, metric string, t long, value double")
    deltas = metrics.counter_deltas(frame.withColumn("ts", F.timestamp_seconds("t"))).orderBy("t").collect()
    assert [r.delta for r in deltas] == [100.0, None, 30.0, 5.0]


def test_large_integers_next_to_nulls_stay_exact(spark, tables):
    big = 9007199254740993
    rows = [(i, 1, 0, 5, v) for i, v in enumerate([big, None, 2])]
    folder = tables(readings=(rows, "msgid long, batch_id long, attempt int, source_id long, value long"))
    assert [r.total for r in readings.udaf_combiner(spark, folder).collect()] == [big + 2]
    assert [r.avg for r in readings.udf_window(spark, folder).collect()] == [(big + 2) // 2]


def test_first_n_sorts_only_the_range_that_crosses_the_limit(spark):
    rows = spark.range(200_000).select((F.col("id") * 7919 % 200_000).alias("a"), F.col("id").alias("b"))
    for n in (1, 10, 1500, 199_999, 300_000):
        got = sorted(r.a for r in ranking.first_n(rows, ["a", "b"], n).collect())
        assert got == list(range(min(n, 200_000)))
    tied = spark.range(100).select(F.lit(1).alias("a"), F.col("id").alias("b"))
    assert sorted(r.b for r in ranking.first_n(tied, ["a", "b"], 7).collect()) == list(range(7))
