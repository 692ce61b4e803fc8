"""Operational summaries of the serving job: latency, throughput, resources.

All are per-interval aggregates with epoch-aligned 30-second intervals
(hours for the approximate percentiles).  Exact percentiles are picked by
rank, so that no task holds an interval's values; approximate ones use
``percentile_approx`` with a rank-error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.timing import MICROS, bucket_index, index_start
from streamlens.operators.ordered import cumulative, lag_over, span_of
from streamlens.operators.quantiles import percentile_by_rank
from streamlens.sources.tables import read_table

INTERVAL = 30


def _completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "request_log")
    return log.where((F.col("status") == "ok") & F.col("latency_ms").isNotNull())


def latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30 s interval: count, min, max, mean, population stddev, p99, p99.9."""
    done = _completed(spark, tables_dir).select("request_id", "latency_ms", bucket_index("ts", INTERVAL).alias("i"))
    moments = done.groupBy("i").agg(
        F.count(F.lit(1)).alias("requests"), F.min("latency_ms").alias("min_ms"), F.max("latency_ms").alias("max_ms"),
        F.avg("latency_ms").alias("mean_ms"), F.stddev_pop("latency_ms").alias("stddev_ms"))
    tails = percentile_by_rank(done, "i", "latency_ms", "request_id", {"p99_ms": (99, 100), "p999_ms": (999, 1000)})
    return moments.join(tails, "i").select(
        index_start("i", INTERVAL).alias("interval_start"), "requests", "min_ms", "max_ms", "mean_ms", "stddev_ms", "p99_ms", "p999_ms")


def approx_latency_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per worker and hour: median, p99 and p99.9 within rank error 1/accuracy."""
    done = _completed(spark, tables_dir)
    qs = F.percentile_approx("latency_ms", [0.5, 0.99, 0.999], accuracy)
    return (done.groupBy("worker", bucket_index("ts", 3600).alias("h"))
            .agg(F.count(F.lit(1)).alias("requests"), qs.alias("q"))
            .select("worker", index_start("h", 3600).alias("hour_start"), "requests",
                    F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p99_ms"), F.col("q")[2].alias("p999_ms")))


def counter_deltas(metrics: DataFrame, names=("acked", "failed")) -> DataFrame:
    """Per worker and cumulative counter: the increase since the previous report.

    A drop (a restart) or a worker's first report counts the value itself; a
    null report has no delta and does not interrupt the count.
    Reports sharing a timestamp are taken in value order, so repeated
    reports give the same deltas however the rows were stored.
    """
    counters = metrics.where(F.col("metric").isin(list(names)))
    with_prev = lag_over(counters.where("value is not null"), ["worker", "metric"], ["ts", "value"], "value", 1, "_prev",
                         span=span_of(metrics, "ts"))
    prev = F.col("_prev")
    delta = F.when(prev.isNull() | (F.col("value") < prev), F.col("value")).otherwise(F.col("value") - prev)
    missing = counters.where("value is null").withColumn("delta", F.lit(None).cast("double"))
    return with_prev.withColumn("delta", delta).drop("_prev").unionByName(missing)


def throughput_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30 s interval: acked and failed counts, rate, running totals, weighted latency."""
    metrics = read_table(spark, tables_dir, "worker_metrics")
    deltas = counter_deltas(metrics).withColumn("i", bucket_index("ts", INTERVAL))
    per = (deltas.groupBy("i").agg(
        F.sum(F.when(F.col("metric") == "acked", F.col("delta"))).alias("acked_d"),
        F.sum(F.when(F.col("metric") == "failed", F.col("delta"))).alias("failed_d")))
    acked = deltas.where(F.col("metric") == "acked").select("worker", "ts", "i", F.col("delta").alias("ad"))
    lat = metrics.where((F.col("metric") == "complete_latency_ms") & F.col("value").isNotNull()) \
        .select("worker", "ts", F.col("value").alias("lat"))
    weighted = (acked.join(lat, ["worker", "ts"]).where(F.col("ad").isNotNull())
                .groupBy("i").agg(F.sum(F.col("lat") * F.col("ad")).alias("wl"), F.sum("ad").alias("wa")))
    joined = per.join(weighted, "i", "left").select(
        "i", F.coalesce("acked_d", F.lit(0.0)).cast("long").alias("acked"),
        F.coalesce("failed_d", F.lit(0.0)).cast("long").alias("failed"),
        F.when(F.col("wa") != 0, F.col("wl") / F.col("wa")).alias("mean_latency_ms"))
    run = cumulative(joined, ["i"], {"total_acked": ("sum", F.col("acked")),
                                    "total_failed": ("sum", F.col("failed"))})
    return run.select(index_start("i", INTERVAL).alias("interval_start"), "acked", "failed",
                      (F.col("acked") / F.lit(float(INTERVAL))).alias("acked_per_s"),
                      F.col("total_acked").cast("long"), F.col("total_failed").cast("long"), "mean_latency_ms")


def resource_summary(spark: SparkSession, tables_dir: str, heap_max_age: int = 20) -> DataFrame:
    """Per 30 s interval: CPU and GC sums, and recent heap levels of all workers.

    A heap reading at ts counts for the interval ending at e when it is the
    worker's latest before e and less than ``heap_max_age`` seconds old; as
    that age is below the interval length, only the interval holding the
    reading can qualify, so no as-of join is needed.
    """
    metrics = read_table(spark, tables_dir, "worker_metrics").withColumn("i", bucket_index("ts", INTERVAL))

    def amount(name: str):
        return F.sum(F.when(F.col("metric") == name, F.coalesce(F.col("value"), F.lit(0.0))))

    sums = metrics.groupBy("i").agg(
        F.coalesce(amount("cpu.user_ms"), F.lit(0.0)).cast("long").alias("cpu_user_ms"),
        F.coalesce(amount("cpu.sys_ms"), F.lit(0.0)).cast("long").alias("cpu_sys_ms"),
        F.coalesce(amount("gc.count"), F.lit(0.0)).cast("long").alias("gc_count"),
        F.coalesce(amount("gc.time_ms"), F.lit(0.0)).cast("long").alias("gc_time_ms"))
    end_us = (F.col("i") + 1) * F.lit(INTERVAL * MICROS)
    heap = (metrics.where(F.col("metric") == "memory.heap_used_bytes")
            .where(end_us - F.unix_micros("ts") < heap_max_age * MICROS)
            .groupBy("i", "worker").agg(F.max_by("value", "ts").alias("v"))
            .groupBy("i").agg(F.sum("v").alias("heap")))
    return (sums.join(heap, "i", "left")
            .select(index_start("i", INTERVAL).alias("interval_start"), "cpu_user_ms", "cpu_sys_ms",
                    "gc_count", "gc_time_ms", F.coalesce("heap", F.lit(0.0)).cast("long").alias("heap_bytes")))


WORKER_STATE = {"heap_bytes": "memory.heap_used_bytes", "gc_time_ms": "gc.time_ms", "cpu_user_ms": "cpu.user_ms",
                "cpu_sys_ms": "cpu.sys_ms", "complete_latency_ms": "complete_latency_ms"}


def request_worker_state(spark: SparkSession, tables_dir: str, max_age: int = 20) -> DataFrame:
    """Each request with what its worker last reported before it, unless that is ``max_age`` seconds old.

    Time is cut into stretches of ``max_age`` seconds.  A report that is young enough lies in the
    request's stretch or the one before, so this is a join on equal keys, and a
    busy worker is spread over its stretches.
    """
    reports = (read_table(spark, tables_dir, "worker_metrics").where(F.col("metric").isin(list(WORKER_STATE.values())))
               .where("value is not null and not isnan(value)")
               .select("worker", "metric", F.col("ts").alias("reported"), "value", bucket_index("ts", max_age).alias("stretch")))
    stretch = bucket_index("ts", max_age)
    requests = read_table(spark, tables_dir, "request_log").select(
        "request_id", "status", "latency_ms", "worker", "ts", F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
    age = F.unix_micros("ts") - F.unix_micros("reported")
    young = age.between(0, max_age * MICROS - 1)
    last = [F.max(F.when(young & (F.col("metric") == metric), F.struct("reported", "value")))["value"].alias(name)
            for name, metric in WORKER_STATE.items()]
    return requests.join(reports, ["worker", "stretch"], "left").groupBy("request_id").agg(
        F.first("status").alias("status"), F.first("latency_ms").alias("latency_ms"), *last)
