"""Sinks and taps: observed pass-through, console taps, delimited text
files of a target size, one folder per window, and fan-out of one
computation to several outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_BYTES = 5 * 1024 * 1024


def tap(df: DataFrame, name: str) -> DataFrame:
    """Pass rows through unchanged while recording their count.

    ``observe`` attaches named metrics that Spark reports per batch (on a
    stream, in each progress event) without changing, dropping or repeating
    a row.
    """
    return df.observe(name, F.count(F.lit(1)).alias("rows"))


def console_tap(stream: DataFrame, name: str, rows: int = 20):
    """Print rows of a stream to the console as they pass (a debugging sink)."""
    return (tap(stream, name).writeStream.format("console").option("numRows", rows)
            .option("truncate", False).queryName(name).start())


def delimited(cols: list[Column], sep: str = "|") -> Column:
    """Fields joined by ``sep`` with no quoting; a null field is written empty."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def utc_text(ts: Column, session_zone: str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, session_zone), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def records_per_file(df: DataFrame, record: str, target_bytes: int = FILE_BYTES) -> int:
    """Records per output file for files of about ``target_bytes``.

    Estimated from the mean encoded record size (one aggregate pass); a
    target, not a bound.
    """
    mean = df.agg(F.avg(F.octet_length(record))).first()[0] or 1.0
    return max(1, int(target_bytes // max(mean, 1.0)))


def write_text_files(df: DataFrame, record: str, path: str, line_sep: str = "\n",
                     target_bytes: int = FILE_BYTES) -> None:
    """Write one record per line (``line_sep`` ends each) into files of about target size."""
    per_file = records_per_file(df, record, target_bytes)
    (df.select(record).write.mode("overwrite").option("maxRecordsPerFile", per_file)
     .option("lineSep", line_sep).text(path))


def write_per_window(df: DataFrame, window_col: str, path: str) -> None:
    """Write rows into one folder per window, replacing only the windows present.

    With dynamic partition overwrite a rerun replaces a window's folder
    instead of appending to it, and leaves other windows untouched; a
    window without rows gets no folder.  Rows are brought together by window
    first, so that a window gets few files; a very large one is still split.
    """
    (df.hint("rebalance", window_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(window_col).parquet(path))


def fan_out(df: DataFrame, outputs: dict[str, tuple[Callable[[DataFrame], DataFrame], str]]) -> None:
    """Compute ``df`` once (a reliable checkpoint) and write several outputs from it.

    Each output is ``(transform, path)``; writes overwrite, so running the
    same batch again rewrites rather than duplicates its output.
    """
    once = df.checkpoint(eager=True)
    for transform, path in outputs.values():
        transform(once).write.mode("overwrite").parquet(path)


def capped_stream(stream: DataFrame, order_cols: list[str], limit: int, write: Callable[[DataFrame, str], None],
                  root: str, checkpoint: str, poll_seconds: float = 0.5, distinct_key: str | None = None):
    """Write the first ``limit`` rows of a stream, in arrival order, then stop.

    Arrival order is micro-batch order, then ``order_cols`` within a batch.
    Each batch takes what is left of the limit (read from a log of rows
    written by earlier batches, so a replayed batch takes the same rows),
    writes it with ``write(rows, folder)`` into ``<root>/rows/batch=<id>`` and
    logs its count.  The query is stopped once the limit is reached; the
    limit is global, not per task.  With ``distinct_key``, a row whose key
    was already taken (in this batch or an earlier one) is skipped; the
    taken keys are kept in ``<root>/keys``.
    """
    import time

    spark = stream.sparkSession
    log_dir = f"{root}/log"

    def written_before(batch_id: int) -> int:
        try:
            log = spark.read.schema("batch_id long, rows long").parquet(log_dir)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return 0
        return log.where(F.col("batch_id") < batch_id).dropDuplicates(["batch_id"]) \
            .agg(F.sum("rows")).first()[0] or 0

    def commit(batch: DataFrame, batch_id: int) -> None:
        left = limit - written_before(batch_id)
        taken = 0
        if left > 0:
            if distinct_key:
                batch = batch.dropDuplicates([distinct_key])
                try:
                    seen = (spark.read.parquet(f"{root}/keys").where(F.col("batch") < batch_id)
                            .select(distinct_key))
                    batch = batch.join(seen, distinct_key, "left_anti")
                except Exception as exc:
                    if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                        raise
            rows = batch.orderBy(*order_cols).limit(left).checkpoint(eager=True)
            taken = rows.count()
            if distinct_key:
                rows.select(distinct_key).write.mode("overwrite").parquet(f"{root}/keys/batch={batch_id}")
            write(rows, f"{root}/rows/batch={batch_id}")
        spark.createDataFrame([(batch_id, taken)], "batch_id long, rows long").write.mode("append").parquet(log_dir)

    query = (stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    while query.isActive:
        if written_before(1 << 62) >= limit:
            query.stop()
            break
        time.sleep(poll_seconds)
    query.awaitTermination()
    return written_before(1 << 62)
