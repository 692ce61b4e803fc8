"""Landed text files: whole-file reads, line numbering, quarantine of
unreadable files, file streams that archive what they have read, and Hadoop
SequenceFiles.

Each file is read as one row (``wholetext``), so its lines keep their
positions and a file is judged as a unit; files are the unit of landing and
are bounded in size, so no group of unbounded size is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters that make a landed file unreadable as text: the replacement
# character and control characters other than tab and newline.
UNREADABLE = "[\\x{FFFD}\\x00-\\x08\\x0B-\\x1F\\x7F-\\x9F]"


def unreadable(content: Column) -> Column:
    """True when a file's text is not valid UTF-8 or holds forbidden characters."""
    return ~F.is_valid_utf8(content) | content.rlike(UNREADABLE)


def lines_of(content: Column) -> Column:
    """The lines of a file's text: split on newline, without the final empty piece."""
    body = F.regexp_replace(content, "\n\\z", "")
    return F.when(content == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` as one row: ``file_path`` and ``value``."""
    return (spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(folder)
            .select(F.col("_metadata.file_path").alias("file_path"), "value"))


def split_files(files: DataFrame) -> DataFrame:
    """Per file: its lines with 0-based ``line_no``, and whether it is unreadable."""
    flagged = files.select("file_path", unreadable(F.col("value")).alias("quarantined"),
                           lines_of(F.col("value")).alias("_lines"))
    return flagged.select("file_path", "quarantined", F.posexplode_outer("_lines").alias("line_no", "line"))


def quarantine(files: DataFrame, quarantine_dir: str) -> tuple[DataFrame, DataFrame]:
    """Set unreadable files aside and let the lines of the others through.

    Unreadable files are copied whole into ``quarantine_dir`` (a Parquet
    table of path and raw text, overwritten on a rerun).  Returns the
    per-file summary ``(file_path, lines, quarantined, passed)`` and the
    passed lines ``(file_path, line_no, line)``.
    """
    flagged = files.withColumn("quarantined", unreadable(F.col("value")))
    flagged.where("quarantined").select("file_path", "value").write.mode("overwrite").parquet(quarantine_dir)
    lines = split_files(files)
    summary = (lines.groupBy("file_path", "quarantined")
               .agg(F.count("line").alias("lines"))
               .select("file_path", "lines", "quarantined",
                       F.when(F.col("quarantined"), F.lit(0)).otherwise(F.col("lines")).cast("long").alias("passed")))
    passed = lines.where(~F.col("quarantined") & F.col("line").isNotNull()).select("file_path", "line_no", "line")
    return summary, passed


def stream_files(spark: SparkSession, source_dir: str, archive_dir: str, output_dir: str,
                 quarantine_dir: str, checkpoint: str, files_per_batch: int = 50):
    """Read files as they land, archive each one once read, quarantine bad ones.

    Spark's file source archives every file of a committed batch to
    ``archive_dir`` (``cleanSource=archive``), and the checkpoint records the
    files read, so a restarted job neither rereads nor skips a file.  Each
    batch writes its lines to ``output_dir/batch=<id>`` and its unreadable
    files to ``quarantine_dir/batch=<id>``, overwritten if replayed.
    """
    stream = (spark.readStream.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
              .load(source_dir)
              .select(F.col("_metadata.file_path").alias("file_path"), "value"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        lines = split_files(batch)
        (batch.where(unreadable(F.col("value"))).select("file_path", "value")
         .write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}"))
        (lines.where(~F.col("quarantined") & F.col("line").isNotNull())
         .select("file_path", "line_no", "line")
         .write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}"))

    return (stream.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_lines(spark: SparkSession, source_dir: str, archive_dir: str, output_dir: str,
                 checkpoint: str, files_per_batch: int = 50):
    """Read every line of files as they land, unchanged, and archive read files."""
    stream = (spark.readStream.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
              .load(source_dir)
              .select(F.col("_metadata.file_path").alias("file_path"),
                      F.posexplode(lines_of(F.col("value"))).alias("line_no", "line")))
    return (stream.writeStream.format("parquet").option("path", output_dir)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_sequence_files(spark: SparkSession, folder: str) -> DataFrame:
    """Key-value records of the Hadoop SequenceFiles in ``folder``.

    Spark has no DataFrame reader for SequenceFiles, so the records come
    through ``SparkContext.sequenceFile`` (splittable, read in parallel) and
    become a two-column DataFrame of strings right away.
    """
    pairs = spark.sparkContext.sequenceFile(folder)
    return pairs.map(lambda kv: (None if kv[0] is None else str(kv[0]),
                                 None if kv[1] is None else str(kv[1]))).toDF("key string, value string")
