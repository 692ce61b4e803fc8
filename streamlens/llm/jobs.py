"""The corpus operators applied to the landed tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import work_dir
from streamlens.sources.tables import read_table

from . import byte_bpe, chat, chat_repair, exact, licenses, minhash, mixing, periodic, quality_model, quality_rules, repeats, simhash, warc
from .common import text_of, written

RANKS = "byte_bpe_multi_50k.tiktoken"
ACCEPT = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose fingerprints differ in two bits at most."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, label) of the labelled documents that may be learned from."""
    labels = read_table(spark, tables_dir, "labels")
    return labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality with rules learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality_model.train(docs, quality_labels(spark, tables_dir))
    return quality_model.score_quality(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def quality_rule_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it keeps all quality rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counts = quality_rules.with_statistics(docs)
    failed = (F.col("counts.n_words") < 20) | (100 * F.col("counts.n_repeat_words") > 30 * F.col("counts.n_words"))
    return counts.select("doc.doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines",
                         "counts.n_repeat_words", failed.alias("base_failed"),
                         (~failed & quality_rules.compile_rules(quality_rules.RULES)).alias("kept"))


def tokenized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again."""
    pieces = byte_bpe.read_ranks(os.path.join(tokenizer_dir(), RANKS))
    ids = read_table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode_column(text_of(), pieces).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(byte_bpe.decode_column("ids", pieces), 256).alias("decoded_sha256"))


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and list them as read back."""
    path = f"{work_dir(spark, 'archives')}/warc"
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    read = written(warc.read_archives(spark, path).select(
        F.col("name").try_cast("long").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), F.col("kind").alias("record_type"),
        F.regexp_extract("refers", r"^urn:page:(-?\d+)$", 1).try_cast("long").alias("refers_to")), "pages")
    responses, revisits = read.where("record_type = 'response'"), read.where("record_type = 'revisit'")
    named = revisits.select(F.col("refers_to").alias("page_id")).distinct()
    originals = written(responses.join(named, "page_id", "left_semi").dropDuplicates(["page_id"]).select(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"), "originals")
    return responses.unionByName(revisits.drop("payload_bytes", "payload_digest").join(originals, "refers_to", "left"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which row of each stays."""
    return exact.copy_groups(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that each source's share follows the square root of its size."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents")).select("doc.*", "copy", "rate")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has."""
    kept = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def chat_summary(turns: DataFrame) -> DataFrame:
    """Format all conversations of ``turns``, read them back, and describe what was read."""
    read = chat.read_chats(chat.format_chats(turns))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length(F.array_join(F.transform("segments", lambda s: s["text"]), "")).cast("long").alias("formatted_chars"),
                       "wrong_turn")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Stretches of each document that repeat with a fixed period: how many, the longest, and digests of all and of what is left."""
    found = periodic.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 85% of their word shingles."""
    return minhash.similar_groups(read_table(spark, tables_dir, "documents"))


def repaired_chats(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Repair all conversations of ``turns`` and describe their faults, the edits and the result.

    One row per conv_id of ``conversations``, also of those without turns.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, edits in groupby(rows, key=lambda r: r[0]):
            faults, illegal, cost, letters, before = dict.fromkeys(chat_repair.FAULTS, 0), 0, 0, [], None
            digest, line_end = hashlib.sha256(), b""
            for _, _, _, edit, role, text, own_role, fault, price in edits:
                letters.append(edit)
                cost += price
                if fault:
                    faults[fault] += 1
                if edit != "I":
                    illegal += before is not None and before + own_role[:1] not in ("su", "ua", "au")
                    before = own_role[:1]
                if edit != "D":
                    digest.update(line_end + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                    line_end = b"\n"
            row = [conv_id, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names)

    counted = [*chat_repair.FAULTS, "illegal", "cost"]
    names = ["conv_id", *counted, "audit", "repaired_sha256"]
    edits = chat_repair.repair_chats(turns).select("conv_id", "segment", "nth", "edit", "role", "text", "own_role", "fault", "cost")
    described = (edits.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "nth")
                 .mapInArrow(describe, "conv_id long, " + ", ".join(f"{c} long" for c in counted) + ", audit string, repaired_sha256 string"))
    gaps = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    known = conversations.select("conv_id").distinct().join(gaps, "conv_id", "left").join(described, "conv_id", "left")
    return known.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *counted)],
                        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
