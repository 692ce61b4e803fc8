"""A training corpus from raw documents, in stages that each work on what the one before kept.

Each stage takes the documents kept so far and returns those to go on with;
the last returns token ids.  Between stages the rows are written as Parquet,
so a lost executor costs one stage's tasks at most and sizes are known.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import byte_bpe, exact, mixing, quality_model, simhash
from streamlens.llm.common import text_of, written
from streamlens.llm.jobs import ACCEPT, RANKS, quality_labels, tokenizer_dir


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model.train(docs, quality_labels(spark, sf_dir))
    return quality_model.score_quality(docs, model).where(F.col("score") >= ACCEPT).select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares, in random order."""
    return mixing.mix_sources(docs).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    pieces = byte_bpe.read_ranks(os.path.join(tokenizer_dir(), RANKS))
    ids = docs.select("doc_id", "lang", "source", text_of().alias("text"), byte_bpe.encode_column(text_of(), pieces).alias("ids"))
    return ids.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
                      (byte_bpe.decode_column("ids", pieces) == F.encode("text", "UTF-8")).alias("decodes"))


STAGES = [
    ("quality_classifier", accept_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
