"""The corpus pipeline over the smallest landed tables and over made-up documents."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_works_on_what_the_one_before_kept(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, texts = docs.columns, {r.doc_id: r.text or "" for r in docs.collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").where("quality is not null").collect()}
    kept = set(texts)
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.written(stage(spark, docs, tables), name)
        assert docs.columns == columns
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids <= kept and ids
        if name == "quality_classifier":
            good, bad = ([i for i, q in labels.items() if q == value] for value in (1, 0))
            assert len(ids & set(good)) >= 0.9 * len(good) and len(ids & set(bad)) <= 0.1 * len(bad)
        if name == "exact_dedup":
            assert {" ".join(texts[i].split()) for i in kept} == {" ".join(texts[i].split()) for i in ids}
            assert len({" ".join(texts[i].split()) for i in ids}) == len(ids)
        kept = ids
    encoded = pipeline.STAGES[-1][1](spark, docs, tables)
    assert encoded.count() == docs.count() and encoded.where(~F.col("decodes")).count() == 0


@pytest.mark.parametrize("number", [1, 2, 3, 4])
def test_stages_take_odd_and_no_documents(spark, number):
    """Made-up documents with nulls, an empty text and a repeated row."""
    stage = pipeline.STAGES[number][1]
    rows = [(1, None, None, None, None), (2, "", "en", "web", 0), (3, "one two", "en", "web", 7), (3, "one two", "en", "web", 7)]
    some = stage(spark, spark.createDataFrame(rows, DOCUMENT), "")
    assert {r.doc_id for r in some.select("doc_id").collect()} <= {1, 2, 3}
    assert stage(spark, spark.createDataFrame([], DOCUMENT), "").count() == 0
