"""Repetition of sources, with made-up sizes."""

import pytest

from streamlens.llm.mixing import mix_sources, repetition_rates


def test_tiny_source_is_not_repeated_without_end(spark):
    docs = spark.createDataFrame([("big", "x" * 90_000), ("mid", "x" * 9_999), ("tiny", "x"), ("empty", None), (None, "")], "source string, text string")
    got = {r.source: (r.rate, r.share) for r in repetition_rates(docs, {"big": 1, "mid": 1, "tiny": 2, "empty": 1}).collect()}
    # The tiny source gets 16 characters; the others share the rest of 100,000 alike.
    assert got["tiny"] == pytest.approx((16, 0.00016))
    assert got["mid"] == pytest.approx((49_992 / 9_999, 0.49992)) and got["big"] == pytest.approx((49_992 / 90_000, 0.49992))
    assert got["empty"] == got[None] == (0, 0)


def test_limit_passes_on_from_source_to_source(spark):
    """What the first source cannot take brings the second one to the limit as well."""
    docs = spark.createDataFrame([("a", "x" * 10), ("b", "x" * 30), ("c", "x" * 960)], "source string, text string")
    got = {r.source: r.rate for r in repetition_rates(docs, {"a": 50, "b": 10, "c": 40}, most=5).collect()}
    assert got == pytest.approx({"a": 5, "b": 5, "c": 800 / 960})
    assert {r.source: r.rate for r in repetition_rates(docs, {"a": 1}, most=5).collect()} == {"a": 5, "b": 0, "c": 0}


def test_copies_follow_the_rates(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id < 1000, 'a', 'b') as source", "concat('text ', 1000 + id) as text", "1 as copy")
    mixed = mix_sources(docs, {"a": 3, "b": 1}).selectExpr("doc.source", "copy", "rate")
    sizes = {r.source: (r.n, r.rate) for r in mixed.groupBy("source", "rate").count().withColumnRenamed("count", "n").collect()}
    assert sizes["a"][1] == pytest.approx(3) and sizes["b"][1] == pytest.approx(1 / 3)
    assert abs(sizes["a"][0] - 3000) < 250 and abs(sizes["b"][0] - 1000) < 150
    assert mix_sources(docs.limit(0)).count() == 0
