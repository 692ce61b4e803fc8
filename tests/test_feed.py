"""Which feed lines are posts.  All lines are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from streamlens.sources import feed

GOOD = '{"id": 7, "timestamp_ms": "1500", "text": "a", "user": {"id": 1}}'

LINES = [
    (GOOD, None),
    (GOOD + "  ", None),
    (GOOD.replace('"a"', '"7"'), None),
    (GOOD + " x", "not json"),
    (GOOD + GOOD, "not json"),
    (GOOD + "]", "not json"),
    (GOOD + "}", "not json"),
    (GOOD.replace('"', "'"), "missing or non-integer id"),  # nothing can be read from it
    (GOOD[:-3], "not json"),
    ("", "not json"),
    (None, "not json"),
    ('{"delete": {"status": {"id": 7}}}', "deletion notice"),
    (GOOD[:-1] + ', "delete": {"status": {"id": 6}}}', None),
    (GOOD.replace('7', '"7"'), "missing or non-integer id"),
    (GOOD.replace('"1500"', "1500"), "bad timestamp_ms"),
    (GOOD.replace("1500", "15x"), "bad timestamp_ms"),
    (GOOD.replace("1500", "9" * 18), "bad timestamp_ms"),
    (GOOD.replace("1500", "9" * 30), "bad timestamp_ms"),
    (GOOD.replace('"a"', "5"), "missing text"),
    (GOOD.replace('"a"', '{"b": 1}'), "missing text"),
    (GOOD.replace('"a"', "null"), "missing text"),
    (GOOD.replace('{"id": 1}', "{}"), "missing user id"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = spark.createDataFrame([("f", n, line) for n, (line, _) in enumerate(LINES)], "file_name string, line_no long, line string")
    return {r.line_no: r for r in feed.parse_lines(lines).withColumn("ms", F.unix_millis("ts")).collect()}


def test_only_lines_with_the_stated_types_are_posts(parsed):
    assert [parsed[n].reason for n in range(len(LINES))] == [reason for _, reason in LINES]


def test_values_of_a_post(parsed):
    assert (parsed[0].post_id, parsed[0].ms, parsed[0].text, parsed[0].user_id) == (7, 1500, "a", 1)
    assert parsed[2].text == "7"
