"""License scan, quality rules and model, chat format, byte-level BPE, archives and mixing."""

import gzip
import hashlib
import math
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from streamlens.llm import byte_bpe, chat, jobs, licenses, mixing, quality_model, quality_rules, warc

ODD_TEXTS = [None, "", " ", "\n\n", "word", "a\nb\na\n\n\na", "x " * 3000, "é" * 5000, "one two three four five six seven eight " * 3,
             "### <a> $5 & 100% | *b*\r\nline", "\x00\x01 ctrl   sep", "日本語 テキスト 🙂"]


def docs(spark, texts):
    """Documents with extra columns named like working columns."""
    return spark.createDataFrame([(i, t, "k", 1, 2.0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, key string, w int, score double")


def test_license_places_and_notices(spark):
    texts = ["CC BY cc by 4.0, all rights  reserved", "cc, by", "accc by", "the GNU General Public License.", "All rights\nreserved",
             "x " * 500 + "Licensed under the Apache License, Version 2.0." + " y" * 500, "released under the BSD license",
             "Released under the MIT License", "licensed under cc by nc four"] + ODD_TEXTS
    got = {r.doc_id: r for r in licenses.scan_licenses(docs(spark, texts + texts[:1])).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for p, label in licenses.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(p.split())] == p.split()]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert [got[i].labels for i in (5, 6, 7, 8)] == ["apache-2.0", "", "mit", "cc-by"]
    assert licenses.scan_licenses(docs(spark, [])).count() == 0


def test_lengthened_notice_is_found_wherever_it_starts(spark):
    # The museum and its waiver are made up for the test.
    notice = ("To the extent possible under law, the Museum of Modern Design Trust has waived all copyright "
              "and related or neighboring rights to this work")
    # "To the" comes again as single words, so 22 words hold all that count, and 36 with these.
    longest = notice.replace("Trust", "Trust" + " y" * 14)
    texts = ["x " * before + n + " x" * 80 for n in (notice, longest, longest.replace("Trust", "Trust y")) for before in range(73)]
    got = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(docs(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [("cc0-1.0", 15 / 16)] * 146 + [("", 0.0)] * 73


def test_rule_statistics(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [" ".join(f"w{rng.randrange(k)}" for _ in range(60)) for k in (1, 2, 3, 5, 9, 40)]
    for r in quality_rules.with_statistics(docs(spark, texts)).collect():
        text = texts[r.doc.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {i + n for i, x in enumerate(runs) if runs.count(x) > 1 for n in range(8)} if len(words) < 1000 else set(range(len(words)))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(r.counts)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                       len(lines) - len(set(lines)), len(covered))


def test_rules_compile_to_one_condition(spark):
    rules = [quality_rules.Rule("n_words", least=2), quality_rules.Rule("symbol_word_ratio", most=0.5)]
    kept = quality_rules.with_statistics(docs(spark, ["a", "a b", "# #", None])).where(quality_rules.compile_rules(rules))
    assert [r.doc.doc_id for r in kept.collect()] == [1]


def test_model_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    scored = jobs.quality_scores(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert len(scored) > 50 and sum(r.predicted == r.quality for r in scored) / len(scored) > 0.95


@pytest.mark.parametrize("labels, low, high", [([], 0.5, 0.5), ([1, 1], 0.9, 1), ([0, None], 0, 0.1)])
def test_model_without_two_labels(spark, labels, low, high):
    table = docs(spark, ODD_TEXTS)
    model = quality_model.train(table, spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int"))
    assert all(low <= r.score <= high for r in quality_model.score_quality(table, model).collect())


def test_chats_read_back(spark):
    rng = random.Random(6)
    # Made up for the test: turns of marks, escapes and their pieces.
    parts = ["\\", "### ", "#", "</turn>\n", "</turn>", "\n", ": ", ":", "assistant", " ", "é", "<"]
    text = lambda: "".join(rng.choices(parts, k=rng.randrange(9)))
    chats = {c: [(rng.choice(["user", "assistant", "system", text()]), text()) for _ in range(rng.randrange(1, 6))] for c in range(200)}
    rows = [(c, n, role, t, "x") for c, turns in chats.items() for n, (role, t) in enumerate(turns)]
    frame = spark.createDataFrame(rows + [(500, 0, None, None, "x")], "conv_id long, turn long, role string, text string, chat string")
    got = {r.conv_id: r for r in chat.read_chats(chat.format_chats(frame)).collect()}
    assert [tuple(t) for t in got.pop(500).turns] == [("", "")]
    for c, turns in chats.items():
        assert [tuple(t) for t in got[c].turns] == turns
        assert got[c].trained == "".join(t for role, t in turns if role == "assistant")
    assert chat.format_chats(frame.limit(0)).count() == 0


def test_turn_order():
    wrong = lambda *roles: chat.ChatTemplate().segments([(r, "") for r in roles])[1]
    assert wrong("system", "user", "assistant") is None
    assert (wrong("user", "user"), wrong("assistant"), wrong("user", "assistant", "system"), wrong("system")) == (1, 0, 2, 1)
    with pytest.raises(ValueError):
        chat.ChatTemplate(open="<<{role}>>", close="<<")


def test_bpe_equals_tiktoken(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS)
    pieces = byte_bpe.read_ranks(path)
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})
    rng = random.Random(7)
    texts = ODD_TEXTS + ["it's we'll  DON'T   \n\n x", "a" * 300, "<unk> <s> ▁ <|endoftext|>", "  　 "] + [
        "".join(chr(rng.choice([rng.randrange(1, 0x250), rng.randrange(0x3000, 0xD7FF), rng.randrange(0x1F300, 0x1F700)]))
                for _ in range(80)) for _ in range(40)]
    frame = docs(spark, texts).select("doc_id", byte_bpe.encode_column("text", pieces).alias("ids"))
    for r in frame.select("doc_id", "ids", byte_bpe.decode_column("ids", pieces).alias("back")).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == reference.encode_ordinary(text)
        assert bytes(r.back).decode() == text


def test_tokens_are_encoded_once_until_forgotten(monkeypatch):
    monkeypatch.setattr(byte_bpe, "HELD_CHARS", 12)
    encoder = byte_bpe.Encoder(byte_bpe.bpe_model([bytes([b]) for b in range(256)] + [b"ra", b"in"]))
    encode, asked = encoder.known.encode, []
    encoder.known.encode = lambda token: asked.append(token) or encode(token)
    rain = [256, 257]
    assert encoder.encode("rain rain rain").tolist() == rain + [32, *rain] * 2 and len(asked) == 2
    assert encoder.encode("rain").tolist() == rain and len(asked) == 2
    assert encoder.encode(" falling").tolist() == [*b" fall", 257, *b"g"] and len(asked) == 3
    assert encoder.encode("rain").tolist() == rain and len(asked) == 4 and encoder.known.held == 4


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "x") for i, u, h in rows], "page_id long, url string, html string, body string")


def test_archives_read_back(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n0\r\n\r\n</p>\n" * 400
    rows = [(5, "http://a/", long), (3, None, long), (4, "http://b/\r\nX: y", long + "!"), (6, "u", None), (7, "u", ""), (8, "u", "short"),
            (9, "u", "short"), (3, None, long), (None, "u", "z" * 200)]
    warc.write_archives(pages(spark, rows), str(tmp_path / "w"), segment=1000)
    got = warc.read_archives(spark, str(tmp_path / "w")).collect()
    want = [(str(i or ""), "revisit" if i == 5 else "response", None if i == 5 else (h or "").encode()) for i, _, h in rows]
    assert sorted(((r.name, r.kind, None if r.payload is None else bytes(r.payload)) for r in got), key=repr) == sorted(want, key=repr)
    assert [r.refers for r in got if r.kind == "revisit"] == ["urn:page:3"]


def test_pages_listed_from_archives(spark, tables):
    long = "<p>same</p>" * 20
    rows = [(4, "u", long), (2, "u", long), (9, "u", long), (2, "u", long), (5, "u", None), (6, "u", "short"), (7, "u", "short")]
    got = jobs.web_archive(spark, tables(pages=(rows, "page_id long, url string, html string")))
    want = [(i, len(h or ""), hashlib.sha256((h or "").encode()).hexdigest(), "revisit" if i in (4, 9) else "response",
             2 if i in (4, 9) else None) for i, _, h in rows]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_foreign_archive_with_lost_and_scattered_segments(spark, tmp_path):
    """An archive of one gzip member per record, segments out of order, one of them missing."""
    message = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + warc.chunked(b"0123456789" * 9, 7)
    plain = b"HTTP/1.1 200 OK\r\n\r\n\xff\xfe binary \r\n\r\n"
    cut = [message[:50], message[50:70], message[70:]]
    def segments(own):
        yield warc.record("response", own, "u", cut[0], "WARC-Segment-Number: 1")
        for n in (2, 3):
            total = [f"WARC-Segment-Total-Length: {len(message)}"] if n == 3 else []
            yield warc.record("continuation", f"{own}-{n}", "u", cut[n - 1], f"WARC-Segment-Origin-ID: <{own}>", f"WARC-Segment-Number: {n}", *total)
    whole, broken = list(segments("a")), list(segments("b"))
    records = [whole[2], warc.record("warcinfo", "i", "u", b"software: test"), broken[0], whole[0], broken[2], whole[1],
               warc.record("response", "c", "u", plain)]
    (tmp_path / "f.warc.gz").write_bytes(b"".join(gzip.compress(r + b"\r\n\r\n") for r in records))
    got = {r.id: r.payload for r in warc.read_archives(spark, str(tmp_path / "f.warc.gz")).collect()}
    assert got["a"] == b"0123456789" * 9 and got["b"] is None and got["c"] == b"\xff\xfe binary \r\n\r\n" and len(got) == 3


def test_poisson_distribution():
    for mean in (0.0, 0.3, 4.0, 900.0):
        first, cdf = mixing.poisson_cdf(mean)
        expected = first + sum(1 - c for c in cdf)
        assert math.isclose(expected, mean, abs_tol=1e-6) and cdf == sorted(cdf)


def test_mix_reaches_target_shares(spark):
    rows = [(i, "x" * 50, "big" if i % 10 else "small", 7) for i in range(8000)] + [(None, None, None, 7), (1, "x", None, 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, rate int")
    mixed = mixing.mix_sources(table, {"big": 1, "small": 3, "absent": 2})
    assert mixed.select("doc.*").columns == table.columns
    counts = {r.source: r.n for r in mixed.groupBy("doc.source").agg(F.count("*").alias("n")).collect()}
    assert set(counts) == {"big", "small"} and abs(counts["small"] / counts["big"] - 3) < 0.3 and abs(sum(counts.values()) - 8000) < 500
    again = mixing.mix_sources(table, {"big": 1, "small": 3, "absent": 2})
    assert mixed.exceptAll(again).count() == 0
    assert mixing.mix_sources(table.limit(0)).count() == 0
