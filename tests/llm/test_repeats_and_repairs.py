"""Conversation repair, periodic runs and similar documents, against brute-force versions on made-up rows."""

import gzip
import itertools
import random
import re

import numpy as np

from streamlens.llm import chat_repair, minhash, periodic, warc

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Try every sequence of edits with up to two insertions between turns."""
    best = None
    ways = [[("D", 3, "")] if gone else [("D", 3, ""), ("K", short, role or "?"), ("R", 2 + short, "u"), ("R", 2 + short, "a")]
            for role, gone, short in turns]
    gaps = [("", 0, ""), *(("I" * n, 2 * n, "".join(r)) for n in (1, 2) for r in itertools.product("ua", repeat=n))]
    for chosen in itertools.product(*[x for w in ways for x in (gaps, w)], gaps):
        if SOUND.fullmatch("".join(c[2] for c in chosen)):
            found = (sum(c[1] for c in chosen), "".join(c[0] for c in chosen))
            best = found if best is None else min(best, found)
    return best


def repaired(turns, cuts=()):
    """Cost and edits by the parser, whole or cut into segments."""
    parts = [turns[a:b] for a, b in zip((0, *cuts), (*cuts, len(turns)))]
    tops = chat_repair.connect([{e: chat_repair.parse(p, e)[1] for e in range(4)} for p in parts])
    edits, cost = "", 0
    for n, (part, (entry, leave)) in enumerate(zip(parts, tops)):
        links, found = chat_repair.parse(part, entry)
        top, more = chat_repair.close(found) if n == len(parts) - 1 else (leave, "")
        assert top == leave
        edits += "".join(e for _, e in chat_repair.trace(links, top)) + more
        cost += found[top][0] + 2 * len(more)
    return cost, edits


def test_cheapest_repair():
    rng = random.Random(3)
    for _ in range(150):
        turns = [(rng.choice(["s", "u", "u", "a", "a", "t", ""]), rng.random() < .2, False) for _ in range(rng.randint(1, 4))]
        turns = [(r, gone, not gone and rng.random() < .2) for r, gone, _ in turns]
        want = cheapest(turns)
        assert repaired(turns) == want, turns
        assert repaired(turns, (rng.randint(1, len(turns) - 1),) if len(turns) > 1 else ()) == want, turns


def test_chats_repaired(spark, monkeypatch):
    # Made-up turns: a lost answer, a blank turn, a repeated one, one without a number and one without an end.
    rows = [(1, 0, "user", "Hi."), (1, 2, "user", "Still there?"), (1, 3, "assistant", "Yes."),
            (2, None, "system", "Be kind."), (2, 0, "user", " "), (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 2, "assistant", "Because"),
            (3, 5, None, None), (None, 0, "user", "Lost.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as segment", "'x' as fault")
    for segment in (1000, 1):
        monkeypatch.setattr(chat_repair, "SEGMENT", segment)
        edits = sorted(chat_repair.repair_chats(turns).collect(), key=lambda r: (r.conv_id or 0, r.segment, r.nth))
        by = {c: list(g) for c, g in itertools.groupby(edits, key=lambda r: r.conv_id)}
        assert {c: "".join(r.edit for r in g) for c, g in by.items()} == {1: "KIKK", 2: "KDKDK", 3: "D", None: "KI"}
        assert [(r.role, r.text) for r in by[1]] == [("user", "Hi."), ("assistant", ""), ("user", "Still there?"), ("assistant", "Yes.")]
        assert [r.fault for r in by[2]] == [None, "blank", None, "duplicate", "truncated"]
        assert sum(r.cost for r in by[2]) == 7
    assert chat_repair.repair_chats(turns.limit(0)).count() == 0


def runs_by_hand(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_words():
    rng = np.random.default_rng(5)
    for _ in range(150):
        texts = [rng.integers(0, rng.integers(1, 5), rng.integers(0, 50)).astype(np.uint64) for _ in range(4)]
        for least in (2, 12):
            for words, runs in zip(texts, periodic.runs_of_texts(texts, least)):
                assert [tuple(r) for r in runs.tolist()] == runs_by_hand(words.tolist(), least)


def test_runs_collapsed(spark):
    long = "so it goes on and " * 40_000
    rows = [(1, "a b c " * 4 + "end"), (2, None), (3, ""), (4, "no runs here"), (4, "no runs here"), (None, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as runs", "2 as n_words")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.collapse_runs(docs).collect()), key=repr)
    assert got == sorted([(1, [(0, 12, 3)], "a b c end"), (2, [], ""), (3, [], ""), *[(4, [], "no runs here")] * 2,
                          (None, [(0, 200_000, 5)], "so it goes on and")], key=repr)
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def test_similar_documents(spark):
    """Families of near copies that chain over the threshold, short and empty texts, one large group of copies."""
    rng = random.Random(0)
    rows = [(10_000 + n, t) for n, t in enumerate([None, "", " ", "one", "ONE", "one two", "one two", *["same text for all of us"] * 40])]
    for family in range(6):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(40, 160))]
        for _ in range(25):
            words = list(base)
            for _ in range(rng.randint(0, 6)):
                words[rng.randrange(len(words))] = f"x{rng.randint(0, 10 ** 6)}"
            rows.append((len(rows), " ".join(words)))
    sets = {d: shingles(t) for d, t in rows}
    root = {d: d for d in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {d: low if r == high else r for d, r in root.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 as node", "'n' as n_shingles").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.similar_groups(docs).collect()}
    assert got == {d: (len(sets[d]), root[d], root[d] == d) for d in sets}


def test_no_documents(spark):
    assert minhash.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_broken_off_archive_loses_no_other_record(spark, tmp_path):
    """Both files are read by one task; the first ends within a record."""
    whole = [warc.record("response", own, "u", b"HTTP/1.1 200 OK\r\n\r\n" + own.encode()) for own in ("a1", "b1", "b2")]
    (tmp_path / "1.warc.gz").write_bytes(gzip.compress(whole[0][:-1]))
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(b"\r\n\r\n".join(whole[1:]) + b"\r\n\r\n"))
    got = {r.id: r.payload for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert {k: bytes(v) for k, v in got.items() if k != "a1"} == {"b1": b"b1", "b2": b"b2"}


def test_revisits_name_a_record(spark, tmp_path):
    rows = [(1, "u", "x" * 200), (2, "u", "x" * 200), (3, "u", "short"), (3, "u", "short")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert len({r.id for r in got}) == 4
    assert {r.refers for r in got if r.kind == "revisit"} == {"urn:page:1"}
