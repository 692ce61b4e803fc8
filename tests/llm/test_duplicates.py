"""Exact copies, near copies and repeated passages against brute-force versions, on small odd tables."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlens.llm import exact, repeats, simhash
from streamlens.llm.components import component_roots
from streamlens.llm.hot_keys import hot_keys
from streamlens.llm.recompression import recompress

# Extra columns are named like the operators' own working columns.
SCHEMA = "doc_id long, text string, digest string, row long, first string, print string, nth int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 5, "y", "z", 1) for i, t in rows], SCHEMA)


ODD = [(3, "a  b"), (1, "a b"), (2, "a\tb"), (2, "a b"), (9, None), (8, ""), (8, ""), (None, "a b"), (None, "alone"),
       (7, " a b"), (6, "é" * 3000), (5, "é" * 3000), (4, "one")]


@pytest.mark.parametrize("counters", [1, 2, 100])
def test_exact_groups(spark, counters):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for i, t in ODD:
        groups.setdefault(plain(t), []).append(i)
    got = exact.copy_groups(table(spark, ODD), counters).collect()
    assert len(got) == len(ODD)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_hash[r.text_sha256]
        assert (r.group_size, r.keep_id) == (len(ids), min((i for i in ids if i is not None), default=None))
        assert not r.kept or r.doc_id == r.keep_id
    assert sum(r.kept for r in got) == len(groups)
    left = exact.drop_copies(table(spark, ODD), counters)
    assert left.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted(plain(r.text) for r in left.collect()) == sorted(groups)


def test_hot_keys_are_few_and_complete(spark):
    rng = random.Random(1)
    keys = ["hot"] * 700 + ["warm"] * 400 + [f"k{i}" for i in range(1900)]
    rng.shuffle(keys)
    rows = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    found = {r.key for r in hot_keys(rows, "key", 9, len(keys)).collect()}
    assert "hot" in found and len(found) <= 9 + 1


def components(n, linked):
    root = list(range(n))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_component_roots(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(50, 150), rng.randrange(50, 150)) for _ in range(70)] + [(7, 7)]
    want = components(150, links)
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: want[i] for i in {x for a, b in links if a != b for x in (a, b)}}
    assert component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_close_pair_meets_in_a_table():
    first, second = simhash.tables()
    for a in range(64):
        for b in range(a, 64):
            together = [t for t, mask in enumerate(first) if not mask & (1 << a | 1 << b)]
            assert together
            assert all(any(not sub & (1 << a | 1 << b) for sub in second[t]) for t in together)
    assert all((~sub & (1 << 64) - 1).bit_count() <= 12 for masks in second.values() for sub in masks)


def test_stars_count_all_bits():
    pair = lambda *bits: np.array([5, 5 ^ simhash.signed(sum(1 << b for b in bits))], np.int64)
    for a in range(64):
        for b in range(a):
            assert simhash.stars(pair(a, b), 2) == ([5], pair(a, b)[1:].tolist())
    assert simhash.stars(pair(61, 62, 63), 2) == ([], [])


@pytest.mark.parametrize("most", [2, 4096])
def test_near_links_join_all_close_fingerprints(spark, most):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints)[:10]:
        for _ in range(12):
            for _ in range(rng.randrange(1, 3)):
                p ^= 1 << rng.randrange(64)
            prints.add(p)
    prints = sorted(simhash.signed(p) for p in prints)
    close = [(i, j) for i in range(len(prints)) for j in range(i) if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 2]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"), most)
    at = {p: i for i, p in enumerate(prints)}
    assert components(len(prints), [(at[r.a], at[r.b]) for r in links.collect()]) == components(len(prints), close)


def slow_fingerprint(text):
    import xxhash
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return "0" * 16
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_near_duplicate_groups(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(900)]
    texts = [" ".join(base), " ".join(base[:-1]), " ".join(base).upper(), None, "", "One two", "one TWO", "É é", "x y z"]
    rows = [(10 - i, t) for i, t in enumerate(texts)] + [(2, "x y z"), (None, "lone words here")]
    prints = [slow_fingerprint(t) for _, t in rows]
    got = simhash.near_duplicate_groups(table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.fingerprint) for r in got) == sorted((i or 0, p) for (i, _), p in zip(rows, prints))
    roots = components(len(rows), [(i, j) for i in range(len(rows)) for j in range(i)
                                   if (int(prints[i], 16) ^ int(prints[j], 16)).bit_count() <= 2])
    least = {r: min((rows[i][0] for i in range(len(rows)) if roots[i] == r and rows[i][0] is not None), default=None) for r in roots}
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == sorted(
        (i or 0, least[r] or 0) for (i, _), r in zip(rows, roots))
    left = simhash.drop_near_duplicates(table(spark, rows))
    assert left.columns[:2] == ["doc_id", "text"] and len(left.columns) == 7
    assert left.count() == len(set(roots))


def slow_repeats(rows, length):
    """Each row's (doc_id, words, kept words), comparing every window."""
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    windows = lambda w: [tuple(w[k:k + length]) for k in range(len(w) - length + 1)]
    first = {}
    for i, w in texts:
        for x in windows(w) if i is not None else ():
            first[x] = min(i, first.get(x, i))
    out = []
    for i, w in texts:
        gone = {k + n for k, x in enumerate(windows(w)) if i is not None and first[x] < i for n in range(length)}
        out.append((i or 0, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


@pytest.mark.parametrize("seed", range(3))
def test_remove_repeats(spark, seed):
    """Few different words make runs and chance repeats; passages are copied at odd places."""
    rng = random.Random(seed)
    words = lambda n, kinds: [f"w{rng.randrange(kinds)}" for _ in range(n)]
    shared = [words(rng.randrange(8, 40), 50) for _ in range(6)] + [["same"] * 30]
    rows = [(None, " ".join(shared[0])), (3, None), (4, ""), (5, "short text")]
    for i in range(60):
        text = words(rng.randrange(0, 60), rng.choice([2, 5, 1000]))
        for part in rng.sample(shared, rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text[at:at] = part[rng.randrange(4):]
        rows.append((rng.choice([i, i, i, 7]), rng.choice([" ", "\n", "\t "]).join(text)))
    rows += rng.sample(rows, 5)
    got = repeats.remove_repeats(table(spark, rows), length=10, rounds=3, counters=rng.choice([1, 50]))
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in got.collect()) == slow_repeats(rows, 10)


def test_windows_beside_repeated_lines_stay_open():
    """Both texts repeat a line between the same words, but not equally often."""
    length = 20
    for seed in range(600):
        rng = random.Random(seed)
        some = lambda n: [b"%d" % rng.randrange(3) for _ in range(n)]
        line, before, after = some(rng.randrange(1, 7)), some(30), some(30)
        texts = [before + line * n + after for n in rng.sample(range(2, 40), 2)]
        owner, name, place = repeats.symbols_of(texts, repeats.WordNames(), length, rounds=4)
        names, counts = np.unique(name, return_counts=True)
        once = np.isin(name, names[counts == 1])
        windows = [[tuple(t[i:i + length]) for i in range(len(t) - length + 1)] for t in texts]
        for i, t in enumerate(texts):
            spans = repeats.open_windows(len(t), place[once & (owner == i)], length)
            still = {k for first, last in spans for k in range(first, last + 1)}
            assert {k for k, w in enumerate(windows[i]) if w in windows[1 - i]} <= still


def test_texts_parsed_together_are_named_in_one_call():
    """Texts next to one another in a group, some of them empty, share no symbol, and each is parsed as when it is alone."""
    class Counted(repeats.WordNames):
        calls = 0

        def of(self, words):
            self.calls += 1
            return super().of(words)

    rng = random.Random(5)
    texts = [[b"%d" % rng.randrange(kinds) for _ in range(n)] for n, kinds in [(0, 1), (300, 9), (1, 1), (0, 1), (40, 1), (300, 2), (0, 1)]]
    names = Counted()
    owner, name, place = repeats.symbols_of(texts, names, 20, rounds=3)
    assert names.calls == 1 and len(name)
    for i, text in enumerate(texts):
        _, alone, at = repeats.symbols_of([text], names, 20, rounds=3)
        inner = lambda name, place: {(n, p) for n, p in zip(name.tolist(), place.tolist()) if 40 <= p // repeats.span_unit(20) < len(text) - 60}
        assert inner(name[owner == i], place[owner == i]) == inner(alone, at)


def test_deciding_ranges_never_decrease():
    rng = random.Random(6)
    for _ in range(200):
        line = [rng.randrange(3) for _ in range(rng.randrange(1, 7))]
        text = [rng.randrange(4) for _ in range(50)] + line * rng.randrange(20) + [rng.randrange(4) for _ in range(50)]
        s = recompress(repeats.WordNames().of([b"%d" % w for w in text]), 5)
        assert (np.diff(s.low) >= 0).all() and (np.diff(s.high) >= 0).all()
        assert (s.low <= s.start).all() and (np.r_[s.start[1:], len(text)] <= s.high).all()


def test_windows_of_a_group_are_those_of_its_texts(spark):
    texts = ["a b c d", " b  c\td e", "a b c", "x a b c d"]
    spans = [[(0, 0), (1, 1)], [(1, 1)], [(0, 0)], [(1, 2)]]
    docs = spark.createDataFrame([(i, t, i % 2, s) for i, (t, s) in enumerate(zip(texts, spans))],
                                 "doc_id long, text string, part long, open array<struct<first:int,last:int>>").coalesce(1)
    found = {}
    for r in repeats._windows(docs, 3).collect():
        at = r.place & (1 << 32) - 1
        assert r.place >> 32 == r.doc_id % 2
        found.setdefault((r.hash, r.more), set()).add((r.doc_id, at))
    assert sorted(map(sorted, found.values())) == [[(0, 0), (2, 0), (3, 1)], [(0, 1), (3, 2)], [(1, 1)]]


def test_empty_tables(spark):
    none = table(spark, [])
    assert exact.copy_groups(none).count() == exact.drop_copies(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == simhash.drop_near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
