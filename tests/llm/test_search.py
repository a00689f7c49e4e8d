"""Personal data, hard negatives and the prefix trie, against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest

from huddle.llm import hard_negatives, personal_data, prefix_trie

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def known_spans(text):
    """Matches of the fixed patterns that pass their rules, by plain regular expressions."""
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c.isdigit()][::-1]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
            if {"email": True, "phone": 8 <= len(digits) <= 15, "card": 16 <= len(digits) <= 19 and luhn,
                    "ip": kind != "ip" or all(int(part) <= 255 for part in match[0].split("."))}[kind]:
                found.append((kind, match.start(), match.end()))
    return found


def test_personal_data_equals_brute_force(spark):
    rng = random.Random(5)
    # All values here are made up for the test.
    parts = ["a.b@c.de", "x@y", "@", ".", "1.2.3.4", "999.1.1.1", "001.2.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (017) 555-7713", "+12", "é漢😀", " ", "\n", "-", "7", "0", "_z@q.r_t@u.v", "Jane", "+"]
    texts = ["", None, "a" * 3_000, "1" * 3_000, "a@b.c " * 1_000, "+1" + " " * 3_000, "1.1.1.1" * 300]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "own", "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, known string, personal_data string")
    found = personal_data.find(docs, personal_data.train(docs))
    assert found.columns == docs.columns and found.count() == len(texts)
    for row in found.collect():
        spans = [tuple(s) for s in row["personal_data"]]
        assert [s for s in spans if s[0] in PATTERNS] == known_spans(texts[row["doc_id"]] or ""), texts[row["doc_id"]]
        assert row["known"] == "own"
    assert personal_data.find(docs.limit(0), personal_data.train(docs.limit(0))).count() == 0
    # Plain expressions take too long here: runs that match nothing, and very many matches.
    long = spark.createDataFrame([(1, "a" * 500_000 + " @" + "1" * 500_000), (2, "a@b.c " * 5_000)], "doc_id long, text string")
    found = {r["doc_id"]: r["personal_data"] for r in personal_data.find(long, personal_data.train(long)).collect()}
    assert found[1] == [] and len(found[2]) == 5_000 and found[2][-1]["start"] == 29_994


def test_labelers_teach_the_span_classifier(spark):
    rng = random.Random(2)
    # Made-up sentences: numbers and names that are personal, and some of the same form that are not.
    rows = []
    for i in range(400):
        number = f"{rng.randrange(210, 220)}-{rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
        rows.append((i, f"please call {number} today" if i % 2 else f"see invoice {number} today"))
        rows.append((1000 + i, f"a letter from Dr. {rng.choice(personal_data.GIVEN_NAMES)} Stone came" if i % 2 else
                     f"we saw it. Green Stone number {i} came"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["personal_data"] for r in personal_data.find(docs, personal_data.train(docs)).collect()}
    texts = dict(rows)
    assert all(bool(spans) == (i % 2 == 1) for i, spans in found.items())
    assert {texts[1001][s["start"]:s["end"]].split()[-1] for s in found[1001]} == {"Stone"}


def test_votes_that_agree_are_trusted():
    believed = personal_data.trust({(1, 1, 1, 0): 50, (-1, -1, -1, 0): 500, (0, 0, 0, 0): 100})
    assert believed[1, 1, 1, 0] > 0.95 and believed[-1, -1, -1, 0] < 0.05
    assert personal_data.trust({}) == {}


@pytest.mark.parametrize("slice_rows", [8192, 40])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(hard_negatives, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = random.Random(9)
    rows = []
    for i in range(300):
        center, size = i % 6, rng.choice([0.5, 1, 1, 4])
        rows.append((i, [size * (rng.gauss(0, 0.15) + (k == center)) for k in range(8)], rng.randrange(3), "x"))
    rows += [(300 + i, rows[0][1], i % 3, "copy") for i in range(30)] + [rows[5], (400, [1.0, 2.0], 1, None)]
    odd = [(500, None, 1, "x"), (501, [1.0] * 7 + [None], 1, "x"), (502, [math.nan] * 8, 1, "x"),
           (503, [math.inf] * 8, 1, "x"), (504, [1.0] * 8, None, "x"), (505, [0.0] * 8, 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, slice string")
    used = {r[0]: (r[2], [math.floor(256 * x) for x in r[1] + [0.0] * (8 - len(r[1]))]) for r in rows + odd[-1:]}

    def score(a, b):
        return sum(x * y for x, y in zip(used[a][1], used[b][1]))

    expected = set()
    for a in (i for i in used if i % 10 == 0):
        order = sorted((i for i in used if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in order if used[i][0] == used[a][0]][:5]:
            fits = [i for i in order if used[i][0] != used[a][0]
                    and 50 * score(a, p) <= 100 * score(a, i) <= 95 * score(a, p)]
            expected |= {(a, p, k + 1, i, score(a, p), score(a, i)) for k, i in enumerate(fits[:3])}
    from pyspark.sql import functions as F
    found = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("id") % 10 == 0).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert hard_negatives.hard_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0


def trie_by_hand(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    leaves, saved, rows = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        below = [p for p in members if len(p) == len(path) + 1 and p[:-1] == path]
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = sum(saved[p] for p in below) + (len(members[path]) - 1) * len(path[-1][1].encode() if path else b"")
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        rows.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
                  leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_turns", [20_000, 25])
def test_trie_equals_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(3)
    # Made-up turns from few texts, so that beginnings are shared; one conversation is very common, one is long.
    made = {c: [(rng.choice("ua"), rng.choice(["é", "yes", ""])) for _ in range(rng.randrange(5))] for c in range(60)}
    made |= {c: [("u", "same"), ("a", "again")] for c in range(100, 140)}
    made[200] = [("u", f"{k}") for k in range(300)]
    rows = [(c, k, role or None, text or None, "x") for c, turns in made.items() for k, (role, text) in enumerate(turns)]
    rows += [(None, 1, "u", "lost", "x"), (7, None, "u", "first", "x")]
    made[7] = [("u", "first"), *made[7]]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    found = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()]
    expected = trie_by_hand(made)
    assert len(found) == len(expected) and set(found) == expected
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
