"""Quality model, text rules, secrets, URL rules and chat formatting, against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string

import numpy as np

from huddle.llm import quality_classifier, quality_rules, secrets, url_filter
from huddle.llm.chat import Template, format_turns, read_back

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, score double, kept string"
GOOD, BAD = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split(), "w!! x!! y!! z!! q!! v!!".split()


def labelled(spark, n=400):
    """Made-up texts of two kinds, with labels that tell them apart."""
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choices(GOOD if i % 4 else BAD, k=40)), 0.5, "x") for i in range(n)]
    docs += [(n, None, None, None), (n + 1, "", 0.0, ""), (n + 1, "", 0.0, ""), (n + 2, "alpha " * 300_000, 1.0, "long")]
    labels = [(i, int(i % 4 > 0)) for i in range(n)] + [(None, 1), (5, None)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int")


def test_classifier_separates_held_out_rows(spark):
    docs, labels = labelled(spark)
    scored = quality_classifier.score(docs, quality_classifier.train(docs, labels))
    rows = scored.withColumn("held", quality_classifier.held_out()).collect()
    assert len(rows) == 404 and scored.columns == [*docs.columns, "quality_score"]
    assert all(0 <= r.quality_score <= 1 for r in rows)
    held = [r for r in rows if r.held and r.doc_id < 400]
    assert held and all((r.quality_score >= 0.3) == (r.doc_id % 4 > 0) for r in held)


def test_classifier_without_labels_or_rows(spark):
    docs, labels = labelled(spark, 8)
    model = quality_classifier.train(docs, labels.limit(0))
    assert {r.quality_score for r in quality_classifier.score(docs, model).collect()} == {0.5}
    assert quality_classifier.score(docs.limit(0), model).count() == 0


def test_rules_equal_brute_force(spark):
    rng = random.Random(1)
    texts = ["", " \n\t", "a b c d e a b c d e", "x\n\nx\n x\nx", "é|ü #$ 漢字\u00a0b\u2003c", None]
    texts += ["".join(rng.choices("ab \n#é", k=rng.randrange(300))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality_rules.linear.LinearModel(np.zeros(quality_rules.linear.BUCKETS), 1.0)
    found = {r.doc_id: r for r in quality_rules.apply(docs, model, (1.0, 0.0)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words, covered = WORD.findall(text), set()
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        for k, window in enumerate(windows):
            if windows.count(window) > 1:
                covered.update(range(k, k + 5))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))
        assert row.kept == (len(words) >= 10 and 100 * len(covered) <= 20 * len(words))


def test_calibration_orders_and_bounds():
    slope, offset = quality_rules.fit_calibration(np.array([-2.0, -1, 1, 2, 0.5, -0.5]), np.array([0, 0, 1, 1, 1, 0]))
    assert slope > 0 and math.isfinite(offset)
    assert quality_rules.fit_calibration(np.zeros(0), np.zeros(0)) == (1.0, 0.0)
    slope, offset = quality_rules.fit_calibration(np.array([-9.0] * 20 + [12.0] * 60), np.array([0] * 20 + [1] * 60))
    assert slope * -9 + offset < -2 < 2 < slope * 12 + offset


def test_secrets():
    # All values here are made up for the test.
    random_part = "q7Rz0KpX2mVb9LcT4wYs8GhN"
    text = f"é token = \"abcdef12\" AKIA{'A1' * 8} {'0f' * 12} x {random_part} end"
    found = secrets.find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("assign", 'token = "abcdef12'), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 12),
        ("entropy_base64", random_part)]
    assert secrets.find_secrets("to\u212aen=abcdefgh token=abc 123e4567-e89b-12d3-a456-426614174000") == []


def test_random_keys_of_every_alphabet_are_found():
    # Random keys made up for the test.
    rng, upper, lower, digits = random.Random(4), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    for letters in (digits + "abcdef", upper + "234567", upper + digits, lower + digits, upper + lower + digits,
                    upper + lower + digits + "+/"):
        for length in (20, 32, 40):
            keys = ["".join(rng.choices(letters, k=length)) for _ in range(500)]
            found = sum(bool(secrets.find_secrets(f"see {key} here")) for key in keys)
            assert found >= 0.95 * len(keys), (letters, length, found)
    public = "example-" + "".join(rng.choices(lower + digits, k=32))
    assert secrets.find_secrets(f"{public} /usr/local/share/doc/readme2 some-joined-words-in-2024") == []


def test_sliding_entropy_equals_brute_force():
    rng = random.Random(5)
    for _ in range(50):
        text, width = "".join(rng.choices("abcdef", k=rng.randrange(40))), 8
        marked = set()
        for k in range(len(text) - width + 1):
            part = text[k:k + width]
            entropy = -sum(part.count(c) / width * math.log2(part.count(c) / width) for c in set(part))
            if entropy >= 2.0 - 1e-9:
                marked.update(range(k, k + width))
        assert {i for a, b in secrets.dense_windows(text, 2.0, width) for i in range(a, b)} == marked


def test_secret_columns(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (3, "secret: made_up_1", 3)], "id int, text string, secrets int")
    assert [len(r.secrets) for r in secrets.scan(docs).orderBy("id").collect()] == [0, 0, 1]


def plain_secrets(text):
    """Fixed-pattern secrets found character by character: (kind, start, end) by start."""
    found, names = [], ("password", "passwd", "secret", "token", "api_key", "apikey")
    letters = string.ascii_letters + string.digits

    def run(at, allowed, most=10**9):
        end = at
        while end < len(text) and end - at < most and text[end] in allowed:
            end += 1
        return end

    at = 0
    while at < len(text):
        name = next((n for n in names if text[at:at + len(n)].isascii() and text[at:at + len(n)].lower() == n), None)
        sign = run(run(at + len(name), "\"'", 1), " ") if name else len(text)
        if text[sign:sign + 1] in (":", "="):
            value = run(run(sign + 1, " "), "\"'", 1)
            end = run(value, letters + "+/_.=-")
            if end > value:
                found += [("assign", at, end)] * (end - value >= 6)
                at = end
                continue
        at += 1
    for kind, prefix, allowed, least in (("access", "AKIA", string.ascii_uppercase + string.digits, 20),
                                         ("hex", "", "0123456789abcdef", 24)):
        at = 0
        while at < len(text):
            end = run(at + len(prefix), allowed) if text.startswith(prefix, at) else at
            if end > at + len(prefix):
                found += [(kind, at, end)] * (end - at >= least)
                at = end
            else:
                at += 1
    return sorted(found, key=lambda span: (span[1], ("assign", "access", "hex").index(span[0])))


def test_pattern_secrets_equal_brute_force(spark, scratch):
    # All values here are made up for the test.
    rng = random.Random(9)
    parts = ["token", "API_KEY", "apikey", "passWord", "secret", "passwd", "=", ": ", " = \"", "'", " ", "\n", "é", "漢", "abc",
             "AKIA", "AKIA" + "B2" * 8, "0123456789ab", "deadbeef" * 3, "x-y.z", "K9", "\u212a"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)] + [None, "", "0f" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    rows = secrets.document_secrets(spark, f"{scratch}/some").collect()
    assert len(rows) == len(texts) and secrets.document_secrets(spark, f"{scratch}/none").count() == 0
    for r in rows:
        spans = plain_secrets(texts[r.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_trained_rules_separate_rows(spark):
    docs, labels = labelled(spark)
    judged = quality_rules.apply(docs, *quality_rules.train(docs, labels)).collect()
    assert len(judged) == docs.count()
    good = {r.doc_id: r.good_probability for r in judged if r.doc_id < 400}
    assert all((p >= 0.5) == (i % 4 > 0) for i, p in good.items())
    assert not any(r.kept for r in judged if r.doc_id >= 400)
    assert quality_rules.apply(docs.limit(0), *quality_rules.train(docs.limit(0), labels.limit(0))).count() == 0


def test_urls(spark):
    urls = {"http://A.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "http://net": ("net", "", None, "allow"), "x://b.net/": ("b.net", "/", "net/", "block"),
            "x://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
            "x://m.adnxs.example.com/en": ("m.adnxs.example.com", "/en", None, "block"),
            "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "r") for u in urls], "url string, rule string")
    for row in url_filter.judge(pages).collect():
        assert (row.host, row.path, row.rule, row.verdict) == urls[row.url]
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_listed_sites_are_blocked_under_every_ending(spark, scratch):
    # Made-up sites.
    hosts = {"junk-site.org": "block", "www.Junk-Site.example.info:8080": "block", "junk-site.co.uk": "block",
             "my-junk-site.org": "allow", "two.part.io": "block", "two.other.part.io": "allow", "adnxs.org": "allow"}
    spark.createDataFrame([(k, f"http://{h}/en/") for k, h in enumerate(hosts)], "page_id long, url string").write.parquet(
        f"{scratch}/pages.parquet")
    with open(f"{scratch}/sites.txt", "w") as out:
        out.write("# junk\nJunk-site\n\ntwo.part # both labels\n")
    rules = spark.read.parquet(f"{scratch}/pages.parquet")
    lines = open(f"{scratch}/sites.txt").read().splitlines()
    found = url_filter.judge(rules, [], lines).orderBy("page_id").collect()
    assert [r.verdict for r in found] == list(hosts.values())
    listed = url_filter.judged_pages(spark, scratch, f"{scratch}/sites.txt").where("rule is null").collect()
    assert listed and all(r.verdict == list(hosts.values())[r.page_id] for r in listed)
    for ending in ("com", "org", "example.org", "example.net"):
        page = spark.createDataFrame([(f"http://m.adnxs.{ending}",)], "url string")
        assert url_filter.judge(page, []).first().verdict == "block"


def test_equal_digests_are_told_apart():
    data = b"onetwo"
    index = url_filter.DigestIndex(np.array([url_filter.xxhash.xxh64_intdigest(b"two")] * 2, dtype=np.uint64),
                                   np.array([0, 3, 6]), np.frombuffer(data, dtype=np.uint8))
    assert index.contains(["two", "one"]).tolist() == [True, False]


def test_chat_round_trip(spark):
    # Made-up turns that quote the template's own marks.
    marks = ["</s>", "<\\/s>", "[\\\\INST]", "[ROLE]user[/ROLE]", "<", "[", "\\", "é\n", "/s>"]
    rng = random.Random(2)
    turns = [(c, t, rng.choice(["user", "assistant", "tool[/ROLE]", None]), "".join(rng.choices(marks, k=6)))
             for c in range(40) for t in range(rng.randrange(1, 5))]
    turns += [(99, None, "user", None), (99, None, "user", None), (98, 0, "user", "a"), (98, 1, "assistant", "b")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = format_turns(frame)
    template = Template()
    for row in formatted.collect():
        assert not any(mark in row.segments[1].text for mark in template.control)
    import hashlib
    for row in read_back(formatted).collect():
        own = sorted(((t or 0, r or "", x or "") for c, t, r, x in turns if c == row.conv_id))
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        trained = "".join(x for _, r, x in own if r == "assistant")
        assert (row.loss_chars, row.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
        if row.conv_id > 90:
            assert row.in_order == (row.conv_id == 98)
    assert read_back(format_turns(frame.limit(0))).count() == 0
