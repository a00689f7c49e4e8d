"""Find credentials in texts: known patterns, and random-looking strings by entropy.

Besides fixed patterns, every long run of token characters is a candidate. A
window slides over it, one character at a time, while counts per character keep
the window's Shannon entropy up to date. Windows at or above the threshold of
the candidate's character class are joined into spans; a small alphabet has less
entropy to show, so each class has its own threshold. Candidates on the allow
list (placeholders, identifiers that are random but public) are suppressed.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.session import join_path

# Kind, pattern, group whose length counts, and least length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

WINDOW = 20
# How far a random key's window may fall below the expected entropy; about one in a hundred falls further.
SPREAD = 0.45


def expected_entropy(letters: int, width: int = WINDOW) -> float:
    """Mean entropy, in bits per character, of ``width`` random characters of an alphabet of so many letters."""
    chance = 1 / letters
    repeats = sum(math.comb(width, c) * chance ** c * (1 - chance) ** (width - c) * c * math.log2(c)
                  for c in range(1, width + 1))
    return math.log2(width) - letters * repeats / width


_CHARS = "[A-Za-z0-9+/_=-]"
TOKEN = re.compile(_CHARS + "{20,}")
# Tokens with capitals, small letters and digits. Others are often paths or joined words and must show more entropy.
MIXED = re.compile(f"(?<!{_CHARS})(?={_CHARS}*[A-Z])(?={_CHARS}*[a-z])(?={_CHARS}*[0-9]){TOKEN.pattern}")
# Character class of a candidate and the least entropy, in bits per character, of a window.
CLASSES = [
    ("entropy_hex", re.compile(r"(?<![0-9A-Za-z])(?:[0-9A-F]{20,}|[0-9a-f]{20,})(?![0-9A-Za-z])"),
     expected_entropy(16) - SPREAD),
    ("entropy_upper", re.compile(r"(?<![0-9A-Za-z])[0-9A-Z]{20,}(?![0-9A-Za-z])"), expected_entropy(32) - SPREAD),
    ("entropy_lower", re.compile(r"(?<![0-9A-Za-z])[0-9a-z]{20,}(?![0-9A-Za-z])"), expected_entropy(32) - SPREAD),
    ("entropy_base64", MIXED, expected_entropy(64) - SPREAD),
    ("entropy_base64", TOKEN, 3.9),
]
# Public or made-up values: UUIDs, integrity digests, and strings that call themselves examples.
ALLOWED = [
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"sha(1|256|384|512)[-=][A-Za-z0-9+/=]+"),
    re.compile(r"(?i).*(example|sample|placeholder|changeme|xxxx).*"),
]
KINDS = [kind for kind, *_ in PATTERNS + CLASSES]
SPANS = "array<struct<kind string, start int, `end` int>>"


def dense_windows(text: str, threshold: float, width: int = WINDOW) -> list[tuple[int, int]]:
    """Joined spans of all ``width``-character windows whose entropy reaches ``threshold``."""
    if len(text) < width:
        return []
    terms = [0.0] + [c * math.log2(c) for c in range(1, width + 1)]
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for at, char in enumerate(text):
        before = counts.get(char, 0)
        counts[char] = before + 1
        total += terms[before + 1] - terms[before]
        if at >= width:
            old = text[at - width]
            counts[old] -= 1
            total += terms[counts[old]] - terms[counts[old] + 1]
        if at >= width - 1 and math.log2(width) - total / width >= threshold - 1e-9:
            start = at + 1 - width
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], at + 1)
            else:
                spans.append((start, at + 1))
    return spans


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; offsets in characters."""
    found = []
    lowered = text.lower()
    for kind, pattern, group, least in PATTERNS:
        if kind == "assign" and not any(word in lowered for word in ASSIGN_WORDS):
            continue
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                found.append((kind, *match.span()))
    known = sorted((start, end) for _, start, end in found)
    tokens = [match.span() for match in TOKEN.finditer(text)]
    public = [span for span in tokens if any(rule.fullmatch(text, *span) for rule in ALLOWED)]
    for kind, pattern, threshold in CLASSES if tokens else []:
        for match in pattern.finditer(text):
            value = match[0]
            if value.isalpha() or value.isdigit() or any(rule.fullmatch(value) for rule in ALLOWED):
                continue
            around = bisect_right(public, (match.start(), len(text))) - 1
            if kind != "entropy_hex" and around >= 0 and match.start() < public[around][1]:
                continue
            for start, end in dense_windows(value, threshold):
                start, end = start + match.start(), end + match.start()
                if not any(s < end and start < e for s, e in known):
                    found.append((kind, start, end))
        known = sorted((start, end) for _, start, end in found)
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``secrets``: the spans found in the whole text.

    A null text has no spans. An existing ``secrets`` column is replaced.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(SPANS)
    def finder(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(text or "")]
                         for text in texts.to_pylist()], spans)

    return docs.drop("secrets").withColumn("secrets", finder(F.col(text_col)))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in every document, and a digest of the pattern matches."""
    found = scan(spark.read.parquet(join_path(folder, "documents.parquet")).select("doc_id", "text"))
    known = [kind for kind, *_ in PATTERNS]

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(count(kind) for kind in known),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(known))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
