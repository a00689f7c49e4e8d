"""Find personal data in texts: fixed patterns, and more spans by weak supervision.

Emails, IP addresses, payment cards and international phone numbers follow fixed
rules and always count. Other spans that may be personal (local phone numbers,
identity numbers, names of people) are candidates. Labelers of three sorts vote on
each one: its form, a gazetteer, and the words around it. Expectation maximisation
over the counted combinations of votes estimates how far each labeler can be
trusted, and so how likely a combination is to be personal. These likelihoods train
the span classifier, a naive Bayes model on hashed features of form and context,
which decides on every candidate that some labeler speaks for.

All work on texts is done by built-in column functions; the driver only sees counts
of votes and features, whose number is fixed.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.session import join_path, written

# Patterns start only where a run of their first characters starts, or where the match before ended (\G), and never
# give characters back (++), so that long runs without a match are read once. A look at the first character comes
# first, as it fails soonest.
_LOCAL = r"[A-Za-z0-9._%+-]"
_LABEL = r"[A-Za-z0-9-]++"
KNOWN = {
    "email": rf"(?={_LOCAL})(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "phone": "+"}  # texts without it are not searched
_WORD = r"\p{Lu}\p{Ll}{1,20}"
CANDIDATES = {
    "local_phone": r"(?=[(0-9])(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "identity": r"(?=[0-9A-Z])(?<![0-9A-Za-z-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7})(?![0-9A-Za-z-])",
    "person": rf"(?=\p{{Lu}})(?<!\p{{L}}){_WORD}(?:\x20{_WORD}){{1,2}}(?!\p{{L}})",
}
KINDS = [*KNOWN, *CANDIDATES]
# Common given names.
GIVEN_NAMES = """Ahmed Aisha Alexander Alice Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Christopher Claire Daniel
David Elena Elizabeth Emily Emma Fatima Francisco Frank George Giulia Hannah Hans Isabel James Jean Jennifer Jessica
Johannes John Jorge Joseph Juan Julia Karen Karl Laura Lena Linda Lisa Lucas Luis Manuel Marco Maria Marie Mark Martin
Mary Matthew Maximilian Michael Miguel Mohammed Nancy Olga Olivia Pablo Patricia Paul Peter Pierre Priya Richard Robert
Sarah Sofia Sophie Stefan Stephen Susan Thomas Wei William Yuki""".split()
# Words before a span that speak for personal data, or against it.
FOR = {
    "local_phone": r"(?i)(?:phone|mobile|cell|tel|fax|call|reach (?:me|us)(?: at| on)?|whatsapp)\P{L}{0,3}$",
    "identity": r"(?i)(?:ssn|social security(?: number| no)?|iban|account(?: number| no)?|passport|identity)\P{L}{0,4}$",
    "person": r"(?:(?:^|\P{L})(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.?|(?i:my name is|signed,?|contact|patient|yours,?))\s$",
}
AGAINST = {
    "local_phone": r"(?i)(?:order|invoice|isbn|part|serial|version|total|no\.|#|\$|€)\P{L}{0,3}$",
    "identity": r"(?i)(?:order|invoice|isbn|part|serial|version|total|sku)\P{L}{0,3}$",
    "person": r"(?:^|[.!?:;\n\"(])\s*$",
}
LABELERS = ["form", "gazetteer", "before", "after"]
FEATURES = 1024  # hashed features of the classifier, for each kind
LEAST_CHANCE = 0.5  # a candidate must be likelier personal than not
PRIOR_TRUST = {"speaks for": (0.6, 0.1), "speaks against": (0.1, 0.6)}  # chance of the vote for personal and other spans
PRIOR_VOTES = 20.0
PRIOR_SHARE = 0.1  # of the candidates


def running_totals(lengths: Column) -> Column:
    """For each entry of an array, the sum of the entries before it.

    Entries are first added up in blocks, so an array of n entries takes about n ** 1.5 additions.
    """
    n = F.size(lengths)
    width = F.greatest(F.lit(1), F.sqrt(n).cast("int"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda a, b: a + b)

    blocks = F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)), width),
                         lambda at: total(F.slice(lengths, at + 1, width)))
    # One value holds both arrays, so that the blocks are added up once.
    return F.transform(F.array(blocks), lambda sums: F.transform(lengths, lambda _, i: (
        total(F.slice(sums, F.lit(1), (i / width).cast("int")))
        + total(F.slice(lengths, i - i % width + 1, i % width)))))[0]


def locate(rows: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Add, per kind, its leftmost non-overlapping matches: array of (start, end, value, before, after).

    Offsets count characters, and ``end`` is exclusive; ``before`` and ``after`` are up to
    40 characters around the match. The text is cut at the matches, and the pieces' lengths
    give the offsets.
    """
    text = F.col("text")
    none = F.array().cast("array<string>")
    found = rows.withColumns({k: F.when(text.contains(NEEDED.get(k, "")), F.regexp_extract_all(
        text, F.lit(p), F.lit(0))).otherwise(none) for k, p in patterns.items()})
    found = found.withColumns({f"{k}_gaps": F.when(F.size(k) > 0, F.split(text, p)) for k, p in patterns.items()})
    # A column of its own, as functions over arrays compute an expression anew for every entry.
    found = found.withColumns({f"{k}_long": F.zip_with(
        k, f"{k}_gaps", lambda match, gap: F.coalesce(F.char_length(match), F.lit(0)) + F.char_length(gap))
        for k in patterns})
    found = found.withColumns({f"{k}_at": F.when(F.size(k) > 0, running_totals(F.col(f"{k}_long"))) for k in patterns})

    def span(kind: str):
        gaps, at = F.col(f"{kind}_gaps"), F.col(f"{kind}_at")

        def build(value: Column, i: Column) -> Column:
            start = at[i] + F.char_length(gaps[i])
            return F.struct(start.alias("start"), (start + F.char_length(value)).alias("end"), value.alias("value"),
                            F.right(gaps[i], F.lit(40)).alias("before"), F.left(gaps[i + 1], F.lit(40)).alias("after"))
        return F.transform(kind, build)

    return found.withColumns({k: span(k) for k in patterns}).drop(*(f"{k}_{c}" for k in patterns for c in ("gaps", "long", "at")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits pass the check of payment cards: every second one from the right counts double."""
    digit = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(digit, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The rule that a match of a known pattern must pass."""
    n = F.char_length(_digits(value))
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.char_length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return n.between(16, 19) & passes_luhn(value)
    return n.between(8, 15) if kind == "phone" else F.lit(True)


def marked(kind: str, spans: Column) -> Column:
    """The spans as (kind, start, end)."""
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def votes(kind: str, span: Column) -> list[Column]:
    """What each labeler says of a candidate: 1 personal, -1 not, 0 nothing."""
    value, before, after = span["value"], span["before"], span["after"]
    one, no, none = F.lit(1), F.lit(-1), F.lit(0)
    first = F.substring_index(value, " ", 1)
    if kind == "person":
        form = F.when(after.rlike(r"^(?:,? (?:Jr|Sr|PhD|MD)\b)"), one).otherwise(none)
        known = F.when(first.isin(*GIVEN_NAMES), one).otherwise(no)
    else:
        form = F.when(F.char_length(_digits(value)) == F.char_length(value), no).when(
            value.rlike(r"^\(|-"), one).otherwise(none)
        # Number ranges that are never given to anyone.
        known = F.when(value.rlike(r"^\(?(?:000|666)|^9[0-9]{2}-[0-9]{2}-|^(.)\1\1\W+\1\1"), no).otherwise(none)
    around = F.when(before.rlike(FOR[kind]), one).when(before.rlike(AGAINST[kind]), no).otherwise(none)
    units = F.when(after.rlike(r"(?i)^,? ?(?:ext|x[0-9])"), one).when(
        after.rlike(r"(?i)^ ?(?:%|€|\$|kg|km|items|pieces|inc\b|ltd|gmbh|university|street)"), no).otherwise(none)
    return [form, known, around, units]


def features(kind: str, span: Column) -> Column:
    """Hashed features of a candidate's form and of the words around it."""
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(span["value"], "[0-9]", "9"), r"\p{Lu}", "A"), r"\p{Ll}+", "a")
    last = F.lower(F.regexp_extract(span["before"], r"(\p{L}+)\P{L}*$", 1))
    following = F.lower(F.regexp_extract(span["after"], r"^\P{L}*(\p{L}+)", 1))
    first = F.lower(F.substring_index(span["value"], " ", 1)) if kind == "person" else F.left(span["value"], F.lit(4))
    said = [F.concat_ws("|", F.lit(name), v.cast("string")) for name, v in zip(LABELERS, votes(kind, span))]
    told = [F.concat_ws("|", F.lit(name), v) for name, v in
            (("shape", shape), ("last", last), ("next", following), ("first", first))]
    return F.transform(F.array(*told, *said), lambda f: F.pmod(F.xxhash64(f), F.lit(FEATURES)).cast("int"))


def trust(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The chance that a combination of votes means personal data, by expectation maximisation over all counts.

    The share of personal spans, and a labeler's chances of each vote, are halfway between
    a prior and what the counts say: where only one labeler tells spans apart, counts alone
    settle nothing. A labeler never counts against what it says.
    """
    n = len(LABELERS)
    start = [{1: (PRIOR_TRUST["speaks for"][c]), -1: PRIOR_TRUST["speaks against"][c], 0: 0.3} for c in (0, 1)]
    chance = [[dict(start[c]) for _ in range(n)] for c in (0, 1)]
    share, total = PRIOR_SHARE, sum(counts.values())
    posterior: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for said in counts:
            yes, no = (math.log(p) + sum(math.log(chance[c][i][v]) for i, v in enumerate(said))
                       for c, p in ((0, share), (1, 1 - share)))
            posterior[said] = 1 / (1 + math.exp(min(700.0, no - yes)))
        share = (PRIOR_SHARE + sum(k * posterior[said] for said, k in counts.items()) / max(1, total)) / 2
        for i in range(n):
            for c in (0, 1):
                mass = sum(k * (posterior[said] if c == 0 else 1 - posterior[said]) for said, k in counts.items())
                weight = {v: (PRIOR_VOTES + mass) * start[c][v] for v in (1, 0, -1)}
                for said, k in counts.items():
                    weight[said[i]] += k * (posterior[said] if c == 0 else 1 - posterior[said])
                chance[c][i] = {v: w / sum(weight.values()) for v, w in weight.items()}
            for v, believed in ((1, 0), (-1, 1)):
                if chance[believed][i][v] < chance[1 - believed][i][v]:
                    chance[0][i][v] = chance[1][i][v] = (chance[0][i][v] + chance[1][i][v]) / 2
    return posterior


def train(docs: DataFrame, text_col: str = "text") -> dict[str, list[float]]:
    """Per kind of candidate, the classifier's log odds by feature, with those of the kind itself last."""
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
    found = locate(texts, CANDIDATES)

    def tell(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            F.lit(kind).alias("kind"), F.array(*votes(kind, s)).alias("votes"), features(kind, s).alias("features")))

    told = F.concat(*map(tell, CANDIDATES))
    rows = found.select(F.explode(told).alias("c")).select("c.kind", "c.votes", F.explode(
        F.concat("c.features", F.array(F.lit(FEATURES)))).alias("feature"))
    # At most 3 ** labelers combinations of votes times the number of features, however many texts there are.
    counted = written(rows.groupBy("kind", "votes", "feature").agg(F.count("*").alias("n")), "candidate-counts")
    counts: dict[str, dict[tuple[int, ...], int]] = {k: {} for k in CANDIDATES}
    for r in counted.where(F.col("feature") == FEATURES).collect():
        counts[r["kind"]][tuple(r["votes"])] = r["n"]
    believed = [(k, list(said), p) for k, of in counts.items() for said, p in trust(of).items()]
    chances = docs.sparkSession.createDataFrame(believed, "kind string, votes array<int>, chance double")
    yes, no = F.sum(F.col("n") * F.col("chance")), F.sum(F.col("n") * (1 - F.col("chance")))
    model = {k: [0.0] * (FEATURES + 1) for k in CANDIDATES}
    sums = {(r["kind"], r["feature"]): (r["yes"], r["no"]) for r in counted.join(chances, ["kind", "votes"]).groupBy(
        "kind", "feature").agg(yes.alias("yes"), no.alias("no")).collect()}
    for (kind, feature), (a, b) in sums.items():
        all_yes, all_no = sums[kind, FEATURES]
        model[kind][feature] = (math.log((all_yes + 1) / (all_no + 1)) if feature == FEATURES else
                                math.log((a + 1) / (all_yes + 2)) - math.log((b + 1) / (all_no + 2)))
    return model


def find(docs: DataFrame, model: dict[str, list[float]], text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``personal_data``: (kind, start, end) by kind and then start, in the whole text.

    Matches of the known patterns that pass their rules are always listed. A
    candidate is added if a labeler speaks for it, the classifier gives it a chance
    of ``LEAST_CHANCE`` or more, and it overlaps no known match. A null or empty text has
    none. An existing ``personal_data`` column is replaced.
    """
    kept = docs.drop("personal_data")
    rows = kept.select(F.struct(*kept.columns).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = locate(rows, KNOWN | CANDIDATES)

    def known(kind: str) -> Column:
        return marked(kind, F.filter(kind, lambda s: is_valid(kind, s["value"])))

    def added(kind: str) -> Column:
        weights = F.from_json(F.lit(json.dumps(model[kind])), "array<double>")
        least = math.log(LEAST_CHANCE / (1 - LEAST_CHANCE)) - model[kind][FEATURES]

        def personal(s: Column) -> Column:
            score = F.aggregate(features(kind, s), F.lit(0.0), lambda total, f: total + weights[f])
            apart = F.forall("known", lambda k: (k["end"] <= s["start"]) | (s["end"] <= k["start"]))
            return F.exists(F.array(*votes(kind, s)), lambda v: v == 1) & (score >= least) & apart

        return marked(kind, F.filter(kind, personal))

    found = found.withColumn("known", F.concat(*map(known, KNOWN)))
    found = found.select("row", F.concat("known", *map(added, CANDIDATES)).alias("personal_data"))
    return found.select("row.*", "personal_data")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and spans of the personal data in every document."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet")).select("doc_id", "text")
    found = find(docs, train(docs)).select("doc_id", "personal_data")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("personal_data", lambda s: s["kind"].isin(*KNOWN))
    return found.select("doc_id", *map(count, KNOWN), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))
