"""Find benchmark items inside documents, word for word or slightly edited.

Documents are compared with an item in windows of the item's own length. Each
window gets a 64-bit SimHash of its words. The fingerprint is cut into more
blocks than bits may differ, so two fingerprints within that radius agree on a
whole block, and an equi-join on length and block finds every one of them. The
exact similarity of the five-word shingles, weighted by how often they occur,
decides.

Not every window needs a fingerprint. A window that is similar enough shares
most shingles with its item, and can be moved to start where a run of shared
ones starts. What is not shared breaks them into a few runs, so a document
shingle probed every ``stride`` words meets one of them (see
``benchmark_items``). Only windows at the start of a run, near such a probe, are
fingerprinted; for items that repeat a shingle, all windows near it that start
with a shared one, as moving these could lower their similarity.

Everything is done with DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.session import ensure_checkpoint_dir, join_path

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
RADIUS = 19
MAX_BROADCAST_SHINGLES = 500_000
BETWEEN_WORDS = r"[\s\p{Punct}]+"
_NO_HASHES = "array<bigint>"
_BLOCK_STARTS = [64 * block // (RADIUS + 1) for block in range(RADIUS + 2)]


def _bits(fingerprint: Column, block: int) -> Column:
    """The bits of one block of a fingerprint."""
    start, end = _BLOCK_STARTS[block:block + 2]
    return F.shiftrightunsigned(fingerprint, start).bitwiseAND(F.lit((1 << (end - start)) - 1))


def word_hashes(text: Column) -> Column:
    """A hash per word; case, white space and ASCII punctuation don't count."""
    return F.transform(F.split(F.lower(text), BETWEEN_WORDS), lambda word: F.xxhash64(word))


def shingles(words: Column, stride: int = 1) -> Column:
    """A hash per run of five words, starting at every ``stride``-th word; none if there are fewer words."""
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS, F.lit(stride))
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))))
    return F.when(F.size(words) >= SHINGLE_WORDS, hashes).otherwise(F.array().cast(_NO_HASHES))


def simhash(words: Column) -> Column:
    """Bit by bit, what most of the word hashes have.

    Two 32-bit counters share a long, so 32 sums count all 64 bits.
    """
    pair, zero = F.lit(0x0000000100000001), F.lit(0).cast("long")

    def of_bit(bit: int) -> Column:
        count = F.aggregate(words, zero, lambda total, word: total + F.shiftrightunsigned(word, bit).bitwiseAND(pair))
        high = F.shiftrightunsigned(count, 32) * 2 > F.size(words)
        low = count.bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.size(words)
        return F.shiftleft(high.cast("long"), 32 + bit).bitwiseOR(F.shiftleft(low.cast("long"), bit))

    # Never null, so that joins on it need no null check that would compute it once more.
    return F.coalesce(reduce(Column.bitwiseOR, [of_bit(bit) for bit in range(32)]), zero)


def numbered(hashes: Column) -> Column:
    """The hashes, later occurrences of a repeated one told apart, so that a set counts them all."""
    repeats = F.transform(hashes, lambda h, i: F.xxhash64(
        h, F.size(F.filter(F.slice(hashes, 1, i), lambda earlier: earlier == h))))
    plain = F.transform(hashes, lambda h: F.xxhash64(h, F.lit(0)))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), plain).otherwise(repeats)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items with their words, length, fingerprint, shingles and search bounds.

    With n shingles, a similarity of 3/4 leaves at most n/7 unshared on either
    side. A break in the shared ones costs four on one side or the other, so
    there are at most ``breaks`` of them, one run has ``run`` shingles or more,
    and the window starts at most ``reach`` words before a probe that hits.
    Null items and those under five words are left out: they identify nothing.
    """
    words = F.filter(F.split(F.lower(F.col("text")), BETWEEN_WORDS), lambda word: word != "")
    items = (benchmark.select("item_id", F.transform(words, lambda word: F.xxhash64(word)).alias("words"))
             .where(F.size("words") >= SHINGLE_WORDS).distinct())
    n = F.size("words") - (SHINGLE_WORDS - 1)
    unshared = F.floor(n / 7)
    items = items.withColumns({"length": F.size("words"), "n": n, "unshared": unshared,
                               "breaks": 2 * F.floor(unshared / 4)})
    return items.withColumns({
        "run": F.floor((F.col("n") - F.col("unshared")) / (F.col("breaks") + 1)),
        "fingerprint": simhash(F.col("words")), "shingles": shingles(F.col("words"))})


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs (doc_id, item_id, similarity, first_word) of documents and the items they contain.

    One row per pair, with the most similar of the windows compared. Null and empty texts contain
    nothing; repeated rows of either table give one result. The benchmark is
    broadcast, in several rounds over the documents if it has more than
    ``MAX_BROADCAST_SHINGLES`` shingles.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark_items(benchmark).checkpoint()
    total, stride = items.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.min("run"), F.lit(1))).first()
    rounds = -(-total // MAX_BROADCAST_SHINGLES) or 1
    words = docs.where("text is not null").select("doc_id", word_hashes(F.col("text")).alias("words"))
    found = [_leaks_of(words, items.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == k), int(stride))
             for k in range(rounds)]
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back"))).alias("best")
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"))


def _leaks_of(docs: DataFrame, items: DataFrame, stride: int) -> DataFrame:
    """Every similar window, for a part of the benchmark small enough to broadcast."""
    reach = F.least(F.col("n"), stride + F.col("breaks") * (stride + SHINGLE_WORDS)).cast("int")
    # A window may move back by one word only if every item that has its first shingle has the same one before it.
    repeats = F.size(F.array_distinct("shingles")) < F.size("shingles")
    starts = items.select("length", reach.alias("reach"), "shingles", repeats.alias("repeats"),
                          F.posexplode("shingles").alias("at", "shingle"))
    before = F.when(~F.col("repeats"), F.get("shingles", F.col("at") - 1))
    starts = starts.withColumn("before", before).groupBy("shingle", "length", "reach").agg(
        F.when((F.count("before") == F.count("*")) & (F.min("before") == F.max("before")), F.min("before")).alias("only_before"))
    index = items.select("item_id", "length", "fingerprint", F.posexplode(F.array(
        *(_bits(F.col("fingerprint"), block) for block in range(RADIUS + 1)))).alias("block", "bits"))

    probes = docs.select("doc_id", "words", F.posexplode(shingles(F.col("words"), stride)).alias("probe", "shingle"))
    last = F.col("probe") * stride
    # From one word before the first window that may start here to the end of the last one.
    first = F.greatest(F.lit(-1), last - F.col("reach"))
    near = probes.join(F.broadcast(starts.drop("only_before")), "shingle").select(
        "doc_id", "length", first.alias("first"), (last - first).alias("span"),
        F.slice("words", F.greatest(F.lit(0), first) + 1, last - first + F.col("length")).alias("words"))
    opening = shingles(F.slice("words", 1, F.col("span") + SHINGLE_WORDS))
    opening = F.when(F.col("first") < 0, F.concat(F.array(F.lit(0).cast("long")), opening)).otherwise(opening)
    near = near.withColumn("opening", opening)
    candidates = near.select("*", F.posexplode(F.slice("opening", 2, F.col("span"))).alias("skip", "shingle"))
    candidates = candidates.withColumn("before", F.get("opening", F.col("skip")))
    word = F.col("first") + F.col("skip") + 1
    windows = (candidates.join(F.broadcast(starts.drop("reach")), ["shingle", "length"])
               .where(~F.col("before").eqNullSafe(F.col("only_before")))
               .select("doc_id", "length", word.alias("first_word"), F.slice(
                   "words", word - F.greatest(F.lit(0), F.col("first")) + 1, F.col("length")).alias("words")))

    prints = windows.withColumn("print", simhash(F.col("words")))
    blocks = prints.select("*", F.posexplode(F.array(
        *(_bits(F.col("print"), block) for block in range(RADIUS + 1)))).alias("block", "bits"))
    differing = F.col("print").bitwiseXOR(F.col("fingerprint"))
    first_equal = F.coalesce(*(F.when(_bits(differing, block) == 0, block) for block in range(RADIUS + 1)))
    pairs = blocks.join(F.broadcast(index), ["length", "block", "bits"]).where(
        (F.bit_count(differing) <= RADIUS) & (first_equal == F.col("block")))
    pairs = pairs.select("doc_id", "item_id", "first_word", numbered(shingles(F.col("words"))).alias("here"))
    exact = pairs.join(F.broadcast(items.select("item_id", numbered(F.col("shingles")).alias("there"))), "item_id")
    shared = F.size(F.array_intersect("here", "there"))
    similarity = shared / (F.size("here") + F.size("there") - shared)
    return exact.select("doc_id", "item_id", "first_word", similarity.alias("similarity")).where(
        F.col("similarity") >= MIN_SIMILARITY)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    return find_leaks(spark.read.parquet(join_path(folder, "documents.parquet")).select("doc_id", "text"),
                      spark.read.parquet(join_path(folder, "benchmark.parquet")))
