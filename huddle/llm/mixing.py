"""Mix sources to target weights in fixed-length blocks of words.

The words of a source, document after document in a hashed order, are packed
into blocks. Every output shard gets multinomially drawn numbers of blocks of
each source. The slots drawn for a source are numbered through, and a
pseudorandom permutation of its block numbers maps them to blocks; when all
blocks are used up, the next permutation begins. Slots and blocks meet in a join
on source and block number.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.placing import with_running_totals
from huddle.llm.text_hashes import is_space, mix as mix_bits, utf8
from huddle.session import join_path, small_batches

BLOCK_WORDS = 256
OUTPUT_SHARDS = 64
SHARE = 1.5
MOST_REPEATS = 2
WEIGHTS = (3, 1, 2)
SLOT_RUN = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of a text; none in a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: str = "source") -> Column:
    """The source as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def targets(sizes: Sequence[int], weights: Sequence[float], share: float = SHARE,
            most: float = MOST_REPEATS) -> np.ndarray:
    """Words wanted of each source: ``share`` of all words by weight.

    No source gives more than ``most`` times its size; what is above goes to
    the others by weight, until none is above.
    """
    sizes, weights = np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    limit, open_ = sizes * most, np.ones(len(sizes), dtype=bool)
    found = np.zeros(len(sizes))
    rest = share * sizes.sum()
    while open_.any():
        found[open_] = rest * weights[open_] / weights[open_].sum()
        above = open_ & (found > limit)
        if not above.any():
            break
        found[above] = limit[above]
        rest -= limit[above].sum()
        open_ &= ~above
    return found


def draw_counts(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) in each output shard (rows).

    Multinomial draws from what is left of each source, so that the columns
    add up to ``slots`` exactly.
    """
    random, left = np.random.Generator(np.random.PCG64(seed)), slots.astype(np.int64).copy()
    counts = np.zeros((shards, len(slots)), dtype=np.int64)
    for shard in range(shards):
        wanted = int(left.sum()) // (shards - shard)
        while wanted:
            draw = np.minimum(random.multinomial(wanted, left / left.sum()), left)
            counts[shard] += draw
            left -= draw
            wanted -= int(draw.sum())
    return counts


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Image of each ``index`` under a pseudorandom permutation of 0 .. size - 1 chosen by ``seed``.

    A four-round Feistel network over the next even number of bits, applied
    again while the result is not below ``size``.
    """
    half = (np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2 + 1e-9))).astype(np.uint64)
    low, seed = (np.uint64(1) << half) - np.uint64(1), seed.astype(np.uint64)
    value, todo = index.astype(np.uint64), np.ones(len(index), dtype=bool)
    while todo.any():
        h, m, s, v = half[todo], low[todo], seed[todo], value[todo]
        left, right = v >> h, v & m
        for turn in range(4):
            left, right = right, left ^ (mix_bits(right * np.uint64(4) + np.uint64(turn) + s) & m)
        value[todo] = (left << h) | right
        todo &= value >= size.astype(np.uint64)
    return value.astype(np.int64)


def cut_words(text: bytes, skip: int, words: int) -> list[bytes]:
    """The text in pieces of ``words`` words; the first is shorter by ``skip``."""
    inside = ~is_space(text)
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    cuts = [0, *starts[words - skip::words].tolist(), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])] if len(starts) else []


class Mix:
    """A planned mix: source sizes and targets, packed documents and drawn slots."""

    def __init__(self, docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                 block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = 17):
        """Measure the sources of ``docs`` (doc_id, text, source and any more columns).

        Sources in code-point order, null last, take ``weights`` in turn. One
        row per source comes to the driver.
        """
        self.spark, self.block_words, self.seed = docs.sparkSession, block_words, seed
        small_batches(self.spark)
        # The caller's other columns travel as one value, so that none of them clashes with the plan's.
        self.columns = docs.columns
        rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
        docs = docs.select("doc_id", "text", rest.alias("_rest"), word_count().alias("_size"), source_key().alias("_source"))
        found = docs.groupBy("_source").agg(F.sum("_size").alias("size"), F.count("*").alias("rows")).collect()
        found.sort(key=lambda row: (row["_source"] == "", row["_source"]))
        self.sizes = np.array([row["size"] for row in found], dtype=np.int64)
        self.targets = targets(self.sizes, [weights[i % len(weights)] for i in range(len(found))], share)
        self.blocks = -(-self.sizes // block_words)
        mean = self.sizes / np.maximum(1, self.blocks)
        slots = np.minimum(np.round(self.targets / np.maximum(1, mean)), MOST_REPEATS * self.blocks)
        self.keys, self.counts = [row["_source"] for row in found], draw_counts(slots, shards, seed)
        self.packed = with_running_totals(
            docs.withColumn("_hash", F.xxhash64("text")), "_source", ["doc_id", "_hash"],
            {"_before": F.col("_size"), "_nth": F.lit(1).cast("long")}, sum(row["rows"] for row in found)).drop("_hash")

    def sources(self) -> DataFrame:
        """One row per source: _source, source_size, target."""
        rows = [(k, int(s), float(t)) for k, s, t in zip(self.keys, self.sizes, self.targets)]
        return self.spark.createDataFrame(rows, "_source string, source_size long, target double")

    def slots(self) -> DataFrame:
        """One row per output block: shard, order in the shard, _source, _block.

        They grow with the corpus, but Spark judges them by the few runs they are unfolded from and would
        broadcast them; the hint has them joined by a shuffle instead.
        """
        first = np.cumsum(self.counts, axis=0) - self.counts
        rows = [(shard, self.keys[k], k, int(self.blocks[k]), int(first[shard, k]), int(n))
                for (shard, k), n in np.ndenumerate(self.counts) if n]
        runs = self.spark.createDataFrame(
            rows, "shard int, _source string, source_no int, blocks long, first long, n long")
        runs = runs.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(SLOT_RUN))))
        runs = runs.repartition("shard", "_source", "start")
        slot = runs.withColumn("slot", F.explode(F.sequence(
            F.col("first") + F.col("start"), F.col("first") + F.least("n", F.col("start") + SLOT_RUN) - 1)))
        seed = self.seed

        @F.pandas_udf("long")
        def block(number, blocks, source_no):
            number, blocks = number.to_numpy(), blocks.to_numpy()
            key = source_no.to_numpy() * 1_000_003 + number // blocks * 7_919 + seed
            return pd.Series(permuted(number % blocks, blocks, mix_bits(key.astype(np.uint64))))

        return slot.select("shard", F.xxhash64("_source", "slot", F.lit(seed)).alias("order"), "_source",
                           block("slot", "blocks", "source_no").alias("_block")).hint("merge")

    def pieces(self) -> DataFrame:
        """The parts of documents that lie in each block: _source, _nth, _block, n_words."""
        size, before, words = F.col("_size"), F.col("_before"), F.lit(self.block_words).cast("long")
        spans = self.packed.where("_size > 0").select("_source", "_nth", "_size", "_before", F.explode(
            F.sequence(F.floor(before / words), F.floor((before + size - 1) / words))).alias("_block"))
        end = F.least(before + size, (F.col("_block") + 1) * words)
        return spans.select("_source", "_nth", "_block",
                            (end - F.greatest(before, F.col("_block") * words)).alias("n_words"))

    def texts(self) -> DataFrame:
        """The mixed text: (shard, order, row), one row per piece of a taken block.

        ``order`` is the place of the block among those drawn for its output shard.
        ``row`` has the columns of the documents: ``text`` is the piece, and
        ``n_chars``, where there is such a column, its length.
        """
        words = self.block_words

        @F.arrow_udf("array<string>")
        def cut(text: pa.Array, before: pa.Array) -> pa.Array:
            rows = zip(utf8(text), before.to_pylist())
            return pa.array([[p.decode() for p in cut_words(t, b % words, words)] for t, b in rows],
                            pa.list_(pa.string()))

        cuts = self.packed.where("_size > 0").withColumn("_cuts", cut("text", "_before")).drop("text")
        parts = cuts.select("_rest", "_source", "_before", F.posexplode("_cuts").alias("_place", "text"))
        parts = parts.withColumn("_block", F.floor(F.col("_before") / words) + F.col("_place"))

        def column(name: str) -> Column:
            if name == "text":
                return F.col("text")
            own = F.col("_rest").getField(name)
            kind = self.packed.schema["_rest"].dataType
            return (F.char_length("text").cast(kind[name].dataType) if name == "n_chars" else own).alias(name)

        row = F.struct(*map(column, self.columns)).alias("row")
        return parts.join(self.slots(), ["_source", "_block"]).select("shard", "order", row)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    plan = Mix(spark.read.parquet(join_path(folder, "documents.parquet")).select("doc_id", "text", "source"))
    taken = (plan.pieces().join(plan.slots(), ["_source", "_block"])
             .groupBy("_source", "_nth").agg(F.sum("n_words").alias("taken")))
    return (plan.packed.select("doc_id", F.col("_size").alias("size"), "_source", "_nth")
            .join(taken, ["_source", "_nth"], "left").join(F.broadcast(plan.sources()), "_source")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
