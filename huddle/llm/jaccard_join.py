"""Exact near-duplicate groups of documents by the Jaccard distance of their word shingles.

Jaccard distance is a metric, so a document at a known distance from a pivot
bounds its distance to everything else near that pivot. Most documents share no
shingle and are at distance 1 from each other and from any pivot, where these
bounds say nothing; so the space is first divided by the shingles a pair must
share. Each document is entered under its rarest shingles, as many as
guarantee that two similar documents meet under one of them. Documents with equal
sets meet everywhere, so one of them stands for all. Then:

1. A shingle counts only between documents whose set sizes allow a link, and only
   for documents that have enough such shingles. This drops chance meetings, whose
   number would grow with the square of the corpus.
2. Every document is compared with the pivot it meets most often. Those within
   reach belong to one group, and need no comparison among themselves.
3. Where groups still meet, each document is compared with the one there that meets
   most others, a new pivot. Among edited copies this is the least edited one.
4. Documents of different groups are paired where the place of the shingle in both
   sets leaves room for a link. The triangle inequality over the pivots and the number
   of shared shingles rule out most of these pairs; the others are compared.

Every link is decided by the exact sets of the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.functions.components import connected_components
from huddle.llm.text_hashes import give_back_memory, mix, ngram_hashes, shingle_set, utf8, word_hashes
from huddle.session import join_path, small_batches, work_dir

MIN_SIMILARITY = 75  # percent
REACH = (100 - MIN_SIMILARITY) / 100
COUNTERS = 1 << 21
MAX_BROADCAST_IDS = 1_000_000
COUNTER_PARTS = 64


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written once to the session's shared work folder."""
    path = work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def shingle_counters(docs: DataFrame) -> Broadcast:
    """How often the shingles of all texts fall into each of ``COUNTERS`` hash buckets.

    The counts only order shingles by rarity; any order gives the same result.
    """
    width = COUNTERS // COUNTER_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            for text in utf8(batch.column(0)):
                words = word_hashes(text, fold_case=True)
                bucket = ngram_hashes(words, 5) & np.uint64(COUNTERS - 1)
                np.add.at(total, bucket.astype(np.int64), np.uint32(1))
        give_back_memory()
        yield pa.record_batch([pa.array(range(COUNTER_PARTS), pa.int32()),
                               pa.array([part.tobytes() for part in total.reshape(-1, width)])], ["part", "counts"])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(width, dtype=np.int64)
        for counts in part["counts"]:
            total += np.frombuffer(counts, dtype=np.uint32)
        return pd.DataFrame({"part": part["part"].iloc[:1],
                             "counts": [np.minimum(total, 0xFFFFFFFF).astype(np.uint32).tobytes()]})

    kind = "part int, counts binary"
    parts = docs.select("text").where("text is not null").mapInArrow(count, kind).groupBy("part").applyInPandas(add, kind)
    found = {row["part"]: np.frombuffer(row["counts"], dtype=np.uint32) for row in parts.collect()}
    empty = np.zeros(width, dtype=np.uint32)
    counts = np.concatenate([found.get(part, empty) for part in range(COUNTER_PARTS)])
    return docs.sparkSession.sparkContext.broadcast(counts)


def rare_shingles(found: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """The rarest of a sorted shingle set, enough that similar sets have one in common."""
    n = len(found)
    order = np.argsort((counters[found & np.uint64(COUNTERS - 1)].astype(np.uint64) << np.uint64(32))
                       | (found >> np.uint64(32)), kind="stable")
    return found[order[:n - -(-MIN_SIMILARITY * n // 100) + 1]]


def meetings(docs: DataFrame) -> DataFrame:
    """(shingle, position, doc_id, n_shingles, same, pivot, first, partners): where documents meet.

    ``pivot`` is the smallest doc_id there.
    ``position`` counts the document's rarer shingles, and ``same`` is a digest of its
    set. Of documents with equal sets only the smallest doc_id is listed. ``first`` tells
    whether the shingle can be the rarest one that the document shares with a similar one.
    ``partners`` adds up the documents that it meets under all its shingles.
    Each document also has one row without a shingle, which carries its set size and digest.
    """
    counters = shingle_counters(docs)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            keys, sizes, digests, found = [], [], [], []
            for text in utf8(batch.column(1)):
                shingles = shingle_set(text)
                keys.append(rare_shingles(shingles, counters.value) if len(shingles) else shingles)
                sizes.append(len(shingles))
                digests.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
                found.append(len(keys[-1]))
            rows = np.repeat(np.arange(len(found)), found)
            of_doc = pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64())],
                                     ["doc_id", "n_shingles", "same"])
            names = ["shingle", "position", "doc_id", "n_shingles", "same"]
            none = [pa.nulls(len(found), pa.int64()), pa.nulls(len(found), pa.int32())]
            yield pa.record_batch([*none, *of_doc.columns], names)
            if len(rows):
                met = of_doc.take(pa.array(rows))
                position = np.concatenate([np.arange(n, dtype=np.int32) for n in found])
                yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(position),
                                       *met.columns], names)
        give_back_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    entered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        enter, f"shingle long, position int, doc_id {kind}, n_shingles long, same long")
    # Rows without a shingle are spread by document, not gathered under null.
    entered = entered.withColumn("place", F.coalesce("shingle", F.xxhash64("doc_id"))).repartition("place")
    alone = F.when(F.col("shingle").isNull(), F.col("doc_id")).alias("alone")
    entered = entered.groupBy("place", "shingle", "n_shingles", "same", alone).agg(
        F.min("doc_id").alias("doc_id"), F.min("position").alias("position"))
    there = Window.partitionBy("place", F.col("shingle").isNull())
    size, room = F.col("n_shingles"), largest_partner(F.col("n_shingles"), F.col("position"))
    met = entered.withColumns({
        "pivot": F.min("doc_id").over(there), "last": F.max("doc_id").over(there), "n": F.count("*").over(there),
        "least": F.min(size).over(there), "most": F.max(size).over(there), "room": F.max(room).over(there)})
    # Of two documents that meet, each one's partner is known.
    partner = F.when(F.col("n") == 2, F.col("least") + F.col("most") - size)
    met = met.withColumns({"least": F.greatest(F.coalesce(partner, "least"), MIN_SIMILARITY * size / 100),
                           "most": F.least(F.coalesce(partner, "most"), 100 * size / MIN_SIMILARITY)})
    met = met.where("shingle is null or (pivot <> last and least <= most + 1e-6)")
    met = met.withColumn("first", (F.col("least") <= room + 1e-6) & (size <= F.col("room") + 1e-6))
    # The number that must be shared is least for the smallest or the largest partner.
    needed = F.least(*(3 * (size + F.col(n)) / 7 - 0.75 * F.greatest(size, n) for n in ("least", "most")))
    of_doc = Window.partitionBy("doc_id")
    partners = F.sum(F.when(F.col("shingle").isNotNull(), F.col("n"))).over(of_doc)
    met = met.withColumns({"needed": needed, "shared": F.count("shingle").over(of_doc), "partners": partners})
    met = met.where("shingle is null or shared >= needed - 1e-6")
    return met.select("shingle", "position", "doc_id", "n_shingles", "same", "pivot", "first", "partners")


def largest_partner(size: Column, position: Column) -> Column:
    """The largest set size of a similar document whose rarest common shingle stands at ``position``.

    Similar sets share 3/7 of their summed size, and all of that lies at the position or behind it.
    """
    return 7 * (size - position) / 3 - size


def _texts_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Texts of the documents in ``pairs``; their ids are broadcast unless there are very many."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return _stored(docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "compared-texts")


def distances(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the exact distance of their sets."""
    pairs = _stored(pairs.select("a", "b"), "compared-pairs")
    texts = _texts_of(pairs, docs)

    @F.arrow_udf("double")
    def distance(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for one, other in zip(utf8(left), utf8(right)):
            a, b = shingle_set(one), shingle_set(other)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            union = len(a) + len(b) - shared
            near = 100 * shared >= MIN_SIMILARITY * union
            out.append(min(REACH, 1 - shared / union) if near else max(1 - shared / union, REACH + 1e-12))
        give_back_memory()
        return pa.array(out, pa.float64())

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b")
    return both.select("a", "b", distance("text_a", "text_b").alias("distance"))


def least_shared(one: Column, other: Column) -> Column:
    """How many of their rarest shingles two similar documents of these set sizes must share.

    Similar sets share 3/7 of their summed size. What lies behind the rarest
    shingles of the document whose rarest end first adds less than 3/4 of its size.
    """
    return 3 * (one + other) / 7 - F.ceil(0.75 * F.greatest(one, other)) + 1


def sharing_enough(pairs: DataFrame, met: DataFrame) -> DataFrame:
    """The pairs (a, b) that share as many of their rarest shingles as similar documents must."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    rare = _stored(met.join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.collect_set("shingle").alias("rare"), F.first("n_shingles").alias("n")), "rare-shingles")
    both = pairs.join(rare.toDF("a", "rare_a", "n_a"), "a").join(rare.toDF("b", "rare_b", "n_b"), "b")
    shared = F.size(F.array_intersect("rare_a", "rare_b"))
    return both.where(shared >= least_shared(F.col("n_a"), F.col("n_b")) - 1e-6).select("a", "b")


def within_triangles(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs (a, b) that the distances in ``known`` (a, b, distance) to common pivots leave possible."""
    to_pivot = known.unionByName(known.select(F.col("b").alias("a"), "b", F.lit(0.0).alias("distance")).distinct())
    one, other = to_pivot.toDF("a", "pivot", "from_a"), to_pivot.toDF("b", "pivot", "from_b")
    apart = pairs.join(one, "a").join(other, ["b", "pivot"]).where(F.abs(F.col("from_a") - F.col("from_b")) > REACH + 1e-9)
    return pairs.join(apart.select("a", "b").distinct(), ["a", "b"], "left_anti")


def regrouped(rows: DataFrame, groups: DataFrame, node: str, name: str) -> DataFrame:
    """``rows`` with the group of the column ``node`` as ``name``: the node itself where it has no links."""
    of = groups.select(F.col("node").alias("_node"), F.col("component").alias("_of"))
    joined = rows.join(of, F.col(node) == F.col("_node"), "left")
    return joined.withColumn(name, F.coalesce("_of", node)).drop("_node", "_of")


def unsettled(met: DataFrame, groups: DataFrame, node: str) -> DataFrame:
    """The meetings under shingles where documents of several groups meet, with each one's ``group``."""
    there = Window.partitionBy("shingle")
    placed = regrouped(met, groups, node, "group").withColumns({
        "low": F.min("group").over(there), "high": F.max("group").over(there)})
    return _stored(placed.where("low <> high").drop("low", "high"), "unsettled-meetings")


def new_pivots(placed: DataFrame) -> DataFrame:
    """Pairs (a, b): a document, and the member of another group that it shares most shingles with.

    Under each shingle only the document with most ``partners`` is offered, and the documents of
    other groups look at it. So the pairs grow with the documents and not with the groups that meet.

    Edits bring shingles that few others have. So among many edited copies of one text, the
    document with most partners is the least edited, and nearly all the others are within its
    reach, while two copies chosen at random are often too far apart.
    """
    offers = placed.groupBy("shingle").agg(F.max(F.struct(
        "partners", F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("group").alias("of"))).alias("offer"))
    seen = placed.join(offers, "shingle").where(F.col("group") != F.col("offer.of")).select(
        F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), "offer.b", "offer.n_b")
    shared = seen.groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
    # Pairs that share more under shingles with other offers are left to the later steps.
    likely = F.col("shared") >= least_shared(F.col("n_a"), F.col("n_b")) - 1e-6
    return shared.where(likely).groupBy("a").agg(F.max(F.struct("shared", "b")).alias("best")).select("a", "best.b")


def pairs_across(placed: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of documents of different groups that can be similar.

    ``placed`` has the meetings under shingles that can be the ``first`` in common. Similar documents meet under the rarest shingle they share, which must leave room for the others in both
    sets. Only documents outside the largest group under a shingle look for partners there.
    """
    placed = placed.withColumn("room", largest_partner(F.col("n_shingles"), F.col("position")))
    placed = placed.select("shingle", "doc_id", "group", "n_shingles", "room")
    largest = placed.groupBy("shingle", "group").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "group")).alias("most"))
    one = placed.join(largest, "shingle").where(F.col("group") != F.col("most.group")).drop("most")
    one, other = one.toDF("shingle", "a", "group_a", "n_a", "room_a"), placed.toDF("shingle", "b", "group_b", "n_b", "room_b")
    fits = ((F.col("group_a") != F.col("group_b")) & (F.col("n_b") <= F.col("room_a") + 1e-6) & (F.col("n_a") <= F.col("room_b") + 1e-6)
            & (100 * F.least("n_a", "n_b") >= MIN_SIMILARITY * F.greatest("n_a", "n_b")))
    return one.join(other, "shingle").where(fits).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents are linked when their sets of distinct five-word shingles have
    a Jaccard similarity of 0.75 or more; ``component_id`` is the smallest doc_id
    reachable by links. A text with fewer words has its whole sequence as one
    shingle; null, empty and blank texts have none and stay alone. Rows that
    repeat a doc_id count as one document. Other columns are not read.
    """
    small_batches(docs.sparkSession)
    met = _stored(meetings(docs.where("doc_id is not null")), "shingle-meetings")
    documents = met.where("shingle is null").groupBy("doc_id").agg(F.max(F.struct("n_shingles", "same")).alias("set"))
    documents = documents.select("doc_id", "set.*")
    met = met.where("shingle is not null").drop("same")
    docs = docs.select("doc_id", "text")

    # One pivot for each document that shares a good part of its rarest shingles with one.
    first = met.where("doc_id <> pivot").groupBy("doc_id", "pivot").agg(
        F.count("*").alias("shared"), F.first("n_shingles").alias("n"))
    first = first.where(40 * F.col("shared") >= F.col("n")).groupBy(F.col("doc_id").alias("a")).agg(
        F.max(F.struct("shared", "pivot")).alias("best")).select("a", F.col("best.pivot").alias("b"))
    near = _stored(distances(first, docs), "pivot-distances")

    # A new pivot for each document that still meets another group.
    groups = connected_components(near.where(F.col("distance") <= REACH), "a", "b")
    placed = unsettled(met.drop("pivot"), groups, "doc_id")
    pairs = new_pivots(placed).join(near.select("a", "b"), ["a", "b"], "left_anti")
    near = near.unionByName(_stored(distances(pairs, docs), "pivot-distances"))
    groups = connected_components(near.where(F.col("distance") <= REACH), "a", "b")
    placed = unsettled(placed.where("first"), groups, "group")

    # What is left between groups.
    pairs = _stored(within_triangles(pairs_across(placed), near), "pairs-across")
    last = distances(sharing_enough(pairs, met), docs)
    groups = connected_components(near.unionByName(last).where(F.col("distance") <= REACH), "a", "b")

    # Documents with equal sets follow the one that stood for them.
    standing = documents.where("n_shingles > 0").groupBy("n_shingles", "same").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    documents = documents.join(standing, ["n_shingles", "same"], "left").withColumn("first", F.coalesce("first", "doc_id"))
    return regrouped(documents, groups, "first", "component_id").select("doc_id", "n_shingles", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Set size and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(join_path(folder, "documents.parquet")).select("doc_id", "text"))
