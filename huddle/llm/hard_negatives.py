"""Mine hard negatives: for an anchor and a positive, rows of other labels that score somewhat below the positive.

Scores are integer inner products, searched exactly. Rows are dealt into buckets
of similar vector length, cut into slices of bounded size, and every block of
anchors meets every slice in a task of its own. There the rows' values in each
coordinate are kept as sorted lists. A score that an anchor needs, together with
the longest vector of the slice, bounds the angle between the two vectors, and
so the values that a row may have in the anchor's largest coordinates, its focus.
The shortest of these ranges gives the candidates, the other ranges thin them
out, and the exact products decide. Where the ranges leave most of a slice, as for
evenly spread vectors, the whole slice is multiplied at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.session import join_path, written

SLICE_ROWS = 8192
BLOCK_ANCHORS = 8192
BUCKET_STEP = 1.1  # vectors of one bucket differ in length by less than this factor
FOCUS = 3
DENSE_SHARE = 0.25  # of a slice: with more candidates, one product with the whole slice is cheaper
CHUNK = 256  # anchors multiplied at once


def matrix(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(scale * x)."""
    lists = vectors.combine_chunks()
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).reshape(len(lists), -1) if len(lists) else np.zeros((0, 0))


class Slice:
    """Rows of a bucket by ascending id, with a sorted list for every coordinate asked for."""

    def __init__(self, rows: pa.Table, scale: float):
        rows = rows.sort_by("id")
        self.ids, self.labels = (rows[c].to_numpy() for c in ("id", "label"))
        self.vectors = matrix(rows["vector"], scale)
        lengths = np.linalg.norm(self.vectors, axis=1)
        self.longest = lengths.max(initial=0.0)
        self.units = self.vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self._sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self._sorted:
            order = np.argsort(self.units[:, coordinate])
            self._sorted[coordinate] = order, self.units[order, coordinate]
        return self._sorted[coordinate]

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray | None:
        """Rows that may reach the score ``least`` with the anchor; None stands for a good part of them."""
        length = np.linalg.norm(anchor)
        if least <= 0:
            return None
        if length * self.longest < least * (1 - 1e-9):
            return np.zeros(0, dtype=np.int64)
        angle = np.arccos(min(1.0, least / (length * self.longest)))
        unit = anchor / length
        ranges = []
        for c in np.argsort(-np.abs(unit))[:FOCUS]:
            at = np.arccos(np.clip(unit[c], -1, 1))
            low, high = np.cos(min(np.pi, at + angle)) - 1e-9, np.cos(max(0.0, at - angle)) + 1e-9
            order, values = self.sorted_list(int(c))
            first, last = np.searchsorted(values, low), np.searchsorted(values, high, side="right")
            ranges.append((last - first, int(c), low, high, order[first:last]))
        ranges.sort(key=lambda r: r[0])
        found = ranges[0][-1]
        if len(found) > DENSE_SHARE * len(self.ids):
            return None
        for _, c, low, high, _ in ranges[1:]:
            values = self.units[found, c]
            found = found[(values >= low) & (values <= high)]
        return np.sort(found)

    def scores(self, anchors: np.ndarray, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each anchor: its number, rows by ascending id, and their scores; rows below ``least`` may be missing."""
        if not len(self.ids):
            return
        everything, whole = np.arange(len(self.ids)), []
        for i, anchor in enumerate(anchors):
            few = self.candidates(anchor, least[i])
            if few is None:
                whole.append(i)
            elif len(few):
                yield i, few, self.vectors[few] @ anchor
        for start in range(0, len(whole), CHUNK):
            chunk = whole[start:start + CHUNK]
            for i, row in zip(chunk, anchors[chunk] @ self.vectors.T):
                yield i, everything, row


def first_rows(scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, the earlier of equal ones first."""
    if len(scores) > n:
        bar = np.partition(scores, len(scores) - n)[len(scores) - n]
        above, equal = np.flatnonzero(scores > bar), np.flatnonzero(scores == bar)
        keep = np.concatenate([above, equal[:n - len(above)]])
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((keep, -scores[keep]))]


def usable_rows(rows: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """(id, label, vector) of every row that has all three and only finite components; vectors of one width."""
    wide = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        wide.alias("vector"))
    found = found.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    return found.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")


def hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", n_positives: int = 5, n_negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    ``anchors`` is a condition on ``id``. A score is the inner product of two
    vectors whose components x are first turned into floor(scale * x); higher ones
    come first, and of equal ones the smaller id. An anchor's positives are its
    first other rows of the same label, and a positive's negatives the first rows of
    other labels that score from ``low`` to ``high`` percent of the positive.

    Rows without id or label, or whose vector is null or has a null or non-finite
    component, take no part. Of rows that share an id, the one with the smallest
    label and vector counts. Shorter vectors count as filled up with zeros. Anchors
    without a positive, and positives without a negative, give no row. Products are
    exact up to 2**53. Other columns are not read.
    """
    found = written(usable_rows(rows, id_col, label_col, vector_col), "vectors")
    # Length bucket, the longest first; the counts are one row per bucket.
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    bucket = F.coalesce(-F.floor(F.log(length) / F.log(F.lit(BUCKET_STEP))), F.lit(2**40))
    counts = (found.groupBy(bucket.alias("bucket"))
              .agg(F.count("*").alias("n"), F.count(F.when(anchors, 1)).alias("anchors"),
                   F.max(F.size("vector")).alias("width"), F.min(F.size("vector")).alias("least")).orderBy("bucket").collect())
    pieces, n_slices = [], 0
    for r in counts:
        pieces.append((r["bucket"], n_slices, -(-r["n"] // SLICE_ROWS)))
        n_slices += pieces[-1][2]
    n_blocks = max(1, -(-sum(r["anchors"] for r in counts) // BLOCK_ANCHORS))
    width = max((r["width"] for r in counts), default=0)
    if any(r["least"] < width for r in counts):
        zeros = F.array_repeat(F.lit(0.0), width)
        found = found.withColumn("vector", F.slice(F.concat("vector", zeros), 1, width))

    dealt = found.sparkSession.createDataFrame(pieces, "bucket long, start int, parts int")
    sliced = found.withColumn("bucket", bucket).join(dealt, "bucket").select(
        "id", "label", "vector", (F.col("start") + F.pmod(F.xxhash64("id"), "parts")).cast("int").alias("slice"))
    asking = found.where(anchors).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))

    def meet(asking: DataFrame, first: int, last: int, search, schema: str) -> DataFrame:
        """``search`` on every block of anchors with each of the slices ``first`` to ``last``."""
        every_block = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
        rows = sliced.where(F.col("slice").between(first, last)).select("*", every_block).groupBy("slice", "block")
        asked = asking.withColumn("slice", F.explode(F.sequence(F.lit(first), F.lit(last))))
        # Both sides come from one table; new names for the columns keep them apart.
        return rows.cogroup(asked.toDF(*asked.columns).groupBy("slice", "block")).applyInArrow(search, schema)

    def same_label(rows: pa.Table, asked: pa.Table) -> pa.Table:
        there, out = Slice(rows, scale), []
        ids, labels, least = (asked[c].to_numpy() for c in ("id", "label", "least"))
        for i, at, scores in there.scores(matrix(asked["vector"], scale), least):
            fits = (there.labels[at] == labels[i]) & (there.ids[at] != ids[i]) & (scores >= least[i])
            at, scores = at[fits], scores[fits]
            best = first_rows(scores, n_positives)
            out += zip([ids[i]] * len(best), there.ids[at[best]], scores[best].astype(np.int64))
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else ([], [], []))],
                        ["id", "positive_id", "positive_score"])

    def other_labels(rows: pa.Table, asked: pa.Table) -> pa.Table:
        there, out = Slice(rows, scale), []
        ids, labels = asked["id"].to_numpy(), asked["label"].to_numpy()
        positives = asked["positives"].to_pylist()
        least = np.array([low * min(p["positive_score"] for p in of) / 100 for of in positives])
        for i, at, scores in there.scores(matrix(asked["vector"], scale), least):
            fits = (there.labels[at] != labels[i]) & (scores >= least[i])
            at, scores = at[fits], scores[fits]
            for p in positives[i]:
                score = p["positive_score"]
                inside = np.flatnonzero((low * score <= 100 * scores) & (100 * scores <= high * score))
                best = inside[first_rows(scores[inside], n_negatives)]
                out += ((ids[i], p["positive_id"], score, there.ids[a], int(s)) for a, s in zip(at[best], scores[best]))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 5)], names)

    def leading(pairs: DataFrame, key: list[str], score: str, other: str, n: int) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.col(score).desc(), other)
        return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    kind = "id long, positive_id long, positive_score long"
    lowest = F.lit(float("-inf"))
    # The longest vectors first: an anchor's last positive there is the least that any other slice has to offer.
    first = written(meet(asking.withColumn("least", lowest), 0, 0, same_label, kind), "first-positives")
    bar = first.groupBy("id").agg(F.when(F.count("*") >= n_positives, F.min("positive_score").cast("double")).alias("bar"))
    bounded = asking.join(bar, "id", "left").withColumn("least", F.coalesce("bar", lowest)).drop("bar")
    pairs = first if n_slices <= 1 else first.unionByName(meet(bounded, 1, n_slices - 1, same_label, kind))
    positives = leading(pairs, ["id"], "positive_score", "positive_id", n_positives).groupBy("id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = written(asking.join(positives, "id"), "anchors-with-positives")
    negatives = meet(asking, 0, max(0, n_slices - 1), other_labels, "anchor_id long, positive_id long, "
                     "positive_score long, negative_id long, negative_score long")
    return leading(negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def read_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings of a data folder."""
    return spark.read.parquet(join_path(folder, "embeddings.parquet"))
