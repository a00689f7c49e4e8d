"""Logistic regression on hashed features, trained with follow-the-regularised-leader updates.

Spark deals the training rows into shards by a hash of their id, each shard is trained in its own task, and the shard models are averaged.
A feature vector is sparse: bucket numbers and the root
of each bucket's share of the text's n-grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.text_hashes import utf8

BUCKETS = 1 << 18
ROWS_PER_SHARD = 5_000
MAX_TRAINING_ROWS = 40_000


@dataclass(frozen=True)
class LinearModel:
    """Weights by hash bucket, and the bias."""

    weights: np.ndarray
    bias: float

    def share(self, spark: SparkSession) -> Broadcast:
        """Send weights and bias, whose size is fixed by ``BUCKETS``, to every executor."""
        return spark.sparkContext.broadcast((self.weights.astype(np.float32), self.bias))


def logit(shared: tuple[np.ndarray, float], groups: list[np.ndarray]) -> float:
    """Sparse dot product of the model and a text's n-gram buckets."""
    weights, bias = shared
    index, value = sparse_vector(groups)
    return bias + float(weights[index] @ value)


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def sparse_vector(groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets and, for each, the root of its share of the group's n-grams (unit length a group)."""
    indices, values = [np.zeros(0, np.int64)], [np.zeros(0)]
    for group in groups:
        if len(group):
            index, count = np.unique(group, return_counts=True)
            indices.append(index)
            values.append(np.sqrt(count / len(group)))
    return np.concatenate(indices), np.concatenate(values)


def ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 4, alpha: float = 5.0,
         beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4) -> LinearModel:
    """Per-coordinate FTRL-proximal updates over the rows, in the given order."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    one, bias_at = np.ones(1), np.array([BUCKETS])

    def weight(index):
        lead = z[index]
        return np.where(np.abs(lead) <= l1, 0.0,
                        -(lead - np.sign(lead) * l1) / ((beta + np.sqrt(n[index])) / alpha + l2))

    for _ in range(epochs):
        for index, value, label in rows:
            index, value = np.concatenate([index, bias_at]), np.concatenate([value, one])
            w = weight(index)
            gradient = (sigmoid(w @ value) - label) * value
            square = gradient * gradient
            before = n[index]
            # Two n-gram groups may share a bucket, so updates accumulate.
            np.add.at(z, index, gradient - (np.sqrt(before + square) - np.sqrt(before)) / alpha * w)
            np.add.at(n, index, square)
    w = weight(np.arange(BUCKETS + 1))
    return LinearModel(w[:-1], float(w[-1]))


def labelled_sample(labels: DataFrame, id_col: str, label_col: str,
                    max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """(id, label) of about ``max_rows`` labelled rows at most, chosen by a hash of the id."""
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
             .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct())
    share = min(1.0, max_rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1 << 30)) < int(share * (1 << 30)))


def vectors(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str,
            features: Callable[[bytes], list[np.ndarray]]) -> DataFrame:
    """Sparse vectors (id, label, index, value) of the sampled rows' whole texts.

    The sample is bounded by ``labelled_sample``, so it is broadcast and the
    texts are not shuffled.
    """
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
             .join(F.broadcast(sample), "id").select("id", "label", "text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sparse_vector(features(t)) for t in utf8(batch.column("text"))]
            yield pa.record_batch([
                batch.column("id"), batch.column("label"),
                pa.array([i.astype(np.int32) for i, _ in found], pa.list_(pa.int32())),
                pa.array([v for _, v in found], pa.list_(pa.float64()))], ["id", "label", "index", "value"])

    return texts.mapInArrow(build, f"id {docs.schema[id_col].dataType.simpleString()}, label int, "
                                   "index array<int>, value array<double>")


def train(rows: DataFrame, n_rows: int) -> LinearModel:
    """Average of the shard models; all zero without training rows.

    ``rows`` are the vectors of a labelled sample of ``n_rows``. A shard has about
    ``ROWS_PER_SHARD`` rows, as a model of very few rows says little.
    """

    def fit(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["place", "id", "label"], kind="stable")
        model = ftrl(list(zip(shard["index"], shard["value"], shard["label"])))
        packed = np.append(model.weights, model.bias).astype(np.float64).tobytes()
        return pd.DataFrame({"shard": [int(shard["shard"].iloc[0])], "rows": [len(shard)], "model": [packed]})

    place = F.xxhash64("id", F.lit(5))
    shards = max(1, -(-n_rows // ROWS_PER_SHARD))
    dealt = rows.withColumns({"place": place, "shard": F.pmod(place, F.lit(shards)).cast("int")})
    models = dealt.groupBy("shard").applyInPandas(fit, "shard int, rows long, model binary").collect()
    if not models:
        return LinearModel(np.zeros(BUCKETS), 0.0)
    models.sort(key=lambda m: m["shard"])
    mean = sum(m["rows"] * np.frombuffer(m["model"]) for m in models) / sum(m["rows"] for m in models)
    return LinearModel(mean[:-1], float(mean[-1]))
