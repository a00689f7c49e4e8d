"""Deal documents into shards of nearly equal size, equal texts together.

Rows are range-partitioned by a hash of their text. A size-weighted sample of
these keys gives the range boundaries, exact sizes of the ranges follow, and the
ranges are dealt to the shards, largest first, each to the emptiest. Keys that
the sample meets more than once get a range of their own. A range larger than a
whole shard is subdivided by document.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.placing import with_running_totals
from huddle.session import join_path

SHARDS = 24
SAMPLES_PER_SHARD = 200
ROW_BYTES = 8


def row_size(text: str = "text") -> Column:
    """Bytes a row takes: its UTF-8 text and eight more."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def boundaries(keys: dict[int, int]) -> np.ndarray:
    """Range starts from sampled keys and how often each was drawn."""
    starts = set(keys) | {key + 1 for key, times in keys.items() if times > 1 and key < (1 << 63) - 1}
    return np.array(sorted(starts), dtype=np.int64)


def deal(sizes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First piece and number of pieces of each range, and the shard of each piece.

    A range has one piece unless it is larger than an even share of all bytes;
    then its pieces hold about an eighth of that share.
    """
    share = max(1.0, float(sizes.sum()) / shards)
    pieces = np.where(sizes > share, np.ceil(sizes / (share / 8)), 1).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(pieces)[:-1]]).astype(np.int64)
    size = np.repeat(sizes / pieces, pieces)
    shard_of = np.zeros(len(size), dtype=np.int32)
    loads = [(0.0, shard) for shard in range(shards)]
    for piece in np.argsort(-size, kind="stable"):
        load, shard = heapq.heappop(loads)
        shard_of[piece] = shard
        heapq.heappush(loads, (load + float(size[piece]), shard))
    return first, pieces, shard_of


def assign_shards(docs: DataFrame, shards: int = SHARDS, samples_per_shard: int = SAMPLES_PER_SHARD) -> DataFrame:
    """All columns of ``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Null texts count as equal to each other. Columns named ``shard`` or
    ``slot`` are replaced. The driver holds the sampled keys and a size for each
    range, both bounded by ``shards * samples_per_shard``.
    """
    docs = docs.drop("shard", "slot")
    # The caller's columns travel as one value, so that none of them clashes with the keys.
    keyed = docs.select(F.struct("*").alias("row"), "text", F.xxhash64("text").alias("_text_key"),
                        F.xxhash64("doc_id", "text", F.lit(3)).alias("_row_key"))
    measured = keyed.select("_text_key", "_row_key", row_size().alias("size"))
    n_rows, total = measured.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    draws = shards * samples_per_shard
    drawn = F.pmod("_row_key", F.lit(1 << 40)) / (1 << 40) < F.col("size") * (draws / max(1, total))
    sample = measured.where(drawn).groupBy("_text_key").count().collect()
    starts = boundaries({row["_text_key"]: row["count"] for row in sample})

    @F.pandas_udf("int")
    def range_of(key):
        return pd.Series(np.searchsorted(starts, key.to_numpy(), side="right"))

    sizes = np.zeros(len(starts) + 1)
    for row in measured.groupBy(range_of("_text_key").alias("range")).agg(F.sum("size").alias("size")).collect():
        sizes[row["range"]] = row["size"]
    first, pieces, shard_of = deal(sizes, shards)

    @F.pandas_udf("int")
    def shard(text_key, row_key):
        at = np.searchsorted(starts, text_key.to_numpy(), side="right")
        return pd.Series(shard_of[first[at] + row_key.to_numpy() % pieces[at]])

    placed = keyed.drop("text").withColumn("shard", shard("_text_key", "_row_key"))
    return with_running_totals(placed, "shard", ["_text_key", "_row_key"], {"slot": F.lit(1).cast("long")},
                               n_rows).select("row.*", "shard", "slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet")).select("doc_id", "text")
    return assign_shards(docs).select(
        "doc_id", row_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
