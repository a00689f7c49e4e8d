"""Connected components of a link table, in few rounds and without a limit on their number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.session import ensure_checkpoint_dir


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of every node with a link to another one; the component is its smallest node.

    Rounds of two steps move links towards the smallest node known: first every
    node ties its larger neighbours to its smallest one, then every node ties
    itself and its smaller neighbours to the smallest. Whole groups merge at
    once, so a chain of n nodes settles in about log n rounds. A node's
    neighbours are only aggregated and joined, never collected into one value.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    pairs = pairs.where("a is not null and b is not null and a <> b").distinct().checkpoint()
    state = None
    while True:
        near = _both_ways(pairs)
        least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = small.unionByName(least.withColumnRenamed("least", "b")).where("a <> b").distinct().checkpoint()
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
