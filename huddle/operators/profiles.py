"""Statistical profiles of player-seasons: clusters and nearest neighbours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = ["passing_yards", "rushing_yards", "receiving_yards", "return_yards", "touchdowns"]


def standardized_per_game(season_stats: DataFrame, min_games: int = 4) -> tuple[DataFrame, list[str]]:
    """Per-game measures of player-seasons with enough games, scaled to mean 0 and sd 1.

    The means and deviations are one global aggregate (ten numbers); a
    constant feature scales to 0.
    """
    rows = season_stats.where(F.col("games") >= min_games)
    per_game = rows.select("season", "player_id",
                           *[(F.col(c) / F.col("games")).alias(f"f_{c}") for c in PROFILE])
    feats = [f"f_{c}" for c in PROFILE]
    moments = per_game.agg(*[F.avg(c).alias(f"m_{c}") for c in feats],
                           *[F.stddev_pop(c).alias(f"s_{c}") for c in feats]).first()
    cols = []
    for c in feats:
        m, s = moments[f"m_{c}"], moments[f"s_{c}"]
        if m is None or not s:
            cols.append(F.lit(0.0).alias(c))
        else:
            cols.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return per_game.select("season", "player_id", *cols), feats


def _assign(feats: list[str], centers: list[list[float]]):
    """Nearest centre and its distance, as one expression over the feature columns."""
    dists = []
    for j, c in enumerate(centers):
        sq = None
        for f, v in zip(feats, c):
            term = (F.col(f) - F.lit(float(v))) * (F.col(f) - F.lit(float(v)))
            sq = term if sq is None else sq + term
        dists.append(F.struct(F.sqrt(sq).alias("d"), F.lit(j).alias("j")))
    return F.array_min(F.array(*dists))


def player_profile_clusters(season_stats: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Eight clusters of player-season profiles by k-means.

    Spark ML's k-means|| picks the starting centres; Lloyd rounds then run
    until no row changes its cluster, so every centre is the mean of its rows and every row
    sits at its nearest centre. Only the k centres travel to the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    data, feats = standardized_per_game(season_stats)
    data = data.checkpoint()
    if data.isEmpty():
        return data.select("season", "player_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    vec = VectorAssembler(inputCols=feats, outputCol="features").transform(data)
    model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=50).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centers) < k:
        centers.append(list(centers[-1]))
    before = None
    while True:
        nearest = _assign(feats, centers)["j"]
        moved = F.lit(True) if before is None else nearest != _assign(feats, before)["j"]
        means = (data.withColumns({"_j": nearest, "_moved": moved}).groupBy("_j")
                 .agg(F.count_if("_moved").alias("moved"), *[F.avg(f).alias(f) for f in feats]).collect())
        before, centers = centers, [list(c) for c in centers]
        for r in means:
            centers[r["_j"]] = [float(r[f]) for f in feats]
        # Means differ in their last digits from run to run, so rows decide, not centres.
        if not any(r["moved"] for r in means):
            break
    final = data.withColumn("_a", _assign(feats, centers))
    return final.select("season", "player_id", F.col("_a.j").cast("int").alias("cluster"),
                        F.col("_a.d").alias("distance"))


def _block_top(key, left: pd.DataFrame, right: pd.DataFrame, top: int):
    cols = ["season", "player_id", "other_player_id", "similarity"]
    if left.empty or right.empty:
        return pd.DataFrame(columns=cols)
    a = left[[f"u_{c}" for c in PROFILE]].to_numpy(dtype=float)
    b = right[[f"u_{c}" for c in PROFILE]].to_numpy(dtype=float)
    sims = a @ b.T
    ids_a = left["player_id"].to_numpy()
    ids_b = right["player_id"].to_numpy()
    sims[ids_a[:, None] == ids_b[None, :]] = -np.inf
    # Every candidate that reaches a player's ``top``-th best similarity, ties included.
    rounded = np.round(sims, 12)
    nth = min(top, len(ids_b))
    least = -np.partition(-rounded, nth - 1, axis=1)[:, nth - 1]
    rows, found = np.nonzero((rounded >= least[:, None]) & np.isfinite(sims))
    # Highest similarity first, ties to the smaller id.
    order = np.lexsort((ids_b[found], -rounded[rows, found], rows))
    rows, found = rows[order], found[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < top
    rows, found = rows[keep], found[keep]
    return pd.DataFrame({"season": left["season"].iloc[0], "player_id": ids_a[rows],
                         "other_player_id": ids_b[found], "similarity": sims[rows, found]}, columns=cols)


def similar_players(season_stats: DataFrame, top: int = 5, min_games: int = 4,
                    block_rows: int = 2048) -> DataFrame:
    """The most similar other players of the same season by cosine similarity.

    Exact all-pairs search without ever holding a season in one task: each
    season's players are hashed into blocks of about ``block_rows``; every
    (query block, candidate block) pair is one ``cogroup`` task that keeps
    only each query's best few; a final small ranking merges the blocks.
    """
    vec = season_stats.where(F.col("games") >= min_games).select(
        "season", "player_id", *[F.col(c).cast("double").alias(c) for c in PROFILE])
    norm = F.sqrt(sum(F.col(c) * F.col(c) for c in PROFILE))
    unit = (vec.withColumn("_norm", norm).where(F.col("_norm") > 0)
            .select("season", "player_id", *[(F.col(c) / F.col("_norm")).alias(f"u_{c}") for c in PROFILE])
            .checkpoint())
    sizes = unit.groupBy("season").agg(F.count(F.lit(1)).alias("_n"))
    nblocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_rows))).cast("int")
    blocked = (unit.join(sizes, "season")
               .withColumn("_nb", nblocks)
               .withColumn("_blk", F.pmod(F.xxhash64("player_id"), F.col("_nb")).cast("int")))
    fan = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    keep = ["season", "player_id", *[f"u_{c}" for c in PROFILE]]
    # Fresh aliases give each side its own attributes, as the two sides share a source.
    queries = blocked.select(*[F.col(c).alias(c) for c in keep], F.col("_blk").alias("_qb"), fan.alias("_cb"))
    cands = blocked.select(*[F.col(c).alias(c) for c in keep], F.col("_blk").alias("_cb"), fan.alias("_qb"))
    schema = "season INT, player_id BIGINT, other_player_id BIGINT, similarity DOUBLE"
    partial = (queries.groupBy("season", "_qb", "_cb")
               .cogroup(cands.groupBy("season", "_qb", "_cb"))
               .applyInPandas(lambda k, l, r: _block_top(k, l, r, top), schema))
    w = Window.partitionBy("season", "player_id").orderBy(
        F.round("similarity", 12).desc(), F.col("other_player_id"))
    return (partial.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("season", "player_id", "rank", "other_player_id", "similarity"))
