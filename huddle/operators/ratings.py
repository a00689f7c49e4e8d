"""Team ratings per season: margin-based ratings, a link-analysis rank and game-by-game ratings.

Both are small linear-algebra problems per season. Game-by-game ratings are an
ordered pass over each season's games instead. For the former, Spark first reduces the
games to one row per (season, team, opponent) pair, a table bounded by the
square of the number of teams however many games there are, and each
season's pairs are then solved with numpy inside one ``applyInPandas`` task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.operators.games import team_games

SRS_SCHEMA = "season INT, team STRING, mov DOUBLE, srs DOUBLE, sos DOUBLE"
POWER_SCHEMA = "season INT, team STRING, score DOUBLE"


def _solve_srs(pdf: pd.DataFrame) -> pd.DataFrame:
    season = int(pdf["season"].iloc[0])
    teams = sorted(set(pdf["team"]) | set(pdf["opponent"]))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    games = np.zeros((n, n))
    margin = np.zeros(n)
    for t, o, g, m in pdf[["team", "opponent", "games", "margin"]].itertuples(index=False):
        games[idx[t], idx[o]] += g
        margin[idx[t]] += m
    played = games.sum(axis=1)
    mov = np.divide(margin, played, out=np.zeros(n), where=played > 0)
    a = np.eye(n) - np.divide(games, played[:, None], out=np.zeros((n, n)), where=played[:, None] > 0)
    # One sum-to-zero row per group of teams connected by games.
    comp = list(range(n))

    def find(i):
        while comp[i] != i:
            comp[i] = comp[comp[i]]
            i = comp[i]
        return i

    for i, j in zip(*np.nonzero(games)):
        ri, rj = find(i), find(j)
        if ri != rj:
            comp[ri] = rj
    roots = sorted({find(i) for i in range(n)})
    extra = np.array([[1.0 if find(i) == r else 0.0 for i in range(n)] for r in roots])
    system = np.vstack([a, extra])
    rhs = np.concatenate([mov, np.zeros(len(roots))])
    srs, *_ = np.linalg.lstsq(system, rhs, rcond=None)
    return pd.DataFrame({"season": season, "team": teams, "mov": mov, "srs": srs, "sos": srs - mov})


def simple_rating_system(played: DataFrame) -> DataFrame:
    """Margin-based ratings that account for opponent strength, per regular season.

    Ratings solve r_t = mov_t + mean of the opponents' r over t's games; the
    free constant of each connected group of teams is fixed so that its
    ratings sum to zero.
    """
    pairs = (team_games(played.where(F.col("game_type") == "REG"))
             .groupBy("season", "team", "opponent")
             .agg(F.count(F.lit(1)).cast("double").alias("games"),
                  F.sum(F.col("points_for") - F.col("points_against")).cast("double").alias("margin")))
    return pairs.groupBy("season").applyInPandas(_solve_srs, SRS_SCHEMA)


DAMPING = 0.85


def _solve_power(pdf: pd.DataFrame) -> pd.DataFrame:
    damping = DAMPING
    season = int(pdf["season"].iloc[0])
    teams = sorted(set(pdf["team"].dropna()) | set(pdf["winner"].dropna()))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    w = np.zeros((n, n))
    for t, win, wt in pdf[["team", "winner", "weight"]].itertuples(index=False):
        if win is not None and not pd.isna(win):
            w[idx[t], idx[win]] += wt
    out = w.sum(axis=1)
    trans = np.divide(w, out[:, None], out=np.zeros((n, n)), where=out[:, None] > 0)
    trans[out == 0] = 1 / n
    p = np.linalg.solve(np.eye(n) - damping * trans.T, np.full(n, (1 - damping) / n))
    return pd.DataFrame({"season": season, "team": teams, "score": p})


def team_power_rank(played: DataFrame) -> DataFrame:
    """Link-analysis ranking per regular season: each loss passes credit to the winner."""
    reg = played.where(F.col("game_type") == "REG")
    edges = (reg.where(F.col("winner").isNotNull())
             .groupBy("season", F.col("loser").alias("team"), "winner")
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    nodes = (reg.select("season", F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
             .select("season", "team", F.lit(None).cast("string").alias("winner"),
                     F.lit(0.0).alias("weight")))
    scores = edges.unionByName(nodes).groupBy("season").applyInPandas(_solve_power, POWER_SCHEMA)
    w = Window.partitionBy("season").orderBy(F.round(F.col("score"), 12).desc())
    return scores.withColumn("rank", F.rank().over(w).cast("int"))


ELO_START = 1500.0
ELO_STEP = 20.0
ELO_SCHEMA = "game_id BIGINT, team STRING, season INT, rating_before DOUBLE, rating_after DOUBLE"


def _rate_games(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ratings through whole seasons that arrive in order; only one rating per team is kept between batches."""
    season, ratings = None, {}
    for pdf in batches:
        out = []
        for game, of, home, away, result in pdf.itertuples(index=False):
            if of != season:
                season, ratings = of, {}
            h, a = ratings.get(home, ELO_START), ratings.get(away, ELO_START)
            gain = ELO_STEP * (result - 1 / (1 + 10 ** ((a - h) / 400)))
            ratings[home], ratings[away] = h + gain, a - gain
            out += [(game, home, of, h, h + gain), (game, away, of, a, a - gain)]
        yield pd.DataFrame(out, columns=["game_id", "team", "season", "rating_before", "rating_after"])


def elo_ratings_by_season(played: DataFrame) -> DataFrame:
    """Ratings of both teams before and after every game, starting anew each season.

    The winner takes points from the loser, more for a result the ratings did not
    expect. Each season is an ordered pass of its own; seasons are dealt to tasks
    and read there in order of date, so a task holds ratings, not games.
    """
    result = F.when(F.col("result") == "home", 1.0).when(F.col("result") == "tie", 0.5).otherwise(0.0)
    games = played.where(F.col("home_team") != F.col("away_team"))
    return (games.select("game_id", "season", "home_team", "away_team", result.alias("result"), "gameday")
            .repartition("season").sortWithinPartitions("season", "gameday", "game_id").drop("gameday")
            .mapInPandas(_rate_games, ELO_SCHEMA))
