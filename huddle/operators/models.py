"""Predictive models: with Spark ML on features built by DataFrame windows, and on counts per situation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.operators.games import team_standings
from huddle.session import settled


def game_outcome_features(played: DataFrame) -> DataFrame:
    """Regular-season games with pre-season form of both teams and the home-win label.

    Form is the previous season's win percentage and point difference per
    game (0.5 and 0 for a team without one) plus whether the home team plays
    at its own site.
    """
    standings = team_standings(played).select(
        (F.col("season") + 1).alias("season"), "team",
        F.col("win_pct").alias("pct"), (F.col("point_diff") / F.col("games")).alias("pdg"))
    games = played.where(F.col("game_type") == "REG")
    home = standings.select("season", F.col("team").alias("home_team"),
                            F.col("pct").alias("home_pct"), F.col("pdg").alias("home_pdg"))
    away = standings.select("season", F.col("team").alias("away_team"),
                            F.col("pct").alias("away_pct"), F.col("pdg").alias("away_pdg"))
    return (games.join(home, ["season", "home_team"], "left")
            .join(away, ["season", "away_team"], "left")
            .select("game_id", "season",
                    F.coalesce("home_pct", F.lit(0.5)).alias("home_pct"),
                    F.coalesce("away_pct", F.lit(0.5)).alias("away_pct"),
                    F.coalesce("home_pdg", F.lit(0.0)).alias("home_pdg"),
                    F.coalesce("away_pdg", F.lit(0.0)).alias("away_pdg"),
                    (F.col("location") == "Home").cast("double").alias("at_home"),
                    (F.col("result") == "home").cast("double").alias("label")))


def game_outcome_model(played: DataFrame, last_train_season: int = 2023,
                       predict_seasons: tuple[int, ...] = (2024, 2025)) -> DataFrame:
    """Logistic regression of home wins; probabilities for the later seasons' games."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = ["home_pct", "away_pct", "home_pdg", "away_pdg", "at_home"]
    data = game_outcome_features(played).checkpoint()
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])
    train = data.where(F.col("season") <= last_train_season)
    target = data.where(F.col("season").isin(*predict_seasons))
    if train.isEmpty():
        # Without a season to learn from, every game gets an even chance.
        return target.select("game_id", F.lit(0.5).alias("home_win_prob"))
    scored = pipe.fit(train).transform(target)
    return scored.select("game_id", vector_to_array("probability")[1].alias("home_win_prob"))


def points_features(weekly_points: DataFrame) -> DataFrame:
    """Each player-week with features from the player's earlier weeks of the season."""
    w = Window.partitionBy("season", "player_id").orderBy("week")
    last4 = w.rowsBetween(-4, -1)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return (weekly_points
            .withColumn("avg_ppr_4", F.avg("points_ppr").over(last4))
            .withColumn("avg_rec_4", F.avg("receptions").over(last4))
            .withColumn("rows_so_far", F.count(F.lit(1)).over(before).cast("double"))
            .withColumn("weeks_since", (F.col("week") - F.lag("week").over(w)).cast("double"))
            .where(F.col("rows_so_far") > 0)
            .withColumn("label", F.col("points_ppr")))


PRIOR_ROWS = 100


def next_week_points_model(weekly_points: DataFrame, last_train_season: int = 2024,
                           predict_season: int = 2025) -> DataFrame:
    """Projected PPR points for every eligible week of a season from recent weeks.

    A robust (Huber) linear model learns from all earlier seasons how far a week
    departs from the four-week average. Its ridge penalty weighs as much as
    ``PRIOR_ROWS`` rows, so few rows move the projection little, and without an
    earlier season it is the average itself.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    feats = ["avg_ppr_4", "avg_rec_4", "rows_so_far", "weeks_since"]
    data = points_features(weekly_points).checkpoint()
    data = data.withColumn("change", F.col("label") - F.col("avg_ppr_4"))
    train = data.where(F.col("season") <= last_train_season)
    target = data.where(F.col("season") == predict_season)
    n_train = train.count()
    if n_train == 0:
        scored = target.withColumn("prediction", F.lit(0.0))
    else:
        pipe = Pipeline(stages=[
            VectorAssembler(inputCols=feats, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="change", loss="huber", maxIter=200,
                             fitIntercept=False, regParam=PRIOR_ROWS / n_train),
        ])
        scored = pipe.fit(train).transform(target)
    points = F.col("avg_ppr_4") + F.col("prediction")
    return scored.select("season", "week", "player_id", points.cast("double").alias("projected_points"))


CELL = ["down", "to_go", "field", "period"]
PRIOR_ATTEMPTS = 1.0  # weight of the ridge prior


def _situation() -> list[Column]:
    """What is known before the snap, in steps that leave a bounded number of situations; -1 stands for unknown."""
    unknown = F.lit(-1)
    field = F.floor(F.least(F.greatest("yardline_100", F.lit(0)), F.lit(100)) / 5).cast("int")
    cell = [F.least("down", F.lit(4)), F.least(F.greatest("ydstogo", F.lit(0)), F.lit(25)), field,
            F.least("qtr", F.lit(5))]
    known = [F.col(c).isNotNull() for c in ("down", "ydstogo", "yardline_100", "qtr")]
    return [F.when(k, c).otherwise(unknown).alias(name) for k, c, name in zip(known, cell, CELL)]


def _situation_features(cells: pd.DataFrame) -> np.ndarray:
    """Constant, each down and period on its own, and smooth terms of the distances."""
    known = cells["to_go"] >= 0
    columns = [np.ones(len(cells)), known, np.where(known, np.log1p(cells["to_go"].clip(lower=0)), 0),
               cells["field"] / 20, cells["field"].between(0, 3)]
    columns += [cells["down"] == d for d in (2, 3, 4)]
    columns += [cells["period"] == q for q in (2, 3, 4, 5)]
    return np.column_stack(columns).astype(float)


def _fit_situations(cells: pd.DataFrame) -> pd.DataFrame:
    """Completion chance of every situation of one season, by logistic regression on the other seasons' counts."""
    x = _situation_features(cells)
    n, k = cells["n"].to_numpy(float), cells["k"].to_numpy(float)
    # One made attempt and one missed one keep the chance off 0 and 1 when other seasons show only one outcome.
    share = (k.sum() + 1) / (n.sum() + 2)
    beta = np.zeros(x.shape[1])
    beta[0] = np.log(share / (1 - share))
    start, ridge = beta.copy(), np.full(len(beta), PRIOR_ATTEMPTS)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(ridge),
                               x.T @ (k - n * p) - ridge * (beta - start))
        beta += step
        if np.abs(step).max() < 1e-10:
            break
    chance = np.clip(1 / (1 + np.exp(-x @ beta)), 1e-6, 1 - 1e-6)
    return cells[["season", *CELL]].assign(completion_prob=chance)


def pass_completion_model(current: DataFrame) -> DataFrame:
    """Every pass attempt with the chance of a completion, learned from the seasons other than its own.

    Attempts are first counted per season and situation: a table with a bounded
    number of rows per season, however many attempts there are. The other seasons'
    counts are all seasons' less its own, so each season trains its model on a
    small table in a task of its own, and no result of a season reaches its scores.
    """
    attempts = current.where((F.col("stat_role") == "passer") & (F.col("sack") == 0)
                             & F.col("complete_pass").isNotNull())
    attempts = attempts.select("game_id", "play_id", "player_id", "season", F.col("complete_pass").alias("completed"),
                               *_situation())
    own = settled(attempts.groupBy("season", *CELL).agg(F.count(F.lit(1)).alias("own_n"),
                                                        F.sum("completed").alias("own_k")))
    seasons = F.array(*[F.lit(r[0]) for r in own.select("season").distinct().collect()]).cast("array<int>")
    total = own.groupBy(*CELL).agg(F.sum("own_n").alias("n"), F.sum("own_k").alias("k"))
    cells = total.withColumn("season", F.explode(seasons)).join(own, ["season", *CELL], "left")
    others = cells.select("season", *CELL, *[(F.col(c) - F.coalesce(f"own_{c}", F.lit(0))).alias(c) for c in ("n", "k")])
    chances = others.groupBy("season").applyInPandas(
        _fit_situations, "season INT, down INT, to_go INT, field INT, period INT, completion_prob DOUBLE")
    return attempts.join(chances, ["season", *CELL]).select(
        "game_id", "play_id", "player_id", "season", "completed", "completion_prob")
