"""Penalties, season ratings, completion chances and the change feed, against plain Python and their laws."""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import functions as F

from huddle import jobs
from huddle.operators import games as G
from huddle.operators.changes import weekly_stats_changes
from huddle.operators.lines import WEEKLY_KEY, current_lines, weekly_stats
from huddle.operators.models import pass_completion_model
from huddle.operators.plays import penalty_log
from huddle.operators.ratings import elo_ratings_by_season
from huddle.sources import tables

DAY = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)


def _descriptions(spark, rows):
    """Made-up lines: (play, description, day of arrival)."""
    return spark.createDataFrame([(1, play, 2024, text, DAY + dt.timedelta(days=day)) for play, text, day in rows],
                                 "game_id BIGINT, play_id BIGINT, season INT, play_desc STRING, ingested_at TIMESTAMP")


def test_penalties_keep_their_order_and_context(spark):
    filler = "x" * 200_000
    lines = _descriptions(spark, [
        (1, "PENALTY on AAA, False Start, 5 yards - No Play. PENALTY on BBB,  Roughing the Kicker , 15 yards.", 0),
        (1, "PENALTY on AAA, False Start, 5 yards - No Play. PENALTY on BBB,  Roughing the Kicker , 15 yards.", 0),
        (2, "PENALTY on AAA, Holding, 10 yards", 0), (2, "no penalty after review", 1),
        (3, "PENALTY on AAA, declined. PENALTY on PENALTY on CCC, Offside, 1 yard. PENALTY on  , X, 5 yards. No Play", 0),
        (4, f"{filler} PENALTY on DDD, {filler}, 5 yards {filler} No Play", 0),
        (5, "penalty on AAA, Holding, 10 yards. PENALTY on AAA, Holding, ten yards. PENALTY on AAA,Holding,5 yards", 0),
        (6, "b PENALTY on ZZZ, Tie, 1 yard", 0), (6, "a PENALTY on YYY, Tie, 2 yards", 0)])
    found = sorted(map(tuple, penalty_log(lines).drop("game_id", "season").collect()))
    assert found == [(1, 1, "AAA", "False Start", 5, True), (1, 2, "BBB", "Roughing the Kicker", 15, False),
                     (3, 1, "CCC", "Offside", 1, True), (4, 1, "DDD", filler, 5, True), (6, 1, "YYY", "Tie", 2, False)]


def test_penalties_of_the_whole_feed(spark, sf001):
    latest = {}
    for r in tables.play_stats(spark, sf001).select("game_id", "play_id", "ingested_at", "play_desc").collect():
        key = (r["game_id"], r["play_id"])
        old = latest.get(key)
        if old is None or (r["ingested_at"], ) > old[:1] or (r["ingested_at"] == old[0] and r["play_desc"] < old[1]):
            latest[key] = (r["ingested_at"], r["play_desc"])
    pattern = re.compile(r"PENALTY on ([^,]*), ([^,]*), ([0-9]+) yard")
    expected = {(*k, i, m[1], m[2], int(m[3])) for k, (_, text) in latest.items()
                for i, m in enumerate(pattern.finditer(text), 1)}
    got = jobs.penalty_log(spark, sf001).drop("season", "no_play").collect()
    assert expected and sorted(map(tuple, got)) == sorted(expected)


def test_season_ratings_equal_a_plain_pass(spark, sf001):
    played = G.played_games(G.current_games(tables.games(spark, sf001)))
    season, ratings, expected = None, {}, {}
    for g in played.orderBy("season", "gameday", "game_id").collect():
        if g["season"] != season:
            season, ratings = g["season"], {}
        home, away = g["home_team"], g["away_team"]
        if home == away:
            continue
        h, a = ratings.get(home, 1500), ratings.get(away, 1500)
        won = (g["home_score"] > g["away_score"]) + 0.5 * (g["home_score"] == g["away_score"])
        gain = 20 * (won - 1 / (1 + 10 ** ((a - h) / 400)))
        ratings[home], ratings[away] = h + gain, a - gain
        expected[g["game_id"], home], expected[g["game_id"], away] = (h, h + gain), (a, a - gain)
        assert math.isclose(sum(ratings.values()) / len(ratings), 1500)
    got = {(r["game_id"], r["team"]): (r["rating_before"], r["rating_after"])
           for r in elo_ratings_by_season(played).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(x, y, rel_tol=1e-12) for k in got for x, y in zip(got[k], expected[k]))


def test_completion_chances_fit_and_ignore_their_own_season(spark, sf001):
    current = current_lines(tables.play_stats(spark, sf001))
    scored = pass_completion_model(current)
    rows = scored.collect()
    attempts = current.where("stat_role = 'passer' and sack = 0 and complete_pass is not null")
    assert len(rows) == attempts.count()
    share = sum(r["completed"] for r in rows) / len(rows)

    def loss(chance):
        return -sum(math.log(chance(r) if r["completed"] else 1 - chance(r)) for r in rows) / len(rows)

    assert all(0 < r["completion_prob"] < 1 for r in rows)
    assert abs(sum(r["completion_prob"] for r in rows) / len(rows) - share) < 0.03
    assert loss(lambda r: r["completion_prob"]) < loss(lambda r: share) + 0.03
    # Turning every result of one season around changes no score of that season.
    turned = current.withColumn("complete_pass", F.when(F.col("season") == 2020, 1 - F.col("complete_pass"))
                                .otherwise(F.col("complete_pass")))
    key = ["game_id", "play_id", "player_id"]
    before = {tuple(r[c] for c in key): r["completion_prob"] for r in rows if r["season"] == 2020}
    after = {tuple(r[c] for c in key): r["completion_prob"]
             for r in pass_completion_model(turned).where("season = 2020").collect()}
    assert before.keys() == after.keys() and all(math.isclose(before[k], after[k], rel_tol=1e-9) for k in before)


def test_changes_bring_the_old_state_up_to_the_new_one(spark, sf001):
    since = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    upto = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    lines = tables.play_stats(spark, sf001)
    # A made-up correction in between moves one game's lines to another week, which deletes player-weeks.
    game = lines.where("season = 2024").agg(F.min("game_id")).first()[0]
    moved = lines.where(F.col("game_id") == game).withColumns(
        {"week": F.lit(22), "ingested_at": F.lit(dt.datetime(2025, 11, 7, tzinfo=dt.timezone.utc))})
    lines = lines.unionByName(moved)

    def state(before):
        stats = weekly_stats(current_lines(lines.where(F.col("ingested_at") < F.lit(before))), 1999, 2025, "REG+POST")
        return {tuple(r[c] for c in WEEKLY_KEY): tuple(r)[4:-1] + (round(r["epa"], 5),) for r in stats.collect()}

    old, new = state(since), state(upto)
    kinds = set()
    for r in weekly_stats_changes(lines, since, upto).collect():
        key = tuple(r[c] for c in WEEKLY_KEY)
        kinds.add(r["change"])
        assert (r["change"] == "insert") == (key not in old)
        old.pop(key, None)
        if r["change"] != "delete":
            old[key] = tuple(r)[5:-1] + (round(r["epa"], 5),)
    assert kinds == {"insert", "update", "delete"}
    assert old.keys() == new.keys()
    assert all(a[:-1] == b[:-1] and abs(a[-1] - b[-1]) < 1e-4 for a, b in ((old[k], new[k]) for k in new))
    assert weekly_stats_changes(lines, upto, upto).count() == 0
