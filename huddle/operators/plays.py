"""Operators on whole plays: drives, who throws to whom, and penalties told in the descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.text import strip_ws
from huddle.operators.lines import CURRENT_LINES_CTE

PLAY_KEY = ["game_id", "play_id"]


def offence_plays(current: DataFrame) -> DataFrame:
    """One row per play of an offence: season, half, offence, yards and how it ended a drive, if it did.

    Passer, rusher and receiver lines make a play, and the kicker's line of a punt
    or field goal. Lines of one play that disagree count by the smallest value.
    """
    role = F.col("stat_role")
    kicked = (role == "kicker") & F.col("play_type").isin("punt", "field_goal")
    lines = current.where(role.isin("passer", "rusher", "receiver") | kicked)

    def shown(condition: Column) -> Column:
        return F.max(condition.cast("int")) == 1

    outcome = (F.when(shown(F.col("interception") == 1), "interception")
               .when(shown(F.col("fumble_lost") == 1), "fumble")
               .when(shown(F.col("touchdown") == 1), "touchdown")
               .when(shown(F.col("play_type") == "field_goal"), "field_goal")
               .when(shown(F.col("play_type") == "punt"), "punt").otherwise("none"))
    qtr = F.min("qtr")
    gained = F.sum(F.when(role.isin("passer", "rusher"), F.col("yards")))
    return lines.groupBy(*PLAY_KEY).agg(
        F.min("season").alias("season"), F.min(F.upper("team")).alias("offence"),
        F.when(qtr <= 2, 1).when(qtr <= 4, 2).otherwise(3).alias("half"),
        gained.alias("yards"), outcome.alias("outcome"))


def drive_summaries(current: DataFrame) -> DataFrame:
    """Every game split into drives: plays, yards and outcome of each unbroken series of one offence.

    A drive ends when the offence or the half changes, and after a play with an
    outcome, so a team that gets the ball back at once starts a new drive. The
    windows run over the plays of one game.
    """
    game = Window.partitionBy("game_id").orderBy("play_id")
    before = F.lag(F.struct("offence", "half", "outcome")).over(game)
    goes_on = (before["offence"].eqNullSafe(F.col("offence")) & (before["half"] == F.col("half"))
               & (before["outcome"] == "none"))
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    plays = offence_plays(current).withColumn("_starts", starts)
    plays = plays.withColumn("drive_no", F.sum("_starts").over(game).cast("int"))
    return plays.groupBy("game_id", "drive_no").agg(
        F.min("season").alias("season"), F.min("offence").alias("offence"), F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("yards"), F.lit(0)).cast("bigint").alias("yards"),
        F.min("play_id").alias("first_play_id"), F.max("play_id").alias("last_play_id"),
        F.max_by("outcome", "play_id").alias("outcome"))


def passing_connections(current: DataFrame) -> DataFrame:
    """Targets, completions, yards and touchdowns per season, passer and receiver.

    A target is a passer and a receiver on the same play. The few lines of a play
    are gathered and combined in place, which keeps the lines' partitioning by
    game and needs no join; each receiver's line then counts once per passer.
    """
    role = F.col("stat_role")
    known = current.where(role.isin("passer", "receiver") & F.col("player_id").isNotNull())
    catch = F.struct("season", F.col("player_id").alias("receiver_id"), "complete_pass", "yards", "touchdown")
    plays = known.groupBy(*PLAY_KEY).agg(
        F.collect_list(F.when(role == "passer", F.col("player_id"))).alias("passers"),
        F.collect_list(F.when(role == "receiver", catch)).alias("catches"))
    targets = (plays.select(F.explode("passers").alias("passer_id"), "catches")
               .select("passer_id", F.inline("catches")))
    pairs = targets.groupBy("season", "passer_id", "receiver_id").agg(
        F.count(F.lit(1)).alias("targets"), F.count(F.when(F.col("complete_pass") == 1, 1)).alias("completions"),
        F.coalesce(F.sum("yards"), F.lit(0)).cast("bigint").alias("yards"),
        F.coalesce(F.sum("touchdown"), F.lit(0)).cast("bigint").alias("touchdowns"))
    thrown = F.sum("targets").over(Window.partitionBy("season", "passer_id"))
    return pairs.withColumn("target_share", F.col("targets") / thrown)


# 'PENALTY on TEAM, FOUL, N yards': team and foul aren't blank and hold neither a comma nor another PENALTY. The
# possessive quantifiers keep Java's matcher from recursing over long texts.
_PART = r"(?=\s*[^\s,])((?:(?!PENALTY)[^,])++)"
PENALTY_PATTERN = rf"PENALTY on {_PART}, {_PART}, ([0-9]++) yard"


def penalty_log(lines: DataFrame) -> DataFrame:
    """One row per penalty that a play's description tells: team, foul, yards, and whether the play was void.

    A play's lines repeat its description, and may bring it again later; the latest
    one counts. It is cut in front of every penalty, so that each piece holds one
    penalty and the words that belong to it.
    """
    latest = F.min(F.struct((-F.unix_micros("ingested_at")).alias("age"), "play_desc"))
    plays = lines.groupBy(*PLAY_KEY).agg(F.min("season").alias("season"), latest["play_desc"].alias("text"))
    pieces = F.filter(F.split("text", f"(?={PENALTY_PATTERN})"), lambda piece: piece.rlike(f"^{PENALTY_PATTERN}"))
    found = plays.where(F.col("text").contains("PENALTY on ")).select(
        *PLAY_KEY, "season", F.posexplode(pieces).alias("n", "piece"))

    def part(group: int) -> Column:
        return F.regexp_extract("piece", PENALTY_PATTERN, group)

    return found.select(
        *PLAY_KEY, (F.col("n") + 1).alias("penalty_no"), "season", strip_ws(part(1)).alias("team"),
        strip_ws(part(2)).alias("foul"), part(3).try_cast("int").alias("yards"),
        F.col("piece").contains("No Play").alias("no_play"))


# Reference SQL: drives, with the play's outcome and the half as ordered cases.
DRIVE_SUMMARIES_SQL = f"""WITH {CURRENT_LINES_CTE},
p AS (SELECT game_id, play_id, min(season) AS season, min(upper(team)) AS offence,
    CASE WHEN min(qtr) <= 2 THEN 1 WHEN min(qtr) <= 4 THEN 2 ELSE 3 END AS half,
    sum(CASE WHEN stat_role IN ('passer', 'rusher') THEN yards END) AS yards,
    CASE WHEN bool_or(interception = 1) THEN 'interception' WHEN bool_or(fumble_lost = 1) THEN 'fumble'
         WHEN bool_or(touchdown = 1) THEN 'touchdown' WHEN bool_or(play_type = 'field_goal') THEN 'field_goal'
         WHEN bool_or(play_type = 'punt') THEN 'punt' ELSE 'none' END AS outcome
  FROM cur WHERE stat_role IN ('passer', 'rusher', 'receiver')
    OR (stat_role = 'kicker' AND play_type IN ('punt', 'field_goal'))
  GROUP BY game_id, play_id),
s AS (SELECT *, CASE WHEN lag(offence) OVER w = offence AND lag(half) OVER w = half AND lag(outcome) OVER w = 'none'
                THEN 0 ELSE 1 END AS starts FROM p WINDOW w AS (PARTITION BY game_id ORDER BY play_id)),
d AS (SELECT *, (sum(starts) OVER (PARTITION BY game_id ORDER BY play_id))::INTEGER AS drive_no FROM s)
SELECT game_id, drive_no, min(season) AS season, min(offence) AS offence, count(*) AS plays,
  coalesce(sum(yards), 0)::BIGINT AS yards, min(play_id) AS first_play_id, max(play_id) AS last_play_id,
  arg_max(outcome, play_id) AS outcome
FROM d GROUP BY game_id, drive_no"""

# Reference SQL: passer and receiver lines of the same play, as a plain join.
PASSING_CONNECTIONS_SQL = f"""WITH {CURRENT_LINES_CTE},
t AS (SELECT r.season, p.player_id AS passer_id, r.player_id AS receiver_id, r.complete_pass, r.yards, r.touchdown
  FROM cur p JOIN cur r ON p.game_id = r.game_id AND p.play_id = r.play_id
  WHERE p.stat_role = 'passer' AND r.stat_role = 'receiver' AND p.player_id IS NOT NULL AND r.player_id IS NOT NULL)
SELECT season, passer_id, receiver_id, count(*) AS targets,
  count(*) FILTER (complete_pass = 1) AS completions, coalesce(sum(yards), 0)::BIGINT AS yards,
  coalesce(sum(touchdown), 0)::BIGINT AS touchdowns,
  count(*) / sum(count(*)) OVER (PARTITION BY season, passer_id) AS target_share
FROM t GROUP BY season, passer_id, receiver_id"""
