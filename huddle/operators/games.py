"""Schedule operators: current games, results, standings and schedule checks.

The schedule feed delivers a game several times (release, final, score
correction, repeats); the row with the latest ``updated_at`` is current.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.moves import with_moves

# Postseason rounds in the order they are played.
POSTSEASON_ROUNDS = ["WC", "DIV", "CON", "SB"]
# Last day whose games are complete in the feed; later games are unplayed.
LAST_SCORED_DAY = _dt.date(2025, 12, 14)


def current_games(games: DataFrame) -> DataFrame:
    """The latest delivery of every game, also when it moves the game to another season or week."""
    w = Window.partitionBy("game_id").orderBy(F.col("updated_at").desc())
    return games.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_games_of(games: DataFrame, seasons: Column) -> DataFrame:
    """Current games of the seasons that the condition ``seasons`` selects."""
    return current_games(with_moves(games, seasons, ["game_id"], "updated_at")).where(seasons)


def regular_weeks(season) -> F.Column:
    """Weeks in a regular season: 17 through 2020, 18 from 2021."""
    return F.when(season <= 2020, F.lit(17)).otherwise(F.lit(18))


def played_games(current: DataFrame) -> DataFrame:
    """Current games with both scores, with the result columns added."""
    hs, aws = F.col("home_score"), F.col("away_score")
    return (current.where(hs.isNotNull() & aws.isNotNull())
            .withColumn("result", F.when(hs > aws, "home").when(hs < aws, "away").otherwise("tie"))
            .withColumn("winner", F.when(hs > aws, F.col("home_team")).when(hs < aws, F.col("away_team")))
            .withColumn("loser", F.when(hs > aws, F.col("away_team")).when(hs < aws, F.col("home_team")))
            .withColumn("margin", hs - aws)
            .withColumn("total_points", hs + aws))


RESULT_COLUMNS = ["game_id", "season", "week", "game_type", "home_team", "away_team",
                  "result", "winner", "loser", "margin", "total_points"]


def game_results(current: DataFrame) -> DataFrame:
    """Winner, loser, margin and total points of every played current game."""
    return played_games(current).select(*RESULT_COLUMNS)


def team_games(results: DataFrame) -> DataFrame:
    """Two rows per played game, one from each team's side.

    Built with one ``explode`` over a two-element array, so the games are read
    once and no union or join is needed.
    """
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
                 F.col("home_score").alias("points_for"), F.col("away_score").alias("points_against"),
                 F.lit(True).alias("is_home")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
                 F.col("away_score").alias("points_for"), F.col("home_score").alias("points_against"),
                 F.lit(False).alias("is_home")),
    )
    keep = [c for c in ["game_id", "season", "week", "game_type", "gameday", "location"] if c in results.columns]
    return (results.select(*keep, F.explode(sides).alias("s"))
            .select(*keep, "s.*")
            .withColumn("win", (F.col("points_for") > F.col("points_against")).cast("int"))
            .withColumn("loss", (F.col("points_for") < F.col("points_against")).cast("int"))
            .withColumn("tie", (F.col("points_for") == F.col("points_against")).cast("int")))


def team_standings(played: DataFrame) -> DataFrame:
    """Regular-season records per team and season."""
    rows = team_games(played.where(F.col("game_type") == "REG"))
    return (rows.groupBy("season", "team")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.sum("win").cast("bigint").alias("wins"),
                 F.sum("loss").cast("bigint").alias("losses"),
                 F.sum("tie").cast("bigint").alias("ties"),
                 F.sum("points_for").cast("bigint").alias("points_for"),
                 F.sum("points_against").cast("bigint").alias("points_against"))
            .withColumn("win_pct", (F.col("wins") + 0.5 * F.col("ties")) / F.col("games"))
            .withColumn("point_diff", F.col("points_for") - F.col("points_against"))
            .select("season", "team", "games", "wins", "losses", "ties", "win_pct",
                    "points_for", "points_against", "point_diff"))


def division_standings(standings: DataFrame, teams: DataFrame) -> DataFrame:
    """Teams ranked inside their division by win percentage; ties share a rank.

    The franchise table has a fixed, small size (one row per team code), so
    it is broadcast.
    """
    joined = standings.join(
        F.broadcast(teams.select(F.col("team_abbr").alias("team"), "team_conf", "team_division")),
        "team")
    w = Window.partitionBy("season", "team_division").orderBy(F.col("win_pct").desc())
    return (joined.withColumn("division_rank", F.rank().over(w).cast("int"))
            .withColumn("division_leader", F.col("division_rank") == 1)
            .select("season", "team", "team_conf", "team_division", "win_pct",
                    "division_rank", "division_leader"))


def head_to_head(played: DataFrame) -> DataFrame:
    """All-time record of every pair of teams that met."""
    a = F.least("home_team", "away_team")
    b = F.greatest("home_team", "away_team")
    a_is_home = F.col("home_team") == a
    a_pts = F.when(a_is_home, F.col("home_score")).otherwise(F.col("away_score"))
    b_pts = F.when(a_is_home, F.col("away_score")).otherwise(F.col("home_score"))
    return (played.select(a.alias("team_a"), b.alias("team_b"), a_pts.alias("pa"), b_pts.alias("pb"))
            .groupBy("team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count(F.when(F.col("pa") > F.col("pb"), 1)).alias("team_a_wins"),
                 F.count(F.when(F.col("pa") < F.col("pb"), 1)).alias("team_b_wins"),
                 F.count(F.when(F.col("pa") == F.col("pb"), 1)).alias("ties"),
                 F.sum("pa").cast("bigint").alias("team_a_points"),
                 F.sum("pb").cast("bigint").alias("team_b_points")))


def strength_of_schedule(played: DataFrame, standings: DataFrame) -> DataFrame:
    """Mean season win percentage of each team's regular-season opponents."""
    rows = team_games(played.where(F.col("game_type") == "REG")).select("season", "team", "opponent")
    opp = standings.select("season", F.col("team").alias("opponent"), F.col("win_pct").alias("opp_pct"))
    return (rows.join(opp, ["season", "opponent"], "left")
            .groupBy("season", "team")
            .agg(F.count(F.lit(1)).alias("games"), F.avg("opp_pct").alias("opponents_win_pct"))
            .join(standings.select("season", "team"), ["season", "team"], "inner")
            .select("season", "team", "games", "opponents_win_pct"))


def team_rest_days(current: DataFrame) -> DataFrame:
    """Days since each team's previous game of the season, for both teams of every game."""
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent")))
    rows = (current.select("game_id", "season", "gameday", F.explode(F.array_distinct(sides)).alias("s"))
            .select("game_id", "season", "gameday", "s.team", "s.opponent"))
    w = Window.partitionBy("season", "team").orderBy("gameday", "game_id")
    rest = rows.withColumn("rest_days", F.datediff("gameday", F.lag("gameday").over(w)).cast("int"))
    opp = rest.select("game_id", F.col("team").alias("opponent"), F.col("rest_days").alias("opponent_rest_days"))
    return (rest.join(opp, ["game_id", "opponent"], "left")
            .select("game_id", "team", "season", "gameday", "rest_days", "opponent_rest_days",
                    (F.col("rest_days") - F.col("opponent_rest_days")).alias("rest_edge")))


def bye_weeks(current: DataFrame) -> DataFrame:
    """Regular-season weeks in which a team had no current game."""
    reg = current.where(F.col("game_type") == "REG")
    sides = F.array_distinct(F.array("home_team", "away_team"))
    played = reg.select("season", "week", F.explode(sides).alias("team")).distinct()
    team_seasons = played.select("season", "team").distinct()
    all_weeks = team_seasons.select(
        "season", "team", F.explode(F.sequence(F.lit(1), regular_weeks(F.col("season")))).alias("week"))
    return all_weeks.join(played, ["season", "team", "week"], "left_anti").select("season", "team", "week")


def playoff_teams(played: DataFrame) -> DataFrame:
    """Postseason participants per season: deepest round, record and champion."""
    post = played.where(F.col("game_type").isin(*POSTSEASON_ROUNDS))
    rows = team_games(post)
    round_no = F.array_position(F.array(*[F.lit(r) for r in POSTSEASON_ROUNDS]), F.col("game_type"))
    return (rows.groupBy("season", "team")
            .agg(F.max(round_no).alias("_round"),
                 F.count(F.lit(1)).alias("games"),
                 F.sum("win").cast("bigint").alias("wins"),
                 F.sum("loss").cast("bigint").alias("losses"),
                 F.max(((F.col("game_type") == "SB") & (F.col("win") == 1)).cast("int")).alias("_champ"))
            .select("season", "team",
                    F.element_at(F.array(*[F.lit(r) for r in POSTSEASON_ROUNDS]), F.col("_round").cast("int"))
                    .alias("deepest_round"),
                    "games", "wins", "losses", (F.col("_champ") == 1).alias("champion")))


def home_field_advantage(played: DataFrame) -> DataFrame:
    """Home win rate and mean margin of regular-season games at the home team's site."""
    rows = played.where((F.col("game_type") == "REG") & (F.col("location") == "Home"))
    return (rows.groupBy("season")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.sum(F.when(F.col("result") == "home", 1.0).when(F.col("result") == "tie", 0.5)
                       .otherwise(0.0)).alias("_w"),
                 F.avg("margin").alias("avg_margin"),
                 F.avg("total_points").alias("avg_total"))
            .select("season", "games", (F.col("_w") / F.col("games")).alias("home_win_pct"),
                    "avg_margin", "avg_total"))


def running_standings(played: DataFrame) -> DataFrame:
    """Cumulative regular-season record of each team after every week it played."""
    rows = team_games(played.where(F.col("game_type") == "REG"))
    weekly = (rows.groupBy("season", "team", "week")
              .agg(F.sum("win").alias("w"), F.sum("loss").alias("l"), F.sum("tie").alias("t")))
    w = (Window.partitionBy("season", "team").orderBy("week")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (weekly.withColumn("wins", F.sum("w").over(w).cast("bigint"))
           .withColumn("losses", F.sum("l").over(w).cast("bigint"))
           .withColumn("ties", F.sum("t").over(w).cast("bigint")))
    return out.select("season", "team", "week",
                      (F.col("wins") + F.col("losses") + F.col("ties")).alias("games"),
                      "wins", "losses", "ties")


def score_corrections(games: DataFrame) -> DataFrame:
    """Games whose scored deliveries disagree on the final score."""
    scored = (games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
              .dropDuplicates(["game_id", "updated_at"]))
    pair = F.struct("home_score", "away_score")
    return (scored.groupBy("game_id")
            .agg(F.count(F.lit(1)).alias("scored_deliveries"),
                 F.count_distinct("home_score", "away_score").alias("_pairs"),
                 F.min_by(pair, "updated_at").alias("_first"),
                 F.max_by(pair, "updated_at").alias("_last"),
                 F.max("updated_at").alias("corrected_at"))
            .where(F.col("_pairs") > 1)
            .select("game_id", "scored_deliveries",
                    F.col("_first.home_score").alias("first_home_score"),
                    F.col("_first.away_score").alias("first_away_score"),
                    F.col("_last.home_score").alias("current_home_score"),
                    F.col("_last.away_score").alias("current_away_score"),
                    "corrected_at"))


def kickoff_time_changes(games: DataFrame) -> DataFrame:
    """Games whose kick-off time changed between deliveries (null is a value)."""
    deliveries = games.dropDuplicates(["game_id", "updated_at"]).select("game_id", "gametime", "updated_at")
    w = Window.partitionBy("game_id").orderBy("updated_at")
    prev = F.lag("gametime").over(w)
    first_row = F.row_number().over(w) == 1
    flagged = deliveries.withColumn(
        "_chg", F.when(first_row, 0).when(~F.col("gametime").eqNullSafe(prev), 1).otherwise(0))
    return (flagged.groupBy("game_id")
            .agg(F.sum("_chg").cast("bigint").alias("changes"),
                 F.min_by(F.struct("gametime"), "updated_at").alias("_f"),
                 F.max_by(F.struct("gametime"), "updated_at").alias("_c"))
            .where(F.col("changes") > 0)
            .select("game_id", F.col("_f.gametime").alias("first_gametime"),
                    F.col("_c.gametime").alias("current_gametime"), "changes"))


def spread_cover_rates(played: DataFrame) -> DataFrame:
    """How often the home team beat the pre-game spread, per season."""
    rows = played.where(F.col("spread_line").isNotNull())
    m, s = F.col("margin"), F.col("spread_line")
    return (rows.groupBy("season")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count(F.when(m > s, 1)).alias("home_covers"),
                 F.count(F.when(m < s, 1)).alias("away_covers"),
                 F.count(F.when(m == s, 1)).alias("pushes"))
            .withColumn("home_cover_rate",
                        F.try_divide(F.col("home_covers").cast("double"),
                                     (F.col("games") - F.col("pushes")).cast("double")))
            .select("season", "games", "home_covers", "away_covers", "pushes", "home_cover_rate"))


def schedule_integrity(current: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per current game and schedule rule it breaks."""
    t = F.broadcast(teams.select("team_abbr", "first_season", "last_season"))
    sides = (current.select("game_id", "season", "week",
                            F.explode(F.array("home_team", "away_team")).alias("team")))
    side_rules = sides.join(t, sides.team == t.team_abbr, "left")
    unknown = side_rules.where(F.col("team_abbr").isNull()).select("game_id", F.lit("unknown_team").alias("rule"))
    inactive = (side_rules.where(F.col("team_abbr").isNotNull() & (
        (F.col("season") < F.col("first_season")) |
        (F.col("last_season").isNotNull() & (F.col("season") > F.col("last_season")))))
        .select("game_id", F.lit("inactive_team").alias("rule")))
    team_weeks = sides.select("season", "week", "team", "game_id").distinct()
    busy = (team_weeks.groupBy("season", "week", "team").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))
    double = (team_weeks.join(busy, ["season", "week", "team"])
              .select("game_id", F.lit("double_booked").alias("rule")))
    reg_max = regular_weeks(F.col("season"))
    is_reg = F.col("game_type") == "REG"
    score_missing = F.col("home_score").isNull() | F.col("away_score").isNull()
    score_present = F.col("home_score").isNotNull() | F.col("away_score").isNotNull()
    row_rules = current.select("game_id", F.array_compact(F.array(
        F.when(F.col("home_team") == F.col("away_team"), F.lit("same_team")),
        F.when((F.col("gameday") <= F.lit(LAST_SCORED_DAY)) & score_missing, F.lit("past_unscored")),
        F.when((F.col("gameday") > F.lit(LAST_SCORED_DAY)) & score_present, F.lit("future_scored")),
        F.when((is_reg & ((F.col("week") < 1) | (F.col("week") > reg_max))) |
               (~is_reg & (F.col("week") <= reg_max)), F.lit("bad_week")),
    )).alias("rules")).select("game_id", F.explode("rules").alias("rule"))
    return row_rules.unionByName(unknown).unionByName(inactive).unionByName(double).distinct()


# Reference SQL: current schedule, latest delivery per game.
CURRENT_GAMES_CTE = """cg AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) AS rn FROM games) t
  WHERE rn = 1)"""

# Reference SQL: results of played current games.
GAME_RESULTS_SQL = f"""WITH {CURRENT_GAMES_CTE}
SELECT game_id, season, week, game_type, home_team, away_team,
  CASE WHEN home_score > away_score THEN 'home' WHEN home_score < away_score THEN 'away' ELSE 'tie' END AS result,
  CASE WHEN home_score > away_score THEN home_team WHEN home_score < away_score THEN away_team END AS winner,
  CASE WHEN home_score > away_score THEN away_team WHEN home_score < away_score THEN home_team END AS loser,
  home_score - away_score AS margin, home_score + away_score AS total_points
FROM cg WHERE home_score IS NOT NULL AND away_score IS NOT NULL"""

_TEAM_ROWS = f"""WITH {CURRENT_GAMES_CTE},
p AS (SELECT * FROM cg WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
tr AS (
  SELECT game_id, season, week, game_type, home_team AS team, away_team AS opponent,
         home_score AS pf, away_score AS pa FROM p
  UNION ALL
  SELECT game_id, season, week, game_type, away_team, home_team, away_score, home_score FROM p)"""

# Reference SQL: regular-season standings.
TEAM_STANDINGS_SQL = f"""{_TEAM_ROWS}
SELECT season, team, count(*) AS games,
  count(CASE WHEN pf > pa THEN 1 END) AS wins, count(CASE WHEN pf < pa THEN 1 END) AS losses,
  count(CASE WHEN pf = pa THEN 1 END) AS ties,
  (count(CASE WHEN pf > pa THEN 1 END) + 0.5 * count(CASE WHEN pf = pa THEN 1 END)) / count(*) AS win_pct,
  sum(pf)::BIGINT AS points_for, sum(pa)::BIGINT AS points_against, (sum(pf) - sum(pa))::BIGINT AS point_diff
FROM tr WHERE game_type = 'REG' GROUP BY season, team"""

# Reference SQL: all-time head-to-head records.
HEAD_TO_HEAD_SQL = f"""WITH {CURRENT_GAMES_CTE},
p AS (SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
        CASE WHEN home_team <= away_team THEN home_score ELSE away_score END AS pa,
        CASE WHEN home_team <= away_team THEN away_score ELSE home_score END AS pb
      FROM cg WHERE home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT team_a, team_b, count(*) AS games, count(CASE WHEN pa > pb THEN 1 END) AS team_a_wins,
  count(CASE WHEN pa < pb THEN 1 END) AS team_b_wins, count(CASE WHEN pa = pb THEN 1 END) AS ties,
  sum(pa)::BIGINT AS team_a_points, sum(pb)::BIGINT AS team_b_points
FROM p GROUP BY team_a, team_b"""

# Reference SQL: running regular-season records.
RUNNING_STANDINGS_SQL = f"""{_TEAM_ROWS},
wk AS (SELECT season, team, week, count(CASE WHEN pf > pa THEN 1 END) AS w,
         count(CASE WHEN pf < pa THEN 1 END) AS l, count(CASE WHEN pf = pa THEN 1 END) AS t
       FROM tr WHERE game_type = 'REG' GROUP BY season, team, week)
SELECT season, team, week,
  (sum(w + l + t) OVER win)::BIGINT AS games, (sum(w) OVER win)::BIGINT AS wins,
  (sum(l) OVER win)::BIGINT AS losses, (sum(t) OVER win)::BIGINT AS ties
FROM wk WINDOW win AS (PARTITION BY season, team ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

# Reference SQL: postseason participants.
PLAYOFF_TEAMS_SQL = f"""{_TEAM_ROWS}
SELECT season, team,
  ['WC', 'DIV', 'CON', 'SB'][max(CASE game_type WHEN 'WC' THEN 1 WHEN 'DIV' THEN 2 WHEN 'CON' THEN 3 WHEN 'SB' THEN 4 END)] AS deepest_round,
  count(*) AS games, count(CASE WHEN pf > pa THEN 1 END) AS wins, count(CASE WHEN pf < pa THEN 1 END) AS losses,
  bool_or(game_type = 'SB' AND pf > pa) AS champion
FROM tr WHERE game_type IN ('WC', 'DIV', 'CON', 'SB') GROUP BY season, team"""

# Reference SQL: home-field advantage per season.
HOME_FIELD_ADVANTAGE_SQL = f"""WITH {CURRENT_GAMES_CTE}
SELECT season, count(*) AS games,
  sum(CASE WHEN home_score > away_score THEN 1.0 WHEN home_score = away_score THEN 0.5 ELSE 0.0 END) / count(*) AS home_win_pct,
  avg(home_score - away_score) AS avg_margin, avg(home_score + away_score) AS avg_total
FROM cg WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND game_type = 'REG' AND location = 'Home'
GROUP BY season"""

# Reference SQL: spread cover rates per season.
SPREAD_COVER_RATES_SQL = f"""WITH {CURRENT_GAMES_CTE},
p AS (SELECT season, home_score - away_score AS m, spread_line AS s FROM cg
      WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND spread_line IS NOT NULL)
SELECT season, count(*) AS games, count(CASE WHEN m > s THEN 1 END) AS home_covers,
  count(CASE WHEN m < s THEN 1 END) AS away_covers, count(CASE WHEN m = s THEN 1 END) AS pushes,
  CASE WHEN count(*) - count(CASE WHEN m = s THEN 1 END) = 0 THEN NULL
       ELSE count(CASE WHEN m > s THEN 1 END) / (count(*) - count(CASE WHEN m = s THEN 1 END)) END AS home_cover_rate
FROM p GROUP BY season"""

# Reference SQL: games whose final score was corrected.
SCORE_CORRECTIONS_SQL = """WITH d AS (
  SELECT DISTINCT game_id, updated_at, home_score, away_score FROM games
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT game_id, count(*) AS scored_deliveries,
  arg_min(home_score, updated_at) AS first_home_score, arg_min(away_score, updated_at) AS first_away_score,
  arg_max(home_score, updated_at) AS current_home_score, arg_max(away_score, updated_at) AS current_away_score,
  max(updated_at) AS corrected_at
FROM d GROUP BY game_id HAVING count(DISTINCT (home_score, away_score)) > 1"""

# Reference SQL: kick-off time changes between deliveries.
KICKOFF_TIME_CHANGES_SQL = """WITH d AS (SELECT DISTINCT game_id, updated_at, gametime FROM games),
o AS (SELECT *, lag(gametime) OVER (PARTITION BY game_id ORDER BY updated_at) AS prev,
        row_number() OVER (PARTITION BY game_id ORDER BY updated_at) AS rn FROM d)
SELECT game_id, arg_min(gametime, updated_at) AS first_gametime, arg_max(gametime, updated_at) AS current_gametime,
  count(CASE WHEN rn > 1 AND gametime IS DISTINCT FROM prev THEN 1 END) AS changes
FROM o GROUP BY game_id HAVING count(CASE WHEN rn > 1 AND gametime IS DISTINCT FROM prev THEN 1 END) > 0"""

# Reference SQL: bye weeks per team and season.
BYE_WEEKS_SQL = f"""WITH {CURRENT_GAMES_CTE},
pl AS (SELECT DISTINCT season, week, home_team AS team FROM cg WHERE game_type = 'REG'
       UNION SELECT DISTINCT season, week, away_team FROM cg WHERE game_type = 'REG'),
ts AS (SELECT DISTINCT season, team FROM pl),
aw AS (SELECT season, team, unnest(range(1, CASE WHEN season <= 2020 THEN 18 ELSE 19 END)) AS week FROM ts)
SELECT season, team, week FROM aw WHERE NOT EXISTS (
  SELECT 1 FROM pl WHERE pl.season = aw.season AND pl.team = aw.team AND pl.week = aw.week)"""

# Reference SQL: division ranks by win percentage.
DIVISION_STANDINGS_SQL = f"""WITH st AS ({TEAM_STANDINGS_SQL})
SELECT st.season, st.team, t.team_conf, t.team_division, st.win_pct,
  (rank() OVER (PARTITION BY st.season, t.team_division ORDER BY st.win_pct DESC))::INTEGER AS division_rank,
  rank() OVER (PARTITION BY st.season, t.team_division ORDER BY st.win_pct DESC) = 1 AS division_leader
FROM st JOIN teams t ON st.team = t.team_abbr"""

# Reference SQL: opponents' mean win percentage.
STRENGTH_OF_SCHEDULE_SQL = f"""WITH st AS ({TEAM_STANDINGS_SQL}),
{_TEAM_ROWS[5:]}
SELECT tr.season, tr.team, count(*) AS games, avg(o.win_pct) AS opponents_win_pct
FROM tr LEFT JOIN st o ON o.season = tr.season AND o.team = tr.opponent
WHERE tr.game_type = 'REG' AND EXISTS (SELECT 1 FROM st WHERE st.season = tr.season AND st.team = tr.team)
GROUP BY tr.season, tr.team"""

# Reference SQL: rest days before every game.
TEAM_REST_DAYS_SQL = f"""WITH {CURRENT_GAMES_CTE},
s AS (SELECT game_id, season, gameday, home_team AS team, away_team AS opponent FROM cg
      UNION SELECT game_id, season, gameday, away_team, home_team FROM cg),
r AS (SELECT *, (gameday - lag(gameday) OVER (PARTITION BY season, team ORDER BY gameday, game_id))::INTEGER
        AS rest_days FROM s)
SELECT a.game_id, a.team, a.season, a.gameday, a.rest_days, b.rest_days AS opponent_rest_days,
  a.rest_days - b.rest_days AS rest_edge
FROM r a LEFT JOIN r b ON a.game_id = b.game_id AND b.team = a.opponent"""

# Reference SQL: the current schedule.
CURRENT_GAMES_SQL = f"WITH {CURRENT_GAMES_CTE} SELECT * FROM cg"

# Reference SQL: the schedule export over the whole history.
SCHEDULE_EXPORT_SQL = f"WITH {CURRENT_GAMES_CTE} SELECT * FROM cg WHERE season BETWEEN 1999 AND 2025"
