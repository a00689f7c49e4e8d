"""Stat-line operators: current lines, season filters and player and team aggregates.

Every aggregate here starts from *current lines*: a stat line is identified by
(game_id, play_id, stat_role, player_id); exact repeats count once and a line
delivered again later replaces the earlier delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.args import season_type_values
from huddle.functions.fill import zero_fill
from huddle.functions.moves import with_moves

LINE_KEY = ["game_id", "play_id", "stat_role", "player_id"]
WEEKLY_KEY = ["season", "week", "season_type", "player_id"]
YARD_ROLES = {"passing_yards": "passer", "rushing_yards": "rusher", "receiving_yards": "receiver"}
# Lines that a task sorts at once when their number is known.
LINES_PER_TASK = 500_000
SEASON_MEASURES = ["passing_yards", "rushing_yards", "receiving_yards", "return_yards", "touchdowns", "epa"]


def current_lines(lines: DataFrame, n_lines: int | None = None) -> DataFrame:
    """Keep the latest delivery of every stat line, wherever a correction moved it.

    Rows equal in the line key and ``ingested_at`` are copies, so the first
    row by ``ingested_at`` descending is the current line. A correction may
    change anything outside the key, season and week included; the line then
    counts only where its latest delivery puts it.

    The lines are hash-partitioned by game, a subset of the line key and of the
    keys of per-game aggregates and joins, which need no shuffle of their own.
    A game's lines are a bounded group, so a player holding a large share of
    all lines is spread over every game they played and does not skew it.

    Given ``n_lines``, the number of lines, a large table is cut into more parts,
    so that the memory a task needs does not grow with the table.
    """
    w = Window.partitionBy(*LINE_KEY).orderBy(F.col("ingested_at").desc())
    parts = (n_lines or 0) // LINES_PER_TASK + 1
    many = parts > lines.sparkSession.sparkContext.defaultParallelism
    return ((lines.repartition(parts, "game_id") if many else lines.repartition("game_id"))
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))


def current_lines_of(lines: DataFrame, seasons: Column) -> DataFrame:
    """Current lines of the seasons that the condition ``seasons`` selects.

    Whole rows are read for these seasons only (see ``with_moves``).
    """
    return current_lines(with_moves(lines, seasons, LINE_KEY, "ingested_at")).where(seasons)


def touched_groups(lines: DataFrame, fresh: DataFrame, columns: list[str]) -> DataFrame:
    """Groups that ``fresh`` lines count in, and those that earlier deliveries of their plays counted in.

    A correction may move a line to another week, season or team, so the group it
    leaves changes as well. ``lines`` holds all deliveries known, the fresh ones included.
    """
    play = ["game_id", "play_id"]
    return lines.join(fresh.select(*play).distinct(), play, "left_semi").select(*columns).distinct()


def lines_of_groups(lines: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
    """Current lines of ``groups``: reduced over whole games first, so that a line that moved away stays away."""
    groups = groups.select(*key).distinct()
    games = lines.join(groups, key, "left_semi").select("game_id").distinct()
    return current_lines(lines.join(games, "game_id", "left_semi")).join(groups, key, "left_semi")


def seasons_between(lines: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows whose season lies in the inclusive range, whichever end comes first."""
    lo, hi = min(lo, hi), max(lo, hi)
    return lines.where(F.col("season").between(lo, hi))


def season_type_rows(lines: DataFrame, season_type: str) -> DataFrame:
    """Rows of the requested season type; ``REG+POST`` keeps both phases."""
    return lines.where(F.col("season_type").isin(*season_type_values(season_type)))


def _role_yards(role: str) -> Column:
    return F.sum(F.when(F.col("stat_role") == role, F.col("yards")))


def _epa_sum() -> Column:
    return F.sum(F.when(~F.isnan("epa"), F.col("epa")))


def player_measures() -> list[Column]:
    """Per-player measures over current lines, unfilled (null when nothing contributes)."""
    return [
        F.count_distinct("game_id").alias("games"),
        *[_role_yards(role).alias(name) for name, role in YARD_ROLES.items()],
        F.sum("return_yards").alias("return_yards"),
        F.sum("touchdown").cast("bigint").alias("touchdowns"),
        _epa_sum().alias("epa"),
    ]


def player_season_stats(current: DataFrame) -> DataFrame:
    """Unfilled per-player statistics per season and season type."""
    return (current.where(F.col("player_id").isNotNull())
            .groupBy("season", "season_type", "player_id")
            .agg(*player_measures()))


def season_stats(current: DataFrame, lo: int, hi: int, season_type: str) -> DataFrame:
    """Zero-filled per-player season statistics of a season range and type."""
    rows = season_type_rows(seasons_between(current, lo, hi), season_type)
    stats = (rows.where(F.col("player_id").isNotNull())
             .groupBy("season", "player_id").agg(*player_measures()))
    return zero_fill(stats)


def weekly_stats(current: DataFrame, lo: int, hi: int, season_type: str) -> DataFrame:
    """Zero-filled per-player weekly statistics of a season range and type."""
    rows = season_type_rows(seasons_between(current, lo, hi), season_type)
    stats = (rows.where(F.col("player_id").isNotNull())
             .groupBy("season", "week", "season_type", "player_id")
             .agg(*player_measures()[1:]))
    return zero_fill(stats)


def player_game_sums(current: DataFrame) -> DataFrame:
    """Unfilled measures per player and game, which add up to weekly and season statistics."""
    return (current.where(F.col("player_id").isNotNull())
            .groupBy("season", "week", "season_type", "player_id", "game_id").agg(*player_measures()[1:]))


def stats_of_games(game_sums: DataFrame, kind: str, season_type: str) -> DataFrame:
    """Zero-filled ``season`` or ``weekly`` statistics of a season type, from sums per game."""
    rows = season_type_rows(game_sums, season_type)
    sums = [F.sum(c).alias(c) for c in SEASON_MEASURES]
    if kind == "weekly":
        return zero_fill(rows.groupBy("season", "week", "season_type", "player_id").agg(*sums))
    return zero_fill(rows.groupBy("season", "player_id").agg(F.count_distinct("game_id").alias("games"), *sums))


def _filled_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _filled_role_yards(role: str) -> Column:
    return _filled_sum(F.when(F.col("stat_role") == role, F.col("yards")))


def player_game_logs(current: DataFrame) -> DataFrame:
    """One row per player and game with lines and yards by role.

    The player's team in a game is the team on most of their lines, ties to the
    alphabetically smallest; it is chosen after a first aggregation by team,
    so no group ever holds more than one row per team.
    """
    by_team = (current.where(F.col("player_id").isNotNull())
               .groupBy("game_id", "player_id", "team")
               .agg(F.max("season").alias("season"), F.max("week").alias("week"),
                    F.max("season_type").alias("season_type"),
                    F.count(F.lit(1)).alias("lines"),
                    *[_filled_role_yards(role).alias(name) for name, role in YARD_ROLES.items()],
                    _filled_sum(F.col("return_yards")).alias("return_yards"),
                    _filled_sum(F.col("touchdown")).alias("touchdowns")))
    return (by_team.groupBy("game_id", "player_id")
            .agg(F.max("season").alias("season"), F.max("week").alias("week"),
                 F.max("season_type").alias("season_type"),
                 F.min_by("team", F.struct(-F.col("lines"), F.col("team"))).alias("team"),
                 F.sum("lines").alias("lines"),
                 *[F.sum(name).alias(name) for name in
                   ["passing_yards", "rushing_yards", "receiving_yards", "return_yards", "touchdowns"]]))


def player_career_totals(current: DataFrame) -> DataFrame:
    """Career totals per player over all seasons and both season types."""
    return (current.where(F.col("player_id").isNotNull())
            .groupBy("player_id")
            .agg(F.min("season").alias("first_season"), F.max("season").alias("last_season"),
                 F.count_distinct("season").alias("seasons"),
                 F.count_distinct("game_id").alias("games"),
                 *[_filled_role_yards(role).alias(name) for name, role in YARD_ROLES.items()],
                 _filled_sum(F.col("return_yards")).alias("return_yards"),
                 _filled_sum(F.col("touchdown")).alias("touchdowns")))


def team_game_totals(current: DataFrame) -> DataFrame:
    """Offensive totals per team and game; a touchdown play counts once per team."""
    passer = F.col("stat_role") == "passer"
    return (current.groupBy("game_id", "team")
            .agg(F.max("season").alias("season"), F.max("week").alias("week"),
                 F.max("season_type").alias("season_type"),
                 _filled_role_yards("passer").alias("passing_yards"),
                 _filled_role_yards("rusher").alias("rushing_yards"),
                 F.count(F.when(passer & (F.col("sack") == 0), 1)).alias("pass_attempts"),
                 _filled_sum(F.when(passer, F.col("sack"))).alias("sacks_taken"),
                 _filled_sum(F.when(passer, F.col("interception"))).alias("interceptions_thrown"),
                 F.count_distinct(F.when(F.col("touchdown") == 1, F.col("play_id"))).alias("touchdowns")))


def team_season_totals(game_totals: DataFrame) -> DataFrame:
    """Team totals per season and season type, from the per-game totals."""
    sums = ["passing_yards", "rushing_yards", "pass_attempts", "sacks_taken",
            "interceptions_thrown", "touchdowns"]
    return (game_totals.groupBy("season", "season_type", "team")
            .agg(F.count(F.lit(1)).alias("games"), *[F.sum(c).cast("bigint").alias(c) for c in sums])
            .withColumn("yards_per_game",
                        (F.col("passing_yards") + F.col("rushing_yards")) / F.col("games")))


def fantasy_points_weekly(current: DataFrame) -> DataFrame:
    """Standard and point-per-reception fantasy points per player and week.

    Points are summed in hundredths as integers, so the result does not depend
    on the order in which partial sums meet.
    """
    role = F.col("stat_role")
    yards = F.coalesce(F.col("yards"), F.lit(0))
    td = F.col("touchdown")
    hundredths = (
        F.when(role == "passer", 4 * yards + 400 * td - 200 * F.col("interception"))
        .when(role.isin("rusher", "receiver"), 10 * yards + 600 * td)
        .when(role == "returner", 600 * td)
        .otherwise(0)
        - 200 * F.col("fumble_lost")
    )
    reception = (role == "receiver") & (F.col("complete_pass") == 1)
    return (current.where(F.col("player_id").isNotNull())
            .groupBy("season", "week", "player_id")
            .agg(F.count(F.when(reception, 1)).alias("receptions"),
                 F.sum(hundredths.cast("bigint")).alias("_h"))
            .select("season", "week", "player_id", "receptions",
                    (F.col("_h") / 100.0).alias("points"),
                    ((F.col("_h") + 100 * F.col("receptions")) / 100.0).alias("points_ppr")))


CURRENT_LINES_CTE = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_id, play_id, stat_role, player_id ORDER BY ingested_at DESC) AS rn
    FROM play_stats) t
  WHERE rn = 1)"""

# Reference SQL: unfilled per-player season statistics over current lines.
PLAYER_SEASON_STATS_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT season, season_type, player_id,
  count(DISTINCT game_id) AS games,
  sum(CASE WHEN stat_role = 'passer' THEN yards END)::BIGINT AS passing_yards,
  sum(CASE WHEN stat_role = 'rusher' THEN yards END)::BIGINT AS rushing_yards,
  sum(CASE WHEN stat_role = 'receiver' THEN yards END)::BIGINT AS receiving_yards,
  sum(return_yards)::BIGINT AS return_yards,
  sum(touchdown)::BIGINT AS touchdowns,
  sum(CASE WHEN NOT isnan(epa) THEN epa END) AS epa
FROM cur WHERE player_id IS NOT NULL
GROUP BY season, season_type, player_id"""

# Reference SQL: zero-filled season export over every season and both types.
SEASON_STATS_ALL_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT season, player_id,
  count(DISTINCT game_id) AS games,
  coalesce(sum(CASE WHEN stat_role = 'passer' THEN yards END), 0)::BIGINT AS passing_yards,
  coalesce(sum(CASE WHEN stat_role = 'rusher' THEN yards END), 0)::BIGINT AS rushing_yards,
  coalesce(sum(CASE WHEN stat_role = 'receiver' THEN yards END), 0)::BIGINT AS receiving_yards,
  coalesce(sum(return_yards), 0)::BIGINT AS return_yards,
  coalesce(sum(touchdown), 0)::BIGINT AS touchdowns,
  coalesce(sum(CASE WHEN NOT isnan(epa) THEN epa END), 0.0) AS epa
FROM cur WHERE player_id IS NOT NULL AND season BETWEEN 1999 AND 2025
GROUP BY season, player_id"""

# Reference SQL: zero-filled weekly export over every season and both types.
WEEKLY_STATS_ALL_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT season, week, season_type, player_id,
  coalesce(sum(CASE WHEN stat_role = 'passer' THEN yards END), 0)::BIGINT AS passing_yards,
  coalesce(sum(CASE WHEN stat_role = 'rusher' THEN yards END), 0)::BIGINT AS rushing_yards,
  coalesce(sum(CASE WHEN stat_role = 'receiver' THEN yards END), 0)::BIGINT AS receiving_yards,
  coalesce(sum(return_yards), 0)::BIGINT AS return_yards,
  coalesce(sum(touchdown), 0)::BIGINT AS touchdowns,
  coalesce(sum(CASE WHEN NOT isnan(epa) THEN epa END), 0.0) AS epa
FROM cur WHERE player_id IS NOT NULL AND season BETWEEN 1999 AND 2025
GROUP BY season, week, season_type, player_id"""

# Reference SQL: one row per player and game.
PLAYER_GAME_LOGS_SQL = f"""WITH {CURRENT_LINES_CTE},
t AS (SELECT game_id, player_id, team, count(*) AS n FROM cur WHERE player_id IS NOT NULL
      GROUP BY ALL),
pick AS (SELECT game_id, player_id, team FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY n DESC, team) AS r FROM t) WHERE r = 1)
SELECT c.game_id, c.player_id, max(c.season) AS season, max(c.week) AS week,
  max(c.season_type) AS season_type, any_value(p.team) AS team, count(*) AS lines,
  coalesce(sum(CASE WHEN stat_role = 'passer' THEN yards END), 0)::BIGINT AS passing_yards,
  coalesce(sum(CASE WHEN stat_role = 'rusher' THEN yards END), 0)::BIGINT AS rushing_yards,
  coalesce(sum(CASE WHEN stat_role = 'receiver' THEN yards END), 0)::BIGINT AS receiving_yards,
  coalesce(sum(return_yards), 0)::BIGINT AS return_yards,
  coalesce(sum(touchdown), 0)::BIGINT AS touchdowns
FROM cur c JOIN pick p USING (game_id, player_id)
GROUP BY c.game_id, c.player_id"""

# Reference SQL: career totals per player.
PLAYER_CAREER_TOTALS_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT player_id, min(season) AS first_season, max(season) AS last_season,
  count(DISTINCT season) AS seasons, count(DISTINCT game_id) AS games,
  coalesce(sum(CASE WHEN stat_role = 'passer' THEN yards END), 0)::BIGINT AS passing_yards,
  coalesce(sum(CASE WHEN stat_role = 'rusher' THEN yards END), 0)::BIGINT AS rushing_yards,
  coalesce(sum(CASE WHEN stat_role = 'receiver' THEN yards END), 0)::BIGINT AS receiving_yards,
  coalesce(sum(return_yards), 0)::BIGINT AS return_yards,
  coalesce(sum(touchdown), 0)::BIGINT AS touchdowns
FROM cur WHERE player_id IS NOT NULL GROUP BY player_id"""

# Reference SQL: offensive totals per team and game.
TEAM_GAME_TOTALS_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT game_id, team, max(season) AS season, max(week) AS week, max(season_type) AS season_type,
  coalesce(sum(CASE WHEN stat_role = 'passer' THEN yards END), 0)::BIGINT AS passing_yards,
  coalesce(sum(CASE WHEN stat_role = 'rusher' THEN yards END), 0)::BIGINT AS rushing_yards,
  count(CASE WHEN stat_role = 'passer' AND sack = 0 THEN 1 END) AS pass_attempts,
  coalesce(sum(CASE WHEN stat_role = 'passer' THEN sack END), 0)::BIGINT AS sacks_taken,
  coalesce(sum(CASE WHEN stat_role = 'passer' THEN interception END), 0)::BIGINT AS interceptions_thrown,
  count(DISTINCT CASE WHEN touchdown = 1 THEN play_id END) AS touchdowns
FROM cur GROUP BY game_id, team"""

# Reference SQL: team totals per season and season type.
TEAM_SEASON_TOTALS_SQL = f"""WITH g AS ({TEAM_GAME_TOTALS_SQL})
SELECT season, season_type, team, count(*) AS games,
  sum(passing_yards)::BIGINT AS passing_yards, sum(rushing_yards)::BIGINT AS rushing_yards,
  sum(pass_attempts)::BIGINT AS pass_attempts, sum(sacks_taken)::BIGINT AS sacks_taken,
  sum(interceptions_thrown)::BIGINT AS interceptions_thrown, sum(touchdowns)::BIGINT AS touchdowns,
  (sum(passing_yards) + sum(rushing_yards)) / count(*) AS yards_per_game
FROM g GROUP BY season, season_type, team"""

# Reference SQL: fantasy points per player and week.
FANTASY_POINTS_WEEKLY_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT season, week, player_id,
  count(CASE WHEN stat_role = 'receiver' AND complete_pass = 1 THEN 1 END) AS receptions,
  sum(CASE WHEN stat_role = 'passer' THEN 4 * coalesce(yards, 0) + 400 * touchdown - 200 * interception
           WHEN stat_role IN ('rusher', 'receiver') THEN 10 * coalesce(yards, 0) + 600 * touchdown
           WHEN stat_role = 'returner' THEN 600 * touchdown ELSE 0 END - 200 * fumble_lost) / 100.0 AS points,
  (sum(CASE WHEN stat_role = 'passer' THEN 4 * coalesce(yards, 0) + 400 * touchdown - 200 * interception
           WHEN stat_role IN ('rusher', 'receiver') THEN 10 * coalesce(yards, 0) + 600 * touchdown
           WHEN stat_role = 'returner' THEN 600 * touchdown ELSE 0 END - 200 * fumble_lost)
   + 100 * count(CASE WHEN stat_role = 'receiver' AND complete_pass = 1 THEN 1 END)) / 100.0 AS points_ppr
FROM cur WHERE player_id IS NOT NULL GROUP BY season, week, player_id"""

# Reference SQL: rows of an inclusive season range, here the whole history.
SEASON_RANGE_ALL_SQL = "SELECT * FROM play_stats WHERE season BETWEEN 1999 AND 2025"

# Reference SQL: rows of both season types.
SEASON_TYPE_BOTH_SQL = "SELECT * FROM play_stats WHERE season_type IN ('REG', 'POST')"


def season_stats_sql(types: tuple[str, ...] = ("REG", "POST"), lo: int = 1999, hi: int = 2025) -> str:
    """Reference SQL of the zero-filled season export for a season range and row types."""
    kinds = ", ".join(f"'{t}'" for t in types)
    return f"""WITH {CURRENT_LINES_CTE}
SELECT season, player_id,
  count(DISTINCT game_id) AS games,
  coalesce(sum(CASE WHEN stat_role = 'passer' THEN yards END), 0)::BIGINT AS passing_yards,
  coalesce(sum(CASE WHEN stat_role = 'rusher' THEN yards END), 0)::BIGINT AS rushing_yards,
  coalesce(sum(CASE WHEN stat_role = 'receiver' THEN yards END), 0)::BIGINT AS receiving_yards,
  coalesce(sum(return_yards), 0)::BIGINT AS return_yards,
  coalesce(sum(touchdown), 0)::BIGINT AS touchdowns,
  coalesce(sum(CASE WHEN NOT isnan(epa) THEN epa END), 0.0) AS epa
FROM cur WHERE player_id IS NOT NULL AND season BETWEEN {lo} AND {hi} AND season_type IN ({kinds})
GROUP BY season, player_id"""


_PLAY_STATS_ORDER = ["game_id", "play_id", "season", "week", "season_type", "play_ts", "qtr", "down", "ydstogo",
                     "yardline_100", "team", "player_id", "player_name", "play_type", "stat_role", "yards",
                     "return_yards", "complete_pass", "touchdown", "interception", "fumble_lost", "sack", "epa",
                     "play_desc", "ingested_at"]
_INTEGER_FILLED = {"game_id", "play_id", "qtr", "down", "ydstogo", "yardline_100", "player_id", "yards",
                   "return_yards", "complete_pass", "touchdown", "interception", "fumble_lost", "sack"}


def _filled_column_sql(c: str) -> str:
    if c in _INTEGER_FILLED:
        return f"coalesce({c}, 0) AS {c}"
    if c == "epa":
        return "CASE WHEN isnan(epa) THEN 0.0 ELSE coalesce(epa, 0.0) END AS epa"
    return c


# Reference SQL: every stat line with unprotected numeric columns zero-filled.
ZERO_FILL_SQL = "SELECT " + ", ".join(_filled_column_sql(c) for c in _PLAY_STATS_ORDER) + " FROM play_stats"

# Reference SQL: the season export of 2018 to 2025, regular season only.
SEASON_REFRESH_SQL = season_stats_sql(("REG",), 2018, 2025)

# Reference SQL: the resumable export's final manifest for the whole history, both types.
SEASON_EXPORT_RESUME_SQL = f"""WITH s AS ({season_stats_sql()}),
n AS (SELECT season, count(*) AS n FROM s GROUP BY season),
r AS (SELECT unnest(range(1999, 2026))::INTEGER AS season)
SELECT r.season, CASE WHEN n.n > 0 THEN 'ok' ELSE 'empty' END AS status, coalesce(n.n, 0)::BIGINT AS n_rows,
  CASE WHEN n.n > 0 THEN 'season_data_' || r.season || '_REG+POST.csv' END AS file_name
FROM r LEFT JOIN n USING (season)"""

# Reference SQL: current lines of valid stat lines, as the loads store them.
CURRENT_VALID_LINES_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY game_id, play_id, stat_role, player_id ORDER BY ingested_at DESC) AS rn
  FROM play_stats
  WHERE game_id IS NOT NULL AND play_id IS NOT NULL AND season IS NOT NULL AND week IS NOT NULL
    AND stat_role IS NOT NULL AND ingested_at IS NOT NULL AND season_type IN ('REG', 'POST')) t
WHERE rn = 1"""

# Reference SQL: seasons 1999 to 2026 without postseason lines.
EMPTY_SEASONS_POST_SQL = """SELECT unnest(range(1999, 2027))::INTEGER AS season
EXCEPT SELECT DISTINCT season FROM play_stats WHERE season_type = 'POST' AND player_id IS NOT NULL"""

# Reference SQL: rows each export would write per season.
SEASON_ROW_COUNTS_SQL = f"""WITH {CURRENT_LINES_CTE},
p AS (SELECT * FROM cur WHERE player_id IS NOT NULL)
SELECT 'season_stats' AS dataset, season, count(DISTINCT player_id) AS n_rows FROM p GROUP BY season
UNION ALL
SELECT 'weekly_stats', season, count(*) FROM (SELECT DISTINCT season, week, season_type, player_id FROM p) GROUP BY season
UNION ALL
SELECT 'roster', season, count(*) FROM rosters GROUP BY season
UNION ALL
SELECT 'schedule', season, count(DISTINCT game_id) FROM games GROUP BY season"""


def player_week_stats(current: DataFrame) -> DataFrame:
    """Unfilled per-player statistics per season, week and season type."""
    return (current.where(F.col("player_id").isNotNull())
            .groupBy("season", "week", "season_type", "player_id")
            .agg(*player_measures()[1:]))


# Reference SQL: unfilled per-player weekly statistics.
PLAYER_WEEK_STATS_SQL = f"""WITH {CURRENT_LINES_CTE}
SELECT season, week, season_type, player_id,
  sum(CASE WHEN stat_role = 'passer' THEN yards END)::BIGINT AS passing_yards,
  sum(CASE WHEN stat_role = 'rusher' THEN yards END)::BIGINT AS rushing_yards,
  sum(CASE WHEN stat_role = 'receiver' THEN yards END)::BIGINT AS receiving_yards,
  sum(return_yards)::BIGINT AS return_yards,
  sum(touchdown)::BIGINT AS touchdowns,
  sum(CASE WHEN NOT isnan(epa) THEN epa END) AS epa
FROM cur WHERE player_id IS NOT NULL
GROUP BY season, week, season_type, player_id"""

# Reference SQL: manifest of the whole-history season export with both types.
EXPORT_MANIFEST_SQL = f"SELECT *, NULL::VARCHAR AS error FROM ({SEASON_EXPORT_RESUME_SQL})"
