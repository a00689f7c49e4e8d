"""Export requests: validate a table of raw requests and run the valid ones.

Validation is one pass of column expressions over the request table. Running
groups the valid requests by (kind, season type) - at most twelve groups,
however many requests there are - and runs one export job per group over the
seasons any of its requests asked for, so requests sharing outputs share the
work. Each request then gets its manifest rows by a join; requested seasons
without data are empty.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions.args import (EXPORT_KINDS, SEASON_TYPE_ERROR, SEASONS_ERROR, season_type_check,
                                   seasons_bounds)
from huddle.operators.games import current_games_of
from huddle.operators.lines import current_lines_of, player_game_sums, stats_of_games
from huddle.operators.rosters import project_roster, require_columns
from huddle.plans.export import export_seasons
from huddle.session import settled
from huddle.sources.tables import ROSTER_EXPORT_COLUMNS

SEASON_BLOCK = 10_000  # seasons expanded at once
log = logging.getLogger(__name__)


def is_read_failure(failed: Exception) -> bool:
    """Whether a job failed because an input file can't be read."""
    return "FAILED_READ_FILE" in str(failed)


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request: validity, season range and type, or an error message."""
    kind = F.col("kind")
    seasons_ok, lo, hi = seasons_bounds(F.col("seasons_arg"))
    type_ok, season_type = season_type_check(kind, F.col("season_type_arg"))
    kind_ok = kind.isin(*EXPORT_KINDS)
    valid = kind_ok & seasons_ok & type_ok
    error = (F.when(~kind_ok, F.lit("unknown export kind"))
             .when(~seasons_ok, F.lit(SEASONS_ERROR))
             .when(~type_ok, F.lit(SEASON_TYPE_ERROR)))
    return requests.select(
        "request_id", "kind", valid.alias("valid"),
        F.when(valid, lo).alias("season_lo"), F.when(valid, hi).alias("season_hi"),
        F.when(valid, season_type).alias("season_type"), F.when(~valid, error).alias("error"))


def requested_seasons(valid: DataFrame) -> DataFrame:
    """One row per valid request and season of its range, expanded in two steps to keep arrays short."""
    lo, hi = F.col("season_lo").cast("bigint"), F.col("season_hi").cast("bigint")
    blocks = valid.withColumns({"_hi": hi, "_from": F.explode(F.sequence(lo, hi, F.lit(SEASON_BLOCK)))})
    last = F.least("_hi", F.col("_from") + SEASON_BLOCK - 1)
    return blocks.select("request_id", "kind", "season_type",
                         F.explode(F.sequence("_from", last).cast("array<int>")).alias("season"))


def seasons_to_export(valid: DataFrame, lines: DataFrame, rosters: DataFrame, games: DataFrame) -> DataFrame:
    """(kind, season_type, seasons): the seasons that have data and that any request asks for."""
    sources = {"season": lines, "weekly": lines, "roster": rosters, "schedule": games}
    present = None
    for kind, rows in sources.items():
        found = rows.select(F.lit(kind).alias("kind"), "season").distinct()
        present = found if present is None else present.unionByName(found)
    ranges = valid.select("kind", "season_type", "season_lo", "season_hi").distinct()
    asked = present.join(ranges, "kind").where(F.col("season").between(F.col("season_lo"), F.col("season_hi")))
    return asked.groupBy("kind", "season_type").agg(F.array_sort(F.collect_set("season")).alias("seasons"))


def run_requests(requests: DataFrame, lines: DataFrame, rosters: DataFrame, games: DataFrame,
                 out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run every valid request; return (per request and season manifest, validation).

    The stat lines are deduplicated and summed per player and game once; all
    season and weekly exports add up from there.
    """
    require_columns(rosters, ROSTER_EXPORT_COLUMNS)
    checked = validate_requests(requests).checkpoint()
    valid = checked.where("valid")
    # One row per (kind, type) with the seasons that exist: short, however long the requested ranges are.
    groups = seasons_to_export(valid, lines, rosters, games).collect()
    spark = requests.sparkSession

    wanted = sorted({s for g in groups if g["kind"] in ("season", "weekly") for s in g["seasons"]})
    game_sums = player_game_sums(current_lines_of(lines, F.col("season").isin(*wanted)))
    unreadable = False
    if wanted:
        try:
            game_sums = settled(game_sums)
        except (PySparkException, Py4JJavaError) as failed:
            if not is_read_failure(failed):
                raise
            log.error("the stat lines can't be read: %s", str(failed).splitlines()[0])
            unreadable = True  # recorded for the statistics exports; the others go on

    def run_group(g) -> list:
        kind, seasons = g["kind"], list(g["seasons"])
        if kind in ("season", "weekly"):
            if unreadable:
                return [(kind, g["season_type"], season, "error", 0, None) for season in seasons]
            of_seasons = game_sums.where(F.col("season").isin(*seasons))
            data = stats_of_games(of_seasons, kind, g["season_type"])
        elif kind == "roster":
            data = project_roster(rosters).where(F.col("season").isin(*seasons))
        else:
            data = current_games_of(games, F.col("season").isin(*seasons))
        res = export_seasons(data, out_dir, kind, min(seasons), max(seasons), g["season_type"],
                             only=seasons, materialize=kind == "schedule")
        # One manifest row per exported season: a short list.
        return [(kind, g["season_type"], r["season"], r["status"], r["n_rows"], r["file_name"])
                for r in res.manifest.collect()]

    # The groups, twelve at most, write different outputs, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(groups))) as pool:
        done_rows = [row for rows in pool.map(run_group, groups) for row in rows]
    done = spark.createDataFrame(
        done_rows, "kind STRING, season_type STRING, season INT, status STRING, n_rows BIGINT, file_name STRING")
    asked = requested_seasons(valid)
    key = ((asked["kind"] == done["kind"]) & (asked["season"] == done["season"]) &
           asked["season_type"].eqNullSafe(done["season_type"]))
    out = asked.join(done, key, "left").select(
        asked["request_id"], asked["season"], F.coalesce(done["status"], F.lit("empty")).alias("status"),
        F.coalesce(done["n_rows"], F.lit(0)).cast("bigint").alias("n_rows"), done["file_name"])
    return out, checked


def request_totals(manifest: DataFrame) -> DataFrame:
    """Seasons processed, outputs written and records written per request."""
    ok = F.col("status") == "ok"
    return manifest.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("seasons_processed"),
        F.count(F.when(ok, 1)).alias("files_created"),
        F.coalesce(F.sum(F.when(ok, F.col("n_rows"))), F.lit(0)).cast("bigint").alias("total_records"))


# Reference SQL: request validation (DuckDB regular expressions).
EXPORT_REQUEST_VALIDATION_SQL = r"""WITH p AS (
  SELECT request_id, kind, coalesce(seasons_arg, '2025') AS s, season_type_arg AS t,
         regexp_matches(coalesce(seasons_arg, '2025'), '^ *([0-9]+) *(: *([0-9]+) *)?$') AS ok_s
  FROM export_requests),
q AS (
  SELECT *, TRY_CAST(regexp_extract(s, '^ *([0-9]+) *(: *([0-9]+) *)?$', 1) AS INTEGER) AS a,
         CASE WHEN regexp_extract(s, '^ *([0-9]+) *(: *([0-9]+) *)?$', 3) = ''
              THEN TRY_CAST(regexp_extract(s, '^ *([0-9]+) *(: *([0-9]+) *)?$', 1) AS INTEGER)
              ELSE TRY_CAST(regexp_extract(s, '^ *([0-9]+) *(: *([0-9]+) *)?$', 3) AS INTEGER) END AS b,
         CASE WHEN kind IN ('season', 'weekly') THEN coalesce(t, 'REG') IN ('REG', 'POST', 'REG+POST')
              ELSE true END AS ok_t
  FROM p),
v AS (SELECT *, kind IN ('season', 'weekly', 'roster', 'schedule') AND ok_s AND a IS NOT NULL
                AND b IS NOT NULL AND ok_t AS valid FROM q)
SELECT request_id, kind, valid,
  CASE WHEN valid THEN least(a, b) END AS season_lo, CASE WHEN valid THEN greatest(a, b) END AS season_hi,
  CASE WHEN valid AND kind IN ('season', 'weekly') THEN coalesce(t, 'REG') END AS season_type,
  CASE WHEN kind NOT IN ('season', 'weekly', 'roster', 'schedule') THEN 'unknown export kind'
       WHEN NOT (ok_s AND a IS NOT NULL AND b IS NOT NULL) THEN '""" + SEASONS_ERROR + """'
       WHEN NOT ok_t THEN '""" + SEASON_TYPE_ERROR + """' END AS error
FROM v"""
