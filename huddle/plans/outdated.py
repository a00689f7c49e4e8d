"""Which exported files are older than the data they draw on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions.args import STATS_KINDS
from huddle.operators.lines import CURRENT_LINES_CTE
from huddle.plans.export import FILE_PREFIXES
from huddle.plans.requests import EXPORT_REQUEST_VALIDATION_SQL, validate_requests


def latest_arrivals(current: DataFrame, rosters: DataFrame, current_games: DataFrame) -> DataFrame:
    """(kind, season, season_type, data_changed_at): the latest arrival among the rows each export file draws on.

    A season's statistics that a requested type covers are traced to the lines of
    one phase or of both. The table has a few rows per season, whatever the feeds hold.
    """
    covers = F.array(F.col("season_type"), F.lit("REG+POST"))
    stats = (current.where(F.col("player_id").isNotNull()).groupBy("season", "season_type")
             .agg(F.max("ingested_at").alias("at"))
             .select("season", F.explode(covers).alias("season_type"), "at")
             .groupBy("season", "season_type").agg(F.max("at").alias("data_changed_at")))
    found = stats.select(F.explode(F.array(*map(F.lit, STATS_KINDS))).alias("kind"), "*")
    for kind, rows, stamp in (("roster", rosters, "loaded_at"), ("schedule", current_games, "updated_at")):
        found = found.unionByName(rows.groupBy("season").agg(F.max(stamp).alias("data_changed_at")).select(
            F.lit(kind).alias("kind"), "season", F.lit(None).cast("string").alias("season_type"), "data_changed_at"))
    return found


def outdated_exports(requests: DataFrame, current: DataFrame, rosters: DataFrame, current_games: DataFrame) -> DataFrame:
    """Every file a valid request got, with its holder, and whether newer data has arrived since.

    A file exists for each requested season that has rows to write. Requests meet
    the short table of arrivals, never the feeds, so a range of any length costs
    no more than the seasons that exist.
    """
    asked = requests.join(validate_requests(requests).where("valid").select(
        "request_id", "season_lo", "season_hi", F.col("season_type").alias("asked_type")), "request_id")
    files = asked.join(latest_arrivals(current, rosters, current_games), "kind").where(
        F.col("season").between(F.col("season_lo"), F.col("season_hi"))
        & F.col("season_type").eqNullSafe(F.col("asked_type")))
    prefix = F.element_at(F.create_map(*[F.lit(x) for pair in FILE_PREFIXES.items() for x in pair]), F.col("kind"))
    file_name = F.concat(F.concat_ws("_", F.concat(prefix, "season"), "season_type"), F.lit(".csv"))
    return files.select("request_id", "season", file_name.alias("file_name"), "requested_by", "requested_at",
                        "data_changed_at", (F.col("data_changed_at") > F.col("requested_at")).alias("outdated"))


# Reference SQL: each kind of file traced to its rows on its own, for the requests that pass the validation.
OUTDATED_EXPORTS_SQL = f"""WITH {CURRENT_LINES_CTE},
v AS (SELECT * FROM ({EXPORT_REQUEST_VALIDATION_SQL}) WHERE valid),
lt AS (SELECT season, season_type, ingested_at AS at FROM cur WHERE player_id IS NOT NULL),
c AS (SELECT v.request_id, v.season_type, v.kind, lt.season, max(lt.at) AS at
  FROM v JOIN lt ON v.kind IN ('season', 'weekly') AND lt.season BETWEEN v.season_lo AND v.season_hi
    AND contains(v.season_type, lt.season_type) GROUP BY ALL
  UNION ALL SELECT v.request_id, NULL, v.kind, r.season, max(r.loaded_at)
  FROM v JOIN rosters r ON v.kind = 'roster' AND r.season BETWEEN v.season_lo AND v.season_hi GROUP BY ALL
  UNION ALL SELECT v.request_id, NULL, v.kind, g.season, max(g.updated_at)
  FROM v JOIN games g ON v.kind = 'schedule' AND g.season BETWEEN v.season_lo AND v.season_hi GROUP BY ALL)
SELECT c.request_id, c.season,
  CASE c.kind WHEN 'season' THEN 'season_data_' WHEN 'weekly' THEN 'weekly_data_' WHEN 'roster' THEN 'roster_data_'
    ELSE 'schedule_data_' END || c.season || coalesce('_' || c.season_type, '') || '.csv' AS file_name,
  e.requested_by, e.requested_at, c.at AS data_changed_at, c.at > e.requested_at AS outdated
FROM c JOIN export_requests e USING (request_id)"""
