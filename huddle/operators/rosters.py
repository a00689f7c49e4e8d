"""Roster operators: the export projection, season matching and roster checks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huddle.functions.components import connected_components
from huddle.functions.text import id_text, player_key, squeeze_name, strip_ws
from huddle.sources.tables import ROSTER_EXPORT_COLUMNS

# External id columns that identify a person across systems.
ID_COLUMNS = ["gsis_id", "espn_id", "sportradar_id", "yahoo_id", "rotowire_id", "pff_id",
              "pfr_id", "fantasy_data_id", "sleeper_id", "esb_id", "smart_id"]


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""


def require_columns(df: DataFrame, columns: list[str]) -> None:
    """Fail before any work if ``df`` lacks one of ``columns`` (exact names)."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"input lacks required columns: {', '.join(missing)}")


def project_roster(rosters: DataFrame) -> DataFrame:
    """The 30 export columns in their fixed order; other columns are dropped."""
    require_columns(rosters, ROSTER_EXPORT_COLUMNS)
    return rosters.select(*[F.col(f"`{c}`") for c in ROSTER_EXPORT_COLUMNS])


def roster_season_choice(rosters: DataFrame) -> DataFrame:
    """The one roster row that describes a player in a season.

    Among rows whose trimmed ``gsis_id`` names the player, take the largest
    week, then the latest load, then the smallest team, position and name.
    A player has only a few rows per season, so the window groups are small.
    """
    keyed = rosters.withColumn("_pid", player_key(F.col("gsis_id"))).where(F.col("_pid").isNotNull())
    w = Window.partitionBy("season", "_pid").orderBy(
        F.col("week").desc_nulls_last(), F.col("loaded_at").desc_nulls_last(),
        F.col("team").asc_nulls_last(), F.col("position").asc_nulls_last(),
        F.col("full_name").asc_nulls_last())
    return keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def season_stats_with_roster(stats: DataFrame, rosters: DataFrame) -> DataFrame:
    """Player-season statistics with the player's roster name, position and team."""
    chosen = roster_season_choice(rosters).select(
        "season", F.col("_pid"),
        squeeze_name(F.col("full_name")).alias("full_name"),
        "position", F.col("team").alias("roster_team"), "birth_date")
    joined = stats.withColumn("_pid", id_text(F.col("player_id"))).join(chosen, ["season", "_pid"], "left")
    measure_cols = [c for c in stats.columns if c not in ("season", "player_id")]
    return joined.select("season", "player_id", "full_name", "position", "roster_team",
                         *measure_cols, "birth_date")


def jersey_conflicts(rosters: DataFrame) -> DataFrame:
    """Team, season and jersey numbers held by more than one player."""
    rows = (rosters.dropDuplicates()
            .withColumn("_pid", player_key(F.col("gsis_id")))
            .where(F.col("_pid").isNotNull() & F.col("jersey_number").isNotNull())
            .select("season", "team", "jersey_number", "_pid").distinct())
    return (rows.groupBy("season", "team", "jersey_number")
            .agg(F.count(F.lit(1)).alias("players"),
                 F.array_join(F.array_sort(F.collect_list("_pid")), ",").alias("gsis_ids"))
            .where(F.col("players") > 1))


def roster_status_report(rosters: DataFrame) -> DataFrame:
    """Roster size per team, season and status after removing exact duplicates."""
    rows = rosters.dropDuplicates()
    return (rows.groupBy("season", "team", "status")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(player_key(F.col("gsis_id"))).alias("players"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY years_exp)").cast("int")
                 .alias("median_years_exp")))


def roster_history(rosters: DataFrame) -> DataFrame:
    """One row per unbroken spell of a player's team, position, status and jersey."""
    attrs = ["team", "position", "status", "jersey_number"]
    rows = (rosters.dropDuplicates()
            .withColumn("gsis_id", player_key(F.col("gsis_id")))
            .where(F.col("gsis_id").isNotNull())
            .select("gsis_id", "season", "week", "loaded_at", *attrs))
    order = [F.col("season").asc_nulls_first(), F.col("week").asc_nulls_first(),
             F.col("loaded_at").asc_nulls_first(), *[F.col(a).asc_nulls_first() for a in attrs]]
    w = Window.partitionBy("gsis_id").orderBy(*order)
    same = None
    for a in attrs:
        eq = F.col(a).eqNullSafe(F.lag(a).over(w))
        same = eq if same is None else same & eq
    flagged = rows.withColumn("_new", F.when(F.row_number().over(w) == 1, 1)
                              .when(same, 0).otherwise(1))
    running = Window.partitionBy("gsis_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    spells = flagged.withColumn("_spell", F.sum("_new").over(running))
    starts = spells.where(F.col("_new") == 1).select(
        "gsis_id", "_spell", F.col("season").alias("valid_from_season"),
        F.col("week").alias("valid_from_week"), *attrs)
    ws = Window.partitionBy("gsis_id").orderBy("_spell")
    return starts.select(
        "gsis_id", "valid_from_season", "valid_from_week",
        F.lead("valid_from_season").over(ws).alias("valid_to_season"),
        F.lead("valid_from_week").over(ws).alias("valid_to_week"),
        *attrs,
        F.lead("_spell").over(ws).isNull().alias("is_current"))


def players_missing_from_roster(current: DataFrame, rosters: DataFrame) -> DataFrame:
    """Players with stat lines in a season and no roster row for that season."""
    keys = (rosters.select("season", player_key(F.col("gsis_id")).alias("_pid"))
            .where(F.col("_pid").isNotNull()).distinct())
    per = (current.where(F.col("player_id").isNotNull())
           .groupBy("season", "player_id")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.array_join(F.array_sort(F.collect_set("team")), ",").alias("teams")))
    return (per.withColumn("_pid", id_text(F.col("player_id")))
            .join(keys, ["season", "_pid"], "left_anti")
            .select("season", "player_id", "lines", "teams"))


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(c):
    """Unicode NFC form of a string column, vectorised over Arrow batches.

    Spark has no built-in Unicode normalisation; this small helper runs on
    the distinct names only.
    """
    return _nfc(c)


def player_name_variants(lines: DataFrame, rosters: DataFrame) -> DataFrame:
    """Players whose stat-line or roster names come in more than one spelling."""
    stat = (lines.where(F.col("player_id").isNotNull())
            .groupBy("player_id").agg(F.count_distinct("player_name").alias("stat_names")))
    names = (rosters.select(player_key(F.col("gsis_id")).alias("_pid"), "full_name")
             .where(F.col("_pid").isNotNull() & F.col("full_name").isNotNull()).distinct())
    normalized = names.withColumn(
        "_norm", nfc(F.lower(squeeze_name(F.col("full_name")))))
    roster = (normalized.groupBy("_pid")
              .agg(F.count_distinct("full_name").alias("roster_names"),
                   F.count_distinct("_norm").alias("normalized_roster_names")))
    out = (stat.withColumn("_pid", id_text(F.col("player_id")))
           .join(roster, "_pid", "left")
           .select("player_id", "stat_names",
                   F.coalesce("roster_names", F.lit(0)).cast("bigint").alias("roster_names"),
                   F.coalesce("normalized_roster_names", F.lit(0)).cast("bigint")
                   .alias("normalized_roster_names")))
    return out.where((F.col("stat_names") > 1) | (F.col("roster_names") > 1))


def id_nodes(rosters: DataFrame) -> DataFrame:
    """Each roster row's external ids as ``column:value`` node labels."""
    present = [c for c in ID_COLUMNS if c in rosters.columns]
    labels = F.array_compact(F.array(*[
        F.when(strip_ws(F.col(c)).isNotNull(), F.concat(F.lit(c + ":"), strip_ws(F.col(c))))
        for c in present]))
    return rosters.select(F.array_distinct(labels).alias("ids")).where(F.size("ids") > 0)


def connected_ids(rosters: DataFrame) -> DataFrame:
    """Connected components of the id graph: (node, label, component_size).

    Each roster row links its ids as a star around the row's smallest id, so
    links grow linearly with rows rather than with pairs. The label is the
    component's smallest id.
    """
    rows = id_nodes(rosters)
    links = rows.select(F.array_min("ids").alias("a"), F.explode("ids").alias("b"))
    labels = (rows.select(F.explode("ids").alias("node")).distinct()
              .join(connected_components(links, "a", "b"), "node", "left")
              .select("node", F.coalesce("component", "node").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label")


def player_id_crosswalk(rosters: DataFrame) -> DataFrame:
    """Every external id with the person (id component) it belongs to."""
    comps = connected_ids(rosters)
    return comps.select(
        F.substring_index("node", ":", 1).alias("id_system"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("id_value"),
        F.col("label").alias("person_key"),
        "component_size")


# Reference SQL: the 30 roster export columns of every row.
ROSTER_PROJECTION_SQL = "SELECT " + ", ".join(ROSTER_EXPORT_COLUMNS) + " FROM rosters"

# Reference SQL: jersey numbers shared by different players.
JERSEY_CONFLICTS_SQL = """WITH r AS (SELECT DISTINCT * FROM rosters),
k AS (SELECT DISTINCT season, team, jersey_number, trim(gsis_id) AS pid FROM r
      WHERE gsis_id IS NOT NULL AND jersey_number IS NOT NULL)
SELECT season, team, jersey_number, count(*) AS players, string_agg(pid, ',' ORDER BY pid) AS gsis_ids
FROM k GROUP BY season, team, jersey_number HAVING count(*) > 1"""

# Reference SQL: stat-line players without a roster row that season.
PLAYERS_MISSING_FROM_ROSTER_SQL = """WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_id, play_id, stat_role, player_id ORDER BY ingested_at DESC) AS rn
    FROM play_stats) t WHERE rn = 1),
per AS (SELECT season, player_id, count(*) AS lines, string_agg(DISTINCT team, ',' ORDER BY team) AS teams
        FROM cur WHERE player_id IS NOT NULL GROUP BY season, player_id)
SELECT * FROM per WHERE NOT EXISTS (
  SELECT 1 FROM rosters r WHERE r.season = per.season AND trim(r.gsis_id) = CAST(per.player_id AS VARCHAR))"""

# Reference SQL: roster size by status.
ROSTER_STATUS_REPORT_SQL = """WITH r AS (SELECT DISTINCT * FROM rosters)
SELECT season, team, status, count(*) AS rows, count(DISTINCT trim(gsis_id)) AS players,
  quantile_disc(years_exp, 0.5)::INTEGER AS median_years_exp
FROM r GROUP BY season, team, status"""

# Reference SQL: the roster round trip keeps values; the text NA reads back as null.
CSV_ROUNDTRIP_SQL = "SELECT " + ", ".join(
    f"NULLIF({c}, 'NA') AS {c}" if c not in (
        "season", "jersey_number", "birth_date", "height", "weight", "years_exp", "week") else c
    for c in ROSTER_EXPORT_COLUMNS) + " FROM rosters"

# Reference SQL: the roster export over the whole history.
ROSTER_EXPORT_SQL = ROSTER_PROJECTION_SQL + " WHERE season BETWEEN 1999 AND 2025"

# Reference SQL: distinct roster rows, as the roster load stores them.
ROSTER_INGEST_SQL = "SELECT DISTINCT * FROM rosters"

# Reference SQL: name spellings per player.
PLAYER_NAME_VARIANTS_SQL = r"""WITH s AS (SELECT player_id, count(DISTINCT player_name) AS stat_names
           FROM play_stats WHERE player_id IS NOT NULL GROUP BY player_id),
n AS (SELECT DISTINCT trim(gsis_id) AS pid, full_name FROM rosters WHERE gsis_id IS NOT NULL AND full_name IS NOT NULL),
r AS (SELECT pid, count(DISTINCT full_name) AS roster_names,
        count(DISTINCT nfc_normalize(lower(regexp_replace(trim(full_name), '\s+', ' ', 'g')))) AS normalized_roster_names
      FROM n GROUP BY pid)
SELECT s.player_id, s.stat_names, coalesce(r.roster_names, 0) AS roster_names,
  coalesce(r.normalized_roster_names, 0) AS normalized_roster_names
FROM s LEFT JOIN r ON r.pid = CAST(s.player_id AS VARCHAR)
WHERE s.stat_names > 1 OR coalesce(r.roster_names, 0) > 1"""


DIRECTORY_TEXT = ["position", "team", "college", "espn_id", "sportradar_id", "yahoo_id", "rotowire_id", "pff_id",
                  "pfr_id", "fantasy_data_id", "sleeper_id", "esb_id"]
DIRECTORY_COLUMNS = ["full_name", "birth_date", "position", "team", "height", "weight", "college", *DIRECTORY_TEXT[3:]]


def player_directory(rosters: DataFrame) -> DataFrame:
    """One record per roster player, each column from the player's latest row that has a value for it.

    Rows are merged column by column, so a later row with gaps never erases what
    an earlier one told. Later means season, then week, then time of loading; of
    values that still differ, the smallest counts. Players are aggregated before
    the shuffle, and repeated rows change nothing.
    """
    def text(c: Column) -> Column:
        return F.nullif(strip_ws(c), F.lit(""))

    known = rosters.withColumns({
        "gsis_id": text(F.col("gsis_id")), "full_name": text(nfc(squeeze_name(F.col("full_name")))),
        **{c: text(F.col(c)) for c in DIRECTORY_TEXT}})
    # Ascending, so that the latest row comes first and then the smallest value; a missing week comes last.
    order = [(-F.col("season")).alias("s"), F.coalesce(-F.col("week").cast("bigint"), F.lit(2**40)).alias("w"),
             F.coalesce(-F.unix_micros("loaded_at"), F.lit(2**62)).alias("l")]

    def latest(c: str) -> Column:
        return F.min(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("value"))))["value"].alias(c)

    return (known.where(F.col("gsis_id").isNotNull()).groupBy("gsis_id")
            .agg(*map(latest, DIRECTORY_COLUMNS), F.min("season").alias("first_season"),
                 F.max("season").alias("last_season")))


def _latest_sql(column: str, value: str) -> str:
    order = f"season DESC, week DESC NULLS LAST, loaded_at DESC, {value}"
    return f"first({value} ORDER BY {order}) FILTER ({value} IS NOT NULL) AS {column}"


# Reference SQL: every column's first value in order of recency.
PLAYER_DIRECTORY_SQL = """SELECT trim(gsis_id) AS gsis_id, {columns}, min(season) AS first_season,
  max(season) AS last_season
FROM rosters WHERE trim(gsis_id) <> '' GROUP BY trim(gsis_id)""".format(columns=", ".join(
    _latest_sql(c, {"full_name": r"nullif(nfc_normalize(regexp_replace(trim(full_name), '\s+', ' ', 'g')), '')",
                    **{t: f"nullif(trim({t}), '')" for t in DIRECTORY_TEXT}}.get(c, c)) for c in DIRECTORY_COLUMNS))
