"""Declared schemas of the input feeds and the readers that apply them.

Readers always pass a declared schema, so a file that drifts from it fails or
is cast at the scan instead of changing the column types silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from huddle.session import join_path

PLAY_STATS_SCHEMA = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("play_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("season_type", T.StringType()),
    T.StructField("play_ts", T.TimestampType()),
    T.StructField("qtr", T.IntegerType()),
    T.StructField("down", T.IntegerType()),
    T.StructField("ydstogo", T.IntegerType()),
    T.StructField("yardline_100", T.IntegerType()),
    T.StructField("team", T.StringType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("play_type", T.StringType()),
    T.StructField("stat_role", T.StringType()),
    T.StructField("yards", T.LongType()),
    T.StructField("return_yards", T.LongType()),
    T.StructField("complete_pass", T.IntegerType()),
    T.StructField("touchdown", T.IntegerType()),
    T.StructField("interception", T.IntegerType()),
    T.StructField("fumble_lost", T.IntegerType()),
    T.StructField("sack", T.IntegerType()),
    T.StructField("epa", T.DoubleType()),
    T.StructField("play_desc", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

GAMES_SCHEMA = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("game_type", T.StringType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("gameday", T.DateType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("gametime", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("away_score", T.IntegerType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("home_score", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("overtime", T.IntegerType()),
    T.StructField("roof", T.StringType()),
    T.StructField("surface", T.StringType()),
    T.StructField("temp", T.IntegerType()),
    T.StructField("wind", T.IntegerType()),
    T.StructField("stadium", T.StringType()),
    T.StructField("referee", T.StringType()),
    T.StructField("home_coach", T.StringType()),
    T.StructField("away_coach", T.StringType()),
    T.StructField("spread_line", T.DoubleType()),
    T.StructField("total_line", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

# The 30 roster columns the roster export keeps, in the export's order.
ROSTER_EXPORT_COLUMNS = [
    "season", "team", "position", "depth_chart_position", "jersey_number",
    "status", "full_name", "first_name", "last_name", "birth_date",
    "height", "weight", "college", "gsis_id", "espn_id", "sportradar_id",
    "yahoo_id", "rotowire_id", "pff_id", "pfr_id", "fantasy_data_id",
    "sleeper_id", "years_exp", "headshot_url", "ngs_position",
    "week", "game_type", "status_description_abbr", "football_name", "esb_id",
]

_ROSTER_TYPES = {
    "season": T.IntegerType(), "jersey_number": T.IntegerType(), "birth_date": T.DateType(),
    "height": T.DoubleType(), "weight": T.IntegerType(), "years_exp": T.IntegerType(),
    "week": T.IntegerType(), "entry_year": T.IntegerType(), "rookie_year": T.IntegerType(),
    "draft_number": T.IntegerType(), "loaded_at": T.TimestampType(),
}

ROSTER_EXTRA_COLUMNS = ["entry_year", "rookie_year", "draft_club", "draft_number", "smart_id", "loaded_at"]

ROSTER_EXPORT_SCHEMA = T.StructType([
    T.StructField(name, _ROSTER_TYPES.get(name, T.StringType())) for name in ROSTER_EXPORT_COLUMNS
])

ROSTERS_SCHEMA = T.StructType([
    T.StructField(name, _ROSTER_TYPES.get(name, T.StringType()))
    for name in ROSTER_EXPORT_COLUMNS + ROSTER_EXTRA_COLUMNS
])

TEAMS_SCHEMA = T.StructType([
    T.StructField("team_abbr", T.StringType()),
    T.StructField("team_city", T.StringType()),
    T.StructField("team_nick", T.StringType()),
    T.StructField("team_conf", T.StringType()),
    T.StructField("team_division", T.StringType()),
    T.StructField("first_season", T.IntegerType()),
    T.StructField("last_season", T.IntegerType()),
    T.StructField("previous_abbr", T.StringType()),
])

EXPORT_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("seasons_arg", T.StringType()),
    T.StructField("season_type_arg", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("requested_by", T.StringType()),
])

SCHEMAS = {
    "play_stats": PLAY_STATS_SCHEMA,
    "games": GAMES_SCHEMA,
    "rosters": ROSTERS_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "export_requests": EXPORT_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one feed inside a data folder."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed from a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def play_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_stats")


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule deliveries: the declared columns, then any others the feed has."""
    path = table_path(data_dir, "games")
    known = GAMES_SCHEMA.fieldNames()
    added = [field for field in spark.read.parquet(path).schema.fields if field.name not in known]
    return spark.read.schema(T.StructType([*GAMES_SCHEMA.fields, *added])).parquet(path)


def rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows; columns that the feed lacks are left out, so that jobs needing them fail."""
    there = spark.read.parquet(table_path(data_dir, "rosters")).columns
    return read_table(spark, data_dir, "rosters").select(*(c for c in ROSTERS_SCHEMA.fieldNames() if c in there))


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "teams")


def export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_requests")
