"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the feeds as ``play_stats.parquet``, ``games.parquet``,
``rosters.parquet``, ``teams.parquet`` and ``export_requests.parquet``. Jobs
that write files put them in a new folder under the session's checkpoint
folder and return what they wrote or read back.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from huddle.operators import analytics as A
from huddle.operators import changes as C
from huddle.operators import games as G
from huddle.operators import lines as L
from huddle.operators import models as M
from huddle.operators import plays as Y
from huddle.operators import profiles as P
from huddle.operators import ratings as Q
from huddle.operators import rosters as R
from huddle.plans import export as X
from huddle.session import ensure_checkpoint_dir, join_path, work_dir
from huddle.sources import tables

# The whole history the feeds cover.
ALL_SEASONS = "1999:2025"
EVERY_SEASON = (-2**31, 2**31 - 1)


def _job(fn):
    """Mark a job: it runs with the session's checkpoint folder in place (see ``ensure_checkpoint_dir``)."""
    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        ensure_checkpoint_dir(spark)
        return fn(spark, data_dir)
    return run


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = tables.play_stats(spark, data_dir)
    return L.current_lines(lines, lines.count())


def _played(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.played_games(G.current_games(tables.games(spark, data_dir)))


# ---- exports ----------------------------------------------------------------

@_job
def season_stats_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season statistics of the whole history (both season types), written as CSV."""
    out = work_dir(spark, "season-export")
    return X.season_stats_export(tables.play_stats(spark, data_dir), out, ALL_SEASONS, "REG+POST").rows


@_job
def weekly_stats_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly statistics of the whole history (both season types), written as CSV."""
    out = work_dir(spark, "weekly-export")
    return X.weekly_stats_export(tables.play_stats(spark, data_dir), out, ALL_SEASONS, "REG+POST").rows


@_job
def roster_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows of the whole history projected to 30 columns, written as CSV."""
    out = work_dir(spark, "roster-export")
    return X.roster_export(tables.rosters(spark, data_dir), out, ALL_SEASONS).rows


@_job
def schedule_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current schedule of the whole history, written as CSV."""
    out = work_dir(spark, "schedule-export")
    return X.schedule_export(tables.games(spark, data_dir), out, ALL_SEASONS).rows


@_job
def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster row written as CSV and read back."""
    out = work_dir(spark, "csv-roundtrip")
    return X.roster_csv_roundtrip(tables.rosters(spark, data_dir), out)


@_job
def output_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season exports of REG then REG+POST into one folder, then its listing."""
    out = work_dir(spark, "inventory")
    lines = tables.play_stats(spark, data_dir)
    X.season_stats_export(lines, out, ALL_SEASONS, "REG")
    X.season_stats_export(lines, out, ALL_SEASONS, "REG+POST")
    return X.output_inventory(spark, out, "season")


@_job
def season_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping reruns of the season export, read back from the folder."""
    out = work_dir(spark, "refresh")
    lines = tables.play_stats(spark, data_dir)
    X.season_stats_export(lines, out, "2018:2022", "REG")
    X.season_stats_export(lines, out, "2021:2025", "REG")
    X.season_stats_export(lines, out, "2021:2025", "REG")
    back = X.read_outputs(spark, X.kind_folder(out, "season"), X.SEASON_EXPORT_SCHEMA)
    return back.drop("file_name")


# ---- filters and cleaning ---------------------------------------------------

@_job
def season_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stat lines of the whole history, given as a backwards range."""
    return L.seasons_between(tables.play_stats(spark, data_dir), 2025, 1999)


@_job
def season_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stat lines of both season types."""
    return L.season_type_rows(tables.play_stats(spark, data_dir), "REG+POST")


@_job
def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stat line with missing numeric values set to zero."""
    from huddle.functions.fill import zero_fill as fill
    return fill(tables.play_stats(spark, data_dir))


@_job
def roster_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster row projected to the 30 export columns."""
    return R.project_roster(tables.rosters(spark, data_dir))


# ---- player and team aggregates --------------------------------------------

@_job
def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfilled per-player statistics for every season and season type."""
    return L.player_season_stats(_current(spark, data_dir))


@_job
def player_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player and game: team, lines, yards by role and touchdowns."""
    return L.player_game_logs(_current(spark, data_dir))


@_job
def player_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career totals per player over all seasons and both season types."""
    return L.player_career_totals(_current(spark, data_dir))


@_job
def team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offensive totals per team and game, each touchdown play counted once."""
    return L.team_game_totals(_current(spark, data_dir))


@_job
def team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team totals per season and season type, with games and yards per game."""
    return L.team_season_totals(L.team_game_totals(_current(spark, data_dir)))


@_job
def fantasy_points_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard and point-per-reception fantasy points per player and week."""
    return L.fantasy_points_weekly(_current(spark, data_dir))


# ---- schedule ---------------------------------------------------------------

@_job
def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner, loser, margin and total points of every played current game."""
    return G.game_results(G.current_games(tables.games(spark, data_dir)))


@_job
def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season win-loss-tie records and points per team and season."""
    return G.team_standings(_played(spark, data_dir))


@_job
def division_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams ranked inside their division by regular-season win percentage."""
    return G.division_standings(G.team_standings(_played(spark, data_dir)), tables.teams(spark, data_dir))


@_job
def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time record between every pair of teams that met."""
    return G.head_to_head(_played(spark, data_dir))


@_job
def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean season win percentage of each team's regular-season opponents."""
    played = _played(spark, data_dir)
    return G.strength_of_schedule(played, G.team_standings(played))


@_job
def team_rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of rest before every scheduled game for both of its teams."""
    return G.team_rest_days(G.current_games(tables.games(spark, data_dir)))


@_job
def bye_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season weeks in which a team had no game."""
    return G.bye_weeks(G.current_games(tables.games(spark, data_dir)))


@_job
def playoff_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postseason teams per season: deepest round, record and champion."""
    return G.playoff_teams(_played(spark, data_dir))


@_job
def home_field_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home win rate and mean margin of regular-season games at the home site."""
    return G.home_field_advantage(_played(spark, data_dir))


@_job
def running_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative regular-season record of every team after each week it played."""
    return G.running_standings(_played(spark, data_dir))


@_job
def score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose delivered final score changed after the first scored delivery."""
    return G.score_corrections(tables.games(spark, data_dir))


@_job
def kickoff_time_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose kick-off time changed between schedule deliveries."""
    return G.kickoff_time_changes(tables.games(spark, data_dir))


@_job
def spread_cover_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often home teams beat the pre-game spread, per season."""
    return G.spread_cover_rates(_played(spark, data_dir))


@_job
def schedule_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current games that break a schedule rule, one row per game and rule."""
    return G.schedule_integrity(G.current_games(tables.games(spark, data_dir)), tables.teams(spark, data_dir))


# ---- rosters ----------------------------------------------------------------

@_job
def jersey_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jersey numbers held by more than one player of a team in a season."""
    return R.jersey_conflicts(tables.rosters(spark, data_dir))


@_job
def roster_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster size per team, season and status after removing exact duplicates."""
    return R.roster_status_report(tables.rosters(spark, data_dir))


@_job
def roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unbroken spell of a player's team, position, status and jersey."""
    return R.roster_history(tables.rosters(spark, data_dir))


@_job
def players_missing_from_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with stat lines in a season but no roster row for it."""
    return R.players_missing_from_roster(_current(spark, data_dir), tables.rosters(spark, data_dir))


@_job
def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose stat-line or roster names come in more than one spelling."""
    return R.player_name_variants(tables.play_stats(spark, data_dir), tables.rosters(spark, data_dir))


@_job
def player_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every external id with the person (connected group of ids) it belongs to."""
    return R.player_id_crosswalk(tables.rosters(spark, data_dir))


@_job
def season_stats_with_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season statistics with the player's roster name, position and team."""
    stats = L.season_stats(_current(spark, data_dir), *EVERY_SEASON, "REG+POST")
    return R.season_stats_with_roster(stats, tables.rosters(spark, data_dir)).drop("birth_date")


# ---- analytics ----------------------------------------------------------------

def _season_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled season statistics of every season, both types together."""
    return L.season_stats(_current(spark, data_dir), *EVERY_SEASON, "REG+POST")


def _season_reg(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.season_stats(_current(spark, data_dir), *EVERY_SEASON, "REG")


def _weekly_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.weekly_stats(_current(spark, data_dir), *EVERY_SEASON, "REG+POST")


@_job
def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten regular-season players per season and stat, ties kept."""
    return A.season_leaders(_season_reg(spark, data_dir))


@_job
def receiving_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each receiver's share of team targets and receiving yards per regular season."""
    return A.receiving_share(_current(spark, data_dir))


@_job
def season_to_date_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running season-to-date yards, touchdowns and games after each week played."""
    return A.season_to_date_totals(_weekly_all(spark, data_dir))


@_job
def rolling_four_week_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrimmage yards over each player's last four weeks played."""
    return A.rolling_four_week_yards(_weekly_all(spark, data_dir))


@_job
def weekly_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of weekly PPR points per player and regular season."""
    return A.weekly_consistency(_current(spark, data_dir))


@_job
def stat_line_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stat lines delivered more than once: exact repeats and corrections."""
    return A.stat_line_redeliveries(tables.play_stats(spark, data_dir))


@_job
def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stat lines that arrived more than two days after the play, per season and week."""
    return A.late_arrivals(tables.play_stats(spark, data_dir))


@_job
def orphan_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines whose game is missing, unplayed or inconsistent."""
    return A.orphan_stat_lines(_current(spark, data_dir), G.current_games(tables.games(spark, data_dir)))


@_job
def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player yards and touchdowns split by home and away games."""
    return A.home_away_splits(_current(spark, data_dir), G.current_games(tables.games(spark, data_dir)))


@_job
def weather_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing efficiency by temperature band and roof."""
    return A.weather_splits(_current(spark, data_dir), G.current_games(tables.games(spark, data_dir)))


@_job
def red_zone_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each team's red-zone plays that score, per regular season."""
    return A.red_zone_efficiency(_current(spark, data_dir))


@_job
def epa_per_play_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passers with 200 or more dropbacks ranked by mean EPA per dropback."""
    return A.epa_per_play_leaders(_current(spark, data_dir))


@_job
def touchdown_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's longest run of consecutive games with a touchdown."""
    return A.touchdown_streaks(L.player_game_logs(_current(spark, data_dir)))


@_job
def college_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career scrimmage yards and touchdowns grouped by roster college."""
    return A.college_production(L.player_career_totals(_current(spark, data_dir)), tables.rosters(spark, data_dir))


def _with_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.season_stats_with_roster(_season_all(spark, data_dir), tables.rosters(spark, data_dir))


@_job
def age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean season production by roster position and age on 1 September."""
    return A.age_curve(_with_roster(spark, data_dir))


@_job
def position_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yards and touchdowns per season and roster position."""
    return A.position_season_totals(_with_roster(spark, data_dir))


@_job
def stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrimmage yards and touchdowns at team-position, team, season and overall levels."""
    return A.stats_rollup(_with_roster(spark, data_dir))


@_job
def stats_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season statistics as one row per player, season and statistic."""
    return A.stats_long_format(_season_all(spark, data_dir))


@_job
def weekly_yards_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrimmage yards of each week in its own column, per player and season."""
    return A.weekly_yards_pivot(_weekly_all(spark, data_dir))


@_job
def player_debuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last game and season of every player against the roster rookie year."""
    return A.player_debuts(L.player_game_logs(_current(spark, data_dir)), tables.rosters(spark, data_dir))


@_job
def weekly_season_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sums against season values, per player, season and measure."""
    current = _current(spark, data_dir)
    return A.weekly_season_reconcile(L.weekly_stats(current, *EVERY_SEASON, "REG+POST"),
                                     L.season_stats(current, *EVERY_SEASON, "REG+POST"))


@_job
def play_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays whose description mentions a phrase, ignoring case and spacing."""
    return A.play_text_search(tables.play_stats(spark, data_dir))


@_job
def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct players and games per season and season type."""
    return A.approx_distinct_players(tables.play_stats(spark, data_dir))


@_job
def approx_yards_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate yard percentiles per play type and role."""
    return A.approx_yards_quantiles(_current(spark, data_dir))


@_job
def stratified_line_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of current lines from every stratum."""
    return A.stratified_line_sample(_current(spark, data_dir))


# ---- ratings, profiles and models -------------------------------------------

@_job
def simple_rating_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin-based team ratings per regular season, adjusted for opponents."""
    return Q.simple_rating_system(_played(spark, data_dir))


@_job
def team_power_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link-analysis team ranking per regular season; losses pass credit to winners."""
    return Q.team_power_rank(_played(spark, data_dir))


@_job
def player_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight k-means clusters of player-season statistical profiles."""
    return P.player_profile_clusters(_season_all(spark, data_dir))


@_job
def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar other players of the same season by cosine similarity."""
    return P.similar_players(_season_all(spark, data_dir))


@_job
def game_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-win probabilities for the 2024 and 2025 games from pre-season form."""
    return M.game_outcome_model(_played(spark, data_dir))


@_job
def next_week_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected next-week PPR points for every eligible 2025 player-week."""
    return M.next_week_points_model(L.fantasy_points_weekly(_current(spark, data_dir)))


# ---- requests, reruns and loads -----------------------------------------------

@_job
def export_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export request's seasons and type, or why it is invalid."""
    from huddle.plans.requests import validate_requests
    return validate_requests(tables.export_requests(spark, data_dir))


def _run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    from huddle.plans.requests import run_requests
    out = work_dir(spark, "requests")
    manifest, _ = run_requests(tables.export_requests(spark, data_dir), tables.play_stats(spark, data_dir),
                               tables.rosters(spark, data_dir), tables.games(spark, data_dir), out)
    return manifest


@_job
def export_requests_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One manifest row per valid export request and season, after running them."""
    return _run_requests(spark, data_dir)


@_job
def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons processed, files created and records written per valid request."""
    from huddle.plans.requests import request_totals
    return request_totals(_run_requests(spark, data_dir))


@_job
def empty_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons 1999 to 2026 without postseason lines."""
    return X.empty_seasons(tables.play_stats(spark, data_dir), "1999:2026", "POST")


@_job
def season_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each export would write per dataset and season."""
    return X.season_row_counts(_current(spark, data_dir), tables.rosters(spark, data_dir),
                               G.current_games(tables.games(spark, data_dir)))


@_job
def season_export_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """A whole-history export stopped after two batches, then restarted."""
    out = work_dir(spark, "resume")
    lines = tables.play_stats(spark, data_dir)
    try:
        X.season_stats_export_resumable(lines, out, ALL_SEASONS, "REG+POST", stop_after_batches=2)
    except X.ExportStopped:
        pass
    return X.season_stats_export_resumable(lines, out, ALL_SEASONS, "REG+POST")


@_job
def play_stats_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stat-line feed loaded into a season-partitioned table of current lines."""
    from huddle.plans.ingest import ingest_play_stats
    out = work_dir(spark, "lines-table")
    return ingest_play_stats(spark, [tables.table_path(data_dir, "play_stats")],
                             join_path(out, "lines"), join_path(out, "quarantine"))


@_job
def roster_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster feed loaded into a season-partitioned table without exact duplicates."""
    from huddle.plans.ingest import ingest_rosters
    out = work_dir(spark, "roster-table")
    return ingest_rosters(spark, [tables.table_path(data_dir, "rosters")], out)


@_job
def schedule_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule deliveries merged into a current-games table, latest winning."""
    from huddle.plans.ingest import upsert_schedule
    out = work_dir(spark, "games-table")
    return upsert_schedule(spark, [tables.table_path(data_dir, "games")], out)


@_job
def incremental_weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly statistics stored by a run before 2025-10-01, then refreshed twice."""
    import datetime as dt

    from huddle.plans.ingest import refresh_weekly
    out = work_dir(spark, "weekly-store")
    lines = tables.play_stats(spark, data_dir)
    refresh_weekly(spark, lines, out, upto=dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc))
    refresh_weekly(spark, lines, out)
    return refresh_weekly(spark, lines, out)


# ---- streams ------------------------------------------------------------------
# The stat-line table of the data folder, a file or a folder of files, is the stream's source.

def _line_feed(data_dir: str) -> str:
    """The stat-line table as a pattern: a stream source can name a single file only that way."""
    return join_path(data_dir, "{play_stats.parquet}")


@_job
def play_stats_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stat-line feed streamed into the current-lines table."""
    from huddle.streaming.lines import stream_ingest
    return stream_ingest(spark, _line_feed(data_dir), work_dir(spark, "line-stream"), files_per_batch=None)


@_job
def live_player_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-player weekly totals kept current while stat lines stream in."""
    from huddle.streaming.lines import live_player_week_totals as live
    return live(spark, _line_feed(data_dir), work_dir(spark, "live-player-week"), files_per_batch=None)


@_job
def live_team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team box-score totals per game kept current while stat lines stream in."""
    from huddle.streaming.lines import live_team_game_totals as live
    return live(spark, _line_feed(data_dir), work_dir(spark, "live-team-game"), files_per_batch=None)


@_job
def windowed_lines_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stat lines per hour of play time, behind a six-hour watermark."""
    from huddle.streaming.lines import windowed_line_counts
    return windowed_line_counts(spark, _line_feed(data_dir), work_dir(spark, "hourly-lines"))


@_job
def player_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfilled per-player weekly statistics, the aggregate under the weekly export."""
    return L.player_week_stats(_current(spark, data_dir))


@_job
def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of a whole-history season export: status, rows and output name per season."""
    out = work_dir(spark, "manifest")
    res = X.season_stats_export(tables.play_stats(spark, data_dir), out, ALL_SEASONS, "REG+POST")
    return res.manifest.select("season", "status", "n_rows", "file_name", "error")


# ---- plays, changes and lookups -------------------------------------------------

@_job
def drive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game split into drives, with plays, yards and how each drive ended."""
    return Y.drive_summaries(_current(spark, data_dir))


@_job
def passing_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets and their results per season, passer and receiver."""
    return Y.passing_connections(_current(spark, data_dir))


@_job
def penalty_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalties told in the play descriptions, one row each."""
    return Y.penalty_log(tables.play_stats(spark, data_dir))


@_job
def weekly_stats_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-weeks inserted, updated or deleted by the lines that arrived from 2025-10-01 on."""
    import datetime as dt
    return C.weekly_stats_changes(tables.play_stats(spark, data_dir), dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc))


@_job
def outdated_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested export file, and whether newer data has arrived since the request."""
    from huddle.plans.outdated import outdated_exports as outdated
    return outdated(tables.export_requests(spark, data_dir), _current(spark, data_dir),
                    tables.rosters(spark, data_dir), G.current_games(tables.games(spark, data_dir)))


@_job
def elo_ratings_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team ratings updated game by game, starting anew each season."""
    return Q.elo_ratings_by_season(_played(spark, data_dir))


@_job
def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per roster player with the latest known details and ids."""
    return R.player_directory(tables.rosters(spark, data_dir))


@_job
def pass_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pass attempt with the chance of a completion, learned from other seasons."""
    return M.pass_completion_model(_current(spark, data_dir))
