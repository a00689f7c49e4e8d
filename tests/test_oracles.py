"""Each job against its reference SQL, run by DuckDB over the same feeds (sf0.01)."""

from __future__ import annotations

import pytest

from huddle import jobs
from huddle.operators import analytics as A
from huddle.operators import changes as C
from huddle.operators import games as G
from huddle.operators import lines as L
from huddle.operators import plays as Y
from huddle.operators import rosters as R
from huddle.plans import outdated as U
from huddle.plans import requests as Q
from tests.compare import assert_same

CASES = {
    "player_season_stats": L.PLAYER_SEASON_STATS_SQL,
    "season_stats_export": L.SEASON_STATS_ALL_SQL,
    "weekly_stats_export": L.WEEKLY_STATS_ALL_SQL,
    "player_game_logs": L.PLAYER_GAME_LOGS_SQL,
    "player_career_totals": L.PLAYER_CAREER_TOTALS_SQL,
    "team_game_totals": L.TEAM_GAME_TOTALS_SQL,
    "team_season_totals": L.TEAM_SEASON_TOTALS_SQL,
    "fantasy_points_weekly": L.FANTASY_POINTS_WEEKLY_SQL,
    "season_range_filter": L.SEASON_RANGE_ALL_SQL,
    "season_type_filter": L.SEASON_TYPE_BOTH_SQL,
    "game_results": G.GAME_RESULTS_SQL,
    "team_standings": G.TEAM_STANDINGS_SQL,
    "head_to_head_records": G.HEAD_TO_HEAD_SQL,
    "running_standings": G.RUNNING_STANDINGS_SQL,
    "playoff_teams": G.PLAYOFF_TEAMS_SQL,
    "home_field_advantage": G.HOME_FIELD_ADVANTAGE_SQL,
    "spread_cover_rates": G.SPREAD_COVER_RATES_SQL,
    "score_corrections": G.SCORE_CORRECTIONS_SQL,
    "kickoff_time_changes": G.KICKOFF_TIME_CHANGES_SQL,
    "bye_weeks": G.BYE_WEEKS_SQL,
    "roster_projection": R.ROSTER_PROJECTION_SQL,
    "jersey_conflicts": R.JERSEY_CONFLICTS_SQL,
    "players_missing_from_roster": R.PLAYERS_MISSING_FROM_ROSTER_SQL,
    "zero_fill": L.ZERO_FILL_SQL,
    "player_week_stats": L.PLAYER_WEEK_STATS_SQL,
    "export_manifest": L.EXPORT_MANIFEST_SQL,
    "season_refresh": L.SEASON_REFRESH_SQL,
    "season_export_resume": L.SEASON_EXPORT_RESUME_SQL,
    "play_stats_ingest": L.CURRENT_VALID_LINES_SQL,
    "play_stats_stream_ingest": L.CURRENT_VALID_LINES_SQL,
    "empty_seasons": L.EMPTY_SEASONS_POST_SQL,
    "season_row_counts": L.SEASON_ROW_COUNTS_SQL,
    "incremental_weekly_refresh": L.WEEKLY_STATS_ALL_SQL,
    "live_player_week_totals": L.WEEKLY_STATS_ALL_SQL,
    "live_team_game_totals": L.TEAM_GAME_TOTALS_SQL,
    "receiving_share": A.RECEIVING_SHARE_SQL,
    "late_arrivals": A.LATE_ARRIVALS_SQL,
    "stat_line_redeliveries": A.STAT_LINE_REDELIVERIES_SQL,
    "orphan_stat_lines": A.ORPHAN_STAT_LINES_SQL,
    "home_away_splits": A.HOME_AWAY_SPLITS_SQL,
    "weather_splits": A.WEATHER_SPLITS_SQL,
    "red_zone_efficiency": A.RED_ZONE_EFFICIENCY_SQL,
    "epa_per_play_leaders": A.EPA_PER_PLAY_LEADERS_SQL,
    "season_leaders": A.SEASON_LEADERS_SQL,
    "stats_long_format": A.STATS_LONG_FORMAT_SQL,
    "season_to_date_totals": A.SEASON_TO_DATE_TOTALS_SQL,
    "rolling_four_week_yards": A.ROLLING_FOUR_WEEK_YARDS_SQL,
    "weekly_consistency": A.WEEKLY_CONSISTENCY_SQL,
    "college_production": A.COLLEGE_PRODUCTION_SQL,
    "player_debuts": A.PLAYER_DEBUTS_SQL,
    "play_text_search": A.PLAY_TEXT_SEARCH_SQL,
    "season_stats_with_roster": A.SEASON_STATS_WITH_ROSTER_SQL,
    "position_season_totals": A.POSITION_SEASON_TOTALS_SQL,
    "age_curve": A.AGE_CURVE_SQL,
    "stats_rollup": A.STATS_ROLLUP_SQL,
    "weekly_yards_pivot": A.WEEKLY_YARDS_PIVOT_SQL,
    "weekly_season_reconcile": A.WEEKLY_SEASON_RECONCILE_SQL,
    "touchdown_streaks": A.TOUCHDOWN_STREAKS_SQL,
    "division_standings": G.DIVISION_STANDINGS_SQL,
    "strength_of_schedule": G.STRENGTH_OF_SCHEDULE_SQL,
    "team_rest_days": G.TEAM_REST_DAYS_SQL,
    "schedule_export": G.SCHEDULE_EXPORT_SQL,
    "schedule_feed_upsert": G.CURRENT_GAMES_SQL,
    "roster_status_report": R.ROSTER_STATUS_REPORT_SQL,
    "csv_roundtrip": R.CSV_ROUNDTRIP_SQL,
    "roster_export": R.ROSTER_EXPORT_SQL,
    "roster_ingest": R.ROSTER_INGEST_SQL,
    "player_name_variants": R.PLAYER_NAME_VARIANTS_SQL,
    "export_request_validation": Q.EXPORT_REQUEST_VALIDATION_SQL,
    "drive_summaries": Y.DRIVE_SUMMARIES_SQL,
    "passing_connections": Y.PASSING_CONNECTIONS_SQL,
    "weekly_stats_changes": C.WEEKLY_STATS_CHANGES_SQL,
    "player_directory": R.PLAYER_DIRECTORY_SQL,
    "outdated_exports": U.OUTDATED_EXPORTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sf001, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, odd, CASES[name])
