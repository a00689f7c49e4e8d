"""A correction counts a line or game once, wherever it moves it: exports, loads, refresh and streams."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from huddle.operators.lines import current_lines, team_game_totals, weekly_stats
from huddle.plans.requests import run_requests
from huddle.sources import tables

DAY = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)


def _line(game, play, day, *, player=7, yards=5, **changed):
    # Made-up stat line that arrived on the given day.
    line = dict(game_id=game, play_id=play, season=2023, week=3, season_type="REG", play_ts=DAY, qtr=1, down=1,
                ydstogo=10, yardline_100=50, team="AAA", player_id=player, player_name="X", play_type="run",
                stat_role="rusher", yards=yards, return_yards=None, complete_pass=None, touchdown=0, interception=0,
                fumble_lost=0, sack=0, epa=0.5, play_desc="d", ingested_at=DAY + dt.timedelta(days=day))
    return tuple((line | changed)[c] for c in tables.PLAY_STATS_SCHEMA.fieldNames())


# First deliveries, and corrections that move lines: each one to another season, week, type or team.
FIRST = [_line(1, 1, 0), _line(2, 1, 0, yards=7), _line(3, 1, 0, yards=11), _line(4, 1, 0, yards=13),
         _line(5, 1, 0, player=8, yards=17, week=9), _line(6, 1, 0, player=None, yards=19)]
MOVES = {
    "season": [_line(1, 1, 2, yards=6, season=2024)],
    "week": [_line(2, 1, 2, yards=8, week=4)],
    "last line of a week": [_line(5, 1, 2, player=8, yards=18, week=10)],
    "season type": [_line(3, 1, 2, yards=12, season_type="POST")],
    "team": [_line(4, 1, 2, yards=14, team="BBB"), _line(6, 1, 2, player=None, yards=20, team="BBB")],
    "season and back": [_line(1, 1, 2, season=2024), _line(1, 1, 3, yards=9)],
}
MOVES["all"] = [row for name in ("season", "week", "last line of a week", "season type", "team") for row in MOVES[name]]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _frame(spark, rows):
    return spark.createDataFrame(rows, tables.PLAY_STATS_SCHEMA)


def _latest(rows):
    """The lines that count, by plain Python: the latest delivery of each."""
    names = tables.PLAY_STATS_SCHEMA.fieldNames()
    found = {}
    for row in sorted(rows, key=lambda r: r[names.index("ingested_at")]):
        r = dict(zip(names, row))
        found[r["game_id"], r["play_id"], r["stat_role"], r["player_id"]] = r
    return list(found.values())


def _yards_by(rows, *key):
    out = {}
    for r in _latest(rows):
        if r["player_id"] is not None:
            group = tuple(r[c] for c in key)
            out[group] = out.get(group, 0) + r["yards"]
    return out


def test_unreadable_stat_lines_fail_only_their_exports(spark, scratch, sf0001):
    folder = os.path.join(scratch, "lines")
    _frame(spark, [_line(1, 1, 0)]).coalesce(1).write.parquet(folder)
    for name in os.listdir(folder):
        path = os.path.join(folder, name)
        if name.endswith(".parquet"):  # deliberately damaged for the test: the last column can't be read
            last = pq.read_metadata(path).row_group(0).column(len(tables.PLAY_STATS_SCHEMA) - 1)
            with open(path, "r+b") as file:
                file.seek(last.dictionary_page_offset or last.data_page_offset)
                file.write(b"\xff" * last.total_compressed_size)
        elif name.endswith(".crc"):
            os.unlink(path)
    lines = spark.read.schema(tables.PLAY_STATS_SCHEMA).parquet(folder)
    requests = spark.createDataFrame([(1, "season", "2023", "REG"), (2, "roster", "2023", None)],
                                     "request_id BIGINT, kind STRING, seasons_arg STRING, season_type_arg STRING")
    manifest, _ = run_requests(requests, lines, tables.rosters(spark, sf0001), tables.games(spark, sf0001), scratch)
    assert {r["request_id"]: r["status"] for r in manifest.collect()} == {1: "error", 2: "ok"}
