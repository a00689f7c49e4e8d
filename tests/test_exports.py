"""Season exports: files, reruns, empty seasons, failures, the manifest and CSV fidelity."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from huddle.operators.lines import current_lines, season_stats
from huddle.plans.requests import run_requests, validate_requests
from huddle.sources import tables
from huddle.sources.tables import PLAY_STATS_SCHEMA


def _outputs(folder):
    return sorted(d.split("=", 1)[1] for d in os.listdir(folder) if d.startswith("file_name="))


def _line(game, play, season, season_type, player, role, yards, ingested, week=1, td=0, epa=0.5):
    ts = dt.datetime(season, 9, 10, 18, 0, tzinfo=dt.timezone.utc)
    return (game, play, season, week, season_type, ts, 1, 1, 10, 50, "AAA", player, "P.Name", "pass", role,
            yards, None, 1, td, 0, 0, 0, epa, "text", ingested)


def _ts(day):
    return dt.datetime(2024, 9, day, tzinfo=dt.timezone.utc)


def test_request_validation_rules(spark):
    # Made-up requests covering valid and invalid arguments.
    rows = [(1, "season", None, None), (2, "weekly", "2025:2022", "POST"), (3, "roster", " 2010 ", "bad"),
            (4, "season", "2020:", "REG"), (5, "season", "2020", "reg"), (6, "schedule", "２０２４", None),
            (7, "season", "1e3", "REG"), (8, "season", "", None), (9, "weekly", "2020.5", None)]
    df = spark.createDataFrame(rows, "request_id BIGINT, kind STRING, seasons_arg STRING, season_type_arg STRING")
    got = {r["request_id"]: r for r in validate_requests(df).collect()}
    assert (got[1]["valid"], got[1]["season_lo"], got[1]["season_hi"], got[1]["season_type"]) == (True, 2025, 2025, "REG")
    assert (got[2]["season_lo"], got[2]["season_hi"], got[2]["season_type"]) == (2022, 2025, "POST")
    assert (got[3]["valid"], got[3]["season_lo"], got[3]["season_type"]) == (True, 2010, None)
    for rid in (4, 5, 6, 7, 8, 9):
        assert got[rid]["valid"] is False and got[rid]["error"] and got[rid]["season_lo"] is None


def test_requests_over_very_long_ranges(spark, sf001, scratch):
    # Made-up requests: one with a mistyped last season, one far beyond any data.
    rows = [(1, "season", "1999:20255", "REG"), (2, "roster", "300000:300001", None)]
    requests = spark.createDataFrame(rows, "request_id BIGINT, kind STRING, seasons_arg STRING, season_type_arg STRING")
    manifest, _ = run_requests(requests, tables.play_stats(spark, sf001), tables.rosters(spark, sf001),
                               tables.games(spark, sf001), scratch)
    found = {(r["request_id"], r["season"]): r for r in manifest.collect()}
    assert len(found) == 20255 - 1999 + 1 + 2
    assert found[1, 2024]["status"] == "ok" and found[1, 2024]["n_rows"] > 0
    assert found[1, 20255]["status"] == found[2, 300000]["status"] == "empty"
    assert found[2, 300000]["n_rows"] == 0 and found[2, 300000]["file_name"] is None
