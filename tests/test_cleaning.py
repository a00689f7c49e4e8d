"""Zero-fill, projection and argument rules on small hand-made rows."""

from __future__ import annotations

import math

import pytest

from huddle.functions.args import check_season_type, parse_seasons
from huddle.functions.fill import zero_fill
from huddle.operators.rosters import MissingColumnsError, project_roster
from huddle.sources.tables import ROSTER_EXPORT_COLUMNS, ROSTERS_SCHEMA

FILL_SCHEMA = "season INT, week INT, games INT, name STRING, active BOOLEAN, yards INT, rate DOUBLE"


def test_zero_fill_by_type(spark):
    rows = [
        (2024, 1, 1, "a", True, 10, 0.5),
        (2024, None, None, None, None, None, None),
        (None, 2, 1, "b", False, -3, float("nan")),
        (2024, 3, 1, "", True, 0, float("inf")),
    ]
    got = zero_fill(spark.createDataFrame(rows, FILL_SCHEMA)).collect()
    got = sorted([tuple(r) for r in got], key=lambda r: (r[1] is None, r[1] or 0))
    assert got[0] == (2024, 1, 1, "a", True, 10, 0.5)
    assert got[1] == (None, 2, 1, "b", False, -3, 0.0)
    assert got[2][:6] == (2024, 3, 1, "", True, 0) and math.isinf(got[2][6])
    assert got[3] == (2024, None, None, None, None, 0, 0.0)


def test_zero_fill_twice_equals_once(spark):
    df = spark.createDataFrame([(None, None, float("nan"))], "season INT, yards BIGINT, epa DOUBLE")
    once = zero_fill(df)
    assert once.collect() == zero_fill(once).collect() == [(None, 0, 0.0)]


def test_zero_fill_keeps_schema(spark):
    df = spark.createDataFrame([(1, None)], "games BIGINT, Season INT")
    out = zero_fill(df)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in df.schema]
    # Protected names are case-sensitive: "Season" is filled.
    assert out.collect() == [(1, 0)]


@pytest.mark.parametrize("text,expected", [
    (None, (2025, 2025)), ("2025", (2025, 2025)), ("2022:2025", (2022, 2025)),
    ("2025:2022", (2022, 2025)), (" 2020 : 2021 ", (2020, 2021)),
])
def test_seasons_argument(text, expected):
    assert parse_seasons(text) == expected


@pytest.mark.parametrize("text", ["abc", "2020:", "2020:2021:2022", "2020,2021", "2020.5", "1e3", "", "２０２４"])
def test_bad_seasons_argument(text):
    with pytest.raises(ValueError):
        parse_seasons(text)


@pytest.mark.parametrize("value", ["REG", "POST", "REG+POST"])
def test_season_types(value):
    assert check_season_type(value) == value


@pytest.mark.parametrize("value", ["reg", "PRE", "POST+REG", " REG"])
def test_bad_season_types(value):
    with pytest.raises(ValueError):
        check_season_type(value)


def test_roster_projection_order_and_missing(spark):
    row = tuple([2024, "ABC"] + [None] * (len(ROSTERS_SCHEMA) - 2))
    df = spark.createDataFrame([row], ROSTERS_SCHEMA)
    out = project_roster(df)
    assert out.columns == ROSTER_EXPORT_COLUMNS
    with pytest.raises(MissingColumnsError):
        project_roster(df.drop("esb_id"))
