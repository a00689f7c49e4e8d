"""Jobs over all seasons, restarts after failures, and inputs at the edge of the rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from huddle import jobs
from huddle.operators import analytics, rosters
from huddle.sources import tables


def test_all_seasons_means_all(spark, sf0001, scratch):
    lines = tables.play_stats(spark, sf0001).where("season = 2025")
    lines.withColumn("season", F.lit(2031)).write.parquet(f"{scratch}/play_stats.parquet")
    tables.rosters(spark, sf0001).write.parquet(f"{scratch}/rosters.parquet")
    for job in (jobs.season_leaders, jobs.season_to_date_totals, jobs.season_stats_with_roster, jobs.stats_long_format):
        assert job(spark, scratch).select("season").distinct().collect() == [(2031,)]


def test_phrase_keeps_its_outer_spaces(spark):
    plays = spark.createDataFrame([(1, 1, 2025, 1, "run", "other"), (1, 2, 2025, 1, "run", "to  the\tend")],
                                  "game_id long, play_id long, season int, week int, play_type string, play_desc string")
    assert [r.play_id for r in analytics.play_text_search(plays, " the ").collect()] == [2]


def test_long_chain_of_ids_settles(spark):
    rows = [(f"{2000 - i:05d}", f"{(2000 - i) // 2:05d}" if i % 2 else f"{(2001 - i) // 2:05d}") for i in range(2000)]
    people = rosters.connected_ids(spark.createDataFrame(rows, "gsis_id string, espn_id string"))
    assert people.agg(F.count("*") == F.sum("component_size") / F.avg("component_size")).first()[0]


def test_feeds_keep_added_and_miss_lacking_columns(spark, sf0001, scratch):
    tables.games(spark, sf0001).withColumn("attendance", F.lit(5)).write.parquet(f"{scratch}/games.parquet")
    tables.rosters(spark, sf0001).drop("esb_id").write.parquet(f"{scratch}/rosters.parquet")
    assert tables.games(spark, scratch).columns[-1] == "attendance"
    for job in (jobs.roster_projection, jobs.roster_export):
        with pytest.raises(Exception, match="esb_id"):
            job(spark, scratch)
