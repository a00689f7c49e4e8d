"""Table loads, incremental refresh and streams: batches in any order give one table."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window

import pytest
from pyspark.sql import functions as F

from huddle import jobs
from huddle.operators.lines import current_lines, team_game_totals, weekly_stats
from huddle.sources import tables


def _rows(df):
    def fix(v):
        return "NaN" if isinstance(v, float) and v != v else v
    return sorted((tuple(fix(v) for v in r) for r in df.collect()), key=repr)


def _split(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in ``order_col`` order, named so names sort in that order."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_part", F.ntile(parts).over(
        Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"tmp_{i:03d}"))
        inner = os.path.join(folder, f"tmp_{i:03d}")
        part = [f for f in os.listdir(inner) if f.endswith(".parquet")][0]
        os.rename(os.path.join(inner, part), os.path.join(folder, f"batch_{i:03d}.parquet"))


def test_stream_reads_a_table_of_one_file_or_many(spark, sf0001, scratch):
    lines = tables.play_stats(spark, sf0001)
    lines.repartition(3).write.parquet(os.path.join(scratch, "play_stats.parquet"))
    expected = _rows(current_lines(lines).select(*lines.columns))
    assert _rows(jobs.play_stats_stream_ingest(spark, sf0001)) == expected
    assert _rows(jobs.play_stats_stream_ingest(spark, scratch)) == expected


@pytest.mark.parametrize("job", ["live_player_week_totals", "live_team_game_totals", "play_stats_stream_ingest"])
def test_small_files_share_a_batch(spark, sf0001, scratch, monkeypatch, job):
    tables.play_stats(spark, sf0001).repartition(6).write.parquet(os.path.join(scratch, "play_stats.parquet"))
    out = os.path.join(scratch, "out")
    monkeypatch.setattr(jobs, "work_dir", lambda spark, label: out)
    assert getattr(jobs, job)(spark, scratch).count() > 0
    assert [f for f in os.listdir(os.path.join(out, "_stream", "commits")) if f.isdigit()] == ["0"]
