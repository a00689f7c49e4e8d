"""Differences between two states of the weekly statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.operators.lines import SEASON_MEASURES, WEEKLY_KEY, lines_of_groups, touched_groups, weekly_stats

# Sums of epa closer than this are the same: the order of adding them is not fixed.
EPA_STEP = 0.0000005
ALL_SEASONS = (-2**31 + 1, 2**31 - 1)


def weekly_stats_changes(lines: DataFrame, since: datetime, upto: datetime | None = None) -> DataFrame:
    """Player-weeks to insert, update or delete to bring the weekly statistics of one instant up to a later one.

    The old state has the lines that arrived before ``since``, the new one those
    before ``upto`` (all, without it), and each settles repeats and corrections
    among its own lines. Only player-weeks that a line in between counts in, or
    counted in before a correction moved it, can differ, so only their games are
    summed. Applying the changes to the old state gives the new one.
    """
    arrived = F.col("ingested_at")
    new = lines if upto is None else lines.where(arrived < F.lit(upto))
    old = new.where(arrived < F.lit(since))
    groups = touched_groups(new, new.where(arrived >= F.lit(since)), WEEKLY_KEY).where("player_id is not null")

    def state(of: DataFrame, name: str) -> DataFrame:
        stats = weekly_stats(lines_of_groups(of, groups, WEEKLY_KEY), *ALL_SEASONS, "REG+POST")
        return stats.select(*WEEKLY_KEY, F.lit(name).alias("state"), F.struct(*SEASON_MEASURES).alias("m"))

    both = state(old, "old").unionByName(state(new, "new")).groupBy(*WEEKLY_KEY).agg(
        *[F.max(F.when(F.col("state") == name, F.col("m"))).alias(name) for name in ("old", "new")])
    differs = F.lit(False)
    for c in SEASON_MEASURES:
        a, b = F.col("old")[c], F.col("new")[c]
        differs = differs | ((a != b) & (F.abs(a - b) >= EPA_STEP) if c == "epa" else a != b)
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(differs, "update"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*WEEKLY_KEY, "change", *[F.col("new")[c].alias(c) for c in SEASON_MEASURES]))


# Reference SQL: both states of the weekly statistics in full, compared by a full join.
def _weekly_state_sql(where: str) -> str:
    return f"""SELECT season, week, season_type, player_id,
    coalesce(sum(CASE WHEN stat_role = 'passer' THEN yards END), 0)::BIGINT AS passing_yards,
    coalesce(sum(CASE WHEN stat_role = 'rusher' THEN yards END), 0)::BIGINT AS rushing_yards,
    coalesce(sum(CASE WHEN stat_role = 'receiver' THEN yards END), 0)::BIGINT AS receiving_yards,
    coalesce(sum(return_yards), 0)::BIGINT AS return_yards, coalesce(sum(touchdown), 0)::BIGINT AS touchdowns,
    coalesce(sum(CASE WHEN NOT isnan(epa) THEN epa END), 0) AS epa
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id, play_id, stat_role, player_id
                                     ORDER BY ingested_at DESC) AS rn FROM play_stats {where}) t
  WHERE rn = 1 AND player_id IS NOT NULL AND season_type IN ('REG', 'POST') GROUP BY ALL"""


WEEKLY_STATS_CHANGES_SQL = f"""WITH old AS ({_weekly_state_sql("WHERE ingested_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'")}),
new AS ({_weekly_state_sql("")})
SELECT coalesce(n.season, o.season) AS season, coalesce(n.week, o.week) AS week,
  coalesce(n.season_type, o.season_type) AS season_type, coalesce(n.player_id, o.player_id) AS player_id,
  CASE WHEN o.player_id IS NULL THEN 'insert' WHEN n.player_id IS NULL THEN 'delete' ELSE 'update' END AS change,
  n.passing_yards, n.rushing_yards, n.receiving_yards, n.return_yards, n.touchdowns, n.epa
FROM new n FULL JOIN old o ON n.season = o.season AND n.week = o.week AND n.season_type = o.season_type
  AND n.player_id = o.player_id
WHERE n.player_id IS NULL OR o.player_id IS NULL OR abs(n.epa - o.epa) >= {EPA_STEP:.7f}
  OR (n.passing_yards, n.rushing_yards, n.receiving_yards, n.return_yards, n.touchdowns)
     IS DISTINCT FROM (o.passing_yards, o.rushing_yards, o.receiving_yards, o.return_yards, o.touchdowns)"""
