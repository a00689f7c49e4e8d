"""Player and team analytics built on the season, weekly and game-level aggregates."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.text import id_text, player_key, strip_ws
from huddle.operators.lines import fantasy_points_weekly

LEADER_STATS = ["passing_yards", "rushing_yards", "receiving_yards", "touchdowns"]
LONG_STATS = ["games", "passing_yards", "rushing_yards", "receiving_yards", "return_yards", "touchdowns"]
RECONCILE_MEASURES = ["passing_yards", "rushing_yards", "receiving_yards", "return_yards", "touchdowns"]
PIVOT_WEEKS = list(range(1, 23))


def _stack(columns: list[str], name_col: str = "stat", value_col: str = "value", cast: str = "bigint"):
    """``explode`` of (name, value) pairs: turns columns into rows in one pass."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast(cast).alias(value_col))
                      for c in columns])
    return F.explode(pairs)


def season_leaders(season_stats: DataFrame, top: int = 10) -> DataFrame:
    """Top players per season and stat, ties at the edge kept.

    The rank filter lets Spark keep only each partition's leading rows per
    (season, stat) before the shuffle, so a season is never sorted whole.
    """
    long = season_stats.select("season", "player_id", _stack(LEADER_STATS).alias("s")).select(
        "season", "player_id", "s.stat", "s.value")
    w = Window.partitionBy("season", "stat").orderBy(F.col("value").desc())
    return (long.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("season", "stat", "player_id", "value", "rank"))


def receiving_share(current: DataFrame) -> DataFrame:
    """Each receiver's share of the team's targets and receiving yards per regular season."""
    rec = current.where((F.col("stat_role") == "receiver") & (F.col("season_type") == "REG"))
    per = (rec.groupBy("season", "team", "player_id")
           .agg(F.count(F.lit(1)).alias("targets"),
                F.coalesce(F.sum("yards"), F.lit(0)).cast("bigint").alias("receiving_yards")))
    team = Window.partitionBy("season", "team")
    return (per.withColumn("_t", F.sum("targets").over(team))
            .withColumn("_y", F.sum("receiving_yards").over(team))
            .where(F.col("player_id").isNotNull())
            .select("season", "team", "player_id", "targets", "receiving_yards",
                    (F.col("targets") / F.col("_t")).alias("target_share"),
                    F.try_divide(F.col("receiving_yards").cast("double"), F.col("_y").cast("double"))
                    .alias("yards_share")))


def _weekly_scrimmage(weekly: DataFrame) -> DataFrame:
    """One row per player and week: scrimmage yards and touchdowns."""
    return (weekly.groupBy("season", "week", "player_id")
            .agg(F.sum(F.col("rushing_yards") + F.col("receiving_yards")).cast("bigint").alias("scrimmage_yards"),
                 F.sum("touchdowns").cast("bigint").alias("touchdowns")))


def season_to_date_totals(weekly: DataFrame) -> DataFrame:
    """Running season-to-date yards, touchdowns and games after each week played."""
    w = (Window.partitionBy("season", "player_id").orderBy("week")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_weekly_scrimmage(weekly)
            .select("season", "week", "player_id", "scrimmage_yards",
                    F.sum("scrimmage_yards").over(w).cast("bigint").alias("ytd_scrimmage_yards"),
                    F.sum("touchdowns").over(w).cast("bigint").alias("ytd_touchdowns"),
                    F.count(F.lit(1)).over(w).cast("bigint").alias("ytd_games")))


def rolling_four_week_yards(weekly: DataFrame) -> DataFrame:
    """Scrimmage yards over each player's last four weeks played in a season."""
    w = Window.partitionBy("season", "player_id").orderBy("week").rowsBetween(-3, Window.currentRow)
    return (_weekly_scrimmage(weekly)
            .withColumn("rolling_yards", F.sum("scrimmage_yards").over(w).cast("bigint"))
            .withColumn("weeks_in_window", F.count(F.lit(1)).over(w).cast("int"))
            .select("season", "week", "player_id", "scrimmage_yards", "rolling_yards", "weeks_in_window",
                    (F.col("rolling_yards") / F.col("weeks_in_window")).alias("rolling_avg")))


def weekly_consistency(current: DataFrame, min_weeks: int = 4) -> DataFrame:
    """Mean and spread of weekly PPR points per player and regular season."""
    pts = fantasy_points_weekly(current.where(F.col("season_type") == "REG"))
    return (pts.groupBy("season", "player_id")
            .agg(F.count(F.lit(1)).alias("weeks"),
                 F.avg("points_ppr").alias("mean_points"),
                 F.sum(F.round(F.col("points_ppr") * 100).cast("long")).alias("_hundredths"),
                 F.stddev_samp("points_ppr").alias("stddev_points"))
            .where(F.col("weeks") >= min_weeks)
            .withColumn("cv", F.when(F.col("_hundredths") != 0,
                                     F.col("stddev_points") / F.col("mean_points")))
            .drop("_hundredths"))


def stat_line_redeliveries(lines: DataFrame) -> DataFrame:
    """Stat lines delivered more than once: exact repeats and corrected versions.

    Rows equal in the line key and ``ingested_at`` are copies, so distinct
    rows are distinct arrival instants.
    """
    return (lines.groupBy("game_id", "play_id", "stat_role", "player_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("ingested_at").alias("versions"),
                 (F.count_distinct("yards") > 1).alias("yards_changed"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("deliveries") > 1)
            .select("game_id", "play_id", "stat_role", "player_id", "deliveries",
                    (F.col("deliveries") - F.col("versions")).alias("exact_repeats"),
                    "versions", "yards_changed", "first_ingested_at", "last_ingested_at"))


def late_arrivals(lines: DataFrame, late_hours: int = 48) -> DataFrame:
    """Stat lines that arrived more than two days after the play, per season and week."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("play_ts")
    return (lines.groupBy("season", "week")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(delay > late_hours * 3600 * 1_000_000, 1)).alias("late_lines"),
                 F.max(delay).alias("_max"))
            .select("season", "week", "lines", "late_lines",
                    (F.col("late_lines") / F.col("lines")).alias("late_share"),
                    (F.col("_max") / 3.6e9).alias("max_delay_hours")))


def orphan_stat_lines(current: DataFrame, current_games: DataFrame) -> DataFrame:
    """Current lines whose game is missing, unplayed or inconsistent."""
    g = current_games.select(
        "game_id", F.col("season").alias("g_season"), F.col("week").alias("g_week"), "game_type",
        "home_team", "away_team", "home_score", "away_score", F.lit(True).alias("_found"))
    j = current.select("game_id", "play_id", "stat_role", "player_id", "season", "week",
                       "season_type", "team").join(g, "game_id", "left")
    problem = (
        F.when(F.col("_found").isNull(), "no_game")
        .when(F.col("home_score").isNull() | F.col("away_score").isNull(), "unplayed")
        .when((F.col("season") != F.col("g_season")) | (F.col("week") != F.col("g_week")), "season_mismatch")
        .when((F.col("team") != F.col("home_team")) & (F.col("team") != F.col("away_team")), "team_not_in_game")
        .when(((F.col("season_type") == "REG") & (F.col("game_type") != "REG")) |
              ((F.col("season_type") == "POST") & (F.col("game_type") == "REG")), "type_mismatch"))
    return (j.select("game_id", "play_id", "stat_role", "player_id", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def home_away_splits(current: DataFrame, current_games: DataFrame) -> DataFrame:
    """Player yards and touchdowns split by home and away games."""
    g = current_games.select("game_id", "home_team", "away_team")
    j = current.where(F.col("player_id").isNotNull()).join(g, "game_id", "left")
    side = (F.when(F.col("team") == F.col("home_team"), "home")
            .when(F.col("team") == F.col("away_team"), "away").otherwise("unknown"))
    role = F.col("stat_role")
    return (j.withColumn("side", side)
            .groupBy("season", "player_id", "side")
            .agg(F.count_distinct("game_id").alias("games"),
                 F.coalesce(F.sum(F.when(role == "passer", F.col("yards"))), F.lit(0)).cast("bigint")
                 .alias("passing_yards"),
                 F.coalesce(F.sum(F.when(role.isin("rusher", "receiver"), F.col("yards"))), F.lit(0))
                 .cast("bigint").alias("scrimmage_yards"),
                 F.coalesce(F.sum("touchdown"), F.lit(0)).cast("bigint").alias("touchdowns")))


def weather_splits(current: DataFrame, current_games: DataFrame) -> DataFrame:
    """Passing efficiency by temperature band and roof."""
    g = current_games.select("game_id", "roof", "temp")
    j = current.where(F.col("stat_role") == "passer").join(g, "game_id", "left")
    roof_group = F.when(F.col("roof").isin("dome", "closed"), "indoor").otherwise("outdoor")
    t = F.col("temp")
    band = (F.when(t.isNull(), "unknown").when(t < 32, "cold").when(t < 60, "cool")
            .when(t < 80, "mild").otherwise("hot"))
    attempt = F.col("sack") == 0
    return (j.groupBy(roof_group.alias("roof_group"), band.alias("temp_band"))
            .agg(F.count(F.when(attempt, 1)).alias("attempts"),
                 F.coalesce(F.sum(F.when(attempt, F.col("yards"))), F.lit(0)).cast("bigint")
                 .alias("passing_yards"),
                 F.count(F.when(F.col("sack") == 1, 1)).alias("_sacks"),
                 F.count(F.lit(1)).alias("_lines"))
            .select("roof_group", "temp_band", "attempts", "passing_yards",
                    F.try_divide(F.col("passing_yards").cast("double"), F.col("attempts").cast("double"))
                    .alias("yards_per_attempt"),
                    (F.col("_sacks") / F.col("_lines")).alias("sack_rate")))


def red_zone_efficiency(current: DataFrame, zone: int = 20) -> DataFrame:
    """Share of each team's red-zone offensive plays that score a touchdown."""
    rows = current.where((F.col("season_type") == "REG") &
                         F.col("stat_role").isin("passer", "rusher", "receiver"))
    carrier = F.col("stat_role").isin("passer", "rusher")
    plays = (rows.groupBy("season", "team", "game_id", "play_id")
             .agg(F.max(carrier.cast("int")).alias("_off"),
                  F.max((carrier & (F.col("yardline_100") <= zone)).cast("int")).alias("_rz"),
                  F.max((F.col("touchdown") == 1).cast("int")).alias("_td"))
             .where((F.col("_off") == 1) & (F.col("_rz") == 1)))
    return (plays.groupBy("season", "team")
            .agg(F.count(F.lit(1)).alias("rz_plays"),
                 F.count(F.when(F.col("_td") == 1, 1)).alias("rz_touchdowns"))
            .withColumn("rz_td_rate", F.col("rz_touchdowns") / F.col("rz_plays")))


def epa_per_play_leaders(current: DataFrame, min_dropbacks: int = 200) -> DataFrame:
    """Passers ranked by mean EPA per dropback in each regular season."""
    rows = current.where((F.col("stat_role") == "passer") & (F.col("season_type") == "REG") &
                         F.col("player_id").isNotNull())
    per = (rows.groupBy("season", "player_id")
           .agg(F.count(F.lit(1)).alias("dropbacks"),
                F.avg(F.when(~F.isnan("epa"), F.col("epa"))).alias("epa_per_play"))
           .where(F.col("dropbacks") >= min_dropbacks))
    w = Window.partitionBy("season").orderBy(F.col("epa_per_play").desc())
    ranked = per.withColumn("_r", F.rank().over(w))
    return ranked.select("season", "player_id", "dropbacks", "epa_per_play",
                         F.when(F.col("epa_per_play").isNotNull(), F.col("_r")).cast("int").alias("rank"))


def touchdown_streaks(game_logs: DataFrame) -> DataFrame:
    """Each player's longest run of consecutive games with a touchdown.

    All games of a run have the same number of games without a touchdown before
    them. That number is counted without putting a player's games into one task:
    game logs are range-partitioned by (player, game), so each partition is a
    chunk of one or more players' games in order. It is the count inside the
    chunk plus that of the player's earlier chunks, which one row per player and
    chunk gives.
    """
    # Chunk numbers come from the partitioning, so they are fixed once by a checkpoint and
    # both branches below read the same chunks.
    scored = (game_logs.select("player_id", "game_id", (F.col("touchdowns") >= 1).alias("_td"))
              .repartitionByRange("player_id", "game_id")
              .withColumn("_chunk", F.spark_partition_id())
              .checkpoint())
    miss = F.when(F.col("_td"), 0).otherwise(1)
    so_far = Window.partitionBy("player_id", "_chunk").orderBy("game_id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("player_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (scored.groupBy("player_id", "_chunk").agg(F.sum(miss).alias("_n"))
              .select("player_id", "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    runs = (scored.withColumn("_misses", F.sum(miss).over(so_far)).where("_td")
            .groupBy("player_id", "_chunk", "_misses")
            .agg(F.count(F.lit(1)).alias("len"), F.min("game_id").alias("start"), F.max("game_id").alias("end"))
            .join(before, ["player_id", "_chunk"])
            .groupBy("player_id", (F.col("_before") + F.col("_misses")).alias("_run"))
            .agg(F.sum("len").alias("len"), F.min("start").alias("start"), F.max("end").alias("end")))
    return (runs.groupBy("player_id")
            .agg(F.min(F.struct(-F.col("len"), "start", "end")).alias("r"))
            .select("player_id", (-F.col("r.col1")).alias("longest_streak"),
                    F.col("r.start").alias("start_game_id"), F.col("r.end").alias("end_game_id")))


def player_colleges(rosters: DataFrame) -> DataFrame:
    """Each player's most frequent roster college, ties to the smallest name."""
    rows = (rosters.select(player_key(F.col("gsis_id")).alias("_pid"), strip_ws(F.col("college")).alias("college"))
            .where(F.col("_pid").isNotNull() & F.col("college").isNotNull() & (F.col("college") != "")))
    counts = rows.groupBy("_pid", "college").agg(F.count(F.lit(1)).alias("n"))
    return (counts.groupBy("_pid")
            .agg(F.min_by("college", F.struct(-F.col("n"), F.col("college"))).alias("college")))


def college_production(career: DataFrame, rosters: DataFrame) -> DataFrame:
    """Career scrimmage yards and touchdowns of players grouped by college."""
    colleges = player_colleges(rosters)
    j = career.withColumn("_pid", id_text(F.col("player_id"))).join(colleges, "_pid")
    return (j.groupBy("college")
            .agg(F.count(F.lit(1)).alias("players"),
                 F.sum(F.col("rushing_yards") + F.col("receiving_yards")).cast("bigint").alias("scrimmage_yards"),
                 F.sum("touchdowns").cast("bigint").alias("touchdowns")))


def age_on_september_first(season, birth_date):
    """Completed years of age on 1 September of the season."""
    before_birthday = (F.month(birth_date) > 9) | ((F.month(birth_date) == 9) & (F.dayofmonth(birth_date) > 1))
    return (season - F.year(birth_date) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_curve(with_roster: DataFrame) -> DataFrame:
    """Mean season production by roster position and age."""
    rows = with_roster.where(F.col("birth_date").isNotNull())
    return (rows.groupBy("position", age_on_september_first(F.col("season"), F.col("birth_date")).alias("age"))
            .agg(F.count(F.lit(1)).alias("player_seasons"),
                 F.avg(F.col("rushing_yards") + F.col("receiving_yards")).alias("avg_scrimmage_yards"),
                 F.avg("touchdowns").alias("avg_touchdowns")))


def position_season_totals(with_roster: DataFrame) -> DataFrame:
    """Yards and touchdowns per season and roster position."""
    sums = ["passing_yards", "rushing_yards", "receiving_yards", "touchdowns"]
    return (with_roster.groupBy("season", "position")
            .agg(F.count(F.lit(1)).alias("players"), *[F.sum(c).cast("bigint").alias(c) for c in sums]))


def stats_long_format(season_stats: DataFrame) -> DataFrame:
    """Season statistics as one row per player, season and statistic."""
    return (season_stats.select("season", "player_id", _stack(LONG_STATS).alias("s"))
            .select("season", "player_id", "s.stat", "s.value"))


def weekly_yards_pivot(weekly: DataFrame) -> DataFrame:
    """One row per player and season with each week's scrimmage yards in a column.

    The week values are given to ``pivot``, so Spark needs no extra pass to
    find them.
    """
    rows = _weekly_scrimmage(weekly)
    wide = (rows.groupBy("season", "player_id").pivot("week", PIVOT_WEEKS)
            .agg(F.first("scrimmage_yards")))
    cols = [F.col(str(n)).cast("bigint").alias(f"week_{n}") for n in PIVOT_WEEKS]
    total = F.aggregate(F.array(*[F.coalesce(F.col(str(n)).cast("bigint"), F.lit(0).cast("bigint"))
                                  for n in PIVOT_WEEKS]), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return wide.select("season", "player_id", *cols, total.alias("total"))


def stats_rollup(with_roster: DataFrame) -> DataFrame:
    """Scrimmage yards and touchdowns at team-position, team, season and overall levels."""
    out = (with_roster.rollup("season", "roster_team", "position")
           .agg(F.count(F.lit(1)).alias("players"),
                F.sum(F.col("rushing_yards") + F.col("receiving_yards")).cast("bigint").alias("scrimmage_yards"),
                F.sum("touchdowns").cast("bigint").alias("touchdowns"),
                F.grouping_id().alias("_gid")))
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return out.select(level.alias("level"), "season", "roster_team", "position", "players",
                      "scrimmage_yards", "touchdowns")


def player_debuts(game_logs: DataFrame, rosters: DataFrame) -> DataFrame:
    """First and last game and season of every player, against the roster's rookie year."""
    per = (game_logs.groupBy("player_id")
           .agg(F.min("game_id").alias("first_game_id"), F.max("game_id").alias("last_game_id"),
                F.min_by("season", "game_id").alias("first_season"),
                F.max_by("season", "game_id").alias("last_season"),
                F.count(F.lit(1)).alias("games")))
    rookie = (rosters.select(player_key(F.col("gsis_id")).alias("_pid"), "rookie_year")
              .where(F.col("_pid").isNotNull())
              .groupBy("_pid").agg(F.min("rookie_year").alias("rookie_year")))
    j = per.withColumn("_pid", id_text(F.col("player_id"))).join(rookie, "_pid", "left")
    return j.select("player_id", "first_game_id", "last_game_id", "first_season", "last_season", "games",
                    "rookie_year",
                    F.when(F.col("rookie_year").isNotNull(),
                           F.col("first_season") == F.col("rookie_year")).alias("debut_matches_rookie_year"))


def weekly_season_reconcile(weekly: DataFrame, season: DataFrame) -> DataFrame:
    """Weekly sums against season values for every player, season and measure.

    Both sides are turned into (season, player, measure, value) rows, stacked
    and summed in one aggregation, so no join is needed and partial sums are
    combined before the shuffle.
    """
    def long(df: DataFrame, side: str) -> DataFrame:
        rows = df.select("season", "player_id", _stack(RECONCILE_MEASURES, "measure", "value").alias("m"))
        return rows.select("season", "player_id", "m.measure",
                           (F.col("m.value") if side == "w" else F.lit(None).cast("bigint")).alias("w"),
                           (F.col("m.value") if side == "s" else F.lit(None).cast("bigint")).alias("s"))

    both = long(weekly, "w").unionByName(long(season, "s"))
    sums = both.groupBy("season", "player_id", "measure").agg(
        F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("weekly_total"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("season_total"))
    return sums.withColumn("matches", F.col("weekly_total") == F.col("season_total"))


def play_text_search(lines: DataFrame, phrase: str = "replay official") -> DataFrame:
    """Plays whose description contains a phrase, ignoring case and spacing."""
    needle = re.sub(r"\s+", " ", phrase.lower())
    text = F.regexp_replace(F.lower(F.col("play_desc")), r"\s+", " ")
    hits = lines.where(text.contains(F.lit(needle)))
    return (hits.groupBy("game_id", "play_id")
            .agg(F.min("season").alias("season"), F.min("week").alias("week"),
                 F.min("play_type").alias("play_type"),
                 F.max(F.length("play_desc")).cast("int").alias("description_length")))


def approx_distinct_players(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct players and games per season and season type.

    Mergeable HLL sketches are built per partition and merged after the
    shuffle; below a few hundred values a sketch keeps exact coupons.
    """
    return (lines.groupBy("season", "season_type")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("player_id"), lg_k)).alias("players"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(F.col("game_id"), lg_k)).alias("games")))


def approx_yards_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of yards per play type and role."""
    rows = current.where(F.col("stat_role").isin("passer", "rusher", "receiver") & F.col("yards").isNotNull())
    q = F.percentile_approx("yards", [0.1, 0.5, 0.9], accuracy)
    return (rows.groupBy("play_type", "stat_role")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("play_type", "stat_role", "n",
                    F.col("_q")[0].cast("bigint").alias("p10"),
                    F.col("_q")[1].cast("bigint").alias("p50"),
                    F.col("_q")[2].cast("bigint").alias("p90")))


def _uniform(seed: int, *cols) -> F.Column:
    """A reproducible pseudo-random number in [0, 1) from a row's key and a seed."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(2 ** 53)).cast("double") / float(2 ** 53)


def stratified_line_sample(current: DataFrame, fraction: float = 0.01, seed: int = 42,
                           buckets: int = 10000) -> DataFrame:
    """An exact-size reproducible sample of current lines from every stratum.

    Each line gets a hash-based uniform number ``u``. A stratum of ``n``
    lines keeps its ``k = max(1, round(fraction * n))`` lines of smallest
    ``u``. The cut is found without sorting a stratum: lines are counted per
    coarse ``u`` bucket (a small table), the bucket holding the k-th line is
    located by a running count, and only that one bucket's lines are ranked.
    The lines are checkpointed, so they are scanned and deduplicated once.
    """
    strata = ["season", "season_type"]
    key = ["game_id", "play_id", "stat_role", "player_id"]
    rows = (current.withColumn("_u", _uniform(seed, *key))
            .withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))).checkpoint()
    counts = rows.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    run = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*strata)
    cut = (counts.withColumn("_cum", F.sum("_c").over(run))
           .withColumn("_n", F.sum("_c").over(whole))
           .withColumn("_k", F.greatest(F.lit(1), F.round(F.col("_n") * fraction).cast("bigint")))
           .where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
           .select(*strata, F.col("_b").alias("_cut_b"), (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_need")))
    # One row per stratum, two strata per season: small however many lines there are.
    near = rows.join(F.broadcast(cut), strata).where(F.col("_b") <= F.col("_cut_b"))
    w = Window.partitionBy(*strata, "_b").orderBy("_u", *key)
    kept = near.withColumn("_r", F.row_number().over(w)).where(
        (F.col("_b") < F.col("_cut_b")) | (F.col("_r") <= F.col("_need")))
    return kept.select(*current.columns)


_CUR = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_id, play_id, stat_role, player_id ORDER BY ingested_at DESC) AS rn
    FROM play_stats) t
  WHERE rn = 1)"""
_CG = """cg AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) AS rn FROM games) t
  WHERE rn = 1)"""
_SEASON_ALL = """s AS (
  SELECT season, player_id, count(DISTINCT game_id) AS games,
    coalesce(sum(CASE WHEN stat_role = 'passer' THEN yards END), 0)::BIGINT AS passing_yards,
    coalesce(sum(CASE WHEN stat_role = 'rusher' THEN yards END), 0)::BIGINT AS rushing_yards,
    coalesce(sum(CASE WHEN stat_role = 'receiver' THEN yards END), 0)::BIGINT AS receiving_yards,
    coalesce(sum(return_yards), 0)::BIGINT AS return_yards,
    coalesce(sum(touchdown), 0)::BIGINT AS touchdowns,
    coalesce(sum(CASE WHEN NOT isnan(epa) THEN epa END), 0.0) AS epa
  FROM cur WHERE player_id IS NOT NULL {extra} GROUP BY season, player_id)"""
_WEEKLY_SCRIMMAGE = """wk AS (
  SELECT season, week, player_id,
    coalesce(sum(CASE WHEN stat_role IN ('rusher', 'receiver') THEN yards END), 0)::BIGINT AS sy,
    coalesce(sum(touchdown), 0)::BIGINT AS td
  FROM cur WHERE player_id IS NOT NULL GROUP BY season, week, player_id)"""
_WITH_ROSTER = """r AS (SELECT *, trim(gsis_id) AS pid FROM rosters WHERE gsis_id IS NOT NULL),
ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY season, pid
         ORDER BY week DESC NULLS LAST, loaded_at DESC NULLS LAST, team, position, full_name) AS rn FROM r)
       WHERE rn = 1),
wr AS (SELECT s.*, regexp_replace(trim(ch.full_name), '\\s+', ' ', 'g') AS full_name, ch.position,
         ch.team AS roster_team, ch.birth_date
       FROM s LEFT JOIN ch ON ch.season = s.season AND ch.pid = CAST(s.player_id AS VARCHAR))"""

# Reference SQL: receivers' share of team targets and yards.
RECEIVING_SHARE_SQL = f"""WITH {_CUR},
r AS (SELECT season, team, player_id, count(*) AS targets, coalesce(sum(yards), 0)::BIGINT AS receiving_yards
      FROM cur WHERE stat_role = 'receiver' AND season_type = 'REG' GROUP BY season, team, player_id),
t AS (SELECT *, sum(targets) OVER (PARTITION BY season, team) AS tt,
        sum(receiving_yards) OVER (PARTITION BY season, team) AS ty FROM r)
SELECT season, team, player_id, targets, receiving_yards, targets / tt AS target_share,
  CASE WHEN ty = 0 THEN NULL ELSE receiving_yards / ty END AS yards_share
FROM t WHERE player_id IS NOT NULL"""

# Reference SQL: late stat lines per season and week.
LATE_ARRIVALS_SQL = """SELECT season, week, count(*) AS lines,
  count(CASE WHEN epoch_us(ingested_at) - epoch_us(play_ts) > 172800000000 THEN 1 END) AS late_lines,
  count(CASE WHEN epoch_us(ingested_at) - epoch_us(play_ts) > 172800000000 THEN 1 END) / count(*) AS late_share,
  max(epoch_us(ingested_at) - epoch_us(play_ts)) / 3.6e9 AS max_delay_hours
FROM play_stats GROUP BY season, week"""

# Reference SQL: lines delivered more than once.
STAT_LINE_REDELIVERIES_SQL = """WITH g AS (
  SELECT game_id, play_id, stat_role, player_id, count(*) AS deliveries,
    count(DISTINCT ingested_at) AS versions, count(DISTINCT yards) > 1 AS yards_changed,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
  FROM play_stats GROUP BY game_id, play_id, stat_role, player_id HAVING count(*) > 1),
d AS (SELECT game_id, play_id, stat_role, player_id, count(*) AS n FROM (SELECT DISTINCT * FROM play_stats)
      GROUP BY game_id, play_id, stat_role, player_id)
SELECT g.game_id, g.play_id, g.stat_role, g.player_id, g.deliveries, g.deliveries - d.n AS exact_repeats,
  g.versions, g.yards_changed, g.first_ingested_at, g.last_ingested_at
FROM g JOIN d ON g.game_id = d.game_id AND g.play_id = d.play_id AND g.stat_role = d.stat_role
  AND g.player_id IS NOT DISTINCT FROM d.player_id"""

# Reference SQL: lines whose game is missing, unplayed or inconsistent.
ORPHAN_STAT_LINES_SQL = f"""WITH {_CUR}, {_CG},
o AS (SELECT c.game_id, c.play_id, c.stat_role, c.player_id,
  CASE WHEN g.game_id IS NULL THEN 'no_game'
       WHEN g.home_score IS NULL OR g.away_score IS NULL THEN 'unplayed'
       WHEN c.season <> g.season OR c.week <> g.week THEN 'season_mismatch'
       WHEN c.team <> g.home_team AND c.team <> g.away_team THEN 'team_not_in_game'
       WHEN (c.season_type = 'REG' AND g.game_type <> 'REG') OR (c.season_type = 'POST' AND g.game_type = 'REG')
         THEN 'type_mismatch' END AS problem
  FROM cur c LEFT JOIN cg g ON c.game_id = g.game_id)
SELECT * FROM o WHERE problem IS NOT NULL"""

# Reference SQL: home and away splits.
HOME_AWAY_SPLITS_SQL = f"""WITH {_CUR}, {_CG}
SELECT c.season, c.player_id,
  CASE WHEN c.team = g.home_team THEN 'home' WHEN c.team = g.away_team THEN 'away' ELSE 'unknown' END AS side,
  count(DISTINCT c.game_id) AS games,
  coalesce(sum(CASE WHEN c.stat_role = 'passer' THEN c.yards END), 0)::BIGINT AS passing_yards,
  coalesce(sum(CASE WHEN c.stat_role IN ('rusher', 'receiver') THEN c.yards END), 0)::BIGINT AS scrimmage_yards,
  coalesce(sum(c.touchdown), 0)::BIGINT AS touchdowns
FROM cur c LEFT JOIN cg g ON c.game_id = g.game_id WHERE c.player_id IS NOT NULL GROUP BY 1, 2, 3"""

# Reference SQL: passing by temperature band and roof.
WEATHER_SPLITS_SQL = f"""WITH {_CUR}, {_CG},
p AS (SELECT CASE WHEN g.roof IN ('dome', 'closed') THEN 'indoor' ELSE 'outdoor' END AS roof_group,
        CASE WHEN g.temp IS NULL THEN 'unknown' WHEN g.temp < 32 THEN 'cold' WHEN g.temp < 60 THEN 'cool'
             WHEN g.temp < 80 THEN 'mild' ELSE 'hot' END AS temp_band, c.sack, c.yards
      FROM cur c LEFT JOIN cg g ON c.game_id = g.game_id WHERE c.stat_role = 'passer')
SELECT roof_group, temp_band, count(CASE WHEN sack = 0 THEN 1 END) AS attempts,
  coalesce(sum(CASE WHEN sack = 0 THEN yards END), 0)::BIGINT AS passing_yards,
  CASE WHEN count(CASE WHEN sack = 0 THEN 1 END) = 0 THEN NULL
       ELSE coalesce(sum(CASE WHEN sack = 0 THEN yards END), 0) / count(CASE WHEN sack = 0 THEN 1 END) END
    AS yards_per_attempt,
  count(CASE WHEN sack = 1 THEN 1 END) / count(*) AS sack_rate
FROM p GROUP BY roof_group, temp_band"""

# Reference SQL: red-zone touchdown rate per team and season.
RED_ZONE_EFFICIENCY_SQL = f"""WITH {_CUR},
p AS (SELECT season, team, game_id, play_id,
        max(CASE WHEN stat_role IN ('passer', 'rusher') THEN 1 ELSE 0 END) AS off,
        max(CASE WHEN stat_role IN ('passer', 'rusher') AND yardline_100 <= 20 THEN 1 ELSE 0 END) AS rz,
        max(CASE WHEN touchdown = 1 THEN 1 ELSE 0 END) AS td
      FROM cur WHERE season_type = 'REG' AND stat_role IN ('passer', 'rusher', 'receiver')
      GROUP BY season, team, game_id, play_id)
SELECT season, team, count(*) AS rz_plays, count(CASE WHEN td = 1 THEN 1 END) AS rz_touchdowns,
  count(CASE WHEN td = 1 THEN 1 END) / count(*) AS rz_td_rate
FROM p WHERE off = 1 AND rz = 1 GROUP BY season, team"""

# Reference SQL: passers ranked by EPA per dropback.
EPA_PER_PLAY_LEADERS_SQL = f"""WITH {_CUR},
q AS (SELECT season, player_id, count(*) AS dropbacks, avg(CASE WHEN NOT isnan(epa) THEN epa END) AS epa_per_play
      FROM cur WHERE stat_role = 'passer' AND season_type = 'REG' AND player_id IS NOT NULL
      GROUP BY season, player_id HAVING count(*) >= 200)
SELECT season, player_id, dropbacks, epa_per_play,
  CASE WHEN epa_per_play IS NOT NULL
       THEN rank() OVER (PARTITION BY season ORDER BY epa_per_play DESC NULLS LAST) END::INTEGER AS rank
FROM q"""

# Reference SQL: season leaders with ties at the edge.
SEASON_LEADERS_SQL = f"""WITH {_CUR}, {_SEASON_ALL.format(extra="AND season_type = 'REG'")},
l AS (UNPIVOT (SELECT season, player_id, passing_yards, rushing_yards, receiving_yards, touchdowns FROM s)
      ON passing_yards, rushing_yards, receiving_yards, touchdowns INTO NAME stat VALUE value),
k AS (SELECT *, rank() OVER (PARTITION BY season, stat ORDER BY value DESC) AS rank FROM l)
SELECT season, stat, player_id, value::BIGINT AS value, rank::INTEGER AS rank FROM k WHERE rank <= 10"""

# Reference SQL: season statistics in long form.
STATS_LONG_FORMAT_SQL = f"""WITH {_CUR}, {_SEASON_ALL.format(extra="")}
SELECT season, player_id, stat, value::BIGINT AS value FROM (UNPIVOT (
  SELECT season, player_id, games, passing_yards, rushing_yards, receiving_yards, return_yards, touchdowns FROM s)
  ON games, passing_yards, rushing_yards, receiving_yards, return_yards, touchdowns INTO NAME stat VALUE value)"""

# Reference SQL: season-to-date totals.
SEASON_TO_DATE_TOTALS_SQL = f"""WITH {_CUR}, {_WEEKLY_SCRIMMAGE}
SELECT season, week, player_id, sy AS scrimmage_yards,
  (sum(sy) OVER w)::BIGINT AS ytd_scrimmage_yards, (sum(td) OVER w)::BIGINT AS ytd_touchdowns,
  (count(*) OVER w)::BIGINT AS ytd_games
FROM wk WINDOW w AS (PARTITION BY season, player_id ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

# Reference SQL: rolling four-week scrimmage yards.
ROLLING_FOUR_WEEK_YARDS_SQL = f"""WITH {_CUR}, {_WEEKLY_SCRIMMAGE}
SELECT season, week, player_id, sy AS scrimmage_yards, (sum(sy) OVER w)::BIGINT AS rolling_yards,
  (count(*) OVER w)::INTEGER AS weeks_in_window, (sum(sy) OVER w) / (count(*) OVER w) AS rolling_avg
FROM wk WINDOW w AS (PARTITION BY season, player_id ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""

# Reference SQL: weekly points consistency in the regular season.
WEEKLY_CONSISTENCY_SQL = f"""WITH {_CUR},
p AS (SELECT season, week, player_id,
  (sum(CASE WHEN stat_role = 'passer' THEN 4 * coalesce(yards, 0) + 400 * touchdown - 200 * interception
            WHEN stat_role IN ('rusher', 'receiver') THEN 10 * coalesce(yards, 0) + 600 * touchdown
            WHEN stat_role = 'returner' THEN 600 * touchdown ELSE 0 END - 200 * fumble_lost)
   + 100 * count(CASE WHEN stat_role = 'receiver' AND complete_pass = 1 THEN 1 END)) / 100.0 AS ppr
  FROM cur WHERE player_id IS NOT NULL AND season_type = 'REG' GROUP BY season, week, player_id)
SELECT season, player_id, count(*) AS weeks, avg(ppr) AS mean_points, stddev_samp(ppr) AS stddev_points,
  CASE WHEN avg(ppr) <> 0 THEN stddev_samp(ppr) / avg(ppr) END AS cv
FROM p GROUP BY season, player_id HAVING count(*) >= 4"""

_CAREER = """car AS (SELECT player_id,
    coalesce(sum(CASE WHEN stat_role = 'rusher' THEN yards END), 0)::BIGINT AS rushing_yards,
    coalesce(sum(CASE WHEN stat_role = 'receiver' THEN yards END), 0)::BIGINT AS receiving_yards,
    coalesce(sum(touchdown), 0)::BIGINT AS touchdowns
  FROM cur WHERE player_id IS NOT NULL GROUP BY player_id)"""

# Reference SQL: career production by college.
COLLEGE_PRODUCTION_SQL = f"""WITH {_CUR}, {_CAREER},
c AS (SELECT trim(gsis_id) AS pid, trim(college) AS college, count(*) AS n FROM rosters
      WHERE gsis_id IS NOT NULL AND college IS NOT NULL AND trim(college) <> '' GROUP BY 1, 2),
pc AS (SELECT pid, college FROM (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY n DESC, college) AS rn
       FROM c) WHERE rn = 1)
SELECT pc.college, count(*) AS players, sum(rushing_yards + receiving_yards)::BIGINT AS scrimmage_yards,
  sum(touchdowns)::BIGINT AS touchdowns
FROM car JOIN pc ON pc.pid = CAST(car.player_id AS VARCHAR) GROUP BY pc.college"""

# Reference SQL: first and last games of every player.
PLAYER_DEBUTS_SQL = f"""WITH {_CUR},
gl AS (SELECT game_id, player_id, max(season) AS season FROM cur WHERE player_id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT player_id, min(game_id) AS first_game_id, max(game_id) AS last_game_id,
        arg_min(season, game_id) AS first_season, arg_max(season, game_id) AS last_season, count(*) AS games
      FROM gl GROUP BY player_id),
ry AS (SELECT trim(gsis_id) AS pid, min(rookie_year) AS rookie_year FROM rosters WHERE gsis_id IS NOT NULL GROUP BY 1)
SELECT p.*, ry.rookie_year,
  CASE WHEN ry.rookie_year IS NOT NULL THEN p.first_season = ry.rookie_year END AS debut_matches_rookie_year
FROM p LEFT JOIN ry ON ry.pid = CAST(p.player_id AS VARCHAR)"""

# Reference SQL: plays mentioning the default phrase.
PLAY_TEXT_SEARCH_SQL = r"""SELECT game_id, play_id, min(season) AS season, min(week) AS week,
  min(play_type) AS play_type, max(length(play_desc))::INTEGER AS description_length
FROM play_stats WHERE contains(regexp_replace(lower(play_desc), '\s+', ' ', 'g'), 'replay official')
GROUP BY game_id, play_id"""

# Reference SQL: season statistics with the season's roster row.
SEASON_STATS_WITH_ROSTER_SQL = f"""WITH {_CUR}, {_SEASON_ALL.format(extra="")}, {_WITH_ROSTER}
SELECT season, player_id, full_name, position, roster_team, games, passing_yards, rushing_yards,
  receiving_yards, return_yards, touchdowns, epa FROM wr"""

# Reference SQL: totals per season and roster position.
POSITION_SEASON_TOTALS_SQL = f"""WITH {_CUR}, {_SEASON_ALL.format(extra="")}, {_WITH_ROSTER}
SELECT season, position, count(*) AS players, sum(passing_yards)::BIGINT AS passing_yards,
  sum(rushing_yards)::BIGINT AS rushing_yards, sum(receiving_yards)::BIGINT AS receiving_yards,
  sum(touchdowns)::BIGINT AS touchdowns
FROM wr GROUP BY season, position"""

# Reference SQL: production by position and age on 1 September.
AGE_CURVE_SQL = f"""WITH {_CUR}, {_SEASON_ALL.format(extra="")}, {_WITH_ROSTER}
SELECT position, (season - year(birth_date)
    - CASE WHEN month(birth_date) > 9 OR (month(birth_date) = 9 AND day(birth_date) > 1) THEN 1 ELSE 0 END)::INTEGER
    AS age,
  count(*) AS player_seasons, avg(rushing_yards + receiving_yards) AS avg_scrimmage_yards,
  avg(touchdowns) AS avg_touchdowns
FROM wr WHERE birth_date IS NOT NULL GROUP BY 1, 2"""

# Reference SQL: rollup of scrimmage yards and touchdowns.
STATS_ROLLUP_SQL = f"""WITH {_CUR}, {_SEASON_ALL.format(extra="")}, {_WITH_ROSTER}
SELECT (3 - grouping(season) - grouping(roster_team) - grouping(position))::INTEGER AS level,
  season, roster_team, position, count(*) AS players,
  sum(rushing_yards + receiving_yards)::BIGINT AS scrimmage_yards, sum(touchdowns)::BIGINT AS touchdowns
FROM wr GROUP BY ROLLUP (season, roster_team, position)"""

# Reference SQL: scrimmage yards by week as columns.
WEEKLY_YARDS_PIVOT_SQL = (f"WITH {_CUR}, {_WEEKLY_SCRIMMAGE}\nSELECT season, player_id, "
                          + ", ".join(f"max(CASE WHEN week = {n} THEN sy END)::BIGINT AS week_{n}" for n in PIVOT_WEEKS)
                          + ", coalesce(sum(CASE WHEN week BETWEEN 1 AND 22 THEN sy END), 0)::BIGINT AS total"
                          + " FROM wk GROUP BY season, player_id")

# Reference SQL: weekly sums against season values.
WEEKLY_SEASON_RECONCILE_SQL = f"""WITH {_CUR}, {_SEASON_ALL.format(extra="")},
w AS (SELECT season, player_id,
        coalesce(sum(CASE WHEN stat_role = 'passer' THEN yards END), 0)::BIGINT AS passing_yards,
        coalesce(sum(CASE WHEN stat_role = 'rusher' THEN yards END), 0)::BIGINT AS rushing_yards,
        coalesce(sum(CASE WHEN stat_role = 'receiver' THEN yards END), 0)::BIGINT AS receiving_yards,
        coalesce(sum(return_yards), 0)::BIGINT AS return_yards, coalesce(sum(touchdown), 0)::BIGINT AS touchdowns
      FROM cur WHERE player_id IS NOT NULL GROUP BY season, player_id),
a AS (UNPIVOT w ON passing_yards, rushing_yards, receiving_yards, return_yards, touchdowns
      INTO NAME measure VALUE weekly_total),
b AS (UNPIVOT (SELECT season, player_id, passing_yards, rushing_yards, receiving_yards, return_yards, touchdowns
               FROM s)
      ON passing_yards, rushing_yards, receiving_yards, return_yards, touchdowns INTO NAME measure VALUE season_total)
SELECT coalesce(a.season, b.season) AS season, coalesce(a.player_id, b.player_id) AS player_id,
  coalesce(a.measure, b.measure) AS measure, coalesce(a.weekly_total, 0)::BIGINT AS weekly_total,
  coalesce(b.season_total, 0)::BIGINT AS season_total,
  coalesce(a.weekly_total, 0) = coalesce(b.season_total, 0) AS matches
FROM a FULL JOIN b ON a.season = b.season AND a.player_id = b.player_id AND a.measure = b.measure"""

# Reference SQL: longest touchdown streaks.
TOUCHDOWN_STREAKS_SQL = f"""WITH {_CUR},
gl AS (SELECT game_id, player_id, coalesce(sum(touchdown), 0) AS td FROM cur WHERE player_id IS NOT NULL
       GROUP BY game_id, player_id),
o AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_id) AS i FROM gl),
t AS (SELECT *, i - row_number() OVER (PARTITION BY player_id ORDER BY game_id) AS isl FROM o WHERE td >= 1),
r AS (SELECT player_id, isl, count(*) AS len, min(game_id) AS start_game_id, max(game_id) AS end_game_id
      FROM t GROUP BY player_id, isl)
SELECT player_id, len AS longest_streak, start_game_id, end_game_id FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY len DESC, start_game_id) AS rn FROM r) WHERE rn = 1"""
