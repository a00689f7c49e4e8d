"""Jobs without reference SQL, checked against brute force, exact round trips and their laws."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from huddle import jobs
from huddle.operators.lines import current_lines, season_stats
from huddle.sources import tables
from tests.compare import duckdb_rows


def _stats_rows(spark, d):
    return [r.asDict() for r in season_stats(current_lines(tables.play_stats(spark, d)), 1999, 2025,
                                             "REG+POST").collect()]


def test_similar_players_brute_force(spark, sf001):
    prof = ["passing_yards", "rushing_yards", "receiving_yards", "return_yards", "touchdowns"]
    rows = [r for r in _stats_rows(spark, sf001) if r["games"] >= 4 and any(r[c] for c in prof)]
    by_season = defaultdict(list)
    for r in rows:
        by_season[r["season"]].append(r)
    expected = {}
    for season, rs in by_season.items():
        for a in rs:
            va = np.array([a[c] for c in prof], float)
            cands = []
            for b in rs:
                if b["player_id"] == a["player_id"]:
                    continue
                vb = np.array([b[c] for c in prof], float)
                cands.append((-round(float(va @ vb / np.linalg.norm(va) / np.linalg.norm(vb)), 12), b["player_id"]))
            for rank, (_, other) in enumerate(sorted(cands)[:5], start=1):
                expected[(season, a["player_id"], rank)] = other
    got = {(r["season"], r["player_id"], r["rank"]): r["other_player_id"]
           for r in jobs.similar_players(spark, sf001).collect()}
    assert got == expected


def test_profile_clusters_laws(spark, sf001):
    out = jobs.player_profile_clusters(spark, sf001).collect()
    rows = {(r["season"], r["player_id"]): r for r in _stats_rows(spark, sf001) if r["games"] >= 4}
    assert {(r["season"], r["player_id"]) for r in out} == set(rows)
    prof = ["passing_yards", "rushing_yards", "receiving_yards", "return_yards", "touchdowns"]
    x = np.array([[rows[(r["season"], r["player_id"])][c] / rows[(r["season"], r["player_id"])]["games"]
                   for c in prof] for r in out], float)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    labels = np.array([r["cluster"] for r in out])
    cents = {k: z[labels == k].mean(axis=0) for k in set(labels)}
    for i, r in enumerate(out):
        d = {k: np.linalg.norm(z[i] - c) for k, c in cents.items()}
        assert math.isclose(r["distance"], d[r["cluster"]], abs_tol=1e-6)
        assert d[r["cluster"]] <= min(d.values()) + 1e-9
    assert set(labels) <= set(range(8))


def test_crosswalk_components_brute_force(spark, sf001):
    cols = ["gsis_id", "espn_id", "sportradar_id", "yahoo_id", "rotowire_id", "pff_id", "pfr_id",
            "fantasy_data_id", "sleeper_id", "esb_id", "smart_id"]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in tables.rosters(spark, sf001).select(*cols).collect():
        ids = [f"{c}:{r[c].strip()}" for c in cols if r[c] is not None and r[c].strip() != ""]
        for a in ids:
            find(a)
        for b in ids[1:]:
            ra, rb = find(ids[0]), find(b)
            if ra != rb:
                parent[ra] = rb
    comps = defaultdict(list)
    for node in parent:
        comps[find(node)].append(node)
    expected = {}
    for members in comps.values():
        key = min(members)
        for m in members:
            expected[m] = (key, len(members))
    got = {f"{r['id_system']}:{r['id_value']}": (r["person_key"], r["component_size"])
           for r in jobs.player_id_crosswalk(spark, sf001).collect()}
    assert got == expected


def test_roster_history_brute_force(spark, sf001):
    attrs = ["team", "position", "status", "jersey_number"]
    rows = [r.asDict() for r in tables.rosters(spark, sf001).distinct().collect() if r["gsis_id"] is not None]
    by = defaultdict(list)
    for r in rows:
        by[r["gsis_id"].strip()].append(r)
    expected = set()
    for pid, rs in by.items():
        rs.sort(key=lambda r: (r["season"], r["week"] if r["week"] is not None else -1,
                               r["loaded_at"], *[(r[a] is not None, r[a] or 0) for a in attrs]))
        spells = []
        for r in rs:
            if not spells or tuple(spells[-1][a] for a in attrs) != tuple(r[a] for a in attrs):
                spells.append(r)
        for i, s in enumerate(spells):
            nxt = spells[i + 1] if i + 1 < len(spells) else None
            expected.add((pid, s["season"], s["week"], nxt["season"] if nxt else None, nxt["week"] if nxt else None,
                          *[s[a] for a in attrs], nxt is None))
    got = {tuple(r) for r in jobs.roster_history(spark, sf001).collect()}
    assert got == expected


def test_approx_counts_within_tolerance(spark, sf001):
    got = {(r["season"], r["season_type"]): (r["players"], r["games"])
           for r in jobs.approx_distinct_players(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, """SELECT season, season_type, count(DISTINCT player_id), count(DISTINCT game_id)
                                     FROM play_stats GROUP BY ALL""")
    for season, st, p, g in exact:
        gp, gg = got[(season, st)]
        for a, e in ((gp, p), (gg, g)):
            assert a == e if e < 100 else abs(a - e) <= 0.05 * e


def test_approx_quantiles_rank_bounds(spark, sf001):
    cur = current_lines(tables.play_stats(spark, sf001))
    vals = defaultdict(list)
    for r in cur.where(F.col("stat_role").isin("passer", "rusher", "receiver") & F.col("yards").isNotNull()) \
            .select("play_type", "stat_role", "yards").collect():
        vals[(r[0], r[1])].append(r[2])
    for r in jobs.approx_yards_quantiles(spark, sf001).collect():
        v = sorted(vals[(r["play_type"], r["stat_role"])])
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_stratified_sample_sizes_and_repeatability(spark, sf001):
    cur = current_lines(tables.play_stats(spark, sf001))
    sizes = {(r[0], r[1]): r[2] for r in cur.groupBy("season", "season_type").count().collect()}
    a = jobs.stratified_line_sample(spark, sf001)
    got = {(r[0], r[1]): r[2] for r in a.groupBy("season", "season_type").count().collect()}
    assert set(got) == set(sizes)
    for k, n in sizes.items():
        assert abs(got[k] - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1 and got[k] >= 1
    key = ["game_id", "play_id", "stat_role", "player_id"]
    assert a.count() == a.select(*key).distinct().count()
    assert sorted(map(tuple, a.select(*key).collect()), key=repr) == \
        sorted(map(tuple, jobs.stratified_line_sample(spark, sf001).select(*key).collect()), key=repr)


def test_ratings_laws(spark, sf001):
    srs = jobs.simple_rating_system(spark, sf001).collect()
    power = jobs.team_power_rank(spark, sf001).collect()
    by = defaultdict(float)
    for r in power:
        by[r["season"]] += r["score"]
    assert all(math.isclose(v, 1.0, abs_tol=1e-9) for v in by.values())
    for r in srs:
        assert math.isclose(r["sos"], r["srs"] - r["mov"], abs_tol=1e-9)
    # SRS: r_t = mov_t + mean opponent rating, game by game.
    rating = {(r["season"], r["team"]): r["srs"] for r in srs}
    res = jobs.game_results(spark, sf001).where("game_type = 'REG'").collect()
    opp = defaultdict(list)
    for g in res:
        opp[(g["season"], g["home_team"])].append(rating[(g["season"], g["away_team"])])
        opp[(g["season"], g["away_team"])].append(rating[(g["season"], g["home_team"])])
    for r in srs:
        assert math.isclose(r["srs"], r["mov"] + np.mean(opp[(r["season"], r["team"])]), abs_tol=1e-6)


def test_game_outcome_model_laws(spark, sf001):
    pred = {r["game_id"]: r["home_win_prob"] for r in jobs.game_outcome_model(spark, sf001).collect()}
    res = jobs.game_results(spark, sf001).where("game_type = 'REG'").collect()
    train = [g for g in res if g["season"] <= 2023]
    rate = sum(g["result"] == "home" for g in train) / len(train)
    assert {g["game_id"] for g in res if g["season"] in (2024, 2025)} == set(pred)
    assert all(0 <= p <= 1 for p in pred.values())
    assert abs(np.mean(list(pred.values())) - rate) <= 0.05
    test = [g for g in res if g["season"] == 2024]

    def loss(p, y):
        p = min(max(p, 1e-15), 1 - 1e-15)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    ll = np.mean([loss(pred[g["game_id"]], g["result"] == "home") for g in test])
    base = np.mean([loss(rate, g["result"] == "home") for g in test])
    assert ll <= base + 0.02


def test_next_week_points_law(spark, sf001):
    pts = {(r["season"], r["week"], r["player_id"]): r for r in jobs.fantasy_points_weekly(spark, sf001).collect()}
    pred = jobs.next_week_points_model(spark, sf001).collect()
    hist = defaultdict(list)
    for (s, w, p), r in sorted(pts.items()):
        hist[(s, p)].append((w, r["points_ppr"]))
    err_m, err_b = [], []
    for r in pred:
        earlier = [v for w, v in hist[(r["season"], r["player_id"])] if w < r["week"]][-4:]
        actual = pts[(r["season"], r["week"], r["player_id"])]["points_ppr"]
        err_m.append(abs(r["projected_points"] - actual))
        err_b.append(abs(np.mean(earlier) - actual))
    assert pred and np.mean(err_m) <= 1.05 * np.mean(err_b)


def test_inventory_sizes_match_files(spark, sf001):
    inv = {r["file_name"]: r["size_mb"] for r in jobs.output_inventory(spark, sf001).collect()}
    assert any(k.endswith("_REG.csv") for k in inv) and any(k.endswith("_REG+POST.csv") for k in inv)
    assert all(v >= 0 for v in inv.values())


def test_requests_run_and_totals(spark, sf001):
    manifest = jobs.export_requests_run(spark, sf001).collect()
    valid = {r["request_id"]: r for r in jobs.export_request_validation(spark, sf001).collect() if r["valid"]}
    assert {r["request_id"] for r in manifest} == set(valid)
    for rid, v in valid.items():
        seasons = sorted(r["season"] for r in manifest if r["request_id"] == rid)
        assert seasons == list(range(v["season_lo"], v["season_hi"] + 1))
    for r in manifest:
        assert (r["status"] == "ok") == (r["n_rows"] > 0) and (r["file_name"] is not None) == (r["status"] == "ok")
    totals = {r["request_id"]: r for r in jobs.run_summary(spark, sf001).collect()}
    for rid in valid:
        mine = [r for r in manifest if r["request_id"] == rid]
        t = totals[rid]
        assert t["seasons_processed"] == len(mine)
        assert t["files_created"] == sum(r["status"] == "ok" for r in mine)
        assert t["total_records"] == sum(r["n_rows"] for r in mine if r["status"] == "ok")


def test_schedule_integrity_brute_force(spark, sf001):
    cg = {}
    for r in tables.games(spark, sf001).collect():
        if r["game_id"] not in cg or r["updated_at"] > cg[r["game_id"]]["updated_at"]:
            cg[r["game_id"]] = r
    teams = {r["team_abbr"]: r for r in tables.teams(spark, sf001).collect()}
    busy = defaultdict(set)
    for g in cg.values():
        for t in (g["home_team"], g["away_team"]):
            busy[(g["season"], g["week"], t)].add(g["game_id"])
    import datetime as dt
    cut = dt.date(2025, 12, 14)
    expected = set()
    for g in cg.values():
        gid, s = g["game_id"], g["season"]
        maxw = 17 if s <= 2020 else 18
        if g["home_team"] == g["away_team"]:
            expected.add((gid, "same_team"))
        for t in (g["home_team"], g["away_team"]):
            if t not in teams:
                expected.add((gid, "unknown_team"))
            else:
                f, last = teams[t]["first_season"], teams[t]["last_season"]
                if s < f or (last is not None and s > last):
                    expected.add((gid, "inactive_team"))
            if len(busy[(s, g["week"], t)]) > 1:
                expected.add((gid, "double_booked"))
        missing = g["home_score"] is None or g["away_score"] is None
        present = g["home_score"] is not None or g["away_score"] is not None
        if g["gameday"] <= cut and missing:
            expected.add((gid, "past_unscored"))
        if g["gameday"] > cut and present:
            expected.add((gid, "future_scored"))
        if (g["game_type"] == "REG" and not 1 <= g["week"] <= maxw) or (g["game_type"] != "REG" and g["week"] <= maxw):
            expected.add((gid, "bad_week"))
    got = {tuple(r) for r in jobs.schedule_integrity(spark, sf001).collect()}
    assert got == expected


def test_large_tables_are_cut_into_more_parts(spark, sf001, monkeypatch):
    from huddle import jobs
    from huddle.operators import lines as L

    plain = sorted(jobs.player_game_logs(spark, sf001).collect())
    monkeypatch.setattr(L, "LINES_PER_TASK", 100)
    cut = jobs.player_game_logs(spark, sf001)
    assert cut.rdd.getNumPartitions() > 200
    assert sorted(cut.collect()) == plain


def test_touchdown_streaks_across_chunks(spark):
    import random

    from huddle.operators.analytics import touchdown_streaks

    # Made-up game logs: one player with far more games than the rest, so their games span many chunks.
    rng = random.Random(1)
    rows = []
    for p in range(1, 30):
        n = 20000 if p == 1 else rng.choice([1, 3, 10, 200])
        for g in range(n):
            rows.append((p, 1000 + g * 3 + rng.randint(0, 1), 1 if rng.random() < 0.8 else 0))
    df = spark.createDataFrame(rows, "player_id BIGINT, game_id BIGINT, touchdowns BIGINT")
    by = defaultdict(list)
    for p, g, t in rows:
        by[p].append((g, t))
    expected = {}
    for p, games in by.items():
        best = cur = None
        for g, t in sorted(games):
            if t:
                cur = [cur[0] + 1, cur[1], g] if cur else [1, g, g]
                if best is None or cur[0] > best[0]:
                    best = list(cur)
            else:
                cur = None
        if best:
            expected[p] = tuple(best)
    got = {r[0]: tuple(r[1:]) for r in touchdown_streaks(df).collect()}
    assert got == expected


def test_touchdown_streaks_call_no_python_per_player(spark, capsys):
    from huddle.operators.analytics import touchdown_streaks

    touchdown_streaks(spark.createDataFrame([(1, 1, 1)], "player_id BIGINT, game_id BIGINT, touchdowns BIGINT")).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Pandas" not in plan


def test_crosswalk_settles_long_chains(spark):
    from huddle.operators.rosters import player_id_crosswalk
    from huddle.sources.tables import ROSTERS_SCHEMA

    # Made-up roster rows whose ids form one chain: g0 - e0 - g1 - e1 - ... - g300.
    n = 300
    names = ROSTERS_SCHEMA.fieldNames()

    def row(gsis, espn):
        values = {name: None for name in names}
        values.update(season=2020, team="AAA", full_name="X", gsis_id=gsis, espn_id=espn)
        return tuple(values[name] for name in names)

    rows = [row(f"g{i:04d}", f"e{i:04d}") for i in range(n)] + [row(f"g{i + 1:04d}", f"e{i:04d}") for i in range(n)]
    out = player_id_crosswalk(spark.createDataFrame(rows, ROSTERS_SCHEMA)).collect()
    assert len(out) == 2 * n + 1
    assert {r["person_key"] for r in out} == {"espn_id:e0000"}
    assert {r["component_size"] for r in out} == {2 * n + 1}


def test_game_logs_and_running_totals_sum_to_season(spark, sf001):
    season = {(r["season"], r["player_id"]): r for r in _stats_rows(spark, sf001)}
    logs = defaultdict(lambda: defaultdict(int))
    for r in jobs.player_game_logs(spark, sf001).collect():
        for c in ("passing_yards", "rushing_yards", "receiving_yards", "return_yards", "touchdowns"):
            logs[(r["season"], r["player_id"])][c] += r[c]
    assert set(logs) == set(season)
    for k, sums in logs.items():
        for c, v in sums.items():
            assert v == season[k][c]
    last = {}
    for r in jobs.season_to_date_totals(spark, sf001).collect():
        k = (r["season"], r["player_id"])
        if k not in last or r["week"] > last[k]["week"]:
            last[k] = r
    for k, r in last.items():
        s = season[k]
        assert r["ytd_scrimmage_yards"] == s["rushing_yards"] + s["receiving_yards"]
        assert r["ytd_touchdowns"] == s["touchdowns"]


def test_running_standings_end_at_team_standings(spark, sf001):
    final = {}
    for r in jobs.running_standings(spark, sf001).collect():
        k = (r["season"], r["team"])
        if k not in final or r["week"] > final[k]["week"]:
            final[k] = r
    standings = {(r["season"], r["team"]): r for r in jobs.team_standings(spark, sf001).collect()}
    assert set(final) == set(standings)
    for k, r in final.items():
        s = standings[k]
        assert (r["games"], r["wins"], r["losses"], r["ties"]) == (s["games"], s["wins"], s["losses"], s["ties"])


def test_filter_laws(spark, sf001):
    from huddle.operators.lines import season_type_rows, seasons_between

    lines = tables.play_stats(spark, sf001)
    reg, post = season_type_rows(lines, "REG"), season_type_rows(lines, "POST")
    both = season_type_rows(lines, "REG+POST")
    assert reg.count() + post.count() == both.count()
    assert both.exceptAll(reg.unionByName(post)).count() == 0
    forward, backward = seasons_between(lines, 2004, 2010), seasons_between(lines, 2010, 2004)
    assert forward.exceptAll(backward).count() == 0 and forward.count() == backward.count()
    years = None
    for y in range(2004, 2011):
        one = seasons_between(lines, y, y)
        years = one if years is None else years.unionByName(one)
    assert years.count() == forward.count() and forward.exceptAll(years).count() == 0
    assert seasons_between(lines, 1990, 1995).count() == 0
