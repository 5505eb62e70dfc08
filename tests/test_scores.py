"""Ratings, ranking, hazards and reach against direct computations over the smallest tables and small made-up rows."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date
from math import ceil

import numpy as np
import pytest
from oracle import duckdb_result

from dropzone import jobs
from dropzone.plans import ranking, ratings, reach, risk
from dropzone.plans.output import write_table
from dropzone.sources import read_export, read_table


def _ratings(rows):
    """Ratings by the rules, one day after the other, in plain Python."""
    current = defaultdict(lambda: 1500.0)
    for day in sorted({r.day for r in rows}):
        matches, gains = defaultdict(list), defaultdict(float)
        for r in rows:
            if r.day == day:
                matches[r.matchId].append(r)
        for players in matches.values():
            mean = sum(current[r.account_id] for r in players) / len(players)
            for r in players:
                gains[r.account_id] += 32 * (r.place - 1 / (1 + 10 ** ((mean - current[r.account_id]) / 400)))
        for account, gain in gains.items():
            current[account] += gain
    return dict(current)


def test_ratings_follow_the_rules_and_resume_after_any_day(spark, data_root, scratch_dir):
    rows = ratings.rated_rows(read_export(spark, os.path.join(data_root, "sf0.001")).where("endedAt < '2026-03-14'"))
    rows = write_table(rows, os.path.join(scratch_dir, "rows"), ("day",))
    table = os.path.join(scratch_dir, "ratings")
    first = ratings.rate_new_days(rows.where("day < '2026-03-07'"), table)
    later = ratings.rate_new_days(rows, table)
    assert first and later and max(first) < date(2026, 3, 7) <= min(later)
    assert ratings.rate_new_days(rows, table) == []
    collected = rows.collect()
    for day in (first[-1], later[-1]):
        got = {r.account_id: r.rating for r in ratings.ratings_after(spark, table, day).collect()}
        assert got == pytest.approx(_ratings([r for r in collected if r.day <= day]), abs=1e-9)


def test_a_day_stores_only_the_ratings_that_changed(spark, scratch_dir):
    played = [(date(2026, 3, d), a, 0.5) for a, days in {"a": (2, 3, 9), "b": (2,), "c": (3, 9)}.items() for d in days]
    rows = spark.createDataFrame(played, "day date, account_id string, place double").selectExpr("*", "'m' as matchId")
    assert len(ratings.rate_new_days(rows, scratch_dir)) == 3
    assert spark.read.parquet(os.path.join(scratch_dir, "states")).count() == len(played)
    assert ratings.ratings_after(spark, scratch_dir).count() == 3


def test_rated_rows_need_an_account_and_a_valid_placement(spark):
    data = [("1", "acct-a", "0.5"), ("2", "acct-a", "1.5"), ("3", "acct-a", "NaN"), ("4", None, "0.5"), ("5", "acct-00000000000000", "0.5"), ("6", "acct-b", None), ("7", "acct-b", "1")]
    rows = spark.createDataFrame(data, "Id string, account_id string, winPlacePerc string").selectExpr("*", "'m' as matchId", "timestamp'2026-03-02' as endedAt", "timestamp'2026-03-03' as loadedAt")
    assert sorted((r.account_id, r.place) for r in ratings.rated_rows(rows.unionAll(rows)).collect()) == [("acct-a", 0.5), ("acct-b", 1.0)]


def _exact_scores(links):
    names = sorted({n for a, b, _ in links for n in (a, b)})
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    passed = np.zeros((n, n))
    for killer, victim, kills in links:
        passed[at[killer], at[victim]] += kills
    deaths = passed.sum(axis=0)
    shares = np.where(deaths > 0, passed / np.maximum(deaths, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * shares, np.full(n, 0.15 / n)), strict=True))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_killer_rank_solves_the_equations(spark, data_root, scratch_dir, tables):
    links = ranking.kill_links(read_table(spark, os.path.join(data_root, tables), "kill_feed"))
    got = {r.account_id: r.score for r in ranking.killer_rank(links, scratch_dir).collect()}
    assert sum(got.values()) == pytest.approx(1)
    assert got == pytest.approx(_exact_scores([tuple(r) for r in links.collect()]), rel=1e-4)


def test_killer_rank_of_a_circle_a_hub_and_no_kills(spark, scratch_dir):
    schema = "killer string, victim string, kills long"
    links = [("a", "b", 1), ("b", "c", 2), ("c", "a", 1)] + [(f"k{i}", "hub", 1) for i in range(200)] + [("hub", "a", 3)]
    got = {r.account_id: r.score for r in ranking.killer_rank(spark.createDataFrame(links, schema), f"{scratch_dir}/some").collect()}
    assert got == pytest.approx(_exact_scores(links), rel=1e-4)
    assert ranking.killer_rank(spark.createDataFrame([], schema), f"{scratch_dir}/none").count() == 0


def test_killer_rank_splits_the_links_of_hubs_only(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(ranking, "PART_LINKS", 10)
    links = [(f"k{i}", "hub", 1 + i % 3) for i in range(45)] + [("hub", "k1", 2), ("k2", "k1", 1), ("k1", "k2", 1)]
    got = {r.account_id: r.score for r in ranking.killer_rank(spark.createDataFrame(links, "killer string, victim string, kills long"), scratch_dir).collect()}
    assert got == pytest.approx(_exact_scores(links), rel=1e-4)
    parts = spark.read.parquet(os.path.join(scratch_dir, "shares")).groupBy("victim").agg({"parts": "max"}).collect()
    assert sorted(r[1] for r in parts) == [1, 1, 5]


def _direct_hazards(times, died, x):
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        w, gradient, information = np.exp(x @ beta), np.zeros(x.shape[1]), np.zeros((x.shape[1],) * 2)
        for i in np.flatnonzero(died):
            risk_set = times >= times[i]
            share = w[risk_set] / w[risk_set].sum()
            mean = share @ x[risk_set]
            gradient += x[i] - mean
            information += (x[risk_set] * share[:, None]).T @ x[risk_set] - np.outer(mean, mean)
        beta = beta + np.linalg.solve(information, gradient)
    return beta, np.sqrt(np.diag(np.linalg.inv(information)))


def test_hazards_equal_a_direct_solution_with_ties_and_survivors(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(1, 5, 400), rng.normal(15, 4, 400)]).astype(float)
    times = np.minimum(np.round(rng.exponential(np.exp(-0.3 * x[:, 0] + 0.05 * x[:, 1])) * 20), 60) * 100_000  # many equal times
    died = times < 6_000_000
    players = spark.createDataFrame([(int(t), bool(d), *map(float, v)) for t, d, v in zip(times, died, x, strict=True)], "time long, died boolean, team_size double, points double")
    got = risk.proportional_hazards(players, risk.COVARIATES).collect()
    beta, errors = _direct_hazards(times, died, x)
    assert [r.coefficient for r in got] == pytest.approx(beta, rel=1e-6)
    assert [r.std_error for r in got] == pytest.approx(errors, rel=1e-6)
    assert [r.hazard_ratio for r in got] == pytest.approx(np.exp(beta), rel=1e-6)


@pytest.mark.parametrize("rows", [
    [],
    [(5, False, 1.0, 2.0), (6, False, 2.0, 1.0)],  # nobody died
    [(5, True, 1.0, 2.0), (6, True, 1.0, 1.0)],  # everybody in a team of one size
    [(1, True, 1.0, 2.0), (2, True, 2.0, 4.0), (3, True, 1.5, 3.0), (4, True, 1.0, 2.0)],  # one covariate doubles the other
    [(1, True, 4.0, 1.0), (2, True, 3.0, 2.0), (3, True, 2.0, 1.0), (4, True, 1.0, 2.0)],  # team size orders all deaths
])
def test_hazards_without_a_solution_are_null(spark, rows):
    players = spark.createDataFrame(rows, "time long, died boolean, team_size double, points double")
    assert [tuple(r) for r in risk.proportional_hazards(players, risk.COVARIATES).collect()] == [(c, None, None, None) for c in risk.COVARIATES]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reach_is_within_two_percent_of_exact_counts(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    columns, exact = duckdb_result(root, reach.REACH_CUBE_SQL)
    want = {tuple(r[c] for c in columns[:-1]): r["accounts"] for r in exact}
    got = {tuple(r)[:-1]: r.accounts for r in jobs.reach_cube(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= ceil(0.02 * n) for k, n in want.items())


def test_reach_of_any_days_comes_from_summaries_and_repeats_count_once(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.01")
    export = read_export(spark, root)
    tables = read_table(spark, root, "matches"), read_table(spark, root, "accounts")
    stored = write_table(reach.daily_reach(export, *tables), f"{scratch_dir}/all")
    again = write_table(reach.daily_reach(export.where("loadedAt > '2026-04-01'"), *tables), f"{scratch_dir}/again")
    exact = export.where("endedAt >= '2026-03-20' and endedAt < '2026-04-06' and account_id != 'acct-00000000000000'").select("account_id").distinct().count()
    got = reach.reach_between(stored.unionAll(again), date(2026, 3, 20), date(2026, 4, 5), by=()).first().accounts
    assert abs(got - exact) <= ceil(0.02 * exact)
