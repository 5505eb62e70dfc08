"""Approximate and learned results against exact brute force, within their stated error."""

from __future__ import annotations

import math
import os
import re

import duckdb
import pytest

from dropzone import jobs
from dropzone.plans.sqltext import sql_float, sql_int, sql_mode



def _root(name: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW match_stats AS SELECT * FROM read_parquet('{root}/match_stats.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_kill_quantiles_by_mode_rank_error(spark, tables):
    root = _root(tables)
    got = {r["mode"]: r for r in jobs.kill_quantiles_by_mode(spark, root).collect()}
    rows = _duck(
        root,
        f"SELECT mode, list(k ORDER BY k) FROM (SELECT {sql_mode(sql_int('numGroups'))} AS mode, {sql_int('kills')} AS k "
        "FROM match_stats) WHERE mode IS NOT NULL AND k IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {m for m, _ in rows}
    for mode, values in rows:
        n = len(values)
        assert got[mode]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[mode][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= n / 1000 + 1


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_accounts_within_five_percent(spark, tables):
    root = _root(tables)
    got = {r["matchType"]: r["accounts"] for r in jobs.distinct_accounts_approx(spark, root).collect()}
    exact = dict(_duck(root, "SELECT lower(trim(matchType)), count(DISTINCT account_id) FROM match_stats GROUP BY 1"))
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_bootstrap_interval_tracks_normal_interval(spark):
    root = _root()
    got = {r["mode"]: r for r in jobs.mode_placement_bootstrap(spark, root).collect()}
    again = {r["mode"]: (r["ci_lo"], r["ci_hi"]) for r in jobs.mode_placement_bootstrap(spark, root).collect()}
    assert {m: (r["ci_lo"], r["ci_hi"]) for m, r in got.items()} == again
    y = f"CAST({sql_float('winPlacePerc')} AS DOUBLE)"
    rows = _duck(
        root,
        f"SELECT mode, count(*), avg(y), stddev_samp(y) FROM (SELECT {sql_mode(sql_int('numGroups'))} AS mode, {y} AS y "
        "FROM match_stats) WHERE mode IS NOT NULL AND isfinite(y) GROUP BY 1",
    )
    for mode, n, mean, s in rows:
        r = got[mode]
        assert r["n"] == n and r["mean"] == pytest.approx(mean, rel=1e-9, abs=1e-12)
        half = 1.959964 * s / math.sqrt(n)
        tol = 0.1 * s / math.sqrt(n) + 0.002
        assert abs(r["ci_lo"] - (mean - half)) <= tol and abs(r["ci_hi"] - (mean + half)) <= tol


def test_placement_model_beats_mean_baseline(spark):
    row = jobs.placement_regression(spark, _root()).collect()[0]
    assert row["n_train"] > 0 and row["n_test"] > 0
    assert row["mae"] <= 0.75 * row["baseline_mae"]


def test_chart_tables_counts_match_each_analysis(spark):
    root = _root("sf0.001")
    got = {r["analysis"]: r["n_rows"] for r in jobs.chart_tables(spark, root).collect()}
    assert len(got) == 11
    for name in ("kill_summary", "kill_distribution", "walk_histogram", "mode_share", "zero_ride_share"):
        assert got[name] == getattr(jobs, name)(spark, root).count()


def test_schema_listing_is_text_except_times(spark):
    rows = jobs.export_schema(spark, _root("sf0.001")).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    assert {r["type"] for r in rows if r["name"] not in ("endedAt", "loadedAt")} == {"string"}
    assert all(r["nullable"] for r in rows)
