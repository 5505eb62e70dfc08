"""Operators on small inputs built here, including empty, constant, tied and NaN cases."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropzone.functions import lenient_float, lenient_int, mode_label, round_half_up, top_code
from dropzone.operators import (
    auto_bin_rule,
    auto_histogram,
    column_summaries,
    discrete_quantile,
    equal_width_histogram,
    group_mean_bootstrap,
    group_mean_ci,
    interpolated_quantiles,
    trim_below_quantile,
    trim_below_quantiles,
)


def _one(df, col):
    return [r[col] for r in df.collect()]


def test_lenient_int_parse(spark):
    # Malformed stat texts made up for the test.
    cases = {" 3": 3, "+4": 4, "1.9": 1, "-1": -1, "2.0": 2, ".5": 0, "-1.9": -1, "1e2": None, "NA": None,
             "": None, "NaN": None, "7 kills": None, "３": None, "٣": None, "1,234": None, None: None,
             "99999999999": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", lenient_int("t").alias("v")).collect()}
    assert got == cases


def test_lenient_float_parse(spark):
    # Malformed stat texts made up for the test.
    cases = {" 12.5 ": 12.5, "1e3": 1000.0, ".5": 0.5, "3.": 3.0, "Infinity": math.inf, "-infinity": -math.inf,
             "1,234.5": None, "NA": None, "abc": None, "-5.0": -5.0, "1.5f": None, "١٢": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", lenient_float("t").alias("v")).collect()}
    assert got == cases
    nan = df.sparkSession.createDataFrame([("NaN",), ("nan",)], "t string").select(lenient_float("t").alias("v"))
    assert all(math.isnan(v) for v in _one(nan, "v"))


def test_mode_boundaries(spark):
    df = spark.createDataFrame([(v,) for v in [None, -1, 1, 25, 26, 50, 51, 100]], "g int")
    got = [r["m"] for r in df.select(mode_label("g").alias("m")).collect()]
    assert got == [None, "squad", "squad", "squad", "duo", "duo", "solo", "solo"]


@pytest.mark.parametrize("n", [1, 2, 10, 99, 100, 101, 1000])
def test_discrete_quantile_matches_sort(spark, n):
    rng = random.Random(n)
    vals = [rng.randint(0, 30) for _ in range(n)] + [None, None]
    df = spark.createDataFrame([(v,) for v in vals], "x int").repartition(3)
    got = discrete_quantile(df, "x", 0.99).collect()[0]
    known = sorted(v for v in vals if v is not None)
    assert got["n"] == n
    assert got["p99"] == known[math.ceil(0.99 * n) - 1]


def test_discrete_quantile_of_a_continuous_column(spark):
    rng = np.random.default_rng(7)
    vals = np.round(rng.lognormal(5, 1.5, 30_000), 2).tolist()
    df = spark.createDataFrame([(float(v),) for v in vals], "x double").repartition(8)
    for q in (0.01, 0.5, 0.99, 1.0):
        got = discrete_quantile(df, "x", q).collect()[0]["p99"]
        assert got == sorted(vals)[max(math.ceil(q * len(vals)), 1) - 1]


def test_quantile_nan_sorts_last_and_empty_is_null(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),)], "x double")
    assert math.isnan(discrete_quantile(df, "x", 0.99).collect()[0]["p99"])
    empty = spark.createDataFrame([], "x double")
    row = discrete_quantile(empty, "x", 0.99).collect()[0]
    assert row["n"] == 0 and row["p99"] is None


def test_interpolated_quartiles(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 10.0, 11.5, 20.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = interpolated_quantiles(df, "x", [0.25, 0.75], ["q1", "q3"]).collect()[0]
    assert r["q1"] == pytest.approx(np.quantile(vals, 0.25))
    assert r["q3"] == pytest.approx(np.quantile(vals, 0.75))


def test_summaries_empty_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),), (None,)], "x double")
    r = column_summaries(df, ["x"]).collect()[0]
    assert math.isnan(r["mean"]) and math.isnan(r["max"]) and r["n"] == 3
    e = column_summaries(spark.createDataFrame([], "x int"), ["x"]).collect()[0]
    assert e["mean"] is None and e["p99"] is None and e["max"] is None


def test_trim_strict_and_constant(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 101)], "x int")
    assert trim_below_quantile(df, "x").count() == 98
    const = spark.createDataFrame([(5.0,)] * 10, "x double")
    assert trim_below_quantile(const, "x").count() == 0


def test_joint_trim_null_fails(spark):
    df = spark.createDataFrame([(1, 1), (2, None), (None, 2), (3, 3), (100, 1), (1, 100)], "a int, b int")
    kept = trim_below_quantiles(df, ["a", "b"], 0.99).collect()
    assert sorted((r["a"], r["b"]) for r in kept) == [(1, 1), (3, 3)]


def test_top_code_pools_above_cutoff(spark):
    df = spark.createDataFrame([(i,) for i in list(range(1, 101)) + [None]], "x int")
    labels = _one(df.select(top_code(F.col("x"), F.lit(99)).alias("l")), "l")
    assert labels.count("100+") == 1 and labels.count(None) == 1 and "99" in labels


def test_histogram_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (10.0,)], "x double")
    rows = equal_width_histogram(df, "x", 5).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [2, 0, 0, 0, 1]
    assert rows[-1]["hi"] == pytest.approx(10.0)
    const = spark.createDataFrame([(5.0,)] * 4, "x double")
    one = auto_histogram(const, "x").collect()
    assert [(r["lo"], r["hi"], r["n"]) for r in one] == [(4.5, 5.5, 4)]
    assert auto_histogram(spark.createDataFrame([], "x double"), "x").count() == 0


def test_auto_bins_match_numpy_classic_rule(spark):
    rng = np.random.default_rng(3)
    vals = rng.gamma(2.0, 50.0, 5000)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,), (float("nan"),), (float("inf"),)], "x double")
    rule = auto_bin_rule(df, "x").collect()[0]
    n, span = len(vals), vals.max() - vals.min()
    iqr = np.subtract(*np.percentile(vals, [75, 25]))
    width = min(span / (np.log2(n) + 1), 2 * iqr / np.cbrt(n))
    assert rule["n"] == n and rule["bins"] == int(np.ceil(span / width))
    hist = auto_histogram(df, "x").orderBy("bin").collect()
    counts, _ = np.histogram(vals, bins=rule["bins"], range=(vals.min(), vals.max()))
    assert [r["n"] for r in hist] == counts.tolist()


def test_group_mean_ci_bounds(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 2.0), ("c", float("nan")), (None, 1.0)], "k string, y double")
    rows = {r["k"]: r for r in group_mean_ci(df, ["k"], "y").collect()}
    assert set(rows) == {"a", "b"}
    half = 1.959964 * math.sqrt(2.0) / math.sqrt(2)
    assert rows["a"]["ci_lo"] == pytest.approx(2.0 - half) and rows["b"]["ci_lo"] is None


def test_bootstrap_repeats_and_tracks_normal_interval(spark):
    rng = np.random.default_rng(11)
    data = [("g1", float(v)) for v in rng.uniform(0, 1, 3000)] + [("g2", float(v)) for v in rng.integers(0, 5, 800) / 4]
    data += [("g3", 0.5), ("g3", float("inf")), ("g3", float("nan"))]
    df = spark.createDataFrame(data, "k string, y double")
    first = {r["k"]: r for r in group_mean_bootstrap(df.repartition(4), ["k"], "y", seed=5).collect()}
    again = {r["k"]: r for r in group_mean_bootstrap(df.repartition(7), ["k"], "y", seed=5).collect()}
    assert {k: (r["ci_lo"], r["ci_hi"]) for k, r in first.items()} == {k: (r["ci_lo"], r["ci_hi"]) for k, r in again.items()}
    normal = {r["k"]: r for r in group_mean_ci(df, ["k"], "y").collect()}
    for k in ("g1", "g2"):
        s_over = (normal[k]["ci_hi"] - normal[k]["mean"]) / 1.959964
        tol = 0.1 * s_over + 0.002
        assert abs(first[k]["ci_lo"] - normal[k]["ci_lo"]) <= tol
        assert abs(first[k]["ci_hi"] - normal[k]["ci_hi"]) <= tol
    assert first["g3"]["ci_lo"] is None and first["g3"]["mean"] == 0.5


def test_round_half_up_from_shortest_decimal(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (1.05,), (None,)], "x double")
    got = [None if v is None else float(v) for v in _one(df.select(round_half_up("x", 1).alias("r")), "r")]
    assert got == [0.3, 0.4, 1.1, None]


def test_sessions_match_sequential_scan(spark):
    from datetime import datetime, timedelta

    from dropzone.operators import sessions

    rng = random.Random(5)
    base = datetime(2026, 3, 2)
    events = []
    for key in ["hot"] * 400 + ["a"] * 30 + ["b"] * 3:
        events.append((key, base + timedelta(seconds=rng.choice([0, 60, 2700, 2701, 3599, 3600, 7200]) * rng.randint(0, 40))))
    events += [("a", base), ("a", base + timedelta(seconds=2700)), ("a", base + timedelta(seconds=5401))]
    df = spark.createDataFrame(events, "k string, t timestamp").repartition(5)
    got = sorted((r["k"], r["session_start"], r["session_end"], r["n"]) for r in
                 sessions(df, ["k"], "t", 2700, [F.count(F.lit(1)).alias("n")]).collect())
    want = []
    for key in sorted({k for k, _ in events}):
        times = sorted(t for k, t in events if k == key)
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if (t - last).total_seconds() > 2700:
                want.append((key, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((key, start, last, n))
    assert got == sorted(want)


def test_current_row_choice_is_stable(spark):
    from dropzone.operators import current_rows

    # Made-up deliveries: two copies of one id share a load time but differ.
    rows = [("x", 1, "a"), ("x", 1, "b"), ("x", 0, "c"), ("y", 5, None), ("y", 5, "d")]
    df = spark.createDataFrame(rows, "Id string, loadedAt int, v string")
    picks = {
        tuple(sorted((r["Id"], r["v"]) for r in current_rows(df.repartition(n)).collect())) for n in (1, 3, 7)
    }
    assert len(picks) == 1
    (only,) = picks
    assert {i for i, _ in only} == {"x", "y"} and dict(only)["x"] in ("a", "b")


def test_order_statistics_keep_null_groups(spark):
    rows = [(None, float(i)) for i in range(1, 11)] + [("a", float(i)) for i in range(1, 5)] + [("b", 7.0)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r["k"]: (r["n"], r["p99"]) for r in discrete_quantile(df, "x", 0.5, keys=["k"], name="p99").collect()}
    assert got == {None: (10, 5.0), "a": (4, 2.0), "b": (1, 7.0)}
    one = spark.createDataFrame([(None, 3.0), (None, 1.0)], "k string, x double")
    assert discrete_quantile(one, "x", 0.5, keys=["k"]).collect()[0]["p99"] == 1.0


def test_format_summary_rounds_half_up_and_keeps_nulls(spark):
    from dropzone.functions import format_summary

    df = spark.createDataFrame([(0.25, 7), (1.0, None)], "m double, p int")
    got = [r["s"] for r in df.select(format_summary("mean %.1f, p99 %d", "m", "p").alias("s")).collect()]
    assert got == ["mean 0.3, p99 7", None]


def test_order_statistics_of_several_groups(spark):
    from dropzone.operators import Pick, order_statistics
    from dropzone.operators.quantiles import discrete_rank

    rng = np.random.default_rng(13)
    a = rng.normal(100, 30, 20_000).tolist()
    b = rng.exponential(5, 6_000).tolist() + [float("nan")] * 10
    df = spark.createDataFrame([("a", float(v)) for v in a] + [("b", float(v)) for v in b], "k string, x double")
    picks = [Pick("p50", 0.5, discrete_rank(0.5)), Pick("p99", 0.99, discrete_rank(0.99))]
    got = {r["k"]: r for r in order_statistics(df.repartition(6), "x", picks, ["k"]).collect()}

    def rank(values, q):
        ordered = sorted(values, key=lambda v: (math.isnan(v), v))
        return ordered[max(math.ceil(q * len(ordered)), 1) - 1]

    for key, values in (("a", a), ("b", b)):
        assert got[key]["p50"] == rank(values, 0.5)
        expect = rank(values, 0.99)
        assert got[key]["p99"] == expect or (math.isnan(expect) and math.isnan(got[key]["p99"]))


def test_band_label_edges_and_share_of_empty_total(spark):
    from dropzone.functions import band_label, percent_of_total

    df = spark.createDataFrame([(v,) for v in [None, 0.0, 10.0, 10.5, 20.0, 99.0]], "x double")
    labels = [r["b"] for r in df.select(band_label("x", [10, 20], ["low", "mid", "high"]).alias("b")).collect()]
    assert labels == [None, "low", "low", "mid", "mid", "high"]
    shares = spark.createDataFrame([(3, 4), (1, 0), (None, 5)], "part int, total int")
    got = [r["p"] for r in shares.select(percent_of_total("part", "total").alias("p")).collect()]
    assert got == [75.0, None, None]
    with pytest.raises(ValueError):
        band_label("x", [10], ["only"])


def test_order_statistics_of_extreme_values(spark):
    """Infinities, NaN, the largest and smallest doubles and neighbouring values all keep their order."""
    from dropzone.operators import Pick, order_statistics

    inf = float("inf")
    ordered = [-inf, -1.7e308, -1.0, -5e-324, 0.0, 5e-324, 1e-300, 1.0, 1.0000000000000002, 1.7e308, inf, float("nan")]
    df = spark.createDataFrame([(v,) for v in reversed(ordered)], "x double")
    picks = [Pick(f"r{k}", 0.5, lambda n, k=k: k + 1) for k in range(len(ordered))]
    row = order_statistics(df, "x", picks).collect()[0]
    assert [repr(row[f"r{k}"]) for k in range(len(ordered))] == [repr(v) for v in ordered]


def test_integers_truncate_toward_zero_and_short_infinity_is_unreadable(spark):
    from dropzone.functions import lenient_float, lenient_int

    ints = {"1.9999999999": 1, "-0.99999999999": 0, "-1.99999999999999999999": -1, ".5": 0, "-.5": 0, "+4": 4, " 3": 3, "2147483648": None, "3.": None,
            "1.2.3": None, "+-1": None, "-": None, "": None, "1e2": None, "٣": None}
    df = spark.createDataFrame([(t,) for t in ints], "t string")
    assert {r.t: r.i for r in df.select("t", lenient_int("t").alias("i")).collect()} == ints
    floats = spark.createDataFrame([("inf",), ("-Infinity",), ("1.5f",)], "t string")
    assert [r.f for r in floats.select(lenient_float("t").alias("f")).collect()] == [None, float("-inf"), None]
