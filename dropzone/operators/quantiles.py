"""Exact order statistics from mergeable counts.

A column's values are counted on a grid of ``GRID`` equal cells between the
smallest and largest value of each group, with the smallest and largest value
inside every cell.  The running counts show which cell holds a wanted rank.  A
cell with a single value answers it; any other cell becomes the range of the
next, finer grid.  An integer stat takes one grid as a rule, a continuous column
of billions of rows three or four.

Counts, minima and maxima are combined within each task before the shuffle, so
a round costs one plain aggregation, however many tasks scan the data and
however the values are distributed.  What reaches the driver is at most one row
per cell, group and unanswered rank.

NaN sorts after every number (Spark's order) and NULL is skipped.  Callers group
by keys of bounded cardinality (columns, modes, items).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRID = 1024

RankFn = Callable[[int], int]


@dataclass(frozen=True)
class Pick:
    """One order statistic to find: its name, the fraction it sits near, and its 1-based rank given n."""

    name: str
    q: float
    rank: RankFn


def discrete_rank(q: float) -> RankFn:
    """Rank ``ceil(q * n)`` (at least 1), in exact rational arithmetic."""
    frac = Fraction(repr(q))
    return lambda n: max(math.ceil(frac * n), 1)


def interpolation_ranks(q: float) -> tuple[RankFn, RankFn]:
    """The two ranks linear interpolation at ``q`` reads: ``floor((n-1)q)+1`` and the next one (capped at n)."""
    frac = Fraction(repr(q))
    return (lambda n: math.floor((n - 1) * frac) + 1, lambda n: min(math.floor((n - 1) * frac) + 2, n))


def interpolation_weight(q: float, n: int) -> float:
    """Fractional part of ``(n-1)q``: the weight of the upper order statistic."""
    pos = (n - 1) * Fraction(repr(q))
    return float(pos - math.floor(pos))


@dataclass
class _Target:
    """A rank still to be found: where it belongs, and its rank among the group's values from ``low`` to ``high``."""

    group: tuple
    name: str
    rank: int
    low: object
    high: object


def _ranged(df: DataFrame, value: str, keys: list[str], ranges: list[tuple]) -> DataFrame:
    """Every value with the ranges (group, low, high) of its group: ``_x``, ``_range``, ``_low``, ``_high``."""
    value_type = df.schema[value].dataType
    values = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_x"))
    if len({group for group, *_ in ranges}) == 1:
        same_group = F.lit(True)
        for key, part in zip(keys, ranges[0][0], strict=True):
            same_group = same_group & F.col(key).eqNullSafe(F.lit(part))
        listed = [
            F.struct(F.lit(i).alias("_range"), F.lit(low).cast(value_type).alias("_low"), F.lit(high).cast(value_type).alias("_high"))
            for i, (_, low, high) in enumerate(ranges)
        ]
        return values.where(same_group).select("_x", F.inline(F.array(*listed)))
    fields = [T.StructField(f"_{k}", df.schema[k].dataType) for k in keys]
    fields += [T.StructField("_range", T.IntegerType()), T.StructField("_low", value_type), T.StructField("_high", value_type)]
    rows = [(*group, i, low, high) for i, (group, low, high) in enumerate(ranges)]
    table = F.broadcast(df.sparkSession.createDataFrame(rows, T.StructType(fields)))
    return values.join(table, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]).select("_x", "_range", "_low", "_high")


def _cell_counts(df: DataFrame, value: str, keys: list[str], ranges: list[tuple], whole: bool) -> dict[int, list]:
    """Per range its non-empty cells in order: number of values, smallest and largest; infinities and NaN count in ``whole`` groups."""
    x, infinity = F.col("_x").cast("double"), F.lit(float("inf"))
    low, high = (F.col(c).cast("double") / 2 for c in ("_low", "_high"))  # halved, so that no difference overflows
    cell = (
        F.when(F.isnan(x), GRID + 2).when(x == infinity, GRID + 1).when(x == -infinity, -1)
        .when(F.col("_x") >= F.col("_high"), GRID)
        .otherwise(F.coalesce(F.floor(F.try_divide(x / 2 - low, high - low) * GRID), F.lit(0)))
    )
    rows = _ranged(df, value, keys, ranges)
    rows = rows if whole else rows.where(F.col("_x").between(F.col("_low"), F.col("_high")))
    counted = rows.groupBy("_range", cell.alias("_cell")).agg(F.count("*"), F.min("_x"), F.max("_x"))
    cells: dict[int, list] = {}
    for part, _, *found in sorted(counted.collect(), key=lambda r: (r[0], r[1])):
        cells.setdefault(part, []).append(found)
    return cells


def order_statistics(
    df: DataFrame,
    value: str,
    picks: Sequence[Pick],
    keys: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Exact values at the requested ranks of ``value`` per group of ``keys``.

    Returns a small materialised DataFrame with one row per group: the key
    columns, ``n`` (non-null values), every ``extra_aggs`` column (computed in
    the first scan) and one column per pick, typed like ``value``.  A group with
    no values gets NULL picks.  With no keys the result is a single row, also
    for empty input.
    """
    keys = list(keys)
    v = F.col(value)
    number = F.when(F.abs(v.cast("double")) < float("inf"), v)
    stats = df.groupBy(*keys).agg(F.count(v).alias("n"), *extra_aggs, F.min(number).alias("_low"), F.max(number).alias("_high"))
    groups = stats.collect()
    zero = 0 if isinstance(df.schema[value].dataType, T.IntegralType) else 0.0
    open_targets = [
        _Target(tuple(r[k] for k in keys), p.name, p.rank(r["n"]), *((zero, zero) if r["_low"] is None else (r["_low"], r["_high"])))
        for r in groups if r["n"] for p in picks
    ]
    found: dict[tuple, object] = {}
    whole = True
    while open_targets:
        ranges = list(dict.fromkeys((t.group, t.low, t.high) for t in open_targets))
        cells = _cell_counts(df, value, keys, ranges, whole)
        place = {r: i for i, r in enumerate(ranges)}
        for t in open_targets:
            for n, low, high in cells[place[t.group, t.low, t.high]]:
                if t.rank <= n:
                    break
                t.rank -= n
            t.low, t.high = low, high
            if low == high or low != low:  # one value, or NaN
                found[t.group, t.name] = low
        open_targets = [t for t in open_targets if (t.group, t.name) not in found]
        whole = False
    fields = [f for f in stats.schema.fields if f.name not in ("_low", "_high")]
    rows = [(*(r[f.name] for f in fields), *(found.get((tuple(r[k] for k in keys), p.name)) for p in picks)) for r in groups]
    fields += [T.StructField(p.name, df.schema[value].dataType, True) for p in picks]
    return df.sparkSession.createDataFrame(rows, T.StructType(fields))


def discrete_quantile(
    df: DataFrame,
    value: str,
    q: float = 0.99,
    keys: Sequence[str] = (),
    name: str = "p99",
    extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Exact discrete quantile: the value at rank ``ceil(q * n)`` of the non-null values, NaN last."""
    return order_statistics(df, value, [Pick(name, q, discrete_rank(q))], keys, extra_aggs)


def interpolated_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    names: Sequence[str],
    keys: Sequence[str] = (),
    extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Exact linearly interpolated quantiles (NumPy's default rule) per group, as doubles."""
    picks: list[Pick] = []
    for q, name in zip(qs, names):
        lower, upper = interpolation_ranks(q)
        picks += [Pick(f"{name}_lo", q, lower), Pick(f"{name}_hi", q, upper)]
    stats = order_statistics(df, value, picks, keys, extra_aggs)
    spark = df.sparkSession
    rows = []
    for r in stats.collect():
        d = r.asDict()
        for q, name in zip(qs, names):
            lo, hi = d.pop(f"{name}_lo"), d.pop(f"{name}_hi")
            if lo is None or hi is None:
                d[name] = None
            else:
                w = interpolation_weight(q, d["n"])
                d[name] = float(lo) if w == 0 else float(lo) + w * (float(hi) - float(lo))
        rows.append(d)
    fields = [f for f in stats.schema.fields if not any(f.name in (f"{n}_lo", f"{n}_hi") for n in names)]
    fields += [T.StructField(name, T.DoubleType(), True) for name in names]
    return spark.createDataFrame([tuple(r[f.name] for f in fields) for r in rows], T.StructType(fields))


def discrete_quantiles(df: DataFrame, value: str, qs: Sequence[float], names: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Several exact discrete quantiles per group; rows with a NULL value are skipped, ``n`` counts the others."""
    return order_statistics(df, value, [Pick(name, q, discrete_rank(q)) for q, name in zip(qs, names, strict=True)], keys)
