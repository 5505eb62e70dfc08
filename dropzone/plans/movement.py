"""Movement analyses: walking and riding distance, their trims, histograms and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.functions import lenient_float, lenient_int, percent_of_total
from dropzone.operators import (
    auto_bin_rule,
    auto_histogram,
    column_summaries,
    current_rows,
    equal_width_histogram,
    finite,
    group_mean_ci,
    trim_below_quantile,
)
from dropzone.operators.cache import reused
from dropzone.plans.sqltext import sql_auto_histogram, sql_finite, sql_float, sql_int, sql_p99


def _dist(export: DataFrame, name: str, *extra: str) -> DataFrame:
    return export.select(*extra, lenient_float(name).alias(name))


def walk_quantile_trim(export: DataFrame) -> DataFrame:
    """Rows whose walking distance lies strictly below its exact p99 (NULL, NaN and ties dropped)."""
    return trim_below_quantile(_dist(export, "walkDistance", "Id", "loadedAt"), "walkDistance")


def trimmed_histogram(values: DataFrame, column: str) -> DataFrame:
    """Automatic-bin histogram of ``column`` below its exact p99.

    The parsed column is kept in executor storage, so the cutoff passes and the
    histogram passes read it from there and the source is scanned once.
    """
    with reused(values.select(column)) as kept:
        return auto_histogram(trim_below_quantile(kept, column), column)


def walk_histogram(export: DataFrame) -> DataFrame:
    """Histogram (automatic bins) of walking distance below its p99."""
    return trimmed_histogram(_dist(export, "walkDistance"), "walkDistance")


def ride_summary(export: DataFrame) -> DataFrame:
    """Mean, exact p99 and maximum of vehicle distance over all rows, zeros included."""
    s = column_summaries(_dist(export, "rideDistance"), ["rideDistance"])
    return s.select("metric", "mean", F.col("p99").cast("float"), F.col("max").cast("float"))


def ride_histogram(export: DataFrame) -> DataFrame:
    """Histogram (automatic bins) of vehicle distance below its p99, zeros included."""
    return trimmed_histogram(_dist(export, "rideDistance"), "rideDistance")


def zero_ride_share(export: DataFrame) -> DataFrame:
    """Rows that never rode (parsed distance exactly 0) against all rows, in one scan."""
    r = lenient_float("rideDistance")
    counts = export.agg(F.count_if(r == 0).alias("n_zero"), F.count(F.lit(1)).alias("n_total"))
    return counts.select("n_zero", "n_total", percent_of_total("n_zero", "n_total").alias("pct"))


def walk_bin_rule(export: DataFrame) -> DataFrame:
    """The automatic bin rule's inputs and choice for walking distance."""
    return auto_bin_rule(_dist(export, "walkDistance"), "walkDistance")


def longest_kill_histogram(export: DataFrame, bins: int = 20) -> DataFrame:
    """Longest-kill distance in ``bins`` equal-width bins."""
    return equal_width_histogram(_dist(export, "longestKill"), "longestKill", bins)


def longest_kill_max(export: DataFrame) -> DataFrame:
    """Largest parsed longest-kill distance (NaN above every number)."""
    return export.agg(F.max(lenient_float("longestKill")).alias("max"))


def walk_band_placement_curve(export: DataFrame, band_metres: int = 500) -> DataFrame:
    """Mean placement per walking-distance band of ``band_metres`` with normal 95% intervals."""
    rows = export.select(lenient_float("walkDistance").alias("w"), lenient_float("winPlacePerc").alias("y"))
    kept = rows.where(finite("w") & finite("y"))
    banded = kept.select(F.try_multiply(F.floor(F.col("w") / band_metres), F.lit(band_metres)).try_cast("long").alias("band"), "y")
    return group_mean_ci(banded, ["band"], "y")


def map_movement_summary(export: DataFrame, matches: DataFrame) -> DataFrame:
    """Per map: current rows, mean walk and ride distance, and percentage who never rode.

    Rows are first folded per match (sums and counts, partial aggregation), then
    joined with one row per match record, then folded per map; no raw row is
    joined or shuffled by map.
    """
    cur = current_rows(export.select("Id", "loadedAt", "matchId", "walkDistance", "rideDistance"))
    w, r = lenient_float("walkDistance"), lenient_float("rideDistance")
    per_match = cur.groupBy("matchId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(finite(w), w.cast("double"))).alias("sw"),
        F.count(F.when(finite(w), 1)).alias("nw"),
        F.sum(F.when(finite(r), r.cast("double"))).alias("sr"),
        F.count(F.when(finite(r), 1)).alias("nr"),
        F.count_if(r == 0).alias("zero"),
    )
    joined = per_match.join(matches.select("matchId", "mapName"), on="matchId", how="inner")
    per_map = joined.groupBy("mapName").agg(
        F.sum("rows").alias("rows"), F.sum("sw").alias("sw"), F.sum("nw").alias("nw"),
        F.sum("sr").alias("sr"), F.sum("nr").alias("nr"), F.sum("zero").alias("zero"),
    )
    return per_map.select(
        "mapName",
        F.col("rows").cast("long"),
        F.try_divide("sw", "nw").alias("mean_walk"),
        F.try_divide("sr", "nr").alias("mean_ride"),
        percent_of_total("zero", "rows").alias("zero_ride_pct"),
    )


def kills_without_movement(export: DataFrame) -> DataFrame:
    """Current rows that record kills but walked, rode and swam exactly zero metres."""
    cur = current_rows(
        export.select("Id", "loadedAt", "matchId", "account_id", "kills", "walkDistance", "rideDistance", "swimDistance")
    )
    still = (
        (lenient_float("walkDistance") == 0) & (lenient_float("rideDistance") == 0) & (lenient_float("swimDistance") == 0)
    )
    k = lenient_int("kills")
    return cur.where((k > 0) & still).select("Id", "matchId", "account_id", k.alias("kills"))


_W = sql_float("walkDistance")
_R = sql_float("rideDistance")
_CUR = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY loadedAt DESC) AS rn FROM match_stats) WHERE rn = 1)"""

WALK_QUANTILE_TRIM_SQL = f"""
WITH p AS (SELECT Id, loadedAt, {_W} AS w FROM match_stats)
SELECT Id, loadedAt, w AS walkDistance FROM p WHERE w < {sql_p99('p', 'w')}
"""

WALK_HISTOGRAM_SQL = sql_auto_histogram(
    f"(SELECT w FROM (SELECT {_W} AS w FROM match_stats) p WHERE w < {sql_p99('(SELECT ' + _W + ' AS w FROM match_stats)', 'w')})",
    "w",
)

RIDE_SUMMARY_SQL = f"""
WITH p AS (SELECT {_R} AS r FROM match_stats)
SELECT 'rideDistance' AS metric, avg(CAST(r AS DOUBLE)) AS mean, CAST({sql_p99('p', 'r')} AS FLOAT) AS p99, max(r) AS max FROM p
"""

RIDE_HISTOGRAM_SQL = sql_auto_histogram(
    f"(SELECT r FROM (SELECT {_R} AS r FROM match_stats) p WHERE r < {sql_p99('(SELECT ' + _R + ' AS r FROM match_stats)', 'r')})",
    "r",
)

ZERO_RIDE_SHARE_SQL = f"""
SELECT count(*) FILTER (WHERE {_R} = 0) AS n_zero, count(*) AS n_total,
       100.0 * count(*) FILTER (WHERE {_R} = 0) / nullif(count(*), 0) AS pct
FROM match_stats
"""

LONGEST_KILL_MAX_SQL = f"SELECT max({sql_float('longestKill')}) AS max FROM match_stats"

WALK_BAND_PLACEMENT_CURVE_SQL = f"""
WITH p AS (SELECT CAST({_W} AS DOUBLE) AS w, CAST({sql_float('winPlacePerc')} AS DOUBLE) AS y FROM match_stats)
SELECT CAST(floor(w / 500) * 500 AS BIGINT) AS band, count(*) AS n, avg(y) AS mean,
  CASE WHEN count(*) >= 2 THEN avg(y) - 1.959964 * stddev_samp(y) / sqrt(count(*)) END AS ci_lo,
  CASE WHEN count(*) >= 2 THEN avg(y) + 1.959964 * stddev_samp(y) / sqrt(count(*)) END AS ci_hi
FROM p WHERE {sql_finite('w')} AND {sql_finite('y')} GROUP BY 1
"""

MAP_MOVEMENT_SUMMARY_SQL = f"""
WITH c AS (SELECT CAST({_W} AS DOUBLE) AS w, CAST({_R} AS DOUBLE) AS r, matchId FROM {_CUR})
SELECT m.mapName, count(*) AS rows,
  avg(w) FILTER (WHERE {sql_finite('w')}) AS mean_walk,
  avg(r) FILTER (WHERE {sql_finite('r')}) AS mean_ride,
  100.0 * count(*) FILTER (WHERE r = 0) / count(*) AS zero_ride_pct
FROM c JOIN matches m ON c.matchId = m.matchId GROUP BY 1
"""

KILLS_WITHOUT_MOVEMENT_SQL = f"""
SELECT Id, matchId, account_id, {sql_int('kills')} AS kills FROM {_CUR}
WHERE {sql_int('kills')} > 0 AND {_W} = 0 AND {_R} = 0 AND {sql_float('swimDistance')} = 0
"""

WALK_BIN_RULE_SQL = f"""
WITH f AS (SELECT CAST({_W} AS DOUBLE) AS x FROM match_stats WHERE {sql_finite(_W)}),
r AS (SELECT count(*) AS n, min(x) AS mn, max(x) AS mx, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM f),
w AS (SELECT *, (mx - mn) / (log2(n) + 1) AS sturges, 2 * (q3 - q1) / cbrt(n) AS fd FROM r)
SELECT n, mn AS min, mx AS max, q1, q3,
  CASE WHEN n = 0 THEN NULL WHEN q3 > q1 AND fd < sturges THEN fd ELSE sturges END AS width,
  CASE WHEN n = 0 THEN NULL WHEN mx = mn THEN 1 ELSE CAST(least(ceil((mx - mn) /
    (CASE WHEN q3 > q1 AND fd < sturges THEN fd ELSE sturges END)), 10000) AS INTEGER) END AS bins
FROM w
"""

LONGEST_KILL_HISTOGRAM_SQL = f"""
WITH f AS (SELECT CAST({sql_float('longestKill')} AS DOUBLE) AS x FROM match_stats WHERE {sql_finite(sql_float('longestKill'))}),
r AS (SELECT min(x) AS mn, max(x) AS mx FROM f HAVING count(*) > 0),
b AS (SELECT mn, mx, CASE WHEN mx = mn THEN 1 ELSE 20 END AS bins FROM r),
bins AS (SELECT mn, mx, bins, unnest(range(bins)) AS bin FROM b),
c AS (SELECT CAST(CASE WHEN b.mx = b.mn THEN 0 ELSE least(floor((f.x - b.mn) / (b.mx - b.mn) * b.bins), b.bins - 1) END AS INTEGER) AS bin,
             count(*) AS n FROM f, b GROUP BY 1)
SELECT CAST(bins.bin AS INTEGER) AS bin,
  CASE WHEN mx = mn THEN mn - 0.5 ELSE mn + bins.bin * (mx - mn) / bins END AS lo,
  CASE WHEN mx = mn THEN mn + 0.5 ELSE mn + bins.bin * (mx - mn) / bins + (mx - mn) / bins END AS hi,
  CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM bins LEFT JOIN c ON bins.bin = c.bin
"""
