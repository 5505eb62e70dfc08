"""Item analyses: heal and boost use and how it relates to placement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.functions import lenient_float, lenient_int
from dropzone.operators import column_summaries, group_mean, group_mean_ci, trim_below_quantiles
from dropzone.operators.cache import reused
from dropzone.plans.sqltext import sql_float, sql_int, sql_p99

ITEMS = ["heals", "boosts"]


def _items(export: DataFrame, *extra: str) -> DataFrame:
    return export.select(
        *extra,
        lenient_int("heals").alias("heals"),
        lenient_int("boosts").alias("boosts"),
        lenient_float("winPlacePerc").alias("winPlacePerc"),
    )


def item_summary(export: DataFrame) -> DataFrame:
    """Mean, exact p99 and maximum of heals and of boosts over all rows, before any trim."""
    s = column_summaries(_items(export), ITEMS)
    return s.select("metric", "mean", F.col("p99").cast("int"), F.col("max").cast("int"))


def item_joint_trim(export: DataFrame) -> DataFrame:
    """Rows below both the heals p99 and the boosts p99 (both cutoffs from all rows; NULL fails)."""
    return trim_below_quantiles(_items(export, "Id", "loadedAt"), ITEMS)


def item_placement_curve(export: DataFrame) -> DataFrame:
    """Mean placement per heal count and per boost count over the jointly trimmed rows.

    Both series come from the same kept rows; intervals are normal 95% bounds.
    """
    with reused(_items(export)) as rows:
        return _curve(trim_below_quantiles(rows, ITEMS))


def _curve(kept: DataFrame) -> DataFrame:
    long = kept.select(
        "winPlacePerc",
        F.inline(
            F.array(
                F.struct(F.lit("heals").alias("item"), F.col("heals").alias("uses")),
                F.struct(F.lit("boosts").alias("item"), F.col("boosts").alias("uses")),
            )
        ),
    )
    curve = group_mean_ci(long, ["item", "uses"], "winPlacePerc").select(
        "item", F.col("uses").cast("int"), F.col("n").cast("long"), "mean", "ci_lo", "ci_hi"
    )
    return curve.sparkSession.createDataFrame(curve.collect(), curve.schema)


def heals_placement(export: DataFrame) -> DataFrame:
    """Mean placement per number of heals over all rows, no trim."""
    return group_mean(_items(export), ["heals"], "winPlacePerc").select("heals", F.col("n").cast("long"), "mean")


def boosts_placement_ci(export: DataFrame) -> DataFrame:
    """Mean placement per number of boosts with a normal 95% interval, no trim."""
    return group_mean_ci(_items(export), ["boosts"], "winPlacePerc").select(
        "boosts", F.col("n").cast("long"), "mean", "ci_lo", "ci_hi"
    )


_ITEM_ROWS = f"SELECT Id, loadedAt, {sql_int('heals')} AS heals, {sql_int('boosts')} AS boosts, {sql_float('winPlacePerc')} AS y FROM match_stats"

ITEM_SUMMARY_SQL = f"""
WITH p AS ({_ITEM_ROWS})
SELECT 'heals' AS metric, avg(heals) AS mean, CAST({sql_p99('p', 'heals')} AS INTEGER) AS p99, max(heals) AS max FROM p
UNION ALL
SELECT 'boosts', avg(boosts), CAST({sql_p99('p', 'boosts')} AS INTEGER), max(boosts) FROM p
"""

_TRIMMED = f"""
WITH p AS ({_ITEM_ROWS}),
c AS (SELECT {sql_p99('p', 'heals')} AS ch, {sql_p99('p', 'boosts')} AS cb),
k AS (SELECT p.* FROM p, c WHERE heals < ch AND boosts < cb)
"""

ITEM_JOINT_TRIM_SQL = _TRIMMED + "SELECT Id, loadedAt, heals, boosts, y AS winPlacePerc FROM k"


def _ci_select(keys: str) -> str:
    return f"""SELECT {keys}, count(*) AS n, avg(CAST(y AS DOUBLE)) AS mean,
  CASE WHEN count(*) >= 2 THEN avg(CAST(y AS DOUBLE)) - 1.959964 * stddev_samp(CAST(y AS DOUBLE)) / sqrt(count(*)) END AS ci_lo,
  CASE WHEN count(*) >= 2 THEN avg(CAST(y AS DOUBLE)) + 1.959964 * stddev_samp(CAST(y AS DOUBLE)) / sqrt(count(*)) END AS ci_hi"""


ITEM_PLACEMENT_CURVE_SQL = (
    _TRIMMED
    + f""", u AS (
  SELECT 'heals' AS item, heals AS uses, y FROM k WHERE y IS NOT NULL AND NOT isnan(y)
  UNION ALL SELECT 'boosts', boosts, y FROM k WHERE y IS NOT NULL AND NOT isnan(y))
{_ci_select("item, CAST(uses AS INTEGER) AS uses")} FROM u GROUP BY item, uses
"""
)

HEALS_PLACEMENT_SQL = f"""
WITH p AS ({_ITEM_ROWS})
SELECT heals, count(*) AS n, avg(CAST(y AS DOUBLE)) AS mean FROM p
WHERE heals IS NOT NULL AND y IS NOT NULL AND NOT isnan(y) GROUP BY heals
"""

BOOSTS_PLACEMENT_CI_SQL = f"""
WITH p AS ({_ITEM_ROWS})
{_ci_select("boosts")} FROM p WHERE boosts IS NOT NULL AND y IS NOT NULL AND NOT isnan(y) GROUP BY boosts
"""
