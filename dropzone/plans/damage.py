"""Damage analyses: histograms of damage dealt and its column mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.functions import lenient_float, lenient_int, mode_label
from dropzone.operators import auto_histogram
from dropzone.plans.sqltext import sql_auto_histogram, sql_float, sql_int, sql_mode


def zero_kill_damage_histogram(export: DataFrame) -> DataFrame:
    """Histogram (automatic bins) of damage dealt by rows with zero kills; not trimmed."""
    rows = export.where(lenient_int("kills") == 0).select(lenient_float("damageDealt").cast("double").alias("damageDealt"))
    return auto_histogram(rows, "damageDealt")


def damage_histogram_by_mode(export: DataFrame) -> DataFrame:
    """Damage histogram per game mode, each mode with its own automatic bins."""
    rows = export.select(
        mode_label(lenient_int("numGroups")).alias("mode"),
        lenient_float("damageDealt").cast("double").alias("damageDealt"),
    ).where(F.col("mode").isNotNull())
    return auto_histogram(rows, "damageDealt", keys=["mode"])


def column_mean(export: DataFrame) -> DataFrame:
    """Mean of parsed damage dealt (as double) and how many values it averages."""
    d = lenient_float("damageDealt")
    return export.agg(F.avg(d.cast("double")).alias("mean"), F.count(d).alias("n"))


ZERO_KILL_DAMAGE_HISTOGRAM_SQL = sql_auto_histogram(
    f"(SELECT CAST({sql_float('damageDealt')} AS DOUBLE) AS d FROM match_stats WHERE {sql_int('kills')} = 0)", "d"
)

DAMAGE_HISTOGRAM_BY_MODE_SQL = sql_auto_histogram(
    f"(SELECT {sql_mode(sql_int('numGroups'))} AS mode, CAST({sql_float('damageDealt')} AS DOUBLE) AS d "
    f"FROM match_stats WHERE {sql_int('numGroups')} IS NOT NULL)",
    "d",
    ("mode",),
)

COLUMN_MEAN_SQL = f"SELECT avg(CAST({sql_float('damageDealt')} AS DOUBLE)) AS mean, count({sql_float('damageDealt')}) AS n FROM match_stats"
