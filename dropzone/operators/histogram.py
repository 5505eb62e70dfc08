"""Equal-width histograms with NumPy's classic automatic bin rule, per group.

The rule: over the finite values of a group, Sturges' width
``(max - min) / (log2 n + 1)`` or, when smaller and the IQR is positive, the
Freedman-Diaconis width ``2 * IQR / cbrt(n)`` (interpolated quartiles); then
``bins = min(ceil((max - min) / width), max_bins)``.  A constant group gets one
bin from ``v - 0.5`` to ``v + 0.5``.

Execution: scans for ``n``, ``min``, ``max`` and the exact quartiles (see
``order_statistics``), and one that assigns every
value its bin index against the broadcast one-row-per-group rule table and
counts with map-side partial aggregation.  Empty bins come from expanding the
rule table (at most ``max_bins`` rows per group), never from the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropzone.operators.cache import reused
from dropzone.operators.quantiles import interpolated_quantiles

MAX_BINS = 10_000


def finite(value: str | Column) -> Column:
    """True for non-null values that are neither NaN nor infinite."""
    v = F.col(value) if isinstance(value, str) else value
    d = v.cast("double")
    return v.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def auto_bin_rule(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    max_bins: int = MAX_BINS
) -> DataFrame:
    """The automatic rule's inputs and choice per group.

    Columns: keys, ``n``, ``min``, ``max``, ``q1``, ``q3``, ``width``, ``bins``
    (all NULL but ``n = 0`` for a group without finite values, which only
    happens without keys).
    """
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(finite("_v"))
    rule = interpolated_quantiles(
        vals,
        "_v",
        [0.25, 0.75],
        ["q1", "q3"],
        keys,
        extra_aggs=[F.min("_v").alias("min"), F.max("_v").alias("max")],
    )
    n = F.col("n").cast("double")
    span = F.col("max") - F.col("min")
    sturges = span / (F.log2(n) + 1)
    fd = 2 * (F.col("q3") - F.col("q1")) / F.cbrt(n)
    width = F.when((F.col("q3") > F.col("q1")) & (fd < sturges), fd).otherwise(sturges)
    bins = F.when(span == 0, F.lit(1)).otherwise(F.least(F.ceil(span / width), F.lit(max_bins)).cast("int"))
    empty = F.col("n") == 0
    return rule.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        "min",
        "max",
        F.when(~empty, F.col("q1")).alias("q1"),
        F.when(~empty, F.col("q3")).alias("q3"),
        F.when(~empty, width).alias("width"),
        F.when(~empty, bins).cast("int").alias("bins"),
    )


def _bin_table(rule: DataFrame, keys: list[str]) -> DataFrame:
    """Expand a rule table (keys, n, min, max, bins) to every bin with its edges."""
    constant = F.col("max") == F.col("min")
    w = (F.col("max") - F.col("min")) / F.col("bins")
    expanded = rule.where(F.col("n") > 0).select(
        *keys, "min", "max", "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin")
    )
    lo = F.when(constant, F.col("min") - 0.5).otherwise(F.col("min") + F.col("bin") * w)
    hi = F.when(constant, F.col("min") + 0.5).otherwise(F.col("min") + F.col("bin") * w + w)
    return expanded.select(*keys, F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"))


def histogram_with_rule(df: DataFrame, value: str, rule: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count finite values into the bins a rule table (keys, n, min, max, bins) defines.

    Returns keys, ``bin``, ``lo``, ``hi``, ``n`` with every bin present; bin
    index is ``least(floor((x - min) / (max - min) * bins), bins - 1)``.  The
    rule has one row per group: without keys its values enter the plan as
    literals, with keys it is broadcast and joined on them.
    """
    keys = list(keys)
    small_rule = rule.where(F.col("n") > 0).select(*keys, "min", "max", "bins")
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(finite("_v"))
    if keys:
        scored = vals.join(F.broadcast(small_rule), on=keys)
    else:
        rows = small_rule.collect()
        if not rows:
            return df.sparkSession.createDataFrame([], "bin int, lo double, hi double, n bigint")
        r = rows[0]
        scored = vals.select(
            "_v", F.lit(r["min"]).alias("min"), F.lit(r["max"]).alias("max"), F.lit(r["bins"]).alias("bins")
        )
    span = F.col("max") - F.col("min")
    idx = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("min")) / span * F.col("bins")), F.col("bins") - 1)
    )
    counts = scored.select(*keys, idx.cast("int").alias("bin")).groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    bins = _bin_table(small_rule, keys)
    return bins.join(counts, on=[*keys, "bin"], how="left").select(
        *keys, "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def _materialise(df: DataFrame) -> DataFrame:
    """Collect a small result (at most ``max_bins`` rows per group) into a local DataFrame."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def auto_histogram(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    max_bins: int = MAX_BINS
) -> DataFrame:
    """Histogram of the finite values of ``value`` per group with automatically chosen bins.

    The finite values are kept in executor storage across the three passes
    (bin rule, quartile band, counts); the result is materialised.
    """
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias(value)).where(finite(value))
    with reused(vals) as kept:
        rule = auto_bin_rule(kept, value, keys, max_bins)
        return _materialise(histogram_with_rule(kept, value, rule, keys))


def equal_width_histogram(df: DataFrame, value: str, bins: int, keys: Sequence[str] = ()) -> DataFrame:
    """Histogram of the finite values in a fixed number of equal-width bins per group."""
    if bins < 1:
        raise ValueError("bins must be positive")
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(finite("_v"))
    rule = vals.groupBy(*keys).agg(
        F.count("_v").alias("n"), F.min("_v").alias("min"), F.max("_v").alias("max")
    ).withColumn("bins", F.when(F.col("max") == F.col("min"), F.lit(1)).otherwise(F.lit(bins)))
    return histogram_with_rule(df, value, _materialise(rule), keys)
