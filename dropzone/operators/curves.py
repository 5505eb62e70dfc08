"""Group means of an outcome with confidence intervals.

``group_mean_ci`` is the one-pass normal interval
``mean -/+ z * s / sqrt(n)``; it is a plain partial+final hash aggregate.

``group_mean_bootstrap`` is a seeded Poisson bootstrap (Oza and Russell, 2001)
that repeats exactly for the same data and seed, whatever the partitioning.  It
first collapses rows to distinct ``(keys, y)`` pairs with their multiplicity
``c``.  Rows sharing a pair are interchangeable, and the sum of ``c``
independent Poisson(1) weights is Poisson(``c``), so each replicate draws one
Poisson(``c``) weight per pair from a counter-based random stream keyed by a
hash of ``(keys, y, seed)``.  The work is ``pairs x replicates``, independent
of the row count, and runs in ``mapInPandas`` over the distributed pair table,
emitting partial sums per (group, replicate) that Spark adds up.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Z95 = 1.959964
# Bootstrap bounds are reported to 12 decimals: partial sums are added in an
# order that depends on partitioning, which only moves the last bits.
BOUND_DIGITS = 12


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_outcome(y: str | Column) -> Column:
    """Outcome present and not NaN."""
    v = _col(y)
    return v.isNotNull() & ~F.isnan(v.cast("double"))


def group_mean(df: DataFrame, keys: Sequence[str], y: str) -> DataFrame:
    """Rows and mean outcome (as double) per group; rows missing a key or the outcome are dropped."""
    keys = list(keys)
    kept = df.where(_all_present(keys) & usable_outcome(y))
    return kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(y).cast("double")).alias("mean")
    )


def _all_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def group_mean_ci(df: DataFrame, keys: Sequence[str], y: str, z: float = Z95) -> DataFrame:
    """Group mean with the normal interval ``mean -/+ z * s / sqrt(n)``; bounds NULL when n < 2."""
    keys = list(keys)
    kept = df.where(_all_present(keys) & usable_outcome(y))
    yd = F.col(y).cast("double")
    agg = kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(yd).alias("mean"), F.stddev_samp(yd).alias("_s")
    )
    half = F.lit(z) * F.col("_s") / F.sqrt(F.col("n").cast("double"))
    ok = F.col("n") >= 2
    return agg.select(
        *keys,
        "n",
        "mean",
        F.when(ok, F.col("mean") - half).alias("ci_lo"),
        F.when(ok, F.col("mean") + half).alias("ci_hi"),
    )


_CHUNK = 512


def poisson_weights(pair_hash: np.ndarray, counts: np.ndarray, n_boot: int) -> np.ndarray:
    """Poisson(count) weights per pair and replicate, from a random stream of the pair's own."""
    return np.stack([np.random.Generator(np.random.Philox(key=h)).poisson(c, n_boot) for h, c in zip(pair_hash, counts, strict=True)])


def _replicate_sums(n_boot: int):
    """mapInPandas body: per batch of pairs, partial weighted sums per (group, replicate)."""

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), _CHUNK):
                part = pdf.iloc[start : start + _CHUNK]
                h = part["_h"].to_numpy().astype(np.uint64)
                w = poisson_weights(h, part["_c"].to_numpy(np.float64), n_boot).astype(np.float64)
                y = part["_y"].to_numpy(np.float64)[:, None]
                codes, uniques = pd.factorize(part["_gid"])
                sw = np.zeros((len(uniques), n_boot))
                swy = np.zeros((len(uniques), n_boot))
                np.add.at(sw, codes, w)
                np.add.at(swy, codes, np.where(w > 0, w * y, 0.0))
                yield pd.DataFrame(
                    {
                        "_gid": np.repeat(uniques.to_numpy(), n_boot),
                        "_b": np.tile(np.arange(n_boot, dtype=np.int32), len(uniques)),
                        "_sw": sw.ravel(),
                        "_swy": swy.ravel(),
                    }
                )

    return run


def group_mean_bootstrap(
    df: DataFrame,
    keys: Sequence[str],
    y: str,
    n_boot: int = 1000,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Group mean with a seeded Poisson-bootstrap percentile interval.

    Returns keys, ``n``, ``mean`` (exact), ``ci_lo``, ``ci_hi``; bounds are NULL when n < 2.
    Infinite outcomes are dropped too, as no mean of them could be resampled.
    Replicates whose total weight is zero are skipped.
    """
    if not keys:
        raise ValueError("group_mean_bootstrap needs at least one grouping key")
    keys = list(keys)
    bounded = F.abs(F.col(y).cast("double")) < float("inf")
    kept = df.where(_all_present(keys) & usable_outcome(y) & bounded).select(*keys, F.col(y).cast("double").alias("_y"))
    pairs = kept.groupBy(*keys, "_y").agg(F.count(F.lit(1)).alias("_c"))
    exact = pairs.groupBy(*keys).agg(
        F.sum("_c").alias("n"), (F.sum(F.col("_y") * F.col("_c")) / F.sum("_c")).alias("mean")
    )
    key_parts = [F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys]
    gid = F.to_json(F.struct(*[F.col(k) for k in keys]))
    hashed = pairs.select(
        gid.alias("_gid"), "_y", F.col("_c").cast("double").alias("_c"),
        F.xxhash64(*key_parts, F.col("_y"), F.lit(seed)).alias("_h"),
    )
    partial = hashed.mapInPandas(
        _replicate_sums(n_boot), "_gid string, _b int, _sw double, _swy double"
    )
    rep_means = (
        partial.groupBy("_gid", "_b")
        .agg(F.sum("_sw").alias("_sw"), F.sum("_swy").alias("_swy"))
        .where(F.col("_sw") > 0)
        .select("_gid", (F.col("_swy") / F.col("_sw")).alias("_m"))
    )
    alpha = (1.0 - level) / 2.0
    bounds = rep_means.groupBy("_gid").agg(
        F.percentile(F.col("_m"), F.array(F.lit(alpha), F.lit(1.0 - alpha))).alias("_q")
    )
    joined = exact.withColumn("_gid", gid).join(bounds, on="_gid", how="left")
    ok = F.col("n") >= 2
    return joined.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        "mean",
        F.when(ok, F.round(F.col("_q")[0], BOUND_DIGITS)).alias("ci_lo"),
        F.when(ok, F.round(F.col("_q")[1], BOUND_DIGITS)).alias("ci_hi"),
    )
