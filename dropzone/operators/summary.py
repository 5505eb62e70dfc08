"""Per-column summaries (count, nulls, mean, exact p99, max) in one pass over the data.

Several columns are summarised together by unpivoting them into
``(metric, value)`` pairs inside the scan; every aggregate then runs grouped by
``metric``.  The unpivot is an ``Expand`` that feeds the partial aggregate
directly, so no wide intermediate is materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.operators.cache import reused
from dropzone.operators.quantiles import discrete_quantile


def long_format(df: DataFrame, columns: Sequence[str], value_type: str | None = None) -> DataFrame:
    """``(metric, _v)`` rows, one per input row and column; values cast to ``value_type`` if given."""
    cols = list(columns)
    if len(cols) == 1 and value_type is None:
        return df.select(F.lit(cols[0]).alias("metric"), F.col(cols[0]).alias("_v"))
    typed = df.select(*[F.col(c).cast(value_type).alias(c) if value_type else F.col(c) for c in cols])
    return typed.unpivot([], cols, "metric", "_v")


def column_summaries(
    df: DataFrame,
    columns: Sequence[str],
    q: float = 0.99,
    value_type: str | None = None
) -> DataFrame:
    """One row per column: ``metric``, ``rows``, ``n`` (non-null), ``mean`` (double), ``p99``, ``max``.

    ``p99`` is the exact discrete quantile at ``q`` (NaN last); NULLs are skipped,
    a NaN makes ``mean`` and ``max`` NaN, and a column without values gets NULLs.
    """
    with reused(df.select(*columns)) as kept:
        summary = _summarise(long_format(kept, columns, value_type), q)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "metric string")
    filled = names.join(summary, on="metric", how="left")
    return filled.select(
        "metric",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mean",
        "p99",
        "max",
    )


def _summarise(long: DataFrame, q: float) -> DataFrame:
    return discrete_quantile(
        long,
        "_v",
        q,
        keys=["metric"],
        name="p99",
        extra_aggs=[
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.col("_v").cast("double")).alias("mean"),
            F.max("_v").alias("max"),
        ],
    )
