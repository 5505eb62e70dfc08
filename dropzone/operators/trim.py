"""Quantile trims: keep rows strictly below a column's exact discrete quantile.

Ties at the cutoff are dropped too, so an integer column can lose more than
``1 - q`` of its rows and a constant column loses all of them.  Cutoffs of all
trimmed columns are computed together (one long-format quantile job, see
``order_statistics``) and enter the filter as literals, so the trim itself runs
inside the scan's codegen stage with no join and no shuffle of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.operators.cache import reused
from dropzone.operators.quantiles import discrete_quantile
from dropzone.operators.summary import long_format


def quantile_cutoffs(
    df: DataFrame, columns: Sequence[str], q: float = 0.99
) -> dict[str, object]:
    """Each listed column's exact discrete quantile over all rows (None for a column without values)."""
    cols = list(columns)
    types = {df.schema[c].dataType.simpleString() for c in cols}
    value_type = None if len(types) == 1 else "double"
    with reused(df.select(*cols)) as kept:
        long = long_format(kept, cols, value_type)
        cut = discrete_quantile(long, "_v", q, keys=["metric"], name="cut")
        found = {r["metric"]: r["cut"] for r in cut.collect()}
    return {c: found.get(c) for c in cols}


def trim_below_quantiles(
    df: DataFrame, columns: Sequence[str], q: float = 0.99
) -> DataFrame:
    """Rows strictly below every listed column's quantile; a NULL in any listed column drops the row.

    All cutoffs come from the untrimmed rows.
    """
    cuts = quantile_cutoffs(df, columns, q)
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) < F.lit(cuts[c]))
    return df.where(cond)


def trim_below_quantile(df: DataFrame, column: str, q: float = 0.99) -> DataFrame:
    """Rows whose ``column`` lies strictly below its exact discrete quantile (NULL and NaN dropped)."""
    return trim_below_quantiles(df, [column], q)
