"""Column expressions that label, band, pool and phrase values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Team-count bands of the game modes: squad up to 25 teams, duo up to 50, solo above.
MODE_EDGES = [25, 50]
MODE_LABELS = ["squad", "duo", "solo"]
MODES = ["solo", "duo", "squad"]

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_label(value: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Name the right-closed band a number falls in; NULL for NULL.

    ``edges`` are ascending upper bounds: the first band is ``value <= edges[0]``,
    band ``i`` is ``edges[i-1] < value <= edges[i]`` and the last band is
    ``value > edges[-1]``.  ``labels`` has one more entry than ``edges``.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have one more entry than edges")
    v = _col(value)
    expr = None
    for edge, label in zip(edges, labels[:-1]):
        expr = F.when(v <= edge, label) if expr is None else expr.when(v <= edge, label)
    last = v > edges[-1]
    return F.when(last, labels[-1]) if expr is None else expr.when(last, labels[-1])


def mode_label(num_groups: str | Column = "numGroups") -> Column:
    """solo above 50 teams, duo for 26 to 50, squad for 25 or fewer, NULL without a count."""
    return band_label(num_groups, MODE_EDGES, MODE_LABELS)


def top_code(value: str | Column, cutoff: Column, label: Column | None = None) -> Column:
    """Label values above ``cutoff`` with one pooled label, others with their decimal text.

    The pooled label defaults to ``<cutoff + 1>+``.  NULL stays NULL.
    """
    v = _col(value)
    pooled = F.concat((cutoff + 1).cast("string"), F.lit("+")) if label is None else label
    return F.when(v > cutoff, pooled).otherwise(v.cast("string"))


def percent_of_total(part: str | Column, total: str | Column) -> Column:
    """``100 * part / total`` as a double; NULL when the total is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(total).cast("double"))


def round_half_up(value: str | Column, digits: int) -> Column:
    """Round half up from the value's shortest decimal form, so 0.25 gives 0.3."""
    as_text = _col(value).cast("double").cast("string")
    return F.round(as_text.try_cast("decimal(38,18)"), digits)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(ts: str | Column) -> Column:
    """Timestamp of 00:00 UTC on the timestamp's UTC date."""
    micros = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)
    return F.timestamp_micros(micros)


def format_summary(template: str, *values: str | Column) -> Column:
    """Render values into a printf-style ``template``; NULL when any value is NULL.

    Decimal places come from the template (``%.1f``); Spark rounds half up, so
    0.25 renders as ``0.3``.  The result is for display only.
    """
    cols = [_col(v) for v in values]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.format_string(template, *cols))
