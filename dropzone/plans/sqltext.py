"""SQL fragments (DuckDB dialect) used to state what the analyses return.

The SQL next to each analysis is an independent statement of its
result over the raw tables, written for DuckDB so it shares no code path with
Spark.  These helpers spell the parsing and labelling rules once.
"""

from __future__ import annotations

INT_RE = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)"
FLOAT_RE = r"([+-]?((([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?|infinity)|nan)"


def sql_int(c: str) -> str:
    """Lenient integer parse of column ``c``: truncate toward zero, NULL unless it matches."""
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '{INT_RE}') "
        f"THEN TRY_CAST(regexp_extract(replace(trim({c}), '+', ''), '^-?[0-9]+') || CASE WHEN regexp_matches(trim({c}), '^[+-]?[.]') THEN '0' ELSE '' END AS INTEGER) END)"
    )


def sql_float(c: str) -> str:
    """Lenient float parse of column ``c`` to a 32-bit float."""
    return f"(CASE WHEN regexp_full_match(lower(trim({c})), '{FLOAT_RE}') THEN TRY_CAST(trim({c}) AS FLOAT) END)"


def sql_mode(ng: str) -> str:
    """Mode label from a parsed team count."""
    return f"(CASE WHEN {ng} > 50 THEN 'solo' WHEN {ng} > 25 THEN 'duo' WHEN {ng} IS NOT NULL THEN 'squad' END)"


def sql_finite(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND NOT isinf({x}))"


def sql_p99(source: str, value: str, q: str = "0.99") -> str:
    """Scalar subquery: value at rank ceil(q*n) of the non-null values of ``value`` in ``source`` (NaN last)."""
    return (
        f"(SELECT v FROM (SELECT {value} AS v, row_number() OVER (ORDER BY {value}) AS rn, count(*) OVER () AS n "
        f"FROM {source} WHERE {value} IS NOT NULL) WHERE rn = CAST(ceil({q} * n) AS BIGINT))"
    )


def sql_auto_histogram(source: str, value: str, keys: tuple[str, ...] = ()) -> str:
    """Histogram of finite ``value`` in ``source`` with the automatic bin rule, per group of ``keys``."""
    k = ", ".join(keys)
    kc = (k + ", ") if keys else ""
    join_on = " AND ".join([f"b.{c} IS NOT DISTINCT FROM f.{c}" for c in keys]) or "TRUE"
    kb = ", ".join(f"b.{c}" for c in keys)
    kbc = (kb + ", ") if keys else ""
    return f"""
WITH f AS (SELECT {kc}CAST({value} AS DOUBLE) AS x FROM {source} WHERE {sql_finite(value)}),
r AS (
  SELECT {kc}count(*) AS n, min(x) AS mn, max(x) AS mx,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
  FROM f {"GROUP BY " + k if keys else ""}),
w AS (
  SELECT *, (mx - mn) / (log2(n) + 1) AS sturges, 2 * (q3 - q1) / cbrt(n) AS fd FROM r WHERE n > 0),
b AS (
  SELECT *, CASE WHEN mx = mn THEN 1 ELSE
    CAST(least(ceil((mx - mn) / (CASE WHEN q3 > q1 AND fd < sturges THEN fd ELSE sturges END)), 10000) AS INTEGER) END AS bins
  FROM w),
bins AS (
  SELECT {kc}mn, mx, bins, unnest(range(bins)) AS bin FROM b),
counts AS (
  SELECT {kbc}CAST(CASE WHEN b.mx = b.mn THEN 0 ELSE least(floor((f.x - b.mn) / (b.mx - b.mn) * b.bins), b.bins - 1) END AS INTEGER) AS bin,
         count(*) AS n
  FROM f JOIN b ON {join_on} GROUP BY ALL)
SELECT {", ".join("bins." + c for c in keys) + ", " if keys else ""}CAST(bins.bin AS INTEGER) AS bin,
  CASE WHEN bins.mx = bins.mn THEN bins.mn - 0.5 ELSE bins.mn + bins.bin * (bins.mx - bins.mn) / bins.bins END AS lo,
  CASE WHEN bins.mx = bins.mn THEN bins.mn + 0.5 ELSE bins.mn + bins.bin * (bins.mx - bins.mn) / bins.bins + (bins.mx - bins.mn) / bins.bins END AS hi,
  CAST(coalesce(counts.n, 0) AS BIGINT) AS n
FROM bins LEFT JOIN counts ON bins.bin = counts.bin {"".join(f" AND bins.{c} IS NOT DISTINCT FROM counts.{c}" for c in keys)}
"""
