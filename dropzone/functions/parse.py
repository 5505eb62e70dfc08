"""Lenient parsing of the stats export.

The export delivers every stat as text.  Integer stats accept an optional sign,
ASCII digits and an optional fractional part, and truncate toward zero; decimal
stats accept signed decimals, exponents, NaN and Infinity in any case and parse
straight to 32-bit floats.  Anything else (empty text, ``NA``, thousands
separators, non-ASCII digits, trailing words) becomes NULL.

Spark's own ``try_cast`` is not strict enough on its own: the decimal path
accepts non-ASCII digits and rounds long fractions, and the float path accepts Java
suffixes such as ``1.5f`` and hex floats.  Each parser therefore first checks
that the space-trimmed text uses only the characters its grammar allows
(``translate`` strips them; anything left over fails), which is far cheaper
than a regular expression, and lets the cast reject malformed arrangements
such as ``1.2.3`` or ``+-1``.  The accepted language equals the patterns
``INT_PATTERN`` and ``FLOAT_PATTERN``.  Everything stays inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Integer-valued stats of the export, in file order.
INT_STATS = [
    "assists", "boosts", "DBNOs", "headshotKills", "heals", "killPlace",
    "killPoints", "kills", "killStreaks", "matchDuration", "maxPlace",
    "numGroups", "rankPoints", "revives", "roadKills", "teamKills",
    "vehicleDestroys", "weaponsAcquired", "winPoints",
]

# Decimal-valued stats of the export (distances in metres, placement 0..1).
FLOAT_STATS = [
    "damageDealt", "longestKill", "rideDistance", "swimDistance",
    "walkDistance", "winPlacePerc",
]

# All numeric stats in the export's column order.
NUMERIC_STATS = [
    "assists", "boosts", "damageDealt", "DBNOs", "headshotKills", "heals",
    "killPlace", "killPoints", "kills", "killStreaks", "longestKill",
    "matchDuration", "maxPlace", "numGroups", "rankPoints", "revives",
    "rideDistance", "roadKills", "swimDistance", "teamKills",
    "vehicleDestroys", "walkDistance", "weaponsAcquired", "winPoints",
    "winPlacePerc",
]

# The eight columns the chart analyses read.
ANALYSIS_COLUMNS = [
    "kills", "damageDealt", "heals", "boosts", "walkDistance",
    "rideDistance", "numGroups", "winPlacePerc",
]

INT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"
FLOAT_PATTERN = r"^([+-]?((([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?|infinity)|nan)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_SPECIAL_FLOATS = ["nan", "infinity", "+infinity", "-infinity"]


def _only(t: Column, allowed: str) -> Column:
    # Empty text passes this check and is turned into NULL by the cast.
    return F.translate(t, allowed, "") == F.lit("")


def lenient_int(text: str | Column) -> Column:
    """Parse integer text, truncating any fraction toward zero; NULL otherwise.

    ``' 3'`` is 3, ``'+4'`` is 4, ``'1.9'`` is 1, ``'-1'`` is -1 and ``'.5'`` is 0,
    while ``'1e2'``, ``'3.'``, ``'NA'``, ``'1,234'`` and ``'３'`` are NULL.  Values
    outside the 32-bit range are NULL.
    """
    t = F.trim(_col(text))
    ok = _only(t, "0123456789+-.") & ~t.endswith(".")
    whole = F.substring_index(t, ".", 1)
    # The cast to double only rejects malformed arrangements; the value comes from the digits before the point.
    return F.when(ok & t.try_cast("double").isNotNull(), F.when(whole.isin("", "+", "-"), 0).otherwise(whole.try_cast("int")))


def lenient_float(text: str | Column) -> Column:
    """Parse decimal text to a 32-bit float; NULL when it is not a number.

    Signed decimals, exponents, ``NaN`` and ``Infinity`` (any case) parse;
    the short form ``inf`` does not.
    """
    t = F.trim(_col(text))
    low = F.lower(t)
    ok = _only(low, "0123456789+-.e") | low.isin(_SPECIAL_FLOATS)
    return F.when(ok, t.try_cast("float"))


def is_unreadable(text: str | Column, kind: str) -> Column:
    """True when the text is present but does not parse as ``kind`` ('int' or 'float')."""
    parsed = lenient_int(text) if kind == "int" else lenient_float(text)
    return _col(text).isNotNull() & parsed.isNull()


def stat_kind(name: str) -> str:
    """'int' for integer stats, 'float' for decimal stats."""
    if name in INT_STATS:
        return "int"
    if name in FLOAT_STATS:
        return "float"
    raise ValueError(f"{name} is not a numeric stat column")


def parse_stat(name: str, text: str | Column | None = None) -> Column:
    """Parse one named stat with the parser its type calls for."""
    src = F.col(name) if text is None else _col(text)
    return lenient_int(src) if stat_kind(name) == "int" else lenient_float(src)


def parse_stats(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace the named stat text columns (all numeric stats by default) by parsed values.

    Other columns pass through unchanged, so the result can feed any operator.
    Only the listed columns are touched; Catalyst prunes the rest from the scan.
    """
    cols = NUMERIC_STATS if columns is None else columns
    return df.withColumns({c: parse_stat(c) for c in cols})


def normalise_label(text: str | Column) -> Column:
    """Queue labels compare after trimming spaces and lower-casing; NULL stays NULL."""
    return F.lower(F.trim(_col(text)))
