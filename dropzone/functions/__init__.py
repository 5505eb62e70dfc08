"""Column-level building blocks: parsing, labels, shares and sentences."""

from dropzone.functions.labels import (
    MODES,
    band_label,
    format_summary,
    mode_label,
    percent_of_total,
    round_half_up,
    top_code,
    utc_day,
    utc_day_start,
)
from dropzone.functions.parse import (
    ANALYSIS_COLUMNS,
    FLOAT_STATS,
    INT_STATS,
    NUMERIC_STATS,
    is_unreadable,
    lenient_float,
    lenient_int,
    normalise_label,
    parse_stat,
    parse_stats,
    stat_kind,
)

__all__ = [
    "ANALYSIS_COLUMNS", "FLOAT_STATS", "INT_STATS", "MODES", "NUMERIC_STATS",
    "band_label", "format_summary", "is_unreadable", "lenient_float", "lenient_int", "mode_label",
    "normalise_label", "parse_stat", "parse_stats", "percent_of_total",
    "round_half_up", "stat_kind", "top_code", "utc_day", "utc_day_start",
]
