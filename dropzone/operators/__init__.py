"""Generic DataFrame operators; none of them knows the game's columns."""

from dropzone.operators.curves import group_mean, group_mean_bootstrap, group_mean_ci
from dropzone.operators.histogram import (
    auto_bin_rule,
    auto_histogram,
    equal_width_histogram,
    finite,
    histogram_with_rule,
)
from dropzone.operators.quantiles import (
    Pick,
    discrete_quantile,
    discrete_quantiles,
    interpolated_quantiles,
    order_statistics,
)
from dropzone.operators.sessions import session_ids, sessions
from dropzone.operators.summary import column_summaries, long_format
from dropzone.operators.trim import quantile_cutoffs, trim_below_quantile, trim_below_quantiles
from dropzone.operators.versions import current_rows, earliest_per_key, latest_per_key, unique_events

__all__ = [
    "Pick", "auto_bin_rule", "auto_histogram", "column_summaries", "current_rows",
    "discrete_quantile", "discrete_quantiles", "earliest_per_key", "equal_width_histogram", "finite",
    "group_mean", "group_mean_bootstrap", "group_mean_ci", "histogram_with_rule",
    "interpolated_quantiles", "latest_per_key", "long_format", "order_statistics",
    "quantile_cutoffs", "session_ids", "sessions", "trim_below_quantile",
    "trim_below_quantiles", "unique_events",
]
