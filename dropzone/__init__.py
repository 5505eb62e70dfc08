"""dropzone: Spark-native exploratory analysis of battle-royale match statistics.

The library turns the raw per-player stats export (every stat delivered as text)
into small, chart-ready tables: summaries, frequency tables, trimmed histograms,
placement curves with confidence intervals, data-quality reports, match and
account rollups, telemetry analyses and streaming loads.  Every computation is a
lazy Spark DataFrame; nothing but small aggregate results ever reaches the
driver.

Layout:

* ``dropzone.sources``   - readers for the export and its companion tables.
* ``dropzone.functions`` - Column expressions: lenient parsing, mode labels,
  top-coding, shares, sentences.
* ``dropzone.operators`` - generic DataFrame operators: exact order statistics,
  trims, automatic histograms, group means and intervals, current-version
  selection, sessions.
* ``dropzone.plans``     - the analyses themselves, one function per table.
* ``dropzone.streaming`` - Structured Streaming loads and rollups.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
