"""Whole analyses: read the export, report the summaries, write the chart tables.

Each report reproduces one end-to-end analysis of the stats export: it
inspects or summarises the data, prints the sentences an analyst reads, writes
every table it produces to its own folder under ``out_dir`` and returns its
main chart table.  ``chart_tables`` runs all eleven chart and summary analyses
in one go.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.functions import ANALYSIS_COLUMNS, MODES, lenient_float, lenient_int, mode_label, parse_stats, round_half_up
from dropzone.operators import column_summaries, trim_below_quantile
from dropzone.operators.cache import reused
from dropzone.plans import damage, items, kills, modes, movement
from dropzone.plans.output import write_table
from dropzone.plans.sqltext import sql_float, sql_int, sql_p99
from dropzone.sources import EXPORT_COLUMNS, ordered_preview, schema_listing

SENTENCE_METRICS = ["kills", "heals", "boosts"]


def summary_sentences(export: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """One sentence per integer metric: ``'<metric>: mean <m>, 99% at most <p>, max <x>'``.

    The mean is rounded half up to one decimal from its shortest decimal form;
    the sentence is NULL when any part is NULL.
    """
    names = metrics or SENTENCE_METRICS
    parsed = export.select(*[lenient_int(m).alias(m) for m in names])
    s = column_summaries(parsed, names)
    text = F.concat(
        F.col("metric"), F.lit(": mean "), round_half_up("mean", 1).cast("string"),
        F.lit(", 99% at most "), F.col("p99").cast("string"), F.lit(", max "), F.col("max").cast("string"),
    )
    return s.select("metric", text.alias("sentence"))


def _print_rows(df: DataFrame, column: str) -> None:
    for row in df.collect():
        print(row[column])


def kill_report(export: DataFrame, out_dir: str) -> DataFrame:
    """Kill analysis: schema as read, five ordered rows, the kills summary, and the kill-count chart table."""
    text = export.select(*EXPORT_COLUMNS)
    write_table(schema_listing(export.sparkSession, text), os.path.join(out_dir, "schema"))
    write_table(ordered_preview(text, 5), os.path.join(out_dir, "preview")).orderBy("Id", "loadedAt").show()
    write_table(kills.kill_summary(text), os.path.join(out_dir, "summary"))
    return write_table(kills.kill_distribution(text), os.path.join(out_dir, "kill_distribution"))


def zero_kill_damage_report(export: DataFrame, out_dir: str) -> DataFrame:
    """Damage analysis: histogram of damage dealt by zero-kill rows, written and returned."""
    return write_table(damage.zero_kill_damage_histogram(export), os.path.join(out_dir, "zero_kill_damage_histogram"))


def item_report(export: DataFrame, out_dir: str) -> DataFrame:
    """Item analysis: heal and boost summaries, one sentence per item, and the trimmed placement curve."""
    write_table(items.item_summary(export), os.path.join(out_dir, "item_summary"))
    _print_rows(summary_sentences(export, ["heals", "boosts"]), "sentence")
    return write_table(items.item_placement_curve(export), os.path.join(out_dir, "item_placement_curve"))


def mode_share_sentence(shares: DataFrame) -> str:
    """One sentence with the row count and share of every mode (shares may sum below 100)."""
    parts = []
    by_mode = {r["mode"]: r for r in shares.collect()}
    for m in MODES:
        r = by_mode.get(m)
        pct = "n/a" if r is None or r["pct"] is None else f"{r['pct']:.2f}%"
        parts.append(f"{m} {0 if r is None else r['n']} rows ({pct})")
    return "Modes: " + ", ".join(parts) + "."


def mode_report(export: DataFrame, out_dir: str) -> DataFrame:
    """Mode analysis: shares of solo, duo and squad, the share sentence, and mean placement per mode and kills."""
    shares = write_table(modes.mode_share(export), os.path.join(out_dir, "mode_share"))
    print(mode_share_sentence(shares))
    return write_table(modes.mode_kill_placement_curve(export), os.path.join(out_dir, "mode_kill_placement_curve"))


def ride_summary_row(export: DataFrame) -> DataFrame:
    """One row over vehicle distance: mean, exact p99, max, rows at zero, all rows and the zero share."""
    r = lenient_float("rideDistance")
    parsed = export.select(r.alias("rideDistance"))
    s = column_summaries(parsed, ["rideDistance"]).collect()[0]
    z = export.agg(F.count_if(r == 0).alias("n_zero"), F.count(F.lit(1)).alias("n_total")).collect()[0]
    pct = None if not z["n_total"] else 100.0 * z["n_zero"] / z["n_total"]
    row = (s["mean"], s["p99"], s["max"], z["n_zero"], z["n_total"], pct)
    schema = "mean double, p99 float, max float, n_zero bigint, n_total bigint, pct_zero double"
    return export.sparkSession.createDataFrame([row], schema)


def ride_sentence(row) -> str:
    if row["n_total"] == 0:
        return "No rows."
    if row["mean"] is None:
        return f"None of {row['n_total']} rows has a readable ride distance."
    return (
        f"The average player rides {row['mean']:.1f} m; 99% ride {row['p99']} m or less; the longest ride is "
        f"{row['max']} m. {row['n_zero']} players ({row['pct_zero']:.4f}%) never rode."
    )


def ride_report(export: DataFrame, out_dir: str) -> DataFrame:
    """Ride analysis: the ride histogram below p99 is written, the summary sentence printed, the summary row returned."""
    write_table(movement.ride_histogram(export), os.path.join(out_dir, "ride_histogram"))
    summary = write_table(ride_summary_row(export), os.path.join(out_dir, "ride_summary"))
    for row in summary.collect():
        print(ride_sentence(row))
    return summary


def movement_report(export: DataFrame, out_dir: str) -> DataFrame:
    """Movement analysis: walk trim and histogram, ride summary and zero share, and the ride histogram."""
    with reused(export.select("walkDistance", "rideDistance")) as distances:
        walk = distances.select(lenient_float("walkDistance").alias("walkDistance"))
        write_table(trim_below_quantile(walk, "walkDistance"), os.path.join(out_dir, "walk_trimmed"))
        write_table(movement.walk_histogram(distances), os.path.join(out_dir, "walk_histogram"))
        write_table(movement.ride_summary(distances), os.path.join(out_dir, "ride_summary"))
        write_table(movement.zero_ride_share(distances), os.path.join(out_dir, "zero_ride_share"))
        return write_table(movement.ride_histogram(distances), os.path.join(out_dir, "ride_histogram"))


CHART_TABLES = {
    "kill_summary": kills.kill_summary,
    "kill_distribution": kills.kill_distribution,
    "zero_kill_damage_histogram": damage.zero_kill_damage_histogram,
    "item_summary": items.item_summary,
    "item_placement_curve": items.item_placement_curve,
    "mode_share": modes.mode_share,
    "mode_kill_placement_curve": modes.mode_kill_placement_curve,
    "walk_histogram": movement.walk_histogram,
    "ride_summary": movement.ride_summary,
    "ride_histogram": movement.ride_histogram,
    "zero_ride_share": movement.zero_ride_share,
}


def chart_tables(export: DataFrame, out_dir: str) -> DataFrame:
    """Compute the eleven chart and summary tables, write each to ``out_dir/<name>``, and list their row counts.

    The eight stat columns the analyses read are kept in executor storage for
    the whole batch, so the export is scanned once rather than once per table.
    """
    counts = []
    with reused(export.select(*ANALYSIS_COLUMNS)) as stats:
        for name, analysis in CHART_TABLES.items():
            written = write_table(analysis(stats), os.path.join(out_dir, name))
            counts.append((name, written.count()))
    return export.sparkSession.createDataFrame(counts, "analysis string, n_rows bigint")


FIGURE_METRICS = ["kills", "heals", "boosts", "rideDistance"]


def headline_figures(export: DataFrame) -> DataFrame:
    """All figures the reports print, one per row: mean, p99 and maximum of four stats, and the size of the modes and of those who never rode."""
    with reused(parse_stats(export.select(*FIGURE_METRICS, "numGroups"), [*FIGURE_METRICS, "numGroups"])) as parsed:
        summaries = column_summaries(parsed, FIGURE_METRICS, value_type="double").collect()
        mode = mode_label("numGroups")
        shares = {**{m: F.count_if(mode == m) for m in MODES}, "zero_ride": F.count_if(F.col("rideDistance") == 0)}
        counts = parsed.agg(F.count("*").alias("all"), *(n.alias(m) for m, n in shares.items())).first()
    rows = [(s["metric"], f, s[f]) for s in summaries for f in ("mean", "p99", "max")]
    for m in shares:
        rows += [(m, "n", float(counts[m])), (m, "pct", 100.0 * counts[m] / counts["all"] if counts["all"] else None)]
    return export.sparkSession.createDataFrame(rows, "metric string, figure string, value double")


SUMMARY_SENTENCE_SQL = (
    "WITH "
    + ",\n".join(f"p_{m} AS (SELECT {sql_int(m)} AS v FROM match_stats)" for m in SENTENCE_METRICS)
    + "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{m}' AS metric, '{m}: mean ' || CAST(round(CAST(CAST(avg(v) AS VARCHAR) AS DECIMAL(38,18)), 1) AS DECIMAL(38,1))
    || ', 99% at most ' || CAST({sql_p99(f'p_{m}', 'v')} AS VARCHAR) || ', max ' || CAST(max(v) AS VARCHAR) AS sentence
FROM p_{m}"""
        for m in SENTENCE_METRICS
    )
)

RIDE_REPORT_SQL = f"""
WITH p AS (SELECT {sql_float('rideDistance')} AS r FROM match_stats)
SELECT avg(CAST(r AS DOUBLE)) AS mean, CAST({sql_p99('p', 'r')} AS FLOAT) AS p99, max(r) AS max,
       count(*) FILTER (WHERE r = 0) AS n_zero, count(*) AS n_total,
       100.0 * count(*) FILTER (WHERE r = 0) / nullif(count(*), 0) AS pct_zero
FROM p
"""

CSV_FIGURES_SQL = (
    f"WITH p AS (SELECT {', '.join(f'CAST({(sql_float if m == "rideDistance" else sql_int)(m)} AS DOUBLE) AS {m}' for m in FIGURE_METRICS)}, "
    f"{sql_int('numGroups')} AS g FROM match_stats)\n"
    + "\nUNION ALL\n".join(
        [f"SELECT '{m}' AS metric, '{f}' AS figure, {v} AS value FROM p"
         for m in FIGURE_METRICS for f, v in (("mean", f"avg({m})"), ("max", f"max({m})"))]
        + [f"SELECT '{m}', 'p99', {sql_p99('p', m)}" for m in FIGURE_METRICS]
        + [f"SELECT '{m}', '{f}', {v} FROM p"
           for m, c in (("solo", "g > 50"), ("duo", "g > 25 AND g <= 50"), ("squad", "g <= 25"), ("zero_ride", "rideDistance = 0"))
           for f, v in (("n", f"count(*) FILTER (WHERE {c})"), ("pct", f"100.0 * count(*) FILTER (WHERE {c}) / nullif(count(*), 0)"))]
    )
)
