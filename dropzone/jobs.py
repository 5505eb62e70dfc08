"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

These are thin bindings of the analyses in ``dropzone.plans`` to the table
layout (``<root>/<table>.parquet``); the analyses themselves take DataFrames
and can run over any source with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropzone.plans import damage, duels, feed, history, items, kills, load, matches, model, modes, movement, players, quality, ranking, ratings, reach, reports, risk, switches
from dropzone.plans.output import new_run_dir, write_table
from dropzone.sources import ordered_preview, read_export, read_export_csv, read_table, schema_listing, write_export_csv


def _stats(spark: SparkSession, root: str) -> DataFrame:
    return read_export(spark, root)


def kill_summary(spark: SparkSession, root: str) -> DataFrame:
    return kills.kill_summary(_stats(spark, root))


def kill_distribution(spark: SparkSession, root: str) -> DataFrame:
    return kills.kill_distribution(_stats(spark, root))


def kill_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return kills.kill_value_counts(_stats(spark, root))


def kill_top_code(spark: SparkSession, root: str) -> DataFrame:
    return kills.kill_top_code(_stats(spark, root))


def zero_kill_count(spark: SparkSession, root: str) -> DataFrame:
    return kills.zero_kill_count(_stats(spark, root))


def zero_kill_filter(spark: SparkSession, root: str) -> DataFrame:
    return kills.zero_kill_filter(_stats(spark, root))


def kill_quantiles_by_mode(spark: SparkSession, root: str) -> DataFrame:
    return kills.kill_quantiles_by_mode(_stats(spark, root))


def top_killers(spark: SparkSession, root: str) -> DataFrame:
    return kills.top_killers(_stats(spark, root))


def zero_kill_damage_histogram(spark: SparkSession, root: str) -> DataFrame:
    return damage.zero_kill_damage_histogram(_stats(spark, root))


def damage_histogram_by_mode(spark: SparkSession, root: str) -> DataFrame:
    return damage.damage_histogram_by_mode(_stats(spark, root))


def damage_mean(spark: SparkSession, root: str) -> DataFrame:
    return damage.column_mean(_stats(spark, root))


def item_summary(spark: SparkSession, root: str) -> DataFrame:
    return items.item_summary(_stats(spark, root))


def item_placement_curve(spark: SparkSession, root: str) -> DataFrame:
    return items.item_placement_curve(_stats(spark, root))


def item_joint_trim(spark: SparkSession, root: str) -> DataFrame:
    return items.item_joint_trim(_stats(spark, root))


def heals_placement(spark: SparkSession, root: str) -> DataFrame:
    return items.heals_placement(_stats(spark, root))


def boosts_placement_ci(spark: SparkSession, root: str) -> DataFrame:
    return items.boosts_placement_ci(_stats(spark, root))


def mode_share(spark: SparkSession, root: str) -> DataFrame:
    return modes.mode_share(_stats(spark, root))


def mode_kill_placement_curve(spark: SparkSession, root: str) -> DataFrame:
    return modes.mode_kill_placement_curve(_stats(spark, root))


def mode_band_label(spark: SparkSession, root: str) -> DataFrame:
    return modes.mode_band_label(_stats(spark, root))


def duo_band_rows(spark: SparkSession, root: str) -> DataFrame:
    return modes.duo_band_rows(_stats(spark, root))


def mode_placement_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    return modes.mode_placement_bootstrap(_stats(spark, root))


def match_type_share(spark: SparkSession, root: str) -> DataFrame:
    return modes.match_type_share(_stats(spark, root))


def mode_vs_match_type(spark: SparkSession, root: str) -> DataFrame:
    return modes.mode_vs_match_type(_stats(spark, root))


def distinct_accounts_approx(spark: SparkSession, root: str) -> DataFrame:
    return modes.distinct_accounts_approx(_stats(spark, root))


def region_mode_share(spark: SparkSession, root: str) -> DataFrame:
    return modes.region_mode_share(_stats(spark, root), read_table(spark, root, "accounts"))


def walk_histogram(spark: SparkSession, root: str) -> DataFrame:
    return movement.walk_histogram(_stats(spark, root))


def walk_quantile_trim(spark: SparkSession, root: str) -> DataFrame:
    return movement.walk_quantile_trim(_stats(spark, root))


def walk_bin_rule(spark: SparkSession, root: str) -> DataFrame:
    return movement.walk_bin_rule(_stats(spark, root))


def ride_summary(spark: SparkSession, root: str) -> DataFrame:
    return movement.ride_summary(_stats(spark, root))


def ride_histogram(spark: SparkSession, root: str) -> DataFrame:
    return movement.ride_histogram(_stats(spark, root))


def zero_ride_share(spark: SparkSession, root: str) -> DataFrame:
    return movement.zero_ride_share(_stats(spark, root))


def longest_kill_histogram(spark: SparkSession, root: str) -> DataFrame:
    return movement.longest_kill_histogram(_stats(spark, root))


def longest_kill_max(spark: SparkSession, root: str) -> DataFrame:
    return movement.longest_kill_max(_stats(spark, root))


def walk_band_placement_curve(spark: SparkSession, root: str) -> DataFrame:
    return movement.walk_band_placement_curve(_stats(spark, root))


def map_movement_summary(spark: SparkSession, root: str) -> DataFrame:
    return movement.map_movement_summary(_stats(spark, root), read_table(spark, root, "matches"))


def kills_without_movement(spark: SparkSession, root: str) -> DataFrame:
    return movement.kills_without_movement(_stats(spark, root))


def row_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.row_count(_stats(spark, root))


def header_text(spark: SparkSession, root: str) -> DataFrame:
    return quality.header_text(_stats(spark, root))


def export_schema(spark: SparkSession, root: str) -> DataFrame:
    return schema_listing(spark, _stats(spark, root))


def export_preview(spark: SparkSession, root: str) -> DataFrame:
    return ordered_preview(_stats(spark, root), 5)


def kills_parse(spark: SparkSession, root: str) -> DataFrame:
    return quality.kills_parse(_stats(spark, root))


def walk_parse(spark: SparkSession, root: str) -> DataFrame:
    return quality.walk_parse(_stats(spark, root))


def analysis_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.analysis_columns(_stats(spark, root))


def metric_summary_all(spark: SparkSession, root: str) -> DataFrame:
    return quality.metric_summary_all(_stats(spark, root))


def stats_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.stats_quality_report(_stats(spark, root))


def feature_placement_correlation(spark: SparkSession, root: str) -> DataFrame:
    return quality.feature_placement_correlation(_stats(spark, root))


def winner_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.winner_profile(_stats(spark, root))


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_row_report(_stats(spark, root))


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_row_report(_stats(spark, root))


def team_totals(spark: SparkSession, root: str) -> DataFrame:
    return matches.team_totals(_stats(spark, root))


def match_rollup(spark: SparkSession, root: str) -> DataFrame:
    return matches.match_rollup(_stats(spark, root), read_table(spark, root, "matches"))


def match_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return matches.match_consistency_check(_stats(spark, root), read_table(spark, root, "matches"))


def daily_match_volume(spark: SparkSession, root: str) -> DataFrame:
    return matches.daily_match_volume(read_table(spark, root, "matches"), _stats(spark, root))


def account_career(spark: SparkSession, root: str) -> DataFrame:
    return matches.account_career(_stats(spark, root), read_table(spark, root, "accounts"))


def account_sessions(spark: SparkSession, root: str) -> DataFrame:
    return matches.account_sessions(_stats(spark, root))


def damage_reason_share(spark: SparkSession, root: str) -> DataFrame:
    return feed.damage_reason_share(read_table(spark, root, "kill_feed", balance=True))


def kill_distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    return feed.kill_distance_histogram(read_table(spark, root, "kill_feed", balance=True))


def weapon_category_share(spark: SparkSession, root: str) -> DataFrame:
    return feed.weapon_category_share(read_table(spark, root, "kill_feed", balance=True), read_table(spark, root, "weapons"))


def headshot_rate_by_weapon(spark: SparkSession, root: str) -> DataFrame:
    return feed.headshot_rate_by_weapon(read_table(spark, root, "kill_feed", balance=True), read_table(spark, root, "weapons"))


def feed_stats_kill_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_stats_kill_reconciliation(_stats(spark, root), read_table(spark, root, "kill_feed", balance=True))


def summary_sentences(spark: SparkSession, root: str) -> DataFrame:
    return reports.summary_sentences(_stats(spark, root))


def kill_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.kill_report(_stats(spark, root), new_run_dir(spark, "kill_report"))


def zero_kill_damage_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.zero_kill_damage_report(_stats(spark, root), new_run_dir(spark, "zero_kill_damage_report"))


def item_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.item_report(_stats(spark, root), new_run_dir(spark, "item_report"))


def mode_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.mode_report(_stats(spark, root), new_run_dir(spark, "mode_report"))


def movement_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.movement_report(_stats(spark, root), new_run_dir(spark, "movement_report"))


def ride_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.ride_report(_stats(spark, root), new_run_dir(spark, "ride_report"))


def chart_tables(spark: SparkSession, root: str) -> DataFrame:
    return reports.chart_tables(_stats(spark, root), new_run_dir(spark, "chart_tables"))


def stats_load(spark: SparkSession, root: str) -> DataFrame:
    return load.stats_load(_stats(spark, root), new_run_dir(spark, "stats_load"))


def stats_upsert(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stats_upsert")
    return load.replay_daily_batches(_stats(spark, root), f"{run}/table", f"{run}/work")


def placement_regression(spark: SparkSession, root: str) -> DataFrame:
    return model.placement_regression(_stats(spark, root), model.model_path(new_run_dir(spark, "placement_regression")))


def headshot_share_by_distance(spark: SparkSession, root: str) -> DataFrame:
    return feed.headshot_share_by_distance(read_table(spark, root, "kill_feed", balance=True))


def weapon_distance_profile(spark: SparkSession, root: str) -> DataFrame:
    return feed.weapon_distance_profile(read_table(spark, root, "kill_feed", balance=True), read_table(spark, root, "weapons"))


def team_size_placement_curve(spark: SparkSession, root: str) -> DataFrame:
    return matches.team_size_placement_curve(_stats(spark, root), read_table(spark, root, "matches"))


def csv_figures(spark: SparkSession, root: str) -> DataFrame:
    """Every figure the reports print, from the export written as headered CSV and read back."""
    path = f"{new_run_dir(spark, 'csv-figures')}/match_stats.csv"
    write_export_csv(_stats(spark, root), path)
    return reports.headline_figures(read_export_csv(spark, path, line_breaks=True))


def late_feed_event_report(spark: SparkSession, root: str) -> DataFrame:
    return feed.late_feed_event_report(read_table(spark, root, "kill_feed"))


def match_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    return matches.match_survival_curve(read_table(spark, root, "kill_feed"), read_table(spark, root, "matches"), _stats(spark, root))


def premade_player_groups(spark: SparkSession, root: str) -> DataFrame:
    return players.premade_player_groups(_stats(spark, root))


def session_performance(spark: SparkSession, root: str) -> DataFrame:
    return players.session_performance(_stats(spark, root))


def team_placement_features(spark: SparkSession, root: str) -> DataFrame:
    """The team features, written for model training and read back."""
    return write_table(matches.team_placement_features(_stats(spark, root)), new_run_dir(spark, "team-features"))


def weekly_account_retention(spark: SparkSession, root: str) -> DataFrame:
    return players.weekly_account_retention(_stats(spark, root))


def stats_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The typed stats as they stood at three month ends, from a table that keeps every day's state."""
    table = new_run_dir(spark, "stats-history")
    history.load_new_days(_stats(spark, root), table)
    return history.states_as_of(spark, table, history.MONTH_ENDS)


def kill_trades(spark: SparkSession, root: str) -> DataFrame:
    return duels.kill_trades(read_table(spark, root, "kill_feed", balance=True), _stats(spark, root))


def form_before_kill(spark: SparkSession, root: str) -> DataFrame:
    return duels.form_before_kill(read_table(spark, root, "kill_feed", balance=True), _stats(spark, root))


def weapon_switch_paths(spark: SparkSession, root: str) -> DataFrame:
    return switches.weapon_switch_paths(read_table(spark, root, "kill_feed", balance=True), read_table(spark, root, "weapons"))


def account_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.account_ratings(_stats(spark, root), new_run_dir(spark, "account-ratings"))


def killer_rank(spark: SparkSession, root: str) -> DataFrame:
    return ranking.killer_rank(ranking.kill_links(read_table(spark, root, "kill_feed", balance=True)), new_run_dir(spark, "killer-rank"))


def reach_cube(spark: SparkSession, root: str) -> DataFrame:
    """Accounts reached per month, map, mode and region, from daily summaries that are stored for other questions."""
    summaries = reach.daily_reach(_stats(spark, root), read_table(spark, root, "matches"), read_table(spark, root, "accounts"))
    return reach.reach_cube(write_table(summaries, new_run_dir(spark, "daily-reach")))


def death_risk_model(spark: SparkSession, root: str) -> DataFrame:
    observed = risk.observed_players(_stats(spark, root), read_table(spark, root, "matches"), read_table(spark, root, "kill_feed", balance=True))
    return risk.proportional_hazards(write_table(observed, new_run_dir(spark, "death-risk")), risk.COVARIATES)
