"""Each analysis against its independent DuckDB statement, on the small and the odd table sets."""

from __future__ import annotations

import os

import pytest

from dropzone import jobs
from dropzone.plans import damage, duels, feed, history, items, kills, load, matches, modes, movement, players, quality, reports, switches

from oracle import assert_same

CASES = [
    (jobs.stats_as_of, history.STATS_AS_OF_SQL),
    (jobs.weapon_switch_paths, switches.WEAPON_SWITCH_PATHS_SQL),
    (jobs.kill_trades, duels.KILL_TRADES_SQL),
    (jobs.form_before_kill, duels.FORM_BEFORE_KILL_SQL),
    (jobs.kill_summary, kills.KILL_SUMMARY_SQL),
    (jobs.kill_distribution, kills.KILL_DISTRIBUTION_SQL),
    (jobs.kill_value_counts, kills.KILL_VALUE_COUNTS_SQL),
    (jobs.kill_top_code, kills.KILL_TOP_CODE_SQL),
    (jobs.zero_kill_count, kills.ZERO_KILL_COUNT_SQL),
    (jobs.top_killers, kills.TOP_KILLERS_SQL),
    (jobs.zero_kill_damage_histogram, damage.ZERO_KILL_DAMAGE_HISTOGRAM_SQL),
    (jobs.damage_histogram_by_mode, damage.DAMAGE_HISTOGRAM_BY_MODE_SQL),
    (jobs.damage_mean, damage.COLUMN_MEAN_SQL),
    (jobs.item_summary, items.ITEM_SUMMARY_SQL),
    (jobs.item_joint_trim, items.ITEM_JOINT_TRIM_SQL),
    (jobs.item_placement_curve, items.ITEM_PLACEMENT_CURVE_SQL),
    (jobs.heals_placement, items.HEALS_PLACEMENT_SQL),
    (jobs.boosts_placement_ci, items.BOOSTS_PLACEMENT_CI_SQL),
    (jobs.mode_share, modes.MODE_SHARE_SQL),
    (jobs.mode_kill_placement_curve, modes.MODE_KILL_PLACEMENT_CURVE_SQL),
    (jobs.mode_band_label, modes.MODE_BAND_LABEL_SQL),
    (jobs.duo_band_rows, modes.DUO_BAND_ROWS_SQL),
    (jobs.match_type_share, modes.MATCH_TYPE_SHARE_SQL),
    (jobs.mode_vs_match_type, modes.MODE_VS_MATCH_TYPE_SQL),
    (jobs.region_mode_share, modes.REGION_MODE_SHARE_SQL),
    (jobs.walk_quantile_trim, movement.WALK_QUANTILE_TRIM_SQL),
    (jobs.walk_histogram, movement.WALK_HISTOGRAM_SQL),
    (jobs.ride_summary, movement.RIDE_SUMMARY_SQL),
    (jobs.ride_histogram, movement.RIDE_HISTOGRAM_SQL),
    (jobs.zero_ride_share, movement.ZERO_RIDE_SHARE_SQL),
    (jobs.longest_kill_max, movement.LONGEST_KILL_MAX_SQL),
    (jobs.walk_band_placement_curve, movement.WALK_BAND_PLACEMENT_CURVE_SQL),
    (jobs.map_movement_summary, movement.MAP_MOVEMENT_SUMMARY_SQL),
    (jobs.kills_without_movement, movement.KILLS_WITHOUT_MOVEMENT_SQL),
    (jobs.walk_bin_rule, movement.WALK_BIN_RULE_SQL),
    (jobs.row_count, quality.ROW_COUNT_SQL),
    (jobs.header_text, quality.HEADER_TEXT_SQL),
    (jobs.kills_parse, quality.KILLS_PARSE_SQL),
    (jobs.walk_parse, quality.WALK_PARSE_SQL),
    (jobs.analysis_columns, quality.ANALYSIS_COLUMNS_SQL),
    (jobs.metric_summary_all, quality.METRIC_SUMMARY_ALL_SQL),
    (jobs.stats_quality_report, quality.STATS_QUALITY_REPORT_SQL),
    (jobs.feature_placement_correlation, quality.FEATURE_PLACEMENT_CORRELATION_SQL),
    (jobs.winner_profile, quality.WINNER_PROFILE_SQL),
    (jobs.duplicate_row_report, quality.DUPLICATE_ROW_REPORT_SQL),
    (jobs.late_row_report, quality.LATE_ROW_REPORT_SQL),
    (jobs.csv_figures, reports.CSV_FIGURES_SQL),
    (jobs.late_feed_event_report, feed.LATE_FEED_EVENT_REPORT_SQL),
    (jobs.match_survival_curve, matches.MATCH_SURVIVAL_CURVE_SQL),
    (jobs.premade_player_groups, players.PREMADE_PLAYER_GROUPS_SQL),
    (jobs.session_performance, players.SESSION_PERFORMANCE_SQL),
    (jobs.team_placement_features, matches.TEAM_PLACEMENT_FEATURES_SQL),
    (jobs.weekly_account_retention, players.WEEKLY_ACCOUNT_RETENTION_SQL),
    (jobs.team_totals, matches.TEAM_TOTALS_SQL),
    (jobs.match_rollup, matches.MATCH_ROLLUP_SQL),
    (jobs.match_consistency_check, matches.MATCH_CONSISTENCY_CHECK_SQL),
    (jobs.daily_match_volume, matches.DAILY_MATCH_VOLUME_SQL),
    (jobs.account_career, matches.ACCOUNT_CAREER_SQL),
    (jobs.account_sessions, matches.ACCOUNT_SESSIONS_SQL),
    (jobs.damage_reason_share, feed.DAMAGE_REASON_SHARE_SQL),
    (jobs.kill_distance_histogram, feed.KILL_DISTANCE_HISTOGRAM_SQL),
    (jobs.weapon_category_share, feed.WEAPON_CATEGORY_SHARE_SQL),
    (jobs.headshot_rate_by_weapon, feed.HEADSHOT_RATE_BY_WEAPON_SQL),
    (jobs.feed_stats_kill_reconciliation, feed.FEED_STATS_KILL_RECONCILIATION_SQL),
    (jobs.zero_kill_filter, kills.ZERO_KILL_FILTER_SQL),
    (jobs.summary_sentences, reports.SUMMARY_SENTENCE_SQL),
    (jobs.kill_report, kills.KILL_DISTRIBUTION_SQL),
    (jobs.item_report, items.ITEM_PLACEMENT_CURVE_SQL),
    (jobs.mode_report, modes.MODE_KILL_PLACEMENT_CURVE_SQL),
    (jobs.movement_report, movement.RIDE_HISTOGRAM_SQL),
    (jobs.stats_load, load.STATS_LOAD_SQL),
    (jobs.stats_upsert, load.STATS_UPSERT_SQL),
    (jobs.ride_report, reports.RIDE_REPORT_SQL),
    (jobs.longest_kill_histogram, movement.LONGEST_KILL_HISTOGRAM_SQL),
    (jobs.export_preview, quality.PREVIEW_SQL),
    (jobs.headshot_share_by_distance, feed.HEADSHOT_SHARE_BY_DISTANCE_SQL),
    (jobs.weapon_distance_profile, feed.WEAPON_DISTANCE_PROFILE_SQL),
    (jobs.team_size_placement_curve, matches.TEAM_SIZE_PLACEMENT_CURVE_SQL),
]

TABLE_SETS = ["sf0.001", "odd"]

# The odd table set repeats an Id (or an event id) with equal load (or arrival)
# times but different contents.  Which copy is current is then free, so for
# queries over current rows or unique events only the result keys are compared
# there; full values are compared on the other sets.
TIE_SENSITIVE_KEYS = {
    "account_career": ["account_id"],
    "account_sessions": ["account_id"],
    "session_performance": ["position"],
    "team_placement_features": ["matchId", "groupId", "players"],
    "stats_load": ["Id"],
    "stats_upsert": ["Id", "versions"],
    "stats_as_of": ["as_of", "Id"],
    "form_before_kill": ["event_id"],
    "top_killers": ["rank"],
    "region_mode_share": ["region", "mode"],
    "map_movement_summary": ["mapName", "rows"],
    "team_totals": ["matchId", "groupId", "players"],
    "match_rollup": ["matchId", "players", "teams"],
    "match_consistency_check": ["matchId"],
    "kills_without_movement": ["matchId"],
    "feed_stats_kill_reconciliation": ["matchId"],
    "kill_distance_histogram": ["bin"],
    "weapon_category_share": ["category"],
    "headshot_rate_by_weapon": ["weapon_id"],
    "headshot_share_by_distance": ["band"],
    "weapon_distance_profile": ["category"],
    "team_size_placement_curve": ["mode"],
}


@pytest.mark.parametrize("tables", TABLE_SETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_duckdb(spark, data_root, job, sql, tables):
    root = os.path.join(data_root, tables)
    keys = TIE_SENSITIVE_KEYS.get(job.__name__) if tables == "odd" else None
    if keys:
        cols = ", ".join(keys)
        assert_same(job(spark, root).select(*keys).distinct(), root, f"SELECT DISTINCT {cols} FROM ({sql})")
    else:
        assert_same(job(spark, root), root, sql)
