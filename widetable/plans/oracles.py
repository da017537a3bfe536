"""Reference SQL (DuckDB dialect) of every job whose result SQL can state, by job name.

Each statement reads the tables as views named after them (``tunings``, ``viewers``,
``telecast_lines``, ``household_wide``). The SQL lives beside each job's plan module.
"""

from widetable.plans import household_sql as H
from widetable.plans import viewing_sql as V

ORACLE_SQL: dict[str, str] = {
    "household_column_profile": H.HOUSEHOLD_COLUMN_PROFILE_SQL,
    "household_column_means": H.HOUSEHOLD_COLUMN_MEANS_SQL,
    "household_numeric_columns": H.HOUSEHOLD_NUMERIC_COLUMNS_SQL,
    "household_column_classes": H.HOUSEHOLD_COLUMN_CLASSES_SQL,
    "household_sparse_columns": H.HOUSEHOLD_SPARSE_COLUMNS_SQL,
    "household_null_counts": H.HOUSEHOLD_NULL_COUNTS_SQL,
    "household_cast_all": H.HOUSEHOLD_CAST_ALL_SQL,
    "household_zero_fill": H.HOUSEHOLD_ZERO_FILL_SQL,
    "household_mean_impute": H.HOUSEHOLD_MEAN_IMPUTE_SQL,
    "household_revenue_minmax": H.HOUSEHOLD_REVENUE_MINMAX_SQL,
    "household_loc_profile": H.HOUSEHOLD_LOC_PROFILE_SQL,
    "household_missing_revenue": H.HOUSEHOLD_MISSING_REVENUE_SQL,
    "household_clean_export": H.HOUSEHOLD_CLEAN_EXPORT_SQL,
    "household_feature_vectors": H.HOUSEHOLD_FEATURE_VECTORS_SQL,
    "household_standard_scale": H.HOUSEHOLD_STANDARD_SCALE_SQL,
    "tunings_typed_minutes": V.TUNINGS_TYPED_MINUTES_SQL,
    "tunings_incremental_load": V.TUNINGS_TYPED_MINUTES_SQL,
    "stream_tunings_ingest": V.TUNINGS_TYPED_MINUTES_SQL,
    "tunings_repeat_audit": V.TUNINGS_REPEAT_AUDIT_SQL,
    "telecast_field_split": V.TELECAST_FIELD_SPLIT_SQL,
    "telecast_rejected_lines": V.TELECAST_REJECTED_LINES_SQL,
    "telecast_text_ingest": V.TELECAST_TEXT_INGEST_SQL,
    "viewer_latest_snapshot": V.VIEWER_LATEST_SNAPSHOT_SQL,
    "viewer_history": V.VIEWER_HISTORY_SQL,
    "program_daypart_lift": V.PROGRAM_DAYPART_LIFT_SQL,
    "viewing_star_point_in_time": V.VIEWING_STAR_POINT_IN_TIME_SQL,
    "live_minutes_drivers": V.LIVE_MINUTES_DRIVERS_SQL,
    "telecast_audience_share": V.TELECAST_AUDIENCE_SHARE_SQL,
    "program_audience_overlap": V.PROGRAM_AUDIENCE_OVERLAP_SQL,
    "program_audience_profile": V.PROGRAM_AUDIENCE_PROFILE_SQL,
    "viewer_key_conflicts": V.VIEWER_KEY_CONFLICTS_SQL,
    "viewing_star_load": V.VIEWING_STAR_LOAD_SQL,
    "viewing_join_audit": V.VIEWING_JOIN_AUDIT_SQL,
    "viewing_dimension_profile": V.VIEWING_DIMENSION_PROFILE_SQL,
    "top_groups_per_dimension": V.TOP_GROUPS_PER_DIMENSION_SQL,
    "viewing_dimension_stats": V.VIEWING_DIMENSION_STATS_SQL,
    "live_minutes_by_daypart": V.LIVE_MINUTES_BY_DAYPART_SQL,
    "live_minutes_stats_by_age": V.LIVE_MINUTES_STATS_BY_AGE_SQL,
    "live_minutes_stats_by_weight": V.LIVE_MINUTES_STATS_BY_WEIGHT_SQL,
    "live_minutes_age_trend": V.LIVE_MINUTES_AGE_TREND_SQL,
    "live_minutes_weight_trend": V.LIVE_MINUTES_WEIGHT_TREND_SQL,
    "daypart_source_grouping_sets": V.DAYPART_SOURCE_GROUPING_SETS_SQL,
    "program_reach": V.PROGRAM_REACH_SQL,
    "time_shift_lift_by_program": V.TIME_SHIFT_LIFT_BY_PROGRAM_SQL,
    "person_viewing_totals": V.PERSON_VIEWING_TOTALS_SQL,
    "top_programs_by_minutes": V.TOP_PROGRAMS_BY_MINUTES_SQL,
    "stream_live_minutes_by_program": V.STREAM_LIVE_MINUTES_BY_PROGRAM_SQL,
    "stream_daily_reported_minutes": V.STREAM_DAILY_REPORTED_MINUTES_SQL,
    "stream_sliding_report_counts": V.STREAM_SLIDING_REPORT_COUNTS_SQL,
    "stream_late_reports_by_day": V.STREAM_LATE_REPORTS_BY_DAY_SQL,
}
