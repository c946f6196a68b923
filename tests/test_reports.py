"""Raw-layer views, operational reports and layer checks against reference SQL."""

import pytest

from frota import jobs
from frota.operators import analytics_sql, marts_sql
from tests.compare import assert_same, duck

CASES = [
    ("bronze_typed", jobs.bronze_typed, analytics_sql.BRONZE_TYPED_SQL),
    ("clean_rejects", jobs.clean_rejects, analytics_sql.CLEAN_REJECTS_SQL),
    ("check_geofence", jobs.check_geofence, analytics_sql.CHECK_GEOFENCE_SQL),
    ("load_summary", jobs.load_summary, analytics_sql.LOAD_SUMMARY_SQL),
    ("capture_lag_report", jobs.capture_lag_report, analytics_sql.CAPTURE_LAG_REPORT_SQL),
    ("repeated_captures", jobs.repeated_captures, analytics_sql.REPEATED_CAPTURES_SQL),
    ("plate_conflicts", jobs.plate_conflicts, analytics_sql.PLATE_CONFLICTS_SQL),
    ("trailing_window", jobs.trailing_window, analytics_sql.TRAILING_WINDOW_SQL),
    ("hourly_local_time", jobs.hourly_local_time, analytics_sql.HOURLY_LOCAL_TIME_SQL),
    ("latest_snapshot", jobs.latest_snapshot, analytics_sql.LATEST_SNAPSHOT_SQL),
    ("vehicle_daily_rollup", jobs.vehicle_daily_rollup, analytics_sql.VEHICLE_DAILY_ROLLUP_SQL),
    ("line_hourly_metrics", jobs.line_hourly_metrics, analytics_sql.LINE_HOURLY_METRICS_SQL),
    ("day_type_profile", jobs.day_type_profile, analytics_sql.DAY_TYPE_PROFILE_SQL),
    ("trip_duration_mix", jobs.trip_duration_mix, analytics_sql.TRIP_DURATION_MIX_SQL),
    ("fleet_class_summary", jobs.fleet_class_summary, analytics_sql.FLEET_CLASS_SUMMARY_SQL),
    ("speed_band_by_line", jobs.speed_band_by_line, analytics_sql.SPEED_BAND_BY_LINE_SQL),
    ("geofence_by_line", jobs.geofence_by_line, analytics_sql.GEOFENCE_BY_LINE_SQL),
    ("daily_fleet_summary", jobs.daily_fleet_summary, analytics_sql.DAILY_FLEET_SUMMARY_SQL),
    ("vehicle_state_history", jobs.vehicle_state_history, analytics_sql.VEHICLE_STATE_HISTORY_SQL),
    ("table_profile", jobs.table_profile, analytics_sql.TABLE_PROFILE_SQL),
    ("route_changes", jobs.route_changes, analytics_sql.ROUTE_CHANGES_SQL),
    ("validate_layers", jobs.validate_layers, analytics_sql.VALIDATE_LAYERS_SQL),
    ("stream_hourly_refresh", jobs.stream_hourly_refresh, marts_sql.HOURLY_COMPACT_SQL),
    ("stream_line_dimension", jobs.stream_line_dimension, marts_sql.LINES_COMPACT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, which, name, job, sql, sf001, odd_dir):
    data_dir = sf001 if which == "sf0.01" else odd_dir
    expected = duck(data_dir, sql)
    assert_same(job(spark, data_dir), expected, rel=1e-9, abs_=1e-9)
