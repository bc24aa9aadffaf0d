"""Check that every job expressible in SQL returns exactly the result of its reference query."""

import math

import pytest

from curbcast.plans import (
    analysis,
    analysis_sql,
    arima,
    arima_sql,
    baselines,
    baselines_sql,
    dashboard,
    dashboard_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    maintenance,
    maintenance_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
)
from curbcast.session import tuned
from tests.support import assert_same_rows, run_sql, sound_plans

SQL_BY_JOB = {
    ingest.landing_audit: ingest_sql.LANDING_AUDIT,
    ingest.raw_yearly_load: ingest_sql.RAW_YEARLY_LOAD,
    ingest.declared_schema_scan: ingest_sql.DECLARED_SCHEMA_SCAN,
    ingest.raw_union_widened: ingest_sql.RAW_UNION_WIDENED,
    ingest.trip_table_build: ingest_sql.TRIP_TABLE_BUILD,
    ingest.trip_range_scan: ingest_sql.TRIP_RANGE_SCAN,
    ingest.trip_validation: ingest_sql.TRIP_VALIDATION,
    quality.monthly_coverage: quality_sql.MONTHLY_COVERAGE,
    quality.schema_drift_report: quality_sql.SCHEMA_DRIFT_REPORT,
    quality.late_row_report: quality_sql.LATE_ROW_REPORT,
    quality.repeated_trip_audit: quality_sql.REPEATED_TRIP_AUDIT,
    quality.timeline_holes: quality_sql.TIMELINE_HOLES,
    quality.mirror_reconciliation: quality_sql.MIRROR_RECONCILIATION,
    quality.mirror_lag_damage: quality_sql.MIRROR_LAG_DAMAGE,
    features.bucket_counts: features_sql.BUCKET_COUNTS,
    features.dense_hourly_panel: features_sql.DENSE_HOURLY_PANEL,
    features.busy_zone_selection: features_sql.BUSY_ZONE_SELECTION,
    features.volume_floor_audit: features_sql.VOLUME_FLOOR_AUDIT,
    features.zone_attribute_join: features_sql.ZONE_ATTRIBUTE_JOIN,
    features.holiday_calendar_days: features_sql.HOLIDAY_CALENDAR_DAYS,
    features.hourly_feature_table: features_sql.HOURLY_FEATURE_TABLE,
    features.weather_feature_table: features_sql.WEATHER_FEATURE_TABLE,
    features.day_ahead_feature_table: features_sql.DAY_AHEAD_FEATURE_TABLE,
    features.point_in_time_features: features_sql.POINT_IN_TIME_FEATURES,
    features.training_frame_export: features_sql.TRAINING_FRAME_EXPORT,
    features.zone_category_codes: features_sql.ZONE_CATEGORY_CODES,
    analysis.feature_drift_profile: analysis_sql.FEATURE_DRIFT_PROFILE,
    analysis.zone_sparsity_profile: analysis_sql.ZONE_SPARSITY_PROFILE,
    analysis.holiday_demand_effect: analysis_sql.HOLIDAY_DEMAND_EFFECT,
    analysis.rain_demand_effect: analysis_sql.RAIN_DEMAND_EFFECT,
    analysis.lag_autocorrelation: analysis_sql.LAG_AUTOCORRELATION,
    analysis.seasonal_decomposition: analysis_sql.SEASONAL_DECOMPOSITION,
    analysis.demand_quantiles: analysis_sql.DEMAND_QUANTILES,
    baselines.naive_baseline_errors: baselines_sql.NAIVE_BASELINE_ERRORS,
    baselines.seasonal_naive_forecast: baselines_sql.SEASONAL_NAIVE_FORECAST,
    baselines.wape_by_zone: baselines_sql.WAPE_BY_ZONE,
    baselines.wape_overall: baselines_sql.WAPE_OVERALL,
    baselines.wape_summary: baselines_sql.WAPE_SUMMARY,
    baselines.zone_scorecard: baselines_sql.ZONE_SCORECARD,
    baselines.mase_by_zone: baselines_sql.MASE_BY_ZONE,
    baselines.forecaster_comparison: baselines_sql.FORECASTER_COMPARISON,
    baselines.error_by_calendar_segment: baselines_sql.ERROR_BY_CALENDAR_SEGMENT,
    baselines.error_by_volume_tier: baselines_sql.ERROR_BY_VOLUME_TIER,
    baselines.borough_error_rollup: baselines_sql.BOROUGH_ERROR_ROLLUP,
    baselines.forecast_intervals: baselines_sql.FORECAST_INTERVALS,
    baselines.rolling_origin_backtest: baselines_sql.ROLLING_ORIGIN_BACKTEST,
    baselines.sparse_zone_forecast: baselines_sql.SPARSE_ZONE_FORECAST,
    arima.arima_fixed_order_forecast: arima_sql.ARIMA_FIXED_ORDER_FORECAST,
    dashboard.zone_list: dashboard_sql.ZONE_LIST,
    dashboard.climatology_profile: dashboard_sql.CLIMATOLOGY_PROFILE,
    dashboard.typical_demand_lookup: dashboard_sql.TYPICAL_DEMAND_LOOKUP,
    dashboard.typical_day_curve: dashboard_sql.TYPICAL_DAY_CURVE,
    maintenance.mirror_backfill: maintenance_sql.MIRROR_BACKFILL,
    maintenance.hourly_counts_merge: maintenance_sql.HOURLY_COUNTS_MERGE,
    maintenance.feature_table_refresh: maintenance_sql.FEATURE_TABLE_REFRESH,
    maintenance.forecast_table_upsert: maintenance_sql.FORECAST_TABLE_UPSERT,
    streams.stream_trip_ingest: streams_sql.STREAM_TRIP_INGEST,
    streams.stream_hourly_counts: streams_sql.STREAM_HOURLY_COUNTS,
    streams.stream_next_hour_features: streams_sql.STREAM_NEXT_HOUR_FEATURES,
    streams.stream_error_monitor: streams_sql.STREAM_ERROR_MONITOR,
    streams.stream_demand_lookup: streams_sql.STREAM_DEMAND_LOOKUP,
}

# Jobs not listed here read the raw trips once. Jobs that process each year separately have five scans per read.
# The last three are unbounded because they cache their input, and a cached scan appears in the plan at every use.
EXPECTED_TRIP_SCANS = {
    ingest.raw_yearly_load: 10,
    ingest.raw_union_widened: 6,
    ingest.trip_table_build: 10,
    ingest.trip_range_scan: 10,
    ingest.trip_validation: 15,
    quality.schema_drift_report: 5,
    quality.repeated_trip_audit: 5,
    maintenance.mirror_backfill: 2,
    maintenance.hourly_counts_merge: math.inf,
    maintenance.feature_table_refresh: math.inf,
    maintenance.forecast_table_upsert: math.inf,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_on_sample_data(spark, sample_dir, job):
    assert_same_rows(job(spark, sample_dir), run_sql(SQL_BY_JOB[job], sample_dir))


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_on_edge_cases_without_auto_broadcast(spark, awkward_dir, job):
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), sound_plans(
        EXPECTED_TRIP_SCANS.get(job, 1)
    ):
        assert_same_rows(job(spark, awkward_dir), run_sql(SQL_BY_JOB[job], awkward_dir))
