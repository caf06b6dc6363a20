"""Each job against reference SQL run by DuckDB over the same tables (sf0.01 and the odd-row copy)."""

import os

import pytest

from casework import jobs
from casework.operators import (
    cleaning, dedup, dimensions, follow_ups, history, lifecycle, locations, outlook, quality, reconciliation, reports,
)
from casework.plans import partial, refresh, run_log, scheduled
from casework.sources import api_replay
from casework.streaming import extracts
from tests.oracle import assert_same_rows

PAIRS = [
    (jobs.stage_requests, cleaning.STAGED_REQUESTS_SQL),
    (jobs.quarantine_rejects, cleaning.QUARANTINE_REJECTS_SQL),
    (jobs.filter_funnel, cleaning.FILTER_FUNNEL_SQL),
    (jobs.collapse_repeats, dedup.COLLAPSE_REPEATS_SQL),
    (jobs.lifecycle_columns, lifecycle.LIFECYCLE_COLUMNS_SQL),
    (jobs.refresh_open_ages, lifecycle.REFRESHED_OPEN_AGES_SQL),
    (jobs.calendar_dimension, dimensions.CALENDAR_DIMENSION_SQL),
    (jobs.calendar_dimension_sunday, dimensions.SUNDAY_CALENDAR_SQL),
    (jobs.area_dimension, dimensions.AREA_DIMENSION_SQL),
    (jobs.area_dimension_legacy, dimensions.AREA_DIMENSION_LEGACY_SQL),
    (jobs.replace_from_cutoff, history.REPLACE_FROM_CUTOFF_SQL),
    (jobs.retention_window, history.RETENTION_WINDOW_SQL),
    (jobs.refresh_impact, history.REFRESH_IMPACT_SQL),
    (jobs.weekly_refresh, history.REPLACE_FROM_CUTOFF_SQL),
    (jobs.snapshot_backup, "SELECT * FROM fact_history"),
    (jobs.initial_load, lifecycle.LIFECYCLE_COLUMNS_SQL),
    (jobs.full_rebuild, refresh.FULL_REBUILD_SQL),
    (jobs.catalog_check, quality.CATALOG_CHECK_SQL),
    (jobs.duplicate_records, quality.DUPLICATE_RECORDS_SQL),
    (jobs.status_contradictions, quality.STATUS_CONTRADICTIONS_SQL),
    (jobs.derived_field_check, quality.DERIVED_FIELD_CHECK_SQL),
    (jobs.area_join_gaps, quality.AREA_JOIN_GAPS_SQL),
    (jobs.requests_since, quality.REQUESTS_SINCE_SQL),
    (jobs.quick_close_share, quality.QUICK_CLOSE_SHARE_SQL),
    (jobs.closed_date_drift, quality.CLOSED_DATE_DRIFT_SQL),
    (jobs.repeat_report_rate, quality.REPEAT_REPORT_RATE_SQL),
    (jobs.weekday_hour_profile, quality.WEEKDAY_HOUR_PROFILE_SQL),
    (jobs.repeat_hotspots, quality.REPEAT_HOTSPOTS_SQL),
    (jobs.star_view, reports.STAR_VIEW_SQL),
    (jobs.unique_requests, reports.UNIQUE_REQUESTS_SQL),
    (jobs.category_breakdown, reports.CATEGORY_BREAKDOWN_SQL),
    (jobs.side_category_cube, reports.SIDE_CATEGORY_CUBE_SQL),
    (jobs.volume_trend, reports.VOLUME_TREND_SQL),
    (jobs.seasonality, reports.SEASONALITY_SQL),
    (jobs.geographic_ranking, reports.GEOGRAPHIC_RANKING_SQL),
    (jobs.requests_per_capita, reports.REQUESTS_PER_CAPITA_SQL),
    (jobs.per_capita_by_area, reports.PER_CAPITA_BY_AREA_SQL),
    (jobs.top_category_per_side, reports.TOP_CATEGORY_PER_SIDE_SQL),
    (jobs.avg_completion_time, reports.AVG_COMPLETION_TIME_SQL),
    (jobs.monthly_completion_time, reports.MONTHLY_COMPLETION_TIME_SQL),
    (jobs.year_over_year, reports.YEAR_OVER_YEAR_SQL),
    (jobs.volume_spikes, reports.VOLUME_SPIKES_SQL),
    (jobs.contribution_share, reports.CONTRIBUTION_SHARE_SQL),
    (jobs.change_drivers, reports.CHANGE_DRIVERS_SQL),
    (jobs.year_to_date_comparison, reports.YEAR_TO_DATE_COMPARISON_SQL),
    (jobs.open_backlog, reports.OPEN_BACKLOG_SQL),
    (jobs.multi_category_share, reports.MULTI_CATEGORY_SHARE_SQL),
    (jobs.api_page_audit, api_replay.API_PAGE_AUDIT_SQL),
    (jobs.extract_requests, api_replay.EXTRACT_REQUESTS_SQL),
    (jobs.scheduled_run, scheduled.SCHEDULED_RUN_SQL),
    (jobs.latest_extract, extracts.LATEST_EXTRACT_SQL),
    (jobs.completion_sla_share, reports.COMPLETION_SLA_SHARE_SQL),
    (jobs.origin_mix, quality.ORIGIN_MIX_SQL),
    (jobs.department_workload, extracts.DEPARTMENT_WORKLOAD_SQL),
    (jobs.status_reversals, extracts.STATUS_REVERSALS_SQL),
    (jobs.area_completion_ranking, reports.AREA_COMPLETION_RANKING_SQL),
    (jobs.request_version_history, extracts.REQUEST_VERSION_HISTORY_SQL),
    (jobs.open_backlog_trend, extracts.OPEN_BACKLOG_TREND_SQL),
    (jobs.refresh_run_log, run_log.REFRESH_RUN_LOG_SQL),
    (jobs.fact_reconciliation, run_log.FACT_RECONCILIATION_SQL),
    (jobs.recategorise_history, reconciliation.RECATEGORISE_HISTORY_SQL),
    (jobs.recover_locations, locations.RECOVER_LOCATIONS_SQL),
    (jobs.reported_again, follow_ups.REPORTED_AGAIN_SQL),
    (jobs.refresh_partial_extract, partial.REFRESH_PARTIAL_EXTRACT_SQL),
    (jobs.time_to_close_curve, outlook.TIME_TO_CLOSE_CURVE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", [p for p in PAIRS if p[0] in (
    jobs.stage_requests, jobs.quick_close_share, jobs.requests_since, jobs.weekly_refresh, jobs.extract_requests,
)], ids=lambda p: getattr(p, "__name__", "sql"))
def test_results_ignore_session_time_zone(spark, data_root, job, sql):
    """Zone-less timestamps: durations and bounds must not move with a daylight-saving session zone."""
    root = os.path.join(data_root, "sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert_same_rows(job(spark, root), sql, root)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
