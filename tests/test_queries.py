"""Check that each job with reference SQL matches it on the race, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from trailflow.queries import (
    audits,
    audits_sql,
    ingestion,
    ingestion_sql,
    layers,
    layers_sql,
    learning,
    learning_sql,
    live,
    live_sql,
    people,
    people_sql,
    results,
    results_sql,
    workflows,
    workflows_sql,
)

REFERENCE_SQL = {
    ingestion.json_checkins_read: ingestion_sql.JSON_CHECKINS_SQL,
    ingestion.json_field_census: ingestion_sql.JSON_FIELD_CENSUS_SQL,
    ingestion.roster_upsert: ingestion_sql.UPSERTED_ROSTER_SQL,
    ingestion.roster_history: ingestion_sql.ROSTER_HISTORY_SQL,
    layers.checkpoint_map: layers_sql.CHECKPOINT_MAP_SQL,
    layers.runner_roster: layers_sql.RUNNER_ROSTER_SQL,
    layers.corrected_scans: layers_sql.CORRECTED_SCANS_SQL,
    layers.sheet_clock_times: layers_sql.SHEET_CLOCK_TIMES_SQL,
    layers.sheet_scans: layers_sql.SHEET_SCANS_SQL,
    layers.silver_all_routes: layers_sql.SILVER_ALL_ROUTES_SQL,
    layers.silver_by_route: layers_sql.SILVER_BY_ROUTE_SQL,
    layers.silver_strict: layers_sql.SILVER_STRICT_SQL,
    layers.silver_incremental_upsert: layers_sql.SILVER_BY_BATCH_SQL,
    layers.silver_route_refresh: layers_sql.REFRESHED_SILVER_SQL,
    layers.silver_sorted_export: layers_sql.SORTED_SILVER_SQL,
    layers.gold_timelines: layers_sql.GOLD_TIMELINES_SQL,
    layers.gold_all_routes: layers_sql.ALL_ROUTE_TIMELINES_SQL,
    layers.runner_timelines: layers_sql.RUNNER_TIMELINES_SQL,
    layers.timeline_changes: layers_sql.TIMELINE_CHANGES_SQL,
    workflows.medallion_restart: workflows_sql.STORED_ROW_COUNTS_SQL,
    workflows.step_entry_point: workflows_sql.CALL_OUTCOMES_SQL,
    workflows.route_dispatch: workflows_sql.ROUTE_OUTCOMES_SQL,
    audits.correction_report: audits_sql.CORRECTION_REPORT_SQL,
    audits.correction_summary: audits_sql.CORRECTION_SUMMARY_SQL,
    audits.scan_status_matrix: audits_sql.SCAN_STATUS_MATRIX_SQL,
    audits.merged_scans_audit: audits_sql.MERGE_AUDIT_SQL,
    audits.source_reconciliation: audits_sql.SOURCE_RECONCILIATION_SQL,
    audits.sheet_rejects: audits_sql.SHEET_REJECTS_SQL,
    audits.sheet_repairs: audits_sql.SHEET_REPAIRS_SQL,
    audits.sheet_conflicts: audits_sql.SHEET_CONFLICTS_SQL,
    audits.sheet_bib_suggestions: audits_sql.BIB_SUGGESTIONS_SQL,
    audits.sheet_scanner_gaps: audits_sql.SHEET_SCANNER_GAPS_SQL,
    audits.device_clock_offsets: audits_sql.DEVICE_CLOCK_OFFSETS_SQL,
    audits.clock_adjusted_scans: audits_sql.CLOCK_ADJUSTED_SCANS_SQL,
    audits.device_upload_lag: audits_sql.DEVICE_UPLOAD_LAG_SQL,
    audits.scan_bursts: audits_sql.SCAN_BURSTS_SQL,
    audits.orphan_references: audits_sql.DANGLING_VALUES_SQL,
    audits.bib_conflicts: audits_sql.BIB_CONFLICTS_SQL,
    audits.registration_clusters: audits_sql.REGISTRATION_CLUSTERS_SQL,
    audits.missed_checkpoints: audits_sql.MISSED_CHECKPOINTS_SQL,
    audits.backward_times: audits_sql.BACKWARD_TIMES_SQL,
    audits.route_switchers: audits_sql.ROUTE_SWITCHERS_SQL,
    audits.implausible_legs: audits_sql.IMPLAUSIBLE_LEGS_SQL,
    audits.cutoff_breaches: audits_sql.CUTOFF_BREACHES_SQL,
    results.route_results: results_sql.ROUTE_RESULTS_SQL,
    results.age_group_podiums: results_sql.AGE_GROUP_PODIUMS_SQL,
    results.runner_last_seen: results_sql.LAST_SEEN_SQL,
    results.participation_cube: results_sql.PARTICIPATION_CUBE_SQL,
    results.leg_splits: results_sql.LEG_SPLITS_SQL,
    results.stage_positions: results_sql.STAGE_POSITIONS_SQL,
    results.leg_overtakes: results_sql.LEG_OVERTAKES_SQL,
    results.split_matrix: results_sql.SPLIT_MATRIX_SQL,
    results.estimated_passages: results_sql.ESTIMATED_PASSAGES_SQL,
    results.course_funnel: results_sql.COURSE_FUNNEL_SQL,
    results.place_throughput: results_sql.PLACE_THROUGHPUT_SQL,
    results.leg_occupancy: results_sql.LEG_OCCUPANCY_SQL,
    results.companion_pairs: results_sql.COMPANION_PAIRS_SQL,
    results.running_groups: results_sql.RUNNING_GROUPS_SQL,
    people.user_city_summary: people_sql.CITY_SUMMARY_SQL,
    people.logins_per_user_month: people_sql.MONTHLY_LOGINS_SQL,
    people.runner_age_bands: people_sql.AGE_BANDS_SQL,
    people.city_age_stats: people_sql.CITY_AGE_STATS_SQL,
    people.customer_orders_join: people_sql.CUSTOMER_ORDERS_SQL,
    learning.runner_pace_ratings: learning_sql.PACE_RATINGS_SQL,
    live.stream_priority_merge: live_sql.PRIORITY_MERGE_SQL,
    live.stream_live_timelines: live_sql.LIVE_TIMELINES_SQL,
    live.stream_checkpoint_load: live_sql.CHECKPOINT_LOAD_SQL,
    live.stream_device_sessions: live_sql.DEVICE_SESSIONS_SQL,
    live.stream_live_leaders: live_sql.LEADERS_SQL,
    live.stream_overdue_runners: live_sql.OVERDUE_PASSAGES_SQL,
}
QUERIES_WITHOUT_SQL = (
    ingestion.bronze_ingest,
    ingestion.bronze_rescued_values,
    ingestion.workbook_sheet_rows,
    ingestion.source_file_quarantine,
    workflows.medallion_from_files,
    audits.approx_hot_scan_keys,
    results.approx_place_visitors,
    results.approx_leg_percentiles,
    learning.finish_time_forecast,
    learning.dropout_risk,
    learning.pacing_clusters,
    learning.suspicious_runner_scores,
    live.stream_bronze_checkins,
    live.stream_wrong_route_alerts,
)

# The edge-case dataset also runs in a different time zone, with auto-broadcast off to exercise large-table joins.
SETTINGS = {
    "race_dir": {"spark.sql.ansi.enabled": "false"},
    "awkward_dir": {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future for each selected case. Query planning dominates these small jobs, so they run concurrently."""

    def run_job(job, data_dir: str, spark_conf: dict[str, str]):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        return job(session, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["job"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(6)
    yield {
        (job, dataset): pool.submit(
            run_job, job, request.getfixturevalue(dataset), SETTINGS[dataset]
        )
        for job, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL)
@pytest.mark.parametrize("tables", SETTINGS)
def test_job_matches_reference_sql(request, outcomes, job, tables):
    expected = run_sql(request.getfixturevalue(tables), REFERENCE_SQL[job])
    actual = outcomes[job, tables].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert actual.num_rows or tables == "empty_dir"


@pytest.mark.parametrize("job", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    outcomes, job, tables
):
    assert outcomes[job, tables].result().num_rows == 0
