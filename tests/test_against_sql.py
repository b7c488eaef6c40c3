"""Every query with a reference SQL statement gives the same rows as DuckDB."""

from __future__ import annotations

import pytest

from blotter.plans import (case_reports, case_reports_sql, checks, checks_sql, history_jobs, history_sql, incremental_jobs, incremental_sql,
                           patrol_reports, patrol_reports_sql, pipeline, pipeline_sql, reports, reports_sql, risk_reports, star_sql,
                           warehouse_jobs)
from tests.compare import assert_same, duckdb_over

CASES = {
    "feed_header_check": (warehouse_jobs.check_feed_headers, star_sql.FEED_HEADER_CHECK_SQL),
    "feed_load_gate": (warehouse_jobs.gate_feed_files, star_sql.FEED_LOAD_GATE_SQL),
    "raw_crime_load": (warehouse_jobs.load_raw_incidents, star_sql.RAW_CRIME_LOAD_SQL),
    "stg_crime": (warehouse_jobs.build_staging, star_sql.STG_CRIME_SQL),
    "dim_area": (warehouse_jobs.build_dim_area, star_sql.DIM_AREA_SQL),
    "dim_crime_type": (warehouse_jobs.build_dim_crime_type, star_sql.DIM_CRIME_TYPE_SQL),
    "dim_status": (warehouse_jobs.build_dim_status, star_sql.DIM_STATUS_SQL),
    "dim_victim": (warehouse_jobs.build_dim_victim, star_sql.DIM_VICTIM_SQL),
    "fact_crime": (warehouse_jobs.build_fact, star_sql.FACT_CRIME_SQL),
    "incidents_by_area_year": (warehouse_jobs.count_incidents_by_area_year, star_sql.INCIDENTS_BY_AREA_YEAR_SQL),
    "top_offences_by_area": (reports.report_top_offences_by_area, reports_sql.TOP_OFFENCES_BY_AREA_SQL),
    "top_offences_list_by_area": (reports.report_top_offences_list_by_area,
                                  reports_sql.TOP_OFFENCES_LIST_BY_AREA_SQL),
    "latest_incidents_preview": (reports.report_latest_incidents, reports_sql.LATEST_INCIDENTS_PREVIEW_SQL),
    "incident_addresses": (reports.report_incident_addresses, reports_sql.INCIDENT_ADDRESSES_SQL),
    "incidents_by_premises_year": (reports.report_premises_by_year, reports_sql.INCIDENTS_BY_PREMISES_YEAR_SQL),
    "weapon_use_by_category": (reports.report_weapon_use, reports_sql.WEAPON_USE_BY_CATEGORY_SQL),
    "repeat_addresses_two_years": (reports.report_repeat_addresses, reports_sql.REPEAT_ADDRESSES_TWO_YEARS_SQL),
    "new_addresses_2026": (reports.report_new_addresses, reports_sql.NEW_ADDRESSES_2026_SQL),
    "incidents_by_weekday_hour": (reports.report_weekday_hour, reports_sql.INCIDENTS_BY_WEEKDAY_HOUR_SQL),
    "monthly_trend_by_category": (reports.report_monthly_trend, reports_sql.MONTHLY_TREND_BY_CATEGORY_SQL),
    "reporting_delay_distribution": (reports.report_reporting_delays, reports_sql.REPORTING_DELAY_DISTRIBUTION_SQL),
    "mocode_frequency": (reports.report_mocode_frequency, reports_sql.MOCODE_FREQUENCY_SQL),
    "area_rolling_28_day_counts": (reports.report_rolling_area_counts, reports_sql.AREA_ROLLING_28_DAY_COUNTS_SQL),
    "incidents_by_hour": (reports.report_hourly_counts, reports_sql.INCIDENTS_BY_HOUR_SQL),
    "daily_incident_counts": (reports.report_daily_counts, reports_sql.DAILY_INCIDENT_COUNTS_SQL),
    "incidents_in_date_range": (reports.report_incidents_in_range, reports_sql.INCIDENTS_IN_DATE_RANGE_SQL),
    "no_future_dates": (reports.report_future_dates, reports_sql.NO_FUTURE_DATES_SQL),
    "offence_label_drift": (reports.report_offence_label_drift, reports_sql.OFFENCE_LABEL_DRIFT_SQL),
    "repeated_lines_report": (reports.report_repeated_lines, reports_sql.REPEATED_LINES_REPORT_SQL),
    "file_arrival_lateness": (reports.report_late_files, reports_sql.FILE_ARRIVAL_LATENESS_SQL),
    "feed_freshness": (reports.report_feed_freshness, reports_sql.FEED_FRESHNESS_SQL),
    "unparseable_values": (reports.report_unparseable_values, reports_sql.UNPARSEABLE_VALUES_SQL),
    "feed_profile": (reports.report_feed_profile, reports_sql.FEED_PROFILE_SQL),
    "dropped_rows_by_reason": (reports.report_row_accounting, reports_sql.DROPPED_ROWS_BY_REASON_SQL),
    "report_revision_summary": (reports.report_revision_summary, reports_sql.REPORT_REVISION_SUMMARY_SQL),
    "report_status_trail": (reports.report_status_trail, reports_sql.REPORT_STATUS_TRAIL_SQL),
    "victim_demographics_report": (reports.report_victim_demographics, reports_sql.VICTIM_DEMOGRAPHICS_REPORT_SQL),
    "status_mix_by_area_year": (reports.report_status_mix, reports_sql.STATUS_MIX_BY_AREA_YEAR_SQL),
    "period_comparison": (patrol_reports.report_period_comparison, patrol_reports_sql.PERIOD_COMPARISON_SQL),
    "revision_field_changes": (patrol_reports.report_field_changes, patrol_reports_sql.REVISION_FIELD_CHANGES_SQL),
    "repeat_incident_series": (patrol_reports.report_incident_series, patrol_reports_sql.REPEAT_INCIDENT_SERIES_SQL),
    "street_hot_spots": (patrol_reports.report_street_hot_spots, patrol_reports_sql.STREET_HOT_SPOTS_SQL),
    "linked_by_method": (patrol_reports.report_linked_by_method, patrol_reports_sql.LINKED_BY_METHOD_SQL),
    "unconfirmed_cases": (case_reports.reconcile_cases, case_reports_sql.CASE_FEED_RECONCILIATION_SQL),
    "case_milestones": (case_reports.build_case_milestones, case_reports_sql.FACT_CASE_MILESTONES_SQL),
    "nowcast": (risk_reports.report_nowcast, case_reports_sql.INCIDENT_NOWCAST_SQL),
    "near_repeats": (risk_reports.report_near_repeats, case_reports_sql.NEAR_REPEAT_RISK_SQL),
    "staging_rule_checks": (checks.run_staging_rule_checks, checks_sql.STAGING_RULE_CHECKS_SQL),
    "mart_rule_checks": (checks.run_mart_rule_checks, checks_sql.MART_RULE_CHECKS_SQL),
    "referential_integrity": (checks.run_referential_integrity, checks_sql.REFERENTIAL_INTEGRITY_SQL),
    "unique_violations": (checks.run_unique_violations, checks_sql.UNIQUE_VIOLATIONS_SQL),
    "victim_sex_accepted_values": (checks.run_victim_sex_values, checks_sql.VICTIM_SEX_ACCEPTED_VALUES_SQL),
    "accepted_range_violations": (checks.run_accepted_range_violations, checks_sql.ACCEPTED_RANGE_VIOLATIONS_SQL),
    "relationship_orphans": (checks.run_relationship_orphans, checks_sql.RELATIONSHIP_ORPHANS_SQL),
    "feed_null_violations": (checks.run_feed_null_violations, checks_sql.FEED_NULL_VIOLATIONS_SQL),
    "check_verdicts": (checks.run_check_verdicts, checks_sql.CHECK_VERDICTS_SQL),
    "stored_failures": (checks.run_stored_failures, checks_sql.STORED_FAILURES_SQL),
    "enforce_fact_contract": (checks.run_enforce_fact_contract, checks_sql.ENFORCE_FACT_CONTRACT_SQL),
    "append_batch": (incremental_jobs.append_batch, incremental_sql.APPEND_BATCH_SQL),
    "delete_insert_batch": (incremental_jobs.delete_insert_batch, incremental_sql.DELETE_INSERT_BATCH_SQL),
    "merge_status_batch": (incremental_jobs.merge_status_batch, incremental_sql.MERGE_STATUS_BATCH_SQL),
    "insert_overwrite_batch": (incremental_jobs.insert_overwrite_batch, incremental_sql.INSERT_OVERWRITE_BATCH_SQL),
    "schema_change_ignore": (incremental_jobs.schema_change_ignore, incremental_sql.SCHEMA_CHANGE_IGNORE_SQL),
    "schema_change_append_columns": (incremental_jobs.schema_change_append_columns,
                                     incremental_sql.SCHEMA_CHANGE_APPEND_COLUMNS_SQL),
    "schema_change_sync_columns": (incremental_jobs.schema_change_sync_columns,
                                   incremental_sql.SCHEMA_CHANGE_SYNC_COLUMNS_SQL),
    "incremental_microbatch_by_day": (incremental_jobs.incremental_microbatch_by_day,
                                      incremental_sql.INCREMENTAL_MICROBATCH_BY_DAY_SQL),
    "case_change_set": (history_jobs.case_change_set, history_sql.CASE_CHANGE_SET_SQL),
    "case_snapshot_key_check": (history_jobs.case_snapshot_key_check, history_sql.CASE_SNAPSHOT_KEY_CHECK_SQL),
    "warehouse_load": (pipeline.load_warehouse, pipeline_sql.WAREHOUSE_LOAD_SQL),
    "refresh_area_year_summary": (pipeline.refresh_area_year_summary, pipeline_sql.REFRESH_AREA_YEAR_SUMMARY_SQL),
    "incident_wide_view": (pipeline.publish_wide_view, pipeline_sql.INCIDENT_WIDE_VIEW_SQL),
    "clone_fact_table": (pipeline.clone_fact_table, pipeline_sql.CLONE_FACT_TABLE_SQL),
    "hour_band_function": (pipeline.incidents_by_hour_band, pipeline_sql.HOUR_BAND_FUNCTION_SQL),
}

#: Queries over the feed itself, also checked on the tables with nulls and repeats.
FEED_LEVEL = ("feed_header_check", "feed_load_gate", "repeated_lines_report", "file_arrival_lateness",
              "feed_freshness", "unparseable_values", "feed_profile", "dropped_rows_by_reason",
              "feed_null_violations", "case_change_set", "case_snapshot_key_check")


@pytest.fixture(scope="module")
def small_db(sf_small):
    return duckdb_over(sf_small)


@pytest.fixture(scope="module")
def odd_db(odd):
    return duckdb_over(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, sf_small, small_db, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_small), small_db, sql)


@pytest.mark.parametrize("name", FEED_LEVEL)
def test_odd_tables(spark, odd, odd_db, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd_db, sql)
