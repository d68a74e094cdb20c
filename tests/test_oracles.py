"""Each job against expected-result SQL run by DuckDB over the same input tables."""

import pytest

from tests import oracle
from tidemark.plans import audit_log, dimensions, employee_jobs, employee_sql, extract, workforce
from tidemark.streaming import jobs as streams

FAST = {
    "not_null_employee_id": (extract.not_null_employee_id, extract.NOT_NULL_EMPLOYEE_ID_SQL),
    "repeated_employee_days": (extract.repeated_employee_days, extract.REPEATED_EMPLOYEE_DAYS_SQL),
    "unexpected_event_types": (audit_log.unexpected_event_types, audit_log.UNEXPECTED_EVENT_TYPES_SQL),
    "orphan_department_rows": (extract.orphan_department_rows, extract.ORPHAN_DEPARTMENT_ROWS_SQL),
    "nonpositive_salaries": (extract.nonpositive_salaries, extract.NONPOSITIVE_SALARIES_SQL),
    "blank_first_names": (extract.blank_first_names, extract.BLANK_FIRST_NAMES_SQL),
    "future_birth_dates": (extract.future_birth_dates, extract.FUTURE_BIRTH_DATES_SQL),
    "orphan_department_ids": (extract.orphan_department_ids, extract.ORPHAN_DEPARTMENT_IDS_SQL),
    "orphan_job_title_ids": (extract.orphan_job_title_ids, extract.ORPHAN_JOB_TITLE_IDS_SQL),
    "stage_employee_types": (extract.stage_employee_types, extract.STAGE_EMPLOYEE_TYPES_SQL),
    "employee_surrogate_keys": (extract.employee_surrogate_keys, extract.EMPLOYEE_SURROGATE_KEYS_SQL),
    "salary_in_dollars": (extract.salary_in_dollars, extract.SALARY_IN_DOLLARS_SQL),
    "latest_record_per_employee": (extract.latest_record_per_employee, extract.LATEST_RECORD_PER_EMPLOYEE_SQL),
    "null_percentage_by_column": (extract.null_percentage_by_column, extract.NULL_PERCENTAGE_BY_COLUMN_SQL),
    "duplicate_employee_day_count": (extract.duplicate_employee_day_count, extract.DUPLICATE_EMPLOYEE_DAY_COUNT_SQL),
    "salary_stats": (extract.salary_stats, extract.SALARY_STATS_SQL),
    "flag_salary_outliers": (extract.flag_salary_outliers, extract.FLAG_SALARY_OUTLIERS_SQL),
    "extract_column_profile": (extract.extract_column_profile, extract.EXTRACT_COLUMN_PROFILE_SQL),
    "daily_extract_quality": (extract.daily_extract_quality, extract.DAILY_EXTRACT_QUALITY_SQL),
    "extract_freshness": (extract.extract_freshness, extract.EXTRACT_FRESHNESS_SQL),
    "store_test_failures": (extract.store_test_failures, extract.STORE_TEST_FAILURES_SQL),
    "rows_per_ms": (audit_log.rows_per_ms, audit_log.ROWS_PER_MS_SQL),
    "audit_log_ids": (audit_log.audit_log_ids, audit_log.AUDIT_LOG_IDS_SQL),
    "start_end_event_gap": (audit_log.start_end_event_gap, audit_log.START_END_EVENT_GAP_SQL),
    "run_summary": (audit_log.run_summary, audit_log.RUN_SUMMARY_SQL),
    "audit_log_init": (audit_log.audit_log_init, audit_log.AUDIT_LOG_INIT_SQL),
    "audit_log_retention": (audit_log.audit_log_retention, audit_log.AUDIT_LOG_RETENTION_SQL),
    "audit_log_tests": (audit_log.audit_log_tests, audit_log.AUDIT_LOG_TESTS_SQL),
    "append_new_columns": (audit_log.append_new_columns, audit_log.APPEND_NEW_COLUMNS_SQL),
    "missed_execution_dates": (audit_log.missed_execution_dates, audit_log.MISSED_EXECUTION_DATES_SQL),
    "seed_limit_violations": (dimensions.seed_limit_violations, dimensions.SEED_LIMIT_VIOLATIONS_SQL),
    "dimension_data_tests": (dimensions.dimension_data_tests, dimensions.DIMENSION_DATA_TESTS_SQL),
    "merge_upsert_batch": (employee_jobs.merge_upsert_batch, employee_sql.MERGE_UPSERT_BATCH_SQL),
    "delete_insert_batch": (employee_jobs.delete_insert_batch, employee_sql.DELETE_INSERT_BATCH_SQL),
    "scd2_apply_batch": (employee_jobs.scd2_apply_batch, employee_sql.SCD2_APPLY_BATCH_SQL),
    "scd2_close_deleted": (employee_jobs.scd2_close_deleted, employee_sql.SCD2_CLOSE_DELETED_SQL),
    "backfill_fact_history": (employee_jobs.backfill_fact_history, employee_sql.BACKFILL_FACT_HISTORY_SQL),
    "employee_as_of_lookup": (employee_jobs.employee_as_of_lookup, employee_sql.EMPLOYEE_AS_OF_LOOKUP_SQL),
    "employee_attribute_changes": (employee_jobs.employee_attribute_changes,
                                   employee_sql.EMPLOYEE_ATTRIBUTE_CHANGES_SQL),
    "employee_data_tests": (employee_jobs.employee_data_tests, employee_sql.EMPLOYEE_DATA_TESTS_SQL),
    "staging_quality_gate": (employee_jobs.staging_quality_gate, employee_sql.STAGING_QUALITY_GATE_SQL),
    "fact_data_tests": (employee_jobs.fact_data_tests, employee_sql.FACT_DATA_TESTS_SQL),
    "stream_current_upsert": (streams.stream_current_upsert, streams.STREAM_CURRENT_UPSERT_SQL),
    "stream_extract_history": (streams.stream_extract_history, streams.STREAM_EXTRACT_HISTORY_SQL),
    "stream_run_summary": (streams.stream_run_summary, streams.STREAM_RUN_SUMMARY_SQL),
    "stream_overdue_runs": (streams.stream_overdue_runs, streams.STREAM_OVERDUE_RUNS_SQL),
    "orphan_job_title_rows": (extract.orphan_job_title_rows, extract.ORPHAN_JOB_TITLE_ROWS_SQL),
    "reconcile_fact_history": (employee_jobs.reconcile_fact_history, employee_sql.RECONCILE_FACT_HISTORY_SQL),
    "headcount_by_department": (workforce.headcount_by_department, workforce.HEADCOUNT_BY_DEPARTMENT_SQL),
    "employees_current_rebuild": (employee_jobs.employees_current_rebuild, employee_sql.EMPLOYEES_CURRENT_SQL),
    "fact_employee_history_rebuild": (employee_jobs.fact_employee_history_rebuild,
                                      employee_sql.FACT_EMPLOYEE_HISTORY_SQL),
    "employee_scd_rebuild": (employee_jobs.employee_scd_rebuild, employee_sql.EMPLOYEE_SCD_SQL),
}

REPLAYED = {
    "employees_current": (employee_jobs.employees_current, employee_sql.EMPLOYEES_CURRENT_SQL),
    "employee_scd": (employee_jobs.employee_scd, employee_sql.EMPLOYEE_SCD_SQL),
}


@pytest.mark.parametrize("name", sorted(FAST))
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_matches_expected_sql(spark, data_dir, name, scale):
    tables = f"{data_dir}/{scale}"
    fn, sql = FAST[name]
    oracle.assert_same(fn(spark, tables), oracle.duck(tables), sql)


@pytest.mark.parametrize("name", sorted(REPLAYED))
def test_replayed_tables_match_expected_sql(spark, data_dir, name):
    tables = f"{data_dir}/sf0.001"
    fn, sql = REPLAYED[name]
    oracle.assert_same(fn(spark, tables), oracle.duck(tables), sql)
