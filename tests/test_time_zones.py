"""Results must not depend on the session time zone: every time is a wall-clock value."""

import pytest

from tests import oracle
from tests.fixtures import three_day_calendar, three_day_extract, write_tables
from tests.test_scd import EXPECTED_HISTORY, history_rows
from tidemark.plans import audit_log, employee_jobs, employee_sql, employees, extract


@pytest.fixture
def los_angeles(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_scd_history_in_another_zone(los_angeles, tmp_path):
    tables = write_tables(los_angeles, str(tmp_path), three_day_extract(), three_day_calendar())
    assert history_rows(employees.scd_history(los_angeles, tables)) == EXPECTED_HISTORY


@pytest.mark.parametrize("fn, sql", [
    (extract.stage_employee_types, extract.STAGE_EMPLOYEE_TYPES_SQL),
    (extract.extract_freshness, extract.EXTRACT_FRESHNESS_SQL),
    (audit_log.audit_log_ids, audit_log.AUDIT_LOG_IDS_SQL),
    (audit_log.run_summary, audit_log.RUN_SUMMARY_SQL),
    (employee_jobs.employee_scd_rebuild, employee_sql.EMPLOYEE_SCD_SQL),
])
def test_expected_sql_in_another_zone(los_angeles, sf001, fn, sql):
    oracle.assert_same(fn(los_angeles, sf001), oracle.duck(sf001), sql)
