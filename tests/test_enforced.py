"""Runs that fail, are stopped or are refused, on three hand-made days."""

import datetime as dt

import pytest

from tests.fixtures import extract_row, three_day_calendar, three_day_extract, write_tables
from tidemark.operators import audit
from tidemark.plans import employee_jobs, employees, enforced
from tidemark.plans.employees import EmployeeReplay


@pytest.fixture
def tables(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "tables"), three_day_extract(), three_day_calendar())


def test_small_batches_wait_for_the_next_run(spark, tmp_path):
    rows = [*three_day_extract(), extract_row(99, None, "Nameless", "2024-03-02", dt.datetime(2024, 3, 1, 3))]
    tables = write_tables(spark, str(tmp_path / "tables"), rows, three_day_calendar())
    where = str(tmp_path / "out")
    report = enforced.enforced_daily_loads(spark, tables, min_count=6, location=where)
    assert [tuple(r)[2:] for r in report.orderBy("run_id").collect()] == [
        (6, 5, 1, "ERROR", "FAILED", 0), (6, 9, 1, "MODEL_END", "SUCCESS", 6), (6, 5, 0, "ERROR", "FAILED", 6)]
    events = spark.read.parquet(f"{where}/tables/audit_log")
    assert {r.invocation_id: r.status for r in audit.run_summary(events).collect()} == \
        {"inv-1": "failed", "inv-2": "success", "inv-3": "failed"}
    assert spark.read.parquet(f"{where}/failures/not_null").where("test_name = 'not_null_employee_id'").count() == 2


def test_no_batch_is_large_enough(spark, tables):
    report = enforced.enforced_daily_loads(spark, tables, min_count=1000).collect()
    assert [(r.batch_rows, r.status, r.current_rows) for r in report] == [(4, "FAILED", 0), (8, "FAILED", 0), (13, "FAILED", 0)]


@pytest.mark.parametrize("stop", ["_append_fact", "_step", "_log_events"])
def test_a_stopped_replay_makes_up_for_what_it_owes(spark, tables, tmp_path, monkeypatch, stop):
    done, calls = getattr(EmployeeReplay, stop), []

    def stopping(self, *args):
        calls.append(args)
        if len(calls) == 3:
            raise KeyboardInterrupt  # as if the process was stopped: no error is logged
        return done(self, *args)

    where = str(tmp_path / "replay")
    monkeypatch.setattr(EmployeeReplay, stop, stopping)
    with pytest.raises(KeyboardInterrupt):
        EmployeeReplay(spark, tables, where).current(fact=True, audit_log=True)
    monkeypatch.undo()
    resumed = EmployeeReplay(spark, tables, where)
    resumed.current(fact=True, audit_log=True)
    assert sorted(resumed.fact_history().collect(), key=str) == sorted(employees.fact_table(spark, tables).collect(), key=str)
    events = sorted((r.invocation_id, r.event_type, r.row_count) for r in resumed.audit_events().collect())
    assert events == [(f"inv-{i}", kind, n) for i, rows in ((1, 4), (2, 5), (3, 5))
                      for kind, n in (("MODEL_END", rows), ("MODEL_START", None))]


def test_a_failing_model_is_logged(spark, tables, monkeypatch):
    def fail(*args):
        raise RuntimeError("no space left")

    replay = EmployeeReplay(spark, tables)
    monkeypatch.setattr(EmployeeReplay, "_step", fail)
    with pytest.raises(RuntimeError):
        replay.current(audit_log=True)
    assert [r.status for r in audit.run_summary(replay.audit_events()).collect()] == ["failed"]


def test_reconciling_twice_adds_nothing(spark, tables, tmp_path):
    where = str(tmp_path / "r")
    first = employee_jobs.reconcile_fact_history(spark, tables, location=where)
    expected = {r.record_date: r.expected for r in first.collect()}
    again = employee_jobs.append_missed_days(spark, tables, f"{where}/fact", f"{where}/again", "2024-08-01 00:00:00")
    assert {r.record_date: r.loaded for r in again.collect()} == expected
    assert again.where("added > 0").isEmpty()
