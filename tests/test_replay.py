"""The replayed employee tables against a plain-Python replay of the same runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import oracle
from tidemark.plans import employees
from tidemark.plans.extract import DOB_SQL, HIRE_SQL, RECORD_SQL

RUNS_SQL = """SELECT execution_date, run_started_at FROM run_calendar WHERE status = 'success'
              ORDER BY run_started_at, run_id"""
ROWS_SQL = (f"SELECT record_id, employee_id, first_name, last_name, {DOB_SQL}, {HIRE_SQL}, {RECORD_SQL}, landed_at "
            f"FROM hr_extract")


def batches(con, limit=None):
    runs = con.execute(RUNS_SQL).fetchall()[:limit]
    rows = con.execute(ROWS_SQL).fetchall()
    out, prev = [], None
    for exe, start in runs:
        out.append((exe, start, [r for r in rows if r[7] <= start and (prev is None or r[7] > prev)]))
        prev = start
    return out


def top(rows, valid_only=False):
    best = {}
    for r in rows:
        if valid_only and (r[1] is None or r[6] is None):
            continue
        key = (r[6] is None, r[6] or dt.date.min, r[0])
        if r[1] not in best or key > best[r[1]][0]:
            best[r[1]] = (key, r)
    return [r for _, r in best.values()]


def brute_current(runs):
    state, nulls = {}, []
    for _, _, batch in runs:
        for r in top(batch):
            if r[1] is None:
                nulls.append(r[1:7])
            else:
                state[r[1]] = r[1:7]
    return sorted(list(state.values()) + nulls, key=str)


def brute_scd(runs):
    open_, last_to, out = {}, {}, []
    for _, clock, batch in runs:
        tops = {r[1]: r for r in top(batch, valid_only=True)}
        for k in list(open_):
            if k not in tops:
                row, vf = open_.pop(k)
                end = max(clock, vf)
                out.append((k, row[3], vf, end))
                last_to[k] = end
        for k, r in tops.items():
            u = dt.datetime.combine(r[6], dt.time())
            if k in open_:
                row, vf = open_[k]
                if u > vf:
                    out.append((k, row[3], vf, u))
                    open_[k] = (r, u)
            else:
                open_[k] = (r, max(u, last_to.get(k, u)))
    out += [(k, row[3], vf, None) for k, (row, vf) in open_.items()]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_rebuilds_equal_brute_force_over_all_runs(spark, small):
    runs = batches(oracle.duck(small))
    got = sorted((tuple(r) for r in employees.current_table(spark, small).collect()), key=str)
    assert got == brute_current(runs)
    hist = employees.scd_history(spark, small).collect()
    assert sorted(((r["employee_id"], r["last_name"], r["valid_from"], r["valid_to"]) for r in hist), key=str) == \
        brute_scd(runs)


def test_replay_equals_brute_force_and_resumes(spark, small):
    limit = 20
    runs = batches(oracle.duck(small), limit)
    replay = employees.EmployeeReplay(spark, small)
    replay.current("merge", until=8)
    resumed = employees.EmployeeReplay(spark, small, location=replay.location)
    table = resumed.current("merge", until=limit)
    assert table.live_version() == limit
    got = sorted((tuple(r) for r in table.read().collect()), key=str)
    assert got == brute_current(runs)
    resumed.scd(until=limit)
    hist = resumed.scd_history().collect()
    assert sorted(((r["employee_id"], r["last_name"], r["valid_from"], r["valid_to"]) for r in hist), key=str) == \
        brute_scd(runs)
    again = employees.EmployeeReplay(spark, small, location=replay.location).current("merge", until=limit)
    assert sorted(again.read().collect(), key=str) == sorted(table.read().collect(), key=str)


def test_replay_ignores_uncommitted_partial_write(spark, tmp_path, small):
    replay = employees.EmployeeReplay(spark, small, location=str(tmp_path))
    table = replay.current("merge", until=3)
    before = sorted(table.read().collect())
    # A crashed attempt at run 4: rows written but never committed.
    table.read().unionByName(table.read()).write.parquet(f"{table.location}/v00004-crashed")
    assert sorted(table.read().collect()) == before
    after = employees.EmployeeReplay(spark, small, location=str(tmp_path)).current("merge", until=4)
    assert after.live_path() != f"{table.location}/v00004-crashed"
    assert after.read().filter(F.col("employee_id").isNotNull()).groupBy("employee_id").count() \
        .filter("count > 1").count() == 0


def test_no_successful_run_gives_empty_tables(spark, tmp_path):
    from tests.fixtures import three_day_calendar, three_day_extract, write_tables

    failed = [row[:5] + ("failed",) for row in three_day_calendar()]
    tables = write_tables(spark, str(tmp_path / "t"), three_day_extract(), failed)
    replay = employees.EmployeeReplay(spark, tables)
    current = replay.current("merge").read()
    assert current.count() == 0 and current.columns == employees.CURRENT_COLUMNS
    replay.scd()
    history = replay.scd_history()
    assert history.count() == 0 and history.columns == employees.SCD_COLUMNS
    assert employees.scd_history(spark, tables).count() == 0
    assert employees.current_table(spark, tables).count() == 0
