"""Jobs whose output is bounded rather than fixed, and the sinks' safety rules."""

import numpy as np
import pytest

from tests import oracle
from tests.fixtures import three_day_calendar, three_day_extract, write_tables
from tidemark.operators import checks
from tidemark.plans import daily, employee_jobs, employees, extract
from tidemark.plans.employees import FACT_COLUMNS
from tidemark.sources import io
from tidemark.sources.versioned import VersionedTable


def test_approximate_distinct_pairs_within_five_percent(spark, sf001):
    row = extract.duplicate_employee_day_count_approx(spark, sf001).first()
    exact = oracle.duck(sf001).execute(
        "SELECT count(*) FROM (SELECT DISTINCT employee_id, record_date FROM hr_extract "
        "WHERE employee_id IS NOT NULL AND record_date IS NOT NULL)").fetchone()[0]
    assert abs(row["distinct_estimate"] - exact) <= 0.05 * exact
    assert row["total_count"] - row["distinct_estimate"] == row["duplicate_count"]


def test_approximate_fences_within_quantile_band(spark, sf001):
    row = extract.salary_fences_approx(spark, sf001).first()
    values = np.array([r[0] for r in oracle.duck(sf001).execute(
        "SELECT salary_cents FROM hr_extract WHERE salary_cents IS NOT NULL").fetchall()], dtype=float)
    assert np.quantile(values, 0.24) <= row["q1"] <= np.quantile(values, 0.26)
    assert np.quantile(values, 0.74) <= row["q3"] <= np.quantile(values, 0.76)
    iqr = row["q3"] - row["q1"]
    assert row["lower_fence"] == pytest.approx(row["q1"] - 1.5 * iqr)
    outside = int(((values < row["lower_fence"]) | (values > row["upper_fence"])).sum())
    assert row["outliers"] == outside


def test_audit_model_events_pair_every_run(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path), three_day_extract(), three_day_calendar())
    events = employee_jobs.audit_model_events(spark, tables).collect()
    by_run = {}
    for e in events:
        by_run.setdefault(e["invocation_id"], {})[e["event_type"]] = e
    assert sorted(by_run) == ["inv-1", "inv-2", "inv-3"]
    counts = [by_run[f"inv-{d}"]["MODEL_END"]["row_count"] for d in (1, 2, 3)]
    assert counts == [4, 5, 5]
    for pair in by_run.values():
        start, end = pair["MODEL_START"], pair["MODEL_END"]
        assert start["status"] == "RUNNING" and start["row_count"] is None
        assert start["run_started_at"] <= start["event_timestamp"] <= end["event_timestamp"]
        assert end["log_id"] is not None and end["created_at"] == end["event_timestamp"]


def test_a_large_batch_is_merged_from_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(employees, "ROWS_PER_FILE", 1)
    tables = write_tables(spark, str(tmp_path), three_day_extract(), three_day_calendar())
    replay = employees.EmployeeReplay(spark, tables, str(tmp_path / "replay"))
    table = replay.current("merge", audit_log=True)
    first = spark.read.parquet(str(tmp_path / "replay" / "staged" / "current" / "run_idx=1"))
    assert len(first.inputFiles()) == first.count() == 4
    assert replay.row_counts == {1: 4, 2: 5, 3: 5} and table.read().count() == 5


def test_daily_run_reports_each_step(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path / "t"), three_day_extract(), three_day_calendar())
    for name in ("departments", "job_titles"):
        src = f"{oracle_tables_dir()}/{name}.parquet"
        spark.read.parquet(src).write.parquet(f"{tmp_path}/t/{name}.parquet")
    report = {r["model"]: r for r in daily.daily_run(spark, tables, "2024-03-02").collect()}
    assert report["employees_current"]["rows"] == 5
    assert report["employee_scd"]["rows"] == 3
    assert report["quality_gate"]["status"] == "pass"
    assert report["fact_employee_history"]["rows"] == 3


def oracle_tables_dir():
    import os

    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def test_failed_gate_skips_the_marts(spark, tmp_path, monkeypatch):
    called = []
    monkeypatch.setattr(daily, "load_marts", lambda *a, **k: called.append(1))
    verdict = employee_jobs.staging_quality_gate(spark, oracle_tables_dir(), max_null_pct=0).first()
    assert verdict["passed"] is False and called == []


def test_truncate_keeps_schema_and_ignores_missing(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(path)
    assert io.truncate_if_exists(spark, path) is True
    after = spark.read.parquet(path)
    assert after.count() == 0 and after.dtypes == [("k", "int"), ("v", "string")]
    missing = str(tmp_path / "missing")
    assert io.truncate_if_exists(spark, missing) is False
    assert not (tmp_path / "missing").exists()


def test_full_refresh_refuses_its_own_input(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1,)], "k int").write.parquet(path)
    with pytest.raises(ValueError):
        io.full_refresh(spark.read.parquet(path), path)


def test_csv_seed_with_declared_types_and_limits(spark, tmp_path):
    csv = tmp_path / "departments.csv"
    csv.write_text("department_id,department_name,department_code,cost_center,is_active\n"
                   "1,Finance & Ops,FIN,CC-1,true\n2,Research,RESEARCHDEPT,CC-2,false\n")
    seed = io.read_seed(spark, str(csv), io.DEPARTMENTS_SCHEMA, {"department_code": 10})
    rows = {r["department_id"]: r["_within_limits"] for r in seed.collect()}
    assert rows == {1: True, 2: False}
    bad = tmp_path / "bad.csv"
    bad.write_text("department_id,department_name,department_code,cost_center,is_active\nx,a,b,c,maybe\n")
    with pytest.raises(Exception):
        io.read_seed(spark, str(bad), io.DEPARTMENTS_SCHEMA).collect()


def test_dimensions_load_from_csv_seeds(spark, odd, tmp_path):
    from tidemark.plans import dimensions

    for name, job in (("departments", dimensions.dim_departments), ("job_titles", dimensions.dim_job_titles)):
        table = oracle.duck(odd)
        table.execute(f"COPY {name} TO '{tmp_path}/{name}.csv' (HEADER, QUOTE '\"', FORCE_QUOTE *, NULLSTR '')")
        found = job(spark, odd, csv=f"{tmp_path}/{name}.csv")
        if name == "job_titles":  # CSV can't tell an empty text from a missing one
            table.execute(f"CREATE OR REPLACE VIEW job_titles AS SELECT * REPLACE (nullif(job_title, '') AS job_title) FROM '{odd}/job_titles.parquet'")
        oracle.assert_same(found, table, getattr(dimensions, f"DIM_{name.upper()}_SQL"))


def test_store_check_failures_one_set_per_check(spark, tmp_path):
    df = spark.createDataFrame([(None, "a"), (2, None)], "k int, v string")
    paths = checks.store_check_failures(df, [checks.Check("k", "not_null"), checks.Check("v", "not_null"),
                                             checks.Check("k", "positive_value")], str(tmp_path))
    counts = {name: spark.read.parquet(p).count() for name, p in paths.items()}
    assert counts == {"not_null_k": 1, "not_null_v": 1, "positive_value_k": 0}


def test_backfill_replaces_only_its_range_and_is_idempotent(spark, tmp_path):
    from pyspark.sql import functions as F

    from tidemark.plans import employees

    tables = oracle_tables_dir()
    location = str(tmp_path / "fact")
    in_range = employee_jobs.backfill_fact_history(spark, tables, "2024-03-01", "2024-03-07", location=location)
    stored = spark.read.parquet(location)
    outside = stored.filter(~F.col("record_date").between("2024-03-01", "2024-03-07"))
    before = employees.fact_table(spark, tables).filter(~F.col("record_date").between("2024-03-01", "2024-03-07"))
    cols = employees.FACT_COLUMNS
    assert sorted(outside.select(*cols).collect(), key=str) == sorted(before.select(*cols).collect(), key=str)
    keys = in_range.groupBy("employee_id", "record_date").count()
    assert keys.filter("count > 1").count() == 0 and in_range.count() > 0


def test_truncate_catalog_table(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "k int, v string").write.option("path", str(tmp_path / "wh")) \
        .saveAsTable("truncate_me")
    try:
        assert io.truncate_if_exists(spark, "truncate_me") is True
        assert spark.table("truncate_me").count() == 0
        assert spark.table("truncate_me").dtypes == [("k", "int"), ("v", "string")]
        assert io.truncate_if_exists(spark, "no_such_table") is False
    finally:
        spark.sql("DROP TABLE IF EXISTS truncate_me")


def test_two_consecutive_days(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path / "t"), three_day_extract(), three_day_calendar())
    for name in ("departments", "job_titles"):
        spark.read.parquet(f"{oracle_tables_dir()}/{name}.parquet").write.parquet(f"{tmp_path}/t/{name}.parquet")
    day2 = {r["model"]: r for r in daily.daily_run(spark, tables, "2024-03-02").collect()}
    day3 = {r["model"]: r for r in daily.daily_run(spark, tables, "2024-03-03").collect()}
    assert (day2["employees_current"]["rows"], day3["employees_current"]["rows"]) == (5, 5)
    assert (day2["employees_snapshot"]["rows"], day3["employees_snapshot"]["rows"]) == (5, 5)
    # Day 3 brings id 3 back (closing nothing open) and a same-timestamp change for id 4.
    assert day3["employee_scd"]["rows"] == 0
    assert day3["fact_employee_history"]["rows"] == 0
    # The newest record on day 3 is from 03-02, 30 hours before the run: a warning.
    assert (day2["source_freshness"]["status"], day3["source_freshness"]["status"]) == ("pass", "warn")


def test_a_day_reads_only_its_own_batch_and_continues_the_stored_tables(spark, tmp_path):
    """Day 3 gives the same tables whether the earlier days' records are still in the extract or not."""
    rows, kept = three_day_extract(), {}
    for name, last_day in (("all", rows), ("own", [r for r in rows if r[10].day == 3])):
        tables = [write_tables(spark, str(tmp_path / name / day), part, three_day_calendar()) for day, part in (("2", rows), ("3", last_day))]
        for folder in tables:
            for seed in ("departments", "job_titles"):
                spark.read.parquet(f"{oracle_tables_dir()}/{seed}.parquet").write.parquet(f"{folder}/{seed}.parquet")
        location = str(tmp_path / name / "state")
        daily.daily_run(spark, tables[0], "2024-03-02", location=location)
        daily.daily_run(spark, tables[1], "2024-03-03", location=location)
        again = daily.daily_run(spark, tables[1], "2024-03-03", location=location)  # as after a stop
        assert {r["model"]: r["rows"] for r in again.collect()}["employees_current"] == 5
        fact = VersionedTable(spark, f"{location}/fact_employee_history", prefix="run=")
        schema = spark.read.parquet(fact.committed()[0][1]).select(*FACT_COLUMNS).schema
        frames = [VersionedTable(spark, f"{location}/{t}").read() for t in ("employees_current", "employees_snapshot", "employee_scd_runs")]
        kept[name] = [sorted(map(str, f.collect())) for f in (*frames, fact.read_appended(schema))]
    assert kept["all"] == kept["own"] and all(kept["all"])
    with pytest.raises(ValueError, match="comes next"):
        daily.daily_run(spark, tables[0], "2024-03-01", location=location)


def test_a_later_raw_load_replaces_the_table_only_once_it_is_complete(spark, tmp_path):
    tables, location = write_tables(spark, str(tmp_path / "t"), three_day_extract(), three_day_calendar()), str(tmp_path / "raw")
    first = daily.load_employees_raw(spark, tables, "2024-03-01", location)
    assert first.count() == 4
    broken = spark.range(3).selectExpr("raise_error('stopped here') AS employee_id")
    with pytest.raises(Exception, match="stopped here"):
        io.full_refresh(broken, f"{location}/employees_raw")
    table = VersionedTable(spark, f"{location}/employees_raw")
    assert table.read().count() == 4
    assert daily.load_employees_raw(spark, tables, "2024-03-02", location).count() == 4
    assert sorted(r["last_name"] for r in table.read().collect()) == ["Ash", "Beech", "Elm", "Pine"]


def test_daily_quality_counts_ids_apart(spark, sf001):
    assert "Expand" not in extract.daily_extract_quality(spark, sf001)._jdf.queryExecution().executedPlan().toString()
