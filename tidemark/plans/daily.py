"""One scheduled day, end to end, and its first step, the raw load.

``daily_run`` starts from the tables as they stood after the previous
successful run and applies the day in dependency order: seeds, raw load,
freshness, staging, history, quality gate, marts, tests and audit events.
A failed gate leaves the marts untouched.  The tables lie in one folder from
day to day, each as versions numbered by run, so a day reads only its own
batch of the extract, and a day that stopped is simply run again.  A new
folder starts with the previous run's tables, rebuilt from the whole extract.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import RunContext, new_work_dir
from tidemark.functions import parse_ymd
from tidemark.operators import audit, checks, incremental, profiling, scd, staging
from tidemark.plans import dimensions
from tidemark.plans.employees import (CURRENT_COLUMNS, FACT_COLUMNS, SCD_PAYLOAD, current_tops,
                                      rebuild_current, rebuild_fact, rebuild_scd, scd_tops, typed_batches)
from tidemark.plans.schedule import Run, batch_of, runs_frame, successful_runs
from tidemark.sources.io import full_refresh, read_tables
from tidemark.sources.versioned import VersionedTable

RAW_COLUMNS = ["employee_id", "first_name", "last_name", "date_of_birth", "hire_date", "record_date"]
SOURCE_NOT_NULL = ["employee_id", "first_name", "last_name", "record_date"]
RAW_LOAD_DATE = "2024-03-14"


def _run_for(runs: list[Run], execution_date: str | None) -> Run:
    if execution_date is None:
        return runs[-1]
    for r in runs:
        if str(r.execution_date) == execution_date:
            return r
    raise ValueError(f"no successful run for {execution_date}")


def context_of(run: Run) -> RunContext:
    return RunContext(execution_date=str(run.execution_date), now=str(run.run_started_at),
                      invocation_id=run.invocation_id, run_started_at=str(run.run_started_at),
                      target=run.target, schema=run.target)


def load_raw(spark: SparkSession, tables: str, runs: list[Run], run: Run, location: str) -> tuple[DataFrame, DataFrame]:
    """Land the run's batch as the raw table; returns it and the source test report."""
    extract = read_tables(spark, tables, "hr_extract")
    batch = batch_of(spark, extract, runs, run).select(*RAW_COLUMNS)
    raw = full_refresh(batch, f"{location}/employees_raw")
    checks.store_row_failures(raw, {f"not_null_{c}": F.col(c).isNull() for c in SOURCE_NOT_NULL},
                              f"{location}/source_failures")
    report = checks.run_checks(raw, [checks.Check(c, "not_null") for c in SOURCE_NOT_NULL], "employees_raw")
    return raw, report


def load_employees_raw(spark: SparkSession, tables: str, execution_date: str = RAW_LOAD_DATE,
                       location: str | None = None) -> DataFrame:
    """Land one successful run's extract batch as the raw employee table.

    It replaces the table that an earlier run left under ``location``.  The source's not-null
    tests run on the batch; their failing rows are stored and never stop the load.
    """
    runs = successful_runs(spark, tables)
    raw, _ = load_raw(spark, tables, runs, _run_for(runs, execution_date), location or new_work_dir(spark, "employees_raw"))
    return raw


def load_marts(spark: SparkSession, tables: str, ctx: RunContext, location: str) -> DataFrame:
    """Publish both dimensions; returns their test report."""
    _, r1 = dimensions.publish_dimension(
        spark, read_tables(spark, tables, "departments"), "dim_departments", dimensions.build_dim_departments,
        dimensions.DEPARTMENT_LIMITS, dimensions.DEPARTMENT_CHECKS, ctx, f"{location}/dim_departments")
    _, r2 = dimensions.publish_dimension(
        spark, read_tables(spark, tables, "job_titles"), "dim_job_titles", dimensions.build_dim_job_titles,
        dimensions.JOB_TITLE_LIMITS, dimensions.JOB_TITLE_CHECKS, ctx, f"{location}/dim_job_titles")
    return r1.unionByName(r2)


def _scd_state_from_history(history: DataFrame) -> DataFrame:
    """A history as ``scd2_apply`` continues it: closed versions, and each key's open one or when its last one closed."""
    from pyspark.sql import Window

    w = Window.partitionBy("employee_id").orderBy(F.col("valid_from").desc())
    last = history.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    state = last.select("employee_id", *SCD_PAYLOAD, "updated_at", "valid_from", F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                        "snapshot_loaded_at", F.col("valid_to").isNull().alias("is_open"), F.col("valid_to").alias("last_valid_to"))
    closed = history.filter("valid_to IS NOT NULL").select(
        "employee_id", *SCD_PAYLOAD, "updated_at", "valid_from", "valid_to", "snapshot_loaded_at",
        F.lit(False).alias("is_open"), F.col("valid_to").alias("last_valid_to"))
    return state.withColumn("_kind", F.lit("state")).unionByName(closed.withColumn("_kind", F.lit("closed")))


def _as_of_previous(table: VersionedTable, run: Run, rebuilt: Callable[[], DataFrame], partition_by: tuple[str, ...] = ()) -> str | None:
    """Where the table lies as the run before ``run`` left it; None before the first run.

    A table that doesn't exist yet is rebuilt first.  A run can be repeated, but not skipped.
    """
    live = table.live_version()
    if run.idx == 1 and live in (None, 1):
        return None
    if live is None:
        table.write(rebuilt(), partition_by, version=run.idx - 1)
    elif live not in (run.idx - 1, run.idx):
        raise ValueError(f"{table.location} was left by run {live}: run {live + 1} comes next, not {run.idx}")
    return dict(table.committed())[run.idx - 1]


def daily_run(spark: SparkSession, tables: str, execution_date: str | None = None, location: str | None = None) -> DataFrame:
    """Run one scheduled day end to end on the tables under ``location``; returns one report row per step.

    Report columns: ``step`` (its position), ``model``, ``rows`` written or
    failures found, ``status`` and ``detail``.
    """
    runs = successful_runs(spark, tables)
    run = _run_for(runs, execution_date)
    ctx = context_of(run)
    location = (location or new_work_dir(spark, f"daily_run_{run.execution_date}")).rstrip("/")
    runs_df = runs_frame(spark, runs)
    report: list[tuple] = []

    def note(model: str, rows, status: str, detail: str = "") -> None:
        report.append((len(report) + 1, model, None if rows is None else int(rows), status, detail))

    # Seeds: limit checks first; violating rows wait in quarantine.
    seed_violations = dimensions.seed_limit_violations(spark, tables, f"{location}/seed_quarantine")
    note("seeds", seed_violations.count(), "pass", "values over their declared limits, quarantined")

    # Raw load and the source's not-null tests.
    raw, source_report = load_raw(spark, tables, runs, run, location)
    raw_rows = raw.count()
    note("employees_raw", raw_rows, "success", "full refresh of the run's batch")
    for r in source_report.collect():
        note(f"employees_raw.{r['test_name']}({r['column_name']})", r["failures"], r["status"])

    # Freshness of the source at the run's clock.
    fresh = profiling.source_freshness(raw, parse_ymd("record_date").cast("timestamp_ntz"), ctx.now_col()).first()
    note("source_freshness", None, fresh["status"], f"age {fresh['age_seconds']} s")

    # Staging: the tables as the previous run left them, then this run's batch.
    prior_runs = runs_df.filter(F.col("run_idx") < run.idx)
    earlier = cache(lambda: typed_batches(spark, tables, runs[:run.idx - 1]))  # read only to fill a new folder
    typed = staging.stage_employees(batch_of(spark, read_tables(spark, tables, "hr_extract"), runs, run)
                                    .withColumn("run_idx", F.lit(run.idx)), extra=["run_idx"])
    batch = current_tops(typed).select(*CURRENT_COLUMNS)
    for model, op in (("employees_current", incremental.merge_upsert),
                      ("employees_snapshot", incremental.delete_insert)):
        table = VersionedTable(spark, f"{location}/{model}")
        before = _as_of_previous(table, run, lambda: rebuild_current(current_tops(earlier())))
        started = max(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), run.run_started_at)
        audit.log_model_start(spark, model, ctx, started).write.mode("append").parquet(f"{location}/audit_log")
        table.write(op(before and spark.read.parquet(before), batch, ["employee_id"]), version=run.idx)
        n = table.read().count()
        ended = max(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), started)
        audit.log_model_end(spark, model, ctx, ended, n).write.mode("append").parquet(f"{location}/audit_log")
        note(model, n, "success")
    current = VersionedTable(spark, f"{location}/employees_current").read()

    # History: versions closed by earlier runs stay where they are; only the state is read.
    history = VersionedTable(spark, f"{location}/employee_scd_runs")
    before = _as_of_previous(history, run, lambda: _scd_state_from_history(
        rebuild_scd(scd_tops(earlier(), prior_runs), prior_runs)), ("_kind",))
    day = scd_tops(typed, runs_df).select("employee_id", *SCD_PAYLOAD, "updated_at")
    apply = lambda state: scd.scd2_apply(state, day, "employee_id", SCD_PAYLOAD, clock=ctx.started_col(), loaded_at=ctx.started_col())
    layout = apply(None).schema  # a table without any row leaves no file to infer it from
    history.write(apply(before and spark.read.schema(layout).parquet(before).filter("_kind = 'state'")), ("_kind",), version=run.idx)
    closed = history.read(layout).filter("_kind = 'closed'").count()
    note("employee_scd", closed, "success", "versions closed by this run")

    # Quality gate on the staged current table.
    gate = checks.quality_gate(current, CURRENT_COLUMNS).first()
    note("quality_gate", gate["row_count"], "pass" if gate["passed"] else "fail",
         f"worst {gate['worst_column']} {gate['worst_null_pct']}%")

    # Marts: dimensions and the fact's append, only behind a passing gate.
    if gate["passed"]:
        dim_report = load_marts(spark, tables, ctx, location)
        fact = VersionedTable(spark, f"{location}/fact_employee_history", prefix="run=")  # a folder for each run's rows
        if run.idx > 1 and not fact.exists():
            fact.write(rebuild_fact(current_tops(earlier()), prior_runs), ("record_date",), version=run.idx - 1)
        appended = incremental.append_by_date(run.idx > 1, current, "record_date", ctx)
        fact.write(appended.select(*FACT_COLUMNS), ("record_date",), version=run.idx)
        note("fact_employee_history", appended.count(), "success", "rows appended")
        for r in dim_report.collect():
            note(f"{r['model']}.{r['test_name']}({r['column_name']})", r["failures"], r["status"])
    else:
        note("marts", None, "skipped", "quality gate failed; marts keep their previous contents")

    # Tests on the current table.
    from tidemark.plans.employee_jobs import current_table_checks

    suite = current_table_checks(ctx.today)
    checks.store_check_failures(current, suite, f"{location}/employee_failures")
    for r in checks.run_checks(current, suite, "employees_current").collect():
        note(f"employees_current.{r['test_name']}({r['column_name']})", r["failures"], r["status"])

    return spark.createDataFrame(report, "step int, model string, rows bigint, status string, detail string")
