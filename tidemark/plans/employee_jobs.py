"""Employee jobs: the replayed tables, point-in-time questions, data tests,
the quality gate, single-batch loads, backfill and retention."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.context import RunContext, date_lit, new_work_dir, ts_lit
from tidemark.functions import midnight
from tidemark.operators import checks, incremental, scd, staging
from tidemark.operators.differences import row_differences
from tidemark.plans import defaults
from tidemark.plans.employee_sql import AS_OF_INSTANT
from tidemark.plans.employees import (CURRENT_COLUMNS, FACT_COLUMNS, EmployeeReplay, current_table,
                                      fact_table, scd_history)
from tidemark.sources import fs
from tidemark.sources.io import HR_EXTRACT_SCHEMA, read_tables

TYPED_COLUMNS = staging.STAGED_EMPLOYEE_COLUMNS


# --- replayed tables --------------------------------------------------------

def employees_current(spark: SparkSession, tables: str) -> DataFrame:
    """Replay every successful run, merging each run's latest record per employee."""
    return EmployeeReplay(spark, tables).current("merge").read()


def employees_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Replay every successful run with delete-then-insert by employee id."""
    return EmployeeReplay(spark, tables).current("delete_insert").read()


def fact_employee_history(spark: SparkSession, tables: str) -> DataFrame:
    """Replay every successful run, appending its execution date's current rows to the fact."""
    replay = EmployeeReplay(spark, tables)
    replay.current("merge", fact=True)
    return replay.fact_history()


def employee_scd(spark: SparkSession, tables: str) -> DataFrame:
    """Replay every successful run into type 2 history with hard deletes."""
    replay = EmployeeReplay(spark, tables)
    replay.scd()
    return replay.scd_history()


def audit_model_events(spark: SparkSession, tables: str) -> DataFrame:
    """Start and end audit events of every run of the current-table model."""
    replay = EmployeeReplay(spark, tables)
    replay.current("merge", audit_log=True)
    return replay.audit_events()


# --- one-pass rebuilds ---------------------------------------------------------

def employees_current_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """The current table after every successful run, rebuilt in one job instead of run by run."""
    return current_table(spark, tables)


def fact_employee_history_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """The history fact after every successful run, rebuilt in one job."""
    return fact_table(spark, tables)


def employee_scd_rebuild(spark: SparkSession, tables: str) -> DataFrame:
    """The type 2 history after every successful run, rebuilt in one job."""
    return scd_history(spark, tables)


# --- point-in-time questions ------------------------------------------------

def employee_as_of_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """For each lookup request, the employee version valid at its instant."""
    history = scd_history(spark, tables)
    probes = read_tables(spark, tables, "name_lookups", ["lookup_id", "employee_id", "as_of"])
    out = scd.scd2_lookup(history, probes, "employee_id", "as_of",
                          ["first_name", "last_name", "full_name", "valid_from", "valid_to"])
    return out.select("lookup_id", "employee_id", "as_of", "first_name", "last_name", "full_name",
                      "valid_from", "valid_to")


def employees_as_of_instant(spark: SparkSession, tables: str, at: str = AS_OF_INSTANT) -> DataFrame:
    """The roster as it stood at one instant."""
    return scd.scd2_as_of(scd_history(spark, tables), ts_lit(at)).select(
        "employee_id", "first_name", "last_name", "date_of_birth", "hire_date", "record_date",
        "valid_from", "valid_to")


def employee_attribute_changes(spark: SparkSession, tables: str) -> DataFrame:
    """When each employee attribute changed between consecutive versions."""
    return scd.scd2_changes(scd_history(spark, tables), "employee_id",
                            ["first_name", "last_name", "date_of_birth", "hire_date"])


# --- tests and the gate -----------------------------------------------------

def current_table_checks(today: str) -> list[checks.Check]:
    out = [checks.Check(c, "not_null") for c in CURRENT_COLUMNS]
    out += [checks.Check("employee_id", "unique"), checks.Check("employee_id", "positive_value"),
            checks.Check("first_name", "not_empty_string"), checks.Check("last_name", "not_empty_string"),
            checks.Check("date_of_birth", "date_in_past", today=today)]
    return out


def fact_checks(today: str) -> list[checks.Check]:
    out = [checks.Check(c, "not_null") for c in FACT_COLUMNS]
    out += [checks.Check("employee_id", "positive_value"),
            checks.Check("date_of_birth", "date_in_past", today=today)]
    return out


def _tested(spark: SparkSession, df: DataFrame, suite: list[checks.Check], name: str,
            location: str | None) -> DataFrame:
    location = location or new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(f"{location}/table")
    written = spark.read.parquet(f"{location}/table")
    checks.store_check_failures(written, suite, f"{location}/failures")
    return checks.run_checks(written, suite).select(*checks.REPORT_COLUMNS)


def employee_data_tests(spark: SparkSession, tables: str, today: str = defaults.TODAY,
                        location: str | None = None) -> DataFrame:
    """The current table's eleven warn-level assertions; failing rows stored per assertion."""
    return _tested(spark, current_table(spark, tables), current_table_checks(today), "employee_tests", location)


def fact_data_tests(spark: SparkSession, tables: str, today: str = defaults.TODAY,
                    location: str | None = None) -> DataFrame:
    """The history fact's nine warn-level assertions; failing rows stored per assertion."""
    return _tested(spark, fact_table(spark, tables), fact_checks(today), "fact_tests", location)


GATE_COLUMNS = CURRENT_COLUMNS


def staging_quality_gate(spark: SparkSession, tables: str, max_null_pct: float = 5, min_rows: int = 1,
                         ctx: RunContext = defaults.DEFAULT_CONTEXT) -> DataFrame:
    """Whether the marts may load; the dimensions are published only when it passes."""
    from tidemark.plans.daily import load_marts

    location = new_work_dir(spark, "gated_marts")
    verdict = checks.quality_gate(current_table(spark, tables), GATE_COLUMNS, max_null_pct, min_rows)
    verdict.write.parquet(f"{location}/gate")
    verdict = spark.read.parquet(f"{location}/gate")
    if verdict.first()["passed"]:
        load_marts(spark, tables, ctx, location)
    return verdict


# --- retention and backfill ---------------------------------------------------

def fact_history_retention(spark: SparkSession, tables: str, today: str = defaults.TODAY,
                           days: int = 2555) -> DataFrame:
    """Keep fact rows within the declared retention, dropping whole expired date partitions.

    The expired ``record_date`` folders are deleted from the stored fact, which this job
    wrote; the files of the other dates stay as they are.
    """
    fact = _stored_fact(spark, tables, new_work_dir(spark, "fact_history") + "/fact")
    oldest = dt.date.fromisoformat(today) - dt.timedelta(days=days)
    _drop_dates(spark, fact, lambda day: day < oldest)
    return _read_fact(spark, fact)


BACKFILL_FIRST = "2024-03-01"
BACKFILL_LAST = "2024-03-07"


def backfill_fact_history(spark: SparkSession, tables: str, first: str = BACKFILL_FIRST,
                          last: str = BACKFILL_LAST, now: str = defaults.NOW,
                          location: str | None = None) -> DataFrame:
    """Reload the fact for a range of record dates, replacing only those dates' partitions.

    The stored fact starts as the schedule left it.  Dynamic partition
    overwrite replaces the dates that have new rows, and the range's other
    dates are dropped, so dates outside it are untouched and a rerun leaves
    the same rows.  Returns the range's rows as stored.
    """
    location = _stored_fact(spark, tables, location or new_work_dir(spark, "fact_backfill") + "/fact")
    ctx = defaults.DEFAULT_CONTEXT.with_(now=now)
    typed = staging.stage_employees(read_tables(spark, tables, "hr_extract"))
    source = typed.filter(F.col("employee_id").isNotNull())
    rows = incremental.backfill_rows(source, "record_date", first, last, ctx)
    rows = staging.latest_per_key(rows, ["employee_id", "record_date"], [F.col("record_id").desc()])
    reload_fact_dates(spark, rows.select(*FACT_COLUMNS), location, first, last)
    return _read_fact(spark, location).filter(F.col("record_date").between(date_lit(first), date_lit(last)))


def reload_fact_dates(spark: SparkSession, rows: DataFrame, fact: str, first: str, last: str) -> None:
    """Make ``rows`` all that a fact, written by the calling job, holds for a range of dates."""
    incremental.write_appended(rows, fact, "record_date", replace_partitions=True)
    loaded = {r["record_date"] for r in rows.select("record_date").distinct().collect()}
    low, high = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    _drop_dates(spark, fact, lambda day: low <= day <= high and day not in loaded)


def reconcile_fact_history(spark: SparkSession, tables: str, now: str = defaults.NOW,
                           location: str | None = None) -> DataFrame:
    """Append every employee-day that the extract holds but the history fact missed; report each date's completeness.

    Late deliveries and missed runs leave such gaps.  The stored fact starts as the schedule left it.
    """
    location = location or new_work_dir(spark, "fact_reconciliation")
    fact = _stored_fact(spark, tables, f"{location}/fact")
    return append_missed_days(spark, tables, fact, f"{location}/employee_days", now)


def append_missed_days(spark: SparkSession, tables: str, fact: str, days_path: str, now: str) -> DataFrame:
    """Append missed employee-days to a stored fact, whose rows stay as they are; a second call adds nothing.

    The comparison is written to ``days_path`` first, so the report shows the fact as it was.
    """
    typed = staging.stage_employees(read_tables(spark, tables, "hr_extract"))
    valid = typed.filter(F.col("employee_id").isNotNull() & F.col("record_date").isNotNull())
    days = staging.latest_per_key(valid, ["employee_id", "record_date"], [F.col("record_id").desc()])
    held = _read_fact(spark, fact).select("employee_id", "record_date").distinct().withColumn("_held", F.lit(True))
    days.join(held, ["employee_id", "record_date"], "left").write.parquet(days_path)
    days = spark.read.parquet(days_path)
    missed = days.filter(F.col("_held").isNull()).withColumn("loaded_at", ts_lit(now)).select(*FACT_COLUMNS)
    missed.repartitionByRange("record_date", "employee_id").write.mode("append").partitionBy("record_date").parquet(fact)
    return days.groupBy("record_date").agg(
        F.count("*").alias("expected"), F.count("_held").alias("loaded"), F.count_if(F.col("_held").isNull()).alias("added"))


def _stored_fact(spark: SparkSession, tables: str, location: str) -> str:
    """Write the fact in one folder per record date; ranges of dates keep the number of files low."""
    fact_table(spark, tables).repartitionByRange("record_date", "employee_id") \
        .write.partitionBy("record_date").parquet(location)
    return location


def _read_fact(spark: SparkSession, fact: str) -> DataFrame:
    return spark.read.schema(_fact_schema(spark)).parquet(fact).select(*FACT_COLUMNS)


def _fact_schema(spark: SparkSession) -> StructType:
    typed = staging.stage_employees(spark.createDataFrame([], HR_EXTRACT_SCHEMA))
    return typed.withColumn("loaded_at", ts_lit(defaults.NOW)).select(*FACT_COLUMNS).schema


def _drop_dates(spark: SparkSession, fact: str, unwanted: Callable[[dt.date], bool]) -> None:
    """Delete date folders of a fact that the calling job wrote; rows without a date stay."""
    for name in fs.list_names(spark, fact):
        day = name.removeprefix("record_date=")
        if day != name and not day.startswith("__") and unwanted(dt.date.fromisoformat(day)):
            fs.remove_own_folder(spark, f"{fact}/{name}")


# --- single-batch loads -----------------------------------------------------

def _typed_with_landing(spark: SparkSession, tables: str) -> DataFrame:
    return staging.stage_employees(read_tables(spark, tables, "hr_extract"), extra=["landed_at"])


def _latest(df: DataFrame) -> DataFrame:
    return staging.latest_per_key(df, ["employee_id"], staging.latest_record_order())


def _before_and_after_merge(spark: SparkSession, tables: str, landing_date: str) -> tuple[DataFrame, DataFrame]:
    typed = _typed_with_landing(spark, tables)
    day = F.to_date("landed_at")
    target = _latest(typed.filter(day < date_lit(landing_date))).select(*TYPED_COLUMNS)
    batch = _latest(typed.filter(day == date_lit(landing_date))).select(*TYPED_COLUMNS)
    return target, incremental.merge_upsert(target, batch, ["employee_id"])


def merge_upsert_batch(spark: SparkSession, tables: str, landing_date: str = defaults.LANDING_DATE) -> DataFrame:
    """Merge one landing day's latest record per employee into the earlier latest records."""
    return _before_and_after_merge(spark, tables, landing_date)[1]


def merged_batch_differences(spark: SparkSession, tables: str, landing_date: str = defaults.LANDING_DATE) -> DataFrame:
    """Audit one landing day's merge row by row: what it added to the employee table and what it replaced."""
    stored = []
    for name, version in zip(("before-merge", "after-merge"), _before_and_after_merge(spark, tables, landing_date)):
        path = f"{new_work_dir(spark, name)}/rows"
        version.write.parquet(path)
        stored.append(spark.read.schema(version.schema).parquet(path))
    return row_differences(*stored, ["employee_id"])


def delete_insert_batch(spark: SparkSession, tables: str, landing_date: str = defaults.LANDING_DATE) -> DataFrame:
    """Replace every stored record of the batch's employees with all batch records."""
    typed = _typed_with_landing(spark, tables)
    day = F.to_date("landed_at")
    target = typed.filter(day < date_lit(landing_date)).select(*TYPED_COLUMNS)
    batch = typed.filter(day == date_lit(landing_date)).select(*TYPED_COLUMNS)
    return incremental.delete_insert(target, batch, ["employee_id"])


APPEND_DATE = defaults.LANDING_DATE
APPEND_CLOCKS = ("2024-03-16 06:00:00", "2024-03-16 07:00:00", "2024-03-16 08:00:00")


def append_by_execution_date(spark: SparkSession, tables: str, execution_date: str = APPEND_DATE,
                             clocks: tuple[str, str, str] = APPEND_CLOCKS) -> DataFrame:
    """Three appends to a keyless history: everything first, then the date's rows twice."""
    location = new_work_dir(spark, "append_history") + "/history"
    source = staging.stage_employees(read_tables(spark, tables, "hr_extract"))
    exists = False
    for clock in clocks:
        ctx = defaults.DEFAULT_CONTEXT.with_(execution_date=execution_date, now=clock)
        rows = incremental.append_by_date(exists, source, "record_date", ctx)
        rows.write.mode("append").partitionBy("record_date").parquet(location)
        exists = True
    return spark.read.parquet(location).select(*TYPED_COLUMNS, "loaded_at")


SCD_BATCH_PAYLOAD = ["first_name", "last_name", "record_date"]


def _scd_source(typed: DataFrame, record_date: str) -> DataFrame:
    valid = typed.filter(F.col("employee_id").isNotNull() & (F.col("record_date") == date_lit(record_date)))
    tops = staging.latest_per_key(valid, ["employee_id"], [F.col("record_id").desc()])
    return tops.select("employee_id", *SCD_BATCH_PAYLOAD, midnight("record_date").alias("updated_at"))


def _scd_two_days(spark: SparkSession, tables: str, d1: str, d2: str, hard_deletes: bool,
                  now: str) -> DataFrame:
    typed = staging.stage_employees(read_tables(spark, tables, "hr_extract"))
    location = new_work_dir(spark, "scd_batch")
    day1 = scd.scd2_apply(None, _scd_source(typed, d1), "employee_id", SCD_BATCH_PAYLOAD,
                          clock=ts_lit(now), loaded_at=ts_lit(now), hard_deletes=hard_deletes)
    day1.write.partitionBy("_kind").parquet(f"{location}/day1")
    state = spark.read.parquet(f"{location}/day1/_kind=state")
    day2 = scd.scd2_apply(state, _scd_source(typed, d2), "employee_id", SCD_BATCH_PAYLOAD,
                          clock=ts_lit(now), loaded_at=ts_lit(now), hard_deletes=hard_deletes)
    day2.write.partitionBy("_kind").parquet(f"{location}/day2")
    state2 = spark.read.parquet(f"{location}/day2/_kind=state").filter("is_open")
    versions = state2.drop("_kind").unionByName(spark.read.parquet(f"{location}/day2/_kind=closed"), allowMissingColumns=True)
    return versions.select("employee_id", "first_name", "last_name", "record_date", "updated_at", "valid_from",
                           F.col("valid_to").cast("timestamp_ntz").alias("valid_to"))


def scd2_apply_batch(spark: SparkSession, tables: str, first_date: str = defaults.RECORD_DATE_1,
                     second_date: str = defaults.RECORD_DATE_2) -> DataFrame:
    """Open versions from one record date, then apply the next date's source by timestamp."""
    return _scd_two_days(spark, tables, first_date, second_date, False, defaults.NOW)


SCD_CLOSE_NOW = "2024-03-16 06:00:00"


def scd2_close_deleted(spark: SparkSession, tables: str, first_date: str = defaults.RECORD_DATE_1,
                       second_date: str = defaults.RECORD_DATE_2, now: str = SCD_CLOSE_NOW) -> DataFrame:
    """As ``scd2_apply_batch`` with hard deletes: keys missing from the second date close at ``now``."""
    return _scd_two_days(spark, tables, first_date, second_date, True, now)
