"""The employee tables, kept current by the daily schedule.

Two ways to reach the same tables:

* ``EmployeeReplay`` steps through every successful run the way the daily
  schedule does: each run reads the table the run before wrote, applies its
  batch (merge, delete+insert, append, SCD2) and writes the next state.
  Every run's write is committed before the next starts, so a stopped
  replay resumes at the first uncommitted run.
* The ``rebuild_*`` functions compute the state after the last run in a
  single pass with joins and windows.  They serve jobs that only need the
  final tables, and they cross-check the replay.

Both first stage the extract once: each row is typed and tagged with its
run, and reduced to the run's top row per employee.  That reduction keeps
only one row per key per map task before the shuffle, so the placeholder
id that holds a large share of all rows costs no more than any other key.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.context import new_work_dir
from tidemark.functions import midnight
from tidemark.operators import audit, incremental, scd, staging
from tidemark.plans.schedule import Run, runs_frame, successful_runs, tag_batches
from tidemark.sources import fs
from tidemark.sources.io import read_tables
from tidemark.sources.versioned import VersionedTable

CURRENT_COLUMNS = ["employee_id", "first_name", "last_name", "date_of_birth", "hire_date", "record_date"]
SCD_PAYLOAD = ["first_name", "last_name", "date_of_birth", "hire_date", "record_date"]
SCD_COLUMNS = ["employee_id", *SCD_PAYLOAD, "full_name", "snapshot_loaded_at", "scd_id", "updated_at",
               "valid_from", "valid_to"]
FACT_COLUMNS = CURRENT_COLUMNS + ["loaded_at"]

#: Rows of a run's batch in one file at most.
ROWS_PER_FILE = 100_000


def typed_batches(spark: SparkSession, tables: str, runs: list[Run], extra: tuple[str, ...] = ()) -> DataFrame:
    """The typed extract with ``run_idx`` and ``extra`` columns; rows landing after the last run are left out."""
    raw = read_tables(spark, tables, "hr_extract",
                      ["record_id", "employee_id", "first_name", "last_name", "date_of_birth", "hire_date",
                       "record_date", "landed_at", *extra])
    return staging.stage_employees(tag_batches(spark, raw, runs), extra=["run_idx", *extra])


def current_tops(typed: DataFrame) -> DataFrame:
    """Per run and employee id (NULL ids forming one group): the latest record,
    a NULL record date ranking first, then the greatest ``record_id``.

    The id stands first in the keys, as it tells rows apart sooner than the run while they are sorted."""
    return staging.latest_per_key(typed, ["employee_id", "run_idx"], staging.latest_record_order())


def scd_tops(typed: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Per run and non-NULL employee id: the row with the greatest valid record date,
    then record id, with ``updated_at`` at that date's midnight."""
    valid = typed.filter(F.col("employee_id").isNotNull() & F.col("record_date").isNotNull())
    tops = staging.latest_per_key(valid, ["employee_id", "run_idx"],
                                  [F.col("record_date").desc(), F.col("record_id").desc()])
    clocks = runs_df.select("run_idx", F.col("clock").alias("snapshot_loaded_at"))
    return tops.withColumn("updated_at", midnight("record_date")).join(clocks, "run_idx")


def scd_quarantine(typed: DataFrame) -> DataFrame:
    """Rows the history cannot take: no employee id, or no usable record date."""
    return typed.filter(F.col("employee_id").isNull() | F.col("record_date").isNull())


# --- single-pass rebuilds ---------------------------------------------------

def rebuild_current(tops: DataFrame) -> DataFrame:
    """The current table after the last run: each employee's top row from its
    latest run, plus every run's top NULL-id row (a NULL id never matches)."""
    keyed = staging.latest_per_key(tops.filter(F.col("employee_id").isNotNull()), ["employee_id"],
                                   [F.col("run_idx").desc()])
    return keyed.select(*CURRENT_COLUMNS).unionByName(
        tops.filter(F.col("employee_id").isNull()).select(*CURRENT_COLUMNS))


def rebuild_fact(tops: DataFrame, runs_df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The history fact after the last run, in one pass, with ``extra`` columns of ``tops``.

    The first run appends the whole current table; run r after it appends
    the current rows whose record date is its execution date.  A current row
    stays current from the run that brought it until the next run bringing
    its key, so each row is joined to the runs of its date within that span.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("employee_id").orderBy("run_idx")
    spans = tops.withColumn("_until", F.when(F.col("employee_id").isNotNull(), F.lead("run_idx").over(w)))
    first = runs_df.filter(F.col("run_idx") == 1).select(F.col("clock").alias("loaded_at"))
    first_rows = spans.filter(F.col("run_idx") == 1).crossJoin(first).select(*FACT_COLUMNS, *extra)
    later = (runs_df.filter(F.col("run_idx") > 1).select(
        F.col("run_idx").alias("_r"), F.col("execution_date").alias("_e"), F.col("clock").alias("loaded_at")))
    cond = ((spans["record_date"] == later["_e"]) & (later["_r"] >= spans["run_idx"])
            & (spans["_until"].isNull() | (later["_r"] < spans["_until"])))
    later_rows = spans.join(later, cond, "inner").select(*FACT_COLUMNS, *extra)
    return first_rows.unionByName(later_rows)


def rebuild_scd(scd_top_rows: DataFrame, runs_df: DataFrame) -> DataFrame:
    """The type 2 history after the last run, in one pass."""
    versions = scd.scd2_rebuild(scd_top_rows, runs_df.select("run_idx", "clock"), "employee_id", SCD_PAYLOAD)
    return scd.history_layout(versions, "employee_id", SCD_PAYLOAD).select(*SCD_COLUMNS)


def staged_inputs(spark: SparkSession, tables: str):
    runs = successful_runs(spark, tables)
    return runs, runs_frame(spark, runs), typed_batches(spark, tables, runs)


def current_table(spark: SparkSession, tables: str) -> DataFrame:
    """The current employee table after every successful run, computed in one pass."""
    _, _, typed = staged_inputs(spark, tables)
    return rebuild_current(current_tops(typed))


def fact_table(spark: SparkSession, tables: str) -> DataFrame:
    """The history fact after every successful run, computed in one pass."""
    _, runs_df, typed = staged_inputs(spark, tables)
    return rebuild_fact(current_tops(typed), runs_df)


def scd_history(spark: SparkSession, tables: str) -> DataFrame:
    """The type 2 employee history after every successful run, computed in one pass."""
    _, runs_df, typed = staged_inputs(spark, tables)
    return rebuild_scd(scd_tops(typed, runs_df), runs_df)


# --- run-by-run replay ------------------------------------------------------

class EmployeeReplay:
    """Replays the schedule run by run into stored tables under ``location``.

    ``stage()`` writes each run's top rows once, partitioned by run, so a run
    reads only its own batch.  Every replay method resumes after the last
    committed run of its table.  ``runs``, numbered from 1, replaces the
    schedule's successful runs.
    """

    def __init__(self, spark: SparkSession, tables: str, location: str | None = None, runs: list[Run] | None = None):
        self.spark = spark
        self.tables = tables
        self.location = (location or new_work_dir(spark, "employee_replay")).rstrip("/")
        self.runs = runs if runs is not None else successful_runs(spark, tables)
        self.runs_df = runs_frame(spark, self.runs)
        self._staged: dict[str, set[int]] = {}
        self._schemas: dict = {}
        self._state_schemas: dict = {}
        self._logged_before: set[tuple[str, str, str]] | None = None
        self.row_counts: dict[int, int] = {}  # rows in the current table after each run of an audited replay

    def _stage_path(self, name: str) -> str:
        return f"{self.location}/staged/{name}"

    def stage(self, name: str) -> set[int]:
        """Write the per-run top rows for ``current`` or ``scd`` once; returns runs with rows."""
        if name in self._staged:
            return self._staged[name]
        path = self._stage_path(name)
        typed = typed_batches(self.spark, self.tables, self.runs)
        if name == "current":
            tops = current_tops(typed).select("run_idx", "record_id", *CURRENT_COLUMNS)
        else:
            tops = scd_tops(typed, self.runs_df).select("run_idx", "employee_id", *SCD_PAYLOAD, "updated_at")
        if not fs.exists(self.spark, f"{path}/_SUCCESS"):
            if name == "scd":
                typed.transform(scd_quarantine).write.mode("overwrite").parquet(f"{self.location}/scd_quarantine")
            # Tasks of even size that each cover a few runs.  A large batch goes to
            # several files, as a run reads and merges each file in one task.
            (tops.hint("rebalance", "run_idx").write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
             .partitionBy("run_idx").parquet(path))
        present = {int(n.split("=", 1)[1]) for n in fs.list_names(self.spark, path) if n.startswith("run_idx=")}
        self._staged[name] = present
        self._schemas[name] = tops.drop("run_idx").schema
        return present

    def _batch(self, name: str, run: Run) -> DataFrame | None:
        if run.idx not in self.stage(name):
            return None
        return self.spark.read.schema(self._schemas[name]).parquet(f"{self._stage_path(name)}/run_idx={run.idx}")

    def _read(self, path: str, key: str) -> DataFrame:
        """Read a state this replay wrote, reusing its schema instead of the file footers."""
        schema = self._state_schemas.get(key)
        if schema is None:
            df = self.spark.read.parquet(path)
            self._state_schemas[key] = df.schema
            return df
        return self.spark.read.schema(schema).parquet(path)

    def _runs_after(self, table: VersionedTable, until: int | None) -> list[Run]:
        start = table.live_version() or 0
        end = until if until is not None else len(self.runs)
        return [r for r in self.runs if start < r.idx <= end]

    def current(self, mode: str = "merge", until: int | None = None, fact: bool = False,
                audit_log: bool = False) -> VersionedTable:
        """Replay the current table (``merge``) or the snapshot (``delete_insert``).

        With ``fact`` each run then appends its execution date's current rows
        (all rows on the first run) to the history fact.  With ``audit_log``
        an event is logged before each run and one after it, the end event
        carrying the table's row count; a run that raises logs an error
        event.  What a stopped replay still owed to the fact or the log is
        made up for first.
        """
        name = "employees_current" if mode == "merge" else "employees_snapshot"
        table = VersionedTable(self.spark, f"{self.location}/{name}")
        self.stage("current")
        # Fact appends only read a committed state, so they overlap the next run's merge.
        with ThreadPoolExecutor(max_workers=1) as appends:
            pending = self._make_up(table, name, fact, audit_log, appends)
            for run in self._runs_after(table, until):
                if audit_log:
                    self._log_events([self._event(name, run, "MODEL_START", "RUNNING")])
                try:
                    rows = self._step(table, name, mode, run, audit_log)
                except Exception:
                    if audit_log:
                        self._log_events([self._event(name, run, "ERROR", "FAILED")])
                    raise
                if audit_log:
                    self.row_counts[run.idx] = rows
                    self._log_events([self._event(name, run, "MODEL_END", "SUCCESS", rows)])
                if fact:
                    pending.append(appends.submit(self._append_fact, table.live_path(), run))
            for f in pending:
                f.result()
        if not table.exists():
            # No successful run yet: the table exists, empty, with its schema.
            table.write(self.spark.createDataFrame([], self._schemas["current"]).select(*CURRENT_COLUMNS), version=0)
        return table

    def _make_up(self, table: VersionedTable, name: str, fact: bool, audit_log: bool, appends: ThreadPoolExecutor) -> list:
        """Append what committed runs have not yet appended to the fact and the audit log; returns pending appends."""
        done = [r for r in self.runs if r.idx <= (table.live_version() or 0)]
        in_fact = {version for version, _ in self._fact.committed()} if fact and done else set()
        no_fact = [r for r in done if fact and r.idx not in in_fact]
        no_end = [r for r in done if audit_log and r.idx not in self.row_counts
                  and ("MODEL_END", name, r.invocation_id) not in self._logged()]
        if not no_fact and not no_end:
            return []
        states = dict(table.committed())
        for run in no_end:
            rows = self._read(states[run.idx], name).count()
            self._log_events([self._event(name, run, "MODEL_START", "RUNNING"),
                              self._event(name, run, "MODEL_END", "SUCCESS", rows)])
        return [appends.submit(self._append_fact, states[run.idx], run) for run in no_fact]

    def _step(self, table: VersionedTable, name: str, mode: str, run: Run, count: bool) -> int | None:
        """Apply one run and commit it; returns the table's row count if asked to."""
        prev = self._read(table.live_path(), name) if table.exists() else None
        batch = self._batch("current", run)
        if batch is None and prev is not None:
            table.commit(run.idx)
            return prev.count() if count else None
        if batch is None:
            batch = self.spark.createDataFrame([], self._schemas["current"])
        op = incremental.merge_upsert if mode == "merge" else incremental.delete_insert
        merged = op(prev, batch.select(*CURRENT_COLUMNS), ["employee_id"])
        if not count:
            table.write(merged, version=run.idx)
            return None
        observation = Observation(f"{name}_{run.idx}")
        table.write(merged.observe(observation, F.count(F.lit(1)).alias("n")), version=run.idx)
        return observation.get["n"]

    @property
    def _fact(self) -> VersionedTable:
        """The fact: one folder per run, so a run that is repeated replaces only its own rows."""
        return VersionedTable(self.spark, f"{self.location}/fact_employee_history", prefix="run=")

    def _append_fact(self, state_path: str, run: Run) -> None:
        """Append the run's rows: the whole table on the first run, else its execution date's.

        The date and clock come in as a one-row frame rather than literals,
        so every run reuses one compiled plan.
        """
        state = self._read(state_path, "employees_current")
        params = self.spark.createDataFrame([(run.idx == 1, run.execution_date, run.run_started_at)],
                                            "_all boolean, _day date, loaded_at timestamp_ntz")
        rows = (state.crossJoin(F.broadcast(params))
                .filter(F.col("_all") | (F.col("record_date") == F.col("_day"))))
        self._fact.write(rows.select(*FACT_COLUMNS), partition_by=("record_date",), version=run.idx)

    def fact_history(self) -> DataFrame:
        """The rows that all committed runs appended to the history fact."""
        self.stage("current")
        fields = self.spark.createDataFrame([], self._schemas["current"]).withColumn(
            "loaded_at", F.lit(None).cast("timestamp_ntz")).select(*FACT_COLUMNS).schema
        return self._fact.read_appended(fields)

    @property
    def audit_path(self) -> str:
        return f"{self.location}/audit_log"

    def audit_events(self) -> DataFrame:
        """The audit log; empty before the first run."""
        if not fs.exists(self.spark, self.audit_path):
            return self.spark.createDataFrame([], audit.AUDIT_LOG_DDL)
        return self.spark.read.schema(audit.AUDIT_LOG_DDL).parquet(self.audit_path)

    def _logged(self) -> set[tuple[str, str, str]]:
        """Events that an earlier, stopped replay logged: at most a few per scheduled run."""
        if self._logged_before is None:
            events = self.audit_events().select("event_type", "model_name", "invocation_id").distinct()
            self._logged_before = {tuple(e) for e in events.collect()}
        return self._logged_before

    def _event(self, model: str, run: Run, event_type: str, status: str, rows: int | None = None) -> tuple:
        now = max(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), run.run_started_at)
        return (event_type, model, run.target, run.invocation_id, now, status, rows, None, run.run_started_at, now)

    def _log_events(self, events: list[tuple]) -> None:
        """Append events to the audit log, without the starts that a stopped replay logged already."""
        new = [e for e in events if e[0] != "MODEL_START" or e[:2] + e[3:4] not in self._logged()]
        if new:
            audit.model_events(self.spark, new).coalesce(1).write.mode("append").parquet(self.audit_path)

    def log_rejected(self, model: str, run: Run) -> None:
        """Log a run whose batch failed a test that must pass, so that it never changed the table."""
        self._log_events([self._event(model, run, "MODEL_START", "RUNNING"), self._event(model, run, "ERROR", "FAILED")])

    def scd(self, until: int | None = None) -> VersionedTable:
        """Replay the type 2 history with hard deletes.

        Each run writes, in one job, the next state (one row per key) and the
        versions it closed; closed versions are never rewritten.
        """
        table = VersionedTable(self.spark, f"{self.location}/employee_scd_runs")
        self.stage("scd")
        for run in self._runs_after(table, until):
            prev = None
            if table.exists():
                prev = self._read(f"{table.live_path()}/_kind=state", "scd_state")
            batch = self._batch("scd", run)
            if batch is None:
                batch = self.spark.createDataFrame([], self._schemas["scd"])
            params = self.spark.createDataFrame([(run.run_started_at,)], "_clock timestamp_ntz")
            out = scd.scd2_apply(prev, batch, "employee_id", SCD_PAYLOAD, clock=F.col("_clock"),
                                 loaded_at=F.col("_clock"), params=params)
            table.write(out, partition_by=("_kind",), version=run.idx)
        if not table.exists():
            empty = self.spark.createDataFrame([], self._schemas["scd"])
            params = self.spark.createDataFrame([], "_clock timestamp_ntz")
            out = scd.scd2_apply(None, empty, "employee_id", SCD_PAYLOAD, clock=F.col("_clock"),
                                 loaded_at=F.col("_clock"), params=params)
            table.write(out, partition_by=("_kind",), version=0)
        return table

    def scd_history(self) -> DataFrame:
        """Every version: those closed by committed runs plus the last state's open ones."""
        table = VersionedTable(self.spark, f"{self.location}/employee_scd_runs")
        closed_paths = [f"{p}/_kind=closed" for _, p in table.committed()
                        if fs.exists(self.spark, f"{p}/_kind=closed")]
        state_path = f"{table.live_path()}/_kind=state"
        if fs.exists(self.spark, state_path):
            state = self.spark.read.parquet(state_path).filter(F.col("is_open"))
        else:
            state = self._empty_versions()
        versions = state
        if closed_paths:
            versions = state.unionByName(self.spark.read.parquet(*closed_paths))
        return scd.history_layout(versions, "employee_id", SCD_PAYLOAD).select(*SCD_COLUMNS)

    def _empty_versions(self) -> DataFrame:
        empty = self.spark.createDataFrame([], self._schemas["scd"])
        params = self.spark.createDataFrame([], "_clock timestamp_ntz")
        out = scd.scd2_apply(None, empty, "employee_id", SCD_PAYLOAD, clock=F.col("_clock"),
                             loaded_at=F.col("_clock"), params=params)
        return out.drop("_kind")
