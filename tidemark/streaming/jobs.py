"""Streaming jobs over the employee extract and the audit events.

Sinks are either Spark's file sink, exactly-once through its own commit
log, or ``foreachBatch`` writes into a ``VersionedTable`` whose version
number is the micro-batch id: a batch that Spark replays after a restart
finds its version already committed and is skipped, and every upsert is
idempotent besides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.context import new_work_dir
from tidemark.functions import midnight
from tidemark.operators import audit, scd, staging
from tidemark.sources import fs
from tidemark.sources.io import EMPLOYEE_REMOVALS_SCHEMA, HR_EXTRACT_SCHEMA, RUN_EVENTS_SCHEMA, table_path
from tidemark.sources.versioned import VersionedTable

TYPED_WITH_LANDING = staging.STAGED_EMPLOYEE_COLUMNS + ["landed_at"]


def _source(spark: SparkSession, tables: str, name: str, source: str | None, schema,
            max_files: int | None) -> DataFrame:
    """Files landing for one table.

    By default the table in the tables folder, be it a file or a folder of files; ``source``
    names a landing folder instead, every Parquet file in it being part of the table.
    """
    if source is None and fs.is_folder(spark, table_path(tables, name)):
        source = table_path(tables, name)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source is None:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables)
    return reader.option("pathGlobFilter", "*.parquet").parquet(source)


def _finish(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _versioned_sink(table: VersionedTable, apply):
    """A ``foreachBatch`` function applying each micro-batch at most once."""
    def run(batch: DataFrame, batch_id: int) -> None:
        live = table.live_version()
        if live is not None and live >= batch_id + 1:
            return
        prev = table.read() if table.exists() else None
        table.write(apply(prev, batch, batch_id), version=batch_id + 1)
    return run


def _read_or_empty(table: VersionedTable, like: DataFrame) -> DataFrame:
    """The table's live version, or no rows like those of ``like`` before its first micro-batch."""
    return table.read() if table.exists() else table.spark.createDataFrame([], like.schema)


class StreamLocation:
    """Where a stream keeps its checkpoints and output tables."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.root = (location or new_work_dir(spark, name)).rstrip("/")

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


# --- typed staging with a quarantine sink -----------------------------------

def stream_staging_quarantine(spark: SparkSession, tables: str, source: str | None = None,
                              location: str | None = None, max_files: int | None = None) -> DataFrame:
    """Type extract records as they land; rows with unparseable dates also go to quarantine.

    Two file sinks over the same source, each exactly-once by its own
    checkpoint.  Returns the staged table written so far.
    """
    loc = StreamLocation(spark, "stream_staging", location)
    raw = _source(spark, tables, "hr_extract", source, HR_EXTRACT_SCHEMA, max_files)
    typed = staging.stage_employees(raw)
    staged = (typed.writeStream.format("parquet")
              .option("checkpointLocation", loc.checkpoint("staged")).option("path", loc.table("staged"))
              .trigger(availableNow=True).start())
    quarantined = (staging.quarantine(raw, staging.EMPLOYEE_DATE_PARSERS).writeStream.format("parquet")
                   .option("checkpointLocation", loc.checkpoint("quarantine")).option("path", loc.table("quarantine"))
                   .trigger(availableNow=True).start())
    _finish(staged, quarantined)
    return spark.read.schema(typed.schema).parquet(loc.table("staged"))


# --- de-duplicated history ------------------------------------------------

def stream_extract_history(spark: SparkSession, tables: str, source: str | None = None,
                           location: str | None = None, max_files: int | None = None) -> DataFrame:
    """Land each record once in a history partitioned by record date.

    Redelivered copies share a ``record_id`` and a record date, so each
    micro-batch is de-duplicated and then anti-joined with the stored
    history, reading only the partitions of the dates it carries.  No
    streaming state grows with the number of records, and a replayed batch
    finds its rows already stored.
    """
    loc = StreamLocation(spark, "stream_history", location)
    history = loc.table("history")
    landing = staging.stage_employees(spark.createDataFrame([], HR_EXTRACT_SCHEMA), extra=["landed_at"])
    # Declared, as a stopped first write or a file without rows leaves nothing to infer it from.
    schema = landing.select(*TYPED_WITH_LANDING).schema

    def land(batch: DataFrame, batch_id: int) -> None:
        typed = staging.stage_employees(batch, extra=["landed_at"]).dropDuplicates(["record_id"])
        if fs.exists(spark, f"{history}/_SUCCESS") or fs.list_names(spark, history):
            dates = [r["record_date"] for r in typed.select("record_date").distinct().collect()]
            stored = spark.read.schema(schema).parquet(history).select("record_id", "record_date")
            known = [d for d in dates if d is not None]
            cond = F.col("record_date").isin(known) if known else F.lit(False)
            if None in dates:
                cond = cond | F.col("record_date").isNull()
            typed = typed.join(stored.filter(cond).select("record_id"), "record_id", "left_anti")
        typed.select(*TYPED_WITH_LANDING).write.mode("append").partitionBy("record_date").parquet(history)

    q = (_source(spark, tables, "hr_extract", source, HR_EXTRACT_SCHEMA, max_files)
         .writeStream.foreachBatch(land).option("checkpointLocation", loc.checkpoint("history"))
         .trigger(availableNow=True).start())
    _finish(q)
    if not fs.exists(spark, history):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(history).select(*TYPED_WITH_LANDING)


# --- continuously upserted current table --------------------------------------

CURRENT_STREAM_COLUMNS = ["employee_id", "record_id", "first_name", "last_name", "date_of_birth", "hire_date",
                          "record_date", "landed_at"]


def stream_order():
    """Latest landing first, then record date (NULL highest), then record id."""
    return [F.col("landed_at").desc(), F.col("record_date").desc_nulls_first(), F.col("record_id").desc()]


def stream_current_upsert(spark: SparkSession, tables: str, source: str | None = None,
                          location: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep one row per employee id: its greatest record by landing time,
    record date (NULL highest) and record id.  NULL ids are quarantined.

    Taking the greatest record is idempotent and order-free, so the table
    is the same whatever the micro-batch boundaries.
    """
    loc = StreamLocation(spark, "stream_current", location)
    current = VersionedTable(spark, loc.table("current"))

    def upsert(prev: DataFrame | None, batch: DataFrame, batch_id: int) -> DataFrame:
        typed = staging.stage_employees(batch, extra=["landed_at"])
        typed.filter(F.col("employee_id").isNull()).write.mode("overwrite").parquet(
            f"{loc.table('quarantine')}/batch={batch_id}")
        rows = typed.filter(F.col("employee_id").isNotNull()).select(*CURRENT_STREAM_COLUMNS)
        if prev is not None:
            rows = prev.select(*CURRENT_STREAM_COLUMNS).unionByName(rows)
        return staging.latest_per_key(rows, ["employee_id"], stream_order())

    q = (_source(spark, tables, "hr_extract", source, HR_EXTRACT_SCHEMA, max_files)
         .writeStream.foreachBatch(_versioned_sink(current, upsert))
         .option("checkpointLocation", loc.checkpoint("current")).trigger(availableNow=True).start())
    _finish(q)
    typed = staging.stage_employees(spark.createDataFrame([], HR_EXTRACT_SCHEMA), extra=["landed_at"])
    return _read_or_empty(current, typed).select(*CURRENT_STREAM_COLUMNS)


# --- run summary from the audit event stream ------------------------------------

def stream_run_summary(spark: SparkSession, tables: str, source: str | None = None,
                       location: str | None = None, max_files: int | None = None,
                       sla_ms: int = 3_600_000) -> DataFrame:
    """Maintain the per-model run summary as audit events arrive.

    A streaming aggregation keeps each run's partial minima, maxima and
    flags in its state; every micro-batch's changed runs are upserted into
    the stored summary, so a late end event updates its run's row.
    """
    loc = StreamLocation(spark, "stream_run_summary", location)
    summary = VersionedTable(spark, loc.table("summary"))
    events = _source(spark, tables, "run_events", source, RUN_EVENTS_SCHEMA, max_files)
    et = F.col("event_type")
    relevant = events.filter(F.col("model_name").isNotNull() & et.isin("MODEL_START", "MODEL_END", "ERROR"))
    partial = relevant.groupBy("invocation_id", "model_name").agg(
        F.min("schema_name").alias("schema_name"),
        F.min("run_started_at").alias("run_started_at"),
        F.min(F.when(et == "MODEL_START", F.col("event_timestamp"))).alias("started_at"),
        F.max(F.when(et.isin("MODEL_END", "ERROR"), F.col("event_timestamp"))).alias("ended_at"),
        F.max(F.when(et == "MODEL_END", F.col("row_count"))).alias("row_count"),
        F.max(et == "ERROR").alias("_any_error"),
        F.max(et == "MODEL_END").alias("_any_end"),
    )

    def upsert(prev: DataFrame | None, batch: DataFrame, batch_id: int) -> DataFrame:
        rows = audit.finish_run_summary(batch, sla_ms)
        if prev is None:
            return rows
        return prev.join(rows.select("invocation_id", "model_name"), ["invocation_id", "model_name"],
                         "left_anti").unionByName(rows)

    q = (partial.writeStream.outputMode("update").foreachBatch(_versioned_sink(summary, upsert))
         .option("checkpointLocation", loc.checkpoint("summary")).trigger(availableNow=True).start())
    _finish(q)
    return _read_or_empty(summary, audit.run_summary(spark.createDataFrame([], RUN_EVENTS_SCHEMA), sla_ms))


# --- type 2 history from extract micro-batches ------------------------------------

SCD_STREAM_PAYLOAD = ["first_name", "last_name", "date_of_birth", "hire_date", "record_date"]


#: Rows that one task sorts at a time, whatever the size of the table.
ROWS_PER_TASK = 500_000

SAME_DAY = ["employee_id", "landed_day", "record_date", "removed_at"]


def _spread(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks as ``n_rows`` rows need."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK)), *keys)


def _last_of_day(landed: DataFrame) -> DataFrame:
    """Of the records of an employee that landed on one day with one record date, the last; each notice once."""
    return staging.latest_per_key(landed, SAME_DAY, [F.col("record_id").desc()])


def _scd_versions(landed: DataFrame) -> DataFrame:
    """The versions that landed records and removal notices of some employees add up to.

    A record date opens a version if it is later than all that landed on earlier days.  It
    ends where the next one begins or at the first removal after its start.  Records and
    notices stay in one frame, so that rows dealt by employee need no further exchange.
    """
    earlier = Window.partitionBy("employee_id").orderBy(F.unix_date("landed_day")).rangeBetween(Window.unboundedPreceding, -1)
    events = _last_of_day(landed).withColumn("_before", F.max("record_date").over(earlier)) \
        .filter("removed_at IS NOT NULL OR _before IS NULL OR record_date > _before").drop("_before") \
        .withColumn("valid_from", midnight("record_date"))
    # at one instant a removal stands first, as it ends only what began before it
    later = Window.partitionBy("employee_id").orderBy(F.coalesce("removed_at", "valid_from"), F.col("removed_at").isNull()) \
        .rowsBetween(1, Window.unboundedFollowing)
    return events.withColumn("valid_to", F.least(F.min("valid_from").over(later), F.min("removed_at").over(later))) \
        .filter("removed_at IS NULL").withColumn("updated_at", F.col("valid_from")) \
        .select("employee_id", *SCD_STREAM_PAYLOAD, "updated_at", "valid_from", "valid_to")


def stream_scd_history(spark: SparkSession, tables: str, source: str | None = None, location: str | None = None,
                       max_files: int | None = None, removals: str | None = None) -> DataFrame:
    """Keep type 2 history from extract records and removal notices as they land.

    Each micro-batch stores what it brought in a folder of its own, which a replayed batch
    replaces, and then computes the history of just the employees it touched anew.  So the
    result doesn't depend on how the input was cut into micro-batches.  Only the last record of
    an employee, landing day and record date can open a version, so the others aren't stored:
    an id that very many records share costs no more than any other.  Records without an
    employee id or valid record date are quarantined.  ``removals`` names the notices'
    landing folder; with ``source`` alone there are none.
    """
    loc = StreamLocation(spark, "stream_scd", location)
    history, landed = VersionedTable(spark, loc.table("history")), loc.table("landed")
    stream = _source(spark, tables, "hr_extract", source, HR_EXTRACT_SCHEMA, max_files)
    if source is None or removals is not None:
        notices = _source(spark, tables, "employee_removals", removals, EMPLOYEE_REMOVALS_SCHEMA, max_files)
        stream = stream.unionByName(notices, allowMissingColumns=True)
    else:
        stream = stream.withColumns({"removal_id": F.lit(None).cast("long"), "removed_at": F.lit(None).cast("timestamp_ntz")})

    def apply(batch: DataFrame, batch_id: int) -> None:
        if (history.live_version() or 0) >= batch_id + 1:
            return
        typed = staging.stage_employees(batch.filter("removal_id IS NULL AND removed_at IS NULL"), extra=["landed_at"])
        usable = F.col("employee_id").isNotNull() & F.col("record_date").isNotNull()
        typed.filter(~usable).write.mode("overwrite").parquet(f"{loc.table('quarantine')}/batch={batch_id}")
        records = typed.filter(usable).select(
            "employee_id", "record_id", *SCD_STREAM_PAYLOAD, F.to_date("landed_at").alias("landed_day"))
        notices = batch.filter("removed_at IS NOT NULL AND employee_id IS NOT NULL").select("employee_id", "removed_at")
        rows = records.unionByName(notices, allowMissingColumns=True)
        _last_of_day(_spread(rows, batch.count(), *SAME_DAY)).write.mode("overwrite").parquet(f"{landed}/batch={batch_id}")
        all_landed = spark.read.schema(rows.schema).parquet(landed)
        dealt = _spread(all_landed, all_landed.count(), "employee_id")
        touched = spark.read.schema(rows.schema).parquet(f"{landed}/batch={batch_id}").select("employee_id").distinct()
        if history.exists():  # else every landed row is of this micro-batch
            dealt = dealt.join(touched, "employee_id", "left_semi")
        versions = _scd_versions(dealt).withColumn("snapshot_loaded_at", F.current_timestamp().cast("timestamp_ntz"))
        if history.exists():
            versions = history.read().join(touched, "employee_id", "left_anti").unionByName(versions)
        history.write(versions, version=batch_id + 1)

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", loc.checkpoint("scd"))
         .trigger(availableNow=True).start())
    _finish(q)
    typed = staging.stage_employees(spark.createDataFrame([], HR_EXTRACT_SCHEMA)) \
        .withColumns({c: F.lit(None).cast("timestamp_ntz") for c in scd.VERSION_COLUMNS})
    return scd.history_layout(_read_or_empty(history, typed), "employee_id", SCD_STREAM_PAYLOAD)


# --- alerts for overdue runs ------------------------------------------------------

RUN = ["invocation_id", "model_name"]


def stream_overdue_runs(spark: SparkSession, tables: str, source: str | None = None, location: str | None = None,
                        max_files: int | None = None, limit_s: int = 3600) -> DataFrame:
    """Raise an alert for every model run that has not ended within its time limit.

    The stream's state keeps each run's first start and first end, so the order of events
    doesn't matter.  A small table holds the runs without an end in time.  Every micro-batch
    takes in the runs that it changed, and compares all deadlines with the newest event time
    seen: an alert is raised as soon as that is later, and withdrawn if an end in time still
    arrives.  The alerts that a micro-batch raised and withdrew go to a folder of its own under
    ``alerts``, which a repeated batch replaces.  Returns the alerts that stand.
    """
    loc = StreamLocation(spark, "stream_overdue", location)
    open_runs, clock = VersionedTable(spark, loc.table("open_runs")), VersionedTable(spark, loc.table("clock"))
    stamp = F.col("event_timestamp")
    runs = _source(spark, tables, "run_events", source, RUN_EVENTS_SCHEMA, max_files).groupBy(*RUN).agg(
        F.min(F.when(F.col("event_type") == "MODEL_START", stamp)).alias("started_at"),
        F.min(F.when(F.col("event_type").isin("MODEL_END", "ERROR"), stamp)).alias("ended_at"), F.max(stamp).alias("newest"))

    def judge(batch: DataFrame, batch_id: int) -> None:
        if (open_runs.live_version() or 0) > batch_id:
            return
        newest = batch.select("newest")
        if clock.exists():
            newest = newest.unionByName(clock.read())
        clock.write(newest.agg(F.max("newest").alias("newest")), version=batch_id + 1)

        changed = batch.filter("model_name IS NOT NULL AND started_at IS NOT NULL") \
            .withColumn("deadline", F.col("started_at") + F.make_dt_interval(secs=F.lit(limit_s)))
        late = changed.filter("ended_at IS NULL OR ended_at > deadline").select(*RUN, "started_at", "deadline")
        before = open_runs.read() if open_runs.exists() else late.limit(0).withColumn("overdue", F.lit(False))
        held = before.drop("overdue").join(changed.select(*RUN), RUN, "left_anti").unionByName(late)
        judged = held.crossJoin(F.broadcast(clock.read())) \
            .withColumn("overdue", F.coalesce(F.col("newest") > F.col("deadline"), F.lit(False))).drop("newest")
        version, folder = open_runs.prepare(judged, version=batch_id + 1)

        was, now = before.filter("overdue"), spark.read.parquet(f"{open_runs.location}/{folder}").filter("overdue")
        was.join(now, RUN, "left_anti").withColumn("alert", F.lit("withdrawn")) \
            .unionByName(now.join(was, RUN, "left_anti").withColumn("alert", F.lit("raised"))) \
            .drop("overdue").write.mode("overwrite").parquet(f"{loc.table('alerts')}/batch={batch_id}")
        open_runs.commit(version, folder)  # last, so that a stopped batch is judged anew

    q = (runs.writeStream.outputMode("update").foreachBatch(judge).option("checkpointLocation", loc.checkpoint("runs"))
         .trigger(availableNow=True).start())
    _finish(q)
    layout = "invocation_id string, model_name string, started_at timestamp_ntz, deadline timestamp_ntz, overdue boolean"
    return _read_or_empty(open_runs, spark.createDataFrame([], layout)).filter("overdue").drop("overdue")


# Expected-result SQL (DuckDB) for the streams whose result is fixed.

def _staged_sql() -> str:
    from tidemark.plans.extract import DOB_SQL, HIRE_SQL, RECORD_SQL

    return (f"SELECT record_id, employee_id, first_name, last_name, {DOB_SQL} AS date_of_birth, "
            f"{HIRE_SQL} AS hire_date, {RECORD_SQL} AS record_date, landed_at FROM hr_extract")


STREAM_STAGING_QUARANTINE_SQL = (f"SELECT record_id, employee_id, first_name, last_name, date_of_birth, hire_date, "
                                 f"record_date FROM ({_staged_sql()})")

STREAM_EXTRACT_HISTORY_SQL = f"SELECT DISTINCT * FROM ({_staged_sql()})"

STREAM_CURRENT_UPSERT_SQL = f"""
SELECT employee_id, record_id, first_name, last_name, date_of_birth, hire_date, record_date, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id
                               ORDER BY landed_at DESC, record_date DESC NULLS FIRST, record_id DESC) AS rn
  FROM ({_staged_sql()}) WHERE employee_id IS NOT NULL) WHERE rn = 1
"""


STREAM_OVERDUE_RUNS_SQL = """
WITH runs AS (
  SELECT invocation_id, model_name, min(event_timestamp) FILTER (event_type = 'MODEL_START') AS started_at,
         min(event_timestamp) FILTER (event_type IN ('MODEL_END', 'ERROR')) AS ended_at
  FROM run_events WHERE model_name IS NOT NULL GROUP BY 1, 2)
SELECT invocation_id, model_name, started_at, started_at + INTERVAL 1 HOUR AS deadline
FROM runs
WHERE started_at IS NOT NULL AND (ended_at IS NULL OR ended_at > started_at + INTERVAL 1 HOUR)
  AND (SELECT max(event_timestamp) FROM run_events) > started_at + INTERVAL 1 HOUR
"""


def _summary_sql() -> str:
    from tidemark.plans.audit_log import RUN_SUMMARY_SQL

    return RUN_SUMMARY_SQL


STREAM_RUN_SUMMARY_SQL = _summary_sql()
