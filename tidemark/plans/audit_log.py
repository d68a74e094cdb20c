"""Jobs over the run audit log (``run_events``) and the run schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import RunContext, new_work_dir
from tidemark.functions import safe_divide
from tidemark.operators import audit, checks, incremental
from tidemark.plans import defaults
from tidemark.plans.extract import _text_sql
from tidemark.sources.io import RUN_EVENTS_SCHEMA, read_tables, truncate_if_exists
from tidemark.sources.versioned import VersionedTable

EVENT_COLUMNS = [f.name for f in RUN_EVENTS_SCHEMA.fields]


def read_events(spark: SparkSession, tables: str, columns=None) -> DataFrame:
    return read_tables(spark, tables, "run_events", columns)


def _log_id_sql(ts: str = "event_timestamp") -> str:
    return f"md5(event_type || model_name || invocation_id || {_text_sql(ts, 'ts')})"


def unexpected_event_types(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted-values test on event types, with each unexpected value's count."""
    return checks.accepted_values(read_events(spark, tables, ["event_type"]), "event_type", audit.EVENT_TYPES)


UNEXPECTED_EVENT_TYPES_SQL = """
SELECT event_type AS value, count(*) AS n_rows FROM run_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('INIT', 'MODEL_START', 'MODEL_END', 'ERROR')
GROUP BY event_type
"""


def rows_per_ms(spark: SparkSession, tables: str) -> DataFrame:
    """Throughput of each model end event: rows per millisecond, 0 without a duration."""
    df = read_events(spark, tables, ["invocation_id", "event_type", "model_name", "event_timestamp",
                                "row_count", "execution_time_ms"])
    return df.filter(F.col("event_type") == "MODEL_END").select(
        "invocation_id", "model_name", "event_timestamp",
        safe_divide("row_count", "execution_time_ms", 0.0).cast("double").alias("rows_per_ms"))


ROWS_PER_MS_SQL = """
SELECT invocation_id, model_name, event_timestamp,
       CASE WHEN execution_time_ms = 0 OR execution_time_ms IS NULL THEN 0.0
            ELSE row_count::DOUBLE / execution_time_ms END AS rows_per_ms
FROM run_events WHERE event_type = 'MODEL_END'
"""


def audit_log_ids(spark: SparkSession, tables: str) -> DataFrame:
    """The audit identifier of every event."""
    df = audit.with_log_id(read_events(spark, tables))
    return df.select("invocation_id", "event_type", "model_name", "event_timestamp", "log_id")


AUDIT_LOG_IDS_SQL = f"SELECT invocation_id, event_type, model_name, event_timestamp, {_log_id_sql()} AS log_id FROM run_events"


def start_end_event_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Model start events minus model end events, in one scan."""
    df = read_events(spark, tables, ["event_type"])
    return df.agg((F.count_if(F.col("event_type") == "MODEL_START")
                   - F.count_if(F.col("event_type") == "MODEL_END")).alias("row_diff"))


START_END_EVENT_GAP_SQL = """
SELECT (SELECT count(*) FROM run_events WHERE event_type = 'MODEL_START')
     - (SELECT count(*) FROM run_events WHERE event_type = 'MODEL_END') AS row_diff
"""


def run_summary(spark: SparkSession, tables: str, sla_ms: int = 3_600_000) -> DataFrame:
    """One row per model run with duration, rows, status and a slow-run flag."""
    return audit.run_summary(read_events(spark, tables), sla_ms)


RUN_SUMMARY_SQL = """
WITH g AS (
  SELECT invocation_id, model_name, min(schema_name) AS schema_name, min(run_started_at) AS run_started_at,
         min(event_timestamp) FILTER (WHERE event_type = 'MODEL_START') AS started_at,
         max(event_timestamp) FILTER (WHERE event_type IN ('MODEL_END', 'ERROR')) AS ended_at,
         max(row_count) FILTER (WHERE event_type = 'MODEL_END') AS row_count,
         bool_or(event_type = 'ERROR') AS any_error, bool_or(event_type = 'MODEL_END') AS any_end
  FROM run_events WHERE model_name IS NOT NULL AND event_type IN ('MODEL_START', 'MODEL_END', 'ERROR')
  GROUP BY invocation_id, model_name)
SELECT invocation_id, model_name, schema_name, run_started_at, started_at, ended_at,
       CAST(trunc((epoch_us(ended_at) - epoch_us(started_at)) / 1000.0) AS BIGINT) AS duration_ms,
       row_count,
       CASE WHEN any_error THEN 'failed' WHEN any_end THEN 'success' ELSE 'unfinished' END AS status,
       coalesce(trunc((epoch_us(ended_at) - epoch_us(started_at)) / 1000.0) > 3600000, false) AS is_slow
FROM g
"""


def audit_log_init(spark: SparkSession, tables: str, ctx: RunContext = defaults.DEFAULT_CONTEXT) -> DataFrame:
    """The audit log after initialisation: existing events kept, INIT added only to an empty log."""
    return audit.audit_log_init(spark, read_events(spark, tables), ctx)


AUDIT_LOG_INIT_SQL = f"""
SELECT {_log_id_sql()} AS log_id, event_type, model_name, schema_name, invocation_id, event_timestamp, status,
       row_count, execution_time_ms, run_started_at, created_at FROM run_events
UNION ALL
SELECT md5('INIT' || 'init' || '{defaults.INVOCATION_ID}' || '{defaults.NOW}'), 'INIT', 'audit_log', 'prod',
       '{defaults.INVOCATION_ID}', TIMESTAMP '{defaults.NOW}', 'SUCCESS', 0, 0, TIMESTAMP '{defaults.NOW}',
       TIMESTAMP '{defaults.NOW}'
WHERE NOT EXISTS (SELECT 1 FROM run_events)
"""


def audit_log_retention(spark: SparkSession, tables: str, today: str = defaults.TODAY, days: int = 90) -> DataFrame:
    """Rewrite the stored log keeping events of the last ``days`` days (and undated ones)."""
    log = VersionedTable(spark, new_work_dir(spark, "audit_log"))
    log.write(read_events(spark, tables))
    log.write(incremental.apply_retention(log.read(), "event_timestamp", days, today))
    log.drop_superseded()
    return log.read()


AUDIT_LOG_RETENTION_SQL = f"""
SELECT * FROM run_events
WHERE event_timestamp IS NULL OR event_timestamp >= CAST(DATE '{defaults.TODAY}' - INTERVAL 90 DAY AS TIMESTAMP)
"""

AUDIT_LOG_CHECKS = (
    [checks.Check("log_id", "unique"), checks.Check("log_id", "not_null")]
    + [checks.Check(c, "not_null") for c in ["event_type", "model_name", "schema_name", "invocation_id",
                                             "event_timestamp", "status", "created_at"]]
    + [checks.Check("event_type", "accepted_values", tuple(audit.EVENT_TYPES))]
)


def audit_log_tests(spark: SparkSession, tables: str, failures_location: str | None = None) -> DataFrame:
    """The audit log's ten warn-level assertions, failing rows stored per assertion."""
    log = audit.with_log_id(read_events(spark, tables))
    checks.store_check_failures(log, AUDIT_LOG_CHECKS, failures_location or new_work_dir(spark, "audit_log_failures"))
    return checks.run_checks(log, AUDIT_LOG_CHECKS).select(*checks.REPORT_COLUMNS)


def _report_sql(rel: str, items: list[tuple[str, str, str]], model: str | None = None) -> str:
    parts = []
    for col, test, arg in items:
        if test == "not_null":
            f = f"(SELECT count(*) FROM {rel} WHERE {col} IS NULL)"
        elif test == "unique":
            f = f"(SELECT count(*) FROM (SELECT {col} FROM {rel} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1))"
        elif test == "accepted_values":
            f = f"(SELECT count(DISTINCT {col}) FROM {rel} WHERE {col} IS NOT NULL AND {col} NOT IN ({arg}))"
        elif test == "positive_value":
            f = f"(SELECT count(*) FROM {rel} WHERE {col} <= 0)"
        elif test == "not_empty_string":
            f = f"(SELECT count(*) FROM {rel} WHERE trim({col}, ' ') = '')"
        elif test == "date_in_past":
            f = f"(SELECT count(*) FROM {rel} WHERE {col} > DATE '{arg}')"
        else:
            raise ValueError(test)
        m = f"'{model}' AS model, " if model else ""
        parts.append(f"SELECT {m}'{col}' AS column_name, '{test}' AS test_name, {f} AS failures, 'warn' AS severity, "
                     f"CASE WHEN {f} = 0 THEN 'pass' ELSE 'warn' END AS status")
    return " UNION ALL ".join(parts)


_AUDIT_REL = f"(SELECT {_log_id_sql()} AS log_id, * FROM run_events)"
AUDIT_LOG_TESTS_SQL = _report_sql(_AUDIT_REL, [("log_id", "unique", ""), ("log_id", "not_null", "")] + [
    (c, "not_null", "") for c in ["event_type", "model_name", "schema_name", "invocation_id", "event_timestamp",
                                   "status", "created_at"]] + [
    ("event_type", "accepted_values", "'INIT', 'MODEL_START', 'MODEL_END', 'ERROR'")])


SCHEMA_CHANGE_AT = "2024-04-01 00:00:00"


def append_new_columns(spark: SparkSession, tables: str, change_at: str = SCHEMA_CHANGE_AT) -> DataFrame:
    """Append a batch with two new columns to a stored log written with the old schema.

    The stored folder holds files of both schemas; reading it merges them,
    old rows getting NULL in the new columns.
    """
    from tidemark.context import ts_lit

    all_events = read_events(spark, tables)
    old_cols = [c for c in EVENT_COLUMNS if c not in ("execution_time_ms", "created_at")]
    target = all_events.filter(F.col("event_timestamp") < ts_lit(change_at)).select(*old_cols)
    batch = all_events.filter(F.col("event_timestamp") >= ts_lit(change_at))
    location = new_work_dir(spark, "audit_log_evolving")
    target.write.mode("append").parquet(location)
    stored_cols = spark.read.parquet(location).columns
    batch.write.mode("append").parquet(location)
    merged = spark.read.option("mergeSchema", True).parquet(location)
    order = stored_cols + [c for c in batch.columns if c not in stored_cols]
    return merged.select(*order)


APPEND_NEW_COLUMNS_SQL = f"""
SELECT invocation_id, event_type, model_name, schema_name, event_timestamp, status, row_count, run_started_at,
       NULL::BIGINT AS execution_time_ms, NULL::TIMESTAMP AS created_at
FROM run_events WHERE event_timestamp < TIMESTAMP '{SCHEMA_CHANGE_AT}'
UNION ALL
SELECT invocation_id, event_type, model_name, schema_name, event_timestamp, status, row_count, run_started_at,
       execution_time_ms, created_at
FROM run_events WHERE event_timestamp >= TIMESTAMP '{SCHEMA_CHANGE_AT}'
"""


def truncate_table_if_exists(spark: SparkSession, tables: str) -> DataFrame:
    """Store a copy of the log, empty it keeping its schema, and read it back."""
    location = new_work_dir(spark, "audit_log_copy") + "/table"
    read_events(spark, tables).write.parquet(location)
    truncate_if_exists(spark, location)
    return spark.read.parquet(location)


TRUNCATE_TABLE_IF_EXISTS_SQL = "SELECT * FROM run_events WHERE false"


def missed_execution_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Execution dates in the schedule's span that no successful run completed."""
    cal = read_tables(spark, tables, "run_calendar", ["execution_date", "status"])
    span = cal.agg(F.min("execution_date").alias("lo"), F.max("execution_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("execution_date"))
    per_day = cal.groupBy("execution_date").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == "success").alias("successes"))
    return (days.join(per_day, "execution_date", "left")
            .filter(F.coalesce("successes", F.lit(0)) == 0)
            .select("execution_date", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts")))


MISSED_EXECUTION_DATES_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(execution_date), max(execution_date), INTERVAL 1 DAY)) AS DATE) AS d
              FROM run_calendar)
SELECT d AS execution_date, (SELECT count(*) FROM run_calendar c WHERE c.execution_date = d) AS attempts
FROM days WHERE NOT EXISTS (SELECT 1 FROM run_calendar c WHERE c.execution_date = d AND c.status = 'success')
"""
