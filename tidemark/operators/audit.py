"""The run audit log: creation, model start and end events, run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import RunContext
from tidemark.functions import audit_log_id

AUDIT_LOG_COLUMNS = ["log_id", "event_type", "model_name", "schema_name", "invocation_id",
                     "event_timestamp", "status", "row_count", "execution_time_ms",
                     "run_started_at", "created_at"]

AUDIT_LOG_DDL = ("log_id string, event_type string, model_name string, schema_name string, "
                 "invocation_id string, event_timestamp timestamp_ntz, status string, row_count bigint, "
                 "execution_time_ms bigint, run_started_at timestamp_ntz, created_at timestamp_ntz")

# Event types and statuses the audit log accepts.
EVENT_TYPES = ["INIT", "MODEL_START", "MODEL_END", "ERROR"]


def with_log_id(events: DataFrame) -> DataFrame:
    """The log's columns with ``log_id`` hashed from type, model, invocation and time."""
    return events.select(
        audit_log_id("event_type", "model_name", "invocation_id", "event_timestamp").alias("log_id"),
        *[c for c in AUDIT_LOG_COLUMNS if c != "log_id"])


def audit_log_init(spark: SparkSession, existing: DataFrame | None, ctx: RunContext) -> DataFrame:
    """The log after initialisation: unchanged if it has rows, else one INIT event.

    The emptiness test is a one-row aggregate joined to the INIT row, so
    nothing is collected.
    """
    init = spark.createDataFrame([(1,)], "one int").select(
        F.md5(F.concat(F.lit("INIT"), F.lit("init"), F.lit(ctx.invocation_id), ctx.now_col().cast("string"))).alias("log_id"),
        F.lit("INIT").alias("event_type"),
        F.lit("audit_log").alias("model_name"),
        F.lit(ctx.schema).alias("schema_name"),
        F.lit(ctx.invocation_id).alias("invocation_id"),
        ctx.now_col().alias("event_timestamp"),
        F.lit("SUCCESS").alias("status"),
        F.lit(0).cast("long").alias("row_count"),
        F.lit(0).cast("long").alias("execution_time_ms"),
        ctx.started_col().alias("run_started_at"),
        ctx.now_col().alias("created_at"),
    )
    if existing is None:
        return init
    current = with_log_id(existing)
    empty = existing.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 0)
    return current.unionByName(init.crossJoin(empty).drop("_n"))


def model_events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Audit events from plain values, with ``log_id`` computed by Spark.

    Each row is (event_type, model_name, schema_name, invocation_id,
    event_timestamp, status, row_count, execution_time_ms, run_started_at,
    created_at), timestamps as naive ``datetime`` wall-clock values.  The
    values travel as data, not as literals, so every run reuses the same
    compiled plan.
    """
    schema = ("event_type string, model_name string, schema_name string, invocation_id string, "
              "event_timestamp timestamp_ntz, status string, row_count bigint, execution_time_ms bigint, "
              "run_started_at timestamp_ntz, created_at timestamp_ntz")
    return with_log_id(spark.createDataFrame(rows, schema))


def _hooks_enabled(ctx: RunContext) -> bool:
    # Continuous-integration runs write no audit events.
    return ctx.target != "ci"


def log_model_start(spark: SparkSession, model: str, ctx: RunContext, at) -> DataFrame:
    """A ``MODEL_START`` / ``RUNNING`` event with NULL metrics; none for target ``ci``."""
    rows = [("MODEL_START", model, ctx.schema, ctx.invocation_id, at, "RUNNING", None, None,
             _as_dt(ctx.run_started_at), at)] if _hooks_enabled(ctx) else []
    return model_events(spark, rows)


def log_model_end(spark: SparkSession, model: str, ctx: RunContext, at, row_count: int,
                  execution_time_ms: int | None = None) -> DataFrame:
    """A ``MODEL_END`` / ``SUCCESS`` event with the whole table's row count; none for ``ci``."""
    rows = [("MODEL_END", model, ctx.schema, ctx.invocation_id, at, "SUCCESS", int(row_count),
             execution_time_ms, _as_dt(ctx.run_started_at), at)] if _hooks_enabled(ctx) else []
    return model_events(spark, rows)


def _as_dt(value):
    import datetime as dt

    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def run_summary(events: DataFrame, sla_ms: int = 3_600_000) -> DataFrame:
    """Pair start and end events per (invocation, model) into one run row.

    Repeated events change nothing: every output is a min, max or flag.
    Status is ``failed`` with any ERROR, else ``success`` with any end,
    else ``unfinished``; ``is_slow`` when the duration exceeds ``sla_ms``.
    """
    et = F.col("event_type")
    relevant = events.filter(F.col("model_name").isNotNull() & et.isin("MODEL_START", "MODEL_END", "ERROR"))
    g = relevant.groupBy("invocation_id", "model_name").agg(
        F.min("schema_name").alias("schema_name"),
        F.min("run_started_at").alias("run_started_at"),
        F.min(F.when(et == "MODEL_START", F.col("event_timestamp"))).alias("started_at"),
        F.max(F.when(et.isin("MODEL_END", "ERROR"), F.col("event_timestamp"))).alias("ended_at"),
        F.max(F.when(et == "MODEL_END", F.col("row_count"))).alias("row_count"),
        F.max(et == "ERROR").alias("_any_error"),
        F.max(et == "MODEL_END").alias("_any_end"),
    )
    return finish_run_summary(g, sla_ms)


def finish_run_summary(g: DataFrame, sla_ms: int = 3_600_000) -> DataFrame:
    duration = F.timestamp_diff("MILLISECOND", F.col("started_at"), F.col("ended_at"))
    return g.select(
        "invocation_id", "model_name", "schema_name", "run_started_at", "started_at", "ended_at",
        duration.cast("long").alias("duration_ms"),
        F.col("row_count").cast("long").alias("row_count"),
        F.when(F.col("_any_error"), F.lit("failed"))
         .when(F.col("_any_end"), F.lit("success"))
         .otherwise(F.lit("unfinished")).alias("status"),
        F.coalesce(duration > F.lit(sla_ms), F.lit(False)).alias("is_slow"),
    )
