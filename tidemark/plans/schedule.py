"""The daily schedule: successful runs and the extract batch each one loads.

A run's batch is every extract row that landed after the previous
successful run started (no lower bound for the first) and at or before the
run's own start; rows landing after the last run wait for a later one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import ts_lit
from tidemark.sources.io import read_tables

# The run list is metadata, one row per scheduled day; above this many runs
# the batch tagging stops forcing a broadcast and lets the planner choose.
BROADCAST_RUN_DAYS = 200_000


@dataclass(frozen=True)
class Run:
    idx: int
    run_id: int
    execution_date: dt.date
    run_started_at: dt.datetime
    invocation_id: str
    target: str


def successful_runs(spark: SparkSession, tables: str) -> list[Run]:
    """The successful runs in start order, numbered from 1.

    The schedule has one row per day, so it is small enough to bring to the
    driver, which steps through it.
    """
    cal = (read_tables(spark, tables, "run_calendar")
           .filter(F.col("status") == "success")
           .orderBy("run_started_at", "run_id"))
    return [Run(i + 1, r["run_id"], r["execution_date"], r["run_started_at"], r["invocation_id"], r["target"])
            for i, r in enumerate(cal.collect())]


def runs_frame(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """``run_idx``, ``execution_date``, ``clock`` (the run's start) and ids of each run.

    Marked for broadcast when the schedule is within ``BROADCAST_RUN_DAYS``
    rows, a count known here; joins against it then never shuffle the data
    side.  Beyond that the planner chooses.
    """
    df = spark.createDataFrame(
        [(r.idx, r.run_id, r.execution_date, r.run_started_at, r.invocation_id, r.target) for r in runs],
        "run_idx int, run_id bigint, execution_date date, clock timestamp_ntz, invocation_id string, target string")
    return F.broadcast(df) if len(runs) <= BROADCAST_RUN_DAYS else df


def _windows(spark: SparkSession, runs: list[Run]) -> DataFrame:
    rows = []
    for i, r in enumerate(runs):
        prev = runs[i - 1].run_started_at if i else None
        day = prev.date() if prev else r.run_started_at.date()
        while day <= r.run_started_at.date():
            rows.append((r.idx, day, prev, r.run_started_at))
            day += dt.timedelta(days=1)
    return spark.createDataFrame(
        rows, "run_idx int, _land_day date, _prev_start timestamp_ntz, _start timestamp_ntz"), len(rows)


def tag_batches(spark: SparkSession, raw: DataFrame, runs: list[Run], landed_at: str = "landed_at") -> DataFrame:
    """Add ``run_idx``, the run whose batch each row belongs to; later rows are dropped.

    An equi-join on the landing day against the runs' day windows, with the
    exact start times as a join condition.  A row meets at most the two
    runs whose windows share its day.
    """
    if not runs:
        return raw.withColumn("run_idx", F.lit(None).cast("int")).filter(F.lit(False))
    windows, n = _windows(spark, runs)
    if n <= BROADCAST_RUN_DAYS:
        windows = F.broadcast(windows)
    first_day = runs[0].run_started_at.date()
    day = F.greatest(F.to_date(F.col(landed_at)), F.lit(first_day))
    cond = ((day == windows["_land_day"])
            & (windows["_prev_start"].isNull() | (F.col(landed_at) > windows["_prev_start"]))
            & (F.col(landed_at) <= windows["_start"]))
    return raw.join(windows, cond, "inner").drop("_land_day", "_prev_start", "_start")


def batch_of(spark: SparkSession, raw: DataFrame, runs: list[Run], run: Run, landed_at: str = "landed_at") -> DataFrame:
    """The batch of a single run, as a plain filter."""
    prev = runs[run.idx - 2].run_started_at if run.idx > 1 else None
    cond = F.col(landed_at) <= ts_lit(run.run_started_at)
    if prev is not None:
        cond = cond & (F.col(landed_at) > ts_lit(prev))
    return raw.filter(cond)
