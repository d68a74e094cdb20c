"""Daily loads that a too small extract batch stops.

A run whose batch holds fewer rows than required is logged as failed and changes no
table.  Its records stay in the landing zone, so the next run's batch holds them too.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import new_work_dir
from tidemark.operators import checks
from tidemark.plans.daily import SOURCE_NOT_NULL
from tidemark.plans.employees import EmployeeReplay
from tidemark.plans.schedule import successful_runs, tag_batches
from tidemark.sources.io import read_tables

MIN_BATCH_ROWS = 100


def enforced_daily_loads(spark: SparkSession, tables: str, min_count: int = MIN_BATCH_ROWS,
                         location: str | None = None) -> DataFrame:
    """Replay the daily runs, each only if its batch has at least ``min_count`` rows; one report row per run.

    The source's not-null tests only warn.  Every test's failing rows are stored under
    ``location/failures``, by test and run (``batch_run``).
    """
    location = location or new_work_dir(spark, "enforced_loads")
    runs = successful_runs(spark, tables)
    landed = tag_batches(spark, read_tables(spark, tables, "hr_extract"), runs)
    new_rows = dict(landed.groupBy("run_idx").count().collect())  # one row per scheduled run

    batches, since, rows = {}, 1, 0  # each run's first landing interval and its batch's rows
    for run in runs:
        rows += new_rows.get(run.idx, 0)
        batches[run.idx] = (since, rows)
        if rows >= min_count:
            since, rows = run.idx + 1, 0

    warnings = _test_batches(spark, landed, batches, min_count, f"{location}/failures")
    loading = [run for run in runs if batches[run.idx][1] >= min_count]
    replay = EmployeeReplay(spark, tables, f"{location}/tables", [replace(r, idx=i) for i, r in enumerate(loading, 1)])
    report, loaded = [], 0
    for run in runs:
        size = batches[run.idx][1]
        if size >= min_count:
            loaded += 1
            event = ("MODEL_END", "SUCCESS", loaded)
        else:
            replay.current(until=loaded, audit_log=True)
            replay.log_rejected("employees_current", run)
            event = ("ERROR", "FAILED", loaded)
        report.append((run.run_id, run.execution_date, min_count, size, warnings.get(run.idx, 0), *event))
    replay.current(audit_log=True)
    return spark.createDataFrame(
        [(*row[:-1], replay.row_counts.get(row[-1], 0)) for row in report],
        "run_id bigint, execution_date date, minimum bigint, batch_rows bigint, warnings bigint, event_type string, "
        "status string, current_rows bigint")


def _test_batches(spark: SparkSession, landed: DataFrame, batches: dict[int, tuple[int, int]], min_count: int,
                  location: str) -> dict[int, int]:
    """Store the failing rows of every run's tests; returns how many not-null tests found some, by run."""
    small = [(run, rows) for run, (_, rows) in batches.items() if rows < min_count]
    spark.createDataFrame(small, "batch_run int, batch_rows bigint").write.parquet(f"{location}/row_count_minimum")
    # Rows that a rejected run left behind are tested again with the next run's batch.
    tested_by = spark.createDataFrame([(interval, run) for run, (since, _) in batches.items()
                                       for interval in range(since, run + 1)], "run_idx int, batch_run int")
    tests = {f"not_null_{c}": F.col(c).isNull() for c in SOURCE_NOT_NULL}
    failing = landed.filter(" OR ".join(f"{c} IS NULL" for c in SOURCE_NOT_NULL))
    checks.store_row_failures(failing.join(tested_by, "run_idx").drop("run_idx"), tests, f"{location}/not_null")
    found = spark.read.parquet(f"{location}/not_null").groupBy("batch_run").agg(F.count_distinct("test_name"))
    return dict(found.collect())
