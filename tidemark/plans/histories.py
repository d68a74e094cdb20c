"""Employee histories by record date: what was believed when, and who held which job and salary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import parse_ymd
from tidemark.operators import periods, staging
from tidemark.plans.extract import DOB_SQL, HIRE_SQL, RECORD_SQL
from tidemark.sources.io import read_tables

PERSON = ["first_name", "last_name", "date_of_birth", "hire_date"]
ASSIGNMENT = ["department_id", "job_title_id", "salary_cents"]


def employee_history_as_known(spark: SparkSession, tables: str) -> DataFrame:
    """Employee history dated both ways: what was believed on one day about an employee on another day.

    Late records and corrections change what is believed about the past from the day they land;
    what was believed before stays on record.  Rows without employee id or valid record date are left out.
    """
    typed = staging.stage_employees(read_tables(spark, tables, "hr_extract"), extra=["landed_at"]) \
        .filter(F.col("employee_id").isNotNull() & F.col("record_date").isNotNull()) \
        .withColumn("landed_on", F.to_date("landed_at"))
    return periods.believed_periods(typed, "employee_id", "record_date", "landed_on", "record_id", PERSON)


# Works out the whole timeline anew for every day on which something landed.
EMPLOYEE_HISTORY_AS_KNOWN_SQL = f"""
WITH facts AS (
  SELECT employee_id, record_id, CAST(landed_at AS DATE) AS x, {RECORD_SQL} AS y,
         {{'f': first_name, 'l': last_name, 'b': {DOB_SQL}, 'h': {HIRE_SQL}}} AS v
  FROM hr_extract WHERE employee_id IS NOT NULL AND ({RECORD_SQL}) IS NOT NULL),
days AS (SELECT employee_id, x, row_number() OVER e AS n, lead(x) OVER e AS next_x
         FROM (SELECT DISTINCT employee_id, x FROM facts) WINDOW e AS (PARTITION BY employee_id ORDER BY x)),
timeline AS (SELECT d.employee_id, d.x, d.n, d.next_x, f.y, arg_max(f.v, f.record_id) AS v
             FROM days d JOIN facts f ON f.employee_id = d.employee_id AND f.x <= d.x GROUP BY ALL),
changes AS (SELECT *, row_number() OVER t AS i, lag(v) OVER t AS old FROM timeline WINDOW t AS (PARTITION BY employee_id, x ORDER BY y)),
spans AS (SELECT employee_id, x, n, next_x, v, y AS valid_from, lead(y) OVER (PARTITION BY employee_id, x ORDER BY y) AS valid_to
          FROM changes WHERE i = 1 OR v IS DISTINCT FROM old),
stretches AS (SELECT *, n - row_number() OVER (PARTITION BY employee_id, valid_from, valid_to, v ORDER BY n) AS stretch FROM spans)
SELECT employee_id, valid_from, valid_to, min(x) AS known_from, CASE WHEN bool_and(next_x IS NOT NULL) THEN max(next_x) END AS known_to,
       v.f AS first_name, v.l AS last_name, v.b AS date_of_birth, v.h AS hire_date
FROM stretches GROUP BY employee_id, valid_from, valid_to, v, stretch
"""


def employee_assignment_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Periods in which an employee had one department, job title and salary together.

    Joins the record dates of the extract with the removal notices.  A value that a record
    lacks stays what it was before; a removal ends a period, and a later record starts a new one.
    """
    records = read_tables(spark, tables, "hr_extract", ["employee_id", "record_id", "record_date", *ASSIGNMENT]) \
        .withColumn("record_date", parse_ymd("record_date")) \
        .filter(F.col("employee_id").isNotNull() & F.col("record_date").isNotNull())
    removals = read_tables(spark, tables, "employee_removals", ["employee_id", "removed_at"]).filter("employee_id IS NOT NULL AND removed_at IS NOT NULL") \
        .select("employee_id", F.to_date("removed_at").alias("record_date"))
    return periods.periods_of(records, removals, "employee_id", "record_date", "record_id", ASSIGNMENT)


# Looks at every single day, up to one after all dates.
EMPLOYEE_ASSIGNMENT_PERIODS_SQL = f"""
WITH facts AS (
  SELECT employee_id, y, arg_max({{'d': department_id, 'j': job_title_id, 's': salary_cents}}, record_id) AS v
  FROM (SELECT *, {RECORD_SQL} AS y FROM hr_extract) WHERE employee_id IS NOT NULL AND y IS NOT NULL GROUP BY employee_id, y),
removals AS (SELECT DISTINCT employee_id, CAST(removed_at AS DATE) AS r FROM employee_removals WHERE removed_at IS NOT NULL),
horizon AS (SELECT CAST(max(d) + INTERVAL 1 DAY AS DATE) AS last_day FROM (SELECT y AS d FROM facts UNION ALL SELECT r FROM removals)),
days AS (SELECT employee_id, CAST(unnest(generate_series(min(y), any_value(last_day), INTERVAL 1 DAY)) AS DATE) AS day
         FROM facts, horizon GROUP BY employee_id),
held AS (SELECT d.employee_id, d.day, max(f.y) AS y, arg_max(f.v.d, f.y) FILTER (f.v.d IS NOT NULL) AS department_id,
                arg_max(f.v.j, f.y) FILTER (f.v.j IS NOT NULL) AS job_title_id, arg_max(f.v.s, f.y) FILTER (f.v.s IS NOT NULL) AS salary_cents
         FROM days d JOIN facts f ON f.employee_id = d.employee_id AND f.y <= d.day GROUP BY d.employee_id, d.day),
present AS (SELECT * FROM held h WHERE NOT EXISTS (
  SELECT 1 FROM removals r WHERE r.employee_id = h.employee_id AND r.r > h.y AND r.r <= h.day)),
stretches AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY employee_id, department_id, job_title_id, salary_cents ORDER BY day) AS INTEGER)
              AS stretch FROM present)
SELECT employee_id, min(day) AS valid_from,
       CASE WHEN max(day) < (SELECT last_day FROM horizon) THEN CAST(max(day) + INTERVAL 1 DAY AS DATE) END AS valid_to,
       department_id, job_title_id, salary_cents
FROM stretches GROUP BY employee_id, department_id, job_title_id, salary_cents, stretch
"""
