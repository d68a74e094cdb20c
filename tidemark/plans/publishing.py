"""What leaves the warehouse for others: a feed of changes, figures without personal data, and the keys that loads can rely on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import parse_ymd
from tidemark.operators.changes import change_feed
from tidemark.operators.keys import minimal_keys
from tidemark.plans.extract import DOB_SQL, RECORD_SQL
from tidemark.plans.workforce import latest_of_month
from tidemark.sources.io import DEPARTMENTS_SCHEMA, HR_EXTRACT_SCHEMA, JOB_TITLES_SCHEMA, read_tables

# --- the change feed ------------------------------------------------------------

FEED_COLUMNS = ["first_name", "last_name", "date_of_birth", "hire_date", "department_id", "job_title_id", "salary_cents"]


def extract_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Turn the daily full extracts into inserted, updated and deleted employees.

    Applied in date order to an empty table, the feed gives every day's extract.  Of several records of an employee
    and day, the one with the greatest id counts; values are as delivered.
    """
    raw = read_tables(spark, tables, "hr_extract").withColumn("record_date", parse_ymd("record_date"))
    # An aggregate, so that an id with very many rows is reduced before the shuffle.
    daily = raw.filter("employee_id IS NOT NULL AND record_date IS NOT NULL").groupBy("record_date", "employee_id") \
        .agg(F.max_by(F.struct(*FEED_COLUMNS), "record_id").alias("latest")).select("record_date", "employee_id", "latest.*")
    return change_feed(daily, "record_date", "employee_id", FEED_COLUMNS)


EXTRACT_CHANGE_FEED_SQL = f"""
WITH daily AS (
  SELECT d AS record_date, employee_id, {", ".join(FEED_COLUMNS)} FROM (SELECT *, {RECORD_SQL} AS d FROM hr_extract)
  WHERE employee_id IS NOT NULL AND d IS NOT NULL QUALIFY row_number() OVER (PARTITION BY d, employee_id ORDER BY record_id DESC) = 1),
days AS (SELECT record_date AS day, lag(record_date) OVER (ORDER BY record_date) AS previous FROM (SELECT DISTINCT record_date FROM daily)),
today AS (SELECT day, daily.* FROM days JOIN daily ON record_date = day),
before AS (SELECT day, daily.* FROM days JOIN daily ON record_date = previous),
pairs AS (
  SELECT coalesce(t.day, b.day) AS record_date, coalesce(t.employee_id, b.employee_id) AS employee_id,
         CASE WHEN b.day IS NULL THEN 'insert' WHEN t.day IS NULL THEN 'delete' ELSE 'update' END AS operation,
         concat_ws(',', {", ".join(f"CASE WHEN t.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in FEED_COLUMNS)}) AS changed,
         {", ".join(f"t.{c}" for c in FEED_COLUMNS)}
  FROM today t FULL JOIN before b ON t.day = b.day AND t.employee_id = b.employee_id)
SELECT record_date, employee_id, operation, CASE WHEN operation = 'update' THEN changed END AS changed_columns, {", ".join(FEED_COLUMNS)}
FROM pairs WHERE operation != 'update' OR changed != ''
"""

# --- figures without personal data ------------------------------------------------

#: No published group has fewer employees.
LEAST_EMPLOYEES = 5
#: What describes a group, from the finest level of detail to none.
GROUPED_BY = ["department_id", "job_title_id", "birth_decade"]


def anonymous_workforce(spark: SparkSession, tables: str) -> DataFrame:
    """Employees per month, department, job title and decade of birth, with small groups merged into coarser ones.

    Each employee counts at most once a month, at the finest ``detail`` (3 to 0) at which enough others are alike.
    Employees are counted first, so that neither names, ids nor dates go any further.
    """
    people = latest_of_month(spark, tables, "department_id", "job_title_id", "date_of_birth")
    left = people.withColumn("birth_decade", (F.floor(F.year("date_of_birth") / 10) * 10).cast("int")) \
        .groupBy("month", *GROUPED_BY).agg(F.count("*").alias("employees"))
    published = []
    for detail in range(len(GROUPED_BY), -1, -1):
        groups = left.groupBy("month", *GROUPED_BY[:detail]).agg(F.sum("employees").alias("employees"))
        unused = [F.lit(None).cast("int").alias(c) for c in GROUPED_BY[detail:]]
        published.append(groups.filter(F.col("employees") >= LEAST_EMPLOYEES)
                         .select("month", F.lit(detail).alias("detail"), *GROUPED_BY[:detail], *unused, "employees"))
        left = groups.filter(F.col("employees") < LEAST_EMPLOYEES)
    return reduce(DataFrame.unionByName, published)


ANONYMOUS_WORKFORCE_SQL = f"""
WITH people AS (
  SELECT date_trunc('month', d)::DATE AS month, department_id, job_title_id, CAST(year({DOB_SQL}) // 10 * 10 AS INT) AS birth_decade
  FROM (SELECT *, {RECORD_SQL} AS d FROM hr_extract) WHERE employee_id IS NOT NULL AND d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date_trunc('month', d), employee_id ORDER BY d DESC, record_id DESC) = 1),
three AS (SELECT *, count(*) OVER (PARTITION BY month, department_id, job_title_id, birth_decade) AS n3 FROM people),
two AS (SELECT *, count(*) FILTER (n3 < 5) OVER (PARTITION BY month, department_id, job_title_id) AS n2 FROM three),
one AS (SELECT *, count(*) FILTER (n3 < 5 AND n2 < 5) OVER (PARTITION BY month, department_id) AS n1 FROM two),
zero AS (SELECT *, count(*) FILTER (n3 < 5 AND n2 < 5 AND n1 < 5) OVER (PARTITION BY month) AS n0 FROM one),
placed AS (SELECT *, CASE WHEN n3 >= 5 THEN 3 WHEN n2 >= 5 THEN 2 WHEN n1 >= 5 THEN 1 WHEN n0 >= 5 THEN 0 END AS detail FROM zero)
SELECT month, detail, CASE WHEN detail > 0 THEN department_id END AS department_id, CASE WHEN detail > 1 THEN job_title_id END AS job_title_id,
       CASE WHEN detail > 2 THEN birth_decade END AS birth_decade, count(*) AS employees
FROM placed WHERE detail IS NOT NULL GROUP BY ALL
"""

# --- keys ---------------------------------------------------------------------------

#: The loader adds these to the extract, so they say nothing about its rows.
ADDED_BY_LOADER = ("record_id", "landed_at")
KEYED_TABLES = {
    "hr_extract": [c for c in HR_EXTRACT_SCHEMA.fieldNames() if c not in ADDED_BY_LOADER],
    "departments": DEPARTMENTS_SCHEMA.fieldNames(),
    "job_titles": JOB_TITLES_SCHEMA.fieldNames(),
}


def identifying_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Every smallest set of columns that identifies a row of the extract and of both reference lists."""
    found = [(table, ",".join(key), len(key)) for table, columns in KEYED_TABLES.items()
             for key in minimal_keys(read_tables(spark, tables, table), columns)]
    return spark.createDataFrame(found, "table_name string, key_columns string, n_columns int")
