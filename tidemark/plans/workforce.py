"""Workforce reports: daily headcount, monthly movement between departments, monthly payroll by job level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.context import new_work_dir
from tidemark.operators import staging
from tidemark.plans import defaults
from tidemark.plans.dimensions import DIM_DEPARTMENTS_SQL, JOB_TITLE_LIMITS, build_dim_departments, within_limits
from tidemark.plans.employee_sql import HEADCOUNT_SQL
from tidemark.plans.employees import current_tops, rebuild_fact, typed_batches
from tidemark.plans.schedule import runs_frame, successful_runs
from tidemark.sources.io import read_tables


def latest_of_month(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Each employee's latest record of every calendar month: greatest record date, then record id."""
    extra = [c for c in columns if c not in staging.STAGED_EMPLOYEE_COLUMNS]
    typed = staging.stage_employees(read_tables(spark, tables, "hr_extract"), extra)
    valid = typed.filter(F.col("employee_id").isNotNull() & F.col("record_date").isNotNull()) \
        .withColumn("month", F.trunc("record_date", "month"))
    return staging.latest_per_key(valid, ["month", "employee_id"], [F.col("record_date").desc(), F.col("record_id").desc()]) \
        .select("month", "employee_id", *columns)


def headcount_by_department(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Employees per department and day, from a history fact that keeps each row's department.

    Departments that the dimension lacks, and employees without one, are counted too.
    """
    location = location or new_work_dir(spark, "department_fact") + "/fact"
    runs = successful_runs(spark, tables)
    tops = current_tops(typed_batches(spark, tables, runs, ("department_id",)))
    fact = rebuild_fact(tops, runs_frame(spark, runs), ("department_id",))
    fact.repartitionByRange("record_date", "employee_id").write.partitionBy("record_date").parquet(location)
    heads = spark.read.schema(fact.schema).parquet(location) \
        .filter(F.col("employee_id").isNotNull() & F.col("record_date").isNotNull()) \
        .groupBy("record_date", "department_id").agg(F.count_distinct("employee_id").alias("headcount"))
    names = build_dim_departments(read_tables(spark, tables, "departments"), defaults.DEFAULT_CONTEXT) \
        .groupBy("department_id").agg(F.min("department_name").alias("department_name"))
    return heads.join(names, "department_id", "left").select("record_date", "department_id", "department_name", "headcount")


HEADCOUNT_BY_DEPARTMENT_SQL = HEADCOUNT_SQL + f""",
names AS (SELECT department_id, min(department_name) AS department_name FROM ({DIM_DEPARTMENTS_SQL}) GROUP BY department_id)
SELECT record_date, department_id, department_name, headcount FROM heads LEFT JOIN names USING (department_id)
"""


def department_turnover(spark: SparkSession, tables: str) -> DataFrame:
    """Who joined, left or changed each department every month, from opening to closing headcount.

    Months without any record are skipped: each is compared with the one before it.
    """
    present = latest_of_month(spark, tables, "department_id")
    months = present.select("month").distinct()  # one row a month
    follows = months.withColumn("next", F.lead("month").over(Window.orderBy("month"))).filter("next IS NOT NULL")
    before = present.join(F.broadcast(follows), "month").select(F.col("next").alias("month"), "employee_id",
                                                                F.col("department_id").alias("was_in"), F.lit(True).alias("was"))
    after = present.join(F.broadcast(follows.select(F.col("next").alias("month"))), "month").withColumn("is", F.lit(True))
    both = before.join(after, ["month", "employee_id"], "full_outer")
    was, now = F.col("was").isNotNull(), F.col("is").isNotNull()
    moved = was & now & ~F.col("was_in").eqNullSafe(F.col("department_id"))

    def one(condition):
        return condition.cast("long")

    old = F.struct(F.col("was_in").alias("department_id"), one(was).alias("opening"), F.lit(0).cast("long").alias("joined"),
                   F.lit(0).cast("long").alias("moved_in"), one(moved).alias("moved_out"), one(~now).alias("left_company"),
                   F.lit(0).cast("long").alias("closing"))
    new = F.struct(F.col("department_id"), F.lit(0).cast("long").alias("opening"), one(~was).alias("joined"),
                   one(moved).alias("moved_in"), F.lit(0).cast("long").alias("moved_out"), F.lit(0).cast("long").alias("left_company"),
                   one(now).alias("closing"))
    sides = F.filter(F.array(F.when(was, old), F.when(now, new)), lambda side: side.isNotNull())
    counts = ["opening", "joined", "moved_in", "moved_out", "left_company", "closing"]
    return both.select("month", F.inline(sides)).groupBy("month", "department_id").agg(*[F.sum(c).alias(c) for c in counts])


_MONTHLY = """
typed AS (SELECT *, CASE WHEN regexp_full_match(record_date, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(record_date AS DATE) END AS day
          FROM hr_extract WHERE employee_id IS NOT NULL),
latest AS (SELECT date_trunc('month', day)::DATE AS month, * EXCLUDE (record_date) FROM typed WHERE day IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY date_trunc('month', day), employee_id ORDER BY day DESC, record_id DESC) = 1)
"""

DEPARTMENT_TURNOVER_SQL = f"""
WITH {_MONTHLY},
follows AS (SELECT month, lead(month) OVER (ORDER BY month) AS next FROM (SELECT DISTINCT month FROM latest)),
moves AS (SELECT f.next AS month, a.employee_id AS a, a.department_id AS da, b.employee_id AS b, b.department_id AS db
          FROM follows f JOIN latest a ON a.month = f.month LEFT JOIN latest b ON b.month = f.next AND b.employee_id = a.employee_id
          WHERE f.next IS NOT NULL
          UNION ALL
          SELECT f.next, NULL, NULL, b.employee_id, b.department_id FROM follows f JOIN latest b ON b.month = f.next
          WHERE NOT EXISTS (SELECT 1 FROM latest a WHERE a.month = f.month AND a.employee_id = b.employee_id)),
sides AS (SELECT month, da AS department_id, 1 AS opening, 0 AS joined, 0 AS moved_in,
                 (b IS NOT NULL AND da IS DISTINCT FROM db)::INT AS moved_out, (b IS NULL)::INT AS left_company, 0 AS closing
          FROM moves WHERE a IS NOT NULL
          UNION ALL
          SELECT month, db, 0, (a IS NULL)::INT, (a IS NOT NULL AND da IS DISTINCT FROM db)::INT, 0, 0, 1 FROM moves WHERE b IS NOT NULL)
SELECT month, department_id, sum(opening)::BIGINT, sum(joined)::BIGINT, sum(moved_in)::BIGINT, sum(moved_out)::BIGINT,
       sum(left_company)::BIGINT, sum(closing)::BIGINT FROM sides GROUP BY ALL
"""


def payroll_by_job_level(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly employees, payroll and median salary per job family and level.

    Only positive salaries count towards payroll and median.
    """
    seed = read_tables(spark, tables, "job_titles").filter(within_limits(JOB_TITLE_LIMITS))
    titles = staging.latest_per_key(seed.filter("job_title_id IS NOT NULL"), ["job_title_id"],
                                    [F.col("job_level").asc_nulls_last(), F.col("job_family").asc_nulls_last()])
    latest = latest_of_month(spark, tables, "job_title_id", "salary_cents")
    paid = F.when(F.col("salary_cents") > 0, F.col("salary_cents"))

    def dollars(cents):
        return F.round(cents.cast("decimal(30,1)") / 100, 2).cast("decimal(28,2)")

    return latest.join(titles.select("job_title_id", "job_family", "job_level"), "job_title_id", "left") \
        .groupBy("month", "job_family", "job_level").agg(
            F.count("*").alias("employees"), dollars(F.sum(paid.cast("decimal(28,0)"))).alias("payroll_dollars"),
            dollars(F.median(paid)).alias("median_dollars"))


PAYROLL_BY_JOB_LEVEL_SQL = f"""
WITH {_MONTHLY},
titles AS (SELECT * FROM job_titles WHERE coalesce(length(job_title) <= 100, true) AND coalesce(length(job_family) <= 50, true)
           QUALIFY row_number() OVER (PARTITION BY job_title_id ORDER BY job_level NULLS LAST, job_family NULLS LAST) = 1)
SELECT month, job_family, job_level, count(*) AS employees,
       round(sum(salary_cents::DECIMAL(28,1)) FILTER (salary_cents > 0) / 100, 2)::DECIMAL(28,2) AS payroll_dollars,
       round((median(salary_cents) FILTER (salary_cents > 0))::DECIMAL(28,1)::DOUBLE / 100 + 1e-9, 2)::DECIMAL(28,2) AS median_dollars
FROM latest LEFT JOIN titles USING (job_title_id) GROUP BY ALL
"""
