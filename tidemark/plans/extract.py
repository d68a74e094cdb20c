"""Checks, keys and profiles of the daily employee extract (``hr_extract``).

Every job reads the whole extract and keeps repeated rows, because a
repeated delivery is itself something the checks must count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import RunContext, date_lit, new_work_dir, ts_lit
from tidemark.functions import (cents_to_dollars, parse_dmy, parse_ymd,
                                surrogate_key)
from tidemark.operators import checks, profiling, staging
from tidemark.plans import defaults
from tidemark.sources.io import read_tables


def read_extract(spark: SparkSession, tables: str, columns=None) -> DataFrame:
    return read_tables(spark, tables, "hr_extract", columns)


# --- source tests -----------------------------------------------------------

def not_null_employee_id(spark: SparkSession, tables: str) -> DataFrame:
    """Every extract row with a missing employee id: the not-null test on the key."""
    return checks.not_null(read_extract(spark, tables), "employee_id")


NOT_NULL_EMPLOYEE_ID_SQL = "SELECT * FROM hr_extract WHERE employee_id IS NULL"


def repeated_employee_days(spark: SparkSession, tables: str) -> DataFrame:
    """Uniqueness of (employee id, record date text): each repeated pair and its row count."""
    return checks.unique(read_extract(spark, tables, ["employee_id", "record_date"]),
                         ["employee_id", "record_date"])


REPEATED_EMPLOYEE_DAYS_SQL = """
SELECT employee_id, record_date, count(*) AS n_rows FROM hr_extract
WHERE employee_id IS NOT NULL AND record_date IS NOT NULL
GROUP BY employee_id, record_date HAVING count(*) > 1
"""


def orphan_department_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Relationships test: extract rows whose department id is missing from the seed."""
    return checks.relationships(read_extract(spark, tables, ["record_id", "department_id"]), "department_id",
                                read_tables(spark, tables, "departments"), "department_id")


ORPHAN_DEPARTMENT_ROWS_SQL = """
SELECT record_id, department_id FROM hr_extract e
WHERE department_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = e.department_id)
"""


def orphan_job_title_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Relationships test: extract rows whose job title id is missing from the seed."""
    return checks.relationships(read_extract(spark, tables, ["record_id", "job_title_id"]), "job_title_id",
                                read_tables(spark, tables, "job_titles"), "job_title_id")


ORPHAN_JOB_TITLE_ROWS_SQL = """
SELECT record_id, job_title_id FROM hr_extract e
WHERE job_title_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM job_titles j WHERE j.job_title_id = e.job_title_id)
"""


def orphan_department_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Referential integrity: distinct extract department ids with no seed row."""
    return checks.referential_integrity(read_extract(spark, tables, ["department_id"]), "department_id",
                                        read_tables(spark, tables, "departments"), "department_id")


ORPHAN_DEPARTMENT_IDS_SQL = """
SELECT DISTINCT department_id AS value FROM hr_extract e
WHERE department_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = e.department_id)
"""


def orphan_job_title_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Referential integrity: distinct extract job title ids with no seed row."""
    return checks.referential_integrity(read_extract(spark, tables, ["job_title_id"]), "job_title_id",
                                        read_tables(spark, tables, "job_titles"), "job_title_id")


ORPHAN_JOB_TITLE_IDS_SQL = """
SELECT DISTINCT job_title_id AS value FROM hr_extract e
WHERE job_title_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM job_titles j WHERE j.job_title_id = e.job_title_id)
"""


def nonpositive_salaries(spark: SparkSession, tables: str) -> DataFrame:
    """Positive-value test: every salary that is zero or negative."""
    return checks.positive_value(read_extract(spark, tables, ["salary_cents"]), "salary_cents")


NONPOSITIVE_SALARIES_SQL = "SELECT salary_cents AS field_value FROM hr_extract WHERE salary_cents <= 0"


def blank_first_names(spark: SparkSession, tables: str) -> DataFrame:
    """Not-empty-string test: first names empty once spaces are trimmed."""
    return checks.not_empty_string(read_extract(spark, tables, ["first_name"]), "first_name")


BLANK_FIRST_NAMES_SQL = "SELECT first_name AS field_value FROM hr_extract WHERE trim(first_name, ' ') = ''"

# DuckDB expressions typing the extract's date text, shared by the expected-result SQL.
DOB_SQL = ("CASE WHEN regexp_full_match(date_of_birth, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') "
           "THEN try_strptime(date_of_birth, '%d-%m-%Y')::DATE END")
HIRE_SQL = ("CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
            "THEN try_strptime(hire_date, '%Y-%m-%d %H:%M:%S') END")
RECORD_SQL = ("CASE WHEN regexp_full_match(record_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
              "THEN try_strptime(record_date, '%Y-%m-%d')::DATE END")
STAGED_SQL = (f"SELECT record_id, employee_id, first_name, last_name, {DOB_SQL} AS date_of_birth, "
              f"{HIRE_SQL} AS hire_date, {RECORD_SQL} AS record_date FROM hr_extract")


def future_birth_dates(spark: SparkSession, tables: str, today: str = defaults.TODAY) -> DataFrame:
    """Date-in-past test: parsed birth dates after today."""
    dob = read_extract(spark, tables, ["date_of_birth"]).select(parse_dmy("date_of_birth").alias("date_of_birth"))
    return checks.date_in_past(dob, "date_of_birth", date_lit(today))


FUTURE_BIRTH_DATES_SQL = (f"SELECT date_of_birth AS date_value FROM ({STAGED_SQL}) "
                          f"WHERE date_of_birth > DATE '{defaults.TODAY}'")


def extract_row_count_minimum(spark: SparkSession, tables: str,
                              min_count: int = defaults.MIN_EXTRACT_ROWS) -> DataFrame:
    """Row-count-minimum test: one row with the count when below ``min_count``."""
    return checks.row_count_minimum(read_extract(spark, tables, ["record_id"]), min_count)


EXTRACT_ROW_COUNT_MINIMUM_SQL = (f"SELECT count(*) AS cnt FROM hr_extract "
                                 f"HAVING count(*) < {defaults.MIN_EXTRACT_ROWS}")


def assert_extract_row_count(spark: SparkSession, tables: str,
                             min_count: int = defaults.MIN_EXTRACT_ROWS) -> DataFrame:
    """Stop with an error naming the table and both counts when the extract is too small."""
    return checks.assert_row_count(read_extract(spark, tables, ["record_id"]), min_count, "hr_extract")


ASSERT_EXTRACT_ROW_COUNT_SQL = (f"SELECT 'hr_extract' AS table_name, count(*) AS actual, "
                                f"{defaults.MIN_EXTRACT_ROWS}::BIGINT AS minimum FROM hr_extract")


def store_test_failures(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """The source not-null tests, each test's failing rows stored as its own set.

    All four tests share one scan of the extract.  Returns every (test,
    failing row) pair as read back from the stored sets.
    """
    location = location or new_work_dir(spark, "source_test_failures")
    raw = read_extract(spark, tables)
    cols = ["employee_id", "first_name", "last_name", "record_date"]
    checks.store_row_failures(raw, {f"not_null_{c}": F.col(c).isNull() for c in cols}, location)
    stored = spark.read.parquet(location)
    return stored.select("test_name", *raw.columns)


STORE_TEST_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT 'not_null_{c}' AS test_name, * FROM hr_extract WHERE {c} IS NULL"
    for c in ["employee_id", "first_name", "last_name", "record_date"])


# --- keys, conversions and stamps --------------------------------------------

def employee_surrogate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """A surrogate key per extract row from employee id and record date text."""
    df = read_extract(spark, tables, ["record_id", "employee_id", "record_date"])
    return df.select("record_id", surrogate_key(["employee_id", "record_date"]).alias("employee_key"))


EMPLOYEE_SURROGATE_KEYS_SQL = """
SELECT record_id, md5(coalesce(CAST(employee_id AS VARCHAR), '') || '|' || coalesce(record_date, '')) AS employee_key
FROM hr_extract
"""


def salary_in_dollars(spark: SparkSession, tables: str) -> DataFrame:
    """Salary cents as exact dollars, to cents and to whole dollars."""
    df = read_extract(spark, tables, ["record_id", "salary_cents"])
    return df.select("record_id", cents_to_dollars("salary_cents", 2).alias("salary_dollars"),
                     cents_to_dollars("salary_cents", 0).alias("salary_whole_dollars"))


SALARY_IN_DOLLARS_SQL = """
SELECT record_id,
       round(CAST(salary_cents AS DECIMAL(28,6)) / 100, 2)::DECIMAL(28,2) AS salary_dollars,
       round(CAST(salary_cents AS DECIMAL(28,6)) / 100, 0)::DECIMAL(28,0) AS salary_whole_dollars
FROM hr_extract
"""


def stamp_audit_columns(spark: SparkSession, tables: str,
                        ctx: RunContext = defaults.DEFAULT_CONTEXT, table: str = "employees_raw") -> DataFrame:
    """Every extract row with the five standard audit columns appended."""
    return staging.audit_columns(read_extract(spark, tables), ctx, table)


STAMP_AUDIT_COLUMNS_SQL = f"""
SELECT *, TIMESTAMP '{defaults.NOW}' AS _loaded_at, '{defaults.INVOCATION_ID}' AS _invocation_id,
       'prod' AS _target_schema, 'employees_raw' AS _target_table,
       TIMESTAMP '{defaults.NOW}' AS _run_started_at
FROM hr_extract
"""


# --- typing -----------------------------------------------------------------

def stage_employee_types(spark: SparkSession, tables: str, quarantine_location: str | None = None) -> DataFrame:
    """Type the whole extract, writing rows with unparseable date text to quarantine.

    The quarantine keeps each failing row unchanged with the names of the
    failing columns.  Returns the typed rows.
    """
    raw = read_extract(spark, tables)
    quarantine_location = quarantine_location or new_work_dir(spark, "staging_quarantine")
    staging.quarantine(raw, staging.EMPLOYEE_DATE_PARSERS).write.mode("overwrite").parquet(quarantine_location)
    return staging.stage_employees(raw)


STAGE_EMPLOYEE_TYPES_SQL = STAGED_SQL


def latest_record_per_employee(spark: SparkSession, tables: str) -> DataFrame:
    """Each employee's latest record over the whole extract (NULL ids form one group)."""
    typed = staging.stage_employees(read_extract(spark, tables))
    return staging.latest_per_key(typed, ["employee_id"], staging.latest_record_order())


LATEST_RECORD_PER_EMPLOYEE_SQL = f"""
SELECT record_id, employee_id, first_name, last_name, date_of_birth, hire_date, record_date FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id
                               ORDER BY record_date DESC NULLS FIRST, record_id DESC) AS rn
  FROM ({STAGED_SQL})) WHERE rn = 1
"""


# --- profiles ---------------------------------------------------------------

def extract_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """The number of extract rows, repeated rows included."""
    return profiling.row_count(read_extract(spark, tables, ["record_id"]))


EXTRACT_ROW_COUNT_SQL = "SELECT count(*) AS cnt FROM hr_extract"


def null_percentage_by_column(spark: SparkSession, tables: str) -> DataFrame:
    """NULL share of every extract column, 0 to 100 to two places."""
    return profiling.null_percentage_by_column(read_extract(spark, tables))


def _null_pct_sql(col: str) -> str:
    # Half-up rounding in integer arithmetic, so the DuckDB check is exact too.
    return (f"CASE WHEN count(*) > 0 THEN (((20000 * count(*) FILTER (WHERE {col} IS NULL) + count(*)) "
            f"// (2 * count(*))) / 100)::DECIMAL(5,2) END")


_EXTRACT_COLUMNS = ["record_id", "employee_id", "first_name", "last_name", "date_of_birth", "hire_date",
                    "record_date", "department_id", "job_title_id", "salary_cents", "landed_at", "remarks"]
NULL_PERCENTAGE_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_null_pct_sql(c)} AS null_percentage FROM hr_extract" for c in _EXTRACT_COLUMNS)


def duplicate_employee_day_count(spark: SparkSession, tables: str) -> DataFrame:
    """Rows beyond one per distinct (employee id, record date) pair."""
    return profiling.duplicate_count(read_extract(spark, tables, ["employee_id", "record_date"]),
                                     ["employee_id", "record_date"])


DUPLICATE_EMPLOYEE_DAY_COUNT_SQL = """
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT employee_id, record_date FROM hr_extract
                   WHERE employee_id IS NOT NULL AND record_date IS NOT NULL)) AS duplicate_count
FROM hr_extract
"""


def duplicate_employee_day_count_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Surplus rows per (employee id, record date) with an estimated distinct count."""
    return profiling.duplicate_count_approx(read_extract(spark, tables, ["employee_id", "record_date"]),
                                            ["employee_id", "record_date"])


def salary_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Minimum, maximum, mean, row count and non-NULL count of salaries."""
    return profiling.column_stats(read_extract(spark, tables, ["salary_cents"]), "salary_cents")


SALARY_STATS_SQL = """
SELECT min(salary_cents) AS min_value, max(salary_cents) AS max_value, avg(salary_cents)::DOUBLE AS avg_value,
       count(*) AS total_count, count(salary_cents) AS non_null_count FROM hr_extract
"""


def flag_salary_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Flag salaries strictly outside the whole table's interquartile fences."""
    df = read_extract(spark, tables, ["record_id", "salary_cents"])
    return profiling.flag_outliers(df, "salary_cents", 1.5, "is_salary_outlier")


FLAG_SALARY_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(salary_cents, 0.25) AS q1, quantile_cont(salary_cents, 0.75) AS q3 FROM hr_extract)
SELECT record_id, salary_cents,
       coalesce(salary_cents < q1 - 1.5 * (q3 - q1) OR salary_cents > q3 + 1.5 * (q3 - q1), false) AS is_salary_outlier
FROM hr_extract, q
"""


def salary_fences_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate salary fences, for extracts too large for exact quartiles."""
    return profiling.approx_fences(read_extract(spark, tables, ["salary_cents"]), "salary_cents")


def extract_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, NULL share, distinct count, minimum and maximum of every extract column."""
    return profiling.column_profile(read_extract(spark, tables))


def _text_sql(col: str, kind: str) -> str:
    if kind == "ts":
        return (f"regexp_replace(regexp_replace(strftime({col}, '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\\.$', '')")
    return f"CAST({col} AS VARCHAR)"


_PROFILE_KINDS = {"landed_at": "ts"}
EXTRACT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_count, count({c}) AS non_null_count, "
    f"{_null_pct_sql(c)} AS null_percentage, count(DISTINCT {c}) AS distinct_count, "
    f"{_text_sql(f'min({c})', _PROFILE_KINDS.get(c, ''))} AS min_value, "
    f"{_text_sql(f'max({c})', _PROFILE_KINDS.get(c, ''))} AS max_value FROM hr_extract"
    for c in _EXTRACT_COLUMNS)


def daily_extract_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Scorecard per landing day: volume, employees, missing keys, repeats,
    bad or late record dates and unknown departments."""
    raw = read_extract(spark, tables, ["record_id", "employee_id", "record_date", "department_id", "landed_at"])
    depts = read_tables(spark, tables, "departments", ["department_id"]).distinct() \
        .select(F.col("department_id").alias("_dept"), F.lit(True).alias("_known"))
    rd = parse_ymd("record_date")
    landing = F.to_date("landed_at")
    df = raw.join(depts, raw["department_id"] == depts["_dept"], "left")
    counts = df.groupBy(landing.alias("landing_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("employee_id").isNull()).alias("null_employee_id"),
        F.count_if(rd.isNull()).alias("bad_record_date"),
        F.count_if(rd < F.date_sub(landing, 1)).alias("late_rows"),
        F.count_if(F.col("department_id").isNotNull() & F.col("_known").isNull()).alias("orphan_department"),
    )
    # Distinct ids are counted apart, over rows that hold nothing but a day and an id.
    ids = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).cast("long").alias("id")) for c in ("employee_id", "record_id")])
    distinct = raw.select(landing.alias("landing_date"), F.inline(ids)).where("id IS NOT NULL").distinct() \
        .groupBy("landing_date").agg(F.count_if(F.col("kind") == "employee_id").alias("n_employees"),
                                     F.count_if(F.col("kind") == "record_id").alias("n_records"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return counts.unionByName(distinct, allowMissingColumns=True).groupBy("landing_date").agg(
        total("n_rows"), total("n_employees"), total("null_employee_id"),
        (F.sum("n_rows") - F.coalesce(F.sum("n_records"), F.lit(0))).alias("repeated_rows"),
        total("bad_record_date"), total("late_rows"), total("orphan_department"))


DAILY_EXTRACT_QUALITY_SQL = f"""
SELECT CAST(landed_at AS DATE) AS landing_date, count(*) AS n_rows, count(DISTINCT employee_id) AS n_employees,
       count(*) FILTER (WHERE employee_id IS NULL) AS null_employee_id,
       count(*) - count(DISTINCT record_id) AS repeated_rows,
       count(*) FILTER (WHERE rd IS NULL) AS bad_record_date,
       count(*) FILTER (WHERE rd < CAST(landed_at AS DATE) - INTERVAL 1 DAY) AS late_rows,
       count(*) FILTER (WHERE department_id IS NOT NULL AND department_id NOT IN
                        (SELECT department_id FROM departments WHERE department_id IS NOT NULL)) AS orphan_department
FROM (SELECT *, {RECORD_SQL} AS rd FROM hr_extract)
GROUP BY 1
"""


def extract_freshness(spark: SparkSession, tables: str, now: str = defaults.NOW) -> DataFrame:
    """Freshness of the employee source from its newest valid record date."""
    df = read_extract(spark, tables, ["record_date"])
    return profiling.source_freshness(df, parse_ymd("record_date").cast("timestamp_ntz"), ts_lit(now))


EXTRACT_FRESHNESS_SQL = f"""
WITH n AS (SELECT max(CAST(rd AS TIMESTAMP)) AS newest FROM (SELECT {RECORD_SQL} AS rd FROM hr_extract))
SELECT newest, date_diff('second', newest, TIMESTAMP '{defaults.NOW}') AS age_seconds,
       CASE WHEN newest IS NULL THEN 'error'
            WHEN date_diff('second', newest, TIMESTAMP '{defaults.NOW}') > 172800 THEN 'error'
            WHEN date_diff('second', newest, TIMESTAMP '{defaults.NOW}') > 86400 THEN 'warn'
            ELSE 'pass' END AS status
FROM n
"""
