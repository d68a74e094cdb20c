"""The department and job-title dimensions, published from their seeds.

Each seed is checked against its declared text limits first; rows over a
limit are quarantined instead of loaded.  The dimension is then fully
refreshed and its warn-level tests run on what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import RunContext, new_work_dir
from tidemark.functions import decode_labels
from tidemark.operators import checks
from tidemark.plans import defaults
from tidemark.sources.io import DECLARED_SCHEMAS, full_refresh, read_seed, read_tables

# Declared text limits of the seeds, in characters.
DEPARTMENT_LIMITS = {"department_name": 100, "department_code": 10, "cost_center": 20}
JOB_TITLE_LIMITS = {"job_title": 100, "job_family": 50}

SEEDS = {
    "departments": ("department_id", DEPARTMENT_LIMITS),
    "job_titles": ("job_title_id", JOB_TITLE_LIMITS),
}

DEPARTMENT_CHECKS = (
    [checks.Check(c, t, model="dim_departments") for c in ["department_id", "department_name", "department_code"]
     for t in ["unique", "not_null"]]
    + [checks.Check("is_active", "not_null", model="dim_departments"),
       checks.Check("is_active", "accepted_values", (True, False), model="dim_departments")]
)
JOB_TITLE_CHECKS = (
    [checks.Check("job_title_id", "unique", model="dim_job_titles"),
     checks.Check("job_title_id", "not_null", model="dim_job_titles")]
    + [checks.Check(c, "not_null", model="dim_job_titles")
       for c in ["job_title", "job_level", "job_family", "is_management"]]
    + [checks.Check("job_level", "accepted_values", tuple(range(1, 8)), model="dim_job_titles")]
)


def within_limits(limits: dict[str, int]):
    ok = F.lit(True)
    for c, n in limits.items():
        ok = ok & F.coalesce(F.char_length(c) <= n, F.lit(True))
    return ok


def limit_violations(seed: DataFrame, seed_name: str, id_col: str, limits: dict[str, int]) -> DataFrame:
    """One row per seed row and column whose value is longer than its limit."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.char_length(c).alias("value_length"),
                               F.lit(n).alias("max_length")) for c, n in limits.items()])
    return (seed.select(F.col(id_col).alias("id"), F.inline(pairs))
            .filter(F.col("value_length") > F.col("max_length"))
            .select(F.lit(seed_name).alias("seed"), F.col("id").cast("int").alias("id"), "column_name",
                    F.col("value_length").cast("int").alias("value_length"),
                    F.col("max_length").cast("int").alias("max_length")))


def seed_limit_violations(spark: SparkSession, tables: str, quarantine_location: str | None = None) -> DataFrame:
    """Values of both seeds longer than their declared limits; violating rows are quarantined."""
    quarantine_location = quarantine_location or new_work_dir(spark, "seed_quarantine")
    out = None
    for name, (id_col, limits) in SEEDS.items():
        seed = read_tables(spark, tables, name)
        seed.filter(~within_limits(limits)).write.mode("overwrite").parquet(f"{quarantine_location}/{name}")
        v = limit_violations(seed, name, id_col, limits)
        out = v if out is None else out.unionByName(v)
    return out


SEED_LIMIT_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{seed}' AS seed, {id_col} AS id, '{c}' AS column_name, length({c})::INT AS value_length, "
    f"{n} AS max_length FROM {seed} WHERE length({c}) > {n}"
    for seed, (id_col, limits) in SEEDS.items() for c, n in limits.items())


def build_dim_departments(seed: DataFrame, ctx: RunContext) -> DataFrame:
    """Seed columns within limits, unchanged, plus load time and invocation id."""
    return seed.filter(within_limits(DEPARTMENT_LIMITS)).select(
        "department_id", "department_name", "department_code", "cost_center", "is_active",
        ctx.now_col().alias("loaded_at"), F.lit(ctx.invocation_id).alias("invocation_id"))


def build_dim_job_titles(seed: DataFrame, ctx: RunContext) -> DataFrame:
    """Seed columns within limits plus a level description, load time and invocation id."""
    return seed.filter(within_limits(JOB_TITLE_LIMITS)).select(
        "job_title_id", "job_title", "job_level", "job_family", "is_management",
        decode_labels("job_level").alias("level_description"),
        ctx.now_col().alias("loaded_at"), F.lit(ctx.invocation_id).alias("invocation_id"))


def publish_dimension(spark: SparkSession, seed: DataFrame, name: str, build, limits, dim_checks,
                      ctx: RunContext, location: str) -> tuple[DataFrame, DataFrame]:
    """Quarantine, full refresh, then tests on the written dimension."""
    seed.filter(~within_limits(limits)).write.mode("overwrite").parquet(f"{location}/quarantine")
    written = full_refresh(build(seed, ctx), f"{location}/{name}")
    checks.store_check_failures(written, dim_checks, f"{location}/test_failures")
    report = checks.run_checks(written, dim_checks, name)
    report.write.mode("overwrite").parquet(f"{location}/test_report")
    return written, spark.read.parquet(f"{location}/test_report")


def _seed(spark: SparkSession, tables: str, name: str, csv: str | None) -> DataFrame:
    return read_tables(spark, tables, name) if csv is None else read_seed(spark, csv, DECLARED_SCHEMAS[name])


def dim_departments(spark: SparkSession, tables: str, ctx: RunContext = defaults.DEFAULT_CONTEXT, csv: str | None = None) -> DataFrame:
    """Publish the department dimension; inactive departments and repeated ids are kept.

    ``csv`` names a headed CSV file to load the seed from, instead of the table.
    """
    written, _ = publish_dimension(spark, _seed(spark, tables, "departments", csv), "dim_departments",
                                   build_dim_departments, DEPARTMENT_LIMITS, DEPARTMENT_CHECKS, ctx,
                                   new_work_dir(spark, "dim_departments"))
    return written


def _within_sql(limits: dict[str, int]) -> str:
    return " AND ".join(f"coalesce(length({c}) <= {n}, true)" for c, n in limits.items())


DIM_DEPARTMENTS_SQL = f"""
SELECT department_id, department_name, department_code, cost_center, is_active,
       TIMESTAMP '{defaults.NOW}' AS loaded_at, '{defaults.INVOCATION_ID}' AS invocation_id
FROM departments WHERE {_within_sql(DEPARTMENT_LIMITS)}
"""


def dim_job_titles(spark: SparkSession, tables: str, ctx: RunContext = defaults.DEFAULT_CONTEXT, csv: str | None = None) -> DataFrame:
    """Publish the job-title dimension with a description of each job level; ``csv`` as for ``dim_departments``."""
    written, _ = publish_dimension(spark, _seed(spark, tables, "job_titles", csv), "dim_job_titles",
                                   build_dim_job_titles, JOB_TITLE_LIMITS, JOB_TITLE_CHECKS, ctx,
                                   new_work_dir(spark, "dim_job_titles"))
    return written


DIM_JOB_TITLES_SQL = f"""
SELECT job_title_id, job_title, job_level, job_family, is_management,
       CASE job_level WHEN 1 THEN 'Entry Level' WHEN 2 THEN 'Mid Level' WHEN 3 THEN 'Senior'
            WHEN 4 THEN 'Lead/Staff' WHEN 5 THEN 'Director' WHEN 6 THEN 'VP' WHEN 7 THEN 'C-Level' END
         AS level_description,
       TIMESTAMP '{defaults.NOW}' AS loaded_at, '{defaults.INVOCATION_ID}' AS invocation_id
FROM job_titles WHERE {_within_sql(JOB_TITLE_LIMITS)}
"""


def dimension_data_tests(spark: SparkSession, tables: str, ctx: RunContext = defaults.DEFAULT_CONTEXT) -> DataFrame:
    """The fifteen warn-level assertions of both dimensions, failing rows stored."""
    _, r1 = publish_dimension(spark, read_tables(spark, tables, "departments"), "dim_departments",
                              build_dim_departments, DEPARTMENT_LIMITS, DEPARTMENT_CHECKS, ctx,
                              new_work_dir(spark, "dim_departments"))
    _, r2 = publish_dimension(spark, read_tables(spark, tables, "job_titles"), "dim_job_titles",
                              build_dim_job_titles, JOB_TITLE_LIMITS, JOB_TITLE_CHECKS, ctx,
                              new_work_dir(spark, "dim_job_titles"))
    cols = ["model"] + checks.REPORT_COLUMNS
    return r1.select(*cols).unionByName(r2.select(*cols))


def _dims_tests_sql() -> str:
    from tidemark.plans.audit_log import _report_sql

    d = f"(SELECT * FROM departments WHERE {_within_sql(DEPARTMENT_LIMITS)})"
    j = f"(SELECT * FROM job_titles WHERE {_within_sql(JOB_TITLE_LIMITS)})"
    dep = [(c, t, "") for c in ["department_id", "department_name", "department_code"] for t in ["unique", "not_null"]]
    dep += [("is_active", "not_null", ""), ("is_active", "accepted_values", "true, false")]
    job = [("job_title_id", "unique", ""), ("job_title_id", "not_null", "")]
    job += [(c, "not_null", "") for c in ["job_title", "job_level", "job_family", "is_management"]]
    job += [("job_level", "accepted_values", "1, 2, 3, 4, 5, 6, 7")]
    return _report_sql(d, dep, "dim_departments") + " UNION ALL " + _report_sql(j, job, "dim_job_titles")


DIMENSION_DATA_TESTS_SQL = _dims_tests_sql()
