"""Data-quality checks.

Row-level checks return a violations DataFrame: no rows means pass.
``run_checks`` fuses a suite into one report with one row per assertion.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.filter(F.col(col).isNull())


def unique(df: DataFrame, cols: Sequence[str], count_name: str = "n_rows") -> DataFrame:
    """Each repeated non-NULL key with how many rows carry it."""
    keyed = df
    for c in cols:
        keyed = keyed.filter(F.col(c).isNotNull())
    return (keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def accepted_values(df: DataFrame, col: str, values: Iterable, count_name: str = "n_rows") -> DataFrame:
    """Each non-NULL value outside the list, with its count; comparison is exact."""
    vals = list(values)
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(vals))
            .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias(count_name)))


def relationships(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Every row whose non-NULL value has no parent row."""
    parents = parent.select(F.col(parent_col).alias("_parent_key"))
    return (df.filter(F.col(col).isNotNull())
            .join(parents, F.col(col) == F.col("_parent_key"), "left_anti"))


def referential_integrity(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """The distinct non-NULL child values with no parent, as ``value``."""
    parents = parent.select(F.col(parent_col).alias("_parent_key"))
    return (df.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).distinct()
            .join(parents, F.col("value") == F.col("_parent_key"), "left_anti"))


def positive_value(df: DataFrame, col: str) -> DataFrame:
    """Values at most 0, as ``field_value``; zero fails and NULL passes."""
    return df.filter(F.col(col) <= 0).select(F.col(col).alias("field_value"))


def blank_after_trim(c) -> Column:
    """Empty once leading and trailing U+0020 spaces are removed; tabs stay."""
    return F.btrim(_c(c), F.lit(" ")) == F.lit("")


def not_empty_string(df: DataFrame, col: str) -> DataFrame:
    """Values that are empty after trimming spaces, as ``field_value``."""
    return df.filter(blank_after_trim(col)).select(F.col(col).alias("field_value"))


def date_in_past(df: DataFrame, col: str, today: Column) -> DataFrame:
    """Values after today, as ``date_value``; today and NULL pass."""
    return df.filter(F.col(col) > today).select(F.col(col).alias("date_value"))


def row_count_minimum(df: DataFrame, min_count: int) -> DataFrame:
    """One row ``cnt`` if the table has fewer rows than ``min_count``, else none."""
    return (df.agg(F.count(F.lit(1)).alias("cnt"))
            .filter(F.col("cnt") < F.lit(min_count)))


class RowCountError(RuntimeError):
    """Raised when a table has fewer rows than required."""


def assert_row_count(df: DataFrame, min_count: int, table_name: str) -> DataFrame:
    """Raise, naming the table and both counts, when there are too few rows.

    Otherwise return one row: ``table_name``, ``actual``, ``minimum``.
    """
    actual = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if actual < min_count:
        raise RowCountError(
            f"table {table_name} has {actual} rows, fewer than the required minimum {min_count}")
    spark = df.sparkSession
    return spark.createDataFrame([(table_name, int(actual), int(min_count))],
                                 "table_name string, actual bigint, minimum bigint")


# A suite of assertions run as one fused report.

@dataclass(frozen=True)
class Check:
    """One assertion on one column.

    ``test_name`` is one of not_null, unique, accepted_values, positive_value,
    not_empty_string, date_in_past.  ``values`` serves accepted_values and
    ``today`` date_in_past.
    """

    column: str
    test_name: str
    values: tuple = field(default=())
    today: str | None = None
    model: str | None = None
    severity: str = "warn"

    def row_failure(self) -> Column | None:
        """Per-row failure flag for checks that count failing rows."""
        c = F.col(self.column)
        if self.test_name == "not_null":
            return c.isNull()
        if self.test_name == "positive_value":
            return c <= 0
        if self.test_name == "not_empty_string":
            return blank_after_trim(c)
        if self.test_name == "date_in_past":
            return c > F.lit(self.today).cast("date")
        return None

    def violations(self, df: DataFrame) -> DataFrame:
        """The failing rows (or values, for value-level checks)."""
        if self.test_name == "unique":
            return unique(df, [self.column])
        if self.test_name == "accepted_values":
            return accepted_values(df, self.column, self.values)
        return df.filter(F.coalesce(self.row_failure(), F.lit(False)))


REPORT_COLUMNS = ["column_name", "test_name", "failures", "severity", "status"]


def run_checks(df: DataFrame, checks: Sequence[Check], model: str | None = None) -> DataFrame:
    """One report row per check: column, test, failures, severity and status.

    Row-level checks share one aggregation over the table.  ``unique`` counts
    distinct non-NULL values occurring more than once; ``accepted_values``
    counts distinct non-NULL values outside the list.  Status is ``pass``
    with no failures, else the check's severity.
    """
    spark = df.sparkSession
    parts = []
    row_checks = [(i, ch) for i, ch in enumerate(checks) if ch.row_failure() is not None]
    if row_checks:
        aggs = [F.count_if(F.coalesce(ch.row_failure(), F.lit(False))).alias(f"f{i}") for i, ch in row_checks]
        agg = df.agg(*aggs)
        stack = ", ".join(f"{i}, f{i}" for i, _ in row_checks)
        parts.append(agg.selectExpr(f"stack({len(row_checks)}, {stack}) as (check_index, failures)"))
    for i, ch in enumerate(checks):
        if ch.test_name == "unique":
            n = (df.filter(F.col(ch.column).isNotNull()).groupBy(ch.column).count()
                 .filter(F.col("count") > 1).agg(F.count(F.lit(1)).alias("failures")))
            parts.append(n.select(F.lit(i).alias("check_index"), "failures"))
        elif ch.test_name == "accepted_values":
            n = (df.filter(F.col(ch.column).isNotNull() & ~F.col(ch.column).isin(list(ch.values)))
                 .agg(F.count_distinct(ch.column).alias("failures")))
            parts.append(n.select(F.lit(i).alias("check_index"), "failures"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    meta = spark.createDataFrame(
        [(i, ch.model or model, ch.column, ch.test_name, ch.severity) for i, ch in enumerate(checks)],
        "check_index int, model string, column_name string, test_name string, severity string")
    report = (meta.join(counts.withColumn("check_index", F.col("check_index").cast("int")), "check_index")
              .select("check_index", "model", "column_name", "test_name",
                      F.col("failures").cast("long").alias("failures"), "severity",
                      F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status")))
    return report


class CheckFailed(RuntimeError):
    """Raised when a check of severity ``error`` has failures."""


def enforce(report: DataFrame) -> DataFrame:
    """Raise if any ``error``-severity check failed; otherwise return the report.

    Only the failing checks' names reach the driver.
    """
    failed = report.filter(F.col("status") == "error").select("column_name", "test_name", "failures").collect()
    if failed:
        names = ", ".join(f"{r['test_name']}({r['column_name']}): {r['failures']}" for r in failed)
        raise CheckFailed(f"error-severity checks failed: {names}")
    return report


def store_row_failures(df: DataFrame, flags: dict[str, Column], location: str) -> list[str]:
    """Store each row-level test's failing rows, all tests in one pass over ``df``.

    The failing rows go to ``location/test_name=<name>``, one set per test,
    replacing the last run's sets; a test with no failures gets an empty set.
    A row failing several tests is stored once per test.  Returns the names.
    """
    from tidemark.sources import fs

    failed = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in flags.items()]),
                      lambda x: x.isNotNull())
    (df.withColumn("_failed", failed).filter(F.size("_failed") > 0)
     .withColumn("test_name", F.explode("_failed")).drop("_failed")
     .write.mode("overwrite").partitionBy("test_name").parquet(location))
    spark = df.sparkSession
    present = {n.split("=", 1)[1] for n in fs.list_names(spark, location) if n.startswith("test_name=")}
    missing = [name for name in flags if name not in present]
    if missing:
        # One empty set with the table's schema, copied for every test that found nothing.
        empty = f"{location}/_empty"
        df.limit(0).write.mode("overwrite").parquet(empty)
        for name in missing:
            fs.copy_folder(spark, empty, f"{location}/test_name={name}")
    return list(flags)


def store_check_failures(df: DataFrame, checks: Sequence[Check], location: str,
                         prefix: str = "") -> dict[str, str]:
    """Store each check's failing rows (or values) in its own set, replacing the last run's.

    Row-level checks share one pass over the table; value-level checks
    (unique, accepted_values) store their offending values apart.
    """
    from tidemark.sources.io import store_failures

    rows = {f"{prefix}{ch.test_name}_{ch.column}": ch.row_failure() for ch in checks if ch.row_failure() is not None}
    paths = {}
    if rows:
        store_row_failures(df, rows, f"{location}/rows")
        paths.update({name: f"{location}/rows/test_name={name}" for name in rows})
    values = {f"{prefix}{ch.test_name}_{ch.column}": ch.violations(df) for ch in checks if ch.row_failure() is None}
    if values:
        paths.update(store_failures(values, f"{location}/values"))
    return paths


def quality_gate(df: DataFrame, cols: Sequence[str], max_null_pct: float = 5,
                 min_rows: int = 1) -> DataFrame:
    """Whether the marts may load, as one verdict row.

    ``row_count``; ``worst_column``, the column with the highest NULL share
    (earliest in ``cols`` on ties); ``worst_null_pct``; and ``passed``, true
    when there are at least ``min_rows`` rows and every share is at most
    ``max_null_pct``.  A value equal to its threshold passes.
    """
    from tidemark.functions import pct_2dp

    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    a = df.agg(*aggs)
    pcts = [pct_2dp(F.col(f"n{i}"), F.col("row_count")) for i in range(len(cols))]
    # Sort key: highest share first, then the earliest column.
    cands = F.array(*[F.struct(p.alias("pct"), F.lit(-i).alias("neg_pos"), F.lit(c).alias("name"))
                      for i, (c, p) in enumerate(zip(cols, pcts))])
    worst = F.array_max(cands)
    limit = F.lit(max_null_pct).cast("decimal(5,2)")
    every_ok = F.aggregate(cands, F.lit(True), lambda acc, x: acc & F.coalesce(x["pct"] <= limit, F.lit(False)))
    return a.select(
        F.col("row_count"),
        worst["name"].alias("worst_column"),
        worst["pct"].alias("worst_null_pct"),
        ((F.col("row_count") >= F.lit(min_rows)) & every_ok).alias("passed"),
    )
