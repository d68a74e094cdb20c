"""Profiling aggregates: counts, NULL shares, duplicates, statistics,
freshness, quartile fences and whole-table column profiles.

Each returns a small DataFrame; nothing but the final numbers leaves the
executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import pct_2dp, ts_text


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``cnt``, the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("cnt"))


def null_percentage(df: DataFrame, col: str) -> DataFrame:
    """One row: the NULL share of a column, 0-100 to 2 places; NULL on an empty table."""
    a = df.agg(F.count_if(F.col(col).isNull()).alias("n"), F.count(F.lit(1)).alias("t"))
    return a.select(pct_2dp("n", "t").alias("null_percentage"))


def null_percentage_by_column(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column with its NULL share, all from a single scan."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    a = df.agg(*aggs)
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    long = a.selectExpr("_total", f"stack({len(cols)}, {stack}) as (column_name, _nulls)")
    return long.select("column_name", pct_2dp("_nulls", "_total").alias("null_percentage"))


def duplicate_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows minus distinct keys; a row with a NULL in any key column counts as surplus."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(*[F.col(c) for c in cols])).alias("duplicate_count"))


def duplicate_count_approx(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Like ``duplicate_count`` with a HyperLogLog++ estimate of the distinct keys.

    Memory per task is fixed by ``rsd``, whatever the number of keys.
    """
    all_set = F.lit(True)
    for c in cols:
        all_set = all_set & F.col(c).isNotNull()
    key = F.when(all_set, F.struct(*[F.col(c) for c in cols]))
    a = df.agg(F.count(F.lit(1)).alias("total_count"),
               F.approx_count_distinct(key, rsd).alias("distinct_estimate"))
    return a.select("total_count", "distinct_estimate",
                    (F.col("total_count") - F.col("distinct_estimate")).alias("duplicate_count"))


def compare_row_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: ``row_diff`` = rows of ``a`` minus rows of ``b``."""
    ca = a.agg(F.count(F.lit(1)).alias("ca"))
    cb = b.agg(F.count(F.lit(1)).alias("cb"))
    return ca.crossJoin(cb).select((F.col("ca") - F.col("cb")).alias("row_diff"))


def column_stats(df: DataFrame, col: str) -> DataFrame:
    """min, max, mean over non-NULL values, all rows and non-NULL rows."""
    c = F.col(col)
    return df.agg(F.min(c).alias("min_value"), F.max(c).alias("max_value"),
                  F.avg(c).cast("double").alias("avg_value"),
                  F.count(F.lit(1)).alias("total_count"), F.count(c).alias("non_null_count"))


def source_freshness(df: DataFrame, loaded_at: Column, now: Column,
                     warn_after_s: int = 86400, error_after_s: int = 172800) -> DataFrame:
    """Age of the newest row and a pass / warn / error verdict.

    Age is in whole seconds; a value equal to a limit stays below it.  With
    no usable timestamps the verdict is ``error``.
    """
    a = df.agg(F.max(loaded_at).alias("newest"))
    age = F.timestamp_diff("SECOND", F.col("newest"), now)
    return a.select(
        "newest",
        age.cast("long").alias("age_seconds"),
        F.when(F.col("newest").isNull(), F.lit("error"))
         .when(age > error_after_s, F.lit("error"))
         .when(age > warn_after_s, F.lit("warn"))
         .otherwise(F.lit("pass")).alias("status"),
    )


def _bucket_index(col: Column, bounds: Sequence) -> Column:
    """How many bounds lie at or below the value (0 .. len(bounds))."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b <= col))


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], buckets: int = 64) -> dict:
    """Exact continuous (interpolated) quantiles of a numeric column.

    Distributed selection, so no task holds every distinct value:
    approximate quantiles cut the value range into buckets; one aggregation
    counts the rows per bucket; only the few buckets holding the wanted
    ranks are then sorted, each in its own task.  Returns
    ``{prob: value or None}`` and the non-NULL count under ``"n"``.
    """
    values = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    cuts = [i / buckets for i in range(1, buckets)]
    approx = values.agg(F.percentile_approx("v", cuts, 10000).alias("b")).first()["b"]
    bounds = sorted(set(approx or []))
    hist = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    hist = hist.withColumn("bucket", _bucket_index(F.col("v"), bounds))
    per_bucket = {r["bucket"]: r["n"] for r in
                  hist.groupBy("bucket").agg(F.sum("c").alias("n")).collect()}
    n = sum(per_bucket.values())
    out: dict = {"n": n}
    if n == 0:
        for p in probs:
            out[p] = None
        return out
    starts, acc = {}, 0
    for b in sorted(per_bucket):
        starts[b] = acc
        acc += per_bucket[b]

    def bucket_of(rank: int) -> int:
        found = None
        for b in sorted(per_bucket):
            if starts[b] <= rank:
                found = b
        return found

    wanted = {}
    for p in probs:
        pos = p * (n - 1)
        lo, hi = int(pos // 1), int(-((-pos) // 1))
        wanted[p] = (pos, lo, hi)
    ranks = sorted({r for _, lo, hi in wanted.values() for r in (lo, hi)})
    need = sorted({bucket_of(r) for r in ranks})
    w = Window.partitionBy("bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    sel = (hist.filter(F.col("bucket").isin(need))
           .withColumn("cum", F.sum("c").over(w))
           .withColumn("start", F.col("cum") - F.col("c")))
    offsets = F.create_map(*[x for b in need for x in (F.lit(b), F.lit(starts[b]))])
    sel = sel.withColumn("first_rank", F.col("start") + offsets[F.col("bucket")])
    sel = sel.withColumn("last_rank", F.col("first_rank") + F.col("c") - 1)
    cond = None
    for r in ranks:
        t = (F.col("first_rank") <= r) & (F.col("last_rank") >= r)
        cond = t if cond is None else cond | t
    rows = sel.filter(cond).select("v", "first_rank", "last_rank").collect()

    def value_at(rank: int):
        for row in rows:
            if row["first_rank"] <= rank <= row["last_rank"]:
                return row["v"]
        raise RuntimeError(f"rank {rank} not found")

    for p, (pos, lo, hi) in wanted.items():
        vlo, vhi = float(value_at(lo)), float(value_at(hi))
        out[p] = vlo + (pos - lo) * (vhi - vlo)
    return out


def flag_outliers(df: DataFrame, col: str, k: float = 1.5, name: str | None = None) -> DataFrame:
    """Add a flag: true when strictly outside ``[Q1 - k*IQR, Q3 + k*IQR]``.

    Quartiles are exact and interpolated over the whole table; NULL gives false.
    """
    q = exact_quantiles(df, col, [0.25, 0.75])
    name = name or f"is_{col}_outlier"
    if q["n"] == 0:
        return df.withColumn(name, F.lit(False))
    q1, q3 = q[0.25], q[0.75]
    iqr = q3 - q1
    lower, upper = q1 - k * iqr, q3 + k * iqr
    c = F.col(col).cast("double")
    return df.withColumn(name, F.coalesce((c < F.lit(lower)) | (c > F.lit(upper)), F.lit(False)))


def approx_fences(df: DataFrame, col: str, k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Approximate quartile fences and the exact count of rows outside them.

    ``percentile_approx`` keeps a fixed-size sketch per task, so this scales
    to any table; its rank error is at most ``1 / accuracy``.
    """
    c = F.col(col)
    q = df.agg(F.percentile_approx(c, [0.25, 0.75], accuracy).alias("q"))
    q = q.select(F.col("q")[0].cast("double").alias("q1"), F.col("q")[1].cast("double").alias("q3"))
    q = q.select("q1", "q3",
                 (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
                 (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("upper_fence"))
    counted = df.select(c.cast("double").alias("_v")).crossJoin(F.broadcast(q)).agg(
        F.first("q1").alias("q1"), F.first("q3").alias("q3"),
        F.first("lower_fence").alias("lower_fence"), F.first("upper_fence").alias("upper_fence"),
        F.count_if((F.col("_v") < F.col("lower_fence")) | (F.col("_v") > F.col("upper_fence"))).alias("outliers"))
    return counted


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return ts_text(c)
    return c.cast("string")


def _distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``distinct_count`` of the non-NULL values of each column, by its place ``_i``; no row for a column without values."""
    places: dict[str, list[int]] = {}
    for i, c in enumerate(cols):
        places.setdefault(df.schema[c].dataType.simpleString(), []).append(i)
    counts = []
    for alike in places.values():
        values = F.array(*[F.struct(F.lit(i).alias("_i"), F.col(cols[i]).alias("_v")) for i in alike])
        counts.append(df.select(F.inline(values)).where("_v IS NOT NULL").distinct()
                      .groupBy("_i").agg(F.count(F.lit(1)).alias("distinct_count")))
    return reduce(DataFrame.unionByName, counts)


def column_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: counts, NULL share, exact distinct count, min and max.

    Minimum and maximum follow each column's own order (numbers
    numerically, text by code point, timestamps in time) and are reported
    as text.  One aggregation finds counts, minima and maxima; exact distinct
    counts come from one more for each type of column, over narrow rows of a
    column's number and one value, so that a task's memory holds little else.
    """
    cols = list(cols or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"_nn{i}"),
                 _as_text(F.min(c), types[c]).alias(f"_mn{i}"),
                 _as_text(F.max(c), types[c]).alias(f"_mx{i}")]
    basic = df.agg(*aggs)
    stack = ", ".join(f"{i}, '{c}', _nn{i}, _mn{i}, _mx{i}" for i, c in enumerate(cols))
    long = basic.selectExpr("_total", f"stack({len(cols)}, {stack}) as (_i, column_name, non_null_count, min_value, max_value)") \
        .join(F.broadcast(_distinct_counts(df, cols)), "_i", "left")
    return long.select(
        "column_name",
        F.col("_total").cast("long").alias("total_count"),
        F.col("non_null_count").cast("long").alias("non_null_count"),
        pct_2dp(F.col("_total") - F.col("non_null_count"), F.col("_total")).alias("null_percentage"),
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"), "min_value", "max_value")
