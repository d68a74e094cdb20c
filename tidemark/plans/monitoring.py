"""Watch the feed and the runs over time: breaks in volume and NULL shares, rolling profiles, concurrent runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.context import new_work_dir
from tidemark.functions import midnight, pct_2dp
from tidemark.plans.audit_log import RUN_SUMMARY_SQL, run_summary
from tidemark.sources import fs
from tidemark.sources.io import HR_EXTRACT_SCHEMA, read_tables

# --- breaks in the feed -------------------------------------------------------

#: A date is compared with this many earlier dates of its weekday, of which so many must have a value.
WEEKS, LEAST_WEEKS = 8, 4
#: What counts as a deviation: a share of the expected volume, or points of a NULL percentage.
VOLUME_SHARE, NULL_POINTS = 0.5, 5


def extract_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Date sudden breaks in the extract's daily volume and in each column's NULL share.

    Each landing date's value is compared with the median of the same weekday over the last weeks, so weekends
    and single bad days raise nothing later.  ``break_start`` is the first date of an unbroken
    stretch of deviations.  The extract is reduced to a row per date before anything else.
    """
    columns = HR_EXTRACT_SCHEMA.fieldNames()
    landed = read_tables(spark, tables, "hr_extract").groupBy(F.to_date("landed_at").alias("landing_date")).agg(
        F.count("*").alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns])
    span = landed.agg(F.min("landing_date").alias("a"), F.max("landing_date").alias("b")).filter("a IS NOT NULL")
    dates = span.select(F.explode(F.sequence("a", "b")).alias("landing_date"))
    values = [F.struct(F.lit("n_rows").alias("series"), F.coalesce("n", F.lit(0)).cast("decimal(20,2)").alias("value"))] + [
        F.struct(F.lit(c).alias("series"), pct_2dp(f"null_{c}", "n").cast("decimal(20,2)").alias("value")) for c in columns]
    daily = dates.join(landed, "landing_date", "left").select("landing_date", F.inline(F.array(*values)))

    series = Window.partitionBy("series").orderBy("landing_date")
    usual = F.array_sort(F.array_compact(F.array(*[F.lag("value", 7 * week).over(series) for week in range(1, WEEKS + 1)])))
    expected = F.when(F.size(usual) >= LEAST_WEEKS, F.get(usual, F.floor((F.size(usual) - 1) / 2).cast("int")))
    off = F.abs(F.col("value") - F.col("expected"))
    deviates = F.coalesce(F.when(F.col("series") == "n_rows", off > F.col("expected") * VOLUME_SHARE).otherwise(off > NULL_POINTS), F.lit(False))
    judged = daily.withColumn("expected", expected).withColumn("deviates", deviates)
    last_normal = F.max(F.when(~F.col("deviates"), F.col("landing_date"))).over(series.rowsBetween(Window.unboundedPreceding, 0))
    first = F.min("landing_date").over(Window.partitionBy("series"))
    return judged.select("landing_date", "series", "value", "expected",
                         F.when(F.col("deviates"), F.coalesce(F.date_add(last_normal, 1), first)).alias("break_start"))


EXTRACT_BREAKS_SQL = f"""
WITH landed AS (SELECT CAST(landed_at AS DATE) AS d, * FROM hr_extract),
dates AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM landed),
series AS (
  SELECT dates.d, 'n_rows' AS series, CAST(count(landed.d) AS DECIMAL(20,2)) AS value FROM dates LEFT JOIN landed USING (d) GROUP BY 1
  {" ".join(f"UNION ALL SELECT dates.d, '{c}', CAST(round(CAST(100 AS DECIMAL(38,10)) * count(*) FILTER (landed.d IS NOT NULL AND {c} IS NULL) "
            f"/ nullif(count(landed.d), 0), 2) AS DECIMAL(20,2)) FROM dates LEFT JOIN landed USING (d) GROUP BY 1"
            for c in HR_EXTRACT_SCHEMA.fieldNames())}),
usual AS (
  SELECT s.d, s.series, s.value, list_sort(list(p.value) FILTER (p.value IS NOT NULL)) AS vs
  FROM series s LEFT JOIN series p ON p.series = s.series AND p.d < s.d AND (s.d - p.d) % 7 = 0 AND s.d - p.d <= 56 GROUP BY ALL),
judged AS (SELECT *, CASE WHEN len(vs) >= 4 THEN vs[CAST(ceil(len(vs) / 2.0) AS INT)] END AS expected FROM usual),
flagged AS (SELECT *, coalesce(abs(value - expected) > CASE WHEN series = 'n_rows' THEN expected / 2.0 ELSE 5 END, false) AS off FROM judged)
SELECT d AS landing_date, series, value, expected,
       CASE WHEN off THEN (SELECT min(g.d) FROM flagged g WHERE g.series = f.series AND g.d <= f.d AND NOT EXISTS (
         SELECT 1 FROM flagged h WHERE h.series = f.series AND h.d BETWEEN g.d AND f.d AND NOT h.off)) END AS break_start
FROM flagged f
"""

# --- rolling profiles from stored summaries -------------------------------------

#: Sizes of the sketches: distinct counts within about 1%, ranks within about 0.3%.
DISTINCT_BITS, QUANTILE_SIZE = 14, 1000
SUMMARY = "landing_date date, n_rows long, employees binary, salaries binary"


def summarise_landing_dates(spark: SparkSession, tables: str, location: str) -> DataFrame:
    """The stored summaries of every landing date; those that ``location`` lacks are added to it.

    A summary holds the row count and mergeable sketches of employee ids and salaries: some kilobytes however
    many rows landed.  Dates that have a summary are not read again.
    """
    path = f"{location.rstrip('/')}/summaries"
    known = [name.split("=", 1)[1] for name in fs.list_names(spark, path) if name.startswith("landing_date=")]  # one a day
    landed = read_tables(spark, tables, "hr_extract", ["employee_id", "salary_cents", "landed_at"]).withColumn("landing_date", F.to_date("landed_at"))
    if known:
        landed = landed.filter(~F.col("landing_date").isin([F.lit(d).cast("date") for d in known]))
    landed.groupBy("landing_date").agg(
        F.count("*").alias("n_rows"), F.hll_sketch_agg("employee_id", DISTINCT_BITS).alias("employees"),
        F.kll_sketch_agg_bigint("salary_cents", QUANTILE_SIZE).alias("salaries")) \
        .write.mode("append").partitionBy("landing_date").parquet(path)
    return spark.read.schema(SUMMARY).parquet(path)


def profile_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Row count, distinct employees and median salary of any periods (``landing_date`` from ``since``), from summaries alone."""
    days = summaries.select(F.col("landing_date").alias("day"), "n_rows", "employees", "salaries")
    merged = periods.join(days, F.col("day").between(F.col("since"), F.col("landing_date"))).groupBy("landing_date").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("employees").alias("employees"), F.kll_merge_agg_bigint("salaries").alias("salaries"))
    median = F.when(F.kll_sketch_get_n_bigint("salaries") > 0, F.kll_sketch_get_quantile_bigint("salaries", F.lit(0.5)))
    return merged.select("landing_date", "n_rows", F.hll_sketch_estimate("employees").alias("employees"), median.alias("median_salary_cents"))


def rolling_extract_profile(spark: SparkSession, tables: str, days: int = 28, location: str | None = None) -> DataFrame:
    """Profile the ``days`` days up to each landing date from small summaries, without reading the extract again."""
    summaries = summarise_landing_dates(spark, tables, location or new_work_dir(spark, "landing_summaries"))
    return profile_periods(summaries, summaries.select("landing_date", F.date_sub("landing_date", days - 1).alias("since")))


# --- concurrent runs ---------------------------------------------------------------

def peak_concurrent_runs(spark: SparkSession, tables: str) -> DataFrame:
    """How many model runs were active at once on each day, when that was first reached, and how long any run was.

    Starts and ends are summed up in their order.  First every minute's sum is added up over
    the day, then the events within each minute, so a busy day is spread over many tasks.
    """
    runs = run_summary(spark, tables).filter("ended_at > started_at")
    last_day = F.to_date(F.col("ended_at") - F.expr("INTERVAL 0.000001 SECOND"))
    parts = runs.select("started_at", "ended_at", F.explode(F.sequence(F.to_date("started_at"), last_day)).alias("run_date"))
    starts = F.struct(F.greatest("started_at", midnight("run_date")).alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.least("ended_at", midnight(F.date_add("run_date", 1))).alias("at"), F.lit(-1).alias("change"))
    events = parts.select("run_date", F.inline(F.array(starts, ends))).groupBy("run_date", "at").agg(F.sum("change").alias("change")) \
        .withColumn("minute", F.date_trunc("minute", F.col("at")).cast("timestamp_ntz"))

    day = Window.partitionBy("run_date").orderBy("minute")
    minutes = events.groupBy("run_date", "minute").agg(F.sum("change").alias("change"), F.min("at").alias("first")).select(
        "run_date", "minute", F.coalesce(F.sum("change").over(day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(day).alias("following"))
    within = Window.partitionBy("run_date", "minute").orderBy("at")
    levels = events.join(minutes, ["run_date", "minute"]).select(
        "run_date", "at", (F.col("before") + F.sum("change").over(within)).alias("active"),
        F.coalesce(F.lead("at").over(within), "following").alias("until"))
    busy = F.sum(F.when(F.col("active") > 0, F.timestamp_diff("MICROSECOND", F.col("at"), F.col("until"))))
    best = F.max(F.struct("active", (-F.timestamp_diff("MICROSECOND", midnight("run_date"), F.col("at"))).alias("early"), "at"))
    return levels.groupBy("run_date").agg(best.alias("best"), busy.alias("busy")).select(
        "run_date", F.col("best.active").alias("peak_runs"), F.col("best.at").alias("peak_at"), F.floor(F.col("busy") / 1000).cast("long").alias("busy_ms"))


# Counts the active runs anew at every start.
PEAK_CONCURRENT_RUNS_SQL = f"""
WITH runs AS (SELECT row_number() OVER () AS id, started_at AS s, ended_at AS e FROM ({RUN_SUMMARY_SQL}) WHERE ended_at > started_at),
parts AS (
  SELECT id, d, greatest(s, CAST(d AS TIMESTAMP)) AS s, least(e, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY) AS e
  FROM (SELECT *, CAST(unnest(generate_series(CAST(CAST(s AS DATE) AS TIMESTAMP), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS DATE) AS d FROM runs)),
levels AS (SELECT p.d, p.s AS since, count(DISTINCT q.id) AS active FROM (SELECT DISTINCT d, s FROM parts) p JOIN parts q ON q.d = p.d AND q.s <= p.s AND p.s < q.e GROUP BY ALL),
merged AS (SELECT *, max(e) OVER (PARTITION BY d ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM parts),
busy AS (SELECT d, sum(greatest(epoch_us(e) - greatest(epoch_us(s), coalesce(epoch_us(reached), 0)), 0)) AS us FROM merged GROUP BY d)
SELECT d AS run_date, max(active) AS peak_runs, min(since) FILTER (active = most) AS peak_at, CAST(any_value(us) // 1000 AS BIGINT) AS busy_ms
FROM (SELECT *, max(active) OVER (PARTITION BY d) AS most FROM levels) JOIN busy USING (d) GROUP BY d
"""
