"""The smaller operators: sources, stamps, unions, counts and point-in-time filters."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.context import RunContext, ts_lit
from tidemark.operators import profiling, scd, staging
from tidemark.sources import io

CTX = RunContext(execution_date="2022-09-01", now="2022-09-02 06:00:00", invocation_id="inv-1",
                 run_started_at="2022-09-02 05:59:00", target="prod", schema="analytics")


def test_inline_source_and_union_keep_duplicates(spark):
    a = io.inline_source(spark, [(1, "x"), (1, "x")], "k int, v string")
    b = io.inline_source(spark, [("y", 2)], "v string, k int")
    assert sorted(tuple(r) for r in staging.union_all(a, b).collect()) == [(1, "x"), (1, "x"), (2, "y")]


def test_audit_columns_and_execution_date_filter(spark):
    df = spark.createDataFrame([(dt.date(2022, 9, 1),), (dt.date(2022, 9, 2),)], "d date")
    out = staging.audit_columns(staging.filter_execution_date(df, "d", CTX), CTX, "employees_raw").collect()
    assert len(out) == 1
    r = out[0]
    assert (r["_loaded_at"], r["_invocation_id"], r["_target_schema"], r["_target_table"], r["_run_started_at"]) == \
        (dt.datetime(2022, 9, 2, 6), "inv-1", "analytics", "employees_raw", dt.datetime(2022, 9, 2, 5, 59))


def test_latest_per_key_puts_null_dates_first(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 2), 5), (1, None, 1), (2, dt.date(2024, 1, 1), 3),
                                (2, dt.date(2024, 1, 1), 4), (None, None, 7), (None, dt.date(2024, 1, 3), 8)],
                               "k int, d date, seq int")
    top = staging.latest_per_key(df, ["k"], staging.latest_record_order("d", "seq"))
    assert sorted(((r["k"], r["seq"]) for r in top.collect()), key=str) == [(1, 1), (2, 4), (None, 7)]


def test_compare_row_counts_and_column_stats(spark):
    a = spark.createDataFrame([(1,), (2,), (None,)], "v int")
    b = spark.createDataFrame([(1,)], "v int")
    assert profiling.compare_row_counts(b, a).first()["row_diff"] == -2
    s = profiling.column_stats(a, "v").first()
    assert (s["min_value"], s["max_value"], s["avg_value"], s["total_count"], s["non_null_count"]) == (1, 2, 1.5, 3, 2)
    empty = profiling.column_stats(a.filter("v is null"), "v").first()
    assert (empty["min_value"], empty["avg_value"], empty["non_null_count"]) == (None, None, 0)


def test_as_of_instant_is_half_open(spark):
    h = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)), (1, dt.datetime(2024, 1, 2), None),
                               (2, dt.datetime(2024, 1, 3), None)],
                              "k int, valid_from timestamp_ntz, valid_to timestamp_ntz")
    at = scd.scd2_as_of(h, ts_lit("2024-01-02 00:00:00")).collect()
    assert [(r["k"], r["valid_from"]) for r in at] == [(1, dt.datetime(2024, 1, 2))]


def test_scd_id_hashes_key_and_start(spark):
    df = spark.createDataFrame([(7, dt.datetime(2024, 3, 2, 6, 0, 0, 123456))], "k bigint, valid_from timestamp_ntz")
    got = df.select(scd.scd_id("k").alias("i")).first()["i"]
    want = spark.range(1).select(F.md5(F.lit("7|2024-03-02 06:00:00"))).first()[0]
    assert got == want
