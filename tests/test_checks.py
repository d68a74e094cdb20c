import datetime as dt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.context import date_lit, ts_lit
from tidemark.operators import checks, profiling


def vals(df, col):
    return sorted((r[col] for r in df.collect()), key=lambda x: (x is None, x))


def test_duplicate_count_and_unique(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    assert profiling.duplicate_count(df, ["k"]).first()["duplicate_count"] == 3
    u = checks.unique(df, ["k"]).collect()
    assert [(r["k"], r["n_rows"]) for r in u] == [(1, 2)]


def test_null_percentage(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "k int")
    assert str(profiling.null_percentage(df, "k").first()[0]) == "66.67"
    assert profiling.null_percentage(df.limit(0), "k").first()[0] is None


def test_freshness_thresholds(spark):
    now = "2024-01-03 00:00:01"
    cases = {"2024-01-02 00:00:01": "pass", "2024-01-02 00:00:00": "warn",
             "2024-01-01 00:00:01": "warn", "2024-01-01 00:00:00": "error"}
    for newest, status in cases.items():
        df = spark.createDataFrame([(newest,)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
        assert profiling.source_freshness(df, F.col("t"), ts_lit(now)).first()["status"] == status
    empty = spark.createDataFrame([], "t timestamp_ntz")
    row = profiling.source_freshness(empty, F.col("t"), ts_lit(now)).first()
    assert row["status"] == "error" and row["newest"] is None


def test_flag_outliers_uses_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (100,), (None,)], "v bigint")
    q = profiling.exact_quantiles(df, "v", [0.25, 0.75])
    assert (q[0.25], q[0.75]) == (2.0, 4.0)
    flags = {r["v"]: r["is_v_outlier"] for r in profiling.flag_outliers(df, "v").collect()}
    assert flags == {1: False, 2: False, 3: False, 4: False, 100: True, None: False}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-1000, 1000), min_size=1, max_size=300), st.integers(1, 8))
def test_exact_quantiles_match_numpy(spark, values, buckets):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = profiling.exact_quantiles(df, "v", [0.25, 0.5, 0.75], buckets=buckets)
    for p in (0.25, 0.5, 0.75):
        assert got[p] == pytest.approx(float(np.quantile(values, p)), abs=1e-9)


def test_referential_integrity_vs_relationships(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "c int")
    parent = spark.createDataFrame([(1,), (None,)], "p int")
    assert vals(checks.referential_integrity(child, "c", parent, "p"), "value") == [9]
    assert vals(checks.relationships(child, "c", parent, "p"), "c") == [9, 9]


def test_row_level_checks(spark):
    nums = spark.createDataFrame([(-1,), (0,), (1,), (None,)], "v int")
    assert vals(checks.positive_value(nums, "v"), "field_value") == [-1, 0]
    # A tab and other white space are not blank; only spaces are trimmed.
    text = spark.createDataFrame([("",), ("  ",), ("\t",), (None,), (" a ",)], "s string")
    assert vals(checks.not_empty_string(text, "s"), "field_value") == ["", "  "]
    today = dt.date(2024, 7, 1)
    days = spark.createDataFrame([(today - dt.timedelta(days=1),), (today,), (today + dt.timedelta(days=1),), (None,)],
                                 "d date")
    assert vals(checks.date_in_past(days, "d", date_lit(str(today))), "date_value") == [today + dt.timedelta(days=1)]


def test_row_count_minimum_and_assert(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    assert checks.row_count_minimum(df, 3).count() == 0
    assert [r["cnt"] for r in checks.row_count_minimum(df, 4).collect()] == [3]
    assert checks.assert_row_count(df, 3, "t").first()["actual"] == 3
    with pytest.raises(checks.RowCountError, match=r"t has 3 rows.*minimum 4"):
        checks.assert_row_count(df, 4, "t")


def test_fused_report_equals_standalone_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, " "), (None, "b"), (-2, None), (3, "\t")], "k int, s string")
    suite = [checks.Check("k", "not_null"), checks.Check("k", "unique"), checks.Check("k", "positive_value"),
             checks.Check("s", "not_empty_string"), checks.Check("s", "accepted_values", ("a", "b"))]
    report = {(r["column_name"], r["test_name"]): r["failures"] for r in checks.run_checks(df, suite).collect()}
    assert report == {("k", "not_null"): 1, ("k", "unique"): 1, ("k", "positive_value"): 1,
                      ("s", "not_empty_string"): 1, ("s", "accepted_values"): 2}
    for ch in suite:
        if ch.test_name in ("not_null", "positive_value", "not_empty_string"):
            assert ch.violations(df).count() == report[(ch.column, ch.test_name)]


def test_quality_gate_threshold_is_inclusive(spark):
    rows = [(i if i < 19 else None, "x") for i in range(20)]
    df = spark.createDataFrame(rows, "a int, b string")
    g = checks.quality_gate(df, ["a", "b"], max_null_pct=5).first()
    assert (g["row_count"], g["worst_column"], str(g["worst_null_pct"]), g["passed"]) == (20, "a", "5.00", True)
    assert checks.quality_gate(df, ["a", "b"], max_null_pct=4.99).first()["passed"] is False
    empty = checks.quality_gate(df.limit(0), ["a", "b"]).first()
    assert empty["passed"] is False and empty["worst_null_pct"] is None


def test_column_profile_orders_each_type_natively(spark):
    df = spark.createDataFrame([(10, "b", dt.datetime(2024, 1, 1, 0, 0, 0, 500000)), (9, "a", None), (None, "B", None)],
                               "n bigint, s string, t timestamp_ntz")
    p = {r["column_name"]: r for r in profiling.column_profile(df).collect()}
    assert (p["n"]["min_value"], p["n"]["max_value"], p["n"]["distinct_count"]) == ("9", "10", 2)
    assert (p["s"]["min_value"], p["s"]["max_value"]) == ("B", "b")
    assert p["t"]["min_value"] == "2024-01-01 00:00:00.5" and str(p["t"]["null_percentage"]) == "66.67"


def test_error_severity_stops_the_run(spark):
    df = spark.createDataFrame([(None,), (1,)], "k int")
    report = checks.run_checks(df, [checks.Check("k", "not_null", severity="error")])
    with pytest.raises(checks.CheckFailed, match="not_null"):
        checks.enforce(report)
    warn = checks.run_checks(df, [checks.Check("k", "not_null")])
    assert checks.enforce(warn).first()["status"] == "warn"


def test_audit_hooks_skip_ci_target(spark):
    from tidemark.context import RunContext
    from tidemark.operators import audit

    at = dt.datetime(2024, 1, 1, 6, 0, 1)
    prod = RunContext(run_started_at="2024-01-01 06:00:00")
    start = audit.log_model_start(spark, "m", prod, at).first()
    assert (start["event_type"], start["status"], start["row_count"]) == ("MODEL_START", "RUNNING", None)
    assert audit.log_model_end(spark, "m", prod, at, 7).first()["row_count"] == 7
    assert audit.log_model_start(spark, "m", prod.with_(target="ci"), at).count() == 0


def test_distinct_counts_keep_rows_narrow(spark):
    """Every type of column, with NULLs; no row holds more than one column's value while they are counted."""
    df = spark.createDataFrame([(1, 2, "a", None), (1, 3, "A", None), (None, 3, "a ", None)], "a int, b int, c string, d date")
    profile = profiling.column_profile(df)
    assert {r["column_name"]: r["distinct_count"] for r in profile.collect()} == {"a": 1, "b": 2, "c": 3, "d": 0}
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
