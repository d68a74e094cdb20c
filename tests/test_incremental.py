from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import incremental

SCHEMA = "k int, v string"


def rows(df):
    return sorted(((r["k"], r["v"]) for r in df.collect()), key=lambda x: (x[0] is None, x))


def test_merge_cases(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep"), (None, "t-null")], SCHEMA)
    batch = spark.createDataFrame([(1, "older-but-wins"), (3, "new"), (None, "b-null")], SCHEMA)
    got = rows(incremental.merge_upsert(target, batch, ["k"]))
    assert got == [(1, "older-but-wins"), (2, "keep"), (3, "new"), (None, "b-null"), (None, "t-null")]
    assert rows(incremental.merge_upsert(None, batch, ["k"])) == rows(batch)


def test_delete_insert_keeps_repeated_keys(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], SCHEMA)
    batch = spark.createDataFrame([(1, "x"), (1, "y")], SCHEMA)
    assert rows(incremental.delete_insert(target, batch, ["k"])) == [(1, "x"), (1, "y"), (2, "c")]


keyed = st.lists(st.tuples(st.integers(0, 6), st.text("ab", max_size=2)), max_size=12,
                 unique_by=lambda t: t[0])


@settings(max_examples=15, deadline=None)
@given(keyed, keyed)
def test_merge_is_idempotent_and_equals_delete_insert_on_unique_keys(spark, t, b):
    target = spark.createDataFrame(t, SCHEMA)
    batch = spark.createDataFrame(b, SCHEMA)
    once = incremental.merge_upsert(target, batch, ["k"])
    assert rows(incremental.merge_upsert(once, batch, ["k"])) == rows(once)
    assert rows(once) == rows(incremental.delete_insert(target, batch, ["k"]))


def test_append_new_columns_orders_and_fills(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    batch = spark.createDataFrame([("b", 2, 9)], "v string, k int, extra int")
    out = incremental.append_new_columns(target, batch)
    assert out.columns == ["k", "v", "extra"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", None), (2, "b", 9)]


def test_retention_keeps_recent_and_undated_rows(spark):
    df = spark.createDataFrame([("2024-04-01 23:59:59",), ("2024-04-02 00:00:00",), (None,)], "t string") \
        .select(F.col("t").cast("timestamp_ntz").alias("t"))
    kept = incremental.apply_retention(df, "t", 90, "2024-07-01").collect()
    assert sorted(str(r["t"]) for r in kept) == ["2024-04-02 00:00:00", "None"]


def test_merge_can_require_unique_batch_keys(spark):
    import pytest

    batch = spark.createDataFrame([(1, "a"), (1, "b"), (None, "x"), (None, "y")], SCHEMA)
    with pytest.raises(incremental.DuplicateKeyError):
        incremental.merge_upsert(None, batch, ["k"], require_unique=True)
    ok = spark.createDataFrame([(1, "a"), (None, "x"), (None, "y")], SCHEMA)
    assert len(rows(incremental.merge_upsert(None, ok, ["k"], require_unique=True))) == 3


def test_idempotent_append_replaces_the_day(spark, tmp_path):
    path = str(tmp_path / "fact")
    day1 = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "k int, d string")
    incremental.write_appended(day1, path, "d")
    rerun = spark.createDataFrame([(3, "2024-01-02")], "k int, d string")
    incremental.write_appended(rerun, path, "d", replace_partitions=True)
    incremental.write_appended(rerun, path, "d", replace_partitions=True)
    assert sorted((r["k"], str(r["d"])) for r in spark.read.parquet(path).collect()) == \
        [(1, "2024-01-01"), (3, "2024-01-02")]
    incremental.write_appended(rerun, path, "d")
    assert spark.read.parquet(path).count() == 3
