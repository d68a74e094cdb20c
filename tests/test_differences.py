"""Row-level differences of two tables."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tidemark.operators.differences import differing_buckets, row_differences
from tidemark.plans import employee_jobs, employee_sql

SCHEMA = "k int, x string, y int"


def by_counting(old, new):
    old, new = Counter(old), Counter(new)
    keys = {r[0] for r in old}, {r[0] for r in new}
    kind = lambda k: "changed" if k in keys[0] and k in keys[1] else "removed" if k in keys[0] else "added"
    return {(kind(r[0]), old[r], new[r], *r) for r in old | new if old[r] != new[r]}


@pytest.mark.parametrize("buckets", [1, 4, 1 << 16])
def test_every_difference_is_found(spark, buckets):
    rng = random.Random(buckets)
    old = [(rng.choice([None, *range(20)]), rng.choice([None, "", "a"]), rng.choice([None, 0, 1])) for _ in range(60)]
    new = old[8:] + [(3, None, 1), (3, None, 1), (99, "new", None), (None, "a", None)]
    found = row_differences(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA), ["k"], buckets).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == by_counting(old, new)


def test_null_moved_to_another_column_and_empty_tables(spark):
    table = lambda *rows: spark.createDataFrame(rows, "k int, x int, y int")
    assert row_differences(table((1, None, 5)), table((1, 5, None)), ["k"]).count() == 2
    assert row_differences(table(), table(), ["k"]).count() == 0
    assert [r.difference for r in row_differences(table((1, 2, 3)), table(), ["k"]).collect()] == ["removed"]


def test_rows_of_equal_buckets_are_never_shuffled(spark):
    old = spark.range(100_000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("x"))
    new = old.withColumn("x", F.when(F.col("k") == 4321, -1).otherwise(F.col("x")))
    assert differing_buckets(old, new, ["k"]).count() == 1
    plan = row_differences(old, new, ["k"])._jdf.queryExecution().optimizedPlan().toString()
    before_grouping = plan[plan.index("Union"):]
    assert before_grouping.count("LeftSemi") >= 2 and "strategy=broadcast" in before_grouping


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merged_batch_differences(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same(employee_jobs.merged_batch_differences(spark, tables), duck(tables), employee_sql.MERGED_BATCH_DIFFERENCES_SQL)
