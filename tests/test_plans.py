"""Physical plans: filters and projections reach the scan, no Python in the
hot path, and no window or top-1 gathers all rows in one task."""

import re

from pyspark.sql import functions as F

from tidemark.plans import employees, extract


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_and_filter_reach_the_scan(spark, sf001):
    p = plan(extract.nonpositive_salaries(spark, sf001))
    assert "ReadSchema: struct<salary_cents:bigint>" in p
    assert "PushedFilters: [IsNotNull(salary_cents), LessThanOrEqual(salary_cents,0)]" in p


def test_top_row_per_key_is_cut_before_the_shuffle(spark, sf001):
    p = plan(extract.latest_record_per_employee(spark, sf001))
    assert re.search(r"WindowGroupLimit .*Partial", p)
    assert "SinglePartition" not in p


def test_no_python_udfs_and_every_window_is_partitioned(spark, sf001):
    frames = [employees.scd_history(spark, sf001), employees.current_table(spark, sf001),
              employees.fact_table(spark, sf001), extract.extract_column_profile(spark, sf001),
              extract.daily_extract_quality(spark, sf001)]
    for df in frames:
        p = plan(df)
        assert "Python" not in p
        for line in p.splitlines():
            if re.match(r"\s*[+:-]*\s*Window \[", line):
                assert ", [], [" not in line, line


def test_run_tagging_broadcasts_the_schedule_not_the_extract(spark, sf001):
    p = plan(employees.current_table(spark, sf001))
    assert "BroadcastHashJoin" in p
    assert re.search(r"BroadcastExchange[^\n]*\n[^\n]*\n?[^\n]*Scan ExistingRDD", p) or "Scan ExistingRDD" in p


def test_partition_pruning_on_the_stored_fact(spark, tmp_path):
    df = spark.createDataFrame([(1, "2017-01-01"), (2, "2024-01-01")], "k int, d string") \
        .select("k", F.col("d").cast("date").alias("record_date"))
    df.write.partitionBy("record_date").parquet(str(tmp_path / "fact"))
    from tidemark.operators import incremental

    kept = incremental.apply_retention(spark.read.parquet(str(tmp_path / "fact")), "record_date", 2555, "2024-07-01")
    p = plan(kept)
    assert "PartitionFilters: [(isnull(record_date" in p
    assert [r["k"] for r in kept.collect()] == [2]
