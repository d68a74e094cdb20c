"""Skewed inputs: one value or key holding a large share of the rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import profiling, scd


def test_exact_quartiles_with_a_third_of_rows_on_one_value(spark):
    rnd = random.Random(7)
    values = [0] * 3000 + [rnd.randint(-5000, 5000) for _ in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = profiling.exact_quantiles(df, "v", [0.25, 0.5, 0.75])
    for p in (0.25, 0.5, 0.75):
        assert got[p] == pytest.approx(float(np.quantile(values, p)))


def test_day_bucketed_lookup_equals_interval_join(spark):
    rnd = random.Random(3)
    D = dt.datetime
    versions, probes = [], []
    # Key 1 is hot: many versions and most probes; key 2 has one long open version.
    start = D(2024, 1, 1)
    for i in range(40):
        vf = start + dt.timedelta(hours=13 * i)
        vt = start + dt.timedelta(hours=13 * (i + 1)) if i < 39 else None
        versions.append((1, f"v{i}", vf, vt))
    versions.append((2, "long", D(2024, 1, 5, 6), None))
    versions.append((3, "closed", D(2024, 1, 2), D(2024, 1, 9, 6, 30)))
    for i in range(500):
        key = 1 if i % 5 else rnd.choice([2, 3, 4, None])
        at = start + dt.timedelta(minutes=rnd.randint(-3000, 40000)) if i % 50 else None
        probes.append((i, key, at))
    probes += [(1000, 1, start + dt.timedelta(hours=13)), (1001, 3, D(2024, 1, 9, 6, 30))]
    h = spark.createDataFrame(versions, "k int, name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    p = spark.createDataFrame(probes, "id int, k int, at timestamp_ntz")
    got = {r["id"]: r["name"] for r in scd.scd2_lookup(h, p, "k", "at", ["name", "valid_from", "valid_to"]).collect()}
    naive = p.join(h.withColumnRenamed("k", "hk"),
                   (p["k"] == F.col("hk")) & (F.col("valid_from") <= p["at"])
                   & (F.col("valid_to").isNull() | (p["at"] < F.col("valid_to"))), "left")
    want = {r["id"]: r["name"] for r in naive.collect()}
    assert len(got) == len(probes) and got == want
    assert got[1000] == "v1" and got[1001] is None
