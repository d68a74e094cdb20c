"""Nearest vectors against all scores, with copies, ties and odd rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import top_k


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 60)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(200)] + [(i, [0.5] * 6) for i in range(200, 260)]
    odd = [(300, None), (301, [1.0, None]), (302, [math.nan]), (303, [math.inf] * 6), (None, [1.0] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("g", F.lit(0))
    found = top_k.nearest(vectors, F.col("vec_id") % 10 == 0, k=5).collect()
    whole = np.floor(np.float32([v for _, v in rows]).astype(float) * 256).astype(int)
    scores, expected = whole @ whole.T, []
    for q in range(0, 260, 10):
        best = sorted((-scores[q, c], c) for c in range(260) if c != q)[:5]
        expected += [(q, rank + 1, c, -score) for rank, (score, c) in enumerate(best)]
    assert sorted(map(tuple, found)) == expected


def test_fewer_vectors_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert list(map(tuple, top_k.nearest(vectors, F.col("vec_id") == 0).collect())) == [(0, 1, 1, 131072)]
    assert top_k.nearest(vectors.where("false"), F.col("vec_id") == 0).isEmpty()
