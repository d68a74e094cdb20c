"""Exact nearest vectors by inner product, with a uniform threshold in three phases.

Each vector is cut into slices; a slice gives every candidate a partial score.

1. Every block of candidates names its best ones by each partial score, with their whole
   scores.  The k-th best of all that were named is a safe cutoff for a query.
2. The cutoff goes back to all blocks.  A score that reaches it has at least one partial
   score that reaches the cutoff's share, so each block takes just the entries above it.
3. Those entries' remaining partial scores are added, and the best exact scores win.

Equal vectors are compared once: a group of copies stands for its smallest ids.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored

SLICES = 2
#: Distinct vectors in a block of candidates and of queries; a pair of blocks is one unit of work.
CANDIDATE_BLOCK, QUERY_BLOCK = 16_384, 4_096
#: Queries that are scored at once, which bounds the memory of a task.
STEP = 128


def _integers(embedding: Column, scale: int) -> Column:
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return out


def _partial_scores(queries: pd.DataFrame, candidates: pd.DataFrame):
    """(first query, partial scores of slice x query x candidate) for some queries at a time, exactly."""
    width = max(map(len, [*queries["v"], *candidates["v"]]), default=0)
    q, c = _matrix(queries["v"], width), _matrix(candidates["v"], width)
    if width and float(np.abs(q).max()) * float(np.abs(c).max()) * width < 2 ** 53:
        q, c = q.astype(np.float64), c.astype(np.float64)  # as exact here, and faster
    cuts = np.array_split(np.arange(width), SLICES)
    for at in range(0, len(q), STEP):
        yield at, np.stack([q[at:at + STEP, cut] @ c[:, cut].T for cut in cuts])


def _name_best(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def work(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            for at, partial in _partial_scores(queries, candidates):
                whole, n = partial.sum(axis=0), min(k, len(candidates))
                best = np.concatenate([np.argpartition(-p, n - 1, axis=1)[:, :n] for p in partial], axis=1)
                rows = np.repeat(np.arange(len(best)), best.shape[1])
                found.append(pd.DataFrame({"q": queries["g"].to_numpy()[at + rows], "c": candidates["g"].to_numpy()[best.ravel()],
                                           "score": whole[rows, best.ravel()].astype(np.int64)}).drop_duplicates())
        return pd.concat(found) if found else pd.DataFrame({"q": [], "c": [], "score": []}, dtype=np.int64)
    return work


def _take_sufficient(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
    found = []
    if len(queries) and len(candidates):
        for at, partial in _partial_scores(queries, candidates):
            cutoff = queries["cutoff"].to_numpy(np.float64, na_value=-np.inf)[at:at + STEP, None]
            rows, columns = np.nonzero((partial >= cutoff / SLICES).any(axis=0))
            whole = partial[:, rows, columns].sum(axis=0)
            good = whole >= cutoff[rows, 0]
            found.append(pd.DataFrame({"q": queries["g"].to_numpy()[at + rows[good]], "ids": candidates["ids"].to_numpy()[columns[good]],
                                       "score": whole[good].astype(np.int64)}))
    return pd.concat(found) if found else pd.DataFrame({"q": [], "ids": [], "score": []})


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best other rows of ``vectors`` (``vec_id``, ``embedding``) for each row that ``is_query`` picks.

    Components x count as floor(``scale`` * x), the score is the integer inner product and must
    fit a long.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores
    go to the smaller ``vec_id``.  A query has fewer rows if there are fewer others.  Rows with
    a null id or vector, or a null or non-finite component, take no part; a shorter vector
    counts as filled up with zeros.  Rows that repeat an id and vector count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite) \
        .select("vec_id", is_query.alias("is_query"), _integers(F.col("embedding"), scale).alias("v"))
    # k others and the query itself are enough of each group of equal vectors
    first = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    groups = stored(rows.select("v", "vec_id").withColumn("nth", first).where(F.col("nth") <= k + 1) \
        .groupBy("v").agg(F.min("vec_id").alias("g"), F.array_sort(F.collect_set("vec_id")).alias("ids")), "vector-groups")
    asked = rows.where("is_query").select("vec_id", "v").distinct().join(groups.select("v", "g"), "v").select("vec_id", "g")
    n_groups = max(groups.count(), 1)
    n_candidate_blocks = -(-n_groups // CANDIDATE_BLOCK)
    queries = stored(groups.join(asked.select("g").distinct(), "g").select("g", "v"), "vector-queries")
    n_query_blocks = -(-max(queries.count(), 1) // QUERY_BLOCK)

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("g"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = groups.select("*", block(n_candidate_blocks).alias("cb"), every(n_query_blocks).alias("qb")).groupBy("qb", "cb")

    def against_all(asking: DataFrame, work: Callable, schema: str) -> DataFrame:
        return asking.select("*", block(n_query_blocks).alias("qb"), every(n_candidate_blocks).alias("cb")) \
            .groupBy("qb", "cb").cogroup(candidates).applyInPandas(work, schema)

    named = against_all(queries, _name_best(k + 1), "q long, c long, score long")
    nth = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "c"))
    cutoffs = named.withColumn("nth", nth).where(F.col("nth") == k + 1).select(F.col("q").alias("g"), F.col("score").alias("cutoff"))
    entries = against_all(queries.join(cutoffs, "g", "left"), _take_sufficient, "q long, ids array<long>, score long")

    best = Window.partitionBy("q").orderBy(F.desc("score"), "vec_id")
    winners = entries.select("q", "score", F.explode("ids").alias("vec_id")) \
        .withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    ranked = asked.withColumnRenamed("vec_id", "query_id").join(winners, F.col("q") == F.col("g")) \
        .where("query_id != vec_id") \
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("nth")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
