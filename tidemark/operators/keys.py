"""Find the sets of columns that identify a row."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.context import new_work_dir

#: Candidates are first tried on one of so many parts of their values, which rules most of them out.
PARTS = 64
#: Repeated values of a candidate that are looked at; a single one rules it out.
MOST_REPEATED = 100
#: So many hashes of repeated values are sent to all tasks, to leave out the rows without them.
MOST_DOUBTFUL = 1_000_000



def smallest_hitting_sets(families: Iterable[frozenset[str]]) -> set[frozenset[str]]:
    """The minimal sets that share an element with every given set.

    >>> sorted(map(sorted, smallest_hitting_sets([frozenset("ab"), frozenset("bc")])))
    [['a', 'c'], ['b']]
    """
    found = {frozenset()}
    for family in families:
        hit = {s for s in found if s & family}
        grown = {s | {c} for s in found - hit for c in family}
        found = hit | {s for s in grown if not any(h <= s for h in hit)}
    return found


def minimal_keys(table: DataFrame, columns: Sequence[str] | None = None) -> list[list[str]]:
    """Every smallest set of ``columns`` (all by default) in which no two different rows are equal.

    Rows equal in all columns count once and NULL equals NULL.  A table with fewer than two different rows has no key.

    Two rows that agree on some columns show that a key must hold one of the others.  So the only candidates
    are the smallest sets that tell all pairs apart that were seen so far.  One Spark job tries them all: a
    candidate with repeated values yields new pairs, any other is a key.  Most of the 2^n sets are never tried,
    and most of those tried fail on a small part of their values already; each key is tried on all of them.
    The driver holds sets of columns, never rows.
    """
    columns = list(columns or table.columns)
    rows = table.select(*columns)
    every = frozenset(columns)
    agreed: set[frozenset[str]] = set()
    candidates = {every - {c} for c in columns}
    for parts in (PARTS, 1):
        tried: set[frozenset[str]] = set()
        while candidates - tried:
            agreed |= _agreements(rows, columns, sorted(candidates - tried, key=sorted), parts)
            tried |= candidates
            candidates = smallest_hitting_sets({every - shared for shared in agreed})
    return sorted(sorted(key) for key in candidates if key)


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that different rows share, told apart by the hash ``whole``."""
    return rows.groupBy(*keys).agg(F.min("whole").alias("low"), F.max("whole").alias("high")).where("low != high").select(*keys)


def _agreements(rows: DataFrame, columns: list[str], candidates: list[frozenset[str]], parts: int) -> set[frozenset[str]]:
    """The columns in which pairs of rows agree: at least one pair for each candidate that repeats a value in the part tried.

    Only hashes are shuffled, of a candidate's columns and of the whole row.  The rows themselves are
    fetched for a few repeated values of each candidate.
    """
    masks = [sum(1 << i for i, c in enumerate(columns) if c in candidate) for candidate in candidates]

    def used(i: int) -> Column:
        return F.col("mask").bitwiseAND(F.lit(1 << i)) != 0

    row = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)])
    hashes = [f"h{i}" for i in range(len(columns))]
    hashed = rows.select(row.alias("row"), *[F.xxhash64(c).alias(h) for c, h in zip(columns, hashes)])  # that of a NULL is fixed
    values = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.xxhash64(F.lit(m), *[h for i, h in enumerate(hashes) if m >> i & 1]).alias("value"))
                       for m in masks])
    hashed = hashed.withColumn("whole", F.xxhash64(*hashes))
    common = [h for i, h in enumerate(hashes) if all(m >> i & 1 for m in masks)]
    if parts == 1 and len(masks) > 1 and common:
        # Rows that agree on a candidate agree on what all candidates have in common.
        hashed = hashed.withColumn("common", F.xxhash64(*common))
        path = f"{new_work_dir(rows.sparkSession, 'repeated-values')}/values"
        _repeated(hashed, "common").write.parquet(path)
        doubtful = rows.sparkSession.read.schema("common long").parquet(path)
        if doubtful.count() <= MOST_DOUBTFUL:
            hashed = hashed.join(F.broadcast(doubtful), "common", "left_semi")
    tries = hashed.select("row", "whole", F.inline(values)).where(F.pmod("value", F.lit(parts)) == 0)
    repeated = _repeated(tries, "mask", "value") \
        .withColumn("place", F.row_number().over(Window.partitionBy("mask").orderBy("value"))).where(F.col("place") <= MOST_REPEATED)
    groups = tries.join(F.broadcast(repeated.select("mask", "value")), ["mask", "value"]) \
        .groupBy("mask", *[F.when(used(i), F.col(f"row.c{i}")).alias(f"k{i}") for i in range(len(columns))]) \
        .agg(F.min("row").alias("a"), F.max("row").alias("b")).filter("a != b")
    same = [F.when(F.col(f"a.c{i}").eqNullSafe(F.col(f"b.c{i}")), F.lit(1 << i)).otherwise(0).cast("long") for i in range(len(columns))]
    shared = groups.select(reduce(lambda x, y: x.bitwiseOR(y), same).alias("shared")).distinct()
    return {frozenset(c for i, c in enumerate(columns) if r.shared >> i & 1) for r in shared.collect()}
