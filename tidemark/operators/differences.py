"""Compare two versions of a table row by row, reading in full only where they differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys are dealt into so many buckets.  A table's checksums have at most one row for each, so they can be broadcast.
BUCKETS = 1 << 16


def _bucket(key: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets))


def bucket_checksums(table: DataFrame, key: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """``bucket``, ``n_rows`` and ``checksum`` of each bucket of keys, whatever the order of rows.

    A checksum holds two sums of independent 64-bit hashes of whole rows; NULL differs from every value and column.
    """
    nulls = [F.col(c).isNull() for c in table.columns]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *table.columns, *nulls).cast("decimal(20,0)"))
    return table.groupBy(_bucket(key, buckets).alias("bucket")) \
        .agg(F.count("*").alias("n_rows"), F.struct(total(1).alias("first"), total(2).alias("second")).alias("checksum"))


def differing_buckets(old: DataFrame, new: DataFrame, key: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """The ``bucket`` numbers in which the tables hold different rows."""
    sums = bucket_checksums(old, key, buckets).unionByName(bucket_checksums(new, key, buckets))
    return sums.groupBy("bucket").agg(F.count("*").alias("n_tables"), F.count_distinct("n_rows", "checksum").alias("n_states")) \
        .filter("n_tables = 1 OR n_states = 2").select("bucket")


def row_differences(old: DataFrame, new: DataFrame, key: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """Every row that ``old`` and ``new`` hold a different number of times.

    Both have the same columns, of types that can be grouped.  Returns ``difference``, ``n_old`` and ``n_new`` (how
    often each table holds the row) and all columns.  ``difference`` is 'added' if only ``new`` knows the row's key,
    'removed' if only ``old`` does, else 'changed': such a key has its old rows and its new ones.  Keys
    may repeat, and NULL equals NULL.

    Both tables are read twice, but only rows of buckets with different checksums are shuffled.
    """
    columns = old.columns
    differing = F.broadcast(differing_buckets(old, new, key, buckets).select(F.col("bucket").alias("_differing")))

    def doubtful(table: DataFrame, n_old: int, n_new: int) -> DataFrame:
        row = F.struct(*columns).alias("row")
        return table.select(row, F.struct(*key).alias("key"), _bucket(key, buckets).alias("bucket")) \
            .join(differing, F.col("bucket") == F.col("_differing"), "left_semi") \
            .select("key", "row", F.lit(n_old).alias("in_old"), F.lit(n_new).alias("in_new"))

    rows = doubtful(old, 1, 0).unionByName(doubtful(new, 0, 1)) \
        .groupBy("key", "row").agg(F.sum("in_old").alias("n_old"), F.sum("in_new").alias("n_new"))
    # Aggregates, not windows: a key with very many rows is reduced before the shuffle.
    keys = rows.groupBy(F.col("key").alias("of_key")).agg(F.max("n_old").alias("most_old"), F.max("n_new").alias("most_new"))
    difference = F.when(F.col("most_old") == 0, "added").when(F.col("most_new") == 0, "removed").otherwise("changed")
    return rows.filter("n_old != n_new").join(keys, F.col("key").eqNullSafe(F.col("of_key"))) \
        .select(difference.alias("difference"), "n_old", "n_new", "row.*")
