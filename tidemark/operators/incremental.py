"""Incremental loads: merge, delete+insert, append, schema evolution,
backfill and retention.

Each takes the target's current state (``None`` on a first run) and a
batch, and returns the next state as a lazy DataFrame; callers write it to
a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.context import RunContext, date_lit


def _key_match_anti(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key matches no batch key; NULL keys never match."""
    batch_keys = batch.select(*[F.col(k).alias(f"_bk_{k}") for k in keys])
    for k in keys:
        batch_keys = batch_keys.filter(F.col(f"_bk_{k}").isNotNull())
    cond = None
    for k in keys:
        c = target[k] == batch_keys[f"_bk_{k}"]
        cond = c if cond is None else cond & c
    return target.join(batch_keys, cond, "left_anti")


class DuplicateKeyError(ValueError):
    """Raised when a merge batch repeats a non-NULL key."""


def merge_upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                 require_unique: bool = False) -> DataFrame:
    """Batch rows replace target rows with the same key; new keys are inserted.

    Target rows whose key is not in the batch are kept; a NULL key never
    matches, so a NULL-key batch row is always inserted.  The batch should
    hold one row per key (see ``latest_per_key``); ``require_unique`` checks
    that with one aggregation and raises ``DuplicateKeyError`` otherwise.
    """
    if require_unique:
        keyed = batch
        for k in keys:
            keyed = keyed.filter(F.col(k).isNotNull())
        repeated = keyed.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
        if repeated:
            raise DuplicateKeyError(f"merge batch repeats key {tuple(repeated[0])[:-1]}")
    if target is None:
        return batch
    return _key_match_anti(target, batch, keys).unionByName(batch)


def delete_insert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete every target row whose key is in the batch, then insert the whole batch.

    Repeated keys are kept on both sides.
    """
    if target is None:
        return batch
    return _key_match_anti(target, batch.select(*keys).distinct(), keys).unionByName(batch)


def append_by_date(target_exists: bool, source: DataFrame, date_col: str, ctx: RunContext,
                   loaded_at: str = "loaded_at") -> DataFrame:
    """The rows one run appends: everything on the first run, else the execution date's rows.

    Stamps ``loaded_at`` with the run's clock.  Rows are never keyed, so a
    rerun for the same date appends that date again.
    """
    rows = source if not target_exists else source.filter(F.col(date_col) == ctx.execution_date_col())
    return rows.withColumn(loaded_at, ctx.now_col())


def write_appended(rows: DataFrame, location: str, partition_col: str, replace_partitions: bool = False) -> None:
    """Store the rows an append produced, partitioned by ``partition_col``.

    Plain append duplicates a rerun's rows.  With ``replace_partitions`` the
    partitions the rows fall into are replaced instead (dynamic partition
    overwrite), so a rerun of the same day leaves the table unchanged.
    """
    writer = rows.write.partitionBy(partition_col)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(location)


def append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target rows then batch rows, matched by name.

    Columns only the batch has are added after the target's, NULL in old
    rows; a column missing from the batch is kept and NULL in new rows.
    """
    return target.unionByName(batch, allowMissingColumns=True)


def backfill_rows(source: DataFrame, date_col: str, start: str, end: str, ctx: RunContext,
                  loaded_at: str = "loaded_at") -> DataFrame:
    """The rows a backfill writes for ``start`` to ``end`` (inclusive)."""
    return (source.filter(F.col(date_col).between(date_lit(start), date_lit(end)))
            .withColumn(loaded_at, ctx.now_col()))


def apply_retention(df: DataFrame, col: str, days: int, today: str) -> DataFrame:
    """Rows of ``df`` within the retention window on ``col``."""
    dtype = dict(df.dtypes)[col]
    cutoff = F.date_sub(date_lit(today), days)
    c = F.col(col)
    bound = cutoff if dtype == "date" else cutoff.cast(dtype)
    return df.filter(c.isNull() | (c >= bound))
