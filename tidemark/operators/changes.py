"""Turn full extracts, one a day, into a feed of changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def change_feed(extracts: DataFrame, day: str, key: str, columns: Sequence[str]) -> DataFrame:
    """What each day's full extract inserts, updates and deletes against that of the day before.

    ``extracts`` has one row per ``day`` and ``key``, neither of them NULL.  "The day before" is the nearest earlier one with any
    rows.  Returns ``day``, ``key``, ``operation`` ('insert', 'update' or 'delete'), ``changed_columns``
    (comma-joined, for updates only) and ``columns``, which are NULL for deletions.  NULL equals NULL.

    Rows meet only within their key, over its days, so the cost doesn't depend on how many days lie between.
    """
    names = [day, key, *columns]
    # One array of days, bounded by the calendar, gives each day its neighbours.
    days = extracts.agg(F.array_sort(F.collect_set(day)).alias("days"))
    neighbours = days.select("days", F.posexplode("days").alias("at", day)) \
        .select(day, F.get("days", F.col("at") - 1).alias("previous"), F.get("days", F.col("at") + 1).alias("next"))
    of_key = Window.partitionBy(key).orderBy(day)
    rows = extracts.select(*names).join(F.broadcast(neighbours), day).withColumns({
        "seen": F.lag(day).over(of_key), "seen_again": F.lead(day).over(of_key),
        "old": F.lag(F.struct(*columns)).over(of_key)})

    stayed = F.col("seen").eqNullSafe(F.col("previous")) & F.col("seen").isNotNull()
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in columns])
    values = [F.col(c) for c in columns]
    blanks = [F.lit(None).cast(extracts.schema[c].dataType).alias(c) for c in columns]
    no_columns = F.lit(None).cast("string")
    arrived = F.when(~stayed, F.struct(F.col(day), F.lit("insert").alias("operation"), no_columns.alias("changed_columns"), *values)) \
        .when(changed != "", F.struct(F.col(day), F.lit("update").alias("operation"), changed.alias("changed_columns"), *values))
    gone = F.when(F.col("next").isNotNull() & ~F.col("next").eqNullSafe(F.col("seen_again")),
                  F.struct(F.col("next").alias(day), F.lit("delete").alias("operation"), no_columns.alias("changed_columns"), *blanks))
    return rows.select(key, F.inline(F.array_compact(F.array(arrived, gone)))) \
        .select(day, key, "operation", "changed_columns", *columns)
