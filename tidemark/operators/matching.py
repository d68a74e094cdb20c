"""Find rows that name the same thing with small differences, and the groups they form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.context import new_work_dir

#: Names are matched if at most this many characters must be inserted, deleted or replaced.
MOST_EDITS = 2
#: The first characters of a name that candidates are sought by: at most 301 rows for any name.
HEAD = 24


def _shortened(name: Column) -> Column:
    """The head of a name without up to two of its characters, in every way.

    Two names within two edits have such a text in common: leave out what was inserted or
    replaced, and as much at the end of the head as moved in or out there.
    """
    head, n = F.substring(name, 1, HEAD), F.least(F.length(name), F.lit(HEAD))
    without = lambda text, i: F.overlay(text, F.lit(""), i, F.lit(1))
    one = F.transform(F.sequence(F.lit(1), n), lambda i: without(head, i))
    two = F.flatten(F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.transform(
        F.sequence(i, n - 1), lambda j: without(without(head, i), j))))
    return F.array_distinct(F.concat(F.array(head), F.when(n > 0, one).otherwise(F.array()), F.when(n > 1, two).otherwise(F.array())))


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id that links lead to, for every id in ``links`` (two columns), as ``id`` and ``group``.

    Each pass takes the smallest group among an id's neighbours, and then that group's own
    group, so long chains shorten by half or more.  Passes are stored: a lost executor repeats one at most.
    """
    spark, (a, b) = links.sparkSession, links.columns
    folder = new_work_dir(spark, "linked-groups")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    both = stored(links.select(F.col(a).alias("id"), F.col(b).alias("other")).union(links.select(b, a)).distinct(), "links")
    groups, changed, step = both.groupBy("id").agg(F.least("id", F.min("other")).alias("group")), 1, 0
    groups = stored(groups, "pass-0")
    while changed:
        step += 1
        near = both.join(groups.select(F.col("id").alias("other"), F.col("group").alias("near")), "other").groupBy("id").agg(F.min("near").alias("near"))
        far = groups.select(F.col("id").alias("group"), F.col("group").alias("far"))
        following = stored(groups.join(far, "group").join(near, "id")
                           .select("id", F.least("far", "near").alias("group"), (F.least("far", "near") < F.col("group")).alias("moved")), f"pass-{step}")
        changed = following.filter("moved").count()
        groups = following.drop("moved")
    return groups


def similar_names(rows: DataFrame, ref: str, name: str, block: str) -> DataFrame:
    """Groups of rows with equal ``block`` whose names differ by at most ``MOST_EDITS`` edits, also through others.

    Rows with equal names are first represented by one of them.  Names that could match meet on a
    text that both become without a few characters, so a common first or last name
    brings no rows together.  Every candidate pair is then measured.  Returns ``ref``, ``group_ref``
    (the smallest in the group) and ``group_size`` for rows in groups of two or more.  ``ref`` must be
    unique; rows without name or block match nothing.
    """
    known = rows.select(F.col(ref).alias("ref"), F.col(name).alias("name"), F.col(block).alias("block")).filter("name IS NOT NULL AND block IS NOT NULL")
    names = known.groupBy("block", "name").agg(F.min("ref").alias("id"))
    keys = names.select("id", "block", F.explode(_shortened(F.col("name"))).alias("key")) \
        .select("id", F.xxhash64("block", "key").alias("key"))
    pairs = keys.join(keys.select(F.col("id").alias("other"), "key"), "key").filter("id < other").select("id", "other").distinct()
    spelled = pairs.join(names.select("id", "name", "block"), "id") \
        .join(names.select(F.col("id").alias("other"), F.col("name").alias("other_name"), F.col("block").alias("other_block")), "other")
    links = spelled.filter((F.col("block") == F.col("other_block")) & (F.levenshtein("name", "other_name", MOST_EDITS) >= 0)).select("id", "other")
    groups = names.join(linked_groups(links), "id", "left").select("block", "name", F.coalesce("group", "id").alias("group_ref"))
    found = known.join(groups, ["block", "name"]).select(F.col("ref").alias(ref), "group_ref")
    sizes = found.groupBy("group_ref").agg(F.count("*").alias("group_size")).filter("group_size > 1")
    return found.join(sizes, "group_ref").select(ref, "group_ref", "group_size")
