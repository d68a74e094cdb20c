"""A manifest of digests that proves which rows a dataset holds, without handing the dataset out.

Every row is a leaf, named by its digest.  Leaves of one group (such as a source) form a tree:
runs of neighbours are hashed together, level by level, to the group's root.  The groups'
roots form a tree in the same way.  The digests beside a leaf's way up are its proof: whoever
has the row and the proof can compute the root, and any change to the row gives another root.

Every node carries the interval of leaf ranks that it covers.  A node's parent is the one of
the next level whose interval contains its own; what the parent covers beside it are its
siblings.  Paths are handed down from the roots, so leaves are joined only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored

FANOUT = 16
#: Most pieces of groups whose places are broadcast (about 100 MB); more are joined by shuffle.
BROADCAST_PIECES = 1_000_000

PATH = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of the values, each written as its length in bytes, a colon and its text; null as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(F.transform(digests, lambda node: node["digest"]), "")


def _ranked(leaves: DataFrame) -> DataFrame:
    """Leaves (``tree``, ``key``, ``digest`` and others) with their rank in their tree (``lo``, ``hi`` = ``lo`` + 1) and its ``size``.

    Rows are sorted over all partitions, also those of one large tree, and numbered in each.
    The pieces of a tree that lie in different partitions then get their places from their sizes.
    """
    order = ["tree", "key", "digest"]
    rows = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("seq", F.monotonically_increasing_id()), "leaves") \
        .withColumn("part", F.shiftright("seq", 33))
    pieces = stored(rows.groupBy("tree", "part").agg(F.min("seq").alias("first"), F.count("*").alias("n")), "tree-pieces")
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    places = pieces.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    if pieces.count() <= BROADCAST_PIECES:
        places = F.broadcast(places)
    return rows.join(places, ["tree", "part"]).withColumn("lo", F.col("seq") + F.col("shift")) \
        .withColumn("hi", F.col("lo") + 1).drop("seq", "part", "shift")


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes of every level, from the leaves up; a tree has none above its root.

    Nodes above the leaves also list their children as ``members``.
    """
    levels, width = [leaves], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        unfinished, width = levels[-1].where(F.col("size") > width), width * fanout
        runs = unfinished.groupBy("tree", "size", (F.col("lo") - F.col("lo") % width).alias("lo")) \
            .agg(F.array_sort(F.collect_list(F.struct(F.col("lo"), F.col("hi"), F.col("digest")))).alias("members"))
        levels.append(stored(runs.select("tree", "size", "lo", F.element_at("members", -1)["hi"].alias("hi"),
                                         F.sha2(_joined(F.col("members")), 256).alias("digest"), "members"), "tree-level"))
    return levels


def _below(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """``nodes`` with the path of the parent that contains them, extended by their own siblings."""
    above = parents.select(*[F.col(c).alias(f"parent_{c}") for c in ("tree", "lo", "hi", "members", "top", "path")])
    contained = ((F.col("tree") == F.col("parent_tree")) & (F.col("lo") - F.col("lo") % width == F.col("parent_lo"))
                 & (F.col("hi") <= F.col("parent_hi")))
    siblings = F.struct(
        _joined(F.filter("parent_members", lambda m: m["hi"] <= F.col("lo"))).alias("before"),
        _joined(F.filter("parent_members", lambda m: m["lo"] >= F.col("hi"))).alias("after"))
    return nodes.join(above, contained).select(*nodes.columns, F.col("parent_top").alias("top"),
                                               F.concat(F.array(siblings), "parent_path").alias("path"))


def _paths(levels: list[DataFrame], fanout: int) -> DataFrame:
    """The leaves with the root of their tree (``top``) and the siblings on the way to it (``path``)."""
    found = None
    for depth in reversed(range(len(levels))):
        width, nodes = fanout ** depth, levels[depth]
        reached = nodes.where(F.col("size") <= width).select("*", F.col("digest").alias("top"), F.array().cast(PATH).alias("path"))
        if found is not None:
            reached = reached.unionByName(_below(nodes.where(F.col("size") > width), found, width * fanout))
        found = reached
    return found


def prove(rows: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """All ``rows`` with ``subroot`` (the root of their group's tree), ``root`` and ``path``.

    ``leaf`` names the column with their digests.  In a group, leaves ascend by ``order``, nulls
    first and equal ones by digest; groups ascend by name, null first.  ``path`` lists the
    siblings of every level from the leaf up to ``root``, as the joined digests ``before`` and
    ``after`` the node.  An empty table has no root and gives no row.  Of given columns named
    ``subroot``, ``root`` or ``path``, the results take the place.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null comes first
    leaves = _ranked(rows.select(name.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"),
                                 F.struct(*rows.columns).alias("row")))
    levels = _levels(leaves, fanout)
    roots = [nodes.where((F.col("size") <= fanout ** depth)).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
             for depth, nodes in enumerate(levels)]
    subroots = roots[0]
    for more in roots[1:]:
        subroots = subroots.unionByName(more)
    groups = stored(_paths(_levels(_ranked(subroots), fanout), fanout)
                    .select(F.col("key").alias("tree"), F.col("top").alias("root"), F.col("path").alias("group_path")), "group-paths")
    made = ["subroot", "root", "path"]
    return _paths(levels, fanout).join(groups, "tree").select(
        *[F.col("row")[c].alias(c) for c in rows.columns if c not in made],
        F.col("top").alias("subroot"), "root", F.concat("path", "group_path").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its way up add up to."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))
