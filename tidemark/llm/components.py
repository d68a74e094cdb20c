"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stored import stored


def _starred(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else its smaller) neighbours to the smallest node around it.

    ``links`` has the greater node in ``u``.  The smallest neighbours are aggregated before
    they meet the links again, so a node with very many links is no single task's work.
    """
    if larger:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        out = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        out = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .union(least.select("u", F.col("m").alias("v")))
    return out.where("u != v").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that links lead to, for every node of ``links`` (two columns of long ids).

    Returns ``id`` and ``component``; nodes without links are left out.  Alternates between
    linking larger and smaller neighbours to the smallest one until only stars are left,
    which takes few passes whatever the shape of the graph.
    """
    a, b = links.columns
    edges = stored(links.where(f"{a} != {b}").select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component"))).distinct()
        before = state
        edges = stored(_starred(_starred(edges, True), False), "stars")
