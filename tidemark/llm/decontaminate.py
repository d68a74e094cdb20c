"""Find and remove benchmark passages in training documents.

Windows of consecutive words of the benchmark's items form a hash set, which every task
gets.  The windows of each document are looked up in it while the text is read; a second
hash verifies each hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import words_of

WINDOW = 10
#: Most benchmark windows that are broadcast (about 100 MB); a larger set is joined by shuffle.
BROADCAST_WINDOWS = 1_000_000


def _windows(length: int) -> Column:
    """Two hashes of each run of ``length`` words, from the column ``hashes`` of word hashes."""
    def run(i: Column) -> Column:
        words = [F.get("hashes", i + j) for j in range(length)]
        return F.struct(F.lit(length).alias("length"), i.alias("at"), F.xxhash64(*words).alias("h"),
                        F.xxhash64(F.lit(length), *reversed(words)).alias("check"))
    return F.when(F.size("hashes") >= length, F.transform(F.sequence(F.lit(0), F.size("hashes") - length), run))


def _hashed(table: DataFrame, *columns: Column | str) -> DataFrame:
    return table.select(*columns, words_of(F.col("text")).alias("words")) \
        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word))).drop("words")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each distinct window of the items (``item_id``, ``text``) with the sorted ids that hold it.

    An item of fewer than ``window`` words is one window; an item without words has none.
    Null ids hold windows too, but are not listed.
    """
    items = _hashed(benchmark, "item_id").where(F.size("hashes") > 0)
    lengths = F.least(F.size("hashes"), F.lit(window))
    cases = F.coalesce(*[F.when(lengths == n, _windows(n)) for n in range(1, window + 1)])
    return items.select("item_id", F.explode(cases).alias("w")) \
        .groupBy("w.length", "w.h", "w.check").agg(F.collect_set("item_id").alias("items"))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """What every row of ``docs`` (``doc_id``, ``text``; others are ignored) shares with the benchmark.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``runs`` (array of start and end word of
    each hit, the end exclusive, in order) and ``items`` (distinct ids of the items that have
    windows in the text).  Rows are judged one by one, also those with a repeated or null
    id.  A null or empty text has no words and no hits.  With an empty benchmark nothing is
    hit.
    """
    known = benchmark_windows(benchmark, window)
    sizes = known.groupBy("length").count().collect()  # a row per window length: ten at most by default
    if sum(row["count"] for row in sizes) <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    marker = F.array(F.struct(F.lit(0).alias("length"), F.lit(0).alias("at"), F.lit(0).cast("long").alias("h"),
                              F.lit(0).cast("long").alias("check")))
    found = [F.coalesce(_windows(row["length"]), F.array()) for row in sizes]
    hashed = _hashed(docs, F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    windows = hashed.select("row", "doc_id", "text_hash", F.size("hashes").cast("long").alias("n_words"),
                            F.explode(F.concat(marker, *found)).alias("w")) \
        .select("row", "doc_id", "text_hash", "n_words", "w.*")
    return windows.join(known, ["length", "h", "check"], "left").where("length = 0 or items is not null") \
        .groupBy("row", "doc_id", "text_hash", "n_words") \
        .agg(F.array_sort(F.collect_set(F.when(F.col("length") > 0, F.struct(
                F.col("at").alias("start"), (F.col("at") + F.col("length")).alias("end"))))).alias("runs"),
             F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")) \
        .drop("row")


def covered_words(runs: Column) -> Column:
    """How many words lie inside at least one run; ``runs`` is ordered by start."""
    state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("to"))
    return F.aggregate(runs, state, lambda s, r: F.struct(
        (s["n"] + F.greatest(r["end"] - F.greatest(r["start"], s["to"]), F.lit(0))).cast("long").alias("n"),
        F.greatest(s["to"], r["end"]).alias("to")), lambda s: s["n"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of the benchmark, with all their columns."""
    hit = find_overlaps(docs.select("doc_id", "text"), benchmark, window).where(F.size("runs") > 0) \
        .select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_text"))
    return docs.join(hit, hit["hit_id"].eqNullSafe(docs["doc_id"]) & (hit["hit_text"] == F.xxhash64(docs["text"])), "left_anti")
