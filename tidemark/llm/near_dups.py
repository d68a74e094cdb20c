"""Find near-duplicate documents: those whose word shingles overlap by a given share.

Each document gets a signature of b-bit minwise hashes; similar documents differ in few
places of it.  Signatures are cut into chunks.  By the pigeonhole principle, two of them
that differ in at most ``MAX_DISTANCE`` places have a chunk that differs in at most one,
so with every place of every chunk left out in turn they share at least one key.
What shares a key is compared by its full set of shingles.

Documents with equal sets are one class and compared once.  Within a key, everyone is
first compared with the smallest id only.  Of those that these links left in different
components, documents with the same shared shingles are represented by the one with the
fewest shingles of its own: whoever is similar to one of them is similar to that one too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected
from tidemark.llm.stored import stored

#: Places of a signature, 16 bits each.
PLACES = 96
#: At a similarity of 0.8 a signature differs in 19 places on average, and in over 34 about once in 10,000 pairs.
MAX_DISTANCE = 34
CHUNKS = MAX_DISTANCE // 2 + 1
#: Most document ids that are broadcast (about 100 MB) to pick texts, instead of shuffling all texts.
BROADCAST_IDS = 1_000_000
STORED_WORDS = 200_000
#: Words of 64 bits that tell whether a set has an odd number of shingles in each of as many buckets.
PARITIES = 8

_RANDOM = np.random.default_rng(20240101)
_FACTORS = _RANDOM.integers(1, 2 ** 63, PLACES, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class Shingles:
    """The set of a text's word shingles, as sorted 64-bit hashes."""

    def __init__(self, size: int):
        self.size, self.words = size, {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").lower().split()  # of bytes: A-Z and ASCII white space only
        if not words:
            return np.zeros(0, np.uint64)
        if len(self.words) > STORED_WORDS:
            self.words = {}
        for word in set(words).difference(self.words):
            self.words[word] = xxhash.xxh64_intdigest(word)
        h = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        size = min(self.size, len(h))
        out = np.full(len(h) - size + 1, size, np.uint64)
        for at in range(size):
            out = (out ^ h[at:at + len(out)]) * _MIX
            out ^= out >> np.uint64(29)
        return np.unique(out)


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each place, 16 bits of the smallest of the shingles' hashes there."""
    least = np.full(PLACES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 2048):
        part = shingles[at:at + 2048]
        for place, factor in enumerate(_FACTORS):
            least[place] = min(least[place], (part * factor).min())
    return ((least * _MIX) >> np.uint64(48)).astype("<u2")


def _profiles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: the size of its shingle set, two hashes of the set and its signature."""
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(shingle_words)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text)
                places = signature(found)
                data = found.tobytes()
                rows.append((len(found), xxhash.xxh64_intdigest(data) - 2 ** 63, xxhash.xxh64_intdigest(data, 1) - 2 ** 63,
                             places.tobytes()))
            out = pd.DataFrame(rows, columns=["n", "h", "h2", "places"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out
    return docs.select("doc_id", "text").mapInPandas(work, "doc_id long, n long, h long, h2 long, places binary")


def _keys(classes: DataFrame) -> DataFrame:
    """A row per class and key: each chunk of the signature with one place left out."""
    chunks = np.array_split(np.arange(PLACES), CHUNKS)
    kept = [(c, np.setdiff1d(chunk, [out]), out) for c, chunk in enumerate(chunks) for out in chunk]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                places = np.frombuffer(b"".join(batch["places"].to_pylist()), "<u2").reshape(-1, PLACES).astype(np.uint64)
                keys = np.empty((len(places), len(kept)), np.uint64)
                for k, (_, others, out) in enumerate(kept):
                    key = np.full(len(places), out + 1, np.uint64)
                    for place in others:
                        key = (key ^ places[:, place]) * _MIX
                        key ^= key >> np.uint64(31)
                    keys[:, k] = key
                again = pa.array(np.repeat(np.arange(len(places)), len(kept)))
                yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), *(batch[c].take(again) for c in ("id", "n"))], names=["key", "id", "n"])
    return classes.select("id", "n", "places").mapInArrow(work, "key long, id long, n long")


def _shingle_sets(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """The full shingle sets of the documents in ``ids``: ``id``, ``found`` (sorted 64-bit hashes)."""
    ids = stored(ids.distinct(), "candidate-ids")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(shingle_words)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                yield pd.DataFrame({"id": part["id"], "found": [shingles(text).view(np.int64) for text in part["text"]]})

    texts = docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text")
    return stored(texts.join(ids, "id", "left_semi").mapInPandas(sets, "id long, found array<long>"), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``: ids of classes) whose full shingle sets overlap enough."""
    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        def judge(x: np.ndarray, y: np.ndarray) -> bool:
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= percent * (len(x) + len(y) - both)
        return pd.Series(map(judge, a, b), dtype=bool)

    return pairs.join(sets.select(F.col("id").alias("a"), F.col("found").alias("of_a")), "a") \
        .join(sets.select(F.col("id").alias("b"), F.col("found").alias("of_b")), "b") \
        .where(similar("of_a", "of_b")).select("a", "b").distinct()


def _sharing_rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``nodes`` (``id``, ``n``, ``label``) that, if those that overlap enough are linked, connect all that should be.

    With everyone's shingles ordered from the rarest to the most common one, two sets that
    overlap by ``percent`` share one of the first ones, as many as either may lack and one
    more.  Documents that have just a common passage in common don't meet this way.

    A shingle that one document has alone is in no overlap.  So of documents whose other shingles are the
    same, the one with the fewest of its own overlaps most with any document, and only it is
    compared with everyone.

    Sets that are similar differ in few shingles.  Each shingle that only one of two sets has
    turns the parity of its bucket, so parities that differ count some of them, and never too many.
    """
    shingles = sets.select("id", F.explode("found").alias("shingle"))
    common = stored(shingles.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1"), "common-shingles")
    rarest = F.row_number().over(Window.partitionBy("id").orderBy("documents", "shingle"))
    # shingles that one document has alone are its rarest: they are counted, not listed
    listed = shingles.join(common, "shingle").withColumn("nth", rarest)
    same = ["listed", "part", "part2"]
    bucket = F.pmod(F.xxhash64(F.lit(2), "shingle"), F.lit(64 * PARITIES))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (bucket % 64).cast("int"))
    parities = [F.bit_xor(F.when(F.floor(bucket / 64) == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"odd{i}") for i in range(PARITIES)]
    parts = listed.groupBy("id").agg(F.count("*").alias("listed"), F.bit_xor(F.xxhash64("shingle")).alias("part"),
                                     F.bit_xor(F.xxhash64(F.lit(1), "shingle")).alias("part2"), *parities).join(nodes, "id") \
        .withColumn("own", F.col("n") - F.col("listed"))
    parts = stored(parts.where(F.col("listed") * (100 - percent) >= F.col("own") * percent), "shared-parts")
    chosen = parts.groupBy(*same).agg(F.min(F.struct("own", "id")).alias("least")).select(F.col("least.id").alias("id"), F.lit(True).alias("stands"))
    needed = F.floor(F.col("n") * (100 - percent) / 100) + 1
    first = stored(listed.join(parts.join(chosen, "id", "left"), "id").where(F.col("nth") + F.col("own") <= needed)
                   .select("shingle", "id", "n", "own", "label", "stands", *[f"odd{i}" for i in range(PARITIES)]), "rare-shingles")
    x, y = first.alias("x"), first.where("stands").alias("y")
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") != F.col("y.label")) & _may_overlap("x", "y", percent)) \
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _may_overlap(a: str, b: str, percent: int) -> Column:
    """What similar sets must meet: sizes within the threshold, and few shingles that only one of them has."""
    n_a, n_b, differing = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.own") + F.col(f"{b}.own")
    for i in range(PARITIES):
        differing = differing + F.bit_count(F.col(f"{a}.odd{i}").bitwiseXOR(F.col(f"{b}.odd{i}")))
    return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & (differing * (100 + percent) <= (n_a + n_b) * (100 - percent))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each row of ``docs`` (``doc_id``, ``text``; others are ignored) belongs to.

    Two documents are linked if the sets of their shingles of ``shingle_words`` words overlap
    by at least ``percent`` of their union.  Words are what ASCII white space separates, A-Z
    lower-cased; a text of fewer words is one shingle.  ``doc_id`` is a long.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead to)
    and ``kept`` (whether that is its own).  Null, empty and blank texts have no shingles and
    stay alone.  Rows with a null id are compared with nothing; their component is null.
    Rows that repeat an id are one document that may have several texts.
    """
    profiles = stored(_profiles(docs, shingle_words), "signatures")
    classes = stored(profiles.where("n > 0 and doc_id is not null").groupBy("h", "h2", "n", "places")
                     .agg(F.min("doc_id").alias("id")), "classes")
    keys = _keys(classes)
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("members")).where("members > 1")
    members = stored(keys.join(shared.drop("members"), "key"), "shared-keys")

    stars = stored(members.where("id != first").groupBy("id").agg(F.min("first").alias("a")).select("a", F.col("id").alias("b")), "stars")
    sets = _shingle_sets(docs, stars.select(F.col("a").alias("id")).union(stars.select("b")), shingle_words)
    links = stored(_confirmed(stars, sets, percent), "links")
    labels = connected(links)

    labelled = members.join(labels, "id", "left").select("key", "id", "n", F.coalesce("component", "id").alias("label"))
    apart = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("key")
    rest = stored(labelled.join(apart, "key", "left_semi").select("id", "n", "label").distinct(), "apart")
    sets = _shingle_sets(docs, rest.select("id"), shingle_words)
    across = _confirmed(_sharing_rare_shingles(rest, sets, percent), sets, percent)
    equal = profiles.where("n > 0 and doc_id is not null").join(classes.select("h", "h2", "n", "id"), ["h", "h2", "n"]) \
        .where("doc_id != id").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))
    found = connected(links.union(across).union(equal))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return profiles.select("doc_id", F.col("n").alias("n_shingles")) \
        .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` but for near-duplicates of a smaller ``doc_id``, with all their columns."""
    found = near_duplicates(docs, shingle_words, percent).where(~F.col("kept")).select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(found, found["copy"] == docs["doc_id"], "left_anti")
