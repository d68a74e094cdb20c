"""Find and drop lines that many documents share, such as menus, notices and signatures.

Only hashes of the lines are shuffled.  They are partitioned by range and sorted by document,
so that one pass over a partition meets the document that keeps a line first, then those that
lose it.  What comes back for each document are the runs of lines that it keeps, and only
documents that lose a line get any.

Lines that very many documents hold would fill one partition.  Those are counted before the
shuffle instead and looked up where they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored
from tidemark.llm.text import lower_latin

MIN_CHARS = 40
MIN_DOCS = 5
#: Lines held by more than one in this many of all holdings are looked up.  There are fewer than this many of
#: them (about 5 MB), and no other line has more holdings in one partition than this share.
MOST_COMMON = 100_000

BLANKS = " \t\n\x0b\x0c\r"
KEY = ["h", "check"]


def lines_of(text: Column) -> Column:
    """A text cut at line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _holdings(docs: DataFrame, min_chars: int) -> DataFrame:
    """Which document holds which long line where: a row per document and distinct line."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
    key = lower_latin(F.col("bare"))
    return lines.select("doc_id", "text_hash", "at", F.btrim("line", F.lit(BLANKS)).alias("bare")) \
        .where(F.length("bare") >= min_chars) \
        .select(F.xxhash64(key).alias("h"), F.xxhash64(F.lit(1), key).alias("check"), "doc_id", "text_hash", "at") \
        .groupBy(*KEY, "doc_id", "text_hash").agg(F.collect_set("at").alias("places"))


def find_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """The documents (``doc_id``, ``text``; others are ignored) that lose lines, and the runs of lines they keep.

    Lines are compared without blanks at both ends and with A-Z lower-cased.  Those of at least
    ``min_chars`` characters that ``min_docs`` documents hold stay only in the document with the
    largest id.  Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text), ``n_dropped`` and
    ``keep``, an array of ``start`` and ``end`` (exclusive, null for the last line) in order.
    Rows with equal id and text are one document; a null id is smaller than any other.
    """
    held = stored(_holdings(docs, min_chars), "held-lines")
    often = held.count() // MOST_COMMON + 1
    common = held.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")).where(F.col("n_docs") > often)
    marked = held.join(F.broadcast(common), KEY, "left")
    known = marked.where("n_docs IS NOT NULL")
    sorted_rows = marked.where("n_docs IS NULL").drop("n_docs", "keeper") \
        .repartitionByRange(*KEY).sortWithinPartitions(*KEY, F.desc("doc_id"))
    line = Window.partitionBy(*KEY)
    streamed = sorted_rows.withColumns({"keeper": F.first("doc_id").over(line.orderBy(F.desc("doc_id"))),
                                        "n_docs": F.count("*").over(line)})
    lost = known.unionByName(streamed).where((F.col("n_docs") >= min_docs) & ~F.col("doc_id").eqNullSafe(F.col("keeper")))
    dropped = lost.groupBy("doc_id", "text_hash").agg(F.array_sort(F.flatten(F.collect_list("places"))).alias("dropped"))
    ends = F.concat("dropped", F.array(F.lit(None).cast("int")))
    runs = F.transform(ends, lambda end, i: F.struct(
        F.when(i == 0, F.lit(0)).otherwise(F.get("dropped", i - 1) + 1).alias("start"), end.alias("end")))
    return dropped.select("doc_id", "text_hash", F.size("dropped").cast("long").alias("n_dropped"),
                          F.filter(runs, lambda r: r["end"].isNull() | (r["start"] < r["end"])).alias("keep"))


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` in the runs of ``keep``, or the whole text (null: empty) if that is null."""
    lines = lines_of(text)
    runs = F.transform(keep, lambda r: F.slice(lines, r["start"] + 1, F.coalesce(r["end"], F.size(lines)) - r["start"]))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.flatten(runs), "\n"))


def judged_documents(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Every row of ``docs`` as the struct ``doc``, with ``n_dropped`` and ``keep`` (null if it loses nothing)."""
    found = find_repeated_lines(docs.select("doc_id", "text"), min_chars, min_docs)
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_hash"))
    return rows.join(found, same, "left").select("doc", F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), "keep")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with all its columns and rows, its texts without the lines that ``find_repeated_lines`` takes from them."""
    judged = judged_documents(docs, min_chars, min_docs)
    text = F.when(F.col("keep").isNull(), F.col("doc.text")).otherwise(kept_text(F.col("doc.text"), F.col("keep")))
    return judged.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
