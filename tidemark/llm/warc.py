"""Write web pages to WARC archives and read archives back.

Archives are read in blocks by many tasks at once.  A task can't know whether the record
mark it sees starts a record or stands inside a page that quotes one.  So every mark is
a candidate that names the place where its record would end and the next one begin.
Only candidates that a chain of such steps reaches from the start of a file are records.
Stretches of candidates that follow each other directly are contracted first; the few
that remain are followed by pointer jumping, which doubles the steps in every pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored

MARK = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Most revisits whose page ids are broadcast (about 50 MB) instead of shuffling all pages.
BROADCAST_REVISITS = 1_000_000


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as archives state it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives in the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest
    ``page_id`` is written whole, as a response; the others are revisits that refer to it.
    A null html is an empty payload and a null url an empty one.  Rows that repeat the
    smallest id and its payload are responses too; a null id never is the smallest unless
    all are null.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", F.octet_length("html").cast("long").alias("size"),
                           payload_digest(F.col("html").cast("binary")).alias("digest"))
    firsts = digests.where(F.col("size") >= min_revisit_bytes).groupBy("digest", "size") \
        .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    revisits = stored(digests.join(firsts, ["digest", "size"]).where(~F.col("page_id").eqNullSafe(F.col("first")))
                      .select(F.col("page_id").alias("revisit"), "digest", "first").distinct(), "revisits")
    if revisits.count() <= BROADCAST_REVISITS:
        revisits = F.broadcast(revisits)
    rows = pages.withColumn("own", payload_digest(F.col("html").cast("binary")))
    rows = rows.join(revisits, (F.col("own") == F.col("digest")) & F.col("page_id").eqNullSafe(F.col("revisit")), "left")

    def uri(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    again = F.col("digest").isNotNull()
    body = F.concat(F.lit(HTTP), F.when(again, "").otherwise(F.col("html")))
    fields = [
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", uri("page_id")),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "own")),
        ("Payload-Length", F.octet_length("html").cast("string")),
        ("WARC-Profile", F.when(again, PROFILE)),
        ("WARC-Refers-To", F.when(again, uri("first"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(body).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    record = F.concat(F.lit(MARK), F.concat_ws("\r\n", *lines), F.lit(END), body)
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def _text_hash() -> Column:
    return F.sha2(F.col("value").cast("binary"), 256)


def _with_quoted_texts(pieces: DataFrame, folder: DataFrame) -> DataFrame:
    """``pieces`` with the texts of those that look like whole records, read again from ``folder``; most archives have none."""
    quoted = stored(pieces.where("whole").select("text_hash").distinct(), "quoted-records")
    if quoted.isEmpty():
        return pieces
    texts = folder.select(_text_hash().alias("text_hash"), F.col("value").alias("quoted")) \
        .join(quoted, "text_hash", "left_semi").dropDuplicates(["text_hash"])
    return pieces.join(texts, "text_hash", "left").withColumn("value", F.coalesce("value", "quoted"))


def _candidates(folder: DataFrame) -> DataFrame:
    """A row per record mark: where it stands, where its record would end, and its header's fields.

    The text reader cuts at every mark.  A piece keeps its text if the record it begins
    isn't whole in it, as then a mark inside the payload may have cut it.  A piece that looks
    like a whole record keeps a hash by which its text is found again, should it turn out to
    be quoted in a payload.
    """
    pieces = folder.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                           F.monotonically_increasing_id().alias("nth"), "value")
    header = F.substring_index("value", END, 1)

    def named(name: str) -> Column:
        return F.regexp_extract(header, rf"(?:^|\r\n){name}: ([^\r\n]*)", 1)

    pieces = pieces.select("*", F.octet_length("value").cast("long").alias("size"), named("Content-Length").try_cast("long").alias("body_size"),
                           *[named(name).alias(name) for name in ("WARC-Type", "WARC-Record-ID", "WARC-Target-URI",
                                                                  "WARC-Payload-Digest", "Payload-Length", "WARC-Refers-To")],
                           (F.octet_length(header) + len(END)).alias("body_at"),
                           (F.octet_length(F.substring_index("value", END, 2)) + len(END)).alias("payload_at")) \
        .withColumn("whole", F.coalesce(F.col("body_at") + F.col("body_size") + len(END) == F.col("size"), F.lit(False)))
    payload = F.expr("substring(cast(value as binary), payload_at + 1, body_at + body_size - payload_at)")
    in_file = Window.partitionBy("file").orderBy("block", "nth")
    return pieces.select(
        "file", "block", "nth", "size", "body_at", "body_size", "payload_at", "whole", "WARC-Type", "WARC-Record-ID",
        "WARC-Target-URI", "WARC-Payload-Digest", "Payload-Length", "WARC-Refers-To",
        F.when(F.col("whole") & (F.col("WARC-Type") == "response"), payload_digest(payload)).alias("digest"),
        F.when(F.col("whole"), _text_hash()).alias("text_hash"), F.when(~F.col("whole"), F.col("value")).alias("value")) \
        .withColumn("at", F.sum(F.col("size") + len(MARK)).over(in_file) - F.col("size") - 2 * len(MARK)) \
        .where("at >= 0") \
        .withColumn("next", F.col("at") + len(MARK) + F.col("body_at") + F.col("body_size") + len(END))


def _reached(runs: DataFrame) -> DataFrame:
    """The runs (``file``, ``at``, ``next``) that can be reached from the start of their file, by pointer jumping."""
    reached = runs.where("at = 0").select("file", "at")
    if runs.where("at > 0").isEmpty():
        return reached
    jumps, count = runs.where("next is not null"), reached.count()
    while True:
        ahead = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = stored(reached.union(ahead).distinct(), "reached-records")
        now = reached.count()
        if now == count:
            return reached
        further = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("beyond"))
        jumps = stored(jumps.join(further, ["file", "next"]).select("file", "at", F.col("beyond").alias("next")), "record-jumps")
        count = now


def read_archives(folder: DataFrame) -> DataFrame:
    """One row per record of the archives in ``folder``, a table that :func:`archive_pieces` opened.

    Returns ``record_type``, ``record_id``, ``url``, ``payload_bytes``, ``payload_digest`` and
    ``refers_to``.  Digests of responses are computed from the payload; revisits, which carry
    none, state that of the page they refer to.
    """
    candidates = stored(_candidates(folder), "record-candidates")
    in_file = Window.partitionBy("file").orderBy("at")
    follows = F.coalesce(F.lag("next").over(in_file) == F.col("at"), F.lit(False))
    steps = candidates.select("file", "at", "next", follows.alias("follows"), F.lead("at").over(in_file).alias("after"))
    targets = steps.where("next != after").select("file", F.col("next").alias("at"), F.lit(True).alias("jumped_to")).distinct()
    starts = steps.join(targets, ["file", "at"], "left") \
        .withColumn("start", F.when(~F.col("follows") | F.coalesce("jumped_to", F.lit(False)), F.col("at"))) \
        .withColumn("run", F.last("start", ignorenulls=True).over(in_file)).select("file", "at", "next", "run")
    runs = stored(starts.groupBy("file", "run").agg(F.max_by("next", "at").alias("next"))
                  .select("file", F.col("run").alias("at"), "next"), "record-runs")
    real = starts.join(_reached(runs).select("file", F.col("at").alias("run")), ["file", "run"], "left_semi") \
        .select("file", "at", F.lit(True).alias("real"))
    # pieces between two records belong to the payload of the first
    owned = candidates.join(real, ["file", "at"], "left") \
        .withColumn("record", F.last(F.when(F.col("real"), F.col("at")), ignorenulls=True).over(in_file))
    whole = owned.where("real and whole")
    cut = _with_quoted_texts(owned.where("not coalesce(real and whole, false)"), folder)
    pieces = F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda p: p["value"])
    first = lambda name: F.min_by(name, "at").alias(name)
    columns = ["WARC-Type", "WARC-Record-ID", "WARC-Target-URI", "WARC-Payload-Digest", "Payload-Length", "WARC-Refers-To"]
    joined = cut.groupBy("file", "record").agg(F.array_join(pieces, MARK).alias("value"), *map(first, [*columns, "payload_at", "body_at", "body_size"]))
    payload = F.expr("substring(cast(value as binary), payload_at + 1, body_at + body_size - payload_at)")
    records = whole.select(*columns, "digest").unionByName(
        joined.select(*columns, F.when(F.col("WARC-Type") == "response", payload_digest(payload)).alias("digest")))
    return records.select(
        F.col("WARC-Type").alias("record_type"), F.col("WARC-Record-ID").alias("record_id"), F.col("WARC-Target-URI").alias("url"),
        F.col("Payload-Length").cast("long").alias("payload_bytes"),
        F.coalesce("digest", F.regexp_replace("WARC-Payload-Digest", "^sha1:", "")).alias("payload_digest"),
        F.when(F.col("WARC-Refers-To") != "", F.col("WARC-Refers-To")).alias("refers_to"))


def archive_pieces(spark, path: str) -> DataFrame:
    """The archives in a folder, cut at every record mark; large files are read by several tasks."""
    return spark.read.option("lineSep", MARK).text(path)


def page_id(record_id: Column) -> Column:
    """The page id in a record id that :func:`write_archives` gave; null if the page had none."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
