"""Round trips through archives, also of pages that quote whole records."""

import base64
import hashlib

from pyspark.sql import functions as F

from tidemark.llm import warc

# made up for the test: a page that quotes an archive record, with a believable length
QUOTED = "<pre>WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n</pre>"
# made up for the test: two whole records back to back, and a page that ends with a record's body
RECORD = QUOTED[len("<pre>"):-len("</pre>")]
TWICE, LAST = f"<pre>{RECORD}{RECORD}</pre>", f"<pre>{RECORD}"[:-len("\r\n\r\n")]
PAGES = [
    (1, "http://a", "<p>one</p>"), (2, "http://b", "<p>one</p>"), (3, None, None), (4, "http://d", ""),
    (5, "http://e", QUOTED), (6, "http://f", "WARC/1.1\r\n" * 3), (7, "http://g", QUOTED), (8, "http://h\r\nX: y", "ü" * 70_000),
    (9, "http://i", "\r\n\r\nWARC/1.1\r\nContent-Length: 99999\r\n\r\n"), (10, "http://j", "WARC/1.1"),
    (14, "http://n\u2028Content-Length: 5", "<p>three</p>"), (15, "http://o\x85Payload-Length: 5", "<p>four</p>"), (11, "http://k", TWICE), (12, "http://l", LAST), (13, "http://m", "<p>two</p>"),
]


def round_trip(spark, rows, folder, min_revisit_bytes=0):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    warc.write_archives(pages.coalesce(2), folder, min_revisit_bytes=min_revisit_bytes)
    records = warc.read_archives(warc.archive_pieces(spark, folder))
    return sorted((r.page, r.payload_bytes, r.payload_digest, r.record_type, r.refers) for r in records.select(
        "*", warc.page_id(F.col("record_id")).alias("page"), warc.page_id(F.col("refers_to")).alias("refers")).collect())


def expected(rows, min_revisit_bytes=0):
    first, out = {}, []
    for page, _, html in sorted(rows, key=lambda r: r[0]):
        data = (html or "").encode()
        source = first.setdefault(data, page) if len(data) >= min_revisit_bytes else page
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((page, len(data), digest, *(("response", None) if source == page else ("revisit", source))))
    return out


def test_pages_come_back_from_archives_cut_into_small_blocks(spark, tmp_path):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        assert round_trip(spark, PAGES, str(tmp_path / "warc")) == expected(PAGES)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_small_payloads_are_all_responses(spark, tmp_path):
    assert round_trip(spark, PAGES, str(tmp_path / "warc"), min_revisit_bytes=11) == expected(PAGES, 11)


def test_no_pages_give_no_records(spark, tmp_path):
    assert round_trip(spark, [], str(tmp_path / "warc")) == []
