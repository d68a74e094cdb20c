"""The text jobs over whole tables, each with its production parameters and a digest per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import new_work_dir
from tidemark.llm import (decontaminate, fill_in_middle, fluency, language_id, license_scan, main_text, merkle, near_dups, packing,
                          repeated_lines, suffix_dedup, top_k, warc)
from tidemark.llm.text import lower_latin


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in the packed sequences, with a checksum of the ids of every piece."""
    pieces = packing.split_documents(_table(spark, tables_dir, "documents"),
                                     os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "bucket")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names or quotes, and where its plain license phrases stand."""
    found = license_scan.scan_licenses(_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["start"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and a digest of the items they come from."""
    found = decontaminate.find_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    n_hit = decontaminate.covered_words(F.col("runs"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.size("runs") > 0).alias("contaminated"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, told by a network that never saw the held-out quarter."""
    docs = _table(spark, tables_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    network = language_id.learn(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language_id.identify(F.col("text"), network).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = _table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", main_text.extract(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector, by exact integer inner product."""
    return top_k.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as it is read back from the archives that were written from the table."""
    path = f"{new_work_dir(spark, 'archives')}/warc"
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    records = warc.read_archives(warc.archive_pieces(spark, path))
    return records.select(warc.page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          warc.page_id(F.col("refers_to")).alias("refers_to"), "url")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles."""
    return near_dups.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document an earlier one already has, and a digest of what is left without it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_passages(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.col("_removed").alias("n_removed"),
        F.col("_spans").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256"))


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's words are in the language of all documents."""
    return fluency.score_documents(_table(spark, tables_dir, "documents"))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was rearranged for filling in its middle, and digests of the output and of the restored text."""
    return fill_in_middle.verify(fill_in_middle.arrange(_table(spark, tables_dir, "documents")))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a manifest of digests, and whether its proof still holds.

    To show that the proofs notice changes, every fifth document or so is judged with its text in lower case.
    """
    docs = _table(spark, tables_dir, "documents")
    about = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select("doc_id", "source", merkle.row_digest(*about, F.col("text")).alias("leaf"),
                         F.when(changed, merkle.row_digest(*about, lower_latin(F.col("text")))).alias("tampered"))
    proofs = merkle.prove(leaves, group="source", order="doc_id")
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         merkle.fold(F.coalesce("tampered", "leaf"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document loses because many others have them, and a digest of what it keeps."""
    judged = repeated_lines.judged_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    text = F.col("doc.text")
    return judged.select("doc.doc_id", F.size(repeated_lines.lines_of(text)).cast("long").alias("n_lines"), "n_dropped",
                         F.sha2(repeated_lines.kept_text(text, F.col("keep")), 256).alias("kept_sha256"))
