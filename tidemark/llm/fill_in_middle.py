"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut at two random places.  Its prefix and suffix come first, each behind a
marker, and the middle last: ``<P>prefix<S>suffix<M>middle``, or with the suffix first.  Some
documents stay as they are.

Texts travel as pieces of a bounded number of units (words or single other characters),
keyed by document and position in the output.  Spark partitions them by document and sorts
them, so every task reads whole outputs from start to end, however long they are, and never
holds more than a piece of one.  Sorting the pieces again by their first order restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most units of a text in one piece.
PIECE_UNITS = 8192
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Share of documents that stay plain, and of the others that start with the suffix, in percent.
PLAIN, SUFFIX_FIRST = 10, 20

#: What tells documents apart, also rows with equal ids.
DOCUMENT = ["doc_id", "text_hash", "copy"]
ABOUT = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}
#: Bytes of text that a task collects before it hands them on.
BATCH_BYTES = 1 << 20

# The order in which the parts of a text follow each other in each form, by their first order.
PARTS = {"plain": [(b"", 0)], "psm": [(PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)], "spm": [(SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)]}


def _units(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where units start in UTF-8 bytes, and which bytes start a character."""
    letter = ((text | 0x20) - np.uint8(97)) < 26
    character = (text & 0xC0) != 0x80
    starts = character.copy()
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts), character


def _arranged(text: bytes, draws: tuple[int, int, int, int]) -> Iterator[tuple]:
    """The pieces of one document's output in order, each with what ``ABOUT`` names."""
    starts, character = _units(np.frombuffer(text, np.uint8))
    n = len(starts)
    first, last = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    plain = not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - PLAIN
    form = "plain" if plain else "spm" if draws[3] % 100 < SUFFIX_FIRST else "psm"
    bounds = np.append(starts, len(text))
    spans = {0: (0, n)} if plain else {0: (0, first), 1: (first, last), 2: (last, n)}
    chars = (None, None) if plain else tuple(int(np.count_nonzero(character[bounds[a]:bounds[b]])) for a, b in (spans[0], spans[1]))
    for mark, part in PARTS[form]:
        start, end = spans[part]
        for at in range(start, max(end, start + 1), PIECE_UNITS):
            yield n, form, *chars, (mark if at == start else b"") + text[bounds[at]:bounds[min(at + PIECE_UNITS, end)]]


def _batches(schema: pa.Schema, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; their last column holds bytes or null."""
    collected, size = [], 0
    for row in rows:
        collected.append(row)
        size += 100 + len(row[-1] or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*collected), schema)], schema=schema)
            collected, size = [], 0
    if collected:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*collected), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(*[column.to_pylist() for column in batch.slice(start, 256).columns])


def arrange(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The rearranged texts of ``docs`` (``doc_id``, ``text``; others are ignored) as pieces in order.

    Returns ``doc_id``, ``text_hash``, ``copy``, ``n`` (units of the text), ``form`` (``plain``, ``psm`` or
    ``spm``), ``prefix_chars`` and ``middle_chars`` (null if plain), ``at`` and ``piece`` (bytes).  All pieces of a
    document lie in one partition, sorted by ``at``.  Null texts count as empty.  Empty texts and those that
    hold a marker stay plain.  The cuts depend on ``seed`` and ``doc_id`` only; a null id draws as the text ``null``.
    """
    id_type = docs.schema["doc_id"].dataType
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("copy"),
                       *[F.conv(F.substring(draw, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)],
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = None

        def pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
            for doc, text_hash, copy, *draws, text in _rows(iter([batch])):
                for at, (n, form, prefix, middle, piece) in enumerate(_arranged(text, draws)):
                    yield doc, text_hash, copy, n, form, prefix, middle, at, piece

        for batch in batches:
            ids = batch.schema.field("doc_id").type
            schema = pa.schema({"doc_id": ids, "text_hash": pa.int64(), "copy": pa.int64(), **ABOUT, "at": pa.int64(), "piece": pa.binary()})
            yield from _batches(schema, pieces(batch))

    layout = (f"doc_id {id_type.simpleString()}, text_hash long, copy long, n long, form string, prefix_chars long, "
              "middle_chars long, at long, piece binary")
    return rows.mapInArrow(cut, layout).repartition("doc_id", "text_hash").sortWithinPartitions(*DOCUMENT, "at")


def whole_texts(pieces: DataFrame) -> DataFrame:
    """``doc_id``, ``form`` and the rearranged ``text`` of every document."""
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("at", "piece"))), lambda p: p["piece"].cast("string"))
    return pieces.groupBy(*DOCUMENT, "form").agg(F.array_join(ordered, "").alias("text")).select("doc_id", "form", "text")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream outputs into digests, and tell from the markers where each piece stood in the text.

    The digest of a document follows as a last row of its own.
    """
    def pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        nonlocal current, about, digest, parts, part
        for *document, n, form, prefix, middle, at, piece in _rows(iter([batch])):
            if document != current:
                yield from close()
                current, about, digest, parts, part = document, (n, form, prefix, middle), hashlib.sha256(), list(PARTS[form]), None
            digest.update(piece)
            if parts and piece.startswith(parts[0][0]):
                mark, part = parts.pop(0)
                piece = piece[len(mark):]
            yield *document, *about, part, at, None, piece

    def close() -> Iterator[tuple]:
        if current is not None:
            yield *current, *about, len(PARTS), 0, digest.hexdigest(), None

    current = about = digest = parts = part = schema = None
    for batch in batches:
        schema = pa.schema([*[batch.schema.field(c) for c in (*DOCUMENT, *ABOUT)], pa.field("part", pa.int64()), pa.field("at", pa.int64()),
                            pa.field("output_sha256", pa.string()), pa.field("piece", pa.binary())])
        yield from _batches(schema, pieces(batch))
    if schema is not None:
        yield from _batches(schema, close())


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream pieces in the order of the text into a digest, and return a row per document."""
    def documents(batch: pa.RecordBatch) -> Iterator[tuple]:
        nonlocal digest
        for *document, n, form, prefix, middle, _, _, output, piece in _rows(iter([batch])):
            if output is None:
                digest.update(piece)
            else:
                yield document[0], n, form, prefix, middle, output, digest.hexdigest().encode()
                digest = hashlib.sha256()

    digest = hashlib.sha256()
    for batch in batches:
        schema = pa.schema([*[batch.schema.field(c) for c in ("doc_id", *ABOUT)], pa.field("output_sha256", pa.string()),
                            pa.field("restored_sha256", pa.binary())])
        yield from _batches(schema, documents(batch))


def verify(pieces: DataFrame) -> DataFrame:
    """One row per document of ``arrange``, with digests of its output and of the text restored from that.

    Returns ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output_sha256`` and ``restored_sha256``
    (lower-case hex).
    """
    id_type = pieces.schema["doc_id"].dataType.simpleString()
    about = "n long, form string, prefix_chars long, middle_chars long, "
    marked = pieces.mapInArrow(_read_back, f"doc_id {id_type}, text_hash long, copy long, {about}part long, at long, "
                                           "output_sha256 string, piece binary")
    rows = marked.sortWithinPartitions(*DOCUMENT, "part", "at") \
        .mapInArrow(_restored, f"doc_id {id_type}, {about}output_sha256 string, restored_sha256 binary")
    return rows.withColumn("restored_sha256", F.col("restored_sha256").cast("string"))
