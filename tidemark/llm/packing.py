"""Pack documents into training sequences that never cross a document boundary.

Every document is tokenized, closed with an end token and cut into pieces whose
lengths are powers of two: as many of the greatest length as fit, then the binary
digits of the rest.  Each piece is a sequence of its own, so nothing is padded, and
sequences of one length form a bucket from which batches of equal shape are drawn.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words kept with their token ids in each Python worker; beyond it the store starts anew.
STORED_WORDS = 1_000_000
#: Longer words are tokenized each time, so that a few huge ones can't fill the store.
STORED_WORD_CHARS = 64
#: Small Latin letters, then ASCII signs other than the apostrophe, which can belong to either side.
LETTERS_AND_SIGNS = re.compile(r"([a-z\xdf-\xf6\xf8-\xff]+)([!-&(-/:-@\[-`{-~]*)")
#: Byte-level models write a byte without a visible Latin-1 character as the next free character from 256 on.
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


def power_of_two_pieces(n: int, max_length: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens, longest first.

    >>> power_of_two_pieces(21, 8)
    [(0, 8), (8, 8), (16, 4), (20, 1)]
    """
    whole = n // max_length
    pieces = [(i * max_length, max_length) for i in range(whole)]
    at, left, size = whole * max_length, n % max_length, max_length >> 1
    while left:
        if left >= size:
            pieces.append((at, size))
            at, left = at + size, left - size
        size >>= 1
    return pieces


class WordTokenizer(dict):
    """Token ids of whole texts, as little-endian unsigned 32-bit bytes.

    For byte-level tokenizers that ignore case, drop white space, never join what stands on both
    sides of it and keep letters apart from other signs.  Each word between spaces is tokenized
    once and looked up afterwards.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model

    def __call__(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
            text = text.lower()  # the tokenizer does so too; in other scripts the order of its steps could matter
        except UnicodeEncodeError:
            pass
        if len(self) > STORED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        """Tokenize a new word; letters are one piece for the model, and signs after them are the next."""
        parts = LETTERS_AND_SIGNS.fullmatch(word)
        if not parts:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif parts[2]:
            ids = self[parts[1]] + self[parts[2]]
        else:
            ids = array("I", [token.id for token in self.model.tokenize(word.encode().decode("latin-1").translate(BYTE_SIGNS))]).tobytes()
        if len(word) <= STORED_WORD_CHARS:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept with its words for the worker's next tasks."""
    return WordTokenizer(tokenizer_file)


def split_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, max_length: int = 2048) -> DataFrame:
    """One row per sequence of every document in ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens`` (with the end token),
    ``sequence_id`` and ``offset`` (always 0: a sequence holds one piece).  The ids of a
    bucket's sequences lie in one range.  A null or empty text is the end token alone;
    repeated rows are packed as often as they occur, null ids included.  Nothing is
    shuffled: each task packs the documents it reads.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    id_type = docs.schema["doc_id"].dataType
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = word_tokenizer(tokenizer_file)
        for batch in batches:
            rows, starts, lengths, tokens, totals, held = [], [], [], [], [], 0
            for i, text in enumerate(batch["text"]):
                ids = tokenize(text.as_py() or "") + end
                for start, length in power_of_two_pieces(len(ids) // 4, max_length):
                    rows.append(i)
                    starts.append(start)
                    lengths.append(length)
                    tokens.append(ids[4 * start:4 * (start + length)])
                    totals.append(len(ids) // 4)
                held += len(ids)
                if held > 8 << 20 or i == batch.num_rows - 1:
                    yield pa.record_batch(
                        [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                         pa.array(lengths, pa.int64()), pa.array(tokens, pa.binary()), pa.array(totals, pa.int64())],
                        names=["doc_id", "start", "length", "tokens", "doc_tokens"])
                    rows, starts, lengths, tokens, totals, held = [], [], [], [], [], 0

    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("tokens", T.BinaryType()), T.StructField("doc_tokens", T.LongType())])
    pieces = docs.select("doc_id", "text").mapInArrow(pack, schema)
    digit = F.length(F.bin("length")).cast("long")
    return pieces.withColumns({
        "sequence_id": F.expr("shiftleft(cast(length(bin(length)) as bigint), 58)") + F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("long"),
        "bucket": digit - 1,
    })


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet, one folder per length (``bucket``: its power of two).

    The rows of a bucket are spread over all tasks by sequence id, as most tokens lie in
    the greatest length.
    """
    sequences.repartition(F.col("sequence_id")).write.partitionBy("bucket").parquet(path)
