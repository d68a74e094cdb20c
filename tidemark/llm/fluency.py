"""Score documents with a stupid-backoff language model of the whole corpus.

Every occurrence is left out of its own counts.  So a phrase seen nowhere else backs off
to its shorter ending, at ``BACKOFF`` times that one's relative frequency.

A phrase of one to three words has a hash of 64 bits, whose first bits are its *place*.
Most phrases of a corpus occur in one block of documents only, where their counts are
complete.  So places are compared first, and only what may be elsewhere too is counted:

1. Blocks of documents send the places of their different phrases to ranges of places.
2. The ranges answer which places other blocks have as well.
3. The blocks send the counts of the phrases there, with the last bits of their hashes.
   The ranges tell equal phrases from others in the same place and add up their counts.
4. Each block gets back, in the order of its own phrases, how often the other blocks have
   them.  It looks up the phrases of its documents and adds up their scores.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.text import SEPARATORS

BACKOFF = 0.4
#: Text in a block of documents; there are as many ranges of places as blocks.
BLOCK_BYTES = 4 << 20
_SEEDS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
#: What each byte of a text counts as: A-Z lower-cased, and 0 for what separates words.
_BYTES = np.array([0 if b < 128 and re.match(SEPARATORS, chr(b).lower()) else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: The first bytes of eight, by their number.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Bytes of a word that are hashed together with those of all others.
_SHORT = 32


def _hashed(*words: np.ndarray) -> np.ndarray:
    """One number per phrase; phrases of different lengths or orders have different ones."""
    mixed = np.full(len(words[0]), len(words), np.uint64)
    for word in words:
        mixed = (mixed ^ word) * _SEEDS[0]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _SEEDS[1]
        mixed ^= mixed >> np.uint64(29)
    return mixed * _SEEDS[2]


def hashed_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of texts, one text after the other, and how many words each has.

    These are the words that ``tidemark.llm.text.words_of`` finds.
    """
    texts = [text or b"" for text in texts]
    data = _BYTES[np.frombuffer(b" ".join([*texts, bytes(8)]), np.uint8)]
    edges = np.flatnonzero(np.diff(data != 0, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    eight = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))  # the bytes from each place on, as one number
    hashes = np.zeros(len(starts), np.uint64)
    for done in range(0, _SHORT, 8):
        more = np.flatnonzero(sizes > done)
        hashes[more] = _hashed(hashes[more], eight[starts[more] + done] & _FIRST[np.minimum(sizes[more] - done, 8)])
    for i in np.flatnonzero(sizes > _SHORT):
        hashes[i] = int.from_bytes(blake2b(data[starts[i]:starts[i] + sizes[i]], digest_size=8).digest(), "little")
    return hashes, np.diff(np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)])))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers of which most are small, in little room: bytes of the same weight lie together."""
    data = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    data = pa.decompress(packed[8:], 8 * int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


class Phrases:
    """The phrases of one, two and three words that end at each word of a block of documents."""

    def __init__(self, table: pa.Table, ranges: int):
        word, self.lengths = hashed_words(table["text"].to_pylist())
        self.place = np.arange(len(word)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        earlier = lambda back: np.where(self.place >= back, np.roll(word, back), np.uint64(0))  # before a text stand empty words
        last, last_but_one = earlier(1), earlier(2)
        self.hashes = np.concatenate([_hashed(word), _hashed(last, word), _hashed(last_but_one, last, word)])
        self.ranges = ranges

    def parts(self, keys: np.ndarray) -> list[slice]:
        """Where the sorted hashes of each range lie."""
        starts = np.array([(r << 64) // self.ranges for r in range(self.ranges)], np.uint64)
        cuts = [*np.searchsorted(keys, starts).tolist(), len(keys)]
        return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]

    def at_ends(self, keys: np.ndarray) -> np.ndarray:
        """How often each phrase of one or two words ends a text, so that no word follows it."""
        ends = np.cumsum(self.lengths)[self.lengths > 0] - 1
        hashes = self.hashes[np.concatenate([ends, ends + len(self.place)])]
        return np.bincount(np.searchsorted(keys, hashes), minlength=len(keys))


def _rows(**columns) -> pa.Table:
    return pa.table({name: pa.array(values, pa.binary() if isinstance(values[0], bytes) else pa.int64()) for name, values in columns.items()})


def _report_places(ranges: int, bits: int):
    def work(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        phrases = Phrases(table, ranges)
        keys, _ = np.unique(phrases.hashes, return_counts=True)  # with counts it sorts, which is much faster here than its hash table
        places = (keys >> np.uint64(64 - bits)).astype(np.int64)
        steps = [np.diff(places[part], prepend=(r << bits) // ranges) for r, part in enumerate(phrases.parts(keys))]
        return _rows(range=list(range(ranges)), block=[key[0].as_py()] * ranges, near=[(s & 255).astype(np.uint8).tobytes() for s in steps],
                     far=[_packed(s >> 8) for s in steps])
    return work


def _places(table: pa.Table) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The places that each block reported to a range, from the range's first on, and which of them other blocks have too."""
    places = [np.cumsum(np.frombuffer(near, np.uint8) + (_unpacked(far) << 8))
              for near, far in zip(table["near"].to_pylist(), table["far"].to_pylist())]
    known = np.sort(np.concatenate([p[np.diff(p, prepend=-1) != 0] for p in places]))
    several = np.append(known[1:][known[1:] == known[:-1]], np.iinfo(np.int64).max)
    return places, [several[np.searchsorted(several, p)] == p for p in places]


def _find_shared(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    return _rows(range=[key[0].as_py()] * table.num_rows, block=table["block"].to_pylist(), shared=[_packed(s) for s in _places(table)[1]])


def _count_shared(ranges: int):
    def work(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        phrases = Phrases(table, ranges)
        keys, times = np.unique(phrases.hashes, return_counts=True)
        at_ends, parts = phrases.at_ends(keys), phrases.parts(keys)
        chosen = [np.arange(parts[r].start, parts[r].stop)[_unpacked(shared) > 0]
                  for r, shared in zip(answers["range"].to_pylist(), answers["shared"].to_pylist())]
        return _rows(range=answers["range"].to_pylist(), block=[key[0].as_py()] * ranges, hashes=[keys[c].astype(np.uint32).tobytes() for c in chosen],
                     times=[_packed(times[c]) for c in chosen], at_ends=[_packed(at_ends[c]) for c in chosen],
                     words=[len(phrases.place)] * ranges, texts=[int(np.count_nonzero(phrases.lengths))] * ranges)
    return work


def _add_counts(table: pa.Table, counts: pa.Table) -> pa.Table:
    """For each block, how often the others have its phrases of this range, and the numbers of all words and texts."""
    table, counts = table.sort_by("block"), counts.sort_by("block")
    places, shared = _places(table)
    hashes = [np.frombuffer(x, np.uint32) for x in counts["hashes"].to_pylist()]
    _, at = np.unique(np.concatenate([p[s] << 32 | h for p, s, h in zip(places, shared, hashes)]), return_inverse=True)
    cuts = np.cumsum([len(h) for h in hashes])[:-1]

    def elsewhere(name: str) -> list[bytes]:
        own = np.concatenate([_unpacked(x) for x in counts[name].to_pylist()])
        total = np.zeros(len(own), np.int64)
        np.add.at(total, at, own)
        found = [np.zeros(len(s), np.int64) for s in shared]
        for one, s, more in zip(found, shared, np.split(total[at] - own, cuts)):
            one[s] = more
        return [_packed(one) for one in found]

    total = lambda name: [sum(counts[name].to_pylist())] * table.num_rows
    return _rows(block=table["block"].to_pylist(), range=table["range"].to_pylist(), times=elsewhere("times"), at_ends=elsewhere("at_ends"),
                 words=total("words"), texts=total("texts"))


def _score(ranges: int):
    def work(table: pa.Table, elsewhere: pa.Table) -> pa.Table:
        phrases = Phrases(table, ranges)
        keys, at, times = np.unique(phrases.hashes, return_inverse=True, return_counts=True)
        at_ends, parts = phrases.at_ends(keys), phrases.parts(keys)
        for r, more_times, more_at_ends in zip(*(elsewhere[c].to_pylist() for c in ("range", "times", "at_ends"))):
            times[parts[r]] += _unpacked(more_times)
            at_ends[parts[r]] += _unpacked(more_at_ends)
        n_words, n_texts = elsewhere["words"][0].as_py(), elsewhere["texts"][0].as_py()
        ends = np.split(at, 3)
        one, two, three = (times[end] - 1 for end in ends)  # without the occurrence itself
        # What stands before a word ended at the word before it; every text has the same empty words before its first.
        before_two, before_three = (np.maximum(np.where(phrases.place > 0, np.roll((times - at_ends)[end], 1), n_texts) - 1, 1) for end in ends[:2])
        chance = np.where(three > 0, three / before_three, np.where(
            two > 0, BACKOFF * two / before_two, BACKOFF ** 2 * np.maximum(one, 0.5) / n_words))
        sums = np.bincount(np.repeat(np.arange(len(phrases.lengths)), phrases.lengths), np.log(chance), len(phrases.lengths))
        empty = phrases.lengths == 0
        return pa.table({"doc_id": table["doc_id"], "n_words": phrases.lengths,
                         "score": pa.array(sums / np.maximum(phrases.lengths, 1), pa.float64(), mask=empty)})
    return work


def score_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score`` (mean log probability of a word) for every row of ``docs``.

    Other columns than ``doc_id`` and ``text`` are ignored.  Texts without words, null ones
    too, have a null score.  Rows are scored one by one, also those with a repeated or null id.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    bits = max(size, blocks).bit_length()  # a place for each byte of text, so few phrases share theirs by chance
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")) \
        .repartition(blocks, "block")
    places = rows.groupBy("block").applyInArrow(_report_places(blocks, bits), "range long, block long, near binary, far binary")
    shared = places.groupBy("range").applyInArrow(_find_shared, "range long, block long, shared binary")
    counts = rows.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        _count_shared(blocks), "range long, block long, hashes binary, times binary, at_ends binary, words long, texts long")
    elsewhere = places.groupBy("range").cogroup(counts.groupBy("range")).applyInArrow(
        _add_counts, "block long, range long, times binary, at_ends binary, words long, texts long")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("score", T.DoubleType())])
    return rows.groupBy("block").cogroup(elsewhere.groupBy("block")).applyInArrow(_score(blocks), schema)
